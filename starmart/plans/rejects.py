"""Replay rejected rows that have been corrected manually or by a standard repair.

Corrected rows are appended to raw, so they survive a rebuild. Replays are idempotent because rows
already in raw are skipped. The original rejects are retained for auditing.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from starmart import schemas
from starmart.layers import sales
from starmart.layers.audit import add_audit_timestamp
from starmart.plans import customer_load, sales_load
from starmart.plans.watermarks import read_watermark
from starmart.sources.warehouse import Warehouse


def replay_sales_rejects(
    warehouse: Warehouse,
    corrected: DataFrame,
    run_time: datetime,
    options: sales_load.SalesOptions = sales_load.STANDARD,
) -> sales_load.LoadCounts:
    """Load the ``corrected`` sales rejects that are now valid and not superseded by a later version.

    Their ``insert_date`` is set just after the watermark. Using the run time would advance the
    watermark past files that have arrived but have not been ingested yet.
    """
    raw = options.repaired(warehouse.sales_raw.read())
    replayable = sales.get_replayable_sales(
        options.repaired(corrected), raw, options.extra_rules
    )
    load_time = read_watermark(warehouse.etl_metadata.read()) + timedelta(
        microseconds=1
    )
    warehouse.sales_raw.append(
        "replay", add_audit_timestamp(replayable, load_time, "insert_date")
    )
    return sales_load.load_new_sales(warehouse, run_time, options)


def replay_customer_rejects(
    warehouse: Warehouse,
    corrected: DataFrame,
    run_time: datetime,
    options: customer_load.CustomerOptions = customer_load.DEFAULT_OPTIONS,
) -> None:
    """Append the ``corrected`` customer rejects that are now valid to raw, then merge into silver.

    They keep their original arrival time, so a newer record for the customer still takes precedence.
    """
    records = corrected.to(schemas.LANDED_CUSTOMERS).withColumn(
        "record", struct(*schemas.CUSTOMER_RECORD.names)
    )
    accepted, _ = options.admit(records)
    columns = schemas.CUSTOMERS_RAW.names
    new_records = accepted.select(*columns).subtract(
        warehouse.customers_raw.read().select(*columns)
    )
    warehouse.customers_raw.append("replay", new_records)
    customer_load.merge_customers(warehouse, run_time, options)
