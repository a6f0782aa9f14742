"""Sales load job: ingest files into raw, upsert new rows into silver, then advance the watermark."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, every

from starmart import schemas
from starmart.functions.dates import MONTH_FIRST_FORMATS, timestamp_literal
from starmart.layers import sales
from starmart.layers.audit import incremental_scan, add_audit_timestamp
from starmart.operators.rules import Rule
from starmart.plans import intake
from starmart.plans.watermarks import advance_watermark, read_watermark
from starmart.runtime import cached, literal_table, run_concurrently
from starmart.sources.feeds import explode_records, parse_files
from starmart.sources.filesystem import Location
from starmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SalesOptions:
    """Configuration for the sales load job.

    By default ``insert_date`` is the run time. With ``stamp_arrival`` it is the file's arrival
    time, and rows from a late file timestamped at or before the watermark remain in raw only.
    """

    date_layouts: Sequence[str] = MONTH_FIRST_FORMATS
    repair_quantities: bool = False
    extra_rules: Sequence[Rule] = ()
    stamp_arrival: bool = False

    def repaired(self, raw: DataFrame) -> DataFrame:
        """Apply the configured repairs to raw rows."""
        return sales.repair_quantity(raw) if self.repair_quantities else raw


STANDARD = SalesOptions()


class LoadCounts(NamedTuple):
    """Metrics for one load from raw. ``last_insert_date`` is None if no rows were read."""

    input_rows: int
    discounts_filled: int
    bad_dates: int
    valid_rows: int
    invalid_rows: int
    last_insert_date: datetime | None


def land_sales_batch(
    warehouse: Warehouse,
    files: DataFrame,
    batch_name: str,
    run_time: datetime,
    options: SalesOptions = STANDARD,
) -> None:
    """Append the records in ``files`` to raw as one batch, then record the files in the file log."""
    watermark = read_watermark(warehouse.etl_metadata.read())
    # Keep the load time after the watermark so no rows are skipped, e.g. if the clock is set back.
    load_time = max(run_time, watermark + timedelta(microseconds=1))
    with cached(parse_files(files, schemas.SALE_RECORD)) as parsed:
        rows = sales.flatten_sales(explode_records(parsed), options.date_layouts)
        rows = rows.withColumn("received_at", col("insert_date"))
        log_entries = intake.build_file_log_entries(parsed, batch_name)
        if not options.stamp_arrival:
            rows = add_audit_timestamp(rows, load_time, "insert_date")
            log_entries = add_audit_timestamp(log_entries, load_time, "insert_date")
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.sales_raw.write_batch(batch_name, rows),
            lambda: intake.warn_on_files_without_new_records(
                log_entries, "sales", watermark
            ),
        )
        warehouse.sales_file_log.write_batch(batch_name, log_entries.hint("rebalance"))


def land_sales(
    warehouse: Warehouse,
    landing_dir: str,
    run_time: datetime,
    options: SalesOptions = STANDARD,
) -> None:
    """Ingest each new file once. A missing folder or bad file is logged without failing the job."""
    if not Location(warehouse.spark, landing_dir).exists():
        log.warning("No sales landing folder at %s", landing_dir)
        return
    files = intake.pending_files(warehouse.sales_file_log, landing_dir)
    if files is not None:
        batch_name = intake.next_batch_name(warehouse.sales_file_log)
        land_sales_batch(warehouse, files, batch_name, run_time, options)


def run_name(watermark: datetime) -> str:
    """Derive the run name from its starting watermark, so a restart reuses the same name."""
    return f"after-{watermark:%Y%m%dT%H%M%S%f}"


def _read_raw_since(
    warehouse: Warehouse, watermark: datetime, before: datetime | None
) -> DataFrame:
    """Read raw rows after the watermark, skipping batches that are entirely at or before it."""
    processed_batches = set()
    if len(warehouse.sales_file_log.batches()) > 1:
        batches = warehouse.sales_file_log.read().groupBy("batch")
        batch_status = batches.agg(
            every(col("insert_date") <= timestamp_literal(watermark)).alias("passed")
        )
        processed_batches = {
            row.batch for row in batch_status.filter("passed").collect()
        }
    return incremental_scan(
        warehouse.sales_raw.read_without(processed_batches), watermark, before
    )


def store_new_sales(
    warehouse: Warehouse,
    run_time: datetime,
    options: SalesOptions = STANDARD,
    before: datetime | None = None,
) -> LoadCounts:
    """Write silver rows, rejects and metrics for raw rows after the watermark, without advancing it.

    This is idempotent for a given watermark. Raw rows loaded at or after ``before`` are left for a
    later run. Nothing is written if there are no new rows.
    """
    watermark = read_watermark(warehouse.etl_metadata.read())
    new_rows = options.repaired(_read_raw_since(warehouse, watermark, before))

    metrics = (
        sales.compute_load_metrics(new_rows, extra_rules=options.extra_rules)
        .first()
        .asDict()
    )
    counts = LoadCounts(**metrics)
    log.info("Raw sales after %s: %s", watermark, counts)
    if not counts.input_rows:
        return counts

    spark = warehouse.spark
    valid, invalid = sales.split_sales(new_rows, options.extra_rules)
    changes = add_audit_timestamp(sales.deduplicate_batch(valid), run_time)
    rejects = sales.build_reject_records(invalid, run_time)
    run_concurrently(
        spark,
        lambda: warehouse.silver_sales.upsert(changes, sales.upsert_sales),
        lambda: warehouse.sales_rejects.write_batch(run_name(watermark), rejects),
    )
    # The promotion job treats this log entry as confirmation that the load is committed to silver.
    log_entry = literal_table(
        spark, [{"run_time": run_time, **metrics}], schemas.LOAD_LOG
    )
    warehouse.sales_load_log.write_batch(run_name(watermark), log_entry)
    return counts


def load_new_sales(
    warehouse: Warehouse,
    run_time: datetime,
    options: SalesOptions = STANDARD,
    before: datetime | None = None,
) -> LoadCounts:
    """Incrementally load raw into silver, then advance the watermark to the latest row read."""
    counts = store_new_sales(warehouse, run_time, options, before)
    if counts.last_insert_date is not None:
        advance_watermark(warehouse.etl_metadata, counts.last_insert_date)
    return counts


def run_sales_load(
    warehouse: Warehouse,
    landing_dir: str,
    run_time: datetime,
    options: SalesOptions = STANDARD,
) -> LoadCounts:
    """Load sales from the landing folder to silver. Safe to rerun after a failure at any step."""
    land_sales(warehouse, landing_dir, run_time, options)
    return load_new_sales(warehouse, run_time, options)
