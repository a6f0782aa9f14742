"""Streaming loads that ingest files into the raw layer and upsert raw rows into silver tables.

Batches can arrive out of order, so stored rows keep their load timestamp and are ranked against
incoming rows by the same ordering. This also makes batch retries idempotent.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from starmart import schemas
from starmart.layers import customers, sales
from starmart.layers.audit import get_latest_records, utc_now
from starmart.operators.merge import latest_per_key
from starmart.plans import intake
from starmart.plans.refresh import DEFAULT_OPTIONS, RefreshOptions
from starmart.plans.sales_load import land_sales_batch
from starmart.runtime import cached, run_concurrently
from starmart.sources.feeds import explode_records
from starmart.sources.tables import BatchTable, MergeOnReadTable
from starmart.sources.warehouse import Warehouse
from starmart.streaming.inputs import StreamInputs
from starmart.streaming.job import StreamJob

LIVE_SALES_SCHEMA = schemas.extend(schemas.SALES_RAW, last_insert_date=schemas.TIME)
LIVE_CUSTOMERS_SCHEMA = schemas.extend(
    StructType([*schemas.ORIGIN, *schemas.CUSTOMER]), insert_date=schemas.TIME
)
# The version of a sale that sorts highest on these columns is the current one.
VERSION_ORDER = ("last_insert_date", *schemas.SALE_ATTRIBUTES)


def to_sale_versions(valid_df: DataFrame) -> DataFrame:
    """Convert valid raw rows to sale versions, setting ``last_insert_date`` to ``insert_date``."""
    return valid_df.select(
        *schemas.SALES_RAW.names, col("insert_date").alias("last_insert_date")
    )


def newest_sales(versions: DataFrame) -> DataFrame:
    """Return the latest version of each sale, with ``insert_date`` set to its first load time."""
    first_load = F.min("insert_date")
    latest_df = latest_per_key(
        versions, ["transaction_id"], VERSION_ORDER, first_load=first_load
    )
    return latest_df.withColumn("insert_date", col("first_load")).drop("first_load")


def newest_customers(records: DataFrame) -> DataFrame:
    """Return the latest record for each customer."""
    return get_latest_records(records, "customer_id")


class SalesIngest(StreamJob):
    """Appends each incoming sales file to the raw table exactly once."""

    name = "sales_ingest"

    def open(self, inputs: StreamInputs) -> DataFrame:
        return inputs.sales_files()

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        # The file log is shared with the batch load, so neither re-ingests the other's files.
        file_log_df = self.warehouse.sales_file_log.read_without([batch_name])
        new_files_df = intake.filter_new_files(batch_df, file_log_df)
        land_sales_batch(
            self.warehouse, new_files_df, batch_name, utc_now(), self.options.sales
        )

    def result(self) -> DataFrame:
        return self.warehouse.sales_raw.read().drop("received_at")


class SalesUpsert(StreamJob):
    """Upserts valid sales into a silver table and writes invalid rows to a rejects table."""

    name = "silver_sales"

    def __init__(
        self,
        warehouse: Warehouse,
        options: RefreshOptions = DEFAULT_OPTIONS,
        run_time: datetime | None = None,
    ):
        super().__init__(warehouse, options)
        self.run_time = run_time
        self.silver = MergeOnReadTable(
            self.folder / "sales", LIVE_SALES_SCHEMA, fold=newest_sales
        )
        self.rejects = replace(
            warehouse.sales_rejects, location=self.folder / "rejects"
        )

    def open(self, inputs: StreamInputs) -> DataFrame:
        return inputs.sales_raw()

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        valid_df, invalid_df = self._split_sales(batch_df)
        rejects_df = sales.build_reject_records(invalid_df, self.run_time or utc_now())
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.silver.upsert_batch(batch_name, to_sale_versions(valid_df)),
            lambda: self.rejects.write_batch(batch_name, rejects_df),
        )

    def result(self) -> DataFrame:
        return self.silver.read()


class CustomerUpsert(StreamJob):
    """Upserts valid customers into a silver table and writes out rejected and quarantined records."""

    name = "silver_customers"

    def __init__(self, warehouse: Warehouse, options: RefreshOptions = DEFAULT_OPTIONS):
        super().__init__(warehouse, options)
        self.silver = MergeOnReadTable(
            self.folder / "customers", LIVE_CUSTOMERS_SCHEMA, fold=newest_customers
        )
        rejects_table = warehouse.customer_rejects_with(options.customers.intake_rules)
        self.rejects = replace(rejects_table, location=self.folder / "rejects")
        self.quarantine = BatchTable(
            self.folder / "quarantine", schemas.CUSTOMER_QUARANTINE
        )
        self.file_log = BatchTable(self.folder / "files", schemas.FILE_LOG)

    def open(self, inputs: StreamInputs) -> DataFrame:
        return inputs.customer_files()

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        options = self.options.customers
        with cached(options.parse(batch_df)) as parsed_df:
            accepted_df, rejected_df = options.admit(explode_records(parsed_df))
            cleaned_df, quarantined_df = customers.validate_customers(
                accepted_df, options.extra_rules
            )
            run_concurrently(
                batch_df.sparkSession,
                lambda: self.silver.upsert_batch(batch_name, cleaned_df),
                lambda: self.rejects.write_batch(batch_name, rejected_df),
                lambda: self.quarantine.write_batch(batch_name, quarantined_df),
                lambda: self.file_log.write_batch(
                    batch_name, intake.build_file_log_entries(parsed_df, batch_name)
                ),
            )

    def result(self) -> DataFrame:
        last_load = col("insert_date").alias("last_insert_date")
        return self.silver.read().select(*schemas.CUSTOMER.names, last_load)
