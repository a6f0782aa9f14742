"""Streaming jobs that flag high-value and orphaned sales."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    isnotnull,
    isnull,
    spark_partition_id,
    struct,
)

from starmart import schemas
from starmart.functions.cleaning import normalize_customer_id
from starmart.functions.measures import HIGH_VALUE_THRESHOLD
from starmart.functions.money import total_value
from starmart.operators.joins import join_dimension, prefilter_for_join
from starmart.plans.refresh import DEFAULT_OPTIONS, RefreshOptions
from starmart.runtime import Scratch, cached
from starmart.sources.tables import BatchTable, MergeOnReadTable
from starmart.sources.warehouse import Warehouse
from starmart.streaming.inputs import StreamInputs
from starmart.streaming.job import StreamJob

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

ALERTS_SCHEMA = schemas.columns(
    transaction_id=schemas.TEXT,
    customer_id=schemas.TEXT,
    total_value=schemas.AMOUNT,
    customer_name=schemas.TEXT,
    customer_region=schemas.TEXT,
)
KNOWN_CUSTOMERS_SCHEMA = schemas.columns(
    customer_id=schemas.TEXT, known_since=schemas.TIME
)
HELD_SALES_SCHEMA = schemas.columns(
    transaction_id=schemas.TEXT,
    customer_id=schemas.TEXT,
    held_since=schemas.TIME,
    released_at=schemas.TIME,
)


class HighValueAlerts(StreamJob):
    """Emits one alert per high-value sale, enriched with customer details.

    A row may be redelivered at any time, so deduplication state is kept on disk and never expires.
    ``state_partitions`` sets the number of state store partitions and defaults to one per core.
    """

    name = "high_value_notices"
    output_mode = "update"

    def __init__(
        self,
        warehouse: Warehouse,
        options: RefreshOptions = DEFAULT_OPTIONS,
        threshold: int = HIGH_VALUE_THRESHOLD,
        state_partitions: int | None = None,
    ):
        super().__init__(warehouse, options)
        self.threshold = threshold
        self.state_partitions = state_partitions
        self.notices = BatchTable(self.folder / "notices", ALERTS_SCHEMA)

    def state_settings(self) -> dict[str, str]:
        cores = self.warehouse.spark.sparkContext.defaultParallelism
        return {
            "spark.sql.shuffle.partitions": str(self.state_partitions or cores),
            "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        }

    def open(self, inputs: StreamInputs) -> DataFrame:
        """Return sales above the threshold, emitting each only in the first micro-batch that contains it.

        ``dropDuplicates`` would send all duplicates of a row to one task, whereas an aggregation
        combines them before the shuffle. A micro-batch keeps its timestamp when Spark retries it.
        """
        alert_columns = ["transaction_id", "customer_id", "total_value"]
        sale_value = total_value(self.options.promotion.discount_unit)
        return (
            self._split_sales(inputs.sales_raw())
            .passed.withColumns(
                {"total_value": sale_value, "batch_time": current_timestamp()}
            )
            .filter(col("total_value") > self.threshold)
            .groupBy(*alert_columns)
            .agg((F.min("batch_time") == F.max("batch_time")).alias("is_first"))
            .filter("is_first")
            .select(*alert_columns)
        )

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        customers_df = self.warehouse.gold_customers.read().select(
            "customer_id", "customer_name", col("region").alias("customer_region")
        )
        with cached(batch_df):
            # Materialize the cache so the join strategy is chosen from accurate size statistics.
            batch_df.count()
            alerts_df = join_dimension(
                batch_df.select("*"),
                customers_df,
                "customer_id",
                spread_by="transaction_id",
            )
            self.notices.write_batch(batch_name, alerts_df)

    def result(self) -> DataFrame:
        return self.notices.read()


def _get_first_customer_loads(customers: DataFrame) -> DataFrame:
    return customers.groupBy("customer_id").agg(
        F.min("known_since").alias("known_since")
    )


def _get_earliest_sale_times(sales: DataFrame) -> DataFrame:
    min_timestamps = [F.min(name).alias(name) for name in ("held_since", "released_at")]
    return sales.groupBy("transaction_id", "customer_id").agg(*min_timestamps)


def _is_loaded_before_customer() -> Column:
    return isnull("released_at") | (col("held_since") < col("released_at"))


class OrphanSalesTracker(StreamJob):
    """Tracks sales loaded before their customer record, and when that record arrived.

    A stream-stream join could never evict state, because a customer can arrive arbitrarily late.
    However, a customer's first load time can only decrease, so a matched sale never becomes an orphan.
    Only orphaned sales and one row per customer need to be stored. Each micro-batch looks up only
    its own customers in those tables and upserts only the rows it changes.
    """

    name = "orphan_release"

    def __init__(self, warehouse: Warehouse, options: RefreshOptions = DEFAULT_OPTIONS):
        super().__init__(warehouse, options)
        self.known = MergeOnReadTable(
            self.folder / "customers",
            KNOWN_CUSTOMERS_SCHEMA,
            fold=_get_first_customer_loads,
        )
        self.held = MergeOnReadTable(
            self.folder / "held", HELD_SALES_SCHEMA, fold=_get_earliest_sale_times
        )

    def open(self, inputs: StreamInputs) -> DataFrame:
        """Union valid sales with usable customer records, which have a null ``transaction_id``."""
        valid_df = self._split_sales(inputs.sales_raw()).passed
        sales_df = valid_df.select("transaction_id", "customer_id", "insert_date")
        customer_id = normalize_customer_id(col("customer_id")).alias("customer_id")
        customers_df = (
            inputs.customers_raw().select(customer_id, "insert_date").dropna()
        )
        return sales_df.unionByName(customers_df, allowMissingColumns=True)

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        join_key = "customer_id"
        is_sale = isnotnull("transaction_id")
        spread_by = struct("transaction_id", spark_partition_id())
        with Scratch(batch_df.sparkSession, "arrivals") as scratch:
            incoming_df = scratch.store(
                batch_df.groupBy("transaction_id", join_key).agg(
                    F.min("insert_date").alias("held_since")
                )
            )
            customers_df = (
                incoming_df.filter(~is_sale)
                .drop("transaction_id")
                .toDF(join_key, "known_since")
            )
            known_df = prefilter_for_join(
                self.known.read_unfolded(), incoming_df, join_key
            ).union(customers_df)
            first_loads_df = scratch.store(
                _get_first_customer_loads(known_df).toDF(join_key, "released_at")
            )
            new_sales_df = join_dimension(
                incoming_df.filter(is_sale),
                first_loads_df,
                join_key,
                spread_by=spread_by,
            )

            orphans_df = prefilter_for_join(
                self.held.read_unfolded(), customers_df, join_key
            )
            released_df = (
                join_dimension(
                    orphans_df, customers_df, join_key, spread_by=spread_by, how="inner"
                )
                .filter(
                    isnull("released_at") | (col("known_since") < col("released_at"))
                )
                .drop("released_at")
                .withColumnRenamed("known_since", "released_at")
            )
            self.held.upsert_batch(
                batch_name,
                new_sales_df.filter(_is_loaded_before_customer()).unionByName(
                    released_df
                ),
            )
            self.known.upsert_batch(batch_name, customers_df)

    def result(self) -> DataFrame:
        return self.held.read().filter(_is_loaded_before_customer())
