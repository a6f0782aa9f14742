"""Health checks for a snapshot's feeds, loads and layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmart.layers import sales as sales_layer
from starmart.monitoring import batches, feeds, sales, tables
from starmart.operators.stacking import union_with_label
from starmart.plans.publish import publish
from starmart.queries.sandbox import create_output_folder
from starmart.runtime import spread
from starmart.sources.feeds import LOADED
from starmart.sources.snapshot import read_table, read_tables


def _read_feed_files(spark: SparkSession, snapshot_dir: str) -> list[DataFrame]:
    return list(
        map(spread, read_tables(spark, snapshot_dir, "sales_files", "customer_files"))
    )


def landing_file_audit(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Classify landed files as loaded, empty or malformed; also publish bad files separately."""
    output_dir = create_output_folder(spark)
    audit = publish(
        feeds.audit_feeds(*_read_feed_files(spark, snapshot_dir)),
        output_dir,
        "file_audit",
    )
    publish(audit.filter(col("status") != LOADED), output_dir, "bad_files")
    return audit


def feed_schema_drift(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """List the fields and JSON types in landed files, including fields that the loads ignore."""
    return feeds.schema_drift(*_read_feed_files(spark, snapshot_dir))


def load_metrics(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compute load metrics for each raw sales batch."""
    raw = read_table(spark, snapshot_dir, "sales_raw")
    return sales_layer.compute_load_metrics(raw, "insert_date").drop("last_insert_date")


def load_freshness(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compute the ingestion latency of raw sales per load day."""
    return batches.load_freshness(read_table(spark, snapshot_dir, "sales_raw"))


def dq_threshold_alerts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find sales batches whose reject rate is more than twice that of the previous seven."""
    return batches.reject_rate_alerts(read_table(spark, snapshot_dir, "sales_raw"))


def duplicate_batches(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find sales batches that duplicate a previously ingested batch."""
    return batches.duplicate_batches(read_table(spark, snapshot_dir, "sales_raw"))


def reject_resolution(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report whether the source later sent a valid version of each rejected sale."""
    return sales.reject_resolution(read_table(spark, snapshot_dir, "sales_raw"))


def revenue_revisions(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each month's revenue as of every month end."""
    return sales.revenue_revisions(read_table(spark, snapshot_dir, "sales_raw"))


def price_outliers(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find silver sales whose price deviates from the product's median by more than 10%."""
    return sales.price_outliers(read_table(spark, snapshot_dir, "silver_sales"))


def region_spellings(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """List non-canonical spellings of sales regions and the revenue reported under each."""
    return sales.region_spellings(read_table(spark, snapshot_dir, "gold_transactions"))


def raw_column_profile(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Profile nulls, blanks, cardinality and maximum length for each column of both raw tables."""
    profiles = {
        name: tables.column_profile(read_table(spark, snapshot_dir, name))
        for name in ("sales_raw", "customers_raw")
    }
    return union_with_label("table_name", profiles)


def layer_reconciliation(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Reconcile sales counts across raw, silver and gold, and count silver/gold mismatches."""
    layers = read_tables(
        spark, snapshot_dir, "sales_raw", "silver_sales", "gold_transactions"
    )
    return tables.layer_reconciliation(*layers)


def misattributed_sales(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find facts with customer or product corrections in silver, which promotions do not apply."""
    layers = read_tables(spark, snapshot_dir, "silver_sales", "gold_transactions")
    return sales.misattributed_sales(*layers)


def approx_frequent_keys(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find customer and product keys that appear in roughly 0.5% or more of raw sales."""
    return tables.frequent_keys(read_table(spark, snapshot_dir, "sales_raw"))
