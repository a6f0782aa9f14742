"""Streaming jobs run by replaying a snapshot in several batches, stopping after each batch."""

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.refresh import RefreshOptions
from starmart.plans.sales_load import SalesOptions
from starmart.queries.sandbox import RUN_TIME, create_sandbox
from starmart.streaming.alerts import HighValueAlerts, OrphanSalesTracker
from starmart.streaming.loads import CustomerUpsert, SalesIngest, SalesUpsert
from starmart.streaming.replay import ReplayInputs
from starmart.streaming.totals import IncrementalRevenue, QualityCounters


def stream_sales_ingest(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Stream each sales file into the raw table exactly once and return the table."""
    job = SalesIngest(
        create_sandbox(spark, snapshot_dir),
        RefreshOptions(SalesOptions(stamp_arrival=True)),
    )
    return ReplayInputs(spark, snapshot_dir).run(job)


def stream_customer_upsert(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Upsert the stream of customer files and return silver customers."""
    job = CustomerUpsert(create_sandbox(spark, snapshot_dir))
    return ReplayInputs(spark, snapshot_dir).run(job)


def stream_sales_upsert(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Upsert the raw sales stream, including late corrections, and return silver sales."""
    job = SalesUpsert(create_sandbox(spark, snapshot_dir), run_time=RUN_TIME)
    return ReplayInputs(spark, snapshot_dir).run(job)


def stream_corrected_revenue(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return revenue by month and region, updated incrementally as sales are corrected."""
    job = IncrementalRevenue(create_sandbox(spark, snapshot_dir))
    return ReplayInputs(spark, snapshot_dir).run(job)


def stream_dq_counters(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count valid rows and rule failures per load day in the raw sales stream."""
    job = QualityCounters(create_sandbox(spark, snapshot_dir))
    return ReplayInputs(spark, snapshot_dir).run(job)


def stream_high_value_sales(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return one alert per high-value sale in the raw stream, deduplicating resent sales."""
    job = HighValueAlerts(create_sandbox(spark, snapshot_dir, "gold_customers"))
    return ReplayInputs(spark, snapshot_dir).run(job)


def stream_orphan_release(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return sales that arrived before their customer record, and when each was released."""
    job = OrphanSalesTracker(create_sandbox(spark, snapshot_dir))
    return ReplayInputs(spark, snapshot_dir).run(job)
