"""Audit column helpers. The run time is always passed in so that reruns are deterministic."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from starmart import schemas
from starmart.functions.dates import timestamp_literal
from starmart.operators.merge import latest_per_key


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime. This is the warehouse's only time source."""
    return datetime.now(UTC).replace(tzinfo=None)


def add_audit_timestamp(
    df: DataFrame, run_time: datetime, column: str = "update_date"
) -> DataFrame:
    """Set an audit column to the run time."""
    return df.withColumn(column, timestamp_literal(run_time))


def incremental_scan(
    raw: DataFrame, after: datetime | None = None, before: datetime | None = None
) -> DataFrame:
    """Return rows loaded strictly between ``after`` and ``before``, regardless of event time."""
    if after is not None:
        raw = raw.filter(col("insert_date") > timestamp_literal(after))
    if before is not None:
        raw = raw.filter(col("insert_date") < timestamp_literal(before))
    return raw


def get_latest_records(df: DataFrame, *keys: str, **aggregates: Column) -> DataFrame:
    """Return the row with the latest ``insert_date`` for each key.

    Ties are broken by latest source file and position, if available, then by greatest values.
    """
    arrival_columns = [name for name in schemas.ARRIVAL_ORDER if name in df.columns]
    return latest_per_key(df, keys, ["insert_date", *arrival_columns], **aggregates)
