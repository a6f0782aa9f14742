"""SCD Type 2 version history built from a series of observed states."""

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    lag,
    last,
    lead,
    row_number,
    struct,
    when,
)

from starmart.functions.dates import to_micros
from starmart.runtime import get_shuffle_partitions


def _with_time_buckets(states: DataFrame) -> DataFrame:
    """Assign each row a time quantile bucket, ``era``, with one bucket per shuffle partition."""
    buckets = get_shuffle_partitions(states.sparkSession)
    df = states.withColumn("micros", to_micros(col("valid_from")))
    quantiles = df.approxQuantile(
        "micros", [n / buckets for n in range(buckets)], 0.25 / buckets
    )
    splits = sorted({-math.inf, 0.0, *quantiles, math.inf})
    bucketizer = Bucketizer(splits=splits, inputCol="micros", outputCol="era")
    return bucketizer.transform(df).select(*states.columns, col("era").cast("int"))


def _collapse_repeats_in_buckets(states: DataFrame, key: str) -> DataFrame:
    """Drop consecutive duplicate states per key and time bucket, and number the remaining rows."""
    bucket_window = Window.partitionBy(key, "era").orderBy("valid_from")
    full_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        states.withColumn("previous", lag("state").over(bucket_window))
        .filter(~col("state").eqNullSafe(col("previous")))
        .select(
            *states.columns,
            row_number().over(bucket_window).alias("run_no"),
            lead("valid_from").over(bucket_window).alias("next_in_era"),
            count("*").over(full_window).alias("runs"),
            last("state").over(full_window).alias("closing"),
        )
    )


def _compute_bucket_boundaries(runs: DataFrame, key: str) -> DataFrame:
    """Return one row per key and time bucket for linking versions across buckets.

    Each row holds whether the bucket continues the previous version, its version number offset,
    and the start of the first version in a later bucket.
    """
    key_window = Window.partitionBy(key).orderBy("era")
    later_buckets = Window.partitionBy(key).orderBy(desc("era"))
    later_buckets = later_buckets.rowsBetween(Window.unboundedPreceding, -1)
    continues_version = col("continues")
    new_version_count = col("runs") - continues_version.cast("int")
    first_start = when(continues_version, col("next_in_era")).otherwise(
        col("valid_from")
    )
    return (
        runs.filter(col("run_no") == 1)
        .withColumn(
            "continues", col("state").eqNullSafe(lag("closing").over(key_window))
        )
        .select(
            key,
            "era",
            "continues",
            (F.sum(new_version_count).over(key_window) - col("runs")).alias("offset"),
            F.min(first_start).over(later_buckets).alias("next_after_era"),
        )
    )


def version_history(observations: DataFrame, key: str, time: str) -> DataFrame:
    """Return one row per validity period in which a key's other columns were unchanged.

    ``observations`` must have one row per non-null key and time. ``version_no`` starts at 1;
    ``valid_to`` is exclusive, and null for the current version. Each key's time buckets are
    processed in parallel and then combined using one summary row per bucket, so even a burst of
    changes to one key is distributed across tasks.
    """
    value_cols = [name for name in observations.columns if name not in (key, time)]
    state = struct(*value_cols).alias("state")
    states = _with_time_buckets(
        observations.select(key, col(time).alias("valid_from"), state)
    )
    # Filter null join keys up front so both sides of the join reuse one scan and one shuffle.
    runs = _collapse_repeats_in_buckets(
        states.filter(isnotnull(key) & isnotnull("era")), key
    )
    return (
        runs.join(_compute_bucket_boundaries(runs, key), [key, "era"])
        .filter(~(col("continues") & (col("run_no") == 1)))
        .select(
            key,
            (col("offset") + col("run_no")).cast("int").alias("version_no"),
            "state.*",
            "valid_from",
            coalesce("next_in_era", "next_after_era").alias("valid_to"),
        )
    )
