"""Frequent values from fixed-size sketches, without shuffling the values themselves."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    lit,
    pmod,
    spark_partition_id,
)

# A sketch that tracks this many values has an error below 0.04 percent of its row count.
TRACKED_VALUES = 10_000
MIN_SHARE = 0.001
# Per-task sketches are first merged into this many buckets, so no single task receives them all.
MERGE_BUCKETS = 64


def frequent_values(
    df: DataFrame, group: Column, value: Column, min_share: float
) -> DataFrame:
    """Return the values estimated to account for at least ``min_share`` of their group's rows.

    The result has columns ``group``, ``value``, ``estimated_rows`` and ``group_rows``, and at most
    ``1 / min_share`` rows per group. Null counts as a value.
    """
    if not MIN_SHARE <= min_share <= 1:
        raise ValueError(
            f"min_share must be between {MIN_SHARE} and 1, not {min_share}"
        )
    max_values = math.ceil(1 / min_share)
    merge_bucket = pmod(spark_partition_id(), lit(MERGE_BUCKETS))
    combined_sketch = f"approx_top_k_combine(sketch, {TRACKED_VALUES})"
    return (
        df.select(
            group.alias("group"), value.alias("value"), merge_bucket.alias("lane")
        )
        .groupBy("group", "lane")
        .agg(
            expr(f"approx_top_k_accumulate(value, {TRACKED_VALUES})").alias("sketch"),
            count("*").alias("lane_rows"),
        )
        .groupBy("group")
        .agg(
            expr(f"approx_top_k_estimate({combined_sketch}, {max_values})").alias(
                "leaders"
            ),
            F.sum("lane_rows").alias("group_rows"),
        )
        .select(
            "group", inline("leaders").alias("value", "estimated_rows"), "group_rows"
        )
        .filter(col("estimated_rows") >= col("group_rows") * min_share)
    )
