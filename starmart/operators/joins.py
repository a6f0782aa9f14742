"""Skew-resistant joins and group aggregates that avoid sending a hot key to a single task."""

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    create_map,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    try_element_at,
    xxhash64,
)

from starmart.operators.frequent import MIN_SHARE, frequent_values
from starmart.runtime import get_shuffle_partitions

# A hot key is split into salt buckets of about a quarter of an average shuffle partition.
SALT_BUCKETS_PER_PARTITION = 4
# Maximum Bloom filter size in 64-bit words, and the number of keys that size supports.
BLOOM_FILTER_WORDS = 1 << 20
BLOOM_FILTER_MAX_KEYS = 10_000_000


def _estimated_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def broadcast_limit(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within ``broadcast_limit``."""
    return _estimated_bytes(df) <= broadcast_limit(df.sparkSession)


def _bloom_filter(df: DataFrame, key: str) -> tuple[DataFrame, Column]:
    """Build a bounded Bloom filter and its join condition. Each key sets three bits of one word."""
    word_index = pmod(xxhash64(key), lit(BLOOM_FILTER_WORDS))
    positions = [
        shiftright(xxhash64(key), shift).bitwiseAND(63) for shift in (32, 40, 48)
    ]
    bits = [
        call_function("shiftleft", lit(1).cast("long"), p.cast("int"))
        for p in positions
    ]
    mask = reduce(Column.bitwiseOR, bits)
    bloom_df = df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    return bloom_df, (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )


def split_join_candidates(
    df: DataFrame, other: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``other`` and rows that cannot.

    The split is exact if ``other`` can be broadcast. Otherwise a Bloom filter is used, so the
    candidates include false positives, which become common above ``BLOOM_FILTER_MAX_KEYS`` keys.
    """
    keys = other.select(key)
    key_filter, on = (keys, key) if fits_broadcast(other) else _bloom_filter(keys, key)
    candidates, unmatched = (
        df.join(broadcast(key_filter), on, how) for how in ("semi", "anti")
    )
    return candidates.select(*df.columns), unmatched.select(*df.columns)


def prefilter_for_join(large_df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Drop rows of ``large_df`` that cannot match ``other``, without shuffling ``large_df``.

    This avoids shuffling a whole table to look up a few rows. The filter is exact if ``other`` can
    be broadcast. Otherwise a Bloom filter, which allows false positives, is used as long as
    ``other`` is small relative to ``large_df``.
    """
    if fits_broadcast(large_df):
        return large_df
    if fits_broadcast(other):
        return large_df.join(broadcast(other.select(key)), key, "left_semi")
    if 2 * _estimated_bytes(other.select(key)) < _estimated_bytes(large_df.select(key)):
        return split_join_candidates(large_df, other, key)[0]
    return large_df


def anti_join(df: DataFrame, small_df: DataFrame, key: str) -> DataFrame:
    """Anti join ``df`` to ``small_df``, shuffling only the rows of ``df`` that may match."""
    if fits_broadcast(small_df):
        return df.join(small_df, key, "anti").select(*df.columns)
    candidates, unmatched = split_join_candidates(df, small_df, key)
    return unmatched.unionByName(candidates.join(small_df, key, "anti"))


def _total_salt_buckets(df: DataFrame) -> int:
    return SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)


def _estimate_hot_key_salt_buckets(df: DataFrame, key_hash: Column) -> dict[int, int]:
    """Map each hot key's hash to its salt bucket count, in at most ``1 / MIN_SHARE`` entries."""
    buckets = _total_salt_buckets(df)
    hot_keys = frequent_values(df, lit("all"), key_hash, max(1 / buckets, MIN_SHARE))
    return {
        row.value: math.ceil(buckets * row.estimated_rows / row.group_rows)
        for row in hot_keys.collect()
    }


def join_dimension(
    df: DataFrame,
    dimension: DataFrame,
    key: str,
    *,
    spread_by: Column | str,
    how: str = "left",
) -> DataFrame:
    """Left or inner join ``df`` to a ``dimension`` that has one row per ``key``.

    A side within the broadcast threshold is broadcast. Otherwise one scan of the key column of
    ``df`` finds the hot keys, including null. Their rows are salted by the hash of ``spread_by``,
    and only their dimension rows are replicated. If scanned rows may be exact duplicates, no
    column distinguishes them, so pass ``spark_partition_id()`` as ``spread_by``.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"A lookup is a left or inner join, not {how!r}")
    if fits_broadcast(dimension):
        return df.join(broadcast(dimension), key, how)
    if fits_broadcast(df):
        return df.join(prefilter_for_join(dimension, df, key), key, how)

    key_hash = xxhash64(key)
    hot_keys = _estimate_hot_key_salt_buckets(df, key_hash)
    if not hot_keys:
        return df.join(dimension, key, how)

    bucket_map = create_map(
        *[lit(n).cast("long") for pair in hot_keys.items() for n in pair]
    )
    num_buckets = coalesce(try_element_at(bucket_map, key_hash), lit(1))
    # Make the name longer than any column name in df to avoid a collision.
    salt_col = "_salt" + "_" * max(map(len, df.columns))
    salted = df.withColumn(salt_col, pmod(xxhash64(spread_by), num_buckets))
    replicated = dimension.withColumn(
        salt_col, explode(sequence(lit(0), num_buckets - 1))
    )
    return salted.join(replicated, [key, salt_col], how).drop(salt_col)


def with_group_aggregate(
    df: DataFrame,
    key: str,
    output_col: str,
    agg_func: Callable[[Column], Column],
    value: Column,
    *,
    spread_by: str,
) -> DataFrame:
    """Add ``agg_func(value)`` over all rows with the same non-null ``key`` as ``output_col``.

    Equivalent to a window over the key, but each group is pre-aggregated per salt bucket and the
    final result is joined back to each bucket. ``agg_func`` must be able to merge its own partial
    results, as sum, min and max can.
    """
    salted = df.withColumn(
        "_salt", pmod(xxhash64(spread_by), lit(_total_salt_buckets(df)))
    )
    aggregated = (
        salted.groupBy(key, "_salt")
        .agg(agg_func(value).alias(output_col))
        .withColumn(output_col, agg_func(col(output_col)).over(Window.partitionBy(key)))
    )
    return salted.join(aggregated, [key, "_salt"]).drop("_salt")
