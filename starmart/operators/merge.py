"""Deduplication and upsert operators used by every load."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, isnull, struct, when

from starmart.operators.joins import prefilter_for_join


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``order`` values.

    The remaining columns break ties from left to right, so the result does not depend on row
    order. Nulls sort lowest. Using an aggregation instead of a window lets each task reduce a hot
    key to one row before the shuffle. ``aggregates`` are extra columns computed over all rows of
    the key.
    """
    other_cols = [name for name in rows.columns if name not in (*keys, *order)]
    return (
        rows.groupBy(*keys)
        .agg(
            F.max(struct(*order, *other_cols)).alias("_winner"),
            *[aggregate.alias(name) for name, aggregate in aggregates.items()],
        )
        .select(*keys, "_winner.*", *aggregates)
        .select(*rows.columns, *aggregates)
    )


def merge(
    target: DataFrame, source: DataFrame, key: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Upsert ``source`` into ``target``; ``key`` must be unique and non-null in both.

    A matched row retains the target's ``keep`` columns and takes all others from the source,
    including nulls. Unmatched rows from either side pass through, so nothing is deleted.
    """
    in_target = col(f"target.{key}").isNotNull()
    in_source = col(f"source.{key}").isNotNull()

    def merge_column(name: str) -> Column:
        use_source = ~in_target if name in keep else in_source
        return when(use_source, col(f"source.{name}")).otherwise(col(f"target.{name}"))

    return (
        target.alias("target")
        .join(
            source.alias("source"), col(f"target.{key}") == col(f"source.{key}"), "full"
        )
        .select(*[merge_column(name).alias(name) for name in target.columns])
    )


def change_set(
    target: DataFrame, source: DataFrame, key: str, compare_cols: Sequence[str]
) -> DataFrame:
    """Label each ``source`` row with the change that merging it into ``target`` would make.

    ``change_type`` is ``insert``, ``update`` or ``unchanged``. For an update, ``changed_columns``
    lists the ``compare_cols`` that differ, using null-safe equality.
    """
    existing = target.select(key, struct(*compare_cols).alias("_stored"))
    is_new = isnull("_stored")
    changed_cols = [
        when(~is_new & ~col(c).eqNullSafe(col("_stored")[c]), c) for c in compare_cols
    ]
    change_type = (
        when(is_new, "insert")
        .when(col("changed_columns") != "", "update")
        .otherwise("unchanged")
    )
    return (
        source.join(prefilter_for_join(existing, source, key), key, "left")
        .withColumn("changed_columns", concat_ws(",", *changed_cols))
        .select(*source.columns, change_type.alias("change_type"), "changed_columns")
    )
