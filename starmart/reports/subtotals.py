"""Precomputed subtotals that support drill-down and cross-filtering without scanning the facts.

Facts are aggregated once at the finest grain, and only that small result is rolled up.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    explode,
    grouping_id,
    lit,
    struct,
    trunc,
    when,
)

from starmart.functions.dates import to_day, month_label, month_start
from starmart.functions.measures import (
    HIGH_VALUE_THRESHOLD,
    additive_measures,
    sum_counts,
    sales_measures,
)
from starmart.reports.star import join_products

PRODUCT_LEVELS = ("region", "category", "product_id")


def _rollup_depth(levels: Sequence[str]) -> Column:
    return len(levels) - bit_count(grouping_id())


def drill_down(
    facts: DataFrame, *levels: str, threshold: int = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Roll up sales measures over ``levels``, with the grand total at ``depth`` 0."""
    return (
        facts.groupBy(*levels)
        .agg(*additive_measures(threshold))
        .rollup(*levels)
        .agg(
            _rollup_depth(levels).alias("depth"),
            struct(*sales_measures()).alias("measures"),
        )
        .select("depth", *levels, "measures.*")
    )


def drill_down_products(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Compute subtotals by transaction region, then category, then product."""
    facts_with_category = join_products(facts, products, "category")
    return drill_down(facts_with_category, *PRODUCT_LEVELS)


def _measures_with_buyers(
    facts: DataFrame,
    grain_cols: Sequence[str],
    grouping_sets: Column,
    total_of_nothing: bool = False,
) -> DataFrame:
    """Compute sales measures and exact distinct ``buyers`` for each grouping set.

    Distinct counts are not additive, so buyers are deduplicated on customer and ``grain_cols``,
    which also limits the rows for high-volume customers. Repartitioning by customer before the
    explode avoids shuffling the exploded rows. With ``total_of_nothing``, the first of
    ``grouping_sets`` (the grand total) gets a row even if ``facts`` is empty.
    """
    group_key = explode(grouping_sets).alias("group")
    partial_aggregates = (
        facts.groupBy(*grain_cols).agg(*additive_measures()).select("*", group_key)
    )
    buyer_counts = (
        facts.select("customer_id", *grain_cols)
        .distinct()
        .repartition("customer_id")
        .select("customer_id", group_key)
        .distinct()
        .groupBy("group")
        .agg(count("*").alias("buyers"))
    )
    if total_of_nothing:
        null_cols = [
            lit(None).cast(facts.schema[name].dataType).alias(name)
            for name in grain_cols
        ]
        placeholder_row = facts.sparkSession.range(0, 1, 1, 1).select(*null_cols)
        buyer_counts = buyer_counts.union(
            placeholder_row.select(grouping_sets[0], lit(0))
        )
    return (
        partial_aggregates.unionByName(buyer_counts, allowMissingColumns=True)
        .groupBy("group")
        .agg(
            struct(*sales_measures(), sum_counts("buyers").alias("buyers")).alias(
                "measures"
            )
        )
        .select("group.*", "measures.*")
    )


def drill_down_buyers(facts: DataFrame, *levels: str) -> DataFrame:
    """Roll up like ``drill_down``, with exact buyer counts and a grand total even on empty input."""
    grouping_sets = [
        struct(
            lit(depth).alias("depth"),
            *[
                when(lit(name in levels[:depth]), col(name)).alias(name)
                for name in levels
            ],
        )
        for depth in range(len(levels) + 1)
    ]
    return _measures_with_buyers(
        facts, levels, array(*grouping_sets), total_of_nothing=True
    )


def drill_down_time(facts: DataFrame, total_of_nothing: bool = False) -> DataFrame:
    """Compute subtotals and exact buyer counts overall and by year, quarter, month and day."""
    period_starts = [
        lit(None).cast("date"),
        *[trunc("day", unit) for unit in ("year", "quarter", "month")],
        col("day"),
    ]
    grouping_sets = [
        struct(lit(depth).alias("depth"), start.alias("period_start"))
        for depth, start in enumerate(period_starts)
    ]
    facts_with_day = facts.withColumn("day", to_day("transaction_datetime"))
    return _measures_with_buyers(
        facts_with_day, ["day"], array(*grouping_sets), total_of_nothing
    )


def cross_filter_cube(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Compute subtotals and exact buyer counts over a cube of region, category and month.

    ``by_region``, ``by_category`` and ``by_month`` distinguish rolled-up dimensions from real nulls.
    """
    dimensions = ["region", "category", "month"]
    grouping_sets = [
        struct(
            *[lit(name in group_cols).alias(f"by_{name}") for name in dimensions],
            *[
                when(lit(name in group_cols), col(name)).alias(name)
                for name in dimensions
            ],
        )
        for size in range(len(dimensions) + 1)
        for group_cols in itertools.combinations(dimensions, size)
    ]
    enriched_facts = join_products(facts, products, "category").withColumn(
        "month", month_start("transaction_datetime")
    )
    cube = _measures_with_buyers(enriched_facts, dimensions, array(*grouping_sets))
    return cube.withColumn("month", month_label("month")).withColumnRenamed(
        "month", "sales_month"
    )
