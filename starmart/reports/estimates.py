"""Approximate aggregations that use fixed-size sketches to avoid large shuffles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    xxhash64,
)

from starmart.functions.dates import month_label, month_start
from starmart.reports.star import join_products

# 2 ** 14 registers give a standard error of 0.8 percent.
BUYER_SKETCH_BITS = 14
# The relative rank error within each group is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_buyer_sketches(facts: DataFrame) -> DataFrame:
    """Count transactions and build a HyperLogLog ``sketch`` of buyers per region and month."""
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("customer_id"), BUYER_SKETCH_BITS)
    return (
        facts.groupBy(
            "region", month_start("transaction_datetime").alias("sales_month")
        )
        .agg(count("*").alias("transactions"), sketch.alias("sketch"))
        .withColumn("sales_month", month_label("sales_month"))
    )


def active_customers(buyer_sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers over a region and month cube of ``build_buyer_sketches`` output."""
    return (
        buyer_sketches.cube("region", "sales_month")
        .agg(
            (grouping("region") == 0).alias("by_region"),
            (grouping("sales_month") == 0).alias("by_month"),
            F.sum("transactions").alias("transactions"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
        )
        .select(
            "by_region", "by_month", "region", "sales_month", "transactions", "buyers"
        )
    )


def value_percentiles(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of transaction value per category."""
    estimates = percentile_approx(
        "total_value", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        join_products(facts.filter(isnotnull("total_value")), products, "category")
        .groupBy("category")
        .agg(
            count("*").alias("transactions"),
            *[estimates[index].alias(name) for index, name in enumerate(PERCENTILES)],
        )
    )
