"""Standard reports based on the stored ``total_value`` and the transaction region.

Strings are grouped without normalization. Nulls form their own group and sort as the largest value.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_first,
    isnotnull,
)

from starmart.functions.dates import month_label, month_start
from starmart.functions.measures import (
    HIGH_VALUE_THRESHOLD,
    partial_discount_aggregates,
    mean,
)
from starmart.functions.money import sum_amounts
from starmart.operators.ordering import ordered_report, top_k
from starmart.reports.star import join_products

TOP_PRODUCTS = 5


def sales_by_region_category(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate revenue by region and category, highest revenue first within each region."""
    report = (
        join_products(facts, products, "category")
        .groupBy("region", "category")
        .agg(sum_amounts("total_value").alias("total_sales"))
    )
    return ordered_report(
        report,
        asc_nulls_last("region"),
        desc_nulls_first("total_sales"),
        asc_nulls_last("category"),
    )


def refresh_report(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Compute transaction count, distinct buyers and revenue by region and category."""
    return (
        join_products(facts, products, "category")
        .groupBy("region", "category")
        .agg(
            count("*").alias("transactions"),
            count_distinct("customer_id").alias("buyers"),
            sum_amounts("total_value").alias("total_sales"),
        )
    )


def top_products(
    facts: DataFrame, products: DataFrame, k: int = TOP_PRODUCTS
) -> DataFrame:
    """Return the top ``k`` products by revenue, breaking ties by ascending product ID."""
    revenue = (
        facts.filter(isnotnull("total_value"))
        .groupBy("product_id")
        .agg(sum_amounts("total_value").alias("total_revenue"))
        .join(products, "product_id")
        .select("product_id", "product_name", "total_revenue")
    )
    return top_k(revenue, k, desc("total_revenue"), "product_id")


def monthly_sales_trend(facts: DataFrame) -> DataFrame:
    """Return revenue for each calendar month with sales, in chronological order."""
    monthly_sales = (
        facts.groupBy(month_start("transaction_datetime").alias("month"))
        .agg(sum_amounts("total_value").alias("monthly_sales"))
        .select(month_label("month").alias("sales_month"), "monthly_sales")
    )
    return ordered_report(monthly_sales, "sales_month")


def avg_discount_by_region(facts: DataFrame) -> DataFrame:
    """Return the unweighted mean discount per region, in the stored unit, highest first."""
    return mean_discounts(facts.groupBy("region").agg(*partial_discount_aggregates()))


def mean_discounts(partial_aggregates: DataFrame) -> DataFrame:
    """Build the ``avg_discount_by_region`` report from ``partial_discount_aggregates`` rows."""
    mean_hundredths = mean(F.sum("discount_hundredths"), F.sum("discounts"))
    region_means = partial_aggregates.groupBy("region").agg(
        mean_hundredths.alias("mean")
    )
    ordered = ordered_report(
        region_means, desc_nulls_first("mean"), asc_nulls_last("region")
    )
    return ordered.select(
        "region", (col("mean") / 100).alias("avg_discount_percentage"), "row_no"
    )


def high_value_transactions(
    facts: DataFrame, threshold: int = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Return the count and revenue of transactions with a value strictly above ``threshold``."""
    return facts.filter(col("total_value") > threshold).agg(
        count("*").alias("high_value_transactions"),
        sum_amounts("total_value").alias("high_value_sales"),
    )
