"""Variants of the standard reports that do not rely on the stored ``total_value``.

Revenue is recomputed from quantity, price and discount and is never rounded. Regions come from
the customer dimension.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc, isnotnull

from starmart.functions.dates import month_start
from starmart.functions.measures import HIGH_VALUE_THRESHOLD, mean
from starmart.functions.money import DiscountUnit, exact_net_amount
from starmart.operators.ordering import ordered_report, top_k
from starmart.reports.standard import TOP_PRODUCTS
from starmart.reports.star import join_customers, join_products


def sales_by_customer_region(
    facts: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    unit: DiscountUnit = DiscountUnit.FRACTION,
) -> DataFrame:
    """Aggregate revenue by customer region and product category."""
    report = (
        join_products(join_customers(facts, customers), products, "category")
        .groupBy(col("customer_region").alias("region"), "category")
        .agg(F.sum(exact_net_amount(unit)).alias("total_sales"))
    )
    return ordered_report(report, asc_nulls_last("region"), asc_nulls_last("category"))


def top_product_names(
    facts: DataFrame,
    products: DataFrame,
    k: int = TOP_PRODUCTS,
    unit: DiscountUnit = DiscountUnit.FRACTION,
) -> DataFrame:
    """Return the top ``k`` product names by revenue, combining products that share a name."""
    revenue = (
        facts.filter(isnotnull("discount"))
        .groupBy("product_id")
        .agg(F.sum(exact_net_amount(unit)).alias("revenue"))
        .join(products, "product_id")
        .groupBy("product_name")
        .agg(F.sum("revenue").alias("total_revenue"))
    )
    return top_k(revenue, k, desc("total_revenue"), "product_name")


def monthly_sales_recomputed(
    facts: DataFrame, products: DataFrame, unit: DiscountUnit = DiscountUnit.FRACTION
) -> DataFrame:
    """Aggregate revenue by month, keyed by the month's start timestamp."""
    return (
        join_products(facts, products)
        .groupBy(month_start("transaction_datetime").alias("month_start"))
        .agg(F.sum(exact_net_amount(unit)).alias("total_sales"))
        .withColumn("month_start", col("month_start").cast("timestamp_ntz"))
    )


def avg_discount_pct_by_customer_region(
    facts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute the unweighted mean discount percentage by customer region."""
    return (
        join_customers(facts, customers)
        .groupBy(col("customer_region").alias("region"))
        .agg(mean(F.sum("discount") * 100, count("discount")).alias("avg_discount_pct"))
    )


def high_value_recomputed(
    facts: DataFrame,
    products: DataFrame,
    threshold: int = HIGH_VALUE_THRESHOLD,
    unit: DiscountUnit = DiscountUnit.FRACTION,
) -> DataFrame:
    """Count transactions whose unrounded net amount is strictly greater than ``threshold``."""
    high_value_facts = facts.filter(exact_net_amount(unit) > threshold)
    return join_products(high_value_facts, products).agg(
        count("*").alias("high_value_transactions")
    )
