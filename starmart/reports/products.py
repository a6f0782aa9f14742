"""Product performance reports by region and time period."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    desc,
    isnotnull,
    lag,
    lead,
    posexplode,
    when,
    year,
)

from starmart.functions.dates import month_sequence, month_label, month_start
from starmart.functions.money import sum_amounts, coalesce_zero
from starmart.operators.ordering import top_k_per_group
from starmart.reports.standard import TOP_PRODUCTS


def top_products_per_slice(
    facts: DataFrame, products: DataFrame, k: int = TOP_PRODUCTS
) -> DataFrame:
    """Return the top ``k`` products by revenue for each region and month."""
    revenue = (
        facts.filter(isnotnull("total_value"))
        .groupBy(
            "region", month_start("transaction_datetime").alias("month"), "product_id"
        )
        .agg(sum_amounts("total_value").alias("total_revenue"))
        .join(products.select("product_id", "product_name"), "product_id")
    )
    order_by = [desc("total_revenue"), "product_id"]
    return top_k_per_group(revenue, ["region", "month"], k, order_by).select(
        "region",
        month_label("month").alias("sales_month"),
        "row_no",
        "product_id",
        "product_name",
        "total_revenue",
    )


def product_ytd_comparison(facts: DataFrame) -> DataFrame:
    """Compute monthly and year-to-date revenue per product, with year-over-year YTD growth.

    Each product has a row for every month from its first sale to the latest sale of any product.
    """
    product_window = Window.partitionBy("product_id").orderBy("month")
    ytd_window = Window.partitionBy("product_id", year("month")).orderBy("month")
    latest_month = facts.agg(F.max(month_start("transaction_datetime"))).scalar()
    gap_end_month = coalesce(
        add_months(lead("month").over(product_window), -1), latest_month
    )
    ytd_change = (col("sales_ytd") - col("prior_ytd")).cast("double")
    return (
        facts.groupBy("product_id", month_start("transaction_datetime").alias("month"))
        .agg(F.sum("total_value").alias("sales"))
        # Fill gaps by expanding each month with sales to include the empty months after it.
        .withColumn("months", month_sequence(col("month"), gap_end_month))
        .select(
            "product_id", "sales", posexplode("months").alias("months_later", "month")
        )
        .withColumn(
            "monthly_sales", coalesce_zero(when(col("months_later") == 0, col("sales")))
        )
        .withColumn("sales_ytd", coalesce_zero(F.sum("monthly_sales").over(ytd_window)))
        .withColumn("prior_ytd", lag("sales_ytd", 12).over(product_window))
        .select(
            "product_id",
            month_label("month").alias("sales_month"),
            "monthly_sales",
            "sales_ytd",
            "prior_ytd",
            when(col("prior_ytd") > 0, ytd_change / col("prior_ytd")).alias("growth"),
        )
    )
