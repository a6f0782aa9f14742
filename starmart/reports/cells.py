"""Single-pass fact table aggregates that feed every standard report and dashboard visual."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, grouping, struct

from starmart.functions.dates import month_start
from starmart.functions.measures import (
    additive_measures,
    partial_discount_aggregates,
    sales_measures,
)
from starmart.reports import standard


def build_sales_aggregates(
    facts: DataFrame,
    *extra_keys: str,
    product_keys: Sequence[str] = ("region", "product_id")
) -> DataFrame:
    """Aggregate additive measures by region and ``month``, and separately by ``product_keys``.

    The ``by_product`` column flags the second grouping set. Products are not grouped by month:
    no report needs that grain, and it would produce nearly as many rows as the fact table.
    """
    grouping_sets = [["region", "month", *extra_keys], [*product_keys, *extra_keys]]
    return (
        facts.withColumn("month", month_start("transaction_datetime"))
        .groupingSets(grouping_sets, "region", "month", "product_id", *extra_keys)
        .agg(
            (grouping("month") == 1).alias("by_product"),
            *additive_measures(),
            *partial_discount_aggregates()
        )
    )


def aggregates_as_sales(aggregates: DataFrame) -> DataFrame:
    """Map each aggregate row to fact table columns, for reports that only sum revenue."""
    return aggregates.select(
        struct("region", "month", "product_id").alias("transaction_id"),
        "region",
        "product_id",
        col("month").alias("transaction_datetime"),
        col("total_sales").alias("total_value"),
    )


def standard_reports(
    aggregates: DataFrame, products: DataFrame
) -> dict[str, DataFrame]:
    """Return the five standard reports, keyed by name."""
    monthly = aggregates.filter(~col("by_product"))
    product_sales = aggregates_as_sales(aggregates.filter("by_product"))
    return {
        "sales_by_region_category": standard.sales_by_region_category(
            product_sales, products
        ),
        "top_products": standard.top_products(product_sales, products),
        "monthly_sales_trend": standard.monthly_sales_trend(
            aggregates_as_sales(monthly)
        ),
        "avg_discount_by_region": standard.mean_discounts(monthly),
        "high_value_transactions": monthly.agg(*sales_measures()).select(
            "high_value_transactions", "high_value_sales"
        ),
    }
