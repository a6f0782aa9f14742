"""Standard reports and their recomputed counterparts over a snapshot's gold tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starmart.operators.stacking import union_with_label
from starmart.plans.publish import publish, publish_report_pack
from starmart.queries.sandbox import create_output_folder, create_sandbox
from starmart.reports import recomputed, standard
from starmart.reports.star import join_star
from starmart.sources.snapshot import read_table, read_tables
from starmart.sources.warehouse import GOLD_TABLES

FACTS, CUSTOMERS, PRODUCTS = GOLD_TABLES

# Maps each published report to its (label, sublabel, value) columns.
_PACK_COLUMNS = {
    "sales_by_region_category": ("region", "category", "total_sales"),
    "top_products": ("product_id", "product_name", "total_revenue"),
    "monthly_sales_trend": ("sales_month", None, "monthly_sales"),
    "avg_discount_by_region": ("region", None, "avg_discount_percentage"),
    "high_value_transactions": (None, None, "high_value_transactions"),
}


def sales_by_region_category(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return revenue by sales region and product category."""
    return standard.sales_by_region_category(
        *read_tables(spark, snapshot_dir, FACTS, PRODUCTS)
    )


def top_products(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the top five products by revenue."""
    return standard.top_products(*read_tables(spark, snapshot_dir, FACTS, PRODUCTS))


def monthly_sales_trend(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return revenue per calendar month."""
    return standard.monthly_sales_trend(read_table(spark, snapshot_dir, FACTS))


def avg_discount_by_region(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the average discount per sales region, in descending order."""
    return standard.avg_discount_by_region(read_table(spark, snapshot_dir, FACTS))


def high_value_transactions(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the count and revenue of sales whose stored value exceeds 1000."""
    return standard.high_value_transactions(read_table(spark, snapshot_dir, FACTS))


def sales_by_customer_region(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return recomputed revenue by customer region and product category."""
    return recomputed.sales_by_customer_region(
        *read_tables(spark, snapshot_dir, *GOLD_TABLES)
    )


def top_product_names(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the top five product names by recomputed revenue."""
    return recomputed.top_product_names(
        *read_tables(spark, snapshot_dir, FACTS, PRODUCTS)
    )


def monthly_sales_recomputed(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return recomputed revenue per calendar month."""
    return recomputed.monthly_sales_recomputed(
        *read_tables(spark, snapshot_dir, FACTS, PRODUCTS)
    )


def avg_discount_pct_by_customer_region(
    spark: SparkSession, snapshot_dir: str
) -> DataFrame:
    """Return the average discount percentage by customer region."""
    tables = read_tables(spark, snapshot_dir, FACTS, CUSTOMERS)
    return recomputed.avg_discount_pct_by_customer_region(*tables)


def high_value_recomputed(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count the sales whose exact recomputed value exceeds 1000."""
    return recomputed.high_value_recomputed(
        *read_tables(spark, snapshot_dir, FACTS, PRODUCTS)
    )


def report_pack(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Publish the five standard reports as tables and return their union in a common schema."""

    def col_or_null(column: str | None) -> Column:
        return col(column) if column else lit(None).cast("string")

    published = publish_report_pack(
        create_sandbox(spark, snapshot_dir, FACTS, PRODUCTS),
        create_output_folder(spark),
    )
    aligned_reports = {
        name: published[name].select(
            "row_no" if "row_no" in published[name].columns else lit(1).alias("row_no"),
            col_or_null(label).alias("label"),
            col_or_null(sublabel).alias("sublabel"),
            col(value).cast("double").alias("value"),
        )
        for name, (label, sublabel, value) in _PACK_COLUMNS.items()
    }
    return union_with_label("report", aligned_reports)


def star_extract(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Publish the star schema as one denormalised table for reporting tools."""
    denormalised = join_star(*read_tables(spark, snapshot_dir, *GOLD_TABLES))
    return publish(denormalised, create_output_folder(spark), "star_extract")
