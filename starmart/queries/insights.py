"""Customer analytics, product analytics and ML queries over a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from starmart.layers import customers as customer_layer
from starmart.models import discounts, forecast, lapse, recommendations, segments
from starmart.reports import baskets, customers, products
from starmart.sources.snapshot import read_table, read_tables
from starmart.sources.warehouse import GOLD_TABLES

FACTS, CUSTOMERS, PRODUCTS = GOLD_TABLES


def customer_history(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return every version of each raw customer with its validity period (SCD Type 2)."""
    return customer_layer.customer_history(
        read_table(spark, snapshot_dir, "customers_raw")
    )


def customer_identity_groups(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Map each customer ID to its identity group, linking IDs by shared email addresses."""
    return customers.customer_identity_groups(
        read_table(spark, snapshot_dir, "customers_raw")
    )


def customer_revenue_summary(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """One line per customer with loyalty points, purchases, revenue and main category."""
    return customers.customer_revenue_summary(
        *read_tables(spark, snapshot_dir, *GOLD_TABLES)
    )


def customer_revenue_concentration(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Rank all buyers by revenue and compute their cumulative share of the total."""
    return customers.customer_revenue_concentration(
        read_table(spark, snapshot_dir, FACTS)
    )


def cohort_retention(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return active customers and revenue for each monthly signup cohort in each later month."""
    return customers.cohort_retention(
        *read_tables(spark, snapshot_dir, FACTS, CUSTOMERS)
    )


def sales_by_historic_region(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compare revenue by the buyer's region at the time of sale with revenue by current region."""
    tables = read_tables(spark, snapshot_dir, FACTS, CUSTOMERS, "customers_raw")
    return customers.sales_by_historic_region(*tables)


def product_ytd_comparison(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compare each product's monthly and year-to-date revenue with the prior year."""
    return products.product_ytd_comparison(read_table(spark, snapshot_dir, FACTS))


def product_pairs(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return pairs of products bought together, with their lift."""
    return baskets.product_pairs(read_table(spark, snapshot_dir, FACTS))


def discount_response(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Estimate how the quantity sold varies with the discount for each product."""
    return discounts.discount_response(read_table(spark, snapshot_dir, FACTS))


def customer_segments(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.customer_segments(read_table(spark, snapshot_dir, FACTS))


def customer_lapse_risk(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Predict each buyer's churn risk over the last 90 days, training on earlier data."""
    return lapse.customer_lapse_risk(read_table(spark, snapshot_dir, FACTS))


def revenue_forecast(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Forecast daily revenue per category for the last four weeks, training on earlier data."""
    return forecast.revenue_forecast(*read_tables(spark, snapshot_dir, FACTS, PRODUCTS))


def product_recommendations(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Recommend five new products per buyer, training on purchases before the last 90 days."""
    return recommendations.product_recommendations(
        read_table(spark, snapshot_dir, FACTS)
    )
