"""Star schema joins. Facts without a matching dimension row are dropped."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starmart.operators.joins import join_dimension


def join_products(facts: DataFrame, products: DataFrame, *attributes: str) -> DataFrame:
    """Join the given product attributes onto the facts."""
    dimension = products.select("product_id", *attributes)
    return join_dimension(
        facts, dimension, "product_id", spread_by="transaction_id", how="inner"
    )


def join_customers(
    facts: DataFrame, customers: DataFrame, *attributes: str
) -> DataFrame:
    """Join ``customer_region`` and the given customer attributes onto the facts."""
    customer_region = col("region").alias("customer_region")
    dimension = customers.select("customer_id", customer_region, *attributes)
    return join_dimension(
        facts, dimension, "customer_id", spread_by="transaction_id", how="inner"
    )


def join_star(facts: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Denormalize the star schema, keeping transaction and customer regions in separate columns."""
    facts_with_customers = join_customers(
        facts, customers, "customer_name", "join_date", "loyalty_points"
    )
    return join_products(
        facts_with_customers, products, "product_name", "category"
    ).select(
        "transaction_id",
        "transaction_datetime",
        "region",
        "customer_id",
        "customer_name",
        "customer_region",
        "join_date",
        "loyalty_points",
        "product_id",
        "product_name",
        "category",
        "quantity",
        "price",
        "discount",
        "total_value",
    )
