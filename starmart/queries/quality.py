"""Cleaning rules and constraint checks applied to full snapshot tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import MapType

from starmart import schemas
from starmart.functions.money import DiscountUnit, total_value
from starmart.layers import customers, gold, sales
from starmart.layers.audit import add_audit_timestamp
from starmart.monitoring.feeds import compare_sale_date_formats
from starmart.monitoring.tables import cleaning_impact, gold_integrity, key_violations
from starmart.operators.rules import check_constraints, split_by_rules
from starmart.queries.sandbox import RUN_TIME
from starmart.runtime import spread
from starmart.sources.feeds import explode_records, parse_files
from starmart.sources.snapshot import read_table, read_tables
from starmart.sources.warehouse import GOLD_TABLES

# Allowed values for a customer's region.
CUSTOMER_REGIONS = (
    "VARNMARK",
    "SELVANE",
    "KESTMOOR",
    "LOWER OMBRY",
    "TARNWICK",
    "ØLVMERE",
    "QUILL ISLES",
)


def sales_validation(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return every raw sale, cleaned, with its data quality violations, if any."""
    return sales.validate_sales(read_table(spark, snapshot_dir, "sales_raw"))


def sales_quantity_repair(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Select raw sales with a negative quantity, flip the sign and validate them."""
    negative_sales = read_table(spark, snapshot_dir, "sales_raw").filter(
        col("quantity") < 0
    )
    upcast_sales = negative_sales.withColumn("quantity", col("quantity").cast("long"))
    return sales.validate_sales(sales.repair_quantity(upcast_sales))


def sale_date_parsing(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Parse each date string in the sales files both ways to flag ambiguous or invalid dates."""
    return compare_sale_date_formats(
        spread(read_table(spark, snapshot_dir, "sales_files"))
    )


def customer_cleaning(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return raw customer rows that have a valid ID, with all six fields normalised."""
    return customers.clean_customers(read_table(spark, snapshot_dir, "customers_raw"))


def customer_cleaning_impact(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count the raw values that cleaning keeps, modifies or discards for each customer field."""
    return cleaning_impact(read_table(spark, snapshot_dir, "customers_raw"))


def customer_quarantine(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the unmodified raw customer rows that fail silver validation, with the reasons."""
    return customers.validate_customers(
        read_table(spark, snapshot_dir, "customers_raw")
    ).failed


def customer_defaults(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return every record in the customer files, with defaults applied to missing fields."""
    files = spread(read_table(spark, snapshot_dir, "customer_files"))
    records = explode_records(parse_files(files, MapType(schemas.TEXT, schemas.TEXT)))
    with_defaults = customers.apply_defaults(
        records, ["customer_id", "region", "loyalty_points"]
    )
    return add_audit_timestamp(with_defaults, RUN_TIME)


def customer_extra_rules(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return raw customer rows that fail the optional email, loyalty points or region rules."""
    raw = read_table(spark, snapshot_dir, "customers_raw")
    return split_by_rules(raw, customers.strict_rules(CUSTOMER_REGIONS)).failed


def gold_constraint_check(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """List violations of the fact table's not-null, length and range constraints in silver."""
    silver = read_table(spark, snapshot_dir, "silver_sales")
    return check_constraints(silver, gold.fact_constraints(), "transaction_id")


def foreign_key_orphans(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find silver sales whose customer or product is missing from the gold dimensions."""
    tables = read_tables(
        spark, snapshot_dir, "silver_sales", "gold_customers", "gold_products"
    )
    return gold.check_foreign_keys(*tables).failed.select(
        "transaction_id",
        "customer_id",
        "product_id",
        "missing_customer",
        "missing_product",
    )


def sales_quarantine(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return silver sales that cannot be loaded into the current gold tables, with all reasons."""
    return gold.get_quarantined_sales(
        *read_tables(spark, snapshot_dir, "silver_sales", *GOLD_TABLES)
    )


def gold_integrity_check(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count the gold rows that violate each key, not-null, length and range constraint."""
    return gold_integrity(*read_tables(spark, snapshot_dir, *GOLD_TABLES))


def restored_integrity_check(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count the rows that violate each constraint in a star schema restored from files."""
    table_names = ("restored_transactions", "restored_customers", "restored_products")
    return gold_integrity(*read_tables(spark, snapshot_dir, *table_names))


def primary_key_check(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find null and duplicate keys in raw sales, raw customers and the products in silver."""
    tables = read_tables(
        spark, snapshot_dir, "sales_raw", "customers_raw", "silver_sales"
    )
    return key_violations(*tables)


def total_value_percent(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compute each silver sale's value, treating its discount as a fraction and as a percentage."""
    value_cols = [total_value(unit).alias(f"value_{unit}") for unit in DiscountUnit]
    return read_table(spark, snapshot_dir, "silver_sales").select(
        "transaction_id", *value_cols
    )
