"""Snapshots: read-only warehouse exports, with one ``<table>.parquet`` per table in a directory.

Besides the eight layer tables, a snapshot stores the two landing directories as tables with one row
per file, and may include a second, restored star schema. The layer tables can also be read from the
root of a live warehouse.
"""

from pyspark.sql import DataFrame, SparkSession

from starmart import schemas
from starmart.sources.filesystem import Location
from starmart.sources.warehouse import Warehouse

SNAPSHOT_SCHEMAS = {
    "sales_files": schemas.LANDED_FILES,
    "customer_files": schemas.LANDED_FILES,
    "sales_raw": schemas.SALES_RAW,
    "customers_raw": schemas.CUSTOMERS_RAW,
    "etl_metadata": schemas.WATERMARKS,
    "silver_sales": schemas.SILVER_SALES,
    "silver_customers": schemas.SILVER_CUSTOMERS,
    "gold_customers": schemas.GOLD_CUSTOMERS,
    "gold_products": schemas.GOLD_PRODUCTS,
    "gold_transactions": schemas.GOLD_TRANSACTIONS,
    "restored_customers": schemas.GOLD_CUSTOMERS,
    "restored_products": schemas.GOLD_PRODUCTS,
    "restored_transactions": schemas.GOLD_TRANSACTIONS,
}


def table_path(snapshot_dir: str, name: str) -> str:
    return f"{snapshot_dir}/{name}.parquet"


def open_table(spark: SparkSession, snapshot_dir: str, name: str) -> DataFrame:
    """Read a table as stored. Raw tables in a live warehouse also include lineage columns."""
    path = table_path(snapshot_dir, name)
    if Location(spark, path).exists():
        return spark.read.schema(SNAPSHOT_SCHEMAS[name]).parquet(path)
    warehouse = Warehouse(spark, snapshot_dir)
    if warehouse.exists() and name in warehouse.tables():
        return warehouse.tables()[name].read()
    raise FileNotFoundError(f"There is no table {name} in {snapshot_dir}")


def read_table(spark: SparkSession, snapshot_dir: str, name: str) -> DataFrame:
    """Read a table and conform it to its declared schema."""
    return open_table(spark, snapshot_dir, name).to(SNAPSHOT_SCHEMAS[name])


def read_tables(spark: SparkSession, snapshot_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, snapshot_dir, name) for name in names]
