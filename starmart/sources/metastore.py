"""Tables in Spark's catalog, under names such as ``gold.transactions``.

A table's folders change with every write, so other tools need a name that points to the current
ones. With a shared metastore, anything that can query Spark then reads the warehouse. The entries
are external tables for reading only, and show the state at the time they were registered.
"""

from pyspark.sql import SparkSession

from starmart.sources.filesystem import Location
from starmart.sources.tables import BatchTable, MonthPartitionedTable, Table
from starmart.sources.warehouse import Warehouse

CATALOG_NAMES = {
    "sales_raw": "raw.sales_raw",
    "customers_raw": "raw.customers_raw",
    "silver_sales": "silver.sales",
    "silver_customers": "silver.customers",
    "etl_metadata": "silver.etl_metadata",
    "gold_customers": "gold.customers",
    "gold_products": "gold.products",
    "gold_transactions": "gold.transactions",
    "gold_calendar": "gold.calendar",
}

# Table comment that identifies entries created by this module. Other entries are never replaced.
_COMMENT = "Registered by starmart; for reading only"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partitions(table: Table) -> tuple[str | None, dict[str, str]]:
    """Return the partition column (None if unpartitioned) and the table's current directories."""
    if isinstance(table, MonthPartitionedTable):
        return table.month, table.month_folders()
    return "batch" if isinstance(table, BatchTable) else None, table.folders()


def _drop_catalog_entry(spark: SparkSession, name: str) -> None:
    """Drop a previously registered table. It is external, so its data files are not deleted."""
    if not spark.catalog.tableExists(name):
        return
    entry = spark.catalog.getTable(name)
    if (entry.tableType, entry.description) != ("EXTERNAL", _COMMENT):
        raise ValueError(
            f"The catalog already has a table {name} that belongs to someone else"
        )
    spark.sql(f"DROP TABLE {name}")


def register_table(table: Table, name: str) -> None:
    """Register a table's current directories in the catalog as ``name`` (``database.table``)."""
    if table.seed is not None or not table.exists():
        raise ValueError(
            f"Cannot register {name}: its rows are not all under {table.location}"
        )
    spark = table.location.spark
    partition_col, paths = _partitions(table)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.partition('.')[0]}")
    _drop_catalog_entry(spark, name)

    def format_location(path: str) -> str:
        return f"LOCATION {_quote_sql_string(Location(spark, path).uri())}"

    if partition_col is None:
        storage_clause = format_location(*paths.values())
    else:
        storage_clause = f"PARTITIONED BY ({partition_col} STRING) {format_location(table.location.path)}"
    spark.sql(
        f"CREATE TABLE {name} ({table.schema.toDDL()}) USING {table.file_format}"
        f" {storage_clause} COMMENT {_quote_sql_string(_COMMENT)}"
    )
    if partition_col is not None and paths:
        clauses = [
            f"PARTITION ({partition_col}='{value}') {format_location(path)}"
            for value, path in paths.items()
        ]
        spark.sql(f"ALTER TABLE {name} ADD {' '.join(clauses)}")


def register_warehouse(warehouse: Warehouse) -> None:
    """Register all existing raw, silver and gold tables."""
    tables = warehouse.tables()
    for table_name, qualified_name in CATALOG_NAMES.items():
        if tables[table_name].exists():
            register_table(tables[table_name], qualified_name)
