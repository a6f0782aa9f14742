"""Sandboxes for running production jobs against a snapshot without modifying it."""

import uuid
from datetime import datetime

from pyspark.sql import SparkSession

from starmart.runtime import create_scratch_folder
from starmart.sources.database import Database
from starmart.sources.landing import restore_files
from starmart.sources.snapshot import open_table, read_table
from starmart.sources.warehouse import Warehouse

# Use a fixed run time so that results are comparable across sandbox runs.
RUN_TIME = datetime(2026, 4, 1)

JDBC_URL_SETTING = "spark.starmart.jdbc.url"

SALES_STATE = ("sales_raw", "etl_metadata", "silver_sales")
CUSTOMER_STATE = ("customers_raw", "silver_customers")


def create_sandbox(spark: SparkSession, snapshot_dir: str, *tables: str) -> Warehouse:
    """Create a warehouse seeded with only the given snapshot tables."""
    seeds = {name: open_table(spark, snapshot_dir, name) for name in tables}
    return Warehouse(spark, create_scratch_folder(spark, "warehouse").path, seeds)


def create_sandbox_with_partitioned_facts(
    spark: SparkSession, snapshot_dir: str, *tables: str
) -> Warehouse:
    """Create a sandbox with the fact table partitioned by month, as in production."""
    warehouse = create_sandbox(spark, snapshot_dir, "gold_transactions", *tables)
    warehouse.gold_transactions.write(warehouse.gold_transactions.read())
    return warehouse


def create_landing_folder(
    spark: SparkSession, snapshot_dir: str, files_table: str
) -> str:
    """Restore one feed's files from the snapshot to a new landing folder and return its path."""
    folder = create_scratch_folder(spark, "landing")
    restore_files(read_table(spark, snapshot_dir, files_table), folder)
    return folder.path


def create_output_folder(spark: SparkSession) -> str:
    """Create a scratch folder for published output and return its path."""
    return create_scratch_folder(spark, "output").path


def _embedded_database(spark: SparkSession) -> Database:
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {JDBC_URL_SETTING} to a database that all executors can reach"
        )
    folder = create_scratch_folder(spark, "database").uri().removeprefix("file:")
    jvm = spark._jvm
    jvm.System.setProperty("derby.stream.error.file", f"{folder}/derby.log")
    # The database only lasts for the session, so commits can skip syncing to disk.
    jvm.System.setProperty("derby.system.durability", "test")
    is_utc = jvm.java.time.ZoneId.systemDefault().normalized().getId() == "Z"
    url = f"jdbc:derby:{folder}/sandbox;create=true"
    return Database(url, connections=4, times_as_micros=not is_utc)


def database_table(spark: SparkSession, prefix: str) -> tuple[Database, str]:
    """Return a database and a unique table name.

    The database is configured by ``spark.starmart.jdbc.url``. In local mode the setting is optional
    and defaults to an embedded Derby database, which is not accessible from other processes.
    """
    url = spark.conf.get(JDBC_URL_SETTING, None)
    return (
        Database(url) if url else _embedded_database(spark)
    ), f"{prefix}_{uuid.uuid4().hex}"
