"""Warehouse table definitions and their storage layout under a single root directory."""

from collections.abc import Iterable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from starmart import schemas
from starmart.runtime import run_concurrently
from starmart.sources.facts import LOOKUP_OPTIONS
from starmart.sources.filesystem import Location
from starmart.sources.tables import BatchTable, MonthPartitionedTable, Table

GOLD_TABLES = ("gold_transactions", "gold_customers", "gold_products")

# Upserts rewrite these tables frequently, and every version is retained until cleanup.
UPSERT_WRITE_OPTIONS = {"compression": "zstd"}

# Rejected records serve as an audit trail, so both formats must round-trip losslessly.
JSON_OPTIONS = {"ignoreNullFields": "false"}
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "quoteAll": "true",
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


class Warehouse:
    """The warehouse tables stored under ``root``.

    ``seeds`` maps names of the eight layer tables to their initial data. Seeds are never copied or
    modified, so adopting existing data or doing a trial run of a job needs no upfront load.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        seeds: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.root = root_dir = Location(spark, root)
        get_seed = dict(seeds or {}).get

        self.sales_raw = BatchTable(
            root_dir / "raw/sales", schemas.LANDED_SALES, get_seed("sales_raw")
        )
        self.customers_raw = BatchTable(
            root_dir / "raw/customers",
            schemas.LANDED_CUSTOMERS,
            get_seed("customers_raw"),
        )

        # A sale's insert date never changes, so new sales do not rewrite earlier partitions.
        self.silver_sales = MonthPartitionedTable(
            root_dir / "silver/sales",
            schemas.SILVER_SALES,
            get_seed("silver_sales"),
            options=UPSERT_WRITE_OPTIONS,
            key="transaction_id",
            time="insert_date",
            month="load_month",
        )
        self.silver_customers = Table(
            root_dir / "silver/customers",
            schemas.SILVER_CUSTOMERS,
            get_seed("silver_customers"),
            options=UPSERT_WRITE_OPTIONS,
        )

        self.gold_customers = Table(
            root_dir / "gold/customers",
            schemas.GOLD_CUSTOMERS,
            get_seed("gold_customers"),
            options=UPSERT_WRITE_OPTIONS,
        )
        self.gold_products = Table(
            root_dir / "gold/products", schemas.GOLD_PRODUCTS, get_seed("gold_products")
        )
        self.gold_transactions = MonthPartitionedTable(
            root_dir / "gold/transactions",
            schemas.GOLD_TRANSACTIONS,
            get_seed("gold_transactions"),
            options=UPSERT_WRITE_OPTIONS | LOOKUP_OPTIONS,
            key="transaction_id",
            time="transaction_datetime",
            month="sales_month",
            sort_by=("region", "transaction_datetime"),
        )
        self.gold_calendar = Table(root_dir / "gold/calendar", schemas.GOLD_CALENDAR)

        self.sales_rejects = BatchTable(
            root_dir / "rejects/sales",
            schemas.SALES_REJECTS,
            file_format="json",
            options=JSON_OPTIONS,
        )
        self.customer_rejects = BatchTable(
            root_dir / "rejects/customers",
            schemas.CUSTOMER_REJECTS,
            file_format="csv",
            options=CSV_OPTIONS,
        )
        self.sales_quarantine = Table(
            root_dir / "quarantine/sales", schemas.SALES_QUARANTINE
        )
        self.customer_quarantine = Table(
            root_dir / "quarantine/customers", schemas.CUSTOMER_QUARANTINE
        )

        self.etl_metadata = Table(
            root_dir / "control/etl_metadata",
            schemas.WATERMARKS,
            get_seed("etl_metadata"),
        )
        self.sales_file_log = BatchTable(
            root_dir / "control/sales_files", schemas.FILE_LOG
        )
        self.customer_file_log = BatchTable(
            root_dir / "control/customer_files", schemas.FILE_LOG
        )
        self.customer_files_landed = Table(
            root_dir / "control/customers_landed", schemas.FILE_LOG
        )
        self.sales_load_log = BatchTable(
            root_dir / "control/sales_loads", schemas.LOAD_LOG
        )
        self.promoted = Table(root_dir / "control/promoted", schemas.PROMOTION_STATE)
        self.backfill_log = BatchTable(
            root_dir / "control/backfill", schemas.BACKFILL_LOG
        )

    def customer_rejects_with(self, error_columns: Iterable[str]) -> BatchTable:
        """Return the customer rejects table with custom rules' error columns appended."""
        extra_columns = dict.fromkeys(error_columns, schemas.TEXT)
        schema = schemas.extend(schemas.CUSTOMER_REJECTS, **extra_columns)
        return replace(self.customer_rejects, schema=schema)

    def exists(self) -> bool:
        """Return whether any layer exists under the root."""
        return not {"raw", "silver", "gold"}.isdisjoint(self.root.children())

    def tables(self) -> dict[str, Table]:
        """Return all tables, keyed by name."""
        return {
            name: value
            for name, value in vars(self).items()
            if isinstance(value, Table)
        }

    def init_layers(self, reset: bool = False) -> None:
        """Create any missing raw, silver, gold and watermark tables.

        With ``reset``, also truncate the tables that can be rebuilt from the raw layer.
        """
        raw_tables = [self.sales_raw, self.customers_raw]
        derived_tables = [
            self.silver_sales,
            self.silver_customers,
            self.gold_customers,
            self.gold_products,
            self.gold_transactions,
        ]
        auxiliary_tables = [
            self.sales_rejects,
            self.sales_quarantine,
            self.customer_quarantine,
            self.sales_load_log,
            self.backfill_log,
        ]
        # Reset the watermarks first, so a failure cannot leave them ahead of a truncated table.
        if reset and self.promoted.exists():
            self.promoted.clear()
        if reset or not self.etl_metadata.exists():
            self.etl_metadata.clear()
        tables_to_clear = [table for table in raw_tables if not table.exists()]
        tables_to_clear += [
            table for table in derived_tables if reset or not table.exists()
        ]
        tables_to_clear += [
            table for table in auxiliary_tables if reset and table.exists()
        ]
        if tables_to_clear:
            run_concurrently(self.spark, *[table.clear for table in tables_to_clear])

    def register_views(self, *names: str) -> dict[str, DataFrame]:
        """Register and return point-in-time temp views of the named tables (all by default)."""
        tables = self.tables()
        views = {}
        for name in names or tables:
            table = tables[name]
            is_month_partitioned = isinstance(table, MonthPartitionedTable)
            views[name] = (
                table.read_with_month() if is_month_partitioned else table.read()
            )
            views[name].createOrReplaceTempView(name)
        return views
