"""Batch jobs run against a snapshot. Each query returns the data that its job persisted."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from starmart.functions.money import DiscountUnit, sum_amounts, total_value
from starmart.layers import customers, sales
from starmart.layers.audit import incremental_scan
from starmart.plans import promotion, refresh
from starmart.plans.customer_load import (
    CustomerOptions,
    customer_load_tasks,
    merge_customers,
    run_customer_load,
)
from starmart.plans.publish import publish_sales_lineage
from starmart.plans.rejects import replay_customer_rejects, replay_sales_rejects
from starmart.plans.sales_load import (
    SalesOptions,
    land_sales,
    load_new_sales,
    run_name,
    run_sales_load,
)
from starmart.plans.watermarks import read_watermark
from starmart.queries.quality import CUSTOMER_REGIONS
from starmart.queries.sandbox import (
    CUSTOMER_STATE,
    RUN_TIME,
    SALES_STATE,
    create_landing_folder,
    create_output_folder,
    create_sandbox,
)
from starmart.runtime import run_concurrently
from starmart.sources.snapshot import read_table, read_tables
from starmart.sources.warehouse import GOLD_TABLES, Warehouse

_SILVER_AND_GOLD = ("silver_sales", "silver_customers", *GOLD_TABLES)


def _read_pending_sales(
    spark: SparkSession, snapshot_dir: str
) -> tuple[datetime, DataFrame]:
    watermark = read_watermark(read_table(spark, snapshot_dir, "etl_metadata"))
    return watermark, incremental_scan(
        read_table(spark, snapshot_dir, "sales_raw"), watermark
    )


def _sandbox_with_landed_customers(spark: SparkSession, snapshot_dir: str) -> Warehouse:
    warehouse = create_sandbox(spark, snapshot_dir)
    landing_dir = create_landing_folder(spark, snapshot_dir, "customer_files")
    next(customer_load_tasks(warehouse, landing_dir, RUN_TIME))
    return warehouse


def sales_landing(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Ingest pending sales files and return flattened, typed raw rows stamped with arrival time."""
    warehouse = create_sandbox(spark, snapshot_dir)
    landing_dir = create_landing_folder(spark, snapshot_dir, "sales_files")
    land_sales(warehouse, landing_dir, RUN_TIME, SalesOptions(stamp_arrival=True))
    return warehouse.sales_raw.read().drop("received_at")


def sales_incremental_load(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Upsert valid raw rows newer than the watermark and return silver sales."""
    warehouse = create_sandbox(spark, snapshot_dir, *SALES_STATE)
    load_new_sales(warehouse, RUN_TIME)
    return warehouse.silver_sales.read()


def advance_watermark(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return all watermarks after an incremental sales load. Only the sales watermark advances."""
    warehouse = create_sandbox(spark, snapshot_dir, *SALES_STATE)
    load_new_sales(warehouse, RUN_TIME)
    return warehouse.etl_metadata.read()


def sales_load(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return silver sales after the full job: ingest, validate, upsert, advance the watermark."""
    warehouse = create_sandbox(spark, snapshot_dir, *SALES_STATE)
    run_sales_load(
        warehouse, create_landing_folder(spark, snapshot_dir, "sales_files"), RUN_TIME
    )
    return warehouse.silver_sales.read()


def sales_change_set(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Preview the inserts and updates of the next incremental sales load."""
    _, pending_sales = _read_pending_sales(spark, snapshot_dir)
    deduplicated = sales.deduplicate_batch(sales.split_sales(pending_sales).passed)
    return sales.preview_upsert(
        read_table(spark, snapshot_dir, "silver_sales"), deduplicated
    )


def sales_rejects_json(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Write the next incremental load's rejected sales to JSON and read them back."""
    watermark, pending_sales = _read_pending_sales(spark, snapshot_dir)
    rejects = create_sandbox(spark, snapshot_dir).sales_rejects
    invalid = sales.split_sales(pending_sales).failed
    rejects.write_batch(
        run_name(watermark), sales.build_reject_records(invalid, RUN_TIME)
    )
    return rejects.read()


def sales_reject_replay(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Load sales, replay rejects with negative quantities made positive and return silver sales."""
    warehouse = create_sandbox(spark, snapshot_dir, *SALES_STATE)
    load_new_sales(warehouse, RUN_TIME)
    replay_sales_rejects(
        warehouse, sales.repair_quantity(warehouse.sales_rejects.read()), RUN_TIME
    )
    return warehouse.silver_sales.read()


def customer_landing(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Ingest pending customer files and return accepted raw rows with source file and position."""
    return _sandbox_with_landed_customers(spark, snapshot_dir).customers_raw.read()


def customer_rejects_csv(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the customer records rejected during ingestion, read back from CSV."""
    # CSV does not distinguish nulls from empty strings, and standardised records have no nulls.
    return (
        _sandbox_with_landed_customers(spark, snapshot_dir)
        .customer_rejects.read()
        .fillna("")
    )


def customer_intake_rules(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Ingest with extra email, points and region rules and return accepted and rejected rows."""
    error_columns = ("err_email_format", "err_loyalty_points", "err_region")
    rules = dict(
        zip(error_columns, customers.strict_rules(CUSTOMER_REGIONS), strict=True)
    )
    options = CustomerOptions(intake_rules=rules, accept_byte_order_mark=True)
    warehouse = create_sandbox(spark, snapshot_dir)
    landing_dir = create_landing_folder(spark, snapshot_dir, "customer_files")
    next(customer_load_tasks(warehouse, landing_dir, RUN_TIME, options))
    rejected = (
        warehouse.customer_rejects_with(rules).read().withColumn("accepted", lit(False))
    )
    accepted = warehouse.customers_raw.read().withColumn("accepted", lit(True))
    return rejected.union(accepted.to(rejected.schema)).fillna("")


def customer_upsert(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Upsert the latest cleaned raw row for each customer and return silver customers."""
    warehouse = create_sandbox(spark, snapshot_dir, *CUSTOMER_STATE)
    merge_customers(warehouse, RUN_TIME)
    return warehouse.silver_customers.read()


def customer_load(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return silver customers after the full job: validate, ingest, clean and upsert."""
    warehouse = create_sandbox(spark, snapshot_dir, *CUSTOMER_STATE)
    run_customer_load(
        warehouse,
        create_landing_folder(spark, snapshot_dir, "customer_files"),
        RUN_TIME,
    )
    return warehouse.silver_customers.read()


def customer_change_set(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Preview the inserts and updates of the next customer upsert."""
    tables = read_tables(spark, snapshot_dir, "silver_customers", "customers_raw")
    return customers.preview_upsert(*tables)


def customer_reject_replay(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Load customers, replay rejects for those missing from silver and return silver customers."""
    warehouse = create_sandbox(spark, snapshot_dir, *CUSTOMER_STATE)
    run_customer_load(
        warehouse,
        create_landing_folder(spark, snapshot_dir, "customer_files"),
        RUN_TIME,
    )
    rejects = warehouse.customer_rejects.read()
    silver = warehouse.silver_customers.read()
    replay_customer_rejects(
        warehouse, customers.repair_new_customer_rejects(rejects, silver), RUN_TIME
    )
    return warehouse.silver_customers.read()


def customer_promotion(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Upsert all silver customers and return the customer dimension."""
    warehouse = create_sandbox(
        spark, snapshot_dir, "silver_customers", "gold_customers"
    )
    promotion.promote_customers(warehouse, RUN_TIME)
    return warehouse.gold_customers.read()


def product_dimension(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Upsert each product's latest attributes from silver and return the product dimension."""
    warehouse = create_sandbox(spark, snapshot_dir, "silver_sales", "gold_products")
    promotion.promote_products(warehouse, warehouse.silver_sales.read(), RUN_TIME)
    return warehouse.gold_products.read()


def gold_promotion(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Run the full gold promotion job and return the fact table."""
    warehouse = create_sandbox(spark, snapshot_dir, *_SILVER_AND_GOLD)
    promotion.run_gold_promotion(warehouse, RUN_TIME)
    return warehouse.gold_transactions.read()


def gold_promotion_percent(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return transaction values after a promotion that interprets discounts as percentages."""
    warehouse = create_sandbox(spark, snapshot_dir, *_SILVER_AND_GOLD)
    options = promotion.PromotionOptions(DiscountUnit.PERCENT)
    promotion.run_gold_promotion(warehouse, RUN_TIME, options)
    return warehouse.gold_transactions.read().select("transaction_id", "total_value")


def gold_incremental_promotion(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Promote to gold, load new raw data, promote only the changes and return the fact table."""
    warehouse = create_sandbox(
        spark, snapshot_dir, *SALES_STATE, *CUSTOMER_STATE, *GOLD_TABLES
    )
    options = promotion.PromotionOptions(changed_only=True)
    promotion.run_gold_promotion(warehouse, RUN_TIME, options)
    refresh.refresh_from_raw(
        warehouse, RUN_TIME, refresh.RefreshOptions(promotion=options)
    )
    return warehouse.gold_transactions.read()


def orphan_retry(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the status of each quarantined orphan sale after a customer load and a retry."""
    warehouse = create_sandbox(spark, snapshot_dir, *_SILVER_AND_GOLD, "customers_raw")
    promotion.run_gold_promotion(warehouse, RUN_TIME)
    orphans = warehouse.sales_quarantine.read().filter("is_orphan")
    run_customer_load(
        warehouse,
        create_landing_folder(spark, snapshot_dir, "customer_files"),
        RUN_TIME,
    )
    promotion.retry_quarantined_sales(warehouse, RUN_TIME)
    still_quarantined = warehouse.sales_quarantine.read().select(
        "transaction_id", lit("waiting").alias("status")
    )
    return (
        orphans.select(
            "transaction_id", "customer_id", total_value().alias("total_value")
        )
        .join(still_quarantined, "transaction_id", "left")
        .fillna({"status": "loaded"})
    )


def _run_sandbox_refresh(
    spark: SparkSession, snapshot_dir: str
) -> tuple[Warehouse, DataFrame]:
    warehouse = create_sandbox(
        spark, snapshot_dir, *SALES_STATE, *CUSTOMER_STATE, *GOLD_TABLES
    )
    sales_dir, customers_dir = run_concurrently(
        spark,
        lambda: create_landing_folder(spark, snapshot_dir, "sales_files"),
        lambda: create_landing_folder(spark, snapshot_dir, "customer_files"),
    )
    return warehouse, refresh.run_refresh(warehouse, sales_dir, customers_dir, RUN_TIME)


def warehouse_refresh(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Run both loads and the promotion; return sales, buyers and revenue by region and category."""
    _, report = _run_sandbox_refresh(spark, snapshot_dir)
    return report


def sales_record_lineage(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report whether a refresh rejects, supersedes, quarantines or loads each source sales row."""
    warehouse, _ = _run_sandbox_refresh(spark, snapshot_dir)
    return publish_sales_lineage(warehouse, create_output_folder(spark)).drop(
        "received_at"
    )


def warehouse_rebuild(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Rebuild the fact table from raw and return monthly sales, buyers, products and revenue."""
    warehouse = create_sandbox(spark, snapshot_dir, "sales_raw", "customers_raw")
    refresh.run_rebuild(warehouse, RUN_TIME)
    return (
        warehouse.gold_transactions.read_with_month()
        .groupBy("sales_month")
        .agg(
            count("*").alias("transactions"),
            count_distinct("customer_id").alias("buyers"),
            count_distinct("product_id").alias("products"),
            sum_amounts("total_value").alias("total_sales"),
        )
    )


def warehouse_backfill(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Backfill an empty warehouse from raw and return its size after each quarter."""
    warehouse = create_sandbox(spark, snapshot_dir, "sales_raw", "customers_raw")
    refresh.run_backfill(warehouse, RUN_TIME)
    return warehouse.backfill_log.read()
