"""Dashboard queries over a snapshot's gold tables."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starmart.operators.stacking import union_with_label
from starmart.plans.publish import (
    publish,
    publish_dashboard,
    publish_drill_downs,
    write_calendar,
)
from starmart.queries.sandbox import (
    create_output_folder,
    create_sandbox,
    create_sandbox_with_partitioned_facts,
)
from starmart.reports import calendar, dashboard, estimates, products, subtotals
from starmart.reports.dashboard import Filters
from starmart.sources.snapshot import read_table, read_tables
from starmart.sources.warehouse import GOLD_TABLES

FACTS, CUSTOMERS, PRODUCTS = GOLD_TABLES

# Saved dashboard filter settings.
SAVED_REGIONS = ("Varnmark", "Kestmoor")
SAVED_PRODUCT = "P41000"
SAVED_CATEGORIES = ("Audio", "Optics")
SAVED_PERIOD = {"first_day": date(2023, 4, 1), "last_day": date(2023, 9, 30)}
SAVED_FILTERS = Filters(
    regions=SAVED_REGIONS, categories=SAVED_CATEGORIES, **SAVED_PERIOD
)
SAVED_WINTER_FILTERS = replace(
    SAVED_FILTERS, first_day=date(2023, 8, 20), last_day=date(2024, 2, 10)
)

# The (label, value) columns of each published chart, and the KPI cards to display.
_CHART_COLUMNS = {
    "region_bar": ("region", "total_sales"),
    "month_line": ("sales_month", "monthly_sales"),
    "product_table": ("product_id", "total_revenue"),
    "loyalty_donut": ("region", "share_pct"),
}
_CARDS = (
    "total_customers",
    "total_sales",
    "avg_sale",
    "high_value_transactions",
    "sales_ytd",
)


def kpi_summary(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the KPI card values and headline measures as a single row."""
    return dashboard.kpi_summary(*read_tables(spark, snapshot_dir, FACTS, CUSTOMERS))


def sales_by_region(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Aggregate the sales measures by sales region."""
    return dashboard.sales_by_region(read_table(spark, snapshot_dir, FACTS))


def loyalty_share_by_region(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Each customer region's share of all loyalty points."""
    return dashboard.loyalty_share_by_region(read_table(spark, snapshot_dir, CUSTOMERS))


def sales_ytd(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return daily and year-to-date revenue over a continuous date range."""
    return calendar.sales_ytd(read_table(spark, snapshot_dir, FACTS))


def date_dimension(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Build the gold date dimension, covering every year with a sale."""
    warehouse = create_sandbox(spark, snapshot_dir, FACTS)
    write_calendar(warehouse)
    return warehouse.gold_calendar.read()


def slice_measures(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compute sales measures for each saved filter, and for region, category and period combined."""
    facts, product_dim = read_tables(spark, snapshot_dir, FACTS, PRODUCTS)
    saved_product = product_dim.filter(col("product_id") == SAVED_PRODUCT).first()
    slices = {
        "region": Filters(regions=SAVED_REGIONS),
        "product": Filters(product_ids=[SAVED_PRODUCT]),
        "product_name": Filters(
            product_names=[saved_product.product_name] if saved_product else []
        ),
        "category": Filters(categories=SAVED_CATEGORIES),
        "period": Filters(**SAVED_PERIOD),
        "combined": SAVED_FILTERS,
    }
    return dashboard.slice_measures(facts, product_dim, slices)


def drill_down_products(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Roll up sales by region, category and product, including the grand total."""
    return subtotals.drill_down_products(
        *read_tables(spark, snapshot_dir, FACTS, PRODUCTS)
    )


def drill_down_time(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Roll up sales and buyer counts by year, quarter, month and day, including the grand total."""
    return subtotals.drill_down_time(read_table(spark, snapshot_dir, FACTS))


def drill_down_filtered(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return both drill-downs with buyer counts for the saved filters, pruning month partitions."""
    warehouse = create_sandbox_with_partitioned_facts(spark, snapshot_dir, PRODUCTS)
    published = publish_drill_downs(
        warehouse, create_output_folder(spark), SAVED_WINTER_FILTERS
    )
    by_product, by_time = (
        published[f"drill_down_{name}"].withColumn("hierarchy", lit(name))
        for name in ("products", "time")
    )
    combined = by_product.unionByName(by_time, allowMissingColumns=True)
    keys = ["hierarchy", "depth", *subtotals.PRODUCT_LEVELS, "period_start"]
    return combined.select(
        *keys, *[name for name in combined.columns if name not in keys]
    )


def cross_filter_cube(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Publish and return measures for every combination of region, category and month filters."""
    cube = subtotals.cross_filter_cube(
        *read_tables(spark, snapshot_dir, FACTS, PRODUCTS)
    )
    return publish(cube, create_output_folder(spark), "cross_filter_cube")


def top_products_per_slice(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the top five products for each region and month."""
    return products.top_products_per_slice(
        *read_tables(spark, snapshot_dir, FACTS, PRODUCTS)
    )


def approx_active_customers(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Estimate distinct buyers for every region and month filter from published sketches."""
    sketches = estimates.build_buyer_sketches(read_table(spark, snapshot_dir, FACTS))
    return estimates.active_customers(
        publish(sketches, create_output_folder(spark), "buyer_summaries")
    )


def approx_value_percentiles(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the approximate median and upper percentiles of sale value per category."""
    return estimates.value_percentiles(
        *read_tables(spark, snapshot_dir, FACTS, PRODUCTS)
    )


def _unpivot_visuals(published: dict[str, DataFrame]) -> DataFrame:
    chart_data = {
        name: published[name]
        .select(label_col, col(value_col).cast("double"))
        .toDF("label", "value")
        for name, (label_col, value_col) in _CHART_COLUMNS.items()
    }
    cards = published["cards"].select(*[col(card).cast("double") for card in _CARDS])
    return union_with_label(
        "visual", {**chart_data, "cards": cards.unpivot([], _CARDS, "label", "value")}
    )


def dashboard_refresh(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Publish the five visuals as tables and return their data as label/value rows."""
    warehouse = create_sandbox(spark, snapshot_dir, *GOLD_TABLES)
    return _unpivot_visuals(publish_dashboard(warehouse, create_output_folder(spark)))


def dashboard_filtered(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Publish and return the five visuals with the saved region, category and period filters."""
    warehouse = create_sandbox(spark, snapshot_dir, *GOLD_TABLES)
    return _unpivot_visuals(
        publish_dashboard(warehouse, create_output_folder(spark), SAVED_FILTERS)
    )
