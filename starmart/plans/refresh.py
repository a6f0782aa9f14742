"""End-to-end warehouse jobs: regular refresh, full rebuild and backfill."""

import logging
from dataclasses import dataclass, field
from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, count, lit, trunc

from starmart.functions.dates import to_day
from starmart.functions.money import sum_amounts
from starmart.plans.customer_load import (
    CustomerOptions,
    merge_customers,
    run_customer_load,
)
from starmart.plans.promotion import PromotionOptions, run_gold_promotion
from starmart.plans.sales_load import SalesOptions, load_new_sales, run_sales_load
from starmart.reports.standard import refresh_report
from starmart.runtime import run_concurrently
from starmart.sources.warehouse import GOLD_TABLES, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshOptions:
    """Configuration for the three jobs that make up a refresh."""

    sales: SalesOptions = field(default_factory=SalesOptions)
    customers: CustomerOptions = field(default_factory=CustomerOptions)
    promotion: PromotionOptions = field(default_factory=PromotionOptions)


DEFAULT_OPTIONS = RefreshOptions()


def run_refresh(
    warehouse: Warehouse,
    sales_dir: str,
    customers_dir: str,
    run_time: datetime,
    options: RefreshOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Load both feeds, promote them to gold, and return gold revenue by region and category.

    Every stage is idempotent, so a failed refresh can simply be rerun.
    """
    run_concurrently(
        warehouse.spark,
        lambda: run_sales_load(warehouse, sales_dir, run_time, options.sales),
        lambda: run_customer_load(
            warehouse, customers_dir, run_time, options.customers
        ),
    )
    run_gold_promotion(warehouse, run_time, options.promotion)
    return refresh_report(
        warehouse.gold_transactions.read(), warehouse.gold_products.read()
    )


def refresh_from_raw(
    warehouse: Warehouse,
    run_time: datetime,
    options: RefreshOptions,
    before: datetime | None = None,
) -> None:
    """Refresh silver and gold from raw, optionally using only rows loaded ``before`` a cutoff."""
    run_concurrently(
        warehouse.spark,
        lambda: load_new_sales(warehouse, run_time, options.sales, before),
        lambda: merge_customers(warehouse, run_time, options.customers, before),
    )
    run_gold_promotion(warehouse, run_time, options.promotion)


def run_rebuild(
    warehouse: Warehouse, run_time: datetime, options: RefreshOptions = DEFAULT_OPTIONS
) -> None:
    """Reset silver, gold and the watermarks, rebuild them from raw, and register gold SQL views."""
    warehouse.init_layers(reset=True)
    refresh_from_raw(warehouse, run_time, options)
    warehouse.register_views(*GOLD_TABLES)


def _build_backfill_log_entry(warehouse: Warehouse, quarter_start: date) -> DataFrame:
    def count_rows(df: DataFrame):
        return df.agg(count("*")).scalar()

    fact_totals = warehouse.gold_transactions.read().agg(
        count("*").alias("fact_rows"), sum_amounts("total_value").alias("total_sales")
    )
    return fact_totals.withColumns(
        {
            "quarter_start": lit(quarter_start.isoformat()).cast("date"),
            "silver_rows": count_rows(warehouse.silver_sales.read()),
            "customers": count_rows(warehouse.gold_customers.read()),
            "held_rows": count_rows(warehouse.sales_quarantine.read()),
        }
    )


def run_backfill(
    warehouse: Warehouse, run_time: datetime, options: RefreshOptions = DEFAULT_OPTIONS
) -> None:
    """Backfill from raw one ``insert_date`` quarter at a time to limit the batch size.

    Completed quarters are recorded in the backfill log. A rerun resumes at the first unlogged one.
    """
    quarter_start = trunc(to_day("insert_date"), "quarter")
    quarters = (
        warehouse.sales_raw.read().select(quarter_start.alias("start")).distinct()
    )
    completed_quarters = warehouse.backfill_log.batches()
    for start, end in sorted(
        quarters.select("start", add_months("start", 3)).collect()
    ):
        if start.isoformat() not in completed_quarters:
            refresh_from_raw(
                warehouse, run_time, options, before=datetime.combine(end, time.min)
            )
            warehouse.backfill_log.write_batch(
                start.isoformat(), _build_backfill_log_entry(warehouse, start)
            )
            log.info("Backfilled the quarter from %s", start)
