"""Publish reports and dashboard data as tables for downstream tools."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from starmart.monitoring.lineage import trace_sales_records
from starmart.plans.refresh import DEFAULT_OPTIONS, RefreshOptions
from starmart.reports import dashboard, subtotals
from starmart.reports.calendar import date_dimension
from starmart.reports.cells import build_sales_aggregates, standard_reports
from starmart.runtime import Scratch, run_concurrently
from starmart.sources.filesystem import Location
from starmart.sources.metastore import register_table
from starmart.sources.tables import Table
from starmart.sources.warehouse import GOLD_TABLES, Warehouse


def _published_table(rows: DataFrame, output_dir: str, name: str) -> Table:
    return Table(Location(rows.sparkSession, output_dir) / name, rows.schema)


def publish(rows: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Atomically overwrite the table ``name`` in ``output_dir`` and read it back."""
    table = _published_table(rows, output_dir, name)
    table.write(rows)
    return table.read()


def _publish_all(
    warehouse: Warehouse, results: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    write_tasks = [
        partial(publish, df, output_dir, name) for name, df in results.items()
    ]
    return dict(
        zip(results, run_concurrently(warehouse.spark, *write_tasks), strict=True)
    )


def publish_report_pack(warehouse: Warehouse, output_dir: str) -> dict[str, DataFrame]:
    """Register the gold tables as SQL views and publish the five standard reports from one scan."""
    gold = warehouse.register_views(*GOLD_TABLES)
    with Scratch(warehouse.spark, "cells") as scratch:
        aggregates = scratch.store(build_sales_aggregates(gold["gold_transactions"]))
        return _publish_all(
            warehouse, standard_reports(aggregates, gold["gold_products"]), output_dir
        )


def publish_dashboard(
    warehouse: Warehouse,
    output_dir: str,
    filters: dashboard.Filters = dashboard.NO_FILTERS,
) -> dict[str, DataFrame]:
    """Publish one table per dashboard visual from a single scan of the required month partitions."""
    facts = warehouse.gold_transactions.read_with_month()
    customers = warehouse.gold_customers.read()
    products = warehouse.gold_products.read()
    with Scratch(warehouse.spark, "cells") as scratch:
        aggregates = scratch.store(
            dashboard.build_dashboard_aggregates(facts, products, filters)
        )
        return _publish_all(
            warehouse,
            dashboard.build_visuals(aggregates, customers, products),
            output_dir,
        )


def publish_drill_downs(
    warehouse: Warehouse,
    output_dir: str,
    filters: dashboard.Filters = dashboard.NO_FILTERS,
) -> dict[str, DataFrame]:
    """Publish subtotals by product and by time, pruning month partitions outside the date range."""
    facts = warehouse.gold_transactions.read_with_month()
    filtered_facts = filters.select(facts, warehouse.gold_products.read())
    drill_downs = {
        "drill_down_products": subtotals.drill_down_buyers(
            filtered_facts, *subtotals.PRODUCT_LEVELS
        ),
        "drill_down_time": subtotals.drill_down_time(
            filtered_facts, total_of_nothing=True
        ),
    }
    return _publish_all(warehouse, drill_downs, output_dir)


def publish_sales_lineage(
    warehouse: Warehouse, output_dir: str, options: RefreshOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Publish the lineage of every raw sales record, given the ``options`` the jobs ran with."""
    lineage = trace_sales_records(
        options.sales.repaired(warehouse.sales_raw.read()),
        warehouse.silver_sales.read(),
        warehouse.sales_quarantine.read(),
        warehouse.gold_transactions.read(),
        options.sales.extra_rules,
        options.promotion.discount_unit,
    )
    return publish(lineage, output_dir, "sales_record_lineage")


def write_calendar(warehouse: Warehouse) -> None:
    """Overwrite the gold date dimension so that it covers every year in the fact table."""
    warehouse.gold_calendar.write(date_dimension(warehouse.gold_transactions.read()))


def register_published(
    published: Mapping[str, DataFrame], output_dir: str, database: str
) -> None:
    """Register the ``published`` tables in the catalog as ``<database>.<name>``."""
    for name, df in published.items():
        register_table(_published_table(df, output_dir, name), f"{database}.{name}")
