"""Queries for the dashboard's KPI cards, charts and filters."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from datetime import date, datetime, time
from functools import reduce
from operator import ge, le, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    max_by,
    struct,
    trunc,
    try_divide,
    when,
    year,
)

from starmart import schemas
from starmart.functions.dates import to_day, timestamp_literal
from starmart.functions.measures import (
    HIGH_VALUE_THRESHOLD,
    additive_measures,
    sum_counts,
    sales_measures,
)
from starmart.functions.money import sum_amounts
from starmart.reports.cells import aggregates_as_sales, build_sales_aggregates
from starmart.reports.standard import monthly_sales_trend, top_products
from starmart.reports.star import join_products
from starmart.runtime import literal_table

# Partition column of the fact table. When present, date filters use it for partition pruning.
SALES_MONTH = "sales_month"

_PERIODS = schemas.columns(
    slice=schemas.TEXT, first_day=schemas.DATE, last_day=schemas.DATE
)


@dataclass(frozen=True)
class Filters:
    """Dashboard filter selections. None disables a filter; date bounds are inclusive."""

    regions: Collection[str] | None = None
    product_ids: Collection[str] | None = None
    product_names: Collection[str] | None = None
    categories: Collection[str] | None = None
    first_day: date | None = None
    last_day: date | None = None

    def matches_at_any_time(self) -> Column:
        """Build a predicate for all filters except the date range."""
        values_by_column = {
            "region": self.regions,
            "product_id": self.product_ids,
            "product_name": self.product_names,
            "category": self.categories,
        }
        condition = lit(True)
        for column, values in values_by_column.items():
            if values is not None:
                condition &= col(column).isin(list(values))
        return condition

    def matches(self, facts: DataFrame) -> Column:
        """Build a predicate for all filters that supports file skipping when scanning ``facts``."""
        condition = self.matches_at_any_time()
        sale_time = col("transaction_datetime")
        for day, time_of_day, compare in (
            (self.first_day, time.min, ge),
            (self.last_day, time.max, le),
        ):
            if day is not None:
                condition &= compare(
                    sale_time, timestamp_literal(datetime.combine(day, time_of_day))
                )
                if SALES_MONTH in facts.columns:
                    condition &= compare(col(SALES_MONTH), day.isoformat()[:7])
        return condition

    def select(self, facts: DataFrame, products: DataFrame) -> DataFrame:
        """Filter the facts and inner join their product name and category."""
        return _filter_facts_with_products(facts, products, [self])

    def with_year_to_date(self) -> "Filters":
        """Return a copy with the date range extended back to cover the year-to-date period."""
        if self.first_day is None or self.last_day is None:
            return replace(self, first_day=None)
        return replace(
            self, first_day=min(self.first_day, date(self.last_day.year, 1, 1))
        )


NO_FILTERS = Filters()


def _filter_facts_with_products(
    facts: DataFrame, products: DataFrame, filter_sets: Collection[Filters]
) -> DataFrame:
    """Return facts matching any of ``filter_sets``, joined with product name and category."""
    # Filter before joining so that any skew detection in the join does not scan other months.
    fact_filters = (
        replace(filters, product_names=None, categories=None) for filters in filter_sets
    )
    candidates = facts.filter(
        reduce(or_, (filters.matches(facts) for filters in fact_filters))
    )
    enriched_facts = join_products(candidates, products, "product_name", "category")
    return enriched_facts.filter(
        reduce(or_, (filters.matches(facts) for filters in filter_sets))
    )


def _latest_sale_date(facts: DataFrame) -> Column:
    """Return the latest sale date, reading only the latest partition if partitioned by month."""
    if SALES_MONTH in facts.columns:
        facts = facts.filter(col(SALES_MONTH) == facts.agg(F.max(SALES_MONTH)).scalar())
    return facts.agg(F.max("transaction_datetime").cast("date")).scalar()


def _build_kpi_cards(
    partial_aggregates: DataFrame, customers: DataFrame, ytd_expr: Column
) -> DataFrame:
    """Build the KPI row from ``additive_measures`` rows and a year-to-date aggregate over them."""
    customer_totals = customers.agg(
        count("*").alias("customers"), F.sum("loyalty_points").alias("points")
    )
    return (
        partial_aggregates.unionByName(customer_totals, allowMissingColumns=True)
        .agg(
            sum_counts("customers").alias("total_customers"),
            F.sum("points").alias("total_loyalty_points"),
            *sales_measures(),
            ytd_expr.alias("sales_ytd"),
        )
        .drop("transactions")
    )


def kpi_summary(
    facts: DataFrame, customers: DataFrame, threshold: int = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Return the KPIs as one row. Customer metrics come from the dimension and include non-buyers.

    Year-to-date sales use the year of the latest sale, so they do not depend on today's date.
    """
    by_year = facts.groupBy(year("transaction_datetime").alias("year"))
    return _build_kpi_cards(
        by_year.agg(*additive_measures(threshold)),
        customers,
        max_by("total_sales", "year"),
    )


def sales_by_region(
    facts: DataFrame, threshold: int = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Aggregate sales measures by transaction region."""
    partial_aggregates = facts.groupBy("region").agg(*additive_measures(threshold))
    return partial_aggregates.groupBy("region").agg(*sales_measures())


def loyalty_share_by_region(customers: DataFrame) -> DataFrame:
    """Each customer region's percentage of all loyalty points."""
    region_totals = customers.groupBy("region").agg(
        count("*").alias("customers"), F.sum("loyalty_points").alias("points")
    )
    total_points = F.sum("points").over(Window.partitionBy())
    return region_totals.withColumn(
        "share_pct", try_divide(col("points") * 100.0, total_points)
    )


def slice_measures(
    facts: DataFrame,
    products: DataFrame,
    slices: Mapping[str, Filters],
    *group_cols: str,
    threshold: int = HIGH_VALUE_THRESHOLD,
) -> DataFrame:
    """Compute sales measures for each named filter set in a single pass.

    ``group_cols`` breaks the slices down by fact or product columns. If omitted, every slice has
    one row even if it is empty. ``sales_ytd`` runs from 1 January through ``last_day``, regardless
    of ``first_day``. If ``last_day`` is unset, it covers the year of the latest sale.
    """
    slice_labels = [
        when(filters.matches_at_any_time(), name) for name, filters in slices.items()
    ]
    daily_aggregates = (
        _filter_facts_with_products(
            facts,
            products,
            [filters.with_year_to_date() for filters in slices.values()],
        )
        .withColumn("slice", explode(array(*slice_labels)))
        .filter(isnotnull("slice"))
        .groupBy("slice", *group_cols, to_day("transaction_datetime").alias("day"))
        .agg(struct(*additive_measures(threshold)).alias("cell"))
    )
    periods = [
        {"slice": name, "first_day": filters.first_day, "last_day": filters.last_day}
        for name, filters in slices.items()
    ]

    day = col("day")
    is_open_ended = any(filters.last_day is None for filters in slices.values())
    latest_sale_date = _latest_sale_date(facts) if is_open_ended else lit(None)
    in_period = day.between(coalesce("first_day", day), col("last_day"))
    in_year_to_date = day.between(trunc("last_day", "year"), col("last_day"))
    return (
        literal_table(facts.sparkSession, periods, _PERIODS)
        .withColumn("last_day", coalesce("last_day", latest_sale_date))
        .join(daily_aggregates, "slice", "inner" if group_cols else "left")
        .withColumn("year_part", when(in_year_to_date, col("cell.total_sales")))
        .withColumn("cell", when(in_period, col("cell")))
        .select("slice", *group_cols, "cell.*", "year_part")
        .groupBy("slice", *group_cols)
        .agg(*sales_measures(), sum_amounts("year_part").alias("sales_ytd"))
    )


def build_dashboard_aggregates(
    facts: DataFrame, products: DataFrame, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Run ``build_sales_aggregates`` over the selected period (``shown``) and its year to date.

    ``current_year`` holds that year. Without filters it is null, meaning the latest year present.
    """
    if filters == NO_FILTERS:
        selected_facts = facts
        current_year = lit(None).cast("int")
    else:
        selected_facts = filters.with_year_to_date().select(facts, products)
        current_year = year(
            lit(filters.last_day) if filters.last_day else _latest_sale_date(facts)
        )
    flagged_facts = selected_facts.withColumn("shown", filters.matches(facts))
    aggregates = build_sales_aggregates(
        flagged_facts, "shown", product_keys=["product_id"]
    )
    return aggregates.withColumn("current_year", current_year)


def build_visuals(
    aggregates: DataFrame, customers: DataFrame, products: DataFrame
) -> dict[str, DataFrame]:
    """Build the visuals from ``build_dashboard_aggregates``. Customer metrics are unfiltered."""
    period_aggregates = aggregates.filter("shown AND NOT by_product")
    product_aggregates = aggregates.filter("shown AND by_product")
    current_year = coalesce(
        "current_year", aggregates.agg(year(F.max("month"))).scalar()
    )
    ytd_aggregates = aggregates.filter(year("month") == current_year)
    partial_aggregates = period_aggregates.unionByName(
        ytd_aggregates.select(col("total_sales").alias("year_part")),
        allowMissingColumns=True,
    )
    return {
        "region_bar": period_aggregates.groupBy("region").agg(*sales_measures()),
        "month_line": monthly_sales_trend(aggregates_as_sales(period_aggregates)),
        "product_table": top_products(
            aggregates_as_sales(product_aggregates), products
        ),
        "loyalty_donut": loyalty_share_by_region(customers),
        "cards": _build_kpi_cards(
            partial_aggregates, customers, sum_amounts("year_part")
        ),
    }
