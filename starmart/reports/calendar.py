"""Date dimension and calendar-based measures."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    explode,
    lag,
    lit,
    make_date,
    month,
    quarter,
    sequence,
    trunc,
    when,
    year,
)

from starmart.functions.dates import to_day, month_label
from starmart.functions.money import coalesce_zero


def _generate_calendar_dates(facts: DataFrame) -> DataFrame:
    """Generate every ``calendar_date`` in the years from ``first_sale`` to ``last_sale``."""
    date_range = facts.agg(
        F.min("transaction_datetime").alias("first_sale"),
        F.max("transaction_datetime").alias("last_sale"),
    )
    years = sequence(year("first_sale"), year("last_sale"))
    days = sequence(
        make_date("year", lit(1), lit(1)), make_date("year", lit(12), lit(31))
    )
    return date_range.withColumn("year", explode(years)).withColumn(
        "calendar_date", explode(days)
    )


def date_dimension(facts: DataFrame) -> DataFrame:
    """Return one row per day for the full calendar years that the facts span."""
    return _generate_calendar_dates(facts).select(
        "calendar_date",
        "year",
        quarter("calendar_date").alias("quarter"),
        month("calendar_date").alias("month"),
        month_label("calendar_date").alias("sales_month"),
    )


def sales_ytd(facts: DataFrame) -> DataFrame:
    """Return daily and year-to-date revenue up to the last sale, including days without sales."""
    daily = facts.groupBy(to_day("transaction_datetime").alias("day")).agg(
        F.sum("total_value").alias("sales")
    )
    # Fill the date gap before each sales day so that the fact table is scanned only once.
    gap_start = date_add(lag("day").over(Window.orderBy("day")), 1)
    first_day = coalesce(gap_start, trunc("day", "year"))
    sales = when(col("calendar_date") == col("day"), col("sales"))
    ytd_window = Window.partitionBy(year("calendar_date")).orderBy("calendar_date")
    return (
        daily.withColumn("first_day", first_day)
        .withColumn("calendar_date", explode(sequence("first_day", "day")))
        .select(
            "calendar_date",
            coalesce_zero(sales).alias("daily_sales"),
            coalesce_zero(F.sum(sales).over(ytd_window)).alias("sales_ytd"),
        )
    )
