"""Daily revenue forecast per category.

A single category's daily revenue is too noisy to fit, so all categories share one curve: trend,
day-of-week effects and yearly seasonality, fitted to log total revenue. Each category's forecast is
that curve scaled to its recent revenue. The same model is used for any length of history: a ridge
penalty shrinks each coefficient toward zero until there is enough data to separate it from noise.
"""

import math
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    cos,
    date_add,
    datediff,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    map_from_entries,
    pmod,
    posexplode,
    sequence,
    sin,
    struct,
    try_divide,
    try_element_at,
    when,
)

from starmart.functions.dates import to_day
from starmart.functions.money import sum_amounts, coalesce_zero
from starmart.models.holdout import get_holdout_start
from starmart.reports.star import join_products
from starmart.runtime import materialize

DAYS_PER_YEAR = 365.25
SEASON_HARMONICS = 3
# Ridge penalty per term. The seasonal penalty is scaled by the square of the harmonic's order.
LEVEL_PENALTY = 1e-9
WEEKDAY_PENALTY = 1.0
TREND_PENALTY = 1.0
SEASON_PENALTY = 3.0
# Half-lives of the observation weights: seasonality changes slowly, a category's level faster.
SEASONALITY_HALF_LIFE_DAYS = 365
LEVEL_HALF_LIFE_DAYS = 60
MAX_LOG_SALES = 100.0


def _decay_weight(half_life: int) -> Column:
    """Return the decay weight for a day's ``offset`` from the forecast start, or null if >= 0."""
    return when(col("offset") < 0, F.pow(2.0, col("offset") / half_life))


def _calendar_terms() -> list[tuple[Column, float]]:
    """Return each regression term as a function of ``offset``, paired with its ridge penalty."""
    offset = col("offset")
    terms = [(lit(1.0), LEVEL_PENALTY), (offset / DAYS_PER_YEAR, TREND_PENALTY)]
    for weekday in range(7):
        terms.append(
            ((pmod(offset, lit(7)) == weekday).cast("double"), WEEKDAY_PENALTY)
        )
    for harmonic in range(1, SEASON_HARMONICS + 1):
        angle = offset * (2 * math.pi * harmonic / DAYS_PER_YEAR)
        terms += [
            (trig_fn(angle), SEASON_PENALTY * harmonic**2) for trig_fn in (sin, cos)
        ]
    return terms


def _fit_log_sales(totals: DataFrame) -> Column:
    """Fit a weighted ridge regression on log sales and return the prediction expression.

    Spark aggregates the fixed-size normal equations, which are then solved on the driver.
    """
    terms, penalties = zip(*_calendar_terms(), strict=True)
    cross_products = (
        totals.select(array(*terms, log("sales")).alias("terms"), "offset")
        .select("*", posexplode("terms").alias("row", "one"))
        .select("*", posexplode("terms").alias("column", "other"))
        .groupBy("row", "column")
        .agg(
            F.sum(_decay_weight(SEASONALITY_HALF_LIFE_DAYS) * col("one") * col("other"))
        )
    )
    gram_matrix = np.diag([*penalties, 0.0])
    for row, column, total in cross_products.collect():
        gram_matrix[row, column] += total
    coefficients = np.linalg.solve(gram_matrix[:-1, :-1], gram_matrix[:-1, -1]).tolist()
    return sum(term * coef for term, coef in zip(terms, coefficients, strict=True))


def _estimate_seasonality(history: DataFrame, days: int) -> DataFrame:
    """Estimate ``shape`` per future ``offset``: expected revenue per unit of weighted past revenue.

    Days with no revenue are treated as missing data rather than zero demand.
    """
    totals = (
        history.groupBy("offset")
        .agg(F.sum("sales").alias("sales"))
        .filter(col("sales") > 0)
    )
    calendar = totals.select("offset").union(history.sparkSession.range(0, days, 1, 1))
    # Cap the exponent to avoid overflow when the trend extends to an outlier date far in the past.
    expected = exp(least(_fit_log_sales(totals), lit(MAX_LOG_SALES)))
    normalizer = F.sum(expected * _decay_weight(LEVEL_HALF_LIFE_DAYS)).over(
        Window.partitionBy()
    )
    seasonality = calendar.select(
        "offset", try_divide(expected, normalizer).alias("shape")
    )
    return seasonality.filter(col("offset") >= 0)


def _forecast(daily_sales: DataFrame, start: date, days: int) -> DataFrame:
    daily_sales = daily_sales.withColumn("offset", datediff("day", lit(start)))
    offset = col("offset")
    recent_day = when(offset >= -7, struct("offset", "sales"))
    categories = daily_sales.groupBy("category").agg(
        F.sum(col("sales") * _decay_weight(LEVEL_HALF_LIFE_DAYS)).alias("level"),
        map_from_entries(collect_list(recent_day)).alias("recent"),
        bool_or(offset < 0).alias("has_history"),
    )
    return (
        categories.filter("has_history")
        .withColumn("offset", explode(sequence(lit(0), lit(days - 1))))
        .join(_estimate_seasonality(daily_sales.filter(offset < 0), days), "offset")
        .select(
            "category",
            date_add(lit(start), offset).alias("calendar_date"),
            coalesce_zero(try_element_at("recent", offset)).alias("actual_sales"),
            coalesce_zero(try_element_at("recent", offset % 7 - 7)).alias(
                "naive_sales"
            ),
            greatest(col("level") * col("shape"), lit(0.0)).alias("forecast_sales"),
        )
    )


def revenue_forecast(
    facts: DataFrame, products: DataFrame, days: int = 28, backtest: bool = True
) -> DataFrame:
    """Return ``forecast_sales`` per category and day, with a naive baseline repeating last week.

    A backtest holds out the last ``days`` of the facts, trains only on earlier days, and adds the
    observed ``actual_sales``. Otherwise the forecast starts the day after the latest fact.
    """
    daily_sales = materialize(
        join_products(facts, products, "category")
        .groupBy("category", to_day("transaction_datetime").alias("day"))
        .agg(sum_amounts("total_value").alias("sales")),
        "daily-sales",
    )
    forecast = _forecast(
        daily_sales,
        get_holdout_start(daily_sales, "day", days if backtest else 0),
        days,
    )
    return forecast if backtest else forecast.drop("actual_sales")
