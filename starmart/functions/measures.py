"""Dashboard sales measures, computed in two stages so subtotals reuse small pre-aggregates.

``additive_measures`` computes partial aggregates from fact rows. ``sales_measures`` rolls up any
number of partial aggregates into the final measures.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, try_divide, when

from starmart.functions.money import sum_amounts

# A sale is high-value if its value is strictly greater than this threshold.
HIGH_VALUE_THRESHOLD = 1000


def mean(total: Column, count: Column) -> Column:
    """Compute a mean from an exact sum, since ``avg`` keeps only four extra decimal places."""
    return try_divide(total.cast("double"), count)


def sum_counts(counts: Column | str) -> Column:
    """Sum partial counts, returning zero for empty input."""
    return coalesce(F.sum(counts), lit(0))


def additive_measures(threshold: int = HIGH_VALUE_THRESHOLD) -> list[Column]:
    """Return partial aggregates of fact rows that can be summed across groups."""
    value = col("total_value")
    return [
        F.count("*").alias("transactions"),
        F.count(value).alias("valued_transactions"),
        F.sum(value).alias("total_sales"),
        count_if(value > threshold).alias("high_value_transactions"),
        F.sum(when(value > threshold, value)).alias("high_value_sales"),
    ]


def partial_discount_aggregates() -> list[Column]:
    """Return the partial sum and count for the mean discount.

    Summing integer hundredths is exact, so equal means compare as equal.
    """
    return [
        F.sum((col("discount") * 100).cast("long")).alias("discount_hundredths"),
        F.count("discount").alias("discounts"),
    ]


def sales_measures() -> list[Column]:
    """Return the five sales measures, rolled up from the output of ``additive_measures``."""
    return [
        sum_counts("transactions").alias("transactions"),
        sum_amounts("total_sales").alias("total_sales"),
        mean(F.sum("total_sales"), F.sum("valued_transactions")).alias("avg_sale"),
        sum_counts("high_value_transactions").alias("high_value_transactions"),
        sum_amounts("high_value_sales").alias("high_value_sales"),
    ]
