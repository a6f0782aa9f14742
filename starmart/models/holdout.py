"""Time-based holdout that reserves the latest days of the fact table for model evaluation."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_holdout_start(df: DataFrame, column: str, days: int) -> date:
    """Return the start of a window of ``days`` ending on the latest date in ``column``.

    If ``days`` is zero, return the day after the latest date.
    """
    last_day = df.agg(F.max(column).cast("date")).first()[0]
    # Empty input has nothing to split, so fall back to an arbitrary date.
    return (last_day or date(2000, 1, 1)) - timedelta(days=days - 1)
