"""Linear regression of purchase quantity on discount."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    isnotnull,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
)

# Smaller magnitudes are treated as floating-point noise around zero.
EPSILON = 1e-9


def _snap_to_zero(value: Column) -> Column:
    return when(F.abs(value) < EPSILON, 0.0).otherwise(value)


def discount_response(facts: DataFrame) -> DataFrame:
    """Fit a least squares regression of quantity on discount per product, in one aggregation.

    The regression outputs are null if the discount is constant. ``r_squared`` is also null if the
    quantity is constant.
    """
    discount_varies = F.min("discount") < F.max("discount")
    both_vary = discount_varies & (F.min("quantity") < F.max("quantity"))
    regression_stats = {
        "intercept": when(discount_varies, regr_intercept("quantity", "discount")),
        "slope": when(discount_varies, regr_slope("quantity", "discount")),
        "r_squared": when(both_vary, regr_r2("quantity", "discount")),
    }
    return (
        facts.filter(isnotnull("discount"))
        .groupBy("product_id")
        .agg(
            count("*").alias("observations"),
            *[
                _snap_to_zero(value).alias(name)
                for name, value in regression_stats.items()
            ],
        )
    )
