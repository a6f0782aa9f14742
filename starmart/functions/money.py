"""Exact decimal arithmetic for sale amounts, based on ``quantity``, ``price`` and ``discount``."""

from decimal import Decimal
from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from starmart.schemas import AMOUNT, TOTAL

# Smallest absolute value that overflows an amount column after rounding to cents.
AMOUNT_LIMIT = Decimal("999999999999.995")


class DiscountUnit(StrEnum):
    """Unit of a stored discount: 0.05 means 5% as ``FRACTION`` and 0.05% as ``PERCENT``."""

    FRACTION = "fraction"
    PERCENT = "percent"


def exact_net_amount(unit: DiscountUnit = DiscountUnit.FRACTION) -> Column:
    """Compute quantity times price, net of discount, without rounding."""
    discount = col("discount")
    if DiscountUnit(unit) is DiscountUnit.PERCENT:
        discount = discount * lit(Decimal("0.01"))
    return col("quantity") * col("price") * (1 - discount)


def total_value(unit: DiscountUnit = DiscountUnit.FRACTION) -> Column:
    """Round the net amount to cents, half away from zero. Return null on overflow."""
    return exact_net_amount(unit).try_cast(AMOUNT)


def amount_overflows(unit: DiscountUnit = DiscountUnit.FRACTION) -> Column:
    """Check whether the net amount overflows an amount column."""
    return F.abs(exact_net_amount(unit)) >= lit(AMOUNT_LIMIT)


def sum_amounts(amount: Column | str) -> Column:
    """Sum amounts or partial sums and cast to the reporting type. Return null for empty input."""
    return F.sum(amount).cast(TOTAL)


def coalesce_zero(total: Column | str) -> Column:
    """Replace a null total with zero."""
    return coalesce(total, lit(0)).cast(TOTAL)
