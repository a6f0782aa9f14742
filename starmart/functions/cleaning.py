"""Column-level cleaning rules. Invalid input yields null or a default instead of raising."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    substring_index,
    translate,
    trim,
    upper,
    when,
)
from pyspark.sql.types import DecimalType

from starmart.schemas import DISCOUNT

# Warehouse conventions for customer fields: missing-value placeholder, limits and valid formats.
NOT_AVAILABLE = "NA"
MAX_NAME_LENGTH = 100
MAX_EMAIL_LENGTH = 150
MAX_LOYALTY_POINTS = 1_000_000
CUSTOMER_ID_PATTERN = r"C[0-9]+"
NAME_SYMBOLS_PATTERN = r"[!@#$%^&*()]"
TRAILING_NUMBER_PATTERN = r"\s*[0-9]+\z"
EMAIL_PATTERN = r"\A[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"
JOIN_DATE_PATTERN = r"\A(?!0000)[0-9]{4}(-[0-9]{2}-[0-9]{2}(T|\z)|/[0-9]{2}/[0-9]{2}\z)"

_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL_PATTERN = r"\A *+[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]{1,4})? *+\z"


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or only spaces. Return null for null input."""
    return trim(text) == ""


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer from ASCII digits, returning null if invalid."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_decimal(text: Column, decimal_type: DecimalType) -> Column:
    """Parse a decimal, rounding half away from zero. Return null on invalid input or overflow."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast(decimal_type))


def fill_missing_discount(discount: Column) -> Column:
    """Replace a null discount with zero."""
    return coalesce(discount, lit(0).cast(DISCOUNT))


def normalize_customer_id(text: Column) -> Column:
    """Extract the first customer id, dropping padding, prefixes and repeats; null if not found."""
    # regexp_substr is equivalent but evaluates the regex twice.
    return get(regexp_extract_all(text, lit(CUSTOMER_ID_PATTERN), 0), 0)


def clean_name(text: Column) -> Column:
    """Strip a name's trailing number. Return ``NA`` if it is blank, too long or has symbols."""
    is_valid = (
        ~is_blank(text)
        & (length(text) <= MAX_NAME_LENGTH)
        & ~text.rlike(NAME_SYMBOLS_PATTERN)
    )
    name = trim(regexp_replace(text, TRAILING_NUMBER_PATTERN, ""))
    return when(is_valid, name).otherwise(NOT_AVAILABLE)


def clean_email(text: Column) -> Column:
    """Lowercase an email address, returning null if it is malformed or too long."""
    return when(
        (length(text) <= MAX_EMAIL_LENGTH) & text.rlike(EMAIL_PATTERN), lower(text)
    )


def clean_region(text: Column) -> Column:
    """Trim and uppercase a region, returning ``NA`` if it is missing or unknown."""
    region = upper(trim(text))
    return when(~region.isin("", "UNKNOWN"), region).otherwise(NOT_AVAILABLE)


def parse_join_date(text: Column) -> Column:
    """Parse a date from ``yyyy-MM-dd``, ``yyyy/MM/dd`` or an ISO timestamp; null if invalid."""
    date_text = translate(substring_index(text, "T", 1), "/", "-")
    return when(text.rlike(JOIN_DATE_PATTERN), date_text.try_cast("date"))


def clamp_loyalty_points(text: Column) -> Column:
    """Clamp loyalty points to the allowed range, returning zero for non-integer input."""
    return least(greatest(parse_integer(text), lit(0)), lit(MAX_LOYALTY_POINTS))
