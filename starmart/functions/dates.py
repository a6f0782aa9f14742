"""Date and time helpers. Values are timezone-naive, so time zone settings never affect results."""

import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    month,
    regexp_replace,
    sequence,
    substring_index,
    trunc,
    when,
    year,
)

# Supported sale date formats, in the order they are tried. Y is a four-digit year;
# M, D, h, m and s match one or two digits; all other characters are literals.
MONTH_FIRST_FORMATS = (
    "Y/M/D h:m:s",
    "Y-M-DTh:m:s",
    "Y-M-DTh:m:sZ",
    "M-D-Y",
    "Y-M-D h:m:s",
    "Y-M-D",
)
DAY_FIRST_FORMATS = (
    "Y/M/D h:m:s",
    "Y-M-DTh:m:s",
    "Y-M-DTh:m:sZ",
    "D-M-Y",
    "Y-M-D h:m:s",
    "Y-M-D",
)

EPOCH = datetime(1970, 1, 1)

_PART_PATTERNS = {"Y": "(?!0000)[0-9]{4}", **dict.fromkeys("MDhms", "[0-9]{1,2}")}


def _parse_with_format(text: Column, date_format: str) -> Column:
    pattern = "".join(
        (
            f"(?<{symbol}>{_PART_PATTERNS[symbol]})"
            if symbol in _PART_PATTERNS
            else re.escape(symbol)
        )
        for symbol in date_format
    )
    pattern = rf"\A{pattern}\z"
    parts = {
        part: f"${{{part}}}" if part in date_format else "0" for part in _PART_PATTERNS
    }
    iso_text = regexp_replace(text, pattern, "{Y}-{M}-{D} {h}:{m}:{s}".format(**parts))
    # Unlike try_to_timestamp, a cast never converts through the session time zone.
    return when(text.rlike(pattern), iso_text.try_cast("timestamp_ntz"))


def parse_sale_timestamp(
    text: Column, layouts: Sequence[str] = MONTH_FIRST_FORMATS
) -> Column:
    """Parse the text using the first format that fully matches and yields a valid timestamp."""
    return coalesce(*[_parse_with_format(text, date_format) for date_format in layouts])


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat(" ")).cast("timestamp_ntz")


def to_micros(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since the Unix epoch."""
    return (
        (timestamp - timestamp_literal(EPOCH)).cast("decimal(19,6)") * 1_000_000
    ).cast("long")


def from_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a ``timestamp_ntz``."""
    return timestamp_literal(EPOCH) + micros * expr("INTERVAL '0.000001' SECOND")


def to_day(column: str) -> Column:
    """Cast a timestamp column to a date."""
    return col(column).cast("date")


def month_start(column: str) -> Column:
    """Truncate to the first day of the month, which is cheaper to group by than a month label."""
    return trunc(to_day(column), "month")


def month_label(column: str) -> Column:
    """Format the month as ``yyyy-MM``."""
    return substring_index(to_day(column).cast("string"), "-", 2)


def month_index(column: str) -> Column:
    """Return the months since year zero, for counting calendar months between two dates."""
    return year(column) * 12 + month(column)


def month_sequence(start: Column, end: Column) -> Column:
    """Return an array of month start dates from ``start`` to ``end``, inclusive."""
    return sequence(start, end, expr("INTERVAL 1 MONTH"))


def format_timestamp(column: str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return substring_index(col(column).cast("string"), ".", 1)
