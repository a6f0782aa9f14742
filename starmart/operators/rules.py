"""Declarative data quality rules: lists of messages and conditions that callers can extend."""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    inline,
    length,
    lit,
    struct,
    when,
)

ERRORS = "dq_errors"


class Rule(NamedTuple):
    """A rule that a row violates if ``broken`` is true. As in a SQL CHECK, null passes."""

    message: str
    broken: Column


class ValidationSplit(NamedTuple):
    """The valid and invalid rows, which together cover the entire input."""

    passed: DataFrame
    failed: DataFrame


def not_null(*columns: str) -> list[Rule]:
    """Build a ``<column>_null`` rule for each column."""
    return [Rule(f"{name}_null", col(name).isNull()) for name in columns]


def max_lengths(**limits: int) -> list[Rule]:
    """Build a ``<column>_length`` rule for each column, given its maximum length in code points."""
    return [
        Rule(f"{name}_length", length(name) > limit) for name, limit in limits.items()
    ]


def violates_any_rule(rules: Sequence[Rule]) -> Column:
    """Flag rows that violate any rule. Never null, so the flag and its negation cover all rows."""
    return coalesce(
        reduce(or_, (violated for _, violated in rules), lit(False)), lit(False)
    )


def format_errors(rules: Sequence[Rule]) -> Column:
    """Concatenate violated rules' messages in order with ``"; "``; empty for a valid row."""
    return concat_ws("; ", *[when(violated, message) for message, violated in rules])


def tag_errors(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add a ``dq_errors`` column listing the rules each row violates."""
    return df.withColumn(ERRORS, format_errors(rules))


def split_by_rules(df: DataFrame, rules: Sequence[Rule]) -> ValidationSplit:
    """Split ``df`` into valid and invalid rows, adding ``dq_errors`` to the invalid ones."""
    is_invalid = violates_any_rule(rules)
    return ValidationSplit(
        df.filter(~is_invalid), tag_errors(df.filter(is_invalid), rules)
    )


def check_constraints(
    df: DataFrame, rules: Sequence[Rule], *keep_cols: Column | str
) -> DataFrame:
    """Return one row per violation, with ``keep_cols`` and the rule's message as ``rule``."""
    messages = array(*[when(violated, message) for message, violated in rules])
    return (
        df.filter(violates_any_rule(rules))
        .select(*keep_cols, explode(messages).alias("rule"))
        .filter(col("rule").isNotNull())
    )


def count_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count ``violations`` per ``rule`` in a single pass, including rules with none."""
    counts = [
        struct(lit(message).alias("rule"), count_if(violated).alias("violations"))
        for message, violated in rules
    ]
    return df.agg(array(*counts).alias("counts")).select(inline("counts"))


def check_primary_key(df: DataFrame, key: Column) -> DataFrame:
    """Return null and duplicate ``key`` values with their total and distinct row counts."""
    return (
        df.groupBy(*df.columns)
        .agg(count("*").alias("copies"))
        .groupBy(key.alias("key_value"))
        .agg(F.sum("copies").alias("occurrences"), count("*").alias("variants"))
        .filter(col("key_value").isNull() | (col("occurrences") > 1))
    )
