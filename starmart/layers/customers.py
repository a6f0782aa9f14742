"""Customer transformations from feed records to the raw and silver layers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    map_contains_key,
    spark_partition_id,
    try_element_at,
    upper,
    when,
)

from starmart import schemas
from starmart.functions import cleaning
from starmart.layers.audit import get_latest_records
from starmart.operators.history import version_history
from starmart.operators.joins import join_dimension
from starmart.operators.merge import change_set, latest_per_key, merge
from starmart.operators.rules import (
    Rule,
    ValidationSplit,
    violates_any_rule,
    split_by_rules,
)

# Maximum lengths for names and emails at ingestion, and for ids and regions in silver.
MAX_RAW_FIELD_LENGTH = 50
MAX_CODE_LENGTH = 20

# Defaults for fields that are absent from a record, as opposed to explicitly null.
FIELD_DEFAULTS = {"region": cleaning.NOT_AVAILABLE, "loyalty_points": "0"}

CLEANERS = {
    "customer_id": cleaning.normalize_customer_id,
    "customer_name": cleaning.clean_name,
    "email": cleaning.clean_email,
    "region": cleaning.clean_region,
    "join_date": cleaning.parse_join_date,
    "loyalty_points": cleaning.clamp_loyalty_points,
}


def standardize_customers(records: DataFrame, trim: bool = False) -> DataFrame:
    """Convert feed records to raw rows, filling nulls with empty strings and lowercasing emails."""

    def standardize_field(name: str) -> Column:
        value = coalesce(f"record.{name}", lit(""))
        value = F.trim(value) if trim else value
        return (lower(value) if name == "email" else value).alias(name)

    fields = [standardize_field(name) for name in schemas.CUSTOMER_RECORD.names]
    return records.select(*schemas.ORIGIN.names, *fields, "insert_date")


def intake_rules() -> dict[str, Rule]:
    """Return the raw-layer validation rules for standardized records, keyed by error column."""

    def max_length_rule(name: str) -> Rule:
        return Rule(
            f"{name} length > {MAX_RAW_FIELD_LENGTH}",
            length(name) > MAX_RAW_FIELD_LENGTH,
        )

    return {
        "err_customer_id": Rule(
            "customer_id is NULL", cleaning.is_blank(col("customer_id"))
        ),
        "err_email": max_length_rule("email"),
        "err_customer_name": max_length_rule("customer_name"),
    }


def split_customers(
    standardized: DataFrame, extra_rules: Mapping[str, Rule] | None = None
) -> ValidationSplit:
    """Split records into accepted and rejected, adding one error column per rule to the rejects.

    ``extra_rules`` maps new error column names to custom rules.
    """
    if conflicting_columns := set(extra_rules or ()) & {
        *standardized.columns,
        *intake_rules(),
    }:
        raise ValueError(
            f"An added rule needs a column of its own, not {sorted(conflicting_columns)}"
        )
    rules = {**intake_rules(), **(extra_rules or {})}
    is_rejected = violates_any_rule(list(rules.values()))
    error_columns = {
        column: when(is_violated, message).otherwise("")
        for column, (message, is_violated) in rules.items()
    }
    return ValidationSplit(
        standardized.filter(~is_rejected),
        standardized.filter(is_rejected).withColumns(error_columns),
    )


def apply_defaults(
    records: DataFrame,
    fields: Sequence[str],
    defaults: Mapping[str, str] = FIELD_DEFAULTS,
) -> DataFrame:
    """Extract ``fields`` from map records, defaulting missing keys and preserving explicit nulls."""
    record = col("record")
    values = {name: try_element_at(record, lit(name)) for name in fields}
    defaults_used = lit(0)
    for name in fields:
        if name in defaults:
            is_missing = ~map_contains_key(record, name)
            values[name] = when(is_missing, defaults[name]).otherwise(values[name])
            defaults_used += is_missing.cast("int")
    return records.select(
        *schemas.ORIGIN.names,
        *[value.alias(name) for name, value in values.items()],
        defaults_used.alias("defaults_used"),
    )


def clean_customers(raw: DataFrame) -> DataFrame:
    """Drop raw rows without a valid customer id and normalize all six fields."""
    valid = raw.filter(col("customer_id").rlike(cleaning.CUSTOMER_ID_PATTERN))
    return valid.withColumns(
        {name: clean(col(name)) for name, clean in CLEANERS.items()}
    )


def strict_rules(regions: Sequence[str]) -> list[Rule]:
    """Return optional rules to reject raw values that cleaning would otherwise replace or accept."""
    points = cleaning.parse_integer(col("loyalty_points"))
    points_in_range = points.between(0, cleaning.MAX_LOYALTY_POINTS)
    is_known_region = upper(F.trim("region")).isin(list(regions))
    return [
        Rule("Invalid email", cleaning.clean_email(col("email")).isNull()),
        Rule("Invalid loyalty_points", ~points_in_range.eqNullSafe(True)),
        Rule("Invalid region", ~is_known_region.eqNullSafe(True)),
    ]


def validate_customers(
    raw: DataFrame, extra_rules: Sequence[Rule] = ()
) -> ValidationSplit:
    """Clean the raw rows that are valid for silver. Quarantine the rest unchanged, with reasons."""
    customer_id = cleaning.normalize_customer_id(col("customer_id"))
    region = cleaning.clean_region(col("region"))
    rules = [
        Rule("customer_id_unusable", customer_id.isNull()),
        Rule("customer_id_length", length(customer_id) > MAX_CODE_LENGTH),
        Rule("region_length", length(region) > MAX_CODE_LENGTH),
        *extra_rules,
    ]
    valid, quarantined = split_by_rules(raw, rules)
    return ValidationSplit(clean_customers(valid), quarantined)


def filter_to_customers(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Return all ``raw`` rows for the customers in ``cleaned``, regardless of load time."""
    keyed_raw = raw.withColumn(
        "known_as", cleaning.normalize_customer_id(col("customer_id"))
    )
    customer_ids = cleaned.select(col("customer_id").alias("known_as")).distinct()
    matched = join_dimension(
        keyed_raw, customer_ids, "known_as", spread_by=spark_partition_id(), how="inner"
    )
    return matched.select(*raw.columns)


def upsert_customers(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert ``changes`` into ``stored``, preserving only ``insert_date`` on matched rows."""
    return merge(stored, changes, "customer_id", keep=["insert_date"])


def preview_upsert(silver: DataFrame, raw: DataFrame) -> DataFrame:
    """Preview the column-level changes from upserting each customer's latest raw row."""
    latest_records = get_latest_records(validate_customers(raw).passed, "customer_id")
    changes = change_set(
        silver, latest_records, "customer_id", schemas.CUSTOMER_ATTRIBUTES
    )
    return changes.select("customer_id", "change_type", "changed_columns")


def repair_new_customer_rejects(rejects: DataFrame, silver: DataFrame) -> DataFrame:
    """Return rejected records for customers not in silver, with overlong values set to null.

    Without this repair, their sales would stay quarantined indefinitely. Existing customers are
    excluded because the cleared values would overwrite their data in silver.
    """
    customer_id = cleaning.normalize_customer_id(col("customer_id"))
    keyed_rejects = rejects.withColumn("known_as", customer_id).filter(
        isnotnull("known_as")
    )
    existing_ids = silver.select(
        col("customer_id").alias("known_as"), lit(True).alias("is_known")
    )
    repaired_columns = {
        name: when(length(name) <= MAX_RAW_FIELD_LENGTH, col(name))
        for name in ("customer_name", "email")
    }
    joined = join_dimension(
        keyed_rejects, existing_ids, "known_as", spread_by=spark_partition_id()
    )
    return (
        joined.filter(isnull("is_known"))
        .withColumns(repaired_columns)
        .select(*rejects.columns)
    )


def build_customer_snapshots(raw: DataFrame) -> DataFrame:
    """Clean and deduplicate to one row per customer and load, breaking ties by greatest values."""
    cleaned = clean_customers(raw).select(*schemas.CUSTOMERS_RAW.names)
    return latest_per_key(cleaned, ["customer_id", "insert_date"])


def customer_history(raw: DataFrame) -> DataFrame:
    """Build the SCD Type 2 customer history, with a validity period for each version."""
    return version_history(build_customer_snapshots(raw), "customer_id", "insert_date")
