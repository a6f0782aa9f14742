"""Transform sales feed records into the raw and silver layers."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    struct,
    try_subtract,
    try_variant_get,
)

from starmart import schemas
from starmart.functions.cleaning import (
    fill_missing_discount,
    normalize_customer_id,
    parse_decimal,
    parse_integer,
)
from starmart.functions.dates import (
    MONTH_FIRST_FORMATS,
    format_timestamp,
    parse_sale_timestamp,
)
from starmart.layers.audit import get_latest_records, add_audit_timestamp
from starmart.operators.joins import prefilter_for_join
from starmart.operators.merge import change_set, merge
from starmart.operators.rules import (
    Rule,
    ValidationSplit,
    violates_any_rule,
    split_by_rules,
    tag_errors,
)
from starmart.sources.feeds import as_text


def flatten_sales(
    records: DataFrame, date_formats: Sequence[str] = MONTH_FIRST_FORMATS
) -> DataFrame:
    """Flatten nested feed records into typed raw rows. Unparseable values become null."""
    record = col("record")

    def product_field(name: str) -> Column:
        return as_text(try_variant_get(record["product"], f"$.{name}", "variant"))

    return records.select(
        *schemas.ORIGIN.names,
        as_text(record["transaction_id"]).alias("transaction_id"),
        as_text(record["customer_id"]).alias("customer_id"),
        product_field("id").alias("product_id"),
        product_field("name").alias("product_name"),
        product_field("category").alias("category"),
        parse_decimal(product_field("price"), schemas.PRICE).alias("price"),
        parse_integer(record["quantity"]).alias("quantity"),
        parse_decimal(record["discount"], schemas.DISCOUNT).alias("discount"),
        parse_sale_timestamp(record["date"], date_formats).alias("date"),
        as_text(record["region"]).alias("region"),
        "insert_date",
    )


def build_sale_struct() -> Column:
    """Build a nested feed record from flat sale columns; the inverse of ``flatten_sales``."""
    product = struct(
        col("product_id").alias("id"),
        col("product_name").alias("name"),
        "category",
        "price",
    )
    return struct(
        "transaction_id",
        "customer_id",
        product.alias("product"),
        "quantity",
        "discount",
        format_timestamp("date").alias("date"),
        "region",
    )


def repair_quantity(sales: DataFrame) -> DataFrame:
    """Make negative quantities positive, leaving values that would overflow unchanged."""
    negated = try_subtract(lit(0), "quantity")
    return sales.withColumn("quantity", greatest("quantity", negated))


def clean_sales(raw: DataFrame) -> DataFrame:
    """Normalise the customer id and fill in a missing discount."""
    return raw.withColumns(
        {
            "customer_id": normalize_customer_id(col("customer_id")),
            "discount": fill_missing_discount(col("discount")),
        }
    )


def sales_rules(extra_rules: Sequence[Rule] = ()) -> list[Rule]:
    """Return the silver validation rules for cleaned sales, in the order failures are reported."""
    return [
        Rule("Missing transaction_id", isnull("transaction_id")),
        Rule("Missing customer_id", isnull("customer_id")),
        Rule("Missing price", isnull("price")),
        Rule("Invalid quantity", col("quantity") <= 0),
        Rule("Invalid discount", ~col("discount").between(0, 1)),
        *extra_rules,
    ]


def validate_sales(raw: DataFrame, extra_rules: Sequence[Rule] = ()) -> DataFrame:
    """Clean every row and list its rule violations in ``dq_errors``."""
    return tag_errors(clean_sales(raw), sales_rules(extra_rules))


def split_sales(raw: DataFrame, extra_rules: Sequence[Rule] = ()) -> ValidationSplit:
    """Clean sales and split them into valid and invalid rows."""
    return split_by_rules(clean_sales(raw), sales_rules(extra_rules))


def build_reject_records(invalid_sales: DataFrame, run_time: datetime) -> DataFrame:
    """Build audit records for invalid sales, with timestamps formatted as strings."""
    timestamp_cols = ("date", "insert_date", "update_date")
    rejects = add_audit_timestamp(invalid_sales, run_time)
    return rejects.withColumns(
        {name: format_timestamp(name) for name in timestamp_cols}
    )


def compute_load_metrics(
    raw: DataFrame, *group_cols: str, extra_rules: Sequence[Rule] = ()
) -> DataFrame:
    """Compute load counts and ``last_insert_date``, per group or for all of ``raw``."""
    flagged = clean_sales(raw.withColumn("filled", isnull("discount"))).withColumn(
        "invalid", violates_any_rule(sales_rules(extra_rules))
    )
    return flagged.groupBy(*group_cols).agg(
        count("*").alias("input_rows"),
        count_if("filled").alias("discounts_filled"),
        count_if(isnull("date")).alias("bad_dates"),
        count_if(~col("invalid")).alias("valid_rows"),
        count_if("invalid").alias("invalid_rows"),
        F.max("insert_date").alias("last_insert_date"),
    )


def deduplicate_batch(valid_sales: DataFrame) -> DataFrame:
    """Deduplicate to one row per sale, as if its ``versions`` had been upserted in order.

    Each row has the values of the latest version, loaded at ``last_insert_date``, and the
    ``insert_date`` of the earliest.
    """
    latest = get_latest_records(
        valid_sales,
        "transaction_id",
        first_load=F.min("insert_date"),
        versions=count("*"),
    )
    return latest.select(
        *schemas.SALE.names,
        col("first_load").alias("insert_date"),
        col("insert_date").alias("last_insert_date"),
        "versions",
    )


def upsert_sales(silver: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert changes into silver, preserving ``insert_date`` on existing rows."""
    return merge(silver, changes, "transaction_id", keep=["insert_date"])


def preview_upsert(silver: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Report each sale's change type and changed columns for a ``deduplicate_batch`` result."""
    changes = change_set(
        silver, deduplicated, "transaction_id", schemas.SALE_ATTRIBUTES
    )
    return changes.select(
        "transaction_id", "change_type", "changed_columns", "versions"
    )


def get_replayable_sales(
    corrected: DataFrame, raw: DataFrame, extra_rules: Sequence[Rule] = ()
) -> DataFrame:
    """Return the latest valid record per sale from corrected ``build_reject_records`` output.

    A sale is excluded if ``raw`` has a valid version from the same second or later, so a replay
    never overwrites a correction that the source has sent in the meantime.
    """
    casts = {name: col(name).try_cast(schemas.TIME) for name in ("date", "insert_date")}
    typed = corrected.withColumns(casts).select(*schemas.SALES_RAW.names)
    latest_valid_loads = (
        split_sales(prefilter_for_join(raw, corrected, "transaction_id"), extra_rules)
        .passed.groupBy("transaction_id")
        .agg(F.max("insert_date").alias("settled_at"))
    )
    return (
        get_latest_records(split_sales(typed, extra_rules).passed, "transaction_id")
        .join(latest_valid_loads, "transaction_id", "left")
        .filter(isnull("settled_at") | (col("settled_at") < col("insert_date")))
        .drop("settled_at")
    )
