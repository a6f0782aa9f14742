"""Record-level lineage of sales from landed files to the fact table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    max_by,
    nullif,
    struct,
    when,
)

from starmart import schemas
from starmart.functions.money import DiscountUnit
from starmart.layers.gold import fact_constraints
from starmart.layers.sales import validate_sales
from starmart.operators.joins import join_dimension, split_join_candidates
from starmart.operators.rules import ERRORS, Rule, format_errors

REJECTED = "rejected"
SUPERSEDED = "superseded"
HELD = "held"
BOOKED = "booked"
PENDING = "pending"


def _trace_latest_versions(
    latest: DataFrame,
    silver: DataFrame,
    quarantine: DataFrame,
    facts: DataFrame,
    unit: DiscountUnit,
) -> DataFrame:
    """Trace each sale's latest version (``winner``) through silver, quarantine and gold."""
    version = struct(*schemas.SALE_ATTRIBUTES)
    violations = format_errors(
        sorted(fact_constraints(unit), key=lambda rule: rule.message)
    )
    reason = coalesce(nullif(violations, lit("")), lit("orphan"))
    # A correction does not change a fact's customer or product, so those are not compared.
    source = col("sent")
    price = source["price"].cast(schemas.GOLD_PRICE)
    source_values = struct(
        source["quantity"], source["discount"], price, source["region"], source["date"]
    )
    fact_values = struct(
        "quantity", "discount", "price", "region", "transaction_datetime"
    )
    outcome = (
        when(~source.eqNullSafe(col("in_silver")), PENDING)
        .when(source == col("in_quarantine"), HELD)
        .when(source_values == col("in_gold"), BOOKED)
        .otherwise(PENDING)
    )
    key = "transaction_id"
    return (
        latest.join(silver.select(key, version.alias("in_silver")), key, "left")
        .join(
            quarantine.select(key, version.alias("in_quarantine"), reason.alias("why")),
            key,
            "left",
        )
        .join(
            facts.select(key, fact_values.alias("in_gold"), "total_value"), key, "left"
        )
        .select(key, "winner", outcome.alias("fate"), "why", "total_value")
    )


def trace_sales_records(
    raw: DataFrame,
    silver: DataFrame,
    quarantine: DataFrame,
    facts: DataFrame,
    extra_rules: Sequence[Rule] = (),
    unit: DiscountUnit = DiscountUnit.FRACTION,
) -> DataFrame:
    """Return the ``outcome`` of each raw row loaded from a file, with its ``reason`` or value.

    A record is rejected by validation, superseded by a later version of the sale, held in
    quarantine during promotion, or booked to the fact table. It is pending only until the
    downstream jobs catch up with the raw layer.
    """
    arrival = struct("insert_date", *schemas.ARRIVAL_ORDER)
    validated = validate_sales(raw, extra_rules).withColumn("arrival", arrival)
    records = validated.filter(isnotnull("file_name")).select(
        "transaction_id", "arrival", ERRORS
    )

    def prefilter(df: DataFrame) -> DataFrame:
        return split_join_candidates(df, records, "transaction_id")[0]

    latest = (
        prefilter(validated)
        .filter(col(ERRORS) == "")
        .groupBy("transaction_id")
        .agg(
            F.max("arrival").alias("winner"),
            max_by(struct(*schemas.SALE_ATTRIBUTES), "arrival").alias("sent"),
        )
    )
    statuses = _trace_latest_versions(
        latest, prefilter(silver), prefilter(quarantine), prefilter(facts), unit
    )
    outcome = (
        when(col(ERRORS) != "", REJECTED)
        .when(col("arrival") != col("winner"), SUPERSEDED)
        .otherwise(col("fate"))
    )
    reason = when(outcome == REJECTED, col(ERRORS)).when(outcome == HELD, col("why"))
    return join_dimension(
        records, statuses, "transaction_id", spread_by="arrival"
    ).select(
        *[col("arrival")[name].alias(name) for name in schemas.ARRIVAL_ORDER],
        "transaction_id",
        outcome.alias("outcome"),
        reason.alias("reason"),
        when(outcome == BOOKED, col("total_value")).alias("total_value"),
    )
