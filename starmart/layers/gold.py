"""Build the gold star schema from silver.

File storage does not enforce constraints, so they are validated here as data quality rules.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from starmart.functions.money import DiscountUnit, total_value, amount_overflows
from starmart.layers.audit import add_audit_timestamp
from starmart.operators.joins import (
    join_dimension,
    prefilter_for_join,
    split_join_candidates,
)
from starmart.operators.merge import latest_per_key, merge
from starmart.operators.rules import (
    ERRORS,
    Rule,
    ValidationSplit,
    violates_any_rule,
    max_lengths,
    not_null,
    split_by_rules,
)


def product_constraints() -> list[Rule]:
    """Return the not-null and length constraints of the product dimension."""
    return [
        *not_null("product_id", "product_name"),
        *max_lengths(product_id=20, product_name=255, category=100),
    ]


def customer_constraints() -> list[Rule]:
    """Return the not-null and length constraints of the customer dimension."""
    return [
        *not_null("customer_id", "customer_name"),
        *max_lengths(customer_id=20, customer_name=255, email=255, region=50),
    ]


def fact_constraints(
    unit: DiscountUnit = DiscountUnit.FRACTION, time: str = "date"
) -> list[Rule]:
    """Return the constraints of the fact table, excluding foreign keys."""
    return [
        *not_null("customer_id", "product_id", "quantity", "price", time),
        *max_lengths(transaction_id=30, customer_id=20, product_id=20, region=50),
        Rule("quantity_range", col("quantity") <= 0),
        Rule("discount_range", ~col("discount").between(0, 100)),
        Rule("total_value_range", amount_overflows(unit)),
    ]


def build_products(silver_sales: DataFrame, run_time: datetime) -> DataFrame:
    """Build one row per product from its last updated sale that passes the product constraints."""
    order_cols = ["update_date", "transaction_id"]
    candidates = silver_sales.filter(~violates_any_rule(product_constraints())).select(
        "product_id", "product_name", "category", *order_cols
    )
    products = latest_per_key(candidates, ["product_id"], order_cols).drop(*order_cols)
    return add_audit_timestamp(
        add_audit_timestamp(products, run_time, "insert_date"), run_time
    )


def upsert_products(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert changes into the product dimension, preserving ``insert_date`` on existing rows."""
    return merge(stored, changes, "product_id", keep=["insert_date"])


def flag_orphans(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Add ``missing_customer`` and ``missing_product`` flags. Null foreign keys are not flagged."""
    flagged = sales
    for flag_col, join_key, dimension in (
        ("missing_customer", "customer_id", customers),
        ("missing_product", "product_id", products),
    ):
        dimension_keys = dimension.select(join_key, lit(False).alias(flag_col))
        flagged = join_dimension(
            flagged, dimension_keys, join_key, spread_by="transaction_id"
        )
        flagged = flagged.withColumn(flag_col, coalesce(flag_col, isnotnull(join_key)))
    return flagged.select(*sales.columns, "missing_customer", "missing_product")


def check_foreign_keys(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> ValidationSplit:
    """Split sales into rows that pass both foreign key checks and flagged orphans."""
    flagged = flag_orphans(sales, customers, products)
    is_orphan = col("missing_customer") | col("missing_product")
    return ValidationSplit(
        flagged.filter(~is_orphan).select(*sales.columns), flagged.filter(is_orphan)
    )


def foreign_key_rules() -> list[Rule]:
    """Return foreign key rules based on the flags added by ``flag_orphans``."""
    return [
        Rule("customer_id_unknown", col("missing_customer")),
        Rule("product_id_unknown", col("missing_product")),
    ]


def find_quarantine_candidates(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    unit: DiscountUnit = DiscountUnit.FRACTION,
) -> DataFrame:
    """Return a superset of the sales that violate a constraint or lack a dimension row.

    Only the distinct customer and product ids are shuffled to find them.
    """
    is_invalid = violates_any_rule(fact_constraints(unit))
    candidates = sales.filter(is_invalid)
    remaining = sales.filter(~is_invalid)
    for key, dimension in (("customer_id", customers), ("product_id", products)):
        unmatched_keys = (
            sales.select(key).distinct().join(dimension.select(key), key, "anti")
        )
        orphan_candidates, remaining = split_join_candidates(
            remaining, unmatched_keys, key
        )
        candidates = candidates.union(orphan_candidates)
    return candidates


def get_quarantined_sales(
    sales: DataFrame,
    facts: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    unit: DiscountUnit = DiscountUnit.FRACTION,
) -> DataFrame:
    """Return the sales that fail fact table validation, with all violations in ``dq_errors``.

    Foreign keys are enforced only for new sales, because an existing fact keeps its customer and
    product. ``is_orphan`` marks the sales that fail only foreign key checks.
    """
    constraints = fact_constraints(unit)
    existing_ids = facts.select("transaction_id", lit(True).alias("is_stored"))
    is_new = isnull("is_stored")
    fk_rules = [
        Rule(message, is_new & violation) for message, violation in foreign_key_rules()
    ]
    candidates = (
        flag_orphans(sales, customers, products)
        .filter(violates_any_rule([*constraints, *foreign_key_rules()]))
        .join(
            prefilter_for_join(existing_ids, sales, "transaction_id"),
            "transaction_id",
            "left",
        )
    )
    quarantined = split_by_rules(candidates, [*constraints, *fk_rules]).failed
    return quarantined.select(
        *sales.columns, ERRORS, (~violates_any_rule(constraints)).alias("is_orphan")
    )


def build_fact(
    sales: DataFrame, run_time: datetime, unit: DiscountUnit = DiscountUnit.FRACTION
) -> DataFrame:
    """Build fact rows: add ``total_value`` and an audit timestamp, and drop product attributes."""
    with_total = sales.withColumn("total_value", total_value(unit))
    facts = with_total.withColumnRenamed("date", "transaction_datetime")
    return add_audit_timestamp(facts.drop("product_name", "category"), run_time)


def upsert_facts(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert facts, preserving the foreign keys and ``insert_date`` of existing rows."""
    preserved_cols = ["customer_id", "product_id", "insert_date"]
    return merge(stored, changes, "transaction_id", preserved_cols)


def find_unsynced_sale_ids(sales: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the ids of sales whose fact row is missing or differs in an updatable column."""
    source = sales.select(
        "transaction_id", "quantity", "discount", "price", "region", "date"
    )
    target = facts.withColumnRenamed("transaction_datetime", "date").select(
        *source.columns
    )
    join_on = [
        col(f"sold.{name}").eqNullSafe(col(f"booked.{name}")) for name in source.columns
    ]
    return (
        source.alias("sold")
        .join(target.alias("booked"), join_on, "anti")
        .select("transaction_id")
    )


def find_value_mismatches(
    facts: DataFrame, unit: DiscountUnit = DiscountUnit.FRACTION
) -> DataFrame:
    """Return facts whose stored ``total_value`` differs from the recomputed one, with the cause."""
    stored_value = col("total_value")
    cause = (
        when(stored_value.isNull(), "missing")
        .when(stored_value == total_value(DiscountUnit.PERCENT), "percent")
        .otherwise("other")
    )
    comparison = facts.select(
        "transaction_id",
        stored_value.alias("booked_value"),
        total_value(unit).alias("restated_value"),
        cause.alias("cause"),
    )
    return comparison.filter(
        ~coalesce("restated_value", "booked_value").eqNullSafe(col("booked_value"))
    )


def restate_facts(
    facts: DataFrame, unit: DiscountUnit = DiscountUnit.FRACTION
) -> DataFrame:
    """Recompute ``total_value``, falling back to the stored value when the result is null."""
    return facts.withColumn("total_value", coalesce(total_value(unit), "total_value"))
