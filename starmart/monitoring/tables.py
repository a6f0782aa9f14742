"""Profiles and integrity checks of the stored tables."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    length,
    lit,
    stack,
    struct,
    when,
)

from starmart import schemas
from starmart.functions.cleaning import (
    NOT_AVAILABLE,
    is_blank,
    normalize_customer_id,
    parse_integer,
)
from starmart.functions.measures import sum_counts
from starmart.layers import gold
from starmart.layers.customers import CLEANERS
from starmart.operators.frequent import frequent_values
from starmart.operators.rules import Rule, check_primary_key, count_violations
from starmart.operators.stacking import union_with_label


def column_profile(df: DataFrame) -> DataFrame:
    """Profile each column: null and exact distinct counts, plus blanks and max length for strings.

    Each column is scanned separately in its native type, which is cheap with a columnar format.
    """

    def profile_column(name: str) -> DataFrame:
        value, row_count = col("value"), col("count")
        is_text = lit(df.schema[name].dataType == schemas.TEXT)
        text = when(is_text, value.cast("string"))
        value_counts = df.groupBy(col(name).alias("value")).count()
        return value_counts.agg(
            sum_counts(row_count).alias("total_rows"),
            sum_counts(when(value.isNull(), row_count)).alias("null_rows"),
            count(value).alias("distinct_values"),
            when(is_text, sum_counts(when(is_blank(text), row_count))).alias(
                "blank_rows"
            ),
            F.max(length(text)).alias("max_length"),
        )

    return union_with_label(
        "column_name", {name: profile_column(name) for name in df.columns}
    )


def key_violations(
    sales_raw: DataFrame, customers_raw: DataFrame, silver_sales: DataFrame
) -> DataFrame:
    """Return the null and duplicate keys that the loads must resolve to satisfy primary keys."""
    sales = sales_raw.select(*schemas.SALE.names)
    customers = customers_raw.select(*schemas.CUSTOMER_RECORD.names)
    products = silver_sales.select("product_id", "product_name", "category").distinct()
    checks = {
        "sales": check_primary_key(sales, col("transaction_id")),
        "customers": check_primary_key(
            customers, normalize_customer_id(col("customer_id"))
        ),
        "products": check_primary_key(products, col("product_id")),
    }
    return union_with_label("entity", checks)


def gold_integrity(
    facts: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Count ``violations`` of each star schema constraint, which file storage cannot enforce."""

    def check_table(df: DataFrame, key: str, rules: list[Rule]) -> DataFrame:
        invalid_keys = check_primary_key(df.select(key), col(key))
        key_summary = invalid_keys.agg(lit(f"{key}_key"), sum_counts("occurrences"))
        return count_violations(df, rules).union(key_summary)

    # Deduplicate the dimension keys so the join cannot fan out fact rows.
    keys = (
        customers.select("customer_id").distinct(),
        products.select("product_id").distinct(),
    )
    flagged_facts = gold.flag_orphans(facts, *keys)
    fact_rules = [
        *gold.fact_constraints(time="transaction_datetime"),
        *gold.foreign_key_rules(),
    ]
    checks = {
        "gold_transactions": check_table(flagged_facts, "transaction_id", fact_rules),
        "gold_customers": check_table(
            customers, "customer_id", gold.customer_constraints()
        ),
        "gold_products": check_table(
            products, "product_id", gold.product_constraints()
        ),
    }
    return union_with_label("table_name", checks)


def cleaning_impact(customers_raw: DataFrame) -> DataFrame:
    """Count each customer field's raw values by outcome: missing, kept, rewritten or lost."""

    def classify_outcome(name: str) -> Column:
        raw = col(name)
        cleaned = CLEANERS[name](raw).cast("string")
        is_lost = (
            parse_integer(raw).isNull()
            if name == "loyalty_points"
            else cleaned.isNull()
        )
        return (
            when(raw.isNull() | is_blank(raw), "missing")
            .when(cleaned == raw, "kept")
            .when(is_lost | (cleaned == NOT_AVAILABLE), "lost")
            .otherwise("rewritten")
            .alias(name)
        )

    return (
        customers_raw.select(*map(classify_outcome, CLEANERS))
        .groupBy(*CLEANERS)
        .count()
        .unpivot("count", list(CLEANERS), "field", "outcome")
        .groupBy("field", "outcome")
        .agg(F.sum("count").alias("row_count"))
    )


def layer_reconciliation(
    raw: DataFrame, silver: DataFrame, facts: DataFrame
) -> DataFrame:
    """Count sales by the layers they appear in, along with mismatches between silver and gold."""
    compare_cols = [
        "quantity",
        "discount",
        col("price").cast(schemas.GOLD_PRICE),
        "region",
    ]
    fact_time = col("transaction_datetime").alias("date")
    layer_dfs = [
        raw.select("transaction_id", lit(1).alias("raw")).dropna(),
        silver.select("transaction_id", struct(*compare_cols, "date").alias("silver")),
        facts.select("transaction_id", struct(*compare_cols, fact_time).alias("gold")),
    ]
    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            layer_dfs,
        )
        .groupBy("transaction_id")
        .agg(
            count("raw").alias("raw_rows"),
            F.max("silver").alias("silver"),
            F.max("gold").alias("gold"),
        )
        .groupBy(
            (col("raw_rows") > 0).alias("in_raw"),
            isnotnull("silver").alias("in_silver"),
            isnotnull("gold").alias("in_gold"),
        )
        .agg(
            count("*").alias("transactions"),
            F.sum("raw_rows").alias("raw_rows"),
            count_if(col("silver") != col("gold")).alias("differing"),
        )
    )


def frequent_keys(raw: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return the hot customer and product keys in raw sales, which cause shuffle skew."""
    customer_id = normalize_customer_id(col("customer_id"))
    keys = raw.select(
        stack(lit(2), lit("customer"), customer_id, lit("product"), "product_id").alias(
            "entity", "key"
        )
    )
    hot_keys = frequent_values(keys, col("entity"), col("key"), min_share).dropna()
    return hot_keys.select(
        col("group").alias("entity"), col("value").alias("key_value"), "estimated_rows"
    )
