"""Customer revenue, retention and identity resolution reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

from starmart.functions.dates import month_label, month_index, month_start
from starmart.functions.measures import HIGH_VALUE_THRESHOLD
from starmart.functions.money import sum_amounts, coalesce_zero
from starmart.layers.customers import clean_customers, build_customer_snapshots
from starmart.operators.components import connected_components
from starmart.operators.joins import join_dimension, with_group_aggregate
from starmart.operators.ordering import as_of_join, running_totals
from starmart.runtime import materialize


def customer_revenue_summary(
    facts: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    threshold: int = HIGH_VALUE_THRESHOLD,
) -> DataFrame:
    """Summarize transactions, revenue and top category per customer, including non-buyers."""
    categories = products.select("product_id", "category")
    is_rankable = isnotnull("category") & isnotnull("sales")
    category_sort_key = when(
        is_rankable, struct((-col("sales")).alias("shortfall"), "category")
    )
    purchases = (
        join_dimension(facts, categories, "product_id", spread_by="transaction_id")
        .groupBy("customer_id", "category")
        .agg(
            count("*").alias("transactions"),
            F.sum("total_value").alias("sales"),
            count_if(col("total_value") > threshold).alias("high_value"),
            F.min("transaction_datetime").alias("first_sale"),
            F.max("transaction_datetime").alias("last_sale"),
        )
        .groupBy("customer_id")
        .agg(
            F.sum("transactions").alias("transactions"),
            sum_amounts("sales").alias("total_sales"),
            F.sum("high_value").alias("high_value_transactions"),
            F.min("first_sale").alias("first_sale"),
            F.max("last_sale").alias("last_sale"),
            F.min(category_sort_key)["category"].alias("top_category"),
        )
    )
    return (
        customers.select("customer_id", "region", "loyalty_points")
        .join(purchases, "customer_id", "left")
        .fillna(0, ["transactions", "high_value_transactions"])
    )


def customer_revenue_concentration(facts: DataFrame) -> DataFrame:
    """Rank all buyers by revenue and compute their cumulative share of total revenue."""
    customer_revenue = facts.groupBy("customer_id").agg(
        coalesce_zero(F.sum("total_value")).alias("total_sales")
    )
    ranked = running_totals(
        customer_revenue,
        [desc("total_sales"), "customer_id"],
        {"row_no": lit(1), "sales": col("total_sales")},
    )
    cumulative_share = try_divide(
        col("sales").cast("double"), col("sales_total").cast("double")
    )
    return ranked.select(
        "customer_id",
        "total_sales",
        "row_no",
        coalesce_zero("sales").alias("cumulative_sales"),
        cumulative_share.alias("cumulative_share"),
    )


def cohort_retention(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute monthly buyer retention for each signup cohort, from its signup month onward."""
    customer_cohorts = customers.select(
        "customer_id", month_start("join_date").alias("cohort")
    ).dropna()
    cohort_sizes = customer_cohorts.groupBy("cohort").agg(
        count("*").alias("cohort_size")
    )
    months_since = month_index("transaction_datetime") - month_index("cohort")
    return (
        join_dimension(
            facts,
            customer_cohorts,
            "customer_id",
            spread_by="transaction_id",
            how="inner",
        )
        .withColumn("months_since", months_since)
        .filter(col("months_since") >= 0)
        .groupBy("cohort", "months_since")
        .agg(
            count_distinct("customer_id").alias("buyers"),
            sum_amounts("total_value").alias("total_sales"),
        )
        .join(cohort_sizes, "cohort")
        .select(
            month_label("cohort").alias("cohort_month"),
            "months_since",
            "cohort_size",
            "buyers",
            (col("buyers") / col("cohort_size")).alias("retention"),
            "total_sales",
        )
    )


def sales_by_historic_region(
    facts: DataFrame, customers: DataFrame, customers_raw: DataFrame
) -> DataFrame:
    """Aggregate revenue by the customer's region at the time of sale and their current region."""
    region_history = build_customer_snapshots(customers_raw).select(
        "customer_id",
        col("insert_date").alias("transaction_datetime"),
        col("region").alias("region_then"),
    )
    sales = facts.select(
        "customer_id",
        "transaction_datetime",
        "total_value",
        F.hash("transaction_id").alias("tie"),
    )
    current_regions = customers.select("customer_id", col("region").alias("region_now"))
    return (
        as_of_join(
            sales,
            region_history,
            "customer_id",
            "transaction_datetime",
            spread_by="tie",
        )
        .groupBy("customer_id", "region_then")
        .agg(count("*").alias("transactions"), F.sum("total_value").alias("sales"))
        .join(current_regions, "customer_id", "left")
        .groupBy("region_then", "region_now")
        .agg(
            F.sum("transactions").alias("transactions"),
            sum_amounts("sales").alias("total_sales"),
        )
    )


def customer_identity_groups(customers_raw: DataFrame) -> DataFrame:
    """Group customer IDs that have ever shared an email address, directly or transitively.

    Each ID is linked only to the minimum ID for its email, so a widely used placeholder address
    produces one edge per ID rather than one per pair.
    """
    customer_emails = materialize(
        clean_customers(customers_raw).select("customer_id", "email").distinct(),
        "addresses",
    )
    edges = with_group_aggregate(
        customer_emails.dropna(),
        "email",
        "anchor",
        F.min,
        col("customer_id"),
        spread_by="customer_id",
    )
    components = connected_components(edges, "customer_id", "anchor")
    groups = (
        customer_emails.select("customer_id")
        .distinct()
        .join(components, col("customer_id") == col("node"), "left")
        .select("customer_id", coalesce("root", "customer_id").alias("group_id"))
    )
    return with_group_aggregate(
        groups, "group_id", "group_size", F.sum, lit(1), spread_by="customer_id"
    ).select("customer_id", "group_id", "group_size")
