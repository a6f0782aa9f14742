"""Transaction-level data quality checks: rejections, price outliers and revisions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    isnotnull,
    lead,
    regexp_replace,
    spark_partition_id,
    trim,
    upper,
    when,
)

from starmart import schemas
from starmart.functions.dates import month_sequence, month_label, month_start
from starmart.functions.money import sum_amounts, total_value
from starmart.layers.audit import get_latest_records
from starmart.layers.gold import fact_constraints
from starmart.layers.sales import clean_sales, sales_rules, split_sales
from starmart.operators.joins import join_dimension
from starmart.operators.quantiles import exact_percentiles
from starmart.operators.rules import violates_any_rule
from starmart.runtime import materialize


def reject_resolution(raw: DataFrame) -> DataFrame:
    """Report whether the source sent a valid correction for each sale with a rejected row.

    The status is ``resolved`` if a valid row arrived after the last rejection, ``stale`` if all
    valid rows are from the same load or earlier, and ``open`` if there are no valid rows.
    """
    validated = clean_sales(raw.filter(isnotnull("transaction_id"))).select(
        "transaction_id",
        "insert_date",
        violates_any_rule(sales_rules()).alias("invalid"),
    )
    rejected = materialize(
        validated.filter("invalid")
        .groupBy("transaction_id")
        .agg(
            count("*").alias("rejected_rows"),
            F.max("insert_date").alias("last_rejected_at"),
        ),
        "rejected-sales",
    )
    is_valid = ~col("invalid")
    is_correction = is_valid & (col("insert_date") > col("last_rejected_at"))
    status = (
        when(bool_or(is_correction), "resolved")
        .when(bool_or(is_valid), "stale")
        .otherwise("open")
    )
    return (
        join_dimension(
            validated,
            rejected,
            "transaction_id",
            spread_by=spark_partition_id(),
            how="inner",
        )
        .groupBy(*rejected.columns)
        .agg(
            F.min(when(is_correction, col("insert_date"))).alias("resolved_at"),
            status.alias("status"),
        )
    )


def price_outliers(sales: DataFrame, tolerance_pct: int = 10) -> DataFrame:
    """Return sales priced more than ``tolerance_pct`` from their product's exact median price."""
    priced = sales.select("transaction_id", "product_id", "price").dropna()
    with_cents = priced.withColumn("cents", (col("price") * 100).cast("long"))
    median_cents = exact_percentiles(with_cents, "product_id", "cents", median=50)
    median_price = (col("median").cast("decimal(10,0)") / 100).cast(schemas.PRICE)
    medians = materialize(
        median_cents.select("product_id", median_price.alias("usual_price")), "prices"
    )
    deviation = F.abs(col("price") - col("usual_price"))
    return (
        join_dimension(
            priced, medians, "product_id", spread_by="transaction_id", how="inner"
        )
        .filter(deviation * 100 > F.abs("usual_price") * tolerance_pct)
        .select(*priced.columns, "usual_price")
    )


def revenue_revisions(raw: DataFrame) -> DataFrame:
    """Compute each month's revenue as of the end of every month that had a load.

    To avoid replaying the raw layer once per month, each version of a sale is assigned a validity
    interval. Versions with the same interval are summed, and only the sums are exploded by month.
    """
    valid_sales = split_sales(raw).passed.withColumn(
        "known_from", month_start("insert_date")
    )
    # Deduplicate to at most one row per sale and load month.
    versions = get_latest_records(valid_sales, "transaction_id", "known_from").select(
        "transaction_id",
        "known_from",
        month_start("date").alias("month"),
        when(~violates_any_rule(fact_constraints()), total_value()).alias("value"),
    )
    next_known_from = lead("known_from").over(
        Window.partitionBy("transaction_id").orderBy("known_from")
    )
    intervals = (
        versions.withColumn("known_until", add_months(next_known_from, -1))
        .filter(isnotnull("value"))
        .groupBy("month", "known_from", "known_until")
        .agg(count("*").alias("transactions"), F.sum("value").alias("sales"))
    )

    load_months = raw.select(month_start("insert_date").alias("known_in")).distinct()
    known_until = coalesce("known_until", load_months.agg(F.max("known_in")).scalar())
    return (
        intervals.withColumn("months", month_sequence(col("known_from"), known_until))
        .withColumn("known_in", explode("months"))
        .join(load_months, "known_in", "left_semi")
        .groupBy(
            month_label("known_in").alias("load_month"),
            month_label("month").alias("sales_month"),
        )
        .agg(
            F.sum("transactions").alias("transactions"),
            sum_amounts("sales").alias("total_sales"),
        )
    )


def misattributed_sales(silver: DataFrame, facts: DataFrame) -> DataFrame:
    """Return facts whose customer or product differs from the corrected sale in silver.

    Promotion never updates a fact's customer or product, so only a rebuild fixes these rows.
    """
    corrected = silver.select(
        "transaction_id",
        col("customer_id").alias("corrected_customer_id"),
        col("product_id").alias("corrected_product_id"),
    )
    customer_mismatch = col("customer_id") != col("corrected_customer_id")
    product_mismatch = col("product_id") != col("corrected_product_id")
    return (
        facts.select("transaction_id", "total_value", "customer_id", "product_id")
        .join(corrected, "transaction_id")
        .filter(customer_mismatch | product_mismatch)
    )


def region_spellings(facts: DataFrame) -> DataFrame:
    """Return revenue that is reported separately because a region name varies in case or spacing.

    There is one row per spelling, excluding ``usual_region``, the one with the most transactions.
    """
    normalised = upper(trim(regexp_replace("region", r"[ \t\r\n]+", " ")))
    frequency_window = Window.partitionBy(normalised).orderBy(
        desc("transactions"), "region"
    )
    return (
        facts.filter(isnotnull("region"))
        .groupBy("region")
        .agg(
            count("*").alias("transactions"),
            sum_amounts("total_value").alias("total_sales"),
        )
        .withColumn("usual_region", first("region").over(frequency_window))
        .filter(col("region") != col("usual_region"))
        .select("region", "usual_region", "transactions", "total_sales")
    )
