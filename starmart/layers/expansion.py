"""Synthetic sales generation for volume tests, reproducing the real feed's data quality issues."""

from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, format_string, get, lit, pmod, xxhash64

from starmart import schemas
from starmart.functions.dates import timestamp_literal
from starmart.operators.ordering import number_rows
from starmart.runtime import run_concurrently

# Values sampled uniformly for each synthetic sale.
QUANTITIES = (1, 2, 3, 4, 5, -1)
DISCOUNTS = ("0", "0.05", "0.10", "0.15", None)
# Sampling slots that yield a null customer id, in addition to one slot per customer row.
NULL_CUSTOMER_SLOTS = 2
# Maximum price variation, in basis points.
PRICE_SPREAD = 1000

ROWS_PER_TASK = 2_000_000


def expand_sales(
    sales: DataFrame,
    customers: DataFrame,
    regions: Sequence[str],
    year: int,
    added_rows: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return ``sales`` plus ``added_rows`` synthetic variants, doubling the row count by default.

    Sampling hashes the seed and the new row's id, and source rows are numbered in value order.
    The result is therefore deterministic regardless of partitioning or task retries.
    """
    spark = sales.sparkSession
    products = sales.select("product_id", "product_name", "category", "price")
    customer_ids = customers.select("customer_id").filter(col("customer_id") != "")
    sale_count, customer_count, templates, customer_slots = run_concurrently(
        spark,
        products.count,
        customer_ids.count,
        lambda: number_rows(products, "template_no"),
        lambda: number_rows(customer_ids, "buyer_no"),
    )
    added_rows = sale_count if added_rows is None else added_rows
    if added_rows < 0 or (added_rows and not sale_count):
        raise ValueError(f"Cannot add {added_rows} sales to a table of {sale_count}")

    def sample_index(salt: str, num_choices: int) -> Column:
        return pmod(xxhash64(lit(seed), lit(salt), "id"), lit(num_choices))

    def sample_value(salt: str, choices: Sequence) -> Column:
        return get(lit(list(choices)), sample_index(salt, len(choices)).cast("int"))

    year_start = datetime(year, 1, 1)
    seconds_in_year = int((datetime(year + 1, 1, 1) - year_start).total_seconds())
    price_factor_bps = (
        10_000 - PRICE_SPREAD + sample_index("price", 2 * PRICE_SPREAD + 1)
    ).cast("int")
    num_partitions = max(
        spark.sparkContext.defaultParallelism, added_rows // ROWS_PER_TASK
    )
    generated_columns = {
        "transaction_id": format_string("T%06d", "id"),
        "price": (col("price") * price_factor_bps * lit(Decimal("0.0001"))).cast(
            schemas.GOLD_PRICE
        ),
        "quantity": sample_value("quantity", QUANTITIES),
        "discount": sample_value("discount", DISCOUNTS).cast(schemas.DISCOUNT),
        "date": timestamp_literal(year_start)
        + sample_index("date", seconds_in_year) * expr("INTERVAL 1 SECOND"),
        "region": sample_value("region", regions),
    }
    synthetic_sales = (
        spark.range(sale_count + 1, sale_count + added_rows + 1, 1, num_partitions)
        .withColumn(
            "buyer_no", sample_index("buyer", customer_count + NULL_CUSTOMER_SLOTS) + 1
        )
        .join(customer_slots, "buyer_no", "left")
        .withColumn("template_no", sample_index("template", sale_count) + 1)
        .join(templates, "template_no")
        .withColumns(generated_columns)
        .select(*schemas.SALE.names, lit(True).alias("is_added"))
    )
    return sales.select(*schemas.SALE.names, lit(False).alias("is_added")).unionByName(
        synthetic_sales
    )
