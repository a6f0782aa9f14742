"""Tests for reports and data quality checks, with hand-computed results and custom parameters."""

from datetime import date

import pytest
from pyspark.sql.functions import (
    col,
    explode,
    format_string,
    lit,
    sequence,
    spark_partition_id,
    transform,
)

from starmart import schemas
from starmart.monitoring.batches import duplicate_batches, reject_rate_alerts
from starmart.monitoring.sales import price_outliers
from starmart.monitoring.tables import gold_integrity
from starmart.reports import standard
from starmart.reports.baskets import block_pairs, product_pairs
from starmart.reports.calendar import sales_ytd
from starmart.reports.dashboard import Filters, slice_measures
from starmart.runtime import literal_table
from tests.support import customer, day, fact, product, rows, sale, values


@pytest.fixture
def facts(spark):
    return lambda *records: literal_table(
        spark, list(records), schemas.GOLD_TRANSACTIONS
    )


@pytest.fixture
def raw(spark):
    return lambda records: literal_table(spark, records, schemas.SALES_RAW)


@pytest.fixture
def products(spark):
    categories = {"P1": "Audio", "P2": "Optics", "P3": None}
    records = [
        product(product_id, category=category)
        for product_id, category in categories.items()
    ]
    return literal_table(spark, records, schemas.GOLD_PRODUCTS)


def test_reports_sort_null_as_greatest_value(facts, products):
    facts_df = facts(
        fact(region=None),
        fact(region="b"),
        fact(region="Z", product_id="P1", total_value=5),
        fact(region="Z", product_id="P2", total_value=None),
        fact(region="Z", product_id="P3", total_value=7),
    )
    assert list(
        map(tuple, standard.sales_by_region_category(facts_df, products).collect())
    ) == [
        ("Z", "Optics", None, 1),
        ("Z", None, 7, 2),
        ("Z", "Audio", 5, 3),
        ("b", "Audio", 10, 4),
        (None, "Audio", 10, 5),
    ]


def test_top_products_break_ties_by_id(facts, products):
    facts_df = facts(
        *[
            fact(product_id=product_id)
            for product_id in ("P3", "P2", "P1", "unknown", "unknown")
        ]
    )
    assert values(standard.top_products(facts_df, products, k=2), "product_id") == [
        "P1",
        "P2",
    ]


def test_high_value_threshold_is_exclusive(facts):
    facts_df = facts(*[fact(total_value=value) for value in (1000, 1001, 25_001, None)])
    assert rows(standard.high_value_transactions(facts_df)) == [(2, 26_002)]
    assert rows(standard.high_value_transactions(facts_df, threshold=25_001)) == [
        (0, None)
    ]


def test_sales_ytd_resets_each_year_and_fills_date_gaps(facts):
    daily_totals = {day(31, 12, 2024): 10, day(1): 5, day(3): 1}
    facts_df = facts(
        *[fact(transaction_datetime=d, total_value=v) for d, v in daily_totals.items()]
    )
    ytd_rows = rows(sales_ytd(facts_df))
    assert len(ytd_rows) == 366 + 3
    assert [total for _, _, total in ytd_rows[-5:]] == [0, 10, 5, 5, 6]


def test_slice_measures_group_by_dimension_and_ytd_ignores_start_date(facts, products):
    facts_df = facts(
        fact(transaction_datetime=day(1, 1), total_value=1),
        fact(transaction_datetime=day(31, 3), total_value=2),
        fact(transaction_datetime=day(1, 4), total_value=4),
        fact(transaction_datetime=day(1, 3), total_value=8, product_id="P2"),
        fact(transaction_datetime=day(1, 3), total_value=16, region=None),
    )
    march_filters = Filters(
        regions=["Varnmark"], first_day=date(2025, 3, 1), last_day=date(2025, 3, 31)
    )
    measures_df = slice_measures(
        facts_df, products, {"march": march_filters}, "category"
    )
    assert rows(measures_df, "category", "total_sales", "sales_ytd") == [
        ("Audio", 2, 3),
        ("Optics", 8, 8),
    ]


def test_reject_rate_at_exactly_twice_baseline_does_not_alert(raw):
    reject_counts_by_day = {1: 1, 2: 2, 3: 5}
    records = [
        sale(insert_date=day(load_day), quantity=int(n >= reject_count))
        for load_day, reject_count in reject_counts_by_day.items()
        for n in range(6)
    ]
    assert values(
        reject_rate_alerts(raw(records), baseline_batches=1), "insert_date"
    ) == [day(3)]


def test_duplicate_batches_require_same_rows_and_frequencies(raw):
    row_a = sale(category=None, product_name="x")
    row_b = sale(category="x", product_name=None)
    batches = [
        [row_a, row_a, row_b],
        [row_a, row_b, row_b],
        [row_b, row_a, row_a],
        [row_a],
        [row_a, row_b, row_a],
    ]
    records = [
        row | {"insert_date": day(n)}
        for n, batch in enumerate(batches, 1)
        for row in batch
    ]
    assert rows(duplicate_batches(raw(records))) == [
        (day(3), day(1), 3),
        (day(5), day(1), 3),
    ]


def test_price_outliers_use_lower_median_as_baseline(raw):
    prices = ["8.99", "9.00", "10.00", "10.50", "11.00", "11.01"]
    outliers_df = price_outliers(raw([sale(price, price=price) for price in prices]))
    assert rows(outliers_df, "transaction_id", "usual_price") == [
        ("11.01", 10),
        ("8.99", 10),
    ]


def test_integrity_check_detects_constraint_violations(spark, facts, products):
    facts_df = facts(
        fact("T1"), fact("T1", quantity=0), fact(None, customer_id="C9", price=None)
    )
    customers_df = literal_table(
        spark, [customer(customer_name=None)], schemas.GOLD_CUSTOMERS
    )
    assert rows(
        gold_integrity(facts_df, customers_df, products).filter("violations > 0")
    ) == [
        ("gold_customers", "customer_name_null", 1),
        ("gold_transactions", "customer_id_unknown", 1),
        ("gold_transactions", "price_null", 1),
        ("gold_transactions", "quantity_range", 1),
        ("gold_transactions", "transaction_id_key", 3),
    ]


def test_pair_generation_spreads_large_baskets_across_partitions(spark, facts):
    product_ids = transform(
        sequence(lit(1), lit(3000)), lambda n: format_string("P%04d", n)
    )
    facts_df = facts(fact(customer_id="C1"), fact(customer_id="C2"))
    pairs_df = product_pairs(facts_df.withColumn("product_id", explode(product_ids)))
    is_ordered = col("product_a") < col("product_b")
    assert rows(pairs_df.groupBy("baskets", "lift", is_ordered).count()) == [
        (2, 1, True, 1500 * 2999)
    ]

    basket_df = (
        spark.range(1)
        .select(lit(1), lit(2), product_ids)
        .toDF("basket", "copies", "products")
    )
    partition_sizes = values(
        block_pairs(basket_df, 128).groupBy(spark_partition_id()).count(), "count"
    )
    assert (
        sum(partition_sizes) == 24 * 25 / 2
        and max(partition_sizes) < sum(partition_sizes) / 4
    )
