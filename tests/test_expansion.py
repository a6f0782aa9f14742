"""Tests for synthetic sales expansion: sampling, reproducibility and ingestion by the sales job."""

import math
from collections import Counter
from decimal import Decimal

import pytest

from starmart import schemas
from starmart.layers.expansion import DISCOUNTS, QUANTITIES, expand_sales
from starmart.plans.feed_export import export_sales_feed
from starmart.plans.sales_load import land_sales
from starmart.runtime import literal_table
from tests.support import RUN_TIME, raw_customer, rows, sale

ADDED_ROW_COUNT = 12_000
REGIONS = ("East", "West")


@pytest.fixture(scope="module")
def inputs(spark):
    edge_case_sale = sale(
        None, product_id=None, product_name='12" é\n', price=None, date=None
    )
    sales = [sale(), sale(), edge_case_sale]
    customers = list(map(raw_customer, ["C1", "C1", " c2", "", None]))
    return (
        literal_table(spark, sales, schemas.SALES_RAW),
        literal_table(spark, customers, schemas.CUSTOMERS_RAW),
    )


@pytest.fixture(scope="module")
def expanded(inputs):
    return expand_sales(*inputs, REGIONS, 2023, ADDED_ROW_COUNT, seed=1)


def assert_sampled_uniformly(samples, population) -> None:
    counts = Counter(samples)
    assert counts.keys() == set(population)
    for value, count in counts.items():
        probability = list(population).count(value) / len(population)
        assert abs(count - ADDED_ROW_COUNT * probability) < 5 * math.sqrt(
            ADDED_ROW_COUNT * probability * (1 - probability)
        )


def test_preserves_original_rows_and_samples_added_rows_uniformly(inputs, expanded):
    original_df = expanded.filter("NOT is_added")
    assert rows(original_df, *schemas.SALE.names) == rows(
        inputs[0], *schemas.SALE.names
    )

    added_rows = expanded.filter("is_added").collect()
    assert sorted(row.transaction_id for row in added_rows) == [
        f"T{n + 4:06d}" for n in range(ADDED_ROW_COUNT)
    ]
    assert_sampled_uniformly([row.quantity for row in added_rows], QUANTITIES)
    assert_sampled_uniformly(
        [row.discount for row in added_rows], [d and Decimal(d) for d in DISCOUNTS]
    )
    assert_sampled_uniformly([row.region for row in added_rows], REGIONS)
    assert_sampled_uniformly(
        [row.customer_id for row in added_rows], ["C1", "C1", " c2", None, None]
    )
    assert_sampled_uniformly([row.product_id for row in added_rows], ["P1", "P1", None])
    assert all(
        9 <= row.price <= 11 if row.product_id else row.price is None
        for row in added_rows
    )
    assert {(row.date.year, row.date.microsecond) for row in added_rows} == {(2023, 0)}


def test_output_depends_on_seed_but_not_partitioning(inputs, expanded):
    repartitioned_dfs = [df.repartition(5) for df in inputs]
    assert rows(
        expand_sales(*repartitioned_dfs, REGIONS, 2023, ADDED_ROW_COUNT, seed=1)
    ) == rows(expanded)
    assert rows(expand_sales(*inputs, REGIONS, 2023, ADDED_ROW_COUNT, seed=2)) != rows(
        expanded
    )


def test_sales_job_ingests_exported_feed_unchanged(expanded, warehouse, tmp_path):
    export_sales_feed(expanded, str(tmp_path / "feed"))
    land_sales(warehouse, str(tmp_path / "feed"), RUN_TIME)
    raw_df = warehouse.sales_raw.read()
    assert rows(raw_df, *schemas.SALE.names) == rows(expanded, *schemas.SALE.names)
    assert warehouse.sales_file_log.read().filter("status != 'loaded'").isEmpty()


def test_expanding_empty_table_raises(inputs):
    with pytest.raises(ValueError, match="Cannot add"):
        expand_sales(inputs[0].limit(0), inputs[1], REGIONS, 2023, 1)
