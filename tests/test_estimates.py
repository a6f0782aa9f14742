"""Tests comparing sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from starmart.queries.dashboard import approx_active_customers, approx_value_percentiles
from starmart.queries.expected import expected_sql
from starmart.queries.monitoring import approx_frequent_keys
from tests.odd_snapshot import make_edge_case_tables, write_snapshot
from tests.support import open_snapshot


@pytest.fixture(scope="module", params=["sample", "odd"])
def snapshot(request, data_dir, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(data_dir / "sf0.1")
    return str(
        write_snapshot(tmp_path_factory.mktemp("estimates"), make_edge_case_tables())
    )


def query_snapshot(snapshot: str, statement: str) -> list[tuple]:
    with open_snapshot(snapshot) as connection:
        return connection.sql(statement).fetchall()


def test_buyer_estimates_are_within_five_percent(spark, snapshot):
    statement = f"""
        SELECT grouping(region) = 0, grouping(sales_month) = 0, region, sales_month, count(*),
               count(DISTINCT customer_id)
        FROM ({expected_sql("facts")}) GROUP BY CUBE (region, sales_month)"""
    exact_counts = {row[:-1]: row[-1] for row in query_snapshot(snapshot, statement)}
    estimates = {
        row[:-1]: row.buyers
        for row in approx_active_customers(spark, snapshot).collect()
    }
    assert estimates.keys() == exact_counts.keys()
    assert all(
        abs(estimates[group] - n) <= max(2, 0.05 * n)
        for group, n in exact_counts.items()
    )


def test_percentiles_are_observed_values_within_rank_tolerance(spark, snapshot):
    statement = """
        SELECT category, list(total_value ORDER BY total_value)
        FROM gold_transactions JOIN gold_products USING (product_id)
        WHERE total_value IS NOT NULL GROUP BY 1"""
    values_by_category = dict(query_snapshot(snapshot, statement))
    estimates = approx_value_percentiles(spark, snapshot).collect()
    assert {row.category for row in estimates} == values_by_category.keys()
    for category, count, *percentiles in estimates:
        values = values_by_category[category]
        assert count == len(values)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_finds_all_frequent_keys_with_counts_within_tolerance(spark, snapshot):
    statement = f"""
        SELECT 'customer', customer_id, count(*)
        FROM ({expected_sql("sales_validation")}) GROUP BY 2
        UNION ALL SELECT 'product', product_id, count(*) FROM sales_raw GROUP BY 2"""
    exact_counts = {
        (entity, key): count
        for entity, key, count in query_snapshot(snapshot, statement)
    }
    total_rows = sum(exact_counts.values()) / 2
    estimates = {
        row[:2]: row.estimated_rows
        for row in approx_frequent_keys(spark, snapshot).collect()
    }

    def get_frequent_keys(min_support: float) -> set:
        return {
            key
            for key, n in exact_counts.items()
            if key[1] is not None and n >= min_support * total_rows
        }

    assert (
        set() < get_frequent_keys(0.005) <= estimates.keys() <= get_frequent_keys(0.004)
    )
    assert all(
        abs(count - exact_counts[key]) <= 0.001 * total_rows
        for key, count in estimates.items()
    )
