"""Tests for physical plan properties that determine how jobs perform at scale."""

import re
from datetime import date

import pytest

from starmart.layers.sales import deduplicate_batch, split_sales
from starmart.plans.publish import publish_dashboard, publish_report_pack
from starmart.queries.catalog import named_queries
from starmart.queries.sandbox import create_sandbox_with_partitioned_facts
from starmart.reports.dashboard import (
    Filters,
    build_dashboard_aggregates,
    slice_measures,
)
from starmart.sources.facts import lookup_facts
from starmart.sources.snapshot import read_table
from tests.support import (
    counting_rows,
    fact,
    write_rows,
    get_physical_plan,
    product,
    settings,
)


@pytest.fixture
def plan(spark, data_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield lambda name: get_physical_plan(
            named_queries()[name](spark, str(data_dir / "sf0.001"))
        )


@pytest.mark.parametrize(
    "name",
    [
        "sales_validation",
        "customer_cleaning",
        "gold_constraint_check",
        "foreign_key_orphans",
    ],
)
def test_row_level_checks_do_not_shuffle(plan, name):
    assert not re.search(r"\bExchange", plan(name))


def test_reports_use_column_pruning_and_predicate_pushdown(plan):
    assert "struct<product_id:string,total_value:decimal(14,2),region:string>" in plan(
        "sales_by_region_category"
    )
    assert "GreaterThan(total_value,1000.00)" in plan("high_value_transactions")


@pytest.fixture(scope="module")
def stored(spark, data_dir):
    """Return a warehouse with 30 months of facts, starting in January 2022."""
    return create_sandbox_with_partitioned_facts(
        spark, str(data_dir / "sf0.1"), "gold_products"
    )


def test_dashboard_filters_are_pushed_down_to_scan(spark, stored):
    facts = stored.gold_transactions.read_with_month()
    products = stored.gold_products.read()
    filters = Filters(
        regions=["Selvane"], first_day=date(2023, 4, 1), last_day=date(2023, 4, 30)
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        for first_month, result in [
            ("2023-01", build_dashboard_aggregates(facts, products, filters)),
            ("2023-01", slice_measures(facts, products, {"april": filters})),
            ("2023-04", filters.select(facts, products)),
        ]:
            (scan,) = re.findall("FileScan .*sales_month.*", get_physical_plan(result))
            partition_filters, pushed_filters = scan.split("PartitionFilters")[1].split(
                "PushedFilters"
            )
            assert (
                f">= {first_month})" in partition_filters
                and "<= 2023-04)" in partition_filters
            )
            assert "EqualTo(region,Selvane)" in pushed_filters
            assert "GreaterThanOrEqual(transaction_datetime,2023-0" in pushed_filters


@pytest.mark.parametrize("publish", [publish_report_pack, publish_dashboard])
def test_publish_scans_fact_table_once(spark, warehouse, tmp_path, publish):
    write_rows(warehouse.gold_products, [product()])
    write_rows(warehouse.gold_transactions, [fact(f"T{i}") for i in range(1000)])
    with counting_rows(spark) as row_counts:
        publish(warehouse, str(tmp_path / "published"))
    assert 1000 <= row_counts["read"] < 1100


def test_sales_ytd_scans_fact_table_once(plan):
    assert plan("sales_ytd").count("FileScan") == 1


def test_key_lookup_skips_non_matching_files(spark, stored):
    fact_table = stored.gold_transactions
    rare_id = (
        fact_table.read()
        .groupBy("customer_id")
        .count()
        .filter("count = 1")
        .first()
        .customer_id
    )
    with counting_rows(spark) as row_counts:
        assert len(lookup_facts(fact_table, "customer_id", rare_id).collect()) == 1
        assert lookup_facts(fact_table, "product_id", "P41000x").collect() == []
    assert row_counts["read"] < fact_table.read().count() / 8


def test_top_k_queries_apply_limit_before_shuffle(plan):
    assert "TakeOrderedAndProject" in plan("top_products")
    assert re.search("WindowGroupLimit .*, Partial", plan("top_products_per_slice"))


def test_each_file_is_parsed_once(plan):
    assert plan("sale_date_parsing").count("from_json") == 1


def test_deduplication_partially_aggregates_before_single_shuffle(spark, data_dir):
    raw_df = read_table(spark, str(data_dir / "sf0.001"), "sales_raw")
    _, before_shuffle = get_physical_plan(
        deduplicate_batch(split_sales(raw_df).passed)
    ).split("Exchange")
    assert "partial_max" in before_shuffle


def test_customer_history_scans_raw_table_once(spark, data_dir):
    history = named_queries()["customer_history"](spark, str(data_dir / "sf0.001"))
    history.collect()
    assert (
        get_physical_plan(history).partition("== Initial Plan ==")[0].count("FileScan")
        == 1
    )
