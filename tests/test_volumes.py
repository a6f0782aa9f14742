"""Tests for shuffle volume when no table is small enough to broadcast. All sales are synthetic."""

import pytest
from pyspark.sql.functions import broadcast, format_string

from starmart import schemas
from starmart.functions.money import DiscountUnit
from starmart.layers.gold import build_fact, upsert_facts
from starmart.monitoring.lineage import trace_sales_records
from starmart.plans.promotion import PromotionOptions, promote_transactions
from starmart.plans.sales_load import load_new_sales
from starmart.runtime import literal_table
from tests.support import (
    RUN_TIME,
    counting_rows,
    customer,
    day,
    write_rows,
    product,
    rows,
    sale,
    settings,
)

SALES_COUNT = 5000


@pytest.fixture(autouse=True)
def as_if_large(spark, warehouse):
    write_rows(warehouse.gold_customers, [customer()])
    write_rows(warehouse.gold_products, [product()])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def make_sales_df(spark, *records: dict):
    return literal_table(spark, list(records), schemas.SILVER_SALES)


def make_bulk_sales_df(spark):
    ids_df = spark.range(SALES_COUNT).select(
        format_string("T%d", "id").alias("transaction_id")
    )
    return ids_df.crossJoin(
        broadcast(make_sales_df(spark, sale()).drop("transaction_id"))
    )


def test_repeated_promotion_rewrites_only_changed_facts(spark, warehouse):
    fact_table = warehouse.gold_transactions
    corrections = {
        "quantity": 2,
        "price": 11,
        "discount": None,
        "region": None,
        "date": day(9),
    }
    unchanged_sale = sale("settled", date=day(1, 6), discount=0.5)
    promote_transactions(
        warehouse,
        make_sales_df(spark, unchanged_sale, *map(sale, corrections)),
        RUN_TIME,
    )
    june_dir = fact_table.month_folders()["2025-06"]

    corrected_sales = [
        sale(column, **{column: value}) for column, value in corrections.items()
    ]
    sales_df = make_sales_df(
        spark,
        unchanged_sale,
        *corrected_sales,
        sale("late"),
        sale("new", insert_date=day(5))
    )
    expected_df = upsert_facts(fact_table.read(), build_fact(sales_df, RUN_TIME))
    promote_transactions(warehouse, sales_df, RUN_TIME)
    assert rows(fact_table.read()) == rows(expected_df)
    assert fact_table.month_folders()["2025-06"] == june_dir


@pytest.mark.parametrize(
    ("run_time", "unit"),
    [(day(9), DiscountUnit.FRACTION), (RUN_TIME, DiscountUnit.PERCENT)],
)
def test_new_run_time_or_discount_unit_reprocesses_unchanged_sale(
    spark, warehouse, run_time, unit
):
    fact_table = warehouse.gold_transactions
    sales_df = make_sales_df(spark, sale(discount=0.5))
    fact_table.write(build_fact(sales_df, RUN_TIME))
    promote_transactions(warehouse, sales_df, run_time, PromotionOptions(unit))
    assert rows(fact_table.read()) == rows(
        build_fact(sales_df, run_time, unit).to(fact_table.schema)
    )


def test_lineage_trace_shuffles_only_sales_ingested_from_files(spark, warehouse):
    sales_df = make_bulk_sales_df(spark)
    file_metadata = {"file_name": "a.json", "received_at": day(1)}
    file_records = [
        sale("T1", record_no=1, insert_date=day(1), **file_metadata),
        sale("T2", record_no=2, insert_date=day(3), **file_metadata),
        sale(None, record_no=3, **file_metadata),
    ]
    raw_df = literal_table(spark, file_records, schemas.LANDED_SALES).union(
        sales_df.to(schemas.LANDED_SALES)
    )
    quarantine_df = warehouse.sales_quarantine.read()
    facts_df = build_fact(sales_df, RUN_TIME).to(schemas.GOLD_TRANSACTIONS)
    with counting_rows(spark) as row_counts:
        trace = rows(
            trace_sales_records(raw_df, sales_df, quarantine_df, facts_df),
            "record_no",
            "outcome",
        )
    assert trace == [(1, "superseded"), (2, "booked"), (3, "rejected")]
    assert row_counts["shuffled"] < SALES_COUNT / 10


def test_quarantining_invalid_sales_does_not_shuffle_valid_sales(spark, warehouse):
    invalid_sales = [
        sale("A", customer_id="C9"),
        sale("B", product_id="P9"),
        sale("C", quantity=None),
    ]
    invalid_sales.append(sale("D", customer_id="C9", product_id="P9"))
    warehouse.silver_sales.write(
        make_bulk_sales_df(spark).union(make_sales_df(spark, *invalid_sales))
    )
    with counting_rows(spark) as row_counts:
        promote_transactions(warehouse, warehouse.silver_sales.read(), RUN_TIME)
    assert rows(warehouse.sales_quarantine.read(), "transaction_id", "dq_errors") == [
        ("A", "customer_id_unknown"),
        ("B", "product_id_unknown"),
        ("C", "quantity_null"),
        ("D", "customer_id_unknown; product_id_unknown"),
    ]
    assert warehouse.gold_transactions.read().count() == SALES_COUNT
    assert row_counts["shuffled"] < 1.1 * SALES_COUNT


def test_load_shuffles_each_new_sale_once(spark, warehouse):
    warehouse.sales_raw.write_batch("a", make_bulk_sales_df(spark))
    with counting_rows(spark) as row_counts:
        load_new_sales(warehouse, day(2))
    assert rows(warehouse.silver_sales.read()) == rows(make_bulk_sales_df(spark))
    assert row_counts["shuffled"] < 1.1 * SALES_COUNT
