"""Tests for named queries on a small synthetic snapshot, with hand-computed expected rows."""

from datetime import date, datetime

import pytest
from pytest import approx

from starmart import schemas
from starmart.monitoring.sales import region_spellings
from starmart.runtime import literal_table
from tests.odd_snapshot import write_snapshot
from tests.support import customer, day, fact, product, raw_customer, rows, sale

OLD_YEAR = datetime(2023, 12, 31, 23, 59, 59)
NEW_YEAR = day(1, 1, 2024)
DECEMBER = day(1, 12, 2024)
FIRST_LOAD = datetime(2025, 1, 31, 23, 59, 59)
SECOND_LOAD = day(1, 2)
THIRD_LOAD = day(1, 3)
SECONDS_PER_DAY = 86_400

FACT_COLUMNS = "customer_id product_id quantity price discount total_value region transaction_datetime"
FACTS = {
    "T1": ("C1", "P1", 1, 1000, 0, 1000, "X", OLD_YEAR),
    "T2": ("C1", "P2", 1, "1010.11", "0.01", 1001, "X", NEW_YEAR),
    "T3": ("C1", "P1", 3, 1, "0.5", 1, None, DECEMBER),
    "T4": ("C2", "P3", 1, 10, None, None, "X", NEW_YEAR),
    "T5": ("C9", "P9", 2, 2000, 0, 4000, "X", day(2, 12, 2024)),
}
TABLES = {
    "gold_transactions": [
        fact(k, **dict(zip(FACT_COLUMNS.split(), v))) for k, v in FACTS.items()
    ],
    "gold_products": [
        product("P1", category="Audio"),
        product("P2", category="Optics"),
        product("P3", category=None, product_name="Lamp"),
    ],
    "gold_customers": [
        customer("C1", region="A", join_date=date(2024, 1, 31)),
        customer("C2", region=None, join_date=date(2024, 1, 1), loyalty_points=None),
        customer("C3", region="A", join_date=None, loyalty_points=5),
        customer("C4", region="a", join_date=date(2024, 1, 15), loyalty_points=1),
    ],
    "silver_sales": [
        sale("T1", customer_id="C2", price=1000, region="X", date=day(5, 1, 2024)),
        sale(
            "T2",
            product_id="P2",
            price="1010.11",
            discount="0.01",
            region="X",
            date=NEW_YEAR,
        ),
        sale("T3", quantity=None, product_id=None),
        sale("T6"),
        sale("T7"),
    ],
    "sales_raw": [
        sale("T6", insert_date=FIRST_LOAD),
        *[sale("T6", insert_date=SECOND_LOAD, quantity=2, date=day(31, 12, 2024))] * 2,
        sale("T7", insert_date=FIRST_LOAD, quantity=0),
        sale("T7", insert_date=SECOND_LOAD),
        sale("T8", insert_date=SECOND_LOAD, date=None),
        sale("T8", insert_date=SECOND_LOAD, price=None, date=day(2, 2)),
        sale(
            "T9",
            insert_date=THIRD_LOAD,
            discount=2,
            date=datetime(2025, 2, 28, 23, 59, 59, 1),
        ),
        sale(None, insert_date=THIRD_LOAD, region="  ", date=day(28, 2)),
    ],
    "etl_metadata": [{"load_name": "sales_silver", "last_insert_date": FIRST_LOAD}],
    "silver_customers": [
        customer("C1", region="A", join_date=date(2024, 1, 1)),
        customer("C2", email=None, join_date=date(2024, 1, 1)),
    ],
    "customers_raw": [
        raw_customer("C1C1", customer_name="Ada Vell 12", region=" a "),
        raw_customer("C2", region="unknown"),
        raw_customer("C5", region=None),
    ],
    "customer_files": [
        {
            "file_name": "c",
            "received_at": FIRST_LOAD,
            "body": '[{"customer_id": 7.0}, {"region": null, "loyalty_points": ""}]',
        }
    ],
    "sales_files": [
        {
            "file_name": "a",
            "received_at": THIRD_LOAD,
            "body": '[{"product": {"x": {"y": 1}}}]',
        },
        {
            "file_name": "b",
            "received_at": SECOND_LOAD,
            "body": '[{"product":{}},{"product":{}}]',
        },
        {"file_name": "cut", "received_at": FIRST_LOAD, "body": '[{"product": {}}'},
    ],
}


@pytest.fixture(scope="module")
def snapshot(tmp_path_factory) -> str:
    return str(write_snapshot(tmp_path_factory.mktemp("example"), TABLES))


def test_canonical_spelling_is_most_frequent_with_lexicographic_tiebreak(spark):
    regions = ["Lower Ombry", "Lower Ombry", "lower  ombry ", "b", "B", "Alone", None]
    facts_df = literal_table(
        spark, [fact(region=region) for region in regions], schemas.GOLD_TRANSACTIONS
    )
    assert rows(region_spellings(facts_df)) == [
        ("b", "B", 1, 10),
        ("lower  ombry ", "Lower Ombry", 1, 10),
    ]
