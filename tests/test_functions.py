"""Tests for column functions against hand-computed results. Names and addresses are fictional."""

from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql.functions import col

from starmart import schemas
from starmart.functions import cleaning, dates
from starmart.functions.money import DiscountUnit, total_value, amount_overflows
from starmart.runtime import literal_table
from tests.support import rows, sale, settings

CASES = {
    "customer id": (
        cleaning.normalize_customer_id,
        {
            " C7 ": "C7",
            "C12C12": "C12",
            "xC5y": "C5",
            "c5": None,
            "C": None,
            "": None,
            None: None,
        },
    ),
    "name": (
        cleaning.clean_name,
        {
            "Ada King 12": "Ada King",
            "Ada\t\n12": "Ada",
            "Ada 12 ": "Ada 12",
            "Ada 12\n": "Ada 12\n",
            "Ada ١٢": "Ada ١٢",
            "123": "",
            "O'Neil": "O'Neil",
            "😀" * 100: "😀" * 100,
            **dict.fromkeys(["A&B", "  ", "a" * 101, None], "NA"),
        },
    ),
    "email": (
        cleaning.clean_email,
        {
            "A@B.IO": "a@b.io",
            "a" * 145 + "@b.io": "a" * 145 + "@b.io",
            **dict.fromkeys(
                [" a@b.io", "a@b.c", "a@b.io\n", "é@b.io", "a" * 146 + "@b.io", ""]
            ),
        },
    ),
    "region": (
        cleaning.clean_region,
        {
            " west ": "WEST",
            "ølvmere": "ØLVMERE",
            "\t": "\t",
            **dict.fromkeys([" Unknown", " ", None], "NA"),
        },
    ),
    "join date": (
        cleaning.parse_join_date,
        {
            **dict.fromkeys(
                ["2021-04-07", "2021/04/07", "2021-04-07T23:00:00Z"], date(2021, 4, 7)
            ),
            **dict.fromkeys(
                ["2021-4-7", "04/07/2021", "2021-02-30", "2021/04/07T1", "2021-04/07"]
            ),
            **dict.fromkeys(["2021-04-07 ", "2021-04-07\n", "0000-01-01", None]),
        },
    ),
    "loyalty points": (
        cleaning.clamp_loyalty_points,
        {
            " +007 ": 7,
            **dict.fromkeys(["1000000", "1000001", "2147483647"], 1_000_000),
            **dict.fromkeys(
                ["", "-3", "abc", "1.5", "1,000", "\t5", "2147483648", None], 0
            ),
        },
    ),
    "price": (
        partial(cleaning.parse_decimal, decimal_type=schemas.PRICE),
        {
            "2.675": Decimal("2.68"),
            "-2.675": Decimal("-2.68"),
            "0.12499999999999999999": Decimal("0.12"),
            "1e2": Decimal(100),
            "99999999.994": Decimal("99999999.99"),
            **dict.fromkeys(["99999999.995", "1e999", "5%", "NaN", "", None]),
        },
    ),
    "sale date": (
        dates.parse_sale_timestamp,
        {
            "2023/1/5 3:4:5": datetime(2023, 1, 5, 3, 4, 5),
            "2025-03-09T02:30:00Z": datetime(2025, 3, 9, 2, 30),
            "04-07-2021": datetime(2021, 4, 7),
            "2024-2-29": datetime(2024, 2, 29),
            **dict.fromkeys(
                ["2023-02-29", "13-01-2023", "2023-01-01 24:00:00", "2023/01/01"]
            ),
            **dict.fromkeys(
                ["2023-01-01 0:0:60", " 2023-01-01", "2023-01-01t0:0:0", "23-01-01"]
            ),
        },
    ),
    "sale date, day first": (
        partial(dates.parse_sale_timestamp, layouts=dates.DAY_FIRST_FORMATS),
        {"04-07-2021": datetime(2021, 7, 4), "01-13-2023": None},
    ),
    "sale date, own layout": (
        partial(dates.parse_sale_timestamp, layouts=["D.M.Y h:m"]),
        {"4.7.2021 8:05": datetime(2021, 7, 4, 8, 5), "4x7x2021 8:05": None},
    ),
}


@pytest.mark.parametrize("rule", CASES)
def test_cleaning_rule_returns_expected_values(spark, rule):
    transform, expected = CASES[rule]
    schema = schemas.columns(text=schemas.TEXT)
    input_df = literal_table(spark, [{"text": text} for text in expected], schema)
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert (
            dict(input_df.select("text", transform(col("text"))).collect()) == expected
        )


def test_total_value_rounds_once_with_ties_away_from_zero(spark):
    sales = [
        sale(price="10.10", discount="0.05"),
        sale(price="-10.10", discount="0.05"),
    ]
    totals_df = literal_table(spark, sales, schemas.SALE).select(
        *map(total_value, DiscountUnit)
    )
    assert rows(totals_df) == [
        (Decimal("-9.60"), Decimal("-10.09")),
        (Decimal("9.60"), Decimal("10.09")),
    ]


def test_total_value_is_null_exactly_when_it_overflows(spark):
    sales = [
        sale(price=price, quantity=10**6)
        for price in ("999999.99", "1000000", "-1000000")
    ]
    df = literal_table(spark, sales, schemas.SALE)
    assert rows(df.select(total_value().isNull(), amount_overflows())) == [
        (False, False),
        (True, True),
        (True, True),
    ]


def test_timestamps_keep_microsecond_precision_until_formatted(spark):
    timestamp = datetime(1969, 12, 31, 23, 59, 59, 999999)
    df = literal_table(spark, [sale(date=timestamp)], schemas.SALE)
    micros = dates.to_micros(col("date"))
    assert rows(df.select(micros, dates.from_micros(micros))) == [(-1, timestamp)]
    formatted_df = df.select(dates.format_timestamp("date"), dates.month_label("date"))
    assert rows(formatted_df) == [("1969-12-31 23:59:59", "1969-12")]
