"""Tests for reading landing files. All file bodies are synthetic, some intentionally malformed."""

import json
from datetime import datetime
from decimal import Decimal

from pyspark.sql.functions import struct
from pyspark.sql.types import MapType

from starmart import schemas
from starmart.layers.customers import apply_defaults, standardize_customers
from starmart.layers.sales import flatten_sales
from starmart.monitoring.feeds import profile_json_fields
from starmart.runtime import literal_table, materialize
from starmart.sources.feeds import (
    file_outcomes,
    explode_records,
    parse_files,
    write_feed,
)
from starmart.sources.filesystem import Location
from starmart.sources.landing import read_landing_folder, restore_files
from tests.support import day, write_landing_file, rows, settings


def parse_file_bodies(spark, bodies, record_type=schemas.SALE_RECORD):
    files = [
        {"file_name": body[:60], "received_at": day(1), "body": body} for body in bodies
    ]
    return parse_files(literal_table(spark, files, schemas.LANDED_FILES), record_type)


def test_loads_only_well_formed_arrays_of_objects(spark):
    malformed = [
        *[
            "{}",
            "null",
            "7",
            '""',
            "[1]",
            "[null]",
            "[[]]",
            '["{}"]',
            "[{}, 1]",
            "<html>",
        ],
        *["[{}", "[{},]", "[{}] x", "[{}]]", "[{}][{}]", "[{}],[{}]", "[{}],null"],
        *[
            "\ufeff[{}]",
            '[{"transaction_id":"T1"}],null]} junk',
            '[{}],"x":null}} junk',
        ],
        *['[{}],"x":[{}]', 'null},"items":{"x":[{}]', '[{}]},"x":{"y":1'],
        *[
            "[{'a':1}]",
            '[{"a":NaN}]',
            '[{"a":01}]',
            '[{"a":1.}]',
            "[{1:2}]",
            '[{"a":"\n"}]',
        ],
    ]
    expected = {
        **dict.fromkeys(malformed, ("malformed", 0, False)),
        **dict.fromkeys(["", " \r\n\t"], ("empty", 0, False)),
        " [\r\n] ": ("empty", 0, True),
        '\n[{}, {"product": 5, "quantity": {"a": [1]}}]\n': ("loaded", 2, True),
    }
    outcomes = file_outcomes(parse_file_bodies(spark, expected)).collect()
    assert {
        f.file_name: (f.status, f.records, f.processed) for f in outcomes
    } == expected


def test_preserves_numeric_literals_verbatim(spark):
    body = r'[{"customer_id": 1.10, "email": "a\"1\\", "region": -0, "loyalty_points": 1E+3}]'
    customers_df = standardize_customers(
        explode_records(parse_file_bodies(spark, [body], schemas.CUSTOMER_RECORD))
    )
    assert rows(customers_df, "customer_id", "email", "region", "loyalty_points") == [
        ("1.10", 'a"1\\', "-0", "1E+3")
    ]


def test_invalid_value_becomes_null_without_dropping_row(spark):
    body = """[
        {"product": {"id": 7, "price": 1.00499999999999999999}, "quantity": "3"},
        {"product": {"ID": "P1", "price": 1e12}, "quantity": 2.0},
        {"product": "{\\"id\\": \\"P1\\"}", "Quantity": 1}
    ]"""
    sales_df = flatten_sales(explode_records(parse_file_bodies(spark, [body])))
    assert rows(sales_df, "record_no", "product_id", "price", "quantity") == [
        (1, "7", Decimal("1.00"), 3),
        (2, None, None, None),
        (3, None, None, None),
    ]


def test_duplicate_json_key_keeps_last_value_regardless_of_session_config(spark):
    body = '[{"product": {"id": "P1", "id": "P2"}, "region": "a", "region": "b"}]'
    with settings(spark, {"spark.sql.variant.allowDuplicateKeys": "false"}):
        sales_df = flatten_sales(explode_records(parse_file_bodies(spark, [body])))
        assert rows(sales_df, "product_id", "region") == [("P2", "b")]


def test_field_profile_and_defaults_deduplicate_json_keys(spark):
    body = '[{"region": 1, "email": "x", "region": "b"}]'
    file = {"file_name": "a", "received_at": day(1), "body": body}
    profile_df = profile_json_fields(literal_table(spark, [file], schemas.LANDED_FILES))
    assert rows(profile_df, "field", "json_type", "records") == [
        ("email", "string", 1),
        ("region", "string", 1),
    ]
    records_df = explode_records(
        parse_file_bodies(spark, [body], MapType(schemas.TEXT, schemas.TEXT))
    )
    assert rows(apply_defaults(records_df, ["region"]), "region") == [("b",)]


def test_string_fields_nullify_objects_and_arrays_but_keep_json_like_strings(spark):
    body = """[{"transaction_id": {"a": 1}, "customer_id": "{}", "region": [1],
                "product": {"id": {}, "name": "[1]", "category": true}}]"""
    sales_df = flatten_sales(explode_records(parse_file_bodies(spark, [body])))
    string_columns = (
        "transaction_id",
        "customer_id",
        "region",
        "product_id",
        "product_name",
        "category",
    )
    assert rows(sales_df, *string_columns) == [(None, "{}", None, None, "[1]", "true")]


def test_long_strings_and_large_files_are_not_truncated(spark):
    body = '[{"region": "' + '1\\"' * 200_000 + '"}' + ',{"quantity": 1}' * 20_000 + "]"
    sales_df = flatten_sales(explode_records(parse_file_bodies(spark, [body])))
    assert rows(sales_df.selectExpr("max(length(region))", "sum(quantity)")) == [
        (400_000, 20_000)
    ]


def test_received_at_is_file_mtime_in_utc(spark, tmp_path):
    write_landing_file(tmp_path, "a b+%.json", "[]", day(3))
    write_landing_file(tmp_path, "nothing.json", "", day(4))
    write_landing_file(tmp_path, "_SUCCESS", "", day(5))
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        files = rows(
            read_landing_folder(spark, str(tmp_path)), *schemas.LANDED_FILES.names
        )
    assert files == [("a b+%.json", day(3), "[]"), ("nothing.json", day(4), "")]


def test_restored_files_preserve_name_arrival_time_and_content(spark, tmp_path):
    received_at = datetime(2026, 1, 5, 2, 15, 0, 123456)
    bodies = {"_hidden": "[]\r\n", "a/b: c+%41.gz": "Ø😀", "": "x", "empty": ""}
    files = [
        {"file_name": n, "received_at": received_at, "body": body}
        for n, body in bodies.items()
    ]
    files_df = literal_table(spark, files, schemas.LANDED_FILES)
    landing_dir = Location(spark, tmp_path / "landing zone")
    restore_files(files_df, landing_dir)
    assert rows(
        read_landing_folder(spark, landing_dir.path), *files_df.columns
    ) == rows(files_df)


def test_listing_handles_special_characters_in_file_names(spark, tmp_path):
    file_names = ["a, b", "c\nd", "e; length=0", "é {x}%41"]
    for index, name in enumerate(file_names):
        write_landing_file(tmp_path, name, "" if index % 2 else "[]", day(1, 1, 1970))
    (tmp_path / "folder").mkdir()
    assert Location(spark, tmp_path).children() == sorted([*file_names, "folder"])
    listed_files = rows(
        read_landing_folder(spark, str(tmp_path)), "file_name", "size_bytes"
    )
    assert listed_files == list(zip(file_names, [2, 0, 2, 0]))
    assert Location(spark, tmp_path / "absent").children() == []


def test_writes_valid_json_arrays_within_per_file_limit(spark, tmp_path):
    materialized_df = materialize(spark.range(0, 20, 1, 3), "test")
    write_feed(materialized_df, struct("id"), str(tmp_path / "feed"), per_file=3)
    arrays = [
        json.loads(file.read_text()) for file in (tmp_path / "feed").glob("part-*")
    ]
    assert sorted(record["id"] for array in arrays for record in array) == list(
        range(20)
    )
    assert max(map(len, arrays)) == 3
