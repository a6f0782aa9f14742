"""Shared row builders and assertion helpers for tests. All people and products are fictional."""

import json
import math
import os
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from starmart.queries.expected import expected_sql
from starmart.runtime import literal_table
from starmart.sources.snapshot import SNAPSHOT_SCHEMAS, table_path
from starmart.sources.tables import Table

RUN_TIME = datetime(2026, 4, 1)


class Stop(Exception):
    """Raised to simulate a process crash."""


def day(day_of_month: int, month: int = 1, year: int = 2025) -> datetime:
    return datetime(year, month, day_of_month)


def _convert_money_to_decimal(row: dict) -> dict:
    money_columns = ("price", "discount", "total_value")
    return {
        k: Decimal(str(v)) if k in money_columns and v is not None else v
        for k, v in row.items()
    }


def sale(transaction_id: str | None = "T1", **changes) -> dict:
    """Build a valid raw or silver sales row."""
    row = {
        "transaction_id": transaction_id,
        "customer_id": "C1",
        "product_id": "P1",
        "product_name": "Kettle",
        "category": "Cookware",
        "price": 10,
        "quantity": 1,
        "discount": 0,
        "date": day(1),
        "region": "Varnmark",
        "insert_date": day(2),
        "update_date": day(2),
    }
    return _convert_money_to_decimal(row | changes)


def fact(transaction_id: str = "T1", **changes) -> dict:
    return sale(
        transaction_id,
        **({"total_value": 10, "transaction_datetime": day(1)} | changes),
    )


def product(product_id: str = "P1", **changes) -> dict:
    return sale(product_id=product_id, **changes)


def raw_customer(customer_id: str | None = "C1", **changes) -> dict:
    return (
        customer_record(customer_id, loyalty_points="10")
        | {"insert_date": day(1)}
        | changes
    )


def customer(customer_id: str = "C1", **changes) -> dict:
    """Build a silver or gold customer row."""
    typed_fields = {
        "region": "SELVANE",
        "join_date": day(1).date(),
        "loyalty_points": 10,
    }
    return raw_customer(customer_id, **typed_fields, update_date=day(1)) | changes


def sale_record(transaction_id: str | None = "T1", **changes) -> dict:
    """Build a valid sales feed record."""
    return {
        "transaction_id": transaction_id,
        "customer_id": "C1",
        "product": {"id": "P1", "name": "Kettle", "category": "Cookware", "price": 10},
        "quantity": 1,
        "discount": 0,
        "date": "2025-01-01",
        "region": "Varnmark",
    } | changes


def customer_record(customer_id: str | None = "C1", **changes) -> dict:
    """Build a valid customer feed record."""
    return {
        "customer_id": customer_id,
        "customer_name": "Ada Vell",
        "email": "ada@mail.example",
        "region": "Selvane",
        "join_date": "2024-01-01",
        "loyalty_points": 10,
    } | changes


def write_landing_file(
    landing_dir: Path, name: str, content: str | list, received_at: datetime
) -> str:
    """Write a landing file with ``received_at`` as its mtime and return the directory path."""
    landing_dir.mkdir(exist_ok=True)
    text = content if isinstance(content, str) else json.dumps(content)
    (landing_dir / name).write_bytes(text.encode())
    mtime = received_at.replace(tzinfo=UTC).timestamp()
    os.utime(landing_dir / name, (mtime, mtime))
    return str(landing_dir)


def write_rows(table: Table, records: list[dict]) -> None:
    table.write(literal_table(table.location.spark, records, table.schema))


def get_file_mtimes(root) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under ``root``."""
    return {p: p.stat().st_mtime_ns for p in Path(str(root)).rglob("*") if p.is_file()}


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (v is not None, round(v, 6) if isinstance(v, float) else v) for v in row
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return sorted(map(tuple, df.select(*(columns or "*")).collect()), key=_sort_key)


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in rows(df, column)]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def counting_rows(spark: SparkSession) -> Iterator[Counter]:
    """Collect metrics for the Spark stages run inside the block.

    ``read`` and ``shuffled`` count input rows and shuffle write rows.
    ``shuffled_bytes`` and ``collected_bytes`` are the shuffle write and task result sizes.
    """
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    first_stage_id = context.dagScheduler().nextStageId()
    metrics = Counter()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(jvm.double, 0)
    stages = context.statusStore().stageList(None, False, False, no_quantiles, None)
    stages_newest_first = stages.iterator()
    while (
        stages_newest_first.hasNext()
        and (stage := stages_newest_first.next()).stageId() >= first_stage_id
    ):
        metrics.update(read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords())
        metrics.update(
            shuffled_bytes=stage.shuffleWriteBytes(), collected_bytes=stage.resultSize()
        )


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in changes:
            spark.conf.unset(key)


def open_snapshot(snapshot_dir) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SNAPSHOT_SCHEMAS:
        connection.read_parquet(table_path(str(snapshot_dir), name)).create_view(name)
    return connection


def assert_matches_sql(query_name: str, result_df: DataFrame, snapshot_dir) -> None:
    """Assert that columns and rows match the reference SQL, with a tolerance for doubles only."""
    with open_snapshot(snapshot_dir) as connection:
        relation = connection.sql(expected_sql(query_name))
        assert result_df.columns == relation.columns
        expected = sorted(relation.fetchall(), key=_sort_key)
    actual = rows(result_df)

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(values_match, actual_row, expected_row)
        ), f"{query_name}: got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{query_name}: got {len(actual)} rows, expected {len(expected)}"


def run_reference_sql(query_name: str, snapshot_dir) -> list[tuple]:
    """Run the query's reference SQL in DuckDB and return the rows."""
    with open_snapshot(snapshot_dir) as connection:
        return connection.sql(expected_sql(query_name)).fetchall()
