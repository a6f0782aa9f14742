"""Tests for table storage: atomic writes, batch overwrites and upserts by month partition."""

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, sha1

from starmart import schemas
from starmart.functions.dates import timestamp_literal
from starmart.layers.gold import upsert_facts
from starmart.operators.merge import latest_per_key
from starmart.queries.sandbox import database_table
from starmart.runtime import literal_table
from starmart.sources.tables import MergeOnReadTable
from starmart.sources.warehouse import Warehouse
from tests.support import (
    counting_rows,
    day,
    fact,
    get_physical_plan,
    product,
    rows,
    sale,
    settings,
    get_file_mtimes,
    values,
)


def make_facts_df(spark, **month_by_id):
    records = [
        fact(txn_id, transaction_datetime=day(1, month))
        for txn_id, month in month_by_id.items()
    ]
    return literal_table(spark, records, schemas.GOLD_TRANSACTIONS)


def make_products_df(spark, *ids):
    return literal_table(
        spark, [product(product_id) for product_id in ids], schemas.GOLD_PRODUCTS
    )


def sales(spark, *ids):
    return literal_table(spark, [sale(txn_id) for txn_id in ids], schemas.SALES_RAW)


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.gold_products
    table.write(make_products_df(spark, "P1"))
    failing_df = spark.range(4).selectExpr(
        "string(raise_error('disk full')) AS category"
    )
    with pytest.raises(Exception, match="disk full"):
        table.write(failing_df)
    assert values(table.read(), "product_id") == ["P1"]

    table.write(make_products_df(spark, "P2"))
    assert values(table.read(), "product_id") == ["P2"]
    assert len(table.unused_folders()) == 2


def test_reads_have_snapshot_isolation(spark, warehouse):
    warehouse.gold_products.write(make_products_df(spark, "P1"))
    snapshot_df = warehouse.gold_products.read()
    warehouse.gold_products.write(make_products_df(spark, "P2"))
    assert values(snapshot_df, "product_id") == ["P1"]


def test_batch_writes_append_to_seed_and_overwrite_only_same_batch(spark, tmp_path):
    seed_dir = tmp_path / "seed"
    sales(spark, "seeded").write.parquet(str(seed_dir))
    seed_mtimes = get_file_mtimes(seed_dir)
    seeds = {"sales_raw": spark.read.parquet(str(seed_dir))}
    raw_table = Warehouse(spark, str(tmp_path / "warehouse"), seeds).sales_raw
    raw_table.write_batch("a", sales(spark, "first try"))
    raw_table.write_batch("b", sales(spark, "other"))
    raw_table.write_batch("a", sales(spark, "second try"))
    assert values(raw_table.read(), "transaction_id") == [
        "other",
        "second try",
        "seeded",
    ]
    assert values(raw_table.read_without(["a"]), "transaction_id") == [
        "other",
        "seeded",
    ]

    raw_table.clear()
    assert raw_table.read().isEmpty() and raw_table.batches() == []
    assert get_file_mtimes(seed_dir) == seed_mtimes


@pytest.mark.parametrize("name", ["full", "../elsewhere", ""])
def test_unsafe_batch_names_are_rejected(spark, warehouse, name):
    with pytest.raises(ValueError, match="cannot name a batch"):
        warehouse.sales_raw.write_batch(name, sales(spark, "T1"))


def test_merge_on_read_defers_compaction_until_max_batches_exceeded(spark, warehouse):
    schema = schemas.columns(key=schemas.COUNT, value=schemas.COUNT)
    merge_fn = partial(latest_per_key, keys=["key"])
    table = MergeOnReadTable(
        warehouse.root / "folded", schema, fold=merge_fn, max_batches=2
    )
    table.upsert_batch("0", spark.range(20_000).selectExpr("id AS key", "-id AS value"))
    for batch, value, expected_batches in (
        ("1", 7, ["1"]),
        ("2", 5, ["1", "2"]),
        ("3", 6, []),
    ):
        table.upsert_batch(
            batch, literal_table(spark, [{"key": 1, "value": value}], schema)
        )
        assert table.batches() == expected_batches
        assert rows(table.read().filter("key < 3")) == [(0, 0), (1, 7), (2, -2)]


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    table = warehouse.gold_transactions
    table.write(make_facts_df(spark, T1=1, T2=2, T3=3))
    folders_before = table.month_folders()
    table.upsert(make_facts_df(spark, T2=4, T5=3), upsert_facts)

    assert rows(table.read_with_month(), "transaction_id", "sales_month") == [
        ("T1", "2025-01"),
        ("T2", "2025-04"),
        ("T3", "2025-03"),
        ("T5", "2025-03"),
    ]
    assert [
        m for m, path in table.month_folders().items() if folders_before.get(m) == path
    ] == ["2025-01"]
    assert table.read(["2025-02"]).isEmpty()
    assert table.unused_folders() == []


@pytest.fixture
def sold(spark):
    def make_month_facts_df(
        start: int, end: int, month: int, quantity: int | None = None
    ):
        columns = {
            "transaction_id": sha1(col("id").cast("string")),
            "quantity": lit(quantity or month),
            "transaction_datetime": timestamp_literal(day(1, month)),
        }
        return (
            spark.range(start, end, 1, 1)
            .withColumns(columns)
            .to(schemas.GOLD_TRANSACTIONS)
        )

    return make_month_facts_df


def test_large_upsert_does_not_shuffle_partition_with_few_changes(
    spark, warehouse, sold
):
    table = warehouse.gold_transactions
    table.write(sold(0, 100_000, 1).union(sold(100_000, 101_000, 2)))
    changes_df = sold(0, 3, 1, quantity=9).union(sold(100_000, 102_000, 2, quantity=9))
    rows_evaluated = spark.sparkContext.accumulator(0)

    def count_evaluated_rows(batches):
        for batch in batches:
            rows_evaluated.add(len(batch))
            yield batch

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10kb"}):
        with counting_rows(spark) as row_counts:
            table.upsert(
                changes_df.mapInArrow(count_evaluated_rows, changes_df.schema),
                upsert_facts,
            )
    assert rows_evaluated.value == 2003 and row_counts["shuffled"] < 25_000
    monthly_counts_df = (
        table.read_with_month().groupBy("sales_month", "quantity").count()
    )
    assert rows(monthly_counts_df) == [
        ("2025-01", 1, 99_997),
        ("2025-01", 9, 3),
        ("2025-02", 9, 2000),
    ]


def test_small_upsert_does_not_shuffle_existing_rows(spark, warehouse, sold):
    table = warehouse.gold_transactions
    table.write(sold(0, 5000, 1).union(sold(5000, 5001, 2)))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10kb"}):
        table.upsert(sold(4999, 5002, 3).union(sold(0, 1, 1)), upsert_facts)

    monthly_counts_df = (
        table.read_with_month().groupBy("sales_month", "quantity").count()
    )
    assert rows(monthly_counts_df) == [("2025-01", 1, 4999), ("2025-03", 3, 3)]
    january_files = Path(table.month_folders()["2025-01"]).glob("*.parquet")
    assert sorted(pq.read_metadata(file).num_rows for file in january_files) == [
        1,
        4998,
    ]


def test_reading_one_month_prunes_other_partitions(spark, warehouse):
    warehouse.gold_transactions.write(make_facts_df(spark, T1=1, T2=2))
    (only_file,) = warehouse.gold_transactions.read(["2025-02"]).inputFiles()
    assert "sales_month=2025-02" in only_file

    warehouse.register_views("gold_transactions")
    february_df = spark.sql(
        "SELECT * FROM gold_transactions WHERE sales_month = '2025-02'"
    )
    assert "PartitionFilters: [isnotnull(sales_month" in get_physical_plan(february_df)


def test_fact_files_are_sorted_by_region_and_time(spark, warehouse):
    records = [
        fact(f"T{n}", region="BAC"[n % 3], transaction_datetime=day(28 - n))
        for n in range(20)
    ]
    warehouse.gold_transactions.write(
        literal_table(spark, records, schemas.GOLD_TRANSACTIONS)
    )
    (file,) = Path(warehouse.gold_transactions.month_folders()["2025-01"]).glob(
        "*.parquet"
    )
    written_rows = pq.ParquetFile(file).read().to_pylist()
    sort_keys = [(row["region"], row["transaction_datetime"]) for row in written_rows]
    assert len(sort_keys) == 20 and sort_keys == sorted(sort_keys)


def test_large_partition_splits_into_balanced_non_overlapping_files(spark, warehouse):
    records = [fact(f"T{n}", region="AABC"[n % 4]) for n in range(2000)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        warehouse.gold_transactions.write(
            literal_table(spark, records, schemas.GOLD_TRANSACTIONS)
        )
    files = Path(warehouse.gold_transactions.month_folders()["2025-01"]).glob(
        "*.parquet"
    )
    regions_per_file = [
        pq.ParquetFile(file).read()["region"].to_pylist() for file in sorted(files)
    ]
    assert max(map(len, regions_per_file)) < 400
    assert sum(regions_per_file, []) == sorted(row["region"] for row in records)


def test_init_creates_eight_tables_and_truncates_only_on_reset(spark, warehouse):
    warehouse.sales_raw.write_batch("a", sales(spark, "T1"))
    warehouse.gold_products.write(make_products_df(spark, "P1"))
    warehouse.init_layers()
    assert sum(table.exists() for table in warehouse.tables().values()) == 8
    assert warehouse.gold_products.read().count() == 1

    warehouse.init_layers(reset=True)
    assert warehouse.gold_products.read().isEmpty()
    assert warehouse.sales_raw.read().count() == 1
