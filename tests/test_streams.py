"""Tests for streaming jobs with mid-batch failures and out-of-order input."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import concat, explode, expr, lit, sequence

from starmart import schemas
from starmart.plans.refresh import RefreshOptions
from starmart.plans.sales_load import SalesOptions, land_sales
from starmart.queries.sandbox import create_sandbox
from starmart.runtime import literal_table, run_concurrently
from starmart.sources.landing import stream_landing_folder
from starmart.streaming.alerts import HighValueAlerts, OrphanSalesTracker
from starmart.streaming.inputs import LandingFolderInputs
from starmart.streaming.loads import CustomerUpsert, SalesIngest, SalesUpsert
from starmart.streaming.replay import ReplayInputs
from starmart.streaming.totals import IncrementalRevenue, QualityCounters
from tests.odd_snapshot import make_edge_case_tables, write_snapshot
from tests.support import (
    Stop,
    assert_matches_sql,
    counting_rows,
    day,
    write_landing_file,
    rows,
    sale,
    sale_record,
    settings,
    run_reference_sql,
    values,
)


@pytest.fixture(scope="module")
def snapshot(tmp_path_factory) -> str:
    return str(
        write_snapshot(
            tmp_path_factory.mktemp("streams"), make_edge_case_tables(seed=1)
        )
    )


def crash_after_last_write(job):
    """Patch the job to fail once after writing its second micro-batch, so Spark replays it."""
    original_store = job.store
    original_drain = job.drain
    written_batches = []

    def store_then_fail(df, batch):
        original_store(df, batch)
        written_batches.append(batch)
        if len(written_batches) == 2:
            raise Stop(batch)

    def drain_with_restart(stream):
        if len(written_batches) == 1:
            with pytest.raises(StreamingQueryException, match="Stop"):
                original_drain(stream)
        original_drain(stream)

    job.store, job.drain = store_then_fail, drain_with_restart
    return written_batches


def test_micro_batch_replay_is_idempotent(spark, snapshot):
    warehouse = create_sandbox(spark, snapshot, "gold_customers")

    def assert_idempotent(query_name, job_type):
        job = job_type(warehouse, RefreshOptions(SalesOptions(stamp_arrival=True)))
        written_batches = crash_after_last_write(job)
        result = ReplayInputs(spark, snapshot, deliveries=2).run(job)
        assert len(written_batches) == 3 and written_batches[1] == written_batches[2]
        assert_matches_sql(query_name, result, snapshot)

    run_concurrently(
        spark,
        lambda: assert_idempotent("stream_sales_ingest", SalesIngest),
        lambda: assert_idempotent("stream_customer_upsert", CustomerUpsert),
        lambda: assert_idempotent("stream_sales_upsert", SalesUpsert),
        lambda: assert_idempotent("stream_corrected_revenue", IncrementalRevenue),
        lambda: assert_idempotent("stream_dq_counters", QualityCounters),
        lambda: assert_idempotent("stream_high_value_sales", HighValueAlerts),
        lambda: assert_idempotent("stream_orphan_release", OrphanSalesTracker),
    )
    invalid_sales = [
        row for row in run_reference_sql("sales_validation", snapshot) if row[-1]
    ]
    assert SalesUpsert(warehouse).rejects.read().count() == len(invalid_sales)
    rejected_customers = run_reference_sql("customer_rejects_csv", snapshot)
    assert CustomerUpsert(warehouse).rejects.read().count() == len(rejected_customers)


@pytest.mark.parametrize("table", ["versions", "totals_after"])
def test_sale_with_corrected_date_counts_once_after_failure_between_writes(
    spark, warehouse, tmp_path, stop_before, table
):
    landing_dir = write_landing_file(
        tmp_path / "in", "a", [sale_record(date="2025-01-01")], day(2)
    )
    job = IncrementalRevenue(warehouse)
    stream = job.open(LandingFolderInputs(spark, landing_dir, landing_dir))
    job.drain(stream)
    assert rows(job.result()) == [("2025-01", "Varnmark", 1, 10)]

    write_landing_file(
        tmp_path / "in", "b", [sale_record(date="2024-12-31", quantity=2)], day(3)
    )
    stop_before.add(job.tables()[table].location.path)
    with pytest.raises(StreamingQueryException, match="Stop"):
        job.drain(stream)
    IncrementalRevenue(warehouse).drain(stream)
    assert rows(job.result()) == [("2024-12", "Varnmark", 1, 20)]


def test_compacting_superseded_versions_preserves_totals(spark, snapshot, warehouse):
    job = IncrementalRevenue(warehouse, max_batches=1)
    assert_matches_sql(
        "stream_corrected_revenue", ReplayInputs(spark, snapshot).run(job), snapshot
    )
    assert len(job.versions.batches()) == 1


def test_duplicate_alerts_are_partially_aggregated_before_shuffle(
    spark, warehouse, tmp_path, capsys
):
    landing_dir = write_landing_file(
        tmp_path / "in", "a", [sale_record(quantity=500)] * 50, day(2)
    )
    job = HighValueAlerts(warehouse, state_partitions=2)
    query = job.start(
        job.open(LandingFolderInputs(spark, landing_dir, landing_dir)),
        availableNow=True,
    )
    query.awaitTermination()
    query.explain()
    assert "partial_min" in capsys.readouterr().out.split("Exchange")[1]
    assert values(job.result(), "total_value") == [5000]


def test_state_store_settings_apply_to_query_without_leaking_into_session(
    spark, snapshot, warehouse
):
    job = HighValueAlerts(warehouse, state_partitions=3)
    original_conf = {key: spark.conf.get(key, None) for key in job.state_settings()}
    ReplayInputs(spark, snapshot, deliveries=1).run(job)
    assert {key: spark.conf.get(key, None) for key in original_conf} == original_conf

    checkpoint_dir = Path(job.folder.path) / "checkpoint"
    assert "RocksDBStateStoreProvider" in (checkpoint_dir / "offsets/0").read_text()
    assert len(list(checkpoint_dir.glob("state/0/[0-9]*"))) == 3


def test_stream_and_batch_load_do_not_ingest_same_file(spark, warehouse, tmp_path):
    landing_dir = write_landing_file(tmp_path / "in", "a", [sale_record("T1")], day(2))
    land_sales(warehouse, landing_dir, day(9))
    write_landing_file(tmp_path / "in", "b", [sale_record("T2")], day(3))
    SalesIngest(warehouse).drain(
        stream_landing_folder(spark, landing_dir, max_bytes_per_batch=1)
    )
    land_sales(warehouse, landing_dir, day(9))
    assert values(warehouse.sales_raw.read(), "transaction_id") == ["T1", "T2"]


def test_new_checkpoint_does_not_overwrite_earlier_batches(spark, warehouse, tmp_path):
    for txn_id in ("T1", "T2"):
        job = SalesIngest(warehouse)
        job.folder = warehouse.root / txn_id
        landing_dir = write_landing_file(
            tmp_path / txn_id, f"{txn_id}.json", [sale_record(txn_id)], day(2)
        )
        job.drain(stream_landing_folder(spark, landing_dir))
    assert values(warehouse.sales_raw.read(), "transaction_id") == ["T1", "T2"]


def test_stream_ingests_files_regardless_of_age(spark, warehouse, tmp_path):
    landing_dir = write_landing_file(
        tmp_path / "in", "a", [sale_record("T1")], day(1, 9)
    )
    stream = stream_landing_folder(spark, landing_dir)
    query = SalesIngest(warehouse).start(stream)
    try:
        query.processAllAvailable()
        write_landing_file(tmp_path / "upload", "b", [sale_record("T2")], day(1, 1))
        (tmp_path / "upload/b").rename(tmp_path / "in/b")
        query.processAllAvailable()
    finally:
        query.stop()
    SalesIngest(warehouse).drain(stream)
    assert values(warehouse.sales_raw.read(), "transaction_id") == ["T1", "T2"]


@pytest.mark.parametrize("job_type", [OrphanSalesTracker, IncrementalRevenue])
def test_small_batch_does_not_rewrite_or_shuffle_large_state(
    spark, warehouse, job_type
):
    small_df = literal_table(spark, [sale("T7", customer_id="C7")], schemas.SALES_RAW)
    large_df = small_df.withColumn(
        "n", explode(sequence(lit(1), lit(20_000)))
    ).withColumns(
        {"transaction_id": concat(lit("T"), "n"), "customer_id": concat(lit("C"), "n")}
    )
    if job_type is OrphanSalesTracker:
        registrations_df = large_df.withColumn(
            "transaction_id", lit(None).cast("string")
        )
        large_df = large_df.union(registrations_df.filter("n % 2 = 0"))
        small_df = registrations_df.filter("n = 7")
        small_df = small_df.withColumn(
            "insert_date", expr("insert_date + INTERVAL 1 DAY")
        )
    job = job_type(warehouse)
    job.store(large_df, "first")
    folders_before = {name: table.folders() for name, table in job.tables().items()}

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10kb"}):
        with counting_rows(spark) as row_counts:
            job.store(small_df, "second")
    assert row_counts["shuffled"] < 100
    assert all(
        folders_before[name].items() < job.tables()[name].folders().items()
        for name in folders_before
    )
    if job_type is OrphanSalesTracker:
        assert rows(job.result().dropna()) == [("T7", "C7", day(2), day(3))]
