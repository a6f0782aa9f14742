"""Integration tests for the batch jobs: idempotency, failure recovery, options and outputs.

Tests use real landing directories. All files are synthetic, and some are deliberately malformed.
"""

import csv
import json
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import col, isnull

from starmart import schemas
from starmart.functions.dates import DAY_FIRST_FORMATS
from starmart.functions.money import DiscountUnit
from starmart.layers.audit import incremental_scan
from starmart.layers.customers import strict_rules
from starmart.operators.rules import Rule
from starmart.plans import refresh
from starmart.plans.customer_load import (
    CustomerOptions,
    customer_load_tasks,
    run_customer_load,
)
from starmart.plans.promotion import (
    ConstraintViolation,
    PromotionOptions,
    retry_quarantined_sales,
    run_gold_promotion,
)
from starmart.plans.sales_load import SalesOptions, run_sales_load
from starmart.plans.watermarks import advance_watermark
from starmart.runtime import run_concurrently
from starmart.sources.warehouse import Warehouse
from tests.support import (
    RUN_TIME,
    Stop,
    customer,
    customer_record,
    day,
    write_landing_file,
    write_rows,
    get_physical_plan,
    raw_customer,
    rows,
    sale,
    sale_record,
    get_file_mtimes,
    values,
)


def test_sales_load_upserts_corrections_from_later_files(warehouse, tmp_path):
    advance_watermark(warehouse.etl_metadata, day(9), "another_load")
    landing_dir = write_landing_file(
        tmp_path / "in", "a.json", [sale_record("T1"), sale_record("T2")], day(2)
    )
    run_sales_load(warehouse, landing_dir, day(3))

    corrections = [
        sale_record("T1", quantity=9),
        sale_record("T1", quantity=2, region=None),
    ]
    write_landing_file(tmp_path / "in", "b.json", corrections, day(4))
    write_landing_file(
        tmp_path / "in",
        "c.json",
        [sale_record("T2", quantity=0, discount=None)],
        day(5),
    )
    counts = run_sales_load(warehouse, landing_dir, day(6))

    columns = ("transaction_id", "quantity", "region", "insert_date", "update_date")
    assert rows(warehouse.silver_sales.read(), *columns) == [
        ("T1", 2, None, day(3), day(6)),
        ("T2", 1, "Varnmark", day(3), day(3)),
    ]
    assert counts == (3, 1, 0, 2, 1, day(6))
    assert values(warehouse.sales_load_log.read(), "input_rows") == [2, 3]
    watermarks = dict(rows(warehouse.etl_metadata.read()))
    assert watermarks == {"another_load": day(9), "sales_silver": day(6)}
    incremental_df = incremental_scan(warehouse.sales_raw.read(), day(2))
    assert "GreaterThan(insert_date" in get_physical_plan(incremental_df)


def test_malformed_sales_file_is_logged_once_and_loads_when_fixed(
    warehouse, tmp_path, caplog
):
    landing_dir = write_landing_file(
        tmp_path / "in", "cut.json", '[{"transaction_id": "T1"}', day(2)
    )
    write_landing_file(tmp_path / "in", "nothing.json", "", day(2))
    run_sales_load(warehouse, landing_dir, RUN_TIME)
    assert values(warehouse.sales_file_log.read(), "status") == ["empty", "malformed"]
    assert "1 sales file(s) will not reach silver: malformed" in caplog.text

    mtimes_before = get_file_mtimes(warehouse.root)
    run_sales_load(warehouse, landing_dir, RUN_TIME)
    assert get_file_mtimes(warehouse.root) == mtimes_before

    write_landing_file(tmp_path / "in", "cut.json", [sale_record()], day(3))
    run_sales_load(warehouse, landing_dir, RUN_TIME)
    assert values(warehouse.silver_sales.read(), "transaction_id") == ["T1"]


def test_file_older_than_watermark_loads_unless_stamped_with_arrival_time(
    warehouse, tmp_path, caplog
):
    advance_watermark(warehouse.etl_metadata, day(5))
    landing_dir = write_landing_file(
        tmp_path / "in", "a.json", [sale_record("T1")], day(5)
    )
    arrival_options = SalesOptions(stamp_arrival=True)
    assert (
        run_sales_load(warehouse, landing_dir, RUN_TIME, arrival_options).input_rows
        == 0
    )
    assert "will not reach silver: not after the watermark" in caplog.text

    write_landing_file(
        tmp_path / "in", "b.json", [sale_record("T2", quantity=4)], day(4)
    )
    write_landing_file(
        tmp_path / "in", "c.json", [sale_record("T2", quantity=3)], day(3)
    )
    run_sales_load(warehouse, landing_dir, RUN_TIME)
    silver_df = warehouse.silver_sales.read()
    assert rows(silver_df, "transaction_id", "quantity", "insert_date") == [
        ("T2", 4, RUN_TIME)
    ]


def test_sales_file_with_reused_name_is_ingested_exactly_once(
    warehouse, tmp_path, stop_before
):
    records = [sale_record(f"T{number}") for number in range(120)]
    landing_dir = write_landing_file(
        tmp_path / "in", "sales.json", records[:105], day(2)
    )
    run_sales_load(warehouse, landing_dir, RUN_TIME)
    write_landing_file(tmp_path / "in", "sales.json", records[105:], day(4))
    stop_before.add(warehouse.sales_file_log.location.path)
    with pytest.raises(Stop):
        run_sales_load(warehouse, landing_dir, RUN_TIME)
    assert run_sales_load(warehouse, landing_dir, RUN_TIME).input_rows == 15
    assert (
        warehouse.sales_raw.read().count()
        == warehouse.silver_sales.read().count()
        == 120
    )

    mtimes_before = get_file_mtimes(warehouse.root)
    run_sales_load(warehouse, landing_dir, RUN_TIME)
    assert get_file_mtimes(warehouse.root) == mtimes_before


def test_customer_file_overwritten_after_interruption_is_also_ingested(
    warehouse, tmp_path
):
    incremental_options = CustomerOptions(changed_only=True)
    landing_dir = write_landing_file(
        tmp_path / "in", "a", list(map(customer_record, ["C1", "x", ""])), day(2)
    )
    assert (
        next(customer_load_tasks(warehouse, landing_dir, RUN_TIME, incremental_options))
        == "land"
    )
    write_landing_file(
        tmp_path / "in", "a", list(map(customer_record, ["C2", "y", ""])), day(3)
    )
    run_customer_load(warehouse, landing_dir, RUN_TIME, incremental_options)
    assert values(warehouse.silver_customers.read(), "customer_id") == ["C1", "C2"]
    assert values(warehouse.customer_quarantine.read(), "customer_id") == ["x", "y"]
    assert warehouse.customer_rejects.read().count() == 2

    mtimes_before = get_file_mtimes(warehouse.root)
    run_customer_load(warehouse, landing_dir, RUN_TIME, incremental_options)
    assert get_file_mtimes(warehouse.root) == mtimes_before


def test_custom_intake_rule_appends_column_to_rejects(warehouse, tmp_path):
    rules = {"err_region": Rule("Sunk", col("region") == "Atlantis")}
    body = "\ufeff" + json.dumps(
        [customer_record("C1"), customer_record("C2", region="Atlantis")]
    )
    options = CustomerOptions(intake_rules=rules, accept_byte_order_mark=True)
    for _ in range(2):
        run_customer_load(
            warehouse,
            write_landing_file(tmp_path / "in", "a", body, day(2)),
            RUN_TIME,
            options,
        )
    assert values(warehouse.customers_raw.read(), "customer_id") == ["C1"]
    files = Path(warehouse.customer_rejects.location.path).rglob("*.csv")
    (reject,) = [
        row
        for file in files
        for row in csv.DictReader(file.read_text().splitlines(True))
    ]
    assert list(reject) == [*schemas.CUSTOMER_REJECTS.names, "err_region"]
    assert (reject["customer_id"], reject["err_region"]) == ("C2", "Sunk")
    assert warehouse.customer_rejects.read().first().region == "Atlantis"


def test_missing_source_fails_customer_load_but_not_sales_load(warehouse, tmp_path):
    assert run_sales_load(warehouse, str(tmp_path / "absent"), RUN_TIME).input_rows == 0
    with pytest.raises(FileNotFoundError):
        run_customer_load(warehouse, str(tmp_path / "absent"), RUN_TIME)
    assert get_file_mtimes(warehouse.root) == {}


def test_sales_load_applies_options_and_writes_rejects(warehouse, tmp_path):
    records = [
        sale_record("T1", quantity=-2, date="03-05-2023"),
        sale_record("T2", quantity=-(2**31), customer_id=None, date=None),
    ]
    options = SalesOptions(
        DAY_FIRST_FORMATS, True, [Rule("Missing date", isnull("date"))]
    )
    run_sales_load(
        warehouse,
        write_landing_file(tmp_path / "in", "a", records, day(2)),
        RUN_TIME,
        options,
    )
    assert rows(warehouse.silver_sales.read(), "quantity", "date") == [
        (2, day(3, 5, 2023))
    ]

    files = Path(warehouse.sales_rejects.location.path).rglob("*.json")
    (reject,) = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert list(reject) == schemas.SALES_REJECTS.names
    assert (reject["price"], reject["date"], reject["update_date"]) == (
        10,
        None,
        str(RUN_TIME),
    )
    assert reject["dq_errors"] == "Missing customer_id; Invalid quantity; Missing date"


def test_customer_load_applies_options_and_routes_invalid_records(warehouse, tmp_path):
    long_name = 'Ada, "the long"\n' * 4 + "Vell"
    records = [
        customer_record("C1", email=" Ada@Mail.Example "),
        customer_record("C2", region="Atlantis"),
        customer_record("pending"),
        customer_record(None, customer_name=long_name),
    ]
    options = CustomerOptions(trim=True, extra_rules=strict_rules(["SELVANE"]))
    run_customer_load(
        warehouse,
        write_landing_file(tmp_path / "in", "a", records, day(2)),
        RUN_TIME,
        options,
    )

    assert values(warehouse.silver_customers.read(), "email") == ["ada@mail.example"]
    assert rows(warehouse.customer_quarantine.read(), "record_no", "dq_errors") == [
        (2, "Invalid region"),
        (3, "customer_id_unusable"),
    ]
    files = Path(warehouse.customer_rejects.location.path).rglob("*.csv")
    (reject,) = [
        row
        for file in files
        for row in csv.DictReader(file.read_text().splitlines(True))
    ]
    assert list(reject) == schemas.CUSTOMER_REJECTS.names
    assert reject["customer_name"] == long_name
    assert reject["err_customer_id"] == "customer_id is NULL"


def test_file_arriving_during_interruption_is_deferred_to_next_run(warehouse, tmp_path):
    landing_dir = write_landing_file(
        tmp_path / "in", "a", [customer_record("C1")], day(2)
    )
    assert next(customer_load_tasks(warehouse, landing_dir, RUN_TIME)) == "land"
    write_landing_file(tmp_path / "in", "b", [customer_record("C2")], day(3))
    assert list(customer_load_tasks(warehouse, landing_dir, RUN_TIME)) == [
        "merge",
        "record",
    ]
    assert values(warehouse.customer_file_log.read(), "file_name") == ["a"]

    assert list(customer_load_tasks(warehouse, landing_dir, RUN_TIME)) == [
        "land",
        "merge",
        "record",
    ]
    assert list(customer_load_tasks(warehouse, landing_dir, RUN_TIME)) == []
    assert values(warehouse.customers_raw.read(), "customer_id") == ["C1", "C2"]


def test_incremental_customer_merge_keeps_latest_record_and_recovers_from_failure(
    warehouse, tmp_path, stop_before
):
    incremental_options = CustomerOptions(changed_only=True)
    landing_dir = write_landing_file(
        tmp_path / "in", "a", list(map(customer_record, ["C1", "C2", "x"])), day(5)
    )
    run_customer_load(warehouse, landing_dir, day(6), incremental_options)

    late_records = [
        customer_record(customer_id, loyalty_points=1)
        for customer_id in (" C2", "C3", "y")
    ]
    write_landing_file(tmp_path / "in", "b", late_records, day(4))
    stop_before.add(warehouse.silver_customers.location.path)
    with pytest.raises(Stop):
        run_customer_load(warehouse, landing_dir, day(7), incremental_options)
    run_customer_load(warehouse, landing_dir, day(7), incremental_options)

    silver_rows = rows(
        warehouse.silver_customers.read(),
        "customer_id",
        "loyalty_points",
        "update_date",
    )
    assert silver_rows == [("C1", 10, day(6)), ("C2", 10, day(7)), ("C3", 1, day(7))]
    assert values(warehouse.customer_quarantine.read(), "customer_id") == ["x", "y"]


def test_promotion_quarantines_orphans_and_preserves_customer_id_on_update(warehouse):
    write_rows(warehouse.silver_customers, [customer("C1")])
    write_rows(
        warehouse.silver_sales,
        [sale("T1"), sale("T2", customer_id="C2"), sale("T3", date=None)],
    )
    run_gold_promotion(warehouse, RUN_TIME)
    assert rows(
        warehouse.sales_quarantine.read(), "transaction_id", "dq_errors", "is_orphan"
    ) == [
        ("T2", "customer_id_unknown", True),
        ("T3", "date_null", False),
    ]

    write_rows(warehouse.silver_customers, [customer("C2")])
    correction = sale("T1", customer_id="C9", quantity=3)
    write_rows(warehouse.silver_sales, [correction, sale("T2", customer_id="C2")])
    run_gold_promotion(warehouse, RUN_TIME)
    facts_df = warehouse.gold_transactions.read()
    gold_rows = rows(facts_df, "transaction_id", "customer_id", "total_value")
    assert gold_rows == [("T1", "C1", 30), ("T2", "C2", 10)]
    assert warehouse.sales_quarantine.read().isEmpty()


def test_incremental_promotion_skips_unchanged_partitions_and_recovers_from_failure(
    warehouse, stop_before
):
    def make_sale(transaction_id: str, month: int, **overrides) -> dict:
        return sale(
            transaction_id, date=day(1, month), update_date=day(2, month), **overrides
        )

    incremental_options = PromotionOptions(changed_only=True)
    initial_sales = [
        make_sale("settled", 1),
        make_sale("orphan", 2, customer_id="C2"),
        make_sale("recent", 3),
    ]
    write_rows(warehouse.silver_customers, [customer("C1")])
    write_rows(warehouse.silver_sales, initial_sales)
    run_gold_promotion(warehouse, day(3, 3), incremental_options)
    january_partition = warehouse.gold_transactions.month_folders()["2025-01"]

    write_rows(warehouse.silver_customers, [customer("C2")])
    write_rows(warehouse.silver_sales, [*initial_sales, make_sale("new", 4)])
    stop_before.add(warehouse.gold_transactions.location.path)
    with pytest.raises(Stop):
        run_gold_promotion(warehouse, day(3, 4), incremental_options)
    run_gold_promotion(warehouse, day(3, 4), incremental_options)

    fact_table = warehouse.gold_transactions
    assert values(fact_table.read(), "transaction_id") == [
        "new",
        "orphan",
        "recent",
        "settled",
    ]
    assert fact_table.month_folders()["2025-01"] == january_partition


def test_incremental_promotion_handles_out_of_order_load_times(warehouse, tmp_path):
    incremental_options = PromotionOptions(changed_only=True)
    write_rows(warehouse.silver_customers, [customer("C1")])
    for month, load_time in enumerate([day(9), day(5), day(5)], start=1):
        records = [sale_record(f"T{month}", date=f"2024-0{month}-01")]
        run_sales_load(
            warehouse,
            write_landing_file(tmp_path / "in", "a", records, day(month)),
            load_time,
        )
        run_gold_promotion(warehouse, day(10 + month), incremental_options)
    facts_df = warehouse.gold_transactions.read()
    assert values(facts_df, "transaction_id") == ["T1", "T2", "T3"]
    assert values(facts_df.filter("transaction_id = 'T1'"), "update_date") == [day(11)]
    assert values(warehouse.gold_customers.read(), "update_date") == [day(11)]

    mtimes_before = get_file_mtimes(warehouse.root)
    run_gold_promotion(warehouse, day(20), incremental_options)
    assert get_file_mtimes(warehouse.root) == mtimes_before

    run_gold_promotion(warehouse, day(21))
    full_load_df = warehouse.gold_transactions.read()
    assert rows(full_load_df.drop("update_date")) == rows(facts_df.drop("update_date"))


def test_quarantined_sale_does_not_revert_product_rename(warehouse):
    invalid_sale = sale("T1", date=None, update_date=day(1))
    renamed_sale = sale("T2", product_name="Kettle II", update_date=day(2))
    write_rows(
        warehouse.silver_sales,
        [invalid_sale, renamed_sale, sale("T3", product_id="P2", update_date=day(3))],
    )
    for run_time in (day(4), day(5)):
        run_gold_promotion(warehouse, run_time, PromotionOptions(changed_only=True))
        product_names = dict(
            rows(warehouse.gold_products.read(), "product_id", "product_name")
        )
        assert product_names["P1"] == "Kettle II"


def test_quarantine_retry_promotes_orphans_once_and_skips_other_partitions(warehouse):
    orphans = [
        sale("T2", customer_id="C2", date=day(1, 2)),
        sale("T3", customer_id="C3"),
    ]
    write_rows(warehouse.silver_customers, [customer("C1")])
    write_rows(warehouse.silver_sales, [sale("T1"), *orphans])
    run_gold_promotion(warehouse, RUN_TIME)
    january_partition = warehouse.gold_transactions.month_folders()["2025-01"]

    write_rows(warehouse.silver_customers, [customer("C2")])
    for _ in range(2):
        retry_quarantined_sales(warehouse, RUN_TIME)
        assert values(warehouse.gold_transactions.read(), "transaction_id") == [
            "T1",
            "T2",
        ]
        assert values(warehouse.sales_quarantine.read(), "transaction_id") == ["T3"]
    assert warehouse.gold_transactions.month_folders()["2025-01"] == january_partition


def test_promotion_options(warehouse):
    write_rows(warehouse.silver_sales, [sale(price="10.10", discount="0.05")])
    with pytest.raises(ConstraintViolation, match="T1: customer_id_unknown"):
        run_gold_promotion(
            warehouse, RUN_TIME, PromotionOptions(fail_on_violation=True)
        )
    assert not warehouse.gold_transactions.exists()

    write_rows(warehouse.silver_customers, [customer("C1")])
    run_gold_promotion(
        warehouse, RUN_TIME, PromotionOptions(DiscountUnit.PERCENT, True)
    )
    assert values(warehouse.gold_transactions.read(), "total_value") == [
        Decimal("10.09")
    ]


def test_refresh_interrupted_at_every_write_matches_uninterrupted_run(
    spark, warehouse, tmp_path, stop_before
):
    records = [
        sale_record("T1"),
        sale_record("T2", quantity=0),
        sale_record("T3", customer_id="C3"),
    ]
    landing_dirs = (
        write_landing_file(tmp_path / "sales", "a", records, day(2)),
        write_landing_file(
            tmp_path / "customers",
            "a",
            list(map(customer_record, ["C1", "x", ""])),
            day(2),
        ),
    )
    baseline = Warehouse(spark, str(tmp_path / "smooth"))
    expected = rows(refresh.run_refresh(baseline, *landing_dirs, RUN_TIME))
    written_tables = [
        name for name, table in baseline.tables().items() if table.exists()
    ]

    stop_before.update(
        f"{warehouse.tables()[name].location}/" for name in written_tables
    )
    stop_before.add(f"{warehouse.root}/control/customer_tasks/")
    while stop_before:
        with pytest.raises(Stop):
            refresh.run_refresh(
                Warehouse(spark, warehouse.root.path), *landing_dirs, RUN_TIME
            )

    assert (
        rows(refresh.run_refresh(warehouse, *landing_dirs, RUN_TIME)) == expected != []
    )
    for name in written_tables:
        recovered_df, baseline_df = (
            wh.tables()[name].read() for wh in (warehouse, baseline)
        )
        actual_rows, expected_rows = run_concurrently(
            spark, recovered_df.collect, baseline_df.collect
        )
        assert sorted(actual_rows) == sorted(expected_rows), name


def test_rebuild_applies_new_rule_to_existing_rows(spark, warehouse):
    write_rows(warehouse.customers_raw, [raw_customer()])
    write_rows(
        warehouse.sales_raw, [sale("T1"), sale("T2", price=-1), sale("T3", quantity=0)]
    )
    refresh.run_rebuild(warehouse, RUN_TIME)
    assert values(spark.table("gold_transactions"), "transaction_id") == ["T1", "T2"]

    strict_options = SalesOptions(
        extra_rules=[Rule("Negative price", col("price") < 0)]
    )
    refresh.run_rebuild(
        warehouse, RUN_TIME, refresh.RefreshOptions(sales=strict_options)
    )
    assert values(spark.table("gold_transactions"), "transaction_id") == ["T1"]
    assert values(warehouse.sales_rejects.read(), "transaction_id") == ["T2", "T3"]


def test_backfill_resumes_from_first_incomplete_quarter(warehouse, stop_before):
    write_rows(warehouse.customers_raw, [raw_customer(insert_date=day(1, 4))])
    backlog = [sale("T1", insert_date=day(31, 3)), sale("T2", insert_date=day(1, 7))]
    write_rows(warehouse.sales_raw, backlog)
    stop_before.add(f"{warehouse.backfill_log.location}/version=000000002")
    with pytest.raises(Stop):
        refresh.run_backfill(warehouse, RUN_TIME)
    refresh.run_backfill(warehouse, RUN_TIME)
    assert rows(warehouse.backfill_log.read()) == [
        (day(1).date(), 1, 0, 0, 1, None),
        (day(1, 7).date(), 2, 1, 2, 0, 20),
    ]
