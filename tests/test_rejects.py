"""Tests for replaying repaired rejects. All records are synthetic, some deliberately invalid."""

from pathlib import Path

from pyspark.sql.functions import lit

from starmart.cli import main
from starmart.layers.customers import repair_new_customer_rejects
from starmart.layers.sales import repair_quantity
from starmart.plans.customer_load import run_customer_load
from starmart.plans.refresh import run_rebuild
from starmart.plans.rejects import replay_customer_rejects, replay_sales_rejects
from starmart.plans.sales_load import run_sales_load
from tests.support import (
    RUN_TIME,
    customer_record,
    day,
    write_landing_file,
    rows,
    sale_record,
    values,
)

LONG_EMAIL = "a" * 50 + "@mail.example"


def test_sales_replay_preserves_newer_corrections_and_survives_rebuild(
    warehouse, tmp_path
):
    landing_dir = tmp_path / "in"
    negative_sales = [
        sale_record(txn_id, quantity=-2) for txn_id in ("open", "stale", "corrected")
    ]
    batches = [
        [sale_record("stale")],
        [*negative_sales, sale_record("hopeless", quantity=0)],
    ]
    batches.append([sale_record("corrected", quantity=7)])
    for load_day, records in enumerate(batches, start=1):
        run_sales_load(
            warehouse,
            write_landing_file(landing_dir, "a", records, day(load_day)),
            day(load_day),
        )

    repaired_df = repair_quantity(warehouse.sales_rejects.read())
    expected = [("corrected", 7), ("open", 2), ("stale", 2)]
    for expected_count in (2, 0):
        assert (
            replay_sales_rejects(warehouse, repaired_df, RUN_TIME).valid_rows
            == expected_count
        )
        assert (
            rows(warehouse.silver_sales.read(), "transaction_id", "quantity")
            == expected
        )

    write_landing_file(landing_dir, "d", [sale_record("waiting")], day(4))
    assert run_sales_load(warehouse, str(landing_dir), RUN_TIME).valid_rows == 1
    run_rebuild(warehouse, RUN_TIME)
    rebuilt_rows = rows(warehouse.silver_sales.read(), "transaction_id", "quantity")
    assert rebuilt_rows == [*expected, ("waiting", 1)]


def test_customer_replay_is_idempotent_and_preserves_newer_records(warehouse, tmp_path):
    invalid_records = [
        customer_record(customer_id, email=LONG_EMAIL)
        for customer_id in ("C1", "C2", None)
    ]
    write_landing_file(tmp_path / "in", "a", invalid_records, day(2))
    landing_dir = write_landing_file(
        tmp_path / "in", "b", [customer_record("C2")], day(3)
    )
    run_customer_load(warehouse, landing_dir, RUN_TIME)

    rejects_df = warehouse.customer_rejects.read()
    new_customers_df = repair_new_customer_rejects(
        rejects_df, warehouse.silver_customers.read()
    )
    assert rows(new_customers_df, "customer_id", "email") == [("C1", None)]

    repaired_df = rejects_df.withColumn("email", lit("Short@mail.example"))
    for _ in range(2):
        replay_customer_rejects(warehouse, repaired_df, RUN_TIME)
        assert values(warehouse.customers_raw.read(), "customer_id") == [
            "C1",
            "C2",
            "C2",
        ]
    emails = dict(rows(warehouse.silver_customers.read(), "customer_id", "email"))
    assert emails == {"C1": "short@mail.example", "C2": "ada@mail.example"}


def test_cli_replays_edited_reject_files_into_gold(warehouse, tmp_path):
    def write_edited_rejects(table, suffix: str, old: str, new: str) -> str:
        for file in Path(table.location.path).rglob(f"*.{suffix}"):
            write_landing_file(
                tmp_path / suffix, file.name, file.read_text().replace(old, new), day(3)
            )
        return str(tmp_path / suffix)

    sales_dir = write_landing_file(
        tmp_path / "sales", "a", [sale_record(quantity=-404)], day(2)
    )
    customers_dir = write_landing_file(
        tmp_path / "customers", "a", [customer_record(email=LONG_EMAIL)], day(2)
    )
    warehouse_args = ["--warehouse", warehouse.root.path]
    main(
        ["refresh", *warehouse_args, "--sales", sales_dir, "--customers", customers_dir]
    )

    main(
        [
            "replay-sales",
            *warehouse_args,
            "--mended",
            write_edited_rejects(warehouse.sales_rejects, "json", "-404", "4"),
        ]
    )
    main(["promote", *warehouse_args])
    assert values(warehouse.sales_quarantine.read(), "dq_errors") == [
        "customer_id_unknown"
    ]

    repaired_dir = write_edited_rejects(
        warehouse.customer_rejects, "csv", LONG_EMAIL, "a@mail.example"
    )
    main(["replay-customers", *warehouse_args, "--mended", repaired_dir])
    main(["retry", *warehouse_args])
    assert rows(warehouse.gold_transactions.read(), "customer_id", "total_value") == [
        ("C1", 40)
    ]


def test_cli_replay_falls_back_to_default_repairs(warehouse, tmp_path):
    sales_dir = write_landing_file(
        tmp_path / "sales", "a", [sale_record(quantity=-4)], day(2)
    )
    customers_dir = write_landing_file(
        tmp_path / "customers", "a", [customer_record(email=LONG_EMAIL)], day(2)
    )
    run_sales_load(warehouse, sales_dir, RUN_TIME)
    run_customer_load(warehouse, customers_dir, RUN_TIME)
    for command in ("replay-sales", "replay-customers"):
        main([command, "--warehouse", warehouse.root.path])
    assert values(warehouse.silver_sales.read(), "quantity") == [4]
    assert rows(warehouse.silver_customers.read(), "customer_name", "email") == [
        ("Ada Vell", None)
    ]
