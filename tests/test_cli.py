"""End-to-end CLI tests, from landing directories to published reports."""

from pathlib import Path

import pytest

from starmart.cli import main
from starmart.plans.sales_load import land_sales
from starmart.queries.sandbox import database_table
from starmart.sources.warehouse import Warehouse
from tests.support import (
    customer_record,
    day,
    write_landing_file,
    fact,
    write_rows,
    rows,
    sale,
    sale_record,
    get_file_mtimes,
    values,
)


def test_pipeline_runs_from_landing_files_to_published_reports(spark, tmp_path, capsys):
    sales_dir = write_landing_file(
        tmp_path / "sales", "a.json", [sale_record(quantity=-3)], day(2)
    )
    customers_dir = write_landing_file(
        tmp_path / "customers", "a.json", [customer_record()], day(2)
    )
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    main(["audit", "--sales", sales_dir, "--customers", customers_dir])
    assert capsys.readouterr().out.count("|loaded|") == 2
    main(["audit", "--sales", sales_dir, "--customers", customers_dir, "--fields"])
    assert "|product.price " in capsys.readouterr().out

    main(["init", *warehouse_args])
    main(["load-sales", *warehouse_args, "--sales", sales_dir, "--repair-quantities"])
    main(["load-customers", *warehouse_args, "--customers", f"{customers_dir}/a.json"])
    main(["promote", *warehouse_args, "--run-time", "2026-04-01T02:00+02:00"])
    main(
        [
            "sql",
            "SELECT total_value, update_date FROM gold_transactions",
            *warehouse_args,
        ]
    )
    assert "|30.00      |2026-04-01 00:00:00|" in capsys.readouterr().out

    main(
        ["refresh", *warehouse_args, "--sales", sales_dir, "--customers", customers_dir]
    )
    assert "|Varnmark|Cookware|1 " in capsys.readouterr().out

    main(["publish", *warehouse_args, "--to", str(tmp_path / "out"), "--register"])
    assert len(list(tmp_path.glob("out/*/*/*/_SUCCESS"))) == 12
    main(
        [
            "sql",
            "FROM reports.top_products JOIN gold.products USING (product_id)",
            *warehouse_args,
        ]
    )
    assert "|30.00 " in capsys.readouterr().out

    main(["lookup", "customer_id", "C1", *warehouse_args])
    assert "|T1 " in capsys.readouterr().out
    main(
        [
            "lineage",
            *warehouse_args,
            "--to",
            str(tmp_path / "trace"),
            "--repair-quantities",
        ]
    )
    assert values(spark.read.parquet(f"{tmp_path}/trace/*/*"), "outcome") == ["booked"]

    mtimes_before = get_file_mtimes(warehouse_args[1])
    main(["query", "gold_promotion", "--snapshot", warehouse_args[1]])
    assert (
        "|T1 " in capsys.readouterr().out
        and get_file_mtimes(warehouse_args[1]) == mtimes_before
    )

    main(["rebuild", *warehouse_args, "--sales-rule", "Test price=price = 10"])
    main(["sql", "SELECT dq_errors FROM sales_rejects", *warehouse_args])
    assert "|Invalid quantity; Test price|" in capsys.readouterr().out

    main(["unused", *warehouse_args])
    unused_dirs = capsys.readouterr().out.split()
    assert unused_dirs and all(Path(directory).is_dir() for directory in unused_dirs)


def test_stream_resumes_with_new_landing_files(spark, tmp_path, capsys):
    sales_dir = write_landing_file(
        tmp_path / "sales", "a.json", [sale_record()], day(2)
    )
    customers_dir = write_landing_file(tmp_path / "customers", "a.json", [], day(2))
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    for expected_released_at in ("NULL", str(day(3))):
        main(
            [
                "stream",
                "orphan_release",
                *warehouse_args,
                "--sales",
                sales_dir,
                "--customers",
                customers_dir,
            ]
        )
        main(["sql", "SELECT released_at FROM live_orphan_release", *warehouse_args])
        assert f"|{expected_released_at}" in capsys.readouterr().out
        write_landing_file(
            tmp_path / "customers", "b.json", [customer_record()], day(3)
        )


def test_stream_reads_options_from_args_file(spark, tmp_path, capsys):
    records = [
        sale_record("T1", quantity=-2, date="03-05-2023"),
        sale_record("T2", quantity=9),
    ]
    sales_dir = write_landing_file(tmp_path / "sales", "a.json", records, day(2))
    args_file = tmp_path / "test.args"
    args_file.write_text(
        f"--sales {sales_dir} --customers {sales_dir}  # this job reads no customers\n"
        "--day-first --repair-quantities --sales-rule 'Bulk order=quantity > 5'\n"
        "--intake-rule err_region 'No region' \"region = ''\" --batch-bytes 1 --state-partitions 2"
    )
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    main(["stream", "corrected_revenue", *warehouse_args, f"@{args_file}"])
    main(
        [
            "sql",
            "SELECT collect_list(sales_month) FROM live_corrected_revenue",
            *warehouse_args,
        ]
    )
    assert "|[2023-05] " in capsys.readouterr().out


def test_database_round_trip_transfers_raw_sales_exactly_once(
    spark, warehouse, tmp_path
):
    database, table = database_table(spark, "sales")
    transfer_args = [
        "sales_raw",
        "--url",
        database.url,
        "--database-table",
        table,
        "--warehouse",
    ]
    target_warehouse = Warehouse(spark, str(tmp_path / "successor"))
    for batch in (
        [sale("T1"), sale("T1")],
        [],
        [sale("T2", insert_date=day(3), price=None)],
    ):
        write_rows(warehouse.sales_raw, batch)
        main(["export", *transfer_args, warehouse.root.path])
        main(["import", *transfer_args, target_warehouse.root.path])
    imported = rows(
        target_warehouse.sales_raw.read(), "transaction_id", "price", "insert_date"
    )
    assert imported == [("T1", 10, day(2)), ("T1", 10, day(2)), ("T2", None, day(3))]


def test_expanded_sales_load_and_restatement_is_idempotent(warehouse, tmp_path, capsys):
    warehouse_args = ["--warehouse", warehouse.root.path]
    feed_dir = str(tmp_path / "feed")
    write_rows(warehouse.sales_raw, [sale()])
    main(
        [
            "expand",
            *warehouse_args,
            "--to",
            feed_dir,
            "--in-regions",
            "East",
            "--year",
            "2023",
            "--rows",
            "5",
        ]
    )
    land_sales(warehouse, feed_dir, day(9))
    assert (
        values(warehouse.sales_raw.read(), "region") == ["East"] * 5 + ["Varnmark"] * 2
    )

    write_rows(warehouse.gold_transactions, [fact(total_value=None)])
    for expect_changes in (True, False):
        main(["restate", *warehouse_args])
        assert ("|missing" in capsys.readouterr().out) is expect_changes


def test_named_queries(spark, data_dir, tmp_path, capsys):
    main(["list"])
    assert "top_products: The five products" in capsys.readouterr().out

    snapshot_args = ["--snapshot", str(data_dir / "sf0.001")]
    main(["query", "top_products", *snapshot_args, "--output", str(tmp_path / "top")])
    assert spark.read.parquet(str(tmp_path / "top")).count() == 5
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", *snapshot_args])
