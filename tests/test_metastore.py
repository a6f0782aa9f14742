"""Tests for registering warehouse tables in the metastore."""

import pytest

from starmart import schemas
from starmart.layers.gold import upsert_facts
from starmart.runtime import literal_table
from starmart.sources.metastore import register_table, register_warehouse
from starmart.sources.warehouse import Warehouse
from tests.support import (
    day,
    fact,
    write_rows,
    product,
    rows,
    sale,
    get_file_mtimes,
    values,
)

REPORT_SQL = """
    SELECT t.sales_month, p.category, SUM(t.total_value)
    FROM gold.transactions t JOIN gold.products p ON t.product_id = p.product_id GROUP BY 1, 2
"""


def test_registration_uses_current_locations_without_modifying_files(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "the team's warehouse"))
    warehouse.init_layers()
    register_warehouse(warehouse)
    assert spark.sql(REPORT_SQL).isEmpty()

    write_rows(warehouse.gold_products, [product()])
    write_rows(
        warehouse.gold_transactions,
        [fact("T1"), fact("T2", transaction_datetime=day(1, 2))],
    )
    updates = [fact("T2", transaction_datetime=day(1, 3))]
    fact_table = warehouse.gold_transactions
    fact_table.upsert(literal_table(spark, updates, fact_table.schema), upsert_facts)
    for batch_id, transaction_id in (
        ("a", "first try"),
        ("b", "other"),
        ("a", "second try"),
    ):
        warehouse.sales_raw.write_batch(
            batch_id, literal_table(spark, [sale(transaction_id)], schemas.SALE)
        )

    mtimes_before = get_file_mtimes(warehouse.root)
    register_warehouse(warehouse)
    assert rows(spark.sql(REPORT_SQL)) == [
        ("2025-01", "Cookware", 10),
        ("2025-03", "Cookware", 10),
    ]
    assert values(spark.table("raw.sales_raw"), "transaction_id") == [
        "other",
        "second try",
    ]
    (march_file,) = (
        spark.table("gold.transactions").filter("sales_month = '2025-03'").inputFiles()
    )
    assert "sales_month=2025-03" in march_file
    assert get_file_mtimes(warehouse.root) == mtimes_before


def test_registration_does_not_overwrite_unowned_table(spark, warehouse):
    spark.range(3).write.saveAsTable("default.theirs")
    warehouse.gold_products.clear()
    with pytest.raises(ValueError, match="someone else"):
        register_table(warehouse.gold_products, "default.theirs")
    assert spark.table("default.theirs").count() == 3


def test_registration_rejects_table_that_would_lose_seed_data(spark, tmp_path):
    seeds = {"sales_raw": literal_table(spark, [sale()], schemas.SALES_RAW)}
    with pytest.raises(ValueError, match="Cannot register"):
        register_warehouse(Warehouse(spark, str(tmp_path), seeds))
