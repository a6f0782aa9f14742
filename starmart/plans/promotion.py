"""Gold promotion job: upsert silver data into both dimensions, then into the fact table."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starmart import schemas
from starmart.functions.dates import timestamp_literal
from starmart.functions.money import DiscountUnit, total_value
from starmart.layers import gold
from starmart.layers.audit import add_audit_timestamp
from starmart.layers.customers import upsert_customers
from starmart.operators.joins import (
    fits_broadcast,
    prefilter_for_join,
    split_join_candidates,
    anti_join,
)
from starmart.operators.merge import change_set
from starmart.operators.rules import ERRORS, violates_any_rule
from starmart.runtime import Scratch, literal_table, materialize, run_concurrently
from starmart.sources.tables import Table
from starmart.sources.warehouse import Warehouse


@dataclass(frozen=True)
class PromotionOptions:
    """Configuration for the gold promotion job.

    With ``fail_on_violation``, an invalid sale fails the run instead of being quarantined.

    By default the job processes all of silver and refreshes every fact's ``update_date``. With
    ``changed_only`` it processes only sales loaded since the last run and those still quarantined,
    so unaffected partitions of a large fact table are not rewritten.
    """

    discount_unit: DiscountUnit = DiscountUnit.FRACTION
    fail_on_violation: bool = False
    changed_only: bool = False


DEFAULT_OPTIONS = PromotionOptions()


class ConstraintViolation(Exception):
    """Raised when a sale violates a fact table constraint and ``fail_on_violation`` is set."""


def promote_customers(warehouse: Warehouse, run_time: datetime) -> None:
    """Upsert every silver customer into the customer dimension."""
    changes = add_audit_timestamp(warehouse.silver_customers.read(), run_time)
    warehouse.gold_customers.upsert(changes, upsert_customers)


def promote_products(
    warehouse: Warehouse, sales: DataFrame, run_time: datetime
) -> None:
    """Upsert the products derived from silver ``sales`` into the product dimension."""
    warehouse.gold_products.upsert(
        gold.build_products(sales, run_time), gold.upsert_products
    )


def _skip_unchanged_sales(
    sales: DataFrame, facts: DataFrame, run_time: datetime, unit: DiscountUnit
) -> DataFrame:
    """Filter out ``sales`` for which the upsert would be a no-op, on a best-effort basis.

    This only applies to facts written with the same run time, as in a backfill or a rerun. Sales
    inserted after all such facts are kept without being compared.
    """
    if fits_broadcast(sales):
        return sales
    value_matches = col("total_value").eqNullSafe(total_value(unit))
    current_facts = facts.filter(
        (col("update_date") == timestamp_literal(run_time)) & value_matches
    )
    (max_insert_date,) = current_facts.agg(F.max("insert_date")).first()
    if max_insert_date is None:
        return sales
    is_earlier = (col("insert_date") <= timestamp_literal(max_insert_date)).eqNullSafe(
        True
    )
    earlier = sales.filter(is_earlier)
    changed, _ = split_join_candidates(
        earlier, gold.find_unsynced_sale_ids(earlier, current_facts), "transaction_id"
    )
    return sales.filter(~is_earlier).union(changed)


def promote_transactions(
    warehouse: Warehouse,
    sales: DataFrame,
    run_time: datetime,
    options: PromotionOptions = DEFAULT_OPTIONS,
) -> None:
    """Upsert valid silver ``sales`` into the fact table and quarantine the rest with their errors.

    The quarantine table is overwritten only after the facts are committed, so a failure cannot
    leave a released sale missing from both tables.
    """
    facts = warehouse.gold_transactions.read()
    unit = options.discount_unit
    dimensions = warehouse.gold_customers.read(), warehouse.gold_products.read()
    with Scratch(warehouse.spark, "doubtful") as scratch:
        quarantine_candidates = sales
        if not fits_broadcast(sales):
            quarantine_candidates = scratch.store(
                gold.find_quarantine_candidates(sales, *dimensions, unit)
            )
        invalid_sales = gold.get_quarantined_sales(
            quarantine_candidates, facts, *dimensions, unit
        )
        with warehouse.sales_quarantine.staged(invalid_sales) as quarantined:
            if options.fail_on_violation and (sale := quarantined.first()):
                raise ConstraintViolation(f"Sale {sale.transaction_id}: {sale[ERRORS]}")
            pending_sales = _skip_unchanged_sales(sales, facts, run_time, unit)
            changes = gold.build_fact(
                anti_join(pending_sales, quarantined, "transaction_id"), run_time, unit
            )
            warehouse.gold_transactions.upsert(changes, gold.upsert_facts)


def _versions(table: Table) -> dict[str, str]:
    """Map the table's current folder names to their paths. Names sort in version order."""
    return {path.rpartition("/")[2]: path for path in table.folders().values()}


def _changed_sales(
    warehouse: Warehouse, load_paths: dict[str, str], state: Row | None
) -> DataFrame:
    """Return the silver sales written by loads not yet promoted, even if their run times are older.

    Rows updated after the last promoted row are also included, since silver can be edited manually.
    """
    silver = warehouse.silver_sales.read()
    if state is None or state.last_update_date is None:
        return silver
    is_changed = col("update_date") > timestamp_literal(state.last_update_date)
    if pending_paths := [
        path for name, path in load_paths.items() if name > state.sales_load
    ]:
        entries = warehouse.sales_load_log.read_files(*pending_paths).collect()
        is_changed |= col("update_date").isin(
            [timestamp_literal(e.run_time) for e in entries]
        )
    return silver.filter(is_changed)


def _promote_changed_customers(
    warehouse: Warehouse, run_time: datetime, scratch: Scratch
) -> None:
    """Upsert any new or changed silver customers into the customer dimension."""
    target = warehouse.gold_customers.read()
    source = warehouse.silver_customers.read()
    diff = change_set(target, source, "customer_id", schemas.CUSTOMER_ATTRIBUTES)
    changes = scratch.store(diff.filter(col("change_type") != "unchanged"))
    if not changes.isEmpty():
        warehouse.gold_customers.upsert(
            add_audit_timestamp(changes, run_time), upsert_customers
        )


def _read_quarantined_sales(warehouse: Warehouse) -> DataFrame:
    return warehouse.sales_quarantine.read().select(*schemas.SILVER_SALES.names)


def _promote_changes(
    warehouse: Warehouse, run_time: datetime, options: PromotionOptions
) -> None:
    """Promote changes since the state saved in ``promoted``, updating that state last."""
    spark = warehouse.spark
    load_paths = _versions(warehouse.sales_load_log)
    customers_version = max(_versions(warehouse.silver_customers), default="")
    state = warehouse.promoted.read().first()
    customers_changed = state is None or state.customers_version != customers_version
    with Scratch(spark, "promotion") as scratch:
        sales = scratch.store(_changed_sales(warehouse, load_paths, state))
        (max_update_date,) = sales.agg(F.max("update_date")).first()
        tasks = []
        if customers_changed:
            tasks.append(
                lambda: _promote_changed_customers(warehouse, run_time, scratch)
            )
        if max_update_date:
            tasks.append(lambda: promote_products(warehouse, sales, run_time))
        if not tasks:
            return
        run_concurrently(spark, *tasks)
        # Add quarantined sales only now: their product attributes are older than the dimension's.
        quarantined, join_key = _read_quarantined_sales(warehouse), "transaction_id"
        quarantined = quarantined.join(
            prefilter_for_join(sales, quarantined, join_key), join_key, "left_anti"
        )
        promote_transactions(
            warehouse, sales.unionByName(quarantined), run_time, options
        )

    update_dates = filter(None, [max_update_date, state and state.last_update_date])
    new_state = {
        "sales_load": max(load_paths, default=""),
        "customers_version": customers_version,
        "last_update_date": max(update_dates, default=None),
    }
    warehouse.promoted.write(literal_table(spark, [new_state], schemas.PROMOTION_STATE))


def run_gold_promotion(
    warehouse: Warehouse,
    run_time: datetime,
    options: PromotionOptions = DEFAULT_OPTIONS,
) -> None:
    """Promote silver to gold, loading dimensions before facts to preserve referential integrity."""
    if options.changed_only:
        _promote_changes(warehouse, run_time, options)
        return
    sales = warehouse.silver_sales.read()
    run_concurrently(
        warehouse.spark,
        lambda: promote_customers(warehouse, run_time),
        lambda: promote_products(warehouse, sales, run_time),
    )
    promote_transactions(warehouse, sales, run_time, options)


def retry_quarantined_sales(
    warehouse: Warehouse,
    run_time: datetime,
    options: PromotionOptions = DEFAULT_OPTIONS,
) -> None:
    """Promote customers, then retry only the sales quarantined by the last promotion.

    This releases sales orphaned by late-arriving customers without rescanning silver sales.
    """
    promote_customers(warehouse, run_time)
    promote_transactions(
        warehouse, _read_quarantined_sales(warehouse), run_time, options
    )


def apply_corrections(
    warehouse: Warehouse, run_time: datetime, unit: DiscountUnit = DiscountUnit.FRACTION
) -> DataFrame:
    """Promote only the silver sales that correct an existing fact, and return the corrected facts.

    ``stored_month`` holds each fact's previous partition. Unaffected partitions are not rewritten.
    """
    fact_table = warehouse.gold_transactions
    valid_sales = warehouse.silver_sales.read().filter(
        ~violates_any_rule(gold.fact_constraints(unit))
    )
    corrections = materialize(
        gold.build_fact(fact_table.locate(valid_sales), run_time, unit), "corrections"
    )
    fact_table.upsert(corrections, gold.upsert_facts)
    return corrections


def restate_values(
    warehouse: Warehouse, unit: DiscountUnit = DiscountUnit.FRACTION
) -> DataFrame:
    """Overwrite the fact table with recomputed values and return the facts whose value changed."""
    original_facts = warehouse.gold_transactions.read()
    warehouse.gold_transactions.write(gold.restate_facts(original_facts, unit))
    return gold.find_value_mismatches(original_facts, unit)
