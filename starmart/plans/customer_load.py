"""The customer load in three tasks: ingest files, merge raw into silver, update the file log."""

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame

from starmart import schemas
from starmart.layers import customers
from starmart.layers.audit import (
    incremental_scan,
    get_latest_records,
    add_audit_timestamp,
)
from starmart.operators.rules import Rule, ValidationSplit
from starmart.plans import intake
from starmart.runtime import cached, run_concurrently
from starmart.sources.feeds import explode_records, parse_files, blank_byte_order_mark
from starmart.sources.filesystem import Location
from starmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CustomerOptions:
    """Options that override the default customer load.

    ``intake_rules`` reject records before they reach raw, and are keyed by their column name in
    the reject CSV. ``extra_rules`` are applied later and quarantine raw rows.

    By default the load reprocesses the entire raw table. With ``changed_only`` it processes only
    the customers in the new files, so raw rows from other sources need a default load or a rebuild.
    """

    trim: bool = False
    extra_rules: Sequence[Rule] = ()
    changed_only: bool = False
    intake_rules: Mapping[str, Rule] = field(default_factory=dict)
    accept_byte_order_mark: bool = False

    def parse(self, files: DataFrame) -> DataFrame:
        """Parse customer files with ``parse_files``, optionally accepting a byte order mark."""
        files = blank_byte_order_mark(files) if self.accept_byte_order_mark else files
        return parse_files(files, schemas.CUSTOMER_RECORD)

    def admit(self, records: DataFrame) -> ValidationSplit:
        """Standardize feed records and split them into accepted and rejected records."""
        standardized = customers.standardize_customers(records, self.trim)
        return customers.split_customers(standardized, self.intake_rules)


DEFAULT_OPTIONS = CustomerOptions()


def land_customers(
    warehouse: Warehouse,
    files: DataFrame,
    batch: str,
    options: CustomerOptions = DEFAULT_OPTIONS,
) -> None:
    """Append accepted records to raw, write rejected ones as CSV, and stage file log entries."""
    rejects_table = warehouse.customer_rejects_with(options.intake_rules)
    with cached(options.parse(files)) as parsed:
        accepted, rejected = options.admit(explode_records(parsed))
        log_entries = intake.build_file_log_entries(parsed, batch)
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.customers_raw.write_batch(batch, accepted),
            lambda: rejects_table.write_batch(batch, rejected),
            lambda: warehouse.customer_files_landed.write(log_entries),
            lambda: intake.warn_on_files_without_new_records(log_entries, "customer"),
        )


def _write_silver_and_quarantine(
    warehouse: Warehouse, cleaned: DataFrame, quarantined: DataFrame, run_time: datetime
) -> None:
    changes = add_audit_timestamp(get_latest_records(cleaned, "customer_id"), run_time)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.silver_customers.upsert(changes, customers.upsert_customers),
        lambda: warehouse.customer_quarantine.write(quarantined),
    )


def merge_customers(
    warehouse: Warehouse,
    run_time: datetime,
    options: CustomerOptions = DEFAULT_OPTIONS,
    before: datetime | None = None,
) -> None:
    """Upsert each customer's latest valid raw row into silver, and quarantine invalid rows.

    Reads all raw rows, or all those loaded ``before`` a cutoff, so rule changes apply to old rows.
    """
    raw = incremental_scan(warehouse.customers_raw.read(), before=before)
    _write_silver_and_quarantine(
        warehouse, *customers.validate_customers(raw, options.extra_rules), run_time
    )


def _merge_batch(
    warehouse: Warehouse, batch: str, run_time: datetime, options: CustomerOptions
) -> None:
    """Merge only a batch's customers, including their earlier rows since files can arrive late."""
    batch_df = warehouse.customers_raw.read_batch(batch)
    valid_df, quarantined = customers.validate_customers(batch_df, options.extra_rules)
    all_versions = customers.filter_to_customers(
        warehouse.customers_raw.read(), valid_df
    )
    cleaned = customers.validate_customers(all_versions, options.extra_rules).passed
    # An interrupted attempt may already have quarantined this batch's rows.
    files = batch_df.select("file_name", "insert_date").distinct()
    existing = warehouse.customer_quarantine.read().join(
        files, files.columns, "left_anti"
    )
    _write_silver_and_quarantine(
        warehouse, cleaned, existing.unionByName(quarantined), run_time
    )


def _task_marker_dir(warehouse: Warehouse) -> Location:
    """Return the directory of task completion markers for the batch not yet in the file log."""
    batch = intake.next_batch_name(warehouse.customer_file_log)
    return warehouse.root / "control/customer_tasks" / batch


def customer_load_tasks(
    warehouse: Warehouse,
    landing_dir: str,
    run_time: datetime,
    options: CustomerOptions = DEFAULT_OPTIONS,
) -> Iterator[str]:
    """Run the current batch's remaining tasks, yielding each task name on completion.

    Completion markers are stored in the warehouse, so a new process can resume an interrupted run.
    """
    if not Location(warehouse.spark, landing_dir).exists():
        raise FileNotFoundError(f"No customer source at {landing_dir}")
    file_log = warehouse.customer_file_log
    batch = intake.next_batch_name(file_log)
    marker_dir = _task_marker_dir(warehouse)

    if not (marker_dir / "land").exists():
        files = intake.pending_files(file_log, landing_dir)
        if files is None:
            return
        land_customers(warehouse, files, batch, options)
        (marker_dir / "land").touch()
        yield "land"

    if not (marker_dir / "merge").exists():
        if options.changed_only:
            _merge_batch(warehouse, batch, run_time, options)
        else:
            merge_customers(warehouse, run_time, options)
        (marker_dir / "merge").touch()
        yield "merge"

    file_log.write_batch(batch, warehouse.customer_files_landed.read())
    yield "record"


def run_customer_load(
    warehouse: Warehouse,
    landing_dir: str,
    run_time: datetime,
    options: CustomerOptions = DEFAULT_OPTIONS,
) -> None:
    """Load customers from the landing directory into silver, raising if the source is missing.

    After finishing an interrupted batch, check for new files again, since the source may replace
    a file at any time.
    """
    is_resumed = (_task_marker_dir(warehouse) / "land").exists()
    for _ in range(2 if is_resumed else 1):
        for task in customer_load_tasks(warehouse, landing_dir, run_time, options):
            log.info("Customer load: task %s is complete", task)
