"""Failure recovery scenarios: interrupt a job at critical points and report the state after each.

Jobs keep no progress in memory, so each attempt resumes from persisted state only.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from starmart.functions.dates import timestamp_literal
from starmart.functions.measures import sum_counts
from starmart.plans.customer_load import customer_load_tasks
from starmart.plans.sales_load import load_new_sales, store_new_sales
from starmart.plans.watermarks import read_watermark
from starmart.queries.sandbox import (
    CUSTOMER_STATE,
    RUN_TIME,
    SALES_STATE,
    create_landing_folder,
    create_sandbox,
)

# The first two sales runs treat raw rows loaded at or after this cutoff as not yet ingested.
RESTART_SCENARIO_TIME = datetime(2025, 7, 1)


def _row_count(rows: DataFrame) -> Column:
    return rows.agg(count("*")).scalar()


def sales_load_restart(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the warehouse state after each of four incremental sales loads.

    The first stops before advancing the watermark, the second restarts it, the third loads
    additional rows, and the fourth is a no-op.
    """
    warehouse = create_sandbox(spark, snapshot_dir, *SALES_STATE)
    runs = [
        (store_new_sales, RESTART_SCENARIO_TIME),
        (load_new_sales, RESTART_SCENARIO_TIME),
        (load_new_sales, None),
        (load_new_sales, None),
    ]
    states = []
    for run_no, (load_fn, cutoff) in enumerate(runs, start=1):
        counts = load_fn(warehouse, RUN_TIME, before=cutoff)
        silver_totals = warehouse.silver_sales.read().agg(
            count("*").alias("silver_rows"),
            sum_counts("quantity").alias("silver_quantity"),
        )
        states.append(
            silver_totals.select(
                lit(run_no).alias("run_no"),
                lit(counts.input_rows).cast("long").alias("extracted_rows"),
                *silver_totals.columns,
                _row_count(warehouse.sales_rejects.read()).alias("reject_rows"),
                timestamp_literal(read_watermark(warehouse.etl_metadata.read())).alias(
                    "mark"
                ),
            )
        )
    return reduce(DataFrame.unionByName, states)


def customer_load_restart(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the warehouse state after each of four customer load attempts.

    The first three each stop after one task, and the fourth is a no-op.
    """
    warehouse = create_sandbox(spark, snapshot_dir, *CUSTOMER_STATE)
    landing_dir = create_landing_folder(spark, snapshot_dir, "customer_files")
    states = []
    for attempt in range(1, 5):
        next(customer_load_tasks(warehouse, landing_dir, RUN_TIME), None)
        silver_totals = warehouse.silver_customers.read().agg(
            count("*").alias("silver_rows"),
            sum_counts("loyalty_points").alias("silver_points"),
        )
        processed_files = warehouse.customer_file_log.read().filter("processed")
        states.append(
            silver_totals.select(
                lit(attempt).alias("attempt"),
                _row_count(warehouse.customers_raw.read()).alias("raw_rows"),
                _row_count(warehouse.customer_rejects.read()).alias("reject_rows"),
                *silver_totals.columns,
                _row_count(processed_files).alias("processed_files"),
            )
        )
    return reduce(DataFrame.unionByName, states)
