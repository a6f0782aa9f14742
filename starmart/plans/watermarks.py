"""Incremental load watermarks. They track load time, so late or corrected sales are never dropped."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starmart import schemas
from starmart.runtime import literal_table
from starmart.sources.tables import Table

SALES_LOAD = "sales_silver"
# Default watermark for a load that has never run.
INITIAL_WATERMARK = datetime(1900, 1, 1)


def read_watermark(watermarks: DataFrame, load_name: str = SALES_LOAD) -> datetime:
    """Return the latest ``insert_date`` that the load has processed."""
    row = watermarks.filter(col("load_name") == load_name).first()
    return INITIAL_WATERMARK if row is None else row.last_insert_date


def advance_watermark(
    watermark_table: Table, watermark: datetime, load_name: str = SALES_LOAD
) -> None:
    """Upsert the watermark for ``load_name``, leaving other loads unchanged."""
    new_rows = [{"load_name": load_name, "last_insert_date": watermark}]
    other_loads = watermark_table.read().filter(col("load_name") != load_name)
    updated = other_loads.unionByName(
        literal_table(other_loads.sparkSession, new_rows, schemas.WATERMARKS)
    )
    watermark_table.write(updated.coalesce(1))
