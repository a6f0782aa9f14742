"""Incremental import of raw rows when migrating from a relational database."""

from pyspark.sql import functions as F

from starmart.plans.watermarks import INITIAL_WATERMARK
from starmart.sources.database import Database
from starmart.sources.tables import BatchTable

_BATCH_PREFIX = "import"


def import_raw(raw: BatchTable, database: Database, source_table: str) -> None:
    """Append the rows loaded into the database since the last import to a raw table.

    The watermark is derived from previously imported rows, so the job is a single write and can be
    rerun after an interruption. Rows keep their ``insert_date``; any that the sales watermark has
    already passed reach silver on the next rebuild.
    """
    other_batches = [
        batch for batch in raw.batches() if not batch.startswith(_BATCH_PREFIX)
    ]
    watermark = (
        raw.read_without(other_batches).agg(F.max("insert_date")).first()[0]
        or INITIAL_WATERMARK
    )
    spark = raw.location.spark
    raw.append(
        _BATCH_PREFIX,
        database.read_after(spark, source_table, raw.schema, "insert_date", watermark),
    )
