"""Discovery of landing files that have not been ingested yet.

Files are never moved or deleted. Instead, a file log tracks each file by name, arrival time and
size, so a source may reuse the same name every day. The log is written last. Batch names are
derived from the number of logged batches, so a rerun after an interruption writes to the same batch
and overwrites any partial output.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros, when

from starmart.functions.dates import timestamp_literal
from starmart.sources.feeds import LOADED, file_outcomes
from starmart.sources.filesystem import Location
from starmart.sources.landing import repartition_files, read_landing_folder
from starmart.sources.tables import BatchTable

log = logging.getLogger(__name__)


def next_batch_name(file_log: BatchTable) -> str:
    """Return the name of the first numbered batch not yet in the file log."""
    return f"{sum(batch.isdigit() for batch in file_log.batches()) + 1:06d}"


def filter_new_files(files: DataFrame, logged_files: DataFrame) -> DataFrame:
    """Exclude files that have already been loaded or reported as invalid."""
    return files.join(
        logged_files, ["file_name", "received_at", "size_bytes"], "left_anti"
    )


def pending_files(file_log: BatchTable, landing_dir: str) -> DataFrame | None:
    """Return the unprocessed files, or None if earlier batches have processed them all."""
    spark = file_log.location.spark
    files = read_landing_folder(spark, landing_dir)
    if not file_log.exists():
        return repartition_files(files, Location(spark, landing_dir).size())
    new_files = filter_new_files(files, file_log.read())
    # This query needs only file metadata. Its result lets the scan prune older files unopened.
    oldest, size = new_files.agg(
        F.min(unix_micros("modified_at")), F.sum("size_bytes")
    ).first()
    if oldest is None:
        return None
    return repartition_files(
        new_files.filter(col("modified_at") >= timestamp_micros(lit(oldest))), size
    )


def build_file_log_entries(parsed: DataFrame, batch: str) -> DataFrame:
    """Build the file log entries for a batch of parsed files."""
    audit_cols = {"batch": lit(batch), "insert_date": col("received_at")}
    return file_outcomes(parsed).withColumns(audit_cols)


def warn_on_files_without_new_records(
    entries: DataFrame, feed: str, watermark: datetime = datetime.min
) -> None:
    """Log how many files produced no records, or only records at or before the watermark."""
    problem = (
        when(col("status") != LOADED, col("status"))
        .when(
            col("insert_date") <= timestamp_literal(watermark),
            "not after the watermark",
        )
        .alias("problem")
    )
    for reason, file_count in (
        entries.select(problem).dropna().groupBy("problem").count().collect()
    ):
        log.warning("%d %s file(s) will not reach silver: %s", file_count, feed, reason)
