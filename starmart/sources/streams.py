"""Structured Streaming file sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# By default, Spark silently ignores files over a week older than the newest one it has seen.
MAX_FILE_AGE = "36500d"


def stream_folder(
    spark: SparkSession,
    source_dir: str,
    schema: StructType | str,
    file_format: str = "parquet",
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read a directory as a stream. Files must be added atomically, for example by a rename."""
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .option("maxFileAge", MAX_FILE_AGE)
    )
    if max_bytes_per_batch is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.load(source_dir)
