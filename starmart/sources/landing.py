"""Read landing directories as one row per file: ``file_name``, ``received_at`` and ``body``.

A file's arrival time is its modification time in UTC. Copying a file loses that time, so it can be
encoded in the name instead: ``20260105T021500.000000--<percent-encoded name>``. As usual in Spark,
files whose names start with an underscore or a dot are ignored.
"""

from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    input_file_name,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
    timestamp_millis,
    try_url_decode,
    unix_micros,
    when,
)

from starmart import schemas
from starmart.functions.dates import from_micros
from starmart.runtime import literal_table
from starmart.sources.filesystem import Location
from starmart.sources.streams import stream_folder

BYTES_PER_TASK = 256 * 2**20

_BINARY_FILES = "path string, modificationTime timestamp, length long, content binary"
_TIMESTAMPED_NAME_PATTERN = r"\A(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d\.\d{6})--(.*)\z"
_ZERO_BYTE_FILES = schemas.columns(path=schemas.TEXT, millis=schemas.COUNT)


def repartition_files(files_df: DataFrame, expected_bytes: int) -> DataFrame:
    """Repartition files evenly for parsing, based on the core count and expected input size.

    Spark's scan packs only a few dozen files into a task, however small they are, and groups the
    largest together. Without repartitioning, parsing would be skewed and produce many small files.
    """
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    return files_df.repartition(
        max(parallelism, expected_bytes // BYTES_PER_TASK), "file_name"
    )


def _to_landed_files(binary_files_df: DataFrame) -> DataFrame:
    name = substring_index("path", "/", -1)
    has_timestamp = name.rlike(_TIMESTAMPED_NAME_PATTERN)
    original_name = try_url_decode(regexp_extract(name, _TIMESTAMPED_NAME_PATTERN, 7))
    timestamp = regexp_replace(
        name, _TIMESTAMPED_NAME_PATTERN, "$1-$2-$3 $4:$5:$6"
    ).try_cast("timestamp_ntz")
    modified_utc = from_micros(unix_micros("modificationTime"))
    return binary_files_df.select(
        coalesce(when(has_timestamp, original_name), name).alias("file_name"),
        coalesce(when(has_timestamp, timestamp), modified_utc).alias("received_at"),
        col("content").cast("string").alias("body"),
        col("length").alias("size_bytes"),
        col("modificationTime").alias("modified_at"),
    )


def _zero_byte_paths(files_df: DataFrame) -> list[str]:
    """Return the paths that Spark lists but does not scan. The full listing stays in the JVM."""
    spark = files_df.sparkSession
    paths = (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(files_df._jdf.inputFiles())
        .toList()
    )
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    listed_df = DataFrame(
        spark._jsparkSession.createDataset(paths, string_encoder).toDF(), spark
    )
    scanned_df = files_df.select(input_file_name())
    return [unquote(path) for (path,) in listed_df.exceptAll(scanned_df).collect()]


def read_landing_folder(spark: SparkSession, landing_path: str) -> DataFrame:
    """Read a landing directory or a single file. Files are opened only if ``body`` is needed."""
    files_df = spark.read.format("binaryFile").schema(_BINARY_FILES).load(landing_path)
    # Spark's scan skips zero-byte files, but they still need to be reported.
    zero_byte_files = [
        {"path": path, "millis": Location(spark, path).modified_millis()}
        for path in _zero_byte_paths(files_df)
    ]
    zero_byte_df = literal_table(spark, zero_byte_files, _ZERO_BYTE_FILES).select(
        "path", timestamp_millis("millis"), lit(0), lit("").cast("binary")
    )
    return _to_landed_files(files_df.union(zero_byte_df.coalesce(1)))


def stream_landing_folder(
    spark: SparkSession, landing_dir: str, max_bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream a landing directory. The micro-batch size defaults to ``BYTES_PER_TASK`` per core.

    Spark's file source tracks files by path only. It skips zero-byte and overwritten files, so a
    producer that reuses file names must include the arrival timestamp in them.
    """
    max_bytes = (
        max_bytes_per_batch or BYTES_PER_TASK * spark.sparkContext.defaultParallelism
    )
    files_df = stream_folder(spark, landing_dir, _BINARY_FILES, "binaryFile", max_bytes)
    return repartition_files(_to_landed_files(files_df), max_bytes)


def restore_files(
    files_df: DataFrame, landing_dir: Location, subfolder: Column | None = None
) -> None:
    """Write files back to a landing directory byte for byte, with arrival times in their names.

    Spark's writers choose their own file names, so each task writes its rows through Arrow. Task
    retries are idempotent: they write the same bytes to the same paths.
    """
    landing_dir.make_folder()
    scheme, _, path = landing_dir.uri().partition(":")
    target_uri = (
        path if scheme == "file" else f"{'s3' if scheme == 's3a' else scheme}:{path}"
    )

    def write_partition(batches: Iterator) -> Iterator:
        from urllib.parse import quote

        from pyarrow.fs import FileSystem

        fs, root = FileSystem.from_uri(target_uri)
        for batch in batches:
            for file in batch.to_pylist():
                name = f"{file['received_at']:%Y%m%dT%H%M%S.%f}--{quote(file['file_name'], '')}"
                destination = "/".join(filter(None, (root, file["subfolder"], name)))
                with fs.open_output_stream(destination, compression=None) as stream:
                    stream.write(file["body"])
        yield from ()

    files_df.select(
        "file_name",
        "received_at",
        col("body").cast("binary"),
        (lit("") if subfolder is None else subfolder).alias("subfolder"),
    ).mapInArrow(write_partition, "written int").write.format("noop").mode(
        "append"
    ).save()
