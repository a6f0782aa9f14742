"""Spark session setup and execution helpers shared across jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.sources.filesystem import Location, TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh compiles several hundred generated classes, which backfills and streams reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # By default, file listing for a streaming micro-batch launches one task per file.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession, applying ``overrides`` on top of the library defaults."""
    conf = SparkConf().setAll(list({**SESSION_DEFAULTS, **(overrides or {})}.items()))
    return SparkSession.builder.appName("starmart").config(conf=conf).getOrCreate()


def create_scratch_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    """Create a folder in the shared checkpoint directory that lasts until the application ends."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-"))
        checkpoint_dir = sc.getCheckpointDir()
    return TemporaryFolder(
        Location(spark, checkpoint_dir), f"{label}-{uuid.uuid4().hex}"
    )


def _write_and_reload(frame: DataFrame, target: Location) -> DataFrame:
    frame.write.parquet(str(target))
    return frame.sparkSession.read.schema(frame.schema).parquet(str(target))


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` to shared storage and read it back.

    This truncates lineage, protects against executor loss, and gives the optimizer accurate size
    statistics for choosing join strategies.
    """
    return _write_and_reload(
        frame, create_scratch_folder(frame.sparkSession, label) / "rows"
    )


class Scratch:
    """Context manager that stores DataFrames like ``materialize`` and deletes them on exit."""

    def __init__(self, spark: SparkSession, label: str):
        self.folder = create_scratch_folder(spark, label)

    def store(self, frame: DataFrame) -> DataFrame:
        return _write_and_reload(frame, self.folder / uuid.uuid4().hex)

    def release(self) -> None:
        self.folder.release()

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *error) -> None:
        self.release()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a Spark config value for actions run in the block and restore it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of the block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, waiting for all before returning or raising."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(scan: DataFrame) -> DataFrame:
    """Repartition ``scan`` to the cluster's default parallelism if it has fewer partitions."""
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(parallelism)
        if scan.rdd.getNumPartitions() < parallelism
        else scan
    )


def literal_table(
    spark: SparkSession, rows: list[dict], schema: StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, so Spark knows its size and needs no Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )
