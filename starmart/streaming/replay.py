"""Replay a snapshot as streams, to backfill a job or test its checkpoint recovery.

Whole loads are hash-partitioned into a few deliveries regardless of their age, so rows arrive late
and out of order. The job stops after each delivery and resumes from its checkpoint for the next.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import format_string, lit, pmod, xxhash64

from starmart.runtime import create_scratch_folder
from starmart.sources.filesystem import Location
from starmart.sources.landing import restore_files, stream_landing_folder
from starmart.sources.snapshot import read_table
from starmart.sources.streams import stream_folder
from starmart.streaming.job import StreamJob


class ReplayInputs:
    """Stream inputs that replay all rows or files in a snapshot's tables, one delivery at a time."""

    def __init__(self, spark: SparkSession, snapshot_dir: str, deliveries: int = 3):
        self.spark = spark
        self.snapshot_dir = snapshot_dir
        self.deliveries = deliveries
        self._folders: dict[str, Location] = {}

    def sales_files(self) -> DataFrame:
        return self._files("sales_files")

    def customer_files(self) -> DataFrame:
        return self._files("customer_files")

    def sales_raw(self) -> DataFrame:
        return self._rows("sales_raw")

    def customers_raw(self) -> DataFrame:
        return self._rows("customers_raw")

    def run(self, job: StreamJob) -> DataFrame:
        """Run ``job`` once per delivery, and return its result."""
        stream_df = job.open(self)
        for delivery in range(self.deliveries):
            for folder in self._folders.values():
                (folder / f"waiting/delivery={delivery}").move_to(
                    folder / f"delivered/{delivery}"
                )
            job.drain(stream_df)
        return job.result()

    def _rows(self, table_name: str) -> DataFrame:
        source_df = read_table(self.spark, self.snapshot_dir, table_name)
        folder = self._new_folder(table_name)
        deliveries_df = source_df.withColumn("delivery", self._deal("insert_date"))
        deliveries_df.write.parquet(
            str(folder / "waiting"), "append", partitionBy="delivery"
        )
        return stream_folder(self.spark, f"{folder}/delivered/*", source_df.schema)

    def _files(self, table_name: str) -> DataFrame:
        files_df = read_table(self.spark, self.snapshot_dir, table_name)
        folder = self._new_folder(table_name)
        subfolder = format_string("delivery=%d", self._deal("file_name"))
        restore_files(files_df, folder / "waiting", subfolder)
        return stream_landing_folder(self.spark, f"{folder}/delivered/*")

    def _deal(self, column: str) -> Column:
        return pmod(xxhash64(column), lit(self.deliveries))

    def _new_folder(self, table_name: str) -> Location:
        self._folders[table_name] = folder = create_scratch_folder(self.spark, "replay")
        (folder / "delivered").make_folder()
        for delivery in range(self.deliveries):
            (folder / f"waiting/delivery={delivery}").make_folder()
        return folder
