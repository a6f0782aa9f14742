"""Base class and shared helpers for streaming jobs.

No job sets an event-time watermark: a sale may be corrected years later and must still be processed.
Spark retries an interrupted micro-batch, so every job's writes must be idempotent.
"""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmart.layers.sales import split_sales
from starmart.operators.rules import ValidationSplit
from starmart.plans.refresh import DEFAULT_OPTIONS, RefreshOptions
from starmart.runtime import session_setting
from starmart.sources.tables import Table
from starmart.sources.warehouse import Warehouse
from starmart.streaming.inputs import StreamInputs

_QUERY_START_LOCK = threading.Lock()


@contextmanager
def _override_session_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the session configuration so that a query can copy it on startup."""
    with _QUERY_START_LOCK, ExitStack() as stack:
        for name, value in settings.items():
            stack.enter_context(session_setting(spark, name, value))
        yield


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``live/<name>`` in the warehouse.

    It takes the same ``options`` as the batch jobs, so both validate rows and compute amounts identically.
    """

    name: str
    output_mode = "append"
    # Number of state store partitions for a stateful job; None uses the job's default.
    state_partitions: int | None = None

    def __init__(self, warehouse: Warehouse, options: RefreshOptions = DEFAULT_OPTIONS):
        self.warehouse = warehouse
        self.options = options
        self.folder = warehouse.root / "live" / self.name

    def tables(self) -> dict[str, Table]:
        """Return the tables owned by this job, keyed by attribute name."""
        return {
            name: value
            for name, value in vars(self).items()
            if isinstance(value, Table)
        }

    def state_settings(self) -> dict[str, str]:
        """Return the Spark settings for the state store. The checkpoint pins them on the first run."""
        return {}

    @abstractmethod
    def open(self, inputs: StreamInputs) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``store``."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        """Write one micro-batch to the output tables. It may be a retry of the previous one."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the query on the stream returned by ``open``, using any Spark trigger."""
        writer = (
            stream_df.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", str(self.folder / "checkpoint"))
            .foreachBatch(self._store_batch)
        )
        with _override_session_conf(stream_df.sparkSession, self.state_settings()):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def drain(self, stream_df: DataFrame) -> None:
        """Process all data available since the last checkpoint, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()

    def _split_sales(self, raw_df: DataFrame) -> ValidationSplit:
        return split_sales(
            self.options.sales.repaired(raw_df), self.options.sales.extra_rules
        )

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart at zero with a new checkpoint, so add the query ID to avoid overwriting old batches.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        self.store(batch_df, f"stream-{query_id}-{batch_id}")
