"""Base classes for streaming jobs, covering checkpoint and state locations and query startup."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from starledger.sources.journal import Journal
from starledger.sources.scratch import new_scratch_path, scratch_scope


class StreamJob(ABC):
    """A restartable streaming query. Pass a previous run's folder to resume from its checkpoint.

    The checkpoint, state and outputs share the folder, because batch IDs are only meaningful
    relative to the checkpoint that assigned them.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_scratch_path(spark, type(self).__name__)

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations to `stream` and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output so far. Safe to read while the job is running."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. "1 minute"), else `availableNow`."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer(stream).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        return writer.trigger(**trigger).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream).awaitTermination()
        return self.result()


class MicroBatchJob(StreamJob):
    """A streaming job that processes each micro-batch with batch operators.

    This allows map-side aggregation and hot-key splitting, whereas per-key state functions
    would send all rows for a key to one task.
    """

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the stateless transformations that run before `process`."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. If interrupted at any point, it is retried with the same batch.

        Any scratch tables it creates are removed when it returns.
        """

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        def process_with_cleanup(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.process(batch, batch_id)

        return self.prepare(stream).writeStream.foreachBatch(process_with_cleanup)

    def journal(self, name: str, schema: StructType | str, **options) -> Journal:
        """Return a journal table stored in the job's folder."""
        return Journal(self.spark, f"{self.folder}/{name}", schema, **options)
