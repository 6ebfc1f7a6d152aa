"""Base classes for streaming jobs: output folder, checkpointing and trigger modes."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from beatwatch.session import overriding
from beatwatch.sources import files
from beatwatch.sources.increments import COMPACT_EVERY, IncrementalTable
from beatwatch.streaming.settings import query_settings
from beatwatch.streaming.watermarks import WATERMARK_DELAY


class StreamJob(ABC):
    """A streaming query with a dedicated folder. Resumes from the folder's checkpoint, if any."""

    output_mode = "update"
    live_interval = "0 seconds"

    # Whether the state grows with the number of rows, rather than with cities and minutes.
    large_state = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.checkpoint = f"{folder}/checkpoint"

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""
        return stream

    @abstractmethod
    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Configure the output sink."""

    def start(self, stream: DataFrame, live: bool = True) -> StreamingQuery:
        """Start the query. It runs until stopped if ``live``, otherwise until it has caught up."""
        entries = files.list_names(self.spark, self.folder)
        if entries and "checkpoint" not in entries:
            # Batch IDs would restart at 0 and collide with the batches already stored.
            raise ValueError(
                f"{self.folder} is in use but holds no checkpoint; name a new folder"
            )
        trigger = (
            {"processingTime": self.live_interval} if live else {"availableNow": True}
        )
        writer = self.sink(self.transform(stream).writeStream).trigger(**trigger)
        with overriding(
            self.spark, query_settings(self.spark, self.output_mode, self.large_state)
        ):
            return writer.start(
                outputMode=self.output_mode, checkpointLocation=self.checkpoint
            )

    def catch_up(self, stream: DataFrame) -> Self:
        """Process all currently available data, then stop."""
        await_termination([self.start(stream, live=False)])
        return self

    def batches_done(self) -> int:
        """Return the number of committed batches across all runs."""
        commits = files.list_names(self.spark, f"{self.checkpoint}/commits")
        return max(map(int, commits), default=-1) + 1


class StoringJob(StreamJob):
    """A job that stores results next to its checkpoint, versioned by batch ID.

    This makes writes idempotent when Spark replays a batch after a failure.
    """

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.foreachBatch(self.write_batch)

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write the output of one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the last completed batch."""


class UpsertJob(StoringJob):
    """A streaming aggregation whose changed rows are upserted into a stored table by key.

    ``keep_log`` disables compaction, so the table retains each batch's changes.
    """

    schema: str
    keys: Sequence[str]

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        delay: str = WATERMARK_DELAY,
        keep_log: bool = False,
    ):
        super().__init__(spark, folder)
        self.delay = delay
        self.table = IncrementalTable(
            spark,
            f"{folder}/table",
            self.schema,
            self.keys,
            compact_every=None if keep_log else COMPACT_EVERY,
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        write_or_drain_batch(self.table, batch, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


def write_or_drain_batch(
    table: IncrementalTable, batch: DataFrame, batch_id: int
) -> None:
    """Write a stateful query's batch. A replayed batch must still execute to rebuild the state."""
    if not table.add(batch, batch_id):
        batch.write.save(format="noop", mode="append")


@contextmanager
def read_once(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a batch within the context so that multiple writes do not recompute it."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


def await_termination(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. Stop them all on a failure or interrupt."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
