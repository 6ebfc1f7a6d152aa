"""Decode the topic into a date-partitioned event table and quarantine invalid messages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, shiftleft, when
from pyspark.sql.streaming import DataStreamWriter

from beatwatch.schemas import ARCHIVED_MESSAGES
from beatwatch.sources import wire
from beatwatch.streaming.job import StreamJob

_LOG_POSITION_COLUMNS = ("log_partition", "log_offset", "log_time")
_FIELDS = (*(name for name in wire.EVENT_COLUMNS if name != "time_text"), "bad_field")

# Number of low bits in an event ID that hold the log offset. The high bits hold the partition.
_OFFSET_BITS = 48


class ArchiveJob(StreamJob):
    """Append every message exactly once, either as an event or as a quarantined message.

    Both outcomes are partitions of one table, ``messages/outcome=.../event_date=...``, so each
    batch is decoded once and committed atomically. The table is append-only and uses Spark's
    built-in file sink, whose commit log makes batch replays idempotent.

    Events include all archive columns, so the job's folder can be used as input to any query,
    command or streaming job that reads events.
    """

    output_mode = "append"
    live_interval = "1 minute"

    def transform(self, stream: DataFrame) -> DataFrame:
        is_valid = isnull("reason")
        event_id = shiftleft("log_partition", _OFFSET_BITS).bitwiseXOR(
            col("log_offset")
        )
        return wire.decode_and_validate(
            stream, ["report_id", *wire.EVENT_COLUMNS]
        ).select(
            event_id.alias("event_id"),
            col("log_time").alias("received_at"),
            "report_id",
            "log_partition",
            "log_offset",
            "event_time",
            *_FIELDS,
            "reason",
            when(~is_valid, col("payload")).alias("payload"),
            when(is_valid, "stored").otherwise("quarantined").alias("outcome"),
            coalesce("event_time", "log_time").cast("date").alias("event_date"),
        )

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        parquet_writer = writer.format("parquet").option(
            "path", f"{self.folder}/messages"
        )
        return parquet_writer.partitionBy("outcome", "event_date")

    def result(self) -> DataFrame:
        """Return the archived events."""
        return self._read("stored").select(
            *_LOG_POSITION_COLUMNS, "event_time", "event_date", *_FIELDS
        )

    def quarantined(self) -> DataFrame:
        """Return the quarantined messages with their rejection reason and raw payload."""
        return self._read("quarantined").select(
            *_LOG_POSITION_COLUMNS, "reason", "payload"
        )

    def _read(self, outcome: str) -> DataFrame:
        messages = self.spark.read.schema(ARCHIVED_MESSAGES).parquet(
            f"{self.folder}/messages"
        )
        filtered = messages.filter(col("outcome") == outcome)
        return filtered.withColumnRenamed("received_at", "log_time")
