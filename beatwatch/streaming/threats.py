"""Streaming alert job and variants: arrival watermark, rolling average, dedup and notifications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    lit,
    sha2,
    unhex,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from beatwatch.functions.incidents import CRITICAL_THRESHOLD, threat_level
from beatwatch.operators import alerts
from beatwatch.operators.joins import union_by_name
from beatwatch.operators.threats import ALERT_WINDOW, window_counts
from beatwatch.sources import wire
from beatwatch.sources.increments import IncrementalTable
from beatwatch.sources.stores import DEFAULT_TABLE, Store
from beatwatch.streaming.job import (
    StoringJob,
    StreamJob,
    UpsertJob,
    write_or_drain_batch,
    read_once,
)
from beatwatch.streaming.watermarks import (
    WATERMARK_DELAY,
    restore_wall_clock_time,
    with_arrival_watermark,
    with_watermark,
)

_WINDOW_KEYS = ("window_start", "city")
_COUNTS_SCHEMA = "window_start timestamp_ntz, city string, crime_count bigint"
_WINDOWS_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz, city string, crime_count bigint"


def live_threat_levels(messages: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Return a stream of incident counts and threat levels per city and minute."""
    return _compute_threat_levels(with_watermark(wire.timed_events(messages), delay))


def _compute_threat_levels(events: DataFrame) -> DataFrame:
    return restore_wall_clock_time(window_counts(events)).withColumn(
        "threat_level", threat_level()
    )


class ConsoleJob(StreamJob):
    """Print each batch's updated windows to monitor a topic. Results are not stored."""

    def transform(self, stream: DataFrame) -> DataFrame:
        return live_threat_levels(stream)

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.format("console").option("truncate", False)


class ThreatLevelJob(UpsertJob):
    """Maintain the incident count and threat level per city and minute."""

    schema = f"{_WINDOWS_SCHEMA}, threat_level string"
    keys = _WINDOW_KEYS

    def transform(self, stream: DataFrame) -> DataFrame:
        return live_threat_levels(stream, self.delay)


class PacedThreatJob(ThreatLevelJob):
    """Maintain threat levels, watermarking on arrival time to tolerate producer clock skew."""

    def transform(self, stream: DataFrame) -> DataFrame:
        events = wire.timed_events(stream).select("event_time", "city")
        return _compute_threat_levels(
            with_arrival_watermark(stream.select("log_time"), events, self.delay)
        )


class RollingAverageJob(UpsertJob):
    """Maintain each city's mean incidents per minute over a 5-minute window with a 1-minute slide."""

    schema = f"{_WINDOWS_SCHEMA}, average_per_minute double"
    keys = _WINDOW_KEYS
    minutes = 5

    def transform(self, stream: DataFrame) -> DataFrame:
        events = with_watermark(wire.timed_events(stream), self.delay)
        counts = window_counts(
            events, length=f"{self.minutes} minutes", slide="1 minute"
        )
        average = col("crime_count") / self.minutes
        return restore_wall_clock_time(counts).withColumn("average_per_minute", average)


class DeduplicatedThreatJob(StoringJob):
    """Maintain threat levels, counting duplicate messages only once.

    Messages are deduplicated by grouping on the payload hash. Unlike ``dropDuplicates``, this
    aggregates before the shuffle, so a producer stuck in a retry loop cannot overload one task.
    """

    large_state = True

    def __init__(self, spark: SparkSession, folder: str, delay: str = WATERMARK_DELAY):
        super().__init__(spark, folder)
        self.delay = delay
        self.table = IncrementalTable(
            spark,
            f"{folder}/table",
            _COUNTS_SCHEMA,
            _WINDOW_KEYS,
            {"crime_count": F.sum},
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        # An incident is new if all its occurrences are in the current batch. The batch timestamp
        # is checkpointed, so it stays the same when the batch is replayed.
        events = with_watermark(wire.timed_events(stream), self.delay).withColumn(
            "batch_time", current_timestamp()
        )
        digest = unhex(sha2("payload", 256)).alias("digest")
        incidents = events.groupBy(
            window("event_time", ALERT_WINDOW), "city", digest
        ).agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        window_start = col("window.start").alias("window_start")
        return restore_wall_clock_time(
            incidents.filter("is_new").select(window_start, "city")
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        count_deltas = batch.groupBy(*_WINDOW_KEYS).agg(count("*").alias("crime_count"))
        write_or_drain_batch(self.table, count_deltas, batch_id)

    def result(self) -> DataFrame:
        return self.table.read().withColumn("threat_level", threat_level())


class NotificationJob(StoringJob):
    """Notify once when a city becomes critical, then apply a 15-minute cooldown.

    A notification is written to the outbox in the batch where its window becomes critical, without
    waiting for the window to close. It is not retracted if the preceding window becomes critical
    later; that window counts as suppressed. The only history read is each city's last notification.
    """

    def __init__(self, spark: SparkSession, folder: str, delay: str = WATERMARK_DELAY):
        super().__init__(spark, folder)
        self.delay = delay
        self.critical = IncrementalTable(
            spark, f"{folder}/critical", _COUNTS_SCHEMA, _WINDOW_KEYS
        )
        self.outbox = IncrementalTable(
            spark, f"{folder}/outbox", f"{_COUNTS_SCHEMA}, batch_id bigint"
        )
        self.last_notices = Store(
            spark,
            f"{folder}/last-notices",
            {DEFAULT_TABLE: "city string, window_start timestamp_ntz"},
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        counts = live_threat_levels(stream, self.delay).select(
            *_WINDOW_KEYS, "crime_count"
        )
        return counts.filter(col("crime_count") > CRITICAL_THRESHOLD)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with read_once(batch) as updates:
            write_or_drain_batch(self.critical, updates, batch_id)
            previous = self.last_notices.latest(before=batch_id)
            with read_once(alerts.find_due_notifications(updates, previous)) as pending:
                outbox_rows = pending.withColumn(
                    "batch_id", lit(batch_id).cast("bigint")
                )
                self.outbox.add(outbox_rows, batch_id)
                latest_start = F.max("window_start").alias("window_start")
                latest_by_city = (
                    union_by_name(previous, pending).groupBy("city").agg(latest_start)
                )
                self.last_notices.write({DEFAULT_TABLE: latest_by_city}, batch_id)
        self.last_notices.retain(self.last_notices.commits()[-2:])

    def result(self) -> DataFrame:
        return alerts.with_suppressed_minutes(self.critical.read(), self.outbox.read())
