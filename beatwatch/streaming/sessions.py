"""Streaming sessionization for detecting localized event bursts and inactive sources.

Both jobs use session windows. A session is appended to a stored table once the watermark passes
its end. Spark never emits open sessions, so those are read from the state store.
"""

import re
from abc import abstractmethod
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lead, lit

from beatwatch.functions import geo
from beatwatch.functions.incidents import (
    CRITICAL_THRESHOLD,
    has_location_and_time,
    is_armed,
)
from beatwatch.scratch import materialize
from beatwatch.sources import wire
from beatwatch.sources.increments import IncrementalTable
from beatwatch.streaming.job import StoringJob, write_or_drain_batch
from beatwatch.streaming.watermarks import (
    WATERMARK_DELAY,
    restore_wall_clock_time,
    with_arrival_watermark,
    with_watermark,
)


class SessionJob(StoringJob):
    """Group rows by key into sessions that close after more than ``gap`` of inactivity.

    Sessions are partially merged before the shuffle, so a hot key does not overload one task.
    """

    output_mode = "append"
    large_state = True
    schema: str
    keys: Sequence[str]
    gap: timedelta

    def __init__(self, spark: SparkSession, folder: str, delay: str):
        super().__init__(spark, folder)
        self.delay = delay
        self.closed = IncrementalTable(spark, f"{folder}/closed", self.schema)

    @abstractmethod
    def activity(self, stream: DataFrame) -> DataFrame:
        """Return the rows to sessionize, with the key columns and a watermarked ``time``."""

    @abstractmethod
    def measures(self) -> dict[str, Column]:
        """Return the session aggregates. Use only min, max, sum or count, whose state is the result."""

    def is_reported(self) -> Column:
        """Return the predicate that selects which sessions to output."""
        return lit(True)

    def transform(self, stream: DataFrame) -> DataFrame:
        session_window = F.session_window("time", f"{self.gap.total_seconds()} seconds")
        agg_exprs = [expr.alias(name) for name, expr in self.measures().items()]
        sessions = (
            self.activity(stream).groupBy(*self.keys, session_window).agg(*agg_exprs)
        )
        return restore_wall_clock_time(sessions.drop("session_window")).filter(
            self.is_reported()
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        write_or_drain_batch(self.closed, batch, batch_id)

    def sessions(self) -> DataFrame:
        """Return closed and open sessions as of the last committed batch."""
        num_batches = self.batches_done()
        closed_sessions = self.closed.read(before=num_batches)
        if not num_batches:
            return closed_sessions
        state = self.spark.read.load(
            self.checkpoint, "statestore", batchId=num_batches - 1
        )
        values = state.select("value.*")
        aliases = list(self.measures())
        # Spark names each state column after its aggregate function, in declaration order.
        agg_functions = [
            re.search(r"(\w+)\(", str(expr))[1] for expr in self.measures().values()
        ]
        if values.columns[-len(aliases) :] != agg_functions:
            raise RuntimeError(
                f"the state holds {values.columns}, which do not end in {agg_functions}"
            )
        renamed = values.toDF(*values.columns[: -len(aliases)], *aliases).select(
            *self.keys, *aliases
        )
        open_sessions = restore_wall_clock_time(renamed).filter(self.is_reported())
        return closed_sessions.unionByName(open_sessions)


class BurstJob(SessionJob):
    """Detect bursts of events in a heatmap cell, with at most two minutes between events.

    ``delay`` is how late an event may arrive and still be included in its session.
    """

    schema = """
        cell_y int, cell_x int, burst_start timestamp_ntz, burst_end timestamp_ntz,
        event_count bigint, armed_count bigint
    """
    keys = geo.CELL_COLUMNS
    gap = timedelta(minutes=2)

    def __init__(self, spark: SparkSession, folder: str, delay: str = "4 days"):
        super().__init__(spark, folder, delay)

    def activity(self, stream: DataFrame) -> DataFrame:
        events = stream.filter(has_location_and_time()).select(
            *geo.grid_cell(geo.HEAT_CELLS_PER_DEGREE),
            col("event_time").alias("time"),
            is_armed().cast("bigint").alias("armed"),
        )
        return with_arrival_watermark(
            stream.select("received_at"), events, self.delay, "time"
        )

    def measures(self) -> dict[str, Column]:
        return {
            "burst_start": F.min("time"),
            "burst_end": F.max("time"),
            "event_count": count("*"),
            "armed_count": F.sum("armed"),
        }

    def is_reported(self) -> Column:
        return col("event_count") > CRITICAL_THRESHOLD

    def result(self) -> DataFrame:
        return self.sessions()


class SilentSourceJob(SessionJob):
    """Detect sources that are inactive for more than 30 minutes, and when they resume.

    A row in the ``closed`` table serves as the alert. It is written once other messages on the
    topic advance the watermark past the gap, so it needs no further message from the source.
    """

    schema = "source_id string, first_seen timestamp_ntz, last_seen timestamp_ntz"
    keys = ("source_id",)
    gap = timedelta(minutes=30)

    def __init__(self, spark: SparkSession, folder: str, delay: str = WATERMARK_DELAY):
        super().__init__(spark, folder, delay)

    def activity(self, stream: DataFrame) -> DataFrame:
        # Keep messages with a null source_id, since they also advance the watermark.
        arrivals = wire.decode(stream, ["source_id"]).select(
            "source_id", col("log_time").alias("time")
        )
        return with_watermark(arrivals, self.delay, "time")

    def measures(self) -> dict[str, Column]:
        return {"first_seen": F.min("time"), "last_seen": F.max("time")}

    def result(self) -> DataFrame:
        """Return all inactivity gaps. ``resumed_at`` is null while a gap is ongoing."""
        sessions = materialize(self.sessions())
        latest_time = sessions.agg(F.max("last_seen")).scalar()
        source_window = Window.partitionBy("source_id").orderBy("first_seen")
        gaps = sessions.filter(col("source_id").isNotNull()).select(
            "source_id",
            F.max("last_seen").over(source_window).alias("silent_from"),
            lead("first_seen").over(source_window).alias("resumed_at"),
        )
        return gaps.filter(
            coalesce("resumed_at", latest_time) - col("silent_from") > self.gap
        )
