"""Streaming job that matches SOS calls with the first nearby police event."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, sequence

from beatwatch.functions.clock import MICROS_PER_SECOND, epoch_micros, floor_div
from beatwatch.operators.happenings import (
    RESPONSE_REACH,
    filter_sos_and_police_events,
    find_first_responses,
    response_seconds,
)
from beatwatch.operators.joins import materialize_lookup
from beatwatch.operators.proximity import Reach
from beatwatch.sources.increments import IncrementalTable
from beatwatch.streaming.job import StoringJob, read_once

_EVENTS_SCHEMA = """
    event_id bigint, source_id string, city string, latitude double, longitude double,
    event_time timestamp_ntz, slot bigint, period bigint
"""
_CALLS_SCHEMA = """
    event_id bigint, city string, event_time timestamp_ntz,
    response struct<event_time: timestamp_ntz, event_id: bigint>
"""

# A slot is a time bucket as wide as the time limit. With default 10-minute slots, a period is a day.
_SLOTS_PER_PERIOD = 144


class ResponseJob(StoringJob):
    """Match each SOS call with the earliest police event within ``reach``, in any arrival order.

    A stream-stream join would emit every pair in a hotspot and drop late events. Instead, calls
    and police events are stored, and each batch is matched together with the stored events from
    the same and adjacent time slots. A stored match is only ever replaced by an earlier event.
    """

    output_mode = "append"
    live_interval = "30 seconds"

    def __init__(self, spark: SparkSession, folder: str, reach: Reach = RESPONSE_REACH):
        super().__init__(spark, folder)
        self.reach = reach
        self.sightings = IncrementalTable(spark, f"{folder}/sightings", _EVENTS_SCHEMA)
        self.calls = IncrementalTable(
            spark, f"{folder}/calls", _CALLS_SCHEMA, ["event_id"], {"response": F.min}
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        slot_seconds = max(self.reach.seconds_before, self.reach.seconds_after, 1)
        slot = floor_div(
            epoch_micros(col("event_time")), slot_seconds * MICROS_PER_SECOND
        )
        return (
            filter_sos_and_police_events(stream)
            .select(
                "event_id", "source_id", "city", "latitude", "longitude", "event_time"
            )
            .withColumn("slot", slot)
            .withColumn("period", _period())
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with read_once(batch) as events:
            candidates = (
                events.unionByName(self._stored_around(events, batch_id))
                if batch_id
                else events
            )
            self.calls.add(find_first_responses(candidates, self.reach), batch_id)
            self.sightings.add(events, batch_id)

    def result(self) -> DataFrame:
        return self.calls.read().select(
            col("event_id").alias("sos_event_id"),
            "city",
            col("event_time").alias("sos_time"),
            col("response.event_id").alias("police_event_id"),
            response_seconds().alias("response_seconds"),
        )

    def _stored_around(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Read events from earlier batches that fall in or adjacent to this batch's slots.

        The filter on the few relevant periods is pushed down so Parquet skips the other history.
        """
        nearby_slot = explode(sequence(col("slot") - 1, col("slot") + 1))
        slots = materialize_lookup(batch.select(nearby_slot.alias("slot")).distinct())
        periods = slots.agg(collect_set(_period())).first()[0]
        stored_events = self.sightings.read(before=batch_id).filter(
            col("period").isin(periods)
        )
        return stored_events.join(slots, "slot", "semi")


def _period() -> Column:
    return floor_div(col("slot"), _SLOTS_PER_PERIOD)
