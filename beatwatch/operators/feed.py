"""Serialize reports and archived events to topic messages, and parse messages into events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
)
from pyspark.sql.types import StructType

from beatwatch.functions.clock import to_utc_ntz, format_time, parse_time
from beatwatch.functions.draws import DEFAULT_SEED, choose_by_draw, uniform
from beatwatch.functions.geo import DEFAULT_CENTRE, JITTER_DEGREES
from beatwatch.operators.gazetteer import with_centre
from beatwatch.operators.joins import materialize_lookup
from beatwatch.schemas import INCIDENT_EVENTS
from beatwatch.sources import wire

# Source ids that can be assigned to a published report.
FEED_SOURCES = (
    "CCTV_CAM_01",
    "CCTV_CAM_04",
    "POLICE_RADIO_DISPATCH",
    "CITIZEN_SOS_APP",
    "DRONE_SURVEILLANCE",
    "HELPLINE_CALL_100",
)


def enrich_reports(
    reports: DataFrame,
    centres: DataFrame,
    send_time: Column | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a source, coordinates jittered around the city centre, and a ``log_time`` to each report.

    ``send_time`` defaults to the current timestamp. Random values are hashed from a row's position
    in its input split, so duplicate reports get different coordinates without a shuffle.
    """
    indexed_reports = reports.withColumn("row_id", monotonically_increasing_id())

    def draw_uniform(salt: str) -> Column:
        return uniform(lit(seed), lit(salt), "row_id")

    def jitter_coordinate(axis: str, default: float) -> Column:
        centre = coalesce(f"centre_{axis}", lit(default))
        return (centre + (2 * draw_uniform(axis) - 1) * JITTER_DEGREES).alias(axis)

    return with_centre(indexed_reports, centres).select(
        *[f"`{name}`" for name in reports.columns],
        choose_by_draw(FEED_SOURCES, draw_uniform("source")).alias("source_id"),
        format_time(col("date_reported")).alias("original_date"),
        *map(jitter_coordinate, ("latitude", "longitude"), DEFAULT_CENTRE),
        (to_utc_ntz(current_timestamp()) if send_time is None else send_time).alias(
            "log_time"
        ),
    )


def serialize_reports(enriched_reports: DataFrame) -> DataFrame:
    """Serialize the enriched report columns into a ``payload``, keeping ``log_time`` alongside it.

    If an ``extras`` map is present, its entries are flattened into top-level payload fields.
    """
    timestamped = enriched_reports.withColumn("time_text", format_time(col("log_time")))
    payload = wire.encode(timestamped, timestamped.drop("log_time", "extras").columns)
    if "extras" in timestamped.columns:
        payload = wire.with_fields(payload, col("extras"))
    return timestamped.withColumn("payload", payload)


def serialize_events(events: DataFrame) -> DataFrame:
    """Serialize archived events to ``event_id``, ``log_time`` (arrival time) and ``payload``."""
    wire_events = events.withColumnRenamed("event_time", "time_text")
    payload = wire.encode(wire_events, ["report_id", *wire.EVENT_COLUMNS]).alias(
        "payload"
    )
    return wire_events.select("event_id", col("received_at").alias("log_time"), payload)


def allocate_id_ranges(messages: DataFrame, last_id: int) -> DataFrame:
    """Return each log partition's ``last_offset`` and the corresponding ``last_event_id``.

    Each partition is allocated an id range after ``last_id``, the same size as its offset range.
    Ids can then be derived from offsets without sorting or shuffling the messages.
    """
    offset_span = F.max("log_offset") - F.min("log_offset") + 1
    range_end = last_id + F.sum("offsets").over(Window.orderBy("log_partition"))
    return (
        messages.groupBy("log_partition")
        .agg(offset_span.alias("offsets"), F.max("log_offset").alias("last_offset"))
        .select("log_partition", "last_offset", range_end.alias("last_event_id"))
    )


def parse_log_events(messages: DataFrame, id_ranges: DataFrame) -> DataFrame:
    """Parse a log's JSON objects into archive rows, with ids from :func:`allocate_id_ranges`."""
    archive_cols = {
        "event_id": col("last_event_id") - (col("last_offset") - col("log_offset")),
        "received_at": col("log_time"),
        "event_time": parse_time(col("time_text")),
    }
    return (
        wire.decode_objects(messages, ["report_id", *wire.EVENT_COLUMNS])
        .join(materialize_lookup(id_ranges), "log_partition")
        .withColumns(archive_cols)
        .select(*StructType.fromDDL(INCIDENT_EVENTS).names)
    )
