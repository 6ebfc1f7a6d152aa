"""Tables derived from the archive and the retained log. Each job returns the data it wrote."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from beatwatch.operators import dashboard, heat, quality, register, repairs, sketches
from beatwatch.schemas import TOPIC_MESSAGES
from beatwatch.sources import geojson
from beatwatch.sources.stores import (
    DEFAULT_TABLE,
    Store,
    replace_partitions,
    replace_table,
)
from beatwatch.streaming.archive import ArchiveJob


def store_first_arrivals(events: DataFrame, folder: str) -> DataFrame:
    """Write the archive without the duplicates caused by producer retries."""
    return replace_table(quality.deduplicate_events(events), folder)


def write_repaired_events(
    events: DataFrame, centres: DataFrame, folder: str
) -> DataFrame:
    """Write deduplicated events with repaired cities, coordinates and timestamps.

    The output is partitioned by ``event_date``.
    """
    repaired_df = repairs.repair_events(events, centres).withColumn(
        "event_date", col("event_time").cast("date")
    )
    return replace_table(
        repaired_df.hint("rebalance", "event_date"), folder, ["event_date"]
    )


def write_quarantine(messages: DataFrame, folder: str) -> DataFrame:
    """Quarantine the messages that the alert job cannot count, preserving their raw bytes."""
    return replace_table(quality.find_invalid_messages(messages), folder)


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Read the messages quarantined by :func:`write_quarantine` or the streaming archive job."""
    store = Store(spark, folder, {DEFAULT_TABLE: TOPIC_MESSAGES})
    return (
        store.latest() if store.versions() else ArchiveJob(spark, folder).quarantined()
    )


def store_source_register(events: DataFrame, folder: str) -> DataFrame:
    """Write a registry of the archive's sources, each with its family and home location."""
    return replace_table(register.build_source_registry(events), folder)


def store_tile_pyramid(events: DataFrame, folder: str) -> DataFrame:
    """Write the marker clusters for all map tiles, partitioned by zoom level."""
    return replace_table(heat.tile_pyramid(events), folder, partition_by=["zoom"])


def export_markers(
    events: DataFrame, folder: str, zoom: int = heat.INITIAL_ZOOM
) -> DataFrame:
    """Export event markers as GeoJSON to a new folder, partitioned by map tile."""
    columns = (
        "event_id",
        "latitude",
        "longitude",
        "icon_color",
        "icon_name",
        "tooltip",
        "popup",
    )
    geojson.write_points(
        dashboard.build_archive_markers(events).select(*columns), folder, zoom
    )
    return geojson.read_points(events.sparkSession, folder)


def store_source_sketches(events: DataFrame, folder: str) -> DataFrame:
    """Write a source sketch per city and day, overwriting only the affected date partitions."""
    return replace_partitions(
        sketches.daily_source_sketches(events), folder, "received_date"
    )
