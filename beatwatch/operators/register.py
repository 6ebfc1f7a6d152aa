"""Build a source registry from the archive and reconcile the topic's sources against it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, greatest, when

from beatwatch.functions import geo
from beatwatch.functions.incidents import source_family
from beatwatch.operators.joins import skew_aware_join, null_safe_outer_join
from beatwatch.operators.ranking import exact_medians
from beatwatch.scratch import materialize
from beatwatch.sources import wire

# The width of a city plus a rounding tolerance. Messages farther than this from their source's
# home position count as outliers.
MAX_DRIFT_DEGREES = 0.100000001

_AXES = ("latitude", "longitude")


def build_source_registry(events: DataFrame) -> DataFrame:
    """Return the family, event count, last arrival and home position of each non-null source ID.

    The home position is the exact median of each coordinate, so it is robust to a few outliers.
    """
    source_events = events.dropna(subset="source_id")
    counts = source_events.groupBy("source_id").agg(
        count("*").alias("archive_events"), F.max("received_at").alias("last_seen")
    )
    coordinates = source_events.filter(geo.has_valid_coordinates()).unpivot(
        "source_id", _AXES, "axis", "value"
    )
    medians = exact_medians(
        coordinates, ["source_id", "axis"], floor(col("value") * 100)
    )
    home_cols = [
        when(col("axis") == axis, col("median")).alias(f"home_{axis}") for axis in _AXES
    ]
    registry = null_safe_outer_join(
        ["source_id"], counts, medians.select("source_id", *home_cols)
    )
    return registry.withColumn("family", source_family())


def reconcile_sources(registry: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the status and position outlier count of each source in the registry or the log.

    The status is ``new`` (log only), ``unheard`` (registry only) or ``heard`` (both).
    """
    decoded = wire.decode_objects(messages, ["source_id", *_AXES]).dropna(
        subset="source_id"
    )
    decoded = materialize(decoded.select("source_id", "log_time", *_AXES))
    live_stats = decoded.groupBy("source_id").agg(
        count("*").alias("live_messages"), F.max("log_time").alias("last_seen")
    )
    home_positions = registry.drop("last_seen").join(live_stats, "source_id")
    distance = greatest(*[F.abs(col(axis) - col(f"home_{axis}")) for axis in _AXES])
    outlier_counts = (
        skew_aware_join(
            decoded.filter(geo.has_valid_coordinates()),
            home_positions,
            ["source_id"],
            "live_messages",
        )
        .groupBy("source_id")
        .agg(count_if(distance > MAX_DRIFT_DEGREES).alias("stray_messages"))
    )
    status = (
        when(col("archive_events") == 0, "new")
        .when(col("live_messages") == 0, "unheard")
        .otherwise("heard")
    )
    count_cols = ["archive_events", "live_messages", "stray_messages"]
    sources = null_safe_outer_join(
        ["source_id"], registry.drop("family"), live_stats, outlier_counts
    ).fillna(0, count_cols)
    return sources.select(
        "source_id",
        source_family().alias("family"),
        status.alias("status"),
        "archive_events",
        "live_messages",
        "last_seen",
        "home_latitude",
        "home_longitude",
        "stray_messages",
    )
