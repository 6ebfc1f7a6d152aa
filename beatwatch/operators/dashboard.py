"""Dashboard metrics and map markers, for the latest 100 incidents or a full archive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    grouping_id,
    isnull,
    lit,
    row_number,
)

from beatwatch.functions.clock import format_time
from beatwatch.functions.geo import has_valid_coordinates
from beatwatch.functions.incidents import is_armed, source_family, weapon_class
from beatwatch.functions.text import fill_template, html_escape
from beatwatch.operators.joins import skew_aware_join
from beatwatch.operators.ranking import top_per_group

# Number of incidents shown on the live map, and its refresh interval.
BUFFER_SIZE = 100
REFRESH_INTERVAL = "5 seconds"

ARCHIVE_ARRIVAL_ORDER = ("received_at", "event_id")

# Marker text templates.
TOOLTIP_TEMPLATE = "City: {city} | Crime: {crime_description}"
POPUP_TEMPLATE = (
    "CITY ALERT: {city}<br>Incident: {crime_description}<br>Weapon: {weapon_used}"
    "<br>Source: {source_id}<br>City Crime Count: {city_total} (Real-time)<br>Time: {time}"
)

# Maximum number of tasks that send partial top-N results to the final merge task.
_TOP_N_TASKS = 10_000

# Number of salt buckets each city is spread over when selecting its latest incidents.
_CITY_SALT_BUCKETS = 64


def latest(
    events: DataFrame,
    arrival_cols: Sequence[str] = ARCHIVE_ARRIVAL_ORDER,
    limit: int = BUFFER_SIZE,
) -> DataFrame:
    """Return the last ``limit`` events to arrive. Spark uses a heap per task, not a full sort."""
    return events.coalesce(_TOP_N_TASKS).orderBy(*map(desc, arrival_cols)).limit(limit)


def rank_latest_events(
    events: DataFrame,
    arrival_cols: Sequence[str] = ARCHIVE_ARRIVAL_ORDER,
    limit: int = BUFFER_SIZE,
) -> DataFrame:
    """Return the :func:`latest` events with a ``recency`` rank, where 1 is the newest."""
    recency = row_number().over(Window.orderBy(*map(desc, arrival_cols)))
    return latest(events, arrival_cols, limit).withColumn("recency", recency)


def get_latest_per_city(
    events: DataFrame,
    arrival_cols: Sequence[str] = ARCHIVE_ARRIVAL_ORDER,
    limit: int = BUFFER_SIZE,
) -> DataFrame:
    """Return the last ``limit`` events to arrive per non-null city, with their ``recency`` rank."""
    city_events = events.filter(col("city").isNotNull())
    newest_first = [desc(name) for name in arrival_cols]
    return top_per_group(
        city_events, ["city"], newest_first, limit, "recency", _CITY_SALT_BUCKETS
    )


def compute_summary_metrics(events: DataFrame, *keys: str) -> DataFrame:
    """Count incidents, armed incidents and distinct sources, overall or grouped by ``keys``."""
    return _count_per_source(events, *keys).groupBy(*keys).agg(*_summary_aggregates())


def build_family_legend(events: DataFrame) -> DataFrame:
    """Return each source family with its icon and summary metrics."""
    family_cols = [
        source_family().alias("family"),
        source_family("icon_color").alias("icon_color"),
        source_family("icon_name").alias("icon_name"),
    ]
    legend = _count_per_source(events).groupBy(*family_cols).agg(*_summary_aggregates())
    return legend.withColumnsRenamed(
        {"total_incidents": "event_count", "critical_alerts": "armed_count"}
    )


def build_filter_cube(events: DataFrame) -> DataFrame:
    """Build a cube of summary metrics over city, crime and source family.

    ``rolled_up`` is a bitmask of the omitted dimensions: 4 for city, 2 for crime, 1 for family.
    Each source belongs to one family, so distinct source counts are additive across families and
    only four grouping sets are needed per source.
    """
    city = "city"
    crime = "crime_description"
    source = "source_id"
    source_counts = (
        _count_per_source(events, city, crime)
        .groupingSets(
            [[city, crime, source], [city, source], [crime, source], [source]],
            city,
            crime,
            source,
        )
        .agg(
            F.sum("events").alias("events"),
            F.sum("armed").alias("armed"),
            grouping_id().alias("subset"),
        )
        .withColumn("family", source_family())
    )
    group_keys = ["subset", city, crime]
    rolled_up = (col("subset") + isnull("family").cast("int")).cast("int")
    return (
        source_counts.groupingSets(
            [[*group_keys, "family"], group_keys], *group_keys, "family"
        )
        .agg(*_summary_aggregates())
        .select(rolled_up.alias("rolled_up"), "*")
        .drop("subset")
    )


def filter_armed_events(events: DataFrame) -> DataFrame:
    """Return the armed events counted in ``critical_alerts``, with their ``weapon_class``."""
    return events.filter(is_armed()).withColumn("weapon_class", weapon_class())


def city_totals(events: DataFrame) -> DataFrame:
    """Count events per non-null city as ``city_total``."""
    city_events = events.filter(col("city").isNotNull())
    return city_events.groupBy("city").agg(count("*").alias("city_total"))


def ranked_city_totals(events: DataFrame) -> DataFrame:
    """Return :func:`city_totals` with each city's rank and share. Ties get the same rank.

    Ranks are computed over the distinct totals, of which there are at most sqrt(2n) for n events.
    """
    totals = city_totals(events)
    preceding_frame = Window.orderBy(desc("city_total")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    full_frame = preceding_frame.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total = col("city_total")
    ranks = (
        totals.groupBy(total)
        .count()
        .select(
            total,
            (coalesce(F.sum("count").over(preceding_frame), lit(0)) + 1).alias(
                "city_rank"
            ),
            (total / F.sum(total * col("count")).over(full_frame)).alias("total_share"),
        )
    )
    return totals.join(ranks, "city_total").select(
        "city", total, "city_rank", "total_share"
    )


def build_markers(events: DataFrame, time_text: Column) -> DataFrame:
    """Add icon columns and an HTML-safe tooltip and popup. Requires a ``city_total`` column."""
    display_cols = ("city", "crime_description", "weapon_used", "source_id")
    template_values = {name: html_escape(col(name)) for name in display_cols}
    template_values |= {"city_total": col("city_total"), "time": html_escape(time_text)}
    return events.fillna(0, "city_total").withColumns(
        {
            "icon_color": source_family("icon_color"),
            "icon_name": source_family("icon_name"),
            "tooltip": fill_template(TOOLTIP_TEMPLATE, template_values),
            "popup": fill_template(POPUP_TEMPLATE, template_values),
        }
    )


def build_archive_markers(events: DataFrame) -> DataFrame:
    """Apply :func:`build_markers` to geolocated archive events. City totals include all events."""
    geolocated = events.filter(has_valid_coordinates())
    events_with_totals = skew_aware_join(
        geolocated, city_totals(events), ["city"], "city_total", "left"
    )
    return build_markers(events_with_totals, format_time(col("event_time")))


def _count_per_source(events: DataFrame, *keys: str) -> DataFrame:
    return events.groupBy(*keys, "source_id").agg(
        count("*").alias("events"), count_if(is_armed()).alias("armed")
    )


def _summary_aggregates() -> list[Column]:
    return [
        coalesce(F.sum("events"), lit(0)).alias("total_incidents"),
        coalesce(F.sum("armed"), lit(0)).alias("critical_alerts"),
        count("source_id").alias("unique_sources"),
    ]
