"""Queries that compute dashboard metrics and map markers from the archive."""

from pyspark.sql import DataFrame, SparkSession

from beatwatch.operators import dashboard
from beatwatch.operators.refresh_history import refresh_history
from beatwatch.plans.sql_terms import (
    IS_ARMED,
    ARMED_COUNT,
    SOURCE_FAMILY,
    HEADER_METRICS,
    ICON_COLOR,
    HAS_VALID_POSITION,
)
from beatwatch.sources.tables import read_events


def archive_header_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents, armed incidents and distinct sources across the whole archive.

    One row of exact counts. Resent events are not deduplicated.
    """
    return dashboard.compute_summary_metrics(read_events(spark, data_dir))


ARCHIVE_HEADER_FIGURES_SQL = f"SELECT {HEADER_METRICS} FROM incident_events"


def armed_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incidents involving a firearm, knife or explosive.

    One row per event whose ``weapon_used`` contains one of those keywords (case-insensitive).
    ``weapon_class`` is the most severe match.
    """
    return dashboard.filter_armed_events(read_events(spark, data_dir)).select(
        "event_id",
        "event_time",
        "city",
        "source_id",
        "crime_description",
        "weapon_used",
        "weapon_class",
    )


ARMED_INCIDENTS_SQL = f"""
SELECT event_id, event_time, city, source_id, crime_description, weapon_used,
    CASE WHEN regexp_matches(weapon_used, 'firearm', 'i') THEN 'firearm'
        WHEN regexp_matches(weapon_used, 'knife', 'i') THEN 'knife'
        ELSE 'explosive' END AS weapon_class
FROM incident_events WHERE {IS_ARMED}
"""


def city_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per city, with each city's rank and share of the total.

    One row per raw city name, without normalisation. Ties share a rank, and events with a null
    city are excluded.
    """
    return dashboard.ranked_city_totals(read_events(spark, data_dir))


CITY_TOTALS_SQL = """
SELECT city, count(*) AS city_total, rank() OVER (ORDER BY count(*) DESC) AS city_rank,
    count(*) / sum(count(*)) OVER () AS total_share
FROM incident_events WHERE city IS NOT NULL GROUP BY city
"""


def source_family_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the map legend with each source family's icon, event counts and source count.

    One row per family present in the data. A source's family is the first of CCTV, POLICE, DRONE
    and SOS that is a substring of its ID, or OTHER if none matches.
    """
    return dashboard.build_family_legend(read_events(spark, data_dir))


SOURCE_FAMILY_BREAKDOWN_SQL = f"""
SELECT family, icon_color,
    CASE family WHEN 'CCTV' THEN 'camera' WHEN 'POLICE' THEN 'shield' WHEN 'DRONE' THEN 'plane'
        WHEN 'SOS' THEN 'exclamation-triangle' ELSE 'info-sign' END AS icon_name,
    count(*) AS event_count, {ARMED_COUNT} AS armed_count,
    count(DISTINCT source_id) AS unique_sources
FROM (SELECT *, {SOURCE_FAMILY} AS family, {ICON_COLOR} AS icon_color FROM incident_events)
GROUP BY family, icon_color
"""


def marker_popups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build incident map markers with coordinates, icon, city total, tooltip and popup.

    One row per event with valid coordinates. Tooltip and popup values are HTML-escaped, so a report
    cannot inject markup into the map.
    """
    return dashboard.build_archive_markers(read_events(spark, data_dir)).select(
        "event_id",
        "latitude",
        "longitude",
        "city_total",
        "icon_color",
        "tooltip",
        "popup",
    )


MARKER_POPUPS_SQL = f"""
WITH escaped AS (
    SELECT event_id, latitude, longitude, event_time, {ICON_COLOR} AS icon_color,
        count(city) OVER (PARTITION BY city) AS city_total,
        [replace(replace(replace(replace(replace(
            text, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;')
            FOR text IN [city, crime_description, weapon_used, source_id]] AS safe
    FROM incident_events)
SELECT event_id, latitude, longitude, city_total, icon_color,
    concat('City: ', safe[1], ' | Crime: ', safe[2]) AS tooltip,
    concat('CITY ALERT: ', safe[1], '<br>Incident: ', safe[2], '<br>Weapon: ', safe[3],
        '<br>Source: ', safe[4], '<br>City Crime Count: ', city_total, ' (Real-time)<br>Time: ',
        strftime(event_time, '%Y-%m-%d %H:%M:%S')) AS popup
FROM escaped WHERE {HAS_VALID_POSITION}
"""


def latest_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the dashboard buffer from the latest 100 archived incidents by arrival time.

    One row per incident; ``recency`` is 1 for the latest. Ties are broken by event ID.
    """
    return dashboard.rank_latest_events(read_events(spark, data_dir)).select(
        "event_id",
        "recency",
        "received_at",
        "event_time",
        "source_id",
        "city",
        "crime_description",
        "weapon_used",
    )


LATEST_INCIDENTS_SQL = """
SELECT event_id, row_number() OVER (ORDER BY received_at DESC, event_id DESC)::INT AS recency,
    received_at, event_time, source_id, city, crime_description, weapon_used
FROM incident_events QUALIFY recency <= 100
"""


def latest_incidents_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 100 incidents per city, so that low-volume cities stay visible.

    One row per incident; ``recency`` is 1 for a city's latest arrival.
    """
    return dashboard.get_latest_per_city(read_events(spark, data_dir)).select(
        "event_id",
        "city",
        "recency",
        "received_at",
        "source_id",
        "crime_description",
        "weapon_used",
    )


LATEST_INCIDENTS_PER_CITY_SQL = """
SELECT event_id, city,
    row_number() OVER (PARTITION BY city ORDER BY received_at DESC, event_id DESC)::INT AS recency,
    received_at, source_id, crime_description, weapon_used
FROM incident_events WHERE city IS NOT NULL QUALIFY recency <= 100
"""


def incident_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of the header metrics over city, crime type and source family.

    One row per combination present in the data. ``rolled_up`` is the grouping ID bitmask (city = 4,
    crime = 2, family = 1), which distinguishes subtotal nulls from missing values.
    """
    return dashboard.build_filter_cube(read_events(spark, data_dir))


INCIDENT_CUBE_SQL = f"""
SELECT grouping(city, crime_description, family)::INT AS rolled_up, city, crime_description,
    family, {HEADER_METRICS}
FROM (SELECT *, {SOURCE_FAMILY} AS family FROM incident_events)
GROUP BY CUBE (city, crime_description, family) HAVING count(*) > 0
"""


def dashboard_refresh_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the header metrics at each five-second dashboard refresh from the archive.

    One row per refresh with new arrivals. ``never_shown`` counts the events that were evicted
    from the buffer before the map was next rendered.
    """
    return refresh_history(read_events(spark, data_dir))


DASHBOARD_REFRESH_HISTORY_SQL = f"""
WITH arrivals AS (
    SELECT *, time_bucket(INTERVAL 5 SECOND, received_at) + INTERVAL 5 SECOND AS refresh_time
    FROM incident_events)
SELECT refresh_time, count(*) OVER buffer AS total_incidents,
    {ARMED_COUNT} OVER buffer AS critical_alerts,
    count(DISTINCT source_id) OVER buffer AS unique_sources,
    greatest(count(*) OVER (PARTITION BY refresh_time) - 100, 0) AS never_shown
FROM arrivals
WINDOW buffer AS (ORDER BY received_at, event_id ROWS 99 PRECEDING)
QUALIFY row_number() OVER (PARTITION BY refresh_time ORDER BY received_at DESC, event_id DESC) = 1
"""
