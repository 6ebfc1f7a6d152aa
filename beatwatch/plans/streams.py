"""Queries that replay a table through a streaming job and return the job's stored output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, count, lit, pmod

from beatwatch.operators.joins import union_by_name
from beatwatch.plans.sql_terms import (
    IS_ARMED,
    ARMED_COUNT,
    HEADER_METRICS,
    HEAT_CELL,
    ICON_COLOR,
    HAS_VALID_POSITION,
    MATCHED_CALLS,
    MESSAGES,
    THREAT_LEVEL,
    batched_messages,
)
from beatwatch.scratch import scratch_folder
from beatwatch.sources.tables import (
    read_messages_for_decoding,
    read_messages,
    stream_events,
    stream_table,
)
from beatwatch.streaming import replay
from beatwatch.streaming.archive import ArchiveJob
from beatwatch.streaming.dashboard import (
    CityDashboardJob,
    DashboardJob,
    HeatFrameJob,
    RunningHeaderJob,
)
from beatwatch.streaming.responses import ResponseJob
from beatwatch.streaming.sessions import BurstJob, SilentSourceJob
from beatwatch.streaming.threats import (
    DeduplicatedThreatJob,
    NotificationJob,
    PacedThreatJob,
    RollingAverageJob,
    ThreatLevelJob,
)

_HEADER = ("total_incidents", "critical_alerts", "unique_sources")
_NEWEST_FIRST = "log_time DESC, log_partition DESC, log_offset DESC"
_HOURLY_BATCHES = batched_messages("date_trunc('hour', log_time)")


def _run_job(job_cls: type, stream: DataFrame) -> DataFrame:
    spark = stream.sparkSession
    return (
        job_cls(spark, scratch_folder(spark, job_cls.__name__))
        .catch_up(stream)
        .result()
    )


def _read_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_messages_for_decoding(spark, data_dir, as_stream=True)


def threat_level_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute incident counts and threat levels per city in one-minute event-time windows.

    One row per city and non-empty window. A count above three is critical. Messages without a
    valid timestamp are skipped, and the watermark delay is one minute.
    """
    return _run_job(ThreatLevelJob, _read_topic_stream(spark, data_dir))


THREAT_LEVEL_STREAM_SQL = f"""
WITH {MESSAGES}
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, city,
    count(*) AS crime_count, {THREAT_LEVEL}
FROM timed GROUP BY window_start, city
"""


def threat_stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute threat levels, restarting the job for each hourly batch of the log.

    One row per city and minute. Counts and the watermark persist across restarts, so late messages
    for windows closed by an earlier batch are dropped.
    """
    job = ThreatLevelJob(spark, scratch_folder(spark, "restarted-threats"))
    replay.replay(job, read_messages(spark, data_dir), replay.log_hour())
    return job.result().drop("window_end")


THREAT_STREAM_RESTART_SQL = f"""
WITH {_HOURLY_BATCHES}
SELECT window_start, city, count(*) AS crime_count, {THREAT_LEVEL}
FROM batched WHERE kept GROUP BY window_start, city
"""


def threat_update_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threat level job's changelog of window updates per hourly batch.

    One row per batch and updated window, with the window's cumulative count. The latest row for a
    window is its current state.
    """
    job = ThreatLevelJob(spark, scratch_folder(spark, "threat-log"), keep_log=True)
    batch_key = replay.replay(job, read_messages(spark, data_dir), replay.log_hour())
    batch_hour = replay.hour_start(batch_key).alias("batch_hour")
    return job.table.log().select(
        batch_hour, "window_start", "city", "crime_count", "threat_level"
    )


THREAT_UPDATE_LOG_SQL = f"""
WITH {_HOURLY_BATCHES}
SELECT batch AS batch_hour, window_start, city,
    sum(count(*)) OVER (PARTITION BY window_start, city ORDER BY batch)::BIGINT AS crime_count,
    {THREAT_LEVEL}
FROM batched WHERE kept GROUP BY batch, window_start, city
"""


def arrival_paced_threat_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute threat levels with an arrival-time watermark to tolerate producer clock skew.

    One row per city and minute, after replaying the log in hourly batches. The watermark trails the
    latest arrival by one minute, so a fast producer clock cannot get on-time messages dropped.
    """
    job = PacedThreatJob(spark, scratch_folder(spark, "paced-threats"))
    replay.replay(job, read_messages(spark, data_dir), replay.log_hour())
    return job.result().drop("window_end")


ARRIVAL_PACED_THREAT_STREAM_SQL = f"""
WITH {MESSAGES},
marks AS (
    SELECT date_trunc('hour', log_time) AS batch, lag(max(log_time)) OVER (ORDER BY batch) AS latest
    FROM topic_messages GROUP BY batch)
SELECT window_start, city, count(*) AS crime_count, {THREAT_LEVEL}
FROM timed JOIN marks ON batch = date_trunc('hour', log_time)
WHERE latest IS NULL OR window_start + INTERVAL 2 MINUTE > date_trunc('millisecond', latest)
GROUP BY window_start, city
"""


def rolling_average_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each city's incidents per minute over a five-minute window sliding every minute.

    One row per city and non-empty window. Minutes with no messages count as zero.
    """
    return _run_job(RollingAverageJob, _read_topic_stream(spark, data_dir))


ROLLING_AVERAGE_STREAM_SQL = f"""
WITH {MESSAGES},
spread AS (SELECT window_start - to_minutes(age) AS window_start, city FROM timed, range(5) r(age))
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, city,
    count(*) AS crime_count, count(*) / 5 AS average_per_minute
FROM spread GROUP BY window_start, city
"""


def deduplicated_threat_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute threat levels after deduplicating messages by payload.

    One row per city and minute. Only byte-identical payloads are duplicates. Deduplication state
    is retained until the watermark closes the window.
    """
    return _run_job(DeduplicatedThreatJob, _read_topic_stream(spark, data_dir))


DEDUPLICATED_THREAT_STREAM_SQL = f"""
WITH {MESSAGES}
SELECT window_start, city, count(DISTINCT payload) AS crime_count, {THREAT_LEVEL}
FROM timed GROUP BY window_start, city
"""


def alert_notification_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a notification when a city becomes critical, with a 15-minute cooldown per city.

    One row per notification in the outbox, with the triggering minute's final count and the number
    of critical minutes suppressed during the cooldown.
    """
    return _run_job(NotificationJob, _read_topic_stream(spark, data_dir))


ALERT_NOTIFICATION_STREAM_SQL = f"""
WITH RECURSIVE {MESSAGES},
critical AS MATERIALIZED (
    SELECT city, window_start, count(*) AS n FROM timed GROUP BY ALL HAVING n > 3),
notified AS (
    SELECT city, min(window_start) AS notice FROM critical GROUP BY city
    UNION ALL
    SELECT c.city, min(window_start) FROM notified JOIN critical c
        ON c.city IS NOT DISTINCT FROM notified.city AND window_start >= notice + INTERVAL 15 MINUTE
    GROUP BY c.city)
SELECT c.city, notice AS window_start, arg_min(n, c.window_start) AS crime_count,
    count(*) - 1 AS suppressed_minutes
FROM notified JOIN critical c ON c.city IS NOT DISTINCT FROM notified.city
    AND c.window_start BETWEEN notice AND notice + INTERVAL 14 MINUTE
GROUP BY c.city, notice
"""


def live_dashboard_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's final snapshot: the latest 100 markers with the header metrics.

    One row per marker, from the latest JSON objects by arrival time. The job also writes separate
    header, city total, heatmap point and cluster tables, all derived from the same rows.
    """
    return _run_job(
        DashboardJob, stream_table(spark, data_dir, "topic_messages")
    ).select(
        "log_partition",
        "log_offset",
        "city",
        "crime_description",
        "weapon_used",
        "source_id",
        "time_text",
        "latitude",
        "longitude",
        "city_total",
        "icon_color",
        *_HEADER,
    )


LIVE_DASHBOARD_STREAM_SQL = f"""
WITH {MESSAGES}, shown AS (SELECT * FROM objects ORDER BY {_NEWEST_FIRST} LIMIT 100)
SELECT log_partition, log_offset, city, crime_description, weapon_used, source_id, time_text,
    latitude, longitude, count(city) OVER (PARTITION BY city) AS city_total,
    {ICON_COLOR} AS icon_color, header.*
FROM shown, (SELECT {HEADER_METRICS} FROM shown) AS header
"""


def live_map_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live map's latest stored city totals, heatmap points and marker clusters.

    One row per ``layer`` and ``item``: a city, a message as partition/offset, or a map tile as
    zoom/x/y. Heatmap points and clusters are positioned at the centroid of their incidents.
    """
    job = DashboardJob(spark, scratch_folder(spark, "map-layers"))
    layers = job.catch_up(stream_table(spark, data_dir, "topic_messages")).layers()

    def label_layer(layer: str, table_name: str, *key_cols: str) -> DataFrame:
        return layers[table_name].withColumns(
            {"layer": lit(layer), "item": concat_ws("/", *key_cols)}
        )

    return union_by_name(
        label_layer("city", "city_totals", "city"),
        label_layer("heat", "heat_points", "log_partition", "log_offset"),
        label_layer("cluster", "clusters", "zoom", "tile_x", "tile_y"),
    ).select(
        "layer",
        "item",
        coalesce("city_total", "marker_count", lit(1)).alias("incident_count"),
        *[
            coalesce(axis, f"centre_{axis}").alias(axis)
            for axis in ("latitude", "longitude")
        ],
    )


LIVE_MAP_LAYERS_SQL = f"""
WITH {MESSAGES}, shown AS (SELECT * FROM objects ORDER BY {_NEWEST_FIRST} LIMIT 100)
SELECT 'city' AS layer, city AS item, count(*) AS incident_count, NULL::DOUBLE AS latitude,
    NULL::DOUBLE AS longitude
FROM shown WHERE city IS NOT NULL GROUP BY city
UNION ALL
SELECT 'heat', concat(log_partition, '/', log_offset), 1, latitude, longitude
FROM shown WHERE {HAS_VALID_POSITION}
UNION ALL
SELECT 'cluster', concat_ws('/', zoom, least(floor((longitude + 180) / 360 * n), n - 1)::INT,
        floor((1 - ln(tan(radians(latitude)) + 1 / cos(radians(latitude))) / pi()) / 2 * n)::INT),
    count(*), avg(latitude), avg(longitude)
FROM shown, (SELECT zoom, 2 ** zoom AS n FROM range(5, 15) AS zooms(zoom))
WHERE {HAS_VALID_POSITION} AND abs(latitude) <= 85 GROUP BY 2
"""


def dashboard_stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard snapshots from replaying the log's partitions across four job runs.

    One row per snapshot and city, with the snapshot's header metrics. Each run resumes from the
    stored buffer and reads the partitions whose number modulo 4 equals ``batch_no``.
    """
    job = DashboardJob(spark, scratch_folder(spark, "restarted-dashboard"))
    batch_key = replay.replay(
        job, read_messages(spark, data_dir), pmod("log_partition", lit(4))
    )
    return (
        job.history()
        .groupBy(batch_key.cast("int").alias("batch_no"), "city")
        .agg(
            count("*").alias("marker_count"),
            *[F.max(name).alias(name) for name in _HEADER],
        )
    )


DASHBOARD_STREAM_RESTART_SQL = f"""
WITH {MESSAGES},
parted AS (SELECT *, ((log_partition % 4 + 4) % 4)::INT AS part FROM objects),
shown AS (
    SELECT * FROM (SELECT DISTINCT part AS batch_no FROM parted) JOIN parted ON part <= batch_no
    QUALIFY row_number() OVER (PARTITION BY batch_no ORDER BY {_NEWEST_FIRST}) <= 100)
SELECT * FROM (SELECT batch_no, city, count(*) AS marker_count FROM shown GROUP BY ALL)
JOIN (SELECT batch_no, {HEADER_METRICS} FROM shown GROUP BY batch_no) USING (batch_no)
"""


def city_dashboard_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute header metrics over each city's latest 100 incidents.

    One row per non-null city, with the earliest and latest arrival times in its buffer.
    """
    return _run_job(CityDashboardJob, _read_topic_stream(spark, data_dir))


CITY_DASHBOARD_STREAM_SQL = f"""
WITH {MESSAGES},
shown AS (
    SELECT * FROM objects WHERE city IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY {_NEWEST_FIRST}) <= 100)
SELECT city, {HEADER_METRICS}, min(log_time) AS oldest_arrival, max(log_time) AS newest_arrival
FROM shown GROUP BY city
"""


def running_header_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative header metrics since the start of the stream.

    One row. Total and armed incident counts are exact. The distinct source count is approximated
    with a fixed-size sketch and has a standard error of 0.8%.
    """
    return _run_job(RunningHeaderJob, _read_topic_stream(spark, data_dir))


def heat_grid_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a live heatmap layer in 15-minute tumbling windows.

    One row per event-time window and non-empty 0.01-degree cell. Only messages whose coordinates
    are in-range JSON numbers are included.
    """
    return _run_job(HeatFrameJob, _read_topic_stream(spark, data_dir))


HEAT_GRID_STREAM_SQL = f"""
WITH {MESSAGES}
SELECT time_bucket(INTERVAL 15 MINUTE, event_time) AS frame_start, {HEAT_CELL},
    count(*) AS event_count, {ARMED_COUNT} AS armed_count
FROM timed WHERE {HAS_VALID_POSITION} GROUP BY frame_start, cell_y, cell_x
"""


def archive_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topic into a typed, date-partitioned event table and quarantine invalid messages.

    One row per message with a valid timestamp, including late and duplicate messages.
    ``bad_field`` flags a non-numeric coordinate.
    """
    return _run_job(ArchiveJob, _read_topic_stream(spark, data_dir)).drop("log_time")


ARCHIVE_TOPIC_STREAM_SQL = f"""
WITH {MESSAGES}
SELECT log_partition, log_offset, event_time, event_time::DATE AS event_date, source_id, city,
    latitude, longitude, crime_description, weapon_used, original_date,
    list_has_any([json_type(body -> 'latitude'), json_type(body -> 'longitude')],
        ['VARCHAR', 'BOOLEAN', 'ARRAY', 'OBJECT']) AS bad_field
FROM timed
"""


def silent_source_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect inactivity gaps of more than 30 minutes for each source.

    One row per gap, measured by arrival time. ``resumed_at`` is the source's next arrival, or null
    if it is still inactive at the end of the log.
    """
    return _run_job(SilentSourceJob, _read_topic_stream(spark, data_dir))


SILENT_SOURCE_STREAM_SQL = f"""
WITH {MESSAGES}
SELECT source_id, log_time AS silent_from,
    lead(log_time) OVER (PARTITION BY source_id ORDER BY log_time) AS resumed_at
FROM objects WHERE source_id IS NOT NULL
QUALIFY coalesce(resumed_at, (SELECT max(log_time) FROM topic_messages))
    > silent_from + INTERVAL 30 MINUTE
"""


def incident_burst_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect incident bursts per cell using session windows, independent of minute boundaries.

    One row per session of more than three events, with at most two minutes between consecutive
    events. Sessions that are still open are included.
    """
    return _run_job(BurstJob, stream_events(spark, data_dir))


INCIDENT_BURST_STREAM_SQL = f"""
WITH cells AS MATERIALIZED (
    SELECT {HEAT_CELL}, event_time, {IS_ARMED} AS armed
    FROM incident_events WHERE {HAS_VALID_POSITION} AND event_time IS NOT NULL),
steps AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY cell_y, cell_x ORDER BY event_time)
        + INTERVAL 120 SECOND AS starts
    FROM cells),
runs AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY cell_y, cell_x ORDER BY event_time) AS run
    FROM steps)
SELECT cell_y, cell_x, min(event_time) AS burst_start, max(event_time) AS burst_end,
    count(*) AS event_count, count(*) FILTER (armed) AS armed_count
FROM runs GROUP BY cell_y, cell_x, run HAVING event_count > 3
"""


def sos_police_match_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each SOS call to the first nearby police event, if any.

    One row per geolocated, timestamped SOS event. A match must follow within 200 metres and ten
    minutes; ``police_event_id`` and ``response_seconds`` are null for unmatched calls.
    """
    return _run_job(ResponseJob, stream_events(spark, data_dir))


SOS_POLICE_MATCH_STREAM_SQL = f"WITH {MATCHED_CALLS} SELECT * FROM calls"
