"""Threat level and alert rule queries over the event archive and the retained topic log."""

from pyspark.sql import DataFrame, SparkSession

from beatwatch.jobs import threat_history
from beatwatch.operators import alerts, lateness, threats
from beatwatch.plans.sql_terms import (
    ARMED_COUNT,
    MESSAGES,
    THREAT_LEVEL,
    TIMED_EVENTS,
    batched_messages,
)
from beatwatch.scratch import scratch_folder
from beatwatch.sources import wire
from beatwatch.sources.tables import (
    read_messages_for_decoding,
    read_centres,
    read_events,
)


def _read_timed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return wire.timed_events(
        read_messages_for_decoding(spark, data_dir), ["time_text", "city"]
    )


def threat_level_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill threat levels per city and minute from the full archive, partitioned by date.

    Returns one row per city and minute that has events, including late arrivals, with the armed
    event count. Rerunning the job overwrites the date partitions covered by its input.
    """
    folder = scratch_folder(spark, "threat-levels")
    return threat_history.backfill(read_events(spark, data_dir), folder).drop(
        "window_date"
    )


THREAT_LEVEL_BACKFILL_SQL = f"""
WITH {TIMED_EVENTS}
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, city,
    count(*) AS crime_count, {ARMED_COUNT} AS armed_count, {THREAT_LEVEL}
FROM timed GROUP BY window_start, city
"""


def merge_threat_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the threat history in weekly incremental loads, merging late events into past windows.

    Returns one row per city and minute, with the week start (Monday) of the first and last load
    that contributed to it. Counts match a full recomputation over all events.
    """
    history = threat_history.ThreatHistory(
        spark, scratch_folder(spark, "threat-history")
    )
    history.load(read_events(spark, data_dir))
    return history.read()


MERGE_THREAT_INCREMENTS_SQL = f"""
WITH {TIMED_EVENTS}
SELECT window_start, city, count(*) AS crime_count, {THREAT_LEVEL},
    date_trunc('week', min(received_at))::DATE AS first_load,
    date_trunc('week', max(received_at))::DATE AS last_load
FROM timed GROUP BY window_start, city
"""


def dense_threat_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled threat levels, defaulting to LOW for minutes without events.

    Returns one row per city in ``city_centres`` and minute, for every event-time hour that
    contains a message.
    """
    return threats.dense_threat_grid(
        _read_timed_messages(spark, data_dir), read_centres(spark, data_dir)
    )


DENSE_THREAT_LEVELS_SQL = f"""
WITH {MESSAGES},
board AS (
    SELECT hour + to_minutes(minute) AS window_start, city
    FROM (SELECT DISTINCT date_trunc('hour', event_time) AS hour FROM timed),
        range(60) AS minutes(minute), city_centres)
SELECT window_start, city, count(event_time) AS crime_count, {THREAT_LEVEL}
FROM board LEFT JOIN timed USING (window_start, city) GROUP BY window_start, city
"""


def alias_merged_threat_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute threat levels after resolving city aliases, and flag the alerts this reveals.

    Returns one row per minute and canonical city. Names in ``city_centres`` that share coordinates
    are aliases, and matching ignores case and surrounding spaces. ``hidden_alert`` is true when
    the combined count is critical but no single spelling's count is.
    """
    return threats.alias_merged_levels(
        read_events(spark, data_dir), read_centres(spark, data_dir)
    )


ALIAS_MERGED_THREAT_LEVELS_SQL = f"""
WITH {TIMED_EVENTS},
spelled AS (SELECT window_start, city AS spelling, count(*) AS n FROM timed GROUP BY ALL),
named AS (
    SELECT *, coalesce((
        SELECT min(twin.city)
        FROM city_centres listed JOIN city_centres twin USING (latitude, longitude)
        WHERE lower(trim(listed.city, ' ')) = lower(trim(spelling, ' '))), spelling) AS city
    FROM spelled)
SELECT window_start, city, sum(n)::BIGINT AS crime_count, count(*) AS spellings, {THREAT_LEVEL},
    crime_count > 3 AND max(n) <= 3 AS hidden_alert
FROM named GROUP BY window_start, city
"""


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each city's consecutive critical minutes into alert episodes.

    Returns one row per episode, with its start, end, event count and peak minute. Any non-critical
    minute ends an episode.
    """
    return alerts.find_alert_episodes(read_events(spark, data_dir))


ALERT_EPISODES_SQL = f"""
WITH {TIMED_EVENTS},
critical AS (
    SELECT city, window_start, count(*) AS n,
        lag(window_start) OVER (PARTITION BY city ORDER BY window_start) AS previous
    FROM timed GROUP BY city, window_start HAVING n > 3),
marked AS (
    SELECT *, max(if(previous = window_start - INTERVAL 1 MINUTE, NULL, window_start))
        OVER (PARTITION BY city ORDER BY window_start) AS episode_start
    FROM critical)
SELECT city, episode_start, max(window_start) + INTERVAL 1 MINUTE AS episode_end,
    count(*) AS critical_minutes, sum(n)::BIGINT AS crime_count, max(n) AS peak_count,
    first(window_start ORDER BY n DESC, window_start) AS peak_start
FROM marked GROUP BY city, episode_start
"""


def trailing_minute_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the alert rule over a sliding window to catch bursts that span a minute boundary.

    Returns one row per city and event time with more than three events in the trailing 60 seconds.
    ``missed_by_windows`` is true if neither the current nor the previous tumbling window was
    critical.
    """
    return alerts.find_sliding_window_alerts(read_events(spark, data_dir))


TRAILING_MINUTE_ALERTS_SQL = f"""
WITH {TIMED_EVENTS}
SELECT DISTINCT city, event_time,
    count(*) OVER (PARTITION BY city ORDER BY epoch_us(event_time) RANGE 59999999 PRECEDING)
        AS trailing_count,
    count(*) OVER (PARTITION BY city, window_start) AS minute_count,
    minute_count <= 3 AND count(*) OVER (PARTITION BY city ORDER BY epoch(window_start)
        RANGE BETWEEN 60 PRECEDING AND 60 PRECEDING) <= 3 AS missed_by_windows
FROM timed QUALIFY trailing_count > 3
"""


def alert_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latency of each critical alert from its events' arrival times.

    Returns one row per critical window. An alert is due at the fourth event time and can be raised
    at the fourth arrival time. Clock skew can make the latency negative.
    """
    return alerts.compute_alert_latencies(read_events(spark, data_dir))


ALERT_LATENCY_SQL = f"""
WITH {TIMED_EVENTS}
SELECT window_start, city, count(*) AS crime_count,
    list(event_time ORDER BY event_time)[4] AS due_at,
    list(received_at ORDER BY received_at)[4] AS raised_at,
    (epoch_us(raised_at) - epoch_us(due_at)) / 1e6 AS latency_seconds
FROM timed GROUP BY window_start, city HAVING crime_count > 3
"""


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that alternative window durations and thresholds would have raised.

    Returns one row per combination of five durations and six thresholds, with the number of
    windows, cities and events that would have been part of an alert.
    """
    return alerts.sweep_thresholds(read_events(spark, data_dir))


ALERT_THRESHOLD_SWEEP_SQL = f"""
WITH {TIMED_EVENTS},
lengths AS (SELECT unnest([1, 5, 15, 60, 360]) AS window_minutes),
thresholds AS (SELECT unnest([1, 3, 5, 10, 30, 100]) AS threshold),
windows AS (
    SELECT window_minutes, city, count(*) AS n FROM timed, lengths
    GROUP BY window_minutes, city, time_bucket(to_minutes(window_minutes), event_time))
SELECT window_minutes, threshold, count(n) AS occupied_windows,
    count(*) FILTER (n > threshold) AS critical_windows,
    count(DISTINCT [city]) FILTER (n > threshold) AS alerted_cities,
    coalesce(sum(n) FILTER (n > threshold), 0)::BIGINT AS events_in_alerts
FROM (FROM lengths LEFT JOIN windows USING (window_minutes)), thresholds
GROUP BY window_minutes, threshold
"""


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the worst-case dropped messages and lost alerts for each watermark delay.

    Returns one row per delay, from zero to one hour. The worst case assumes that the watermark
    advances after every message.
    """
    return lateness.delay_sweep(_read_timed_messages(spark, data_dir))


WATERMARK_DELAY_SWEEP_SQL = f"""
WITH {MESSAGES},
delays AS (SELECT unnest([0, 30, 60, 120, 300, 900, 3600]) AS delay_seconds),
queued AS (
    SELECT window_start, city, max(event_time) OVER (ORDER BY log_time, log_partition, log_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM timed),
windows AS (
    SELECT delay_seconds, count(*) AS n,
        count(*) FILTER (window_start + to_seconds(60 + delay_seconds) <= newest) AS dropped
    FROM queued, delays GROUP BY delay_seconds, window_start, city)
SELECT delay_seconds, coalesce(sum(n), 0)::BIGINT AS timed_messages,
    coalesce(sum(dropped), 0)::BIGINT AS dropped_messages,
    count(*) FILTER (dropped > 0) AS short_windows,
    count(*) FILTER (n > 3 AND n - dropped <= 3) AS lost_alerts
FROM delays LEFT JOIN windows USING (delay_seconds) GROUP BY delay_seconds
"""


def missed_alert_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the windows that the streaming job undercounted because of late messages.

    Returns one row per city and minute that drops a message with a five-second trigger interval.
    ``missed_alert`` is true if the full count is critical but the streaming count is not.
    """
    return lateness.undercounted_windows(_read_timed_messages(spark, data_dir))


MISSED_ALERT_AUDIT_SQL = f"""
WITH {batched_messages("time_bucket(INTERVAL 5 SECOND, log_time)")}
SELECT window_start, city, count(*) AS full_count, count(*) FILTER (kept) AS live_count,
    full_count > 3 AND live_count <= 3 AS missed_alert
FROM batched GROUP BY window_start, city HAVING live_count < full_count
"""
