"""Queries that maintain a stored copy of the archive and replay quarantined messages."""

from pyspark.sql import DataFrame, SparkSession

from beatwatch.jobs import upkeep
from beatwatch.jobs.archive import write_quarantine
from beatwatch.jobs.replay import QuarantineReplay
from beatwatch.plans.sql_terms import (
    IS_ARMED,
    HAS_VALID_POSITION,
    MESSAGES,
    THREAT_LEVEL,
    TIMED_EVENTS,
    number_field,
)
from beatwatch.scratch import scratch_folder
from beatwatch.sources.event_archive import EventArchive
from beatwatch.sources.tables import (
    read_messages_for_decoding,
    read_events,
    read_reports,
)
from beatwatch.sources.topics import FolderTopic


def _copy_archive(spark: SparkSession, data_dir: str) -> EventArchive:
    archive = EventArchive(spark, scratch_folder(spark, "event-archive"))
    upkeep.start(archive, read_events(spark, data_dir))
    return archive


def extend_event_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the topic log to a stored copy of the archive before its retention expires.

    Returns one row per appended event: each message that is a JSON object, with a new ``event_id``.
    As in the archive, the data is not cleaned: unparseable timestamps become null. The last offset
    of each partition is committed with the rows, so a rerun appends only new messages.
    """
    return upkeep.extend(
        _copy_archive(spark, data_dir), read_messages_for_decoding(spark, data_dir)
    )


EXTEND_EVENT_ARCHIVE_SQL = f"""
WITH {MESSAGES},
ranges AS (
    SELECT log_partition, min(log_offset) AS first_offset, max(log_offset) - first_offset + 1 AS n
    FROM topic_messages GROUP BY log_partition),
starts AS (
    SELECT *, (SELECT coalesce(max(event_id), 0) + 1 FROM incident_events)
        + sum(n) OVER (ORDER BY log_partition) - n AS first_id
    FROM ranges)
SELECT (first_id + log_offset - first_offset)::BIGINT AS event_id, log_time AS received_at,
    event_time, source_id, city, latitude, longitude, crime_description, weapon_used,
    if({number_field("Report Id")} % 1 = 0, TRY_CAST(body ->> 'Report Id' AS BIGINT), NULL)
        AS report_id,
    original_date
FROM objects JOIN starts USING (log_partition)
"""


def maintain_event_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up all but the archive's last 28 days into summaries, and compact the retained days.

    Returns one row per retained event in the 'event' tier, and one per expired day, city and
    heatmap cell in the 'summary' tier. Counts across both tiers sum to the original totals.
    """
    archive = _copy_archive(spark, data_dir)
    upkeep.maintain(archive)
    return upkeep.read_all_tiers(archive)


MAINTAIN_EVENT_ARCHIVE_SQL = f"""
WITH dated AS (
    SELECT *, received_at::DATE AS received_date, {IS_ARMED} AS armed, {HAS_VALID_POSITION} AS located,
        received_date > (SELECT max(received_at)::DATE FROM incident_events) - 28 AS is_kept
    FROM incident_events)
SELECT if(is_kept, 'event', 'summary') AS tier, received_date, city,
    if(located, floor(latitude * 100), NULL)::INT AS cell_y,
    if(located, floor(longitude * 100), NULL)::INT AS cell_x,
    if(is_kept, event_id, NULL) AS event_id, count(*) AS event_count,
    count(*) FILTER (armed) AS armed_count
FROM dated GROUP BY 1, 2, 3, 4, 5, 6
"""


def retract_withdrawn_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete events whose report no longer exists, and correct the threat history.

    Returns one row per affected city and minute, with its counts before and after and its new
    threat level. ``alert_revoked`` flags the windows that are no longer critical.
    """
    return upkeep.retract(_copy_archive(spark, data_dir), read_reports(spark, data_dir))


RETRACT_WITHDRAWN_REPORTS_SQL = f"""
WITH {TIMED_EVENTS},
windows AS (
    SELECT window_start, city, count(*) AS count_before, count(*) FILTER (
        report_id IS NULL OR report_id IN (SELECT report_id FROM incident_reports)) AS crime_count
    FROM timed GROUP BY window_start, city)
SELECT window_start, city, count_before, crime_count AS count_after, {THREAT_LEVEL},
    count_before > 3 AND crime_count <= 3 AS alert_revoked
FROM windows WHERE crime_count < count_before
"""


def replay_quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair quarantined messages where possible and republish them.

    Returns one row per quarantined message. Its ``outcome`` is whole, salvaged (from a truncated
    payload) or lost. A recovered message without a valid timestamp falls back to its arrival time
    and is flagged as ``restamped``.
    """
    folder = scratch_folder(spark, "replay")
    quarantined = write_quarantine(
        read_messages_for_decoding(spark, data_dir), f"{folder}/quarantine"
    )
    replay = QuarantineReplay(spark, folder, FolderTopic(f"{folder}/topic"))
    replay.run(quarantined)
    return replay.ledger().drop("log_time")
