"""Queries that load and publish incident reports."""

import math
from datetime import datetime
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, timestamp_add

from beatwatch.jobs import publisher
from beatwatch.jobs.monitor import Monitor
from beatwatch.jobs.reports import load_exports, merge_exports
from beatwatch.operators.reports import sample_with_replacement
from beatwatch.plans.sql_terms import CSV_RECORDS
from beatwatch.scratch import scratch_folder
from beatwatch.sources import wire
from beatwatch.sources.tables import (
    read_centres,
    read_events,
    read_export_lines,
    read_reports,
)
from beatwatch.sources.topics import FolderTopic

_REPORT = ("report_id", "city", "crime_description", "weapon_used", "original_date")
_ENRICHMENT = ("source_id", "latitude", "longitude")

# Start of the one-hour window in which the end-to-end dry run sends its reports.
DRY_RUN_START = datetime(2025, 3, 4)


def publish_incident_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each report with a source, send time and coordinates, then publish it.

    One row per message, read back from the topic. One of six sources is assigned at random.
    Coordinates are jittered by up to 0.05 degrees around the city's centre, or around a default
    centre if the city is not listed.
    """
    topic = FolderTopic(scratch_folder(spark, "feed"))
    publisher.publish_reports(
        read_reports(spark, data_dir), read_centres(spark, data_dir), topic
    )
    published = wire.decode_trusted(
        topic.read(spark), [*_REPORT, "time_text", *_ENRICHMENT]
    )
    sent_time = col("time_text").alias("sent_time")
    return published.select(
        *_REPORT, sent_time, *_ENRICHMENT, col("payload").cast("string")
    )


def publish_paced_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the reports in four throttled batches, restarting the publisher after the second.

    One row per message on the topic, with its batch number. Batches are one to three seconds apart,
    and ``sent_time`` is wall-clock time. The restart neither drops nor duplicates reports.
    """
    reports = read_reports(spark, data_dir)
    centres = read_centres(spark, data_dir)
    work_dir = scratch_folder(spark, "paced-feed")
    topic = FolderTopic(f"{work_dir}/topic")
    batch_size = max(math.ceil(reports.count() / 4), 1)
    for max_batches in (2, None):
        throttled_publisher = publisher.ThrottledPublisher(
            spark, f"{work_dir}/publisher", topic, batch_size
        )
        list(islice(throttled_publisher.batches(reports, centres), max_batches))

    fields = [*_REPORT[:-1], *_ENRICHMENT]
    published = wire.decode_trusted(topic.read_labelled(spark), ["time_text", *fields])
    batch_no = publisher.BatchSender.number(col("label")).alias("batch_no")
    return published.select(batch_no, col("time_text").alias("sent_time"), *fields)


def publish_feed_from_csv_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feed with the report table unavailable, forcing a fallback to the CSV exports.

    One row per message, each from a well-formed export line. ``served_by`` identifies the source
    used. If neither source is readable, nothing is published and an error is raised.
    """
    served_by, reports = publisher.open_reports(
        spark,
        primary=scratch_folder(spark, "absent-reports"),
        exports=f"{data_dir}/report_csv_lines.parquet",
    )
    topic = FolderTopic(scratch_folder(spark, "feed"))
    publisher.publish_reports(reports, read_centres(spark, data_dir), topic)
    published = wire.decode_trusted(topic.read(spark), [*_REPORT, *_ENRICHMENT])
    return published.select(lit(served_by).alias("served_by"), *_REPORT, *_ENRICHMENT)


def republish_archived_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish archived events as messages to replay history through the consumers.

    One row per archived event, with its JSON ``payload`` and original arrival time as ``send_at``.
    Values that JSON cannot represent, such as NaN, are omitted.
    """
    topic = FolderTopic(scratch_folder(spark, "replayed-feed"))
    messages = publisher.republish_events(read_events(spark, data_dir), topic)
    return messages.withColumnRenamed("log_time", "send_at")


def sample_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic uniform sample of 1,000 reports with replacement.

    One row per draw. The sample depends only on the seed and data, not on row order or file layout.
    """
    reports = read_reports(spark, data_dir).drop("date_of_occurrence", "remarks")
    return sample_with_replacement(reports, 1000)


def load_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports into a typed report table and quarantine malformed lines.

    One row per line that has seven well-formed fields and a numeric ID. Missing-value placeholders
    and unparseable dates become null. All other lines are written to the ``rejected`` table.
    """
    store = load_exports(
        read_export_lines(spark, data_dir), scratch_folder(spark, "exports")
    )
    return store.latest("reports")


LOAD_REPORT_CSV_SQL = f"WITH {CSV_RECORDS} SELECT * EXCLUDE (line_no) FROM records"


def merge_csv_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the CSV exports into a stored copy of the report table, keyed by report ID.

    Returns the merged table. For each report ID, its last line in the latest export replaces all
    existing rows. ``outcome`` is kept, replaced or inserted.
    """
    lines = read_export_lines(spark, data_dir)
    reports = read_reports(spark, data_dir)
    return merge_exports(lines, scratch_folder(spark, "reports"), initial=reports)


MERGE_CSV_CORRECTIONS_SQL = f"""
WITH {CSV_RECORDS}
SELECT *, 'kept' AS outcome FROM incident_reports
WHERE report_id NOT IN (SELECT report_id FROM records)
UNION ALL
SELECT * EXCLUDE (file_name, line_no),
    if(report_id IN (SELECT report_id FROM incident_reports), 'replaced', 'inserted')
FROM records
QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY file_name DESC, line_no DESC) = 1
"""


def monitor_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the publisher, alert job and dashboard on one topic and reconcile counts per city.

    One row per city: messages ``published``, messages ``counted`` by the alert job, window counts
    and markers on the final map. No messages were lost if the first two match. Send times are
    derived from the report ID, which makes the run deterministic.
    """
    start = lit(DRY_RUN_START.isoformat()).cast("timestamp_ntz")
    send_time = timestamp_add("SECOND", pmod("report_id", lit(3600)), start)
    work_dir = scratch_folder(spark, "monitor")
    topic = FolderTopic(f"{work_dir}/topic")
    monitor = Monitor(spark, topic, work_dir)
    monitor.run(
        read_reports(spark, data_dir),
        read_centres(spark, data_dir),
        send_time,
        live=False,
    )
    return monitor.reconcile(topic.read(spark))


MONITOR_END_TO_END_SQL = """
WITH sent AS (SELECT *, (report_id % 3600 + 3600) % 3600 AS second FROM incident_reports),
queued AS (
    SELECT *, row_number() OVER (ORDER BY second DESC, report_id DESC, city DESC NULLS LAST) AS age
    FROM sent),
minutes AS (
    SELECT city, count(*) AS n, count(*) FILTER (age <= 100) AS shown
    FROM queued GROUP BY city, second // 60)
SELECT city, sum(n)::BIGINT AS published, sum(n)::BIGINT AS counted, count(*) AS windows,
    count(*) FILTER (n > 3) AS critical_windows, max(n) AS peak_count,
    sum(shown)::BIGINT AS snapshot_markers
FROM minutes GROUP BY city
"""
