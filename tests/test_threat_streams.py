"""Tests for the streaming alert jobs, run one micro-batch at a time."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

from beatwatch.streaming.threats import (
    DeduplicatedThreatJob,
    NotificationJob,
    PacedThreatJob,
    ThreatLevelJob,
)
from tests.builders import StreamInputDir, time_at, make_message, payload
from tests.compare import sorted_rows


@pytest.fixture
def follow(spark, tmp_path):
    """Return a function that sends payloads and processes them with a new job instance."""
    input_dir = StreamInputDir(spark, tmp_path / "in")

    def run_job(job_type, *bodies, **options):
        stream = input_dir.send(
            make_message(offset, body) for offset, body in enumerate(bodies)
        )
        return job_type(spark, str(tmp_path / "job"), **options).catch_up(stream)

    return run_job


def make_burst_payloads(minute, size=4):
    return [payload(60 * minute + second) for second in range(size)]


def test_window_becomes_critical_on_fourth_incident(follow):
    job = follow(ThreatLevelJob, payload(0), payload(30), payload(59), payload(60))
    assert {row.threat_level for row in job.result().collect()} == {"🟡 MODERATE"}
    job = follow(ThreatLevelJob, payload(1))
    assert sorted_rows(job.result()) == [
        (time_at(0), time_at(60), "Alder", 4, "🔴 CRITICAL"),
        (time_at(60), time_at(120), "Alder", 1, "🟡 MODERATE"),
    ]


def test_window_closes_when_watermark_reaches_its_end(follow):
    for seconds in [(10, 59), (119,), (20, 120), (30, 90)]:
        job = follow(ThreatLevelJob, *map(payload, seconds), keep_log=True)
    assert sorted_rows(
        job.table.log().select("version", "window_start", "crime_count")
    ) == [
        (0, time_at(0), 2),
        (1, time_at(60), 1),
        (2, time_at(0), 3),
        (2, time_at(120), 1),
        (3, time_at(60), 2),
    ]


@pytest.mark.parametrize(
    ("job_type", "counted"), [(ThreatLevelJob, 1), (PacedThreatJob, 2)]
)
def test_only_paced_job_tolerates_far_future_event_time(follow, job_type, counted):
    follow(job_type, payload(0), payload(365 * 86_400))
    counts_df = (
        follow(job_type, payload(1)).result().select("window_start", "crime_count")
    )
    assert sorted_rows(counts_df) == [(time_at(0), counted), (time_at(days=365), 1)]


def test_job_rejects_existing_output_without_checkpoint(follow, tmp_path):
    (tmp_path / "job" / "table").mkdir(parents=True)
    with pytest.raises(ValueError, match="holds no checkpoint"):
        follow(ThreatLevelJob, payload())


def test_job_leaves_session_config_unchanged(spark, follow):
    original_conf = spark.conf.getAll
    follow(DeduplicatedThreatJob, payload())
    assert spark.conf.getAll == original_conf


def test_only_byte_identical_payloads_are_deduplicated(follow):
    follow(DeduplicatedThreatJob, payload(), payload(), payload(1))
    job = follow(DeduplicatedThreatJob, payload(), payload() + b" ", payload(600))
    expected = [(time_at(0), 3), (time_at(600), 1)]
    assert sorted_rows(job.result().select("window_start", "crime_count")) == expected

    job = follow(DeduplicatedThreatJob, payload(), payload(600))
    assert sorted_rows(job.result().select("window_start", "crime_count")) == expected
    assert job.spark.read.load(job.checkpoint, "statestore").count() == 1


def test_city_notification_cooldown_lasts_15_minutes_across_restarts(follow):
    follow(NotificationJob, *make_burst_payloads(0))
    follow(
        NotificationJob,
        payload(50),
        *make_burst_payloads(1),
        *make_burst_payloads(2, size=3),
    )
    follow(NotificationJob, *make_burst_payloads(14))
    job = follow(
        NotificationJob,
        *make_burst_payloads(15),
        *make_burst_payloads(29),
        *make_burst_payloads(30),
    )
    assert sorted_rows(job.outbox.read().drop("city")) == [
        (time_at(minutes=0), 4, 0),
        (time_at(minutes=15), 4, 3),
        (time_at(minutes=30), 4, 3),
    ]
    assert sorted_rows(job.result().drop("city")) == [
        (time_at(minutes=0), 5, 2),
        (time_at(minutes=15), 4, 1),
        (time_at(minutes=30), 4, 0),
    ]


def test_out_of_order_critical_window_is_counted_as_suppressed(follow):
    follow(NotificationJob, *make_burst_payloads(0, size=3), *make_burst_payloads(1))
    follow(
        NotificationJob,
        payload(30),
        *make_burst_payloads(20, size=3),
        *make_burst_payloads(21),
    )
    job = follow(NotificationJob, payload(20 * 60))
    assert sorted_rows(job.result().drop("city")) == [
        (time_at(minutes=1), 4, 1),
        (time_at(minutes=21), 4, 1),
    ]


def test_batch_reads_one_row_per_city_regardless_of_outbox_size(
    spark, tmp_path, monkeypatch
):
    job = NotificationJob(spark, str(tmp_path))
    monkeypatch.setattr(job.outbox, "read", pytest.fail)
    for batch_id in range(4):
        start_expr = f"TIMESTAMP_NTZ '{time_at(hours=batch_id)}' AS window_start"
        job.write_batch(
            spark.sql(f"SELECT {start_expr}, 'Alder' AS city, 4L AS crime_count"),
            batch_id,
        )
    assert job.outbox.log().count() == 4
    assert job.last_notices.versions() == [2, 3]
    assert sorted_rows(job.last_notices.latest()) == [("Alder", time_at(hours=3))]


def test_console_sink_does_not_truncate_values(spark, tmp_path):
    city = "A made-up city whose name is far longer than twenty characters"
    StreamInputDir(spark, tmp_path / "in").send([make_message(0, payload(City=city))])
    # The JVM prints the table, so the test needs a subprocess to capture the output.
    command = [sys.executable, "-m", "beatwatch", "follow", "console", "--catch-up"]
    path_args = [f"--source={tmp_path / 'in'}", f"--folder={tmp_path / 'job'}"]
    spark_env = {"PYSPARK_SUBMIT_ARGS": "--master local[2] pyspark-shell"}
    output = subprocess.check_output(
        command + path_args,
        cwd=Path(__file__).parents[1],
        env=os.environ | spark_env,
        timeout=300,
    )
    assert f"|2025-03-03 12:00:00|2025-03-03 12:01:00|{city}|1 ".encode() in output
