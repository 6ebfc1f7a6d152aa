"""Tests for publisher throttling, restarts and arbitrary CSV schemas, using synthetic reports."""

import json
import math
import time
from collections import Counter
from datetime import UTC
from itertools import islice
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, expr, lit, when

from beatwatch.jobs import publisher
from beatwatch.jobs.monitor import Monitor
from beatwatch.session import overriding
from beatwatch.sources import files, wire
from beatwatch.sources.fallback import NoSourceError
from beatwatch.sources.stores import replace_table
from beatwatch.sources.topics import FolderTopic
from tests.builders import centres, messages, read_rows, report, reports
from tests.plain import group_rows

ADDED_FIELDS = {"source_id", "timestamp", "latitude", "longitude"}


@pytest.fixture
def topic(tmp_path):
    return FolderTopic(str(tmp_path / "topic"))


def read_published_payloads(spark, topic):
    payloads = [json.loads(row.payload) for row in topic.read(spark).collect()]
    return sorted(payloads, key=lambda body: body.get("Report Id", 0))


def test_batch_sizes_are_bounded_and_send_times_increase(runner, tables):
    published_rows = runner.rows("publish_paced_feed", tables)
    report_rows = read_rows(tables, "incident_reports")
    columns = ("report_id", "city", "crime_description", "weapon_used")
    counts = [
        Counter(tuple(map(row.get, columns)) for row in rows)
        for rows in (published_rows, report_rows)
    ]
    assert counts[0] == counts[1]

    batches = dict(sorted(group_rows(published_rows, "batch_no").items()))
    assert list(batches) == list(range(1, len(batches) + 1))
    assert max(map(len, batches.values())) <= math.ceil(len(report_rows) / 4)
    send_times = [
        ts for rows in batches.values() for ts in {row["sent_time"] for row in rows}
    ]
    assert send_times == sorted(set(send_times))


def test_crash_between_publish_and_commit_creates_no_duplicates(
    spark, topic, tmp_path, monkeypatch
):
    monkeypatch.setattr(publisher, "PAUSE_SECONDS", (0, 0))
    reports_df = reports(spark, map(report, range(5))).coalesce(1)
    create_marker = files.create_marker

    def crash_on_second_commit(session, path):
        if path.endswith("sent/2"):
            raise KeyboardInterrupt
        create_marker(session, path)

    def run_publisher(source_df):
        job = publisher.ThrottledPublisher(
            spark, str(tmp_path / "progress"), topic, batch_size=2
        )
        return job.run(source_df, centres(spark))

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "create_marker", crash_on_second_commit)
        run_publisher(reports_df)
    assert len(read_published_payloads(spark, topic)) == 4
    assert (run_publisher(reports_df.limit(0)), run_publisher(reports_df)) == (2, 0)
    assert [
        body["Report Id"] for body in read_published_payloads(spark, topic)
    ] == list(range(5))


def test_batch_sizes_are_independent_of_input_partitioning(
    spark, topic, tmp_path, monkeypatch
):
    monkeypatch.setattr(publisher, "PAUSE_SECONDS", (0, 0))
    reports_df = spark.range(21, numPartitions=3).select(
        col("id").alias("report_id"),
        lit("Alder").alias("city"),
        lit(None).cast("timestamp_ntz").alias("date_reported"),
    )
    for max_batches in (2, None):
        job = publisher.ThrottledPublisher(
            spark, str(tmp_path / "progress"), topic, batch_size=5
        )
        list(islice(job.batches(reports_df, centres(spark)), max_batches))
    batch_sizes = topic.read_labelled(spark).groupBy("label").count().collect()
    assert [size for _, size in sorted(batch_sizes)] == [5, 5, 5, 5, 1]
    assert [
        body["Report Id"] for body in read_published_payloads(spark, topic)
    ] == list(range(21))


def test_batch_is_timestamped_after_full_throttle_delay(
    spark, topic, tmp_path, monkeypatch
):
    monkeypatch.setattr(publisher, "PAUSE_SECONDS", (2, 2))
    job = publisher.ThrottledPublisher(
        spark, str(tmp_path / "progress"), topic, batch_size=1
    )
    batches = job.batches(reports(spark, map(report, range(2))), centres(spark))
    first_sent_at, _ = [time.time() for _ in batches]
    latest_log_time = max(row.log_time for row in topic.read(spark).collect())
    assert latest_log_time.replace(tzinfo=UTC).timestamp() >= first_sent_at + 2


def test_publish_duration_reduces_throttle_delay_but_not_below_minimum(
    spark, tmp_path, monkeypatch
):
    durations = []
    publish_durations = iter([0.5, 10, 0.25])
    fake_clock = SimpleNamespace(
        monotonic=lambda: sum(durations), sleep=durations.append
    )
    slow_topic = SimpleNamespace(
        publish=lambda *_: durations.append(next(publish_durations))
    )
    monkeypatch.setattr(publisher, "time", fake_clock)
    monkeypatch.setattr(publisher, "random", SimpleNamespace(uniform=max))
    job = publisher.ThrottledPublisher(spark, str(tmp_path), slow_topic, batch_size=1)
    job.run(reports(spark, map(report, range(3))), centres(spark))
    assert durations == [0.5, 2.5, 10, 1, 0.25]


def test_resumes_from_stored_file_level_batch_plan(spark, topic, tmp_path):
    progress_dir = tmp_path / "progress"
    reports_df = reports(spark, map(report, range(3)))
    reports_df.write.parquet(str(progress_dir / "queue"))
    queued_files = [
        f"queue/{file.name}" for file in progress_dir.glob("queue/*.parquet")
    ]
    plan_df = spark.range(1).select(
        lit(queued_files).alias("files"), col("id").alias("batch_no")
    )
    replace_table(plan_df, str(progress_dir / "plan"))
    publisher.ThrottledPublisher(spark, str(progress_dir), topic).run(
        reports_df.limit(0), centres(spark)
    )
    assert [
        body["Report Id"] for body in read_published_payloads(spark, topic)
    ] == list(range(3))


def test_monitor_restart_does_not_republish(spark, topic, tmp_path):
    for _ in range(2):
        monitor = Monitor(spark, topic, str(tmp_path))
        monitor.run(reports(spark, [report(1)] * 4), centres(spark), live=False)
    (city_counts,) = monitor.reconcile(topic.read(spark)).collect()
    assert (city_counts.published, city_counts.counted) == (4, 4)


def test_publish_reads_only_latest_topic_batch(spark, topic, tmp_path):
    for size in (3, 2):
        topic.publish(messages(spark, [b"{}"] * size).coalesce(1))
    # Corrupt the first batch so that publishing fails if it is read.
    (first_batch_file,) = tmp_path.glob("topic/batch-000000000-*/*.parquet")
    content = first_batch_file.read_bytes()
    first_batch_file.write_bytes(bytes(len(content)))
    for size in (0, 1):
        topic.publish(messages(spark, [b"{}"] * size).coalesce(1))
    first_batch_file.write_bytes(content)
    assert sorted(row.log_offset for row in topic.read(spark).collect()) == list(
        range(6)
    )


def publish_files(spark, topic, base_dir, contents, **options):
    (base_dir / "in").mkdir()
    for name, text in contents.items():
        (base_dir / "in" / name).write_bytes(text.encode())
    centres_df = centres(spark, Alder=(10, 20))
    publisher.publish_csv_files(
        str(base_dir / "in"), centres_df, topic, str(base_dir / "job"), **options
    )
    return spark.read.parquet(str(base_dir / "job" / "rejected" / "rows")).collect()


def test_columns_are_resolved_by_header_and_unknown_columns_pass_through(
    spark, topic, tmp_path
):
    contents = {
        "a b%.csv": '\ufeffCity,Report Id,"No. `1`, a",city\r\nAlder,1,NA, x \r\n\r\nElm,2,y\r\n',
        "b.csv": 'Report Id,timestamp,Remarks,Date Reported\n3,t,"a\n""b""",2025-03-03 12:00:00\n'
        "x,,,\n4,,,,surplus\n",
        "c.csv": "Make,Model\nold,new\n",
        "empty.csv": "",
    }
    rejected = publish_files(spark, topic, tmp_path, contents)
    first, second = payloads = read_published_payloads(spark, topic)
    assert all(body.keys() >= ADDED_FIELDS for body in payloads)
    assert (
        first["latitude"] == pytest.approx(10, abs=0.05) and second["timestamp"] != "t"
    )
    assert [
        {name: body[name] for name in body.keys() - ADDED_FIELDS} for body in payloads
    ] == [
        {"Report Id": 1, "City": "Alder", "city": " x "},
        {"Report Id": 3, "timestamp.1": "t", "Remarks": 'a\n"b"'}
        | dict.fromkeys(["Date Reported", "original_date"], "2025-03-03 12:00:00"),
    ]
    first_fields = sorted(row.rejected_text.strip().split(",")[0] for row in rejected)
    assert first_fields == ["4", "Elm", "old", "x"]


def test_single_batch_is_published_by_parallel_tasks(spark, topic, tmp_path):
    lines = ["Report Id,Case Ref", *(f"{i},C-{i}" for i in range(20_000))]
    with overriding(spark, {"spark.sql.files.minPartitionNum": "4"}):
        publish_files(spark, topic, tmp_path, {"a.csv": "\n".join(lines)})
    partition_counts = (
        topic.read_labelled(spark).groupBy("label", "log_partition").count().collect()
    )
    assert len({row.label for row in partition_counts}) == 1
    assert [row["count"] for row in partition_counts] == [5_000] * 4


@pytest.mark.parametrize(
    ("extras", "ending"),
    [
        ("NULL", "}"),
        ("map()", "}"),
        ("map('b', NULL)", "}"),
        ("""map('', '$1}', 'b', NULL, '"', '{}')""", r',"":"$1}","\"":"{}"}'),
    ],
)
def test_extra_fields_are_appended_without_repeated_serialization(
    spark, capsys, extras, ending
):
    payload = expr("to_json(named_struct('a', named_struct('}', id)))")
    fields = when(col("id") == 0, expr(extras).cast("map<string, string>"))
    merged_df = spark.range(1).select(wire.with_fields(payload, fields).alias("text"))
    assert merged_df.first().text == '{"a":{"}":0}' + ending
    merged_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("named_struct(a,") == plan.count("map_filter(") == 1


def test_single_line_mode_rejects_only_record_with_unclosed_quote(
    spark, topic, tmp_path
):
    contents = {"a.csv": 'Report Id,City,Remarks\n1,"Al\n2,Elm,\n'}
    assert len(publish_files(spark, topic, tmp_path, contents, multi_line=False)) == 1
    assert [body["City"] for body in read_published_payloads(spark, topic)] == ["Elm"]


def test_raises_without_publishing_when_all_records_are_rejected(
    spark, topic, tmp_path
):
    with pytest.raises(NoSourceError, match="all 2 records"):
        publish_files(spark, topic, tmp_path, {"a.csv": "Report Id,City\n1\nx,Elm\n"})
    with pytest.raises(NoSourceError):
        publisher.open_reports(spark, str(tmp_path / "missing"), str(tmp_path / "in"))
    assert not (tmp_path / "topic").exists()
