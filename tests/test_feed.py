"""Test that publishing preserves stored data and samples sources and coordinates uniformly."""

import json
import logging
import math
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from beatwatch.functions.geo import DEFAULT_CENTRE
from beatwatch.jobs import publisher
from beatwatch.operators.feed import FEED_SOURCES
from beatwatch.operators.reports import sample_with_replacement
from beatwatch.plans.feed import LOAD_REPORT_CSV_SQL
from beatwatch.sources.fallback import NoSourceError
from beatwatch.sources.tables import read_reports
from beatwatch.sources.topics import FolderTopic, KafkaTopic, open_topic
from tests.builders import (
    CSV_HEADER,
    time_at,
    centres,
    messages,
    read_rows,
    report,
    reports,
)
from tests.compare import assert_same_rows, run_sql, sorted_rows

REPORT_FIELDS = {
    "Report Id": "report_id",
    "City": "city",
    "Crime Description": "crime_description",
    "Weapon Used": "weapon_used",
}


def to_json_value(value):
    if isinstance(value, datetime):
        return value.isoformat(" ", "seconds")
    return None if isinstance(value, float) and not math.isfinite(value) else value


def count_by_fields(rows, fields):
    return Counter(
        tuple(to_json_value(row.get(field)) for field in fields) for row in rows
    )


def parse_strict_json(text):
    assert "\n" not in text
    return json.loads(
        text, parse_constant=lambda token: pytest.fail(f"{token} is not JSON")
    )


def assert_uniform_distribution(samples, categories):
    counts = Counter(samples)
    expected = counts.total() / len(categories)
    stddev = math.sqrt(expected * (1 - 1 / len(categories)))
    assert counts.keys() <= set(categories)
    assert all(
        abs(counts[category] - expected) <= 5 * stddev for category in categories
    )


def test_publishing_preserves_all_report_columns(runner, tables):
    published = runner.rows("publish_incident_feed", tables)
    payloads = [parse_strict_json(row["payload"]) for row in published]
    fields = REPORT_FIELDS | {
        "Date Reported": "date_reported",
        "original_date": "date_reported",
        "Date of Occurrence": "date_of_occurrence",
        "Remarks": "remarks",
    }
    assert count_by_fields(payloads, fields) == count_by_fields(
        read_rows(tables, "incident_reports"), fields.values()
    )
    for row, payload in zip(published, payloads):
        assert datetime.strptime(row["sent_time"], "%Y-%m-%d %H:%M:%S")
        assert payload["timestamp"] == row["sent_time"]
        assert all(
            payload[column] == row[column]
            for column in ("source_id", "latitude", "longitude")
        )
        assert all(
            payload.get(field) == row[column] for field, column in REPORT_FIELDS.items()
        )


@pytest.mark.parametrize(
    "query",
    ["publish_incident_feed", "publish_paced_feed", "publish_feed_from_csv_fallback"],
)
def test_sources_and_coordinates_are_sampled_uniformly_and_independently(
    runner, tables, query
):
    published = runner.rows(query, tables)
    centre_by_city = {
        c["city"]: (c["latitude"], c["longitude"])
        for c in read_rows(tables, "city_centres")
    }

    def bin_offsets(axis, column):
        offsets = [
            row[column] - centre_by_city.get(row["city"], DEFAULT_CENTRE)[axis]
            for row in published
        ]
        return [math.floor((offset + 0.05) * 100) for offset in offsets]

    lat_bins = bin_offsets(0, "latitude")
    lon_bins = bin_offsets(1, "longitude")
    assert_uniform_distribution([row["source_id"] for row in published], FEED_SOURCES)
    assert_uniform_distribution(lat_bins, range(10))
    assert_uniform_distribution(lon_bins, range(10))
    assert_uniform_distribution(
        [y // 2 * 5 + x // 2 for y, x in zip(lat_bins, lon_bins)], range(25)
    )


def test_csv_fallback_publishes_all_exported_records(runner, tables):
    published = runner.rows("publish_feed_from_csv_fallback", tables)
    records = run_sql(LOAD_REPORT_CSV_SQL, tables).to_pylist()
    columns = list(REPORT_FIELDS.values())
    assert {row["served_by"] for row in published} == {"csv"}
    assert count_by_fields(published, [*columns, "original_date"]) == count_by_fields(
        records, [*columns, "date_reported"]
    )


def test_republished_events_decode_to_original_values(runner, tables):
    passthrough_columns = ("source_id", "original_date", "latitude", "longitude")
    fields = (
        REPORT_FIELDS
        | {"timestamp": "event_time"}
        | dict(zip(passthrough_columns, passthrough_columns))
    )
    expected = {}
    for row in read_rows(tables, "incident_events"):
        values = {field: to_json_value(row[column]) for field, column in fields.items()}
        non_null_values = {
            field: value for field, value in values.items() if value is not None
        }
        expected[row["event_id"]] = (row["received_at"], non_null_values)
    published = runner.rows("republish_archived_events", tables)
    assert len(published) == len(expected)
    assert {
        r["event_id"]: (r["send_at"], parse_strict_json(r["payload"]))
        for r in published
    } == expected


def test_sources_are_tried_in_order(spark, tmp_path, caplog):
    primary_path = tmp_path / "primary"
    export_path = tmp_path / "export.csv"
    with pytest.raises(NoSourceError):
        publisher.open_reports(spark, str(primary_path), str(export_path))

    # Simulate a corrupt primary source with a text file that has a .parquet extension.
    export_path.write_text(f"{CSV_HEADER}\n1,,,Elm,,,\n")
    primary_path.mkdir()
    (primary_path / "part.parquet").write_text("cut off")
    caplog.clear()
    with caplog.at_level(logging.WARNING):
        served_by, reports_df = publisher.open_reports(
            spark, str(primary_path), str(export_path)
        )
    assert (served_by, reports_df.first().city) == ("csv", "Elm")
    assert "source primary cannot be read" in caplog.text

    reports(spark, [report(1)]).write.parquet(str(tmp_path / "restored"))
    served_by, reports_df = publisher.open_reports(
        spark, str(tmp_path / "restored"), str(export_path)
    )
    assert (served_by, reports_df.first().city) == ("primary", "Alder")


def test_folder_topic_assigns_unique_offsets_per_partition(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    duplicates_df = reports(spark, [report(1)] * 20)
    for seed in (1, 2):
        publisher.publish_reports(
            duplicates_df, centres(spark, Alder=(10, 20)), topic, seed=seed
        )
    log = topic.read(spark).collect()
    assert len({(row.log_partition, row.log_offset) for row in log}) == len(log) == 40
    assert len({json.loads(row.payload)["latitude"] for row in log}) == 40


def test_failed_publish_commits_no_messages(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    failing_expr = when(col("log_offset") < 19, "{}").otherwise(
        raise_error(lit("stopped"))
    )
    with pytest.raises(Exception, match="stopped"):
        topic.publish(
            messages(spark, [b""] * 20)
            .repartition(4)
            .withColumn("payload", failing_expr)
        )
    assert topic.read(spark).isEmpty()


def test_open_topic_parses_uris():
    assert open_topic("s3a://bucket/feed") == FolderTopic("s3a://bucket/feed")
    assert open_topic("kafka://") == KafkaTopic(
        "localhost:9092", "crime_reports", "latest"
    )
    topic = open_topic(
        "kafka://a.example:1,b.example:2/feed?start=earliest&kafka.client.id=map"
    )
    common_options = {
        "kafka.bootstrap.servers": "a.example:1,b.example:2",
        "kafka.client.id": "map",
    }
    assert topic.writer_options() == common_options | {"topic": "feed"}
    expected_reader_options = common_options | {
        "subscribe": "feed",
        "startingOffsets": "earliest",
    }
    assert expected_reader_options.items() <= topic.reader_options().items()


def test_kafka_records_have_no_key_and_round_trip_to_log_rows(spark):
    records_df = KafkaTopic.to_records(
        spark.sql("""SELECT '{"City": "É"}' AS payload""")
    )
    assert records_df.dtypes == [("value", "binary")]
    metadata_exprs = [
        "3 AS partition",
        "7L AS offset",
        "TIMESTAMP '2025-03-03 12:00:00Z' AS timestamp",
    ]
    received_df = KafkaTopic.from_records(
        records_df.selectExpr("value", *metadata_exprs)
    )
    assert received_df.dtypes == messages(spark, []).dtypes
    assert sorted_rows(received_df) == [(3, 7, time_at(), '{"City": "É"}'.encode())]


def test_sample_preserves_report_values_and_city_distribution(runner, tables):
    sampled_rows = runner.rows("sample_reports", tables)
    source_rows = read_rows(tables, "incident_reports")
    columns = [*REPORT_FIELDS.values(), "date_reported"]
    assert sorted(row["draw_no"] for row in sampled_rows) == list(range(1, 1001))
    assert (
        count_by_fields(sampled_rows, columns).keys()
        <= count_by_fields(source_rows, columns).keys()
    )
    sample_counts = count_by_fields(sampled_rows, ["city"])
    for city, count in count_by_fields(source_rows, ["city"]).items():
        fraction = count / len(source_rows)
        assert abs(sample_counts[city] - 1000 * fraction) <= 3 + 5 * math.sqrt(
            1000 * fraction * (1 - fraction)
        )


def test_sample_is_independent_of_partitioning(spark, runner, awkward_tables):
    reports_df = read_reports(spark, awkward_tables).drop(
        "date_of_occurrence", "remarks"
    )
    sample_df = sample_with_replacement(reports_df.repartition(5), 1000)
    assert_same_rows(sample_df, runner.table("sample_reports", awkward_tables))


def test_duplicate_rows_are_sampled_in_proportion_to_frequency(spark):
    reports_df = reports(spark, [report(1)] * 3 + [{"report_id": 2}])
    sample_counts = Counter(
        row.report_id for row in sample_with_replacement(reports_df, 2000).collect()
    )
    assert sample_counts.total() == 2000
    assert sample_counts[1] == pytest.approx(1500, abs=100)
