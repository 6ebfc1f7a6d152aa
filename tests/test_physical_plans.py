"""Tests for the physical plan properties that queries rely on at scale."""

import re

import pytest

from beatwatch.plans.catalog import named_queries
from beatwatch.streaming.archive import ArchiveJob
from tests.builders import StreamInputDir, make_message, payload


@pytest.fixture
def plan_of(spark, sample_tables, capsys):
    def explain(name: str) -> str:
        named_queries()[name](spark, sample_tables).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("city_totals", {"city"}),
        ("archive_header_figures", {"source_id", "weapon_used"}),
        ("heat_smooth", {"latitude", "longitude"}),
        ("alert_threshold_sweep", {"event_time", "city"}),
    ],
)
def test_unused_columns_are_pruned(plan_of, name, columns):
    read_schemas = " ".join(re.findall(r"ReadSchema: (.*)", plan_of(name)))
    assert set(re.findall(r"(\w+):", read_schemas)) == columns


def test_position_filters_are_pushed_down(plan_of):
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(latitude,90", plan_of("heat_smooth")
    )


@pytest.mark.parametrize(
    "name",
    [
        "emerging_hotspots",
        "hotspot_trends",
        "city_outbreak_scan",
        "city_load_shifts",
        "forecast_city_load",
        "predict_next_week_hotspots",
    ],
)
def test_time_range_filters_are_pushed_down(plan_of, monkeypatch, name):
    monkeypatch.setattr("beatwatch.operators.outbreaks.materialize", lambda df: df)
    pushed_filters = " ".join(re.findall(r"PushedFilters: (.*)", plan_of(name)))
    assert (
        "GreaterThanOrEqual(event_time," in pushed_filters
        and "LessThan(event_time," in pushed_filters
    )


def test_old_partitions_of_streaming_archive_are_pruned(spark, tmp_path):
    messages = [
        make_message(i, payload(-86_400 * days))
        for i, days in enumerate([0] * 4 + [35])
    ]
    archive_dir = tmp_path / "incident_events.parquet"
    ArchiveJob(spark, str(archive_dir)).catch_up(
        StreamInputDir(spark, tmp_path / "in").send(messages)
    )
    hotspots_df = named_queries()["emerging_hotspots"](spark, str(tmp_path))
    # Corrupt the old partition so that the query fails if it is scanned.
    (old_file,) = archive_dir.rglob("event_date=2025-01-27/*.parquet")
    old_file.write_bytes(bytes(old_file.stat().st_size))
    assert [row.recent_count for row in hotspots_df.collect()] == [4]


@pytest.mark.parametrize(
    "name", ["armed_incidents", "marker_popups", "latest_incidents"]
)
def test_queries_without_grouping_do_not_shuffle(plan_of, name):
    assert not re.search(r"\bExchange\b", plan_of(name))


@pytest.mark.parametrize(
    "name", ["latest_incidents_per_city", "thin_map_markers", "alert_latency"]
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


@pytest.mark.parametrize(
    "name", ["incident_cube", "alert_threshold_sweep", "heat_smooth"]
)
def test_multiple_groupings_share_one_scan(plan_of, name):
    assert plan_of(name).count("ReadSchema") == 1
