"""Tests comparing sketch-based estimates with exact results."""

import math
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, timestamp_add

from beatwatch.operators import sketches
from beatwatch.plans.sql_terms import HEADER_METRICS, MESSAGES
from tests.builders import read_rows
from tests.compare import assert_same_rows, run_sql
from tests.plain import get_source_family, group_rows


def approx_source_count(exact_count: int):
    return pytest.approx(exact_count, rel=0.05, abs=2)


def test_unique_sources_per_week_and_over_all_time(runner, tables):
    def get_city_week(row):
        day = row["received_at"].date()
        return row["city"], day - timedelta(day.weekday())

    events_with_source = [
        row
        for row in read_rows(tables, "incident_events")
        if row["source_id"] is not None
    ]
    events_by_period = group_rows(events_with_source, get_city_week) | group_rows(
        events_with_source, lambda row: (row["city"], None)
    )
    actual = group_rows(
        runner.rows("approx_unique_sources", tables), "city", "week_start"
    )
    assert actual.keys() == events_by_period.keys()
    for period, (row,) in actual.items():
        assert row["event_count"] == len(events_by_period[period])
        assert row["unique_sources"] == approx_source_count(
            len(group_rows(events_by_period[period], "source_id"))
        )


def test_high_cardinality_sketch_stays_small_and_ignores_duplicates(spark):
    received_at = timestamp_add(
        "DAY", col("id") % 3, lit("2025-03-03").cast("timestamp_ntz")
    )
    source_id = (col("id") % 100_000).cast("string")
    events_df = spark.range(300_000).select(lit("Alder"), received_at, source_id)
    events_df = events_df.toDF("city", "received_at", "source_id")
    daily_sketches = sketches.daily_source_sketches(events_df)
    assert daily_sketches.agg(F.max(length("sources"))).first()[0] < 17_000

    baseline_df = sketches.merge_source_sketches(daily_sketches).select(
        "unique_sources"
    )
    sketches_with_duplicates = sketches.daily_source_sketches(
        events_df.union(events_df).repartition(3)
    )
    assert baseline_df.first()[0] == approx_source_count(100_000)
    assert_same_rows(
        sketches.merge_source_sketches(sketches_with_duplicates).select(
            "unique_sources"
        ),
        baseline_df,
    )


def test_running_header_matches_exact_metrics(runner, tables):
    exact = run_sql(
        f"WITH {MESSAGES} SELECT {HEADER_METRICS} FROM objects", tables
    ).to_pylist()[0]
    expected = exact | {"unique_sources": approx_source_count(exact["unique_sources"])}
    assert runner.rows("running_header_stream", tables) == [expected]


def test_lag_quantile_rank_error_is_within_half_a_percentile(runner, tables):
    timestamped_events = [
        row for row in read_rows(tables, "incident_events") if row["event_time"]
    ]
    daily_events = group_rows(
        timestamped_events,
        lambda row: (get_source_family(row), row["received_at"].date()),
    )
    actual = group_rows(
        runner.rows("approx_arrival_lag_quantiles", tables), "family", "received_date"
    )
    assert actual.keys() == daily_events.keys()
    for key, (row,) in actual.items():
        lags = sorted(
            (event["received_at"] - event["event_time"]).total_seconds()
            for event in daily_events[key]
        )
        assert row["event_count"] == len(lags)
        for name, quantile in sketches.LAG_QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.005) * len(lags)), 1)
            assert (
                row[name]
                in lags[min_rank - 1 : math.ceil((quantile + 0.005) * len(lags))]
            )


def test_heavy_hitters_match_exact_counts(runner, tables):
    counts = Counter(row["source_id"] for row in read_rows(tables, "incident_events"))
    del counts[None]
    total = counts.total()
    actual = [
        tuple(row.values()) for row in runner.rows("heavy_hitter_sources", tables)
    ]
    expected = [
        (source, count, total)
        for source, count in counts.items()
        if count * 2000 >= total
    ]
    assert sorted(actual) == sorted(expected)
