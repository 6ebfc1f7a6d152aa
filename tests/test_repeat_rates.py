"""Tests for repeat rates on synthetic events in skewed and non-skewed blocks."""

import math
import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, when

from beatwatch.operators import joins
from beatwatch.operators.hotspots import repeat_rates
from tests.builders import time_at, make_event, events
from tests.shuffles import measure_shuffle_writes

HOUR = timedelta(hours=1)
WEEK = timedelta(days=7)
TICK = timedelta(microseconds=1)


@pytest.fixture(params=[joins.CROWDED_ROWS, 50, 0])
def any_crowding(request, monkeypatch):
    """Vary the skew threshold so that no block, only the largest, or every block is skewed."""
    monkeypatch.setattr(joins, "CROWDED_ROWS", request.param)


def test_events_in_non_skewed_blocks_are_shuffled_once(spark):
    rows = [make_event(i, i * 600, latitude=i % 20) for i in range(4000)]
    shuffle_records, _ = measure_shuffle_writes(
        spark, lambda: repeat_rates(events(spark, rows))
    )
    assert shuffle_records < 1.2 * len(rows)


def test_skew_detection_flags_hot_keys_with_few_false_positives(spark):
    row_id = col("id")
    key = when(row_id % 5 == 0, -1).when(row_id % 5 > 1, row_id)
    df = spark.range(100_000).withColumn("key", key)
    skewed_key_counts = dict(
        df.filter(joins.is_skewed_key(df, ["key"])).groupBy("key").count().collect()
    )
    assert (skewed_key_counts.pop(-1), skewed_key_counts.pop(None)) == (20_000, 20_000)
    assert len(skewed_key_counts) < 50


def test_repeat_window_is_one_hour_to_one_week_inclusive(spark, any_crowding):
    gaps = {"A": HOUR - TICK, "B": HOUR, "C": WEEK, "D": WEEK + TICK}
    rows = [
        make_event(0, crime_description=crime, event_time=time)
        for crime, gap in gaps.items()
        for start in (time_at(1234), time_at(1234, days=-30_000))
        for time in (start, start + gap)
    ]
    assert sorted(repeat_rates(events(spark, rows)).collect()) == [
        ("A", 4, 0, 0.0),
        ("B", 4, 2, 0.5),
        ("C", 4, 2, 0.5),
        ("D", 4, 0, 0.0),
    ]


def test_counts_duplicates_and_excludes_incomplete_events(spark, any_crowding):
    incomplete_rows = [
        make_event(1, -7200, event_time=None),
        make_event(2, -7200, crime_description=None),
        make_event(3, -7200, latitude=None),
        make_event(4, -7200, latitude=math.nan),
        make_event(5, -7200, longitude=math.inf),
    ]
    valid_rows = [
        make_event(6),
        make_event(7, 7200, crime_description=" theft "),
        make_event(8, crime_description=""),
    ]
    rates_df = repeat_rates(events(spark, incomplete_rows + 2 * valid_rows))
    assert sorted(rates_df.collect()) == [("", 2, 0, 0.0), ("THEFT", 4, 2, 0.5)]
    assert repeat_rates(events(spark, incomplete_rows)).collect() == []
    assert repeat_rates(events(spark, [])).collect() == []


def test_repeat_rates_match_brute_force(spark, any_crowding):
    rng = random.Random(6)
    incidents = [
        (
            rng.choice([0, rng.randrange(40)]),
            time_at(days=rng.randrange(0, 900, 7), minutes=rng.randrange(0, 180, 20)),
        )
        for _ in range(600)
    ]
    rows = [
        make_event(i, latitude=block, event_time=time)
        for i, (block, time) in enumerate(incidents)
    ]
    repeat_count = sum(
        any(
            block == other_block and HOUR <= time - other_time <= WEEK
            for other_block, other_time in incidents
        )
        for block, time in incidents
    )
    assert repeat_rates(events(spark, rows)).collect() == [
        ("THEFT", 600, repeat_count, repeat_count / 600)
    ]
