"""Tests for trends, outbreaks, repairs and rates on synthetic events with known results."""

import math
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, timestamp_add

from beatwatch.operators import happenings, hotspots, outbreaks, register, repairs
from beatwatch.operators.trends import archive_days
from tests.builders import NOON, time_at, centres, make_event, events, messages, payload
from tests.compare import sorted_rows

DAY = 86_400


def make_numbered_events(spark, *rows):
    return events(
        spark, [make_event(event_id, **row) for event_id, row in enumerate(rows)]
    )


def make_events_from_counts(spark, counts: np.ndarray):
    """Build events from an array of counts indexed by city, day, grid row and grid column."""
    indices = [
        np.repeat(index.ravel(), counts.ravel()) for index in np.indices(counts.shape)
    ]
    df = spark.createDataFrame(pa.table(indices, ["city", "day", "y", "x"]))
    timestamp = timestamp_add("DAY", "day", lit(NOON.isoformat()).cast("timestamp_ntz"))
    return df.select(
        col("city").cast("string"),
        timestamp.alias("event_time"),
        timestamp.alias("received_at"),
        (col("y") / 100 + 10.005).alias("latitude"),
        (col("x") / 100 + 20.005).alias("longitude"),
        lit("").alias("weapon_used"),
    )


def test_cell_trends_detect_monotonic_change_and_ignore_single_spike(spark):
    counts = np.zeros((1, 56, 1, 3), int)
    counts[0, ::7, 0] = np.transpose([range(1, 9), range(8, 0, -1), [2] * 7 + [90]])
    trends_df = outbreaks.cell_trends(
        make_events_from_counts(spark, counts), time_at(days=55).date()
    )
    monotonic_z_score = 27 / math.sqrt(8 * 7 * 21 / 18)
    assert [row[2:] for row in sorted_rows(trends_df)] == [
        (36, 28, pytest.approx(monotonic_z_score), "rising"),
        (36, -28, pytest.approx(-monotonic_z_score), "fading"),
        (104, 7, pytest.approx(6 / math.sqrt(21)), "steady"),
    ]


def test_cell_trends_have_expected_false_positive_rate(spark):
    counts = np.random.default_rng(1).poisson(2, (1, 56, 30, 30))
    trends = outbreaks.cell_trends(
        make_events_from_counts(spark, counts), time_at(days=55).date()
    ).collect()
    assert 0.015 < fmean(row.trend != "steady" for row in trends) < 0.065


def test_detects_injected_change_point_with_expected_false_positive_rate(spark):
    counts = np.random.default_rng(2).poisson(2, (1000, 56, 1, 1))
    counts[:2] = 0
    counts[0, :20], counts[0, 20:], counts[1, 30] = 2, 6, 1
    events_df = make_events_from_counts(spark, counts)
    change_points = {
        r.city: r
        for r in outbreaks.detect_change_points(
            events_df, archive_days(events_df)
        ).collect()
    }

    injected = change_points.pop("0")
    single_event = change_points.pop("1")
    log_likelihood_ratio = (
        40 * math.log(2) + 216 * math.log(6) - 256 * math.log(256 / 56)
    )
    assert injected[1:5] == (
        time_at(days=20).date(),
        2,
        6,
        pytest.approx(log_likelihood_ratio),
    )
    assert injected.significant and not single_event.significant
    assert 0.02 < fmean(row.significant for row in change_points.values()) < 0.065


def test_detects_injected_outbreak_with_expected_false_positive_rate(spark):
    counts = np.random.default_rng(3).poisson(0.3, (600, 28, 6, 6))
    counts[0] = 0
    counts[0, :, 0, 0], counts[0, -1, 5, 5] = 5, 20
    outbreaks_df = outbreaks.find_most_likely_outbreaks(
        make_events_from_counts(spark, counts), time_at(days=27).date()
    )
    outbreaks_by_city = {row.city: row for row in outbreaks_df.collect()}

    injected = outbreaks_by_city.pop("0")
    assert injected[1:6] == (1004, 2004, 1, 20, 20 * 25 / 160) and injected.significant
    assert 0.015 < fmean(row.significant for row in outbreaks_by_city.values()) < 0.07


def test_crime_concentration(spark):
    blocks = [0] * 5 + [1] * 3 + [2, 3, 4, 5]
    events_df = make_numbered_events(
        spark, *[{"latitude": 10.001 + block / 500} for block in blocks]
    )
    assert hotspots.compute_crime_concentration(events_df).first() == (
        "Alder",
        12,
        6,
        1,
        2,
        pytest.approx(26 / 72),
    )


def test_positions_are_repaired_or_flagged(spark):
    cases = {
        ("Alder", 10.01, 20.01): (10.01, 20.01, None, None),
        ("Alder", 20.01, 10.01): (10.01, 20.01, "swapped", None),
        ("Alder", -10.01, 20.01): (10.01, 20.01, "negated", None),
        ("Alder", 0.0, 0.0): (None, None, "cleared", None),
        ("Alder", 95.0, 20.0): (None, None, "cleared", None),
        ("Alder", None, None): (None, None, None, None),
        ("Alder", 11.0, 20.0): (11.0, 20.0, None, "elsewhere"),
        ("Aldr", 20.59, 78.96): (20.59, 78.96, None, "default_centre"),
        ("Alder", 78.93, 20.59): (20.59, 78.93, "swapped", "default_centre"),
        ("Nowhere", 78.93, 20.59): (20.59, 78.93, "swapped", None),
        ("Nowhere", -20.61, -78.97): (20.61, 78.97, "negated", None),
        ("Nowhere", 11.0, 20.0): (11.0, 20.0, None, None),
    }
    events_df = make_numbered_events(
        spark, *[dict(zip(("city", "latitude", "longitude"), case)) for case in cases]
    )
    repaired_df = repairs.repair_events(
        events_df, centres(spark, Alder=(10, 20))
    ).orderBy("event_id")
    positions_df = repaired_df.select(
        "latitude", "longitude", "position_repair", "position_fault"
    )
    assert positions_df.collect() == list(cases.values())


def test_repairs_city_names_and_timestamps_and_removes_duplicates(spark):
    duplicate = {"received_at": time_at(5)}
    malformed = {"city": " alder", "event_time": time_at(days=365)}
    events_df = make_numbered_events(spark, {}, duplicate, malformed)
    repaired_df = repairs.repair_events(events_df, centres(spark, Alder=(10, 20)))
    repaired_df = repaired_df.select(
        "city", "event_time", "copies", "city_repair", "time_repair"
    )
    assert sorted_rows(repaired_df) == [
        ("Alder", time_at(), 1, "respelled", "from_arrival"),
        ("Alder", time_at(), 2, None, None),
    ]


def test_corroboration_requires_different_source_type(spark):
    observations = [("CCTV_1", 0), ("SOS_1", 600), ("CCTV_1", 1201), ("CCTV_2", 1201)]
    events_df = make_numbered_events(
        spark,
        *[
            {"source_id": source, "seconds": seconds}
            for source, seconds in observations
        ],
    )
    assert sorted_rows(happenings.corroboration_rates(events_df)) == [
        ("CCTV_1", 2, 1, 0.5, pytest.approx(0.0945, abs=1e-4)),
        ("CCTV_2", 1, 0, 0, pytest.approx(0)),
        ("SOS_1", 1, 1, 1, pytest.approx(0.2065, abs=1e-4)),
    ]


def test_response_times(spark):
    delays = [30, 90, 600, 601, -1]
    calls = [{"source_id": "SOS", "seconds": day * DAY} for day in range(5)]
    responses = [
        {"source_id": "POLICE", "seconds": day * DAY + delays[day]} for day in range(5)
    ]
    stats_df = happenings.response_time_stats(
        make_numbered_events(spark, *calls, *responses)
    )
    assert stats_df.collect() == [("Alder", 5, 3, 0.6, 90, 600)]


def test_reconcile_sources_classifies_active_inactive_and_new_sources(spark):
    archived = [
        {"latitude": latitude} for latitude in (10.0, 10.2, -80.0, 10.1, math.nan)
    ]
    archived.append({"source_id": "", "latitude": None})
    registry_df = register.build_source_registry(make_numbered_events(spark, *archived))
    payloads = [payload(latitude=latitude) for latitude in (10.1, 10.11, "50")] + [
        payload(source_id="SOS")
    ]
    assert sorted_rows(
        register.reconcile_sources(registry_df, messages(spark, payloads))
    ) == [
        ("", "OTHER", "unheard", 1, 0, time_at(), None, None, 0),
        ("CCTV_1", "CCTV", "heard", 5, 3, time_at(2), 10.0, 20.005, 1),
        ("SOS", "SOS", "new", 0, 1, time_at(3), None, None, 0),
    ]
