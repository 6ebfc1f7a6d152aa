"""Compare spatiotemporal neighbour search with brute force, with and without skew handling."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from beatwatch.operators.proximity import (
    Reach,
    boxes,
    chains_within,
    counts_within,
    crowds,
    grains,
    least_within,
    other_within,
    sums_within,
)
from beatwatch.plans import hotspots
from tests.builders import NOON, make_event, events
from tests.compare import assert_same_rows, run_sql

SYMMETRIC_REACH = Reach(200, 600, 600)
FORWARD_REACH = Reach(200, 0, 600)


def generate_points() -> list[dict]:
    """Generate coincident, dense, sparse, antimeridian and polar points.

    Timestamps are whole minutes, so some pairs fall exactly on the time window boundaries.
    """
    rng = random.Random(3)

    def sample_points(size, latitude, longitude, lat_spread, lon_spread, max_minutes):
        for _ in range(size):
            yield {
                "seconds": 60 * rng.randint(0, max_minutes),
                "latitude": latitude + rng.uniform(-lat_spread, lat_spread),
                "longitude": (longitude + rng.uniform(-lon_spread, lon_spread) + 180)
                % 360
                - 180,
            }

    samples = [
        *sample_points(300, 10, 20, 0, 0, 0),
        *sample_points(300, 10, 20, 0.0005, 0.0005, 25),
        *sample_points(300, 10, 20, 0.01, 0.01, 60),
        *sample_points(40, -16.8, 180, 0.002, 0.002, 60),
        *sample_points(40, 89.999, 0, 0.001, 180, 60),
    ]
    return [
        make_event(event_id, **point)
        for event_id, point in enumerate(rng.sample(samples, 980))
    ]


POINTS = generate_points()


def brute_force_adjacency_matrix(reach: Reach) -> np.ndarray:
    lat, lon = (
        np.radians([row[axis] for row in POINTS]) for axis in ("latitude", "longitude")
    )
    seconds = np.array([(row["event_time"] - NOON).total_seconds() for row in POINTS])
    haversine = np.sin((lat - lat[:, None]) / 2) ** 2
    haversine += (
        np.cos(lat) * np.cos(lat[:, None]) * np.sin((lon - lon[:, None]) / 2) ** 2
    )
    time_deltas = seconds - seconds[:, None]
    in_window = (time_deltas >= -reach.seconds_before) & (
        time_deltas <= reach.seconds_after
    )
    return in_window & (2 * 6_371_000 * np.arcsin(np.sqrt(haversine)) <= reach.metres)


@pytest.fixture(params=["boxes fit a task", "boxes are split"])
def points(request, spark, monkeypatch):
    if request.param == "boxes are split":
        monkeypatch.setattr(boxes, "BOX_ROWS", 30)
        monkeypatch.setattr(crowds, "SECTION_BITS", 3)
        monkeypatch.setattr("beatwatch.operators.proximity.reach.BOX_REACHES", 4)
    return events(spark, POINTS).repartition(3)


def test_neighbour_sums_match_brute_force(points):
    weighted_df = points.withColumns(
        {"one": lit(1).cast("bigint"), "ids": col("event_id")}
    )
    actual_df = sums_within(
        weighted_df, SYMMETRIC_REACH, ["one", "ids"], ["event_id"]
    ).orderBy("event_id")
    neighbours = map(np.flatnonzero, brute_force_adjacency_matrix(SYMMETRIC_REACH))
    assert actual_df.collect() == [
        (i, len(ids), ids.sum()) for i, ids in enumerate(neighbours)
    ]


def test_capped_neighbour_counts_match_brute_force(points):
    adjacency = brute_force_adjacency_matrix(SYMMETRIC_REACH)
    actual = sorted(counts_within(points, SYMMETRIC_REACH, 5, ["event_id"]).collect())
    assert [row[:2] for row in actual] == list(
        enumerate(np.minimum(adjacency.sum(axis=1), 5))
    )
    neighbours = {row.event_id: sorted(row.nearby) for row in actual if row.nearby}
    assert neighbours and neighbours == {
        i: list(np.flatnonzero(adjacency[i])) for i in neighbours
    }


@pytest.mark.parametrize("rare_one_in", [3, 150])
def test_detects_neighbours_of_different_kind(points, rare_one_in):
    kinds = np.arange(len(POINTS)) % rare_one_in == 0
    expected = (
        brute_force_adjacency_matrix(SYMMETRIC_REACH) & (kinds != kinds[:, None])
    ).any(axis=1)
    kind = (col("event_id") % rare_one_in == 0).cast("bigint")
    actual_df = other_within(
        points.withColumn("kind", kind), SYMMETRIC_REACH, "kind", ["event_id"]
    )
    assert sorted(actual_df.collect()) == list(enumerate(expected))


def test_neighbour_minimum_matches_brute_force(points):
    values_df = points.withColumn(
        "first", when(col("event_id") % 3 == 0, col("event_id"))
    )
    expected = {
        probe: min(
            (target for target in np.flatnonzero(is_neighbour) if target % 3 == 0),
            default=None,
        )
        for probe, is_neighbour in enumerate(
            brute_force_adjacency_matrix(FORWARD_REACH)
        )
        if probe % 3
    }
    assert (
        dict(least_within(values_df, FORWARD_REACH, "first", ["event_id"]).collect())
        == expected
    )


def test_connected_components_match_brute_force(points):
    adjacency = brute_force_adjacency_matrix(SYMMETRIC_REACH)
    labels = np.arange(len(POINTS))
    previous = None
    while not np.array_equal(labels, previous):
        previous = labels
        labels = np.where(adjacency, labels, len(POINTS)).min(axis=1)
    assert dict(chains_within(points, SYMMETRIC_REACH, "event_id").collect()) == dict(
        enumerate(labels)
    )


def test_density_clusters_are_unchanged_when_boxes_are_split(
    spark, monkeypatch, awkward_tables
):
    monkeypatch.setattr(boxes, "BOX_ROWS", 20)
    assert_same_rows(
        hotspots.incident_density_clusters(spark, awkward_tables),
        run_sql(hotspots.INCIDENT_DENSITY_CLUSTERS_SQL, awkward_tables),
    )


def test_skewed_box_with_one_coarse_component_needs_no_comparisons(spark, monkeypatch):
    monkeypatch.setattr(boxes, "BOX_ROWS", 100)
    collinear_events = [
        make_event(i, i % 400, latitude=10 + i * 4e-6) for i in range(1000)
    ]
    points_df = events(spark, collinear_events).withColumn("root", col("event_id"))
    _, skewed_df = boxes.split_by_skew(
        boxes.replicate_to_boxes(points_df, SYMMETRIC_REACH, ["event_id", "root"])
    )
    labelled_df = grains.with_coarse_components(skewed_df, SYMMETRIC_REACH)
    splits_df, _ = crowds.split(
        labelled_df, SYMMETRIC_REACH, ["event_id"], {"root": F.min}, label="root"
    )
    assert splits_df.isEmpty()


def test_connected_components_require_symmetric_reach(spark):
    with pytest.raises(ValueError, match="same reach"):
        chains_within(events(spark, []), FORWARD_REACH, "event_id")
