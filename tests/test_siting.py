"""Tests for patrol post and response base locations, checked against all events in each city."""

import math
from operator import itemgetter

import numpy as np
import pytest

from beatwatch.models import siting
from beatwatch.sources.tables import read_centres, read_events
from tests.builders import centres, make_event, events, read_rows
from tests.compare import assert_same_rows
from tests.plain import group_rows, read_city_centres

COORDINATE_COLUMNS = ("latitude", "longitude")


def project_to_metres(rows: list[dict], centre: dict) -> np.ndarray:
    """Return positions as complex numbers: metres north (real) and east (imaginary) of `centre`."""
    north, east = (
        np.array([row[axis] - centre[axis] for row in rows])
        for axis in COORDINATE_COLUMNS
    )
    return 111_195 * (north + 1j * east * math.cos(math.radians(centre["latitude"])))


def group_positions_by_city(rows: list[dict], tables: str):
    """Yield (event positions, result rows, result positions) per known city with in-bounds events."""
    city_centres = read_city_centres(tables)

    def is_within_city_bounds(row):
        return row["city"] in city_centres and all(
            row[axis] is not None
            and abs(row[axis] - city_centres[row["city"]][axis]) <= 0.050000001
            for axis in COORDINATE_COLUMNS
        )

    events_by_city = group_rows(
        filter(is_within_city_bounds, read_rows(tables, "incident_events")), "city"
    )
    results_by_city = group_rows(rows, "city")
    assert results_by_city.keys() == events_by_city.keys()
    for city, results in results_by_city.items():
        yield project_to_metres(
            events_by_city[city], city_centres[city]
        ), results, project_to_metres(results, city_centres[city])


def test_each_post_is_at_the_centroid_of_its_events(runner, tables):
    rows = sorted(
        runner.rows("patrol_posts", tables), key=itemgetter(*COORDINATE_COLUMNS)
    )
    cluster_sse = baseline_sse = 0
    for points, posts, post_positions in group_positions_by_city(rows, tables):
        assert [post["post_no"] for post in posts] == list(
            range(1, min(5, len(set(points))) + 1)
        )
        distances = abs(points - post_positions[:, None])
        for i, post in enumerate(posts):
            assigned_points = points[distances.argmin(axis=0) == i]
            assert post["event_count"] == len(assigned_points) > 0
            assert abs(assigned_points.mean() - post_positions[i]) <= 50
        cluster_sse += np.square(distances.min(axis=0)).sum()
        baseline_sse += np.square(abs(points - points.mean())).sum()
    assert cluster_sse <= baseline_sse / 4


def test_nearly_identical_positions_get_separate_posts(spark):
    nearby_events = [make_event(i, latitude=10 + i % 3 * 1e-6) for i in range(9)]
    posts_df = siting.patrol_posts(
        events(spark, nearby_events), centres(spark, Alder=(10, 20))
    )
    assert dict(posts_df.select("post_no", "event_count").collect()) == {
        1: 3,
        2: 3,
        3: 3,
    }


def grid_search_min_mean_distance(points: np.ndarray) -> float:
    """Estimate the minimum mean distance to `points` with a coarse-to-fine grid search."""
    grid_offsets = np.add.outer(np.arange(-4, 5), 1j * np.arange(-4, 5)).ravel()
    best = 0j
    for iteration in range(16):
        candidates = best + grid_offsets * 1500 / 2**iteration
        mean_distances = abs(points - candidates[:, None]).mean(axis=1)
        best = candidates[mean_distances.argmin()]
    return mean_distances.min()


def test_response_base_is_near_optimal(runner, tables):
    for points, (base,), (base_position,) in group_positions_by_city(
        runner.rows("city_response_base", tables), tables
    ):
        assert base["event_count"] == len(points)
        assert base["centre_mean_m"] == pytest.approx(abs(points).mean(), abs=1e-5)
        assert base["base_mean_m"] == pytest.approx(
            abs(points - base_position).mean(), abs=1e-5
        )
        assert base["base_mean_m"] <= grid_search_min_mean_distance(points) * 1.005 + 1


def test_posts_are_independent_of_partitioning(spark, runner, awkward_tables):
    repartitioned_df = read_events(spark, awkward_tables).repartition(5)
    posts_df = siting.patrol_posts(
        repartitioned_df, read_centres(spark, awkward_tables)
    )
    assert_same_rows(posts_df, runner.table("patrol_posts", awkward_tables))


def test_mean_distance_lower_bound_holds_from_any_point():
    corners = np.array([0, 1000, 1000j, 1000 + 1000j])
    weights = np.ones(4)
    min_mean_distance = 500 * math.sqrt(2)
    assert siting.mean_distance_lower_bound(
        corners, weights, 500 + 500j
    ) == pytest.approx(min_mean_distance)
    for suboptimal_point in (0, 300 + 20j, -9000):
        assert (
            siting.mean_distance_lower_bound(corners, weights, suboptimal_point)
            < min_mean_distance
        )
