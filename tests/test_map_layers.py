"""Validate sampled and approximate map layers against their definitions."""

import json
import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from beatwatch.operators.heat import sample_markers
from beatwatch.operators.screen_clusters import screen_clusters
from beatwatch.sources.tables import read_events
from tests.builders import make_event, events
from tests.compare import assert_same_rows
from tests.plain import group_rows, heat_cell, read_geolocated_events


def project_to_pixel(row: dict, zoom: int) -> complex:
    phi = math.radians(row["latitude"])
    mercator_y = (1 - math.asinh(math.tan(phi)) / math.pi) / 2
    return complex((row["longitude"] + 180) / 360, mercator_y) * 256 * 2**zoom


def test_kernel_density_is_within_error_bound(runner, tables):
    expected, neighbour_counts = Counter(), Counter()
    for row in read_geolocated_events(tables, max_latitude=85):
        pixel = project_to_pixel(row, 10)
        left, top = (
            8 * math.floor(coord / 8) - 16 for coord in (pixel.real, pixel.imag)
        )
        for point in [
            (x, y) for x in range(left, left + 40, 8) for y in range(top, top + 40, 8)
        ]:
            distance = abs(complex(*point) - pixel)
            expected[point] += max(1 - (distance / 15) ** 2, 0) ** 2
            neighbour_counts[point] += distance <= 16

    rows = runner.rows("kernel_density_surface", tables)
    actual = Counter({(row["pixel_x"], row["pixel_y"]): row["heat"] for row in rows})
    assert len(actual) == len(rows) and min(actual.values()) > 0
    assert all(
        abs(actual[point] - expected[point]) <= 0.02 * neighbour_counts[point]
        for point in expected | actual
    )
    assert actual.total() == pytest.approx(expected.total(), rel=0.01)


def test_marker_sampling_is_unbiased_and_capped_at_ten_per_cell(runner, tables):
    events_by_cell = group_rows(read_geolocated_events(tables), heat_cell)
    samples_by_cell = group_rows(
        runner.rows("thin_map_markers", tables), "cell_y", "cell_x"
    )
    assert samples_by_cell.keys() == events_by_cell.keys()
    relative_ranks = []
    for cell, markers in samples_by_cell.items():
        ids = sorted(row["event_id"] for row in events_by_cell[cell])
        assert sorted(row["pick_no"] for row in markers) == list(
            range(1, min(10, len(ids)) + 1)
        )
        assert len({row["event_id"] for row in markers}) == len(markers)
        assert sum(row["weight"] for row in markers) == pytest.approx(len(ids))
        relative_ranks += [
            (ids.index(row["event_id"]) + 0.5) / len(ids) for row in markers
        ]
    assert sum(relative_ranks) / len(relative_ranks) == pytest.approx(
        0.5, abs=2 / math.sqrt(len(relative_ranks))
    )


def test_marker_sampling_is_independent_of_partitioning(spark, runner, awkward_tables):
    resampled_df = sample_markers(read_events(spark, awkward_tables).repartition(5))
    assert_same_rows(resampled_df, runner.table("thin_map_markers", awkward_tables))


def test_geojson_features_match_markers_and_tiles(runner, tables):
    markers = {row["event_id"]: row for row in runner.rows("marker_popups", tables)}
    for row in runner.rows("export_marker_geojson", tables):
        feature = json.loads(row["feature"])
        marker = markers.pop(feature["properties"]["event_id"])
        position = [marker["longitude"], marker["latitude"]]
        tile = project_to_pixel(marker, 5) / 256
        assert feature["type"] == "Feature"
        assert feature["geometry"] == {"type": "Point", "coordinates": position}
        assert all(
            feature["properties"][name] == marker[name] for name in ("tooltip", "popup")
        )
        assert (row["tile_x"], row["tile_y"]) == (
            min(int(tile.real), 31),
            int(tile.imag),
        )
    assert all(abs(marker["latitude"]) > 85 for marker in markers.values())


def contains_point(hull: list[dict], point: dict) -> bool:
    """Return whether a counter-clockwise convex hull contains the point, within rounding error."""
    origin = complex(point["longitude"], point["latitude"])
    vertices = [
        complex(vertex["longitude"], vertex["latitude"]) - origin for vertex in hull
    ]
    if len(vertices) < 3:
        return (
            abs(vertices[0]) + abs(vertices[-1])
            <= abs(vertices[0] - vertices[-1]) + 1e-9
        )
    return all(
        (a.conjugate() * b).imag >= -1e-12
        for a, b in pairwise([*vertices, vertices[0]])
    )


def test_screen_clusters_are_nested_and_cover_all_markers_at_every_zoom(runner, tables):
    markers = {
        row["event_id"]: row for row in read_geolocated_events(tables, max_latitude=85)
    }
    clusters_by_zoom = group_rows(runner.rows("screen_marker_clusters", tables), "zoom")
    assert sorted(clusters_by_zoom) == list(range(5, 19))
    assert sum(cluster["marker_count"] for cluster in clusters_by_zoom[18]) == len(
        markers
    )

    for zoom in range(5, 18):
        children_by_parent = group_rows(clusters_by_zoom[zoom + 1], "parent_id")
        assert sorted(children_by_parent) == sorted(
            cluster["cluster_id"] for cluster in clusters_by_zoom[zoom]
        )
        for cluster in clusters_by_zoom[zoom]:
            children, anchor = (
                children_by_parent[cluster["cluster_id"]],
                markers[cluster["cluster_id"]],
            )
            assert cluster["marker_count"] == sum(
                child["marker_count"] for child in children
            )
            for child in children:
                assert (
                    abs(
                        project_to_pixel(markers[child["cluster_id"]], zoom)
                        - project_to_pixel(anchor, zoom)
                    )
                    < 80.001
                )
                assert all(
                    contains_point(cluster["outline"], vertex)
                    for vertex in child["outline"]
                )


def test_screen_clusters_respect_minimum_separation(runner, tables):
    markers = {row["event_id"]: row for row in read_geolocated_events(tables)}
    grid_index = defaultdict(list)
    for cluster in runner.rows("screen_marker_clusters", tables):
        zoom = cluster["zoom"]
        pixel = project_to_pixel(markers[cluster["cluster_id"]], zoom)
        x, y = pixel.real // 80, pixel.imag // 80
        neighbour_cells = [
            (zoom, x + dx, y + dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)
        ]
        assert all(
            abs(pixel - other) > 79.999
            for key in neighbour_cells
            for other in grid_index.get(key, ())
        )
        grid_index[zoom, x, y].append(pixel)


def test_screen_clusters_are_independent_of_tile_partitioning(spark):
    rng = random.Random(5)
    rows = [
        make_event(event_id, latitude=rng.gauss(0, 0.01), longitude=rng.gauss(0, 0.01))
        for event_id in range(3000)
    ]

    def compute_clusters(tile_squares):
        clusters_df = screen_clusters(
            events(spark, rows), min_zoom=12, tile_squares=tile_squares
        )
        return clusters_df.select(
            "zoom", "cluster_id", "parent_id", "marker_count", "centre_latitude"
        )

    assert_same_rows(compute_clusters(16), compute_clusters(4096))
