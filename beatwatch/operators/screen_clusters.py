"""Hierarchical clustering of web map markers by screen distance across zoom levels.

At each lower zoom level, some clusters become anchors and the rest merge into the nearest anchor
within the cluster radius. Anchors are more than one radius apart, and nearby markers can merge
across grid boundaries.

Anchors are selected greedily, square by square, in four-colour chequerboard order. Squares of the
same colour cannot affect each other, so each selection depends only on squares a few steps away.
A tile padded with a margin of that width therefore gives the same result as a single global pass,
and tiles can be processed independently. The minimum anchor spacing bounds each tile's size.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    floor,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from beatwatch.functions import geo
from beatwatch.operators.heat import INITIAL_ZOOM
from beatwatch.operators.joins import union_by_name
from beatwatch.scratch import materialize

CLUSTER_RADIUS_PIXELS = 80
CLOSEST_ZOOM = 18

# Tiles are measured in grid squares, each one radius wide at the stage's lowest zoom level.
TILE_SQUARES = 64
_MARGIN_SQUARES = 10
_ZOOMS_PER_STAGE = 4
_ROWS_PER_TASK = 20_000

_STAGE_SCHEMA = """
    zoom int, cluster_id bigint, parent_id bigint, x double, y double, marker_count bigint,
    latitudes double, longitudes double, outline array<struct<latitude: double, longitude: double>>
"""


class _Stage(NamedTuple):
    """Parameters for merging clusters from ``from_zoom`` down to ``to_zoom``."""

    from_zoom: int
    to_zoom: int
    radius: int
    tile_squares: int

    def squares_across(self, zoom: int) -> float:
        return geo.TILE_PIXELS * 2**zoom / self.radius


def screen_clusters(
    events: DataFrame,
    min_zoom: int = INITIAL_ZOOM,
    max_zoom: int = CLOSEST_ZOOM,
    radius: int = CLUSTER_RADIUS_PIXELS,
    tile_squares: int = TILE_SQUARES,
) -> DataFrame:
    """Return the clusters at each zoom level with parent, marker count, centre and convex hull.

    ``cluster_id`` is the id of an event in the cluster; ``parent_id`` identifies its cluster one
    zoom level lower. ``outline`` runs counter-clockwise and encloses all markers in the cluster.
    """
    clusters = materialize(_merge_overlapping_markers(events, max_zoom, radius))
    from_zoom = max_zoom + 1
    zoom_span = _ZOOMS_PER_STAGE - 1
    completed_levels = []
    while from_zoom > min_zoom:
        stage = _Stage(
            from_zoom, max(from_zoom - zoom_span, min_zoom), radius, tile_squares
        )
        stage_output = materialize(_run_stage(clusters, stage))
        completed_levels.append(
            stage_output.filter(col("zoom").between(stage.to_zoom + 1, max_zoom))
        )
        clusters = stage_output.filter(col("zoom") == stage.to_zoom)
        from_zoom = stage.to_zoom
        zoom_span = _ZOOMS_PER_STAGE
    return union_by_name(*completed_levels, clusters).select(
        "zoom",
        "cluster_id",
        "parent_id",
        "marker_count",
        (col("latitudes") / col("marker_count")).alias("centre_latitude"),
        (col("longitudes") / col("marker_count")).alias("centre_longitude"),
        "outline",
    )


def _merge_overlapping_markers(events: DataFrame, zoom: int, radius: int) -> DataFrame:
    """Merge markers that overlap even at the highest zoom into one cluster per quarter-radius cell."""
    cells_across = 4 * geo.TILE_PIXELS * 2**zoom / radius
    corners = [
        struct(
            lat_agg("latitude").alias("latitude"),
            lon_agg("longitude").alias("longitude"),
        )
        for lat_agg in (F.min, F.max)
        for lon_agg in (F.min, F.max)
    ]
    return (
        events.filter(geo.is_on_web_map())
        .withColumns({"x": geo.mercator_x(1), "y": geo.mercator_y(1)})
        .groupBy(
            *[floor(col(axis) * cells_across).alias(f"speck_{axis}") for axis in "xy"]
        )
        .agg(
            F.min("event_id").alias("cluster_id"),
            *[min_by(axis, "event_id").alias(axis) for axis in "xy"],
            count("*").alias("marker_count"),
            F.sum("latitude").alias("latitudes"),
            F.sum("longitude").alias("longitudes"),
            array_distinct(array(*corners)).alias("outline"),
        )
        .drop("speck_x", "speck_y")
    )


def _run_stage(clusters: DataFrame, stage: _Stage) -> DataFrame:
    """Replicate each cluster to every tile whose padded bounds contain it, then merge per tile."""

    def tile_index(axis: str, offset: int = 0) -> Column:
        square = floor(col(axis) * stage.squares_across(stage.to_zoom))
        return floor((square + offset) / stage.tile_squares)

    def merge_batch(tiles: pa.Table) -> pa.Table:
        return _merge_tiles(tiles, stage)

    # Most tiles are nearly empty, so process them in batches.
    num_batches = clusters.count() // _ROWS_PER_TASK + 1
    for axis in "xy":
        tile_indices = sequence(
            tile_index(axis, -_MARGIN_SQUARES), tile_index(axis, _MARGIN_SQUARES)
        )
        clusters = clusters.withColumn(f"tile_{axis}", explode(tile_indices))
    is_owning_tile = (col("tile_x") == tile_index("x")) & (
        col("tile_y") == tile_index("y")
    )
    return (
        clusters.withColumns(
            {"is_own": is_owning_tile, "tile": col("tile_y") * 2**32 + col("tile_x")}
        )
        .withColumn("bundle", pmod(xxhash64("tile"), lit(num_batches)))
        .groupBy("bundle")
        .applyInArrow(merge_batch, _STAGE_SCHEMA)
    )


def _merge_tiles(tiles: pa.Table, stage: _Stage) -> pa.Table:
    """Return the clusters anchored inside the given tiles, for all zoom levels of a stage."""
    anchor_columns = ("cluster_id", "x", "y")
    sum_columns = ("marker_count", "latitudes", "longitudes")
    clusters = {
        name: tiles[name].to_numpy()
        for name in (*anchor_columns, *sum_columns, "tile", "is_own")
    }
    outlines = tiles["outline"].combine_chunks()
    outlines = outlines.cast(pa.list_(outlines.type.value_type))

    def build_level_table(zoom: int, parent_ids) -> pa.Table:
        columns = {name: clusters[name] for name in (*anchor_columns, *sum_columns)}
        zooms = np.full(len(outlines), zoom, np.int32)
        table = pa.table(
            {"zoom": zooms, "parent_id": parent_ids, "outline": outlines, **columns}
        )
        return table.filter(clusters["is_own"])

    level_tables = []
    for zoom in range(stage.from_zoom, stage.to_zoom, -1):
        anchor_indices = _nearest_anchors(clusters, stage.squares_across(zoom - 1))
        level_tables.append(
            build_level_table(zoom, clusters["cluster_id"][anchor_indices])
        )
        unique_anchors, parent_indices = np.unique(anchor_indices, return_inverse=True)
        sums = {
            name: np.bincount(parent_indices, clusters[name]).astype(
                clusters[name].dtype
            )
            for name in sum_columns
        }
        clusters = {
            name: values[unique_anchors] for name, values in clusters.items()
        } | sums
        outlines = _merge_convex_hulls(outlines, parent_indices)
    return pa.concat_tables(
        [
            *level_tables,
            build_level_table(stage.to_zoom, pa.nulls(len(outlines), pa.int64())),
        ]
    )


def _nearest_anchors(
    clusters: dict[str, np.ndarray], squares_across: float
) -> np.ndarray:
    """Return each cluster's anchor index. Within a square, larger clusters become anchors first."""
    x = clusters["x"] * squares_across
    y = clusters["y"] * squares_across
    column = np.floor(x).astype(np.int64)
    row = np.floor(y).astype(np.int64)
    _, first, tile = np.unique(clusters["tile"], return_index=True, return_inverse=True)
    square = (
        (tile << 40) + ((row - row[first][tile]) << 20) + (column - column[first][tile])
    )
    order = np.lexsort((clusters["cluster_id"], -clusters["marker_count"], square))
    x = x[order]
    y = y[order]
    square = square[order]
    colour = (row % 2 * 2 + column % 2)[order]

    anchor = np.arange(len(x))
    min_distance = np.full(len(x), np.inf)
    for current_colour in range(4):
        while len(
            candidates := np.flatnonzero(
                (colour == current_colour) & (min_distance > 1)
            )
        ):
            new_anchors = candidates[
                np.unique(square[candidates], return_index=True)[1]
            ]
            for offset in [(dy << 20) + dx for dy in (-1, 0, 1) for dx in (-1, 0, 1)]:
                start = np.searchsorted(square, square[new_anchors] + offset)
                size = (
                    np.searchsorted(square, square[new_anchors] + offset, "right")
                    - start
                )
                centre = np.repeat(new_anchors, size)
                member = np.repeat(start + size - np.cumsum(size), size) + np.arange(
                    len(centre)
                )
                distance = np.hypot(x[member] - x[centre], y[member] - y[centre])
                closer = distance < min_distance[member]
                anchor[member[closer]], min_distance[member[closer]] = (
                    centre[closer],
                    distance[closer],
                )
    return order[anchor][np.argsort(order)]


def _merge_convex_hulls(
    outlines: pa.ListArray, parent_indices: np.ndarray
) -> pa.ListArray:
    """Merge outlines into one convex hull per parent with a vectorized monotone chain algorithm."""
    vertices = outlines.flatten()
    hull_ids = np.repeat(parent_indices, outlines.value_lengths())
    x = vertices.field("longitude").to_numpy()
    y = vertices.field("latitude").to_numpy()
    order = np.lexsort((y, x, hull_ids))
    differs = [
        np.diff(values[order], prepend=np.nan) != 0 for values in (hull_ids, x, y)
    ]
    order = order[np.any(differs, axis=0)]

    def build_half_hull(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        while True:
            a, b, c = points[:-2], points[1:-1], points[2:]
            is_inner = hull_ids[a] == hull_ids[c]
            cross_product = (x[b] - x[a]) * (y[c] - y[a]) - (y[b] - y[a]) * (
                x[c] - x[a]
            )
            non_convex = np.flatnonzero(is_inner & (cross_product <= 0))
            if not len(non_convex):
                return points, b[is_inner]
            points = np.delete(points, non_convex + 1)

    ring = np.concatenate([build_half_hull(order)[0], build_half_hull(order[::-1])[1]])
    ring = ring[np.argsort(hull_ids[ring], kind="stable")]
    offsets = np.concatenate([[0], np.cumsum(np.bincount(hull_ids[ring]))]).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, vertices.take(ring), type=outlines.type)
