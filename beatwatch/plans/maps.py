"""Queries that build map layers from the full event archive."""

from pyspark.sql import DataFrame, SparkSession

from beatwatch.jobs import archive
from beatwatch.operators import heat
from beatwatch.operators.screen_clusters import screen_clusters
from beatwatch.plans.sql_terms import ARMED_COUNT, HEAT_CELL, HAS_VALID_POSITION
from beatwatch.scratch import scratch_folder
from beatwatch.sources.tables import read_events


def heat_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per 0.01-degree grid cell.

    One row per non-empty cell, indexed by ``floor(coordinate * 100)``. ``intensity`` is the cell's
    count divided by the maximum cell count.
    """
    return heat.heat_grid(read_events(spark, data_dir))


HEAT_GRID_SQL = f"""
SELECT {HEAT_CELL}, count(*) AS event_count, {ARMED_COUNT} AS armed_count,
    count(*) / max(count(*)) OVER () AS intensity
FROM incident_events WHERE {HAS_VALID_POSITION} GROUP BY cell_y, cell_x
"""


def heat_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the heatmap grid with a weighted 3x3 kernel.

    One row per cell that is non-empty or adjacent to a non-empty cell. Each event adds 4 to the
    ``heat`` of its own cell, 2 to each edge neighbour and 1 to each diagonal neighbour.
    """
    return heat.smoothed_grid(read_events(spark, data_dir))


HEAT_SMOOTH_SQL = f"""
WITH cells AS (SELECT {HEAT_CELL} FROM incident_events WHERE {HAS_VALID_POSITION})
SELECT (cell_y + dy)::INT AS cell_y, (cell_x + dx)::INT AS cell_x,
    count(*) FILTER (dy = 0 AND dx = 0) AS event_count,
    sum([4, 2, 1][1 + abs(dy) + abs(dx)])::BIGINT AS heat
FROM cells, range(-1, 2) AS north(dy), range(-1, 2) AS east(dx) GROUP BY 1, 2
"""


def kernel_density_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate using the map's 15-pixel radius.

    One row per sample point (every eighth pixel at zoom 10) with an event within the radius. Each
    such event contributes a quartic kernel weight, with an error below 0.01.
    """
    return heat.density_surface(read_events(spark, data_dir))


def marker_cluster_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all markers into a tile pyramid, from the initial zoom level to street level.

    One row per zoom level (5 to 14) and non-empty Web Mercator tile, with its count and centroid.
    ``sole_event_id`` is set for single-marker tiles. The table is partitioned by zoom.
    """
    return archive.store_tile_pyramid(
        read_events(spark, data_dir), scratch_folder(spark, "tiles")
    )


MARKER_CLUSTER_PYRAMID_SQL = f"""
SELECT zoom::INT AS zoom,
    least(floor((longitude + 180) / 360 * 2 ** zoom), 2 ** zoom - 1)::INT AS tile_x,
    floor((1 - ln(tan(radians(latitude)) + 1 / cos(radians(latitude))) / pi()) / 2
        * 2 ** zoom)::INT AS tile_y,
    count(*) AS marker_count, avg(latitude) AS centre_latitude, avg(longitude) AS centre_longitude,
    if(count(*) = 1, min(event_id), NULL) AS sole_event_id
FROM incident_events, range(5, 15) AS zooms(zoom)
WHERE {HAS_VALID_POSITION} AND abs(latitude) <= 85 GROUP BY 1, 2, 3
"""


def export_marker_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the marker layer as GeoJSON files partitioned by tile, for a web map or GIS.

    One row per exported feature, with its tile at the initial zoom level. Feature properties are
    the event's id, icon, tooltip and popup.
    """
    return archive.export_markers(
        read_events(spark, data_dir), scratch_folder(spark, "markers")
    )


def screen_marker_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster markers hierarchically by pixel distance, with counts and outlines.

    One row per zoom level (5 to 18) and cluster. Each cluster merges the next higher zoom level's
    clusters within 80 pixels of its anchor event and uses that event's id. ``parent_id`` references
    the cluster one zoom level out, and ``outline`` is a convex polygon enclosing all its markers.
    """
    return screen_clusters(read_events(spark, data_dir))


def thin_map_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample up to ten markers per cell and assign sampling weights.

    One row per sampled event. The weights in a cell sum to its event count, and the sample is
    independent of the table's physical layout.
    """
    return heat.sample_markers(read_events(spark, data_dir))
