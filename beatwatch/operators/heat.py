"""Heatmap layers and marker tiles.

Each layer first aggregates events into cells. Smoothing and rollups then explode cells rather
than events, so the row count is bounded by the map size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    when,
    xxhash64,
)

from beatwatch.functions import geo
from beatwatch.functions.draws import DEFAULT_SEED
from beatwatch.functions.incidents import is_armed
from beatwatch.functions.sums import sum_where
from beatwatch.operators.ranking import top_per_group
from beatwatch.scratch import materialize

# The map's initial zoom level and heatmap kernel radius.
INITIAL_ZOOM = 5
HEAT_RADIUS_PIXELS = 15

STREET_ZOOM = 14


def heat_points(events: DataFrame, *keys: str) -> DataFrame:
    """Select the coordinates and ``keys`` of every geolocated event."""
    return events.filter(geo.has_valid_coordinates()).select(
        "latitude", "longitude", *keys
    )


def cell_counts(
    events: DataFrame,
    *keys: Column | str,
    cells_per_degree: int = geo.HEAT_CELLS_PER_DEGREE,
) -> DataFrame:
    """Count total and armed events by ``keys`` and occupied cell. Supports batch and streaming."""
    return (
        events.filter(geo.has_valid_coordinates())
        .groupBy(*keys, *geo.grid_cell(cells_per_degree))
        .agg(count("*").alias("event_count"), count_if(is_armed()).alias("armed_count"))
    )


def heat_grid(events: DataFrame) -> DataFrame:
    """Return cell counts with ``intensity``, each cell's count divided by the maximum count."""
    cells = materialize(cell_counts(events))
    max_count = cells.agg(F.max("event_count")).scalar()
    return cells.withColumn("intensity", col("event_count") / max_count)


def smoothed_grid(events: DataFrame) -> DataFrame:
    """Smooth cell counts with a 3x3 kernel, weighted 4 (centre), 2 (edges) and 1 (corners)."""
    weight = (2 - F.abs("dy")) * (2 - F.abs("dx"))
    return (
        cell_counts(events)
        .select("*", geo.explode_neighbour_offsets())
        .groupBy(*geo.neighbour_cell())
        .agg(
            sum_where(weight == 4, "event_count").alias("event_count"),
            F.sum(weight * col("event_count")).alias("heat"),
        )
    )


def density_surface(
    events: DataFrame,
    zoom: int = 10,
    radius: int = HEAT_RADIUS_PIXELS,
    spacing: int = 8,
) -> DataFrame:
    """Compute quartic kernel density at every ``spacing``-th pixel within ``radius`` of an event.

    Events in the same pixel are approximated by their centroid. This cancels the first-order error
    and leaves at most 2 / radius**2 per event, which is below 0.01 for the default radius.
    """
    map_size = geo.TILE_PIXELS * 2**zoom
    pixels = (
        events.filter(geo.is_on_web_map())
        .select(
            geo.mercator_x(map_size).alias("x"), geo.mercator_y(map_size).alias("y")
        )
        .groupBy(floor("x"), floor("y"))
        .agg(avg("x").alias("x"), avg("y").alias("y"), count("*").alias("events"))
    )

    def explode_grid_coordinates(axis: str) -> Column:
        first = ceil((col(axis) - radius) / spacing)
        last = greatest(first, floor((col(axis) + radius) / spacing))
        bounds = [(index * spacing).cast("int") for index in (first, last)]
        return explode(sequence(*bounds, lit(spacing)))

    dx = col("pixel_x") - col("x")
    dy = col("pixel_y") - col("y")
    kernel_base = 1 - (dx * dx + dy * dy) / radius**2
    return (
        pixels.withColumn("pixel_x", explode_grid_coordinates("x"))
        .withColumn("pixel_y", explode_grid_coordinates("y"))
        .filter(kernel_base > 0)
        .groupBy("pixel_x", "pixel_y")
        .agg(F.sum(col("events") * kernel_base * kernel_base).alias("heat"))
    )


def tile_pyramid(
    events: DataFrame, min_zoom: int = INITIAL_ZOOM, max_zoom: int = STREET_ZOOM
) -> DataFrame:
    """Build one cluster per occupied Web Mercator tile and zoom level, with its count and centroid.

    If the input has an ``event_id`` column, single-event tiles report it as ``sole_event_id``.
    """
    has_ids = "event_id" in events.columns
    max_zoom_tiles = (
        events.filter(geo.is_on_web_map())
        .groupBy(*geo.map_tile(max_zoom))
        .agg(
            count("*").alias("markers"),
            F.sum("latitude").alias("latitudes"),
            F.sum("longitude").alias("longitudes"),
            F.min("event_id" if has_ids else lit(0)).alias("event_id"),
        )
    )
    marker_count = F.sum("markers")
    pyramid = (
        max_zoom_tiles.withColumn(
            "zoom", explode(sequence(lit(min_zoom), lit(max_zoom)))
        )
        .groupBy(
            "zoom",
            expr(f"shiftright(tile_x, {max_zoom} - zoom)").alias("tile_x"),
            expr(f"shiftright(tile_y, {max_zoom} - zoom)").alias("tile_y"),
        )
        .agg(
            marker_count.alias("marker_count"),
            (F.sum("latitudes") / marker_count).alias("centre_latitude"),
            (F.sum("longitudes") / marker_count).alias("centre_longitude"),
            when(marker_count == 1, F.min("event_id")).alias("sole_event_id"),
        )
    )
    return pyramid if has_ids else pyramid.drop("sole_event_id")


def sample_markers(
    events: DataFrame, max_per_cell: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Uniformly sample up to ``max_per_cell`` markers per cell, weighted by inverse sample rate."""
    geolocated = events.filter(geo.has_valid_coordinates()).select(
        *geo.grid_cell(geo.HEAT_CELLS_PER_DEGREE), "event_id", "latitude", "longitude"
    )
    hash_order = [xxhash64(lit(seed), "event_id"), "event_id"]
    cell_totals = geolocated.groupBy(*geo.CELL_COLUMNS).agg(
        count("*").alias("cell_events")
    )
    weight = col("cell_events") / least("cell_events", lit(max_per_cell))
    return (
        top_per_group(geolocated, geo.CELL_COLUMNS, hash_order, max_per_cell, "pick_no")
        .join(cell_totals, list(geo.CELL_COLUMNS))
        .select(
            *geo.CELL_COLUMNS,
            "pick_no",
            "event_id",
            "latitude",
            "longitude",
            "cell_events",
        )
        .withColumn("weight", weight)
    )
