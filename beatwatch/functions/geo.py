"""Positions, grids, distances and map pixels. Rows carry ``latitude`` and ``longitude``."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    expr,
    floor,
    inline,
    least,
    lit,
    log,
    radians,
    sin,
    sqrt,
    tan,
)

EARTH_RADIUS_M = 6_371_000.0
METRES_PER_DEGREE = 111_195.0
TILE_PIXELS = 256

# Where reports of unlisted cities are placed, and how far the feed scatters around a centre.
DEFAULT_CENTRE = (20.5937, 78.9629)
JITTER_DEGREES = 0.05

# The scatter plus room for rounding, for testing whether a position obeys it.
NEAR_DEGREES = 0.050000001

# Cells per degree: a heat cell is about 1.1 km high, a block about 220 m.
HEAT_CELLS_PER_DEGREE = 100
BLOCK_CELLS_PER_DEGREE = 500
CELL_COLUMNS = ("cell_y", "cell_x")


def has_valid_coordinates(max_latitude: float = 90.0) -> Column:
    """Both coordinates are in range. NaN sorts above every number, so it fails like null."""
    return col("latitude").between(-max_latitude, max_latitude) & col(
        "longitude"
    ).between(-180.0, 180.0)


def is_on_web_map() -> Column:
    """The position lies on a Web-Mercator map, which leaves out the poles."""
    return has_valid_coordinates(85.0)


def is_near_centre(
    centre_latitude: Column | float, centre_longitude: Column | float
) -> Column:
    """The position lies in the square that the feed scatters around this centre."""
    return (F.abs(col("latitude") - centre_latitude) <= NEAR_DEGREES) & (
        F.abs(col("longitude") - centre_longitude) <= NEAR_DEGREES
    )


def grid_cell(cells_per_degree: int) -> list[Column]:
    """``cell_y`` and ``cell_x`` of a located row."""
    return [
        floor(col("latitude") * cells_per_degree).try_cast("int").alias("cell_y"),
        floor(col("longitude") * cells_per_degree).try_cast("int").alias("cell_x"),
    ]


def explode_neighbour_offsets() -> Column:
    """A generator of the nine ``(dy, dx)`` steps from a cell to itself and its neighbours."""
    steps = [
        f"named_struct('dy', {dy}, 'dx', {dx})"
        for dy in (-1, 0, 1)
        for dx in (-1, 0, 1)
    ]
    return inline(expr(f"array({', '.join(steps)})"))


def neighbour_cell() -> list[Column]:
    """``cell_y`` and ``cell_x`` after the row's ``(dy, dx)`` step."""
    return [
        (col("cell_y") + col("dy")).alias("cell_y"),
        (col("cell_x") + col("dx")).alias("cell_x"),
    ]


def haversine_distance_m(latitude: Column, longitude: Column) -> Column:
    """Haversine distance in metres from the row's position to the given one."""
    north = sin(radians(latitude - col("latitude")) / 2)
    east = sin(radians(longitude - col("longitude")) / 2)
    narrowing = cos(radians("latitude")) * cos(radians(latitude))
    haversine = F.pow(north, 2) + narrowing * F.pow(east, 2)
    return 2 * EARTH_RADIUS_M * asin(sqrt(least(haversine, lit(1.0))))


def to_cartesian(
    latitude: Column, longitude: Column, radius: float = 1.0
) -> dict[str, Column]:
    """Cartesian ``x``, ``y`` and ``z``, in which poles and the date line need no special case."""
    phi = radians(latitude)
    lam = radians(longitude)
    return {
        "x": radius * cos(phi) * cos(lam),
        "y": radius * cos(phi) * sin(lam),
        "z": radius * sin(phi),
    }


def mercator_x(map_size: int) -> Column:
    """Distance from the left edge of a Web-Mercator map that is ``map_size`` units wide."""
    return (col("longitude") + 180) / 360 * map_size


def mercator_y(map_size: int) -> Column:
    """Distance from the top edge of a Web-Mercator map that is ``map_size`` units high."""
    phi = radians("latitude")
    return (1 - log(tan(phi) + 1 / cos(phi)) / math.pi) / 2 * map_size


def map_tile(zoom: int) -> list[Column]:
    """``tile_x`` and ``tile_y`` of a row on the web map. The date line is in the last tile."""
    tiles = 2**zoom
    return [
        least(floor(mercator_x(tiles)), lit(tiles - 1)).cast("int").alias("tile_x"),
        floor(mercator_y(tiles)).cast("int").alias("tile_y"),
    ]
