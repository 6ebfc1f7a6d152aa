"""City gazetteer lookups: coordinate validation, fuzzy name matching and nearest-centre search.

The gazetteer is joined without a hint. Spark broadcasts it if its file size is below the broadcast
threshold and shuffles it otherwise.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    count,
    explode,
    floor,
    length,
    levenshtein,
    lit,
    sequence,
    sqrt,
    struct,
    substr,
    transform,
    when,
)

from beatwatch.functions import geo
from beatwatch.functions.clock import floor_div
from beatwatch.functions.text import normalize_text
from beatwatch.operators.joins import materialize_lookup
from beatwatch.scratch import materialize

# The nearest-centre index prunes candidates per region of 64x64 cells, then per cell.
_CELL_DEGREES = 0.25
_REGION_CELLS = 64


def with_centre(df: DataFrame, centres: DataFrame, how: str = "left") -> DataFrame:
    """Add ``centre_latitude`` and ``centre_longitude`` by joining on the exact city name."""
    renames = {"latitude": "centre_latitude", "longitude": "centre_longitude"}
    return df.join(centres.withColumnsRenamed(renames), "city", how)


def count_position_errors(events: DataFrame, centres: DataFrame) -> DataFrame:
    """Count events per city and coordinate status: near the city centre, or the type of error."""
    latitude = col("latitude")
    longitude = col("longitude")
    centre = col("centre_latitude"), col("centre_longitude")
    is_missing = (
        latitude.isNull() | longitude.isNull() | latitude.isNaN() | longitude.isNaN()
    )
    status = (
        when(is_missing, "missing")
        .when(~geo.has_valid_coordinates(), "out_of_range")
        .when(geo.is_near_centre(*centre), "in_city")
        .when(geo.is_near_centre(*reversed(centre)), "swapped")
        .when(geo.is_near_centre(*geo.DEFAULT_CENTRE), "default_centre")
        .otherwise("elsewhere")
    )
    city_total = F.sum("event_count").over(Window.partitionBy("city"))
    return (
        with_centre(events, centres)
        .groupBy("city", status.alias("status"))
        .agg(count("*").alias("event_count"))
        .withColumn("city_share", col("event_count") / city_total)
    )


def fuzzy_match_unlisted_cities(
    events: DataFrame, centres: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return each unlisted city name with its closest gazetteer match within ``max_edits``.

    Each gazetteer name is split into ``max_edits + 1`` segments. By the pigeonhole principle, a
    match contains at least one segment unchanged and at a nearby offset. Segments serve as
    blocking keys, so edit distance is only computed for names that share one.
    """
    unlisted = materialize(
        events.filter(col("city").isNotNull())
        .groupBy("city")
        .agg(count("*").alias("event_count"))
        .join(centres, "city", "anti")
    )
    num_segments = max_edits + 1
    segment_indices = explode(sequence(lit(0), lit(max_edits)))
    shifts = explode(sequence(lit(-max_edits), lit(max_edits)))
    start = floor_div(col("length") * col("piece_no"), num_segments)
    width = floor_div(col("length") * (col("piece_no") + 1), num_segments) - start

    listed_segments = (
        centres.select(
            col("city").alias("suggested_city"),
            normalize_text(col("city")).alias("listed"),
        )
        .withColumn("length", length("listed"))
        .withColumn("piece_no", segment_indices)
        .withColumn("piece", substr("listed", start + 1, width))
    )
    unlisted_segments = (
        unlisted.select(
            "city", normalize_text(col("city")).alias("typed"), shifts.alias("growth")
        )
        .withColumn("length", length("typed") + col("growth"))
        .withColumn("piece_no", segment_indices)
        .withColumn("shift", shifts)
        .filter(F.abs("shift") + F.abs(col("shift") + col("growth")) <= max_edits)
        .withColumn("piece", substr("typed", start + col("shift") + 1, width))
    )
    suggestions = (
        unlisted_segments.join(listed_segments, ["length", "piece_no", "piece"])
        .withColumn("edit_distance", levenshtein("typed", "listed"))
        .filter(col("edit_distance") <= max_edits)
        .groupBy("city")
        .agg(F.min(struct("edit_distance", "suggested_city")).alias("best"))
    )
    return unlisted.join(suggestions, "city", "left").select(
        "city", "event_count", "best.suggested_city", "best.edit_distance"
    )


def with_nearest_centre(events: DataFrame, centres: DataFrame) -> DataFrame:
    """Return geolocated events with ``nearest_city``, ``distance_m`` and an ``agrees`` flag.

    ``agrees`` is true when the nearest centre is that of the event's own city. A spatial index
    stores the few centres that can be nearest to some point in each occupied cell, however far
    away they are, so distances are only computed to those candidates.
    """
    geolocated = events.filter(geo.has_valid_coordinates()).withColumns(
        {
            "row": floor((col("latitude") + 90) / _CELL_DEGREES),
            "column": floor((col("longitude") + 180) / _CELL_DEGREES),
        }
    )
    index = _build_candidate_index(
        materialize(geolocated.select("row", "column").distinct()), centres
    )

    def with_distance(site: Column) -> Column:
        distance = geo.haversine_distance_m(site["latitude"], site["longitude"])
        return struct(distance.alias("distance_m"), site.alias("site"))

    nearest_site = col("nearest.site")
    matches_city = (nearest_site["latitude"] == col("centre_latitude")) & (
        nearest_site["longitude"] == col("centre_longitude")
    )
    return (
        with_centre(
            geolocated.join(materialize_lookup(index), ["row", "column"]), centres
        )
        .withColumn("nearest", array_min(transform("candidates", with_distance)))
        .select(
            *events.columns,
            nearest_site["city"].alias("nearest_city"),
            "nearest.distance_m",
            matches_city.alias("agrees"),
        )
    )


def _build_candidate_index(cells: DataFrame, centres: DataFrame) -> DataFrame:
    """Build the array of nearest-centre ``candidates`` for each cell in ``cells``."""
    region_keys = ["region_row", "region_column"]
    region_degrees = _CELL_DEGREES * _REGION_CELLS
    cells = cells.withColumns(
        {
            f"region_{axis}": floor_div(col(axis), _REGION_CELLS)
            for axis in ("row", "column")
        }
    )

    def explode_regions(degrees: int) -> Column:
        return explode(
            sequence(lit(0), lit(int(degrees // region_degrees)).cast("bigint"))
        )

    sites = (
        centres.groupBy("latitude", "longitude")
        .agg(F.min("city").alias("city"))
        .withColumns(geo.to_cartesian(col("latitude"), col("longitude")))
        .withColumn("region_row", explode_regions(180))
        .withColumn("region_column", explode_regions(360))
        .join(cells.select(*region_keys).distinct(), region_keys, "semi")
    )
    region_sites = _prune_dominated_sites(sites, *region_keys, region_degrees)
    cell_sites = _prune_dominated_sites(
        cells.join(region_sites, region_keys), "row", "column", _CELL_DEGREES
    )
    return cell_sites.groupBy("row", "column").agg(
        collect_list(struct("city", "latitude", "longitude")).alias("candidates")
    )


def _prune_dominated_sites(
    sites: DataFrame, row_key: str, column_key: str, cell_degrees: float
) -> DataFrame:
    """Drop sites that are farther from every point in a cell than the site nearest its midpoint.

    A site is dominated when the midpoint is more than the cell's radius from the great-circle
    bisector of the two sites. ``cell_degrees`` is an upper bound on that radius.
    """
    midpoint = geo.to_cartesian(
        (col(row_key) + 0.5) * cell_degrees - 90,
        (col(column_key) + 0.5) * cell_degrees - 180,
    )
    similarity = sum(midpoint[axis] * col(axis) for axis in midpoint)
    nearest_site = F.max(struct(similarity, *midpoint)).over(
        Window.partitionBy(row_key, column_key)
    )
    deltas = {axis: col("best")[axis] - col(axis) for axis in midpoint}
    margin = sum(midpoint[axis] * deltas[axis] for axis in midpoint)
    chord_length = sqrt(sum(delta * delta for delta in deltas.values()))
    return (
        sites.withColumn("best", nearest_site)
        .filter(margin <= chord_length * math.sin(math.radians(cell_degrees)) + 1e-12)
        .drop("best")
    )
