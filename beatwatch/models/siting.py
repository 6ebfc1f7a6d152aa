"""Facility location for patrol posts and a response base in each listed city.

Both use the same approach. Spark aggregates a city's events into a summary of bounded size, a
small NumPy routine solves the problem on that summary, and Spark validates the result against all
events. Cities that fail validation get another iteration. Distances are planar, in metres.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    atan2,
    col,
    collect_set,
    cos,
    count,
    desc,
    floor,
    get,
    hypot,
    log1p,
    min_by,
    radians,
    rint,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from beatwatch.functions import geo
from beatwatch.functions.draws import DEFAULT_SEED
from beatwatch.operators.gazetteer import with_centre
from beatwatch.operators.joins import materialize_lookup, union_by_name
from beatwatch.operators.ranking import top_per_group
from beatwatch.scratch import materialize

_MAX_ITERATIONS = 100

# Posts are fitted on grid cells of this size, at most 200,000 per city. A post may be up to
# POST_TOLERANCE_M from the centroid of its events, which is more than a cell's diagonal.
_CELL_SIZE_M = 25
POST_TOLERANCE_M = 40
_KMEANS_STARTS = 6

# Bases are fitted on a polar grid around the current estimate, each ring 5% wider than the last.
_RING_GROWTH = 1.05
_SECTORS = 128


def filter_city_events(events: DataFrame, centres: DataFrame) -> DataFrame:
    """Return event positions within their listed city, with its metres per degree of longitude."""
    centre = col("centre_latitude"), col("centre_longitude")
    east_scale = geo.METRES_PER_DEGREE * cos(radians("centre_latitude"))
    return (
        with_centre(events, centres, "inner")
        .filter(geo.is_near_centre(*centre))
        .select("city", "latitude", "longitude", east_scale.alias("east_scale"))
    )


def _offsets_m(point: Column) -> tuple[Column, Column]:
    """Return the north and east offsets in metres from ``point`` to the row's position."""
    return (
        (col("latitude") - point["latitude"]) * geo.METRES_PER_DEGREE,
        (col("longitude") - point["longitude"]) * col("east_scale"),
    )


def _mean_metres(metres: Column) -> Column:
    """Average ``metres`` using integer centimetres, so the result is independent of row order."""
    return F.sum(rint(metres * 100).cast("bigint")) / count("*") / 100


def _shift_point(point: Column, north: Column, east: Column) -> Column:
    return struct(
        (point["latitude"] + north / geo.METRES_PER_DEGREE).alias("latitude"),
        (point["longitude"] + east / col("east_scale")).alias("longitude"),
    )


def patrol_posts(
    events: DataFrame, centres: DataFrame, per_city: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Place ``per_city`` posts in each city with k-means and count the events nearest to each."""
    positions = filter_city_events(events, centres)
    posts = _fit_posts(positions, per_city, seed)
    converged = []
    for _ in range(_MAX_ITERATIONS):
        assigned = _assign_nearest_post(positions, posts, per_city)
        north, east = _offsets_m(col("post"))
        post_stats = materialize(
            assigned.groupBy("city", "east_scale", "posts", "post_no", "post").agg(
                count("*").alias("event_count"),
                _mean_metres(north).alias("north"),
                _mean_metres(east).alias("east"),
                F.max("squared_distance").alias("farthest"),
            )
        )
        city_checks = post_stats.groupBy("city").agg(
            (F.max(hypot("north", "east")) > POST_TOLERANCE_M).alias("off_centre"),
            ((count("*") < per_city) & (F.max("farthest") > 0)).alias("too_few"),
            (count("*") < F.max("posts")).alias("has_idle"),
        )
        checked_posts = post_stats.join(city_checks, "city")
        needs_refit = col("off_centre") | col("too_few") | col("has_idle")
        converged.append(checked_posts.filter(~needs_refit))
        if city_checks.filter(needs_refit).isEmpty():
            return union_by_name(*converged).select(
                "city", "post_no", "post.*", "event_count"
            )

        # Move posts to their centroids. Cities with too few posts get one at the farthest event.
        centroid = _shift_point(col("post"), col("north"), col("east"))
        post = when(col("off_centre"), centroid).otherwise(col("post"))
        candidates = assigned.join(city_checks.filter("too_few"), "city", "semi")
        farthest_first = [desc("squared_distance"), "latitude", "longitude"]
        new_posts = top_per_group(candidates, ["city"], farthest_first, 1)
        posts = union_by_name(
            checked_posts.filter(needs_refit).select("city", post.alias("post")),
            new_posts.select("city", struct("latitude", "longitude").alias("post")),
        )
    raise RuntimeError(f"patrol posts did not settle in {_MAX_ITERATIONS} passes")


def _fit_posts(positions: DataFrame, per_city: int, seed: int) -> DataFrame:
    """Fit posts with weighted k-means on one sampled event position per non-empty grid cell."""

    def fit_city(cells: pa.Table) -> pa.Table:
        cells = cells.sort_by([("latitude", "ascending"), ("longitude", "ascending")])
        degrees = np.column_stack([cells["latitude"], cells["longitude"]])
        scale = np.array([geo.METRES_PER_DEGREE, cells["east_scale"][0].as_py()])
        if len(degrees) > per_city:
            metres = (degrees - degrees[0]) * scale
            centroids = _weighted_kmeans(
                metres, cells["events"].to_numpy(), per_city, seed
            )
            degrees = degrees[0] + centroids / scale
        city = pa.repeat(cells["city"][0], len(degrees))
        return pa.table(
            {"city": city, "latitude": degrees[:, 0], "longitude": degrees[:, 1]}
        )

    sample_key = xxhash64("latitude", "longitude")
    return (
        positions.groupBy(
            "city",
            "east_scale",
            floor(col("latitude") * geo.METRES_PER_DEGREE / _CELL_SIZE_M).alias("row"),
            floor(col("longitude") * col("east_scale") / _CELL_SIZE_M).alias("column"),
        )
        .agg(
            count("*").alias("events"),
            *[
                min_by(axis, sample_key).alias(axis)
                for axis in ("latitude", "longitude")
            ],
        )
        .groupBy("city")
        .applyInArrow(fit_city, "city string, latitude double, longitude double")
        .select("city", struct("latitude", "longitude").alias("post"))
    )


def _assign_nearest_post(
    positions: DataFrame, posts: DataFrame, per_city: int
) -> DataFrame:
    """Assign each position to its city's nearest ``post``, numbering posts from south to north."""
    city_posts = posts.groupBy("city").agg(
        sort_array(collect_set("post")).alias("lineup")
    )
    offsets = [_offsets_m(get("lineup", index)) for index in range(per_city)]
    squared_distances = array(*[north * north + east * east for north, east in offsets])
    return (
        positions.join(materialize_lookup(city_posts), "city")
        .withColumn("distances", squared_distances)
        .withColumn("squared_distance", array_min("distances"))
        .withColumn(
            "post_no", array_position("distances", col("squared_distance")).cast("int")
        )
        .withColumns(
            {"post": get("lineup", col("post_no") - 1), "posts": size("lineup")}
        )
    )


def _weighted_kmeans(
    coords: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Return the best centroids from several runs of Lloyd's algorithm with k-means++ seeding."""
    rng = np.random.default_rng(seed)
    points = coords[:, 0] + 1j * coords[:, 1]

    def run_lloyd() -> tuple[float, np.ndarray]:
        means = np.empty(0, complex)
        sampling_weights = weights
        for _ in range(k):
            cumulative = np.cumsum(sampling_weights)
            sampled_index = np.searchsorted(cumulative, rng.random() * cumulative[-1])
            means = np.append(means, points[sampled_index])
            sampling_weights = (
                weights * np.abs(points - means[:, None]).min(axis=0) ** 2
            )
        # Every iteration lowers the sum of squared distances, so the loop converges.
        while True:
            distances = np.abs(points - means[:, None])
            member_weights = (
                distances.argmin(axis=0) == np.arange(k)[:, None]
            ) * weights
            sizes = member_weights.sum(axis=1)
            previous = means
            means = np.where(
                sizes > 0,
                (member_weights * points).sum(axis=1) / np.maximum(sizes, 1),
                means,
            )
            if np.abs(means - previous).max() < 1:
                break
        return (weights * distances.min(axis=0) ** 2).sum(), means

    _, best = min(
        (run_lloyd() for _ in range(_KMEANS_STARTS)), key=lambda result: result[0]
    )
    return np.column_stack([best.real, best.imag])


def locate_response_bases(
    events: DataFrame,
    centres: DataFrame,
    tolerance: float = 0.002,
    slack_m: float = 0.5,
) -> DataFrame:
    """Find each city's geometric median, the point that minimizes mean distance to its events.

    Events are aggregated to cell centroids on a grid that is finest around the current estimate.
    Replacing events with their centroid never increases the mean distance to any point, so the
    optimum on the summary is a lower bound. The same pass evaluates the estimate exactly, and it
    has converged once it is within ``tolerance`` (relative) plus ``slack_m`` (absolute) of the
    bound. The initial estimate is the listed centre; two passes are usually enough.
    """
    positions = filter_city_events(events, centres)
    estimates = centres.select("city", struct("latitude", "longitude").alias("guess"))
    first_pass = _refine_median_estimates(positions, estimates)
    mean_m = col("guess_mean_m")
    is_converged = mean_m <= col("least_mean_m") * (1 + tolerance) + slack_m

    pending, converged = first_pass, []
    for _ in range(_MAX_ITERATIONS):
        estimates = pending.select("city", col("better").alias("guess"))
        evaluated = _refine_median_estimates(positions, estimates)
        converged.append(evaluated.filter(is_converged))
        pending = evaluated.filter(~is_converged)
        if pending.isEmpty():
            bases = union_by_name(*converged).select(
                "city", "guess.*", mean_m.alias("base_mean_m")
            )
            centre_stats = first_pass.select(
                "city", "event_count", mean_m.alias("centre_mean_m")
            )
            return centre_stats.join(bases, "city")
    raise RuntimeError(f"response bases did not settle in {_MAX_ITERATIONS} passes")


def _refine_median_estimates(positions: DataFrame, estimates: DataFrame) -> DataFrame:
    """Compute each city's mean distance to ``guess``, next estimate (``better``) and lower bound."""

    def solve_city(cells: pa.Table) -> pa.Table:
        cells = cells.sort_by([("ring", "ascending"), ("sector", "ascending")])
        weights = cells["events"].to_numpy()
        points = cells["north"].to_numpy() + 1j * cells["east"].to_numpy()
        median = _weiszfeld(points, weights)
        stats = {
            "event_count": weights.sum(),
            "guess_mean_m": cells["metres"].to_numpy().sum() / weights.sum(),
            "least_mean_m": mean_distance_lower_bound(points, weights, median),
            "north": median.real,
            "east": median.imag,
        }
        keys = {name: cells[name][:1] for name in ("city", "east_scale")}
        return pa.table(keys | {name: [value] for name, value in stats.items()})

    estimates = materialize_lookup(estimates)
    north, east = _offsets_m(col("guess"))
    distance = sqrt(north * north + east * east)
    solutions = (
        positions.join(estimates, "city")
        .groupBy(
            "city",
            "east_scale",
            floor(log1p(distance) / math.log(_RING_GROWTH)).alias("ring"),
            floor(atan2(north, east) / math.tau * _SECTORS).alias("sector"),
        )
        .agg(
            count("*").alias("events"),
            F.sum(distance).alias("metres"),
            _mean_metres(north).alias("north"),
            _mean_metres(east).alias("east"),
        )
        .groupBy("city")
        .applyInArrow(
            solve_city,
            "city string, east_scale double, event_count bigint, guess_mean_m double,"
            " least_mean_m double, north double, east double",
        )
    )
    next_estimate = _shift_point(col("guess"), col("north"), col("east"))
    return materialize(
        solutions.join(estimates, "city").withColumn("better", next_estimate)
    )


def _weiszfeld(points: np.ndarray, weights: np.ndarray) -> complex:
    """Approximate the weighted geometric median of points in the complex plane.

    Accuracy is not guaranteed; check the result against :func:`mean_distance_lower_bound`.
    """
    median = np.average(points, weights=weights)
    for _ in range(5000):
        scaled_weights = weights / np.maximum(np.abs(points - median), 0.05)
        previous = median
        median = (scaled_weights * points).sum() / scaled_weights.sum()
        if abs(median - previous) * scaled_weights.sum() < 1e-5 * weights.sum():
            break
    return median


def mean_distance_lower_bound(
    points: np.ndarray, weights: np.ndarray, estimate: complex
) -> float:
    """Return a lower bound on the mean distance from any location to ``points``.

    The bound uses dual vectors with norm at most 1 and a weighted mean of zero. Their mean dot
    product with the points is independent of the origin and never exceeds any mean distance, so
    the bound holds for any ``estimate``. It is tight if ``estimate`` is the geometric median.
    """
    directions = (points - estimate) / np.maximum(np.abs(points - estimate), 0.05)
    mean_direction = np.average(directions, weights=weights)
    dual_vectors = (directions - mean_direction) / (1 + abs(mean_direction))
    return np.average((dual_vectors.conj() * (points - estimate)).real, weights=weights)
