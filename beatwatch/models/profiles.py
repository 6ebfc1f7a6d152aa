"""Cluster listed cities by crime distribution, so that each can be compared with its peers.

Crime descriptions are free text with unbounded cardinality, so profiles stay in long format (city,
crime, share) instead of vectors. MLlib clusters a count sketch of each profile. Exact Lloyd
iterations over all rows then reassign cities until each belongs to its nearest centroid.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    collect_list,
    count_if,
    get,
    lit,
    map_from_entries,
    nvl,
    pmod,
    sequence,
    sha2,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from beatwatch.functions.draws import DEFAULT_SEED
from beatwatch.functions.incidents import normalized_crime
from beatwatch.functions.sums import deterministic_sum
from beatwatch.operators.reports import deduplicate_reports
from beatwatch.scratch import materialize, materialize_with_metrics

_SKETCH_SLOTS = 1024
_CITIES_PER_TASK = 20_000
_MAX_ITERATIONS = 200

# Distances that differ by less than this count as equal.
_TIE_TOLERANCE = 1e-7


def cluster_cities(
    reports: DataFrame, centres: DataFrame, groups: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Run k-means on crime shares and return each city's ``profile_group`` and centroid distance.

    There are fewer than ``groups`` clusters only if there are fewer distinct profiles.
    """
    profiles = _build_crime_profiles(reports, centres)
    assignments = _initialize_clusters(
        profiles, centres.count() // _CITIES_PER_TASK + 1, groups, seed
    )
    is_misassigned = col("group_distance") > array_min("distances") + _TIE_TOLERANCE
    for _ in range(_MAX_ITERATIONS):
        distances, stats = materialize_with_metrics(
            _centroid_distances(profiles, assignments, groups),
            misplaced=count_if(is_misassigned),
            loner=F.max(struct("group_distance", "city")),
            first_cities=array(
                *[
                    F.min(when(col("group") == group, col("city")))
                    for group in range(groups)
                ]
            ),
        )
        if stats.misplaced:
            nearest = array_position("distances", array_min("distances")) - 1
            new_group = when(is_misassigned, nearest.cast("int"))
        elif (
            None in stats.first_cities
            and stats.loner
            and stats.loner.group_distance > _TIE_TOLERANCE
        ):
            new_group = when(
                col("city") == stats.loner.city, stats.first_cities.index(None)
            )
        else:
            return _renumber_clusters(distances, stats.first_cities)
        assignments = distances.select(
            "city", new_group.otherwise(col("group")).alias("group")
        )
    raise RuntimeError(f"peer groups did not settle in {_MAX_ITERATIONS} passes")


def _build_crime_profiles(reports: DataFrame, centres: DataFrame) -> DataFrame:
    """Compute each hashed crime type's ``share`` of ``report_count`` per listed city."""
    counts = materialize(
        deduplicate_reports(reports.join(centres, "city", "semi"))
        .filter(col("crime_description").isNotNull())
        .groupBy("city", sha2(normalized_crime(), 256).alias("crime"))
        .count()
    )
    totals = counts.groupBy("city").agg(F.sum("count").alias("report_count"))
    share = (col("count") / col("report_count")).alias("share")
    return materialize(
        counts.join(totals, "city").select("city", "report_count", "crime", share)
    )


def _initialize_clusters(
    profiles: DataFrame, num_partitions: int, groups: int, seed: int
) -> DataFrame:
    """Assign each city an initial ``group`` by clustering distance-preserving count sketches.

    Every crime adds its share to one hash bucket with a hash-derived sign, so none is dropped.
    """
    if groups < 2 or profiles.isEmpty():
        return profiles.select("city", lit(0).alias("group")).distinct()

    sign = 1 - 2 * pmod(F.hash("crime"), lit(2))
    crime_bucket = pmod(xxhash64("crime"), lit(_SKETCH_SLOTS)).alias("slot")
    buckets = sequence(lit(0), lit(_SKETCH_SLOTS - 1))
    dense_sketch = transform(
        buckets, lambda bucket: nvl(col("shares")[bucket], lit(0.0))
    )

    # K-means sampling depends on partitioning and row order, so fix both for reproducibility.
    vectors = materialize(
        profiles.groupBy("city", crime_bucket)
        .agg(deterministic_sum(sign * col("share")).alias("share"))
        .groupBy("city")
        .agg(map_from_entries(collect_list(struct("slot", "share"))).alias("shares"))
        .repartition(num_partitions, "city")
        .sortWithinPartitions("city")
        .select("city", array_to_vector(dense_sketch).alias("features"))
    )

    # The block solver fails when there are fewer distinct vectors than clusters.
    kmeans = KMeans(
        k=groups,
        seed=seed,
        tol=_TIE_TOLERANCE,
        maxIter=100,
        solver="row",
        predictionCol="group",
    )
    return kmeans.fit(vectors).transform(vectors).select("city", "group")


def _centroid_distances(
    profiles: DataFrame, assignments: DataFrame, groups: int
) -> DataFrame:
    """Compute each city's distance to every centroid (null for empty clusters) and to its own."""
    cluster_sizes = dict(assignments.groupBy("group").count().collect())
    assigned_profiles = profiles.join(assignments, "city")
    share = col("share")

    def mean_share(group: int) -> Column:
        total = deterministic_sum(when(col("group") == group, share).otherwise(0))
        return try_divide(total, lit(cluster_sizes.get(group, 0)))

    centroids, squared_norms = materialize_with_metrics(
        assigned_profiles.groupBy("crime").agg(
            array(*map(mean_share, range(groups))).alias("means")
        ),
        of_means=array(
            *[deterministic_sum(col("means")[group] ** 2) for group in range(groups)]
        ),
    )

    # Crimes missing from a city still contribute, so add the centroid's full squared norm.
    def distance(group: int) -> Column:
        city_terms = deterministic_sum(share * (share - 2 * col("means")[group]))
        return sqrt(F.abs(city_terms + lit(squared_norms.of_means[group])))

    return (
        assigned_profiles.join(centroids, "crime")
        .groupBy("city", "report_count", "group")
        .agg(array(*map(distance, range(groups))).alias("distances"))
        .withColumn("group_distance", get("distances", "group"))
    )


def _renumber_clusters(
    distances: DataFrame, first_cities: list[str | None]
) -> DataFrame:
    """Renumber the non-empty clusters from 1, ordered by their alphabetically first city."""
    non_empty_groups = [
        group for group, city in enumerate(first_cities) if city is not None
    ]
    order = lit(sorted(non_empty_groups, key=first_cities.__getitem__)).cast(
        "array<int>"
    )
    profile_group = (
        array_position(order, col("group")).cast("int").alias("profile_group")
    )
    return distances.select("city", "report_count", profile_group, "group_distance")
