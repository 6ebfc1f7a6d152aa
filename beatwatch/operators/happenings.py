"""Spatiotemporal event correlation: corroboration, response times and density clustering."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    sqrt,
    struct,
    when,
)

from beatwatch.functions.clock import MICROS_PER_SECOND, floor_div, micros_between
from beatwatch.functions.incidents import (
    SOURCE_FAMILIES,
    has_location_and_time,
    source_family,
)
from beatwatch.functions.sums import sum_where
from beatwatch.operators.joins import (
    skew_aware_join,
    null_safe_outer_join,
    union_by_name,
)
from beatwatch.operators.proximity import (
    Reach,
    around,
    chains_within,
    counts_within,
    find_crowds,
    least_within,
    other_within,
    sums_within,
)
from beatwatch.operators.ranking import exact_quantiles
from beatwatch.scratch import materialize, materialize_with_metrics

NEARBY_REACH = Reach(metres=200, seconds_before=600, seconds_after=600)
RESPONSE_REACH = Reach(metres=200, seconds_before=0, seconds_after=600)

_POINT_COLUMNS = ["event_id", "latitude", "longitude", "event_time"]


def with_corroboration_counts(
    events: DataFrame, reach: Reach = NEARBY_REACH
) -> DataFrame:
    """For each event, count the other source families within ``reach`` and their events."""
    families = [family.name for family in SOURCE_FAMILIES]
    points = (
        events.filter(has_location_and_time())
        .withColumn("family", source_family())
        .withColumns(
            {name: (col("family") == name).cast("bigint") for name in families}
        )
    )
    keep_cols = ["event_id", "family"]
    other_counts = [
        when(col("family") != name, col(name)).otherwise(0) for name in families
    ]
    return sums_within(points, reach, families, keep_cols).select(
        *keep_cols,
        sum(other_counts).alias("confirming_events"),
        sum((count > 0).cast("int") for count in other_counts).alias(
            "confirming_families"
        ),
    )


def find_corroborated_events(
    events: DataFrame, reach: Reach = NEARBY_REACH
) -> DataFrame:
    """Filter :func:`with_corroboration_counts` to events with at least one corroborating event."""
    return with_corroboration_counts(events, reach).filter(col("confirming_events") > 0)


def corroboration_rates(events: DataFrame, z: float = 1.96) -> DataFrame:
    """Compute the share of each source's events that another source family corroborates.

    ``trust_floor`` is the lower bound of the share's Wilson score interval, which allows sources
    with different sample sizes to be ranked together.
    """
    n = col("event_count")
    share = col("confirmed_share")
    margin = z * sqrt(share * (1 - share) / n + F.pow(z / (2 * n), 2))
    lower_bound = (share + z * z / (2 * n) - margin) / (1 + z * z / n)
    family_index = array_position(
        lit([family.name for family in SOURCE_FAMILIES]), source_family()
    )
    points = events.filter(has_location_and_time()).withColumn("kind", family_index)
    return (
        other_within(points, NEARBY_REACH, "kind", ["event_id", "source_id"])
        .groupBy("source_id")
        .agg(
            F.count("*").alias("event_count"),
            count_if("has_other").alias("confirmed_events"),
        )
        .withColumn("confirmed_share", col("confirmed_events") / n)
        .withColumn("trust_floor", greatest(lower_bound, lit(0.0)))
    )


def filter_sos_and_police_events(events: DataFrame) -> DataFrame:
    """Return SOS and police events that have a location and time. Supports batch and streaming."""
    return events.filter(
        has_location_and_time() & source_family().isin("SOS", "POLICE")
    )


def find_first_responses(events: DataFrame, reach: Reach = RESPONSE_REACH) -> DataFrame:
    """Return SOS calls with a ``response``: time and id of the first police event in ``reach``."""
    response = when(source_family() == "POLICE", struct("event_time", "event_id"))
    points = filter_sos_and_police_events(events).withColumn("response", response)
    return least_within(points, reach, "response", ["event_id", "city", "event_time"])


def response_seconds() -> Column:
    """Return the time from a call to its ``response``, rounded down to whole seconds."""
    elapsed_micros = micros_between(col("event_time"), col("response.event_time"))
    return floor_div(elapsed_micros, MICROS_PER_SECOND)


def response_time_stats(events: DataFrame, reach: Reach = RESPONSE_REACH) -> DataFrame:
    """Compute answered SOS call counts and exact response time percentiles per city."""
    histogram = materialize(
        find_first_responses(events, reach)
        .groupBy("city", response_seconds().alias("value"))
        .agg(F.count("*").alias("weight"))
    )
    is_answered = isnotnull("value")
    total_calls = F.sum("weight")
    answered_calls = sum_where(is_answered, "weight")
    counts = histogram.groupBy("city").agg(
        total_calls.alias("sos_calls"),
        answered_calls.alias("answered_calls"),
        (answered_calls / total_calls).alias("answered_share"),
    )
    quantiles = {"median_seconds": Fraction(1, 2), "p90_seconds": Fraction(9, 10)}
    value_bits = max(reach.seconds_before, reach.seconds_after, 1).bit_length()
    percentiles = exact_quantiles(
        histogram.filter(is_answered), "city", quantiles, value_bits
    )
    return null_safe_outer_join(["city"], counts, percentiles)


def find_density_clusters(
    events: DataFrame, reach: Reach = NEARBY_REACH, min_events: int = 4
) -> DataFrame:
    """Run spatiotemporal DBSCAN to assign ``cluster_role``, ``cluster_id`` and ``cluster_size``.

    An event with at least ``min_events`` events within ``reach`` is a core point, and connected
    core points form a cluster. Any other event is a border point of the lowest-id cluster within
    ``reach``, or noise if there is none.
    """
    neighbour_count = col("neighbours")
    is_border_candidate = neighbour_count.between(2, min_events - 1)
    has_neighbour_list = isnotnull("nearby")
    points = events.filter(has_location_and_time())
    dense_regions = find_crowds(points, reach)
    point_counts, metrics = materialize_with_metrics(
        counts_within(points, reach, min_events, _POINT_COLUMNS, dense_regions),
        fringe=count_if(is_border_candidate & ~has_neighbour_list),
    )
    core_points = point_counts.filter(neighbour_count >= min_events)
    core_labels = chains_within(core_points, reach, "event_id", dense_regions).toDF(
        "event_id", "cluster_id"
    )

    # Reuse neighbour lists from the count; only border candidates in dense regions search again.
    neighbour_pairs = point_counts.filter(is_border_candidate).select(
        "event_id", explode("nearby").alias("core")
    )
    border_matches = neighbour_pairs.join(
        core_labels.withColumnRenamed("event_id", "core"), "core"
    )
    if metrics.fringe:
        query_points = point_counts.filter(is_border_candidate & ~has_neighbour_list)
        nearby_cores = materialize(
            around(core_points, query_points, reach).join(core_labels, "event_id")
        )
        query_matches = least_within(
            union_by_name(query_points, nearby_cores), reach, "cluster_id", ["event_id"]
        )
        border_matches = union_by_name(border_matches, query_matches)
    candidate_labels = materialize(
        union_by_name(point_counts.filter(is_border_candidate), border_matches)
        .groupBy("event_id")
        .agg(F.min("cluster_id").alias("cluster_id"))
    )

    def assign_role(df: DataFrame, role: str) -> DataFrame:
        return df.select("event_id", lit(role).alias("cluster_role"), "cluster_id")

    isolated_points = point_counts.filter(neighbour_count < min(2, min_events))
    noise = assign_role(
        union_by_name(isolated_points, candidate_labels.filter(isnull("cluster_id"))),
        "noise",
    )
    members = union_by_name(
        assign_role(core_labels, "core"),
        assign_role(candidate_labels.dropna(), "border"),
    )
    cluster_sizes = members.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size")
    )
    return union_by_name(
        noise, skew_aware_join(members, cluster_sizes, ["cluster_id"], "cluster_size")
    )
