"""Source statistics computed from sketches whose size is bounded regardless of feed volume."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from beatwatch.functions.clock import MICROS_PER_SECOND, week_start
from beatwatch.functions.draws import hash_bucket
from beatwatch.functions.incidents import arrival_lag_micros, source_family
from beatwatch.scratch import materialize_with_metrics

# 2 ** 14 HyperLogLog registers: at most 16 KiB, with a standard error of 0.8%.
_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000
LAG_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}

_COUNTER_BITS = 16


def source_sketch() -> Column:
    """Aggregate the distinct non-null ``source_id`` values into a mergeable HyperLogLog sketch."""
    # Hash first: the sketch would skip an empty string, which is a valid source id.
    hashed = when(col("source_id").isNotNull(), xxhash64("source_id"))
    return hll_sketch_agg(hashed, _SKETCH_BITS)


def estimated_sources(sketch: Column) -> Column:
    """Estimate the number of distinct sources in a sketch, independent of insertion order."""
    # Union the sketch with itself, because an unmerged sketch uses an order-dependent estimator.
    return hll_sketch_estimate(hll_union(sketch, sketch))


def daily_source_sketches(events: DataFrame) -> DataFrame:
    """Compute ``event_count`` and a ``sources`` sketch per city and arrival date."""
    return (
        events.filter(col("source_id").isNotNull())
        .groupBy("city", col("received_at").cast("date").alias("received_date"))
        .agg(count("*").alias("event_count"), source_sketch().alias("sources"))
    )


def merge_source_sketches(sketches: DataFrame, *keys: str) -> DataFrame:
    """Roll up daily sketches by ``keys`` to exact ``event_count`` and estimated ``unique_sources``."""
    return sketches.groupBy(*keys).agg(
        F.sum("event_count").alias("event_count"),
        estimated_sources(hll_union_agg("sources")).alias("unique_sources"),
    )


def weekly_unique_sources(sketches: DataFrame) -> DataFrame:
    """Estimate distinct sources per city and calendar week; a null ``week_start`` means all time."""
    periods = explode(array(week_start(col("received_date")), lit(None)))
    return merge_source_sketches(
        sketches.withColumn("week_start", periods), "city", "week_start"
    )


def arrival_lag_quantiles(events: DataFrame) -> DataFrame:
    """Compute approximate arrival lag percentiles per source family and arrival date."""
    quantiles = percentile_approx(
        arrival_lag_micros() / MICROS_PER_SECOND,
        list(LAG_QUANTILES.values()),
        _QUANTILE_ACCURACY,
    )
    return (
        events.filter(col("event_time").isNotNull())
        .groupBy(
            source_family().alias("family"),
            col("received_at").cast("date").alias("received_date"),
        )
        .agg(count("*").alias("event_count"), quantiles.alias("quantiles"))
        .withColumns(
            {name: col("quantiles")[index] for index, name in enumerate(LAG_QUANTILES)}
        )
        .drop("quantiles")
    )


def heavy_hitters(events: DataFrame, k: int = 2000) -> DataFrame:
    """Find the sources that send at least ``1 / k`` of all events with a non-null ``source_id``.

    The first pass counts events in a fixed number of hash buckets. A heavy hitter's bucket must
    also reach the threshold, so the second pass computes exact source counts only in those buckets.
    """
    bucketed = events.filter(col("source_id").isNotNull()).select(
        "source_id", hash_bucket(_COUNTER_BITS, "source_id").alias("counter")
    )
    bucket_counts, metrics = materialize_with_metrics(
        bucketed.groupBy("counter").count(), total=F.sum("count")
    )
    total = metrics.total or 0
    is_heavy = col("count") * k >= total

    # At most k buckets can reach the threshold, which bounds the broadcast size.
    return (
        bucketed.join(broadcast(bucket_counts.filter(is_heavy)), "counter", "semi")
        .groupBy("source_id")
        .count()
        .filter(is_heavy)
        .select(
            "source_id",
            col("count").alias("estimated_events"),
            lit(total).cast("bigint").alias("total_events"),
        )
    )
