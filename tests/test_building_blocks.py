"""Tests for connected components, ranking, quantiles and lookups, including large-input paths."""

import math
import random
from fractions import Fraction
from itertools import accumulate, pairwise
from statistics import median_low

import pytest
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    lit,
    repeat,
    spark_partition_id,
    when,
)

from beatwatch.operators import components, joins, quality, ranking
from beatwatch.operators.refresh_history import refresh_history
from beatwatch.session import overriding
from tests.builders import time_at, make_event, events


@pytest.mark.parametrize("edges_per_task", [components.CHUNK_EDGES, 400])
def test_connected_components_of_chain_ring_and_star(
    spark, monkeypatch, edges_per_task
):
    monkeypatch.setattr(components, "CHUNK_EDGES", edges_per_task)
    nodes = random.Random(1).sample(range(-(2**61), 2**61), 900)
    chain = nodes[:400]
    ring = nodes[400:600]
    star = nodes[600:]
    edges = [
        *pairwise(chain),
        *pairwise([*ring, ring[0]]),
        *((star[0], node) for node in star),
    ]
    result_df = components.connected_components(
        spark.createDataFrame(edges, "node long, other long")
    )
    expected = [
        (node, min(component))
        for component in (chain, ring, star)
        for node in component
    ]
    assert sorted(result_df.collect()) == sorted(expected)


def test_exact_weighted_quantiles_across_value_ranges(spark):
    rng = random.Random(2)
    histogram = [
        (key, rng.randint(-bound, bound), rng.randint(1, 5))
        for key, bound in [("narrow", 3), ("wide", 2**58), (None, 2**21)]
        for _ in range(200)
    ] + [("single", 0, 1)]
    quantiles = {"low": Fraction(1, 1000), "median": Fraction(1, 2), "top": Fraction(1)}

    def compute_expected_quantiles(key):
        values = sorted(
            v
            for row_key, v, weight in histogram
            if row_key == key
            for _ in range(weight)
        )
        return (
            key,
            *(values[math.ceil(q * len(values)) - 1] for q in quantiles.values()),
        )

    df = spark.createDataFrame(histogram, "key string, value bigint, weight bigint")
    actual = ranking.exact_quantiles(df, "key", quantiles, value_bits=60).collect()
    assert set(actual) == {compute_expected_quantiles(key) for key, _, _ in histogram}


def test_top_per_group_handles_groups_split_across_tasks(spark):
    df = spark.range(0, 100, 1, 7).withColumn("key", when(col("id") % 2 == 0, "even"))
    top_df = ranking.top_per_group(df, ["key"], [desc("id")], 2, spread=3)
    assert set(top_df.collect()) == {
        (99, None, 1),
        (97, None, 2),
        (98, "even", 1),
        (96, "even", 2),
    }


def test_exclusive_prefix_sum_accumulates_across_blocks(spark):
    df = spark.range(50).withColumn("weight", col("id") % 7)
    totals_df = ranking.with_exclusive_prefix_sum(
        df, "id", "weight", floor(col("id") / 8)
    )
    expected = accumulate((i % 7 for i in range(49)), initial=0)
    assert [row.preceding for row in totals_df.orderBy("id").collect()] == list(
        expected
    )


@pytest.mark.parametrize(
    ("limit", "join"), [(10**6, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(
    spark, monkeypatch, capsys, limit, join
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    lookup_df = joins.materialize_lookup(
        spark.range(2).withColumn("text", repeat(lit("x"), 500))
    )
    spark.range(10**9).join(lookup_df, "id").explain()
    assert join in capsys.readouterr().out


@pytest.fixture
def as_if_huge(monkeypatch):
    """Lower the size thresholds so that no lookup is broadcast and a key with 100 rows is hot."""
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 100)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 100)
    monkeypatch.setattr(ranking, "SORT_ROWS", 5)


def test_skew_aware_join_distributes_hot_key_across_partitions(spark, as_if_huge):
    join_key = when(col("id") % 3 == 0, 0).when(col("id") > 1, col("id"))
    df = spark.range(0, 3000, 1, 10).withColumn("key", join_key)
    with overriding(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = joins.skew_aware_join(
            df, df.groupBy("key").count(), ["key"], "count", "left"
        )
        actual = joined_df.withColumn("task", spark_partition_id()).collect()
    assert sorted((row.id, row["count"]) for row in actual) == [
        (i, 1000 if i % 3 == 0 else 1 if i > 1 else None) for i in range(3000)
    ]
    assert len({row.task for row in actual if row.key == 0}) >= 4


def test_median_lag_is_exact_with_skewed_sources(spark, as_if_huge):
    rng = random.Random(5)
    lags = {"hot": [rng.randrange(2_100_000, 2_110_000) for _ in range(1000)]}
    for source in [None, *map(str, range(99))]:
        lags[source] = [
            rng.choice([0, rng.randrange(-(10**9), 10**12)]) for _ in range(20)
        ]
    arrivals = [
        (source, time_at(microseconds=lag))
        for source, source_lags in lags.items()
        for lag in source_lags
    ]
    rows = [
        make_event(i, source_id=source, received_at=time)
        for i, (source, time) in enumerate(arrivals)
    ]
    health_df = quality.source_health(events(spark, rows)).select(
        "source_id", "median_lag_seconds"
    )
    assert dict(health_df.collect()) == {
        source: median_low(source_lags) / 1e6 for source, source_lags in lags.items()
    }


def test_refresh_history_maintains_sliding_buffer_across_pages(spark):
    rng = random.Random(4)
    arrivals = sorted(rng.randrange(1500) for _ in range(700))
    sources = ["A", "B", "C", "", None]
    weapons = ["Knife", None]
    rows = [
        make_event(
            i, second, source_id=rng.choice(sources), weapon_used=rng.choice(weapons)
        )
        for i, second in enumerate(arrivals)
    ]

    def compute_expected_header(second):
        buffer = [row for row in rows if row["received_at"] < time_at(second)][-3:]
        armed_count = sum(row["weapon_used"] is not None for row in buffer)
        new_count = sum(second - 5 <= arrival < second for arrival in arrivals)
        source_ids = {row["source_id"] for row in buffer} - {None}
        return (
            time_at(second),
            len(buffer),
            armed_count,
            len(source_ids),
            max(new_count - 3, 0),
        )

    expected = map(
        compute_expected_header, sorted({second // 5 * 5 + 5 for second in arrivals})
    )
    assert sorted(refresh_history(events(spark, rows), size=3).collect()) == list(
        expected
    )
