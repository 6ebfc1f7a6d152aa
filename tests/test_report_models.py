"""Tests for the weapon probability model on held-out reports and for city clustering."""

from collections import Counter
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col

from beatwatch.models.profiles import cluster_cities
from beatwatch.models.weapons import score_unseen_reports
from beatwatch.sources.tables import read_centres, read_reports
from tests.builders import centres, report, reports
from tests.compare import assert_same_rows
from tests.plain import read_distinct_reports, group_rows, is_armed, read_city_centres


def is_training(row: dict) -> bool:
    return row["weapon_used"] is not None and row["report_id"] % 5 != 0


def test_every_report_outside_the_training_set_is_scored(runner, tables):
    def get_label(row):
        return None if row["weapon_used"] is None else is_armed(row)

    scored = runner.rows("predict_armed_reports", tables)
    unseen = [row for row in read_distinct_reports(tables) if not is_training(row)]
    assert Counter(
        (row["report_id"], row["city"], row["armed"]) for row in scored
    ) == Counter((row["report_id"], row["city"], get_label(row)) for row in unseen)
    assert all(0 <= row["armed_probability"] <= 1 for row in scored)


def test_model_outperforms_base_rate_baseline(runner, sample_tables):
    base_rate = fmean(
        map(is_armed, filter(is_training, read_distinct_reports(sample_tables)))
    )
    scored = runner.rows("predict_armed_reports", sample_tables)
    held_out = [row for row in scored if row["armed"] is not None]
    assert len(held_out) >= 500
    brier_score = fmean(
        (row["armed_probability"] - row["armed"]) ** 2 for row in held_out
    )
    assert brier_score <= 0.85 * fmean(
        (base_rate - row["armed"]) ** 2 for row in held_out
    )


def test_held_out_reports_do_not_leak_into_the_model(spark, runner, awkward_tables):
    not_held_out = col("report_id") % 5 != 0
    without_holdout_df = score_unseen_reports(
        read_reports(spark, awkward_tables).filter(not_held_out).repartition(5)
    )
    with_holdout_df = spark.createDataFrame(
        runner.table("predict_armed_reports", awkward_tables)
    )
    assert_same_rows(without_holdout_df, with_holdout_df.filter(not_held_out))


def test_each_city_is_assigned_to_nearest_centroid(runner, tables):
    city_centres = read_city_centres(tables)
    described_reports = [
        row
        for row in read_distinct_reports(tables)
        if row["crime_description"] is not None
    ]
    crime_counts = {
        city: Counter(
            row["crime_description"].strip(" ").upper() for row in city_reports
        )
        for city, city_reports in group_rows(described_reports, "city").items()
        if city in city_centres
    }
    rows = sorted(
        runner.rows("city_crime_profiles", tables), key=lambda row: row["city"]
    )
    assert [(row["city"], row["report_count"]) for row in rows] == sorted(
        (city, counts.total()) for city, counts in crime_counts.items()
    )
    cluster_ids = np.array([row["profile_group"] for row in rows])
    assert list(dict.fromkeys(cluster_ids)) == [1, 2, 3, 4, 5]

    crime_types = set().union(*crime_counts.values())
    profiles = np.array(
        [
            [crime_counts[r["city"]][c] / r["report_count"] for c in crime_types]
            for r in rows
        ]
    )
    centroids = np.array(
        [profiles[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(1, 6)]
    )
    for row, profile in zip(rows, profiles):
        distances = np.linalg.norm(centroids - profile, axis=1)
        assert row["group_distance"] == pytest.approx(
            distances[row["profile_group"] - 1], abs=1e-7
        )
        assert row["group_distance"] <= distances.min() + 1e-6


def test_city_clusters_are_independent_of_partitioning(spark, runner, sample_tables):
    repartitioned_df = read_reports(spark, sample_tables).repartition(5)
    clusters_df = cluster_cities(repartitioned_df, read_centres(spark, sample_tables))
    assert_same_rows(clusters_df, runner.table("city_crime_profiles", sample_tables))


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    crimes = {"A": "xy", "B": "z", "C": "xxyy", "D": "zZ", "E": "Yx", "F": "zzz"}
    pairs = [
        (city, crime) for city, city_crimes in crimes.items() for crime in city_crimes
    ]
    rows = [
        report(i, city=city, crime_description=c) for i, (city, c) in enumerate(pairs)
    ]
    clusters_df = cluster_cities(
        reports(spark, rows), centres(spark, **dict.fromkeys(crimes, (0, 0)))
    )
    assert [row.profile_group for row in clusters_df.orderBy("city").collect()] == [
        1,
        2,
    ] * 3


def test_clustering_separates_cities_that_differ_only_in_rare_crimes(spark):
    common = [f"common {i}" for i in range(150)] * 2
    rare = [[f"{parity} {i}" for i in range(30)] for parity in ("even", "odd")]
    crimes = {f"C{i}": [*common, *rare[i % 2], f"own {i}"] for i in range(8)}
    pairs = [
        (city, crime) for city, city_crimes in crimes.items() for crime in city_crimes
    ]
    rows = [
        report(i, city=city, crime_description=c) for i, (city, c) in enumerate(pairs)
    ]
    centres_df = centres(spark, **dict.fromkeys(crimes, (0, 0)))
    clusters_df = cluster_cities(reports(spark, rows), centres_df, groups=2)
    assert [row.profile_group for row in clusters_df.orderBy("city").collect()] == [
        1,
        2,
    ] * 4
