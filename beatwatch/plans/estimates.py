"""Queries based on sketches and fitted models. Tests check the results against error bounds."""

from pyspark.sql import DataFrame, SparkSession

from beatwatch.jobs import archive
from beatwatch.models import contagion, forecasts, profiles, siting, weapons
from beatwatch.operators import sketches
from beatwatch.operators.trends import last_archive_day
from beatwatch.scratch import scratch_folder
from beatwatch.sources.tables import read_centres, read_events, read_reports


def approx_unique_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly and all-time distinct sources per city from stored daily sketches.

    One row per city and arrival week, plus an all-time row per city with null ``week_start``. Event
    counts are exact; source counts have a standard error of 0.8%.
    """
    output_dir = scratch_folder(spark, "source-sketches")
    daily_sketches = archive.store_source_sketches(
        read_events(spark, data_dir), output_dir
    )
    return sketches.weekly_unique_sources(daily_sketches)


def approx_arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily arrival lag percentiles for each source family.

    One row per family and arrival date. The relative rank error is at most 1/2,000.
    """
    return sketches.arrival_lag_quantiles(read_events(spark, data_dir))


def heavy_hitter_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter sources without maintaining a counter for every source.

    One row per source that sends at least one in 2,000 events. A second pass over the small
    candidate set computes exact counts.
    """
    return sketches.heavy_hitters(read_events(spark, data_dir))


def patrol_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place five patrol posts per listed city at the k-means centroids of its incidents.

    One row per post, numbered from south to north. A city with fewer than five distinct
    locations gets one post per location.
    """
    return siting.patrol_posts(
        read_events(spark, data_dir), read_centres(spark, data_dir)
    )


def city_response_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place each listed city's response base at the geometric median of its incidents.

    One row per city with an event near its centre. The mean distance ``base_mean_m`` is within 0.2%
    plus 0.5 m of the optimum; ``centre_mean_m`` is the baseline measured from the listed centre.
    """
    return siting.locate_response_bases(
        read_events(spark, data_dir), read_centres(spark, data_dir)
    )


def forecast_city_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily incident counts per listed city for the archive's last week.

    One row per city and day, with the actual and forecast counts. The model fits a level and weekly
    seasonality on the preceding seven weeks; the forecast week is held out.
    """
    events = read_events(spark, data_dir, dated=True)
    return forecasts.daily_load(
        events, read_centres(spark, data_dir), last_archive_day(events)
    )


def predict_next_week_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict five cells to patrol per listed city in the last week, using earlier weeks.

    One row per city and selected cell, with the cell's actual event count for that week. The
    ranking favours cells that were active on many days, especially recent ones.
    """
    events = read_events(spark, data_dir, dated=True)
    return forecasts.patrol_cells(
        events, read_centres(spark, data_dir), last_archive_day(events)
    )


def predict_armed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a dangerous weapon for unlabelled and held-out reports.

    One row per distinct report outside the training set; ``armed`` is the ground-truth label where
    known. The log-odds are additive in the effects of crime, time of day and city.
    """
    return weapons.score_unseen_reports(read_reports(spark, data_dir))


def city_crime_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listed cities into five clusters by crime type distribution.

    One row per listed city that has a report with a crime description. ``group_distance`` is the
    distance from the city's vector of crime shares to its cluster centroid.
    """
    return profiles.cluster_cities(
        read_reports(spark, data_dir), read_centres(spark, data_dir)
    )


def near_repeat_contagion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each area's incidents into background and triggered events.

    One row per heatmap cell, from a self-exciting model in which an event raises the risk in its
    own and adjacent blocks for up to a week. ``branching_ratio`` is the mean number of events
    triggered by one event.
    """
    return contagion.fit(read_events(spark, data_dir)).areas()


def crime_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules that predict the weapon from city, crime type and time of day.

    One row per rule supported by at least five reports and 0.1% of reports, with a confidence of at
    least 20%. Columns that are not part of a rule's antecedent are null.
    """
    return weapons.mine_weapon_rules(read_reports(spark, data_dir))


CRIME_ASSOCIATION_RULES_SQL = """
WITH items AS MATERIALIZED (
    SELECT city, lower(trim(crime_description, ' ')) AS crime,
        (hour(date_of_occurrence) // 6)::INT AS day_quarter, lower(trim(weapon_used, ' ')) AS weapon
    FROM (SELECT DISTINCT * FROM incident_reports) WHERE weapon_used IS NOT NULL),
weapons AS (
    SELECT weapon, count(*) AS overall, sum(count(*)) OVER () AS total FROM items GROUP BY weapon),
rules AS (
    SELECT city, crime, day_quarter, weapon, count(*) AS support_count,
        sum(count(*)) OVER (PARTITION BY city, crime, day_quarter) AS meeting
    FROM items GROUP BY weapon, CUBE (city, crime, day_quarter)
    HAVING grouping(city, crime, day_quarter) < 7 AND grouping(city, crime, day_quarter)
        = 4 * (city IS NULL)::INT + 2 * (crime IS NULL)::INT + (day_quarter IS NULL)::INT)
SELECT city, crime, day_quarter, weapon, support_count, support_count / meeting AS confidence,
    confidence / (overall / total) AS lift
FROM rules JOIN weapons USING (weapon)
WHERE support_count >= 5 AND 1000 * support_count >= total AND 5 * support_count >= meeting
"""
