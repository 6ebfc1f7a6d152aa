"""Statistical tests for cell trends, local outbreaks and change points."""

import math
from collections.abc import Sequence
from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count_if,
    date_from_unix_date,
    exp,
    explode,
    expm1,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    signum,
    sqrt,
    try_divide,
    unix_date,
    when,
)

from beatwatch.functions import geo
from beatwatch.functions.sums import sum_where
from beatwatch.operators.heat import cell_counts
from beatwatch.operators.ranking import top_per_group
from beatwatch.operators.trends import days_before, filter_to_days, filter_to_last_days
from beatwatch.scratch import materialize

# The 5% significance level and its two-sided critical z-score.
SIGNIFICANCE = 0.05
SIGNIFICANT_Z = 1.96

# Expected overshoot of a Gaussian random walk over a high boundary, in step standard deviations.
_OVERSHOOT_CORRECTION = 0.583

OUTBREAK_DAYS = (1, 2, 3, 7)


def cell_trends(events: DataFrame, last_day: date | None, weeks: int = 8) -> DataFrame:
    """Run the Mann-Kendall trend test on each heat cell's weekly counts up to ``last_day``.

    ``kendall_s`` is the number of increasing week pairs minus the number of decreasing pairs.
    It ignores magnitude, so a single spike does not register as a trend.
    """
    week_index = weeks - 1 - floor(days_before(last_day) / 7)
    counts = [col(f"week_{i}") for i in range(weeks)]
    cells = (
        filter_to_last_days(events, 7 * weeks, last_day)
        .filter(geo.has_valid_coordinates())
        .groupBy(*geo.grid_cell(geo.HEAT_CELLS_PER_DEGREE))
        .agg(*[count_if(week_index == i).alias(f"week_{i}") for i in range(weeks)])
    )

    # Ties reduce the variance; each week contributes its share of its tie group's correction.
    tie_sizes = [
        sum((count == other).cast("int") for other in counts) for count in counts
    ]
    tie_correction = sum((size - 1) * (2 * size + 5) for size in tie_sizes)
    variance = (weeks * (weeks - 1) * (2 * weeks + 5) - tie_correction) / 18
    kendall_s = sum(
        signum(later - earlier) for earlier, later in combinations(counts, 2)
    )
    cell_stats = cells.select(
        *geo.CELL_COLUMNS,
        sum(counts).alias("event_count"),
        kendall_s.cast("int").alias("kendall_s"),
        sqrt(variance).alias("deviation"),
    )
    continuity_corrected_s = col("kendall_s") - signum("kendall_s")
    z_score = coalesce(try_divide(continuity_corrected_s, "deviation"), lit(0))
    trend = when(z_score > SIGNIFICANT_Z, "rising").when(
        z_score < -SIGNIFICANT_Z, "fading"
    )
    trend_columns = {"z_score": z_score, "trend": trend.otherwise("steady")}
    return cell_stats.withColumns(trend_columns).drop("deviation")


def find_most_likely_outbreaks(
    events: DataFrame,
    last_day: date | None,
    study_days: int = 28,
    outbreak_days: Sequence[int] = OUTBREAK_DAYS,
) -> DataFrame:
    """Find each city's 3x3-cell zone and recent period that most exceed the expected count.

    Uses the space-time permutation scan statistic of Kulldorff et al. (2005). The expected count
    is the zone's usual share of the city's recent events, which controls for both consistently
    busy zones and citywide spikes. Cities with no excess are omitted.

    ``p_value`` is the probability that any zone and period tested in the city is this extreme by
    chance. It is a conservative estimate based on the G-test of zone against period.
    """
    age = days_before(last_day)
    study_events = filter_to_last_days(events, study_days, last_day).dropna(
        subset="city"
    )
    cells = materialize(
        cell_counts(
            study_events, "city", least(age, lit(max(outbreak_days))).alias("age")
        )
        .withColumn("days", explode(lit(list(outbreak_days))))
        .groupBy("city", "days", *geo.CELL_COLUMNS)
        .agg(
            F.sum("event_count").alias("total"),
            sum_where(col("age") < col("days"), "event_count").alias("recent"),
        )
    )
    city_totals = cells.groupBy("city", "days").agg(
        F.sum("total").alias("city_total"), F.sum("recent").alias("city_recent")
    )
    zones = (
        cells.select("*", geo.explode_neighbour_offsets())
        .groupBy("city", "days", *geo.neighbour_cell())
        .agg(
            F.sum("total").alias("zone_total"), F.sum("recent").alias("observed_count")
        )
    )
    observed, expected, total = map(
        col, ("observed_count", "expected_count", "city_total")
    )
    llr = _log_likelihood_term(observed, expected) + _log_likelihood_term(
        total - observed, total - expected
    )
    scored = (
        zones.join(city_totals, ["city", "days"])
        .withColumn(
            "expected_count", col("zone_total") * 1.0 * col("city_recent") / total
        )
        .filter(observed > expected)
        .withColumn("log_likelihood_ratio", llr)
    )
    zone_total = col("zone_total")
    city_recent = col("city_recent")
    remainder = total - zone_total - city_recent
    g_test_llr = (
        _log_likelihood_term(observed, expected)
        + _log_likelihood_term(zone_total - observed, zone_total - expected)
        + _log_likelihood_term(city_recent - observed, city_recent - expected)
        + _log_likelihood_term(remainder + observed, remainder + expected)
    )
    z = col("z")
    upper_tail = _normal_density(z) * z / (1 + z * z)
    return (
        _most_likely_per_city(scored, "days", *geo.CELL_COLUMNS)
        .join(zones.groupBy("city").agg(F.count("*").alias("tried")), "city")
        .withColumn("z", _to_z_score(g_test_llr))
        .select(
            "city",
            *geo.CELL_COLUMNS,
            "days",
            observed,
            expected,
            "log_likelihood_ratio",
            *_significance_columns(col("tried") * upper_tail),
        )
    )


def detect_change_points(events: DataFrame, days: range) -> DataFrame:
    """Find the day boundary in ``days`` that best splits each city's events into two daily rates.

    The score is the Poisson log-likelihood ratio of two rates against one. Over a run of days with
    no events it peaks at an endpoint, so only boundaries of days with events are tested. Cities
    with a constant rate are omitted.

    ``p_value`` is the probability that any boundary scores this high under a constant rate,
    following James, James and Siegmund (1987). If daily counts are overdispersed, for example by
    bursts or weekly seasonality, the ratio is first divided by the dispersion factor.
    """
    day_index = unix_date(col("event_time").cast("date")) - days.start
    city_window = Window.partitionBy("city")
    window_sums = {
        "so_far": F.sum("count").over(city_window.orderBy("day")),
        "total": F.sum("count").over(city_window),
        "squares_so_far": F.sum(F.pow("count", 2)).over(city_window.orderBy("day")),
        "squares": F.sum(F.pow("count", 2)).over(city_window),
    }
    day_count_after_split = col("count") * (col("day") + 1 - col("split"))
    total, count_before, split = map(col, ("total", "earlier", "split"))
    candidate_splits = (
        filter_to_days(events, days)
        .dropna(subset="city")
        .groupBy("city", day_index.alias("day"))
        .count()
        .withColumns(window_sums)
        .withColumn("split", explode(array("day", col("day") + 1)))
        .withColumn("earlier", col("so_far") - day_count_after_split)
        .withColumn(
            "earlier_squares", col("squares_so_far") - F.pow(day_count_after_split, 2)
        )
        .filter(count_before * len(days) != total * split)
    )
    expected = total * split / len(days)
    llr = _log_likelihood_term(count_before, expected) + _log_likelihood_term(
        total - count_before, total - expected
    )
    scored = candidate_splits.withColumn("log_likelihood_ratio", llr)
    pearson_chi2 = (
        col("earlier_squares") * split / greatest(count_before, lit(1))
        + (col("squares") - col("earlier_squares"))
        * (len(days) - split)
        / greatest(total - count_before, lit(1))
        - total
    )
    dispersion = greatest(pearson_chi2 / max(len(days) - 2, 1), lit(1))
    z = _to_z_score(col("log_likelihood_ratio") / dispersion)
    best_splits = _most_likely_per_city(scored, "split").withColumn("z", z)
    return best_splits.select(
        "city",
        date_from_unix_date(split + days.start).alias("shift_date"),
        (count_before / split).alias("daily_before"),
        ((total - count_before) / (len(days) - split)).alias("daily_after"),
        "log_likelihood_ratio",
        *_significance_columns(_expected_false_peaks(col("z"), len(days))),
    )


def _expected_false_peaks(z: Column, num_days: int) -> Column:
    """Return the expected number of separate runs of splits above ``z`` under a constant rate."""

    def add_split_term(acc: Column, split: Column) -> Column:
        step_variance = 1 / split + 1 / (num_days - split)
        return acc + step_variance * exp(
            -_OVERSHOOT_CORRECTION * z * sqrt(step_variance)
        )

    split_sum = aggregate(sequence(lit(1), lit(num_days - 1)), lit(0.0), add_split_term)
    return _normal_density(z) * (z * split_sum + 2 / z)


def _to_z_score(log_likelihood_ratio: Column) -> Column:
    """Convert the ratio to a z-score of at least 1, as the tail approximations fail below that."""
    return sqrt(greatest(2 * log_likelihood_ratio, lit(1)))


def _normal_density(z: Column) -> Column:
    return exp(-z * z / 2) / math.sqrt(math.tau)


def _significance_columns(expected_false_positives: Column) -> list[Column]:
    """Derive ``p_value`` and ``significant`` from the expected number of false positives."""
    p_value = -expm1(-expected_false_positives)
    return [p_value.alias("p_value"), (p_value < SIGNIFICANCE).alias("significant")]


def _most_likely_per_city(scored: DataFrame, *tiebreakers: str) -> DataFrame:
    # Round so that equal ratios still tie regardless of floating-point summation order.
    return top_per_group(
        scored, ["city"], [F.round("log_likelihood_ratio", 9).desc(), *tiebreakers], 1
    )


def _log_likelihood_term(observed: Column, expected: Column) -> Column:
    return when(observed > 0, observed * log(observed / expected)).otherwise(0)
