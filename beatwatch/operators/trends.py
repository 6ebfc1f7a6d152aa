"""Hourly, daily, weekly and monthly incident trends per city."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    hour,
    lit,
    month,
    sequence,
    sqrt,
    trunc,
    try_divide,
    unix_date,
    weekday,
    window,
    year,
)

from beatwatch.functions.clock import MICROS_PER_DAY, from_epoch_micros
from beatwatch.functions.incidents import CRITICAL_THRESHOLD, normalized_crime, is_armed
from beatwatch.functions.sums import sum_where
from beatwatch.operators.alerts import peak_minute, with_peak
from beatwatch.operators.joins import null_safe_outer_join
from beatwatch.operators.ranking import top_per_group
from beatwatch.operators.threats import window_counts
from beatwatch.scratch import materialize


def last_archive_day(events: DataFrame) -> date | None:
    """Return the latest arrival date. Unlike event times, arrival times use a trusted clock."""
    return events.agg(F.max("received_at").cast("date")).first()[0]


def archive_days(events: DataFrame) -> range:
    """Return the range of epoch days from the first arrival through the last."""
    bounds = [
        unix_date(agg_fn("received_at").cast("date")) for agg_fn in (F.min, F.max)
    ]
    first_day, last_day = events.agg(*bounds).fillna(0).first()
    return range(first_day, last_day + 1)


def days_before(day: date | None) -> Column:
    """Return the number of calendar days from ``event_time`` to ``day``; 0 on the same day."""
    return datediff(lit(day).cast("date"), col("event_time").cast("date"))


def dated_within(epoch_days: range) -> Column:
    """Check that ``event_time`` is in ``epoch_days``, using two bounds for predicate pushdown."""
    start, end = (
        from_epoch_micros(lit(day * MICROS_PER_DAY))
        for day in (epoch_days.start, epoch_days.stop)
    )
    return (col("event_time") >= start) & (col("event_time") < end)


def filter_to_days(events: DataFrame, epoch_days: range) -> DataFrame:
    """Filter events with :func:`dated_within`, pruning ``event_date`` partitions if present."""
    if "event_date" in events.columns:
        events = events.filter(
            unix_date("event_date").between(epoch_days.start, epoch_days.stop - 1)
        )
    return events.filter(dated_within(epoch_days))


def filter_to_last_days(
    events: DataFrame, num_days: int, last_day: date | None
) -> DataFrame:
    """Return the events in the ``num_days`` days through ``last_day``, or no rows if it is None."""
    end = (last_day - date(1970, 1, 1)).days + 1 if last_day else 0
    return filter_to_days(events, range(end - num_days if last_day else 0, end))


def surge_scores(events: DataFrame, baseline_days: int = 14) -> DataFrame:
    """Score each city's hourly event count against the same hour of the preceding days.

    The score is ``(count - mean) / sqrt(mean + 1)``, with the mean taken over ``baseline_days``.
    """
    hourly_counts = (
        events.filter(col("city").isNotNull())
        .select("city", window("event_time", "1 hour").start.alias("hour_start"))
        .groupBy("city", "hour_start")
        .agg(count("*").alias("event_count"))
    )
    baseline_window = (
        Window.partitionBy("city", hour("hour_start"))
        .orderBy(unix_date(col("hour_start").cast("date")))
        .rangeBetween(-baseline_days, -1)
    )
    baseline = col("baseline_count")
    excess = baseline_days * col("event_count") - baseline
    return hourly_counts.withColumn(
        "baseline_count", coalesce(F.sum("event_count").over(baseline_window), lit(0))
    ).withColumn(
        "surge_score", excess / sqrt(baseline_days * (baseline + baseline_days))
    )


def daily_scorecard(
    events: DataFrame, threshold: int = CRITICAL_THRESHOLD
) -> DataFrame:
    """Compute the summary metrics, critical minutes and peak minute per city and day."""
    is_critical = col("crime_count") > threshold
    alerts = (
        window_counts(events, count_if(is_armed()).alias("armed"))
        .groupBy("city", col("window_start").cast("date").alias("event_date"))
        .agg(
            F.sum("crime_count").alias("total_incidents"),
            F.sum("armed").alias("critical_alerts"),
            count_if(is_critical).alias("critical_minutes"),
            sum_where(is_critical, "armed").alias("armed_in_critical"),
            peak_minute(),
        )
    )
    source_counts = (
        events.filter(col("event_time").isNotNull())
        .groupBy("city", col("event_time").cast("date").alias("event_date"))
        .agg(count_distinct("source_id").alias("unique_sources"))
    )
    return null_safe_outer_join(
        ["city", "event_date"], with_peak(alerts), source_counts
    ).select(
        "city",
        "event_date",
        "total_incidents",
        "critical_alerts",
        "unique_sources",
        "critical_minutes",
        "armed_in_critical",
        "peak_count",
        "peak_start",
    )


def top_crimes(events: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each city's most frequent crimes with their location quotient (city / overall share)."""
    counts = materialize(
        events.dropna(subset=["city", "crime_description"])
        .groupBy("city", normalized_crime().alias("crime"))
        .agg(count("*").alias("event_count"))
    )
    grand_total = counts.agg(F.sum("event_count")).scalar()
    city_totals = counts.groupBy("city").agg(F.sum("event_count").alias("city_events"))
    crime_totals = counts.groupBy("crime").agg(
        F.sum("event_count").alias("crime_events")
    )
    city_share = col("event_count") / col("city_events")
    return (
        top_per_group(
            counts, ["city"], [desc("event_count"), "crime"], top_n, "crime_rank"
        )
        .join(city_totals, "city")
        .join(crime_totals, "crime")
        .select(
            "city",
            "crime_rank",
            "crime",
            "event_count",
            city_share.alias("city_share"),
            (city_share / (col("crime_events") / grand_total)).alias(
                "location_quotient"
            ),
        )
    )


def hour_of_week_counts(events: DataFrame, centres: DataFrame) -> DataFrame:
    """Compute counts and weekly share for all 168 hours of the week, per city in ``centres``."""
    counts = (
        events.join(centres, "city", "semi")
        .groupBy(
            "city",
            (weekday(col("event_time").cast("date")) + 1).alias("day_of_week"),
            hour("event_time").alias("hour_of_day"),
        )
        .agg(count("*").alias("event_count"), count_if(is_armed()).alias("armed_count"))
    )
    grid = centres.select(
        "city", explode(sequence(lit(1), lit(7))).alias("day_of_week")
    ).withColumn("hour_of_day", explode(sequence(lit(0), lit(23))))
    city_total = F.sum("event_count").over(Window.partitionBy("city"))
    return (
        grid.join(counts, grid.columns, "left")
        .fillna(0, ["event_count", "armed_count"])
        .withColumn("week_share", try_divide("event_count", city_total))
    )


def monthly_trend(reports: DataFrame) -> DataFrame:
    """Count distinct reports per city and occurrence month, with prior-period and YTD metrics."""
    month_start = trunc(col("date_of_occurrence").cast("date"), "month")
    monthly_counts = (
        reports.dropna(subset=["city", "date_of_occurrence"])
        .groupBy("city", month_start.alias("month_start"))
        .agg(count_distinct("report_id").alias("report_count"))
    )
    month_index = 12 * year("month_start") + month("month_start")
    month_window = Window.partitionBy("city").orderBy(month_index)

    def lagged_count(months_back: int) -> Column:
        lag_window = month_window.rangeBetween(-months_back, -months_back)
        return coalesce(F.sum("report_count").over(lag_window), lit(0))

    ytd_window = Window.partitionBy("city", year("month_start")).orderBy("month_start")
    previous_year_count = col("previous_year_count")
    return monthly_counts.withColumns(
        {
            "previous_month_count": lagged_count(1),
            "previous_year_count": lagged_count(12),
        }
    ).withColumns(
        {
            "year_change": try_divide(
                col("report_count") - previous_year_count, previous_year_count
            ),
            "year_to_date": F.sum("report_count").over(ytd_window),
        }
    )
