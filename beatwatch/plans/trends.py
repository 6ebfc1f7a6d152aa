"""Time-series trend queries over incidents and reports."""

from pyspark.sql import DataFrame, SparkSession

from beatwatch.operators import outbreaks, reports, trends
from beatwatch.plans.sql_terms import (
    IS_ARMED,
    ARMED_COUNT,
    HEADER_METRICS,
    TIMED_EVENTS,
)
from beatwatch.sources.tables import read_centres, read_events, read_reports


def city_surge_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each city's hourly event count against the same hour over the previous two weeks.

    Returns one row per non-null city and hour that has events. The score is the excess over the
    baseline in Poisson standard deviations, which makes large and small cities comparable.
    """
    return trends.surge_scores(read_events(spark, data_dir))


CITY_SURGE_SCORES_SQL = f"""
WITH {TIMED_EVENTS},
hours AS (
    SELECT city, date_trunc('hour', event_time) AS hour_start, count(*) AS event_count
    FROM timed WHERE city IS NOT NULL GROUP BY ALL)
SELECT a.*, coalesce(sum(b.event_count), 0)::BIGINT AS baseline_count,
    (14 * a.event_count - baseline_count) / sqrt(14 * (baseline_count + 14)) AS surge_score
FROM hours a LEFT JOIN hours b ON a.city = b.city AND hour(a.hour_start) = hour(b.hour_start)
    AND a.hour_start::DATE - b.hour_start::DATE BETWEEN 1 AND 14
GROUP BY a.city, a.hour_start, a.event_count
"""


def city_load_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the most likely change point in each city's daily event count.

    Returns one row per non-null city whose daily count is not constant, with the daily mean before
    and since ``shift_date``. Most candidates are noise: only ``significant`` rows, whose
    ``p_value`` is below 0.05 after adjusting for multiple comparisons, indicate a real change.
    """
    events = read_events(spark, data_dir, dated=True)
    return outbreaks.detect_change_points(events, trends.archive_days(events))


CITY_LOAD_SHIFTS_SQL = """
WITH span AS (
    SELECT min(received_at)::DATE AS opening, max(received_at)::DATE + 1 AS closing
    FROM incident_events),
splits AS (SELECT *, opening + unnest(range(1, closing - opening))::INT AS shift_date FROM span),
daily AS (SELECT city, event_time::DATE AS day, count(*) AS n FROM incident_events GROUP BY ALL),
sides AS (
    SELECT city, shift_date, shift_date - opening AS s, closing - shift_date AS t,
        sum(if(day < shift_date, n, 0)) AS a, sum(n) - a AS b,
        sum(if(day < shift_date, n * n, 0)) AS aa, sum(n * n) - aa AS bb
    FROM daily, splits
    WHERE city IS NOT NULL AND day >= opening AND day < closing GROUP BY 1, 2, 3, 4),
best AS (
    SELECT *, aa * s / greatest(a, 1) + bb * t / greatest(b, 1) - a - b AS pearson,
        a * ln(greatest(a, 1) / s) + b * ln(greatest(b, 1) / t) - (a + b) * ln((a + b) / (s + t))
            AS ratio,
        sqrt(greatest(1, 2 * ratio / greatest(1, pearson / greatest(s + t - 2, 1)))) AS z
    FROM sides WHERE a * t <> b * s
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY round(ratio, 9) DESC, shift_date) = 1)
SELECT city, shift_date, a / s AS daily_before, b / t AS daily_after, ratio AS log_likelihood_ratio,
    1 - exp(-exp(-z * z / 2) / sqrt(2 * pi()) * (2 / z + z * list_sum([w * exp(-0.583 * z * sqrt(w))
        FOR w IN [1 / k + 1 / (s + t - k) FOR k IN range(1, s + t)]]))) AS p_value,
    p_value < 0.05 AS significant
FROM best
"""


def city_daily_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily scorecard per city that combines the header metrics with alert results.

    Returns one row per city and event date, with counts of incidents, armed incidents, sources
    and critical minutes, plus the peak minute.
    """
    return trends.daily_scorecard(read_events(spark, data_dir))


CITY_DAILY_SCORECARD_SQL = f"""
WITH {TIMED_EVENTS},
counted AS (SELECT *, count(*) OVER (PARTITION BY city, window_start) AS n FROM timed)
SELECT city, event_time::DATE AS event_date, {HEADER_METRICS},
    count(DISTINCT window_start) FILTER (n > 3) AS critical_minutes,
    count(*) FILTER (n > 3 AND {IS_ARMED}) AS armed_in_critical, max(n) AS peak_count,
    first(window_start ORDER BY n DESC, window_start) AS peak_start
FROM counted GROUP BY city, event_date
"""


def top_crimes_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each city's three most frequent crimes and compare their local and overall shares.

    Returns one row per city and rank. Crime descriptions are trimmed and case-normalized. A
    ``location_quotient`` above 1 means that the crime is overrepresented in the city.
    """
    return trends.top_crimes(read_events(spark, data_dir))


TOP_CRIMES_PER_CITY_SQL = """
WITH counts AS (
    SELECT city, upper(trim(crime_description, ' ')) AS crime, count(*) AS n
    FROM incident_events WHERE city IS NOT NULL AND crime_description IS NOT NULL GROUP BY ALL)
SELECT city, row_number() OVER (PARTITION BY city ORDER BY n DESC, crime)::INT AS crime_rank,
    crime, n AS event_count, n / sum(n) OVER (PARTITION BY city) AS city_share,
    city_share / (sum(n) OVER (PARTITION BY crime) / sum(n) OVER ()) AS location_quotient
FROM counts QUALIFY crime_rank <= 3
"""


def hour_of_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each city's events by day of week and hour, for shift planning.

    Returns one row per city in ``city_centres`` and each of the week's 168 hours, including hours
    without events. Days run from Monday (1) to Sunday (7).
    """
    return trends.hour_of_week_counts(
        read_events(spark, data_dir), read_centres(spark, data_dir)
    )


HOUR_OF_WEEK_PROFILE_SQL = f"""
WITH slots AS (
    SELECT city, day::INT AS day_of_week, hour::INT AS hour_of_day
    FROM city_centres, range(1, 8) AS days(day), range(24) AS hours(hour)),
slotted AS (
    SELECT *, isodow(event_time)::INT AS day_of_week, hour(event_time)::INT AS hour_of_day
    FROM incident_events)
SELECT city, day_of_week, hour_of_day, count(event_id) AS event_count, {ARMED_COUNT} AS armed_count,
    event_count / nullif(sum(event_count) OVER (PARTITION BY city), 0) AS week_share
FROM slots LEFT JOIN slotted USING (city, day_of_week, hour_of_day)
GROUP BY city, day_of_week, hour_of_day
"""


def monthly_report_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports per city and month, with month-over-month and year-over-year comparisons.

    Returns one row per non-null city and month of occurrence. Duplicates and amended versions of
    a report are counted once.
    """
    return trends.monthly_trend(read_reports(spark, data_dir))


MONTHLY_REPORT_TREND_SQL = """
WITH months AS (
    SELECT city, date_trunc('month', date_of_occurrence)::DATE AS month_start,
        count(DISTINCT report_id) AS report_count
    FROM incident_reports WHERE city IS NOT NULL AND date_of_occurrence IS NOT NULL GROUP BY ALL)
SELECT m.*, coalesce(p.report_count, 0) AS previous_month_count,
    coalesce(y.report_count, 0) AS previous_year_count,
    (m.report_count - y.report_count) / y.report_count AS year_change,
    sum(m.report_count) OVER (PARTITION BY m.city, year(m.month_start)
        ORDER BY m.month_start)::BIGINT AS year_to_date
FROM months m
LEFT JOIN months p ON p.city = m.city AND p.month_start = m.month_start - INTERVAL 1 MONTH
LEFT JOIN months y ON y.city = m.city AND y.month_start = m.month_start - INTERVAL 1 YEAR
"""


def reporting_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reporting delay statistics for each crime type.

    Returns one row per crime, with exact percentiles in seconds. Exact duplicates are dropped, and
    reports with a missing date or a negative delay are counted separately.
    """
    return reports.delay_statistics(read_reports(spark, data_dir))


REPORTING_DELAY_STATS_SQL = """
WITH delays AS (
    SELECT upper(trim(crime_description, ' ')) AS crime,
        floor((epoch_us(date_reported) - epoch_us(date_of_occurrence)) / 1e6)::BIGINT AS delay
    FROM (SELECT DISTINCT * FROM incident_reports)),
crimes AS (
    SELECT crime, count(*) AS report_count, count(*) - count(delay) AS undated_count,
        count(*) FILTER (delay < 0) AS negative_count,
        list(delay ORDER BY delay) FILTER (delay >= 0) AS usable
    FROM delays GROUP BY crime)
SELECT * EXCLUDE (usable), usable[(len(usable) + 1) // 2] AS median_seconds,
    usable[(9 * len(usable) + 9) // 10] AS p90_seconds, usable[-1] AS max_seconds
FROM crimes
"""
