"""Queries for spatial hotspot analysis and spatiotemporal clustering of incidents."""

from pyspark.sql import DataFrame, SparkSession

from beatwatch.operators import happenings, hotspots, outbreaks
from beatwatch.operators.trends import last_archive_day
from beatwatch.plans.sql_terms import (
    AGE_DAYS,
    BLOCK_CELL,
    DISTANCE_METRES,
    HEAT_CELL,
    HAS_VALID_POSITION,
    MATCHED_CALLS,
    LOCATED_EVENTS,
)
from beatwatch.sources.tables import read_events


def city_top_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's top five blocks by incident count, with their share of the city total.

    One row per city and rank. A block is a 0.002-degree grid cell; ``top_crime`` is its most
    frequent crime description.
    """
    return hotspots.top_blocks(read_events(spark, data_dir))


CITY_TOP_HOTSPOTS_SQL = f"""
WITH crimes AS (
    SELECT city, {BLOCK_CELL}, crime_description, count(*) AS n
    FROM incident_events WHERE {HAS_VALID_POSITION} AND city IS NOT NULL GROUP BY ALL)
SELECT city,
    row_number() OVER (PARTITION BY city ORDER BY sum(n) DESC, cell_y, cell_x)::INT AS hotspot_rank,
    cell_y, cell_x, sum(n)::BIGINT AS event_count,
    sum(n) / sum(sum(n)) OVER (PARTITION BY city) AS city_share,
    any_value(crime_description ORDER BY n DESC, crime_description) AS top_crime
FROM crimes GROUP BY city, cell_y, cell_x QUALIFY hotspot_rank <= 5
"""


def city_crime_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure crime concentration per city to show where hotspot patrols would be effective.

    One row per non-null city, with the minimum number of blocks covering 25% and 50% of its
    geolocated events, and the Gini coefficient of its non-empty blocks.
    """
    return hotspots.compute_crime_concentration(read_events(spark, data_dir))


CITY_CRIME_CONCENTRATION_SQL = f"""
WITH blocks AS (
    SELECT city, {BLOCK_CELL}, count(*) AS n
    FROM incident_events WHERE {HAS_VALID_POSITION} AND city IS NOT NULL GROUP BY ALL),
ranked AS (
    SELECT city, n, row_number() OVER busiest AS place, sum(n) OVER busiest - n AS above,
        sum(n) OVER (PARTITION BY city) AS total
    FROM blocks WINDOW busiest AS (PARTITION BY city ORDER BY n DESC, cell_y, cell_x))
SELECT city, sum(n)::BIGINT AS event_count, count(*) AS occupied_blocks,
    count(*) FILTER (4 * above < total) AS blocks_for_quarter,
    count(*) FILTER (2 * above < total) AS blocks_for_half,
    (count(*) + 1 - 2 * sum(place * n) / sum(n)) / count(*) AS gini
FROM ranked GROUP BY city
"""


def emerging_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cells whose incident count in the last week is more than twice the baseline.

    One row per such cell with more than three recent events. The baseline is the mean of the
    previous four weeks; ``growth`` is null when it is zero.
    """
    return hotspots.find_emerging_hotspots(read_events(spark, data_dir, dated=True))


EMERGING_HOTSPOTS_SQL = f"""
WITH horizon AS (SELECT max(received_at)::DATE + INTERVAL 1 DAY AS midnight FROM incident_events)
SELECT {HEAT_CELL},
    count(*) FILTER (event_time >= midnight - INTERVAL 7 DAY) AS recent_count,
    count(*) FILTER (event_time < midnight - INTERVAL 7 DAY) AS baseline_count,
    4 * recent_count / nullif(baseline_count, 0) AS growth
FROM incident_events, horizon
WHERE {HAS_VALID_POSITION} AND event_time >= midnight - INTERVAL 35 DAY AND event_time < midnight
GROUP BY cell_y, cell_x HAVING recent_count > 3 AND 2 * recent_count > baseline_count
"""


def hotspot_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect monotonic trends in each cell's incident counts over the last eight weeks.

    One row per cell with an event in that period, with its Mann-Kendall test statistic. ``trend``
    is rising or fading if significant at the 5% level, otherwise steady.
    """
    events = read_events(spark, data_dir, dated=True)
    return outbreaks.cell_trends(events, last_archive_day(events))


HOTSPOT_TRENDS_SQL = f"""
WITH aged AS MATERIALIZED (
    SELECT *, 7 - age // 7 AS week
    FROM (SELECT {HEAT_CELL}, {AGE_DAYS} AS age FROM incident_events WHERE {HAS_VALID_POSITION})),
weekly AS MATERIALIZED (
    SELECT cell_y, cell_x, week, count(age) AS n
    FROM (SELECT DISTINCT cell_y, cell_x, w AS week FROM aged, range(8) AS weeks(w))
    LEFT JOIN (FROM aged WHERE age >= 0) USING (cell_y, cell_x, week) GROUP BY ALL),
signs AS (
    SELECT cell_y, cell_x, sum(sign(b.n - a.n))::INT AS kendall_s
    FROM weekly a JOIN weekly b USING (cell_y, cell_x) WHERE a.week < b.week GROUP BY ALL),
spreads AS (
    SELECT cell_y, cell_x, sum(n * t)::BIGINT AS event_count,
        (8 * 7 * 21 - sum(t * (t - 1) * (2 * t + 5))) / 18 AS variance
    FROM (SELECT cell_y, cell_x, n, count(*) AS t FROM weekly GROUP BY ALL) GROUP BY ALL)
SELECT cell_y, cell_x, event_count, kendall_s,
    if(variance = 0, 0, (kendall_s - sign(kendall_s)) / sqrt(variance)) AS z_score,
    CASE WHEN z_score > 1.96 THEN 'rising' WHEN z_score < -1.96 THEN 'fading'
        ELSE 'steady' END AS trend
FROM signs JOIN spreads USING (cell_y, cell_x) WHERE event_count > 0
"""


def city_outbreak_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's most likely outbreak zone and period using a space-time scan statistic.

    One row per city with an above-expected count in the last 1, 2, 3 or 7 days of a 28-day window.
    The cell is the centre of a 3x3 zone. Most cities have no real outbreak: only ``significant``
    rows, whose ``p_value`` is below 5% after multiple-testing correction, are evidence of one.
    """
    events = read_events(spark, data_dir, dated=True)
    return outbreaks.find_most_likely_outbreaks(events, last_archive_day(events))


CITY_OUTBREAK_SCAN_SQL = f"""
WITH studied AS MATERIALIZED (
    SELECT * FROM (SELECT city, {HEAT_CELL}, {AGE_DAYS} AS age FROM incident_events WHERE {HAS_VALID_POSITION}),
        unnest([1, 2, 3, 7]) AS spans(days)
    WHERE age BETWEEN 0 AND 27),
cities AS (
    SELECT city, days, count(*) AS total, count(*) FILTER (age < days) AS recent
    FROM studied GROUP BY ALL),
zones AS (
    SELECT city, (cell_y + dy)::INT AS cell_y, (cell_x + dx)::INT AS cell_x, days,
        count(*) FILTER (age < days) AS seen, count(*) * recent / total AS due, total,
        count(*) AS zone, recent, total - zone - recent AS neither,
        count(*) OVER (PARTITION BY city) AS tried
    FROM studied JOIN cities USING (city, days),
        range(-1, 2) AS north(dy), range(-1, 2) AS east(dx)
    GROUP BY 1, 2, 3, 4, recent, total),
tested AS (
    SELECT *, sqrt(greatest(1, 2 * list_sum([if(pair[1] > 0, pair[1] * ln(pair[1] / pair[2]), 0)
        FOR pair IN [[seen, due], [zone - seen, zone - due], [recent - seen, recent - due],
            [neither + seen, neither + due]]]))) AS z
    FROM zones WHERE seen > due)
SELECT city, cell_y, cell_x, days, seen AS observed_count, due AS expected_count,
    seen * ln(seen / due) + (total - seen) * ln(greatest(total - seen, 1) / (total - due))
        AS log_likelihood_ratio,
    1 - exp(-tried * exp(-z * z / 2) / sqrt(2 * pi()) * z / (1 + z * z)) AS p_value,
    p_value < 0.05 AS significant
FROM tested
QUALIFY row_number() OVER (
    PARTITION BY city ORDER BY round(log_likelihood_ratio, 9) DESC, days, cell_y, cell_x) = 1
"""


def hotspot_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a Getis-Ord score per cell to distinguish significant hotspots from noise.

    One row per city and non-empty cell. ``z_score`` compares the non-empty cells in its 3x3
    neighbourhood with those of the whole city, and is null when the variance is zero or undefined.
    """
    return hotspots.getis_ord_scores(read_events(spark, data_dir))


HOTSPOT_SIGNIFICANCE_SQL = f"""
WITH cells AS (
    SELECT city, {HEAT_CELL}, count(*) AS event_count
    FROM incident_events WHERE {HAS_VALID_POSITION} AND city IS NOT NULL GROUP BY ALL),
cities AS (
    SELECT city, count(*) AS n, sum(event_count) AS t, sum(event_count * event_count) AS q
    FROM cells GROUP BY city),
blocks AS (
    SELECT a.*, count(*)::INT AS w, sum(b.event_count)::BIGINT AS s
    FROM cells a JOIN cells b
        ON a.city = b.city AND abs(a.cell_y - b.cell_y) <= 1 AND abs(a.cell_x - b.cell_x) <= 1
    GROUP BY ALL)
SELECT city, cell_y, cell_x, event_count, w AS block_cells, s AS block_events,
    (n * s - w * t) / nullif(sqrt((n * q - t * t) * w * (n - w) / nullif(n - 1, 0)), 0) AS z_score
FROM blocks JOIN cities USING (city)
"""


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent dense blocks into hotspot regions (connected components).

    One row per region, identified by its southernmost, then westernmost, block. A dense block has
    at least twice the mean count of non-empty blocks. Diagonal neighbours count as adjacent.
    """
    return hotspots.find_hot_regions(read_events(spark, data_dir))


HOTSPOT_REGIONS_SQL = f"""
WITH RECURSIVE dense AS MATERIALIZED (
    SELECT {BLOCK_CELL}, count(*) AS n, row_number() OVER (ORDER BY cell_y, cell_x) AS id
    FROM incident_events WHERE {HAS_VALID_POSITION} GROUP BY cell_y, cell_x
    QUALIFY n * count(*) OVER () >= 2 * sum(n) OVER ()),
touching AS MATERIALIZED (
    SELECT a.id, b.id AS other
    FROM dense a, range(-1, 2) AS north(dy), range(-1, 2) AS east(dx), dense b
    WHERE b.cell_y = a.cell_y + dy AND b.cell_x = a.cell_x + dx),
reached AS (
    SELECT id, id AS origin FROM dense
    UNION
    SELECT other, origin FROM reached JOIN touching USING (id) WHERE origin < other),
regions AS (SELECT id, min(origin) AS region FROM reached GROUP BY id)
SELECT arg_min(cell_y, id) AS region_y, arg_min(cell_x, id) AS region_x, count(*) AS cell_count,
    sum(n)::BIGINT AS event_count, max(n) AS peak_count, max(cell_y) AS max_y,
    min(cell_x) AS min_x, max(cell_x) AS max_x
FROM dense JOIN regions USING (id) GROUP BY region
"""


def repeat_location_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate at which each crime type recurs in the same block within a week.

    One row per crime type, ignoring case and surrounding spaces. A repeat requires a prior event
    at least an hour older, which excludes duplicate reports of the same incident.
    """
    return hotspots.repeat_rates(read_events(spark, data_dir))


REPEAT_LOCATION_RATES_SQL = f"""
WITH strikes AS MATERIALIZED (
    SELECT upper(trim(crime_description, ' ')) AS crime, {BLOCK_CELL}, event_time
    FROM incident_events
    WHERE {HAS_VALID_POSITION} AND event_time IS NOT NULL AND crime_description IS NOT NULL),
judged AS (
    SELECT crime, count(*) OVER (PARTITION BY crime, cell_y, cell_x ORDER BY event_time
        RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 HOUR PRECEDING) > 0 AS is_repeat
    FROM strikes)
SELECT crime, count(*) AS event_count, count(*) FILTER (is_repeat) AS repeat_count,
    repeat_count / event_count AS repeat_rate
FROM judged GROUP BY crime
"""

# CTE "near": every ordered pair of events within 200 metres and ten minutes.
_NEAR_PAIRS = f"""{LOCATED_EVENTS},
near AS MATERIALIZED (
    SELECT a.event_id, a.family, b.event_id AS other, b.family AS other_family
    FROM placed a JOIN placed b ON b.event_time
        BETWEEN a.event_time - INTERVAL 600 SECOND AND a.event_time + INTERVAL 600 SECOND
    WHERE {DISTANCE_METRES} <= 200)"""


def corroborated_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incidents corroborated by an event from a different source family.

    One row per event that has an event of another source family within 200 metres and ten minutes,
    with the number of such events and families.
    """
    return happenings.find_corroborated_events(read_events(spark, data_dir))


CORROBORATED_INCIDENTS_SQL = f"""
WITH {_NEAR_PAIRS}
SELECT event_id, family, count(*) AS confirming_events,
    count(DISTINCT other_family)::INT AS confirming_families
FROM near WHERE family <> other_family GROUP BY event_id, family
"""


def source_corroboration_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often other source families corroborate each source, to find unreliable ones.

    One row per source with a geolocated, timestamped event. ``trust_floor`` is the lower bound of
    the 95% Wilson score interval for its confirmed share.
    """
    return happenings.corroboration_rates(read_events(spark, data_dir))


SOURCE_CORROBORATION_RATES_SQL = f"""
WITH {_NEAR_PAIRS},
judged AS (SELECT event_id, bool_or(family <> other_family) AS is_confirmed FROM near GROUP BY ALL),
sources AS (
    SELECT source_id, count(*) AS n, count(*) FILTER (is_confirmed) AS k
    FROM judged JOIN incident_events USING (event_id) GROUP BY source_id)
SELECT source_id, n AS event_count, k AS confirmed_events, k / n AS confirmed_share,
    (k + 1.96 ** 2 / 2 - 1.96 * sqrt(k * (n - k) / n + 1.96 ** 2 / 4)) / (n + 1.96 ** 2)
        AS trust_floor
FROM sources
"""


def sos_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the police response rate and response times for SOS calls per city.

    One row per city with a call. A call is answered if a police event follows within 200 metres
    and ten minutes. Percentiles are exact and cover answered calls only.
    """
    return happenings.response_time_stats(read_events(spark, data_dir))


SOS_RESPONSE_TIMES_SQL = f"""
WITH {MATCHED_CALLS},
cities AS (
    SELECT city, count(*) AS sos_calls, count(response_seconds) AS n,
        list(response_seconds ORDER BY response_seconds NULLS LAST) AS waits
    FROM calls GROUP BY city)
SELECT city, sos_calls, n AS answered_calls, n / sos_calls AS answered_share,
    waits[(n + 1) // 2] AS median_seconds, waits[(9 * n + 9) // 10] AS p90_seconds
FROM cities
"""


def incident_density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster events by location and time using DBSCAN.

    One row per geolocated, timestamped event, labelled core, border or noise. A core point has at
    least four events, including itself, within 200 metres and ten minutes. ``cluster_id`` is the
    smallest core event id in the cluster.
    """
    return happenings.find_density_clusters(read_events(spark, data_dir))


INCIDENT_DENSITY_CLUSTERS_SQL = f"""
WITH RECURSIVE {_NEAR_PAIRS},
from_cores AS MATERIALIZED (
    SELECT event_id, other FROM near QUALIFY count(*) OVER (PARTITION BY event_id) >= 4),
reached AS (
    SELECT event_id, event_id AS origin FROM from_cores
    UNION
    SELECT other, origin FROM reached JOIN from_cores USING (event_id)),
clusters AS (SELECT event_id, min(origin) AS cluster_id FROM reached GROUP BY event_id)
SELECT event_id,
    CASE WHEN event_id IN (SELECT event_id FROM from_cores) THEN 'core'
        WHEN cluster_id IS NOT NULL THEN 'border' ELSE 'noise' END AS cluster_role,
    cluster_id, nullif(count(cluster_id) OVER (PARTITION BY cluster_id), 0) AS cluster_size
FROM placed LEFT JOIN clusters USING (event_id)
"""
