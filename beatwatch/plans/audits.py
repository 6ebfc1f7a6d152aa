"""Data quality queries for the topic and the event archive."""

from pyspark.sql import DataFrame, SparkSession

from beatwatch.jobs import archive
from beatwatch.operators import gazetteer, quality, register
from beatwatch.plans.sql_terms import (
    DISTANCE_METRES,
    SOURCE_FAMILY,
    HAS_VALID_POSITION,
    MESSAGES,
)
from beatwatch.scratch import scratch_folder
from beatwatch.sources.tables import (
    read_messages_for_decoding,
    read_centres,
    read_events,
    read_messages,
    read_reports,
)


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that the alert job would silently drop and record the reason.

    One row per message that is not a single UTF-8 JSON object (malformed) or has no valid event
    time (bad_event_time). The quarantine table also retains the raw payload for replay.
    """
    output_dir = scratch_folder(spark, "quarantine")
    return archive.write_quarantine(
        read_messages_for_decoding(spark, data_dir), output_dir
    ).drop("payload")


QUARANTINE_BAD_MESSAGES_SQL = f"""
WITH {MESSAGES}
SELECT log_partition, log_offset, log_time,
    if(body IS NULL, 'malformed', 'bad_event_time') AS reason,
    if(json_type(body -> 'timestamp') = 'VARCHAR', time_text, NULL) AS time_text,
    octet_length(payload) AS payload_bytes
FROM decoded WHERE event_time IS NULL
"""


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload fields and their JSON types to detect schema drift on the topic.

    One row per top-level field and JSON type, with its first and last arrival time.
    ``in_alert_schema`` indicates whether the alert job reads the field.
    """
    return quality.profile_payload_fields(read_messages_for_decoding(spark, data_dir))


PAYLOAD_FIELD_CENSUS_SQL = f"""
WITH {MESSAGES},
fields AS (
    SELECT log_time, field.key AS field_name, field.type AS kind, field.value::VARCHAR AS text
    FROM objects, json_each(body) AS field
    QUALIFY field.id = max(field.id) OVER (PARTITION BY log_partition, log_offset, field.key))
SELECT field_name,
    CASE WHEN text = 'NaN' THEN 'nan' WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
        ELSE lower(kind) END AS json_kind,
    count(*) AS messages, min(log_time) AS first_seen, max(log_time) AS last_seen,
    field_name IN ('source_id', 'timestamp', 'City', 'latitude', 'longitude', 'Crime Description')
        AS in_alert_schema
FROM fields GROUP BY field_name, json_kind
"""


def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit topic partitions for offset gaps, skew and out-of-order timestamps.

    One row per partition, computed over all its messages in offset order.
    """
    return quality.audit_partitions(read_messages(spark, data_dir))


TOPIC_PARTITION_AUDIT_SQL = """
WITH steps AS (
    SELECT *, log_offset - lag(log_offset) OVER log > 1 AS skips,
        log_time < lag(log_time) OVER log AS reverses
    FROM topic_messages WINDOW log AS (PARTITION BY log_partition ORDER BY log_offset))
SELECT log_partition, count(*) AS messages, min(log_offset) AS first_offset,
    max(log_offset) AS last_offset, last_offset - first_offset + 1 - messages AS missing_offsets,
    count(*) FILTER (skips) AS gaps, count(*) FILTER (reverses) AS time_reversals,
    coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
    messages / (SELECT count(*) FROM topic_messages) AS load_share
FROM steps GROUP BY log_partition
"""


def drop_resent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate producer retries in the archive, keeping each event's first arrival.

    One row per group of events that differ only in ID and arrival time; ``copies`` is the group
    size. The stored table retains all columns.
    """
    output_dir = scratch_folder(spark, "first-arrivals")
    return archive.store_first_arrivals(
        read_events(spark, data_dir), output_dir
    ).select(
        "event_id",
        "received_at",
        "event_time",
        "source_id",
        "city",
        "copies",
        "last_received_at",
    )


DROP_RESENT_EVENTS_SQL = """
SELECT first(event_id ORDER BY received_at, event_id) AS event_id, min(received_at) AS received_at,
    event_time, source_id, city, count(*) AS copies, max(received_at) AS last_received_at
FROM incident_events
GROUP BY event_time, source_id, city, latitude, longitude, crime_description, weapon_used,
    report_id, original_date
"""


def coordinate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate event coordinates against their city's centre and count events by status.

    One row per city and status: missing, out_of_range, in_city, swapped, default_centre or
    elsewhere, whichever matches first.
    """
    return gazetteer.count_position_errors(
        read_events(spark, data_dir), read_centres(spark, data_dir)
    )


COORDINATE_AUDIT_SQL = """
SELECT e.city,
    CASE WHEN coalesce(isnan(e.latitude) OR isnan(e.longitude), true) THEN 'missing'
        WHEN abs(e.latitude) > 90 OR abs(e.longitude) > 180 THEN 'out_of_range'
        WHEN greatest(abs(e.latitude - c.latitude), abs(e.longitude - c.longitude)) <= 0.050000001
            THEN 'in_city'
        WHEN greatest(abs(e.longitude - c.latitude), abs(e.latitude - c.longitude)) <= 0.050000001
            THEN 'swapped'
        WHEN greatest(abs(e.latitude - 20.5937), abs(e.longitude - 78.9629)) <= 0.050000001
            THEN 'default_centre'
        ELSE 'elsewhere' END AS status,
    count(*) AS event_count, count(*) / sum(count(*)) OVER (PARTITION BY e.city) AS city_share
FROM incident_events e LEFT JOIN city_centres c ON e.city = c.city
GROUP BY e.city, status
"""


def unlisted_city_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest fuzzy matches for unlisted city names, which fall back to the default centre.

    One row per name missing from the city lookup table. The suggestion is the closest listed name
    within edit distance 2, ignoring case and surrounding spaces, or null if there is none.
    """
    return gazetteer.fuzzy_match_unlisted_cities(
        read_events(spark, data_dir), read_centres(spark, data_dir)
    )


# DuckDB's levenshtein compares bytes, so re-encode each pair with one byte per code point first.
UNLISTED_CITY_AUDIT_SQL = """
WITH unlisted AS (
    SELECT city, count(*) AS event_count FROM incident_events
    WHERE city IS NOT NULL AND city NOT IN (SELECT city FROM city_centres) GROUP BY city),
pairs AS (
    SELECT u.city, c.city AS suggested_city,
        regexp_extract_all(lower(trim(u.city, ' ')), '(?s).') AS typed,
        regexp_extract_all(lower(trim(c.city, ' ')), '(?s).') AS listed
    FROM unlisted u, city_centres c),
measured AS (
    SELECT city, suggested_city,
        array_to_string([chr(coalesce(list_position(listed, l), 127)) FOR l IN typed], '') AS a,
        array_to_string([chr(list_position(listed, l)) FOR l IN listed], '') AS b,
        levenshtein(coalesce(a, ''), coalesce(b, ''))::INT AS edit_distance
    FROM pairs),
best AS (
    SELECT city, suggested_city, edit_distance FROM measured WHERE edit_distance <= 2
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY edit_distance, suggested_city) = 1)
SELECT * FROM unlisted LEFT JOIN best USING (city)
"""


def repair_event_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the archive and repair city names, coordinates and event times for analysis.

    One row per distinct event, partitioned by date. ``city_repair``, ``position_repair`` and
    ``time_repair`` record the fixes applied. ``position_fault`` flags events of a listed city that
    are still at the default centre or elsewhere. All four are null for valid events.
    """
    events = read_events(spark, data_dir)
    centres = read_centres(spark, data_dir)
    return archive.write_repaired_events(
        events, centres, scratch_folder(spark, "repaired-events")
    )


REPAIR_EVENT_ARCHIVE_SQL = f"""
WITH suggestions AS ({UNLISTED_CITY_AUDIT_SQL}),
once AS (
    SELECT *, count(*) OVER same AS copies FROM incident_events
    WINDOW same AS (PARTITION BY event_time, source_id, city, latitude, longitude,
        crime_description, weapon_used, report_id, original_date)
    QUALIFY row_number() OVER (same ORDER BY received_at, event_id) = 1),
judged AS (
    SELECT once.*, suggested_city, north, east,
        [abs(latitude - spot[1]) <= 0.050000001 AND abs(longitude - spot[2]) <= 0.050000001
            FOR spot IN [[north, east], [east, north], [-north, east], [north, -east],
                [-north, -east], [20.5937, 78.9629], [78.9629, 20.5937], [-20.5937, 78.9629],
                [20.5937, -78.9629], [-20.5937, -78.9629]]] AS fits,
        fits[3] OR fits[4] OR fits[5] AS mirrors_city,
        CASE WHEN fits[1] THEN NULL WHEN fits[2] THEN 'swapped'
            WHEN mirrors_city THEN 'negated' WHEN fits[7] THEN 'swapped'
            WHEN fits[8] OR fits[9] OR fits[10] THEN 'negated'
            WHEN latitude = 0 AND longitude = 0 THEN 'cleared'
            WHEN {HAS_VALID_POSITION} OR coalesce(latitude, longitude) IS NULL THEN NULL
            ELSE 'cleared' END AS repair,
        event_time BETWEEN received_at - INTERVAL 7 DAY AND received_at + INTERVAL 5 MINUTE
            AS is_sound
    FROM once LEFT JOIN suggestions USING (city)
    LEFT JOIN city_centres AS centres(listed, north, east)
        ON listed = coalesce(suggested_city, city))
SELECT event_id, received_at, if(is_sound, event_time, received_at) AS event_time, source_id,
    coalesce(suggested_city, city) AS city,
    CASE repair WHEN 'swapped' THEN longitude WHEN 'cleared' THEN NULL
        WHEN 'negated' THEN abs(latitude) * if(mirrors_city AND north < 0, -1, 1)
        ELSE latitude END AS latitude,
    CASE repair WHEN 'swapped' THEN latitude WHEN 'cleared' THEN NULL
        WHEN 'negated' THEN abs(longitude) * if(mirrors_city AND east < 0, -1, 1)
        ELSE longitude END AS longitude,
    crime_description, weapon_used, report_id, original_date, copies,
    if(suggested_city IS NULL, NULL, 'respelled') AS city_repair, repair AS position_repair,
    CASE WHEN north IS NULL OR list_bool_or(fits[:5]) OR repair = 'cleared' THEN NULL
        WHEN list_bool_or(fits[6:]) THEN 'default_centre'
        WHEN NOT fits[1] THEN 'elsewhere' END AS position_fault,
    if(is_sound, NULL, 'from_arrival') AS time_repair,
    if(is_sound, event_time, received_at)::DATE AS event_date
FROM judged
"""


def nearest_city_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each event's nearest listed city, to fill in missing cities and detect wrong ones.

    One row per event with valid coordinates, with the great-circle distance. ``agrees`` indicates
    whether the reported city has the same centre, and is null if that city is not listed.
    """
    nearest = gazetteer.with_nearest_centre(
        read_events(spark, data_dir), read_centres(spark, data_dir)
    )
    return nearest.select("event_id", "city", "nearest_city", "distance_m", "agrees")


NEAREST_CITY_ASSIGNMENT_SQL = f"""
WITH nearest AS (
    SELECT event_id, a.city, min({{
        distance_m: {DISTANCE_METRES}, city: b.city, latitude: b.latitude, longitude: b.longitude
    }}) AS best
    FROM (SELECT * FROM incident_events WHERE {HAS_VALID_POSITION}) a, city_centres b
    GROUP BY event_id, a.city)
SELECT event_id, nearest.city, best.city AS nearest_city, best.distance_m AS distance_m,
    own.latitude = best.latitude AND own.longitude = best.longitude AS agrees
FROM nearest LEFT JOIN city_centres own ON own.city = nearest.city
"""


def reconcile_reports_with_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unsent or repeatedly sent reports and orphaned or mismatched events.

    One row per report ID in either table. An event is mismatched if no version of its report
    has the same city, crime and weapon.
    """
    return quality.reconcile(
        read_reports(spark, data_dir), read_events(spark, data_dir)
    )


RECONCILE_REPORTS_WITH_EVENTS_SQL = """
WITH filed AS (SELECT report_id, count(*) AS n FROM incident_reports GROUP BY report_id),
checked AS (
    SELECT *, NOT EXISTS (
        SELECT 1 FROM incident_reports r
        WHERE r.report_id = e.report_id AND r.city IS NOT DISTINCT FROM e.city
            AND r.crime_description IS NOT DISTINCT FROM e.crime_description
            AND r.weapon_used IS NOT DISTINCT FROM e.weapon_used) AS differs
    FROM incident_events e WHERE report_id IS NOT NULL),
sent AS (
    SELECT report_id, count(*) AS n, count(DISTINCT source_id) AS sources,
        count(*) FILTER (differs) AS differing, min(received_at) AS first_received
    FROM checked GROUP BY report_id)
SELECT report_id,
    CASE WHEN sent.n IS NULL THEN 'never_sent' WHEN filed.n IS NULL THEN 'orphan'
        ELSE 'sent' END AS status,
    coalesce(filed.n, 0) AS report_rows, coalesce(sent.n, 0) AS event_count,
    coalesce(sources, 0) AS unique_sources, coalesce(differing, 0) AS mismatched_events,
    first_received
FROM filed FULL JOIN sent USING (report_id)
"""


def source_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, completeness, latency and clock skew metrics for each source.

    One row per source. An event is late if it arrived more than a minute after its event time, and
    early if it arrived before its event time. The median lag is exact.
    """
    return quality.source_health(read_events(spark, data_dir))


SOURCE_HEALTH_SQL = f"""
WITH lagged AS (
    SELECT *, (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS lag FROM incident_events)
SELECT source_id, count(*) AS event_count, min(received_at) AS first_seen,
    max(received_at) AS last_seen, count(*) - count(lag) AS untimed_events,
    count(*) - count(*) FILTER ({HAS_VALID_POSITION}) AS unlocated_events,
    count(*) FILTER (lag > 60) AS late_events, count(*) FILTER (lag < 0) AS early_events,
    list(lag ORDER BY lag NULLS LAST)[(count(lag) + 1) // 2] AS median_lag_seconds
FROM lagged GROUP BY source_id
"""


def source_roll_call(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile archive and topic sources to find active, inactive, new and out-of-area ones.

    One row per non-null source ID. Its home location, stored in the source registry, is the median
    position of its archived events. ``stray_messages`` counts messages more than 0.1 degrees (one
    city width) from that location.
    """
    output_dir = scratch_folder(spark, "source-register")
    known_sources = archive.store_source_register(
        read_events(spark, data_dir), output_dir
    )
    return register.reconcile_sources(
        known_sources, read_messages_for_decoding(spark, data_dir)
    )


SOURCE_ROLL_CALL_SQL = f"""
WITH {MESSAGES},
homes AS (
    SELECT source_id, list(latitude ORDER BY latitude)[(count(*) + 1) // 2] AS home_latitude,
        list(longitude ORDER BY longitude)[(count(*) + 1) // 2] AS home_longitude
    FROM incident_events WHERE {HAS_VALID_POSITION} GROUP BY source_id),
seen AS (
    SELECT source_id, false AS is_live, received_at, latitude, longitude FROM incident_events
    UNION ALL SELECT source_id, true, log_time, latitude, longitude FROM objects)
SELECT source_id, {SOURCE_FAMILY} AS family,
    CASE WHEN bool_and(is_live) THEN 'new' WHEN bool_or(is_live) THEN 'heard'
        ELSE 'unheard' END AS status,
    count(*) FILTER (NOT is_live) AS archive_events, count(*) FILTER (is_live) AS live_messages,
    max(received_at) AS last_seen, home_latitude, home_longitude,
    count(*) FILTER (is_live AND {HAS_VALID_POSITION} AND (abs(latitude - home_latitude) > 0.100000001
        OR abs(longitude - home_longitude) > 0.100000001)) AS stray_messages
FROM seen LEFT JOIN homes USING (source_id) WHERE source_id IS NOT NULL
GROUP BY source_id, home_latitude, home_longitude
"""
