"""The terms of the domain in DuckDB SQL, shared by the statements that cross-check the queries."""

IS_ARMED = (
    "coalesce(regexp_matches(weapon_used, 'firearm|knife|explosive', 'i'), false)"
)
ARMED_COUNT = f"count(*) FILTER ({IS_ARMED})"

# NaN is tested on its own: DuckDB skips a range test that the Parquet statistics seem to imply.
HAS_VALID_POSITION = (
    "isfinite(latitude + longitude) AND abs(latitude) <= 90 AND abs(longitude) <= 180"
)

SOURCE_FAMILY = """CASE WHEN contains(source_id, 'CCTV') THEN 'CCTV'
    WHEN contains(source_id, 'POLICE') THEN 'POLICE' WHEN contains(source_id, 'DRONE') THEN 'DRONE'
    WHEN contains(source_id, 'SOS') THEN 'SOS' ELSE 'OTHER' END"""

ICON_COLOR = f"""CASE {SOURCE_FAMILY} WHEN 'CCTV' THEN 'blue' WHEN 'POLICE' THEN 'darkblue'
    WHEN 'DRONE' THEN 'green' WHEN 'SOS' THEN 'red' ELSE 'gray' END"""

THREAT_LEVEL = """CASE WHEN crime_count > 3 THEN '🔴 CRITICAL'
    WHEN crime_count > 0 THEN '🟡 MODERATE' ELSE '🟢 LOW' END AS threat_level"""

HEADER_METRICS = f"""count(*) AS total_incidents, {ARMED_COUNT} AS critical_alerts,
    count(DISTINCT source_id) AS unique_sources"""

HEAT_CELL = (
    "floor(latitude * 100)::INT AS cell_y, floor(longitude * 100)::INT AS cell_x"
)
BLOCK_CELL = (
    "floor(latitude * 500)::INT AS cell_y, floor(longitude * 500)::INT AS cell_x"
)

# Metres between the positions of the rows named a and b.
DISTANCE_METRES = """2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude))
    * pow(sin(radians(b.longitude - a.longitude) / 2), 2))))"""

# The table "timed": archived events that have a time, with their clock minute.
TIMED_EVENTS = """timed AS (
    SELECT *, date_trunc('minute', event_time) AS window_start
    FROM incident_events WHERE event_time IS NOT NULL)"""

# The table "placed": archived events that have a time and a position.
LOCATED_EVENTS = f"""placed AS MATERIALIZED (
    SELECT event_id, event_time, city, latitude, longitude, {SOURCE_FAMILY} AS family
    FROM incident_events WHERE {HAS_VALID_POSITION} AND event_time IS NOT NULL)"""

# The table "calls": SOS events with the first police event nearby, if there was one.
MATCHED_CALLS = f"""{LOCATED_EVENTS},
matches AS (
    SELECT a.event_id, b.event_id AS police_event_id,
        (epoch_us(b.event_time) - epoch_us(a.event_time)) // 1000000 AS response_seconds
    FROM placed a JOIN placed b
        ON b.event_time BETWEEN a.event_time AND a.event_time + INTERVAL 600 SECOND
    WHERE a.family = 'SOS' AND b.family = 'POLICE' AND {DISTANCE_METRES} <= 200
    QUALIFY row_number() OVER (PARTITION BY a.event_id ORDER BY b.event_time, b.event_id) = 1),
calls AS (
    SELECT event_id AS sos_event_id, city, event_time AS sos_time, police_event_id, response_seconds
    FROM placed LEFT JOIN matches USING (event_id) WHERE family = 'SOS')"""

# Calendar days from an archived event to the day of the last arrival.
AGE_DAYS = "(SELECT max(received_at)::DATE FROM incident_events) - event_time::DATE"


def parse_timestamp(text: str) -> str:
    """The time that an expression spells as yyyy-MM-dd HH:mm:ss, else null."""
    return rf"""CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d')
        THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S') END"""


def _text_field(name: str) -> str:
    # DuckDB would drop the spaces of an array or object, so a flat one is cut from the payload.
    return rf"""CASE WHEN json_type(body -> '{name}') IN ('ARRAY', 'OBJECT')
        THEN regexp_extract(body, '"{name}"\s*:\s*(\[.*?\]|\{{.*?\}})', 1)
        WHEN (body -> '{name}')::VARCHAR <> 'NaN' THEN body ->> '{name}' END"""


def number_field(name: str) -> str:
    """A field of a message's ``body`` if it is a JSON number, else null."""
    return f"""CASE WHEN json_type(body -> '{name}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN nullif(TRY_CAST(body ->> '{name}' AS DOUBLE), 'NaN'::DOUBLE) END"""


# The tables "decoded" (all messages), "objects" (those that are JSON objects) and "timed".
MESSAGES = f"""texts AS MATERIALIZED (
    SELECT *, TRY_CAST(try(decode(payload)) AS JSON) AS parsed FROM topic_messages),
bodies AS MATERIALIZED (
    SELECT *, if(json_type(parsed) = 'OBJECT', parsed, NULL) AS body FROM texts),
decoded AS MATERIALIZED (
    SELECT *, {_text_field("City")} AS city, {_text_field("source_id")} AS source_id,
        {_text_field("Crime Description")} AS crime_description,
        {_text_field("Weapon Used")} AS weapon_used, {_text_field("timestamp")} AS time_text,
        {_text_field("original_date")} AS original_date, {number_field("latitude")} AS latitude,
        {number_field("longitude")} AS longitude, {parse_timestamp("time_text")} AS event_time
    FROM bodies),
objects AS (SELECT * FROM decoded WHERE body IS NOT NULL),
timed AS (
    SELECT *, date_trunc('minute', event_time) AS window_start
    FROM objects WHERE event_time IS NOT NULL)"""


def batched_messages(batch: str) -> str:
    """The table "batched": timed messages with their batch, and whether the watermark kept them."""
    return f"""{MESSAGES},
    numbered AS (SELECT *, {batch} AS batch FROM timed),
    marks AS (
        SELECT batch, max(max(event_time)) OVER (ORDER BY batch
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 1 MINUTE AS watermark
        FROM numbered GROUP BY batch),
    batched AS (
        SELECT *, coalesce(window_start + INTERVAL 1 MINUTE > watermark, true) AS kept
        FROM numbered JOIN marks USING (batch))"""


_CSV_FIELD_PATTERN = ',("(?:[^"]|"")*"|[^",]*)'

# The table "records": the well-formed lines of the CSV exports as typed reports.
CSV_RECORDS = rf"""split AS (
    SELECT file_name, line_no, regexp_extract(line_text,
        '^(\d{{1,18}}|"\d{{1,18}}"){_CSV_FIELD_PATTERN * 6}$', ['a', 'b', 'c', 'd', 'e', 'f', 'g']) AS raw
    FROM report_csv_lines WHERE line_no > 1),
unquoted AS (
    SELECT file_name, line_no, [
        CASE WHEN text NOT IN ('', 'NA', 'N/A', 'NaN', 'None', 'null') THEN text END
        FOR text IN [if(item[1] = '"', replace(item[2:-2], '""', '"'), item)
            FOR item IN [raw.a, raw.b, raw.c, raw.d, raw.e, raw.f, raw.g]]] AS field
    FROM split WHERE raw.a <> ''),
records AS (
    SELECT file_name, line_no, field[1]::BIGINT AS report_id,
        {parse_timestamp("field[2]")} AS date_reported, {parse_timestamp("field[3]")} AS date_of_occurrence,
        field[4] AS city, field[5] AS crime_description, field[6] AS weapon_used,
        field[7] AS remarks
    FROM unquoted)"""
