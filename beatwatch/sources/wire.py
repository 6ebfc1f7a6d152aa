"""Encode and decode the topic's wire format: one UTF-8 JSON object per message.

Producers write missing values as an unquoted ``NaN`` token. The decoder reads it as null and is
otherwise strict. The encoder writes standard JSON only.
"""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    explode,
    expr,
    from_json,
    get,
    inline,
    is_valid_utf8,
    isnull,
    lit,
    map_filter,
    map_keys,
    map_values,
    octet_length,
    regexp_replace,
    replace,
    rint,
    schema_of_variant,
    size,
    struct,
    substr,
    substring,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, TimestampNTZType

from beatwatch.functions.clock import format_time, parse_time

# Maps column names to JSON field names.
FIELD_NAMES = {
    "report_id": "Report Id",
    "date_reported": "Date Reported",
    "date_of_occurrence": "Date of Occurrence",
    "city": "City",
    "crime_description": "Crime Description",
    "weapon_used": "Weapon Used",
    "remarks": "Remarks",
    "source_id": "source_id",
    "original_date": "original_date",
    "time_text": "timestamp",
    "latitude": "latitude",
    "longitude": "longitude",
}
NUMBER_TYPES = {"report_id": "bigint", "latitude": "double", "longitude": "double"}

# The alert job reads ALERT_COLUMNS; the dashboard and the archive read EVENT_COLUMNS.
ALERT_COLUMNS = (
    "source_id",
    "time_text",
    "city",
    "latitude",
    "longitude",
    "crime_description",
)
EVENT_COLUMNS = (*ALERT_COLUMNS, "weapon_used", "original_date")

# Sort key that defines message arrival order.
ARRIVAL_ORDER = ("log_time", "log_partition", "log_offset")

MALFORMED = "malformed"
BAD_EVENT_TIME = "bad_event_time"

_STRING_LITERAL = r'"(?:[^"\\]++|\\.)*+"'
_UP_TO_BARE_NAN = rf'\G((?:[^"N]++|{_STRING_LITERAL})*+)NaN'
_UP_TO_BARE_INFINITY = rf'\A(?:[^"I]++|{_STRING_LITERAL})*+I'

# from_json returns this value, quotes included, for a bare NaN in a string field.
_NAN_AS_TEXT = '"NaN"'

_JSON_TOKEN = rf'{_STRING_LITERAL}|[\[\]{{}},:]|[^"\[\]{{}},:]++'
_JSON_NUMBER = r"\A-?\d+(\.\d+)?([eE][-+]?\d+)?\z"
_ESCAPED_PART_OF_NUMBER = r"\\u00(3\d|2[bdeBDE]|[46]5)"

# Values from_json may reformat: arrays, objects, decimals, -0, and numbers that overflow a double.
_MAYBE_REFORMATTED = r'\A([\[{]|(-?\d+\.\d+(E-?\d+)?|0|"-?Infinity")\z)'

_STRICT_JSON = {"allowSingleQuotes": "false"}

# Internal sentinel and corrupt record fields. Random suffixes avoid clashes with producer fields.
_END_FIELD, _FAULT_FIELD = (
    f"{prefix} {secrets.token_hex(6)}" for prefix in ("end", "fault")
)


def encode(df: DataFrame, columns: Sequence[str]) -> Column:
    """Serialize ``columns`` to JSON, formatting timestamps and omitting null, NaN and infinity."""
    fields = []
    for name in columns:
        value = df[f"`{name}`"]
        data_type = df.schema[name].dataType
        if isinstance(data_type, TimestampNTZType):
            value = format_time(value)
        elif isinstance(data_type, DoubleType | FloatType):
            value = when(F.abs(value) < float("inf"), value)
        fields.append(value.alias(FIELD_NAMES.get(name, name)))
    return to_json(struct(*fields))


def with_fields(payload: Column, fields: Column) -> Column:
    """Append the non-null entries of the ``fields`` map to a non-empty JSON object string."""
    extra_json = to_json(map_filter(fields, lambda _, value: value.isNotNull()))
    # Reference each JSON expression only once, because Spark would re-serialize it on every use.
    suffix = regexp_replace(substr(extra_json, lit(2)), r'\A"', ',"')
    return concat(regexp_replace(payload, r"\}\z", ""), coalesce(suffix, lit("}")))


def decode_trusted(messages: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Decode ``columns`` from messages written by :func:`encode`, which need no validation."""
    field_ddls = [
        f"`{FIELD_NAMES[name]}` {NUMBER_TYPES.get(name, 'string')}" for name in columns
    ]
    body = from_json(col("payload").cast("string"), ", ".join(field_ddls))
    return messages.select("*", inline(array(body)).alias(*columns))


def decode(messages: DataFrame, columns: Sequence[str] = EVENT_COLUMNS) -> DataFrame:
    """Decode ``columns`` from each ``payload`` in a batch or streaming DataFrame.

    ``is_object`` indicates whether the payload is a single JSON object, regardless of ``columns``.
    If it is false, all decoded columns are null. Non-string values in string fields keep their raw
    JSON text. ``bad_field`` flags non-numeric coordinates.
    """
    column_exprs, bad_field = {}, lit(False)
    for index, name in enumerate(columns):
        field = col("body")[FIELD_NAMES[name]]
        raw = col("raw")[index]
        is_present = col("is_object") & field.isNotNull()
        is_present &= col("spells_nan") | (field != _NAN_AS_TEXT)
        if name in NUMBER_TYPES:
            text = coalesce(raw, field)
            is_number = text.rlike(_JSON_NUMBER)
            column_exprs[name] = when(
                is_present & is_number, _parse_number(text, NUMBER_TYPES[name])
            )
            if name in ("latitude", "longitude"):
                bad_field |= is_present & isnull(name)
        else:
            column_exprs[name] = when(
                is_present, when(~raw.startswith('"'), raw).otherwise(field)
            )
    decoded = (
        _parse(messages, columns)
        .withColumns(column_exprs)
        .withColumn("bad_field", bad_field)
    )
    return decoded.drop("body", "raw", "spells_nan")


def decode_objects(
    messages: DataFrame, columns: Sequence[str] = EVENT_COLUMNS
) -> DataFrame:
    """Decode messages and keep the JSON objects, without validating event time."""
    return decode(messages, columns).filter("is_object").drop("is_object")


def decode_and_validate(
    messages: DataFrame, columns: Sequence[str] = EVENT_COLUMNS
) -> DataFrame:
    """Decode every message and add its ``event_time``, or a rejection ``reason`` if it has none."""
    event_time = _evaluate_once(parse_time(col("time_text")))
    reason = when(~col("is_object"), MALFORMED).when(
        isnull("event_time"), BAD_EVENT_TIME
    )
    decoded = decode(messages, columns).withColumn("event_time", event_time)
    return decoded.withColumn("reason", reason).drop("is_object")


def timed_events(
    messages: DataFrame, columns: Sequence[str] = ALERT_COLUMNS
) -> DataFrame:
    """Decode messages and keep those with a valid ``event_time``."""
    return (
        decode_and_validate(messages, columns)
        .filter(col("event_time").isNotNull())
        .drop("reason")
    )


def is_string_field(column: str) -> Column:
    """Check whether the payload's value for ``column`` is a JSON string. Re-parses the payload."""
    name = FIELD_NAMES[column]
    field = from_json(col("payload").cast("string"), f"`{name}` variant")[name]
    return schema_of_variant(field) == "STRING"


def field_kinds(messages: DataFrame) -> DataFrame:
    """Return JSON objects with their original top-level field ``names`` and types (``kinds``)."""

    def parse_fields(text: Column) -> Column:
        return from_json(text, "map<string, string>", _STRICT_JSON)

    kinds = transform(
        map_values(parse_fields(_prefix_strings_with_space(col("marked")))), _json_kind
    )
    field_count = size("names") - 1
    return (
        _with_end_sentinel(messages, col("payload").cast("string"))
        .withColumn("names", _evaluate_once(map_keys(parse_fields(col("marked")))))
        .filter(get("names", field_count) == _END_FIELD)
        .withColumns(
            {
                "names": F.slice("names", 1, field_count),
                "kinds": F.slice(kinds, 1, field_count),
            }
        )
        .drop("marked")
    )


def _parse(messages: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``is_object``, a ``body`` struct of string fields and, rarely, their ``raw`` JSON values.

    Parsing every field as a string avoids type mismatch errors. The payload is parsed a second
    time only when those strings leave the original value ambiguous.
    """
    # Rewriting bare NaN tokens is expensive, so only do it if a string may contain a quoted "NaN".
    text = col("payload").cast("string")
    without_nan = regexp_replace(text, _UP_TO_BARE_NAN, "$1null")
    flagged = messages.withColumn("has_escapes", text.contains("\\"))
    flagged = flagged.withColumn(
        "spells_nan", col("has_escapes") & text.contains("NaN\\")
    )
    with_sentinel = _with_end_sentinel(
        flagged, when(col("spells_nan"), without_nan).otherwise(text)
    )

    fields = [FIELD_NAMES[name] for name in columns]
    schema = ", ".join(
        f"`{field}` string" for field in (*fields, _END_FIELD, _FAULT_FIELD)
    )
    options = {**_STRICT_JSON, "columnNameOfCorruptRecord": _FAULT_FIELD}
    parsed = col("parsed")
    is_object = parsed[_END_FIELD].isNotNull() & parsed[_FAULT_FIELD].isNull()
    raw = when(is_object & col("is_doubtful"), _extract_raw_values(fields))
    parse_result = struct(
        is_object.alias("is_object"), parsed.alias("body"), raw.alias("raw")
    )
    return (
        with_sentinel.withColumn("parsed", from_json("marked", schema, options))
        .withColumn("is_doubtful", _is_ambiguous(columns))
        .select("*", inline(array(parse_result)))
        .drop("has_escapes", "marked", "parsed", "is_doubtful")
    )


def _is_ambiguous(columns: Sequence[str]) -> Column:
    """Check whether a ``parsed`` value may have been reformatted, or a number sent as a string."""
    conditions = []
    for name in columns:
        value = f"parsed.`{FIELD_NAMES[name]}`"
        if name in NUMBER_TYPES:
            conditions.append(
                f"""contains(string(payload), concat('"', {value}, '"'))"""
            )
            conditions.append(f"""endswith({value}, 'Infinity"')""")
        else:
            # Exclude words and timestamps with comparisons, which are much cheaper than the regex.
            prefilter = (
                f"{value} < ':' AND NOT contains({value}, ' ') OR {value} >= '['"
            )
            conditions.append(
                f"({prefilter}) AND {value} RLIKE r'{_MAYBE_REFORMATTED}'"
            )
    if NUMBER_TYPES.keys() & set(columns):
        has_numeric_escape = f"string(payload) RLIKE r'{_ESCAPED_PART_OF_NUMBER}'"
        conditions.append(f"has_escapes AND {has_numeric_escape}")
    return expr(" OR ".join(conditions) or "false")


def _extract_raw_values(fields: Sequence[str]) -> Column:
    """Extract the last value of each of ``fields`` verbatim from a valid ``payload``.

    Folds over the JSON tokens, tracking the start offset of each top-level key and value.
    """
    quoted_names = ", ".join(f"'{field}'" for field in fields)
    segment = "string(substring(payload, state.start, state.next - state.start))"
    next_state = f"""named_struct(
        'depth', state.depth + int(token IN ('{{', '[')) - int(token IN ('}}', ']')),
        'next', state.next + octet_length(token),
        'start', if(state.depth = 0 OR state.depth = 1 AND token IN (':', ','),
            state.next + octet_length(token), state.start),
        'name', if(state.depth = 1 AND token = ':',
            get_json_object(concat('[', {segment}, ']'), '$[0]'), state.name),
        'raw', if(state.depth = 1 AND token IN (',', '}}'),
            zip_with(array({quoted_names}), state.raw,
                (name, raw) -> if(name = state.name, btrim({segment}, ' \t\r\n'), raw)),
            state.raw))"""
    initial_state = f"""named_struct('depth', 0, 'next', 1, 'start', 1, 'name', '',
        'raw', array_repeat(string(NULL), {len(fields)}))"""
    tokens = f"regexp_extract_all(string(payload), r'{_JSON_TOKEN}', 0)"
    return expr(
        f"aggregate({tokens}, {initial_state}, (state, token) -> {next_state}).raw"
    )


def _with_end_sentinel(messages: DataFrame, text: Column) -> DataFrame:
    """Add ``marked``: the JSON text with a trailing sentinel field, or null if it cannot be valid.

    from_json stops after the first value and ignores trailing content. The sentinel is parsed
    only if the object extends to the end of the text.
    """
    trimmed = when(text.endswith("}"), text).otherwise(btrim(text, lit(" \t\r\n")))
    text = col("marked")
    unclosed_json = substring(text.cast("binary"), 1, octet_length(text) - 1).cast(
        "string"
    )
    comma = when(text.contains('"'), ",").otherwise("")
    has_infinity = (text.contains("Inf") | text.contains("INF")) & text.rlike(
        _UP_TO_BARE_INFINITY
    )
    with_sentinel = when(
        text.endswith("}")
        & is_valid_utf8(col("payload").cast("string"))
        & ~has_infinity,
        concat(unclosed_json, comma, lit(f'"{_END_FIELD}":""}}')),
    )
    return messages.withColumn("marked", trimmed).withColumn("marked", with_sentinel)


def _parse_number(text: Column, number_type: str) -> Column:
    """Cast a JSON number to ``number_type``. For bigint, 7.0 is accepted but 7.5 becomes null."""
    double_value = text.try_cast("double")
    if number_type == "double":
        return double_value
    integral_value = when(double_value == rint(double_value), double_value)
    return coalesce(text.try_cast(number_type), integral_value.try_cast(number_type))


def _prefix_strings_with_space(text: Column) -> Column:
    """Prefix every JSON string with a space so that strings can be identified after parsing."""
    return replace(text, lit('"'), lit('" '))


def _json_kind(value: Column) -> Column:
    """Infer the JSON type of a value parsed as a string after :func:`_prefix_strings_with_space`."""
    return (
        when(value.startswith(" "), "string")
        .when(value.isNull(), "null")
        .when(value == _NAN_AS_TEXT, "nan")
        .when(value.isin("true", "false"), "boolean")
        .when(value.startswith("["), "array")
        .when(value.startswith("{"), "object")
        .otherwise("number")
    )


def _evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression in a one-row generator so later filters cannot re-evaluate it."""
    return explode(array(value))
