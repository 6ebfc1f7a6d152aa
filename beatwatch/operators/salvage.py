"""Recovery of messages that are truncated or have no valid timestamp."""

import json
import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    format_string,
    lit,
    when,
)

from beatwatch.functions.clock import format_time, parse_time
from beatwatch.sources.wire import FIELD_NAMES

_TEXT_COLUMNS = ("time_text", "source_id", "city")
_RECOVERED_COLUMNS = ("outcome", "other_fields", *_TEXT_COLUMNS)

_WHITESPACE = " \t\r\n"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_FIELD_NAME_PATTERN = re.compile(
    rf"[{_WHITESPACE}]*({_STRING_PATTERN})[{_WHITESPACE}]*:[{_WHITESPACE}]*"
)
_VALUE_END_PATTERN = re.compile(rf"[{_WHITESPACE}]*(,|}}\Z)")
_STRING_OR_NUMBER_PATTERN = re.compile(
    rf"{_STRING_PATTERN}|NaN|-?Infinity|-?\d[\d.eE+-]*"
)


def recover_messages(quarantined: DataFrame) -> DataFrame:
    """Return each message's log position, recovery ``outcome`` and recovered fields.

    A valid JSON object is recovered 'whole'. Otherwise, the fields before the last comma in the
    valid object prefix are 'salvaged'. Without such a comma the message is 'lost', and all
    recovered columns are null. ``replay_payload`` is standard JSON with a valid timestamp;
    ``restamped`` flags messages that fall back to their arrival time.
    """
    recover_udf = arrow_udf(
        _recover_payloads, ", ".join(f"{name} string" for name in _RECOVERED_COLUMNS)
    )
    sent_time = parse_time(col("time_text"))
    time_text = format_time(coalesce(sent_time, "log_time"))
    time_field = format_string(f'"{FIELD_NAMES["time_text"]}":"%s"', time_text)
    output_exprs = {
        "event_time": parse_time(time_text),
        "restamped": sent_time.isNull(),
        "source_id": col("source_id"),
        "city": col("city"),
        "replay_payload": concat(lit("{"), "other_fields", time_field, lit("}")),
    }
    log_columns = ("log_partition", "log_offset", "log_time")
    recovered = quarantined.withColumn("found", recover_udf("payload")).select(
        *log_columns, "found.*"
    )
    output_columns = [
        when(col("outcome") != "lost", output_exprs[name]).alias(name)
        for name in output_exprs
    ]
    return recovered.select(*log_columns, "outcome", *output_columns)


def _recover_payloads(payloads: pa.Array) -> pa.Array:
    result_type = pa.struct([(name, pa.string()) for name in _RECOVERED_COLUMNS])
    return pa.array(
        [_recover_payload(payload or b"") for payload in payloads.to_pylist()],
        result_type,
    )


def _recover_payload(payload: bytes) -> dict[str, str]:
    try:
        text = payload.decode()
    except UnicodeDecodeError as error:
        # Truncate at the first invalid byte and append NUL so that JSON parsing stops there.
        text = payload[: error.start].decode() + "\0"
    outcome, fields = _parse_leading_fields(text.strip(_WHITESPACE))
    recovered = {"outcome": outcome}
    for column in _TEXT_COLUMNS:
        if (raw_value := fields.get(FIELD_NAMES[column], "")).startswith('"'):
            recovered[column] = json.loads(raw_value).encode(errors="replace").decode()
    fields.pop(FIELD_NAMES["time_text"], None)
    other_fields = "".join(
        f"{json.dumps(name)}:{raw_value}," for name, raw_value in fields.items()
    )
    return recovered | {"other_fields": other_fields}


def _parse_leading_fields(text: str) -> tuple[str, dict[str, str]]:
    """Return the outcome and the standard JSON of each field ended by a comma or the final brace."""
    outcome = "lost"
    fields = {}
    position = 1
    decoder = json.JSONDecoder(parse_int=str)
    if not text.startswith("{"):
        return outcome, fields
    if empty_match := _VALUE_END_PATTERN.match(text, position):
        return "salvaged" if empty_match[1] == "," else "whole", fields
    while name_match := _FIELD_NAME_PATTERN.match(text, position):
        try:
            _, end = decoder.raw_decode(text, name_match.end())
            if not (delimiter := _VALUE_END_PATTERN.match(text, end)):
                break
            fields[json.loads(name_match[1])] = _STRING_OR_NUMBER_PATTERN.sub(
                _normalize_token, text[name_match.end() : end]
            )
        except (ValueError, RecursionError):
            break
        outcome = "salvaged" if delimiter[1] == "," else "whole"
        position = delimiter.end()
    return outcome, fields


def _normalize_token(token: re.Match) -> str:
    """Return a string or number token verbatim, or null for NaN or a float that overflows a double."""
    literal = token[0]
    if literal.endswith("Infinity"):
        raise ValueError("the wire format has no bare Infinity")
    is_valid = (
        literal[0] == '"'
        or literal.lstrip("-").isdigit()
        or math.isfinite(float(literal))
    )
    return literal if is_valid else "null"
