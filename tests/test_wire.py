"""Tests for the wire format. All payloads are synthetic; invalid ones are intentionally corrupted."""

import json
import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from beatwatch.operators import quality
from beatwatch.sources import wire
from tests.builders import time_at, messages, payload

INVALID_JSON_OBJECTS = [
    None,
    b"",
    b"  ",
    b"not json",
    b'"text"',
    b"[]",
    b'[{"City": "Alder"}]',
    b'{"City": "Alder"',
    b'{"City": "Alder}',
    b'{"City": {"a": 1}',
    b'{"City": "Alder",}',
    b'{"City": "Alder"} x',
    b'{"City": "Alder"}}',
    b'{"City": "Alder"}{"City": "Elm"}',
    b"{'City': 'Alder'}",
    b'{City: "Alder"}',
    b'{"City": "Al\nder"}',
    b'{"City": "Al\\xder"}',
    b'{"other": "\xe9"}',
    b'{"other": 01}',
    b'{"other": nan}',
    b'{"other": Infinity}',
    b'{"other": -Infinity}',
    b'\xef\xbb\xbf{"City": "Alder"}',
    '{"City": "Alder"}'.encode("utf-16"),
]


def decoded(spark, bodies, *columns):
    rows = (
        wire.decode_and_validate(messages(spark, bodies))
        .orderBy("log_offset")
        .select(*columns)
        .collect()
    )
    return [tuple(row) if len(columns) > 1 else row[0] for row in rows]


def test_payload_must_be_a_single_json_object(spark):
    rows = decoded(spark, INVALID_JSON_OBJECTS, "reason", "city")
    assert dict(zip(INVALID_JSON_OBJECTS, rows)) == dict.fromkeys(
        INVALID_JSON_OBJECTS, ("malformed", None)
    )
    assert quality.profile_payload_fields(
        messages(spark, INVALID_JSON_OBJECTS)
    ).isEmpty()


def test_decodes_string_fields(spark):
    expected_cities = {
        b"{}": None,
        b' {\n"City"\t:"Alder" } \r\n': "Alder",
        b'{"City": NaN}': None,
        b'{"City": null}': None,
        b'{"City": ""}': "",
        b'{"City": "NaN"}': "NaN",
        b'{"City": "\\"NaN\\"", "Weapon Used": NaN}': '"NaN"',
        b'{"City": NaN, "Remarks": "NaN\\n"}': None,
        b'{"City": "Infinity Pool"}': "Infinity Pool",
        b'{"\\u0043ity": " \\u00c9 \\ud83d\\ude94"}': " É 🚔",
        b'{"city": "Alder", "extra": {"City": "Elm"}}': None,
        b'{"City": "Alder", "City": "Elm"}': "Elm",
        b'{"City": 12}': "12",
        b'{"City": false}': "false",
        b'{"City": ["Elm"]}': '["Elm"]',
        b'{"City": 1.50}': "1.50",
        b'{"City": "1.50"}': "1.50",
        b'{"City": 1e3 , "x": {"City": 2.0}}': "1e3",
        b'{"City": 1e999}': "1e999",
        b'{"City": "Elm", "\\u0043ity": -0}': "-0",
        b'{"City": 12345678901234567890.123}': "12345678901234567890.123",
        b'{"City": [1, NaN], "Remarks": "NaN\\n"}': "[1, NaN]",
        b'{"City": "[1,  2]"}': "[1,  2]",
        ' {"é": "},", "City":\t{"a" : "\\u00e9:é"}\n} '.encode(): '{"a" : "\\u00e9:é"}',
    }
    rows = decoded(spark, expected_cities, "city", "reason")
    assert rows == [(city, "bad_event_time") for city in expected_cities.values()]


def test_coordinates_must_be_json_numbers(spark):
    cases = [
        (12.5, 12.5, False),
        (-7, -7.0, False),
        (1e-7, 1e-7, False),
        (0.1 + 0.2, 0.30000000000000004, False),
        (999.0, 999.0, False),
        (math.nan, None, False),
        (None, None, False),
        ("12.5", None, True),
        ("NaN", None, True),
        (True, None, True),
        ([12.5], None, True),
        ({}, None, True),
    ]
    bodies = [payload(latitude=raw_value) for raw_value, _, _ in cases]
    rows = decoded(spark, bodies, "latitude", "bad_field", "city", "reason")
    assert rows == [
        (expected, is_invalid, "Alder", None) for _, expected, is_invalid in cases
    ]


def test_distinguishes_numbers_from_numeric_strings(spark):
    cases = {
        b'{"latitude": 12.5, "Remarks": "12.5"}': (12.5, False),
        b'{"latitude": "12.5", "latitude": 1.25e1}': (12.5, False),
        b'{"latitude": 12.5, "latitude": "12.5"}': (None, True),
        b'{"latitude": "\\u00312.5"}': (None, True),
        b'{"latitude": NaN, "City": "\\u0031"}': (None, False),
        b'{"latitude": -1e999}': (-math.inf, False),
    }
    assert decoded(spark, cases, "latitude", "bad_field") == list(cases.values())


@pytest.mark.parametrize(
    "columns", [wire.ALERT_COLUMNS, wire.EVENT_COLUMNS, wire.FIELD_NAMES]
)
def test_every_message_is_accepted_or_quarantined_regardless_of_decoded_columns(
    spark, columns
):
    values = [
        b'{"a":1,"a":2}',
        b'["\\ud800"]',
        b"1e-999999999",
        b"9" * 60,
        b"[{}]",
        b"[1,]",
        b"-",
    ]
    bodies = [
        b'{"%s": %s, ' % (field.encode(), value) + payload()[1:]
        for field in ("latitude", "Report Id", "Remarks", "unknown")
        for value in values
    ]
    messages_df = messages(spark, [*bodies, *INVALID_JSON_OBJECTS])
    accepted_offsets, quarantined_offsets = (
        {row.log_offset for row in df.collect()}
        for df in (
            wire.timed_events(messages_df, list(columns)),
            quality.find_invalid_messages(messages_df),
        )
    )
    assert accepted_offsets == {
        offset for offset in range(len(bodies)) if offset % len(values) < 5
    }
    assert quarantined_offsets == set(range(messages_df.count())) - accepted_offsets


def test_event_time_requires_exact_format_and_valid_date(spark):
    invalid_timestamps = [
        "2025-03-03",
        "2025-03-03T12:00:00",
        "2025-3-3 12:00:00",
        " 2025-03-03 12:00:00",
        "2025-03-03 12:00:00\n",
        "2025-03-03 12:00:00.5",
        "2025-03-03 12:00:00Z",
        "2025-02-29 12:00:00",
        "2025-03-03 24:00:00",
        "2025-03-03 23:59:60",
        1741003200,
        math.nan,
    ]
    bodies = [payload(), *(payload(timestamp=value) for value in invalid_timestamps)]
    rows = decoded(spark, bodies, "event_time", "reason")
    assert rows == [(time_at(), None)] + [(None, "bad_event_time")] * len(
        invalid_timestamps
    )


def test_payload_is_parsed_once_regardless_of_filters(spark, capsys):
    messages_df = messages(spark, [payload()]).repartition(2)
    wire.timed_events(messages_df).filter("city = 'Alder' AND latitude > 0").explain()
    assert capsys.readouterr().out.count("from_json") == 1


EDGE_CASE_TEXT = st.lists(
    st.sampled_from(["NaN", '"', "\\", "}", "Infinity", ": "]) | st.text(max_size=3),
    max_size=4,
).map("".join)
FIELDS = st.fixed_dictionaries(
    {
        "City": st.none() | st.just(math.nan) | EDGE_CASE_TEXT,
        "Weapon Used": st.none() | st.just(math.nan) | EDGE_CASE_TEXT,
        "latitude": st.none() | st.floats(allow_infinity=False),
    }
)


@pytest.mark.parametrize("ascii_only", [True, False])
@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(sent=st.lists(FIELDS, min_size=100, max_size=100))
def test_python_serialized_json_round_trips(spark, ascii_only, sent):
    bodies = [json.dumps(fields, ensure_ascii=ascii_only).encode() for fields in sent]
    values = [
        [fields[name] for name in ("City", "Weapon Used", "latitude")]
        for fields in sent
    ]
    expected = [
        tuple(value if value == value else None for value in row) for row in values
    ]
    assert decoded(spark, bodies, "city", "weapon_used", "latitude") == expected
