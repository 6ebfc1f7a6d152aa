"""Tests for recovering quarantined messages. The test payloads are intentionally corrupted."""

import json
import math
import re
from datetime import datetime

import pytest

from beatwatch.jobs.archive import write_quarantine
from beatwatch.jobs.replay import QuarantineReplay
from beatwatch.operators.salvage import recover_messages
from beatwatch.sources import wire
from beatwatch.sources.topics import FolderTopic
from tests.builders import time_at, make_message, messages, payload, read_rows
from tests.compare import sorted_rows

EDGE_CASE_PAYLOAD = (
    '{"City": "É, \\"x\\"", "n": [1.50, NaN, {"a": 1e999, "b": "NaN"}], "source_id": 12 ,'
    ' "timestamp": "2025-03-03 11:00:00", "City": "Elm", "x": -Infinity, "y": 2,'
).encode()


def parse_json_object(body: bytes) -> dict | None:
    def parse_finite_float(text):
        return float(text) if math.isfinite(float(text)) else None

    parse_nan_only = {"NaN": None}.__getitem__
    try:
        return json.loads(
            body.decode(), parse_float=parse_finite_float, parse_constant=parse_nan_only
        )
    except (ValueError, KeyError):
        return None


def brute_force_salvage(row: dict) -> tuple:
    body = row["payload"] or b""
    comma_positions = [match.start() for match in re.finditer(b",", body)]
    candidates = [
        ("whole", body),
        *(("salvaged", body[:pos] + b"}") for pos in reversed(comma_positions)),
    ]
    for outcome, candidate in candidates:
        if isinstance(fields := parse_json_object(candidate), dict):
            try:
                event_time = datetime.strptime(
                    fields.get("timestamp"), "%Y-%m-%d %H:%M:%S"
                )
                restamped = str(event_time) != fields["timestamp"]
            except (TypeError, ValueError):
                restamped = True
            event_time = (
                row["log_time"].replace(microsecond=0) if restamped else event_time
            )
            raw_values = [fields.get(name) for name in ("source_id", "City")]
            string_values = [
                value if isinstance(value, str) else None for value in raw_values
            ]
            return (
                outcome,
                event_time,
                restamped,
                *string_values,
                fields | {"timestamp": str(event_time)},
            )
    return "lost", *[None] * 5


def as_found(row: dict) -> tuple:
    replay_payload = row["replay_payload"]
    fields = replay_payload and json.loads(replay_payload, parse_constant=pytest.fail)
    return (
        *map(row.get, ("outcome", "event_time", "restamped", "source_id", "city")),
        fields,
    )


def test_recovery_matches_brute_force_at_every_truncation_point(spark):
    edge_cases = [
        None,
        b"{}",
        b" { , ",
        b'{"a": 1,}',
        b'{"a": 1} , 2',
        b'{"a": 1}\xff',
        b"[1, 2]",
    ]
    bodies = [
        *edge_cases,
        *(EDGE_CASE_PAYLOAD[:end] for end in range(len(EDGE_CASE_PAYLOAD) + 1)),
    ]
    actual = (
        recover_messages(messages(spark, bodies))
        .orderBy("log_offset")
        .toArrow()
        .to_pylist()
    )
    expected = [
        brute_force_salvage(make_message(*offset_and_body))
        for offset_and_body in enumerate(bodies)
    ]
    assert list(map(as_found, actual)) == expected


def test_pathological_payloads_do_not_fail_the_job(spark):
    bodies = [
        b'{"a": 1, "b": ' + b"[" * 200_000,
        b'{"City": "\\ud800", "n": ' + b"9" * 9000 + b",",
    ]
    recovered_df = recover_messages(messages(spark, bodies)).select("outcome", "city")
    assert sorted_rows(recovered_df) == [("salvaged", "?"), ("salvaged", None)]


def test_recovery_is_attempted_for_every_quarantined_message(runner, tables):
    def index_by_partition_offset(rows):
        return {(row["log_partition"], row["log_offset"]): row for row in rows}

    log_rows = index_by_partition_offset(read_rows(tables, "topic_messages"))
    actual = index_by_partition_offset(
        runner.rows("replay_quarantined_messages", tables)
    )
    assert (
        actual.keys()
        == index_by_partition_offset(
            runner.rows("quarantine_bad_messages", tables)
        ).keys()
    )
    for key, row in actual.items():
        assert as_found(row) == brute_force_salvage(log_rows[key])


def test_replay_is_idempotent_and_preserves_unrecoverable_payloads(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    bodies = [payload(), payload(City="Cut")[:-9], b"noise"]
    for new_bodies in ([], [], [payload(City="Untimed", timestamp=None)]):
        quarantined_df = write_quarantine(
            messages(spark, bodies + new_bodies), str(tmp_path / "quarantine")
        )
        replay = QuarantineReplay(spark, str(tmp_path / "replay"), topic)
        replay.run(quarantined_df)
    replayed_df = wire.decode_and_validate(topic.read(spark)).select(
        "city", "event_time"
    )
    assert sorted_rows(replayed_df) == [("Cut", time_at(1)), ("Untimed", time_at(3))]
    assert sorted_rows(replay.remaining(quarantined_df).select("payload")) == [
        (b"noise",)
    ]
