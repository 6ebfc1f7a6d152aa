"""Tests that every streaming job produces the same result regardless of restarts or crashes."""

from concurrent.futures import ThreadPoolExecutor
from itertools import batched
from pathlib import Path

import pytest

from beatwatch.cli import EVENT_STREAM_JOBS, PERSISTING_JOBS
from beatwatch.sources.increments import IncrementalTable
from tests.builders import StreamInputDir, make_event, make_message, payload
from tests.compare import assert_same_rows


def event_offset_seconds(index: int) -> int:
    """Return seconds after noon: three rows every 20 seconds, with a 40-minute gap midway."""
    return index // 3 * 20 + (2400 if index >= 200 else 0)


def make_log_rows() -> list[dict]:
    def make_body(index: int) -> bytes:
        fields = {
            "City": ["Alder", "Alder", "Elm", "Alder", None][index % 5],
            "source_id": ["CCTV_1", "SOS_1", None][index // 2 % 3],
            "Weapon Used": "Knife" if index % 7 == 0 else None,
        }
        # Every 31st payload is intentionally truncated.
        return payload(event_offset_seconds(index), **fields)[
            : 20 if index % 31 == 0 else None
        ]

    return [make_message(i, make_body(i), event_offset_seconds(i)) for i in range(350)]


def make_archive_rows() -> list[dict]:
    sources = ["SOS_1", "CCTV_1", "SOS_2", "CCTV_1", "CCTV_1", "SOS_1", "POLICE_1"]
    return [
        make_event(
            i,
            event_offset_seconds(i),
            source_id=sources[i % 7],
            latitude=10 + i % 4 / 10,
        )
        for i in range(350)
    ]


def delete_last_commit(job) -> None:
    """Simulate a crash after a batch is written but before Spark commits it to the checkpoint."""
    last_batch_id = job.batches_done() - 1
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        Path(job.checkpoint, "commits", name).unlink()


def run_both_ways(spark, name: str, folder: Path):
    """Return a job's results with restarts, crashes and compactions, and from one clean run."""
    reads_events = name in EVENT_STREAM_JOBS
    rows = make_archive_rows() if reads_events else make_log_rows()
    input_dir = StreamInputDir(
        spark, folder / "in", "incident_events" if reads_events else "topic_messages"
    )

    def run_job(run_name: str):
        job = PERSISTING_JOBS[name](spark, str(folder / run_name))
        for table in vars(job).values():
            if isinstance(table, IncrementalTable) and run_name == "restarted":
                table.compact_every = 2
        return job.catch_up(input_dir.stream)

    for batch in batched(rows, 155):
        input_dir.send(batch)
        delete_last_commit(run_job("restarted"))
    run_job("restarted")
    return (
        run_job("restarted").result().toArrow(),
        run_job("undisturbed").result().toArrow(),
    )


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Run all selected jobs concurrently and yield their futures, keyed by job name."""
    job_names = [
        t.callspec.params["name"]
        for t in request.session.items
        if t.path == request.path
    ]
    folder = tmp_path_factory.mktemp("restarts")
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(run_both_ways, spark.newSession(), name, folder / name)
            for name in job_names
        }


@pytest.mark.parametrize("name", PERSISTING_JOBS)
def test_restarts_and_batch_replays_are_idempotent(outcomes, name):
    restarted, uninterrupted = outcomes[name].result()
    assert uninterrupted.num_rows
    assert_same_rows(restarted, uninterrupted)
