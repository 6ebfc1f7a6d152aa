"""Tests for burst detection, silent source detection and SOS matching across micro-batches."""

from beatwatch.streaming.responses import ResponseJob
from beatwatch.streaming.sessions import BurstJob, SilentSourceJob
from tests.builders import StreamInputDir, time_at, make_event, make_message, payload
from tests.compare import sorted_rows

DAY = 86_400


def collect_bursts(df):
    return sorted_rows(df.select("burst_start", "burst_end", "event_count"))


def test_late_event_merges_two_open_sessions(spark, tmp_path):
    input_dir = StreamInputDir(spark, tmp_path / "in", "incident_events")
    job = BurstJob(spark, str(tmp_path / "job"))
    job.catch_up(
        input_dir.send(
            [
                make_event(1, 0),
                make_event(2, 120),
                make_event(3, 360),
                make_event(4, 481),
            ]
        )
    )
    assert collect_bursts(job.result()) == []

    job.catch_up(input_dir.send([make_event(5, 240, received_at=time_at(days=2))]))
    assert collect_bursts(job.result()) == [(time_at(0), time_at(360), 4)]
    assert collect_bursts(job.closed.read()) == []

    job.catch_up(input_dir.send([make_event(6, 5 * DAY)]))
    assert (
        collect_bursts(job.result())
        == collect_bursts(job.closed.read())
        == [(time_at(0), time_at(360), 4)]
    )


def test_far_future_event_time_does_not_close_other_sessions(spark, tmp_path):
    input_dir = StreamInputDir(spark, tmp_path / "in", "incident_events")
    job = BurstJob(spark, str(tmp_path / "job"))
    job.catch_up(
        input_dir.send(
            [make_event(1), make_event(2), make_event(3, event_time=time_at(days=365))]
        )
    )
    job.catch_up(input_dir.send([make_event(4, 1), make_event(5, 2)]))
    assert collect_bursts(job.result()) == [(time_at(0), time_at(2), 4)]


def test_silence_is_reported_while_ongoing_and_closed_when_source_resumes(
    spark, tmp_path
):
    input_dir = StreamInputDir(spark, tmp_path / "in")
    job = SilentSourceJob(spark, str(tmp_path / "job"))
    job.catch_up(
        input_dir.send(
            [make_message(0, payload()), make_message(1800, payload(timestamp=None))]
        )
    )
    job.catch_up(input_dir.send([make_message(3600, None)]))
    assert job.result().isEmpty()

    job.catch_up(input_dir.send([make_message(3700, None)]))
    assert sorted_rows(job.result()) == [("CCTV_1", time_at(1800), None)]
    assert sorted_rows(job.closed.read()) == [("CCTV_1", time_at(0), time_at(1800))]

    job.catch_up(input_dir.send([make_message(4000, payload())]))
    assert sorted_rows(job.result()) == [("CCTV_1", time_at(1800), time_at(4000))]


def test_sos_call_matches_first_police_event_regardless_of_arrival_order(
    spark, tmp_path
):
    input_dir = StreamInputDir(spark, tmp_path / "in", "incident_events")
    job = ResponseJob(spark, str(tmp_path / "job"))
    midnight = DAY // 2

    def send_and_collect_matches(*event_specs):
        rows = [
            make_event(event_id, midnight + seconds, source_id=source)
            for event_id, seconds, source in event_specs
        ]
        matches_df = job.catch_up(input_dir.send(rows)).result()
        return sorted_rows(
            matches_df.select("sos_event_id", "police_event_id", "response_seconds")
        )

    assert send_and_collect_matches((1, 500, "POLICE"), (2, -101, "POLICE")) == []
    assert send_and_collect_matches((3, -100, "SOS"), (4, 501, "SOS")) == [
        (3, 1, 600),
        (4, None, None),
    ]
    assert send_and_collect_matches((5, 0, "CCTV")) == [(3, 1, 600), (4, None, None)]
    assert send_and_collect_matches((6, 1101, "POLICE"), (7, 20, "POLICE")) == [
        (3, 7, 120),
        (4, 6, 600),
    ]
