"""Tests for the dashboard and archive streaming jobs. Malformed payloads are synthetic."""

import pytest
from pyspark.sql.functions import size

from beatwatch.streaming.archive import ArchiveJob
from beatwatch.streaming.dashboard import (
    CityDashboardJob,
    DashboardJob,
    RunningHeaderJob,
)
from tests.builders import StreamInputDir, make_message, payload
from tests.compare import sorted_rows


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamInputDir(spark, tmp_path / "in")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def test_no_snapshot_is_published_before_first_valid_event(spark, inbox, folder):
    job = DashboardJob(spark, folder).catch_up(inbox.stream)
    job.catch_up(inbox.send([make_message(0, b"noise"), make_message(1, None)]))
    assert job.snapshots.versions() == []
    assert job.result().isEmpty()
    assert all(layer.isEmpty() for layer in job.layers().values())


def test_layer_reads_are_isolated_from_later_batches(spark, inbox, folder):
    job = DashboardJob(spark, folder).catch_up(inbox.send([make_message(0, payload())]))
    layers = job.layers()
    job.catch_up(inbox.send([make_message(1, payload(City="Elm"))]))
    assert {
        layers[name].count() for name in ("city_totals", "heat_points", "markers")
    } == {1}


def test_dashboard_trigger_interval_is_five_seconds(spark, inbox, folder):
    query = DashboardJob(spark, folder).start(inbox.stream)
    try:
        assert query._jsq.streamingQuery().trigger().intervalMs() == 5000
    finally:
        query.stop()


def test_all_snapshot_layers_reflect_same_incidents(spark, inbox, folder):
    payloads = [
        payload(City="Pushed out"),
        payload(City="<Elm & 'Oak'>", source_id="SOS_1", **{"Weapon Used": "penknife"}),
        payload(latitude="10.0", timestamp="soon"),
        payload(City=None, source_id=None),
    ]
    job = DashboardJob(spark, folder, size=3)
    job.catch_up(inbox.send(make_message(*entry) for entry in enumerate(payloads)))
    read_layer = job.snapshots.latest

    assert sorted_rows(read_layer("header")) == [(3, 1, 2)]
    assert dict(read_layer("city_totals").collect()) == {"<Elm & 'Oak'>": 1, "Alder": 1}
    assert sorted_rows(read_layer("heat_points")) == [
        (10.005, 20.005, 0, 1),
        (10.005, 20.005, 0, 3),
    ]
    assert {row.marker_count for row in read_layer("clusters").collect()} == {2}

    armed_row, no_location_row, no_city_row = (
        read_layer("markers").orderBy("log_offset").collect()
    )
    assert (armed_row.icon_color, armed_row.icon_name) == (
        "red",
        "exclamation-triangle",
    )
    assert armed_row.tooltip == "City: &lt;Elm &amp; &#x27;Oak&#x27;&gt; | Crime: "
    assert no_location_row.popup.endswith(
        "City Crime Count: 1 (Real-time)<br>Time: soon"
    )
    assert (no_city_row.city_total, no_city_row.icon_color) == (0, "gray")


def test_malformed_messages_do_not_evict_valid_events(spark, inbox, folder):
    log = [
        make_message(offset, payload() if offset < 5 else b"noise")
        for offset in range(50)
    ]
    job = DashboardJob(spark, folder, size=3).catch_up(inbox.send(log))
    assert sorted(row.log_offset for row in job.result().collect()) == [2, 3, 4]


def test_old_snapshots_are_expired(spark, inbox, folder):
    job = DashboardJob(spark, folder, keep=2)
    for offset in range(3):
        job.catch_up(inbox.send([make_message(offset, payload())]))
    assert job.snapshots.versions() == [1, 2]
    assert job.result().count() == 3


def test_batch_rewrites_only_cities_with_new_events(spark, inbox, folder):
    job = CityDashboardJob(spark, folder, size=3)
    job.catch_up(
        inbox.send([make_message(0, payload(City="Elm")), make_message(1, payload())])
    )
    job.catch_up(inbox.send(make_message(offset, payload()) for offset in range(2, 9)))
    log_df = job.table.log().select("version", "city", size("buffer"))
    assert sorted_rows(log_df) == [(0, "Alder", 1), (0, "Elm", 1), (1, "Alder", 3)]


def test_running_header_is_published_after_every_batch(spark, inbox, folder):
    job, headers = RunningHeaderJob(spark, folder), []
    for body in (
        b"noise",
        payload(source_id=""),
        payload(source_id=None, timestamp=None),
    ):
        headers += sorted_rows(
            job.catch_up(inbox.send([make_message(0, body)])).result()
        )
    assert headers == [(0, 0, 0), (1, 0, 1), (2, 0, 1)]


def test_each_message_is_archived_by_date_or_quarantined(
    spark, inbox, folder, tmp_path
):
    reason_by_payload = {
        None: "malformed",
        b"\xff{": "malformed",
        payload(timestamp=7): "bad_event_time",
    }
    payloads = [payload(), payload(), payload(-86_400), *reason_by_payload]
    job = ArchiveJob(spark, folder)
    job.catch_up(inbox.send(make_message(*entry) for entry in enumerate(payloads)))

    assert sorted(row.log_offset for row in job.result().collect()) == [0, 1, 2]
    assert (
        dict(sorted_rows(job.quarantined().select("payload", "reason")))
        == reason_by_payload
    )
    partitions = {path.name for path in tmp_path.glob("job/messages/outcome=stored/*")}
    assert partitions == {"event_date=2025-03-02", "event_date=2025-03-03"}
