"""Tests for archive appends, retention and retractions, including interrupted and repeated runs."""

from pathlib import Path

import pytest

from beatwatch.jobs import upkeep
from beatwatch.operators.threats import threat_levels
from beatwatch.sources import files
from beatwatch.sources.event_archive import EventArchive
from beatwatch.sources.tables import open_event_stream, open_events
from tests.builders import (
    time_at,
    make_event,
    events,
    frame,
    make_message,
    payload,
    report,
    reports,
)
from tests.compare import assert_same_rows, sorted_rows

DAY = 86_400


@pytest.fixture
def opened(spark, tmp_path):
    """Return a factory that reopens the archive, as each CLI invocation does."""
    return lambda: EventArchive(spark, str(tmp_path))


@pytest.fixture
def stopped(monkeypatch):
    """Return a function that runs a job and interrupts it between writing data and committing."""

    def interrupt(*_):
        raise KeyboardInterrupt

    def run_interrupted(job, *args):
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(files, "create_marker", interrupt)
            job(*args)

    return run_interrupted


def list_archive_files(archive):
    return set(Path(archive.folder).rglob("*"))


def test_extend_appends_only_new_log_messages(spark, opened, stopped):
    bodies = {4: payload(**{"Report Id": 7}), 5: None, 7: payload(City="Elm")}
    log_rows = [make_message(offset, body) for offset, body in bodies.items()]
    upkeep.start(opened(), events(spark, [make_event(100)]))
    stopped(upkeep.extend, opened(), frame(spark, "topic_messages", log_rows))

    def extend_archive():
        appended_df = upkeep.extend(opened(), frame(spark, "topic_messages", log_rows))
        return sorted_rows(
            appended_df.select("event_id", "received_at", "city", "report_id")
        )

    assert extend_archive() == [
        (101, time_at(4), "Alder", 7),
        (104, time_at(7), "Elm", None),
    ]
    assert extend_archive() == []
    log_rows += [
        make_message(8, payload()),
        make_message(0, payload()) | {"log_partition": 1},
    ]
    assert extend_archive() == [
        (105, time_at(8), "Alder", None),
        (106, time_at(0), "Alder", None),
    ]

    assert open_events(spark, opened().folder).count() == 5
    assert dict(
        upkeep.read_threat_table(opened()).select("city", "crime_count").collect()
    ) == {
        "Alder": 4,
        "Elm": 1,
    }
    with pytest.raises(ValueError, match="events twice"):
        open_event_stream(spark, opened().folder)


def make_three_days_of_events(spark):
    rows = [
        make_event(i, i % 3 * DAY, weapon_used="Knife" if i < 3 else None)
        for i in range(30)
    ]
    return events(spark, rows).repartition(3, "event_id")


def test_maintenance_rolls_up_expired_days_and_compacts_the_rest(
    spark, opened, stopped
):
    archive = opened()
    original_df = make_three_days_of_events(spark)
    upkeep.start(archive, original_df)
    snapshot = upkeep.read_all_tiers(archive).toArrow()
    stopped(upkeep.maintain, archive, 2)
    assert_same_rows(upkeep.read_all_tiers(archive), snapshot)

    assert upkeep.maintain(archive, retention_days=2)
    assert_same_rows(archive.events(), original_df.filter("event_id % 3 > 0"))
    summaries_df = upkeep.read_all_tiers(archive).filter("tier = 'summary'")
    assert sorted_rows(summaries_df) == [
        ("summary", time_at().date(), "Alder", 1000, 2000, None, 10, 1)
    ]
    paths = [Path(archive.path(folder.name)) for folder in archive.folders("events")]
    assert [len(list(path.glob("*.parquet"))) for path in paths] == [1, 1]
    assert archive.leftovers() == []

    files_before = list_archive_files(archive)
    assert not upkeep.maintain(opened(), retention_days=2)
    assert list_archive_files(archive) == files_before


def test_expired_files_from_earlier_run_are_excluded_but_not_deleted(spark, opened):
    upkeep.start(opened(), make_three_days_of_events(spark))
    upkeep.maintain(opened(), retention_days=1)
    assert opened().events().count() == 10
    assert len(opened().leftovers()) == 3


def test_retraction_keeps_events_and_threat_table_consistent(spark, opened, stopped):
    event_specs = [(0, 1), (1, 1), (2, None), (3, 9), (60, 9), (DAY, 9), (2 * DAY, 1)]
    rows = [
        make_event(i, seconds, report_id=report_id)
        for i, (seconds, report_id) in enumerate(event_specs)
    ]
    upkeep.start(
        opened(), events(spark, [*rows, make_event(50, report_id=9, event_time=None)])
    )
    reports_df = reports(spark, [report(1)] * 2)
    unaffected_folder = max(opened().folders("events"))

    def assert_consistent(n_events):
        expected_df = threat_levels(opened().events()).drop("window_end", "armed_count")
        assert_same_rows(upkeep.read_threat_table(opened()), expected_df)
        assert opened().events().count() == n_events

    stopped(upkeep.retract, opened(), reports_df)
    assert_consistent(8)
    assert sorted_rows(upkeep.retract(opened(), reports_df).drop("city")) == [
        (time_at(0), 4, 3, "🟡 MODERATE", True),
        (time_at(60), 1, 0, "🟢 LOW", False),
        (time_at(DAY), 1, 0, "🟢 LOW", False),
    ]
    assert_consistent(4)
    assert unaffected_folder in opened().folders("events")

    files_before = list_archive_files(opened())
    assert upkeep.retract(opened(), reports_df).isEmpty()
    assert list_archive_files(opened()) == files_before
