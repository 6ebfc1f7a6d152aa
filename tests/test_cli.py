"""End-to-end CLI tests, from CSV input files to the output tables of the streaming jobs."""

import json
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from beatwatch.cli import main
from beatwatch.jobs.monitor import Monitor
from beatwatch.plans.catalog import named_queries
from beatwatch.sources import geojson
from beatwatch.sources.topics import FolderTopic
from beatwatch.streaming.sessions import BurstJob
from tests.builders import (
    CSV_HEADER,
    StreamInputDir,
    centres,
    make_event,
    events,
    report,
    reports,
)
from tests.compare import assert_same_rows


def run(*args, **options) -> int:
    flags = [f"--{name}={value}" for name, value in options.items()]
    return main([*args, *flags])


@pytest.fixture
def feed(tmp_path):
    """Return publisher options with a missing report table and a CSV export of five reports."""
    export_path = tmp_path / "export.csv"
    export_path.write_text(
        "\n".join([CSV_HEADER, *(f"{i},,,Pune,THEFT,Knife," for i in range(5))])
    )
    return {
        "reports": tmp_path / "missing",
        "exports": export_path,
        "topic": tmp_path / "topic",
    }


def test_list_prints_all_query_names(capsys):
    assert run("list") == 0
    query_names = [line.split(":")[0] for line in capsys.readouterr().out.splitlines()]
    assert query_names == list(named_queries())


def test_describe_prints_query_grain(capsys):
    assert run("describe", "heat_grid") == 0
    assert "One row per" in capsys.readouterr().out


def test_publish_then_follow_then_show(spark, tmp_path, feed):
    dashboard_dir = tmp_path / "dashboard"
    assert run("publish", **feed) == 0
    assert (
        run(
            "follow",
            "dashboard",
            "--catch-up",
            source=feed["topic"],
            folder=dashboard_dir,
        )
        == 0
    )
    assert (
        run("show", "dashboard", folder=dashboard_dir, output=tmp_path / "shown") == 0
    )
    markers = spark.read.parquet(str(tmp_path / "shown")).collect()
    assert [(row.city, row.critical_alerts) for row in markers] == [("Pune", 5)] * 5
    assert all(row.latitude == pytest.approx(18.5204, abs=0.05) for row in markers)
    assert run("show", "dashboard", folder=dashboard_dir, geojson=tmp_path / "map") == 0
    assert geojson.read_points(spark, str(tmp_path / "map")).count() == 5
    assert (
        run(
            "follow",
            "console",
            "--catch-up",
            source=feed["topic"],
            folder=tmp_path / "c",
        )
        == 0
    )


def test_show_prints_selected_dashboard_layer(spark, tmp_path, feed, capsys):
    assert run("monitor", "--catch-up", folder=tmp_path, **feed) == 0
    for layer, column in [("city_totals", "city_total"), ("clusters", "marker_count")]:
        assert run("show", "dashboard", folder=tmp_path / "dashboard", layer=layer) == 0
        stdout = capsys.readouterr().out
        assert column in stdout and "|5 " in stdout and "popup" not in stdout


@pytest.mark.parametrize(
    "words", ["show archive --layer=header", "follow archive --source=x --delay=1"]
)
def test_unsupported_job_option_is_rejected(words):
    with pytest.raises(SystemExit):
        run(*words.split(), folder="unused")


def test_archived_events_can_be_queried_and_streamed(spark, tmp_path, feed):
    archive_path = tmp_path / "incident_events.parquet"
    reports_path = tmp_path / "incident_reports.parquet"
    reports(spark, [report(1), report(2)]).write.parquet(str(reports_path))
    history = [make_event(i, i, report_id=1) for i in range(4)] + [
        make_event(9, event_time=None)
    ]
    events(spark, history).write.parquet(str(tmp_path / "history"))
    assert run("republish", events=tmp_path / "history", topic=feed["topic"]) == 0
    assert run("publish", **feed | {"reports": reports_path}) == 0
    assert (
        run(
            "follow", "archive", "--catch-up", source=feed["topic"], folder=archive_path
        )
        == 0
    )

    def run_query(name):
        return named_queries()[name](spark, str(tmp_path)).collect()

    latest = run_query("latest_incidents")
    assert len({row.event_id for row in latest}) == 6 and all(
        row.received_at for row in latest
    )
    counts = {
        row.report_id: row.event_count
        for row in run_query("reconcile_reports_with_events")
    }
    assert counts == {1: 5, 2: 1}

    burst_options = {
        "source": archive_path,
        "folder": tmp_path / "bursts",
        "delay": "10 minutes",
    }
    assert run("follow", "bursts", "--catch-up", **burst_options) == 0
    assert (
        BurstJob(spark, str(burst_options["folder"])).closed.read().first().event_count
        == 4
    )

    assert (
        run(
            "replay",
            quarantine=archive_path,
            topic=feed["topic"],
            folder=tmp_path / "replay",
        )
        == 0
    )
    assert (
        run(
            "follow", "archive", "--catch-up", source=feed["topic"], folder=archive_path
        )
        == 0
    )
    assert len(run_query("latest_incidents")) == 7


def test_archive_extend_maintain_and_retract_commands(spark, tmp_path, feed, capsys):
    archive_path = tmp_path / "incident_events.parquet"
    reports_path = tmp_path / "filed"
    with pytest.raises(SystemExit, match="holds no archive"):
        run("maintain", archive=archive_path)
    events(spark, [make_event(1, -(10**9))]).write.parquet(str(tmp_path / "old"))
    reports(spark, [report(0), report(1)]).write.parquet(str(reports_path))
    assert run("publish", **feed) == 0
    sources = {"start-from": tmp_path / "old", "messages": feed["topic"]}
    for added_count in (5, 0):
        assert run("extend", archive=archive_path, **sources) == 0
        assert f"added {added_count} events" in capsys.readouterr().out
    assert run("maintain", archive=archive_path, retention=7) == 0
    assert run("retract", archive=archive_path, reports=reports_path) == 0
    assert "safe to delete" in capsys.readouterr().out
    assert named_queries()["city_totals"](spark, str(tmp_path)).collect() == [
        ("Pune", 2, 1, 1.0)
    ]


def test_relay_publishes_only_new_reports(spark, tmp_path):
    paths = {name: tmp_path / name for name in ("reports", "topic", "folder")}
    report_input = StreamInputDir(spark, paths["reports"], "incident_reports")
    for report_id in (1, 2):
        report_input.send([report(report_id)])
        assert run("relay", "--catch-up", **paths) == 0
    log = FolderTopic(str(paths["topic"])).read(spark).orderBy("log_offset").collect()
    first, second = (json.loads(row.payload) for row in log)
    assert (first["Report Id"], second["Report Id"]) == (1, 2)
    assert first["latitude"] != second["latitude"]


def test_sample_size_can_exceed_row_count(spark, feed):
    assert run("publish", sample=12, **feed) == 0
    assert FolderTopic(str(feed["topic"])).read(spark).count() == 12


def test_publish_fails_without_output_when_all_sources_are_missing(
    spark, tmp_path, feed
):
    assert run("publish", **feed | {"exports": tmp_path / "missing.csv"}) == 1
    assert not feed["topic"].exists()


def test_monitor_feeds_both_consumers(spark, tmp_path, feed, capsys):
    assert run("monitor", "--catch-up", folder=tmp_path, **feed) == 0
    assert run("show", "threat-levels", folder=tmp_path / "threats") == 0
    assert "🔴 CRITICAL" in capsys.readouterr().out
    assert spark.streams.active == []


def test_live_monitor_runs_until_stopped(spark, tmp_path):
    monitor = Monitor(spark, FolderTopic(str(tmp_path / "topic")), str(tmp_path))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            monitor.run, reports(spark, [report(1)] * 4), centres(spark)
        )
        try:
            deadline = time.monotonic() + 120
            while not (
                monitor.threats.batches_done() and monitor.dashboard.batches_done()
            ):
                assert time.monotonic() < deadline and not future.done()
                time.sleep(0.2)
            assert len(spark.streams.active) == 2
        finally:
            for query in spark.streams.active:
                query.stop()
        future.result(timeout=60)


def test_query_writes_its_result(spark, runner, awkward_tables, tmp_path):
    assert (
        run("query", "city_totals", data=awkward_tables, output=tmp_path / "out") == 0
    )
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert_same_rows(output_df, runner.table("city_totals", awkward_tables))


@pytest.mark.parametrize(
    ("command", "inputs"),
    [
        ("load-exports", {"exports": "report_csv_lines"}),
        (
            "merge-exports",
            {"exports": "report_csv_lines", "reports": "incident_reports"},
        ),
        ("load-history", {"events": "incident_events"}),
        ("derive marker-tiles", {"events": "incident_events"}),
        ("repair", {"events": "incident_events", "cities": "city_centres"}),
        ("quarantine", {"messages": "topic_messages"}),
    ],
)
def test_batch_commands_commit_a_table(
    spark, awkward_tables, tmp_path, command, inputs
):
    paths = {
        option: f"{awkward_tables}/{table}.parquet" for option, table in inputs.items()
    }
    assert run(*command.split(), folder=tmp_path, **paths) == 0
    assert list(tmp_path.glob("committed/[0-9]*"))
    assert list(tmp_path.rglob("*.parquet"))
