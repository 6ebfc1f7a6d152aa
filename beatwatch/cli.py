"""Publish the incident feed, process it with streaming jobs, and query its archive."""

import argparse
import inspect
import logging
import signal
import threading
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from beatwatch import schemas
from beatwatch.functions.draws import DEFAULT_SEED
from beatwatch.jobs import archive, publisher, reports, threat_history, upkeep
from beatwatch.jobs.monitor import Monitor
from beatwatch.jobs.replay import QuarantineReplay
from beatwatch.operators.heat import INITIAL_ZOOM
from beatwatch.operators.reports import sample_with_replacement
from beatwatch.plans.catalog import named_queries
from beatwatch.scratch import staging_folder
from beatwatch.session import build_session
from beatwatch.sources import geojson
from beatwatch.sources.cities import built_in_centres
from beatwatch.sources.event_archive import EventArchive
from beatwatch.sources.fallback import NoSourceError
from beatwatch.sources.tables import open_event_stream, open_events
from beatwatch.sources.topics import FolderTopic, open_topic
from beatwatch.streaming import dashboard, sessions, threats
from beatwatch.streaming.archive import ArchiveJob
from beatwatch.streaming.job import StreamJob, await_termination
from beatwatch.streaming.relay import RelayJob
from beatwatch.streaming.responses import ResponseJob

logger = logging.getLogger(__name__)

# Streaming jobs by input: the topic, or a file stream of decoded events.
TOPIC_STREAM_JOBS = {
    "threat-levels": threats.ThreatLevelJob,
    "paced-threats": threats.PacedThreatJob,
    "rolling-average": threats.RollingAverageJob,
    "deduplicated-threats": threats.DeduplicatedThreatJob,
    "notifications": threats.NotificationJob,
    "dashboard": dashboard.DashboardJob,
    "city-dashboards": dashboard.CityDashboardJob,
    "running-header": dashboard.RunningHeaderJob,
    "heat-frames": dashboard.HeatFrameJob,
    "silent-sources": sessions.SilentSourceJob,
    "archive": ArchiveJob,
}
EVENT_STREAM_JOBS = {"bursts": sessions.BurstJob, "responses": ResponseJob}
PERSISTING_JOBS = TOPIC_STREAM_JOBS | EVENT_STREAM_JOBS
STREAMING_JOBS = PERSISTING_JOBS | {"console": threats.ConsoleJob}

# Tables derived from the archive.
DERIVED_TABLES = {
    "threat-levels": threat_history.backfill,
    "first-arrivals": archive.store_first_arrivals,
    "marker-tiles": archive.store_tile_pyramid,
    "source-sketches": archive.store_source_sketches,
    "source-register": archive.store_source_register,
}

_TOPIC_HELP = (
    "kafka://host:port/name[?start=earliest], or a folder that stands in for a topic"
)
_OPTIONS = {
    "--reports": {"required": True, "help": "the report table (Parquet)"},
    "--exports": {"required": True, "help": "the CSV exports of reports"},
    "--events": {
        "required": True,
        "help": "decoded events: Parquet, or the folder of an archive",
    },
    "--archive": {
        "required": True,
        "help": "the folder of the archive that is kept up",
    },
    "--start-from": {"help": "decoded events that a new archive begins with"},
    "--quarantine": {
        "required": True,
        "help": "the folder of quarantine or of follow archive",
    },
    "--messages": {"required": True, "help": "a retained log of the topic (Parquet)"},
    "--cities": {"help": "city centres (Parquet); by default a built-in list"},
    "--topic": {"required": True, "help": _TOPIC_HELP},
    "--source": {
        "required": True,
        "help": f"{_TOPIC_HELP}; for bursts and responses, events",
    },
    "--folder": {"required": True, "help": "where results and progress are kept"},
    "--data": {"required": True, "help": "the folder that holds the input tables"},
    "--output": {
        "help": "write the result to this new Parquet folder instead of printing it"
    },
    "--geojson": {
        "help": "write a result with latitude and longitude to this new folder"
    },
    "--catch-up": {"action": "store_true", "help": "stop when the backlog is done"},
    "--sample": {
        "type": int,
        "help": "send this many random draws instead of every report",
    },
    "--seed": {
        "type": int,
        "default": DEFAULT_SEED,
        "help": "seed of all random choices",
    },
    "--before": {
        "type": date.fromisoformat,
        "help": "leave out the week of this day and later",
    },
    "--progress": {"help": "keep progress in this folder, so that a restart resumes"},
    "--batch-size": {
        "type": int,
        "default": publisher.BATCH_SIZE,
        "help": "reports sent at once",
    },
    "--single-lines": {
        "action": "store_true",
        "help": "no field spans lines, so files may split",
    },
    "--retention": {
        "type": int,
        "default": upkeep.RETENTION_DAYS,
        "help": "days kept in full",
    },
    "--delay": {
        "help": "how late an event may be, such as '10 minutes', for jobs that wait"
    },
    "--layer": {"choices": dashboard.LAYERS, "help": "a single layer of the dashboard"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if vars(options).get("layer") and options.job != "dashboard":
        parser.error("only the dashboard has layers")
    if vars(options).get("delay"):
        if "delay" not in inspect.signature(STREAMING_JOBS[options.job]).parameters:
            parser.error(f"{options.job} takes no delay")
    if options.command == "list":
        for name, query in named_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return 0
    if options.command == "describe":
        print(inspect.getdoc(named_queries()[options.name]))
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = SparkSession.getActiveSession() or build_session(
        f"beatwatch {options.command}"
    )
    try:
        options.run(spark, options)
    except NoSourceError as exc:
        logger.error("nothing was published: %s", exc)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="beatwatch", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *flags: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag in flags:
            subparser.add_argument(flag, **_OPTIONS[flag])
        return subparser

    feed_flags = ("--reports", "--exports", "--cities", "--topic")
    add_command(
        "monitor", _run_monitor, *feed_flags, "--folder", "--batch-size", "--catch-up"
    )
    add_command(
        "publish",
        _publish,
        *feed_flags,
        "--progress",
        "--batch-size",
        "--sample",
        "--seed",
    )
    add_command(
        "publish-csv",
        _publish_csv,
        *feed_flags[1:],
        "--folder",
        "--batch-size",
        "--single-lines",
    )
    add_command(
        "relay",
        _relay_reports,
        "--reports",
        "--cities",
        "--topic",
        "--folder",
        "--catch-up",
    )
    add_command("republish", _republish, "--events", "--topic")
    follow = add_command(
        "follow", _run_stream_command, "--source", "--folder", "--delay", "--catch-up"
    )
    follow.add_argument("job", choices=STREAMING_JOBS)
    show = add_command(
        "show", _show_job_results, "--folder", "--layer", "--output", "--geojson"
    )
    show.add_argument("job", choices=PERSISTING_JOBS)
    add_command("load-exports", _load_exports, "--exports", "--folder")
    add_command("merge-exports", _merge_exports, "--exports", "--reports", "--folder")
    add_command("load-history", _load_history, "--events", "--folder", "--before")
    add_command("derive", _build_derived_table, "--events", "--folder").add_argument(
        "table", choices=DERIVED_TABLES
    )
    add_command("repair", _repair_archive, "--events", "--cities", "--folder")
    add_command("quarantine", _quarantine_messages, "--messages", "--folder")
    add_command("replay", _replay_quarantine, "--quarantine", "--topic", "--folder")
    add_command("extend", _append_to_archive, "--archive", "--start-from", "--messages")
    add_command(
        "maintain", _maintain_archive, "--archive", "--start-from", "--retention"
    )
    add_command(
        "retract",
        _retract_reports,
        "--archive",
        "--start-from",
        "--reports",
        "--output",
    )
    query = add_command("query", _run_query, "--data", "--output", "--geojson")
    subparsers.add_parser("list", help="Name all queries and say what each answers.")
    describe = subparsers.add_parser(
        "describe", help="Say what the rows of a query mean."
    )
    for command_parser in (query, describe):
        command_parser.add_argument(
            "name", choices=named_queries(), metavar="name", help="as given by list"
        )
    return parser


def _run_monitor(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the publisher, alert job and dashboard together."""
    _, reports_df = publisher.open_reports(spark, options.reports, options.exports)
    monitor = Monitor(
        spark, open_topic(options.topic), options.folder, options.batch_size
    )
    if not options.catch_up:
        _stop_on_signal(spark)
    monitor.run(reports_df, _read_centres(spark, options), live=not options.catch_up)


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish reports to the topic, falling back to the exports if the table is unreadable."""
    _, reports_df = publisher.open_reports(spark, options.reports, options.exports)
    if options.sample:
        reports_df = sample_with_replacement(
            reports_df, options.sample, options.seed
        ).drop("draw_no")
    checkpoint_dir = options.progress
    with (
        nullcontext(checkpoint_dir)
        if checkpoint_dir
        else staging_folder(spark, "publisher")
    ) as folder:
        job = publisher.ThrottledPublisher(
            spark, folder, open_topic(options.topic), options.batch_size
        )
        job.run(reports_df, _read_centres(spark, options), options.seed)


def _publish_csv(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish CSV files with any schema to the topic, mapping columns by header name."""
    publisher.publish_csv_files(
        options.exports,
        _read_centres(spark, options),
        open_topic(options.topic),
        options.folder,
        options.batch_size,
        multi_line=not options.single_lines,
    )


def _relay_reports(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stream new reports from a folder to the topic."""
    stream = spark.readStream.schema(schemas.INCIDENT_REPORTS).parquet(options.reports)
    job = RelayJob(
        spark, options.folder, _read_centres(spark, options), open_topic(options.topic)
    )
    _run_streaming_job(job, stream, options)


def _republish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Republish archived events to the topic."""
    publisher.republish_events(_read_events(spark, options), open_topic(options.topic))


def _run_stream_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job until it is stopped, resuming from its last checkpoint."""
    if options.job in EVENT_STREAM_JOBS:
        stream = open_event_stream(spark, options.source)
    else:
        stream = open_topic(options.source).stream(spark)
    job_kwargs = {"delay": options.delay} if options.delay else {}
    _run_streaming_job(
        STREAMING_JOBS[options.job](spark, options.folder, **job_kwargs),
        stream,
        options,
    )


def _show_job_results(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the results a streaming job has written so far."""
    job = PERSISTING_JOBS[options.job](spark, options.folder)
    _output_result(
        job.layers()[options.layer] if options.layer else job.result(), options
    )


def _load_exports(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the CSV exports into a typed report table and store malformed lines separately."""
    reports.load_exports(publisher.read_exports(spark, options.exports), options.folder)


def _merge_exports(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert the CSV exports into a stored copy of the report table."""
    initial_df = spark.read.schema(schemas.INCIDENT_REPORTS).parquet(options.reports)
    reports.merge_exports(
        publisher.read_exports(spark, options.exports), options.folder, initial_df
    )


def _load_history(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally load new events into the threat history."""
    history = threat_history.ThreatHistory(spark, options.folder)
    for week_start in history.load(_read_events(spark, options), options.before):
        print(f"loaded the week of {week_start}")


def _build_derived_table(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build a derived table from the archive, replacing its previous version."""
    DERIVED_TABLES[options.table](_read_events(spark, options), options.folder)


def _repair_archive(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a deduplicated archive with repaired cities, coordinates and timestamps."""
    archive.write_repaired_events(
        _read_events(spark, options), _read_centres(spark, options), options.folder
    )


def _quarantine_messages(spark: SparkSession, options: argparse.Namespace) -> None:
    """Quarantine the messages in a retained log that the alert job cannot count."""
    archive.write_quarantine(FolderTopic(options.messages).read(spark), options.folder)


def _replay_quarantine(spark: SparkSession, options: argparse.Namespace) -> None:
    """Recover and republish quarantined messages that have not been attempted yet."""
    replay = QuarantineReplay(spark, options.folder, open_topic(options.topic))
    replay.run(archive.read_quarantine(spark, options.quarantine))
    replay.ledger().groupBy("outcome").count().show()


def _append_to_archive(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally append new events from a retained log to the archive."""
    new_events = upkeep.extend(
        _open_archive(spark, options), FolderTopic(options.messages).read(spark)
    )
    print(f"added {new_events.count()} events")


def _maintain_archive(spark: SparkSession, options: argparse.Namespace) -> None:
    """Roll up the archive's expired days into summaries and compact the remaining days."""
    event_archive = _open_archive(spark, options)
    upkeep.maintain(event_archive, options.retention)
    _print_orphaned_paths(event_archive)


def _retract_reports(spark: SparkSession, options: argparse.Namespace) -> None:
    """Delete the events of withdrawn reports from the archive and correct its threat counts."""
    event_archive = _open_archive(spark, options)
    current_reports = spark.read.schema(schemas.INCIDENT_REPORTS).parquet(
        options.reports
    )
    _output_result(upkeep.retract(event_archive, current_reports), options)
    _print_orphaned_paths(event_archive)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query against the tables in a data folder."""
    _output_result(named_queries()[options.name](spark, options.data), options)


def _read_events(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return open_events(spark, options.events)


def _open_archive(spark: SparkSession, options: argparse.Namespace) -> EventArchive:
    event_archive = EventArchive(spark, options.archive)
    if options.start_from:
        upkeep.start(event_archive, open_events(spark, options.start_from))
    elif options.command != "extend" and not event_archive.exists():
        raise SystemExit(
            f"{options.archive} holds no archive; begin one with --start-from"
        )
    return event_archive


def _print_orphaned_paths(event_archive: EventArchive) -> None:
    for path in event_archive.leftovers():
        print(f"no longer read, and safe to delete: {path}")


def _read_centres(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.cities is None:
        return built_in_centres(spark)
    return spark.read.schema(schemas.CITY_CENTRES).parquet(options.cities)


def _run_streaming_job(
    job: StreamJob, stream: DataFrame, options: argparse.Namespace
) -> None:
    query = job.start(stream, live=not options.catch_up)
    if not options.catch_up:
        _stop_on_signal(job.spark)
    await_termination([query])


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    if geojson_dir := vars(options).get("geojson"):
        geojson.write_points(result, geojson_dir, INITIAL_ZOOM)
    if not (options.output or geojson_dir):
        result.show(truncate=False)


def _stop_on_signal(spark: SparkSession) -> None:
    """Register SIGINT and SIGTERM handlers that stop all streams and jobs so the command exits."""

    def shutdown() -> None:
        for query in spark.streams.active:
            query.stop()
        spark.sparkContext.cancelAllJobs()

    # Use a new thread: the interrupted one is blocked in a JVM call and cannot make another.
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: threading.Thread(target=shutdown).start())
