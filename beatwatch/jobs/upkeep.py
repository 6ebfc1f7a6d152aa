"""Event archive maintenance: topic log ingestion, retention and report retraction.

Each job ends in a single commit, so an interrupted job changes nothing and is safe to retry.
"""

from datetime import date, timedelta
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, expr, isnull, lit, when

from beatwatch.functions import geo
from beatwatch.functions.clock import minute_start
from beatwatch.functions.incidents import CRITICAL_THRESHOLD, is_armed, threat_level
from beatwatch.operators import feed
from beatwatch.operators.joins import (
    skew_aware_join,
    null_safe_outer_join,
    union_by_name,
)
from beatwatch.operators.threats import window_counts
from beatwatch.scratch import materialize, materialize_with_metrics
from beatwatch.sources import files
from beatwatch.sources.event_archive import DayPartition, EventArchive

RETENTION_DAYS = 28

# A day is compacted if it has multiple files and their average size is below this threshold.
SMALL_FILE_BYTES = 32 * 2**20

_WINDOW_KEYS = ("window_start", "city")


def start(archive: EventArchive, events: DataFrame) -> None:
    """Initialise the archive with a copy of ``events``, unless it already exists."""
    if not archive.exists():
        last_id = events.agg(F.max("event_id").alias("last_event_id"))
        _append_events(
            archive, events, union_by_name(archive.last_written("progress"), last_id)
        )


def extend(archive: EventArchive, messages: DataFrame) -> DataFrame:
    """Append the JSON objects in a retained log that come after the last committed offsets.

    Returns the appended events. Their ids are greater than any the archive has assigned before.
    """
    progress = archive.last_written("progress")
    checkpoints = progress.collect()
    last_id = max((row.last_event_id or 0 for row in checkpoints), default=0)
    new_messages = messages.filter(
        _is_after_offsets({row.log_partition: row.last_offset for row in checkpoints})
    )
    id_ranges, metrics = materialize_with_metrics(
        feed.allocate_id_ranges(new_messages, last_id), partitions=F.count("*")
    )
    if not metrics.partitions:
        return archive.read("events", []).drop("day")
    events = materialize(feed.parse_log_events(new_messages, id_ranges))
    _append_events(
        archive, events, null_safe_outer_join(["log_partition"], progress, id_ranges)
    )
    return archive.last_written("events").drop("day")


def maintain(archive: EventArchive, retention_days: int = RETENTION_DAYS) -> bool:
    """Roll up days before the last ``retention_days`` into summaries, and compact the rest.

    Returns whether the archive was modified.
    """
    if retention_days < 1:
        raise ValueError("at least the last day must be retained")
    partitions = sorted(archive.folders("events"))
    if not partitions:
        return False
    cutoff_day = str(date.fromisoformat(partitions[-1].day) - timedelta(retention_days))
    expired, to_compact = [], []
    for day, group in groupby(partitions, lambda partition: partition.day):
        day_partitions = list(group)
        if day <= cutoff_day:
            expired += day_partitions
        elif _needs_compaction(archive, day_partitions):
            to_compact += day_partitions

    tables = {}
    if expired:
        tables["summaries"] = _sum_cell_counts(
            _to_cell_counts(archive.read("events", expired))
        )
    if to_compact:
        tables["events"] = archive.read("events", to_compact)
    if tables:
        archive.rewrite(tables, expired + to_compact)
    return bool(tables)


def read_all_tiers(archive: EventArchive) -> DataFrame:
    """Return one row per retained event and per summary, labelled by ``tier``.

    Summing these rows gives city totals and the heat grid for the full history.
    """
    events, summaries = archive.snapshot("events", "summaries")
    tiers = {"event": _to_cell_counts(events), "summary": _sum_cell_counts(summaries)}
    combined = union_by_name(
        *[df.withColumn("tier", lit(tier)) for tier, df in tiers.items()]
    )
    received_date = col("day").alias("received_date")
    return combined.select(
        "tier",
        received_date,
        "city",
        *geo.CELL_COLUMNS,
        "event_id",
        "event_count",
        "armed_count",
    )


def read_threat_table(archive: EventArchive) -> DataFrame:
    """Return the stored count and threat level per city and minute, including expired events."""
    total = F.sum("crime_count").alias("crime_count")
    counts = archive.read("threats").groupBy(*_WINDOW_KEYS).agg(total)
    return counts.withColumn("threat_level", threat_level())


def retract(archive: EventArchive, reports: DataFrame) -> DataFrame:
    """Delete events whose report is missing from ``reports``, and correct the threat table.

    Only the affected day partitions are rewritten. Stores and returns the corrections, one per
    window with a deleted event. Events already rolled up into summaries cannot be retracted.
    """
    event_partitions, threat_partitions = archive.folders("events"), archive.folders(
        "threats"
    )
    events = archive.read("events", event_partitions)
    counts_by_report = (
        events.groupBy("report_id").agg(F.count("*").alias("withdrawn")).dropna()
    )
    retracted = materialize(
        counts_by_report.join(
            reports.select("report_id").distinct(), "report_id", "anti"
        )
    )

    def flag_retracted(df: DataFrame) -> DataFrame:
        return skew_aware_join(df, retracted, ["report_id"], "withdrawn", "left")

    window_start = minute_start(col("event_time")).alias("window_start")
    deleted_counts, affected_days = materialize_with_metrics(
        flag_retracted(events)
        .dropna(subset="withdrawn")
        .groupBy("day", window_start, "city")
        .count(),
        arrivals=collect_set(col("day").cast("string")),
        windows=collect_set(_window_day().cast("string")),
    )
    if not affected_days.arrivals:
        return archive.read("corrections", [])
    event_partitions = [
        partition
        for partition in event_partitions
        if partition.day in affected_days.arrivals
    ]
    threat_partitions = [
        partition
        for partition in threat_partitions
        if partition.day in affected_days.windows
    ]

    old_count = col("count_before")
    new_count = col("crime_count")
    windows = materialize(
        union_by_name(
            archive.read("threats", threat_partitions),
            deleted_counts.dropna(subset="window_start"),
        )
        .groupBy(*_WINDOW_KEYS)
        .agg(F.sum("crime_count").alias("count_before"), F.sum("count").alias("lost"))
        .withColumn("crime_count", old_count - coalesce("lost", lit(0)))
    )
    remaining = flag_retracted(archive.read("events", event_partitions)).filter(
        isnull("withdrawn")
    )
    tables = {
        "events": remaining.select(*events.columns),
        "threats": windows.filter(new_count > 0).select(
            *_WINDOW_KEYS, new_count, _window_day().alias("day")
        ),
        "corrections": windows.dropna(subset="lost").select(
            *_WINDOW_KEYS,
            old_count,
            new_count.alias("count_after"),
            threat_level().alias("threat_level"),
            (
                (old_count > CRITICAL_THRESHOLD) & (new_count <= CRITICAL_THRESHOLD)
            ).alias("alert_revoked"),
        ),
    }
    archive.rewrite(tables, event_partitions + threat_partitions)
    return archive.last_written("corrections")


def _append_events(
    archive: EventArchive, events: DataFrame, progress: DataFrame
) -> None:
    counts = window_counts(events).drop("window_end").withColumn("day", _window_day())
    archive.append(
        {
            "events": events.withColumn("day", col("received_at").cast("date")),
            "threats": counts.hint("rebalance", "day"),
            "progress": progress,
        }
    )


def _is_after_offsets(last_offsets: dict[int | None, int]) -> Column:
    """Build a pushdown predicate for messages after the given offset of their partition."""
    predicates = [
        f"(log_partition != {partition} OR log_offset > {offset})"
        for partition, offset in last_offsets.items()
        if partition is not None
    ]
    return expr(" AND ".join(predicates) or "true")


def _window_day() -> Column:
    return col("window_start").cast("date")


def _needs_compaction(archive: EventArchive, partitions: list[DayPartition]) -> bool:
    if len(partitions) == 1 and partitions[0].is_compact:
        return False
    paths = [archive.path(partition.name) for partition in partitions]
    n_files = sum(len(files.list_names(archive.spark, path)) for path in paths)
    total_bytes = sum(files.total_bytes(archive.spark, path) for path in paths)
    return n_files > 1 and total_bytes < n_files * SMALL_FILE_BYTES


def _to_cell_counts(events: DataFrame) -> DataFrame:
    """Map each event to a count of one in its heat grid cell (null without valid coordinates)."""
    cell_columns = [
        when(geo.has_valid_coordinates(), cell_index).alias(name)
        for name, cell_index in zip(
            geo.CELL_COLUMNS, geo.grid_cell(geo.HEAT_CELLS_PER_DEGREE)
        )
    ]
    counts = {"event_count": lit(1), "armed_count": is_armed()}
    count_columns = [count.cast("bigint").alias(name) for name, count in counts.items()]
    return events.select("day", "city", *cell_columns, "event_id", *count_columns)


def _sum_cell_counts(cell_counts: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("event_count", "armed_count")]
    return cell_counts.groupBy("day", "city", *geo.CELL_COLUMNS).agg(*sums)
