"""An archive of events and their threat counts that supports appends, rollups and corrections.

Date-based tables are partitioned by ``day``. A commit atomically adds and retires partitions across
all tables, so readers see each day exactly once, and events and counts are always consistent.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from beatwatch.schemas import INCIDENT_EVENTS
from beatwatch.sources import files
from beatwatch.sources.stores import Commit, Store

_WINDOW_SCHEMA = "window_start timestamp_ntz, city string"

# Events and summaries are partitioned by arrival date, threat counts by window date.
TABLES = {
    "events": f"{INCIDENT_EVENTS}, day date",
    "summaries": """
        city string, cell_y int, cell_x int, event_count bigint, armed_count bigint, day date
    """,
    "threats": f"{_WINDOW_SCHEMA}, crime_count bigint, day date",
    "corrections": f"""
        {_WINDOW_SCHEMA}, count_before bigint, count_after bigint, threat_level string,
        alert_revoked boolean
    """,
    "progress": "log_partition bigint, last_offset bigint, last_event_id bigint",
    "retired": "name string",
}


class DayPartition(NamedTuple):
    """A table's day partition from one commit. ``name`` is its path relative to the archive."""

    day: str
    name: str
    is_compact: bool


class EventArchive:
    """An event archive stored in ``folder``. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._store = Store(spark, folder, TABLES)

    def exists(self) -> bool:
        """Return whether the events table has been committed, even if it is empty."""
        return files.is_folder(self.spark, self.folder) and bool(
            self._commits("events")
        )

    def folders(
        self, table: str, commits: list[Commit] | None = None
    ) -> list[DayPartition]:
        """List a table's active partitions, optionally as of the given commits."""
        commits = self._store.commits() if commits is None else commits
        retired = self._retired(commits)
        partitions = [
            DayPartition(
                day.removeprefix("day="),
                f"{table}/commit={commit}/{day}",
                commit.level > 0,
            )
            for commit in self._commits(table, commits)
            for day in files.list_names(self.spark, self._store.path(commit, table))
        ]
        return [partition for partition in partitions if partition.name not in retired]

    def read(
        self, table: str, partitions: Sequence[DayPartition] | None = None
    ) -> DataFrame:
        """Read a partitioned table, optionally limited to the given partitions."""
        partitions = self.folders(table) if partitions is None else partitions
        paths = [self.path(partition.name) for partition in partitions]
        return self._store.scan(table, paths).drop("version")

    def snapshot(self, *tables: str) -> list[DataFrame]:
        """Read several partitioned tables as of the same commit."""
        commits = self._store.commits()
        return [self.read(table, self.folders(table, commits)) for table in tables]

    def events(self) -> DataFrame:
        """Read the retained events that have not been rolled up."""
        return self.read("events").drop("day")

    def last_written(self, table: str) -> DataFrame:
        """Read the rows written by a table's latest commit."""
        return self._store.read(self._commits(table)[-1:], table).drop("version")

    def path(self, name: str) -> str:
        """Return the full path of a directory in the archive."""
        return f"{self.folder}/{name}"

    def append(self, tables: Mapping[str, DataFrame]) -> None:
        """Append rows without a shuffle."""
        self._store.write(tables, partition_by=["day"])

    def rewrite(
        self, tables: Mapping[str, DataFrame], retired: Sequence[DayPartition]
    ) -> None:
        """Replace the ``retired`` partitions with new rows, compacted into a few files per day.

        Retired partitions written by this run are then deleted. :meth:`leftovers` lists the rest.
        """
        outputs = {
            table: df.hint("rebalance", "day") if "day" in df.columns else df
            for table, df in tables.items()
        }
        names = [partition.name for partition in retired]
        outputs["retired"] = self.spark.createDataFrame(
            pa.table({"name": names})
        ).coalesce(1)
        self._store.write(outputs, partition_by=["day"], level=1)
        self._store.discard([self.path(name) for name in names])

    def leftovers(self) -> list[str]:
        """List the paths of retired partitions that are still on disk. New readers skip them."""
        paths = map(self.path, sorted(self._retired(self._store.commits())))
        return [path for path in paths if files.exists(self.spark, path)]

    def _commits(
        self, table: str, candidates: list[Commit] | None = None
    ) -> list[Commit]:
        commits = self._store.commits() if candidates is None else candidates
        commit_dirs = (
            set(files.list_names(self.spark, f"{self.folder}/{table}"))
            if commits
            else ()
        )
        return [commit for commit in commits if f"commit={commit}" in commit_dirs]

    def _retired(self, commits: list[Commit]) -> set[str]:
        rewrite_commits = self._commits("retired", commits)
        rows = (
            self._store.read(rewrite_commits, "retired").collect()
            if rewrite_commits
            else []
        )
        return {row.name for row in rows}
