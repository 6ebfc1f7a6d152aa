"""Merge-on-read upserts on plain Parquet: changed rows are appended, then merged by key on read."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by

from beatwatch.sources.stores import DEFAULT_TABLE, Commit, Store

COMPACT_EVERY = 16


def newest(column: str) -> Column:
    """Return the value of ``column`` from the latest version (last-write-wins merge)."""
    return max_by(column, "version")


class IncrementalTable:
    """An incrementally written table whose write cost is roughly proportional to the increment.

    With ``keys``, rows that share a key are merged using each column's aggregate in ``merges``,
    which defaults to :func:`newest`. Without keys, the table is append-only.

    Compaction is tiered: once a level reaches ``compact_every`` commits, they are rewritten as one
    commit at the next level, cascading as needed. Readers therefore open few directories even
    after millions of batches. ``compact_every=None`` disables compaction and keeps a full log.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str] = (),
        merges: Mapping[str, Callable[[str], Column]] | None = None,
        compact_every: int | None = COMPACT_EVERY,
    ):
        self._store = Store(spark, folder, {DEFAULT_TABLE: schema})
        self._keys = list(keys)
        self._merges = merges or {}
        self.compact_every = compact_every

    def last_version(self) -> int | None:
        """Return the latest committed version, or None if there are no commits."""
        return max(self._store.versions(), default=None)

    def add(self, df: DataFrame, version: int) -> bool:
        """Merge an increment into the table. Return False if the version was already committed."""
        active_commits = self._current()
        level = self._next_level(active_commits)
        if level:
            to_compact = self._store.read(
                [commit for commit in active_commits if commit.level < level]
            )
            df = self._merged(
                df.withColumn("version", lit(version)).unionByName(to_compact)
            )
        is_new = self._store.write({DEFAULT_TABLE: df}, version, level=level)

        # Retain superseded commits until the next compaction so in-flight readers can finish.
        if is_new and level:
            self._store.retain([*active_commits, *self._current()])
        return is_new

    def read(self, before: int | None = None) -> DataFrame:
        """Read the merged table, optionally as of just before the version being written."""
        active_commits = self._current(before)
        df = self._store.read(active_commits)
        return self._merged(df) if len(active_commits) > 1 else df.drop("version")

    def log(self) -> DataFrame:
        """Read the unmerged increments, including each row's ``version``."""
        return self._store.read(self._current())

    def _merged(self, df: DataFrame) -> DataFrame:
        columns = df.drop("version").columns
        if self._keys:
            value_columns = [name for name in columns if name not in self._keys]
            agg_exprs = [
                self._merges.get(name, newest)(name).alias(name)
                for name in value_columns
            ]
            df = df.groupBy(*self._keys).agg(*agg_exprs)
        return df.select(*columns)

    def _current(self, before: int | None = None) -> list[Commit]:
        """Return the commits not superseded by a later, higher-level compaction."""
        active: list[Commit] = []
        for commit in self._store.commits(before):
            active = [
                earlier for earlier in active if earlier.level >= commit.level
            ] + [commit]
        return active

    def _next_level(self, active_commits: list[Commit]) -> int:
        """Return the lowest level that can take another commit without triggering compaction."""
        levels = [commit.level for commit in active_commits]
        level = 0
        while self.compact_every and levels.count(level) + 1 >= self.compact_every:
            level += 1
        return level
