"""Versioned storage in plain Parquet with atomic, idempotent writes.

Each write goes to a new partition folder and is committed only once its marker file exists::

    <store>/<table>/commit=<version>-<level>-<attempt>/*.parquet
    <store>/committed/<version>-<level>-<attempt>

Nothing is overwritten. Writes of an already committed version are skipped, so it is safe to
replay a micro-batch or rerun a load. A store supports one writer at a time.
"""

import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, substring_index
from pyspark.sql.types import StringType, StructField, StructType

from beatwatch.sources import files

# Table name used by single-table stores.
DEFAULT_TABLE = "rows"


class Commit(NamedTuple):
    """A completed write. ``level`` is the number of times its rows have been compacted."""

    version: int
    level: int
    attempt: str

    @classmethod
    def parse(cls, name: str) -> "Commit":
        version, level, attempt = name.split("-")
        return cls(int(version), int(level), attempt)

    def __str__(self) -> str:
        return f"{self.version}-{self.level}-{self.attempt}"


class Store:
    """A versioned set of one or more tables that are committed together atomically."""

    def __init__(
        self, spark: SparkSession, folder: str, schemas: Mapping[str, StructType | str]
    ):
        self.spark = spark
        self.folder = folder
        self.schemas = {
            table: StructType.fromDDL(schema) if isinstance(schema, str) else schema
            for table, schema in schemas.items()
        }
        self._written = files.ManagedPaths(spark)

    def commits(self, before: int | None = None) -> list[Commit]:
        """List commits, oldest first, optionally limited to versions below ``before``."""
        names = files.list_names(self.spark, f"{self.folder}/committed")
        commits = sorted(Commit.parse(name) for name in names)
        return [
            commit for commit in commits if before is None or commit.version < before
        ]

    def versions(self) -> list[int]:
        """List the committed version numbers, oldest first."""
        return [commit.version for commit in self.commits()]

    def write(
        self,
        tables: Mapping[str, DataFrame],
        version: int | None = None,
        partition_by: Sequence[str] = (),
        level: int = 0,
    ) -> bool:
        """Commit ``tables`` as ``version``, which defaults to the next version.

        Versions must increase. Return False without writing if the store is at or past ``version``.
        """
        latest_version = max(self.versions(), default=-1)
        commit = Commit(
            latest_version + 1 if version is None else version, level, uuid.uuid4().hex
        )
        if commit.version <= latest_version:
            return False

        def write_table(name: str) -> None:
            partition_columns = [
                column for column in partition_by if column in tables[name].columns
            ]
            tables[name].write.parquet(
                self.path(commit, name), partitionBy=partition_columns
            )

        with ThreadPoolExecutor(len(tables)) as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(write_table), name)
                for name in tables
            ]
        for future in futures:
            future.result()
        marker = f"{self.folder}/committed/{commit}"
        files.create_marker(self.spark, marker)
        self._written.add(
            commit.version, [marker, *(self.path(commit, name) for name in tables)]
        )
        return True

    def path(self, commit: Commit, table: str = DEFAULT_TABLE) -> str:
        """Return the Parquet folder of ``table`` for ``commit``."""
        return f"{self.folder}/{table}/commit={commit}"

    def read(self, commits: Sequence[Commit], table: str = DEFAULT_TABLE) -> DataFrame:
        """Read the rows that ``commits`` wrote to ``table``, with a ``version`` column."""
        return self.scan(table, [self.path(commit, table) for commit in commits])

    def latest(
        self, table: str = DEFAULT_TABLE, before: int | None = None
    ) -> DataFrame:
        """Read ``table`` as of the latest commit. The result is empty if there are no commits."""
        return self.read(self.commits(before)[-1:], table).drop("version")

    def latest_partitions(self, table: str = DEFAULT_TABLE) -> DataFrame:
        """Read each partition of ``table`` from the latest commit that wrote it."""
        latest_paths = {}
        for commit in self.commits():
            folder = self.path(commit, table)
            latest_paths |= {
                name: f"{folder}/{name}"
                for name in files.list_names(self.spark, folder)
            }
        return self.scan(table, list(latest_paths.values())).drop("version")

    def retain(self, commits: Sequence[Commit]) -> None:
        """Delete this instance's writes except ``commits``. Files from earlier runs are kept."""
        self._written.remove_all_but({commit.version for commit in commits})

    def discard(self, paths: list[str]) -> None:
        """Delete the folders in ``paths`` that were written by this instance."""
        self._written.remove(paths)

    def scan(self, table: str, paths: list[str]) -> DataFrame:
        """Read the given folders of ``table``, with a ``version`` column."""
        schema = self.schemas[table]
        reader = self.spark.read.schema(
            StructType([*schema, StructField("commit", StringType())])
        )
        if paths:
            df = reader.option("basePath", f"{self.folder}/{table}").parquet(*paths)
        else:
            df = (
                self.spark.createDataFrame([], schema)
                .withColumn("commit", lit("0"))
                .limit(0)
            )
        version = substring_index("commit", "-", 1).cast("bigint")
        return df.select(*schema.names, version.alias("version"))


def replace_table(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Commit ``df`` as the latest version of the table in ``folder`` and read it back."""
    store = Store(df.sparkSession, folder, {DEFAULT_TABLE: df.schema})
    store.write({DEFAULT_TABLE: df}, partition_by=partition_by)
    return store.latest()


def replace_partitions(df: DataFrame, folder: str, column: str) -> DataFrame:
    """Replace only the partitions present in ``df`` and return the full table.

    The rebalance hint avoids small files while splitting skewed partitions across tasks.
    """
    store = Store(df.sparkSession, folder, {DEFAULT_TABLE: df.schema})
    store.write({DEFAULT_TABLE: df.hint("rebalance", column)}, partition_by=[column])
    return store.latest_partitions()
