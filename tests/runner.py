"""Run each named query once per dataset and share the cached result across tests."""

from concurrent.futures import Future, ThreadPoolExecutor
from typing import Self

import pyarrow as pa
from pyspark.sql import SparkSession

from beatwatch.plans.catalog import named_queries

# Planning dominates query time on small tables, leaving most cores free for other queries.
_MAX_CONCURRENT_QUERIES = 6


class QueryRunner:
    """Run queries concurrently, each in its own Spark session, and cache the results."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._pool = ThreadPoolExecutor(_MAX_CONCURRENT_QUERIES)
        self._runs: dict[tuple[str, str], Future[pa.Table]] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._pool.shutdown(cancel_futures=True)

    def start(self, name: str, tables_dir: str) -> Future[pa.Table]:
        """Submit a query, or return its existing future for this dataset."""
        if (name, tables_dir) not in self._runs:
            query = named_queries()[name]
            session = self._spark.newSession()
            self._runs[name, tables_dir] = self._pool.submit(
                lambda: query(session, tables_dir).toArrow()
            )
        return self._runs[name, tables_dir]

    def table(self, name: str, tables_dir: str) -> pa.Table:
        """Return the query result as an Arrow table."""
        return self.start(name, tables_dir).result()

    def rows(self, name: str, tables_dir: str) -> list[dict]:
        """Return the query result as a list of dicts."""
        return self.table(name, tables_dir).to_pylist()
