"""Named queries: functions of ``(spark, data_dir)`` that connect tables to operators and jobs.

A query that writes data uses a new directory under ``spark.checkpoint.dir``. Where a query can be
expressed in SQL, the adjacent ``<NAME>_SQL`` constant holds the simplest equivalent DuckDB query,
which the tests use as the reference implementation.
"""
