"""Maintain the report table by loading CSV exports and upserting their corrections."""

from pyspark.sql import DataFrame

from beatwatch.operators.reports import upsert
from beatwatch.sources import report_csv
from beatwatch.sources.stores import DEFAULT_TABLE, Store, replace_table


def load_exports(lines: DataFrame, folder: str) -> Store:
    """Write the exports to the ``reports`` and ``rejected`` tables in a single commit."""
    tables = {
        "reports": report_csv.parse_records(lines).drop("line_no"),
        "rejected": report_csv.get_rejected_lines(lines),
    }
    store = Store(
        lines.sparkSession, folder, {name: df.schema for name, df in tables.items()}
    )
    store.write(tables)
    return store


def merge_exports(lines: DataFrame, folder: str, initial: DataFrame) -> DataFrame:
    """Upsert the exports into the report table in ``folder``, seeded from ``initial`` if new."""
    store = Store(lines.sparkSession, folder, {DEFAULT_TABLE: initial.schema})
    target_df = store.latest() if store.versions() else initial
    return replace_table(upsert(target_df, report_csv.parse_records(lines)), folder)
