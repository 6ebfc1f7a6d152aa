"""Builders for synthetic test data. Columns that a test does not specify get default values."""

import json
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from beatwatch.schemas import TABLES

NOON = datetime(2025, 3, 3, 12)
CSV_HEADER = "Report Id,Date Reported,Date of Occurrence,City,Crime Description,Weapon Used,Remarks"


def time_at(seconds: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return a timestamp at the given offset from ``NOON``, which falls on a Monday."""
    return NOON + timedelta(seconds=seconds, **timedelta_kwargs)


def make_event(event_id: int, seconds: float = 0, **columns) -> dict:
    """Build an archived event whose arrival time equals its event time."""
    return {
        "event_id": event_id,
        "received_at": time_at(seconds),
        "event_time": time_at(seconds),
        "source_id": "CCTV_1",
        "city": "Alder",
        "latitude": 10.005,
        "longitude": 20.005,
        "crime_description": "THEFT",
    } | columns


def report(report_id: int, **columns) -> dict:
    """Build a report filed one hour after the incident."""
    return {
        "report_id": report_id,
        "date_reported": time_at(),
        "date_of_occurrence": time_at(hours=-1),
        "city": "Alder",
        "crime_description": "THEFT",
    } | columns


def payload(seconds: float = 0, **fields) -> bytes:
    """Build the JSON payload of an event that occurred ``seconds`` after noon."""
    defaults = {
        "source_id": "CCTV_1",
        "City": "Alder",
        "latitude": 10.005,
        "longitude": 20.005,
    }
    return json.dumps(
        defaults | {"timestamp": f"{time_at(seconds):%F %T}"} | fields
    ).encode()


def make_message(
    offset: int, body: bytes | None, arrival_seconds: float | None = None
) -> dict:
    """Build a topic message row. The arrival time defaults to ``offset`` seconds after noon."""
    log_time = time_at(offset if arrival_seconds is None else arrival_seconds)
    return {
        "log_partition": 0,
        "log_offset": offset,
        "log_time": log_time,
        "payload": body,
    }


def make_arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the schema of the given input table."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(TABLES[table]))
    )


def frame(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with the schema of the given input table."""
    return spark.createDataFrame(make_arrow_table(table, rows), TABLES[table])


def events(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return frame(spark, "incident_events", rows)


def reports(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return frame(spark, "incident_reports", rows)


def messages(spark: SparkSession, bodies: Iterable[bytes | None]) -> DataFrame:
    return frame(
        spark, "topic_messages", [make_message(*args) for args in enumerate(bodies)]
    )


def centres(spark: SparkSession, **positions: tuple[float, float]) -> DataFrame:
    rows = [
        dict(city=city, latitude=coords[0], longitude=coords[1])
        for city, coords in positions.items()
    ]
    return frame(spark, "city_centres", rows)


def make_export_lines(file_name: str, lines: Iterable[str | None]) -> list[dict]:
    """Build one row per line of a CSV export, starting with the header."""
    numbered_lines = enumerate([CSV_HEADER, *lines], start=1)
    return [
        {"file_name": file_name, "line_no": i, "line_text": text}
        for i, text in numbered_lines
    ]


def read_rows(data_dir: str, table: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


class StreamInputDir:
    """A Parquet file source directory that tests use to feed a streaming job."""

    def __init__(
        self, spark: SparkSession, folder: Path, table: str = "topic_messages"
    ):
        folder.mkdir(parents=True)
        self.folder = folder
        self.stream = spark.readStream.schema(TABLES[table]).parquet(str(folder))
        self._table = table
        self._files = 0

    def send(self, rows: Iterable[dict]) -> DataFrame:
        """Write ``rows`` to a new file and return the stream over the whole directory."""
        self._files += 1
        pq.write_table(
            make_arrow_table(self._table, rows), self.folder / f"{self._files}.parquet"
        )
        return self.stream
