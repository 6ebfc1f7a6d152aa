"""Readers for the Parquet tables in a data folder. Each ``<name>.parquet`` is a file or a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from beatwatch.schemas import ARCHIVED_MESSAGES, INCIDENT_EVENTS, TABLES
from beatwatch.sources import files
from beatwatch.sources.event_archive import EventArchive


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(
        f"{data_dir}/{name}.parquet", **_reader_options(name)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a file stream."""
    # The braces make the path a glob; the file source rejects a plain path to a single file.
    path = f"{data_dir}/{{{name}.parquet}}"
    return spark.readStream.schema(TABLES[name]).parquet(path, **_reader_options(name))


def _reader_options(name: str) -> dict[str, bool]:
    """Enable recursive lookup for the retained log, which may be a folder topic with batch subfolders."""
    return {"recursiveFileLookup": name == "topic_messages"}


def open_events(spark: SparkSession, path: str, dated: bool = False) -> DataFrame:
    """Read events from plain Parquet, the live archive job's folder, or an ``EventArchive``.

    If ``dated`` is set, a live archive also returns its ``event_date`` partition column.
    """
    if _is_live_archive(spark, path):
        messages = spark.read.schema(ARCHIVED_MESSAGES).parquet(f"{path}/messages")
        return _stored_events(messages, ["event_date"] if dated else [])
    if (archive := EventArchive(spark, path)).exists():
        return archive.events()
    return spark.read.schema(INCIDENT_EVENTS).parquet(path)


def open_event_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream events from plain Parquet or the live archive job's folder."""
    if _is_live_archive(spark, path):
        reader = spark.readStream.schema(ARCHIVED_MESSAGES)
        return _stored_events(reader.parquet(f"{path}/messages"), [])
    if EventArchive(spark, path).exists():
        raise ValueError(
            f"upkeep rewrites the files of {path}, so a stream would see events twice"
        )
    folder, slash, name = path.rstrip("/").rpartition("/")
    return spark.readStream.schema(INCIDENT_EVENTS).parquet(
        f"{folder}{slash}{{{name}}}"
    )


def _is_live_archive(spark: SparkSession, path: str) -> bool:
    return files.is_folder(spark, path) and files.exists(
        spark, f"{path}/messages/_spark_metadata"
    )


def _stored_events(messages: DataFrame, extra_columns: list[str]) -> DataFrame:
    stored = messages.filter(col("outcome") == "stored")
    return stored.select(*StructType.fromDDL(INCIDENT_EVENTS).names, *extra_columns)


def read_events(spark: SparkSession, data_dir: str, dated: bool = False) -> DataFrame:
    """Read the archive of decoded events. Set ``dated`` for date range queries."""
    return open_events(spark, f"{data_dir}/incident_events.parquet", dated)


def stream_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of decoded events as a stream."""
    return open_event_stream(spark, f"{data_dir}/incident_events.parquet")


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the incident report table."""
    return read_table(spark, data_dir, "incident_reports")


def read_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the city centre lookup table."""
    return read_table(spark, data_dir, "city_centres")


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV exports, one row per line."""
    return read_table(spark, data_dir, "report_csv_lines")


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the topic's retained log."""
    return read_table(spark, data_dir, "topic_messages")


def read_messages_for_decoding(
    spark: SparkSession, data_dir: str, as_stream: bool = False
) -> DataFrame:
    """Read the retained log for a job that decodes every message.

    Decoding costs far more than a shuffle, so a log with too few file splits to use half of the
    cores is first repartitioned across all of them. A large log is never shuffled.
    """
    table = read_messages(spark, data_dir)
    messages = stream_table(spark, data_dir, "topic_messages") if as_stream else table
    parallelism = spark.sparkContext.defaultParallelism
    if 2 * table.rdd.getNumPartitions() < parallelism:
        return messages.repartition(parallelism, "log_partition", "log_offset")
    return messages
