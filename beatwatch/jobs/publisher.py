"""Publish reports or archived events to the topic."""

import random
import time
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, substring_index
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from beatwatch.functions.draws import DEFAULT_SEED
from beatwatch.operators import feed
from beatwatch.schemas import INCIDENT_REPORTS, REPORT_CSV_LINES
from beatwatch.scratch import materialize_with_metrics
from beatwatch.sources import files, headed_csv, report_csv
from beatwatch.sources.fallback import NoSourceError, read_first_available
from beatwatch.sources.stores import DEFAULT_TABLE, Store, replace_table
from beatwatch.sources.topics import Topic

# Maximum reports per batch (they share one send time), and the min and max pause between batches.
BATCH_SIZE = 100_000
PAUSE_SECONDS = (1.0, 3.0)

# Stage each batch as multiple files for parallelism, with a row minimum to avoid small files.
_FILES_PER_BATCH = 20
_LEAST_ROWS_PER_FILE = 5_000

# A batch spans row ``start`` of its first file (inclusive) to ``stop`` of its last (exclusive).
_PLAN = "files array<string>, batch_no bigint, start bigint, stop bigint"

# Latitude is the last sort key so that even duplicates of one report can be split across tasks.
_SEND_ORDER = ("log_time", "report_id", "city", "latitude")


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV export lines from raw files or from a ``.parquet`` table of lines."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(REPORT_CSV_LINES).parquet(path)
    return report_csv.read_lines(spark, path)


def open_reports(
    spark: SparkSession, primary: str, exports: str
) -> tuple[str, DataFrame]:
    """Return the source name and reports, trying the ``primary`` table, then the ``csv`` exports.

    Raises :class:`~beatwatch.sources.fallback.NoSourceError` if neither can be read. Exports whose
    lines are all rejected count as unreadable.
    """

    def read_primary() -> DataFrame:
        return spark.read.schema(INCIDENT_REPORTS).parquet(primary)

    def read_csv_fallback() -> DataFrame:
        lines = read_exports(spark, exports)
        records = report_csv.parse_records(lines).select(*report_csv.REPORT_COLUMNS)
        if records.isEmpty() and not report_csv.get_rejected_lines(lines).isEmpty():
            raise NoSourceError(f"no line of {exports} is a report in the usual layout")
        return records

    return read_first_available({"primary": read_primary, "csv": read_csv_fallback})


def publish_reports(
    reports: DataFrame,
    centres: DataFrame,
    topic: Topic,
    send_time: Column | None = None,
    seed: int = DEFAULT_SEED,
) -> None:
    """Publish the output of :func:`build_report_feed` as one batch, without checkpointing."""
    topic.publish(build_report_feed(reports, centres, send_time, seed))


def build_report_feed(
    reports: DataFrame,
    centres: DataFrame,
    send_time: Column | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build one message per report, enriched with a source, coordinates and a send time.

    If given, ``send_time`` supplies a per-report timestamp and the messages are sorted by it.
    """
    enriched = feed.enrich_reports(reports, centres, send_time, seed)
    return feed.serialize_reports(
        enriched if send_time is None else enriched.orderBy(*_SEND_ORDER)
    )


class BatchSender:
    """Sends numbered batches to a topic and checkpoints its progress in ``folder``.

    A crash between publishing and checkpointing causes the batch to be resent. A folder topic
    deduplicates it by label; on Kafka its messages are duplicated (at-least-once delivery).
    """

    def __init__(self, spark: SparkSession, folder: str, topic: Topic):
        self.spark = spark
        self.folder = folder
        self.topic = topic

    def sent(self) -> int:
        """Return the number of the last batch sent, or 0 if none has been sent."""
        return max(
            map(int, files.list_names(self.spark, f"{self.folder}/sent")), default=0
        )

    def send(self, messages: DataFrame) -> None:
        """Send the next batch."""
        batch_no = self.sent() + 1
        self.topic.publish(messages, self.label(batch_no))
        files.create_marker(self.spark, f"{self.folder}/sent/{batch_no}")

    def label(self, batch_no: int) -> str:
        """Return the label ``<sender ID>.<batch_no>``. The sender ID persists across restarts."""
        if not (sender_ids := files.list_names(self.spark, f"{self.folder}/sender")):
            sender_ids = [uuid.uuid4().hex]
            files.create_marker(self.spark, f"{self.folder}/sender/{sender_ids[0]}")
        return f"{sender_ids[0]}.{batch_no}"

    @staticmethod
    def number(label: Column) -> Column:
        """Extract the batch number from a :meth:`label`."""
        return substring_index(label, ".", -1).cast("int")


class ThrottledPublisher:
    """Publishes reports in bounded batches, pausing between them so the send time advances.

    The first run stages the reports in ``folder``. Later runs resume from that snapshot, ignoring
    source changes, and send nothing once it is exhausted. Use the relay job for new reports.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topic: Topic,
        batch_size: int = BATCH_SIZE,
    ):
        if batch_size < 1:
            raise ValueError("a batch needs room for a report")
        self.spark = spark
        self.folder = folder
        self.batch_size = batch_size
        self._dispatch = BatchSender(spark, folder, topic)
        self._plan = Store(spark, f"{folder}/plan", {DEFAULT_TABLE: _PLAN})

    def batches(
        self,
        reports: DataFrame,
        centres: DataFrame,
        send_time: Column | None = None,
        seed: int = DEFAULT_SEED,
    ) -> Iterator[int]:
        """Send one pending batch per iteration and yield its number.

        Every batch but the last is full. Time spent sending is subtracted from the next pause,
        down to the minimum pause. Reports with an explicit ``send_time`` need no throttling and
        are sent as one batch, as is an empty table.
        """
        plan = self._queue(reports) if send_time is None else []
        elapsed = 0.0
        for batch_no in range(self._dispatch.sent() + 1, max(len(plan), 1) + 1):
            pause = max(random.uniform(*PAUSE_SECONDS) - elapsed, min(PAUSE_SECONDS))
            pause_end = time.monotonic() + pause
            # Build the batch during the pause. Spark evaluates the timestamp lazily, on send.
            batch = self._read(plan[batch_no - 1], reports.schema) if plan else reports
            messages = build_report_feed(batch, centres, send_time, seed + batch_no - 1)
            if batch_no > 1:
                time.sleep(max(pause_end - time.monotonic(), 0))
            start_time = time.monotonic()
            self._dispatch.send(messages)
            elapsed = time.monotonic() - start_time
            yield batch_no

    def run(
        self, reports: DataFrame, centres: DataFrame, seed: int = DEFAULT_SEED
    ) -> int:
        """Send all pending batches and return how many were sent."""
        return len(list(self.batches(reports, centres, seed=seed)))

    def _queue(self, reports: DataFrame) -> list[Row]:
        """Return the batch plan, staging the reports on the first run.

        File sizes are capped at write time to avoid a shuffle.
        """
        if not self._plan.versions():
            staging_dir = f"queue-{uuid.uuid4().hex}"
            rows_per_file = max(
                self.batch_size // _FILES_PER_BATCH, _LEAST_ROWS_PER_FILE
            )
            writer = reports.write.option(
                "maxRecordsPerFile", min(rows_per_file, self.batch_size)
            )
            writer.parquet(f"{self.folder}/{staging_dir}")
            staged_df = self.spark.read.schema(reports.schema).parquet(
                f"{self.folder}/{staging_dir}"
            )
            row_counts = sorted(
                staged_df.groupBy("_metadata.file_name").count().collect()
            )
            sizes = [
                (f"{staging_dir}/{name}", row_count) for name, row_count in row_counts
            ]
            schema = to_arrow_schema(self._plan.schemas[DEFAULT_TABLE])
            plan = pa.Table.from_pylist(_plan_batches(sizes, self.batch_size), schema)
            self._plan.write(
                {DEFAULT_TABLE: self.spark.createDataFrame(plan).coalesce(1)}
            )
        return sorted(self._plan.latest().collect(), key=lambda batch: batch.batch_no)

    def _read(self, batch: Row, schema: StructType) -> DataFrame:
        """Read the reports in a planned batch. If it has no row bounds, read its files in full."""
        paths = [f"{self.folder}/{name}" for name in batch.files]
        reports = self.spark.read.schema(schema).parquet(*paths)
        if batch.stop is None:
            return reports
        first_file, last_file = (
            path.rpartition("/")[2] for path in (paths[0], paths[-1])
        )
        file_name = col("_metadata.file_name")
        row_index = col("_metadata.row_index")
        return reports.where(
            ((file_name != first_file) | (row_index >= batch.start))
            & ((file_name != last_file) | (row_index < batch.stop))
        )


def _plan_batches(sizes: Iterable[tuple[str, int]], batch_size: int) -> list[dict]:
    """Plan batches from ``(file, row count)`` pairs, splitting files across batches as needed."""
    batches, remaining_capacity = [], 0
    for name, row_count in sizes:
        offset = 0
        while offset < row_count:
            if not remaining_capacity:
                batches.append({"files": [], "batch_no": len(batches), "start": offset})
                remaining_capacity = batch_size
            chunk_size = min(remaining_capacity, row_count - offset)
            offset = offset + chunk_size
            remaining_capacity = remaining_capacity - chunk_size
            batches[-1]["files"].append(name)
            batches[-1]["stop"] = offset
    return batches


def publish_csv_files(
    path: str,
    centres: DataFrame,
    topic: Topic,
    folder: str,
    batch_size: int = BATCH_SIZE,
    multi_line: bool = True,
) -> None:
    """Publish CSV files, mapping columns by header name and passing unknown columns through.

    Records that do not match their header are written to the ``rejected`` table in ``folder``. If
    all are rejected, raises :class:`~beatwatch.sources.fallback.NoSourceError` and sends nothing.
    """
    spark = centres.sparkSession
    is_valid = isnull("rejected_text")
    records, metrics = materialize_with_metrics(
        headed_csv.read_records(spark, path, multi_line),
        fit=count_if(is_valid),
        all=count("*"),
    )
    replace_table(
        records.where(~is_valid).select("file_name", "rejected_text"),
        f"{folder}/rejected",
    )
    if metrics.all and not metrics.fit:
        raise NoSourceError(f"all {metrics.all} records of {path} were rejected")
    reports = records.where(is_valid).drop("file_name", "rejected_text")
    ThrottledPublisher(spark, folder, topic, batch_size).run(reports, centres)


def republish_events(events: DataFrame, topic: Topic) -> DataFrame:
    """Republish archived events with their original arrival times and return the messages."""
    messages = feed.serialize_events(events)
    topic.publish(messages)
    return messages
