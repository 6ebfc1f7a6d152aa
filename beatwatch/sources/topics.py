"""The incident topic, backed by Kafka or by a folder that emulates it.

Both backends accept rows with a string ``payload`` and a ``log_time``, and both stream rows with
the retained log's schema, so jobs are independent of the backend.
"""

import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    regexp_extract,
    spark_partition_id,
)

from beatwatch.functions.clock import to_utc_ntz
from beatwatch.schemas import TOPIC_MESSAGES
from beatwatch.sources import files

# Default Kafka connection settings.
DEFAULT_SERVERS = "localhost:9092"
DEFAULT_TOPIC = "crime_reports"

# Split a large backlog in one Kafka partition across several tasks.
_MESSAGES_PER_TASK = 250_000

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = 2**33 - 1

# Batch folder name in a folder topic. Captures the batch number, start offset and label.
_BATCH_NAME_PATTERN = r"batch-(\d+)-(\d+)-([\w.]+)"


class Topic(Protocol):
    """An append-only log of keyless messages."""

    def publish(self, messages: DataFrame, label: str | None = None) -> None:
        """Append one message per row.

        ``label`` identifies the batch and may contain letters, digits and dots. Folder topics use
        it as an idempotency key and skip repeated batches; Kafka cannot detect them.
        """

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the log as a stream."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    ``options``, such as ``maxOffsetsPerTrigger``, are passed through to the connector.
    """

    servers: str = DEFAULT_SERVERS
    name: str = DEFAULT_TOPIC
    starting_offsets: str = "latest"
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self) -> dict[str, str]:
        """Return the Kafka source options. A checkpoint overrides the starting offsets."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": self.starting_offsets,
            "maxRecordsPerPartition": str(_MESSAGES_PER_TASK),
            **self.options,
        }

    def writer_options(self) -> dict[str, str]:
        """Return the Kafka sink options."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    @staticmethod
    def to_records(messages: DataFrame) -> DataFrame:
        """Convert messages to the Kafka sink schema. Kafka assigns the timestamp."""
        return messages.select(col("payload").cast("binary").alias("value"))

    @staticmethod
    def from_records(records: DataFrame) -> DataFrame:
        """Convert Kafka source records to the retained log's schema."""
        return records.select(
            col("partition").cast("bigint").alias("log_partition"),
            col("offset").alias("log_offset"),
            to_utc_ntz(col("timestamp")).alias("log_time"),
            col("value").alias("payload"),
        )

    def publish(self, messages: DataFrame, label: str | None = None) -> None:
        self.to_records(messages).write.save(format="kafka", **self.writer_options())

    def stream(self, spark: SparkSession) -> DataFrame:
        return self.from_records(
            spark.readStream.load(format="kafka", **self.reader_options())
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a folder of Parquet files. Supports one publisher at a time.

    Each write task maps to a log partition. A batch is written to a hidden staging folder and
    published atomically with one rename, so an interrupted publisher never exposes a partial batch.
    """

    folder: str

    def publish(self, messages: DataFrame, label: str | None = None) -> None:
        spark, label = messages.sparkSession, label or uuid.uuid4().hex
        names = files.list_names(spark, self.folder)
        batches = [
            batch
            for name in names
            if (batch := re.fullmatch(_BATCH_NAME_PATTERN, name))
        ]
        if any(batch[3] == label for batch in batches):
            return
        start_offset = self._next_offset(spark, batches) if names else 0
        staging_path = f"{self.folder}/_pending-{uuid.uuid4().hex}"
        row_index = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
        messages.select(
            spark_partition_id().cast("bigint").alias("log_partition"),
            (row_index + start_offset).alias("log_offset"),
            "log_time",
            col("payload").cast("binary"),
        ).write.parquet(staging_path)
        batch_id = int(batches[-1][1]) + 1 if batches else 0
        files.move(
            spark,
            staging_path,
            f"{self.folder}/batch-{batch_id:09d}-{start_offset}-{label}",
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        files.make_folder(spark, self.folder)
        return spark.readStream.schema(TOPIC_MESSAGES).parquet(
            self.folder, recursiveFileLookup=True
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""
        return spark.read.schema(TOPIC_MESSAGES).parquet(
            self.folder, recursiveFileLookup=True
        )

    def read_labelled(self, spark: SparkSession) -> DataFrame:
        """Read all published messages with their batch ``label``."""
        label = regexp_extract(
            "_metadata.file_path", f"{_BATCH_NAME_PATTERN}/[^/]+$", 3
        )
        return self.read(spark).withColumn("label", label)

    def _next_offset(self, spark: SparkSession, batches: list[re.Match]) -> int:
        """Get the next offset from the last batch. A log of plain files needs one full scan."""
        source = FolderTopic(f"{self.folder}/{batches[-1][0]}") if batches else self
        next_offset = source.read(spark).agg(F.max("log_offset") + 1).first()[0] or 0
        return max(next_offset, int(batches[-1][2]) if batches else 0)


def open_topic(address: str) -> Topic:
    """Open a topic from a ``kafka://host:port/name?start=earliest`` URL or a folder path.

    Query parameters other than ``start`` are passed to the Kafka connector as options.
    """
    url = urlsplit(address)
    if url.scheme != "kafka":
        return FolderTopic(address)
    options = dict(parse_qsl(url.query))
    starting_offsets = options.pop("start", "latest")
    name = url.path.strip("/") or DEFAULT_TOPIC
    return KafkaTopic(url.netloc or DEFAULT_SERVERS, name, starting_offsets, options)
