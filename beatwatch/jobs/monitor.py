"""End-to-end pipeline that runs the publisher, alert job and dashboard on one topic."""

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from beatwatch.functions.incidents import CRITICAL_THRESHOLD
from beatwatch.jobs.publisher import BATCH_SIZE, ThrottledPublisher
from beatwatch.operators.joins import null_safe_outer_join
from beatwatch.sources import wire
from beatwatch.sources.topics import Topic
from beatwatch.streaming.dashboard import DashboardJob
from beatwatch.streaming.job import await_termination
from beatwatch.streaming.threats import ThreatLevelJob


class Monitor:
    """Runs a publisher and two consumers on a topic, each resuming from its own checkpoint."""

    def __init__(
        self,
        spark: SparkSession,
        topic: Topic,
        folder: str,
        batch_size: int = BATCH_SIZE,
    ):
        self.spark = spark
        self.topic = topic
        self.publisher = ThrottledPublisher(
            spark, f"{folder}/publisher", topic, batch_size
        )
        self.threats = ThreatLevelJob(spark, f"{folder}/threats")
        self.dashboard = DashboardJob(spark, f"{folder}/dashboard")

    def run(
        self,
        reports: DataFrame,
        centres: DataFrame,
        send_time: Column | None = None,
        live: bool = True,
    ) -> None:
        """Publish the reports and run both consumers. If any of the three fails, all stop.

        In live mode, the consumers start before the first report is published and run until
        stopped. Otherwise they start after publishing and exit once the backlog is processed,
        so a Kafka topic must then be read from its earliest offsets.
        """
        batches = self.publisher.batches(reports, centres, send_time)
        if not live:
            list(batches)
        with ExitStack() as stack:
            queries = []
            for job in (self.threats, self.dashboard):
                queries.append(job.start(self.topic.stream(self.spark), live))
                stack.callback(queries[-1].stop)
            if live:
                for query in queries:
                    query.processAllAvailable()
                while all(query.isActive for query in queries):
                    if next(batches, None) is None:
                        break
            await_termination(queries)

    def reconcile(self, messages: DataFrame) -> DataFrame:
        """Compare published message counts with each consumer's output, per city."""
        published = wire.decode_objects(messages, ["city"])
        windows = self.threats.result()
        markers = self.dashboard.snapshots.latest("markers")
        return null_safe_outer_join(
            ["city"],
            published.groupBy("city").agg(count("*").alias("published")),
            windows.groupBy("city").agg(
                F.sum("crime_count").alias("counted"),
                count("*").alias("windows"),
                count_if(col("crime_count") > CRITICAL_THRESHOLD).alias(
                    "critical_windows"
                ),
                F.max("crime_count").alias("peak_count"),
            ),
            markers.groupBy("city").agg(count("*").alias("snapshot_markers")),
        ).fillna(0)
