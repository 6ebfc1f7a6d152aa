"""Streaming version of the report publisher."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from beatwatch.functions.draws import DEFAULT_SEED
from beatwatch.jobs.publisher import BatchSender, build_report_feed
from beatwatch.sources.topics import Topic
from beatwatch.streaming.job import StreamJob


class RelayJob(StreamJob):
    """Publish incoming reports to a topic and checkpoint the progress.

    A batch interrupted by a crash is resent. Only folder topics deduplicate resent batches.
    """

    output_mode = "append"
    live_interval = "2 seconds"

    def __init__(
        self, spark: SparkSession, folder: str, centres: DataFrame, topic: Topic
    ):
        super().__init__(spark, folder)
        self.centres = centres
        self.dispatch = BatchSender(spark, folder, topic)

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.foreachBatch(self._publish)

    def _publish(self, reports: DataFrame, batch_id: int) -> None:
        messages = build_report_feed(
            reports, self.centres, seed=DEFAULT_SEED + batch_id
        )
        self.dispatch.topic.publish(messages, self.dispatch.label(batch_id))
