"""Replay recoverable quarantined messages to the topic."""

from pyspark.sql import DataFrame, SparkSession

from beatwatch.jobs.publisher import BatchSender
from beatwatch.operators.salvage import recover_messages
from beatwatch.sources.stores import DEFAULT_TABLE, Store
from beatwatch.sources.topics import Topic

_LOG_POSITION_KEYS = ["log_partition", "log_offset"]
_LEDGER_SCHEMA = """
    log_partition bigint, log_offset bigint, log_time timestamp_ntz, outcome string,
    event_time timestamp_ntz, restamped boolean, source_id string, city string,
    replay_payload string
"""


class QuarantineReplay:
    """Replays each quarantined message once and records the outcome in a ledger in ``folder``.

    The quarantine is never modified, so it retains the raw bytes of unrecoverable messages.
    """

    def __init__(self, spark: SparkSession, folder: str, topic: Topic):
        self._ledger = Store(spark, f"{folder}/ledger", {DEFAULT_TABLE: _LEDGER_SCHEMA})
        self._dispatch = BatchSender(spark, folder, topic)

    def run(self, quarantined: DataFrame) -> None:
        """Record recovery outcomes for new messages, then publish all unsent recovered payloads."""
        new_messages = quarantined.join(self.ledger(), _LOG_POSITION_KEYS, "anti")
        if not new_messages.isEmpty():
            self._ledger.write({DEFAULT_TABLE: recover_messages(new_messages)})
        for commit in self._ledger.commits()[self._dispatch.sent() :]:
            recovered = self._ledger.read([commit]).dropna(subset="replay_payload")
            self._dispatch.send(
                recovered.withColumnRenamed("replay_payload", "payload")
            )

    def ledger(self) -> DataFrame:
        """Return every attempted message with its outcome and replay payload."""
        return self._ledger.read(self._ledger.commits()).drop("version")

    def remaining(self, quarantined: DataFrame) -> DataFrame:
        """Return the quarantined messages that are unrecoverable or not yet attempted."""
        return quarantined.join(
            self.ledger().dropna(subset="replay_payload"), _LOG_POSITION_KEYS, "anti"
        )
