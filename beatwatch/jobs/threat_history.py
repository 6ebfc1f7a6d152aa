"""Threat level history, maintained by full backfills or weekly incremental loads."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, window

from beatwatch.functions.clock import week_start
from beatwatch.functions.incidents import threat_level
from beatwatch.operators.joins import null_safe_outer_join
from beatwatch.operators.threats import ALERT_WINDOW, threat_levels
from beatwatch.scratch import materialize, staging_folder
from beatwatch.sources import files
from beatwatch.sources.increments import IncrementalTable
from beatwatch.sources.stores import replace_partitions

_KEYS = ("window_start", "city")

# Load version = ordinal of the week's Monday * _LOADS_PER_WEEK + number of prior loads of that week.
_LOADS_PER_WEEK = 1_000_000


def backfill(events: DataFrame, folder: str) -> DataFrame:
    """Recompute threat levels for the dates covered by ``events`` and return the full table."""
    levels = threat_levels(events).withColumn(
        "window_date", col("window_start").cast("date")
    )
    return replace_partitions(levels, folder, "window_date")


class ThreatHistory:
    """Per-minute counts, loaded incrementally by calendar week of arrival.

    Each load adds its counts to the table, including to windows written by earlier loads. Loads
    run in order and are versioned by their week's Monday, so the last commit is the checkpoint.

    The latest week may be incomplete. Each of its windows stores that week's count, so reloading
    the week adds only the delta.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.table = IncrementalTable(
            spark,
            folder,
            "window_start timestamp_ntz, city string, crime_count bigint, week_count bigint,"
            " first_load date, last_load date",
            keys=_KEYS,
            merges={"crime_count": F.sum, "first_load": F.min, "last_load": F.max},
        )

    def last_load(self) -> date | None:
        """Return the Monday of the last committed load, or None if there is none."""
        version = self.table.last_version()
        return date.fromordinal(version // _LOADS_PER_WEEK) if version else None

    def load(self, events: DataFrame, before: date | None = None) -> list[date]:
        """Load new records from the ``events`` archive and return the Monday of each loaded week.

        ``before`` excludes the week containing that date and all later weeks.
        """
        arrival_week = week_start(col("received_at"))
        last_loaded_week = self.last_load()
        if last_loaded_week is not None:
            events = events.filter(col("received_at") >= lit(last_loaded_week))
        if before is not None:
            events = events.filter(col("received_at") < week_start(lit(before)))

        # Stage the counts by week so that all pending loads share a single scan of the events.
        window_start = window("event_time", ALERT_WINDOW).start.alias("window_start")
        counts = (
            events.select(window_start, "city", arrival_week.alias("week"))
            .groupBy(*_KEYS, "week")
            .agg(count("*").alias("week_count"))
        )
        loaded_weeks = []
        with staging_folder(self.spark, "threat-loads") as staging_dir:
            counts.write.parquet(staging_dir, partitionBy="week")
            for partition in files.list_names(self.spark, staging_dir):
                week = date.fromisoformat(partition.removeprefix("week="))
                reader = self.spark.read.schema(counts.drop("week").schema)
                if self._add_week(
                    reader.parquet(f"{staging_dir}/{partition}"),
                    week,
                    week == last_loaded_week,
                ):
                    loaded_weeks.append(week)
        return loaded_weeks

    def read(self) -> DataFrame:
        """Return each window's count, threat level, and first and last contributing load."""
        level = threat_level().alias("threat_level")
        return self.table.read().select(
            *_KEYS, "crime_count", level, "first_load", "last_load"
        )

    def _add_week(self, counts: DataFrame, week: date, is_reload: bool) -> bool:
        """Add a week's positive deltas over the stored counts. Return False if there are none."""
        increment = counts.withColumn("crime_count", col("week_count"))
        version = week.toordinal() * _LOADS_PER_WEEK
        if is_reload:
            stored = self.table.log().filter(col("last_load") == lit(week))
            previous_counts = stored.select(*_KEYS, col("week_count").alias("had"))
            joined = null_safe_outer_join(_KEYS, counts, previous_counts)
            delta = col("week_count") - coalesce("had", lit(0))
            increment = materialize(
                joined.filter(delta > 0).withColumn("crime_count", delta).drop("had")
            )
            version = self.table.last_version() + 1
            if increment.isEmpty():
                return False
        audit_columns = dict.fromkeys(["first_load", "last_load"], lit(week))
        return self.table.add(increment.withColumns(audit_columns), version)
