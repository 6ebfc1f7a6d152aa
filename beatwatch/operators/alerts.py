"""Alert rule analysis: episode duration, latency, and alternative rules.

Events are first aggregated by city and minute or second, so the size of any per-city sort is
bounded by the time range rather than by the city's event count.
"""

from collections.abc import Iterator, Sequence
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    posexplode,
    row_number,
    sequence,
    struct,
    unix_timestamp,
    when,
    window,
)

from beatwatch.functions.clock import (
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    epoch_micros,
    floor_div,
    micros_between,
)
from beatwatch.functions.incidents import CRITICAL_THRESHOLD
from beatwatch.operators.joins import (
    skew_aware_join,
    null_safe_outer_join,
    union_by_name,
)
from beatwatch.operators.ranking import top_per_group
from beatwatch.operators.threats import ALERT_WINDOW, window_counts
from beatwatch.scratch import materialize

SWEEP_MINUTES = (1, 5, 15, 60, 360)
SWEEP_THRESHOLDS = (1, 3, 5, 10, 30, 100)
COOLDOWN_MINUTES = 15


def with_peak(df: DataFrame) -> DataFrame:
    """Unpack the :func:`peak_minute` struct into ``peak_count`` and ``peak_start``."""
    peak_cols = {
        "peak_count": -col("peak.negated_count"),
        "peak_start": col("peak.window_start"),
    }
    return df.withColumns(peak_cols).drop("peak")


def peak_minute() -> Column:
    """Return an aggregate for a group's highest-count window, breaking ties by earliest start."""
    negated_count = (-col("crime_count")).alias("negated_count")
    return F.min(struct(negated_count, "window_start")).alias("peak")


def find_alert_episodes(
    events: DataFrame, threshold: int = CRITICAL_THRESHOLD
) -> DataFrame:
    """Group each city's consecutive critical minutes into episodes with length, count and peak."""
    critical_windows = window_counts(events).filter(col("crime_count") > threshold)
    row_num = row_number().over(Window.partitionBy("city").orderBy("window_start"))
    episodes = (
        critical_windows.withColumn(
            "run", floor_div(unix_timestamp("window_start"), 60) - row_num
        )
        .groupBy("city", "run")
        .agg(
            F.min("window_start").alias("episode_start"),
            F.max("window_end").alias("episode_end"),
            F.count("*").alias("critical_minutes"),
            F.sum("crime_count").alias("crime_count"),
            peak_minute(),
        )
    )
    return with_peak(episodes).drop("run")


def find_sliding_window_alerts(
    events: DataFrame, threshold: int = CRITICAL_THRESHOLD
) -> DataFrame:
    """Return the event times at which a city's trailing 60-second count exceeds ``threshold``.

    Rows are partitioned by city and hour. The last minute of each hour is replicated into the
    next partition to cover the lookback.
    """
    timestamp_counts = (
        events.filter(col("event_time").isNotNull())
        .groupBy("city", "event_time")
        .count()
        .withColumn("micros", epoch_micros(col("event_time")))
        .withColumn("minute", floor_div(col("micros"), MICROS_PER_MINUTE))
    )
    event_hour = floor_div(col("minute"), 60)
    hour_buckets = sequence(event_hour, floor_div(col("minute") + 1, 60))

    def count_in_range(order_col: str, start: int, end: int) -> Column:
        frame = (
            Window.partitionBy("city", "hour")
            .orderBy(order_col)
            .rangeBetween(start, end)
        )
        return coalesce(F.sum("count").over(frame), lit(0))

    running_count = count_in_range("micros", Window.unboundedPreceding, 0)
    expired_count = count_in_range(
        "micros", Window.unboundedPreceding, -MICROS_PER_MINUTE
    )
    rolling_counts = timestamp_counts.withColumn(
        "hour", explode(hour_buckets)
    ).withColumns(
        {
            "trailing_count": running_count - expired_count,
            "minute_count": count_in_range("minute", 0, 0),
            "previous_count": count_in_range("minute", -1, -1),
        }
    )
    is_missed = greatest("minute_count", "previous_count") <= threshold
    alerts = rolling_counts.filter(
        (col("hour") == event_hour) & (col("trailing_count") > threshold)
    )
    return alerts.select(
        "city",
        "event_time",
        "trailing_count",
        "minute_count",
        is_missed.alias("missed_by_windows"),
    )


def compute_alert_latencies(
    events: DataFrame, threshold: int = CRITICAL_THRESHOLD
) -> DataFrame:
    """Compute the delay between each window turning critical in event time and in arrival time.

    Only events in critical windows are ranked.
    """
    keys = ["window_start", "city"]
    window_start = window("event_time", ALERT_WINDOW).start.alias("window_start")
    exploded_times = posexplode(array("event_time", "received_at")).alias(
        "clock", "time"
    )
    critical_windows = (
        window_counts(events).filter(col("crime_count") > threshold).drop("window_end")
    )
    critical_windows = materialize(critical_windows)
    join_key = struct(*keys).alias("key")
    keyed_events = events.select(
        window_start, "city", "event_time", "received_at"
    ).select("*", join_key)
    critical_events = skew_aware_join(
        keyed_events,
        critical_windows.select(join_key, "crime_count"),
        ["key"],
        "crime_count",
    )
    timestamps = critical_events.select(*keys, exploded_times)
    threshold_crossings = (
        top_per_group(timestamps, [*keys, "clock"], ["time"], threshold + 1)
        .filter(col("rank") > threshold)
        .select(
            *keys,
            when(col("clock") == 0, col("time")).alias("due_at"),
            when(col("clock") == 1, col("time")).alias("raised_at"),
        )
    )
    latency = micros_between(col("due_at"), col("raised_at")) / MICROS_PER_SECOND
    return null_safe_outer_join(keys, critical_windows, threshold_crossings).withColumn(
        "latency_seconds", latency
    )


def sweep_thresholds(
    events: DataFrame,
    window_minutes: Sequence[int] = SWEEP_MINUTES,
    thresholds: Sequence[int] = SWEEP_THRESHOLDS,
) -> DataFrame:
    """Count the alerts that each combination of window length and threshold would have raised.

    Events are scanned once; longer windows are rolled up from the per-minute counts.
    """
    exploded_lengths = explode(lit(list(window_minutes))).alias("window_minutes")
    exploded_thresholds = explode(lit(list(thresholds))).alias("threshold")
    rule_keys = ["window_minutes", "threshold"]

    window_index = floor(unix_timestamp("window_start") / (60 * col("window_minutes")))
    windows = (
        window_counts(events)
        .select("*", exploded_lengths)
        .groupBy("window_minutes", "city", window_index.alias("window_no"))
        .agg(F.sum("crime_count").alias("crime_count"))
    )
    is_critical = col("crime_count") > col("threshold")
    city_stats = (
        windows.select("*", exploded_thresholds)
        .groupBy(*rule_keys, "city")
        .agg(
            F.count("*").alias("occupied"),
            count_if(is_critical).alias("critical"),
            F.sum(when(is_critical, col("crime_count"))).alias("events"),
        )
    )
    rule_grid = (
        events.sparkSession.range(1)
        .select(exploded_lengths)
        .select("*", exploded_thresholds)
    )
    return (
        union_by_name(city_stats, rule_grid)
        .groupBy(*rule_keys)
        .agg(
            F.sum("occupied").alias("occupied_windows"),
            F.sum("critical").alias("critical_windows"),
            count_if(col("critical") > 0).alias("alerted_cities"),
            F.sum("events").alias("events_in_alerts"),
        )
        .fillna(0)
    )


def find_due_notifications(
    critical_windows: DataFrame,
    last_notifications: DataFrame,
    cooldown_minutes: int = COOLDOWN_MINUTES,
) -> DataFrame:
    """Return the critical windows to notify, given each city's last notified ``window_start``.

    A window is due if it starts at least ``cooldown_minutes`` after the city's last notified one.
    Each decision depends on the previous one, so a city's windows are scanned sequentially,
    starting from its last notification. Only the current cooldown state is kept in memory.
    """
    cooldown = timedelta(minutes=cooldown_minutes)

    def apply_cooldown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_notified = None
        for batch in batches:
            due_indices = []
            for i, (city, start, count) in enumerate(zip(*batch.to_pydict().values())):
                if (
                    last_notified is None
                    or last_notified[0] != city
                    or start - last_notified[1] >= cooldown
                ):
                    last_notified = city, start
                    if count is not None:
                        due_indices.append(i)
            yield batch.take(pa.array(due_indices, pa.int64()))

    windows = union_by_name(critical_windows, last_notifications).select(
        "city", "window_start", "crime_count"
    )
    sort_keys = ("city", isnotnull("crime_count"), "window_start")
    return (
        windows.repartition("city")
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(apply_cooldown, windows.schema)
    )


def with_suppressed_minutes(
    critical_windows: DataFrame,
    notifications: DataFrame,
    cooldown_minutes: int = COOLDOWN_MINUTES,
) -> DataFrame:
    """Return each notified window with its current count and number of suppressed minutes.

    A window that turned critical only after a later one was notified is attributed to that
    notification, so every critical window is either notified or counted as suppressed.
    """
    keys = ["city", "window_start"]
    windows = null_safe_outer_join(
        keys,
        critical_windows,
        notifications.select(*keys, col(keys[1]).alias("notice")),
    )
    by_city = Window.partitionBy("city")
    last_notified = F.max("notice").over(by_city.orderBy("window_start"))
    next_notified = F.min("notice").over(by_city.orderBy(desc("window_start")))
    in_cooldown = col("window_start") - last_notified < timedelta(
        minutes=cooldown_minutes
    )
    return (
        windows.withColumn(
            "window_start", when(in_cooldown, last_notified).otherwise(next_notified)
        )
        .filter(col("window_start").isNotNull())
        .groupBy(*keys)
        .agg(
            max_by("crime_count", "notice").alias("crime_count"),
            count_if(isnull("notice")).alias("suppressed_minutes"),
        )
    )
