"""Watermark analysis: the messages and alerts that the streaming job loses to late data.

A message is dropped if an earlier arrival has already advanced the watermark past its window. Each
window therefore has a closing arrival: the first one whose event time is at or after the window
end plus the watermark delay. Closing arrivals are derived from one row per second of event time.
Messages are never sorted; each is only compared with the closing arrival of its window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    inline,
    lit,
    struct,
    unix_timestamp,
    when,
    window,
)

from beatwatch.functions.clock import MICROS_PER_SECOND, epoch_micros, floor_div
from beatwatch.functions.incidents import CRITICAL_THRESHOLD
from beatwatch.functions.sums import sum_where
from beatwatch.operators.joins import materialize_lookup, union_by_name
from beatwatch.operators.threats import ALERT_WINDOW
from beatwatch.scratch import materialize
from beatwatch.sources.wire import ARRIVAL_ORDER

SWEEP_DELAY_SECONDS = (0, 30, 60, 120, 300, 900, 3600)


def delay_sweep(
    events: DataFrame,
    delays: Sequence[int] = SWEEP_DELAY_SECONDS,
    threshold: int = CRITICAL_THRESHOLD,
) -> DataFrame:
    """Compute worst-case losses per watermark delay, assuming one message per micro-batch."""
    arrivals = events.withColumns({"arrival": struct(*ARRIVAL_ORDER), "count": lit(1)})
    windows = _window_losses(arrivals, delays)

    def summarize_losses(delay: int) -> Column:
        total = col("full_count")
        dropped = col(f"dropped_{delay}")
        return struct(
            lit(delay).alias("delay_seconds"),
            coalesce(F.sum(total), lit(0)).alias("timed_messages"),
            coalesce(F.sum(dropped), lit(0)).alias("dropped_messages"),
            count_if(dropped > 0).alias("short_windows"),
            count_if((total > threshold) & (total - dropped <= threshold)).alias(
                "lost_alerts"
            ),
        )

    return windows.agg(array(*map(summarize_losses, delays)).alias("rows")).select(
        inline("rows")
    )


def undercounted_windows(
    events: DataFrame,
    batch_seconds: int = 5,
    delay: int = 60,
    threshold: int = CRITICAL_THRESHOLD,
) -> DataFrame:
    """Return windows that drop messages when the log is read in ``batch_seconds`` micro-batches."""
    batch_id = floor_div(
        epoch_micros(col("log_time")), batch_seconds * MICROS_PER_SECOND
    )
    arrivals = events.groupBy("event_time", "city", batch_id.alias("arrival")).count()
    total = col("full_count")
    dropped = col(f"dropped_{delay}")
    return (
        _window_losses(arrivals, [delay])
        .filter(dropped > 0)
        .select(
            "window_start",
            "city",
            total,
            (total - dropped).alias("live_count"),
            ((total > threshold) & (total - dropped <= threshold)).alias(
                "missed_alert"
            ),
        )
    )


def _window_losses(arrivals: DataFrame, delays: Sequence[int]) -> DataFrame:
    """Compute ``full_count`` and each delay's ``dropped_<delay>`` per window and city.

    Each input row represents ``count`` messages, and ``arrival`` defines the read order.
    """
    messages = materialize(
        arrivals.select(
            window("event_time", ALERT_WINDOW).start.alias("window_start"),
            "city",
            unix_timestamp("event_time").alias("second"),
            "arrival",
            "count",
        )
    ).withColumn("minute", floor_div(col("second"), 60))
    dropped_counts = [
        sum_where(col("arrival") > col(str(delay)), "count").alias(f"dropped_{delay}")
        for delay in delays
    ]
    return (
        messages.join(
            materialize_lookup(_window_closing_arrivals(messages, delays)),
            "minute",
            "left",
        )
        .groupBy("window_start", "city")
        .agg(F.sum("count").alias("full_count"), *dropped_counts)
    )


def _window_closing_arrivals(messages: DataFrame, delays: Sequence[int]) -> DataFrame:
    """Return the closing arrival of each event-time minute, in one column per delay."""
    first_arrivals = (
        messages.groupBy("second", "minute")
        .agg(F.min("arrival").alias("arrival"))
        .withColumn("delay", explode(lit(list(delays))))
    )
    last_closed_minute = floor_div(col("second") - col("delay"), 60) - 1
    candidates = union_by_name(
        first_arrivals.select("delay", last_closed_minute.alias("minute"), "arrival"),
        first_arrivals.select("delay", "minute"),
    )
    minute_desc_window = Window.partitionBy("delay").orderBy(desc("minute"))
    closing_arrival = F.min("arrival").over(minute_desc_window)
    delay_columns = [
        F.min(when(col("delay") == delay, col("closing"))).alias(str(delay))
        for delay in delays
    ]
    return (
        candidates.groupBy("delay", "minute")
        .agg(F.min("arrival").alias("arrival"))
        .withColumn("closing", closing_arrival)
        .groupBy("minute")
        .agg(*delay_columns)
    )
