"""Reconstruct the dashboard's header metrics at each past refresh from the archive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    isnull,
    lag,
    least,
    lit,
    sequence,
    when,
    window,
)

from beatwatch.functions.clock import floor_div
from beatwatch.functions.incidents import is_armed
from beatwatch.operators.dashboard import (
    ARCHIVE_ARRIVAL_ORDER,
    BUFFER_SIZE,
    REFRESH_INTERVAL,
)
from beatwatch.operators.ranking import top_per_group, with_exclusive_prefix_sum

# Number of events one task replays, as a multiple of the buffer size.
_BUFFERS_PER_PAGE = 50


def refresh_history(
    events: DataFrame, size: int = BUFFER_SIZE, interval: str = REFRESH_INTERVAL
) -> DataFrame:
    """Return the header metrics and never-displayed event count for each refresh with new events.

    Displayed events form one ordered sequence, which is split into pages. Each page starts with
    the last ``size`` events of the previous one, so the sliding buffer can be replayed per page.
    Metrics are running sums of the events entering and leaving the buffer, so the cost per event
    is independent of the buffer size.
    """
    page_size = size * _BUFFERS_PER_PAGE
    event_index = col("place")
    primary_page = floor_div(event_index, page_size)
    paged = _index_displayed_events(events, size, interval).withColumn(
        "page",
        explode(sequence(primary_page, floor_div(event_index + size, page_size))),
    )

    # An incoming event adds its source if the buffer has no earlier event from that source.
    # An evicted event removes its source if the buffer has no later one.
    source_window = Window.partitionBy("page").orderBy("source_id", "place")

    def flag_source_boundary(offset: int):
        same_source = lag("source_id", offset).over(source_window) == col("source_id")
        within_buffer = (
            F.abs(event_index - lag("place", offset).over(source_window)) < size
        )
        return when(isnull("source_id") | (same_source & within_buffer), 0).otherwise(1)

    arrival_window = Window.partitionBy("page").orderBy("place")
    deltas = paged.withColumns(
        {"joins": flag_source_boundary(1), "leaves": flag_source_boundary(-1)}
    ).withColumns(
        {
            "source_change": col("joins") - lag("leaves", size, 0).over(arrival_window),
            "armed_change": col("armed") - lag("armed", size, 0).over(arrival_window),
        }
    )
    header_metrics = deltas.withColumns(
        {
            "total_incidents": least(event_index + 1, lit(size)),
            "critical_alerts": F.sum("armed_change").over(arrival_window),
            "unique_sources": F.sum("source_change").over(arrival_window),
        }
    )
    return header_metrics.filter(
        (col("page") == primary_page) & (col("recency") == 1)
    ).select(
        "refresh_time",
        "total_incidents",
        "critical_alerts",
        "unique_sources",
        "never_shown",
    )


def _index_displayed_events(events: DataFrame, size: int, interval: str) -> DataFrame:
    """Return the last ``size`` arrivals per refresh, with a global zero-based index in ``place``."""
    arrivals = events.select(
        window("received_at", interval).end.alias("refresh_time"),
        *ARCHIVE_ARRIVAL_ORDER,
        "source_id",
        is_armed().cast("int").alias("armed"),
    )
    refreshes = with_exclusive_prefix_sum(
        arrivals.groupBy("refresh_time")
        .count()
        .withColumn("shown", least("count", lit(size))),
        order="refresh_time",
        weight="shown",
        block=col("refresh_time").cast("date"),
    )
    newest_first = [desc(name) for name in ARCHIVE_ARRIVAL_ORDER]
    displayed_events = top_per_group(
        arrivals, ["refresh_time"], newest_first, size, "recency"
    )
    return displayed_events.join(refreshes, "refresh_time").select(
        "refresh_time",
        "recency",
        "source_id",
        "armed",
        (col("preceding") + col("shown") - col("recency")).alias("place"),
        (col("count") - col("shown")).alias("never_shown"),
    )
