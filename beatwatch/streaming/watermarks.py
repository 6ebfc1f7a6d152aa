"""Event-time watermark helpers.

Watermarks require a time-zone-aware timestamp, and Spark's initial watermark is the Unix epoch, so
pre-1970 events would be late from the start. Timestamps within a stream are therefore shifted
forward by 2,000 years. That is a whole number of calendar cycles, so window boundaries are
preserved and Spark's progress reports show the correct day and hour, with 2025 shown as 4025.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, timestamp_micros, unix_micros
from pyspark.sql.types import TimestampType

from beatwatch.functions.clock import MICROS_PER_DAY, epoch_micros, from_epoch_micros

# Allowed lateness, relative to the maximum event time, before a window is closed.
WATERMARK_DELAY = "1 minute"

# The Gregorian calendar repeats every 400 years, or 146,097 days.
_STREAM_TIME_OFFSET_MICROS = 5 * 146_097 * MICROS_PER_DAY


def to_stream_time(timestamp: Column) -> Column:
    """Convert a wall-clock time to the shifted timestamp used for streaming windows."""
    return timestamp_micros(epoch_micros(timestamp) + _STREAM_TIME_OFFSET_MICROS)


def with_watermark(
    events: DataFrame, delay: str, time_col: str = "event_time"
) -> DataFrame:
    """Convert ``time_col`` to stream time and watermark it with the given ``delay``."""
    return events.withColumn(time_col, to_stream_time(col(time_col))).withWatermark(
        time_col, delay
    )


def with_arrival_watermark(
    arrivals: DataFrame, events: DataFrame, delay: str, time_col: str = "event_time"
) -> DataFrame:
    """Watermark ``events`` using the timestamps in the single-column ``arrivals`` DataFrame.

    Arrival times come from our own clock. With event times, one producer's clock running a year
    ahead would make all subsequent events late. Arrival rows advance the watermark, then are dropped.
    """
    watermark_source = with_watermark(arrivals.toDF(time_col), delay, time_col).filter(
        unix_micros(time_col) < 0
    )
    shifted_events = events.withColumn(time_col, to_stream_time(col(time_col)))
    return watermark_source.unionByName(shifted_events, allowMissingColumns=True)


def restore_wall_clock_time(df: DataFrame) -> DataFrame:
    """Reverse :func:`to_stream_time` on every ``TimestampType`` column."""
    time_cols = [
        field.name for field in df.schema if isinstance(field.dataType, TimestampType)
    ]
    return df.withColumns(
        {
            name: from_epoch_micros(unix_micros(name) - _STREAM_TIME_OFFSET_MICROS)
            for name in time_cols
        }
    )
