"""Arithmetic on UTC ``timestamp_ntz`` values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    lit,
    pmod,
    substring_index,
    timestamp_add,
    trunc,
    unix_micros,
    when,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Matches yyyy-MM-dd HH:mm:ss, the only timestamp format used in messages and exports.
_TIME_TEXT = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def _unix_epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def parse_time(text: Column) -> Column:
    """Parse ``text`` as yyyy-MM-dd HH:mm:ss, returning null for other formats or invalid dates."""
    return when(text.rlike(_TIME_TEXT), text.try_cast("timestamp_ntz"))


def format_time(timestamp: Column) -> Column:
    """Format ``timestamp`` as yyyy-MM-dd HH:mm:ss, truncating fractional seconds."""
    return substring_index(timestamp.cast("string"), ".", 1)


def micros_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return ((end - start).cast("decimal(18,6)") * MICROS_PER_SECOND).cast("bigint")


def epoch_micros(timestamp: Column) -> Column:
    """Convert ``timestamp`` to microseconds since the Unix epoch."""
    return micros_between(_unix_epoch(), timestamp)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Floor-divide using integer arithmetic to avoid the precision loss of doubles."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of :func:`epoch_micros`."""
    return timestamp_add("MICROSECOND", micros, _unix_epoch())


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to ``timestamp_ntz`` in UTC."""
    return from_epoch_micros(unix_micros(timestamp))


def minute_start(timestamp: Column) -> Column:
    """Truncate to the minute. Unlike ``F.window``, this keeps rows with a null timestamp."""
    return from_epoch_micros(
        floor_div(epoch_micros(timestamp), MICROS_PER_MINUTE) * MICROS_PER_MINUTE
    )


def week_start(timestamp: Column) -> Column:
    """Return the Monday of the calendar week containing ``timestamp``."""
    return trunc(timestamp.cast("date"), "week")
