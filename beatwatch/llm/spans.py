"""Column expressions for spans of words or lines, as half-open intervals ``[start, end)``."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    get,
    lit,
    shiftright,
    sort_array,
    struct,
    transform,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a loop."""
    return transform(array(value), lambda x: body(x))[0]


def merge_spans(start_col: str, end_col: str) -> Column:
    """Aggregate a group's spans into a sorted array, merging overlapping and adjacent spans.

    Spans are deduplicated before the shuffle, so duplicate rows use no extra memory. Starts and
    ends are sorted independently, and there is a gap wherever a start exceeds the previous end.
    """

    def unpack_and_merge(packed_spans: Column) -> Column:
        starts = transform(packed_spans, lambda span: shiftright(span, 32).cast("int"))
        ends = transform(
            packed_spans, lambda span: (shiftright(span, 32) + span % 2**32).cast("int")
        )
        return let(
            struct(starts.alias("starts"), sort_array(ends).alias("ends")), merge
        )

    def merge(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]

        def has_gap_before(index: Column) -> Column:
            return coalesce(get(starts, index) > get(ends, index - 1), lit(True))

        return zip_with(
            F.filter(starts, lambda _, index: has_gap_before(index)),
            F.filter(ends, lambda _, index: has_gap_before(index + 1)),
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    packed_span = col(start_col) * 2**32 + (col(end_col) - col(start_col))
    return let(sort_array(collect_set(packed_span)), unpack_and_merge)


def total_span_length(spans: Column | str) -> Column:
    """Return the total length of an array of non-overlapping spans."""
    zero = lit(0).cast("bigint")
    return aggregate(
        spans, zero, lambda total, span: total + span["end"] - span["start"]
    )
