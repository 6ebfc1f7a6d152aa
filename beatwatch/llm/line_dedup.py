"""Deduplicate runs of consecutive lines across a corpus, keeping the first occurrence.

Each sliding window of lines is hashed, and an aggregation finds the first occurrence of each
duplicate window. Later occurrences are merged into spans and removed. Finding them shuffles hashes
rather than text, and partial aggregation reduces even a hot key, such as a window shared by a third
of all documents, to one row per task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    count,
    flatten,
    greatest,
    inline,
    lit,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from beatwatch.llm.findings import (
    DOCUMENT_KEY,
    join_findings,
    select_keyed_texts,
    materialize_with_join_hint,
)
from beatwatch.llm.spans import total_span_length, let, merge_spans

_WHITESPACE = " \t\r\f\v"


def remove_repeated_lines(documents: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove all but the first occurrence of any ``window_lines`` consecutive lines.

    Lines are trimmed before comparison. Blank lines do not count towards a window, but are removed
    if they fall inside a removed one. Occurrences are ordered by ``doc_id`` (nulls first), text
    hash and line number, so duplicates within a document are removed too.

    Overwrites ``text``. ``removed_lines`` holds the removed spans as zero-based line numbers in the
    original text, and ``n_removed_lines`` is their total length. No rows are dropped, even if their
    text becomes empty. Null texts and texts shorter than a window are unchanged. Rows with the same
    id and text count as one document and get the same result.
    """
    if window_lines < 1:
        raise ValueError("a window needs at least one line")
    windows = select_keyed_texts(documents).select(
        *DOCUMENT_KEY, inline(_hash_line_windows(window_lines))
    )
    position = struct(*DOCUMENT_KEY, "start")
    duplicate_hashes = (
        windows.groupBy("high", "low")
        .agg(F.min(position).alias("first"), count("*").alias("places"))
        .filter(col("places") > 1)
        .drop("places")
    )
    duplicates = windows.join(
        materialize_with_join_hint(duplicate_hashes), ["high", "low"]
    ).filter(position != col("first"))
    removals = duplicates.groupBy(*DOCUMENT_KEY).agg(
        merge_spans("start", "end").alias("removed_lines")
    )

    removed_spans = col("removed_lines")
    cleaned_text = when(removed_spans.isNull(), col("text")).otherwise(
        _remove_line_spans(removed_spans)
    )
    return (
        join_findings(documents, removals)
        .withColumns(
            {"text": cleaned_text, "removed_lines": coalesce(removed_spans, array())}
        )
        .withColumn("n_removed_lines", total_span_length(removed_spans))
    )


def _hash_line_windows(size: int) -> Column:
    """Return the 128-bit hash (as two 64-bit halves) and line span of each window in ``text``."""
    indexed_lines = transform(
        split("text", "\n"),
        lambda line, index: struct(
            btrim(line, lit(_WHITESPACE)).alias("line"), index.alias("at")
        ),
    )

    def build_windows(lines: Column) -> Column:
        def hash_window(first_line: Column, index: Column) -> Column:
            content = array_join(F.slice(lines, index + 1, size)["line"], "\n")
            return struct(
                xxhash64(content).alias("high"),
                xxhash64(lit(1), content).alias("low"),
                first_line["at"].alias("start"),
                (lines[index + size - 1]["at"] + 1).alias("end"),
            )

        n_windows = greatest(F.size(lines) - size + 1, lit(0))
        return transform(F.slice(lines, 1, n_windows), hash_window)

    return let(
        F.filter(indexed_lines, lambda entry: entry["line"] != ""), build_windows
    )


def _remove_line_spans(spans: Column) -> Column:
    """Return ``text`` with the lines in ``spans`` removed."""

    def join_remaining_lines(lines: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], F.size(lines))
        remaining_slices = zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )
        return array_join(flatten(remaining_slices), "\n")

    return let(split("text", "\n"), join_remaining_lines)
