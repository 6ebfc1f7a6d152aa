"""Find exact duplicate runs of words for passage removal, ignoring paragraph boundaries.

Each run has a single MinHash band: the minimum hash of its shingles, which are half the run length.
Adjacent runs usually share a band and are grouped into a segment, so one row represents about a
quarter of a run's length in words. Identical runs always collide, and collisions are verified in
one of two ways:

* A segment with the same runs as its band's first segment is marked as a duplicate in full. This
  covers exact copies and the interior of every shared passage.
* The remaining segments, mostly at passage boundaries, are compared run by run.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, inline, lit, min_by, posexplode

from beatwatch.llm.batches import (
    to_list_array,
    with_arrow_columns,
    map_batches,
    sizes_to_offsets,
    segment_indices,
    slice_batches,
)
from beatwatch.llm.findings import DOCUMENT_KEY, bloom_filtered_join
from beatwatch.llm.shingles import (
    GOLDEN_GAMMA,
    hash_words,
    mix64,
    shingle_hashes,
    split_words,
)
from beatwatch.llm.spans import merge_spans
from beatwatch.scratch import materialize

_SEGMENTS_SCHEMA = (
    "stretches array<struct<start int, end int, band bigint, content bigint>>"
)


def find_duplicate_runs(texts: DataFrame, run_words: int) -> DataFrame:
    """Return word spans covering exactly the runs of ``run_words`` words seen in an earlier document.

    Both ``texts`` and the result have the document key columns. Spans run from ``start`` to ``end``
    and may overlap. A null ``doc_id`` sorts last.
    """
    collisions = materialize(_find_colliding_segments(texts, run_words))
    segment_spans = collisions.filter("is_copy").select(*DOCUMENT_KEY, inline("runs"))
    candidates = collisions.filter(~col("is_copy")).drop("is_copy")
    runs = _explode_runs(
        bloom_filtered_join(texts, candidates, *DOCUMENT_KEY), run_words
    )
    duplicate_runs = _filter_shared_keys(runs, "content").filter(
        _document_sort_key() > col("first")
    )
    run_spans = duplicate_runs.select(
        *DOCUMENT_KEY, "start", (col("start") + 1).alias("end")
    )
    return segment_spans.unionByName(run_spans).withColumn(
        "end", col("end") + run_words - 1
    )


def _document_sort_key() -> Column:
    return coalesce("doc_id", lit(np.iinfo(np.int64).max))


def _filter_shared_keys(df: DataFrame, key: str, *agg_exprs: Column) -> DataFrame:
    """Keep rows whose ``key`` is in multiple documents, adding its ``first`` document and aggregates."""
    bounds = F.min(_document_sort_key()).alias("first"), F.max(
        _document_sort_key()
    ).alias("last")
    key_stats = df.groupBy(key).agg(*bounds, *agg_exprs)
    return bloom_filtered_join(
        df, key_stats.filter(col("first") < col("last")).drop("last"), key
    )


def _find_colliding_segments(texts: DataFrame, run_words: int) -> DataFrame:
    """Return each document's spans of confirmed (``is_copy``) and candidate duplicate ``runs``."""
    signatures = with_arrow_columns(
        texts,
        "text",
        lambda batch: [_build_segments(batch, run_words)],
        _SEGMENTS_SCHEMA,
        keep_column=False,
    )
    segments = materialize(signatures).select(*DOCUMENT_KEY, inline("stretches"))
    collisions = _filter_shared_keys(
        segments,
        "band",
        min_by("content", _document_sort_key()).alias("original"),
        (F.min("content") != F.max("content")).alias("varies"),
    )
    is_copy = (_document_sort_key() > col("first")) & (
        col("content") == col("original")
    )
    return (
        collisions.filter(is_copy | col("varies"))
        .groupBy(*DOCUMENT_KEY, is_copy.alias("is_copy"))
        .agg(merge_spans("start", "end").alias("runs"))
    )


def _explode_runs(texts: DataFrame, run_words: int) -> DataFrame:
    """Explode the spans in ``runs`` into one row per run, with its ``start`` and ``content`` hash."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            run_hashes, _, offsets = _hash_runs(batch["text"], run_words)
            rows = np.repeat(np.arange(len(batch)), batch["runs"].value_lengths())
            starts, ends = (
                field.to_numpy() for field in batch["runs"].flatten().flatten()
            )
            selected_hashes = run_hashes[
                segment_indices(offsets[rows] + starts, ends - starts)
            ]
            hashes_by_span = to_list_array(
                selected_hashes.view(np.int64), sizes_to_offsets(ends - starts)
            )
            keys = {name: batch[name].take(rows) for name in DOCUMENT_KEY}
            yield pa.record_batch(keys | {"start": starts, "contents": hashes_by_span})

    schema = f"{texts.select(*DOCUMENT_KEY).schema.toDDL()}, start int, contents array<bigint>"
    hashed_spans = materialize(map_batches(texts, hash_batches, schema))
    runs = hashed_spans.select(
        *DOCUMENT_KEY, "start", posexplode("contents").alias("step", "content")
    )
    return runs.withColumn("start", col("start") + col("step")).drop("step")


def _build_segments(texts: pa.Array, run_words: int) -> pa.ListArray:
    """Group each text's adjacent runs with the same band into segments, summing their hashes."""
    run_hashes, bands, offsets = _hash_runs(texts, run_words)
    is_boundary = np.ones(len(bands) + 1, bool)
    is_boundary[1:-1] = bands[1:] != bands[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    segment_offsets = np.searchsorted(boundaries, offsets)
    text_starts = np.repeat(offsets[:-1], np.diff(segment_offsets))
    fields = {
        "start": (starts - text_starts).astype(np.int32),
        "end": (boundaries[1:] - text_starts).astype(np.int32),
        "band": bands[starts].view(np.int64),
        "content": np.add.reduceat(run_hashes, starts).view(np.int64),
    }
    return to_list_array(pa.record_batch(fields).to_struct_array(), segment_offsets)


def _hash_runs(
    texts: pa.Array, run_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash and band of every run, and each text's offset into those arrays."""
    words, word_offsets = split_words(texts)
    shingles, offsets = shingle_hashes(
        hash_words(words), word_offsets, (run_words + 1) // 2
    )
    n_runs = np.maximum(np.diff(word_offsets) - run_words + 1, 0)
    run_starts = segment_indices(offsets[:-1], n_runs)
    n_shingles = run_words // 2 + 1
    # The first and last shingles cover the whole run, so hashing those two is sufficient.
    run_hashes = mix64(
        shingles[run_starts] * GOLDEN_GAMMA + shingles[run_starts + n_shingles - 1]
    )

    rolling_min, width = shingles, 1
    while step := min(width, n_shingles - width):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    return run_hashes, rolling_min[run_starts], sizes_to_offsets(n_runs)
