"""Remove passages that are exact or near duplicates of text in an earlier document.

Each paragraph gets a MinHash signature. Paragraphs that collide in an LSH band are verified by
exact Jaccard similarity and clustered into components. Each component is kept only in its first
document.

Paragraph matching misses passages that are embedded in a longer paragraph or made up of short ones.
To catch these, :mod:`beatwatch.llm.pasted_runs` also applies banding and verification to every run
of words of the minimum paragraph length.
"""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    isnull,
    posexplode,
    size,
    split,
    when,
    xxhash64,
)

from beatwatch.llm.batches import sizes_to_offsets
from beatwatch.llm.findings import (
    DOCUMENT_KEY,
    join_findings,
    select_keyed_texts,
    materialize_with_join_hint,
)
from beatwatch.llm.minhash import MinHasher
from beatwatch.llm.near_duplicates import assign_similarity_components
from beatwatch.llm.pasted_runs import find_duplicate_runs
from beatwatch.llm.spans import merge_spans

_WORD_PATTERN = re.compile(r"(\S+)", re.ASCII)
_REMOVAL_RESULT_TYPE = pa.struct(
    [("text", pa.string()), ("n_removed_words", pa.int64())]
)


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = 50,
    shingle_words: int = 5,
    threshold: float = 0.8,
    samples: int = 128,
    miss_rate: float = 1e-3,
) -> DataFrame:
    """Remove passages that duplicate text in a document with a smaller ``doc_id``.

    A paragraph is a line of at least ``min_words`` words. It is removed if it is transitively
    linked to a paragraph in an earlier document by Jaccard similarities of at least ``threshold``.
    A pair exactly at the threshold is missed with probability at most ``miss_rate``. An exact
    duplicate run of at least ``min_words`` words is removed in full, regardless of its position or
    line breaks. Shorter runs are kept.

    Overwrites ``text`` and adds ``n_removed_words`` and ``n_removed_paragraphs``. No rows are
    dropped, even if their text becomes empty, and null texts stay null. Duplicates within a single
    ``doc_id`` are kept, so duplicate rows get the same result. A null ``doc_id`` sorts last.
    """
    if min_words < 1:
        raise ValueError("a passage needs at least one word")
    texts = select_keyed_texts(documents)
    hasher = MinHasher.tuned(shingle_words, threshold, samples, miss_rate)
    removals = _find_duplicate_paragraphs(texts, min_words, hasher).unionByName(
        find_duplicate_runs(texts, min_words), allowMissingColumns=True
    )
    removals_by_document = removals.groupBy(*DOCUMENT_KEY).agg(
        collect_set("line").alias("_lines"), merge_spans("start", "end").alias("_spans")
    )

    is_unchanged = isnull("_lines")
    remove_passages_udf = arrow_udf(
        _remove_passages_batch, "text string, n_removed_words bigint"
    )
    return (
        join_findings(documents, removals_by_document)
        .withColumn(
            "_cut",
            remove_passages_udf(when(~is_unchanged, col("text")), "_lines", "_spans"),
        )
        .withColumns(
            {
                "text": coalesce("_cut.text", "text"),
                "n_removed_words": col("_cut.n_removed_words"),
                "n_removed_paragraphs": when(is_unchanged, 0).otherwise(size("_lines")),
            }
        )
        .drop("_cut", "_lines", "_spans")
    )


def _find_duplicate_paragraphs(
    texts: DataFrame, min_words: int, hasher: MinHasher
) -> DataFrame:
    """Return the ``line`` of each paragraph whose component first appears in another document."""
    lines = texts.select(
        "doc_id",
        col("text_hash").alias("document_hash"),
        posexplode(split("text", "\n")).alias("line", "text"),
    )
    paragraphs = lines.filter(col("text").rlike(rf"^(?:\s*+\S++){{{min_words}}}"))
    components = assign_similarity_components(
        paragraphs.withColumn("text_hash", xxhash64("text")), hasher
    )
    duplicates = components.filter(~col("doc_id").eqNullSafe(col("component_id")))
    return duplicates.select("doc_id", col("document_hash").alias("text_hash"), "line")


def _remove_passages_batch(
    texts: pa.Array, lines: pa.Array, spans: pa.Array
) -> pa.Array:
    results = [(None, 0)] * len(texts)
    for row in np.flatnonzero(pc.is_valid(texts)).tolist():
        results[row] = _remove_passages(
            texts[row].as_py(), lines[row].as_py(), spans[row].as_py()
        )
    return pa.array(results, _REMOVAL_RESULT_TYPE)


def _remove_passages(text: str, lines: list[int], spans: list[dict]) -> tuple[str, int]:
    """Remove the given lines and word spans, returning the new text and the removed word count."""
    # Word n is at index 2n + 1, with the surrounding whitespace at the even indices.
    tokens = _WORD_PATTERN.split(text)
    keep_mask = np.ones(len(tokens) // 2, bool)
    line_starts = sizes_to_offsets(
        [len(line.split()) for line in text.encode().split(b"\n")]
    )
    for line in lines:
        keep_mask[line_starts[line] : line_starts[line + 1]] = False
    for span in spans:
        keep_mask[span["start"] : span["end"]] = False

    boundaries = np.flatnonzero(
        np.diff(keep_mask, prepend=False, append=False)
    ).tolist()
    output_tokens = []
    for start, end in pairwise(boundaries):
        if keep_mask[start]:
            output_tokens += tokens[2 * start + 1 : 2 * end]
        else:
            output_tokens.append(
                max(tokens[2 * start], tokens[2 * end], key=lambda sep: sep.count("\n"))
            )
    return "".join(output_tokens), int((~keep_mask).sum())
