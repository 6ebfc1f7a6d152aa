"""Tests for bottom-k sketches of synthetic texts against their exact shingle sets."""

from statistics import fmean

import pytest
from pyspark.sql.functions import col

from beatwatch.llm.fingerprints import BottomKSketch
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_words,
)

SKETCHES = BottomKSketch(k=128, shingle_words=5)


def compare_text_pairs(spark, pairs):
    rows = [(doc_id, *pair) for doc_id, pair in enumerate(pairs)]
    df = corpus.frame(spark, "doc_id int, a string, b string", rows)
    a, b = col("a"), col("b")
    metrics = df.withColumns({name: SKETCHES.sketch(name) for name in "ab"}).select(
        "doc_id",
        SKETCHES.resemblance(a, b).alias("resemblance"),
        SKETCHES.containment(a, b).alias("containment"),
        SKETCHES.distinct_shingles(b).alias("size"),
    )
    return collect_by_doc_id(metrics, "resemblance", "containment", "size")


def test_small_sets_are_compared_exactly(spark):
    words = generate_words(1, 44)
    pairs = [
        (" ".join(words[:24]), " ".join(words[10:])),
        (None, " "),
        ("", "one"),
        ("one", None),
    ]
    assert compare_text_pairs(spark, pairs) == [
        (0.25, 0.5, 30),
        (1, 1, 0),
        (0, 1, 1),
        (0, 0, 0),
    ]


def test_estimates_for_large_sets_are_unbiased(spark):
    texts = [generate_words(seed, 4004) for seed in range(40)]
    metrics = compare_text_pairs(
        spark, [(" ".join(words[:2004]), " ".join(words[1000:])) for words in texts]
    )
    for estimates, expected in zip(zip(*metrics), (0.25, 0.5, 3000)):
        assert fmean(estimates) == pytest.approx(expected, rel=0.07)
        assert estimates == pytest.approx([expected] * 40, rel=0.55)


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    words = generate_words(2, 200_000)
    chunks = [
        (1, " ".join(words[start : start + 20_004]))
        for start in range(0, 200_000, 20_000)
    ]
    docs = corpus.make_documents_with_ids(
        spark, [*chunks, *chunks[:2], (2, " ".join(words)), (None, None)]
    )
    merged = SKETCHES.merge_groups(
        docs.withColumn("sketch", SKETCHES.sketch("text")), "doc_id"
    )
    sketches = dict(merged.collect())
    assert (
        sketches[1] == sketches[2] and len(sketches[1]) == 128 and sketches[None] == []
    )


def test_fingerprints_match_iff_shingle_sets_match(spark):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "two  WORDS"]
    docs = corpus.add_conflicting_columns(documents(spark, texts))
    result = docs.withColumn("print", SKETCHES.fingerprint(SKETCHES.sketch("text")))
    fingerprints = collect_by_doc_id(result, "print")
    shingles = [corpus.shingle_set(text, 5) for text in texts]
    assert list(map(fingerprints.index, fingerprints)) == list(
        map(shingles.index, shingles)
    )
    assert documents(spark, []).select(SKETCHES.sketch("text")).collect() == []
