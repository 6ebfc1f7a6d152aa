"""Tests for near-duplicate detection on synthetic documents against an all-pairs comparison."""

import numpy as np
import pyarrow as pa
import pytest

from beatwatch.llm import findings, linking
from beatwatch.llm.minhash import MinHasher
from beatwatch.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    replace_random_words,
    generate_words,
)


def make_near_duplicate_texts() -> list[str | None]:
    """Build duplicated edge cases, a near-threshold cluster, a chain and a long similar pair."""
    base = generate_words(1, 100)
    chain_words = generate_words(2, 400)
    long_doc = generate_words(3, 60_000)
    cluster = [replace_random_words(base, seed, 1 + seed % 4) for seed in range(120)]
    chain = [chain_words[start : start + 100] for start in range(0, 300, 5)]
    texts = [
        *cluster,
        *cluster[:10],
        *chain,
        long_doc,
        replace_random_words(long_doc, 1, 300),
    ]
    return [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "two\tWORDS ", *map(" ".join, texts)]


@pytest.mark.parametrize("groups", ["fit a tile", "are split"])
def test_components_match_brute_force(spark, monkeypatch, groups):
    if groups == "are split":
        monkeypatch.setattr(linking, "TILE_WEIGHT", 3 * linking.LEAST_WEIGHT)
        monkeypatch.setattr(linking, "BLOCK_WEIGHT", 10 * linking.LEAST_WEIGHT)
        monkeypatch.setattr(findings, "BROADCAST_LIMIT_BYTES", 0)
    texts = make_near_duplicate_texts()
    result = find_near_duplicates(
        documents(spark, texts), shingle_words=3, threshold=0.85
    )
    expected = corpus.brute_force_connected_components(texts, 3, "0.85")
    assert 20 < len(set(expected)) < 120
    assert collect_by_doc_id(result, "n_shingles", "component_id", "kept") == [
        (len(corpus.shingle_set(text, 3)), expected[doc_id], expected[doc_id] == doc_id)
        for doc_id, text in enumerate(texts)
    ]


def test_keeps_one_row_per_component(spark):
    text, other = (" ".join(generate_words(seed, 80)) for seed in (4, 5))
    rows = [
        (3, text),
        (3, text),
        (5, text + " x"),
        (None, text),
        (None, other),
        (8, ""),
        (9, ""),
    ]
    docs = corpus.add_conflicting_columns(corpus.make_documents_with_ids(spark, rows))
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns
    pairs = sorted((row.doc_id or 0, row.text) for row in result.collect())
    assert pairs == [(0, other), (3, text), (8, ""), (9, "")]
    corpus.assert_conflicting_columns_preserved(result)


def make_overlapping_pairs(
    n_shared: int, n_pairs: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return texts and the left and right indices of pairs sharing ``n_shared`` of 100 words."""
    word_lists = [generate_words(seed, 100) for seed in range(n_pairs)]
    texts = pa.array(
        [" ".join(part) for words in word_lists for part in (words, words[:n_shared])]
    )
    return texts, np.arange(0, 2 * n_pairs, 2), np.arange(1, 2 * n_pairs, 2)


@pytest.mark.parametrize(("shared", "linked"), [(85, True), (84, False)])
def test_similarity_threshold_is_inclusive(shared, linked):
    texts, left, right = make_overlapping_pairs(shared, 20)
    assert set(MinHasher.tuned(1, 0.85, 256, 1e-5).exact_test(texts)(left, right)) == {
        linked
    }


def test_bands_and_sketches_stay_within_target_miss_rate():
    hasher = MinHasher.tuned(1, 0.85, 256, miss_rate=0.04)
    texts, left, right = make_overlapping_pairs(85, 2000)
    *_, bands, sketches = hasher.sign(texts)
    bands = np.array(bands.to_pylist())
    assert (bands[left] == bands[right]).any(axis=1).mean() == pytest.approx(
        0.982, abs=0.012
    )
    assert hasher.sketch_test(sketches)(left, right).mean() == pytest.approx(
        0.982, abs=0.012
    )


def test_odd_sketches_reject_pairs_well_below_threshold():
    hasher = MinHasher.tuned(1, 0.85, 256, miss_rate=1e-5)
    texts, left, right = make_overlapping_pairs(60, 500)
    assert hasher.sketch_test(hasher.sign(texts)[-1])(left, right).mean() < 0.01


def test_comparison_count_is_linear_in_near_duplicate_group_size(spark):
    n_comparisons = spark.sparkContext.accumulator(0)

    def make_counting_matcher(_):
        def match_all(left, right):
            n_comparisons.add(len(left))
            return np.ones(len(left), bool)

        return match_all

    members = spark.range(20_000).selectExpr(
        "0L AS group", "id AS node", "'same' AS payload"
    )
    components = linking.find_components_within_groups(members, make_counting_matcher)
    assert components.groupBy("component").count().collect() == [(0, 20_000)]
    assert n_comparisons.value < 2 * 20_000


@pytest.mark.parametrize(("own_words", "groups"), [(15, 1), (20, 1501)])
def test_templated_documents_avoid_all_pairs_comparison(
    spark, monkeypatch, own_words, groups
):
    monkeypatch.setattr(linking, "BLOCK_WEIGHT", 2 * linking.LEAST_WEIGHT)
    original_stray_tiles = linking._stray_tiles
    row_counts = []

    def spy_stray_tiles(large_groups):
        row_counts.append(original_stray_tiles(large_groups).count())
        return original_stray_tiles(large_groups)

    monkeypatch.setattr(linking, "_stray_tiles", spy_stray_tiles)
    template = generate_words(0, 100)
    texts = [
        " ".join(template + generate_words(seed, own_words)) for seed in range(1, 1501)
    ]
    docs = documents(spark, [*texts, " ".join(template)])
    result = find_near_duplicates(docs, shingle_words=3, threshold=0.85)
    assert len(set(collect_by_doc_id(result, "component_id"))) == groups
    assert sum(row_counts) < len(texts)


def test_rejects_too_few_samples():
    with pytest.raises(ValueError, match="too few"):
        MinHasher.tuned(5, 0.5, 4, 1e-6)
