"""Tests for the quality classifier on held-out labels and synthetic high- and low-quality text."""

import random
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest

from beatwatch.llm import quality
from beatwatch.llm.queries import quality_scores
from tests.builders import read_rows
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_words,
)


def make_mixed_quality_corpus(spark, good_share):
    rng = random.Random(3)
    is_good = [rng.random() < good_share for _ in range(1200)]
    word_lists = [generate_words(seed, rng.randrange(30, 200)) for seed in range(1200)]
    texts = [
        (" " if good else " ### ").join(words)
        for words, good in zip(word_lists, is_good)
    ]
    trusted_ids = [
        (doc_id,) for doc_id, good in enumerate(is_good) if good and rng.random() < 0.3
    ]
    return (
        documents(spark, texts),
        corpus.frame(spark, "doc_id bigint", trusted_ids),
        is_good,
    )


@pytest.mark.parametrize("good_share", [0.3, 0.8, 1.0])
def test_learns_prior_and_classes_from_positive_labels_only(spark, good_share):
    docs, trusted_ids, is_good = make_mixed_quality_corpus(spark, good_share)
    model = quality.fit_quality_model(docs, trusted_ids)
    assert model.prior == pytest.approx(fmean(is_good), abs=0.03)
    assert [
        score >= 0.5
        for score in collect_by_doc_id(quality.score_quality(docs, model), "score")
    ] == is_good


def test_held_out_labels_are_predicted_without_leakage(spark, sample_tables, tmp_path):
    labels = {
        row["doc_id"]: row["quality"] for row in read_rows(sample_tables, "labels")
    }
    scored = quality_scores(spark, sample_tables).collect()
    held_out = {row.doc_id for row in scored if row.held_out}
    for label in (0, 1):
        eval_rows = [
            row for row in scored if row.held_out and labels.get(row.doc_id) == label
        ]
        assert (
            len(eval_rows) > 10
            and fmean(row.predicted == label for row in eval_rows) >= 0.95
        )

    flipped = [
        (doc_id, label ^ (doc_id in held_out)) for doc_id, label in labels.items()
    ]
    texts = [
        (row["doc_id"], row["text"]) for row in read_rows(sample_tables, "documents")
    ]
    rescored = quality_scores(
        spark, corpus.write_tables(tmp_path, documents=texts, labels=flipped)
    )
    assert collect_by_doc_id(rescored, "score") == pytest.approx(
        [row.score for row in sorted(scored)]
    )


def test_fitted_weights_minimize_non_negative_risk():
    rng = np.random.default_rng(4)
    features = [
        np.column_stack([np.ones(size), rng.random((size, 12))]) for size in (30, 10)
    ]
    all_moments, positive_moments = (
        matrix.T @ matrix / len(matrix) for matrix in features
    )
    prior, penalty = 0.8, 1e-3 * np.eye(13)

    def negative_class_risk(weights):
        return np.mean((features[0] @ weights) ** 2) - prior * np.mean(
            (features[1] @ weights) ** 2
        )

    def risk(weights):
        positive_class_risk = prior * np.mean((1 - features[1] @ weights) ** 2)
        return (
            positive_class_risk
            + max(0, negative_class_risk(weights))
            + weights @ penalty @ weights
        )

    fitted = quality.fit_min_risk_weights(all_moments, positive_moments, prior, penalty)
    unbiased = np.linalg.solve(all_moments + penalty, prior * positive_moments[0])
    assert negative_class_risk(unbiased) < 0 and negative_class_risk(
        fitted
    ) == pytest.approx(0, abs=1e-6)
    assert all(
        risk(fitted) <= risk(fitted + noise) for noise in rng.normal(0, 0.01, (500, 13))
    )


def test_scores_edge_case_rows_without_usable_trusted_documents(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "word " * 300_000]),
        (None, "one"),
        (4, "one"),
    ]
    docs = corpus.add_conflicting_columns(corpus.make_documents_with_ids(spark, rows))
    unusable_ids = corpus.frame(spark, "doc_id bigint", [(None,), (0,), (0,), (999,)])
    scored = quality.score_quality(docs, quality.fit_quality_model(docs, unusable_ids))
    assert scored.count() == len(rows)
    assert all(
        row.score == bool(row.text and row.text.strip()) for row in scored.collect()
    )
    corpus.assert_conflicting_columns_preserved(scored, "score")


def test_features_are_independent_of_other_rows_in_batch():
    texts = pa.array([*EDGE_CASE_TEXTS, "one", "one one", None])
    per_row = [
        quality.extract_surface_features(texts[i : i + 1])[0] for i in range(len(texts))
    ]
    batched = quality.extract_surface_features(texts)
    assert np.array_equal(batched, per_row) and ((batched >= 0) & (batched <= 1)).all()
