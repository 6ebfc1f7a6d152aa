"""A document quality classifier that requires only positive labels.

It minimises the non-negative unbiased risk of positive-unlabelled learning (Kiryo et al., 2017)::

    prior * loss(trusted as good) + max(0, loss(corpus as bad) - prior * loss(trusted as bad))

The score is a sum of piecewise-linear functions of surface features, fitted with squared loss. All
three terms therefore depend only on two small moment matrices, aggregated in a single pass over all
documents. There is no sampling, and the minimum is exact. The class prior (the fraction of good
documents) is estimated from the same moments by partial matching (du Plessis and Sugiyama, 2014).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from beatwatch.llm.batches import (
    to_list_array,
    with_arrow_columns,
    segment_sums,
    sum_over_slices,
)
from beatwatch.llm.findings import materialize_with_join_hint
from beatwatch.llm.shingles import (
    distinct_per_segment,
    hash_words,
    shingle_hashes,
    split_words,
)
from beatwatch.scratch import materialize

# Each feature is the fraction of a text's words matching the pattern. All are language-agnostic.
WORD_PATTERNS = {
    "short": r"^\pL{1,3}\PL?$",
    "very_long": r"^.{20}",
    "without_letter": r"^\PL+$",
    "with_digit": r"\pN",
    "with_symbol": r"[#$%&*+<=>@\\^_|~{}\[\]]|[!?]{2}",
    "ends_clause": r"\pL[.,;:!?]$",
    "capitalised": r"^\p{Lu}\P{Lu}*$",
    "shouted": r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
}
FEATURES = (
    *WORD_PATTERNS,
    "length",
    "word_length",
    "line_breaks",
    "stutter",
    "repeated_words",
    "repeated_phrases",
)

_RAMPS_PER_FEATURE = 8
_N_BASIS_TERMS = 1 + len(FEATURES) * _RAMPS_PER_FEATURE


@dataclass(frozen=True)
class QualityModel:
    """The ``weights`` of the basis terms and the estimated fraction of good documents."""

    weights: np.ndarray
    prior: float


def fit_quality_model(
    documents: DataFrame,
    trusted_ids: DataFrame,
    prior: float | None = None,
    ridge: float = 1.0,
    variance_penalty: float = 4.0,
) -> QualityModel:
    """Fit a classifier using the documents whose ``doc_id`` is in ``trusted_ids`` as positives.

    All ``documents`` form the unlabelled set. ``prior`` is estimated unless given. Two penalties
    regularise the fit: ``ridge`` on the weights, in units of trusted documents, and
    ``variance_penalty`` on the score variance of trusted documents, which are all equally good.

    Null, duplicate and unknown trusted ids are ignored, while duplicate documents count each time.
    Texts without words are excluded. With no trusted text, the model accepts any text with words.
    """
    if prior is not None and not 0 < prior <= 1:
        raise ValueError("the prior must be in (0, 1]")
    texts = documents.select("doc_id", "text").filter(col("text").rlike(r"\S"))
    features = with_arrow_columns(
        texts,
        "text",
        _extract_feature_lists,
        "features array<float>",
        keep_column=False,
    )
    labels = trusted_ids.select("doc_id").distinct().withColumn("trusted", lit(True))
    training_data = materialize(features).join(
        materialize_with_join_hint(labels), "doc_id", "left"
    )
    corpus_moments, pos_moments = sum_over_slices(
        training_data, "features", _compute_moments, (2, _N_BASIS_TERMS, _N_BASIS_TERMS)
    )
    if pos_moments[0, 0] == 0:
        return QualityModel(np.eye(_N_BASIS_TERMS)[0], 1.0)

    # The first basis term is the intercept, so row 0 of each matrix holds the count and the sums.
    penalty = np.diag([0.0, *[ridge / pos_moments[0, 0]] * (_N_BASIS_TERMS - 1)])
    corpus_moments = corpus_moments / corpus_moments[0, 0]
    pos_moments = pos_moments / pos_moments[0, 0]
    penalty += variance_penalty * (
        pos_moments - np.outer(pos_moments[0], pos_moments[0])
    )
    if prior is None:
        density_ratio = np.linalg.solve(corpus_moments + penalty, pos_moments[0])
        prior = min(1.0, 1 / float(pos_moments[0] @ density_ratio))
    return QualityModel(
        fit_min_risk_weights(corpus_moments, pos_moments, prior, penalty), prior
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column in [0, 1]: the probability that the full ``text`` is good quality.

    The score depends only on the text. Null texts and texts without words score 0.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        features = extract_surface_features(texts)
        has_words = features[:, FEATURES.index("length")] > 0
        return [
            np.clip((_expand_basis(features) * model.weights).sum(axis=1), 0, 1)
            * has_words
        ]

    return with_arrow_columns(documents, "text", score_batch, "score double")


def fit_min_risk_weights(
    corpus_moments: np.ndarray,
    pos_moments: np.ndarray,
    prior: float,
    penalty: np.ndarray,
) -> np.ndarray:
    """Fit the weights that minimise non-negative risk, given the mean corpus and positive moments.

    ``max(0, r)`` is the maximum of ``alpha * r`` over ``alpha`` in [0, 1], and the risk is
    quadratic for fixed ``alpha``. The optimal ``alpha`` is 1 unless that makes the risk on bad
    documents negative, a sign of overfitting; in that case bisection finds where that risk is zero.
    """
    neg_moments = corpus_moments - prior * pos_moments

    def solve_weights(alpha: float) -> np.ndarray:
        return np.linalg.solve(
            prior * pos_moments + alpha * neg_moments + penalty, prior * pos_moments[0]
        )

    low, high = 0.0, 1.0
    while high - low > 1e-9:
        alpha = (low + high) / 2
        weights = solve_weights(alpha)
        low, high = (
            (alpha, high) if weights @ neg_moments @ weights >= 0 else (low, alpha)
        )
    return solve_weights(high)


def extract_surface_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text, with each feature scaled to [0, 1]."""
    words, offsets = split_words(texts, fold_case=False)
    vocabulary = words.dictionary
    word_ids = words.indices.to_numpy()
    n_words = np.diff(offsets)

    def normalize(counts: np.ndarray) -> np.ndarray:
        return counts / np.maximum(n_words, 1)

    def mean_per_text(vocab_values: pa.Array) -> np.ndarray:
        return normalize(
            segment_sums(vocab_values.to_numpy(zero_copy_only=False)[word_ids], offsets)
        )

    def duplicate_rate(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return normalize(
            np.diff(starts) - np.diff(distinct_per_segment(hashes, starts)[1])
        )

    hashes = hash_words(words)
    repeats_previous = np.append(word_ids == np.roll(word_ids, 1), False)
    repeats_previous[offsets] = False
    line_breaks = pc.count_substring(texts, "\n").fill_null(0).to_numpy()
    columns = [
        *[
            mean_per_text(pc.match_substring_regex(vocabulary, pattern))
            for pattern in WORD_PATTERNS.values()
        ],
        np.log1p(n_words) / np.log(256),
        mean_per_text(pc.utf8_length(vocabulary)) / 16,
        normalize(line_breaks),
        normalize(segment_sums(repeats_previous[:-1], offsets)),
        duplicate_rate(hashes, offsets),
        duplicate_rate(*shingle_hashes(hashes, offsets, 4)),
    ]
    return np.minimum(np.column_stack(columns), 1).astype(np.float32)


def _extract_feature_lists(texts: pa.Array) -> list[pa.Array]:
    return [
        to_list_array(
            extract_surface_features(texts).ravel(),
            np.arange(len(texts) + 1) * len(FEATURES),
        )
    ]


def _expand_basis(features: np.ndarray) -> np.ndarray:
    """Build the design matrix: an intercept plus ramps over equal-width bins of each feature."""
    ramps = np.clip(
        features[:, :, None] * _RAMPS_PER_FEATURE - np.arange(_RAMPS_PER_FEATURE), 0, 1
    )
    return np.column_stack([np.ones(len(features)), ramps.reshape(len(features), -1)])


def _compute_moments(rows: pa.RecordBatch) -> np.ndarray:
    basis = _expand_basis(rows["features"].flatten().to_numpy().reshape(len(rows), -1))
    pos_basis = basis[rows["trusted"].is_valid().to_numpy(zero_copy_only=False)]
    return np.stack([basis.T @ basis, pos_basis.T @ pos_basis])
