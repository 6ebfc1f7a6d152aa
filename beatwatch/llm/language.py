"""Language identification with support for multilingual documents.

Each language is modelled as a distribution over hashed byte n-grams, estimated from all labelled
text. A document is a sequence of short, single-language segments. Expectation-maximisation (EM)
estimates the language proportions, and a language is selected for a document only if it improves
the log-likelihood by more than a penalty (after Lui, Lau and Baldwin, 2014).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from beatwatch.llm.batches import (
    with_arrow_columns,
    flatten_bytes,
    sizes_to_offsets,
    segment_indices,
    segment_sums,
    sum_over_slices,
)

UNDETERMINED = "und"

# Bounds the collected counts (at most 1 MiB per language) and the broadcast (256 KiB per language).
MAX_LANGUAGES = 256

_ORDERS = (2, 4)
_BUCKET_BITS = 16
_STRETCH_BYTES = 32
_SMOOTHING = 0.05
_TOLERANCE = 1e-3

# Treat all ASCII bytes other than lower-case letters as word separators.
_FOLD = np.array(
    [b if b >= 0x80 or chr(b).islower() else ord(" ") for b in range(256)], np.uint8
)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log priors (from document counts) and n-gram log probabilities."""

    languages: list[str]
    log_priors: np.ndarray
    log_chances: np.ndarray


def fit_language_model(labelled_df: DataFrame) -> LanguageModel:
    """Fit a model by counting the n-grams of each full ``text``, grouped by ``lang``.

    Rows with a null ``lang`` or no letters are ignored. Rows are not deduplicated.
    """
    labelled_df = labelled_df.select("lang", "text")
    labelled_df = labelled_df.filter(isnotnull("lang") & col("text").rlike(r"\p{L}"))
    doc_counts = dict(labelled_df.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = sorted(doc_counts)
    shape = len(languages), 2**_BUCKET_BITS
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros(shape, np.float32))

    def count_ngrams(batch: pa.RecordBatch) -> np.ndarray:
        buckets_by_order, offsets = _hash_ngrams(batch["text"])
        lang_indices = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
        lang_offsets = np.repeat(lang_indices * shape[1], np.diff(offsets))
        flat_indices = np.concatenate(
            [lang_offsets + buckets for buckets in buckets_by_order]
        )
        return np.bincount(flat_indices, minlength=shape[0] * shape[1]).reshape(shape)

    counts = sum_over_slices(labelled_df, "text", count_ngrams, shape)
    freqs = counts / counts.sum(axis=1, keepdims=True).clip(1)
    # Smooth towards a shared background distribution so that unseen n-grams favour no language.
    probs = (1 - _SMOOTHING) * freqs + _SMOOTHING * (
        freqs.mean(axis=0) + 1 / shape[1]
    ) / 2
    priors = np.array([doc_counts[language] for language in languages]) / sum(
        doc_counts.values()
    )
    return LanguageModel(languages, np.log(priors), np.log(probs).astype(np.float32))


def identify_languages(
    documents: DataFrame, model: LanguageModel, penalty: float = 4.0
) -> DataFrame:
    """Add language predictions to ``documents``, based on the full ``text``.

    ``lang_shares`` maps the selected languages to their proportions. Each additional language must
    improve the log-likelihood by ``penalty`` plus half the log of the segment count. ``lang_pred``
    is the language with the largest proportion, with ties broken by name. ``score`` is that
    proportion times the language's posterior probability against the unselected languages.

    If the text is null or has no letters, or the model has no languages, the result is 'und' with
    score 0 and empty shares. For a given model, the result depends only on the row's text.
    """
    languages = pa.array([*model.languages, UNDETERMINED])
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        (model.log_priors, model.log_chances)
    )

    def predict_batch(texts: pa.Array) -> list[pa.Array | np.ndarray]:
        log_priors, log_probs = broadcast_model.value
        shares = np.zeros((len(texts), len(log_priors)))
        predictions = np.full(len(texts), len(log_priors))
        scores = np.zeros(len(texts))
        rows = np.flatnonzero(pc.match_substring_regex(texts, r"\pL").fill_null(False))
        if len(rows) and len(log_priors):
            segment_loglik, sizes = _segment_log_likelihoods(
                texts.take(rows), log_probs
            )
            shares[rows], predictions[rows], scores[rows] = _infer_languages(
                segment_loglik, sizes, log_priors, penalty
            )
        is_selected = shares > 0
        offsets = pa.array(sizes_to_offsets(is_selected.sum(axis=1)), pa.int32())
        selected_languages = languages.take(is_selected.nonzero()[1])
        lang_shares = pa.MapArray.from_arrays(
            offsets, selected_languages, shares[is_selected]
        )
        return [languages.take(predictions), scores, lang_shares]

    prediction_schema = (
        "lang_pred string, score double, lang_shares map<string, double>"
    )
    return with_arrow_columns(documents, "text", predict_batch, prediction_schema)


def _hash_ngrams(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hash bucket of the n-gram ending at each byte, per order, and the text offsets."""
    padding = max(_ORDERS) - 1
    lowered = pc.utf8_lower(texts).cast(pa.string())
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(" " * padding, lowered, " ", "")
    )
    data = _FOLD[data]
    count_mask = (data != ord(" ")) | (np.roll(data, 1) != ord(" "))
    keep_mask = count_mask.copy()
    keep_mask[offsets[:-1, None] + np.arange(padding)] = True

    data = data[keep_mask].astype(np.uint32)
    is_ngram_end = count_mask[keep_mask][padding:]
    packed = np.zeros(len(is_ngram_end), np.uint32)
    buckets_by_order = []
    for lag in range(padding + 1):
        packed |= data[padding - lag : len(data) - lag] << (8 * lag)
        if lag + 1 in _ORDERS:
            hashed = packed[is_ngram_end] * np.uint32(0x9E3779B1)
            buckets_by_order.append((hashed >> (32 - _BUCKET_BITS)).astype(np.intp))
    return buckets_by_order, sizes_to_offsets(segment_sums(count_mask, offsets))


def _segment_log_likelihoods(
    texts: pa.Array, log_probs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihood per segment and language, and the segment count per text."""
    buckets_by_order, offsets = _hash_ngrams(texts)
    sizes = -(-np.diff(offsets) // _STRETCH_BYTES)
    starts = np.repeat(offsets[:-1], sizes) + _STRETCH_BYTES * segment_indices(
        0 * sizes, sizes
    )
    sums = [
        sum(
            np.add.reduceat(lang_log_probs[buckets], starts, dtype=float)
            for buckets in buckets_by_order
        )
        for lang_log_probs in log_probs
    ]
    # Each byte appears in sum(_ORDERS) n-grams, so normalise to count it only once.
    return np.column_stack(sums) / sum(_ORDERS), sizes


def _infer_languages(
    segment_loglik: np.ndarray,
    sizes: np.ndarray,
    log_priors: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the language proportions, primary language and score of each text.

    Uses greedy forward selection, starting from the most probable single language. Candidates are
    tried in descending order of their proportion in a mixture of all languages. That mixture's
    likelihood is also an upper bound, used to stop once no candidate can outweigh the penalty.
    """
    text_indices = np.arange(len(sizes))
    starts = sizes_to_offsets(sizes)[:-1]
    segment_loglik = segment_loglik - segment_loglik.max(axis=1, keepdims=True)
    likelihoods = np.exp(segment_loglik)
    monolingual_loglik = np.add.reduceat(segment_loglik, starts)
    initial_lang = (monolingual_loglik + log_priors).argmax(axis=1)
    shares = np.eye(len(log_priors))[initial_lang]
    loglik = monolingual_loglik[text_indices, initial_lang]

    min_gain = penalty + np.log(sizes) / 2
    full_shares, max_loglik = _fit_mixtures(
        likelihoods, sizes, np.ones(shares.shape, bool)
    )
    for candidate in np.argsort(-full_shares, axis=1, kind="stable").T:
        is_active = (max_loglik - loglik > min_gain) & (
            shares[text_indices, candidate] == 0
        )
        rows = text_indices[is_active]
        lang_mask = shares[rows] > 0
        lang_mask[np.arange(len(rows)), candidate[rows]] = True
        trial_shares, trial_loglik = _fit_mixtures(
            likelihoods[np.repeat(is_active, sizes)], sizes[rows], lang_mask
        )
        accepted = trial_loglik - loglik[rows] > min_gain[rows]
        shares[rows[accepted]], loglik[rows[accepted]] = (
            trial_shares[accepted],
            trial_loglik[accepted],
        )

    primary_lang = shares.argmax(axis=1)
    log_odds = (
        monolingual_loglik
        + log_priors
        - (monolingual_loglik + log_priors)[text_indices, primary_lang, None]
    )
    log_norm = np.logaddexp.reduce(
        np.where(shares > 0, -np.inf, log_odds), axis=1, initial=0.0
    )
    return (
        shares,
        primary_lang,
        np.minimum(shares[text_indices, primary_lang] * np.exp(-log_norm), 1),
    )


def _fit_mixtures(
    likelihoods: np.ndarray, sizes: np.ndarray, lang_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's EM-fitted proportions over ``lang_mask`` and their log-likelihood.

    The likelihood is bounded and never decreases, so the loop terminates. A text has converged
    once its log-likelihood improves by no more than ``_TOLERANCE``.
    """
    shares = lang_mask / lang_mask.sum(axis=1, keepdims=True)
    loglik = np.full(len(sizes), -np.inf)
    rows = np.arange(len(sizes))
    while len(rows):
        starts = sizes_to_offsets(sizes)[:-1]
        joint = likelihoods * np.repeat(shares[rows], sizes, axis=0)
        marginal = joint.sum(axis=1, keepdims=True)
        shares[rows] = np.add.reduceat(joint / marginal, starts) / sizes[:, None]
        new_loglik = np.add.reduceat(np.log(marginal[:, 0]), starts)
        is_improving = new_loglik - loglik[rows] > _TOLERANCE
        loglik[rows] = new_loglik
        likelihoods = likelihoods[np.repeat(is_improving, sizes)]
        sizes = sizes[is_improving]
        rows = rows[is_improving]
    return shares, loglik
