"""MinHash LSH bands and odd sketches of shingle sets, with approximate and exact similarity checks.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit for each MinHash sample. Shared
samples cancel out in the XOR of two sketches, so its popcount measures only the few that differ.
At high similarities, a 64-byte sketch is nearly as precise as the full signature.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash

from beatwatch.llm.batches import to_binary_array, to_list_array, flatten_bytes
from beatwatch.llm.shingles import GOLDEN_GAMMA, mix64, shingle_sets

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]

SIGNATURE_SCHEMA = (
    "n_shingles bigint, set_digest binary, bands array<bigint>, sketch binary"
)

_SKETCH_BITS = 512
_SET_PARITY_BITS = 4096


@dataclass(frozen=True)
class MinHasher:
    """Computes and compares MinHash signatures. Use :meth:`tuned` to configure it for a threshold."""

    shingle_words: int
    threshold: Fraction
    samples: int
    band_rows: int
    bands: int
    max_odd_bits: int

    @classmethod
    def tuned(
        cls, shingle_words: int, threshold: float, samples: int, miss_rate: float
    ) -> Self:
        """Return the most selective hasher that misses at most ``miss_rate`` of pairs at the threshold.

        The false negative budget is split evenly between banding and the sketch check. Pairs above
        the threshold are missed far less often.
        """
        if not (shingle_words > 0 and 0 < threshold <= 1 and 0 < miss_rate < 1):
            raise ValueError(
                "shingles need words, and threshold and miss rate must be shares"
            )
        for band_rows in range(samples, 0, -1):
            for bands in range(1, samples // band_rows + 1):
                if (1 - threshold**band_rows) ** bands <= miss_rate / 2:
                    threshold_fraction = Fraction(threshold).limit_denominator(10**6)
                    max_odd_bits = _max_hamming_distance(
                        threshold, samples, miss_rate / 2
                    )
                    return cls(
                        shingle_words,
                        threshold_fraction,
                        samples,
                        band_rows,
                        bands,
                        max_odd_bits,
                    )
        raise ValueError(
            f"{samples} samples are too few for this threshold and miss rate"
        )

    def sign(self, texts: pa.Array) -> list[pa.Array | np.ndarray]:
        """Compute the ``SIGNATURE_SCHEMA`` columns. Identical shingle sets have the same digest."""
        shingles, offsets = shingle_sets(texts, self.shingle_words)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        samples = self._samples(shingles, offsets)
        banded = samples[:, : self.bands * self.band_rows].reshape(-1, self.band_rows)
        rows = np.arange(len(texts) + 1)
        sketches = _build_parity_sketches(
            samples.ravel(), rows * self.samples, _SKETCH_BITS
        )
        return [
            np.diff(offsets),
            pa.array(digests, pa.binary()),
            to_list_array(banded.sum(axis=1).view(np.int64), rows * self.bands),
            to_binary_array(sketches.tobytes(), rows * _SKETCH_BITS // 8).cast(
                pa.binary()
            ),
        ]

    def shingles(self, texts: pa.Array) -> list[pa.Array]:
        """Return a single column containing each text's full shingle set."""
        shingles, offsets = shingle_sets(texts, self.shingle_words)
        return [to_list_array(shingles.view(np.int64), offsets)]

    def sketch_test(self, sketches: pa.Array) -> PairPredicate:
        """Return a predicate that uses odd sketches to check if row pairs may meet the threshold."""
        words = (
            flatten_bytes(sketches)[0].copy().view(np.uint64).reshape(len(sketches), -1)
        )
        return (
            lambda left, right: _hamming_distance(words, left, right)
            <= self.max_odd_bits
        )

    def exact_test(self, texts: pa.Array) -> PairPredicate:
        """Return a predicate that checks row pairs' exact Jaccard similarity against the threshold."""
        shingles, offsets = shingle_sets(texts, self.shingle_words)
        sizes = np.diff(offsets)
        sets = np.split(shingles, offsets[1:-1])
        parity_sketches = _build_parity_sketches(shingles, offsets, _SET_PARITY_BITS)
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator

        def meets_threshold(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            total_size = sizes[left] + sizes[right]
            max_diff_sizes = (
                total_size * (denominator - numerator) // (denominator + numerator)
            )
            # Hamming distance is a lower bound on the symmetric difference, so most pairs skip the merge.
            distances = _hamming_distance(parity_sketches, left, right)
            diff_sizes = np.maximum(distances, abs(sizes[left] - sizes[right]))
            for pair in np.flatnonzero(diff_sizes <= max_diff_sizes):
                symmetric_diff = np.setxor1d(
                    sets[left[pair]], sets[right[pair]], assume_unique=True
                )
                diff_sizes[pair] = len(symmetric_diff)
            return diff_sizes <= max_diff_sizes

        return meets_threshold

    def _samples(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each set's minimum under each permutation, hashed with that permutation's seed."""
        seeds = mix64(np.arange(1, self.samples + 1, dtype=np.uint64) * GOLDEN_GAMMA)
        non_empty = np.flatnonzero(np.diff(offsets))
        values = shingles.astype(np.uint32) | 1
        permuted = np.empty_like(values)
        min_hashes = np.zeros((self.samples, len(offsets) - 1), np.uint32)
        for row, multiplier in zip(min_hashes, seeds.astype(np.uint32) | 1):
            np.multiply(values, multiplier, out=permuted)
            row[non_empty] = np.minimum.reduceat(permuted, offsets[non_empty])
        return mix64(np.ascontiguousarray(min_hashes.T) + seeds)


def _build_parity_sketches(
    hashes: np.ndarray, offsets: np.ndarray, n_bits: int
) -> np.ndarray:
    """Build one sketch (a row of 64-bit words) per segment of hashes, flipping one bit per hash."""
    words = np.zeros((len(offsets) - 1, n_bits // 64), np.uint64)
    row_offsets = np.repeat(np.arange(len(words)) * words.shape[1], np.diff(offsets))
    word_indices = row_offsets + (hashes % n_bits // 64).astype(np.int64)
    np.bitwise_xor.at(words.ravel(), word_indices, np.uint64(1) << (hashes % 64))
    return words


def _hamming_distance(
    words: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    return np.bitwise_count(words[left] ^ words[right]).sum(axis=1, dtype=np.int64)


def _max_hamming_distance(threshold: float, samples: int, miss_rate: float) -> int:
    """Return the cutoff that a pair at the threshold exceeds with probability at most ``miss_rate``.

    The number of differing samples is binomial, and each flips two random bits in the sketch XOR.
    """
    set_bit_fraction = np.arange(_SKETCH_BITS + 1) / _SKETCH_BITS
    conditional_pmf = (set_bit_fraction == 0).astype(float)
    distance_pmf = np.zeros(_SKETCH_BITS + 1)
    binomial_pmf = np.ones(1)
    for _ in range(samples):
        binomial_pmf = np.convolve(binomial_pmf, [threshold, 1 - threshold])
    for weight in binomial_pmf:
        distance_pmf += weight * conditional_pmf
        for _ in range(2):
            bit_clear_probs = conditional_pmf * set_bit_fraction
            conditional_pmf = np.roll(bit_clear_probs, -1) + np.roll(
                conditional_pmf - bit_clear_probs, 1
            )
    return int(
        np.argmax(math.fsum(distance_pmf) - np.cumsum(distance_pmf) <= miss_rate)
    )
