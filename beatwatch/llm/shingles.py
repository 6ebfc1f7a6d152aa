"""Vectorised 64-bit hashing of words and word shingles.

A word is a sequence of characters other than ASCII whitespace, with A-Z lowercased. A null text has
no words. Results are flat arrays paired with the start offset of each text's values.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from beatwatch.llm.batches import sizes_to_offsets, segment_indices, segment_sums

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def split_words(
    texts: pa.Array, fold_case: bool = True
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on whitespace and return the words, in order, with per-text offsets."""
    texts = texts.fill_null("")
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts) if fold_case else texts)
    words = parts.flatten().dictionary_encode()
    # Leading or trailing whitespace produces an empty string.
    non_empty = (pc.binary_length(words.dictionary).to_numpy() > 0)[
        words.indices.to_numpy()
    ]
    return words.filter(non_empty), sizes_to_offsets(
        segment_sums(non_empty, parts.offsets.to_numpy())
    )


def hash_words(words: pa.DictionaryArray) -> np.ndarray:
    """Return the 64-bit hash of each word."""
    vocabulary = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return hashes[words.indices.to_numpy()]


def shingle_hashes(
    word_hashes: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each shingle of ``size`` words, in order. A shorter non-empty text is one shingle."""
    lengths = np.diff(offsets)
    # Zero-pad each text so that no shingle crosses into the next one.
    starts = offsets[:-1] + size * np.arange(len(lengths))
    padded = np.zeros(len(word_hashes) + size * (len(lengths) + 1), np.uint64)
    padded[segment_indices(starts, lengths)] = word_hashes
    hashes = np.zeros(len(padded) - size, np.uint64)
    for shift in range(size):
        hashes *= GOLDEN_GAMMA
        hashes += padded[shift : shift - size]
    counts = np.maximum(lengths - size + 1, lengths > 0)
    return mix64(hashes[segment_indices(starts, counts)]), sizes_to_offsets(counts)


def distinct_per_segment(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of each segment, in ascending order."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return values[is_first[:-1]], sizes_to_offsets(segment_sums(is_first[:-1], offsets))


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text, in ascending order."""
    words, offsets = split_words(texts)
    return distinct_per_segment(*shingle_hashes(hash_words(words), offsets, size))
