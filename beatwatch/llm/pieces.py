"""Tokenisation with a cache of token ids for each distinct text piece.

In byte-level BPE, a token never spans a visible character and the whitespace after it, or a letter
and a following period or comma. Texts are split at these boundaries, and because most pieces recur
frequently, their token ids are cached.
"""

import json
import os
from collections.abc import Callable, Sequence
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from beatwatch.llm.batches import to_binary_array, flatten_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Per-worker memory limit for the piece cache. The whole cache is scanned for each slice of text,
# so slices are larger than usual.
_MEMORY_BYTES = 48 * 2**20
TEXT_SLICE_BYTES = 5 * 2**20

_ID_LISTS = pa.list_(pa.int32())

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_INSIDE_WIDE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])


def read_tokenizer_json(path: str | None = None) -> str:
    """Read and validate a byte-level BPE tokenizer's JSON, by default from ``$TOKENIZER_DIR``.

    Raises ``ValueError`` for settings that would make a piece's tokens depend on its context.
    """
    tokenizer_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    definition = tokenizer_path.read_text("utf-8")
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(model.get(option) for option in unsupported)
        and all(_is_standalone_token(token) for token in config["added_tokens"])
    )
    if not is_supported:
        raise ValueError(
            "only byte-level BPE without normaliser or prefix space is supported"
        )
    return definition


def _is_standalone_token(added_token: dict) -> bool:
    depends_on_context = any(
        added_token[flag] for flag in ("lstrip", "rstrip", "single_word")
    )
    return not depends_on_context and set(added_token["content"]).isdisjoint(" \n.,")


class PieceEncoder:
    """Encodes text columns, calling ``encode_pieces`` only on cache misses."""

    def __init__(
        self, encode_pieces: Callable[[list[str]], Sequence[Sequence[int]] | pa.Array]
    ):
        self._encode_pieces = encode_pieces
        self._pieces = pa.array([], pa.large_binary())
        self._ids = pa.array([], _ID_LISTS)
        self._came_again = np.zeros(0, bool)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. A null text yields an empty list."""
        data, offsets = flatten_bytes(texts)
        boundaries = _find_piece_boundaries(data, offsets)
        pieces = to_binary_array(data, boundaries).dictionary_encode()
        ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        self._forget_rare()
        piece_offsets = np.searchsorted(boundaries, offsets)
        return pa.ListArray.from_arrays(ids.offsets.take(piece_offsets), ids.values)

    def _ids_of(self, distinct_pieces: pa.Array) -> pa.ListArray:
        # Build the hash table on the few requested pieces, not the large cache, to keep it small.
        matches = pc.index_in(self._pieces, distinct_pieces).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct_pieces), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = distinct_pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(len(misses))

        texts = (
            piece.decode(errors="replace")
            for piece in misses.to_numpy(zero_copy_only=False)
        )
        ids = [
            pa.array(self._encode_pieces(list(batch)), _ID_LISTS)
            for batch in batched(texts, 256)
        ]
        self._pieces = pa.concat_arrays([self._pieces, misses])
        self._ids = pa.concat_arrays([self._ids, *ids])
        self._came_again = np.append(
            self._came_again | (matches >= 0), np.zeros(len(misses), bool)
        )
        return self._ids.take(cache_indices)

    def _forget_rare(self) -> None:
        """While over the memory limit, evict pieces with no cache hit since the last eviction."""
        while (
            len(self._pieces) and self._pieces.nbytes + self._ids.nbytes > _MEMORY_BYTES
        ):
            self._pieces = self._pieces.filter(self._came_again)
            self._ids = self._ids.filter(self._came_again)
            self._came_again = np.zeros(len(self._pieces), bool)


def _find_piece_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries and of split points that no token can span."""
    is_whitespace = (data == ord(" ")) | (data == ord("\n"))
    is_punct = (data == ord(".")) | (data == ord(","))
    is_letter = (data | 0x20) - ord("a") < 26
    is_visible = data > ord(" ")
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    is_visible[non_ascii_indices] = ~_INSIDE_WIDE_SPACE[data[non_ascii_indices - 1]]

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_visible[:-1] & is_whitespace[1:]) | (
        is_letter[:-1] & is_punct[1:]
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
