"""Byte-pair encoding (BPE) with a backtracking encoder and an offset-table decoder.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair, re-encoded on
its own, is unchanged (van Antwerpen and Neubeck, 2024). The encoder therefore never applies merges.
It picks the longest token compatible with the previous one and backtracks if there is none. Each
position is backtracked from at most once, so the running time is linear in the text length.
"""

import json
import math
import re

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Regex, pre_tokenizers

from beatwatch.llm.batches import (
    to_binary_array,
    with_arrow_columns,
    flatten_bytes,
    sizes_to_offsets,
    pack_token_ids,
    cache_per_worker,
)
from beatwatch.llm.pieces import TEXT_SLICE_BYTES, PieceEncoder, read_tokenizer_json

# Pre-tokenisation pattern used by byte-level tokenizers.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Vocabulary files store these bytes unchanged and map the rest to code points starting at 256.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNESCAPE = dict(enumerate(sorted(set(range(256)) - set(_PRINTABLE)), start=256))

_PAIR_CACHE_SIZE = 2**18


def encode_documents(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    packed: bool = False,
    decode_again: bool = False,
) -> DataFrame:
    """Add a ``token_ids`` column by encoding the full ``text`` of each document.

    The ids match those of the tokenizers library without added start or end tokens; a special
    token appearing literally in the text is encoded as its id. Null and empty texts produce no
    tokens. Rows are encoded independently, so document ids and duplicates have no effect.

    The output is an array or, if ``packed``, a binary of little-endian unsigned 32-bit integers.
    ``decode_again`` also adds the output of :func:`decode_documents` in the same pass.
    """

    def build_codec(tokenizer_json: str) -> tuple[PieceEncoder, OffsetDecoder]:
        return PieceEncoder(
            BacktrackingEncoder(tokenizer_json).encode_all
        ), OffsetDecoder(tokenizer_json)

    get_codec = cache_per_worker(
        documents.sparkSession, build_codec, read_tokenizer_json(tokenizer_file)
    )

    def encode(texts: pa.Array) -> list[pa.Array]:
        encoder, decoder = get_codec()
        ids = encoder.encode(texts)
        columns = [pack_token_ids(ids) if packed else ids]
        return [*columns, decoder.decode(ids)] if decode_again else columns

    added_ddl = f"token_ids {'binary' if packed else 'array<int>'}"
    added_ddl += ", decoded string" if decode_again else ""
    return with_arrow_columns(
        documents, "text", encode, added_ddl, slice_size=TEXT_SLICE_BYTES
    )


def decode_documents(
    documents: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Add a ``decoded`` column by decoding ``token_ids``, including special tokens.

    A null list decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    get_decoder = cache_per_worker(
        documents.sparkSession, OffsetDecoder, read_tokenizer_json(tokenizer_file)
    )
    return with_arrow_columns(
        documents,
        "token_ids",
        lambda ids: [get_decoder().decode(ids)],
        "decoded string",
    )


class BacktrackingEncoder:
    """A backtracking BPE encoder for a single vocabulary.

    Tokens are represented internally by rank: the byte value for a single byte, otherwise 256 plus
    the merge index. Byte sequences are stored as Latin-1 strings.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        token_strings = [chr(byte) for byte in range(256)]
        token_to_rank = {token: rank for rank, token in enumerate(token_strings)}
        self._parts: list[tuple[int, int] | None] = [None] * 256
        for merge in config["model"]["merges"]:
            parts = merge.split(" ") if isinstance(merge, str) else merge
            left, right = (part.translate(_UNESCAPE) for part in parts)
            if (
                left + right in token_to_rank
                or left not in token_to_rank
                or right not in token_to_rank
            ):
                raise ValueError(
                    "every merge must make a new token of two earlier ones"
                )
            self._parts.append((token_to_rank[left], token_to_rank[right]))
            token_to_rank[left + right] = len(token_strings)
            token_strings.append(left + right)
        self._merged = {parts: rank for rank, parts in enumerate(self._parts) if parts}
        self._compatible: dict[tuple[int, int], bool] = {}

        reachable_tokens = {token_strings[rank]: rank for rank in self._reachable()}
        self._automaton = ahocorasick.Automaton()
        for token, rank in reachable_tokens.items():
            self._automaton.add_word(token, rank)
        self._automaton.make_automaton()
        self._length = [len(token) for token in token_strings]
        self._shorter = [
            _longest_prefix(token, reachable_tokens) for token in token_strings
        ]

        token_to_id = {
            token.translate(_UNESCAPE): token_id
            for token, token_id in config["model"]["vocab"].items()
        }
        self._ids = [token_to_id[token] for token in token_strings]
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._split_pattern = regex.compile(SPLIT_PATTERN)
        self._library_split = pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated")

    def encode_all(self, texts: list[str]) -> list[list[int]]:
        """Encode a batch of texts into lists of token ids."""
        return [self.encode(text) for text in texts]

    def encode(self, text: str) -> list[int]:
        """Encode a single text into token ids."""
        ids = []
        for part in self._special_pattern.split(text):
            if part in self._special:
                ids.append(self._special[part])
                continue
            for word in self._words(part):
                ids += [
                    self._ids[rank]
                    for rank in self._tokens(word.encode().decode("latin-1"))
                ]
        return ids

    def _words(self, text: str) -> list[str]:
        if text.strip().isprintable():
            return self._split_pattern.findall(text)
        # Whether a recently added character is a letter depends on the regex engine's Unicode version.
        return [word for word, _ in self._library_split.pre_tokenize_str(text)]

    def _tokens(self, word: str) -> list[int]:
        token_length = self._length
        next_prefix = self._shorter
        longest_match = [None] * (len(word) + 1)
        for last_index, token in self._automaton.iter(word):
            longest_match[last_index + 1 - token_length[token]] = token

        tokens, dead_ends = [], set()
        position, token = 0, longest_match[0]
        while token is not None:
            end = position + token_length[token]
            if end not in dead_ends and (
                not tokens or self._may_follow(tokens[-1], token)
            ):
                tokens.append(token)
                position, token = end, longest_match[end]
                continue
            while next_prefix[token] is None:
                dead_ends.add(position)
                token = tokens.pop()
                position -= token_length[token]
            token = next_prefix[token]
        return tokens

    def _may_follow(self, left: int, right: int) -> bool:
        """Return whether two adjacent tokens are compatible, caching the result."""
        is_compatible = self._compatible.get((left, right))
        if is_compatible is None:
            if len(self._compatible) >= _PAIR_CACHE_SIZE:
                self._compatible.clear()
            is_compatible = self._compatible[left, right] = self._seam_holds(
                left, right, math.inf
            )
        return is_compatible

    def _seam_holds(self, left: int, right: int, rank_limit: float) -> bool:
        """Return True if no merge ranked below ``rank_limit`` crosses the token boundary.

        Undoes the merges of both tokens in reverse order. Each pair spanning the boundary must have
        lower priority than the merge that consumed one of its tokens; ties go to the leftmost pair.
        """
        while self._merged.get((left, right), math.inf) >= rank_limit:
            if max(left, right) < 256:
                return True
            if left > right:
                rank_limit, left = left, self._parts[left][1]
            else:
                rank_limit = right + 1
                right = self._parts[right][0]
        return False

    def _reachable(self) -> set[int]:
        """Return the ranks of tokens that encode to themselves. No others can appear in output."""
        ranks = set(range(256))
        for parts, rank in self._merged.items():
            if ranks.issuperset(parts) and self._seam_holds(*parts, rank):
                ranks.add(rank)
        return ranks


def _longest_prefix(token: str, token_to_rank: dict[str, int]) -> int | None:
    prefixes = (token[:end] for end in range(len(token) - 1, 0, -1))
    return next(
        (token_to_rank[prefix] for prefix in prefixes if prefix in token_to_rank), None
    )


class OffsetDecoder:
    """Decodes with a single gather from one buffer of token bytes, indexed by per-id offsets."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        id_to_bytes = {
            token_id: token.translate(_UNESCAPE).encode("latin-1", "replace")
            for token, token_id in config["model"]["vocab"].items()
        }
        id_to_bytes |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        self._unknown = max(id_to_bytes) + 1
        tokens = [
            id_to_bytes.get(token_id, b"") for token_id in range(self._unknown + 1)
        ]
        self._table = to_binary_array(
            b"".join(tokens), sizes_to_offsets([len(token) for token in tokens])
        )

    def decode(self, token_ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids into a string."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < self._unknown), ids, self._unknown)
        data, token_offsets = flatten_bytes(self._table.take(ids))
        text_offsets = token_offsets[
            sizes_to_offsets(pc.list_value_length(token_ids).fill_null(0).to_numpy())
        ]
        texts = to_binary_array(data, text_offsets).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())
