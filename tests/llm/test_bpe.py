"""Tests for the backtracking BPE encoder and the decoder against the tokenizers library."""

import json
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from beatwatch.llm import pieces
from beatwatch.llm.bpe import BacktrackingEncoder, decode_documents, encode_documents
from beatwatch.llm.pieces import PieceEncoder, read_tokenizer_json
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "'s",
    "'",
    "a",
    "the",
    "0",
    "<|endoftext|>",
    "\u00a0",
    "\u2003",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=12).map(
    "".join
)


@pytest.fixture(scope="module")
def encoder():
    return PieceEncoder(BacktrackingEncoder(read_tokenizer_json()).encode_all)


def reference_token_ids(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(TEXTS, min_size=1))
def test_token_ids_match_reference_for_arbitrary_text(encoder, library, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        library, texts
    )


def test_token_ids_match_reference_across_unicode_ranges(encoder, library):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 13),
        *range(0xE000, 0x40000, 13),
    ]
    texts = [f"a{char}'s {char}1{char} \n" for char in map(chr, code_points)]
    assert encoder.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        library, texts
    )


def test_token_ids_match_reference_for_long_unbroken_strings(encoder, library):
    letters = "".join(random.Random(5).choices("aetn", k=50_000))
    texts = [
        letters,
        "a" * 50_001,
        "=" * 9_999,
        " " * 5_000,
        "ab" * 9_000 + "c",
        "東" * 3_000,
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        library, texts
    )


@pytest.mark.parametrize("seed", range(10))
def test_handles_overlapping_merges_and_unreachable_tokens(seed):
    rng = random.Random(seed)
    config = json.loads(read_tokenizer_json())
    vocabulary = {token: n for token, n in config["model"]["vocab"].items() if n < 256}
    tokens, merges = ["a", "b"], []
    while len(merges) < 25:
        pair = rng.choices(tokens, k=2)
        if (token := "".join(pair)) not in vocabulary and len(token) < 7:
            vocabulary[token] = len(vocabulary)
            tokens.append(token)
            merges.append(pair)
    config["model"] |= {"vocab": vocabulary, "merges": merges}
    tokenizer_json = json.dumps(config | {"added_tokens": []})
    texts = ["".join(rng.choices("ab", k=rng.randrange(30))) for _ in range(300)]
    expected = reference_token_ids(Tokenizer.from_str(tokenizer_json), texts)
    assert BacktrackingEncoder(tokenizer_json).encode_all(texts) == expected


def test_cache_eviction_does_not_change_token_ids(encoder, library, monkeypatch):
    monkeypatch.setattr(pieces, "_MEMORY_BYTES", 0)
    for texts in (["one two one"], ["two three one"]):
        assert encoder.encode(pa.array(texts)).to_pylist() == reference_token_ids(
            library, texts
        )


def test_encode_decode_round_trip(spark, library):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "many words " * 150_000]),
        (None, "one"),
        (4, "one"),
    ]
    docs = corpus.add_conflicting_columns(corpus.make_documents_with_ids(spark, rows))
    result = decode_documents(encode_documents(docs)).persist()
    assert result.count() == len(rows)
    for row in result.collect():
        assert [row.token_ids] == reference_token_ids(
            library, [row.text]
        ) and row.decoded == (row.text or "")
    corpus.assert_conflicting_columns_preserved(result, "token_ids", "decoded")
    result.unpersist()


def test_decoding_matches_reference_for_arbitrary_ids(spark, library):
    rng = random.Random(6)
    id_lists = [
        rng.choices(range(n_ids), k=20) for n_ids in (256, 50_257) for _ in range(50)
    ]
    edge_cases = [None, [], [-1, None, 64, 10**6]]
    df = corpus.frame(
        spark, "doc_id int, token_ids array<int>", enumerate(id_lists + edge_cases)
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert corpus.collect_by_doc_id(decode_documents(df), "decoded") == [
        *expected,
        "",
        "",
        "a",
    ]


def test_rejects_tokenizer_with_normalizer(tmp_path):
    path = tmp_path / "made_up.json"
    path.write_text(
        json.dumps(json.loads(read_tokenizer_json()) | {"normalizer": {"type": "NFC"}})
    )
    with pytest.raises(ValueError, match="only byte-level BPE"):
        read_tokenizer_json(str(path))
