"""Test wavelet matrices against NumPy arrays and token shards against the tokenizers library."""

from pathlib import Path

import numpy as np
import pytest
import zstandard

from beatwatch.llm.token_shards import Shard, TokenShards
from beatwatch.llm.wavelet import WaveletMatrix
from beatwatch.session import overriding
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_words

EOS_TOKEN_ID = 2
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(" ".join(generate_words(seed, 9 * seed)) for seed in range(30)),
    "the end " * 20_000,
]
ROWS = [(None, "no id"), *[(-(2**63), "twice")] * 2, *zip(range(0, 7000, 7), TEXTS)]


@pytest.mark.parametrize("size", [0, 1, 511, 512, 513, 5000])
@pytest.mark.parametrize("vocabulary", [1, 7, 256, 200_000])
def test_wavelet_matrix_matches_numpy_array(size, vocabulary):
    ids = np.random.default_rng(size).integers(0, vocabulary, size)
    matrix = WaveletMatrix.of(ids)
    assert np.array_equal(matrix.all_ids(), ids)
    assert np.array_equal(matrix.access(np.arange(size)), ids)
    for token in [-1, 0, vocabulary, 2**30, *ids[:5].tolist()]:
        assert matrix.count(token) == np.sum(ids == token)
        assert np.array_equal(matrix.locate(token), np.flatnonzero(ids == token))


@pytest.fixture(scope="module")
def shards(spark, tmp_path_factory):
    token_shards = TokenShards(
        spark, str(tmp_path_factory.mktemp("tokens") / "with space")
    )
    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        token_shards.write(
            corpus.add_conflicting_columns(corpus.make_documents_with_ids(spark, ROWS)),
            EOS_TOKEN_ID,
            shard_tokens=1000,
        )
    return token_shards


@pytest.fixture(scope="module")
def stream(library):
    """Return the expected (doc_id, offset in document, token ID) for each corpus position."""
    return [
        (doc_id, offset, token)
        for doc_id, text in ROWS
        for offset, token in enumerate([*library.encode(text or "").ids, EOS_TOKEN_ID])
    ]


def test_documents_round_trip_in_order_with_start_offsets(shards, stream):
    documents = shards.documents().orderBy("start").collect()
    assert [
        (row.doc_id, *entry) for row in documents for entry in enumerate(row.token_ids)
    ] == stream
    assert [row.start for row in documents] == [
        n for n, entry in enumerate(stream) if entry[1] == 0
    ]
    manifest = shards.manifest().collect()
    assert len(manifest) > len({row.part for row in manifest}) > 1
    shard_files = Path(shards.folder, "shards").iterdir()
    assert {row.file for row in manifest} == {file.name for file in shard_files}


def test_token_ranges_counts_and_occurrences(shards, stream):
    ids = [token for _, _, token in stream]
    assert (
        sorted(shards.tokens_between(900, 4000).collect())
        == list(enumerate(ids))[900:4000]
    )
    assert dict(shards.counts([EOS_TOKEN_ID, 262, 60_000]).collect()) == {
        token: ids.count(token) for token in (EOS_TOKEN_ID, 262, 60_000)
    }
    assert sorted(shards.occurrences(EOS_TOKEN_ID).collect()) == [
        (position, *entry[:2])
        for position, entry in enumerate(stream)
        if entry[2] == EOS_TOKEN_ID
    ]


def test_corrupt_shard_is_rejected(shards):
    # Flip one bit of the checksum to simulate corruption.
    content = next(Path(shards.folder, "shards").iterdir()).read_bytes()
    with pytest.raises(zstandard.ZstdError):
        Shard.from_bytes(content[:-1] + bytes([content[-1] ^ 1]))
    with pytest.raises(ValueError, match="not a token shard"):
        Shard.from_bytes(content[1:])


def test_write_raises_if_corpus_exists(spark, shards):
    with pytest.raises(FileExistsError):
        shards.write(corpus.documents(spark, ["more"]), EOS_TOKEN_ID)
