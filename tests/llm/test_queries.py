"""Tests for the text queries and corpus pipeline on sample, edge-case and empty tables."""

import zlib
from hashlib import sha256
from itertools import accumulate

import duckdb
import numpy as np
import pytest

import corpus_pipeline
from beatwatch.llm import queries
from beatwatch.llm.tables import SCHEMAS, read_table
from tests.builders import read_rows
from tests.compare import assert_same_rows
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    replace_random_words,
    generate_words,
)

WITH_SQL = {
    queries.benchmark_contamination: queries.BENCHMARK_CONTAMINATION_SQL,
    queries.near_duplicate_groups: queries.NEAR_DUPLICATE_GROUPS_SQL,
    queries.line_deduplication: queries.LINE_DEDUPLICATION_SQL,
}
WITHOUT_SQL = [
    queries.stored_token_checksums,
    queries.passage_deduplication,
    queries.quality_scores,
    queries.token_round_trip,
    queries.language_predictions,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def odd_texts(tmp_path_factory):
    return corpus.write_tables(
        tmp_path_factory.mktemp("odd"),
        documents=enumerate([*EDGE_CASE_TEXTS, "a\nb\n\nc\nd"] * 2),
        benchmark=[(10, "one"), (9, "ONE!"), (3, None), (4, "ÉCOLE straße")],
    )


@pytest.mark.parametrize("query", WITH_SQL)
@pytest.mark.parametrize("table_set", ["sample_tables", "odd_texts"])
def test_query_matches_reference_sql(request, spark, query, table_set):
    data_dir = request.getfixturevalue(table_set)
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        assert_same_rows(
            query(spark, data_dir), connection.sql(WITH_SQL[query]).to_arrow_table()
        )


@pytest.mark.parametrize("query", [*WITH_SQL, *WITHOUT_SQL])
def test_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert query(spark, corpus.write_tables(tmp_path)).collect() == []


def test_token_checksums_match_reference_tokenizer(spark, library, sample_tables):
    rows = sorted(read_rows(sample_tables, "documents"), key=lambda row: row["doc_id"])
    token_ids = [np.array(library.encode(row["text"]).ids, "<u4") for row in rows]
    encoded = queries.token_round_trip(spark, sample_tables)
    assert collect_by_doc_id(encoded, "n_tokens", "ids_sha256", "decoded_sha256") == [
        (len(ids), sha256(ids).hexdigest(), sha256(row["text"].encode()).hexdigest())
        for ids, row in zip(token_ids, rows)
    ]
    ids_with_eos = [np.append(ids, 2).astype("<u4") for ids in token_ids]
    starts = accumulate(map(len, ids_with_eos), initial=0)
    stored = queries.stored_token_checksums(spark, sample_tables)
    assert collect_by_doc_id(stored, "start", "n_tokens", "ids_crc32") == [
        (start, len(ids), zlib.crc32(ids)) for start, ids in zip(starts, ids_with_eos)
    ]


def test_pipeline_applies_every_stage(spark, library, tmp_path):
    clean_texts = [" ".join(generate_words(seed, 200)) for seed in range(60)]
    footer = "\nfirst line\nsecond line\nthird line"
    benchmark_words = generate_words(100, 12)
    dirty_texts = {
        100: "### ### " * 80,
        101: None,
        102: " ".join(generate_words(102, 200)) + footer,
        103: " ".join(generate_words(103, 200)) + footer,
        104: " ".join(generate_words(102, 200)) + footer,
        105: " ".join(replace_random_words(generate_words(7, 200), 1, 2)),
        106: " ".join(generate_words(106, 190) + benchmark_words),
    }
    texts = dict(enumerate(clean_texts)) | dirty_texts
    data_dir = corpus.write_tables(
        tmp_path,
        documents=[
            (doc_id, text, "xx", None, len(text or ""))
            for doc_id, text in texts.items()
        ],
        labels=[(doc_id, 1) for doc_id in range(60)],
        benchmark=[(1, " ".join(benchmark_words))],
    )

    docs = read_table(spark, data_dir, "documents")
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_output = stage(
            spark, corpus.add_conflicting_columns(docs), data_dir
        ).checkpoint()
        assert stage_output.dtypes == docs.dtypes
        dropped_ids.append(
            set(collect_by_doc_id(docs, "doc_id"))
            - set(collect_by_doc_id(stage_output, "doc_id"))
        )
        docs = stage_output
    assert dropped_ids == [{100, 101}, {104}, {105}, {106}]

    expected_texts = [
        *clean_texts,
        dirty_texts[102],
        dirty_texts[103].removesuffix(footer),
    ]
    result = corpus_pipeline.run(spark, data_dir)
    assert collect_by_doc_id(result, "n_chars", "token_ids", "round_trips") == [
        (len(text), library.encode(text).ids, True) for text in expected_texts
    ]
