"""Tests for benchmark decontamination on synthetic documents against a brute-force search."""

import random
import re

import pytest

from beatwatch.llm import findings
from beatwatch.llm.decontamination import drop_contaminated, find_contamination
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_words,
)

BENCHMARK_ITEM_WORDS = generate_words(1, 14)


def make_benchmark_df(spark, items):
    return corpus.frame(spark, "item_id bigint, text string", items)


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text, items, window_size):
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        length = min(window_size, len(item))
        windows = [
            item[start : start + length]
            for start in range(len(item) - length + 1)
            if item
        ]
        for start in range(len(words)):
            if words[start : start + length] in windows:
                hit_positions.update(range(start, start + length))
                matched_ids.add(item_id)
    return len(words), len(hit_positions), sorted(matched_ids), bool(hit_positions)


@pytest.mark.parametrize("broadcast_limit", [findings.BROADCAST_LIMIT_BYTES, 0])
def test_matches_brute_force_for_varying_item_lengths(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(findings, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    rng = random.Random(1)

    def make_text(n_words):
        return "".join(rng.choice("aAb") + rng.choice(" ,\n_") for _ in range(n_words))

    items = list(
        enumerate(
            [*map(make_text, (4, 5, 7, 10, 11, 25)), "Straße", "two WORDS", "?", None]
        )
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_text(rng.randrange(40)) for _ in range(150)),
        make_text(30_000),
    ]
    result = find_contamination(
        documents(spark, texts), make_benchmark_df(spark, items * 2)
    )
    assert collect_by_doc_id(
        result, "n_words", "n_hit", "item_ids", "contaminated"
    ) == [brute_force_contamination(text, items, 10) for text in texts]


def test_match_requires_full_window_in_order(spark):
    texts = [
        BENCHMARK_ITEM_WORDS[:9],
        BENCHMARK_ITEM_WORDS[::-1],
        BENCHMARK_ITEM_WORDS[5:10] + BENCHMARK_ITEM_WORDS[:5],
        ["x", *BENCHMARK_ITEM_WORDS[2:13], "y", *BENCHMARK_ITEM_WORDS[:10]],
    ]
    items = make_benchmark_df(spark, [(7, " ".join(BENCHMARK_ITEM_WORDS))])
    result = find_contamination(documents(spark, map(" ".join, texts)), items)
    assert collect_by_doc_id(result, "hit_spans") == [[], [], [], [(1, 12), (13, 23)]]


def test_lower_containment_tolerates_any_single_word_substitution(spark):
    window = BENCHMARK_ITEM_WORDS[:10]
    texts = [[*window[:i], "x", *window[i + 1 :]] for i in range(10)] + [
        [*window[:8], "x", "y"]
    ]
    docs = documents(spark, map(" ".join, texts))
    items = make_benchmark_df(spark, [(1, " ".join(window))])
    result = find_contamination(docs, items, shingle_words=1, containment=0.9)
    assert collect_by_doc_id(result, "n_hit") == [10] * 10 + [0]


def test_handles_duplicate_ids_null_ids_and_conflicting_columns(spark):
    leak = " ".join(BENCHMARK_ITEM_WORDS)
    rows = [
        (1, leak),
        (1, leak),
        (1, "clean"),
        (None, leak),
        (None, "clean"),
        (2, None),
        (2, None),
    ]
    docs = corpus.add_conflicting_columns(corpus.make_documents_with_ids(spark, rows))
    result = drop_contaminated(
        docs, corpus.add_conflicting_columns(make_benchmark_df(spark, [(None, leak)]))
    )
    assert result.columns == docs.columns
    assert sorted((row.doc_id or 0, row.text) for row in result.collect()) == [
        (0, "clean"),
        (1, "clean"),
        (2, None),
        (2, None),
    ]
    corpus.assert_conflicting_columns_preserved(result)


def test_empty_benchmark_matches_nothing_and_plan_has_no_python_udfs(spark, capsys):
    result = find_contamination(
        documents(spark, ["a b c"]), make_benchmark_df(spark, [])
    )
    assert collect_by_doc_id(result, "n_words", "contaminated") == [(3, False)]
    result.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
