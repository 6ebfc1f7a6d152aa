"""Tests for paragraph and passage deduplication on synthetic documents."""

import random
from collections import Counter

import pytest

from beatwatch.llm.findings import select_keyed_texts
from beatwatch.llm.passages import remove_repeated_passages
from beatwatch.llm.pasted_runs import find_duplicate_runs
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    replace_random_words,
    generate_words,
)


def test_paragraph_deduplication_matches_brute_force(spark):
    # Change every 20th word so that only paragraph-level similarity can detect the duplicates.
    def make_variant(seed):
        words = replace_random_words(generate_words(seed % 6, 120), seed, seed % 5)
        words[::20] = generate_words(500 + seed, 6)
        return " ".join(words)

    paragraphs = [make_variant(seed) for seed in range(60)]
    texts = [
        f"before {doc_id}\n{paragraph}\nafter {doc_id}"
        for doc_id, paragraph in enumerate(paragraphs)
    ]
    result = remove_repeated_passages(
        documents(spark, texts), shingle_words=2, miss_rate=1e-6
    )
    component_ids = corpus.brute_force_connected_components(paragraphs, 2, "0.8")
    assert 10 < len(set(component_ids)) < 55
    assert collect_by_doc_id(
        result, "text", "n_removed_words", "n_removed_paragraphs"
    ) == [
        (
            (text, 0, 0)
            if component_ids[doc_id] == doc_id
            else (f"before {doc_id}\nafter {doc_id}", 120, 1)
        )
        for doc_id, text in enumerate(texts)
    ]


def test_removes_duplicate_passage_at_any_offset_and_keeps_short_matches(spark):
    passage = generate_words(1, 50)
    short_passage = generate_words(2, 49)
    wrapped_passage = "\n".join(
        " ".join(passage[start : start + 10]) for start in range(0, 50, 10)
    )
    contexts = [
        (generate_words(10 + i, 20 * i), generate_words(50 + i, 300)) for i in range(12)
    ]
    contexts.append((generate_words(98, 40_000), generate_words(99, 40_000)))
    texts = [
        " ".join([*before, wrapped_passage, *after, *short_passage])
        for before, after in contexts
    ]
    results = collect_by_doc_id(
        remove_repeated_passages(documents(spark, texts)), "text", "n_removed_words"
    )
    assert results[0] == (texts[0], 0)
    for (before, after), (text, n_removed) in zip(contexts[1:], results[1:]):
        assert (corpus.split_words(text), n_removed) == (
            before + after + short_passage,
            50,
        )


@pytest.mark.parametrize("run_words", [1, 7, 50])
def test_duplicate_runs_match_brute_force(spark, run_words):
    rng = random.Random(run_words)
    word_pool = generate_words(1, 400) + ["ha", "ho"] * 60 + ["la"] * 90

    def concat_random_slices(seed):
        slices = [
            (rng.randrange(len(word_pool)), rng.randrange(130)) for _ in range(seed % 5)
        ]
        return [
            word
            for start, size in slices
            for word in word_pool[start : start + size] + generate_words(seed, size % 3)
        ]

    texts = [concat_random_slices(seed) for seed in range(2, 80)]
    texts += texts[::7]
    seen, expected = set(), set()
    for doc_id, words in enumerate(texts):
        runs = [
            tuple(words[start : start + run_words])
            for start in range(len(words) - run_words + 1)
        ]
        duplicate_starts = [start for start, run in enumerate(runs) if run in seen]
        expected |= {
            (doc_id, start + offset)
            for start in duplicate_starts
            for offset in range(run_words)
        }
        seen.update(runs)

    result = find_duplicate_runs(
        select_keyed_texts(documents(spark, map(" ".join, texts))), run_words
    )
    covered = {
        (row.doc_id, pos)
        for row in result.collect()
        for pos in range(row.start, row.end)
    }
    assert expected and covered == expected


def test_removes_duplicate_passage_from_duplicate_and_null_id_rows(spark):
    passage = generate_words(1, 60)
    contexts = [generate_words(seed, 40) for seed in (2, 3, 4)]
    first, second, third = (
        " ".join(words[:20] + passage + words[20:]) for words in contexts
    )
    docs = corpus.make_documents_with_ids(
        spark, [(None, third), (2, second), (2, second), (1, first)]
    )
    assert Counter(
        remove_repeated_passages(docs).select("doc_id", "text").collect()
    ) == {
        (1, first): 1,
        (2, " ".join(contexts[1])): 2,
        (None, " ".join(contexts[2])): 1,
    }


def test_fully_removes_duplicate_passage_spanning_short_lines(spark):
    lines = [" ".join(generate_words(seed, 7)) for seed in range(12)]
    texts = [
        "\n".join(lines),
        "\n".join(["own start", *lines[2:10], "own end"]),
        "\n".join(lines),
    ]
    results = collect_by_doc_id(
        remove_repeated_passages(documents(spark, texts)), "text", "n_removed_words"
    )
    assert results == [(texts[0], 0), ("own start\nown end", 56), ("", 84)]


def test_preserves_edge_case_texts_and_repeats_within_same_doc_id(spark):
    paragraph = " ".join(generate_words(3, 60))
    repeated_text = f"{paragraph}\n{paragraph}"
    unchanged_rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (50, repeated_text),
        (50, repeated_text),
    ]
    docs = corpus.add_conflicting_columns(
        corpus.make_documents_with_ids(
            spark, [*unchanged_rows, (None, paragraph.upper())]
        )
    )
    result = remove_repeated_passages(docs).checkpoint()
    assert (
        collect_by_doc_id(result.dropna(subset="doc_id"), "doc_id", "text")
        == unchanged_rows
    )
    assert result.filter("doc_id IS NULL").select(
        "text", "n_removed_words"
    ).collect() == [("", 60)]
    corpus.assert_conflicting_columns_preserved(result, "n_removed_words")
