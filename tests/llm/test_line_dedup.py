"""Tests for sliding-window line deduplication on synthetic documents."""

import random

import pytest

from beatwatch.llm import findings
from beatwatch.llm.line_dedup import remove_repeated_lines
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, documents


def reference_line_dedup(texts, window_size):
    seen, results = set(), []
    for text in texts:
        lines, removed = (text or "").split("\n"), set()
        non_blank_indices = [i for i, line in enumerate(lines) if line.encode().strip()]
        for start in range(len(non_blank_indices) - window_size + 1):
            window_indices = non_blank_indices[start : start + window_size]
            window = tuple(lines[i].encode().strip() for i in window_indices)
            if window in seen:
                removed.update(range(window_indices[0], window_indices[-1] + 1))
            seen.add(window)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results.append((text and deduped_text, len(removed)))
    return results


@pytest.mark.parametrize(("size", "broadcast_limit"), [(3, 2**20), (3, 0), (1, 2**20)])
def test_matches_single_pass_reference(spark, monkeypatch, size, broadcast_limit):
    monkeypatch.setattr(findings, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    rng = random.Random(2)
    lines = [*"abcdefgh", " a", "b\r", "A", "", " "]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(15))) for _ in range(120)]
    texts += [*EDGE_CASE_TEXTS, "\n".join(map(str, rng.choices(range(40), k=50_000)))]
    result = remove_repeated_lines(documents(spark, texts), size)
    assert collect_by_doc_id(result, "text", "n_removed_lines") == reference_line_dedup(
        texts, size
    )


def test_merges_overlapping_windows_and_keeps_two_line_matches(spark):
    texts = ["a\nb\nc\nd", "x\na\nb\n\nc\nd\ny", "a\nb\nz", "b\nc\nd"]
    assert collect_by_doc_id(
        remove_repeated_lines(documents(spark, texts)), "text", "removed_lines"
    ) == [
        ("a\nb\nc\nd", []),
        ("x\ny", [(1, 6)]),
        ("a\nb\nz", []),
        ("", [(0, 3)]),
    ]


def test_duplicate_rows_get_same_result_and_null_id_sorts_first(spark):
    rows = [(None, "a\nb\nc"), *[(1, "a\nb\nc\nd")] * 2, *[(2, "x\ny\nz")] * 2]
    result = remove_repeated_lines(
        corpus.add_conflicting_columns(corpus.make_documents_with_ids(spark, rows))
    )
    texts = sorted(row.text for row in result.collect())
    assert texts == ["a\nb\nc", "d", "d", "x\ny\nz", "x\ny\nz"]
    corpus.assert_conflicting_columns_preserved(
        result, "removed_lines", "n_removed_lines"
    )
