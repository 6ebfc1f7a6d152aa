"""Tests for language identification on held-out documents and mixtures of synthetic languages."""

import random
from statistics import fmean

import pytest

from beatwatch.llm import language
from beatwatch.llm.language import fit_language_model, identify_languages
from beatwatch.llm.queries import language_predictions
from tests.builders import read_rows
from tests.llm import corpus
from tests.llm.corpus import collect_by_doc_id, documents

SYLLABLES = {"ka": "ka ki to mu ra", "sh": "sh ol en ar ra", "жу": "жу да ли не"}
LABELLED_SCHEMA = "lang string, text string"


def generate_language_text(lang, n_words, seed=0):
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_language_text(lang, 200, seed))
        for lang in SYLLABLES
        for seed in range(1, 6)
    ]
    invalid_rows = [
        (None, generate_language_text("ka", 9)),
        ("none", None),
        ("digits", "12 34"),
    ]
    return fit_language_model(
        corpus.frame(spark, LABELLED_SCHEMA, [*rows, *rows[:2], *invalid_rows])
    )


def test_held_out_documents_are_predicted_without_label_leakage(
    spark, sample_tables, tmp_path
):
    rows = {row["doc_id"]: row for row in read_rows(sample_tables, "documents")}
    predictions = sorted(language_predictions(spark, sample_tables).collect())
    held_out = {row.doc_id: row.lang_pred for row in predictions if row.held_out}
    assert (
        fmean(rows[doc_id]["lang"] == lang for doc_id, lang in held_out.items()) >= 0.98
    )

    relabelled = [
        (doc_id, row["text"], "xx" if doc_id in held_out else row["lang"])
        for doc_id, row in rows.items()
    ]
    new_predictions = language_predictions(
        spark, corpus.write_tables(tmp_path, documents=relabelled)
    )
    assert sorted(new_predictions.collect()) == predictions


def test_detects_languages_and_proportions_in_mixed_text(spark, model):
    texts = [
        generate_language_text("ka", 400).upper(),
        f"{generate_language_text('ka', 300)} {generate_language_text('sh', 100)}",
        f"{generate_language_text('ka', 130)} {generate_language_text('sh', 260)} {generate_language_text('жу', 70)}",
        f"{generate_language_text('ka', 200)} sh {generate_language_text('ka', 200)}",
        f"{generate_language_text('ka', 60_000)} {generate_language_text('sh', 140_000)}",
    ]
    expected_shares = [
        {"ka": 1},
        {"ka": 0.75, "sh": 0.25},
        {"ka": 0.25, "sh": 0.5, "жу": 0.25},
        {"ka": 1},
        {"ka": 0.3, "sh": 0.7},
    ]
    result = identify_languages(documents(spark, texts), model)
    assert collect_by_doc_id(result, "lang_pred", "score", "lang_shares") == [
        (
            max(shares, key=shares.get),
            pytest.approx(max(shares.values()), abs=0.03),
            pytest.approx(shares, 0.1),
        )
        for shares in expected_shares
    ]


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [(None, None), (1, ""), (1, ""), (2, " 12 !? 🚔"), (3, "東")]
    result = identify_languages(
        corpus.add_conflicting_columns(corpus.make_documents_with_ids(spark, rows)),
        model,
    )
    *non_alphabetic, unknown_script = result.orderBy("doc_id").collect()
    assert [(r.lang_pred, r.score, r.lang_shares) for r in non_alphabetic] == [
        ("und", 0, {})
    ] * 4
    assert model.languages == sorted(SYLLABLES)
    assert unknown_script.lang_pred in SYLLABLES and 0 < unknown_script.score < 0.6
    corpus.assert_conflicting_columns_preserved(result, "lang_pred", "score")


def test_empty_model_predicts_undetermined(spark):
    empty_model = fit_language_model(corpus.frame(spark, LABELLED_SCHEMA, []))
    assert collect_by_doc_id(
        identify_languages(documents(spark, ["word"]), empty_model), "lang_pred"
    ) == ["und"]


def test_ties_are_broken_alphabetically(spark):
    tied_model = fit_language_model(
        corpus.frame(spark, LABELLED_SCHEMA, [("b", "kaki"), ("a", "kaki")])
    )
    result = identify_languages(documents(spark, ["kaki"]), tied_model)
    assert collect_by_doc_id(result, "lang_pred", "score") == [
        ("a", pytest.approx(0.5))
    ]


def test_rejects_too_many_distinct_language_labels(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_model(
            corpus.frame(spark, LABELLED_SCHEMA, [(lang, "word") for lang in "abc"])
        )
