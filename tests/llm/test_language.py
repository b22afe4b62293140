"""Tests for language identification: held-out text, many languages, saturated Bloom filters and edge cases."""

from random import Random

import pytest

from gradeworks.llm import language, queries
from gradeworks.llm.language import fit_language_filters, identify_languages
from gradeworks.sources.parquet import load_table
from tests.llm.samples import (
    DOCS_SCHEMA,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support.frames import assert_rows, make_df

DOCS_WITH_LANG_SCHEMA = f"{DOCS_SCHEMA}, lang string"


def make_synthetic_language_corpus(spark, n_languages, seed):
    """Generate 30 documents per synthetic language, using Latin or Cyrillic syllables."""
    random, rows = Random(seed), []
    for lang_idx in range(n_languages):
        lang_random, letters = Random(lang_idx), (
            "abcdefghiklmnoprstu" if lang_idx % 2 else "абвгдежзиклмнопрсту"
        )
        syllables = " ".join(
            "".join(lang_random.choices(letters, k=3)) for _ in range(25)
        )
        rows += [
            (len(rows) + i, prose(random, 80, syllables), f"l{lang_idx:02}")
            for i in range(30)
        ]
    return make_df(spark, rows, DOCS_WITH_LANG_SCHEMA)


def test_accuracy_on_held_out_sample_data(spark, medium_dir):
    result = queries.language_id(spark, medium_dir).join(
        load_table(spark, medium_dir, "documents"), "doc_id"
    )
    assert (
        result.filter("held_out").selectExpr("avg(int(lang = lang_pred))").first()[0]
        >= 0.98
    )


def test_supports_more_than_eight_languages(spark):
    model = fit_language_filters(make_synthetic_language_corpus(spark, 11, seed=0))
    assert len(model.slices) == 2
    assert (
        identify_languages(make_synthetic_language_corpus(spark, 11, seed=1), model)
        .filter("lang <> lang_pred")
        .isEmpty()
    )


def test_corrects_for_false_positives_in_saturated_filter(spark):
    model = fit_language_filters(
        make_synthetic_language_corpus(spark, 3, seed=0), max_bytes=4096
    )
    assert model.slices.nbytes <= 4096 and model.false_positive_rates.min() > 0.4
    result = identify_languages(make_synthetic_language_corpus(spark, 3, seed=1), model)
    assert result.filter("lang <> lang_pred OR score < 0.8").isEmpty()
    unknown_lang_text = prose(Random(0), 3000, " ".join(map(chr, range(0x3B1, 0x3C9))))
    assert (
        identify_languages(documents(spark, [(1, unknown_lang_text)]), model)
        .first()
        .score
        < 0.1
    )


def test_handles_edge_case_rows_and_ties(spark):
    training_rows = [
        (1, "ta ne", "b"),
        (1, "ta ne", "a"),
        (2, None, "c"),
        (3, "so lu", None),
        (None, "123", "d"),
    ]
    model = fit_language_filters(
        with_conflicting_columns(
            make_df(spark, training_rows, DOCS_WITH_LANG_SCHEMA), "gram", "n"
        )
    )
    assert model.languages == ["a", "b"]
    result = identify_languages(
        documents(spark, make_edge_case_rows(), "lang_pred", "score"), model
    )
    expected = [
        (doc_id, "a" if any(map(str.isalpha, text or "")) else "und", True)
        for doc_id, text in make_edge_case_rows()
    ]
    assert_rows(
        result.selectExpr("doc_id", "lang_pred", "score BETWEEN 0 AND 1"), expected
    )


@pytest.mark.parametrize("rows", [[], [(1, "words")]])
def test_language_is_undetermined_without_training_data(spark, rows):
    result = identify_languages(
        documents(spark, rows),
        fit_language_filters(make_df(spark, [], DOCS_WITH_LANG_SCHEMA)),
    )
    assert_rows(result.select("lang_pred", "score"), [("und", 0.0)] * len(rows))


def test_chunking_long_texts_preserves_all_ngrams(spark, monkeypatch):
    random = Random(3)
    rows = [
        (prose(random, 150), "aa"),
        (prose(random, 90, "zu ox wy ta ne"), "bb"),
        ("", "aa"),
        ("x", "bb"),
    ]
    docs = make_df(spark, rows, "text string, lang string")
    model = fit_language_filters(docs)
    expected = identify_languages(docs, model).collect()
    monkeypatch.setattr(language, "_PORTION_NGRAMS", 7)
    assert (fit_language_filters(docs).slices == model.slices).all()
    assert_rows(identify_languages(docs, model), expected)
