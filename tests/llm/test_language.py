"""Tests for language identification, evaluated on held-out texts."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marginbook.llm import language, ngram_filters
from marginbook.llm.ngram_filters import LanguageFilters, count_ngrams, hashes_to_slots
from tests.building import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    with_clashing_columns,
)

LANGUAGES = ("en", "de", "ru")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(seed, 60, lang), lang)
        for lang in LANGUAGES
        for seed in range(40)
    ]
    mixed_language_rows = [
        (f"{generate_text(0, 600, 'de')} {generate_text(0, 5, 'en')}", "de")
    ]
    invalid_rows = [(None, "xx"), ("123", "xx"), ("世界", None)]
    rows += rows[:5] + mixed_language_rows + invalid_rows
    train_df = spark.createDataFrame(rows, "text string, lang string")
    return language.train(with_clashing_columns(train_df), texts_per_language=30)


def filter_of(text, n_slots=2**16):
    bits = np.zeros(n_slots, bool)
    bits[
        hashes_to_slots(count_ngrams(pa.array([text]))["ngram"].to_numpy(), n_slots)
    ] = True
    return bits


def make_language_filters(filters):
    return LanguageFilters(
        filters, np.packbits(list(filters.values()), axis=1, bitorder="little")
    )


def test_detects_language_of_short_unseen_texts(spark, model):
    texts = [
        generate_text(f"unseen {seed}", 3, lang)
        for lang in LANGUAGES
        for seed in range(50)
    ]
    predictions_df = language.detect_language(documents(spark, enumerate(texts)), model)
    assert sorted(model.languages) == sorted(LANGUAGES)
    assert collect_sorted_rows(predictions_df, "doc_id", "lang_pred") == [
        (n, LANGUAGES[n // 50]) for n in range(150)
    ]


def exact_ngrams(words):
    ngrams = Counter()
    for word in (f" {word} " for word in words):
        ngrams.update(
            word[i : i + n] for n in range(1, 6) for i in range(len(word) - n + 1)
        )
    del ngrams[" "]
    return ngrams


def test_scores_match_exact_ngram_sets(spark):
    corpus = {lang: generate_text(0, 150, lang) for lang in LANGUAGES}
    train_df = spark.createDataFrame(
        list(corpus.items()), "lang string, text string"
    ).coalesce(1)
    model = language.train(train_df, min_relative_rate=0)
    vocabs = {lang: set(exact_ngrams(text.split())) for lang, text in corpus.items()}

    segments = (
        [generate_text(n, n * (i + 3) % 11, LANGUAGES[i]) for i in range(3)]
        for n in range(1, 11)
    )
    texts = list(map(" ".join, segments))
    for text, prediction, score in zip(texts, *model.classify(pa.array(texts))):
        ngrams = exact_ngrams(text.split())
        hit_rates = {
            lang: sum(ngrams[key] for key in vocabs[lang]) / ngrams.total()
            for lang in vocabs
        }
        assert prediction.as_py() == max(hit_rates, key=hit_rates.get)
        assert score == pytest.approx(max(hit_rates.values()), abs=1e-6)


def test_train_learns_all_labels_or_raises_when_over_size_limit(spark):
    rows = [(f"l{i}", chr(0x4E00 + i) * 4) for i in range(220)]
    docs_df = spark.createDataFrame(rows, "lang string, text string").coalesce(1)
    predictions_df = language.detect_language(docs_df, language.train(docs_df))
    assert predictions_df.where("lang_pred = lang AND score > 0.99").count() == 220
    with pytest.raises(
        ValueError, match="room for 4 languages, but there are 220 labels"
    ):
        language.train(docs_df, max_model_bytes=2**20)


def test_returns_prediction_for_every_edge_case_document(spark, model):
    predictions_df = language.detect_language(
        with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS)), model
    )
    rows = collect_sorted_rows(predictions_df, "text", "lang_pred", "score")
    assert len(rows) == len(EDGE_CASE_DOCUMENTS)
    for text, lang, score in rows:
        if any(map(str.isalpha, text or "")):
            assert lang in LANGUAGES
            assert 0 <= score <= 1
        else:
            assert (lang, score) == ("und", 0)


def test_classifies_long_texts_without_truncation(model):
    mostly_german = (
        generate_text(1, 2000) + " " + (generate_text(1, 1000, "de") + " ") * 500
    )
    predictions, _ = model.classify(
        pa.array([mostly_german, "ст" * 1_200_000, "ING THER"])
    )
    assert predictions.to_pylist() == ["de", "ru", "en"]


@pytest.mark.parametrize("at_once", [1, 3, 64])
def test_ngrams_spanning_lookup_batches_are_counted_once(model, monkeypatch, at_once):
    texts = pa.array(
        [
            generate_text("mixed", 30) + " " + generate_text("mixed", 20, "de"),
            "ст" * 90,
            "4 2 !",
            "",
        ]
    )
    expected = list(zip(*model.classify(texts)))
    monkeypatch.setattr(ngram_filters, "_LOOKED_UP_AT_ONCE", at_once)
    assert list(zip(*model.classify(texts))) == expected


def test_filter_drops_unknown_scripts_and_texts_without_letters(spark, model):
    rows = [
        (1, generate_text(1, 9)),
        (1, generate_text(1, 9)),
        (2, "こんにちは 世界"),
        (3, None),
        (4, "42"),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    filtered_df = language.filter_by_language(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert filtered_df.collect() == docs_df.where("doc_id = 1").collect()


def test_saturated_filter_false_positives_do_not_decide_prediction():
    saturated_filter = np.random.default_rng(0).random(2**16) < 0.93
    model = make_language_filters(
        {"noise": saturated_filter, "en": filter_of(generate_text(1, 12))}
    )
    predictions, _ = model.classify(pa.array([generate_text(2, 300)]))
    assert predictions.to_pylist() == ["en"]


def test_bitmasks_support_more_than_eight_languages_and_ties_resolve_to_first():
    words = [letter * 3 for letter in "abcdefghijkk"]
    model = make_language_filters(
        {str(i): filter_of(word) for i, word in enumerate(words)}
    )
    assert model.classify(pa.array(words))[0].to_pylist() == [
        *map(str, range(11)),
        "10",
    ]


@pytest.mark.parametrize("letters", ["abcdefghijkk", ""])
def test_save_and_load_preserve_predictions(spark, folder, letters):
    filters = np.array([filter_of(letter * 3) for letter in letters], bool).reshape(
        -1, 2**16
    )
    labels = [str(i) for i in range(len(letters))]
    original = LanguageFilters(labels, np.packbits(filters, axis=1, bitorder="little"))
    language.save(spark, original, f"{folder}/model")

    models = (original, language.load(spark, f"{folder}/model"))
    texts = pa.array(["aaa b", "kk", "7"])
    before, after = (list(zip(*model.classify(texts))) for model in models)
    assert after == before


@pytest.mark.parametrize("rows", [[], [(1, "some words"), (2, "42")]])
def test_model_without_labels_predicts_und_and_drops_only_texts_without_letters(
    spark, rows
):
    docs_df = documents(spark, rows).withColumn("lang", F.lit(None))
    model = language.train(docs_df)
    assert language.train(docs_df.drop("lang")).languages == model.languages == []
    assert collect_sorted_rows(
        language.detect_language(docs_df, model), "lang_pred", "score"
    ) == [("und", 0)] * len(rows)
    assert (
        collect_sorted_rows(
            language.filter_by_language(docs_df, model), "doc_id", "text"
        )
        == rows[:1]
    )
