import math
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from evenshelf.llm import language, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted,
    documents,
    generate_prose,
)
from tests.support import create_df

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_prose(seed, 100, lang), lang)
        for seed in range(10)
        for lang in SYLLABLES
    ]
    return language.fit_language_model(
        create_df(spark, [*rows, (None, "en"), ("xyz", None)], LABELLED_SCHEMA)
    )


def reference_ngrams(text):
    padded = "   " + re.sub("[^a-z\x80-\U0010ffff]", " ", text.lower()) + "   "
    ngrams = (
        padded[start : start + order]
        for start in range(len(padded) - 3)
        for order in (1, 2, 3, 4)
    )
    return [ngram for ngram in ngrams if ngram.strip()]


def test_predicts_language_of_held_out_texts(spark, model):
    expected = [lang for lang in SYLLABLES for _ in range(20)]
    texts = [generate_prose(100 + seed, 8, lang) for seed, lang in enumerate(expected)]
    assert [
        row.lang_pred for row in collect_sorted(model.predict(documents(spark, texts)))
    ] == expected


def test_save_load_round_trip_preserves_predictions(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model")
    reloaded = language.LanguageModel.load(spark, f"{tmp_path}/model")
    docs = documents(spark, EDGE_CASE_TEXTS)
    assert collect_sorted(reloaded.predict(docs)) == collect_sorted(model.predict(docs))


def test_posterior_matches_reference_naive_bayes(spark):
    training_rows = [
        ("The cat, the hat", "en"),
        ("a thin thing", "en"),
        ("Der Hut über dem", "de"),
    ]
    counts = {"de": Counter(), "en": Counter()}
    for text, lang in training_rows:
        counts[lang].update(reference_ngrams(text))
    vocabulary = counts["de"] | counts["en"]
    joint = {"de": 1 / 3, "en": 2 / 3}
    ngrams = [ngram for ngram in reference_ngrams("the Hut") if ngram in vocabulary]
    for lang, ngram_counts in counts.items():
        smoothed_total = ngram_counts.total() + language.SMOOTHING * len(vocabulary)
        likelihoods = [
            (ngram_counts[ngram] + language.SMOOTHING) / smoothed_total
            for ngram in ngrams
        ]
        joint[lang] *= math.prod(likelihoods) ** (1 / language.MAX_NGRAM_ORDER)

    fitted_model = language.fit_language_model(
        create_df(spark, training_rows, LABELLED_SCHEMA)
    )
    row = fitted_model.predict(documents(spark, ["the Hut"])).first()
    assert row.lang_pred == max(joint, key=joint.get)
    assert row.score == pytest.approx(
        max(joint.values()) / sum(joint.values()), rel=1e-4
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    for row in model.predict(documents(spark, EDGE_CASE_TEXTS)).collect():
        has_letter = any(character.isalpha() for character in row.text or "")
        assert row.lang_pred in (SYLLABLES if has_letter else ["und"])
        assert 1 / 3 <= row.score <= 1 if has_letter else row.score == 0


def test_prediction_uses_full_text(spark, model):
    text = generate_prose(0, 5_000, "fr") + " " + generate_prose(0, 40_000, "de")
    assert model.predict(documents(spark, [text])).first().lang_pred == "de"


def test_filters_out_non_alphabetic_and_unknown_language_texts(spark, model):
    docs = documents(spark, [generate_prose(0, 30), None, "12345", "ภาษา"])
    assert collect_sorted(model.keep_identified(docs)) == [(0, generate_prose(0, 30))]


def test_breaks_ties_alphabetically_by_language(spark):
    tied_model = language.fit_language_model(
        create_df(spark, [("same", "nn"), ("same", "nb")], LABELLED_SCHEMA)
    )
    assert tied_model.predict(documents(spark, ["same"])).first()[2:] == ("nb", 0.5)


def test_model_fitted_without_labels_predicts_undetermined(spark):
    empty_model = language.fit_language_model(
        create_df(spark, [("text", None)], LABELLED_SCHEMA)
    )
    assert empty_model.predict(documents(spark, ["text"])).first()[2:] == ("und", 0)


def test_report_is_accurate_on_held_out_documents(spark, corpus_dir):
    labels = (
        pq.read_table(f"{corpus_dir}/documents.parquet")
        .sort_by("doc_id")["lang"]
        .to_pylist()
    )
    rows = collect_sorted(queries.language_predictions(spark, corpus_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    is_correct = [
        row.lang_pred == label
        for row, label in zip(rows, labels, strict=True)
        if row.held_out
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)
