"""Test all operators and stages on empty input, nulls, duplicate rows and column name conflicts."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from evenshelf.llm import (
    byte_bpe,
    fingerprints,
    html_text,
    language,
    near_duplicates,
    quality,
    queries,
    secret_scan,
    sequences,
    token_counts,
    toxicity,
)
from evenshelf.llm.vocabularies import resolve_tokenizer_path
from tests.llm.corpus import replace_random_words, generate_prose
from tests.support import create_df, collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
RANKS_PATH = resolve_tokenizer_path(queries.SECRET_SCAN_RANKS_FILE)
TOKENIZER_PATH = resolve_tokenizer_path(queries.PACKING_TOKENIZER_FILE)
CONFLICTING_COLUMNS = (
    """Kept score n_words secrets fingerprint token_ids n_tokens lang_pred length piece
offset component_id digest key draw site row blocks _record_0 _verdict_0 a.b""".split()
)

OPERATORS = {
    "quality": quality.judge_quality,
    "secrets": lambda df: secret_scan.find_secrets(df, RANKS_PATH),
    "fingerprints": lambda df: fingerprints.fit_lexicon(df).fingerprint(df),
    "toxicity": lambda df: toxicity.fit_toxicity_model(df, label="n_chars").score(df),
    "packing": lambda df: sequences.pack_pieces(
        sequences.tokenize_and_split(df, TOKENIZER_PATH, 0)
    ),
    "encoding": lambda df: byte_bpe.round_trip(df, RANKS_PATH),
    "language": lambda df: language.fit_language_model(df).predict(df),
    "duplicates": near_duplicates.group_near_duplicates,
    "counts": lambda df: token_counts.count_tokens(df, TOKENIZER_PATH),
    "pages": lambda df: html_text.extract_main_text(df, url="source", html="text"),
}


def with_conflicting_columns(df):
    return df.select("*", *(lit("clash").alias(name) for name in CONFLICTING_COLUMNS))


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_one_row_per_input_despite_column_conflicts(spark, name):
    empty_df = OPERATORS[name](create_df(spark, [], DOCUMENTS_SCHEMA))
    assert empty_df.collect() == []

    duplicate = (1, generate_prose(0, 60), "en", "http://a.example", 1)
    rows = [
        duplicate,
        duplicate,
        (2, "", "en", "", 0),
        (None, "a b", None, None, 0),
        (None,) * 5,
    ]
    result_df = OPERATORS[name](
        with_conflicting_columns(create_df(spark, rows, DOCUMENTS_SCHEMA))
    )
    assert len(result_df.collect()) == len(rows)
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )
    assert result_df.select(*empty_df.columns).dtypes == empty_df.dtypes
    baseline_df = OPERATORS[name](create_df(spark, rows, DOCUMENTS_SCHEMA))
    assert collect_sorted_rows(result_df, *empty_df.columns) == collect_sorted_rows(
        baseline_df
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_empty_input(spark, stage):
    assert stage(spark, create_df(spark, [], DOCUMENTS_SCHEMA), "").collect() == []


def test_chained_stages_filter_deduplicate_redact_and_pack(spark):
    # The password is a dummy test value.
    texts = {
        1: generate_prose(1, 300),
        2: replace_random_words(generate_prose(1, 300), 0, 2),
        3: f"{generate_prose(3, 90)} password=hunter2hunter2",
        4: generate_prose(4, 20_000),
        5: generate_prose(5, 20),
        6: "12345 " * 60,
        7: "",
        8: None,
        None: generate_prose(9, 90),
    }
    rows = [
        (key, text, None if key == 3 else "en", None, None)
        for key, text in texts.items()
    ]
    docs_df = create_df(spark, [*rows, rows[0]], DOCUMENTS_SCHEMA)
    outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        outputs[name] = collect_sorted_rows(
            stage(spark, with_conflicting_columns(docs_df), "")
        )
        docs_df = create_df(spark, outputs[name], DOCUMENTS_SCHEMA)

    assert {name: [row[0] for row in rows] for name, rows in outputs.items()} == {
        "language_id": [None, 1, 1, 2, 3, 4, 5],
        "quality_rules": [None, 1, 1, 2, 3, 4],
        "near_dedup": [None, 1, 3, 4],
        "secret_scan": [None, 1, 3, 4],
    }
    assert set(outputs["near_dedup"]) <= {
        (key, text, "en", None, None) for key, text in texts.items()
    }
    redacted = f"{generate_prose(3, 90)} password=[SECRET]"
    assert outputs["secret_scan"][2] == (3, redacted, "en", None, len(redacted))
    packed_df = corpus_pipeline.pack_sequences(
        spark, with_conflicting_columns(docs_df), ""
    )
    assert collect_sorted_rows(packed_df.where("piece = 0"), "doc_id") == [
        (None,),
        (1,),
        (3,),
        (4,),
    ]


def test_language_filter_selects_languages_and_handles_missing_labels(spark, caplog):
    rows = [
        (i, generate_prose(i, 80, lang), lang, None, None)
        for i, lang in enumerate(["en", "de"] * 3)
    ]
    docs_df = create_df(spark, [*rows, (9, "123", None, None, None)], DOCUMENTS_SCHEMA)
    german_df = corpus_pipeline.identify_language(spark, docs_df, "", languages=["de"])
    assert collect_sorted_rows(german_df, "doc_id") == [(1,), (3,), (5,)]

    unlabelled_df = docs_df.withColumn("lang", lit(None).cast("string"))
    assert corpus_pipeline.identify_language(spark, unlabelled_df, "").count() == len(
        rows
    )
    assert "no document has a language" in caplog.text
    with pytest.raises(ValueError, match="labelled"):
        corpus_pipeline.identify_language(spark, unlabelled_df, "", languages=["de"])


def test_skips_stop_word_check_for_language_without_stop_word_list(spark):
    text = " ".join(f"слово{i}" for i in range(80))
    rows = [(i, text, lang, None, None) for i, lang in enumerate(["ru", "en", None])]
    filtered_df = corpus_pipeline.filter_quality(
        spark, create_df(spark, rows, DOCUMENTS_SCHEMA), ""
    )
    assert collect_sorted_rows(filtered_df, "lang") == [("ru",)]


def test_pipeline_packs_most_documents_without_duplicates(
    spark, corpus_dir, corpus_texts
):
    packed_df = corpus_pipeline.run(spark, corpus_dir)
    texts = [
        corpus_texts[doc_id]
        for (doc_id,) in collect_sorted_rows(packed_df.where("piece = 0"), "doc_id")
    ]
    assert len(texts) == len(set(texts)) > len(corpus_texts) / 2
