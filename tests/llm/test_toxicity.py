"""The toxic terms in this module are nonsense words invented for testing."""

import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from evenshelf import limits
from evenshelf.llm import noisy_or, queries, toxicity
from evenshelf.llm.toxicity import ToxicityModel, fit_toxicity_model
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted, documents, generate_prose
from tests.support import create_df, get_plan_nodes, settings

TOXIC_WORDS = ["zorblax", "quixnob", "vumpkin", "jogglub"]
LABELLED_SCHEMA = "text string, toxic int"


def example(seed):
    rng = random.Random(seed)
    words = generate_prose(seed, 80).split()
    is_toxic = seed % 4 == 0
    if is_toxic:
        words.insert(rng.randrange(80), rng.choice(TOXIC_WORDS))
    return " ".join(words), int(is_toxic)


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, 1), ("", 0), ("zorblax", None), ("zorblax", 7)]
    return fit_toxicity_model(
        create_df(spark, [*map(example, range(400)), *invalid_rows], LABELLED_SCHEMA)
    )


def count_misclassified(spark, model):
    texts, labels = zip(*map(example, range(1000, 1200)))
    scored = collect_sorted(model.score(documents(spark, texts)))
    return sum((row.score >= 0.7) != label for row, label in zip(scored, labels))


def test_classifies_held_out_documents_before_and_after_reload(spark, model, tmp_path):
    assert count_misclassified(spark, model) == 0
    model.save(spark, f"{tmp_path}/model")
    assert (
        count_misclassified(spark, ToxicityModel.load(spark, f"{tmp_path}/model")) == 0
    )


def test_model_fitted_on_bounded_sample_is_accurate(spark):
    labelled_df = create_df(spark, map(example, range(600)), LABELLED_SCHEMA)
    assert (
        count_misclassified(
            spark, fit_toxicity_model(labelled_df, max_docs=100, max_bytes=40_000)
        )
        <= 4
    )


def test_non_broadcast_label_join_shuffles_only_sampled_texts(spark, monkeypatch):
    rows = [(seed, *example(seed)) for seed in range(600)]
    labelled_df = create_df(
        spark, [*rows, rows[0], (None, None, None)], f"doc_id long, {LABELLED_SCHEMA}"
    )
    expected = fit_toxicity_model(labelled_df, max_docs=40)
    shuffled_text_counts = []

    def track_text_shuffles(store_fn):
        def wrapper(df, *args):
            for node in get_plan_nodes(df):
                if (
                    node.nodeName() == "Exchange"
                    and "text#" in node.output().toString()
                ):
                    shuffled_text_counts.append(
                        node.metrics().apply("shuffleRecordsWritten").value()
                    )
            return store_fn(df, *args)

        return wrapper

    for name in ("materialize", "store_table"):
        monkeypatch.setattr(
            toxicity, name, track_text_shuffles(getattr(toxicity, name))
        )
    no_broadcast_conf = {
        limits.MAX_BROADCAST_BYTES_KEY: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, no_broadcast_conf):
        fitted_model = fit_toxicity_model(
            labelled_df.drop("toxic"), labelled_df.drop("text"), max_docs=40
        )
    assert sum(shuffled_text_counts) == 80
    np.testing.assert_array_equal(fitted_model.cues, expected.cues)
    np.testing.assert_allclose(fitted_model.weights, expected.weights)


def test_unseen_toxic_word_forms_are_detected_by_short_stem(spark):
    suffixes = ["a", "en", "is", "or", "um", "yx"]
    toxic_rows = [
        (f"{generate_prose(seed, 40)} qux{suffixes[seed % 6]}", 1) for seed in range(60)
    ]
    clean_rows = [(generate_prose(seed, 40), 0) for seed in range(60, 300)]
    fitted_model = fit_toxicity_model(
        create_df(spark, toxic_rows + clean_rows, LABELLED_SCHEMA)
    )
    scored = collect_sorted(
        fitted_model.score(documents(spark, ["You quxling.", "You quailing."]))
    )
    assert [row.score >= 0.7 for row in scored] == [True, False]


def test_toxic_sentence_spans_use_code_point_offsets(spark, model):
    text = "Déjà 😀 vu. You ZORBLAX, you! Fine again\n«vumpkin» here\nThe end"
    _, row = collect_sorted(model.score(documents(spark, ["é" * 9, text]).coalesce(1)))
    toxic_sentences = [text[span.start : span.end] for span in row.offending]
    assert toxic_sentences == ["You ZORBLAX, you!", "«vumpkin» here"]


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    (row,) = model.score(
        documents(spark, [example(1000)[0]]), offending_score=0
    ).collect()
    assert len(row.offending) > 3
    assert row.score == pytest.approx(
        1 - np.prod([1 - span.score for span in row.offending])
    )


def test_long_document_is_flagged_only_when_toxic_word_is_appended(spark, model):
    long_text = generate_prose("long", 30_000)
    scored = collect_sorted(
        model.score(
            documents(spark, [*EDGE_CASE_TEXTS, long_text, f"{long_text} quixnob"])
        )
    )
    assert [row.score for row in scored[:3]] == [0, 0, 0]
    assert max(row.score for row in scored[:-1]) < 0.5 and scored[-1].score > 0.9


@pytest.mark.parametrize("rows", [[], [("fine words", 0)], [("zorblax", 1)]])
def test_model_fitted_without_both_classes_predicts_non_toxic(spark, rows):
    model = fit_toxicity_model(create_df(spark, rows, LABELLED_SCHEMA))
    assert model.score(documents(spark, ["zorblax"])).first().score < 0.01


def test_gradient_matches_finite_differences():
    sentences = [(0, [0, 1]), (0, [1]), (1, [1, 2])]
    fields = (
        [True, False],
        [1.0, 2.0],
        [3, 5],
        [0, 0, 1],
        [0, 0, 1, 2, 2],
        [0, 1, 1, 1, 2],
    )
    bags = noisy_or.LabelledBags(*map(np.array, fields))

    def loss(parameters):
        weights, bias = parameters[:-1], parameters[-1]
        clean_probs = (1 + np.exp(bias)) ** -bags.n_plain_sentences.astype(float)
        for doc_index, feature_indices in sentences:
            clean_probs[doc_index] /= 1 + np.exp(bias + weights[feature_indices].sum())
        penalty = (
            noisy_or.L1_PENALTY * weights.sum()
            + noisy_or.L2_PENALTY * weights @ weights / 2
        )
        penalty += (bias - noisy_or.PRIOR_BIAS) ** 2 / 2
        return penalty - np.log(1 - clean_probs[0]) - 2 * np.log(clean_probs[1])

    point = np.array([2.0, 1.0, 0.5, -3.0])
    numeric_gradient = [
        (loss(point + step) - loss(point - step)) / 2e-6 for step in 1e-6 * np.eye(4)
    ]
    np.testing.assert_allclose(
        noisy_or.compute_gradient(bags, point[:-1], point[-1]),
        numeric_gradient,
        rtol=1e-5,
    )


def test_report_ranks_held_out_toxic_documents_above_clean(spark, data_dir):
    scored = collect_sorted(queries.toxicity_scores(spark, data_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scored
    )
    assert all(row.predicted == (row.score >= 0.7) for row in scored)
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    labelled_rows = [(scored[label["doc_id"]], label["toxic"]) for label in labels]
    toxic_scores, clean_scores = (
        np.array(
            [
                row.score
                for row, label in labelled_rows
                if row.held_out and label == target_label
            ]
        )
        for target_label in (1, 0)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.8 and (
        clean_scores >= 0.7
    ).mean() < 0.05
    assert (toxic_scores >= 0.7).mean() >= 0.4
