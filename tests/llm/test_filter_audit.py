import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lit, size, when, xxhash64

from evenshelf.llm import filter_audit, queries, queries_sql
from evenshelf.llm.counting_bloom import RepeatSketch
from evenshelf.llm.filter_audit import (
    Filter,
    audit_filter_orders,
    count_masks,
    flag_documents,
)
from tests.llm.corpus import MIXED_TEXTS, generate_prose
from tests.support import (
    assert_tables_equal,
    create_df,
    get_plan_nodes,
    collect_sorted_rows,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
CLASS_PREDICATES = {"good": "quality = 1", "toxic": "toxic = 1"}


def get_failed_filters(doc_id, text, rows):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    same_text_ids = [
        key
        for key, other_text, _ in rows
        if (other_text or "") == text and key is not None
    ]
    failures = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": re.search("[#$%&*|]", text),
        "E": doc_id is not None and min(same_text_ids) < doc_id,
    }
    return {name for name, failed in failures.items() if failed}


def run_filter_permutations(rows, good_ids, toxic_ids):
    """Yield the expected audit rows by applying the filters sequentially in every order."""
    for partition in {lang or "" for *_, lang in rows}:
        docs = [
            (key, get_failed_filters(key, text, rows))
            for key, text, lang in rows
            if (lang or "") == partition
        ]
        steps, shapley = [], Counter()
        for order in permutations("ABCDE"):
            remaining = docs
            for step, name in enumerate(order, 1):
                removed = [key for key, failed in remaining if name in failed]
                remaining = [doc for doc in remaining if name not in doc[1]]
                shapley[name] += len(removed)
                steps.append(
                    (
                        partition,
                        "".join(order),
                        step,
                        len(remaining),
                        len(removed),
                        sum(name in failed for _, failed in docs) - len(removed),
                        sum(failed == {name} for _, failed in docs),
                        sum(key in good_ids for key in removed),
                        sum(key in toxic_ids for key in removed),
                    )
                )
        yield from ((*row, shapley[row[1][row[2] - 1]]) for row in steps)


def test_audit_matches_running_every_filter_order(spark, either_plan):
    texts = [
        *MIXED_TEXTS,
        *(generate_prose(1, n_words) for n_words in (199, 200, 200, 200)),
        generate_prose(2, 250).upper(),
        f"{generate_prose(3, 250)} 5%",
        *["echo " * 300] * 2,
        "a b a b",
        "AAA" + "a" * 97,
        "AAA" + "é" * 96,
    ]
    rows = [
        (50 - key, text, ["en", "de", None, ""][key % 4])
        for key, text in enumerate(texts)
    ]
    rows += [
        rows[7],
        rows[8],
        (None, texts[7], "en"),
        (50, "another text of this id", "fr"),
    ]
    label_rows = [(key, key % 2, key % 3 or None) for key in range(15, 60)]
    labels = create_df(spark, [*label_rows, label_rows[0], (None, 1, 1)], LABELS_SCHEMA)
    colliding_columns = dict.fromkeys(
        ["part", "mask", "digest", "good", "is_suspect", "_block_0"], lit(7)
    )

    flags = flag_documents(
        create_df(spark, rows, DOCUMENTS_SCHEMA)
        .withColumns(colliding_columns)
        .repartition(3)
    )
    counts = count_masks(
        flags,
        labels,
        {name: expr(predicate) for name, predicate in CLASS_PREDICATES.items()},
    )
    good_ids, toxic_ids = (
        {row[0] for row in label_rows if row[index] == 1} for index in (1, 2)
    )
    assert collect_sorted_rows(audit_filter_orders(counts)) == sorted(
        run_filter_permutations(rows, good_ids, toxic_ids)
    )


def test_hash_collisions_are_resolved_by_comparing_full_text(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda text: length(text).cast("long"))
    docs = create_df(
        spark,
        [(3, "ab", ""), (2, "cd", ""), (1, "ef", ""), (4, "cd", "")],
        DOCUMENTS_SCHEMA,
    )
    flags = flag_documents(docs, [Filter("copy")])
    assert collect_sorted_rows(flags.where("mask = 1"), "doc_id") == [(4,)]


def test_sketch_has_few_false_positives_and_no_false_negatives(spark):
    keys = spark.range(0, 20_000, 1, 5).union(spark.range(0, 20_000, 40, 2))
    sketch = RepeatSketch.of(keys, xxhash64("id"), 20_500)
    candidates_df = sketch.mark(keys, xxhash64("id"), "is_suspect").where("is_suspect")
    candidate_keys = {key for (key,) in collect_sorted_rows(candidates_df, "id")}
    assert candidate_keys >= set(range(0, 20_000, 40))
    assert len(candidate_keys) < 500 + 0.01 * 20_000


def test_shuffles_only_duplicate_candidates_and_hot_key_once_per_task(spark):
    text = when(col("id") % 3 == 0, "hot").otherwise(col("id").cast("string"))
    docs = spark.range(0, 9000, 1, 4).select(
        col("id").alias("doc_id"), text.alias("text")
    )
    flags = flag_documents(docs.withColumn("lang", lit("en")), [Filter("copy")])
    shuffle_record_counts = [
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in get_plan_nodes(flags)
        if node.nodeName() == "Exchange" and "text#" in node.output().toString()
    ]
    assert flags.where("mask = 1").count() == 2999
    assert 4 <= sum(shuffle_record_counts) < 100


def test_audit_supports_custom_filters_and_orders_on_unioned_counts(spark):
    filters = [Filter("short", lambda text, words: size(words) < 2), Filter("copy")]
    docs = create_df(
        spark, [(1, "a", "en"), (2, "a", "en"), (3, "a b", "en")], DOCUMENTS_SCHEMA
    )
    counts = count_masks(flag_documents(docs, filters))
    assert collect_sorted_rows(
        audit_filter_orders(counts.union(counts), filters, [("copy", "short")], ">")
    ) == [
        ("en", "copy>short", 1, 4, 2, 0, 0, 2),
        ("en", "copy>short", 2, 2, 2, 2, 2, 6),
    ]


def test_empty_input_produces_empty_audit(spark):
    assert (
        audit_filter_orders(
            count_masks(flag_documents(create_df(spark, [], DOCUMENTS_SCHEMA)))
        ).collect()
        == []
    )


@pytest.mark.parametrize("names", ["", "AA", "x" * filter_audit.MAX_FILTERS + "y"])
def test_rejects_invalid_filter_lists(spark, names):
    with pytest.raises(ValueError, match="different names"):
        flag_documents(
            create_df(spark, [], DOCUMENTS_SCHEMA), [Filter(name) for name in names]
        )


def test_report_matches_reference_sql(spark, corpus_dir, stated):
    report = queries.filter_interactions(spark, corpus_dir).toArrow()
    assert_tables_equal(report, stated(queries_sql.FILTER_INTERACTIONS))
