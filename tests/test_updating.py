import random

import pytest
from pyspark.sql import functions as F

from evenshelf.functions.text import STOP_WORDS
from evenshelf.plans import searching, updating
from evenshelf.plans.indexing import index_texts
from evenshelf.plans.updating import TextStore, compact_index, refresh_index
from evenshelf.sources.index_store import IndexNotFoundError, SavedIndex
from evenshelf.sources.versioned import TableSpec, VersionedTables
from tests import plain
from tests.support import at, create_df, count_scanned_rows, collect_sorted_rows

ENTRIES = {1: ("a", "cat"), 2: ("a", "dog cat"), 3: ("b", "fish"), 4: ("quiet", "bird")}


def put(change_id, entry_id, hour, shelf, body):
    return change_id, entry_id, at(hour), "put", shelf, 0, 0, None, body


def delete(change_id, entry_id, hour):
    return change_id, entry_id, at(hour), "delete", None, None, None, None, None


INITIAL_CHANGES = [
    delete(1, 1, 5),
    put(2, 3, 1, "a", "fish cat"),
    put(3, 9, 1, None, "no shelf"),
]
LATE_CHANGES = [
    put(4, 1, 4, "a", "too old to revive"),
    put(5, 7, 1, "b", "eel"),
    put(6, 3, 2, "c", None),
]
FINAL_ENTRIES = {
    2: ("a", "dog cat"),
    3: ("c", None),
    4: ("quiet", "bird"),
    7: ("b", "eel"),
}


@pytest.fixture
def texts(spark):
    rows = [
        (key, shelf, 0, 0, "t", body, at(99)) for key, (shelf, body) in ENTRIES.items()
    ]
    return create_df(spark, rows, "shelf_texts")


def test_read_merges_versions_since_last_snapshot(spark, tmp_path):
    table_specs = {
        "sums": TableSpec(
            "key string, n long",
            lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
        ),
        "log": TableSpec("key string"),
    }
    tables = VersionedTables(spark, str(tmp_path), table_specs, snapshot_every=2)
    assert tables.read("sums").isEmpty()
    df = create_df(spark, [("k", 1)], "key string, n int")
    for version in range(6):
        tables.commit(version, log=df, **({} if version == 2 else {"sums": df}))
    assert collect_sorted_rows(tables.read_unfolded("sums")) == [
        ("k", 1, 5),
        ("k", 4, 4),
    ]
    assert collect_sorted_rows(tables.read("sums")) == [("k", 5)]
    assert tables.read("log").count() == 6
    with pytest.raises(ValueError, match="already committed"):
        tables.commit(3, log=df)


def test_merge_is_idempotent_regardless_of_batching(spark, texts, tmp_path):
    store = TextStore(spark, str(tmp_path))
    store.create(texts)
    assert store.merge(create_df(spark, INITIAL_CHANGES * 2, "text_changes"))
    assert store.merge(create_df(spark, LATE_CHANGES, "text_changes"))
    assert not store.merge(
        create_df(spark, INITIAL_CHANGES + LATE_CHANGES, "text_changes")
    )
    assert list(store.tables.versions()) == [0, 1, 2]

    origins = {2: "kept", 3: "updated", 4: "kept", 7: "inserted"}
    assert collect_sorted_rows(
        store.read(), "entry_id", "shelf_url", "body", "origin"
    ) == [(key, *entry, origins[key]) for key, entry in FINAL_ENTRIES.items()]
    assert collect_sorted_rows(
        store.tables.read("quarantine"), "change_id", "reason"
    ) == [(3, "put without a shelf")]


def test_refresh_recomputes_only_changed_shelves(spark, texts, tmp_path):
    index = index_texts(texts, STOP_WORDS, str(tmp_path))
    assert refresh_index(index, create_df(spark, INITIAL_CHANGES, "text_changes"))
    assert collect_sorted_rows(
        index.weights().select("shelf_url", "version").distinct()
    ) == [("a", 1), ("quiet", 0)]
    assert refresh_index(index, create_df(spark, LATE_CHANGES, "text_changes"))
    assert not refresh_index(
        index, create_df(spark, INITIAL_CHANGES + LATE_CHANGES, "text_changes")
    )

    assert collect_sorted_rows(index.documents(), "entry_id") == [
        (key,) for key in FINAL_ENTRIES
    ]
    assert collect_sorted_rows(
        index.weights(), "entry_id", "term", "weight", "version"
    ) == sorted(
        (key, term, pytest.approx(weight), 0 if shelf == "quiet" else 2)
        for key, (shelf, body) in FINAL_ENTRIES.items()
        for term, weight in plain.tf_idf({key: body})[key].items()
    )


def test_incremental_refresh_matches_full_rebuild(spark, texts, tmp_path):
    index = index_texts(texts, ["cat"], f"{tmp_path}/refreshed")
    late_put = put(7, 8, 1, "a", "the cat")
    refresh_index(
        index,
        create_df(spark, [*INITIAL_CHANGES, *LATE_CHANGES, late_put], "text_changes"),
    )
    entries = FINAL_ENTRIES | {8: ("a", "the cat")}
    rows = [
        (key, shelf, 0, 0, None, body, at(0)) for key, (shelf, body) in entries.items()
    ]
    index_texts(create_df(spark, rows, "shelf_texts"), ["cat"], f"{tmp_path}/fresh")

    for search_fn in (searching.score_books, searching.best_books_by_shelf):
        refreshed_rows, rebuilt_rows = (
            collect_sorted_rows(
                search_fn(spark, f"{tmp_path}/{name}", "eel bird").drop("title")
            )
            for name in ("refreshed", "fresh")
        )
        assert refreshed_rows == rebuilt_rows and len(rebuilt_rows) >= 4
    assert collect_sorted_rows(index.weights().where("entry_id = 8"), "term") == [
        ("the",)
    ]
    assert collect_sorted_rows(index.shelves(), "shelf_url") == [
        ("a",),
        ("b",),
        ("c",),
        ("quiet",),
    ]


def test_search_uses_saved_stop_words(spark, tmp_path):
    rows = [
        (key, "s", 0, 0, None, body, at(0)) for key, body in enumerate(["it", "x", "y"])
    ]
    index_texts(create_df(spark, rows, "shelf_texts"), ["other"], str(tmp_path))
    scores = searching.score_books(spark, str(tmp_path), "it")
    assert collect_sorted_rows(scores.where("score > 0"), "entry_id") == [(0,)]


def test_missing_index_raises_index_not_found(spark, texts, tmp_path):
    TextStore(spark, f"{tmp_path}/texts").create(texts)
    SavedIndex(spark, f"{tmp_path}/hollow").create(STOP_WORDS)
    for name in ("absent", "texts", "hollow"):
        with pytest.raises(IndexNotFoundError):
            searching.score_books(spark, f"{tmp_path}/{name}", "cat")
    with pytest.raises(IndexNotFoundError):
        refresh_index(
            SavedIndex(spark, f"{tmp_path}/texts"), create_df(spark, [], "text_changes")
        )


def expected_shelf_weights(entries):
    shelf_texts = {shelf: "" for shelf, _ in entries.values()}
    for shelf, body in entries.values():
        shelf_texts[shelf] += f" {body or ''}"
    return sorted(
        (shelf, term, pytest.approx(weight), rank)
        for shelf, weights in plain.tf_idf(shelf_texts).items()
        for rank, (term, weight) in enumerate(weights.items(), 1)
    )


def create_texts_df(spark, entries):
    rows = [
        (key, shelf, 0, 0, None, body, at(0)) for key, (shelf, body) in entries.items()
    ]
    return create_df(spark, rows, "shelf_texts")


def test_full_index_stays_correct_after_random_changes_and_compaction(
    spark, tmp_path, either_plan
):
    rng = random.Random(3)

    def generate_entry():
        shelf = rng.choice("abcdefg")
        return shelf, " ".join(rng.choices("stuvwxyz", k=rng.randrange(3))) or None

    entries = {key: generate_entry() for key in range(9)}
    index = index_texts(
        create_texts_df(spark, entries), STOP_WORDS, f"{tmp_path}/first", full=True
    )
    for hour in range(2):
        changes = []
        for key in rng.sample(range(12), 6):
            entries[key] = generate_entry()
            changes.append(put(hour * 100 + key, key, hour, *entries[key]))
            if rng.random() < 0.5:
                del entries[key]
                changes.append(delete(hour * 100 + 50 + key, key, hour))
        assert refresh_index(index, create_df(spark, changes, "text_changes"))
        assert collect_sorted_rows(index.shelf_weights()) == expected_shelf_weights(
            entries
        )
        index = compact_index(index, f"{tmp_path}/{hour}")
        assert not refresh_index(index, create_df(spark, changes, "text_changes"))

    rebuilt_index = index_texts(
        create_texts_df(spark, entries), STOP_WORDS, f"{tmp_path}/fresh", full=True
    )
    assert collect_sorted_rows(index.shelf_frequencies()) == collect_sorted_rows(
        rebuilt_index.shelf_frequencies()
    )
    for path in (f"{tmp_path}/0", index.folder):
        actual = collect_sorted_rows(searching.best_shelves(spark, path, "x y y"))
        assert actual == collect_sorted_rows(
            searching.best_shelves(spark, rebuilt_index.folder, "x y y")
        )


def test_refresh_can_restore_pruned_term_in_unchanged_shelf(spark, tmp_path):
    long_text = " ".join(f"w{i}" for i in range(501))
    entries = {
        1: ("quiet", long_text),
        2: ("busy", "w0"),
        3: ("other", "cat"),
        4: ("gone", None),
    }
    index = index_texts(
        create_texts_df(spark, entries), STOP_WORDS, str(tmp_path), full=True
    )
    assert index.shelf_weights().where("shelf_url = 'quiet' AND term = 'w0'").isEmpty()

    snapshot = index.as_of_now()
    changes = [put(1, 2, 1, "busy", "cat"), delete(2, 4, 1)]
    refresh_index(index, create_df(spark, changes, "text_changes"))
    current_entries = {1: entries[1], 2: ("busy", "cat"), 3: entries[3]}
    assert collect_sorted_rows(index.shelf_weights()) == expected_shelf_weights(
        current_entries
    )
    assert (
        index.shelf_weights().where("shelf_url = 'quiet' AND term = 'w0'").count() == 1
    )
    frequency_deltas = index.tables.read_unfolded("shelf_frequencies").where(
        "version = 1"
    )
    assert collect_sorted_rows(frequency_deltas, "term", "df") == [
        ("cat", 1),
        ("w0", -1),
    ]
    assert collect_sorted_rows(snapshot.shelf_weights()) == expected_shelf_weights(
        entries
    )


def test_refreshing_one_shelf_scans_few_documents(
    spark, tmp_path, either_plan, monkeypatch
):
    entries = {key: (f"s{key % 400}", f"w{key}") for key in range(800)}
    index = index_texts(create_texts_df(spark, entries), STOP_WORDS, str(tmp_path))
    scanned_row_counts = []
    original_stored_bags = updating.stored_bags

    def stored_bags_spy(term_counts):
        scanned_row_counts.append(count_scanned_rows(term_counts, "counts"))
        return original_stored_bags(term_counts)

    monkeypatch.setattr(updating, "stored_bags", stored_bags_spy)
    for change in (delete(1, 7, 1), put(2, 900, 1, "s7", "new")):
        refresh_index(index, create_df(spark, [change], "text_changes"))
    assert 2 <= scanned_row_counts[0] < 800 / 10 and scanned_row_counts[1] == 1
    assert collect_sorted_rows(
        index.documents().where("shelf_url = 's7'"), "entry_id"
    ) == [(407,), (900,)]


def test_compaction_drops_stale_rows_and_leaves_source_unchanged(
    spark, texts, tmp_path
):
    source_index = index_texts(texts, ["dog"], f"{tmp_path}/old")
    for changes in (INITIAL_CHANGES, LATE_CHANGES[1:]):
        refresh_index(source_index, create_df(spark, changes, "text_changes"))
    source_files = sorted((tmp_path / "old").rglob("*"))
    compacted_index = compact_index(source_index, f"{tmp_path}/new")
    assert sorted((tmp_path / "old").rglob("*")) == source_files
    with pytest.raises(FileExistsError):
        compact_index(source_index, compacted_index.folder)

    assert (
        count_scanned_rows(source_index.weights(), "weight")
        > count_scanned_rows(compacted_index.weights(), "weight")
        == 3
    )
    assert collect_sorted_rows(
        compacted_index.tables.read("documents"), "entry_id"
    ) == [(key,) for key in FINAL_ENTRIES]
    assert compacted_index.stop_words() == ["dog"]
    scores = [
        collect_sorted_rows(searching.score_books(spark, index.folder, "eel cat"))
        for index in (source_index, compacted_index)
    ]
    assert scores[0] == scores[1]
    assert not refresh_index(
        compacted_index, create_df(spark, LATE_CHANGES[:1], "text_changes")
    )
