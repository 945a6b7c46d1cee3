import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from evenshelf.operators.tfidf import fit_vocabulary
from evenshelf.sources import files
from evenshelf.sources.tables import SCHEMAS
from evenshelf.streaming.catalog import MirrorStateJob, ShelfWeightsJob
from evenshelf.streaming.inbox import read_line_stream, read_parquet_stream
from evenshelf.streaming.packing import QueuePackingJob
from evenshelf.streaming.texts import (
    DocumentFrequencyJob,
    FileTermsJob,
    StandingQueriesJob,
)
from evenshelf.streaming.totals import ShelfSizesJob, TransformerLoadsJob
from tests.odd_library import manifest_line
from tests.support import create_arrow_table, at, create_df, collect_sorted_rows


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def deliver(spark, inbox):
    """Return a helper that writes rows to a new Parquet file in the inbox and reruns the job."""

    def write_and_run(job, table_name, rows):
        pq.write_table(
            create_arrow_table(rows, table_name),
            inbox / f"{len(list(inbox.iterdir()))}.parquet",
        )
        job.catch_up(read_parquet_stream(spark, str(inbox), SCHEMAS[table_name]))

    return write_and_run


@pytest.fixture(params=["before_committing", "after_committing"])
def deliver_and_crash(request, deliver, monkeypatch):
    """Like ``deliver``, but fail the job before Spark commits the batch to its checkpoint."""
    original_touch = files.touch

    def crash_on_touch(spark, path):
        if request.param == "after_committing":
            original_touch(spark, path)
        raise OSError("a made-up crash")

    def write_and_fail(*args):
        with monkeypatch.context() as patcher, pytest.raises(StreamingQueryException):
            patcher.setattr(files, "touch", crash_on_touch)
            deliver(*args)

    return write_and_fail


def book(entry_id, body, hour=0, shelf="s"):
    return entry_id, shelf, 0, entry_id, None, body, at(hour)


def change(change_id, entry_id, hour, change_type, shelf=None, body=None):
    return change_id, entry_id, at(hour), change_type, shelf, None, None, None, body


def test_shelf_weights_update_as_new_files_arrive(spark, inbox, output):
    job = ShelfWeightsJob(spark, output)
    line = manifest_line("s", [(1, '"t"', "u")], 5)
    active_queries = job.start(
        read_line_stream(spark, str(inbox)), processingTime="0 seconds"
    )
    try:
        for n_files, text in enumerate([line, f"{line}\na made-up log line"], 1):
            (inbox / ".landing").write_text(text)
            (inbox / ".landing").rename(inbox / f"part-{n_files}")
            for query in active_queries:
                query.processAllAvailable()
            assert collect_sorted_rows(job.result()) == [
                ("s", n_files, n_files, 5 * n_files)
            ]
    finally:
        for query in active_queries:
            query.stop()
    assert collect_sorted_rows(job.quarantine(), "line_text") == [
        ("a made-up log line",)
    ]


def test_late_probe_does_not_overwrite_newer_state(spark, deliver, output):
    job = MirrorStateJob(spark, output)
    deliver(job, "mirror_listing", [("u", at(5), None, None), ("v", at(1), 404, 0)])
    deliver(job, "mirror_listing", [("u", at(1), 200, 9), ("v", at(2), 200, 7)] * 2)
    state_df = job.result()
    assert collect_sorted_rows(state_df, "url", "n_bytes", "is_present") == [
        ("u", None, False),
        ("v", 7, True),
    ]


def test_file_with_old_modification_time_is_processed(spark, inbox, deliver, output):
    job = MirrorStateJob(spark, output)
    deliver(job, "mirror_listing", [("new", at(1), 200, 1)])
    pq.write_table(
        create_arrow_table([("old", at(0), 200, 1)], "mirror_listing"),
        inbox / "old.parquet",
    )
    os.utime(inbox / "old.parquet", (1, 1))
    deliver(job, "mirror_listing", [])
    assert collect_sorted_rows(job.result(), "url") == [("new",), ("old",)]


def test_file_terms_are_counted_once_and_unreadable_files_recorded(
    spark, deliver, output
):
    job = FileTermsJob(spark, output)
    deliver(
        job,
        "book_files",
        [("u", b"*** START OF\ncat cat", at(0)), ("bad", None, at(0))],
    )
    deliver(job, "book_files", [("v", b"no marker", at(1))])
    assert collect_sorted_rows(job.result()) == [("u", "cat", 2, 1.0)]
    assert collect_sorted_rows(job.unreadable(), "url") == [("bad",)]


def test_document_frequencies_recover_after_crash(
    spark, deliver, deliver_and_crash, output
):
    deliver_and_crash(
        DocumentFrequencyJob(spark, output),
        "shelf_texts",
        [book(1, "cat cat"), book(2, None)],
    )
    deliver(DocumentFrequencyJob(spark, output), "shelf_texts", [book(3, "cat dog")])
    assert collect_sorted_rows(
        DocumentFrequencyJob(spark, output).result(), "term", "df", "idf"
    ) == [
        ("cat", 2, 0.0),
        ("dog", 1, pytest.approx(math.log(1.5))),
    ]


def test_new_hits_evict_lower_scoring_hits_from_top_k(spark, deliver, output):
    vocabulary = fit_vocabulary(
        create_df(spark, [("dog",), ("dog",)], "body string"), "body"
    )
    queries_df = create_df(spark, [(1, "cat"), (2, "dog")], "search_queries")
    job = StandingQueriesJob(output, queries_df, vocabulary, k=2)
    deliver(job, "shelf_texts", [book(1, "cat x y"), book(2, "cat dog")])
    deliver(job, "shelf_texts", [book(3, "cat")])
    assert collect_sorted_rows(job.result(), "query_id", "rank", "entry_id") == [
        (1, 1, 3),
        (1, 2, 2),
    ]


def test_bin_loads_recover_after_crash_without_duplicate_assignments(
    spark, deliver, deliver_and_crash, output
):
    job = QueuePackingJob(spark, output, capacity=10, max_bins=2)
    deliver_and_crash(
        job,
        "weighted_items",
        [(2, "q", at(0), 6), (1, "q", at(0), 11), (3, None, at(0), 1)],
    )
    deliver(job, "weighted_items", [(4, "q", at(0), 5), (5, "q", at(0), 1)])
    assert collect_sorted_rows(job.result()) == [
        (1, "q", 1, 11),
        (2, "q", 0, 6),
        (4, "q", 0, 11),
        (5, "q", 1, 12),
    ]
    assert collect_sorted_rows(job.tables.read("rejects"), "item_id") == [(3,)]


def test_shelf_sizes_handle_moves_deletes_and_late_upserts(spark, deliver, output):
    job = ShelfSizesJob(spark, output)
    job.start_from(
        create_df(
            spark,
            [book(1, "é"), book(2, "abc"), book(3, None, shelf="t")],
            "shelf_texts",
        )
    )
    deliver(
        job,
        "text_changes",
        [change(1, 1, 5, "delete"), change(2, 3, 1, "put", "s", "four")],
    )
    assert collect_sorted_rows(job.result()) == [("s", 2, 7)]
    late_change = change(3, 1, 4, "put", "t", "old")
    duplicate_change = change(2, 3, 1, "put", "s", "four")
    deliver(job, "text_changes", [late_change, duplicate_change, change(4, 2, 9, "?")])
    assert collect_sorted_rows(job.result()) == [("s", 2, 7)]
    assert collect_sorted_rows(job.quarantine(), "change_id") == [(4,)]


def test_corrections_retract_superseded_readings(
    spark, deliver, deliver_and_crash, output
):
    def make_reading_row(meter_id, transformer_id, received_hour, wh):
        return meter_id, transformer_id, at(0.5), at(received_hour), wh, None

    job = TransformerLoadsJob(spark, output)
    deliver_and_crash(
        job,
        "meter_readings",
        [make_reading_row(meter_id, meter_id % 2, 2, 10) for meter_id in range(4)],
    )
    corrections = [
        make_reading_row(0, 7, 3, 5),
        make_reading_row(2, 0, 3, -1),
        make_reading_row(1, 1, 1, 99),
        make_reading_row(3, 1, 3, 12),
    ]
    deliver(job, "meter_readings", corrections * 2)
    assert collect_sorted_rows(
        job.result(), "transformer_id", "n_readings", "total_wh"
    ) == [(1, 2, 22), (7, 1, 5)]


def test_shelf_sizes_recover_after_crash_in_first_batch(
    spark, deliver, deliver_and_crash, output
):
    job = ShelfSizesJob(spark, output)
    snapshot_df = create_df(spark, [book(1, "a"), book(2, "bc")], "shelf_texts")
    job.start_from(snapshot_df)
    assert collect_sorted_rows(job.result()) == [("s", 2, 3)]
    hot_key_changes = [change(n, 1, n % 7, "put", "t", "x" * n) for n in range(50)]
    deliver_and_crash(job, "text_changes", hot_key_changes)
    job.start_from(snapshot_df)
    deliver(job, "text_changes", [change(60, -(2**63), 0, "put", "s", "four")])
    assert collect_sorted_rows(job.result()) == [("s", 2, 6), ("t", 1, 48)]


def test_sparse_ids_do_not_inflate_output_file_count(spark, tmp_path):
    def count_output_files(id_step):
        run_dir = tmp_path / str(id_step)
        upserts = [change(n, n * id_step, 1, "put", "s", "x") for n in range(1000)]
        create_df(spark, upserts, "text_changes").coalesce(1).write.parquet(
            f"{run_dir}/inbox"
        )
        job = ShelfSizesJob(spark, f"{run_dir}/output")
        job.catch_up(
            read_parquet_stream(spark, f"{run_dir}/inbox", SCHEMAS["text_changes"])
        )
        assert collect_sorted_rows(job.result()) == [("s", 1000, 1000)]
        return len(list((run_dir / "output").rglob("*")))

    assert count_output_files(500) <= 1.2 * count_output_files(1)


def test_small_batch_updates_state_only_for_affected_days(
    spark, inbox, deliver, output
):
    def make_reading_row(day, received_hour, wh):
        return 1, 7, at(24 * day), at(received_hour), wh, None

    job = TransformerLoadsJob(spark, output)
    deliver(
        job, "meter_readings", [make_reading_row(day, 999, 10) for day in range(20)]
    )
    corrections = create_arrow_table(
        [make_reading_row(0, 1000, 1), make_reading_row(19, 1000, 2)], "meter_readings"
    )
    pq.write_table(corrections, inbox / "late.parquet")
    stream_df = read_parquet_stream(spark, str(inbox), SCHEMAS["meter_readings"])
    [query] = job.start(stream_df, availableNow=True)
    query.awaitTermination()
    [state_metrics] = query.lastProgress.stateOperators
    assert (state_metrics.numRowsUpdated, state_metrics.numRowsTotal) == (2, 20)
    assert collect_sorted_rows(job.result(), "total_wh") == [(1,), (2,), *[(10,)] * 18]
