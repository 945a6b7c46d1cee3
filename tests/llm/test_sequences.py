import struct
import zlib
from collections import Counter
from itertools import combinations, groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from evenshelf.llm import queries
from evenshelf.llm.sequence_plan import (
    PieceInventory,
    best_fit_decreasing,
    plan_sequences,
)
from evenshelf.llm.sequences import assemble_sequences, tokenize_and_split, pack_pieces
from evenshelf.llm.vocabularies import resolve_tokenizer_path
from tests.llm.corpus import MIXED_TEXTS, documents
from tests.support import create_df, collect_sorted_rows

TOKENIZER_PATH = resolve_tokenizer_path(queries.PACKING_TOKENIZER_FILE)
LENGTHS_STRATEGY = st.lists(st.integers(1, 20), max_size=25)
CHUNKS_SCHEMA = "doc_id long, piece int, length long"


def n_sequences(patterns):
    return sum(pattern.n_sequences for pattern in patterns)


def reference_chunks(texts, capacity):
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    for doc_id, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        ends = range(len(ids), 0, -capacity)[::-1]
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            length = end - start
            yield doc_id, chunk_index, start, length, struct.pack(
                f"<{length}I", *ids[start:end]
            )


def check_contiguous_and_count_tokens(packed_df):
    """Return each sequence's token count, asserting that its chunks are contiguous from offset 0."""
    token_counts = []
    for _, chunks in groupby(
        collect_sorted_rows(packed_df, "sequence_id", "offset", "length"),
        lambda row: row[0],
    ):
        token_counts.append(0)
        for _, offset, length in chunks:
            assert offset == token_counts[-1]
            token_counts[-1] += length
    return token_counts


@settings(deadline=None)
@given(LENGTHS_STRATEGY)
def test_plan_uses_each_chunk_once_within_capacity(lengths):
    used_counts = Counter()
    for runs, count in plan_sequences(Counter(lengths), 20):
        assert 0 < sum(length * copies for length, copies in runs) <= 20
        for length, copies in runs:
            used_counts[length] += copies * count
    assert used_counts == Counter(lengths)


@settings(deadline=None)
@given(LENGTHS_STRATEGY, st.integers(0, 20))
def test_take_complement_fills_gap_with_fewest_available_chunks(lengths, gap):
    subset_sizes = [
        k
        for k in range(4)
        if any(sum(subset) == gap for subset in combinations(lengths, k))
    ]
    complement = PieceInventory(Counter(lengths), 20).take_complement(gap)
    if subset_sizes:
        assert (len(complement), sum(complement)) == (subset_sizes[0], gap) and Counter(
            complement
        ) <= Counter(lengths)
    else:
        assert complement is None


@settings(deadline=None)
@given(LENGTHS_STRATEGY)
def test_histogram_best_fit_matches_per_chunk_best_fit(lengths):
    free_capacities = []
    for length in sorted(lengths, reverse=True):
        free_capacities.append(20)
        free_capacities[
            free_capacities.index(
                min(free for free in free_capacities if free >= length)
            )
        ] -= length
    actual = [
        20 - sum(length * copies for length, copies in runs)
        for runs, count in best_fit_decreasing(Counter(lengths), 20)
        for _ in range(count)
    ]
    assert sorted(actual) == sorted(free for free in free_capacities if free < 20)


def test_exact_complements_use_fewer_sequences_than_best_fit_at_scale():
    histogram = {4: 10**12, 3: 2 * 10**12}
    assert n_sequences(plan_sequences(histogram, 10)) == 10**12
    assert n_sequences(best_fit_decreasing(histogram, 10)) > 1.16 * 10**12


def test_sequences_preserve_all_document_tokens(spark):
    packed_df = pack_pieces(
        tokenize_and_split(documents(spark, MIXED_TEXTS), TOKENIZER_PATH, 0, 64), 64
    )
    columns = ("doc_id", "piece", "start", "length", "token_ids")
    assert collect_sorted_rows(packed_df, *columns) == list(
        reference_chunks(MIXED_TEXTS, 64)
    )
    assert max(check_contiguous_and_count_tokens(packed_df)) == 64
    sequences_by_id = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for chunk in packed_df.collect():
        sequence = sequences_by_id[chunk.sequence_id]
        assert sequence.token_ids[4 * chunk.offset :].startswith(chunk.token_ids)
        assert (chunk.doc_id, chunk.offset) in zip(sequence.doc_ids, sequence.offsets)


def test_skewed_lengths_with_duplicates_and_null_keys_pack_to_capacity(
    spark, either_plan
):
    rows = [(i % 50 or None, 0, 3) for i in range(600)] + [(7, 0, 4)] * 300
    assert (
        check_contiguous_and_count_tokens(
            pack_pieces(create_df(spark, rows, CHUNKS_SCHEMA), 10)
        )
        == [10] * 300
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack_pieces(create_df(spark, [(1, 0, length)], CHUNKS_SCHEMA), 10)


def test_report_is_within_one_sequence_of_lower_bound(spark, corpus_dir, corpus_texts):
    packed_df = queries.packed_pieces(spark, corpus_dir)
    assert collect_sorted_rows(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in reference_chunks(corpus_texts, 2048)
    ]
    token_counts = check_contiguous_and_count_tokens(packed_df)
    assert (
        max(token_counts) <= 2048
        and len(token_counts) <= -(-sum(token_counts) // 2048) + 1
    )
