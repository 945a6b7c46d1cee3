import hashlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from evenshelf.llm import byte_bpe, perfect_hash, queries
from evenshelf.llm.encoders import JsonEncoder, SentencePieceEncoder
from evenshelf.llm.hashing import mix64
from evenshelf.llm.segments import SPLIT_PATTERN, SegmentCache, token_ids
from evenshelf.llm.token_counts import count_tokens, find_verified_single_tokens
from evenshelf.llm.vocabularies import (
    read_tiktoken_ranks,
    read_tokenizer_file,
    resolve_tokenizer_path,
)
from evenshelf.llm.words import to_bytes_list
from tests.llm.corpus import MIXED_TEXTS, collect_sorted, documents
from tests.support import create_df

RANKS = resolve_tokenizer_path(queries.ENCODING_RANKS_FILE)
JSON = resolve_tokenizer_path(queries.PACKING_TOKENIZER_FILE)
MODEL = resolve_tokenizer_path(queries.COUNTING_TOKENIZER_FILE)

TEXT_FRAGMENTS = [
    *"  \n\r\t'.a1é▁\u00a0\u2003\x1c<",
    "'s",
    "'ll",
    "the",
    "ing",
    "<|endoftext|>",
]
EDGE_CASE_TEXT = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8")
).map("".join)
EDGE_CASE_TEXTS = st.lists(EDGE_CASE_TEXT, min_size=1, max_size=6)


@pytest.fixture(scope="module")
def library():
    ranks = read_tiktoken_ranks(RANKS)
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def load_reference_encoder(path):
    if path.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("size", [1, 2, 3, 17, 5000])
def test_perfect_hash_fills_every_slot_without_collisions(size):
    hashes = mix64(np.arange(size))
    slots = perfect_hash.lookup_slots(hashes, perfect_hash.find_displacements(hashes))
    assert sorted(slots) == list(range(size))


def test_bpe_merges_by_rank_then_left_to_right():
    ranks = {b"a": 0, b"b": 1, b"bb": 2, b"ab": 3, b"abb": 4}
    assert byte_bpe.merge_bytes(b"abbb", ranks) == [4, 1]
    assert byte_bpe.merge_bytes(b"bbbab", ranks) == [2, 1, 3]
    assert byte_bpe.merge_bytes(b"b" * 200_001, ranks) == [2] * 100_000 + [1]


def test_pretoken_in_vocabulary_is_matched_even_if_unreachable_by_merges():
    ranks = {bytes([value]): value for value in range(256)} | {b"xyz": 256}
    ids = byte_bpe.BpeCodec(byte_bpe.build_vocab_tables(ranks)).encode(
        pa.array(["xyz", "xyzx"])
    )
    assert ids.to_lists().to_pylist() == [[256], list(b"xyzx")]


def test_codec_matches_tiktoken_and_round_trips(library):
    codec = byte_bpe.BpeCodec(byte_bpe.build_vocab_tables(read_tiktoken_ranks(RANKS)))

    @settings(max_examples=300, deadline=None)
    @given(EDGE_CASE_TEXTS)
    def check(texts):
        ids = codec.encode(pa.array(texts))
        assert ids.to_lists().to_pylist() == [
            library.encode_ordinary(text) for text in texts
        ]
        assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]

    check()


def test_segmented_tokenization_matches_full_text_tokenization():
    json_encoder = JsonEncoder(read_tokenizer_file(JSON))
    spm_encoder = SentencePieceEncoder(read_tokenizer_file(MODEL))
    json_reference = load_reference_encoder(JSON)
    spm_reference = load_reference_encoder(MODEL)
    small_cache = SegmentCache(json_encoder.encode, max_bytes=2000)

    @settings(max_examples=300, deadline=None)
    @given(EDGE_CASE_TEXTS)
    def check(texts):
        ids = token_ids(json_encoder.split(pa.array(texts)), small_cache)
        assert ids.to_lists().to_pylist() == list(map(json_reference, texts))
        segments = spm_encoder.split(pa.array(texts))
        counts = np.array(
            SegmentCache(spm_encoder.count).lookup(to_bytes_list(segments.distinct)),
            int,
        )
        assert segments.spread(counts).sums().tolist() == [
            len(spm_reference(text)) for text in texts
        ]

    check()


def test_dataframe_encode_decode_round_trip(spark, library):
    rows = collect_sorted(
        byte_bpe.decode(byte_bpe.encode(documents(spark, MIXED_TEXTS), RANKS), RANKS)
    )
    texts = [text or "" for text in MIXED_TEXTS]
    assert [row.token_ids for row in rows] == [
        library.encode_ordinary(text) for text in texts
    ]
    assert [row.decoded for row in rows] == [text.encode() for text in texts]
    empty_ids_df = create_df(spark, [(None,), ([],)], "token_ids array<int>")
    assert [row.decoded for row in byte_bpe.decode(empty_ids_df, RANKS).collect()] == [
        b"",
        b"",
    ]


@pytest.mark.parametrize(
    "path", [MODEL, JSON, resolve_tokenizer_path("word_bpe_49k.json")]
)
def test_token_counts_match_reference_tokenizer(spark, path):
    rows = collect_sorted(count_tokens(documents(spark, MIXED_TEXTS), path))
    encode = load_reference_encoder(path)
    expected = [
        (len((text or "").encode()), len(encode(text or ""))) for text in MIXED_TEXTS
    ]
    assert [(row.n_bytes, row.n_tokens) for row in rows] == expected


def test_only_vocabulary_entries_encoding_to_one_token_are_verified():
    encoder = JsonEncoder(read_tokenizer_file(JSON))
    encode = load_reference_encoder(JSON)
    verified = set(find_verified_single_tokens(encoder))
    unverified = set(encoder.vocabulary()) - verified
    assert b" the" in verified and unverified
    assert all(len(encode(entry.decode())) != 1 for entry in unverified)


def test_reports_match_reference_for_every_document(
    spark, corpus_dir, corpus_texts, library
):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected_ids = [library.encode_ordinary(text) for text in corpus_texts]
    assert [
        row[1:] for row in collect_sorted(queries.encoding_digests(spark, corpus_dir))
    ] == [
        (len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for ids, text in zip(expected_ids, corpus_texts)
    ]
    counts = map(len, load_reference_encoder(MODEL)(corpus_texts))
    assert [
        row[1:] for row in collect_sorted(queries.document_lengths(spark, corpus_dir))
    ] == [
        (len(text.encode()), count, count > 4096)
        for text, count in zip(corpus_texts, counts)
    ]
