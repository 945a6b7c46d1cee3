"""Byte-level BPE encoding and decoding from tiktoken rank files, producing the same ids as tiktoken.

Each pre-token is first looked up in a minimal perfect hash table, in case it is a single token.
Otherwise its bytes form a linked list, and a heap merges adjacent pairs in rank order. This takes
O(n log n) time, even for a pre-token that is megabytes long.

Each row is processed whole and independently, with no shuffle. Null text is encoded as an empty
string, duplicate rows give duplicate results, empty input gives empty output, and existing columns
with an output column's name are replaced. Special tokens such as ``<|endoftext|>`` are treated as
ordinary text.
"""

import re
import struct
import sys
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from evenshelf.llm import perfect_hash
from evenshelf.llm.columns import (
    ChunkFunction,
    map_text_chunks,
    records,
    with_struct_fields,
)
from evenshelf.llm.hashing import hash_items
from evenshelf.llm.ragged import Ragged
from evenshelf.llm.segments import (
    SPLIT_PATTERN,
    SegmentCache,
    find_pretoken_boundaries,
    split_before,
    token_ids,
)
from evenshelf.llm.vocabularies import read_tiktoken_ranks

_SURROGATES = range(0xD800, 0xE000)


def encode(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """Tokenize the text column and add the result as ``token_ids``, an array of integers."""
    tables = _broadcast_tables(docs, ranks_path)

    def make_chunk_fn() -> ChunkFunction:
        codec = BpeCodec(VocabTables(*tables.value))
        return lambda texts: records(token_ids=codec.encode(texts).to_lists())

    return with_struct_fields(
        docs, map_text_chunks(text, make_chunk_fn, "token_ids array<int>")
    )


def decode(df: DataFrame, ranks_path: str, ids: str = "token_ids") -> DataFrame:
    """Decode token ids into a binary ``decoded`` column. Null arrays count as empty; unknown ids raise."""
    id_to_token = df.sparkSession.sparkContext.broadcast(
        _spellings(read_tiktoken_ranks(ranks_path))
    )

    @arrow_udf("binary")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return _decode_token_ids(Ragged.of_lists(id_lists), id_to_token.value)

    return df.withColumn("decoded", decode_batch(ids))


def round_trip(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` and their ``decoded`` bytes in a single pass, to verify an encoding."""
    tables = _broadcast_tables(docs, ranks_path)

    def make_chunk_fn() -> ChunkFunction:
        codec = BpeCodec(VocabTables(*tables.value))

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = codec.encode(texts)
            return records(token_ids=ids.to_lists(), decoded=codec.decode(ids))

        return encode_and_decode

    return with_struct_fields(
        docs,
        map_text_chunks(text, make_chunk_fn, "token_ids array<int>, decoded binary"),
    )


class VocabTables(NamedTuple):
    """Vocabulary lookup tables, with tokens and ranks ordered by perfect hash slot."""

    tokens: list[bytes]
    ranks: list[int]
    displacements: np.ndarray
    pattern: str


def build_vocab_tables(ranks: dict[bytes, int]) -> VocabTables:
    """Build the lookup tables for ``BpeCodec``. This runs once rather than in every task."""
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError("a byte-level vocabulary needs a token for every byte")
    vocab = list(ranks)
    hashes = hash_items(vocab)
    displacements = perfect_hash.find_displacements(hashes)
    slot_order = np.argsort(perfect_hash.lookup_slots(hashes, displacements))
    tokens = [vocab[index] for index in slot_order.tolist()]
    return VocabTables(
        tokens,
        [ranks[token] for token in tokens],
        displacements,
        _build_split_pattern(),
    )


class BpeCodec:
    """Encodes and decodes chunks of text within a single task."""

    def __init__(self, tables: VocabTables):
        self._tables = tables
        self._ranks = dict(zip(tables.tokens, tables.ranks))
        self._spellings = _spellings(self._ranks)
        self._split = re.compile(tables.pattern).findall
        self._memo = SegmentCache(self._encode_segments)

    def encode(self, texts: pa.Array) -> Ragged:
        chunk = Ragged.of_bytes(texts)
        return token_ids(
            split_before(chunk, find_pretoken_boundaries(chunk)), self._memo
        )

    def decode(self, ids: Ragged) -> pa.Array:
        return _decode_token_ids(ids, self._spellings)

    def _encode_segments(self, segments: list[bytes]) -> list[bytes]:
        pretoken_lists = [self._split(segment.decode()) for segment in segments]
        encoded = iter(
            self._encode_pretokens(
                [pretoken.encode() for pretoken in chain(*pretoken_lists)]
            )
        )
        return [
            b"".join([next(encoded) for _ in pretokens]) for pretokens in pretoken_lists
        ]

    def _encode_pretokens(self, pretokens: list[bytes]) -> list[bytes]:
        tokens, ranks, displacements, _ = self._tables
        slots = perfect_hash.lookup_slots(hash_items(pretokens), displacements).tolist()
        id_lists = (
            (
                [ranks[slot]]
                if tokens[slot] == pretoken
                else merge_bytes(pretoken, self._ranks)
            )
            for pretoken, slot in zip(pretokens, slots)
        )
        return [struct.pack(f"<{len(ids)}i", *ids) for ids in id_lists]


def merge_bytes(pretoken: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Apply BPE merges, lowest rank first and leftmost on ties, and return the token ids.

    Each part is identified by its start offset. ``next_start`` and ``prev_start`` form a doubly
    linked list of parts. A heap entry is stale unless two adjacent parts still span exactly its
    byte range.
    """
    size, get_rank = len(pretoken), ranks.get
    next_start = [*range(1, size + 2), -1]
    prev_start = list(range(-1, size))
    heap = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(pretoken[start : start + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = next_start[start]
        if next_start[middle] != end:
            continue
        next_start[start], next_start[middle], prev_start[end] = end, -1, start
        left, right = prev_start[start], next_start[end]
        if start and (rank := get_rank(pretoken[left:end])) is not None:
            heappush(heap, (rank, left, end))
        if end < size and (rank := get_rank(pretoken[start:right])) is not None:
            heappush(heap, (rank, start, right))

    ids, start = [], 0
    while start < size:
        ids.append(ranks[pretoken[start : next_start[start]]])
        start = next_start[start]
    return ids


def _broadcast_tables(docs: DataFrame, ranks_path: str) -> Broadcast:
    return docs.sparkSession.sparkContext.broadcast(
        tuple(build_vocab_tables(read_tiktoken_ranks(ranks_path)))
    )


@cache
def _build_split_pattern() -> str:
    """Return ``SPLIT_PATTERN`` with its character classes expanded to the ranges tiktoken matches.

    Regex engines follow different Unicode versions, so they disagree on recently added letters.
    """
    letters, numbers, spaces = (
        _expand_character_class(name) for name in (r"\p{L}", r"\p{N}", r"\s")
    )
    replacements = {
        r"[^\s\p{L}\p{N}]": f"[^{spaces}{letters}{numbers}]",
        r"\p{L}": f"[{letters}]",
        r"\p{N}": f"[{numbers}]",
        r"\s": f"[{spaces}]",
        r"\S": f"[^{spaces}]",
    }
    return re.sub(
        "|".join(map(re.escape, replacements)),
        lambda match: replacements[match[0]],
        SPLIT_PATTERN,
    )


def _expand_character_class(character_class: str) -> str:
    byte_ranks = {bytes([value]): value for value in range(256)}
    matcher = tiktoken.Encoding(
        "class", pat_str=character_class, mergeable_ranks=byte_ranks, special_tokens={}
    )
    code_points = chain(
        range(_SURROGATES.start), range(_SURROGATES.stop, sys.maxunicode + 1)
    )
    matched = bytes(matcher.encode_ordinary("".join(map(chr, code_points)))).decode()
    matched_code_points = np.array([ord(character) for character in matched])
    runs = np.split(
        matched_code_points, np.flatnonzero(np.diff(matched_code_points) > 1) + 1
    )
    return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)


def _spellings(ranks: dict[bytes, int]) -> pa.Array:
    id_to_token = {rank: token for token, rank in ranks.items()}
    return pa.array(
        map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
    )


def _decode_token_ids(ids: Ragged, id_to_token: pa.Array) -> pa.Array:
    tokens = id_to_token.take(ids.values)
    if tokens.null_count:
        raise IndexError("an id is not in the vocabulary")
    token_bytes = Ragged.of_bytes(tokens)
    return (
        Ragged(token_bytes.values, token_bytes.bounds[ids.bounds])
        .to_binary()
        .cast(pa.binary())
    )
