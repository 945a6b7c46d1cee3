"""Split texts at guaranteed token boundaries, so each distinct segment is tokenized only once."""

import string
from collections.abc import Callable
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa

from evenshelf.llm.ragged import Ragged
from evenshelf.llm.words import (
    ASCII_ALPHANUMERIC,
    WHITE_SPACE,
    Words,
    to_bytes_list,
    byte_membership_mask,
)

# Pre-tokenization regex for byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

TOKEN_ID_DTYPE = np.dtype("<i4")

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

_MAX_CACHE_BYTES = 96 << 20
_CACHE_ENTRY_BYTES = 120

T = TypeVar("T")


class SegmentCache(Generic[T]):
    """Caches the result of ``compute`` per segment, and resets when it exceeds its memory budget."""

    def __init__(
        self,
        compute: Callable[[list[bytes]], list[T]],
        max_bytes: int = _MAX_CACHE_BYTES,
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._known: dict[bytes, T] = {}
        self._n_bytes = 0

    def lookup(self, segments: list[bytes]) -> list[T]:
        """Return the results for distinct segments, computing all cache misses in one call."""
        if self._n_bytes > self._max_bytes:
            self._known, self._n_bytes = {}, 0
        results = list(map(self._known.get, segments))
        miss_indices = [i for i, result in enumerate(results) if result is None]
        misses = [segments[i] for i in miss_indices]
        for i, result in zip(
            miss_indices, self._compute(misses) if misses else (), strict=True
        ):
            results[i] = self._known[segments[i]] = result
        self._n_bytes += _CACHE_ENTRY_BYTES * len(
            misses
        ) + TOKEN_ID_DTYPE.itemsize * sum(map(len, misses))
        return results


def split_before(chunk: Ragged, is_start: np.ndarray) -> Words:
    """Split into segments at each byte flagged in ``is_start`` and each text start, keeping all bytes."""
    is_start[chunk.starts] = True
    start_offsets = np.flatnonzero(is_start)
    return Words.of(
        Ragged(chunk.values, np.append(start_offsets, len(is_start))),
        start_offsets,
        chunk,
    )


def find_pretoken_boundaries(chunk: Ragged) -> np.ndarray:
    """Return a mask of segment starts at which splitting does not change ``SPLIT_PATTERN`` matches.

    Most segments are a single pre-token. Only boundaries that ASCII bytes determine are used:
    before the last whitespace character preceding a word, after that character unless it is a
    space, and between a word and its trailing punctuation.
    """
    data = chunk.values
    is_non_space = ~byte_membership_mask(data, WHITE_SPACE + _UNICODE_SPACE_LEAD_BYTES)
    is_non_space[chunk.starts] = False
    precedes_word = byte_membership_mask(data, WHITE_SPACE)[:-1] & is_non_space[1:]
    is_punctuation = byte_membership_mask(data, string.punctuation.encode())

    is_start = np.zeros(len(data), bool)
    is_start[:-1] = precedes_word
    is_start[1:] |= precedes_word & (data[:-1] != ord(" "))
    is_start[1:] |= (
        byte_membership_mask(data, ASCII_ALPHANUMERIC)[:-1] & is_punctuation[1:]
    )
    return is_start


def token_ids(segments: Words, cache: SegmentCache[bytes]) -> Ragged:
    """Return each text's token ids, using a cache that maps segments to ``TOKEN_ID_DTYPE`` bytes."""
    per_distinct = pa.array(
        cache.lookup(to_bytes_list(segments.distinct)), pa.large_binary()
    )
    per_segment = Ragged.of_bytes(per_distinct.take(segments.codes.values))
    bounds = per_segment.bounds[segments.codes.bounds] // TOKEN_ID_DTYPE.itemsize
    return Ragged(per_segment.values.view(TOKEN_ID_DTYPE), bounds)
