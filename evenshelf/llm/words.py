"""Word splitting with dictionary encoding, so each distinct word is processed once per chunk."""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenshelf.llm.columns import iter_chunk_slices, whole_text
from evenshelf.llm.hashing import hash_items
from evenshelf.llm.ragged import Ragged

WHITE_SPACE = string.whitespace.encode()
ASCII_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
NON_ASCII = bytes(range(128, 256))

# Non-ASCII quotation marks, dashes and other punctuation to trim from both ends of a word.
_UNICODE_PUNCTUATION = "«»‹›“”„‘’‚¿¡…–—·。、，！？\u00a0\ufeff"

_KEYS_PER_FLUSH = 4_000_000


@dataclass(frozen=True)
class Words:
    """Each text's words as ``codes`` into ``distinct``, with their byte offsets in the chunk."""

    codes: Ragged
    distinct: pa.Array
    first_bytes: np.ndarray

    @classmethod
    def of(cls, words: Ragged, start_offsets: np.ndarray, texts: Ragged) -> "Words":
        """Dictionary-encode words, given their bytes in order and their offsets in ``texts``."""
        encoded = words.to_binary().dictionary_encode()
        codes = Ragged(
            encoded.indices.to_numpy(), np.searchsorted(start_offsets, texts.bounds)
        )
        return cls(codes, encoded.dictionary, start_offsets)

    def spread(self, values_by_code: np.ndarray) -> Ragged:
        """Map each text's words to values, given one value per distinct word."""
        return Ragged(values_by_code[self.codes.values], self.codes.bounds)

    def hashes(self) -> Ragged:
        """Return each text's words as 64-bit hashes."""
        return self.spread(hash_items(to_bytes_list(self.distinct)))


def to_bytes_list(strings: pa.Array) -> list[bytes]:
    """Convert an Arrow string array to a list of Python bytes."""
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def byte_membership_mask(data: np.ndarray, members: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that are in ``members``."""
    table = bytes(value in members for value in range(256))
    return np.frombuffer(bytearray(data).translate(table), bool)


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace."""
    chunk = Ragged.of_bytes(texts)
    return _split_by_mask(chunk, ~byte_membership_mask(chunk.values, WHITE_SPACE))


def split_terms(texts: pa.Array) -> Words:
    """Split texts into lowercase terms on whitespace and punctuation."""
    chunk = Ragged.of_bytes(texts)
    words = _split_by_mask(
        chunk, byte_membership_mask(chunk.values, ASCII_ALPHANUMERIC + NON_ASCII)
    )
    trimmed = pc.utf8_trim(words.distinct.cast(pa.large_string()), _UNICODE_PUNCTUATION)
    return replace(words, distinct=pc.utf8_lower(trimmed))


def compute_document_frequencies(
    docs: DataFrame, text_col: str, extract_keys: Callable[[pa.Array], Ragged]
) -> DataFrame:
    """Return the document frequency (``n_docs``) of each 64-bit ``key`` from ``extract_keys``.

    Counts are pre-aggregated map-side, so each key is shuffled about once per task.
    """

    def aggregate_counts(key_arrays: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(key_arrays), return_counts=True)
        return pa.record_batch({"key": keys.view(np.int64), "n_docs": counts})

    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch["text"]):
                buffer.append(extract_keys(batch["text"][chunk_slice]).as_sets().values)
                if sum(map(len, buffer)) >= _KEYS_PER_FLUSH:
                    yield aggregate_counts(buffer)
                    buffer = []
        if buffer:
            yield aggregate_counts(buffer)

    texts = docs.select(whole_text(text_col).alias("text"))
    partial_counts = texts.mapInArrow(count_keys, "key long, n_docs long")
    return partial_counts.groupBy("key").agg(F.sum("n_docs").alias("n_docs"))


def _split_by_mask(chunk: Ragged, in_word: np.ndarray) -> Words:
    is_start = in_word.copy()
    is_start[1:] &= ~in_word[:-1]
    is_start[chunk.starts] = in_word[chunk.starts]
    word_bytes = chunk.values[in_word]
    words = Ragged(
        word_bytes, np.append(np.flatnonzero(is_start[in_word]), len(word_bytes))
    )
    return Words.of(words, np.flatnonzero(is_start), chunk)
