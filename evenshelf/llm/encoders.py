"""Segment-level wrappers around the ``tokenizers`` and ``sentencepiece`` libraries."""

import json
import re
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from evenshelf.llm.ragged import Ragged, lengths_to_offsets
from evenshelf.llm.segments import (
    TOKEN_ID_DTYPE,
    find_pretoken_boundaries,
    split_before,
)
from evenshelf.llm.words import Words

_SPACE_MARKER = "▁"
_WORD = r"^ ?[^\pZ\pC]+$"
_JOIN_BATCH_SIZE = 64


class Encoder(Protocol):
    """A tokenizer for which a text's token ids are the concatenated ids of its segments."""

    def split(self, texts: pa.Array) -> Words:
        """Split the texts into segments."""

    def count(self, segments: list[bytes]) -> list[int]:
        """Return the number of tokens in each segment."""

    def vocabulary(self) -> list[bytes]:
        """Return the vocabulary entries as they would appear in a segment."""


class JsonEncoder:
    """Encoder for a ``tokenizers`` file. Texts are only split if it is plain byte-level BPE."""

    def __init__(self, definition: bytes):
        self._tokenizer = tokenizers.Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._special_strings = [token["content"] for token in config["added_tokens"]]
        self._is_plain = _is_plain_byte_level(config)
        vocab = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocab.values()) + 1, np.int64)
        self._token_bytes[list(vocab.values())] = list(map(len, vocab))

    def split(self, texts: pa.Array) -> Words:
        chunk = Ragged.of_bytes(texts)
        can_split = np.full(len(texts), self._is_plain)
        for special_token in self._special_strings:
            has_special_token = pc.match_substring_regex(
                texts, re.escape(special_token)
            )
            can_split &= ~has_special_token.to_numpy(zero_copy_only=False)
        return split_before(
            chunk, find_pretoken_boundaries(chunk) & np.repeat(can_split, chunk.lengths)
        )

    def encode(self, segments: list[bytes]) -> list[bytes]:
        """Return each segment's token ids, packed as ``TOKEN_ID_DTYPE`` bytes."""
        segment_array = pa.array(segments, pa.large_string())
        encoded = np.empty(len(segments), object)
        is_word = pc.match_substring_regex(segment_array, _WORD).to_numpy(
            zero_copy_only=False
        )
        is_word &= self._is_plain
        encoded[is_word] = self._encode_words(segment_array.filter(is_word))
        for i in np.flatnonzero(~is_word):
            encoded[i] = self._ids(segments[i]).tobytes()
        return encoded.tolist()

    def count(self, segments: list[bytes]) -> list[int]:
        return [len(ids) // TOKEN_ID_DTYPE.itemsize for ids in self.encode(segments)]

    def vocabulary(self) -> list[bytes]:
        ids = range(self._tokenizer.get_vocab_size())
        return [self._tokenizer.decode([token_id]).encode() for token_id in ids]

    def _encode_words(self, words: pa.Array) -> np.ndarray:
        """Encode words in concatenated batches, as BPE never merges across a space or newline."""
        word_bytes = Ragged.of_bytes(words)
        needs_separator = word_bytes.values[word_bytes.starts] != ord(" ")
        joined = np.insert(
            word_bytes.values, word_bytes.starts[needs_separator], ord("\n")
        )
        byte_offsets = lengths_to_offsets(word_bytes.lengths + needs_separator)
        batches = np.split(joined, byte_offsets[_JOIN_BATCH_SIZE::_JOIN_BATCH_SIZE])
        ids = np.concatenate([self._ids(batch.tobytes()) for batch in batches])

        ids_per_word = Ragged(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), byte_offsets),
        )
        is_word_token = np.ones(len(ids), bool)
        is_word_token[ids_per_word.starts[needs_separator]] = False
        return (
            ids_per_word.where(is_word_token).to_binary().to_numpy(zero_copy_only=False)
        )

    def _ids(self, segment: bytes) -> np.ndarray:
        encoded = self._tokenizer.encode_batch_fast(
            [segment.decode()], add_special_tokens=False
        )
        return np.array(encoded[0].ids, TOKEN_ID_DTYPE)


class SentencePieceEncoder:
    """Encoder for a ``sentencepiece`` model. Texts are only split if no piece spans words."""

    def __init__(self, definition: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=definition)
        self._pieces = self._model.id_to_piece(list(range(len(self._model))))
        crosses_words = any(
            _SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in self._pieces
        )
        probe = " A  ﬁ\t① "
        only_escapes_spaces = self._model.normalize(probe) == f" {probe}".replace(
            " ", _SPACE_MARKER
        )
        self._by_words = only_escapes_spaces and not crosses_words

    def split(self, texts: pa.Array) -> Words:
        """Split into segments with a leading space. The first space is the model's dummy prefix."""
        if self._by_words:
            texts = pc.replace_substring(texts, _SPACE_MARKER, " ")
        prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
        chunk = Ragged.of_bytes(
            pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, prefixed)
        )
        is_segment_start = (chunk.values == ord(" ")) & self._by_words
        is_segment_start[1:] &= chunk.values[:-1] != ord(" ")
        return split_before(chunk, is_segment_start)

    def count(self, segments: list[bytes]) -> list[int]:
        encoded = self._model.encode(
            [segment[1:] for segment in segments], num_threads=1
        )
        return [len(ids) + (segment == b" ") for segment, ids in zip(segments, encoded)]

    def vocabulary(self) -> list[bytes]:
        decoded = (piece.replace(_SPACE_MARKER, " ") for piece in self._pieces)
        return [piece.encode() for piece in decoded if piece.startswith(" ")]


def get_encoder_class(path: str) -> type[JsonEncoder] | type[SentencePieceEncoder]:
    """Return the encoder class for a ``.json`` or ``.model`` file."""
    for suffix, encoder_class in (
        (".json", JsonEncoder),
        (".model", SentencePieceEncoder),
    ):
        if path.endswith(suffix):
            return encoder_class
    raise ValueError(
        f"{path} is neither a tokenizers .json nor a sentencepiece .model file"
    )


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(
            token["content"].isascii()
            and token["content"].split() == [token["content"]]
            and not (token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
    )
