"""Token counting, with a fast path for pre-tokens known to encode as a single token.

A vocabulary string does not always encode as one token, because rank-ordered merges may never
produce it. Every vocabulary string is therefore encoded once up front, and only those that yield
one token use the fast path. They cover most words in typical text, which then skip merging.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from evenshelf.llm.columns import (
    ChunkFunction,
    map_text_chunks,
    records,
    with_struct_fields,
)
from evenshelf.llm.encoders import Encoder, get_encoder_class
from evenshelf.llm.segments import SegmentCache
from evenshelf.llm.vocabularies import read_tokenizer_file
from evenshelf.llm.words import to_bytes_list


def find_verified_single_tokens(encoder: Encoder) -> list[bytes]:
    """Return the vocabulary strings that encode to exactly one token in isolation."""
    vocab = sorted(set(encoder.vocabulary()))
    return [
        entry for entry, n_tokens in zip(vocab, encoder.count(vocab)) if n_tokens == 1
    ]


def count_tokens(
    docs: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` columns using a ``.model`` or ``.json`` tokenizer.

    Counts match the tokenizer library's for the full text, without BOS/EOS tokens, truncation or
    padding. Special tokens within a text get the library's default handling.

    Both counts are 0 for null or empty text. Rows are counted independently, so duplicates are
    preserved and empty input gives empty output. Existing columns of the same name are overwritten.
    """
    encoder_cls = get_encoder_class(tokenizer_path)
    tokenizer_bytes = read_tokenizer_file(tokenizer_path)
    verified_tokens = find_verified_single_tokens(encoder_cls(tokenizer_bytes))
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        (tokenizer_bytes, verified_tokens)
    )

    def make_chunk_counter() -> ChunkFunction:
        encoder = encoder_cls(tokenizer_bc.value[0])
        single_tokens = pa.array(tokenizer_bc.value[1], pa.large_binary())
        count_cache = SegmentCache(encoder.count)

        def count_chunk(texts: pa.Array) -> pa.Array:
            segments = encoder.split(texts)
            needs_encoding = ~pc.is_in(segments.distinct, single_tokens).to_numpy(
                zero_copy_only=False
            )
            n_tokens = np.ones(len(needs_encoding), np.int64)
            n_tokens[needs_encoding] = count_cache.lookup(
                to_bytes_list(segments.distinct.filter(needs_encoding))
            )
            return records(
                n_bytes=pc.binary_length(texts).cast(pa.int64()),
                n_tokens=segments.spread(n_tokens).sums(),
            )

        return count_chunk

    return with_struct_fields(
        docs,
        map_text_chunks(text_col, make_chunk_counter, "n_bytes long, n_tokens long"),
    )
