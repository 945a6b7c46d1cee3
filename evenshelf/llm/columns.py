"""Helpers for adding computed columns to a DataFrame of texts, in size-bounded chunks."""

from collections.abc import Callable, Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct

from evenshelf.functions.binding import expand_struct

CHUNK_BYTES = 2 << 20

ChunkFunction = Callable[[pa.Array], pa.Array]


def whole_text(name: str) -> Column:
    """Return the named column as valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a column name that does not collide with any in ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{prefix}_{suffix}") not in existing_names
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating it once per row and replacing same-named columns."""
    temp_col = unique_column_name(df, "record")
    struct_df = df.withColumn(temp_col, struct_col)
    field_names = struct_df.schema[temp_col].dataType.names
    return (
        struct_df.drop(*field_names)
        .select("*", expand_struct(col(temp_col)))
        .drop(temp_col)
    )


def filter_by_struct(
    df: DataFrame, struct_col: Column, predicate: Callable[[Column], Column]
) -> DataFrame:
    """Return the unmodified rows whose struct satisfies ``predicate``, evaluating it once per row."""
    temp_col = unique_column_name(df, "verdict")
    struct_df = with_struct_fields(df, struct(struct_col.alias(temp_col)))
    return struct_df.where(predicate(col(temp_col))).drop(temp_col)


def iter_chunk_slices(texts: pa.Array, n_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of about ``n_bytes`` of whole texts, to bound the memory use of vectorized code."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_points = np.flatnonzero(np.diff(end_offsets // n_bytes)) + 1
    return (
        slice(*bounds)
        for bounds in pairwise([0, *split_points.tolist(), len(texts)])
        if len(texts)
    )


def map_text_chunks(
    text: str,
    make_chunk_fn: Callable[[], ChunkFunction],
    return_type: str,
    n_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply an Arrow UDF to chunks of whole texts, treating nulls as empty strings.

    ``make_chunk_fn`` runs once per task and returns the function that processes that task's chunks.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunk_fn = None
        for texts in batches:
            chunk_fn = chunk_fn or make_chunk_fn()
            for chunk_slice in iter_chunk_slices(texts, n_bytes):
                yield chunk_fn(texts[chunk_slice])

    return arrow_udf(process_batches, return_type)(whole_text(text))


def records(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
