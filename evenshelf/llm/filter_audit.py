"""Audit how the filters of a cleaning pipeline overlap and what each removes under any ordering.

Each document is reduced to a bitmask with one bit set for every filter it fails. Counts by mask are
additive, so counts from several corpora can be unioned, and they are enough to evaluate any filter
order without rescanning the text.
"""

import json
import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import permutations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_count,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    from_json,
    inline,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    size,
    when,
    xxhash64,
)

from evenshelf.functions.binding import let
from evenshelf.functions.numbers import floor_div, total
from evenshelf.llm.columns import whole_text
from evenshelf.llm.counting_bloom import RepeatSketch
from evenshelf.scratch import materialize_measuring

# With more filters than this, a Shapley count could overflow 64 bits.
MAX_FILTERS = 10
_MAX_PERMUTED_FILTERS = 7
_WORD = r"[^\x20\x09-\x0D]+"


class Filter(NamedTuple):
    """A named document filter. ``fails`` takes the text and its word array; a null result passes.

    Without ``fails``, the filter rejects exact duplicates of a document with a smaller id.
    """

    name: str
    fails: Callable[[Column, Column], Column] | None = None


DEFAULT_FILTERS = (
    Filter("A", lambda text, words: size(words) < 200),
    Filter("B", lambda text, words: 2 * size(array_distinct(words)) < size(words)),
    Filter(
        "C",
        lambda text, words: 100 * _count_uppercase(text)
        > 3 * length(text).cast("long"),
    ),
    Filter("D", lambda text, words: text.rlike("[#$%&*|]")),
    Filter("E"),
)


def flag_documents(
    docs: DataFrame,
    filters: Sequence[Filter] = DEFAULT_FILTERS,
    part_col: str = "lang",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's ``doc_id``, ``part`` and ``mask``, with bit i set if it fails filter i.

    The default filters reject texts that are short, repetitive, heavily uppercase, contain symbols
    or are duplicates. ``docs`` is scanned twice. A counting Bloom filter rules out texts that are
    certainly unique; only the rest are shuffled (one copy per task) and compared in full.

    Null texts and null parts are treated as empty strings. Texts are never truncated. Duplicates
    are detected across all parts, regardless of the other filters. Rows that tie on the smallest id
    all count as originals, so duplicate rows get the same mask. A null id is neither smaller nor
    greater than any other id. Other columns are ignored, and empty input returns no rows.
    """
    bits = _bits(filters)
    texts = docs.select(
        "doc_id",
        coalesce(col(part_col).cast("string"), lit("")).alias("part"),
        whole_text(text_col).alias("text"),
    ).withColumn("digest", xxhash64("text"))

    def build_predicate_mask(words: Column) -> Column:
        conditions = [
            (name, fails(col("text"), words)) for name, fails in filters if fails
        ]
        return sum(
            (when(failed, bits[name]).otherwise(0) for name, failed in conditions),
            lit(0),
        )

    mask = let(regexp_extract_all("text", lit(_WORD), 0), build_predicate_mask)
    flags = texts.select("doc_id", "part", mask.alias("mask"), "digest")
    duplicate_bits = sum(bits[name] for name, fails in filters if not fails)
    if duplicate_bits:
        flags = _flag_exact_duplicates(flags, texts)
        flags = flags.withColumn(
            "mask", col("mask") + duplicate_bits * col("is_copy").cast("int")
        )
    return flags.select("doc_id", "part", "mask")


def count_masks(
    flags: DataFrame,
    labels: DataFrame | None = None,
    classes: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Count documents by ``part`` and ``mask``, returning ``n_docs`` and a count for each class.

    ``classes`` maps names to conditions on ``labels``, a table with a ``doc_id``. A document is in
    a class if any of its label rows meets the condition, so unlabelled documents are in no class.
    """
    classes = classes or {}
    if classes:
        class_flags = [
            bool_or(condition).alias(name) for name, condition in classes.items()
        ]
        flags = flags.join(labels.groupBy("doc_id").agg(*class_flags), "doc_id", "left")
    class_counts = [count_if(name).alias(name) for name in classes]
    return flags.groupBy("part", "mask").agg(count("*").alias("n_docs"), *class_counts)


def audit_filter_orders(
    counts: DataFrame,
    filters: Sequence[Filter] = DEFAULT_FILTERS,
    orders: Iterable[Sequence[str]] | None = None,
    separator: str = "",
) -> DataFrame:
    """Aggregate ``count_masks`` output by part, ``filter_order`` and ``step``, including zeros.

    ``orders`` are sequences of filter names and default to all permutations. The metrics are:

    * ``kept`` and ``removed``: documents that remain after the step, and those it removes.
    * ``redundant``: documents that fail the step's filter but were removed earlier.
    * ``unique_fails``: documents that fail only the step's filter.
    * ``NAME_lost`` for each class: removed documents that belong to the class.
    * ``shapley``: documents removed by the step's filter, summed over all permutations. Divide by
      the number of permutations to get the filter's Shapley value.
    """
    bits = _bits(filters)
    mask = col("mask")
    n_docs = col("n_docs")
    if orders is None and len(filters) > _MAX_PERMUTED_FILTERS:
        raise ValueError(
            f"name the orders to audit beyond {_MAX_PERMUTED_FILTERS} filters"
        )
    steps = _build_steps_literal(
        permutations(bits) if orders is None else orders, bits, separator
    )
    fails_current, fails_earlier = (
        mask.bitwiseAND(col(name)) != 0 for name in ("bit", "earlier")
    )
    is_removed = fails_current & ~fails_earlier
    class_cols = counts.drop("part", "mask", "n_docs").columns

    # Among the filters a document fails, each comes first in the same number of permutations.
    n_orders_first = floor_div(lit(math.factorial(len(filters))), bit_count(mask))
    return (
        counts.select("*", inline(steps))
        .groupBy("part", "filter_order", "step")
        .agg(
            total(when(~fails_current & ~fails_earlier, n_docs)).alias("kept"),
            total(when(is_removed, n_docs)).alias("removed"),
            total(when(fails_current & fails_earlier, n_docs)).alias("redundant"),
            total(when(mask == col("bit"), n_docs)).alias("unique_fails"),
            *(
                total(when(is_removed, col(name))).alias(f"{name}_lost")
                for name in class_cols
            ),
            total(when(fails_current, n_docs * n_orders_first)).alias("shapley"),
        )
    )


def _flag_exact_duplicates(flags: DataFrame, texts: DataFrame) -> DataFrame:
    flags, n_docs = materialize_measuring(flags, count("*"))
    sketch = RepeatSketch.of(flags, col("digest"), n_docs)
    originals = (
        sketch.mark(texts, col("digest"), "is_suspect")
        .where("is_suspect")
        .groupBy("digest", "text")
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id", "digest", lit(True).alias("is_original"))
    )
    # Join on the id rather than the text so that a large duplicate group does not cause skew.
    marked = sketch.mark(flags, col("digest"), "is_suspect")
    marked = marked.join(originals, ["doc_id", "digest"], "left")
    is_duplicate = (
        col("is_suspect") & col("doc_id").isNotNull() & col("is_original").isNull()
    )
    return marked.withColumn("is_copy", is_duplicate)


def _bits(filters: Sequence[Filter]) -> dict[str, int]:
    bits = {name: 1 << i for i, (name, _) in enumerate(filters)}
    if not 0 < len(filters) <= MAX_FILTERS or len(bits) < len(filters):
        raise ValueError(f"give 1 to {MAX_FILTERS} filters with different names")
    return bits


def _build_steps_literal(
    orders: Iterable[Sequence[str]], bits: Mapping[str, int], separator: str
) -> Column:
    steps = [
        {
            "filter_order": separator.join(order),
            "step": i + 1,
            "bit": bits[name],
            "earlier": sum({bits[earlier_name] for earlier_name in order[:i]}),
        }
        for order in dict.fromkeys(map(tuple, orders))
        for i, name in enumerate(order)
    ]
    schema = "array<struct<filter_order string, step int, bit int, earlier int>>"
    return from_json(lit(json.dumps(steps)), schema)


def _count_uppercase(text: Column) -> Column:
    return octet_length(regexp_replace(text, "[^A-Z]+", "")).cast("long")
