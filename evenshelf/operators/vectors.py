"""Documents as sparse vectors: rows with a sorted ``terms`` array and their ``weights``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    col,
    collect_list,
    concat_ws,
    count,
    get,
    inline,
    lit,
    rint,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from evenshelf.functions.binding import let
from evenshelf.functions.numbers import total
from evenshelf.operators.skew import TieredLookup


def build_unit_vectors(index: DataFrame, key: str) -> DataFrame:
    """Aggregate a top-k index into L2-normalized vectors, dropping all-zero documents.

    If the index has a term ID column ``number``, the vectors also get a ``numbers`` array.
    """
    term_id_cols = [name for name in index.columns if name == "number"]
    term_ids = [col("entries")[name].alias("numbers") for name in term_id_cols]
    entries = sort_array(collect_list(struct("term", "weight", *term_id_cols))).alias(
        "entries"
    )
    grouped = index.where(col("weight") != 0).groupBy(key).agg(entries)
    weights = col("entries.weight")
    l2_norm = sqrt(aggregate(weights, lit(0.0), lambda acc, w: acc + w * w))
    normalized = let(l2_norm, lambda norm: transform(weights, lambda w: w / norm))
    terms = col("entries.term").alias("terms")
    return grouped.select(key, terms, normalized.alias("weights"), *term_ids)


def fingerprint() -> Column:
    """Return a 128-bit hash shared by vectors that are equal after rounding."""
    rounded = transform("weights", lambda weight: rint(weight * 1e12).cast("long"))
    return concat_ws(
        "-", *(F.hex(xxhash64(lit(seed), "terms", rounded)) for seed in (0, 1))
    )


def components() -> Column:
    """Explode a vector into one row of ``term`` and ``weight`` per component."""
    return inline(arrays_zip("terms", "weights")).alias("term", "weight")


def sum_by_label(
    vectors: DataFrame, label: str, n_labels: int, factor: Column
) -> TieredLookup:
    """Scale the vectors by ``factor`` and sum them per zero-based label.

    The sums may span the whole vocabulary, so they are returned as a lookup keyed by ``term``,
    whose ``sums`` array has one value per label.
    """
    exploded = vectors.select(label, factor.alias("factor"), components())
    scaled_weight = col("weight") * col("factor")
    sums = (
        F.sum(when(col(label) == n, scaled_weight).otherwise(0.0))
        for n in range(n_labels)
    )
    term_sums = exploded.groupBy("term").agg(
        array(*sums).alias("sums"), count("*").alias("df")
    )
    return TieredLookup.of(term_sums, ["term"], "df")


def compute_dot_products(
    vectors: DataFrame, keys: Sequence[str], label_sums: TieredLookup, n_labels: int
) -> DataFrame:
    """Return each vector's ``keys`` and ``dots``, its dot products with the per-label sums."""
    dot_products = (total(col("weight") * get("sums", n)) for n in range(n_labels))
    joined = label_sums.attach(vectors.select(*keys, components()))
    return joined.groupBy(*keys).agg(array(*dot_products).alias("dots"))
