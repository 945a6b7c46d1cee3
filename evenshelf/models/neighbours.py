"""Approximate nearest-neighbour search for similar books using locality-sensitive hashing (LSH).

A weighted MinHash samples one term from a vector with probability equal to its squared weight, so
the collision probability of two vectors approximates their similarity (Moulton and Jiang,
"Maximally consistent sampling and the Jaccard index of probability distributions", 2018). Sorting
by a few such hashes places similar documents next to each other. Each of several sort orders is
split into blocks, so a frequent term's bucket is subdivided by the subsequent hashes rather than
truncated. Cosine similarities within a block are exact. Vectors are shuffled once per sort order,
so they are packed to reduce shuffle size.

Duplicate entries of one book could fill entire blocks. To compensate, each entry is also scored
against the top neighbours found by any entry of the same book. These steps scale linearly with
corpus size.

With a fixed block size, recall drops as the corpus grows. The search is therefore audited against
brute-force results for a sample of documents. Until it recovers most of the sample's true top-k
similarity, each pass doubles the number of nearby blocks that every block is compared with. Once
that would cost as much as comparing all pairs, it falls back to an exact all-pairs comparison.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    log,
    posexplode,
    sequence,
    shiftrightunsigned,
    transform,
    when,
    xxhash64,
    zip_with,
)

from evenshelf.functions.binding import let
from evenshelf.functions.numbers import floor_div, desc_rounded, total
from evenshelf.models.packed_vectors import VectorPacker
from evenshelf.operators.keyed import top_k
from evenshelf.operators.skew import (
    get_parallelism,
    prepare_lookup_table,
    salted_join,
    with_offset,
)
from evenshelf.operators.tfidf import Vocabulary
from evenshelf.scratch import materialize, materialize_measuring

MIN_COSINE = 1e-6
COSINE_DECIMALS = 9
N_SORT_ORDERS = 12
DOCUMENTS_PER_BLOCK = 256
AUDIT_SAMPLE_SIZE = 256
MIN_AUDIT_SIMILARITY_RATIO = 0.9

_HASHES_PER_ORDER = 3
_PAIRS_PER_TASK = 10_000
_TERMS_PER_BATCH = 16_384
_PAIRS_SCHEMA = "book_id long, entry_id long, neighbour_id long, cosine double"


def find_similar_books(
    vectors: DataFrame,
    k: int = 5,
    n_orders: int = N_SORT_ORDERS,
    block_size: int = DOCUMENTS_PER_BLOCK,
    vocabulary: Vocabulary | None = None,
) -> DataFrame:
    """Return up to ``k`` neighbours per document as entry_id, neighbour_id, exact cosine and rank.

    ``vectors`` must contain unit vectors with an entry_id and a book_id. Entries of the same book
    are never neighbours of each other. More sort orders or larger blocks improve first-pass recall.

    If the vectors were weighted with a numbered ``vocabulary``, pass it for much better compression.
    """
    # Replace terms with fixed-width hashes to make shuffles and comparisons cheaper.
    term_hashes = transform("terms", lambda term: xxhash64(term))
    vectors = vectors.withColumn("terms", term_hashes).repartition(
        get_parallelism(vectors), "entry_id"
    )
    packer = VectorPacker.of(vocabulary)
    packed = packer.pack("terms" if vocabulary is None else "numbers", "weights").alias(
        "packed"
    )
    vectors = vectors.select(
        "entry_id", "book_id", packed, _compute_lsh_hashes(n_orders).alias("picks")
    )
    vectors, n_documents = materialize_measuring(vectors, count("*"))
    blocks = _blocks(vectors, n_orders, block_size)
    n_blocks = -(-n_documents // block_size)
    vectors = vectors.drop("picks")
    is_audited, baseline_sum = _compute_audit_baseline(vectors, packer, blocks, k)

    matches = None
    for block_pairs in _iter_block_pair_passes(blocks, n_orders, n_blocks):
        grouped = block_pairs.join(vectors, "entry_id").groupBy(
            "order", "block", "partner"
        )
        pairs = grouped.applyInArrow(
            lambda block: _top_k_in_block(block, packer, k), _PAIRS_SCHEMA
        )
        if matches is not None:
            pairs = pairs.unionByName(matches.drop("rank"))
        matches = materialize(
            _top_k_neighbours(pairs.repartition("entry_id"), ["book_id", "entry_id"], k)
        )
        extra_pairs = _score_candidates_across_copies(vectors, packer, matches, k)
        neighbours, audit_sum = materialize_measuring(
            _top_k_neighbours(
                matches.unionByName(extra_pairs, allowMissingColumns=True),
                ["entry_id"],
                k,
            ),
            total(when(is_audited, col("cosine"))),
        )
        if audit_sum >= MIN_AUDIT_SIMILARITY_RATIO * baseline_sum:
            break
    return neighbours


def _compute_audit_baseline(
    vectors: DataFrame, packer: VectorPacker, blocks: DataFrame, k: int
) -> tuple[Column, float]:
    """Return a predicate for the audit sample and the sum of its exact top-k cosines."""
    sample = vectors.orderBy(xxhash64("entry_id")).limit(AUDIT_SAMPLE_SIZE).toArrow()
    sample_broadcast = vectors.sparkSession.sparkContext.broadcast(sample)

    def search_block(block: pa.Table) -> pa.Table:
        queries = sample_broadcast.value
        candidates = block.filter(
            ~np.isin(block["entry_id"], queries["entry_id"])
        ).select(queries.column_names)
        return _top_k_in_block(
            pa.concat_tables([queries, candidates.cast(queries.schema)]),
            packer,
            k,
            len(queries),
        )

    corpus = blocks.where(col("order") == 0).join(vectors, "entry_id")
    exact_top_k = _top_k_neighbours(
        corpus.groupBy("block").applyInArrow(search_block, _PAIRS_SCHEMA),
        ["entry_id"],
        k,
    )
    is_audited = col("entry_id").isin(sample["entry_id"].to_pylist())
    return is_audited, exact_top_k.agg(total(col("cosine"))).first()[0]


def _iter_block_pair_passes(
    blocks: DataFrame, n_orders: int, n_blocks: int
) -> Iterator[DataFrame]:
    """Yield, for each pass, the entries of the (``block``, ``partner``) pairs not yet compared.

    Together, the passes cover every pair of entries.
    """
    block, partner = col("block"), col("partner")
    yield blocks.withColumn("partner", block)
    mask_start = 1
    while mask_start < n_blocks:
        mask_end = 2 * mask_start
        if n_orders * mask_start >= n_blocks - mask_start:
            blocks = blocks.where(col("order") == 0)
            mask_end = 1 << (n_blocks - 1).bit_length()
        # XOR is its own inverse, so the same mask maps each block of a pair to the other.
        with_masks = blocks.withColumn(
            "bits", explode(sequence(lit(mask_start), lit(mask_end - 1)))
        )
        paired = with_masks.withColumn("partner", block.bitwiseXOR(col("bits"))).drop(
            "bits"
        )
        yield paired.where(partner < n_blocks).withColumns(
            {"block": least(block, partner), "partner": greatest(block, partner)}
        )
        mask_start = mask_end


def _compute_lsh_hashes(n_orders: int) -> Column:
    """Compute a vector's weighted MinHash signature. Each sort order uses a slice as its key."""

    def compute_minhash(seed: Column) -> Column:
        def draw_exponential(term: Column, weight: Column) -> Column:
            uniform = (shiftrightunsigned(xxhash64(term, seed), 11) + 1) / 2.0**53
            return -log(uniform) / (weight * weight)

        def get_argmin_term(draws: Column) -> Column:
            return get("terms", array_position(draws, array_min(draws)).cast("int") - 1)

        return xxhash64(
            let(zip_with("terms", "weights", draw_exponential), get_argmin_term), -seed
        )

    seeds = sequence(lit(1), lit(n_orders + _HASHES_PER_ORDER - 1))
    return transform(seeds, compute_minhash)


def _blocks(signatures: DataFrame, n_orders: int, block_size: int) -> DataFrame:
    """Assign each entry to a ``block`` in every sort ``order``."""
    sort_keys = array(
        *(F.slice("picks", order + 1, _HASHES_PER_ORDER) for order in range(n_orders))
    )
    keyed = signatures.select("entry_id", posexplode(sort_keys).alias("order", "key"))
    indexed = with_offset(keyed, ["order"], ["key", "entry_id"], "place")
    return indexed.select(
        "entry_id", "order", floor_div(col("place"), block_size).alias("block")
    )


def _top_k_in_block(
    block: pa.Table, packer: VectorPacker, k: int, n_queries: int | None = None
) -> pa.Table:
    """Return the top ``k`` in-block neighbours of every row, or of the first ``n_queries`` rows."""
    entry_ids = block["entry_id"].to_numpy()
    book_ids = block["book_id"].to_numpy()
    row, term, weight = packer.unpack(block["packed"].combine_chunks())
    _, term, doc_freq = np.unique(term, return_inverse=True, return_counts=True)
    # Terms that occur in only one document contribute to no cosine, so map them to unused column 0.
    column = (np.cumsum(doc_freq > 1) * (doc_freq > 1))[term]
    cosines = np.zeros((len(entry_ids[:n_queries]), len(entry_ids)))
    for start in range(1, column.max() + 1, _TERMS_PER_BATCH):
        in_batch = (column >= start) & (column < start + _TERMS_PER_BATCH)
        matrix = np.zeros((len(entry_ids), column[in_batch].max() + 1 - start))
        matrix[row[in_batch], column[in_batch] - start] = weight[in_batch]
        cosines += matrix[:n_queries] @ matrix.T

    cosines[book_ids[:n_queries, None] == book_ids] = 0
    id_order = np.argsort(entry_ids)
    query_rows = np.arange(len(cosines))
    top_indices = []
    remaining_scores = cosines.take(id_order, axis=1).round(COSINE_DECIMALS)
    for _ in range(min(k, len(entry_ids))):
        top_indices.append(remaining_scores.argmax(axis=1))
        remaining_scores[query_rows, top_indices[-1]] = -np.inf
    query_idx = np.tile(query_rows, len(top_indices))
    neighbour_idx = id_order[np.array(top_indices, int).ravel()]
    columns = [
        book_ids[query_idx],
        entry_ids[query_idx],
        entry_ids[neighbour_idx],
        cosines[query_idx, neighbour_idx],
    ]
    return pa.table(columns, ["book_id", "entry_id", "neighbour_id", "cosine"])


def _score_candidates_across_copies(
    vectors: DataFrame, packer: VectorPacker, matches: DataFrame, k: int
) -> DataFrame:
    book_neighbours = _top_k_neighbours(matches, ["book_id"], k).select(
        "book_id", "neighbour_id"
    )
    pairs = vectors.join(prepare_lookup_table(book_neighbours), "book_id").select(
        "entry_id", "neighbour_id"
    )
    unscored_pairs = materialize(
        pairs.join(matches, ["entry_id", "neighbour_id"], "left_anti")
    )
    query_vectors = vectors.select("entry_id", col("packed").alias("own"))
    neighbour_vectors = query_vectors.toDF("neighbour_id", "other")
    with_neighbours = salted_join(
        unscored_pairs, neighbour_vectors, "neighbour_id", _PAIRS_PER_TASK
    )
    cosine = packer.dot("own", "other").alias("cosine")
    return with_neighbours.join(query_vectors, "entry_id").select(
        "entry_id", "neighbour_id", cosine
    )


def _top_k_neighbours(pairs: DataFrame, group_keys: list[str], k: int) -> DataFrame:
    deduplicated = pairs.groupBy(*group_keys, "neighbour_id").agg(
        F.max("cosine").alias("cosine")
    )
    order_by = [desc_rounded("cosine", COSINE_DECIMALS), "neighbour_id"]
    return top_k(deduplicated, group_keys, order_by, k).where(
        col("cosine") > MIN_COSINE
    )
