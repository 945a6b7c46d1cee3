"""Mine (anchor, positive, hard negative) triplets for contrastive training.

A negative is selected if its score lies in a window below the positive's score: a closer one is
likely to be mislabelled, and a farther one gives no training signal.

The search is exact. Anchors and rows are hash-partitioned into blocks, and each pair of blocks is a
*tile* whose size is bounded regardless of label skew. Each tile multiplies its two matrices in a
residue number system and emits only its top-k rows per window.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from evenshelf.llm.ragged import Ragged
from evenshelf.llm.residues import MAX_PRODUCT, ResidueSystem
from evenshelf.operators.keyed import in_order, top_k
from evenshelf.operators.skew import get_parallelism
from evenshelf.scratch import materialize, store_table

# Approximate number of vector components per block of anchors or rows.
BLOCK_COMPONENTS = 1 << 21

_BLOCK_ROWS = 1 << 15
_SCORE_BATCH_SIZE = 1 << 18
_NO_SCORE = np.iinfo(np.int64).min
_SELECTED_SCHEMA = pa.schema(
    dict.fromkeys(["anchor_id", "window", "vec_id", "score"], pa.int64())
)


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 3,
    percent_window: tuple[int, int] = (50, 95),
    scale: int = 256,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Mine triplets from a table of ``vec_id``, ``embedding`` and ``label``.

    Each component x is quantized to ``floor(scale * x)``, and a row's score is its integer inner
    product with the anchor. An anchor's positives are the top ``n_positives`` other rows with the
    same label. Each gets the top ``n_negatives`` rows with other labels whose score is within
    ``percent_window`` of its own, inclusive; a positive that scores below 0 gets none. Returns
    anchor_id, positive_id, rank (1-based), negative_id, positive_score and negative_score.

    Ties are broken by the smaller id. Rows with a null id, label or vector, or with a null or
    non-finite component, are dropped. Shorter vectors are zero-padded, so an empty one scores 0.
    Rows are deduplicated by id, keeping the smallest by label and vector. Other columns are ignored,
    and empty input returns no rows. Vectors whose scores could overflow 64 bits raise an error.
    """
    min_percent, max_percent = percent_window
    if min(n_positives, n_negatives) < 1 or not 0 <= min_percent < max_percent <= 100:
        raise ValueError(
            "the counts must be positive, and the window must lie within 0 to 100"
        )
    tiles = _Tiles.of(
        _quantize_embeddings(embeddings, is_anchor, scale), block_components
    )
    anchors = tiles.rows.where("is_anchor")

    full_range = array(_score_range(lit(-MAX_PRODUCT), lit(MAX_PRODUCT)))
    positives = tiles.best(
        anchors.withColumn("windows", full_range), n_positives, same_label=True
    )
    positives = materialize(
        positives.select(
            "anchor_id",
            (col("rank") - 1).alias("window"),
            col("vec_id").alias("positive_id"),
            col("score").alias("positive_score"),
        )
    )

    one_percent = col("positive_score").cast("decimal(19, 0)") / 100
    negative_range = _score_range(
        ceil(min_percent * one_percent), floor(max_percent * one_percent)
    )
    windows = positives.groupBy(col("anchor_id").alias("vec_id")).agg(
        in_order(negative_range, ["window"]).alias("windows")
    )
    negatives = tiles.best(
        anchors.join(windows, "vec_id"), n_negatives, same_label=False
    )
    return negatives.join(positives, ["anchor_id", "window"]).select(
        "anchor_id",
        "positive_id",
        "rank",
        col("vec_id").alias("negative_id"),
        "positive_score",
        col("score").alias("negative_score"),
    )


@dataclass(frozen=True)
class _Tiles:
    """Materialized integer vectors and the block grid used to score them against the anchors."""

    rows: DataFrame
    system: ResidueSystem
    n_anchor_blocks: int
    n_row_blocks: int

    @classmethod
    def of(cls, vectors: DataFrame, block_components: int) -> "_Tiles":
        rows = store_table(vectors, "vectors")
        n_rows, n_anchors, max_dim, max_squared_norm = rows.agg(
            count("*"), count_if("is_anchor"), F.max("width"), F.max("squared_length")
        ).first()
        # No inner product exceeds the largest squared norm. The margin covers rounding error.
        score_bound = math.ceil(min(max_squared_norm or 0, 2.0**64) * (1 + 1e-6))
        block_rows = min(max(block_components // (max_dim or 1), 1), _BLOCK_ROWS)
        n_anchor_blocks = n_anchors // block_rows + 1
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        n_row_blocks = max(n_rows // block_rows + 1, n_cores // n_anchor_blocks)
        return cls(
            rows, ResidueSystem.covering(score_bound), n_anchor_blocks, n_row_blocks
        )

    def best(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the top ``k`` rows in each of the anchors' ``windows``, with score and rank."""
        system = self.system
        n_tiles = self.n_anchor_blocks * self.n_row_blocks

        def search(tile: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                _search_tile(tile, system, k, same_label), _SELECTED_SCHEMA
            )

        def assign_block(n_blocks: int) -> Column:
            return pmod(xxhash64("vec_id"), lit(n_blocks))

        def replicate_to_tiles(
            df: DataFrame, tile_ids: Column, *extra_cols: str
        ) -> DataFrame:
            return df.select(
                "vec_id",
                "label",
                "vector",
                *extra_cols,
                explode(tile_ids).alias("tile")
            )

        stride = lit(self.n_row_blocks)
        first_tile_id = assign_block(self.n_anchor_blocks) * stride
        anchor_tile_ids = sequence(first_tile_id, first_tile_id + stride - 1)
        row_tile_ids = sequence(
            assign_block(self.n_row_blocks), lit(n_tiles - 1), stride
        )
        replicated = replicate_to_tiles(
            anchors, anchor_tile_ids, "windows"
        ).unionByName(
            replicate_to_tiles(self.rows, row_tile_ids), allowMissingColumns=True
        )
        # A tile's cost is anchors times rows, so the partition count cannot be based on data size.
        n_partitions = min(n_tiles, max(get_parallelism(anchors), self.n_row_blocks))
        candidates = (
            replicated.withColumn("task", (col("tile") % n_partitions).cast("int"))
            .repartitionById(n_partitions, "task")
            .groupBy("task", "tile")
            .applyInArrow(
                search, "anchor_id long, window long, vec_id long, score long"
            )
        )
        return top_k(candidates, ["anchor_id", "window"], [desc("score"), "vec_id"], k)


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """Return one row per valid id, with its quantized ``vector``, dimension and squared norm."""
    components = col("embedding").cast("array<double>")
    is_finite = forall(components, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    # Clipping is safe: a component at this limit makes the squared norm large enough to be rejected.
    clip_limit = lit(2.0**32)
    vector = transform(
        components, lambda x: floor(greatest(least(x * scale, clip_limit), -clip_limit))
    )
    quantized = embeddings.where(is_finite).select(
        col("vec_id").cast("long"),
        "label",
        vector.alias("vector"),
        is_anchor.alias("is_anchor"),
    )
    order_by = ["label", "vector", desc("is_anchor")]
    deduplicated = top_k(
        quantized.dropna(subset=["vec_id", "label"]), ["vec_id"], order_by, 1
    ).drop("rank")
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return deduplicated.withColumns(
        {"width": size("vector"), "squared_length": squared_norm}
    )


def _score_range(min_score: Column, max_score: Column) -> Column:
    return struct(
        min_score.cast("long").alias("lowest"), max_score.cast("long").alias("highest")
    )


def _search_tile(
    tile: pa.Table, system: ResidueSystem, k: int, same_label: bool
) -> Iterator[pa.RecordBatch]:
    """Yield a tile's top-k candidates, one batch of anchors at a time. Only anchors have windows."""
    ids = tile["vec_id"].to_numpy()
    labels = pc.dictionary_encode(tile["label"].combine_chunks()).indices.to_numpy()
    is_anchor = tile["windows"].is_valid().to_numpy()
    # For positives, sort by label so that a batch is only scored against rows with its own labels.
    order = np.lexsort((ids, labels)) if same_label else np.argsort(ids)
    anchors = order[is_anchor[order]]
    rows = order[~is_anchor[order]]
    if not len(anchors) or not len(rows):
        return
    vectors = _pad_rows(Ragged.of_lists(tile["vector"].combine_chunks()), 0)
    min_scores, max_scores = _get_window_bounds(tile["windows"].combine_chunks())
    row_ids = ids[rows]
    row_labels = labels[rows]
    row_residues = system.encode(vectors[rows])

    batch_size = max(_SCORE_BATCH_SIZE // len(rows), 1)
    for start in range(0, len(anchors), batch_size):
        batch = anchors[start : start + batch_size]
        row_slice = slice(0, len(rows))
        if same_label:
            row_slice = slice(
                *np.searchsorted(row_labels, [labels[batch[0]], labels[batch[-1]] + 1])
            )
        scores = system.inner_products(
            system.encode(vectors[batch]), row_residues[:, row_slice]
        )
        is_eligible = (labels[batch, None] == row_labels[row_slice]) == same_label
        is_eligible &= ids[batch, None] != row_ids[row_slice]
        for window in range(min_scores.shape[1]):
            is_candidate = is_eligible & (scores <= max_scores[batch, window, None])
            anchor_idx, row_idx = _pop_top_k(
                np.where(is_candidate, scores, _NO_SCORE), min_scores[batch, window], k
            )
            window_ids = np.full(len(anchor_idx), window)
            columns = [
                ids[batch[anchor_idx]],
                window_ids,
                row_ids[row_slice][row_idx],
                scores[anchor_idx, row_idx],
            ]
            yield pa.record_batch(columns, _SELECTED_SCHEMA)


def _pop_top_k(
    scores: np.ndarray, min_scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (row, column) indices of each row's top ``k`` scores at or above its minimum.

    Ties go to the first column. Selected scores are overwritten in place with ``_NO_SCORE``.
    """
    rows = np.arange(len(scores))
    top_indices = np.empty((min(k, scores.shape[1]), len(scores)), np.int64)
    meets_min = np.empty(top_indices.shape, bool)
    for rank in range(len(top_indices)):
        top_indices[rank] = scores.argmax(axis=1)
        meets_min[rank] = scores[rows, top_indices[rank]] >= min_scores
        scores[rows, top_indices[rank]] = _NO_SCORE
    return np.nonzero(meets_min)[1], top_indices[meets_min]


def _get_window_bounds(windows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower and upper bounds of each row's windows, padded with empty ranges."""
    offsets = windows.offsets.to_numpy()
    flattened = windows.flatten()
    min_scores, max_scores = (
        Ragged(field.to_numpy(), offsets - offsets[0]) for field in flattened.flatten()
    )
    return _pad_rows(min_scores, 1), _pad_rows(max_scores, 0)


def _pad_rows(rows: Ragged, fill_value: int) -> np.ndarray:
    width = rows.lengths.max()
    matrix = np.full((len(rows.lengths), width), fill_value, np.int64)
    matrix[np.arange(width) < rows.lengths[:, None]] = rows.values
    return matrix
