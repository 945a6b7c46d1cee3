"""Exact Jaccard verification on full shingle sets, within clusters of candidate pairs.

A cluster (the ``hood`` column) is a connected component of the candidate graph. One that fits in a
single block is resolved there. An oversized cluster is partitioned into several blocks, and its
most central document, the pivot, is replicated to each. Near-duplicates match the pivot, so the
work is linear in their number.

A member with no path to the pivot is a stray (``is_stray``). Groups of connected members are
ranked, so any missing edge would join a stray to a higher-ranked group. Counting the shingles that
appear in no higher-ranked group rules out such an edge for most strays. If many remain, they are
first grouped with their nearest neighbours and pruned again, purely as an optimization. Each
remaining stray is then compared with every member of its cluster, so no edge within a cluster is
missed, regardless of its size.

These comparisons run on packed ``tiles``, so each text is shuffled once and a task holds two tiles
at a time. Pages generated from one template have no unique shingles, so almost none are pruned. For
such a cluster, the number of tile comparisons is quadratic in the number of tiles.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    exists,
    explode,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from evenshelf.functions.numbers import ceil_div, total
from evenshelf.llm.shingles import compute_intersection_sizes, build_shingle_sets
from evenshelf.llm.tiles import Tile, find_similarity_edges
from evenshelf.operators.graph import connected_components
from evenshelf.operators.keyed import top_k
from evenshelf.operators.skew import (
    prepare_lookup_table,
    estimate_table_bytes,
    with_join_hint,
)
from evenshelf.scratch import materialize, materialize_measuring, store_table

BLOCK_DOCS = 128
BLOCK_BYTES = 4 << 20

# A tile holds up to this many blocks' worth of documents, but only two blocks' worth of bytes.
TILE_BLOCKS = 16

_TILE_BYTES = 2 * BLOCK_BYTES
_FEW_LANES = 8
_N_NEAREST_NEIGHBOURS = 4
_LINKED_SCHEMA = "hood long, doc_id long, leader long, size long, is_stray boolean, extras array<long>"


@dataclass(frozen=True)
class Confirmer:
    """Matches documents whose ``width``-word shingle sets meet a Jaccard similarity ``threshold``."""

    threshold: Fraction
    width: int
    block_docs: int = BLOCK_DOCS

    def components(self, texts: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return the smallest reachable id, as ``component_id``, for each ``doc_id`` with a match.

        ``texts`` has ``doc_id`` and ``text`` columns; ``candidates`` comes from
        ``forest.find_candidate_pairs``. The document with the smallest id in each component may be
        omitted.
        """
        clusters = prepare_lookup_table(
            connected_components(candidates).toDF("doc_id", "hood")
        )
        members = store_table(texts.join(clusters, "doc_id").distinct(), "members")
        block_counts, max_blocks = self._block_counts(members, "n_blocks", at_least=2)
        members = members.join(block_counts, "hood", "left").fillna({"n_blocks": 1})
        members = members.withColumn("is_pivot", lit(False))

        block_members = members.withColumn("block", _assign_block_id("n_blocks"))
        oversized = members.where(col("n_blocks") > 1)
        if max_blocks:
            pivots = _select_pivots(oversized, candidates).withColumn(
                "block", _explode_block_ids("n_blocks")
            )
            block_members = block_members.unionByName(
                pivots.withColumn("is_pivot", lit(True))
            )
        block_results = store_table(
            self._link_within(block_members, "hood", "block"), "links"
        )

        is_oversized = col("is_stray").isNotNull()
        resolved = _build_edges(block_results.where(~is_oversized)).toDF(
            "doc_id", "component_id"
        )
        if not max_blocks:
            return resolved
        edges = self._complete_links(
            oversized, block_results.where(is_oversized), candidates
        )
        return resolved.unionByName(_assign_component_ids(edges))

    def _complete_links(
        self, oversized: DataFrame, block_results: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        edges = _build_edges(block_results)
        initial_rank = struct(~col("is_stray"), "leader")
        strays = self._hopeful_strays(
            oversized, block_results.withColumn("rank", initial_rank)
        )
        _, max_stray_blocks = self._block_counts(strays, "n_lanes", at_least=1)
        if not max_stray_blocks:
            return edges
        if max_stray_blocks > _FEW_LANES:
            edges = materialize(
                edges.unionByName(self._link_nearest(oversized, strays, candidates))
            )
            strays = self._hopeful_strays(
                oversized, _rank_by_component(block_results, edges)
            )
        return edges.unionByName(self._link_with_all(oversized, strays))

    def _hopeful_strays(self, oversized: DataFrame, ranked: DataFrame) -> DataFrame:
        """Return the strays that overlap higher-ranked groups enough to match a member of some size.

        With threshold t, sets of sizes a and b need an overlap of at least t (a + b) / (1 + t).
        """
        extras = ranked.select(
            "hood", "doc_id", "size", "rank", explode("extras").alias("extra")
        )
        max_ranks = extras.groupBy("hood", "extra").agg(F.max("rank").alias("rank"))
        unshared = extras.join(
            prepare_lookup_table(max_ranks), max_ranks.columns, "left_semi"
        )
        n_shared = col("size") - coalesce("count", lit(0))
        max_match_size = ceil(n_shared * float(1 + 1 / self.threshold)) - col("size")
        min_match_size = floor(col("size") * float(self.threshold))

        # A cluster's number of distinct sizes is bounded by the word count of its longest text.
        sizes = prepare_lookup_table(
            ranked.groupBy("hood").agg(collect_set("size").alias("sizes"))
        )
        matchable = (
            ranked.where("is_stray")
            .join(
                unshared.groupBy("doc_id", "size").count(), ["doc_id", "size"], "left"
            )
            .join(sizes, "hood")
            .where(
                exists(
                    "sizes", lambda size: size.between(min_match_size, max_match_size)
                )
            )
        )
        return oversized.join(
            prepare_lookup_table(matchable.select("doc_id")), "doc_id", "left_semi"
        )

    def _link_nearest(
        self, oversized: DataFrame, strays: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        """Find edges within blocks made of each stray and its nearest neighbours in the prefix trees."""
        symmetric_pairs = candidates.union(
            candidates.select("target", "source", "depth")
        )
        stray_pairs = symmetric_pairs.join(
            strays, col("source") == col("doc_id"), "left_semi"
        )
        pair_depths = stray_pairs.groupBy("source", "target").agg(
            F.sum("depth").alias("depth")
        )
        order = [desc("depth"), xxhash64("source", "target")]
        blocks = top_k(pair_depths, ["source"], order, _N_NEAREST_NEIGHBOURS).select(
            col("source").alias("block"),
            explode(array("source", "target")).alias("doc_id"),
        )
        block_members = oversized.join(
            prepare_lookup_table(blocks.distinct()), "doc_id"
        )
        return _build_edges(self._link_within(block_members, "hood", "block"))

    def _link_with_all(self, oversized: DataFrame, strays: DataFrame) -> DataFrame:
        """Compare each tile of strays with itself and with every later tile in its cluster."""
        threshold, width = self.threshold, self.width

        def pack_tile(members: pa.Table) -> pa.Table:
            shingle_sets = build_shingle_sets(members["text"].combine_chunks(), width)
            packed = pa.array(
                [Tile.of(members["doc_id"].to_numpy(), shingle_sets).pack()]
            )
            return members.select(["hood", "tile", "n_met"])[:1].append_column(
                "packed", packed
            )

        def compare_tiles(tile_pair: pa.Table) -> pa.Table:
            unpacked = [
                Tile.unpack(packed) for packed in tile_pair["packed"].to_pylist()
            ]
            return find_similarity_edges(unpacked[0], unpacked[-1], threshold)

        members = self._in_tiles(oversized, strays).groupBy("hood", "tile")
        tiles = members.applyInArrow(
            pack_tile, "hood long, tile long, n_met long, packed array<binary>"
        )
        pair_key = sort_array(array("tile", "other")).alias("pair")
        tile_pairs = tiles.withColumn("other", _explode_block_ids("n_met")).select(
            "hood", pair_key, "packed"
        )
        return tile_pairs.groupBy("hood", "pair").applyInArrow(
            compare_tiles, "source long, target long"
        )

    def _in_tiles(self, oversized: DataFrame, strays: DataFrame) -> DataFrame:
        """Assign members of clusters with strays to a ``tile``, paired with the first ``n_met`` tiles."""

        def count_tiles(condition: Column) -> Column:
            by_rows = ceil_div(count_if(condition), TILE_BLOCKS * self.block_docs)
            by_bytes = ceil_div(
                total(when(condition, octet_length("text"))), _TILE_BYTES
            )
            return greatest(by_rows, by_bytes)

        stray_flags = prepare_lookup_table(
            strays.select("doc_id", lit(True).alias("mark")).distinct()
        )
        members = oversized.join(stray_flags, "doc_id", "left")
        is_stray = col("mark").isNotNull()
        tile_counts = members.groupBy("hood").agg(
            count_tiles(is_stray).alias("n_first"),
            count_tiles(~is_stray).alias("n_later"),
        )
        n_stray_tiles = col("n_first")
        n_other_tiles = col("n_later")
        tile = when(is_stray, _assign_block_id("n_first")).otherwise(
            n_stray_tiles + _assign_block_id("n_later")
        )
        n_comparisons = when(is_stray, n_stray_tiles + n_other_tiles).otherwise(
            n_stray_tiles
        )
        return members.join(
            prepare_lookup_table(tile_counts.where(n_stray_tiles > 0)), "hood"
        ).select(
            "hood", tile.alias("tile"), n_comparisons.alias("n_met"), "doc_id", "text"
        )

    def _block_counts(
        self, members: DataFrame, name: str, at_least: int
    ) -> tuple[DataFrame, int]:
        """Return block counts for clusters needing ``at_least`` blocks or more, and the maximum count."""
        by_rows = ceil_div(count("*"), self.block_docs)
        by_bytes = ceil_div(F.sum(octet_length("text")), BLOCK_BYTES)
        n_blocks = least(greatest(by_rows, by_bytes), count("*"))
        counts = (
            members.groupBy("hood")
            .agg(n_blocks.alias(name))
            .where(col(name) >= at_least)
        )
        counts, n_bytes, max_blocks = materialize_measuring(
            counts, estimate_table_bytes(counts), F.max(name)
        )
        return with_join_hint(counts, n_bytes), max_blocks or 0

    def _link_within(self, block_members: DataFrame, *block: str) -> DataFrame:
        threshold, width = self.threshold, self.width

        def process_block(members: pa.Table) -> pa.Table:
            return _cluster_block(members, threshold, width)

        projected = block_members.select(*block, "doc_id", "text", "is_pivot")
        return projected.groupBy(*block).applyInArrow(process_block, _LINKED_SCHEMA)


def _cluster_block(members: pa.Table, threshold: Fraction, width: int) -> pa.Table:
    """Label each member with its smallest reachable id in the block, and compare it with the pivot."""
    ids = members["doc_id"].to_numpy()
    is_pivot = members["is_pivot"].to_numpy()
    shingle_sets = build_shingle_sets(members["text"].combine_chunks(), width)
    intersection = compute_intersection_sizes(shingle_sets)
    union = shingle_sets.lengths[:, None] + shingle_sets.lengths - intersection
    is_edge = intersection * threshold.denominator >= union * threshold.numerator
    is_edge |= ids[:, None] == ids

    labels = ids
    while (
        (min_labels := np.where(is_edge, labels, labels[:, None]).min(axis=1)) < labels
    ).any():
        labels = min_labels

    is_stray = pa.nulls(len(ids), pa.bool_())
    extras = pa.nulls(len(ids), pa.list_(pa.int64()))
    if is_pivot.any():
        pivot_index = is_pivot.argmax()
        is_stray = labels != labels[pivot_index]
        non_pivot_shingles = shingle_sets.where(
            ~np.isin(shingle_sets.values, shingle_sets.rows()[pivot_index])
        )
        extras = non_pivot_shingles.to_lists().view(pa.list_(pa.int64()))
    columns = [members["hood"], ids, labels, shingle_sets.lengths, is_stray, extras]
    return pa.table(columns, ["hood", "doc_id", "leader", "size", "is_stray", "extras"])


def _select_pivots(oversized: DataFrame, candidates: DataFrame) -> DataFrame:
    """Select the member of each cluster that shares the longest prefixes with its tree neighbours."""
    endpoints = candidates.select(
        explode(array("source", "target")).alias("doc_id"), "depth"
    )
    depths = endpoints.groupBy("doc_id").agg(F.sum("depth").alias("depth"))
    ranked = oversized.select("hood", "doc_id").join(depths, "doc_id")
    deepest = ranked.groupBy("hood").agg(F.max(struct("depth", "doc_id")).alias("best"))
    return oversized.join(
        prepare_lookup_table(deepest.select("best.doc_id")), "doc_id", "left_semi"
    )


def _rank_by_component(block_results: DataFrame, edges: DataFrame) -> DataFrame:
    """Rank members by component: the pivot's component highest, then by descending size."""
    labels = connected_components(edges).toDF("doc_id", "group")
    grouped = block_results.join(prepare_lookup_table(labels), "doc_id", "left")
    grouped = grouped.withColumn("group", coalesce("group", "doc_id"))
    is_stray = bool_and("is_stray")
    ranks = grouped.groupBy("group").agg(
        is_stray.alias("is_stray"), struct(~is_stray, count("*"), "group").alias("rank")
    )
    return grouped.drop("is_stray").join(prepare_lookup_table(ranks), "group")


def _build_edges(block_results: DataFrame) -> DataFrame:
    non_leaders = block_results.where(col("doc_id") != col("leader"))
    return non_leaders.select(
        col("doc_id").alias("source"), col("leader").alias("target")
    )


def _assign_component_ids(edges: DataFrame) -> DataFrame:
    labels = materialize(connected_components(edges))
    min_ids = labels.groupBy("component").agg(F.min("node").alias("component_id"))
    assignments = labels.join(prepare_lookup_table(min_ids), "component")
    return assignments.select(col("node").alias("doc_id"), "component_id")


def _assign_block_id(n_blocks: str) -> Column:
    return pmod(xxhash64("doc_id"), col(n_blocks))


def _explode_block_ids(n_blocks: str) -> Column:
    return explode(sequence(lit(0), col(n_blocks) - 1))
