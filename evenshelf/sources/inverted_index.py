"""Inverted index storage that lets a search read only selected posting blocks of its terms."""

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)

from evenshelf.functions.numbers import floor_div
from evenshelf.operators.postings import BLOCK_SIZE, build_posting_blocks, unpack_blocks
from evenshelf.operators.skew import (
    attach,
    estimate_table_bytes,
    with_join_hint,
    with_offset,
)
from evenshelf.scratch import materialize_measuring
from evenshelf.sources import files
from evenshelf.sources.index_store import IndexNotFoundError
from evenshelf.sources.tables import save

POSTING_BLOCKS_SCHEMA = (
    "term string, block int, n_postings int, first_entry long, last_entry long, "
    "max_weight double, entry_ids array<long>, weights array<double>"
)
_SEARCH_METADATA_SCHEMA = (
    "scope long, min_weight double, stripe int, slot int, bucket int"
)
_BLOCK_KEY = ["term", "scope", "block"]

# Each term hashes to one slot. Each bucket partition of the index holds a range of slots.
_NUM_TERM_SLOTS = 16_384
_SLOTS_PER_BUCKET = 256

# Each run of a term's blocks hashes to a stripe, so Parquet can skip row groups by stripe.
_STRIPES, _BLOCKS_PER_STRIPE = 65_536, 32
_POSTING_WRITE_OPTIONS = {
    "parquet.block.row.count.limit": "128",
    "maxRecordsPerFile": "262144",
}


@dataclass(frozen=True)
class InvertedIndex:
    """A directory of posting ``blocks``, indexed entities (``owners``) and stop words.

    A ``scope`` identifies a group of entities ranked together. Each block belongs to one scope.
    """

    spark: SparkSession
    folder: str

    def create(
        self,
        weights: DataFrame,
        entities: DataFrame,
        key: str,
        stop_words: Collection[str],
        block_size: int = BLOCK_SIZE,
        within: str | None = None,
    ) -> None:
        """Build the index from ``weights`` (key, term, weight). ``entities`` has one row per key.

        Postings store numeric IDs. Keys other than entry_id get IDs in order to keep tie-breaking.
        All entities share one scope unless ``within`` names a grouping column in both tables.
        """
        if files.list_child_names(self.spark, self.folder):
            raise FileExistsError(f"{self.folder} is not empty")
        entities_with_ids = (
            entities
            if key == "entry_id"
            else with_offset(entities, [], [key], "entry_id")
        )
        if within:
            scopes = entities_with_ids.groupBy(within).agg(
                F.min("entry_id").alias("scope")
            )
            entities_with_ids, weights = (
                attach(df, scopes, [within]) for df in (entities_with_ids, weights)
            )
        entities_with_ids = save(entities_with_ids, f"{self.folder}/owners")
        if key != "entry_id":
            weights = attach(
                weights, entities_with_ids.select(key, "entry_id"), [key], "inner"
            )
        blocks = build_posting_blocks(weights, block_size, ["scope"] if within else [])
        write_posting_blocks(blocks, f"{self.folder}/blocks")
        stop_words_col = lit(list(stop_words)).cast("array<string>").alias("stop_words")
        self.spark.range(0, 1, 1, 1).select(stop_words_col).write.parquet(
            f"{self.folder}/settings"
        )

    def stop_words(self) -> list[str]:
        """Return the stop words used to build the index. Fails if the index is incomplete."""
        settings_path = f"{self.folder}/settings"
        if not files.exists(self.spark, f"{settings_path}/_SUCCESS"):
            raise IndexNotFoundError(f"{self.folder} holds no complete inverted index")
        return (
            self.spark.read.schema("stop_words array<string>")
            .parquet(settings_path)
            .first()[0]
        )

    def owners(self) -> DataFrame:
        """Return every book or shelf, even those with no terms, with ``entry_id`` and any ``scope``."""
        return self.spark.read.parquet(f"{self.folder}/owners")

    def headers(self, terms: DataFrame) -> DataFrame:
        """Return each block's ID range and min/max weight for ``terms``, without reading postings."""
        header_cols = [
            *_BLOCK_KEY,
            "first_entry",
            "last_entry",
            "min_weight",
            "max_weight",
        ]
        return _filter_by_terms(self._blocks, terms).select(*header_cols)

    def read(self, selected_blocks: DataFrame) -> DataFrame:
        """Expand each (term, scope, block) row into that block's (entry_id, weight) postings."""
        selected_blocks, slots, stripes, n_bytes = materialize_measuring(
            selected_blocks,
            collect_set(_term_slot_expr()),
            collect_set(_stripe_expr()),
            estimate_table_bytes(selected_blocks),
        )
        candidates = _filter_by_slots(self._blocks, slots).where(
            _isin_expr("stripe", stripes)
        )
        blocks = candidates.select(*_BLOCK_KEY, "entry_ids", "weights")
        matched = blocks.join(with_join_hint(selected_blocks, n_bytes), _BLOCK_KEY)
        return unpack_blocks(matched, selected_blocks.columns)

    @cached_property
    def _blocks(self) -> DataFrame:
        return _read_blocks(self.spark, f"{self.folder}/blocks")


def write_posting_blocks(blocks: DataFrame, folder: str) -> DataFrame:
    """Write blocks in small row groups, partitioned by slot range and sorted by term slot."""
    scoped_blocks = blocks
    if "scope" not in blocks.columns:
        scoped_blocks = blocks.withColumn("scope", lit(0).cast("long"))
    sort_cols = ["bucket", "slot", *_BLOCK_KEY]
    metadata_cols = {
        "min_weight": array_min("weights"),
        "stripe": _stripe_expr(),
        "slot": _term_slot_expr(),
        "bucket": (_term_slot_expr() / _SLOTS_PER_BUCKET).cast("int"),
    }
    # Range partitioning samples, computing every block twice. Rebalancing splits large buckets.
    sorted_blocks = (
        scoped_blocks.withColumns(metadata_cols)
        .hint("rebalance", "bucket")
        .sortWithinPartitions(*sort_cols)
    )
    sorted_blocks.write.options(**_POSTING_WRITE_OPTIONS).partitionBy("bucket").parquet(
        folder
    )
    return _read_blocks(blocks.sparkSession, folder).select(*blocks.columns)


def read_postings(spark: SparkSession, folder: str, terms: DataFrame) -> DataFrame:
    """Read all postings for any number of terms, pruning partitions and row groups by slot."""
    return unpack_blocks(_filter_by_terms(_read_blocks(spark, folder), terms))


def _filter_by_terms(blocks: DataFrame, terms: DataFrame) -> DataFrame:
    slots = [slot for (slot,) in terms.select(_term_slot_expr()).distinct().collect()]
    return _filter_by_slots(blocks, slots).join(
        terms.select("term"), "term", "left_semi"
    )


def _filter_by_slots(blocks: DataFrame, slots: Collection[int]) -> DataFrame:
    buckets = {slot // _SLOTS_PER_BUCKET for slot in slots}
    return blocks.where(_isin_expr("bucket", buckets) & _isin_expr("slot", slots))


def _isin_expr(col_name: str, values: Iterable[int]) -> Column:
    """Build a SQL IN predicate, avoiding the JVM call per value that ``isin`` makes."""
    in_list = ", ".join(map(str, sorted(values)))
    return expr(f"{col_name} IN ({in_list})") if in_list else lit(False)


def _term_slot_expr() -> Column:
    return pmod(xxhash64("term"), lit(_NUM_TERM_SLOTS)).cast("int")


def _stripe_expr() -> Column:
    """Hash a block to its stripe. The first run ignores scope, as small scopes are read together."""
    run_index = floor_div(col("block"), _BLOCKS_PER_STRIPE)
    stripe_hash = xxhash64("term", run_index, when(run_index > 0, col("scope")))
    return pmod(stripe_hash, lit(_STRIPES)).cast("int")


def _read_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(
        f"{POSTING_BLOCKS_SCHEMA}, {_SEARCH_METADATA_SCHEMA}"
    ).parquet(folder)
