"""Find shelves that share books. Each input row has a ``shelf_url`` and a ``book_id``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from evenshelf.functions.numbers import ceil_div
from evenshelf.operators.graph import connected_components
from evenshelf.operators.skew import TieredLookup, get_parallelism, prepare_lookup_table
from evenshelf.scratch import materialize

SHELVES_PER_TILE = 512


def compute_shelf_overlap(
    shelf_entries: DataFrame, shelves_per_tile: int = SHELVES_PER_TILE
) -> DataFrame:
    """Return each pair of shelves with a book in common: shelf_a < shelf_b, n_shared and jaccard.

    Pairs come from a self-join on ``book_id``. To avoid skew, the shelves of a very popular book
    are hashed into tiles and each tile pair becomes a separate join key, which spreads that book's
    output across many tasks.
    """
    shelf_books = _distinct_shelf_books(shelf_entries)
    n_tiles = ceil_div(col("count"), shelves_per_tile).alias("n_tiles")
    shared_books = (
        shelf_books.groupBy("book_id")
        .count()
        .where(col("count") > 1)
        .select("book_id", n_tiles)
    )
    shelf_sizes = shelf_books.groupBy("shelf_url").agg(count("*").alias("size"))
    shared_entries = shelf_books.join(
        prepare_lookup_table(shared_books), "book_id"
    ).join(prepare_lookup_table(shelf_sizes), "shelf_url")
    join_keys = ["book_id", "tile_a", "tile_b"]
    tile = pmod(xxhash64("shelf_url"), "n_tiles")

    def build_join_side(
        suffix: str, other_suffix: str, other_tiles: Column
    ) -> DataFrame:
        return shared_entries.select(
            "book_id",
            col("shelf_url").alias(f"shelf_{suffix}"),
            col("size").alias(f"size_{suffix}"),
            tile.alias(f"tile_{suffix}"),
            explode(other_tiles).alias(f"tile_{other_suffix}"),
        ).repartition(get_parallelism(shelf_entries), *join_keys)

    pair_cols = ("shelf_a", "shelf_b")
    n_shared = count("*")
    jaccard = n_shared / (F.max(col("size_a") + col("size_b")) - n_shared)
    return (
        build_join_side("a", "b", sequence(tile, col("n_tiles") - 1))
        .join(
            build_join_side("b", "a", sequence(lit(0), tile)).hint("merge"), join_keys
        )
        .where((col("tile_a") < col("tile_b")) | (col("shelf_a") < col("shelf_b")))
        .groupBy(
            least(*pair_cols).alias("shelf_a"), greatest(*pair_cols).alias("shelf_b")
        )
        .agg(n_shared.alias("n_shared"), jaccard.alias("jaccard"))
    )


def find_shelf_families(shelf_entries: DataFrame) -> DataFrame:
    """Label each shelf with its ``family``: the lowest shelf URL in its connected component.

    Shelves are connected by shared books. Also returns each family's n_shelves and distinct
    n_books. A book's shelves are linked only to its lowest shelf URL, which yields the same
    components with one edge per shelf-book pair.
    """
    shelf_books = _distinct_shelf_books(shelf_entries)
    first_shelves = materialize(
        shelf_books.groupBy("book_id").agg(F.min("shelf_url").alias("target"))
    )
    edges = shelf_books.withColumnRenamed("shelf_url", "source").join(
        first_shelves, "book_id"
    )
    labels = connected_components(edges).withColumnRenamed("node", "shelf_url")

    # Count each book only on its first shelf, so a family's distinct book count is a plain sum.
    book_counts = first_shelves.groupBy(col("target").alias("shelf_url")).count()
    shelves = materialize(
        shelf_books.select("shelf_url")
        .distinct()
        .join(book_counts, "shelf_url", "left")
        .join(labels.hint("merge"), "shelf_url", "left")
        .withColumn("component", coalesce("component", "shelf_url"))
    )
    families = shelves.groupBy("component").agg(
        F.min("shelf_url").alias("family"),
        count("*").alias("n_shelves"),
        F.sum("count").alias("n_books"),
    )
    with_family = TieredLookup.of(families, ["component"], "n_shelves").attach(shelves)
    return with_family.drop("component", "count")


def _distinct_shelf_books(shelf_entries: DataFrame) -> DataFrame:
    return materialize(shelf_entries.select("shelf_url", "book_id").distinct())
