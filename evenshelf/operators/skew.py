"""Skew-resistant joins and window functions that stay parallel in the presence of hot keys."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    log2,
    map_keys,
    map_values,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from evenshelf import limits
from evenshelf.functions.numbers import ceil_div, total
from evenshelf.functions.text import byte_length
from evenshelf.scratch import materialize, materialize_measuring

_WORD_BYTES = 8

# A group smaller than the limit by this factor is faster to process in one task than to split.
_STRAGGLER_SPLIT_FACTOR = 8


class SkewSplit(NamedTuple):
    """Rows of groups that fit in one task, rows of skewed groups (if any), and the total size."""

    light: DataFrame
    heavy: DataFrame | None
    n_rows: int


@dataclass(frozen=True)
class TieredLookup:
    """A lookup table split by key frequency, which its ``count`` column approximates.

    The most frequent keys are broadcast, up to the broadcast limit, and only rows with other keys
    are shuffled. For a vocabulary, this avoids most of the shuffle and removes its hot keys.
    """

    keys: Sequence[str]
    count: str
    common: DataFrame
    rare: DataFrame | None

    @classmethod
    def of(
        cls, lookup: DataFrame, keys: Sequence[str], count_col: str
    ) -> "TieredLookup":
        """Materialize a table with one row per key, splitting it if too large to broadcast."""
        limit = limits.max_broadcast_bytes(lookup.sparkSession)
        materialized, n_bytes = materialize_measuring(
            lookup, estimate_table_bytes(lookup)
        )
        if n_bytes <= limit:
            return cls(keys, count_col, materialized, None)

        # Counts have 63 bits, so four tiers per power of two gives at most 253 rows to collect.
        tier = floor(4 * log2(greatest(count_col, lit(1)))).alias("tier")
        tier_sizes = sorted(
            materialized.groupBy(tier)
            .agg(estimate_table_bytes(materialized))
            .collect(),
            reverse=True,
        )
        cumulative_sizes = accumulate(size for _, size in tier_sizes)
        cutoff_tier = next(
            tier_id
            for (tier_id, _), size in zip(tier_sizes, cumulative_sizes)
            if size > limit
        )
        return cls(
            keys,
            count_col,
            materialized.where(tier > cutoff_tier),
            materialized.where(tier <= cutoff_tier),
        )

    def table(self) -> DataFrame:
        """Return the full lookup table."""
        return self.common if self.rare is None else self.common.unionByName(self.rare)

    def attach(self, df: DataFrame) -> DataFrame:
        """Left-join the lookup table to ``df``, which may be scanned twice."""
        if not self.keys:
            return attach(df, self.table(), self.keys)
        joined = join_null_safe(df, broadcast(self.common), self.keys, "left")
        if self.rare is None:
            return joined
        is_matched = col(self.count).isNotNull()
        unmatched = joined.where(~is_matched).select(*df.columns)
        return joined.where(is_matched).unionByName(
            join_null_safe(unmatched, self.rare.hint("merge"), self.keys, "left")
        )


def prepare_lookup_table(lookup: DataFrame) -> DataFrame:
    """Materialize the side of a join that has few rows per key, and add a size-based join hint.

    Within the broadcast limit it is broadcast, so the other side is not shuffled. Otherwise both
    sides are shuffled directly into a sort-merge join. Adaptive query execution (AQE) needs that
    plan shape to split hot keys; it cannot do so when an aggregate feeds the join directly.
    """
    return with_join_hint(*materialize_measuring(lookup, estimate_table_bytes(lookup)))


def estimate_table_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression estimating the uncompressed size of ``df`` in bytes."""
    return total(estimate_row_bytes(df))


def estimate_row_bytes(df: DataFrame) -> Column:
    """Return an expression estimating the uncompressed size of each row in bytes."""
    return sum(
        _estimate_value_bytes(col(field.name), field.dataType) for field in df.schema
    )


def with_join_hint(materialized: DataFrame, n_bytes: int) -> DataFrame:
    """Add a broadcast or merge hint to a table of known size, as in ``prepare_lookup_table``."""
    can_broadcast = n_bytes <= limits.max_broadcast_bytes(materialized.sparkSession)
    return broadcast(materialized) if can_broadcast else materialized.hint("merge")


def attach(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join each row of ``df`` to its row in ``lookup``, using null-safe key equality.

    With no keys, ``lookup`` must have at most one row, whose values are added as scalar subqueries.
    """
    if not keys:
        materialized = materialize(lookup)
        return df.withColumns(
            {name: materialized.select(name).scalar() for name in materialized.columns}
        )
    return join_null_safe(df, prepare_lookup_table(lookup), keys, how)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Equi-join with null keys matching each other, keeping the key columns of ``left``.

    No downstream step relies on this join's partitioning, so Spark is free to split hot keys.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def hash_join(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner-join ``df`` to a much smaller table with one row per key, without buffering ``df``.

    Uses a broadcast hash join if ``lookup`` is within the broadcast limit, and otherwise a shuffle
    hash join with bounded build-side partitions. Hot keys are not split.
    """
    materialized, n_bytes = materialize_measuring(lookup, estimate_table_bytes(lookup))
    if n_bytes <= limits.max_broadcast_bytes(df.sparkSession):
        return df.join(broadcast(materialized), key)
    n_partitions = max(
        get_parallelism(df), -(-n_bytes // limits.max_sort_bytes(df.sparkSession))
    )
    build_side = materialized.repartition(n_partitions, key).hint("shuffle_hash")
    return df.repartition(n_partitions, key).join(build_side, key)


def bloom_filter_by_key(df: DataFrame, filter_keys: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to the keys in ``filter_keys`` without shuffling it, allowing false positives.

    Each key sets one bit in a Bloom filter whose size is capped by the broadcast limit.
    """
    n_words = max(limits.max_broadcast_bytes(df.sparkSession) // (2 * _WORD_BYTES), 1)
    word_index = pmod(shiftright(xxhash64(key), 6), lit(n_words))
    bit_index = xxhash64(key).bitwiseAND(63).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    bitmap = filter_keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_set = (col("_word") == word_index) & (col("_bits").bitwiseAND(bit_mask) != 0)
    return df.join(broadcast(bitmap), is_set, "left_semi")


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, rows_per_task: int
) -> DataFrame:
    """Left-join narrow, distinct rows to a table with one wide row per key, salting hot keys.

    AQE detects skew by input bytes, so it misses a hot key whose rows only become large after the
    join. The lookup row for such a key is replicated once per ``rows_per_task`` matching rows, and
    each row joins to one replica. ``df`` is scanned twice.
    """
    salt_counts = df.groupBy(key).agg(
        ceil_div(F.count("*"), rows_per_task).alias("_copies")
    )
    hot_keys = salt_counts.where(col("_copies") > 1)
    hot_keys, n_bytes = materialize_measuring(hot_keys, estimate_table_bytes(hot_keys))
    if not n_bytes:
        joined = df.join(lookup, key, "left")
    else:
        hot_keys = with_join_hint(hot_keys, n_bytes)
        n_salts = coalesce("_copies", lit(1))
        salts = explode(sequence(lit(0), n_salts - 1))
        salt = pmod(xxhash64(*df.columns), n_salts)
        replicated = lookup.join(hot_keys, key, "left").withColumn("_salt", salts)
        salted = df.join(hot_keys, key, "left").withColumn("_salt", salt)
        joined = salted.join(replicated, [key, "_salt"], "left")
    return joined.select(*df.columns, *lookup.drop(key).columns)


def split_skewed_groups(
    df: DataFrame,
    keys: Sequence[str],
    expansion_factor: Column | None = None,
    stragglers: bool = True,
    overflows: Column | None = None,
) -> SkewSplit:
    """Split ``df`` into groups that fit in one task and groups that are too large.

    With ``stragglers``, smaller groups that would cause straggler tasks also count as too large.
    ``expansion_factor`` is the number of output rows per input row (default 1). ``overflows`` is a
    boolean aggregate that flags additional groups as too large. This scans ``df``, so materialize
    it first if it is expensive to compute.
    """
    group_sizes = df.groupBy(*keys).agg(
        total(lit(1) if expansion_factor is None else expansion_factor).alias("_size"),
        (lit(False) if overflows is None else overflows).alias("_overflows"),
    )
    metrics = total("_size"), F.max("_size"), count_if("_overflows")
    group_sizes, n_rows, max_size, n_overflowing = materialize_measuring(
        group_sizes, *metrics
    )
    limit = limits.max_group_rows(df.sparkSession)
    if stragglers:
        limit = min(
            limit, max(n_rows // get_parallelism(df), limit // _STRAGGLER_SPLIT_FACTOR)
        )
    if (max_size or 0) <= limit and not n_overflowing:
        return SkewSplit(df, None, n_rows)
    if not keys:
        return SkewSplit(df.limit(0), df, n_rows)
    is_heavy = (col("_size") > limit) | col("_overflows")
    heavy_keys = prepare_lookup_table(
        group_sizes.where(is_heavy).drop("_size", "_overflows")
    )
    return SkewSplit(
        join_null_safe(df, heavy_keys, keys, "left_anti"),
        join_null_safe(df, heavy_keys, keys, "left_semi"),
        n_rows,
    )


def with_offset(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    output_col: str,
    amount: Column | None = None,
) -> DataFrame:
    """Add the exclusive prefix sum of ``amount`` within each group as ``output_col``.

    Without ``amount``, this is a zero-based row number. ``order`` must be unique within a group.
    Skewed groups are range-partitioned by ``order``; each range is summed in its own task and then
    offset by the total of the preceding ranges.
    """
    amount = lit(1) if amount is None else amount
    light, heavy, _ = split_skewed_groups(df, keys)
    light_result = light.withColumn(output_col, _sum_preceding(amount, keys, order))
    if heavy is None:
        return light_result

    range_keys = [*keys, "_range"]
    partitioned = materialize(
        heavy.repartitionByRange(*keys, *order).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_totals = partitioned.groupBy(*range_keys).agg(F.sum(amount).alias("_total"))
    range_offsets = range_totals.select(
        *range_keys,
        _sum_preceding(col("_total"), keys, ["_range"]).alias("_range_start"),
    )
    heavy_result = (
        attach(partitioned, range_offsets, range_keys)
        .repartitionById(get_parallelism(df), "_range")
        .withColumn(
            output_col, col("_range_start") + _sum_preceding(amount, range_keys, order)
        )
    )
    return light_result.unionByName(heavy_result.drop("_range", "_range_start"))


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def get_parallelism(df: DataFrame, n_rows: int | None = None) -> int:
    """Return a partition count for steps that fan out rows, where input size is a poor guide.

    It is never below the number of cores. If the output size ``n_rows`` is known, it is otherwise
    capped at what that many rows need.
    """
    spark = df.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if n_rows is not None:
        n_partitions = min(
            n_partitions,
            n_rows * _STRAGGLER_SPLIT_FACTOR // limits.max_group_rows(spark),
        )
    return max(n_partitions, spark.sparkContext.defaultParallelism)


def count_required_tasks(df: DataFrame, n_rows: int) -> int:
    """Return the number of tasks needed to process ``n_rows`` with bounded memory per task."""
    return -(-n_rows // limits.max_task_rows(df.sparkSession))


def count_sort_tasks(df: DataFrame, n_rows: int) -> int:
    """Like ``count_required_tasks``, but with at least enough tasks to use all cores."""
    return max(get_parallelism(df, n_rows), count_required_tasks(df, n_rows))


def _sum_preceding(
    amount: Column, keys: Sequence[str], order: Sequence[Column | str]
) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(amount).over(window), lit(0))


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    word_bytes = lit(_WORD_BYTES).cast("long")
    if isinstance(data_type, StringType | BinaryType):
        return 2 * word_bytes + byte_length(value)
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            word_bytes,
        )
    if isinstance(data_type, ArrayType):
        array_bytes = aggregate(
            value,
            word_bytes,
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
        return coalesce(array_bytes, word_bytes)
    if isinstance(data_type, MapType):
        key_bytes = _estimate_value_bytes(map_keys(value), ArrayType(data_type.keyType))
        return key_bytes + _estimate_value_bytes(
            map_values(value), ArrayType(data_type.valueType)
        )
    return word_bytes
