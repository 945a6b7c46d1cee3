"""First-fit bin packing of rows by ``weight``, independently within each scope (group of rows).

An item goes to the lowest-numbered bin where ``load + weight <= capacity``. If none fits, it opens
a new bin or, once ``max_bins`` exist, goes to the least-loaded one (the highest-numbered on ties).
Bin 0 always exists. The capacity defaults to the first weight in the scope.

Each placement depends on all earlier ones, so parallelism comes from scopes: Spark shuffles and
sorts the rows, and a task iterates over them in Arrow batches, keeping only bin loads as state. A
scope too large for one task is still packed exactly, using one of two strategies:

* When packing heaviest first, equal integer weights are interchangeable. Spark counts the items of
  each weight, the packer places whole runs, and the placements are joined back to the items. A
  scope with total weight ``W`` has at most ``sqrt(2 W) + 1`` distinct weights, regardless of its
  item count.
* In any other order, the scope is split into stages of bounded size (the ``leg`` column). Each
  stage is a job that resumes from the previous stage's materialized loads, so losing an executor
  costs only one stage. Bins that cannot fit any remaining item are pruned. Stages still run
  sequentially; if that is too slow, ``pack_in_lanes`` trades a few more bins for full parallelism.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_type

from evenshelf import limits
from evenshelf.functions.numbers import floor_div, total
from evenshelf.operators.bins import FirstFitPacker, PlacementRange
from evenshelf.operators.keyed import ValidationResult, in_order, split_valid_rows
from evenshelf.operators.skew import (
    TieredLookup,
    attach,
    get_parallelism,
    join_null_safe,
    split_skewed_groups,
    with_offset,
)
from evenshelf.scratch import materialize, materialize_measuring, new_scratch_path

PackingStep = Callable[[FirstFitPacker, float, int], Iterable[tuple]]

_CONTROL_COLUMNS = ["_carried_bin", "_capacity", "_max_bins", "_count"]
_NO_ROOM = -1
_PLACEMENTS_PER_ROW = 65_536
_NARROW_LANE_BINS, _WIDE_LANE_BINS = 16, 256
_FULL_BIN_THRESHOLD = 0.9


@dataclass(frozen=True)
class _PackingConfig:
    """Packing settings, passed to the packer as columns and read from each scope's first item."""

    capacity: float | None
    max_bins: int | Column | None
    loads: DataFrame | None

    def __post_init__(self) -> None:
        if isinstance(self.max_bins, int) and self.max_bins < 1:
            raise ValueError(f"the bin count must be at least 1, not {self.max_bins}")
        if self.loads is not None and self.capacity is None:
            raise ValueError("continuing from earlier loads needs an explicit capacity")

    def stamp(self, items: DataFrame) -> DataFrame:
        capacity = col("weight") if self.capacity is None else lit(self.capacity)
        max_bins = lit(0 if self.max_bins is None else self.max_bins)
        return items.withColumns(
            {"_capacity": capacity.cast(_infer_load_type(items)), "_max_bins": max_bins}
        )


def validate_items(items: DataFrame, scope: Sequence[str] = ()) -> ValidationResult:
    """Reject items with a null scope column, a null weight or a negative weight."""
    null_checks = [
        when(col(name).isNull(), f"no {name}") for name in [*scope, "weight"]
    ]
    return split_valid_rows(
        items, coalesce(*null_checks, when(col("weight") < 0, "negative weight"))
    )


def pack_heaviest_first(
    items: DataFrame,
    scope: Sequence[str],
    key: str,
    capacity: float | None = None,
    max_bins: int | Column | None = None,
    loads: DataFrame | None = None,
) -> DataFrame:
    """Add each item's ``bin`` using first-fit decreasing, breaking weight ties by ``key``.

    ``max_bins`` may be an expression over the scope columns. Pass ``loads`` (scope, bin, load) to
    resume an earlier packing. ``items`` is scanned more than once.
    """
    order = [desc("weight"), key]
    if not isinstance(items.schema["weight"].dataType, IntegralType):
        return pack_in_order(items, scope, order, capacity, max_bins, loads).drop(
            "load_after"
        )
    config = _PackingConfig(capacity, max_bins, loads)
    regular_items, skewed_items, _ = split_skewed_groups(items, scope, stragglers=False)
    packed = _place_each(config.stamp(regular_items), scope, order, loads).drop(
        "load_after"
    )
    if skewed_items is None:
        return packed
    return packed.unionByName(_pack_equal_weight_runs(skewed_items, scope, key, config))


def pack_in_order(
    items: DataFrame,
    scope: Sequence[str],
    order: Sequence[Column | str],
    capacity: float | None = None,
    max_bins: int | Column | None = None,
    loads: DataFrame | None = None,
) -> DataFrame:
    """Add each item's ``bin`` and that bin's ``load_after``. ``order`` must have no ties."""
    config = _PackingConfig(capacity, max_bins, loads)
    regular_items, skewed_items, _ = split_skewed_groups(items, scope, stragglers=False)
    packed = _place_each(config.stamp(regular_items), scope, order, loads)
    if skewed_items is None:
        return packed
    return packed.unionByName(_pack_in_stages(skewed_items, scope, order, config))


def pack_in_lanes(
    items: DataFrame,
    scope: Sequence[str],
    order: Sequence[Column | str],
    capacity: float,
    lane_size: int,
) -> DataFrame:
    """Add each item's ``bin``, packing each lane of ``lane_size`` consecutive items independently.

    Lanes are packed in parallel, regardless of scope size. The trade-off is that an item never
    uses free space left by an earlier lane. A scope's bins are numbered from 0, and none is empty.
    """
    lane_keys = [*scope, "_lane"]
    numbered = with_offset(items, scope, order, "_place")
    with_lanes = numbered.withColumn("_lane", floor_div(col("_place"), lane_size))
    config = _PackingConfig(capacity, max_bins=None, loads=None)
    packed = materialize(
        _place_each(config.stamp(with_lanes), lane_keys, ["_place"], config.loads)
    )

    bin_ranges = packed.groupBy(*lane_keys).agg(
        F.min("bin").alias("_low"), F.max("bin").alias("_high")
    )
    lane_offsets = with_offset(
        bin_ranges, scope, ["_lane"], "_start", col("_high") - col("_low") + 1
    )
    bin_id = (col("_start") + col("bin") - col("_low")).cast("int")
    return attach(packed, lane_offsets, lane_keys).select(
        *items.columns, bin_id.alias("bin")
    )


def pack_approximately(items: DataFrame, key: str, capacity: int) -> DataFrame:
    """Add each item's ``bin`` fully in parallel, for when any packing with few bins is acceptable.

    Items are hashed into lanes of a few bins each, which are packed in parallel. Nearly full bins
    are kept, and the remaining items are repacked in wider lanes. Bin IDs are non-consecutive
    longs.
    """
    bin_load = F.sum("weight").over(Window.partitionBy("bin"))
    first_pass = _pack_hashed_lanes(items, key, capacity, _NARROW_LANE_BINS)
    first_pass = materialize(
        first_pass.withColumn("_is_full", bin_load >= _FULL_BIN_THRESHOLD * capacity)
    )
    remaining = first_pass.where("NOT _is_full").select(*items.columns)
    second_pass = _pack_hashed_lanes(remaining, key, capacity, _WIDE_LANE_BINS)
    full_bin_items = (
        first_pass.where("_is_full").drop("_is_full").withColumn("bin", 2 * col("bin"))
    )
    return full_bin_items.unionByName(second_pass.withColumn("bin", 2 * col("bin") + 1))


def assign_to_lightest_bin(
    items: DataFrame, key: str, n_bins: int, existing_items: DataFrame | None = None
) -> DataFrame:
    """Add each item's ``bin``, assigning items heaviest first to the least loaded of ``n_bins``.

    ``existing_items`` holds the bin and weight of already assigned items, which are not moved.
    """
    loads = items.sparkSession.range(0, n_bins, 1, 1).select(
        col("id").alias("bin"), lit(0).alias("load")
    )
    if existing_items is not None:
        existing_loads = existing_items.select("bin", col("weight").alias("load"))
        loads = (
            loads.unionByName(existing_loads)
            .groupBy("bin")
            .agg(F.sum("load").alias("load"))
        )
    return pack_heaviest_first(items, [], key, _NO_ROOM, n_bins, loads)


def summarize_bins(packed: DataFrame, scope: Sequence[str], key: str) -> DataFrame:
    """Return each bin's load, item count and keys (heaviest first), with its scope's ``bin_count``.

    Bin 0 is included even when empty, which happens if every item exceeds the capacity.
    """
    members = in_order(key, [-col("weight"), key]).alias("members")
    bins = materialize(
        packed.groupBy(*scope, "bin").agg(
            F.sum("weight").alias("bin_load"), F.count("*").alias("n_items"), members
        )
    )
    scope_stats = bins.groupBy(*scope).agg(
        (F.max("bin") + 1).alias("bin_count"), F.min("bin").alias("_lowest")
    )
    empty_bin_cols = {
        "bin": lit(0),
        "bin_load": lit(0),
        "n_items": lit(0),
        "members": array(),
    }
    empty_bins = scope_stats.where(col("_lowest") > 0).withColumns(empty_bin_cols)
    with_bin_count = TieredLookup.of(scope_stats, scope, "bin_count").attach(bins)
    return with_bin_count.unionByName(empty_bins).drop("_lowest")


def get_final_bin_loads(packed: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return the final ``load`` of each bin in the output of ``pack_in_order``."""
    return packed.groupBy(*scope, "bin").agg(F.max("load_after").alias("load"))


def _infer_load_type(items: DataFrame) -> DataType:
    is_integer = isinstance(items.schema["weight"].dataType, IntegralType)
    return LongType() if is_integer else DoubleType()


def _pack_hashed_lanes(
    items: DataFrame, key: str, capacity: int, bins_per_lane: int
) -> DataFrame:
    materialized, total_weight = materialize_measuring(
        items, total(least("weight", lit(capacity)))
    )
    n_lanes = total_weight // (bins_per_lane * capacity) + 1
    lane_id = pmod(xxhash64(key, lit(bins_per_lane)), lit(n_lanes))
    packed = pack_heaviest_first(
        materialized.withColumn("_lane", lane_id), ["_lane"], key, capacity
    )
    bin_id = col("bin").cast("long") * n_lanes + col("_lane")
    return packed.select(*items.columns, bin_id.alias("bin"))


def _place_each(
    items: DataFrame,
    scope: Sequence[str],
    order: Sequence[Column | str],
    loads: DataFrame | None,
) -> DataFrame:
    result_schema = (
        StructType()
        .add("bin", IntegerType())
        .add("load_after", _infer_load_type(items))
    )
    queue = _sorted_queue(items.withColumn("_count", lit(1)), scope, order, loads)
    return _apply_packing_step(
        queue, scope, lambda packer, weight, _: [packer.place(weight)], result_schema
    )


def _pack_equal_weight_runs(
    items: DataFrame, scope: Sequence[str], key: str, config: _PackingConfig
) -> DataFrame:
    run_keys = [*scope, "weight"]
    runs = config.stamp(items.groupBy(*run_keys).agg(F.count("*").alias("_count")))
    result_schema = StructType(
        [StructField(name, LongType()) for name in PlacementRange._fields]
    )
    queue = _sorted_queue(runs, scope, [desc("weight")], config.loads)
    placement_ranges = _apply_packing_step(
        queue, scope, FirstFitPacker.place_run, result_schema
    )

    # A range may cover billions of items, so chunk and repartition it before exploding it.
    last_index = col("length") - 1
    chunks = placement_ranges.withColumn(
        "_from", explode(sequence(lit(0), last_index, lit(_PLACEMENTS_PER_ROW)))
    ).repartition(get_parallelism(items), *run_keys, "start", "_from")
    placements = chunks.withColumn(
        "_i",
        explode(
            sequence("_from", least(col("_from") + _PLACEMENTS_PER_ROW - 1, last_index))
        ),
    ).select(
        *run_keys,
        (col("start") + col("_i") * col("stride")).alias("_place"),
        (col("bin") + floor_div(col("_i"), col("per_bin"))).cast("int").alias("bin"),
    )
    numbered = with_offset(items, run_keys, [key], "_place")
    return join_null_safe(
        numbered, placements.hint("merge"), [*run_keys, "_place"], "inner"
    ).drop("_place")


def _pack_in_stages(
    items: DataFrame,
    scope: Sequence[str],
    order: Sequence[Column | str],
    config: _PackingConfig,
) -> DataFrame:
    spark = items.sparkSession
    scratch_dir = new_scratch_path(spark, "legs")
    numbered = config.stamp(with_offset(items, scope, order, "_place"))
    if config.capacity is None:
        capacities = numbered.where(col("_place") == 0).select(*scope, "_capacity")
        numbered = attach(numbered.drop("_capacity"), capacities, scope)
    stage_id = floor_div(col("_place"), limits.max_group_rows(spark))
    numbered.withColumn("leg", stage_id).write.partitionBy("leg").parquet(
        f"{scratch_dir}/waiting"
    )
    pending = spark.read.parquet(f"{scratch_dir}/waiting")

    min_positive_weight = F.min(when(col("weight") > 0, col("weight"))).alias("weight")
    stage_stats = pending.groupBy(*scope, "leg", "_capacity", "_max_bins").agg(
        min_positive_weight
    )
    stage_stats, last_stage = materialize_measuring(stage_stats, F.max("leg"))

    loads = config.loads
    for stage in range(last_stage + 1):
        stage_items = pending.where(col("leg") == stage).drop("leg")
        path = f"{scratch_dir}/placed/{stage}"
        packed = _place_each(stage_items, scope, ["_place"], loads).drop("_place")
        packed.write.parquet(path)
        stage_loads = get_final_bin_loads(
            spark.read.schema(packed.schema).parquet(path), scope
        )
        all_loads = stage_loads if loads is None else loads.unionByName(stage_loads)
        loads = materialize(
            all_loads.groupBy(*scope, "bin").agg(F.max("load").alias("load"))
        )
        loads = _filter_open_bins(loads, stage_stats.where(col("leg") > stage), scope)
    return spark.read.option("recursiveFileLookup", True).parquet(
        f"{scratch_dir}/placed"
    )


def _filter_open_bins(
    loads: DataFrame, remaining_stats: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Keep the bins that can affect the remaining items. With a bin limit, that is all of them.

    Otherwise, keep the bins that fit the smallest positive weight, the first bin within capacity
    (which receives all zero-weight items), and the first and last bins (to preserve numbering).
    """
    scope_stats = remaining_stats.groupBy(*scope).agg(
        *(F.min(name).alias(name) for name in ("weight", "_capacity", "_max_bins"))
    )
    bins = attach(loads, scope_stats, scope).where(col("_capacity").isNotNull())
    bin_id = col("bin")
    capacity = col("_capacity")
    required_bins = array(
        lit(0), F.min(when(col("load") <= capacity, bin_id)), F.max(bin_id)
    )
    with_required_bins = attach(
        bins, bins.groupBy(*scope).agg(required_bins.alias("_landmarks")), scope
    )
    has_room = col("load") + col("weight") <= capacity
    should_keep = (
        (col("_max_bins") > 0) | has_room | array_contains("_landmarks", bin_id)
    )
    return with_required_bins.where(should_keep).select(*loads.columns)


def _sorted_queue(
    df: DataFrame,
    scope: Sequence[str],
    order: Sequence[Column | str],
    loads: DataFrame | None,
) -> DataFrame:
    """Partition by scope and sort, preceding each scope's rows with one row per existing bin."""
    queue = df.withColumn("_carried_bin", lit(-1))
    if loads is not None:
        existing_bins = loads.select(
            *scope,
            col("bin").cast("int").alias("_carried_bin"),
            col("load").cast(_infer_load_type(df)).alias("weight"),
        )
        queue = queue.unionByName(existing_bins, allowMissingColumns=True).fillna(
            0, _CONTROL_COLUMNS
        )
    partitioned = queue.repartition(*scope) if scope else queue.repartition(1)
    return partitioned.sortWithinPartitions(*scope, desc("_carried_bin"), *order)


def _apply_packing_step(
    queue: DataFrame, scope: Sequence[str], step: PackingStep, result_schema: StructType
) -> DataFrame:
    """Apply ``step`` to each item with its scope's packer, emitting one row per result tuple."""
    result_fields = [
        (field.name, to_arrow_type(field.dataType)) for field in result_schema
    ]

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = current_scope = None
        for batch in batches:
            numeric_cols = [
                batch[name].to_numpy(False).tolist()
                for name in [*_CONTROL_COLUMNS, "weight"]
            ]
            rows = zip(*numeric_cols, *(batch[name].to_pylist() for name in scope))
            source_indices, results = [], []
            for row_index, (
                carried_bin,
                capacity,
                max_bins,
                count,
                weight,
                *row_scope,
            ) in enumerate(rows):
                if not weight >= 0:
                    raise ValueError("weights must not be null or negative")
                if row_scope != current_scope:
                    current_scope = row_scope
                    packer = FirstFitPacker()
                if carried_bin >= 0:
                    packer.restore(carried_bin, weight)
                    continue
                if packer.capacity is None:
                    packer.capacity, packer.max_bins = capacity, max_bins or None
                for result in step(packer, weight, count):
                    source_indices.append(row_index)
                    results.append(result)
            if results:
                output_batch = batch.drop_columns(_CONTROL_COLUMNS).take(source_indices)
                for (name, arrow_type), values in zip(result_fields, zip(*results)):
                    output_batch = output_batch.append_column(
                        name, pa.array(values, arrow_type)
                    )
                yield output_batch

    return queue.mapInArrow(
        pack_partition,
        StructType([*queue.drop(*_CONTROL_COLUMNS).schema, *result_schema]),
    )
