"""Skew-tolerant grouped aggregation for user-defined functions with mergeable partial states.

``layout.apply_per_group`` processes each group in one task, so the largest group determines the run
time. Here the table is range-partitioned evenly regardless of group boundaries, and a hot group is
partially aggregated in every partition it spans. Only the small partial states are then merged.
"""

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, islice, pairwise
from typing import Any, Generic, TypeVar

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, spark_partition_id, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from evenshelf.operators.skew import get_parallelism

State = TypeVar("State")

# Maximum number of partial states that a task merges for one group.
FAN_IN = 256

_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class GroupAggregator(Generic[State]):
    """A user-defined aggregation, specified as three functions.

    ``summarize`` turns a non-empty run of a group's rows into a picklable partial state.
    ``merge`` combines the states of two adjacent runs, the earlier first; it must be associative,
    but need not be commutative. ``finish`` converts a group's final state to the ``schema`` values.
    """

    summarize: Callable[[pd.DataFrame], State]
    merge: Callable[[State, State], State]
    finish: Callable[[State], Sequence[Any]]
    schema: str


def aggregate_per_group(
    df: DataFrame,
    group_col: str,
    aggregator: GroupAggregator,
    order: Sequence[str] = (),
    n_partitions: int | None = None,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Apply ``aggregator`` to each group's rows in ``order``, returning its key and result.

    Returns one row per group, including the null group. Ties in ``order`` are broken by row hash.
    The input is sampled and then shuffled once. Regardless of skew, no task reads more than its
    share of rows or ``fan_in`` partial states of a group.
    """
    if fan_in < 2:
        raise ValueError(f"a task must merge at least two summaries, not {fan_in}")
    n_partitions = n_partials = n_partitions or get_parallelism(df)
    key_fields = StructType().add(group_col, df.schema[group_col].dataType).fields
    state_schema = StructType(
        [*key_fields, *StructType.fromDDL("_piece int, _state binary")]
    )
    result_schema = StructType([*key_fields, *StructType.fromDDL(aggregator.schema)])
    state_arrow_schema, result_arrow_schema = map(
        to_arrow_schema, (state_schema, result_schema)
    )

    def merge_states(partials: Iterator[tuple]) -> Iterator[tuple]:
        # Compare by repr so that all NaN keys form one group, as they do in Spark.
        for _, run in groupby(partials, lambda partial: repr(partial[:2])):
            yield reduce(lambda acc, x: (*acc[:2], aggregator.merge(acc[2], x[2])), run)

    def merge_and_serialize(partials: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        pickled = (
            (key, partition_id, cloudpickle.dumps(state))
            for key, partition_id, state in merge_states(partials)
        )
        return _to_record_batches(pickled, state_arrow_schema)

    def deserialize(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for key, partition_id, state in zip(*batch.to_pydict().values()):
                yield key, partition_id // fan_in, pickle.loads(state)

    def finalize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            (key, *aggregator.finish(state))
            for key, _, state in merge_states(deserialize(batches))
        )
        return _to_record_batches(results, result_arrow_schema)

    def shuffle_states(states: DataFrame) -> DataFrame:
        repartitioned = states.repartition(group_col, floor(col("_piece") / fan_in))
        return repartitioned.sortWithinPartitions(group_col, "_piece")

    sort_cols = [group_col, *order, xxhash64(*df.columns)]
    states = (
        df.repartitionByRange(n_partitions, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_piece", spark_partition_id())
        .mapInArrow(
            lambda batches: merge_and_serialize(
                _iter_partial_states(batches, group_col, aggregator)
            ),
            state_schema,
        )
    )
    while n_partials > fan_in:
        states = shuffle_states(states).mapInArrow(
            lambda batches: merge_and_serialize(deserialize(batches)), state_schema
        )
        n_partials = -(-n_partials // fan_in)
    return shuffle_states(states).mapInArrow(finalize, result_schema)


def _iter_partial_states(
    batches: Iterator[pa.RecordBatch], group_col: str, aggregator: GroupAggregator
) -> Iterator[tuple]:
    """Yield (key, partition id, partial state) for each run of one group's rows within a batch."""
    for batch in batches:
        codes = pc.dictionary_encode(
            batch[group_col], null_encoding="encode"
        ).indices.to_numpy()
        starts = np.flatnonzero(np.diff(codes, prepend=-1)).tolist()
        pdf = batch.drop_columns("_piece").to_pandas()
        for start, end in pairwise([*starts, len(batch)]):
            key = batch[group_col][start].as_py()
            partition_id = batch["_piece"][start].as_py()
            yield key, partition_id, aggregator.summarize(pdf.iloc[start:end])


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*batch_rows))), schema)
