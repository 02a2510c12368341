"""Run vectorised Python over a DataFrame in size-limited Arrow batches, leaving partitioning and sorting to Spark."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.memory import release_memory
from shelfwatch.llm.arrays import lists, run_offsets

Batches = Iterable[pa.RecordBatch]

# Processing a batch of text takes roughly 20 times its size in memory.
BATCH_BYTES = 4 << 20
# Per-row overhead added to the text size, so that large numbers of empty texts are also distributed.
ROW_OVERHEAD_BYTES = 32

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BLOCKS_PER_TASK = 1_000_003


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES``, unless the session already has a limit configured."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, str(BATCH_BYTES))


def make_nondeterministic_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], schema: str
) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF, marked nondeterministic so that filter pushdown does not evaluate it twice."""

    @F.arrow_udf(schema)
    def apply_to_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(func, batches)
        release_memory()

    limit_arrow_batch_size(spark)
    return apply_to_batches.asNondeterministic()


def make_batch_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], schema: str
) -> Callable[..., Column]:
    """Like ``make_nondeterministic_udf``, but for a ``func`` that needs little memory.

    These UDFs share one Python worker and one copy of the input.
    """

    @F.arrow_udf(schema)
    def apply_to_batch(batch: pa.Array) -> pa.Array:
        return func(batch)

    limit_arrow_batch_size(spark)
    return apply_to_batch.asNondeterministic()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        release_memory()

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    n_groups: int,
    func: Callable[[int, Batches], Batches],
    schema: str,
    order: Sequence[Column | str] = (),
) -> DataFrame:
    """Group by the integer column ``group`` and stream each group's rows through ``func``, sorted by ``order``.

    A group is never fully loaded into memory. Groups are partitioned round-robin, which causes less skew than hashing.
    """
    n_partitions = max(
        1, min(n_groups, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    )
    partitioned_df = df.repartitionById(
        n_partitions, F.pmod("group", F.lit(n_partitions)).cast("int")
    )

    def process_groups(batches: Batches) -> Batches:
        for group, group_batches in group_consecutive(batches, "group"):
            yield from func(group, group_batches)

    return map_batches(
        partitioned_df.sortWithinPartitions("group", *order), process_groups, schema
    )


def estimate_text_bytes(docs_df: DataFrame) -> int:
    return (
        docs_df.agg(
            F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )


def group_count(spark: SparkSession, total_size: int, size_per_group: int) -> int:
    """Return the number of groups needed to stay within ``size_per_group``, splitting small inputs to use all cores."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, 8 * total_size // size_per_group
    )
    return max(1, math.ceil(total_size / size_per_group), parallelism)


def block_id(block_index: int) -> int:
    """Return an id for this task's n-th block that is unique across all tasks in the stage."""
    return TaskContext.get().partitionId() * _BLOCKS_PER_TASK + block_index


def group_consecutive(batches: Batches, column: str) -> Iterator[tuple[Any, Batches]]:
    """Group consecutive rows with the same value in ``column`` into ``(value, batches)`` pairs."""
    slices = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(
            run_offsets(batch[column].to_numpy(zero_copy_only=False)).tolist()
        )
    )
    return groupby(slices, lambda batch_slice: batch_slice[column][0].as_py())


def coalesce_batches(batches: Batches, target_bytes: int) -> Iterator[pa.Table]:
    """Combine batches into tables of roughly ``target_bytes`` each."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def pack_by_group(groups: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack values into one row of lists per destination ``group``, which shuffles much faster than a row per value."""
    order = np.argsort(
        groups.astype(np.min_scalar_type(groups.max(initial=0))), kind="stable"
    )
    groups = groups[order].astype(np.int64)
    offsets = run_offsets(groups)
    packed = {name: lists(offsets, values[order]) for name, values in columns.items()}
    return pa.record_batch({"group": groups[offsets[:-1]]} | packed)


def with_constant_column(
    batch: pa.RecordBatch, name: str, value: int | bool
) -> pa.RecordBatch:
    return batch.append_column(name, pa.repeat(value, len(batch)))
