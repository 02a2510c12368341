"""Utilities for DataFrame partitioning and parallelism."""

import math

from pyspark.sql import DataFrame

# Training data uses at least MIN_PARTITIONS partitions, and more if they would exceed the target row count.
MIN_PARTITIONS = 8
ROWS_PER_PARTITION = 500_000


def get_task_count(df: DataFrame) -> int:
    """Return the number of tasks Spark uses to scan ``df``, with a minimum of 1."""
    return max(1, df.rdd.getNumPartitions())


def get_core_count(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def get_wave_count(df: DataFrame) -> int:
    """Return the number of task waves needed to scan ``df`` on the available cores."""
    return math.ceil(get_task_count(df) / get_core_count(df))


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition ``df`` by ``key`` if it would leave most cores idle. Use before expensive per-row work.

    Spark sizes tasks by compressed bytes. An input large enough to occupy the cluster is returned unchanged.
    """
    return (
        df.repartition(get_core_count(df), key)
        if 4 * get_task_count(df) <= get_core_count(df)
        else df
    )


def repartition_deterministically(df: DataFrame, id_col: str) -> DataFrame:
    """Repartition and sort ``df`` so that its layout depends only on the row IDs and the row count.

    Tree training samples rows by position, so the model would otherwise vary with file layout or cluster size.
    """
    n_partitions = max(MIN_PARTITIONS, math.ceil(df.count() / ROWS_PER_PARTITION))
    return df.repartition(n_partitions, id_col).sortWithinPartitions(id_col)
