"""Index duplicate rows that are too numerous for a single task, independently of the input partitioning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Duplicates of a row are regenerated in batches of this size.
RUN_ROWS = 1 << 10


def add_copy_index(rows: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Add ``copy``: a 0-based index among duplicates for rows matching the materialized ``hot_keys``, otherwise 0.

    Matching rows are aggregated to counts before the shuffle, then regenerated across many tasks.
    """
    zero_indexed = rows.withColumn("copy", F.lit(0).cast("bigint"))
    if hot_keys.isEmpty():
        return zero_indexed
    duplicate_counts = (
        rows.join(hot_keys, hot_keys.columns, "left_semi")
        .groupBy(*rows.columns)
        .count()
    )
    last_index = F.col("count") - 1
    batches = duplicate_counts.withColumn(
        "start", F.explode(F.sequence(F.lit(0), last_index, F.lit(RUN_ROWS)))
    )
    # Each batch is one small row until it is exploded, so Spark must not coalesce these partitions by size.
    repartitioned = batches.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        *rows.columns,
        "start"
    )
    copy_index = F.explode(
        F.sequence("start", F.least(F.col("start") + RUN_ROWS - 1, last_index))
    ).alias("copy")
    return zero_indexed.join(hot_keys, hot_keys.columns, "left_anti").unionByName(
        repartitioned.select(*rows.columns, copy_index)
    )
