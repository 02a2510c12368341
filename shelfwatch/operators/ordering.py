"""Ranks, row numbers and running totals that avoid shuffling a large table or group into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.operators import skew
from shelfwatch.sources.scratch import materialize

Order = Sequence[Column | str]


def top_k(df: DataFrame, order: Order, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the top ``k`` rows, overall or per ``by`` group, with a 1-based ``position``.

    In both cases each partition is reduced to its local top ``k`` before the shuffle.
    """
    if not by:
        top_rows = df.orderBy(*order).limit(k).coalesce(1).sortWithinPartitions(*order)
        return top_rows.withColumn(
            "position", F.monotonically_increasing_id().cast("int") + 1
        )
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def preview(
    df: DataFrame,
    columns: Sequence[str],
    order: Order,
    n: int = 5,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the first ``n`` rows, overall or per ``by`` group, after removing exact duplicates."""
    if by:
        # Prefilter each partition by dense rank, since deduplicating first would shuffle every row.
        rank = F.dense_rank().over(Window.partitionBy(*by, "_task").orderBy(*order))
        ranked = df.withColumn("_task", F.spark_partition_id()).withColumn(
            "_rank", rank
        )
        df = ranked.filter(F.col("_rank") <= n).select(*df.columns)
    return top_k(df.distinct(), order, n, by).select(*by, "position", *columns)


def with_running_totals(
    df: DataFrame, order: Order, totals: dict[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Add an inclusive cumulative sum within each ``by`` group for every entry in ``totals``.

    Rows are range-partitioned and summed per partition, then offset by the group's totals from preceding
    partitions. The partitioned data is materialized because range boundaries are sampled and may change on recompute.
    """
    partitioned = materialize(
        df.repartitionByRange(*by, *order).withColumn("_range", F.spark_partition_id())
    )
    # This window only processes subtotals (one row per partition and group), not the input rows.
    offset_window = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    join_key = F.struct(*by, "_range").alias("_place")
    offsets = (
        partitioned.groupBy(*by, "_range")
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .select(
            join_key,
            *(
                F.sum(name).over(offset_window).alias(f"_before_{name}")
                for name in totals
            ),
        )
        .dropna(how="all", subset=[f"_before_{name}" for name in totals])
    )
    local_window = (
        Window.partitionBy("_range", *by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = [
        (
            F.sum(value).over(local_window) + F.coalesce(f"_before_{name}", F.lit(0))
        ).alias(name)
        for name, value in totals.items()
    ]
    # Safe to broadcast: only groups spanning a partition boundary have an offset, so at most one row per partition.
    return (
        partitioned.select("*", join_key)
        .join(F.broadcast(offsets), "_place", "left")
        .select(*df.columns, *sums)
    )


def with_running_totals_by_key(
    df: DataFrame,
    order: Order,
    totals: dict[str, Column],
    by: Sequence[str],
    max_group_size: int | None = None,
) -> DataFrame:
    """Add running totals with a plain window, falling back to ``with_running_totals`` if any key is hot.

    Intended for many small groups. Detecting skew scans ``df``; a small enough ``max_group_size`` skips that scan.
    """
    may_be_skewed = max_group_size is None or max_group_size > skew.HOT_ROWS
    if (
        may_be_skewed
        and not df.groupBy(*by).count().filter(F.col("count") > skew.HOT_ROWS).isEmpty()
    ):
        return with_running_totals(df, order, totals, by)
    window = (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumns(
        {name: F.sum(value).over(window) for name, value in totals.items()}
    )


def with_position(df: DataFrame, order: Order) -> DataFrame:
    """Add a consecutive, 1-based global row number as the 64-bit column ``position``."""
    return with_running_totals(df, order, {"position": F.lit(1)})
