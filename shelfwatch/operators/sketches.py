"""Approximate aggregations using mergeable sketches, whose size does not grow with the row count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# 2**14 registers give a relative standard error of 0.8%; low-cardinality estimates are nearly exact.
HLL_REGISTER_BITS = 14
# With this many counters, the error of a frequent-items count is below 0.05% of the total row count.
FREQUENT_ITEM_COUNTERS = 6_000
# Table-wide sketches are pre-aggregated in this many tasks before the final merge.
MERGE_TASKS = 64
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY + 1 / (2 * QUANTILE_POINTS).
QUANTILE_ACCURACY = 10_000
QUANTILE_POINTS = 1_000


def approx_distinct_readers(ratings: DataFrame) -> DataFrame:
    """Return each book's exact ``rating_count`` and a HyperLogLog estimate of its distinct users."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", HLL_REGISTER_BITS))
    return ratings.groupBy("item_id").agg(
        F.count("*").alias("rating_count"),
        F.least(estimate, F.count("*")).alias("approx_users"),
    )


def heavy_hitters(df: DataFrame, key: str, share: float = 0.005) -> DataFrame:
    """Return ``(key, approx_count, n_total)`` for keys whose relative frequency exceeds ``share``, in one pass.

    Counts are never underestimated, so there are no false negatives. Keys just below the threshold may be included.
    """
    sketch = F.expr(f"approx_top_k_accumulate(`{key}`, {FREQUENT_ITEM_COUNTERS})")
    merged_sketch = F.expr(f"approx_top_k_combine(sketch, {FREQUENT_ITEM_COUNTERS})")
    frequent_items = F.expr(f"approx_top_k_estimate(sketch, {FREQUENT_ITEM_COUNTERS})")
    return (
        df.select(key, (F.spark_partition_id() % MERGE_TASKS).alias("task"))
        .groupBy("task")
        .agg(sketch.alias("sketch"), F.count("*").alias("n"))
        .groupBy(F.lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("n").alias("n_total"))
        .select(F.inline(frequent_items).alias(key, "approx_count"), "n_total")
        .filter(F.col("approx_count") > share * F.col("n_total"))
    )


def approx_quantiles(
    df: DataFrame, by: str, value_col: str, weight_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return ``(by, percent, n, value_col)`` with approximate percentiles of ``value_col`` weighted by ``weight_col``.

    Each result is an observed value with a rank error below 0.1% of the total weight ``n``.
    Spark's sketch does not support weights, so each row is added to one sketch per set bit of its weight. Each
    sketch is then reduced to evenly spaced, equally weighted quantile points, and only those are sorted.
    """
    bits = F.sequence(F.lit(0), F.length(F.bin(weight_col)) - 1)
    midpoints = F.expr(
        f"array({', '.join(f'{(i + 0.5) / QUANTILE_POINTS}D' for i in range(QUANTILE_POINTS))})"
    )
    points = (
        df.select(
            by,
            value_col,
            weight_col,
            (F.spark_partition_id() % MERGE_TASKS).alias("task"),
        )
        .withColumn("bit", F.explode(bits))
        .filter(F.getbit(weight_col, "bit") == 1)
        .groupBy(by, "bit", "task")
        .agg(
            F.percentile_approx(value_col, midpoints, QUANTILE_ACCURACY).alias(
                "points"
            ),
            F.count("*").alias("rows"),
        )
        .select(
            by,
            F.expr("shiftleft(rows, bit)").alias("share"),
            F.explode("points").alias(value_col),
        )
    )
    group_window = Window.partitionBy(by)
    ranked = points.select(
        by,
        value_col,
        F.sum("share").over(group_window).alias("all_shares"),
        F.sum("share").over(group_window.orderBy(value_col)).alias("up_to"),
    )
    return (
        ranked.withColumn("percent", F.explode(F.lit(list(percentiles))))
        .filter(F.col("up_to") / F.col("all_shares") >= F.col("percent") / 100)
        .groupBy(by, "percent", F.expr(f"all_shares div {QUANTILE_POINTS}").alias("n"))
        .agg(F.min(value_col).alias(value_col))
    )
