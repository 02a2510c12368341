"""Hot key detection and salting for joins and aggregations on skewed data."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.session import create_small_df
from shelfwatch.sources.scratch import materialize

# A key with more rows than this is hot, and is split into salt buckets of about ROWS_PER_PIECE rows.
HOT_ROWS = 100_000
ROWS_PER_PIECE = 10_000
# Using more salt buckets than there are shuffle partitions would add no parallelism.
MAX_SALT_BUCKETS = 1 << 22
# Broadcast up to this many hot keys. Larger sets are materialized, and Spark chooses the join strategy.
BROADCAST_KEYS = 10_000


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of selected integer columns, stored as one ``(value, count)`` table per column.

    Detection takes one aggregation, and the result can be reused across joins of the source table or tables
    derived from it. Null is treated as a key value. Join results never depend on which keys are hot.
    """

    tables: dict[str, DataFrame]

    @classmethod
    def find(cls, rows: DataFrame, *keys: str) -> "HotKeys":
        values = rows.select(F.posexplode(F.array(*keys)).alias("column", "value"))
        hot_keys = (
            values.groupBy("column", "value").count().filter(F.col("count") > HOT_ROWS)
        )
        collected = (
            hot_keys.orderBy("column", "value").limit(BROADCAST_KEYS + 1).collect()
        )
        if not collected:
            return cls({})
        if len(collected) > BROADCAST_KEYS:
            table, key_indices = materialize(hot_keys), range(len(keys))
        else:
            table = F.broadcast(
                create_small_df(
                    rows.sparkSession,
                    collected,
                    "column int, value bigint, count bigint",
                )
            )
            key_indices = {row.column for row in collected}
        return cls(
            {
                keys[i]: table.filter(F.col("column") == i).drop("column")
                for i in key_indices
            }
        )

    def __contains__(self, key: str) -> bool:
        return key in self.tables

    def with_pieces(self, rows: DataFrame, key: str, name: str) -> DataFrame:
        """Add column ``name`` with the number of salt buckets for each row's key, which is 1 unless the key is hot."""
        if key not in self:
            return rows.withColumn(name, F.lit(1))
        joined = rows.join(
            self.tables[key].toDF("_value", "_count"),
            F.col(key).eqNullSafe(F.col("_value")),
            "left",
        )
        n_buckets = F.least(
            F.ceil(F.coalesce("_count", F.lit(1)) / ROWS_PER_PIECE),
            F.lit(MAX_SALT_BUCKETS),
        )
        return joined.withColumn(name, n_buckets).drop("_value", "_count")

    def join(
        self, rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` to a ``lookup`` with few rows per key. Supports inner, left, semi and anti joins.

        Hot keys are salted, and their lookup rows are replicated to every salt bucket.
        Adaptive query execution is not enough: it skips skew handling when one side of the join is an aggregate.
        """
        if key not in self:
            return rows.join(lookup, key, how)
        # Hashing the partition id spreads duplicate rows and, unlike a random salt, is deterministic across retries.
        salted = rows.withColumn(
            "_salt", F.xxhash64(F.spark_partition_id(), *rows.columns)
        )
        bucketed = self.with_pieces(salted, key, "_piece").withColumn(
            "_piece", F.pmod("_salt", "_piece")
        )
        bucket_ids = F.explode(F.sequence(F.lit(0), F.col("_piece") - 1))
        replicated_lookup = self.with_pieces(lookup, key, "_piece").withColumn(
            "_piece", bucket_ids
        )
        return bucketed.join(replicated_lookup, [key, "_piece"], how).drop(
            "_piece", "_salt"
        )


def skew_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Detect hot keys and run ``HotKeys.join``. Use when ``rows`` is joined only once and is cheap to scan twice."""
    return HotKeys.find(rows, key).join(rows, lookup, key, how)
