"""Incremental batch upserts into stored tables.

Upserts are idempotent: replays are detected by content and have no effect. Other input is merged or raises an error.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.partitions import hash_bucket, micros_of, month_of
from shelfwatch.operators.ratings import PAIR, filter_complete_ratings
from shelfwatch.sources.scratch import materialize, new_scratch_folder, scratch_scope
from shelfwatch.sources.stored import Combine, StoredTable, newest


class CurrentRatings:
    """Table of the latest rating for each user and item.

    Events are ordered by event time, with ties broken by the highest ``event_id``. Event time is ``rated_at``,
    falling back to ``received_at``, so a late-arriving older event never overwrites a newer one.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "item_id bigint, user_id bigint, event_time timestamp_ntz, event_id bigint, rating int"
        merge_rule = newest(list(PAIR), ["event_time", "event_id"], ["rating"])
        self._table = StoredTable(
            spark, path, schema, hash_bucket(*PAIR), merge_rule, defer_rewrites=True
        )

    def merge(self, events_df: DataFrame) -> None:
        """Upsert rating events. The merge is idempotent, and batches may overlap, repeat or arrive out of order."""
        ratings_df = filter_complete_ratings(events_df).withColumn(
            "event_time", F.coalesce("rated_at", "received_at")
        )
        self._table.add(ratings_df, self._table.next_batch)

    def read(self) -> DataFrame:
        return self._table.read().select(*PAIR, "rating", "event_id")


class CurrentCatalogue:
    """Table with one row per ``item_id``: its latest title and line id, first line id, and entry count.

    Each merged entry is also stored, in the same commit as the item rows, so that replays can be detected.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        key_type = "struct<delivery: bigint, line_id: bigint>"
        schema = f"entry {key_type}, item_id bigint, title string, last {key_type}, first {key_type}, n_entries bigint"
        agg_exprs = {
            "title": F.max_by("title", "last"),
            "last": F.max("last"),
            "first": F.min("first"),
        }
        aggregates = [
            *(expr.alias(name) for name, expr in agg_exprs.items()),
            F.sum("n_entries").alias("n_entries"),
        ]
        partition = F.coalesce(
            F.concat(F.lit("delivery-"), "entry.delivery"), F.lit("books")
        )
        self._table = StoredTable(
            spark, path, schema, partition, Combine(["entry", "item_id"], aggregates)
        )

    @scratch_scope()
    def merge(self, entries_df: DataFrame, delivery: int = 0) -> None:
        """Upsert ``(line_id, item_id, title)`` entries. The result does not depend on batch boundaries or order.

        Entries are keyed by ``(delivery, line_id)``, and the highest key is the latest. If line ids restart with each
        delivery, use increasing ``delivery`` numbers. Conflicting content for the same key raises ``ValueError``.
        """
        entry_key = F.struct(
            F.lit(delivery).cast("bigint").alias("delivery"), "line_id"
        )
        source_df = materialize(
            entries_df.select(entry_key.alias("entry"), "item_id", "title").distinct()
        )
        target_df = self._table.read(
            [f"delivery-{delivery}"], keys=source_df.select("entry")
        )
        content = F.struct("item_id", "title")
        union_df = source_df.withColumn("is_new", F.lit(True)).union(
            target_df.select(*source_df.columns, F.lit(False))
        )
        checks = F.bool_and("is_new").alias("is_new"), (
            F.min(content) != F.max(content)
        ).alias("clashes")
        diff_df = materialize(
            union_df.groupBy("entry").agg(F.min(content).alias("content"), *checks)
        )
        first_conflict = F.min(F.when(F.col("clashes"), F.col("entry.line_id")))
        conflict_line, has_new_entries = diff_df.agg(
            first_conflict, F.bool_or("is_new")
        ).first()
        if conflict_line is not None:
            raise ValueError(
                f"line {conflict_line} of delivery {delivery} has two contents; a new delivery needs a new number"
            )
        if has_new_entries:
            entry_or_null = F.explode(F.array("entry", F.lit(None))).alias("entry")
            key_bounds = F.col("entry").alias("last"), F.col("entry").alias("first")
            rows = diff_df.filter("is_new").select(
                entry_or_null, "content.*", *key_bounds, F.lit(1).alias("n_entries")
            )
            self._table.add(rows, self._table.next_batch)

    def read(self) -> DataFrame:
        items_df = self._table.read(["books"])
        return items_df.selectExpr(
            "item_id",
            "title",
            "last.line_id",
            "first.line_id AS first_line_id",
            "n_entries",
        )


class _AppliedPeriod(NamedTuple):
    """Summary of ratings committed together: latest ``received_at`` in microseconds, row count and checksum."""

    until: int
    n_ratings: int
    checksum: int


class MonthlyItemStats:
    """Rating count and mean per item, updated incrementally by calendar month of ``received_at``.

    Totals are stored as rows with a null month, so a single commit updates totals and history atomically.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        schema = "month date, item_id bigint, new_count bigint, rating_count bigint, points bigint"
        agg_exprs = (
            F.sum("new_count"),
            F.max("rating_count"),
            F.max_by("points", "rating_count"),
        )
        aggregates = [
            expr.alias(name)
            for expr, name in zip(agg_exprs, ("new_count", "rating_count", "points"))
        ]
        partition = F.coalesce(month_of("month"), F.lit("totals"))
        self._table = StoredTable(
            spark, path, schema, partition, Combine(["month", "item_id"], aggregates)
        )

    @scratch_scope()
    def update(self, ratings_df: DataFrame) -> None:
        """Apply the ratings received after the last applied period, scanning the input once.

        An ongoing month may be applied in several increments. Previously applied periods may be replayed, but only in
        full. Any other ratings within those periods would change the history and raise ``ValueError``.
        """
        applied = [_AppliedPeriod(*period) for period in self._table.notes or []]
        received_micros = micros_of("received_at")
        month = F.trunc(F.to_date("received_at"), "month")
        period = _search_sorted(received_micros, [period.until for period in applied])
        monthly_df = ratings_df.groupBy(
            period.alias("period"), month.alias("month"), "item_id"
        ).agg(
            F.count("*").alias("new_count"),
            F.sum("rating").alias("new_points"),
            F.max(received_micros).alias("until"),
            F.sum(F.hash("item_id", "rating", received_micros) % 1_000_003).alias(
                "checksum"
            ),
        )
        staging_dir = new_scratch_folder(self._spark, "months")
        monthly_df.write.partitionBy("month").parquet(staging_dir.path)
        monthly_df = self._spark.read.schema(monthly_df.schema).parquet(
            staging_dir.path
        )

        periods_df = monthly_df.groupBy("period", "month").agg(
            F.max("until"), F.sum("new_count"), F.sum("checksum")
        )
        n_applied = len(applied)
        for index, month_start, *stats in sorted(periods_df.collect()):
            if index == n_applied:
                applied.append(_AppliedPeriod(*stats))
                self._apply(
                    monthly_df.filter(
                        (F.col("period") == index) & (F.col("month") == month_start)
                    ),
                    applied,
                )
            elif _AppliedPeriod(*stats) != applied[index]:
                raise ValueError(
                    f"the ratings received in {month_start:%Y-%m} differ from those applied for that time"
                )

    def current(self) -> DataFrame:
        """Return ``(item_id, rating_count, avg_rating)`` over all ratings applied so far."""
        return self._with_mean(["totals"]).drop("month", "new_count")

    def history(self) -> DataFrame:
        """Return ``new_count`` and cumulative month-end statistics for the items rated in each month."""
        return self._with_mean(set(self._table.partitions()) - {"totals"})

    def _with_mean(self, partitions) -> DataFrame:
        avg_rating = F.col("points") / F.col("rating_count")
        return (
            self._table.read(partitions)
            .withColumn("avg_rating", avg_rating)
            .drop("points")
        )

    def _apply(self, increment_df: DataFrame, applied: list[_AppliedPeriod]) -> None:
        totals_df = self._table.read(
            ["totals"], keys=increment_df.select("item_id")
        ).drop("month", "new_count")
        joined_df = increment_df.join(totals_df, "item_id", "left").fillna(
            0, ["rating_count", "points"]
        )
        updates_df = joined_df.select(
            F.explode(F.array("month", F.lit(None))).alias("month"),
            "item_id",
            "new_count",
            (F.col("rating_count") + F.col("new_count")).alias("rating_count"),
            (F.col("points") + F.col("new_points")).alias("points"),
        )
        self._table.add(
            updates_df, self._table.next_batch, one_per_key=True, notes=list(applied)
        )


def _search_sorted(value: Column, bounds: Sequence[int], offset: int = 0) -> Column:
    """Build a binary search expression for the index of the first of the sorted ``bounds`` that is >= ``value``."""
    if not bounds:
        return F.lit(offset)
    mid = len(bounds) // 2
    right_branch = _search_sorted(value, bounds[mid + 1 :], offset + mid + 1)
    return F.when(
        value <= bounds[mid], _search_sorted(value, bounds[:mid], offset)
    ).otherwise(right_branch)
