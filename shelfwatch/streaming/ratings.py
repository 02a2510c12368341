"""Structured Streaming jobs for incoming ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.partitions import month_of, week_of
from shelfwatch.operators.ingest import ingest_ratings
from shelfwatch.operators.leaderboards import BOARD_SIZE, best_by_mean, leading_titles
from shelfwatch.operators.ratings import (
    MIN_SUPPORT,
    PAIR,
    filter_complete_ratings,
    filter_min_support,
    item_rating_stats,
)
from shelfwatch.sources.outputs import OutputFolder
from shelfwatch.sources.scratch import materialize
from shelfwatch.sources.stored import StoredTable, newest, summed
from shelfwatch.sources.tables import SCHEMAS
from shelfwatch.streaming.job import StreamJob


class LandRatings(StreamJob):
    """Deduplicate rating events and append them to a table, with no time limit on duplicate detection.

    Duplicates match in every column, including ``received_at``, so each micro-batch is checked only against stored
    events from the same dates and no streaming state accumulates. Incomplete events go to separate partitions.
    """

    def __init__(
        self, spark: SparkSession, output: str, late_after_hours: int = 24
    ) -> None:
        super().__init__(spark, output)
        self._late_after = F.make_dt_interval(hours=F.lit(late_after_hours))
        status = F.when(F.isnull("reason"), "accepted").otherwise("incomplete")
        self._partition = F.concat_ws("-", status, month_of("received_on"))
        schema = f"{SCHEMAS['rating_events']}, received_on date, is_late boolean, reason string"
        self._events = StoredTable(spark, f"{output}/events", schema, self._partition)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        partitions, dates = (
            self._marked(batch_df)
            .agg(F.collect_set(self._partition), F.collect_set("received_on"))
            .first()
        )
        existing_df = self._events.read(partitions).filter(
            F.col("received_on").isin(dates)
        )
        self._events.add(
            self._marked(
                batch_df.dropDuplicates(["event_id"]).join(
                    existing_df, "event_id", "left_anti"
                )
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        """Return the complete events. ``is_late`` is null if the user's device sent no timestamp."""
        return self._read("accepted").select("event_id", *PAIR, "rating", "is_late")

    def incomplete(self) -> DataFrame:
        """Return the quarantined events, each with its rejection ``reason``."""
        return self._read("incomplete").drop("received_on", "is_late")

    def _marked(self, events_df: DataFrame) -> DataFrame:
        missing_reasons = (
            F.when(F.isnull(column), f"missing_{column}")
            for column in (*PAIR, "rating")
        )
        return events_df.select(
            "*",
            F.to_date("received_at").alias("received_on"),
            (F.col("received_at") - self._late_after > F.col("rated_at")).alias(
                "is_late"
            ),
            F.coalesce(*missing_reasons).alias("reason"),
        )

    def _read(self, status: str) -> DataFrame:
        return self._events.read(
            [name for name in self._events.partitions() if name.startswith(status)]
        )


class TopRatedLeaderboard(StreamJob):
    """Publish the top-rated books after each micro-batch of rating lines. Malformed lines are dropped.

    Spark's state store holds each book's count and sum. Only books above the support threshold are emitted and stored
    with their titles, which are read from the catalogue once, on the first run. A book can re-enter the leaderboard
    after dropping off, so the ranking covers all stored books, but only updated books are shuffled.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        entries: DataFrame,
        more_than: int = MIN_SUPPORT,
        k: int = BOARD_SIZE,
    ) -> None:
        super().__init__(spark, output)
        self._more_than, self._k = more_than, k
        output_folder = OutputFolder.for_run(
            output, {"entries": entries}, {"more_than": more_than, "k": k}
        )
        self._titles = output_folder.table(
            "leading_titles", lambda: leading_titles(entries, k)
        )
        stats_schema = "item_id bigint, rating_count bigint, avg_rating double, titles array<string>"
        merge_fn = newest(["item_id"], ["rating_count"], ["avg_rating", "titles"])
        self._supported = StoredTable(
            spark, f"{output}/supported_books", stats_schema, combine=merge_fn
        )
        leaderboard_schema = "position int, item_id bigint, title string, rating_count bigint, avg_rating double"
        self._board = StoredTable(spark, f"{output}/board", leaderboard_schema)

    def prepare(self, lines_df: DataFrame) -> DataFrame:
        return filter_min_support(
            item_rating_stats(ingest_ratings(lines_df, "drop")), self._more_than
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materializing the batch also advances the state store, which must happen even when the batch is replayed.
        self._supported.add(
            materialize(batch_df).join(self._titles, "item_id"),
            batch_id,
            one_per_key=True,
        )
        books_df = self._supported.read().withColumn("title", F.explode("titles"))
        self._board.replace(best_by_mean(books_df, self._k), batch_id)

    def result(self) -> DataFrame:
        return self._board.read()


class DailyItemStats(StreamJob):
    """Maintain each book's daily rating count and mean. Late ratings update their event date, with no cutoff.

    The event date comes from ``rated_at``, falling back to ``received_at`` when it is null.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        schema = "day date, item_id bigint, rating_count bigint, points bigint"
        merge_fn = summed(["day", "item_id"], ["rating_count", "points"])
        self._days = StoredTable(
            spark, f"{output}/daily_stats", schema, week_of("day"), merge_fn
        )

    def prepare(self, events_df: DataFrame) -> DataFrame:
        event_date = F.to_date(F.coalesce("rated_at", "received_at"))
        columns = (
            event_date.alias("day"),
            "item_id",
            F.lit(1).alias("rating_count"),
            F.col("rating").alias("points"),
        )
        return filter_complete_ratings(events_df).select(*columns)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._days.add(batch_df, batch_id)

    def result(self) -> DataFrame:
        avg_rating = F.col("points") / F.col("rating_count")
        return self._days.read().select(
            "day", "item_id", "rating_count", avg_rating.alias("avg_rating")
        )
