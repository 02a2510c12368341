"""Streaming jobs that track daily performance metrics for deployed models."""

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.numeric import squared
from shelfwatch.functions.partitions import micros_of
from shelfwatch.operators.class_metrics import is_correct, has_finite_labels
from shelfwatch.operators.ordering import with_running_totals_by_key
from shelfwatch.operators.rating_errors import is_usable_prediction
from shelfwatch.operators.ratings import PAIR, filter_complete_ratings
from shelfwatch.sources.scratch import materialize
from shelfwatch.sources.stored import Layout, StoredTable, newest, summed
from shelfwatch.streaming.job import StreamJob

_MICROS_PER_HOUR = 3_600_000_000
# The log of predictions and ratings is partitioned into four-week periods.
_LOG_PARTITION_MICROS = 4 * 168 * _MICROS_PER_HOUR


class VerdictAccuracy(StreamJob):
    """Track each classifier's daily accuracy, missed phishing sites and false alarms.

    Spark's state store holds one row per model and day, so a late verdict can always update that day's metrics.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        schema = "model_name string, day date, n bigint, accuracy double, n_missed bigint, n_false_alarms bigint"
        combine = newest(
            ["model_name", "day"], ["n"], ["accuracy", "n_missed", "n_false_alarms"]
        )
        self._days = StoredTable(
            spark, f"{output}/daily_accuracy", schema, combine=combine
        )

    def prepare(self, verdicts: DataFrame) -> DataFrame:
        return (
            verdicts.filter(has_finite_labels())
            .groupBy("model_name", F.to_date("scored_at").alias("day"))
            .agg(
                F.count("*").alias("n"),
                (F.count_if(is_correct()) / F.count("*")).alias("accuracy"),
                F.count_if((F.col("actual") == 0) & ~is_correct()).alias("n_missed"),
                F.count_if((F.col("predicted") == 0) & ~is_correct()).alias(
                    "n_false_alarms"
                ),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.add_updates(self._days, batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._days.read()


class PredictionErrors(StreamJob):
    """Track each recommender's daily RMSE against ratings received within ``hours`` after each prediction.

    Takes a prediction stream and a rating event stream; the match window defaults to one week. Either side may
    arrive first or arbitrarily late, so a stream-stream join would need unbounded state. Instead, both are appended
    to a time-partitioned log, and each micro-batch reads only its own item-user pairs from the partitions that
    overlap its match window.
    """

    def __init__(self, spark: SparkSession, output: str, hours: int = 168) -> None:
        super().__init__(spark, output)
        self._reach = hours * _MICROS_PER_HOUR
        log_schema = "model_name string, day date, item_id bigint, user_id bigint, time bigint, value double, count bigint"
        self._log = StoredTable(
            spark,
            f"{output}/log",
            log_schema,
            _period_index(F.col("time"), _LOG_PARTITION_MICROS).cast("string"),
        )
        errors_schema = "model_name string, day date, n bigint, squared_errors double"
        combine = summed(["model_name", "day"], ["n", "squared_errors"])
        self._errors = StoredTable(
            spark, f"{output}/daily_errors", errors_schema, combine=combine
        )

    def prepare(self, predictions: DataFrame, events: DataFrame) -> DataFrame:
        """Union the prediction and rating streams. Rating rows have a null ``model_name``."""

        def to_log_rows(
            df: DataFrame, model_name: Column, time_col: str, value_col: str
        ) -> DataFrame:
            columns = (
                model_name,
                F.to_date(time_col),
                *PAIR,
                micros_of(time_col),
                F.col(value_col).cast("double"),
            )
            return df.select(*columns).toDF("model_name", "day", *PAIR, "time", "value")

        prediction_log = to_log_rows(
            predictions.filter(is_usable_prediction()),
            F.col("model_name"),
            "predicted_at",
            "prediction",
        )
        return prediction_log.union(
            to_log_rows(
                filter_complete_ratings(events),
                F.lit(None).cast("string"),
                "received_at",
                "rating",
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._log.has(batch_id):
            return
        staged = self._log.stage(batch_df.groupBy(*batch_df.columns).count())
        # Commit the errors first, as they need the log from before this batch. The log commit marks the batch as done.
        self._errors.add(self._new_matches(*self._with_partners(staged)), batch_id)
        self._log.add_staged(staged, batch_id)

    def result(self) -> DataFrame:
        rmse = F.sqrt(F.col("squared_errors") / F.col("n"))
        return self._errors.read().select("model_name", "day", "n", rmse.alias("rmse"))

    def _with_partners(self, staged: Layout) -> tuple[DataFrame, int]:
        """Return new rows and candidate matches from the log, for item-user pairs with a prediction and a rating.

        Also returns the maximum row count of any such pair.
        """
        new_df = self._log.read_staged(staged)
        candidates = new_df.withColumn("is_new", F.lit(True))
        if partitions := self._spans_in_reach(staged):
            history_df = materialize(
                self._log.read(partitions, keys=new_df.select(*PAIR))
            )
            candidates = candidates.unionByName(
                history_df.withColumn("is_new", F.lit(False))
            )
        counts = candidates.groupBy(*PAIR).agg(
            F.count("*").alias("n_rows"), F.count("model_name").alias("n_predictions")
        )
        pairs = materialize(
            counts.filter("0 < n_predictions AND n_predictions < n_rows").drop(
                "n_predictions"
            )
        )
        return (
            candidates.join(pairs, list(PAIR), "left_semi"),
            pairs.agg(F.max("n_rows")).first()[0] or 0,
        )

    def _spans_in_reach(self, staged: Layout) -> list[str]:
        """Return the log partitions that may contain matches for the staged batch.

        The batch's partitions are known by name. Its rows are scanned only where their match window may overlap
        another existing log partition.
        """
        candidate_ids, existing_ids = _get_partition_numbers(
            staged
        ), _get_partition_numbers(self._log.partitions())
        other_ids = existing_ids - candidate_ids
        max_distance = math.ceil(self._reach / _LOG_PARTITION_MICROS)
        if boundary_partitions := [
            str(partition_id)
            for partition_id in candidate_ids
            if any(
                abs(partition_id - other_id) <= max_distance for other_id in other_ids
            )
        ]:
            earliest, latest = (
                _period_index(F.col("time") + offset, _LOG_PARTITION_MICROS)
                for offset in (-self._reach, self._reach)
            )
            partition_ids_df = self._log.read_staged(
                staged, boundary_partitions
            ).select(F.explode(F.sequence(earliest, latest)))
            candidate_ids |= {
                partition_id
                for (partition_id,) in partition_ids_df.distinct().collect()
            }
        return [str(partition_id) for partition_id in candidate_ids & existing_ids]

    def _new_matches(self, candidates: DataFrame, max_rows_per_pair: int) -> DataFrame:
        """Compute the count and squared error of matches involving a new row, without materializing the range join.

        Time is bucketed into periods as long as the match window. A prediction's window then covers the tail of
        its own period and the head of the next, whose ratings are aggregated with a backward and a forward
        running total respectively.
        """
        time = F.col("time")
        value = F.col("value")
        is_rating = F.isnull("model_name")
        window_end = F.when(is_rating, time).otherwise(time + self._reach)
        tail = F.struct(
            F.lit("tail").alias("part"),
            _period_index(time, self._reach).alias("period"),
            (-time).alias("place"),
        )
        head = F.struct(
            F.lit("head").alias("part"),
            _period_index(window_end, self._reach).alias("period"),
            window_end.alias("place"),
        )
        weights = {
            "any": F.when(is_rating, F.col("count")),
            "new": F.when(is_rating & F.col("is_new"), F.col("count")),
        }
        powers = {"n": F.lit(1), "sum": value, "squares": squared(value)}
        totals = {
            f"{subset}_{name}": F.coalesce(weight * power, F.lit(0))
            for subset, weight in weights.items()
            for name, power in powers.items()
        }
        bucketed_df = candidates.select("*", F.inline(F.array(tail, head)))
        order_by = ["place", is_rating.desc()]
        partition_by = [*PAIR, "part", "period"]
        running_totals = with_running_totals_by_key(
            bucketed_df, order_by, totals, partition_by, max_rows_per_pair
        )
        # Previously logged predictions were already matched with the logged ratings, so count only new ratings for them.
        n, rating_sum, sum_of_squares = (
            F.when(F.col("is_new"), F.col(f"any_{name}")).otherwise(
                F.col(f"new_{name}")
            )
            for name in powers
        )
        squared_errors = n * squared(value - rating_sum / n) + F.greatest(
            sum_of_squares - squared(rating_sum) / n, F.lit(0.0)
        )
        return running_totals.filter(~is_rating & (n > 0)).select(
            "model_name",
            "day",
            (F.col("count") * n).alias("n"),
            (F.col("count") * squared_errors).alias("squared_errors"),
        )


def _get_partition_numbers(partitions: Iterable[str]) -> set[int]:
    """Parse log partition names as integers, skipping the non-numeric partition for null timestamps."""
    return {int(name) for name in partitions if name.removeprefix("-").isdigit()}


def _period_index(time: Column, length: int) -> Column:
    """Return the index of the period of size ``length`` that contains ``time``, using exact integer arithmetic."""
    return F.call_function("div", time - F.pmod(time, F.lit(length)), F.lit(length))
