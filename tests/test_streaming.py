"""Tests for streaming jobs under worst-case conditions: out-of-order events and mid-batch failures."""

from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest
from shelfwatch.operators.classifiers import DECISION_TREE
from shelfwatch.session import create_small_df
from shelfwatch.sources.tables import read_table
from shelfwatch.streaming.monitoring import PredictionErrors
from shelfwatch.streaming.ratings import TopRatedLeaderboard
from tests.support import (
    sorted_tuples,
)


def error_job(spark, folder, ids):
    group_exprs = (
        "explode(array('model', NULL)) AS model_name",
        "date '2025-01-01' AS day",
    )
    batch_df = ids.selectExpr(
        *group_exprs, "id AS item_id", "id AS user_id", "0L AS time", "5D AS value"
    )
    return PredictionErrors(spark, folder), batch_df


def board_job(spark, folder, ids):
    job = TopRatedLeaderboard(
        spark,
        folder,
        ids.selectExpr("id AS line_id", "id AS item_id", "md5(string(id)) AS title"),
    )
    return job, ids.selectExpr(
        "id AS item_id", "101L AS rating_count", "sin(id) AS avg_rating"
    )


@pytest.mark.parametrize("new_job", [error_job, board_job])
def test_small_batch_does_not_shuffle_full_state(
    spark, settings, tmp_path, shuffled_bytes, new_job
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    job, batch_df = new_job(spark, str(tmp_path), spark.range(50_000))
    job.apply(batch_df, 0)
    full_batch_bytes = shuffled_bytes()
    job.apply(batch_df.filter("item_id < 10"), 1)
    assert shuffled_bytes() < full_batch_bytes / 50


def make_log_batch(spark, rows):
    """Build a ``PredictionErrors`` batch from ``(model_name, id, hour, value)``, using ``id`` for item and user."""
    schema = "model_name string, day date, item_id bigint, user_id bigint, hour bigint, value double"
    batch_df = create_small_df(
        spark,
        [(model, date(2025, 1, 1), key, key, *rest) for model, key, *rest in rows],
        schema,
    )
    return batch_df.selectExpr("* EXCEPT (hour)", "hour * 3600000000 AS time")


def test_prediction_errors_read_each_batch_at_most_three_times(
    spark, tmp_path, rows_read
):
    job = PredictionErrors(spark, str(tmp_path))
    batch_size = 10_000
    group_exprs = (
        "if(id % 100 = 1, 'model', NULL) AS model_name",
        "date '2025-01-01' AS day",
    )
    columns = (
        *group_exprs,
        "id div 2 AS item_id",
        "0L AS user_id",
        "0L AS time",
        "double(id) AS value",
    )
    for batch_id, n_logged in enumerate([0, batch_size]):
        job.apply(
            spark.range(n_logged, n_logged + batch_size).selectExpr(*columns), batch_id
        )
        assert batch_size < rows_read() - n_logged < 3.2 * batch_size
    assert sorted_tuples(job.result().select("n", "rmse")) == [(200, 1.0)]


@pytest.mark.parametrize("hours", [168, 1_500])
@pytest.mark.parametrize("step", [1, -1])
def test_predictions_join_ratings_across_log_time_buckets(spark, tmp_path, hours, step):
    job = PredictionErrors(spark, str(tmp_path), hours)
    batches = [
        [("model", 1, -1, 7.0)],
        [(None, 1, hours - 1, 4.0), (None, 1, hours, 9.0)],
    ]
    for batch_id, rows in enumerate(batches[::step]):
        job.apply(make_log_batch(spark, rows), batch_id)
    assert sorted_tuples(job.result().select("n", "rmse")) == [(1, 3.0)]


def test_prediction_errors_handle_empty_batches_duplicates_nulls_and_hot_key(
    spark, as_if_large, tmp_path
):
    job = PredictionErrors(spark, str(tmp_path))
    predictions = [("model", 1, 0, 7.0)] * 2 + [
        ("model", 2, None, 1.0),
        ("model", None, 0, 1.0),
    ]
    ratings = [(None, 1, hour, 5.0) for hour in range(50)] * 3 + [
        (None, 2, None, 9.0),
        (None, None, 0, 9.0),
    ]
    for batch_id, rows in enumerate([[], predictions, ratings]):
        job.apply(make_log_batch(spark, rows), batch_id)
    assert sorted_tuples(job.result().select("n", "rmse")) == [(300, 2.0)]
