"""Check sketch estimates against exact counts and ranks."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwatch.operators import sketches
from shelfwatch.plans import books, evaluation
from shelfwatch.plans.inputs_sql import FEED_RATINGS_CTE, PREDICTIONS_CTE
from shelfwatch.session import create_small_df
from tests.support import frame, sorted_tuples


@pytest.fixture(scope="module")
def feed(tables):
    return tables.frame(f"WITH {FEED_RATINGS_CTE} SELECT * FROM ratings")


def assert_percentiles(rows, percents, values, weights=None):
    """Assert that each ``(group, percent, n, value)`` row has a rank error of at most 0.1%."""
    weights = np.ones(len(values), np.int64) if weights is None else weights
    assert [row[1:3] for row in rows] == [
        (percent, weights.sum()) for percent in percents
    ]
    assert [row[3] for row in rows] == sorted(row[3] for row in rows)
    for _, percent, n, value in rows:
        assert value in values
        assert weights[values < value].sum() <= (percent / 100 + 0.001) * n + 1
        assert weights[values <= value].sum() >= (percent / 100 - 0.001) * n - 1


def assert_heavy_hitters(actual, exact_counts):
    total = exact_counts.sum()
    approx_counts = actual.set_index("item_id").approx_count
    assert (actual.n_total == total).all()
    assert set(exact_counts.index[exact_counts > 0.005 * total]) <= set(
        approx_counts.index
    )
    assert (exact_counts[approx_counts.index] >= 0.004 * total).all()
    assert (
        (approx_counts - exact_counts[approx_counts.index]).abs() <= 0.001 * total
    ).all()


def test_approx_distinct_users_are_within_five_percent(spark, tables, feed):
    actual = (
        frame(books.approx_readers_per_book(spark, tables.path))
        .set_index("item_id")
        .sort_index()
    )
    exact = feed.groupby("item_id").user_id.agg(["size", "nunique"])
    assert (
        actual.rating_count.to_dict() == exact["size"].to_dict()
        and (actual.approx_users >= 1).all()
    )
    assert (
        (actual.approx_users - exact["nunique"]).abs()
        <= np.maximum(2, 0.05 * exact["nunique"])
    ).all()


def test_approx_most_rated_finds_all_heavy_hitters(spark, tables, feed):
    assert_heavy_hitters(
        frame(books.approx_most_rated(spark, tables.path)), feed.item_id.value_counts()
    )


def test_heavy_hitters_handle_far_more_keys_than_counters(spark):
    row_id = F.col("id")
    key = (
        F.when(row_id < 2_001, -1)
        .when(row_id < 3_600, -2)
        .when(row_id % 3 == 0, -3)
        .otherwise(row_id)
    )
    df = spark.range(400_000, numPartitions=3).select(key.alias("item_id"))
    assert_heavy_hitters(
        frame(sketches.heavy_hitters(df, "item_id")), frame(df).item_id.value_counts()
    )


def test_support_percentiles_are_within_rank_tolerance(spark, tables, feed):
    actual = sorted_tuples(books.approx_support_quantiles(spark, tables.path))
    for side in ("item", "user"):
        rating_counts = feed[f"{side}_id"].value_counts().to_numpy()
        assert_percentiles(
            [row for row in actual if row[0] == side],
            [10, 25, 50, 75, 90, 99],
            rating_counts,
        )


def test_error_percentiles_include_all_joined_rows(spark, tables):
    actual = sorted_tuples(evaluation.approx_error_quantiles(spark, tables.path))
    errors = tables.frame(f"""
        WITH {FEED_RATINGS_CTE}, {PREDICTIONS_CTE}
        SELECT model_name, abs(prediction - rating) AS error FROM predictions JOIN ratings USING (item_id, user_id)
    """)
    assert {row[0] for row in actual} == set(errors.model_name)
    for model, rows in errors.groupby("model_name"):
        assert_percentiles(
            [row for row in actual if row[0] == model],
            [50, 90, 95, 99],
            rows.error.to_numpy(),
        )


def test_percentiles_respect_weights_of_any_size(spark):
    rng = np.random.default_rng(3)
    values = rng.normal(size=30_000)
    weights = (rng.pareto(0.9, 30_000) * 1e6).astype(np.int64) + 1
    df = create_small_df(
        spark, zip(values, weights), "value double, weight bigint"
    ).withColumn("part", F.lit("all"))
    quantiles_df = sketches.approx_quantiles(
        df, "part", "value", "weight", range(1, 100)
    )
    assert_percentiles(sorted_tuples(quantiles_df), range(1, 100), values, weights)


@pytest.mark.parametrize(
    "query",
    [
        books.approx_readers_per_book,
        books.approx_most_rated,
        books.approx_support_quantiles,
        evaluation.approx_error_quantiles,
    ],
    ids=lambda query: query.__name__,
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert sorted_tuples(query(spark, empty_dir)) == []
