"""Tests for physical query plans and for the large-data and skew code paths, forced on small inputs."""

import re
from collections import Counter
from datetime import datetime
from itertools import accumulate

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F
from shelfwatch.operators import co_rating, rating_graph, recommendations, skew
from shelfwatch.operators.ordering import with_running_totals
from shelfwatch.operators.skew import HotKeys, skew_join
from shelfwatch.plans import books, evaluation, sites
from shelfwatch.session import create_small_df
from shelfwatch.sources.tables import read_table, table_path
from tests.support import RATINGS_SCHEMA, frame, sorted_tuples, write_tables

FACTORS_SCHEMA = "side string, id bigint, n_ratings bigint, factors array<double>"


def write_rating_events(tmp_path, pairs):
    events = [
        (event_id, *pair, 5, None, datetime(2025, 1, 1))
        for event_id, pair in enumerate(pairs)
    ]
    return write_tables(tmp_path, rating_events=events)


def get_final_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def max_partition_size(df) -> int:
    return max(Counter(sorted_tuples(df.select(F.spark_partition_id()))).values())


@pytest.fixture
def skewed_rows(spark):
    """Return a DataFrame where a third of the rows are duplicates with key 0 and another third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id"))
    return spark.range(6_000, numPartitions=40).select(key.alias("key"))


@pytest.fixture
def tastes(spark):
    """Generate ratings from rank-2 factors, where every user rates book 0 and user 0 rates every book."""
    rng = np.random.default_rng(1)
    items = rng.uniform(0.5, 2.2, (150, 2))
    users = rng.uniform(0.5, 2.2, (400, 2))
    pairs = [
        (i, u)
        for i in range(150)
        for u in range(400)
        if i == 0 or u == 0 or rng.random() < 0.05
    ]
    return create_small_df(
        spark,
        [(i, u << 40, round(items[i] @ users[u])) for i, u in pairs],
        RATINGS_SCHEMA,
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("broadcast_keys", [1, 100])
def test_skew_join_matches_regular_join(
    spark, as_if_large, monkeypatch, skewed_rows, how, broadcast_keys
):
    monkeypatch.setattr(skew, "BROADCAST_KEYS", broadcast_keys)
    lookup_df = spark.range(0, 3_000).selectExpr("id div 2 AS key", "id AS value")
    assert sorted_tuples(
        skew_join(skewed_rows, lookup_df, "key", how)
    ) == sorted_tuples(skewed_rows.join(lookup_df, "key", how))


def test_skew_join_spreads_duplicates_and_nulls_across_partitions(
    spark, as_if_large, skewed_rows
):
    lookup_df = skewed_rows.groupBy("key").count()
    assert sorted_tuples(HotKeys.find(skewed_rows, "key").tables["key"]) == [
        (None, 2_000),
        (0, 2_000),
    ]
    assert (
        max_partition_size(
            skewed_rows.join(lookup_df, "key", "left").filter(
                "count IS DISTINCT FROM 0"
            )
        )
        > 2_000
    )
    assert max_partition_size(skew_join(skewed_rows, lookup_df, "key", "left")) < 1_200


def test_finds_all_hot_keys_beyond_broadcast_limit(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_KEYS", 10)
    hot_keys = HotKeys.find(
        spark.range(90_000).selectExpr("id % 3000 AS a", "id % 2 AS b", "id"),
        "a",
        "b",
        "id",
    )
    assert [hot_keys.tables[key].count() for key in ("a", "b", "id")] == [3_000, 2, 0]


def test_running_totals_carry_across_range_partitions(spark, as_if_large):
    df = spark.range(500).selectExpr(
        "CASE WHEN id % 9 > 0 THEN id % 9 div 7 END AS part", "id"
    )
    actual = sorted_tuples(
        with_running_totals(df, [F.desc("id")], {"total": F.col("id")}, by=["part"])
    )
    for part in (None, 0, 1):
        ids, totals = zip(*(row[1:] for row in reversed(actual) if row[0] == part))
        assert list(totals) == list(accumulate(ids))


def test_random_forest_is_independent_of_parallelism_and_file_layout(
    spark, sample_dir, monkeypatch, tmp_path
):
    read_table(spark, sample_dir, "site_lines").repartition(11).write.parquet(
        table_path(str(tmp_path), "site_lines")
    )
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    two_core_result = sorted_tuples(sites.phishing_forest(spark, sample_dir))
    monkeypatch.setattr(SparkContext, "defaultParallelism", 8)
    assert sorted_tuples(sites.phishing_forest(spark, str(tmp_path))) == two_core_result


def test_candidate_fraction_shrinks_as_catalogue_grows(spark):
    user_factors = np.random.default_rng(3).normal(size=(200, 8))

    def compute_candidate_fraction(n_books):
        vector = F.array(*(F.randn(dim * 1_000) for dim in range(8))).alias("vector")
        cells = recommendations.BookCells.of(
            spark.range(n_books).select("id", vector), 8
        )
        indexed_books = frame(cells.books)
        scores = user_factors @ np.stack(indexed_books.vector).T
        in_first_region = (
            cells.cones.first_regions(user_factors)[:, None]
            == indexed_books.region.to_numpy()
        )
        thresholds = np.array(
            [np.sort(row[mask])[-10] for row, mask in zip(scores, in_first_region)]
        )
        is_candidate = (
            in_first_region
            | cells.cones.open_cells(user_factors, thresholds)[:, indexed_books.cell]
        )
        assert all(
            mask[np.argsort(row)[-10:]].all() for row, mask in zip(scores, is_candidate)
        )
        return np.mean(is_candidate)

    fraction_10k = compute_candidate_fraction(10_000)
    fraction_100k = compute_candidate_fraction(100_000)
    assert fraction_100k < min(fraction_10k / 3, 0.12)


def test_co_rating_shuffle_size_is_bounded(
    spark, settings, monkeypatch, shuffled_bytes
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(SparkContext, "defaultParallelism", 4)
    id_exprs = (
        "xxhash64(pmod(hash(id), 500)) AS item_id",
        "xxhash64(pmod(xxhash64(id), 20000)) AS user_id",
    )
    ratings_df = spark.range(100_000, numPartitions=4).selectExpr(
        *id_exprs, "5 AS rating"
    )
    ratings_df.repartition("user_id").write.format("noop").mode("append").save()
    single_shuffle_bytes = shuffled_bytes()
    assert len(sorted_tuples(co_rating.co_rated_books(ratings_df))) == 500 * 10
    assert shuffled_bytes() < 6.6 * single_shuffle_bytes


def test_connected_components_handle_long_paths(spark, as_if_large, tmp_path):
    edges = [
        (start + step // 2, start + (step + 1) // 2)
        for start in (0, 5_000)
        for step in range(1_000)
    ]
    actual = frame(
        books.rating_graph_components(spark, write_rating_events(tmp_path, edges))
    )
    assert len(actual) == 2 * 1_001
    assert (actual.component == actual.id // 5_000 * 5_000).all()
    assert set(zip(actual.n_books, actual.n_users)) == {(500, 501)}


def test_k_core_prunes_long_chain_without_reshuffling_core(spark, shuffled_bytes):
    core_df = spark.range(100_000).selectExpr(
        "xxhash64(id % 400) AS item_id",
        "xxhash64(id div 400) AS user_id",
        "5 AS rating",
    )
    chain_df = create_small_df(
        spark,
        [(user - offset, user, 5) for user in range(40) for offset in range(5)],
        RATINGS_SCHEMA,
    )
    assert rating_graph.compute_k_core(core_df).count() == 100_000
    core_only_bytes = shuffled_bytes()
    assert rating_graph.compute_k_core(core_df.union(chain_df)).count() == 100_000
    assert shuffled_bytes() < 1.2 * core_only_bytes


@pytest.mark.parametrize(
    "query",
    [books.top_rated_books, books.most_rated_books, books.top_rated_books_by_text],
)
def test_leaderboards_avoid_python_udfs_and_global_sort(
    spark, awkward_dir, capsys, query
):
    plan = get_final_plan(query(spark, awkward_dir), capsys)
    assert "TakeOrderedAndProject" in plan and "partial_count" in plan
    assert not re.search("Python|rangepartitioning|Cartesian|NestedLoop", plan)


def test_item_stats_use_column_pruning_and_predicate_pushdown(
    spark, awkward_dir, capsys
):
    plan = get_final_plan(books.item_rating_stats(spark, awkward_dir), capsys)
    assert "ReadSchema: struct<item_id:bigint,user_id:bigint,rating:int>" in plan
    assert (
        "PushedFilters: [IsNotNull(item_id), IsNotNull(user_id), IsNotNull(rating)]"
        in plan
    )
    assert plan.count("Exchange") == 1


def test_prediction_errors_use_aqe_skew_join_for_hot_key(
    spark, settings, tmp_path, capsys
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        }
    )
    events_df = spark.range(5_000).selectExpr(
        "id AS event_id", "1L AS item_id", "1L AS user_id", "3 AS rating"
    )
    events_df.write.parquet(f"{tmp_path}/rating_events.parquet")
    predictions_df = spark.sql("SELECT 1L AS item_id, 1L AS user_id, 1D AS prediction")
    predictions_df.write.parquet(f"{tmp_path}/rating_predictions.parquet")
    assert "skew=true" in get_final_plan(
        evaluation.prediction_errors(spark, str(tmp_path)), capsys
    )
