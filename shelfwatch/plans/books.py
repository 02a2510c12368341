"""Queries for book and reader statistics and rankings."""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.operators import (
    co_rating,
    leaderboards,
    rating_graph,
    ratings,
    sketches,
)
from shelfwatch.plans.inputs import (
    load_catalogue_entries,
    load_parsed_ratings,
    load_feed_ratings,
)


def book_rating_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title, rating count and mean rating of each rated catalogue entry, numbered in key order."""
    return leaderboards.items_by_key(*_load_stats_and_catalogue(spark, data_dir))


def supported_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all catalogue entries with more than 100 ratings: the candidates for the top-rated leaderboard."""
    stats_df, catalogue_df = _load_stats_and_catalogue(spark, data_dir)
    joined_df = leaderboards.join_titles(
        ratings.filter_min_support(stats_df), catalogue_df
    )
    return joined_df.select("line_id", "item_id", "title", "rating_count", "avg_rating")


def most_rated_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 catalogued books by rating count."""
    return leaderboards.most_rated(*_load_stats_and_catalogue(spark, data_dir))


def top_rated_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 books by mean rating among those with more than 100 ratings."""
    return leaderboards.top_rated(*_load_stats_and_catalogue(spark, data_dir))


def top_rated_books_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-rated leaderboard ranked lexicographically by the concatenated rounded mean and title."""
    return leaderboards.top_rated_by_text(*_load_stats_and_catalogue(spark, data_dir))


def top_rated_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 books by Bayesian average of their nonzero ratings.

    Scores of books with few ratings are shrunk towards the global mean.
    """
    return leaderboards.top_rated_weighted(
        load_parsed_ratings(spark, data_dir), load_catalogue_entries(spark, data_dir)
    )


def item_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean rating of each book in the feed."""
    return ratings.item_rating_stats(load_feed_ratings(spark, data_dir))


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reader's rating count, zero-rating count and mean rating compared with the books' means."""
    return ratings.user_rating_stats(load_feed_ratings(spark, data_dir))


def supported_book_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rating quartiles, standard deviation and fraction of zeros for books that meet minimum support."""
    return ratings.rating_distribution_stats(load_feed_ratings(spark, data_dir))


def co_rated_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each book that meets minimum support, return the top 10 books by Jaccard similarity of readers."""
    return co_rating.co_rated_books(load_feed_ratings(spark, data_dir))


def ratings_dense_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs in the rating graph's 5-core: at least five readers per book and five books per reader."""
    return rating_graph.compute_k_core(load_feed_ratings(spark, data_dir))


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the rating graph. Predictions across components are meaningless."""
    return rating_graph.connected_components(load_feed_ratings(spark, data_dir))


def rating_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly estimate the rating bias of each book and each reader."""
    return rating_graph.fit_rating_biases(load_feed_ratings(spark, data_dir))


def approx_readers_per_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate number of distinct readers per book."""
    return sketches.approx_distinct_readers(load_feed_ratings(spark, data_dir))


def approx_most_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find books with more than 0.5% of all ratings (heavy hitters) without computing a count for every book."""
    return sketches.heavy_hitters(load_feed_ratings(spark, data_dir), "item_id")


def approx_support_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the rating count per book and per reader, for choosing a minimum support."""
    support_df = ratings.compute_support_stats(
        load_feed_ratings(spark, data_dir)
    ).selectExpr("side", "n_ratings AS support", "1L AS ids")
    return sketches.approx_quantiles(
        support_df, "side", "support", "ids", [10, 25, 50, 75, 90, 99]
    )


def _load_stats_and_catalogue(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return ratings.item_rating_stats(
        load_parsed_ratings(spark, data_dir)
    ), load_catalogue_entries(spark, data_dir)
