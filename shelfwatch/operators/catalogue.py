"""Data quality checks of catalogue entries ``(line_id, item_id, title)`` against the ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.ratings import item_rating_stats


def get_latest_titles(entries: DataFrame) -> DataFrame:
    """Return the latest title for each ``item_id``, ordered by ``line_id``."""
    return entries.groupBy("item_id").agg(F.max_by("title", "line_id").alias("title"))


def find_key_collisions(entries: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return keys shared by multiple ISBNs, with their rating counts. ``entries`` must have an ``isbn`` column."""
    key_stats = entries.groupBy("item_id").agg(
        F.count("*").alias("n_entries"),
        F.count_distinct("isbn").alias("n_isbns"),
        F.count_distinct("title").alias("n_titles"),
        F.min("isbn").alias("first_isbn"),
        F.max("isbn").alias("last_isbn"),
    )
    rating_counts = item_rating_stats(ratings).select("item_id", "rating_count")
    return (
        key_stats.filter(F.col("n_isbns") > 1)
        .join(rating_counts, "item_id", "left")
        .fillna(0, ["rating_count"])
    )


def find_catalogue_gaps(entries: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the unmatched keys dropped by reports that join ratings to titles.

    ``uncatalogued`` keys have ratings but no catalogue entry; ``unrated`` keys have an entry but no ratings.
    """
    rating_counts = ratings.groupBy("item_id").agg(
        F.count("*").alias("rating_count"), F.count_distinct("user_id").alias("n_users")
    )
    entry_counts = entries.groupBy("item_id").agg(F.count("*").alias("n_entries"))
    gap_type = F.when(F.isnull("n_entries"), "uncatalogued").when(
        F.isnull("rating_count"), "unrated"
    )
    count_cols = ["rating_count", "n_users", "n_entries"]
    return (
        rating_counts.join(entry_counts, "item_id", "full")
        .select("item_id", gap_type.alias("gap"), *count_cols)
        .filter(F.isnotnull("gap"))
        .fillna(0, count_cols)
    )
