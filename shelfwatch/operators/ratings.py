"""Statistics over ratings ``(item_id, user_id, rating)``. Zero and duplicate ratings are included."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.numeric import squared, total
from shelfwatch.operators.skew import HotKeys

PAIR = ("item_id", "user_id")
# Values of the ``side`` column in tables that contain both books and users.
ITEM, USER = "item", "user"
# The support threshold is exclusive: a book needs strictly more ratings than this.
MIN_SUPPORT = 100


def filter_complete_ratings(events: DataFrame) -> DataFrame:
    """Keep rating events with a non-null ``item_id``, ``user_id`` and ``rating``."""
    return events.filter(
        F.isnotnull("item_id") & F.isnotnull("user_id") & F.isnotnull("rating")
    )


def explode_by_side(ratings: DataFrame, *columns: str) -> DataFrame:
    """Explode each row into two ``(side, id, *columns)`` rows, one for the book and one for the user."""
    sides = (
        F.struct(F.lit(side).alias("side"), F.col(f"{side}_id").alias("id"))
        for side in (ITEM, USER)
    )
    return ratings.select(F.inline(F.array(*sides)), *columns)


def union_sides(items: DataFrame, users: DataFrame) -> DataFrame:
    """Union book and user tables with the same metric columns into one ``(side, id, ...)`` table."""

    def with_side(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            F.lit(side).alias("side"), F.col(f"{side}_id").alias("id"), "*"
        ).drop(f"{side}_id")

    return with_side(items, ITEM).unionByName(with_side(users, USER))


def select_side(df: DataFrame, side: str) -> DataFrame:
    """Filter a ``(side, id, ...)`` table to one side and rename ``id`` to ``item_id`` or ``user_id``."""
    return (
        df.filter(F.col("side") == side)
        .drop("side")
        .withColumnRenamed("id", f"{side}_id")
    )


def compute_support_stats(ratings: DataFrame) -> DataFrame:
    """Return ``(side, id, n_ratings, avg_rating)`` for every rated book and every user."""
    aggregations = F.count("*").alias("n_ratings"), F.avg("rating").alias("avg_rating")
    return explode_by_side(ratings, "rating").groupBy("side", "id").agg(*aggregations)


def count_ratings_per_pair(ratings: DataFrame) -> DataFrame:
    """Return each distinct book-user pair with its rating count, ``n_ratings``."""
    return ratings.groupBy(*PAIR).agg(F.count("*").alias("n_ratings"))


def item_rating_stats(ratings: DataFrame) -> DataFrame:
    """Return ``(item_id, rating_count, avg_rating)`` for every rated book."""
    return ratings.groupBy("item_id").agg(
        F.count("*").alias("rating_count"), F.avg("rating").alias("avg_rating")
    )


def filter_min_support(stats: DataFrame, min_support: int = MIN_SUPPORT) -> DataFrame:
    """Keep rows whose ``rating_count`` is strictly greater than ``min_support``."""
    return stats.filter(F.col("rating_count") > min_support)


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    """Return per-user rating counts, zero counts and averages, plus the overall mean rating of the books they rated.

    An ``avg_rating`` above ``avg_book_mean`` means the user rates those books higher than average.
    """
    pairs = ratings.groupBy(*PAIR).agg(
        F.count("*").alias("n"),
        F.count_if(F.col("rating") == 0).alias("zeros"),
        F.sum("rating").alias("points"),
    )
    book_means = item_rating_stats(ratings).select(
        "item_id", F.col("avg_rating").alias("book_mean")
    )
    rating_count = F.sum("n")
    zero_count = F.sum("zeros")
    rating_sum = F.sum("points")
    return (
        HotKeys.find(ratings, "item_id")
        .join(pairs, book_means, "item_id")
        .groupBy("user_id")
        .agg(
            rating_count.alias("rating_count"),
            F.count("*").alias("n_books"),
            zero_count.alias("zero_count"),
            (rating_sum / rating_count).alias("avg_rating"),
            F.try_divide(rating_sum, rating_count - zero_count).alias("avg_nonzero"),
            (F.sum(F.col("book_mean") * F.col("n")) / rating_count).alias(
                "avg_book_mean"
            ),
        )
    )


def rating_distribution_stats(
    ratings: DataFrame, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Return exact quartiles, sample standard deviation, fraction of zeros and mode for books above ``min_support``.

    All statistics come from a per-book histogram, which has one row per rating value regardless of rating count.
    """
    book_window = Window.partitionBy("item_id")
    n = F.col("n")
    rating = F.col("rating")
    rating_count = F.col("rating_count")
    histogram = ratings.groupBy("item_id", "rating").agg(F.count("*").alias("n"))
    histogram = histogram.select(
        "*",
        F.sum(n).over(book_window).alias("rating_count"),
        (F.sum(n * rating).over(book_window) / F.sum(n).over(book_window)).alias(
            "avg_rating"
        ),
        F.sum(n).over(book_window.orderBy("rating")).alias("up_to"),
    )
    quartiles = (
        F.min(F.when(4 * F.col("up_to") >= quartile * rating_count, rating)).alias(name)
        for quartile, name in enumerate(("q1", "median", "q3"), start=1)
    )
    return (
        filter_min_support(histogram, min_support)
        .groupBy("item_id", "rating_count", "avg_rating")
        .agg(
            F.sqrt(
                F.try_divide(
                    F.sum(n * squared(rating - F.col("avg_rating"))), rating_count - 1
                )
            ).alias("stddev"),
            (total(F.when(rating == 0, n)) / rating_count).alias("zero_share"),
            *quartiles,
            F.min_by(rating, F.struct(-n, rating)).alias("commonest"),
        )
    )
