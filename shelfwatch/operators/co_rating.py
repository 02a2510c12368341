"""Item-item Jaccard similarity of books, based on the users who rated them."""

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.memory import release_memory
from shelfwatch.functions.numeric import total
from shelfwatch.functions.tiles import reader_overlaps, zipped
from shelfwatch.operators.ordering import with_running_totals_by_key, top_k
from shelfwatch.operators.ratings import (
    MIN_SUPPORT,
    PAIR,
    filter_min_support,
    item_rating_stats,
)
from shelfwatch.operators.sieve import sieved
from shelfwatch.operators.skew import HotKeys
from shelfwatch.session import run_concurrently
from shelfwatch.sources.layout import get_core_count
from shelfwatch.sources.scratch import checkpoint_rows, materialize

# Users whose basket (set of rated items) is larger than this are heavy users.
HEAVY_USER_THRESHOLD = 2_000
# Target number of item co-occurrences processed by each tile.
COOCCURRENCES_PER_TILE = 16_000_000
# Candidate neighbors are split into slices so a tile receives at most about this many items from any one basket.
BOOKS_PER_SLICE = 100_000

_ITEM_PAIR_COLUMNS = ["item_id", "other_item_id"]
# Relative tolerance that relaxes the pruning bounds to allow for floating-point error.
_ROUNDING_TOLERANCE = 1e-9


def co_rated_books(
    ratings: DataFrame, k: int = 10, support_threshold: int = MIN_SUPPORT
) -> DataFrame:
    """Return the exact top ``k`` neighbors by Jaccard similarity of users for each item above the support threshold.

    Item pairs are not exploded per user. Instead, items are partitioned into tiles, and each tile receives the
    baskets of its items' users, then counts and ranks overlaps locally.

    A heavy user's basket would still have quadratic cost, so the first pass finds neighbors through regular users only.
    This gives each item a lower bound on its ``k``-th best similarity. A better neighbor must have a similar user count
    and share more than just the item's heaviest users. The second pass skips those users' baskets and counts them
    only for the few candidates that could still reach the lower bound.
    """
    frequent_items = materialize(
        filter_min_support(item_rating_stats(ratings), support_threshold).select(
            "item_id"
        )
    )
    pairs = materialize(
        sieved(ratings.select(*PAIR), frequent_items, "item_id").distinct()
    )
    hot_keys = HotKeys.find(pairs, *PAIR)
    # The prefilter lets through some items below the support threshold; this join removes them.
    items = materialize(
        pairs.groupBy("item_id")
        .agg(F.count("*").alias("readers"))
        .join(frequent_items, "item_id")
    )
    # Baskets are replicated to many tiles, so preserve their partitions; Parquet would pack them into fewer tasks.
    baskets = checkpoint_rows(
        _build_flagged_baskets(
            hot_keys.join(pairs.filter(F.isnotnull("user_id")), items, "item_id"),
            hot_keys,
        )
    )
    heavy_baskets = baskets.filter("is_avid")
    regular_baskets = baskets.filter("NOT is_avid")

    tasks = [
        lambda: _top_k_by_jaccard(_compute_basket_overlaps(regular_baskets, k), k),
        heavy_baskets.isEmpty,
    ]
    first_pass, no_heavy_users = run_concurrently(ratings.sparkSession, tasks)
    if no_heavy_users:
        return _select_output_columns(first_pass)

    basket_sizes = heavy_baskets.groupBy("user_id").agg(
        F.sum(F.size("item_ids")).alias("shelf")
    )
    heavy_pairs = materialize(
        hot_keys.join(
            _explode_baskets(heavy_baskets).drop("shelf"), basket_sizes, "user_id"
        )
    )
    regular_pairs = _explode_baskets(regular_baskets)
    first_pass = materialize(
        _top_k_by_jaccard(
            _add_heavy_user_overlaps(materialize(first_pass), heavy_pairs, heavy_pairs),
            k,
        )
    )
    bounds = materialize(
        _compute_pruning_bounds(
            heavy_pairs,
            first_pass.filter(F.col("position") == k),
            items.agg(F.min("readers")).first()[0],
        )
    )
    ranked = with_running_totals_by_key(
        heavy_pairs, [F.desc("shelf"), "user_id"], {"avidity": F.lit(1)}, by=["item_id"]
    )
    bounded_pairs = materialize(
        hot_keys.join(
            ranked.unionByName(regular_pairs, allowMissingColumns=True),
            bounds,
            "item_id",
        )
    )
    is_skipped = F.coalesce(F.col("avidity") <= F.col("passed_over"), F.lit(False))
    max_overlap = F.col("n_common") + F.col("passed_over")
    overlaps = _compute_overlaps(
        bounded_pairs.filter(~is_skipped),
        heavy_pairs.unionByName(regular_pairs),
        k,
        hot_keys,
    )
    candidates = materialize(
        overlaps.filter(max_overlap >= F.col("floor") * (F.col("sizes") - max_overlap))
    )
    second_pass = _top_k_by_jaccard(
        _add_heavy_user_overlaps(
            candidates, bounded_pairs.filter(is_skipped), heavy_pairs
        ),
        k,
    )
    return _select_output_columns(
        first_pass.join(bounds, "item_id", "left_anti")
    ).union(_select_output_columns(second_pass))


def _compute_pruning_bounds(
    heavy_pairs: DataFrame, kth_neighbors: DataFrame, min_users: int
) -> DataFrame:
    """Compute the pruning bounds for each item that has a heavy user.

    ``floor`` is the Jaccard lower bound, and ``passed_over`` is how many of the item's heaviest users can be skipped.
    The latter is capped at half the overlap needed to reach the bound, so the other half still separates
    real candidates from chance co-occurrences.
    """
    kth_scores = kth_neighbors.select("item_id", "jaccard")
    items = (
        heavy_pairs.groupBy("item_id", "readers")
        .count()
        .join(kth_scores, "item_id", "left")
    )
    lower_bound = F.coalesce("jaccard", F.lit(0.0)) * (1 - _ROUNDING_TOLERANCE)
    n_users = F.col("readers")
    min_overlap = F.ceil(
        F.greatest(
            lower_bound * n_users,
            lower_bound * (n_users + min_users) / (1 + lower_bound),
        )
    )
    return items.select(
        "item_id",
        lower_bound.alias("floor"),
        F.least("count", F.floor(min_overlap / 2)).alias("passed_over"),
    )


def _add_heavy_user_overlaps(
    candidates: DataFrame, skipped_pairs: DataFrame, heavy_pairs: DataFrame
) -> DataFrame:
    """Increase ``n_common`` by the number of each item's skipped heavy users who also rated the other item."""
    lookup_keys = candidates.select(*_ITEM_PAIR_COLUMNS).join(
        skipped_pairs.select(*PAIR), "item_id"
    )
    matches = lookup_keys.join(
        heavy_pairs.selectExpr("item_id AS other_item_id", "user_id"),
        ["other_item_id", "user_id"],
    )
    counts = candidates.join(
        matches.groupBy(*_ITEM_PAIR_COLUMNS).count(), _ITEM_PAIR_COLUMNS, "left"
    )
    return counts.select(
        *_ITEM_PAIR_COLUMNS,
        "sizes",
        (F.col("n_common") + F.coalesce("count", F.lit(0))).alias("n_common"),
    )


def _top_k_by_jaccard(overlaps: DataFrame, k: int) -> DataFrame:
    scored = overlaps.withColumn(
        "jaccard", F.col("n_common") / (F.col("sizes") - F.col("n_common"))
    )
    return top_k(scored, [F.desc("jaccard"), "other_item_id"], k, by=["item_id"])


def _select_output_columns(neighbors: DataFrame) -> DataFrame:
    return neighbors.select(
        "item_id", "position", "other_item_id", "n_common", "jaccard"
    )


def _build_flagged_baskets(pairs: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Build baskets, flagging heavy users with ``is_avid``. Hot-key users are salted and always flagged."""
    salt = F.when(F.col("pieces") > 1, F.pmod(F.xxhash64("item_id"), "pieces"))
    salted = hot_keys.with_pieces(pairs, "user_id", "pieces").withColumn("piece", salt)
    # Repartition first: a task holds too little of any one basket for map-side aggregation to shrink the shuffle.
    # Without hot user keys the salt is constant, and partitioning by it would cost an extra shuffle for the groupBy.
    partitioned = (
        salted.repartition("user_id", "piece")
        if "user_id" in hot_keys
        else salted.repartition("user_id")
    )
    baskets = _collect_baskets(partitioned, "piece")
    return baskets.withColumn(
        "is_avid", F.isnotnull("piece") | (F.size("item_ids") > HEAVY_USER_THRESHOLD)
    ).drop("piece")


def _collect_baskets(pairs: DataFrame, *extra_keys: Column | str) -> DataFrame:
    """Collect each user's ``item_ids`` and those items' user counts (``sizes``) as parallel arrays.

    An array of structs would take twice the space.
    """
    baskets = pairs.groupBy("user_id", *extra_keys).agg(
        F.collect_list(F.struct("item_id", "readers")).alias("books")
    )
    return baskets.withColumns(
        {"item_ids": F.col("books.item_id"), "sizes": F.col("books.readers")}
    ).drop("books")


def _explode_baskets(baskets: DataFrame) -> DataFrame:
    """Explode baskets into one row per user-item pair, with the basket size in ``shelf``."""
    item_cols = F.inline(F.arrays_zip("item_ids", "sizes")).alias("item_id", "readers")
    return baskets.withColumn("shelf", F.size("item_ids")).select(
        "user_id", "shelf", item_cols
    )


@dataclass(frozen=True)
class _Grid:
    """Tile layout for a search pass. Items are partitioned into grid rows, and candidate neighbors into slices."""

    n_reads: int
    n_rows: int
    n_slices: int

    @classmethod
    def of(cls, pairs: DataFrame) -> "_Grid":
        n_pairs, n_cooccurrences, max_basket_size = pairs.agg(
            F.count("*"), total("shelf"), F.max("shelf")
        ).first()
        n_slices = math.ceil((max_basket_size or 1) / BOOKS_PER_SLICE)
        return cls(
            n_pairs,
            math.ceil(
                max(n_cooccurrences / COOCCURRENCES_PER_TILE, get_core_count(pairs))
                / n_slices
            ),
            n_slices,
        )

    def parts(self, n_users: Column) -> Column:
        """Return the number of grid rows that an item with ``n_users`` users is split across."""
        return F.ceil(n_users * self.n_rows / max(1, self.n_reads))

    def row(self, item_id: Column, n_users: Column) -> Column:
        """Return the grid row assigned to the pair of ``item_id`` and the ``user_id`` column."""
        return F.pmod(
            F.hash(item_id) + F.pmod(F.xxhash64("user_id"), self.parts(n_users)),
            F.lit(self.n_rows),
        )


def _compute_basket_overlaps(baskets: DataFrame, k: int) -> DataFrame:
    """Compute overlaps like ``_compute_overlaps``, for all items in unsplit baskets.

    Each basket's target grid rows are derived from its own items, which avoids a join.
    """
    grid = _Grid.of(_explode_baskets(baskets))
    multi_item_baskets = baskets.select("user_id", "item_ids", "sizes").filter(
        F.size("item_ids") > 1
    )
    pairs = _explode_baskets(multi_item_baskets).withColumns(
        {"floor": F.lit(0.0), "passed_over": F.lit(0)}
    )
    grid_rows = F.array_distinct(F.zip_with("item_ids", "sizes", grid.row))
    return _count_overlaps_by_tile(
        pairs,
        multi_item_baskets.withColumns(
            {"row": F.explode(grid_rows), "slice": F.lit(0)}
        ),
        grid,
        k,
    )


def _compute_overlaps(
    query_pairs: DataFrame, candidate_pairs: DataFrame, k: int, hot_keys: HotKeys
) -> DataFrame:
    """Count the users each item in ``query_pairs`` shares with its possible top ``k`` in ``candidate_pairs``."""
    grid = _Grid.of(query_pairs)
    user_grid_rows = query_pairs.select(
        "user_id", grid.row(F.col("item_id"), F.col("readers")).alias("row")
    ).distinct()
    baskets = _collect_baskets(
        candidate_pairs,
        F.pmod(F.xxhash64("item_id"), F.lit(grid.n_slices)).alias("slice"),
    )
    return _count_overlaps_by_tile(
        query_pairs, hot_keys.join(user_grid_rows, baskets, "user_id"), grid, k
    )


def _count_overlaps_by_tile(
    pairs: DataFrame, baskets: DataFrame, grid: _Grid, k: int
) -> DataFrame:
    """Count overlaps per tile by cogrouping user-item ``pairs`` with the ``baskets`` assigned to each row and slice.

    Items with too many users for one tile are split by user, and their partial counts are summed here.
    """
    n_rows, n_slices = grid.n_rows, grid.n_slices
    grid_row = grid.row(F.col("item_id"), F.col("readers"))
    is_unsplit = grid.parts(F.col("readers")) == 1
    assigned_pairs = pairs.select(
        *PAIR,
        "readers",
        "floor",
        "passed_over",
        grid_row.alias("row"),
        is_unsplit.alias("whole"),
    )

    def group_by_tile(df: DataFrame, slice_col: Column):
        tiled = df.withColumn("slice", slice_col).withColumn(
            "tile", F.expr(f"int(row * {n_slices} + slice)")
        )
        realiased = tiled.toDF(*tiled.columns).drop("row", "slice")
        return realiased.repartitionById(n_rows * n_slices, "tile").groupBy("tile")

    def count_tile_overlaps(tile_pairs: pa.Table, tile_baskets: pa.Table) -> pa.Table:
        items = zipped(item_id=tile_baskets["item_ids"], readers=tile_baskets["sizes"])
        overlaps = reader_overlaps(
            tile_pairs, tile_baskets.append_column("books", items), k
        )
        release_memory()
        return overlaps

    schema = "item_id bigint, other_item_id bigint, sizes bigint, floor double, passed_over bigint, counted bigint"
    return (
        group_by_tile(
            assigned_pairs, F.explode(F.sequence(F.lit(0), F.lit(n_slices - 1)))
        )
        .cogroup(group_by_tile(baskets, F.col("slice")))
        .applyInArrow(count_tile_overlaps, schema)
        .groupBy(*_ITEM_PAIR_COLUMNS, "sizes", "floor", "passed_over")
        .agg(F.sum("counted").alias("n_common"))
    )
