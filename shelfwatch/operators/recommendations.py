"""Exact top-k recommendations of unrated books without scoring every user-book pair.

A book can only rank highly if its vector is far from the mean in the direction of the user's vector. Books are
therefore partitioned into shells by distance, and each shell into cells by direction. The search starts in each user's
most promising region, then prunes cells whose upper bound cannot exceed the ``k``-th best score. Larger catalogues
have narrower cells and higher score thresholds, so the fraction of books scored per user decreases.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.cones import ConeIndex, find_nearest_centroids
from shelfwatch.functions.numeric import (
    dot,
    apply_affine_transform,
    norm,
    ratio_or_zero,
)
from shelfwatch.functions.tiles import matrix
from shelfwatch.operators.factor_model import FactorModel
from shelfwatch.operators.neighbours import (
    explode_matches,
    search_cells,
    get_shard_count,
)
from shelfwatch.operators.ordering import top_k, with_position
from shelfwatch.operators.ratings import ITEM, MIN_SUPPORT, PAIR, USER
from shelfwatch.operators.skew import skew_join
from shelfwatch.session import create_small_df
from shelfwatch.sources.scratch import materialize

# The outermost shell is a single cell. Each subsequent shell doubles the book count and, up to a cap, the cell count.
# With at most a few dozen shells, the cap bounds the per-cell data that is collected or broadcast.
BOOKS_PER_CELL = 128
MAX_CELLS_PER_SHELL = 2_048
# Each user's search starts in one region, a group of cells with about this many books.
BOOKS_PER_REGION = 2_048
# Shuffling a user costs more than searching a region, so users are routed to super-regions (the ``hall`` column) of
# this many regions. A super-region with more than twice the expected book count is split into several blocks.
REGIONS_PER_SUPER_REGION = 128

# Keeps the axes matrix invertible when the covariance is singular; any invertible axes give a valid bound.
_MIN_VARIANCE = 1e-6


def recommend_books(
    model: FactorModel,
    ratings: DataFrame,
    k: int = 10,
    min_support: int = MIN_SUPPORT,
    slack: float = 1e-6,
) -> DataFrame:
    """Return ``(user_id, position, item_id, prediction)`` for each user's top unrated books above ``min_support``.

    No omitted candidate outscores a returned book by more than ``slack``. ``model`` must include rating counts.
    """
    books = (
        model.side(ITEM)
        .filter(F.col("n_ratings") > min_support)
        .selectExpr("item_id AS id", "factors AS vector")
    )
    index = BookCells.of(books, model.settings.rank)
    if not index.hall_sizes:
        return create_small_df(
            ratings.sparkSession,
            [],
            "user_id bigint, position int, item_id bigint, prediction double",
        )
    # Group rated books by block so that each exclusion list is bounded by the block size.
    pairs = skew_join(
        ratings.select(*PAIR),
        index.books.selectExpr("id AS item_id", "block"),
        "item_id",
    )
    exclusions = pairs.groupBy(F.col("user_id").alias("id"), "block").agg(
        F.collect_set("item_id").alias("excluded")
    )
    users = model.side(USER).selectExpr("user_id AS id", "factors AS vector")
    users = materialize(users.withColumn("first", index.first_region()))
    exclusions = materialize(exclusions)

    order = [F.desc("score"), "match"]
    first_super_region = F.array(F.expr(f"first div {REGIONS_PER_SUPER_REGION}"))
    top_matches = index.search(
        users.withColumn("halls", first_super_region), exclusions, k, slack
    )
    if any(_get_block_count(size) > 1 for size in index.hall_sizes):
        top_matches = top_k(top_matches, order, k, by=["id"])
    if len(index.hall_sizes) > 1:
        top_matches = materialize(top_matches)
        thresholds = top_matches.filter(F.col("position") == k).select(
            "id", (F.col("score") + slack).alias("floor")
        )
        users = users.join(thresholds, "id", "left").fillna(-math.inf, ["floor"])
        users = materialize(
            users.withColumn(
                "halls", F.array_except(index.open_halls(), first_super_region)
            )
        )
        top_matches = top_k(
            top_matches.union(index.search(users, exclusions, k, slack)),
            order,
            k,
            by=["id"],
        )
    return top_matches.toDF("user_id", "position", "item_id", "prediction")


@dataclass(frozen=True)
class BookCells:
    """Search index: ``books (id, vector, cell, region, hall, block)``, super-region sizes and cell bounding cones."""

    books: DataFrame
    hall_sizes: list[int]
    cones: ConeIndex

    @classmethod
    def of(cls, books: DataFrame, rank: int) -> "BookCells":
        mean, axes = _compute_mean_and_axes(books, rank)
        assigned = materialize(_assign_cells(_assign_shells(books, mean, axes), rank))
        vector_sum = F.array(*(F.sum(F.col("unit")[i]) for i in range(rank))).alias(
            "total"
        )
        stats = (
            assigned.groupBy("leader")
            .agg(F.count("*"), F.max("distance"), vector_sum)
            .toArrow()
            .sort_by("leader")
        )
        centroid_ids, sizes, radii = (column.to_numpy() for column in stats.columns[:3])
        # A cell's unit vectors may sum to zero, in which case any cone axis is valid.
        directions = matrix(stats["total"], rank) + 1e-9
        directions /= np.linalg.norm(directions, axis=1, keepdims=True)
        regions = np.unique(
            (np.cumsum(sizes) - 1) // BOOKS_PER_REGION, return_inverse=True
        )[1]
        super_regions = regions // REGIONS_PER_SUPER_REGION
        super_region_sizes = np.bincount(super_regions, sizes).astype(int)

        rows = zip(
            centroid_ids,
            range(len(stats)),
            regions,
            super_regions,
            map(_get_block_count, super_region_sizes[super_regions]),
            directions,
        )
        schema = "leader int, cell int, region bigint, hall bigint, n_blocks int, direction array<double>"
        assigned = assigned.join(
            F.broadcast(create_small_df(books.sparkSession, rows, schema)), "leader"
        )
        min_cosines = (
            assigned.groupBy("cell")
            .agg(F.min(dot("unit", "direction", rank)))
            .toArrow()
            .sort_by("cell")[1]
        )
        indexed = assigned.select(
            "id",
            "vector",
            "cell",
            "region",
            "hall",
            _block_id(F.pmod(F.xxhash64("id"), "n_blocks")),
        )
        cones = ConeIndex(
            mean,
            axes,
            directions,
            np.clip(min_cosines.to_numpy(), -1, 1),
            radii,
            regions,
        )
        return cls(indexed, super_region_sizes.tolist(), cones)

    def first_region(self) -> Column:
        """Return the first region to search for each user's ``vector``."""
        cones = self.cones

        @F.arrow_udf("bigint")
        def find_first_region(vectors: pa.Array) -> pa.Array:
            return pa.array(cones.first_regions(matrix(vectors, len(cones.centre))))

        return find_first_region("vector")

    def open_halls(self) -> Column:
        """Return the super-regions that may contain a book whose dot product with ``vector`` exceeds ``floor``."""
        cones = self.cones
        regions_per_super_region = REGIONS_PER_SUPER_REGION

        @F.arrow_udf("array<bigint>")
        def find_super_regions(vectors: pa.Array, thresholds: pa.Array) -> pa.Array:
            regions = cones.open_regions(
                matrix(vectors, len(cones.centre)), thresholds.to_numpy()
            )
            return pa.array(
                [np.unique(ids // regions_per_super_region) for ids in regions],
                pa.list_(pa.int64()),
            )

        return find_super_regions("vector", "floor")

    def search(
        self, users: DataFrame, exclusions: DataFrame, k: int, slack: float
    ) -> DataFrame:
        """Return the top ``k`` matches per block in each user's super-regions (``halls``).

        Blocks are replicated according to query load, capped so that a replica serves roughly at least one query per book.
        """
        queries = users.withColumn("hall", F.explode("halls")).drop("halls")
        rows = []
        for super_region, load in queries.groupBy("hall").count().collect():
            n_blocks = _get_block_count(self.hall_sizes[super_region])
            rows.append(
                (
                    super_region,
                    n_blocks,
                    min(
                        get_shard_count(load),
                        math.ceil(load * n_blocks / self.hall_sizes[super_region]),
                    ),
                )
            )
        sharding = F.broadcast(
            create_small_df(
                users.sparkSession, rows, "hall bigint, n_blocks int, shards int"
            )
        )
        exploded = queries.join(sharding, "hall").withColumn(
            "part", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
        )
        probes = exploded.select("*", _block_id(F.col("part"))).join(
            exclusions, ["id", "block"], "left"
        )
        inputs = (
            df.drop("hall", "region", "part", "n_blocks")
            for df in (probes, self.books.join(sharding, "hall"))
        )
        search_tile = partial(self.cones.best_in_regions, slack=slack)
        return explode_matches(
            search_cells(
                *inputs,
                k,
                len(self.cones.centre),
                F.col("shards"),
                "block",
                search_tile,
            )
        )


def _get_block_count(n_books: int) -> int:
    return math.ceil(n_books / (2 * BOOKS_PER_REGION * REGIONS_PER_SUPER_REGION))


def _block_id(block_index: Column) -> Column:
    return (F.shiftleft("hall", 32) + block_index).alias("block")


def _compute_mean_and_axes(
    books: DataFrame, rank: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean vector and a matrix whose columns are the principal axes scaled by their standard deviations."""
    moment_exprs = [f"avg(vector[{i}])" for i in range(rank)]
    moment_exprs += [
        f"avg(vector[{i}] * vector[{j}])" for i in range(rank) for j in range(rank)
    ]
    moments = np.nan_to_num(
        np.array(books.selectExpr(*moment_exprs).first(), dtype=float)
    )
    mean = moments[:rank]
    variances, eigenvectors = np.linalg.eigh(
        moments[rank:].reshape(rank, rank) - np.outer(mean, mean)
    )
    return mean, eigenvectors * np.sqrt(np.maximum(variances, _MIN_VARIANCE))


def _assign_shells(books: DataFrame, mean: np.ndarray, axes: np.ndarray) -> DataFrame:
    """Add each book's Mahalanobis ``distance``, whitened ``unit`` vector, ``shell`` and centroid flag (``leads``)."""
    rank = len(mean)
    whitened = books.withColumn(
        "unit", apply_affine_transform("vector", np.linalg.inv(axes), mean)
    )
    ranked = with_position(
        whitened.withColumn("distance", norm("unit", rank)), [F.desc("distance"), "id"]
    )
    offset_position = F.col("position") - 1 + BOOKS_PER_CELL
    shell = F.length(F.bin(F.floor(offset_position / BOOKS_PER_CELL))) - 1
    stride = BOOKS_PER_CELL * F.ceil(F.pow(2, shell) / MAX_CELLS_PER_SHELL)
    unit = F.array(*(ratio_or_zero(F.col("unit")[i], "distance") for i in range(rank)))
    return materialize(
        ranked.withColumns(
            {"unit": unit, "shell": shell, "leads": offset_position % stride == 0}
        )
    )


def _assign_cells(books: DataFrame, rank: int) -> DataFrame:
    centroid_table = (
        books.filter("leads")
        .select("position", "shell", "unit")
        .toArrow()
        .sort_by("position")
    )
    centroids = matrix(centroid_table["unit"], rank)
    centroid_shells = centroid_table["shell"].to_numpy()

    @F.arrow_udf("int")
    def assign_centroid(vectors: pa.Array, shells: pa.Array) -> pa.Array:
        return pa.array(
            find_nearest_centroids(
                matrix(vectors, rank), shells.to_numpy(), centroids, centroid_shells
            )
        )

    return books.select(
        "id",
        "vector",
        "unit",
        "distance",
        assign_centroid("unit", "shell").alias("leader"),
    )
