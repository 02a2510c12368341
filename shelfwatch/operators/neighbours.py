"""Nearest-neighbour search over factor vectors without an all-pairs comparison.

Target vectors are partitioned into cells, and each query is routed to its candidate cells.
"""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.hashing import uniform_hash
from shelfwatch.functions.numeric import norm, ratio_or_zero
from shelfwatch.functions.tiles import best_dot_products, best_in_own_cells
from shelfwatch.operators.factor_model import FactorModel
from shelfwatch.operators.ratings import ITEM
from shelfwatch.sources.scratch import checkpoint_rows, materialize

PROBES_PER_TILE = 10_000
BOOKS_PER_CELL = 256
MAX_SUBCELLS = 1_024
# Replicating up to this many centroids per tile shuffles less data than routing each query to a dozen cells.
CENTROIDS_PER_TILE = 100_000

# Well below any meaningful difference in cosine similarity, and well above floating-point error.
_JITTER = 1e-4


def find_similar_books(model: FactorModel, k: int = 10) -> DataFrame:
    """Return each book's approximate ``k`` nearest neighbours as ``(item_id, position, other_item_id, cosine)``.

    Centroids are books sampled by hash. Each book is assigned to its nearest centroid's cell and searches the
    ``k + 1`` nearest cells, which together contain at least ``k`` other books. The nearest centroids are found
    the same way through a hierarchy of smaller samples, so the cost per book is logarithmic in the number of books
    (cluster pruning; Chierichetti et al., 2007). A zero vector has a cosine similarity of 0 with every vector.
    """
    rank = model.settings.rank
    id_hash = uniform_hash("id")
    books = checkpoint_rows(_compute_unit_vectors(model.side(ITEM), rank))
    n_books, min_hash = books.agg(F.count("*"), F.min(id_hash)).first()
    n_centroids = max(2.0, n_books / BOOKS_PER_CELL)
    n_levels = math.ceil(math.log(n_centroids, MAX_SUBCELLS))
    assigned = books.withColumn("cells", F.array(F.lit(0).cast("bigint")))
    n_shards = get_shard_count(n_books)
    for level in range(1, n_levels + 1):
        n_cells = n_centroids ** (level / n_levels)
        is_centroid = id_hash <= F.greatest(
            F.lit(n_cells / max(1, n_books)), F.lit(min_hash)
        )
        queries = assigned.selectExpr(
            "id",
            "cells",
            "shifted AS vector",
            "CAST(array() AS array<bigint>) AS excluded",
        )
        if n_cells <= CENTROIDS_PER_TILE:
            nearest = _search_single_pass(
                queries,
                queries.filter(is_centroid),
                k + 1,
                rank,
                get_shard_count(n_books),
            )
        else:
            nearest = _search_assigned_cells(
                queries, queries.filter(is_centroid), k + 1, rank, n_shards
            )
        assigned = materialize(
            books.join(nearest.selectExpr("id", "matches.match AS cells"), "id")
        )
        n_shards = get_shard_count(n_books * min(1.0, (k + 1) / n_cells))
    unit_vectors = assigned.selectExpr(
        "id", "cells", "unit AS vector", "array(id) AS excluded"
    )
    matches = _search_assigned_cells(unit_vectors, unit_vectors, k, rank, n_shards)
    return explode_matches(matches).toDF(
        "item_id", "position", "other_item_id", "cosine"
    )


def search_cells(
    queries: DataFrame,
    targets: DataFrame,
    k: int,
    rank: int,
    n_shards: Column,
    by: str = "cell",
    search=best_dot_products,
) -> DataFrame:
    """Return ``(id, matches)`` with each query's top ``k`` targets among those with the same ``by`` key.

    The queries for each key are hash-partitioned into ``n_shards`` tiles, and its targets are replicated to each tile.
    """

    def search_tile(tile_queries: pa.Table, tile_targets: pa.Table) -> pa.Table:
        return search(tile_queries, tile_targets, k, rank)

    queries = queries.withColumn("shard", F.pmod(F.hash("id"), n_shards))
    targets = targets.withColumn("shard", F.explode(F.sequence(F.lit(0), n_shards - 1)))
    # Both sides may derive from the same DataFrame, and cogroup requires unambiguous column references.
    targets = targets.toDF(*targets.columns)
    tiles = queries.groupBy(by, "shard").cogroup(targets.groupBy(by, "shard"))
    return tiles.applyInArrow(
        search_tile, "id bigint, matches array<struct<score: double, match: bigint>>"
    )


def explode_matches(df: DataFrame) -> DataFrame:
    """Explode the ``matches`` array into ``(id, position, match, score)`` rows."""
    return df.select("id", F.posexplode("matches")).selectExpr(
        "id", "pos + 1 AS position", "col.match", "col.score"
    )


def get_shard_count(queries_per_cell: float) -> int:
    return max(1, math.ceil(queries_per_cell / PROBES_PER_TILE))


def _compute_unit_vectors(books: DataFrame, rank: int) -> DataFrame:
    """Return ``(id, unit, shifted)``: each book's unit vector and a copy with deterministic jitter.

    Books with identical directions would all be assigned to one cell. Assigning by ``shifted`` avoids that skew.
    """

    def normalize(df: DataFrame, vector_col: str) -> DataFrame:
        scaled = F.array(*(F.col(vector_col)[i] * F.col("scale") for i in range(rank)))
        return df.withColumn(
            "scale", ratio_or_zero(F.lit(1), norm(vector_col, rank))
        ).withColumn(vector_col, scaled)

    unit_vectors = normalize(
        books.selectExpr("item_id AS id", "factors AS unit"), "unit"
    )
    jittered = (
        F.col("unit")[i] + _JITTER * (uniform_hash("id", seed=i + 1) - 0.5)
        for i in range(rank)
    )
    return normalize(
        unit_vectors.withColumn("shifted", F.array(*jittered)), "shifted"
    ).drop("scale")


def _search_single_pass(
    queries: DataFrame, targets: DataFrame, k: int, rank: int, n_shards: int
) -> DataFrame:
    """Search like ``_search_assigned_cells``, but in one pass. All targets must fit in a single tile."""
    targets = targets.selectExpr("cells[0] AS cell", "id", "vector", "0 AS everywhere")
    queries = queries.withColumn("everywhere", F.lit(0))
    return search_cells(
        queries, targets, k, rank, F.lit(n_shards), "everywhere", best_in_own_cells
    )


def _search_assigned_cells(
    queries: DataFrame, targets: DataFrame, k: int, rank: int, n_shards: int
) -> DataFrame:
    """Run ``search_cells`` over each query's short list of ``cells``, indexing each target by its first cell.

    The nearest cell is searched first to set a score threshold, which prunes candidates from the remaining cells.
    """
    targets = targets.selectExpr("cells[0] AS cell", "id", "vector")
    probes = queries.selectExpr("cells[0] AS cell", "id", "vector", "excluded")
    nearest = materialize(search_cells(probes, targets, k, rank, F.lit(n_shards)))
    thresholds = nearest.select("id", F.get("matches", k - 1)["score"].alias("floor"))
    other_cells = F.explode(F.slice("cells", 2, F.size("cells"))).alias("cell")
    probes = (
        queries.join(thresholds, "id")
        .fillna(-math.inf, ["floor"])
        .select(other_cells, "id", "vector", "excluded", "floor")
    )
    candidates = nearest.union(
        search_cells(probes, targets, k, rank, F.lit(n_shards)).filter(
            F.size("matches") > 0
        )
    )
    top_matches = F.slice(
        F.sort_array(F.flatten(F.collect_list("matches")), asc=False), 1, k
    )
    return candidates.groupBy("id").agg(top_matches.alias("matches"))
