"""Iterative algorithms on the bipartite graph of books and users, with ratings as edges.

Each loop checkpoints its state to shared storage, so executor loss only recomputes work since the last checkpoint.
"""

import math
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.partitions import hash_bucket
from shelfwatch.functions.tiles import local_leaders
from shelfwatch.operators.ratings import (
    ITEM,
    PAIR,
    USER,
    union_sides,
    explode_by_side,
    select_side,
    count_ratings_per_pair,
)
from shelfwatch.operators.skew import HotKeys, skew_join
from shelfwatch.session import run_concurrently
from shelfwatch.sources.scratch import WorkingTable, materialize, new_scratch_folder
from shelfwatch.sources.stored import Combine, StoredTable

# Iterations within one query plan reuse the same two shuffles of the ratings.
BIAS_ITERATIONS_PER_PLAN = 5
# The adjacency table is stored in buckets of about this many pairs, so looking up a few ids reads only a few buckets.
PAIRS_PER_BUCKET = 20_000_000
MAX_BUCKETS = 4_096

_NODE = ["side", "id"]


def compute_k_core(ratings: DataFrame, least: int = 5) -> DataFrame:
    """Return the k-core: the largest set of pairs in which every book and user has a degree of ``least`` or more.

    Each pair includes its ``n_ratings`` and the degrees of its book and user within the core,
    ``book_users`` and ``user_books``.
    """
    pairs = materialize(count_ratings_per_pair(ratings))
    jobs = [
        partial(HotKeys.find, pairs, *PAIR),
        partial(_compute_k_core_degrees, pairs, least),
    ]
    hot_keys, degrees = run_concurrently(ratings.sparkSession, jobs)
    for side, degree_col in ((ITEM, "book_users"), (USER, "user_books")):
        pairs = hot_keys.join(
            pairs,
            select_side(degrees, side).withColumnRenamed("degree", degree_col),
            f"{side}_id",
        )
    return pairs.select(*PAIR, "n_ratings", "book_users", "user_books")


def _compute_k_core_degrees(pairs: DataFrame, least: int) -> DataFrame:
    """Iteratively remove nodes with a degree below ``least`` and return ``(side, id, degree)`` for the rest.

    The adjacency table is written once. Each iteration reads only the neighbours of newly removed nodes and writes
    only their updated degrees, so peeling a long chain does not reshuffle or rewrite a large core.
    """
    spark = pairs.sparkSession
    n_buckets = min(math.ceil(pairs.count() / PAIRS_PER_BUCKET), MAX_BUCKETS)
    bucket = hash_bucket(*_NODE, buckets=n_buckets) if n_buckets > 1 else None
    combiner = Combine(_NODE, [F.min("degree").alias("degree")])
    folder = new_scratch_folder(spark, "peeling")
    adjacency = StoredTable(
        spark,
        (folder / "partners").path,
        "side string, id bigint, partner bigint",
        bucket,
    )
    degrees = StoredTable(
        spark,
        (folder / "degrees").path,
        "side string, id bigint, degree bigint",
        bucket,
        combiner,
    )

    is_item = F.col("side") == ITEM
    is_low_degree = F.col("degree") < least
    edges = explode_by_side(pairs, *PAIR).withColumn(
        "partner", F.when(is_item, F.col("user_id")).otherwise(F.col("item_id"))
    )
    counts = edges.groupBy(*_NODE).agg(F.count("*").alias("degree"))
    run_concurrently(
        spark,
        [
            partial(adjacency.add, edges, 0),
            partial(degrees.add, counts, 0, one_per_key=True),
        ],
    )

    decrement_table = WorkingTable()
    update_table = WorkingTable()
    removed = materialize(degrees.read().filter(is_low_degree))
    neighbour_key = F.when(is_item, USER).otherwise(ITEM).alias("side"), F.col(
        "partner"
    ).alias("id")
    while not removed.isEmpty():
        decrements = decrement_table.replace(
            adjacency.read(keys=removed.select(*_NODE)).groupBy(*neighbour_key).count()
        )
        active = degrees.read(keys=decrements.select(*_NODE)).filter(~is_low_degree)
        updates = update_table.replace(
            active.join(decrements, _NODE).selectExpr(
                *_NODE, "degree - count AS degree"
            )
        )
        degrees.add(updates, degrees.next_batch, one_per_key=True)
        removed = updates.filter(is_low_degree)
    core_degrees = materialize(degrees.read().filter(~is_low_degree))
    folder.remove()
    return core_degrees


def connected_components(ratings: DataFrame) -> DataFrame:
    """Return ``(side, id, component, n_books, n_users)``, labelling each component by its smallest ``item_id``.

    Each user is first contracted into one of their books, which yields a much smaller book-only graph.
    """
    pairs = ratings.select(*PAIR)
    user_nodes = materialize(
        pairs.groupBy("user_id").agg(F.min("item_id").alias("node"))
    )
    roots = _find_component_roots(
        skew_join(pairs, user_nodes, "user_id").selectExpr("item_id AS a", "node AS b")
    )
    books = materialize(
        pairs.selectExpr("item_id AS node")
        .distinct()
        .join(roots, "node", "left")
        .join(
            user_nodes.groupBy("node").agg(F.count("*").alias("readers")),
            "node",
            "left",
        )
        .withColumn("leader", F.coalesce("leader", "node"))
    )
    components = books.groupBy("leader").agg(
        F.min("node").alias("component"),
        F.count("*").alias("n_books"),
        F.sum("readers").alias("n_users"),
    )
    items = skew_join(books, components, "leader").drop("leader", "readers")
    users = skew_join(user_nodes, items, "node").drop("node")
    return union_sides(items.withColumnRenamed("node", "item_id"), users)


def fit_rating_biases(
    ratings: DataFrame, iterations: int = 10, reg: float = 0.1
) -> DataFrame:
    """Fit the model rating = global mean + item bias + user bias and return ``(side, id, n_ratings, bias)``.

    Runs ``iterations`` rounds of alternating least squares from zero, updating items and then users.
    Each bias is regularised by ``reg`` times its rating count.
    """
    jobs = [partial(HotKeys.find, ratings, *PAIR), ratings.agg(F.avg("rating")).first]
    hot_keys, (mean,) = run_concurrently(ratings.sparkSession, jobs)
    centred = materialize(
        ratings.select(*PAIR, (F.col("rating") - F.lit(mean)).alias("surplus"))
    )

    def solve_biases(key: str, with_fixed_bias: DataFrame) -> DataFrame:
        bias = F.sum(F.col("surplus") - F.col("bias")) / ((1 + reg) * F.count("*"))
        return with_fixed_bias.groupBy(key).agg(
            F.count("*").alias("n_ratings"), bias.alias("bias")
        )

    state = WorkingTable()
    with_user_bias = centred.withColumn("bias", F.lit(0.0))
    for iteration in range(1, iterations + 1):
        item_biases = solve_biases("item_id", with_user_bias)
        if iteration % BIAS_ITERATIONS_PER_PLAN == 0 or iteration == iterations:
            item_biases = state.replace(item_biases)
        user_biases = solve_biases(
            "user_id", hot_keys.join(centred, item_biases, "item_id")
        )
        with_user_bias = hot_keys.join(centred, user_biases, "user_id")
    return union_sides(item_biases, user_biases)


def _find_component_roots(links: DataFrame) -> DataFrame:
    """Return ``(node, leader)``, mapping nodes connected by the edges ``(a, b)`` to their component's root.

    Each iteration merges every node into the lowest-priority node reachable within a single task, then
    relabels the edges. Priorities are re-randomised each iteration, so the graph shrinks by a constant
    factor regardless of its diameter (randomised contraction; Boegeholz, Brand and Todor, 2020).
    """
    state, mappings = WorkingTable(), []
    for seed in count():
        canonical_links = links.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        links = state.replace(
            canonical_links.filter(F.col("a") != F.col("b")).distinct()
        )
        if links.isEmpty():
            break
        jobs = [
            partial(_find_local_roots, links, seed),
            partial(HotKeys.find, links, "a", "b"),
        ]
        roots, hot_keys = run_concurrently(links.sparkSession, jobs)
        mappings.append(roots)
        for key in ("a", "b"):
            links = (
                hot_keys.join(links, roots.toDF(key, "leader"), key)
                .drop(key)
                .withColumnRenamed("leader", key)
            )

    final_roots = mappings.pop() if mappings else links.toDF("node", "leader")
    for mapping in reversed(mappings):
        joined = skew_join(
            mapping, final_roots.toDF("leader", "later"), "leader", "left"
        )
        final_roots = joined.select(
            "node", F.coalesce("later", "leader").alias("leader")
        )
    return final_roots


def _find_local_roots(links: DataFrame, seed: int) -> DataFrame:
    priority = partial(F.xxhash64, F.lit(seed))
    with_priorities = links.withColumns(
        {"a_priority": priority("a"), "b_priority": priority("b")}
    )
    candidates = with_priorities.mapInArrow(local_leaders, "node bigint, leader bigint")
    return materialize(
        candidates.groupBy("node").agg(
            F.min_by("leader", priority("leader")).alias("leader")
        )
    )
