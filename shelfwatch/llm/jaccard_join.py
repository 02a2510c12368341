"""Exact Jaccard similarity self-join of documents over their word shingles.

Implements the size-aware join of Deng, Tao and Li (2018) on each set's prefix (its rarest shingles). Two similar sets
share at least one prefix shingle, or at least two if the prefixes are extended by one. This allows two strategies:

- A **small** set enumerates the two-element subsets of its prefix and is matched only to sets with an equal subset.
  The cost is quadratic in the set size but independent of shingle frequency.
- A **large** set scans the posting list of each prefix shingle. The cost is the total length of those lists.

The size boundary between the two is chosen to minimize the combined cost.

Posting lists reference blocks rather than individual sets, and likely near-duplicates are colocated in a block. Each
set is shuffled once to each candidate block, where exact overlaps are computed. A large near-duplicate cluster is thus
processed as evenly distributed matrix products, without materializing a row per pair. Its blocks form a contiguous
range that needs only one posting. Exact duplicates are collapsed into one set up front.

Counting links within such a cluster is still quadratic in its size. When only components are needed, the cluster is
first compared against one of its blocks, and sets connected by that pass no longer generate candidates for each other.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.llm.arrays import (
    flat,
    list_offsets,
    parent_indices,
    find_indices,
    concat_ranges,
    reduce_segments,
    run_offsets,
    split_by_budget,
)
from shelfwatch.llm.components import connected_components
from shelfwatch.llm.frames import (
    null_to_empty,
    stored,
    materialize_with_cleanup,
    unpack_row,
    pack_row,
)
from shelfwatch.llm.links import LINK_COUNTS_SCHEMA, LinkCounter, assign_components
from shelfwatch.llm.shingle_sets import min_overlap, build_shingle_sets, text_digest
from shelfwatch.llm.tasks import Batches, group_count, map_groups, group_consecutive
from shelfwatch.llm.words import WHITESPACE_CLASS

# Target block size in shingles, including a fixed overhead per set.
BLOCK_SHINGLES = 1 << 19
SET_OVERHEAD = 128
# A cluster of likely near-duplicates is considered large if it spans more than this many blocks.
LARGE_COMPONENT_BLOCKS = 16
VISITORS_PER_TASK = 50_000
# Maximum number of matrix cells or posting list entries that a task processes at a time.
STEP_CELLS = 1 << 20
# Shingles in more than this fraction of a block's sets are counted by a dense matrix product, up to the size limit.
DENSE_FRACTION = 1 / 64
DENSE_CELLS = 1 << 23

_NO_LARGE_COMPONENT = -1


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.75,
    boundary: int | None = None,
    count_links: bool = True,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``n_links``, replacing any existing columns with those names.

    A text's shingles are its distinct ``width``-word n-grams, ASCII-lowercased and compared by 64-bit hash; a shorter
    text has a single shingle. Two rows are linked if their Jaccard similarity is at least ``threshold``.
    ``component_id`` is the smallest ``doc_id`` in the connected component. ``n_links`` counts a row's matches,
    including exact duplicates, and is omitted if ``count_links`` is false. ``boundary`` overrides the maximum size of
    a small set, which affects performance but not the result.

    A null or blank text has no shingles or links and forms its own component. Every row is treated as a document,
    even if its id is duplicated or null. ``component_id`` is null if all ids in the component are null.
    """
    keyed = docs.select(
        pack_row(), F.col("doc_id").cast("bigint").alias("own_id"), text_digest()
    )
    new_columns = {
        "n_shingles": F.coalesce("n_shingles", F.lit(0)),
        "component_id": F.coalesce("component_id", "own_id"),
    }
    if count_links:
        new_columns["n_links"] = F.coalesce("n_links", F.lit(0))
    return unpack_row(
        keyed.join(
            _cluster_distinct_texts(docs, width, threshold, boundary, count_links),
            "digest",
            "left",
        ),
        **new_columns,
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Deduplicate to exactly one row per ``jaccard_join`` component, keeping a row with the smallest id.

    Rows with null or blank text have no links and are always kept.
    """
    representatives = _cluster_distinct_texts(
        docs, width, threshold, None, count_links=False
    ).filter("is_first")
    keys_to_keep = representatives.select(F.struct("digest", "first_id").alias("key"))
    join_key = F.struct(
        text_digest(), F.col("doc_id").cast("bigint").alias("first_id")
    ).alias("key")
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(F.xxhash64(F.col("row").cast("string")))
    )
    # Rank before the join so that each task drops its duplicates before the shuffle, which both steps share.
    deduplicated = (
        docs.select(pack_row(), join_key)
        .withColumn("copy", row_number)
        .filter("copy = 1")
        .join(keys_to_keep, "key")
    )
    return unpack_row(deduplicated).union(
        docs.filter(~null_to_empty("text").rlike(f"[^{WHITESPACE_CLASS}]"))
    )


class SizeClass(NamedTuple):
    """Histogram bucket for sets of up to ``size`` shingles whose prefix shingles occur in about ``frequency`` sets."""

    size: int
    frequency: int
    weight: int
    lists: int
    subsets: float


def find_min_cost_boundary(histogram: list[SizeClass], n_blocks: int) -> int:
    """Return the size cutoff for subset enumeration that minimizes the estimated number of rows in the join.

    Each subset or shingle is indexed once and probed once. Probing a posting list adds one row per block in it.
    """

    def estimate_cost(boundary: int) -> float:
        return sum(
            (
                2 * bucket.subsets
                if bucket.size <= boundary
                else bucket.lists * (2 + min(bucket.frequency, n_blocks))
            )
            for bucket in histogram
        )

    return min(sorted({0, *(bucket.size for bucket in histogram)}), key=estimate_cost)


def _cluster_distinct_texts(
    docs: DataFrame,
    width: int,
    threshold: float,
    boundary: int | None,
    count_links: bool,
) -> DataFrame:
    """Return the link count and component of each distinct non-blank text, keyed by digest."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    share = Fraction(threshold).limit_denominator(10_000)

    def build_clusters() -> DataFrame:
        sets = build_shingle_sets(docs, width, share).filter("n_shingles > 0")
        clustered = assign_components(
            sets,
            _compute_link_counts(
                sets.filter("prefix_holders > 0"), share, boundary, count_links
            ),
        )
        return clustered.select(
            "digest", "first_id", "n_shingles", "n_links", "component_id", "is_first"
        )

    return materialize_with_cleanup(docs.sparkSession, build_clusters)


def _compute_link_counts(
    sets: DataFrame, share: Fraction, boundary: int | None, count_links: bool
) -> DataFrame:
    sets = sets.withColumn("weight", F.size("shared") + SET_OVERHEAD)
    histogram = _build_size_histogram(sets, share)
    n_blocks = group_count(
        sets.sparkSession, sum(bucket.weight for bucket in histogram), BLOCK_SHINGLES
    )
    placed = _assign_blocks(sets, n_blocks)
    boundary = (
        _choose_boundary(placed, histogram, share, n_blocks)
        if boundary is None
        else boundary
    )
    find_candidates = partial(_visits, share=share, boundary=boundary)
    verify = partial(_verify_candidates, share=share, n_blocks=n_blocks)
    large_clusters = placed.filter(F.col("pieces") > LARGE_COMPONENT_BLOCKS)
    if count_links or large_clusters.isEmpty():
        return verify(placed, find_candidates(placed, placed))

    seeds = large_clusters.filter("piece = 0").withColumn("pieces", F.lit(1))
    seed_links = stored(
        verify(
            large_clusters,
            find_candidates(large_clusters, seeds)
            .union(find_candidates(seeds, large_clusters))
            .distinct(),
        )
    )
    marked = _assign_blocks(_mark_large_components(sets, seed_links), n_blocks)
    return seed_links.union(verify(marked, find_candidates(marked, marked)))


def _mark_large_components(sets: DataFrame, link_counts: DataFrame) -> DataFrame:
    """Tag components larger than one block in ``crowd``, and rehash their blocking key to separate them from other sets."""
    roots = connected_components(link_counts.selectExpr("node AS a", "leader AS b"))
    weights = (
        sets.join(roots, "node").groupBy("leader").agg(F.sum("weight").alias("weight"))
    )
    large_components = roots.join(
        stored(weights.filter(F.col("weight") > BLOCK_SHINGLES).drop("weight")),
        "leader",
    )
    new_columns = {
        "crowd": F.coalesce("leader", F.lit(_NO_LARGE_COMPONENT)),
        "typical": F.xxhash64("typical", "leader"),
    }
    return stored(
        sets.join(large_components, "node", "left")
        .withColumns(new_columns)
        .drop("leader")
    )


def _build_size_histogram(sets: DataFrame, share: Fraction) -> list[SizeClass]:
    """Collect a histogram by set size and shingle frequency. Power-of-two buckets limit it to a few hundred rows."""
    prefix_length = F.size("shared") - min_overlap(F.col("n_shingles"), share) + 1
    frequency = F.col("prefix_holders") / prefix_length
    bucket_keys = map(_next_power_of_two, ("n_shingles", frequency))
    totals = sets.groupBy(*bucket_keys).agg(
        F.sum("weight"),
        F.sum(prefix_length),
        F.sum(prefix_length * (prefix_length + 1) / 2),
    )
    return [SizeClass(*row) for row in totals.collect()]


def _choose_boundary(
    placed: DataFrame, histogram: list[SizeClass], share: Fraction, n_blocks: int
) -> int:
    """Choose the lowest-cost boundary, measuring the posting lists if subsets would outnumber their entries.

    Shingle frequency is only an upper bound on posting list length, since thousands of near-duplicates fit in a few
    blocks. With that bound alone, one such cluster would force every long text in a large corpus to enumerate subsets.
    """
    boundary = find_min_cost_boundary(histogram, n_blocks)
    if sum(bucket.subsets for bucket in histogram if bucket.size <= boundary) <= sum(
        bucket.lists for bucket in histogram
    ):
        return boundary
    singles = _explode_prefix_signatures(
        share, subsets=F.lit(False), singles=F.lit(True)
    )
    entries = placed.select(
        _next_power_of_two("n_shingles").alias("size"), "group", singles
    )
    signature_window = Window.partitionBy("signature")
    entries = entries.groupBy("signature", "group", "size").count()
    ranked = entries.withColumn(
        "place", F.dense_rank().over(signature_window.orderBy("group"))
    )
    probes = ranked.withColumn("length", F.max("place").over(signature_window))
    mean_length = dict(
        probes.groupBy("size")
        .agg(F.expr("ceil(sum(length * count) / sum(count))"))
        .collect()
    )
    return find_min_cost_boundary(
        [bucket._replace(frequency=mean_length[bucket.size]) for bucket in histogram],
        n_blocks,
    )


def _next_power_of_two(value: Column | str) -> Column:
    return F.pow(2, F.ceil(F.log2(value))).cast("bigint")


def _assign_blocks(sets: DataFrame, n_blocks: int) -> DataFrame:
    """Add the block id as ``group``. Sets with the same ``typical`` key span ``pieces`` blocks starting at ``home``."""
    block_counts = sets.groupBy("typical").agg(
        F.ceil(F.sum("weight") / BLOCK_SHINGLES).alias("pieces")
    )
    range_length = F.coalesce("pieces", F.lit(1))
    range_start = F.pmod(F.xxhash64("typical"), n_blocks - range_length + 1)
    offset = F.pmod(F.xxhash64("node"), range_length)
    return sets.join(
        stored(block_counts.filter("pieces > 1")), "typical", "left"
    ).withColumns(
        {
            "pieces": range_length,
            "home": range_start,
            "piece": offset,
            "group": range_start + offset,
        }
    )


def _postings(members: DataFrame, posted: Column, marks: list[str]) -> DataFrame:
    """Build an inverted index from signature to block ranges (``pieces`` blocks from ``group``), with pruning bounds.

    A signature found in most blocks of a range gets one posting for the whole range. Otherwise, each of g
    near-duplicates would match every block of the cluster on every signature, producing O(g^2) rows.
    """
    range_keys = "signature", *marks, "home", "pieces"
    bounds = [
        agg_fn(name).alias(name)
        for name, agg_fn in (
            ("smallest", F.min),
            ("largest", F.max),
            ("first_node", F.min),
        )
    ]
    sets = members.withColumns(
        {"smallest": "n_shingles", "largest": "n_shingles", "first_node": "node"}
    )
    entries = stored(
        sets.select("*", posted).groupBy(*range_keys, "piece").agg(*bounds)
    )
    single_block = (
        entries.filter("pieces = 1").withColumnRenamed("home", "group").drop("piece")
    )
    multi_block = entries.filter("pieces > 1").withColumn(
        "holders", F.count("*").over(Window.partitionBy(*range_keys))
    )
    is_common = 2 * F.col("holders") > F.col("pieces")
    range_start = (
        F.col("home") + F.when(is_common, 0).otherwise(F.col("piece"))
    ).alias("group")
    range_length = F.when(is_common, F.col("pieces")).otherwise(1).alias("pieces")
    return single_block.unionByName(
        multi_block.groupBy("signature", *marks, range_start, range_length).agg(*bounds)
    )


def _visits(
    probing: DataFrame, members: DataFrame, share: Fraction, boundary: int
) -> DataFrame:
    """Return ``(node, group)`` candidates: blocks that may hold a match preceding the set in (size, node) order.

    If the sets have a ``crowd`` column, matches within the same large component generate no candidates.
    """
    size = F.col("n_shingles")
    component_cols = ["crowd"] if "crowd" in members.columns else []
    # Pair signatures cannot be used when a single shared shingle is enough to match.
    is_tiny = min_overlap(size, share) < 2
    is_small = (size <= boundary) & ~is_tiny
    probes = probing.select(
        "n_shingles",
        "node",
        *component_cols,
        _explode_prefix_signatures(share, subsets=is_small, singles=~is_small),
    )

    # The overlap covers a larger fraction of the smaller set, so the indexed side can use a shorter prefix.
    can_match_large_set = size >= math.ceil(share * (boundary + 1))
    index_signatures = _explode_prefix_signatures(
        2 * share / (1 + share),
        subsets=size <= boundary,
        singles=can_match_large_set | is_tiny,
    )
    postings = _postings(members, index_signatures, component_cols)

    if component_cols:
        posting_keys = stored(postings.select("signature", "crowd").distinct())
        probes = probes.withColumnRenamed("crowd", "own_crowd").join(
            posting_keys, "signature"
        )
        probes = probes.filter(
            (F.col("crowd") != F.col("own_crowd"))
            | (F.col("crowd") == _NO_LARGE_COMPONENT)
        )
    precedes_probe = (F.col("smallest") < size) | (F.col("smallest") == size) & (
        F.col("first_node") < F.col("node")
    )
    is_large_enough = F.col("largest") >= min_overlap(size, share)
    candidates = probes.join(postings, ["signature", *component_cols]).filter(
        precedes_probe & is_large_enough
    )
    blocks = F.explode(F.sequence("group", F.col("group") + F.col("pieces") - 1)).alias(
        "group"
    )
    return (
        candidates.select("node", "group", "pieces")
        .distinct()
        .select("node", blocks)
        .distinct()
    )


def _verify_candidates(
    placed: DataFrame, visits: DataFrame, share: Fraction, n_blocks: int
) -> DataFrame:
    """Verify candidates and return link counts. To limit skew, hot blocks are replicated and their probes salted."""
    visits = stored(visits)
    shard_counts = stored(
        visits.groupBy("group").agg(
            F.ceil(F.count("*") / VISITORS_PER_TASK).alias("shards")
        )
    )
    build_side = placed.join(shard_counts, "group").withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    )
    probe_side = visits.join(shard_counts, "group").withColumn(
        "shard", F.pmod(F.hash("node"), "shards")
    )
    salted_key = (F.col("group") + F.col("shard") * (n_blocks + 1)).alias("group")
    columns = salted_key, "node", "copies", "n_shingles", "shared"
    rows = build_side.select(*columns, F.lit(False).alias("is_visitor"))
    rows = rows.union(
        probe_side.join(placed.drop("group"), "node").select(*columns, F.lit(True))
    )
    return map_groups(
        rows,
        n_blocks,
        partial(_verify_block, share=share),
        LINK_COUNTS_SCHEMA,
        order=["is_visitor"],
    )


def _explode_prefix_signatures(
    share: Fraction, subsets: Column, singles: Column
) -> Column:
    """Explode a set's prefix into shingle pairs where ``subsets`` is true and single shingles where ``singles`` is.

    Any set containing at least ``share`` of this set contains one of those pairs and one of those shingles.
    """
    slack = (F.size("shared") - min_overlap(F.col("n_shingles"), share)).cast("int")

    def slice_prefix(extra: int, enabled: Column) -> Column:
        return F.slice(
            "shared", 1, F.when(enabled & (slack >= 0), slack + extra).otherwise(0)
        )

    def hash_pairs_with_preceding(second: Column, index: Column) -> Column:
        return F.transform(
            F.slice("shared", 1, index), lambda first: F.xxhash64(first, second)
        )

    pairs = F.flatten(F.transform(slice_prefix(2, subsets), hash_pairs_with_preceding))
    return F.explode(F.concat(pairs, slice_prefix(1, singles))).alias("signature")


class _BlockIndex:
    """Inverted index for one block: a dense binary matrix for frequent shingles and posting lists for the rest."""

    def __init__(self, shared: pa.Array) -> None:
        self._n_sets = len(shared)
        shingles = flat(shared)
        order = np.argsort(shingles)
        offsets = run_offsets(shingles[order])
        self._shingles = shingles[order[offsets[:-1]]]
        self._holders = parent_indices(list_offsets(shared))[order]
        # Append an empty sentinel list for shingles that are not in this block.
        self._starts = offsets
        self._lengths = np.append(np.diff(offsets), 0)

        dense = np.flatnonzero(self._lengths > max(2, DENSE_FRACTION * self._n_sets))
        dense = dense[np.argsort(-self._lengths[dense])[: DENSE_CELLS // self._n_sets]]
        self._matrix_row = np.full(len(offsets), -1)
        self._matrix_row[dense] = np.arange(len(dense))
        self._matrix = np.zeros((len(dense), self._n_sets), np.float32)
        self._matrix[
            np.repeat(np.arange(len(dense)), self._lengths[dense]),
            self._holders_of(dense),
        ] = 1
        self._lengths[dense] = 0

    def overlaps(self, shared: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each chunk's slice of the input sets and their intersection sizes with every set in the block."""
        shingle_indices = find_indices(flat(shared), self._shingles)
        offsets = list_offsets(shared)
        costs = (
            reduce_segments(np.add, self._lengths[shingle_indices], offsets)
            + self._n_sets
            + len(self._matrix)
        )
        for chunk in split_by_budget(costs, STEP_CELLS):
            n_rows = chunk.stop - chunk.start
            entries = shingle_indices[offsets[chunk.start] : offsets[chunk.stop]]
            row_indices = parent_indices(offsets[chunk.start : chunk.stop + 1])
            cells = np.repeat(
                row_indices * self._n_sets, self._lengths[entries]
            ) + self._holders_of(entries)
            sparse_overlaps = np.bincount(
                cells, minlength=n_rows * self._n_sets
            ).reshape(n_rows, -1)
            has_dense = np.zeros((n_rows, len(self._matrix) + 1), np.float32)
            has_dense[row_indices, self._matrix_row[entries]] = 1
            yield chunk, sparse_overlaps + (has_dense[:, :-1] @ self._matrix).astype(
                np.int64
            )

    def _holders_of(self, entries: np.ndarray) -> np.ndarray:
        return self._holders[
            concat_ranges(self._starts[entries], self._lengths[entries])
        ]


def _verify_block(_: int, batches: Batches, share: Fraction) -> Batches:
    join_sides = group_consecutive(batches, "is_visitor")
    members = pa.concat_batches(next(join_sides)[1])
    for _, probe_batches in join_sides:
        index = _BlockIndex(members["shared"])
        for batch in probe_batches:
            yield _probe_block_index(batch, members, index, share)


def _probe_block_index(
    probes: pa.RecordBatch, members: pa.RecordBatch, index: _BlockIndex, share: Fraction
) -> pa.RecordBatch:
    combined = pa.Table.from_batches([probes, members])
    nodes, first_indices, node_indices = np.unique(
        combined["node"].to_numpy(), return_index=True, return_inverse=True
    )
    counter = LinkCounter(nodes, combined["copies"].to_numpy()[first_indices])
    sizes = combined["n_shingles"].to_numpy()[first_indices]
    rank = sizes * len(nodes) + np.arange(len(nodes))
    columns = node_indices[len(probes) :]
    for chunk, overlap in index.overlaps(probes["shared"]):
        rows = node_indices[chunk]
        union = sizes[rows, None] + sizes[columns] - overlap
        is_similar = overlap * share.denominator >= union * share.numerator
        counter.add(rows, columns, is_similar & (rank[rows, None] > rank[columns]))
    return counter.batch()
