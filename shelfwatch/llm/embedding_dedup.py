"""Find near-duplicate embeddings with an exact epsilon grid order join (Boehm, Braunmueller, Krebs and Kriegel, 2001).

Unit vectors have cosine similarity of at least t if and only if they are within epsilon = sqrt(2 - 2t) of each
other, and projection never increases their distance. Vectors are sorted by cell in an epsilon-width grid on the
leading principal axes. Two intervals of this sequence are joined by splitting them recursively, and pruned as soon
as their bounding boxes are more than epsilon apart.

Spark runs the upper levels of the recursion, down to block pairs (tiles); each tile is then joined within a task.
Pruning effectiveness depends on how much variance the leading axes explain. For vectors spread evenly across all
dimensions nothing can be pruned, and the join compares all block pairs.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.numeric import all_finite
from shelfwatch.llm.arrays import (
    flat,
    list_offsets,
    lists,
    parent_indices,
    reduce_segments,
)
from shelfwatch.llm.frames import stored, materialize_with_cleanup, unpack_row, pack_row
from shelfwatch.llm.links import LINK_COUNTS_SCHEMA, LinkCounter, assign_components
from shelfwatch.llm.moments import moments_by_group
from shelfwatch.llm.tasks import Batches, map_groups, make_nondeterministic_udf
from shelfwatch.operators.ordering import with_running_totals
from shelfwatch.sources.layout import get_core_count

# PCA uses at most this many leading vector components, which bounds the size of the covariance matrix.
MAX_PCA_COMPONENTS = 1024
# Maximum vector components per block, with each vector counting as at least MIN_WIDTH. A vector is shuffled once
# per neighboring block, so blocks are as large as possible while two still fit in a task.
BLOCK_COMPONENTS = 1 << 21
MIN_WIDTH = 64
# Number of subintervals per split at the recursion levels run by Spark.
FAN_OUT = 16
# Intervals of up to this many vectors are compared with a single matrix multiplication.
LEAF_ROWS = 512
# Tolerance added to epsilon when pruning bounding boxes, to allow for rounding error.
MARGIN = 1e-6


def find_near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.95, grid_axes: int = 8
) -> DataFrame:
    """Link ``(vec_id, embedding)`` rows whose double-precision cosine similarity is at least ``threshold``.

    Adds or replaces these columns: ``n_links``, the number of other directly linked rows; ``component_id``, the
    smallest id in the connected component; and ``kept``, whether that id is the row's own.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links. Vectors of different
    dimensions never link. Each row counts as a separate vector, even if its id is duplicated or null. If all ids in
    a connected component are null, its ``component_id`` is null and all of its rows are kept.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("the threshold must be a cosine")

    def build() -> DataFrame:
        points = _deduplicate_vectors(vectors)
        return assign_components(
            points, _compute_link_counts(points, threshold, grid_axes)
        ).select("digest", "n_links", "component_id")

    keyed = vectors.select(
        pack_row(), F.col("vec_id").cast("bigint").alias("own_id"), _digest()
    )
    component_id = F.coalesce("component_id", "own_id")
    return unpack_row(
        keyed.join(
            materialize_with_cleanup(vectors.sparkSession, build), "digest", "left"
        ),
        n_links=F.coalesce("n_links", F.lit(0)),
        component_id=component_id,
        kept=component_id.eqNullSafe(F.col("own_id")),
    )


def _digest() -> Column:
    """Return a 128-bit hash of the embedding if it is a finite, nonzero vector, and null otherwise."""
    is_zero = (F.array_max("embedding") == 0) & (F.array_min("embedding") == 0)
    hashes = (
        F.xxhash64(F.lit(half), "embedding").alias(half) for half in ("high", "low")
    )
    return F.when(
        all_finite("embedding", F.size("embedding")) & ~is_zero, F.struct(*hashes)
    ).alias("digest")


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    valid_vectors = vectors.select(_digest(), "vec_id", "embedding").filter(
        F.isnotnull("digest")
    )
    points = valid_vectors.groupBy("digest").agg(
        F.count("*").alias("copies"),
        F.min("vec_id").cast("bigint").alias("first_id"),
        F.first("embedding").alias("embedding"),
    )
    return stored(
        points.withColumns(
            {"node": F.monotonically_increasing_id(), "width": F.size("embedding")}
        )
    )


def _compute_link_counts(
    points: DataFrame, threshold: float, grid_axes: int
) -> DataFrame:
    weight = F.greatest("width", F.lit(MIN_WIDTH))
    modal_width, total_weight = points.agg(
        F.mode("width", deterministic=True), F.sum(weight)
    ).first()
    axes = _principal_axes(points, min(modal_width or 1, MAX_PCA_COMPONENTS))[
        :, :grid_axes
    ]
    block_size = _block_size(total_weight or 0, get_core_count(points))
    n_axes = axes.shape[1]
    n_blocks = math.ceil((total_weight or 1) / block_size)
    epsilon = math.sqrt(2 - 2 * threshold) + MARGIN

    def project(embeddings: pa.Array) -> pa.Array:
        return lists(
            np.arange(len(embeddings) + 1) * n_axes,
            (_normalize_rows(embeddings, len(axes)) @ axes).ravel(),
        )

    projection = make_nondeterministic_udf(
        points.sparkSession, project, "array<double>"
    )("embedding").alias("projection")
    projected = points.select("node", "copies", "width", "embedding", projection)
    with_cells = projected.withColumn(
        "cell", F.transform("projection", lambda value: F.floor(value / epsilon))
    )
    ordered = with_running_totals(
        with_cells, ["cell", "node"], {"position": weight}, by=["width"]
    )
    sequence = stored(
        ordered.drop("cell").withColumn(
            "block", F.expr(f"(position - 1) div {block_size}")
        )
    )

    max_tiles = n_blocks * (n_blocks + 1) // 2
    tiles = _find_candidate_block_pairs(sequence, n_blocks, n_axes, epsilon).select(
        "width",
        F.expr(f"bigint(width) * {max_tiles} + b * (b + 1) div 2 + a").alias("group"),
        F.explode(F.array_distinct(F.array("a", "b"))).alias("block"),
    )
    tile_rows = sequence.join(stored(tiles), ["width", "block"])
    return map_groups(
        tile_rows,
        max_tiles,
        partial(_join_tile, threshold=threshold, reach=epsilon),
        LINK_COUNTS_SCHEMA,
        ["position"],
    )


def _block_size(total_weight: int, n_cores: int) -> int:
    """Choose a block size, using smaller blocks for small inputs so that each core gets a few block pairs."""
    target_size = math.ceil(total_weight / math.ceil(2 * math.sqrt(n_cores)))
    return min(BLOCK_COMPONENTS, max(BLOCK_COMPONENTS // 8, target_size))


def _normalize_rows(embeddings: pa.Array, width: int) -> np.ndarray:
    """L2-normalize each vector, then truncate or zero-pad it to ``width`` components."""
    values = flat(embeddings).astype(np.float64)
    offsets = list_offsets(embeddings)
    row_indices = parent_indices(offsets)
    # Scale by the largest magnitude first to prevent overflow or underflow when squaring.
    values /= reduce_segments(np.maximum, np.abs(values), offsets, np.float64)[
        row_indices
    ]
    values /= np.sqrt(reduce_segments(np.add, values * values, offsets, np.float64))[
        row_indices
    ]
    if (np.diff(offsets) == width).all():
        return values.reshape(-1, width)
    col_indices = np.arange(len(values)) - offsets[row_indices]
    matrix = np.zeros((len(embeddings), width))
    matrix[row_indices[col_indices < width], col_indices[col_indices < width]] = values[
        col_indices < width
    ]
    return matrix


def _principal_axes(points: DataFrame, width: int) -> np.ndarray:
    """Return the principal axes of all points as orthonormal columns, in descending order of variance."""
    embeddings = points.select(F.lit(0).alias("group"), "embedding")
    (moments,) = moments_by_group(
        embeddings, lambda batch: _normalize_rows(batch["embedding"], width), width, 1
    )
    return np.linalg.eigh(moments.covariance).eigenvectors[:, ::-1]


def _find_candidate_block_pairs(
    sequence: DataFrame, n_blocks: int, n_axes: int, reach: float
) -> DataFrame:
    """Search top-down for block pairs ``(width, a, b)``, a <= b, whose bounding boxes are within distance ``reach``."""
    low, high = (
        F.array(*(agg_fn(F.col("projection")[axis]) for axis in range(n_axes)))
        for agg_fn in (F.min, F.max)
    )
    gaps = (
        f"greatest(0, a_low[{axis}] - b_high[{axis}], b_low[{axis}] - a_high[{axis}])"
        for axis in range(n_axes)
    )
    is_candidate = F.expr(" + ".join(f"pow({gap}, 2)" for gap in gaps)) <= reach**2

    interval_lengths = [1]
    while interval_lengths[-1] * FAN_OUT < n_blocks:
        interval_lengths.append(interval_lengths[-1] * FAN_OUT)
    pairs = None
    for length in reversed(interval_lengths):
        grouped = sequence.groupBy(
            "width", F.expr(f"block div {length}").alias("interval")
        )
        boxes = stored(grouped.agg(low.alias("low"), high.alias("high")))
        if pairs is None:
            pairs = boxes.selectExpr("width", "0L AS a", "0L AS b").distinct()
        for side in "ab":
            subintervals = F.sequence(
                F.col(side) * FAN_OUT, F.col(side) * FAN_OUT + FAN_OUT - 1
            )
            side_boxes = boxes.toDF("width", side, f"{side}_low", f"{side}_high")
            pairs = pairs.withColumn(side, F.explode(subintervals)).join(
                side_boxes, ["width", side]
            )
        pairs = pairs.filter((F.col("a") <= F.col("b")) & is_candidate).select(
            "width", "a", "b"
        )
    return pairs


def _join_tile(_: int, batches: Batches, threshold: float, reach: float) -> Batches:
    """Join two blocks, or self-join a single block.

    Single-precision dot products, allowing for worst-case rounding error, select candidates to verify in double precision.
    """
    tile = pa.concat_batches(batches)
    unit_vectors = _normalize_rows(tile["embedding"], tile["width"][0].as_py())
    projections = flat(tile["projection"]).reshape(len(tile), -1).T.copy()
    blocks = tile["block"].to_numpy()
    right_block = range(np.searchsorted(blocks, blocks[-1]), len(tile))
    left_block = range(right_block.start) or right_block
    vectors_f32 = unit_vectors.astype(np.float32)
    threshold_f32 = threshold - (unit_vectors.shape[1] + 4) * float(
        np.finfo(np.float32).eps
    )

    link_counter = LinkCounter(tile["node"].to_numpy(), tile["copies"].to_numpy())
    for left, right in find_candidate_intervals(
        projections, left_block, right_block, reach
    ):
        max_similarity = (
            vectors_f32[left.start : left.stop]
            @ vectors_f32[right.start : right.stop].T
        ).max(axis=1)
        if len(rows := left.start + np.flatnonzero(max_similarity >= threshold_f32)):
            columns = np.arange(right.start, right.stop)
            is_linked = (
                unit_vectors[rows] @ unit_vectors[right.start : right.stop].T
                >= threshold
            )
            link_counter.add(rows, columns, is_linked & (rows[:, None] < columns))
    yield link_counter.batch()


def find_candidate_intervals(
    projections: np.ndarray, left: range, right: range, reach: float
) -> Iterator[tuple[range, range]]:
    """Yield leaf interval pairs where a point in ``left`` may be within ``reach`` of a later point in ``right``."""
    if not left or left.start >= right.stop - 1:
        return
    a = projections[:, left.start : left.stop]
    b = projections[:, right.start : right.stop]
    gaps = np.maximum(
        0, np.maximum(a.min(axis=1) - b.max(axis=1), b.min(axis=1) - a.max(axis=1))
    )
    if gaps @ gaps > reach**2:
        return
    if max(len(left), len(right)) <= LEAF_ROWS:
        yield left, right
    elif len(left) >= len(right):
        for half in (left[: len(left) // 2], left[len(left) // 2 :]):
            yield from find_candidate_intervals(projections, half, right, reach)
    else:
        for half in (right[: len(right) // 2], right[len(right) // 2 :]):
            yield from find_candidate_intervals(projections, left, half, reach)
