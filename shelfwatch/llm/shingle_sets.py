"""Build the shingle sets of a corpus, pruned for a similarity join.

Most shingles occur in only one text and cannot contribute to any overlap. To find the rest, each block of texts sends
its distinct shingles to aggregation buckets, which return the global frequencies of the shared ones. Counts are
pre-aggregated, so each shingle is shuffled once per block regardless of how many of the block's texts contain it.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.arrays import (
    offsets_from_lengths,
    unique_per_segment,
    flat,
    list_offsets,
    lists,
    parent_indices,
    find_indices,
    reduce_segments,
)
from shelfwatch.llm.frames import stored, materialize_with_cleanup
from shelfwatch.llm.tasks import (
    Batches,
    block_id,
    coalesce_batches,
    group_count,
    map_batches,
    map_groups,
    pack_by_group,
    group_consecutive,
    with_constant_column,
)
from shelfwatch.llm.words import Words

# Text bytes per aggregation bucket, and input bytes that a bucket processes at a time.
BUCKET_TEXT_BYTES = 6 << 20
STEP_BYTES = 12 << 20
# Frequency cap. Frequencies only determine sort order, so a bucket can emit capped shingles before their final count.
VERY_FREQUENT = 1 << 16

_METADATA_FIELDS = {
    "node": "bigint",
    "digest": "binary",
    "copies": "bigint",
    "first_id": "bigint",
}
_METADATA_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in _METADATA_FIELDS.items()
)
_REQUEST_SCHEMA = "group bigint, names array<int>, counts array<int>, block bigint"
_RESPONSE_SCHEMA = "group bigint, names array<int>, counts array<int>, bucket bigint"
_SHINGLE_SET_SCHEMA = f"{_METADATA_SCHEMA}, n_shingles bigint, shared array<bigint>, typical bigint, prefix_holders bigint"


def text_digest() -> Column:
    return F.unhex(F.sha2("text", 256)).alias("digest")


def min_overlap(size: Column | np.ndarray, share: Fraction) -> Column | np.ndarray:
    """Return ``ceil(share * size)`` using exact integer arithmetic."""
    dividend = size * share.numerator + (share.denominator - 1)
    if isinstance(size, np.ndarray):
        return dividend // share.denominator
    return F.call_function("div", dividend, F.lit(share.denominator))


def build_shingle_sets(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return a materialized DataFrame with one row per distinct non-null text.

    - ``node`` is the text's unique id; ``digest``, ``copies`` and ``first_id`` describe its source rows.
    - ``n_shingles`` is the size of its shingle set.
    - ``shared`` lists the shingles that may also occur in other texts, rarest first. It is empty if there are too
      few to reach a similarity of ``threshold``.
    - ``typical`` is a representative shared shingle that near-duplicates are likely to select too.
    - ``prefix_holders`` sums the frequencies of the prefix: the rarest shingles, at least one of which must occur
      in any similar set.
    """
    spark = docs.sparkSession

    def build() -> DataFrame:
        texts = _deduplicate_texts(docs)
        n_buckets = group_count(
            spark, texts.agg(F.sum("n_bytes")).first()[0] or 0, BUCKET_TEXT_BYTES
        )
        emit_requests = partial(
            _emit_frequency_requests, width=width, n_buckets=n_buckets
        )
        requests = map_batches(
            texts.select("group", "text"), emit_requests, _REQUEST_SCHEMA
        )
        responses = stored(
            map_groups(requests, n_buckets, _aggregate_frequencies, _RESPONSE_SCHEMA)
        ).withColumn("is_text", F.lit(False))
        combined = responses.unionByName(
            texts.withColumn("is_text", F.lit(True)), allowMissingColumns=True
        )
        build_sets = partial(
            _build_block_sets, width=width, n_buckets=n_buckets, threshold=threshold
        )
        return map_groups(
            combined, n_buckets, build_sets, _SHINGLE_SET_SCHEMA, order=["is_text"]
        )

    return materialize_with_cleanup(spark, build)


def _deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Deduplicate texts and assign one block per batch. Duplicate counts are pre-aggregated before the shuffle."""
    aggregates = F.count("*").alias("copies"), F.min("doc_id").cast("bigint").alias(
        "first_id"
    )
    texts = docs.filter(F.isnotnull("text")).groupBy("text").agg(*aggregates)
    metadata_columns = (
        F.monotonically_increasing_id().alias("node"),
        text_digest(),
        "copies",
        "first_id",
    )
    with_metadata = texts.select(
        *metadata_columns, F.octet_length("text").alias("n_bytes"), "text"
    )

    def assign_block_ids(batches: Batches) -> Batches:
        return (
            with_constant_column(batch, "group", block_id(block_idx))
            for block_idx, batch in enumerate(batches)
        )

    return stored(
        map_batches(
            with_metadata,
            assign_block_ids,
            f"{_METADATA_SCHEMA}, n_bytes int, text string, group bigint",
        )
    )


def _shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    windows = Words(texts, fold_ascii_case=True).windows(width, whole_if_short=True)
    shingles, _, offsets = unique_per_segment(windows.hashes, windows.bounds)
    return shingles, offsets


def _counter_keys(shingles: np.ndarray, n_buckets: int) -> np.ndarray:
    """Return each shingle's counter key: the bucket in the high 32 bits and a bucket-local key in the low 32 bits.

    Key collisions overestimate frequencies, which adds work but never drops a matching pair.
    """
    return ((shingles >> 32) * n_buckets >> 32 << 32 | shingles & 0xFFFFFFFF).view(
        np.int64
    )


def _emit_frequency_requests(batches: Batches, width: int, n_buckets: int) -> Batches:
    for block, group_batches in group_consecutive(batches, "group"):
        shingles, _ = _shingles(pa.Table.from_batches(group_batches)["text"], width)
        keys, counts = np.unique(_counter_keys(shingles, n_buckets), return_counts=True)
        requests = pack_by_group(
            keys >> 32, names=keys.astype(np.int32), counts=counts.astype(np.int32)
        )
        yield with_constant_column(requests, "block", block)


def _aggregate_frequencies(bucket: int, batches: Batches) -> Batches:
    def build_responses(mask: np.ndarray) -> pa.RecordBatch:
        return with_constant_column(
            pack_by_group(blocks[mask], names=keys[mask], counts=totals[mask]),
            "bucket",
            bucket,
        )

    keys = counts = totals = capped_keys = np.zeros(0, np.int32)
    blocks = np.zeros(0, np.int64)
    for requests in coalesce_batches(batches, STEP_BYTES):
        keys, counts = np.append(keys, flat(requests["names"])), np.append(
            counts, flat(requests["counts"])
        )
        blocks = np.append(
            blocks,
            np.repeat(
                requests["block"].to_numpy(), np.diff(list_offsets(requests["names"]))
            ),
        )
        key_idx = pa.array(keys).dictionary_encode().indices.to_numpy()
        totals = np.minimum(np.bincount(key_idx, counts), VERY_FREQUENT).astype(
            np.int32
        )[key_idx]
        totals[np.isin(keys, capped_keys)] = VERY_FREQUENT
        if (is_capped := totals == VERY_FREQUENT).any():
            yield build_responses(is_capped)
            capped_keys = np.union1d(capped_keys, keys[is_capped])
            keys, counts, totals, blocks = (
                column[~is_capped] for column in (keys, counts, totals, blocks)
            )
    yield build_responses(totals > 1)


def _build_block_sets(
    _: int, batches: Batches, width: int, n_buckets: int, threshold: Fraction
) -> Batches:
    keys = np.zeros(0, np.int64)
    totals = np.zeros(0, np.int32)
    for is_text, group_batches in group_consecutive(batches, "is_text"):
        rows = pa.concat_batches(group_batches)
        if is_text:
            shingles, offsets = _shingles(rows["text"], width)
            frequencies = np.append(totals, np.int32(1))[
                find_indices(_counter_keys(shingles, n_buckets), keys)
            ]
            set_columns = _build_set_columns(
                shingles.view(np.int64), frequencies, offsets, threshold
            )
            yield pa.record_batch(
                {name: rows[name] for name in _METADATA_FIELDS} | set_columns
            )
        else:
            buckets = np.repeat(
                rows["bucket"].to_numpy(), np.diff(list_offsets(rows["names"]))
            )
            keys = buckets << 32 | flat(rows["names"]).view(np.uint32)
            totals = flat(rows["counts"])


def _build_set_columns(
    shingles: np.ndarray,
    frequencies: np.ndarray,
    offsets: np.ndarray,
    threshold: Fraction,
) -> dict:
    sizes = np.diff(offsets)
    required_overlap = min_overlap(sizes, threshold)
    n_shared = reduce_segments(np.add, frequencies > 1, offsets)
    n_shared[n_shared < required_overlap] = 0
    shared_idx = np.flatnonzero((frequencies > 1) & np.repeat(n_shared > 0, sizes))
    offsets = offsets_from_lengths(n_shared)
    text_idx = parent_indices(offsets)
    # The sort is stable, so shingles with equal frequency stay in hash order.
    shared_idx = shared_idx[
        np.argsort(text_idx << 32 | frequencies[shared_idx], kind="stable")
    ]
    shingles = shingles[shared_idx]
    frequencies = frequencies[shared_idx]

    median = frequencies[(offsets[text_idx] + offsets[text_idx + 1]) // 2]
    is_typical = (frequencies <= 2 * median) & (2 * frequencies >= median)
    in_prefix = np.arange(len(text_idx)) <= (offsets[1:] - required_overlap)[text_idx]
    return {
        "n_shingles": sizes,
        "shared": lists(offsets, shingles),
        "typical": reduce_segments(
            np.minimum, np.where(is_typical, shingles, np.iinfo(np.int64).max), offsets
        ),
        "prefix_holders": reduce_segments(np.add, frequencies * in_prefix, offsets),
    }
