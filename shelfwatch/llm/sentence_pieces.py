"""SentencePiece encoding over deduplicated chunks, and decoding.

Tokenization dominates the cost of encoding, and a corpus has far fewer distinct words than total words. Each distinct
chunk (see ``chunks``) in the corpus is therefore tokenized once, and its token ids are joined back to its positions:

1. Each block of texts is dictionary-encoded as distinct chunks and positions. Chunks are hash-partitioned into buckets.
2. Each bucket tokenizes its chunks once and responds to every block that requested them.
3. Each block reassembles the token ids by position.

Chunks are deduplicated per block before the shuffle, so frequent words cause no bucket skew. Each message is one
compressed row, which keeps the combined size of both shuffles close to that of the compressed text.
"""

import io
import math
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.arrays import (
    offsets_from_lengths,
    flat,
    list_offsets,
    lists,
    run_offsets,
)
from shelfwatch.llm.chunks import (
    ChunkTokenCache,
    PieceModel,
    to_binary_array,
    chunk_texts,
    concat_token_ids,
)
from shelfwatch.llm.spellings import PieceDecoder
from shelfwatch.llm.tasks import (
    Batches,
    block_id,
    coalesce_batches,
    group_count,
    map_batches,
    map_groups,
    make_batch_udf,
    group_consecutive,
    estimate_text_bytes,
)
from shelfwatch.llm.words import hash_byte_ranges

# Larger blocks mean fewer duplicate chunks across blocks, but use more memory.
BLOCK_BYTES = 32 << 20
# Text bytes per task. There is at most one bucket per task.
BUCKET_TEXT_BYTES = 16 << 20
MAX_BUCKETS = 1 << 13
# Bytes of compressed requests that a bucket processes at a time.
STEP_BYTES = 2 << 20

# A message with ``doc_ids`` holds a block's positions. Other messages hold its chunks for one bucket, or their ids.
_MESSAGE_SCHEMA = "group bigint, sender bigint, is_positions boolean, doc_ids array<bigint>, content binary"
_MESSAGE_TYPES = [pa.int64(), pa.int64(), pa.bool_(), pa.list_(pa.int64()), pa.binary()]


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Return ``(doc_id, ids)`` for each row, with the exact SentencePiece ids of its ``text`` between BOS and EOS.

    Null text is encoded as an empty string. Document ids are passed through, so they may be null or duplicated.
    Other columns are dropped.
    """
    n_groups = group_count(
        docs.sparkSession, estimate_text_bytes(docs), BUCKET_TEXT_BYTES
    )
    n_buckets = bucket_count(
        n_groups, docs.sparkSession.sparkContext.defaultParallelism
    )
    # Sort so that a retried task produces the same blocks and responses to the earlier attempt remain valid.
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), "text"
    ).sortWithinPartitions("doc_id", "text")
    requests = map_batches(
        texts, partial(_emit_chunk_requests, n_buckets=n_buckets), _MESSAGE_SCHEMA
    )
    responses = map_groups(
        requests,
        n_groups,
        partial(_tokenize_bucket, model=model),
        _MESSAGE_SCHEMA,
        order=["is_positions"],
    )
    processor = model.processor()
    assemble = partial(
        _assemble_token_ids, begin=processor.bos_id(), end=processor.eos_id()
    )
    return map_groups(
        responses,
        n_groups,
        assemble,
        "doc_id bigint, ids array<int>",
        order=["is_positions", "sender"],
    )


def bucket_count(n_groups: int, n_cores: int) -> int:
    """Scale the bucket count with the vocabulary (about sqrt of text size), as every block writes to every bucket."""
    return min(n_groups, max(n_cores, 2 * math.isqrt(n_groups)), MAX_BUCKETS)


def decode_token_ids(
    spark: SparkSession, ids: Column | str, model: PieceModel
) -> Column:
    """Decode each array of ``ids`` to the same text as SentencePiece. Null arrays decode to null."""
    return make_batch_udf(spark, PieceDecoder(model).texts, "string")(ids)


def _emit_chunk_requests(batches: Batches, n_buckets: int) -> Batches:
    for block_idx, rows in enumerate(coalesce_batches(batches, BLOCK_BYTES)):
        block = block_id(block_idx)
        chunks, codes, offsets = chunk_texts(rows["text"].chunks)
        lengths, raw = _flatten_chunks(chunks)
        buckets = (
            hash_byte_ranges(raw.tobytes(), offsets_from_lengths(lengths)[:-1], lengths)
            % n_buckets
        ).astype(np.uint16)
        positions = _compress_arrays(*_rank_encode(codes), np.diff(offsets), buckets)
        yield _build_message_batch(
            [(block, block, True, rows["doc_id"].to_pylist(), positions)]
        )

        order = np.argsort(buckets, kind="stable")
        by_bucket = (
            order[start:end] for start, end in pairwise(run_offsets(buckets[order]))
        )
        requests = {
            buckets[idx[0]]: _compress_arrays(*_flatten_chunks(chunks.take(idx)))
            for idx in by_bucket
        }
        yield _build_message_batch(
            [
                (bucket, block, False, None, payload)
                for bucket, payload in requests.items()
            ]
        )


def _tokenize_bucket(bucket: int, batches: Batches, model: PieceModel) -> Batches:
    for is_positions, group_batches in group_consecutive(batches, "is_positions"):
        if is_positions:
            yield from group_batches
            continue
        cache = ChunkTokenCache(model.processor())
        for requests in coalesce_batches(group_batches, STEP_BYTES):
            chunk_arrays = [
                to_binary_array(offsets_from_lengths(lengths), raw)
                for lengths, raw in map(
                    _decompress_arrays, requests["content"].to_pylist()
                )
            ]
            ids = cache.ids(pa.concat_arrays(chunk_arrays))
            ids_by_request = (
                ids[start:end]
                for start, end in pairwise(
                    offsets_from_lengths(list(map(len, chunk_arrays)))
                )
            )
            payloads = (
                _compress_arrays(pc.list_value_length(part).to_numpy(), flat(part))
                for part in ids_by_request
            )
            responses = zip(requests["sender"].to_pylist(), payloads)
            yield _build_message_batch(
                [(block, bucket, False, None, payload) for block, payload in responses]
            )


def _assemble_token_ids(_: int, batches: Batches, begin: int, end: int) -> Batches:
    messages = pa.concat_batches(batches)
    *responses, (ranks, frequencies, chunk_counts, buckets) = map(
        _decompress_arrays, messages["content"].to_pylist()
    )
    empty = np.zeros(0, np.int32)
    lengths, ids = (np.concatenate(parts) for parts in zip((empty, empty), *responses))
    # Responses are ordered by bucket; map each chunk to its index in that order.
    response_idx = np.empty(len(buckets), np.int32)
    response_idx[np.argsort(buckets, kind="stable")] = np.arange(len(lengths))
    codes = response_idx[np.argsort(-frequencies, kind="stable")][ranks - 1]
    codes[ranks == 0] = response_idx
    doc_ids = messages["doc_ids"][-1].values
    for doc_slice, token_ids in concat_token_ids(
        codes,
        offsets_from_lengths(chunk_counts),
        lists(offsets_from_lengths(lengths), ids),
        begin,
        end,
    ):
        yield pa.record_batch({"doc_id": doc_ids[doc_slice], "ids": token_ids})


def _rank_encode(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode chunk codes as 1-based frequency ranks for better compression, and return the ranks and frequencies.

    Codes are assigned in order of first occurrence, so a first occurrence needs no rank and is encoded as 0.
    """
    frequencies = np.zeros(codes.max(initial=-1) + 1, np.int32)
    np.add.at(frequencies, codes, np.int32(1))
    rank_by_code = np.empty_like(frequencies)
    rank_by_code[np.argsort(-frequencies, kind="stable")] = np.arange(
        1, len(frequencies) + 1
    )
    first_occurrences = np.searchsorted(
        np.maximum.accumulate(codes), np.arange(len(frequencies), dtype=np.int32)
    )
    ranks = rank_by_code[codes]
    ranks[first_occurrences] = 0
    return ranks, frequencies


def _build_message_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = [
        pa.array([row[index] for row in rows], dtype)
        for index, dtype in enumerate(_MESSAGE_TYPES)
    ]
    return pa.record_batch(
        columns, names=["group", "sender", "is_positions", "doc_ids", "content"]
    )


def _flatten_chunks(chunks: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the chunks' lengths and their concatenated bytes."""
    joined = pc.binary_join(lists(np.array([0, len(chunks)]), chunks), b"")[0].as_py()
    return pc.binary_length(chunks).to_numpy(), np.frombuffer(joined, np.uint8)


def _compress_arrays(*arrays: np.ndarray) -> bytes:
    """Compress non-negative integer arrays, starting a new zstd block per byte plane for a better ratio."""
    shapes = [(values.itemsize, len(values)) for values in arrays]
    stream = zstandard.ZstdCompressor(level=1).compressobj()
    parts = [
        stream.compress(np.array([len(arrays), *np.ravel(shapes)], "<i8").tobytes())
    ]
    for values in arrays:
        for plane in values.view(np.uint8).reshape(-1, values.itemsize).T:
            parts += [
                stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
                stream.compress(plane.tobytes()),
            ]
    return b"".join([*parts, stream.flush()])


def _decompress_arrays(packed: bytes) -> list[np.ndarray]:
    stream = io.BufferedReader(zstandard.ZstdDecompressor().stream_reader(packed))
    n_arrays = int.from_bytes(stream.read(8), "little")
    arrays = []
    for itemsize, length in np.frombuffer(stream.read(16 * n_arrays), "<i8").reshape(
        -1, 2
    ):
        arrays.append(np.empty(length, f"<i{itemsize}"))
        for plane in arrays[-1].view(np.uint8).reshape(-1, itemsize).T:
            plane[:] = np.frombuffer(stream.read(length), np.uint8)
    return arrays
