"""Split texts into chunks that a SentencePiece model can tokenize independently.

SentencePiece replaces each space with a marker and prepends one more to the text. If no piece contains a marker
after a non-marker character, no piece can span a word and the markers that follow it. A *chunk* is a run of markers
plus the following word, so a text's token ids are the concatenation of its chunks' token ids.
"""

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from shelfwatch.llm.arrays import (
    offsets_from_lengths,
    flat,
    list_offsets,
    lists,
    find_indices,
    concat_ranges,
    split_by_budget,
    to_utf8_bytes,
)

SPACE_MARKER = "▁"
DEFAULT_MODEL = "piece_bpe_32k.model"
# A task clears its token cache once it holds more than this many chunks.
TABLE_CHUNKS = 1 << 21
# Batch sizes, in chunks, for tokenization and for token id concatenation.
SEGMENT_STEP = 1 << 15
JOIN_STEP = 1 << 18

# Protobuf tag of ``denormalizer_spec``. A model file is a sequence of tagged fields, each with a varint length.
_DENORMALIZER_TAG = 0x2A


@dataclass(frozen=True)
class PieceModel:
    """A serialized SentencePiece model that is shipped to executors with each task."""

    content: bytes

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a model (default: the 32k one in ``$TOKENIZER_DIR``) and validate that chunked tokenization is exact."""
        model = cls(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
        )
        processor = model.processor()
        if any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER)
            for piece in processor.id_to_piece(list(range(len(processor))))
        ):
            raise ValueError("this model has pieces that cross white space")
        probe = " Aﬁ  é\tＡ\n "
        if processor.normalize(probe) != f" {probe}".replace(" ", SPACE_MARKER):
            raise ValueError(
                "this model must keep texts as they are, and put a marker before them"
            )
        if min(processor.bos_id(), processor.eos_id()) < 0:
            raise ValueError("this model lacks a begin or an end id")
        return model

    def processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.content)

    def rewrites_decoded_text(self) -> bool:
        """Return whether the model has denormalization rules, which the SentencePiece API does not expose."""
        offset = 0
        while offset < len(self.content) and self.content[offset] != _DENORMALIZER_TAG:
            length = 0
            for byte_index, byte in enumerate(self.content[offset + 1 : offset + 6]):
                length += (byte & 0x7F) << 7 * byte_index
                if byte < 0x80:
                    break
            offset += byte_index + 2 + length
        return offset != len(self.content)


class ChunkedTexts(NamedTuple):
    """Dictionary-encoded texts: the distinct ``chunks``, each occurrence's dictionary index, and per-text offsets."""

    chunks: pa.BinaryArray
    codes: np.ndarray
    bounds: np.ndarray


def chunk_texts(batches: Iterable[pa.Array]) -> ChunkedTexts:
    """Split one or more batches of texts into chunks, with markers as spaces. Null or empty texts have no chunks."""
    chunk_arrays, counts = zip(*map(_split_into_chunks, batches))
    encoded = pa.chunked_array(chunk_arrays).dictionary_encode().combine_chunks()
    return ChunkedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        offsets_from_lengths(np.concatenate(counts)),
    )


def _split_into_chunks(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    prefixed = [
        text and b" " + text.replace(SPACE_MARKER.encode(), b" ")
        for text in to_utf8_bytes(texts)
    ]
    data = b"".join(prefixed)
    text_offsets = offsets_from_lengths([len(text) for text in prefixed])
    is_marker = np.frombuffer(data, np.uint8) == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_marker[1:] > is_marker[:-1]
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(chunk_offsets, data), np.diff(
        np.searchsorted(chunk_offsets, text_offsets)
    )


def to_binary_array(offsets: np.ndarray, data: bytes | np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


class ChunkTokenCache:
    """Per-task cache of token ids by chunk, which avoids tokenizing the same chunk repeatedly."""

    def __init__(self, processor: SentencePieceProcessor) -> None:
        self._processor = processor
        self._chunks = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def ids(self, chunks: pa.BinaryArray) -> pa.ListArray:
        if len(self._chunks) > TABLE_CHUNKS:
            self._chunks, self._ids = self._chunks[:0], self._ids[:0]
        encoded = chunks.dictionary_encode()
        cache_indices = find_indices(encoded.dictionary, self._chunks).copy()
        uncached = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(len(uncached))
        self._chunks = pa.concat_arrays([self._chunks, uncached])
        self._ids = pa.concat_arrays([self._ids, segment(self._processor, uncached)])
        return self._ids.take(cache_indices[encoded.indices.to_numpy()])


def segment(processor: SentencePieceProcessor, chunks: pa.BinaryArray) -> pa.ListArray:
    """Return each chunk's token ids. SentencePiece restores the stripped leading marker unless nothing follows it."""
    marker_only_ids = [processor.piece_to_id(SPACE_MARKER)]
    id_batches = [pa.array([], pa.list_(pa.int32()))]
    for start in range(0, len(chunks), SEGMENT_STEP):
        words = [
            chunk[1:]
            for chunk in chunks[start : start + SEGMENT_STEP].to_numpy(
                zero_copy_only=False
            )
        ]
        ids = [
            word_ids or marker_only_ids
            for word_ids in processor.encode(words, num_threads=1)
        ]
        id_batches.append(
            lists(
                offsets_from_lengths(list(map(len, ids))),
                np.fromiter(chain.from_iterable(ids), np.int32),
            )
        )
    return pa.concat_arrays(id_batches)


def concat_token_ids(
    codes: np.ndarray,
    text_offsets: np.ndarray,
    chunk_token_ids: pa.ListArray,
    begin: int,
    end: int,
) -> Iterator[tuple[slice, pa.ListArray]]:
    """Yield token ids for batches of texts. Each text gets ``begin``, its chunks' token ids in order, and ``end``."""
    flat_ids = flat(chunk_token_ids)
    chunk_offsets = list_offsets(chunk_token_ids)
    token_counts = np.diff(chunk_offsets)
    for batch_slice in split_by_budget(np.diff(text_offsets) + 1, JOIN_STEP):
        batch_offsets = text_offsets[batch_slice.start : batch_slice.stop + 1]
        batch_codes = codes[batch_offsets[0] : batch_offsets[-1]]
        lengths = token_counts[batch_codes]
        id_offsets = offsets_from_lengths(lengths)[batch_offsets - batch_offsets[0]]
        special_ids = np.tile([begin, end], batch_slice.stop - batch_slice.start)
        ids = np.insert(
            flat_ids[concat_ranges(chunk_offsets[batch_codes], lengths)],
            np.repeat(id_offsets, 2)[1:-1],
            special_ids,
        )
        yield batch_slice, lists(id_offsets + 2 * np.arange(len(id_offsets)), ids)
