"""Vectorized decoding of SentencePiece ids using a lookup table of decoded pieces."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from shelfwatch.llm.arrays import flat, list_offsets, reduce_segments
from shelfwatch.llm.chunks import SPACE_MARKER, PieceModel, to_binary_array


class PieceDecoder:
    """A batch decoder backed by a lookup table of each piece's decoded bytes.

    The fast path handles rows made of BOS, regular pieces (the first starting with a space marker), and EOS. Any
    other row, and any whose bytes are not valid UTF-8, falls back to the SentencePiece library.
    """

    def __init__(self, model: PieceModel) -> None:
        self._model, processor = model, model.processor()
        ids = list(range(len(processor)))
        marker_id = processor.piece_to_id(SPACE_MARKER)
        pieces = processor.id_to_piece(ids)
        texts = processor.decode([[marker_id, id_] for id_ in ids], num_threads=1)
        vocab = zip(pieces, texts, processor.is_byte(ids))
        self._bytes = pa.array(
            [
                bytes.fromhex(piece[3:5]) if is_byte else text.encode()
                for piece, text, is_byte in vocab
            ]
        )
        self._is_special = np.logical_or(
            processor.is_control(ids), processor.is_unknown(ids)
        )
        self._opens = np.array([piece.startswith(SPACE_MARKER) for piece in pieces])
        self._opens &= (
            pieces[marker_id] == SPACE_MARKER and not model.rewrites_decoded_text()
        )
        self._begin = processor.bos_id()
        self._end = processor.eos_id()

    def texts(self, rows: pa.Array) -> pa.Array:
        """Decode each list of token ids to text. Null lists decode to null."""
        ids, row_offsets = flat(rows), list_offsets(rows)
        if not (len(ids) and 0 <= ids.min() and ids.max() < len(self._bytes)):
            return self._by_library(rows)
        first, second, last = (
            ids.take(idx, mode="clip")
            for idx in (row_offsets[:-1], row_offsets[:-1] + 1, row_offsets[1:] - 1)
        )
        use_fast_path = (
            (first == self._begin) & self._opens[second] & (last == self._end)
        )
        use_fast_path &= (
            reduce_segments(np.add, self._is_special.take(ids), row_offsets) == 2
        )

        _, byte_offsets, raw = self._bytes.take(ids).buffers()
        row_bytes = to_binary_array(
            np.frombuffer(byte_offsets, np.int32)[row_offsets], raw
        ).to_pylist()
        texts = [
            _try_decode_utf8(data[1:]) if eligible else None
            for data, eligible in zip(row_bytes, use_fast_path)
        ]
        texts = pa.array(texts, pa.string())
        needs_fallback = texts.is_null()
        return pc.replace_with_mask(
            texts, needs_fallback, self._by_library(rows.filter(needs_fallback))
        )

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return self._model.processor()

    def _by_library(self, rows: pa.Array) -> pa.Array:
        texts = [self._processor.decode(ids) if ids else "" for ids in rows.to_pylist()]
        return pa.array(
            texts, pa.string(), mask=rows.is_null().to_numpy(zero_copy_only=False)
        )


def _try_decode_utf8(raw: bytes) -> str | None:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return None
