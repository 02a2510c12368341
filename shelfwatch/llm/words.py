"""Tokenize a batch of texts into word offsets and 64-bit hashes."""

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfwatch.llm.arrays import (
    offsets_from_lengths,
    mix64,
    concat_ranges,
    to_utf8_bytes,
)

# Regex character class for ASCII whitespace, so Spark expressions can tokenize the same way.
WHITESPACE_CLASS = r"\x20\x09-\x0D"

_HASH_BASE = 0x9E3779B97F4A7C15
_SPACE_PADDING = 0x2020202020202020
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


class Windows(NamedTuple):
    """Word n-grams: the first word index and hash of each n-gram, plus per-text offsets."""

    starts: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


class Words:
    """A batch of texts tokenized on ASCII whitespace. Null texts have no words.

    Words are indexed across the batch. Word i is ``raw[starts[i]:ends[i]]``, and ``bounds`` holds per-text offsets.
    """

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, fold_ascii_case: bool = False
    ) -> None:
        encoded = to_utf8_bytes(texts)
        raw = b"\n".join([b"", *encoded, b""])
        self.raw = raw.lower() if fold_ascii_case else raw
        self.bytes = np.frombuffer(self.raw, np.uint8)
        self.text_starts = offsets_from_lengths([len(text) + 1 for text in encoded]) + 1
        whitespace_mask = is_whitespace(self.bytes)
        edges = np.flatnonzero(whitespace_mask[1:] != whitespace_mask[:-1])
        self.starts = edges[0::2] + 1
        self.ends = edges[1::2] + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)
        self.hashes = hash_byte_ranges(self.raw, self.starts, self.ends - self.starts)

    def windows(self, width: int, whole_if_short: bool = False) -> Windows:
        """Return all n-grams of ``width`` words within each text.

        Shorter texts yield none, unless ``whole_if_short`` is set, in which case their words form a single n-gram.
        """
        counts = np.maximum(
            self.counts - width + 1, np.minimum(self.counts, int(whole_if_short))
        )
        starts = concat_ranges(self.bounds[:-1], counts)
        ends = starts + np.repeat(np.minimum(self.counts, width), counts)
        # Polynomial rolling hash over the word hashes: a difference of prefix sums, normalized by start position.
        prefix_sums = np.zeros(len(self.hashes) + 1, np.uint64)
        np.cumsum(self.hashes * self._powers(_HASH_BASE), out=prefix_sums[1:])
        hashes = (prefix_sums[ends] - prefix_sums[starts]) * self._powers(
            pow(_HASH_BASE, -1, 1 << 64)
        )[starts]
        return Windows(starts, mix64(hashes), offsets_from_lengths(counts))

    def _powers(self, base: int) -> np.ndarray:
        return np.cumprod(np.full(len(self.hashes), base, np.uint64))


def is_whitespace(codes: np.ndarray) -> np.ndarray:
    """Return an ASCII whitespace mask for an array of unsigned bytes or code points."""
    return (codes == 0x20) | (codes - 0x09 <= 0x0D - 0x09)


def hash_byte_ranges(raw: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash many short byte ranges of ``raw``, reading eight bytes at a time."""
    uint64_view = np.ndarray(len(raw) + 1, "<u8", raw + bytes(8), strides=(1,))

    def read_block(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        # Words never contain spaces, so mapping spaces to zero bytes makes the zero padding unambiguous.
        return (uint64_view[offsets] ^ _SPACE_PADDING) & _BYTE_PREFIX_MASKS[
            np.minimum(remaining, 8)
        ]

    hashes = mix64(read_block(starts, lengths))
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        hashes[pending] = mix64(
            hashes[pending]
            ^ read_block(starts[pending] + offset, lengths[pending] - offset)
        )
        pending = pending[lengths[pending] > offset + 8]
    for index in pending:
        word = raw[starts[index] : starts[index] + lengths[index]]
        hashes[index] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest())
    return hashes
