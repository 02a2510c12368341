"""A keyed permutation of ``range(size)`` for any size, computed independently for each index."""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from shelfwatch.llm.arrays import mix64

NUM_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A balanced Feistel network over the next power of four, with cycle-walking (Black and Rogaway, 2002).

    The network is reapplied to out-of-range results until they are in range, averaging fewer than four passes.
    """

    size: int
    key: str

    def forward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._encipher)

    def inverse(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._decipher)

    @property
    def _half_bits(self) -> int:
        return max(1, ((self.size - 1).bit_length() + 1) // 2)

    @property
    def _stage_keys(self) -> np.ndarray:
        return np.frombuffer(
            hashlib.shake_128(self.key.encode()).digest(8 * NUM_ROUNDS), "<u8"
        )

    def _walk(
        self, indices: np.ndarray, network: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        if ((indices < 0) | (indices >= self.size)).any():
            raise ValueError(f"only the numbers below {self.size} are permuted")
        values = indices.astype(np.uint64)
        pending = np.arange(len(indices))
        while len(pending):
            values[pending] = network(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _encipher(self, values: np.ndarray) -> np.ndarray:
        left, right = np.divmod(values, 1 << self._half_bits)
        for round_key in self._stage_keys:
            left, right = right, left ^ self._scrambled(right, round_key)
        return left << self._half_bits | right

    def _decipher(self, values: np.ndarray) -> np.ndarray:
        left, right = np.divmod(values, 1 << self._half_bits)
        for round_key in self._stage_keys[::-1]:
            left, right = right ^ self._scrambled(left, round_key), left
        return left << self._half_bits | right

    def _scrambled(self, half_block: np.ndarray, round_key: np.uint64) -> np.ndarray:
        return mix64(half_block + round_key) >> 64 - self._half_bits
