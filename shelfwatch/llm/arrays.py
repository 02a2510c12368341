"""NumPy and Arrow helpers shared by the operators' tasks.

Ragged arrays are stored as one flat array plus ``offsets``: segment i is ``offsets[i]:offsets[i + 1]``.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def offsets_from_lengths(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one array."""
    offsets = offsets_from_lengths(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Reduce each segment with ``ufunc``. Empty segments yield 0."""
    non_empty = np.flatnonzero(np.diff(offsets))
    result = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    result[non_empty] = ufunc.reduceat(values, offsets[non_empty], axis=0, dtype=dtype)
    return result


def unique_per_segment(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct values of each segment, their counts, and the new segment offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return (
        values[boundaries[:-1]],
        np.diff(boundaries),
        np.searchsorted(boundaries, offsets),
    )


def split_by_budget(costs: np.ndarray, budget: int) -> list[slice]:
    """Split ``costs`` into consecutive slices, each exceeding ``budget`` by at most the cost of its last element."""
    prefix_sums = offsets_from_lengths(costs)[:-1]
    return [
        slice(*bounds)
        for bounds in pairwise(run_offsets(prefix_sums // budget).tolist())
    ]


def find_indices(
    values: np.ndarray | pa.Array, lookup: np.ndarray | pa.Array
) -> np.ndarray:
    """Return the index of each value's first occurrence in ``lookup``, or -1 if it is missing."""
    return (
        pc.index_in(
            values, pa.array(lookup) if isinstance(lookup, np.ndarray) else lookup
        )
        .fill_null(-1)
        .to_numpy()
    )


def lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flat(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a NumPy array."""
    return pc.list_flatten(column).to_numpy()


def list_offsets(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return offsets_from_lengths(pc.list_value_length(column).fill_null(0).to_numpy())


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return the UTF-8 bytes of each string, with nulls converted to empty bytes."""
    return [text or b"" for text in texts.cast(pa.binary()).to_pylist()]
