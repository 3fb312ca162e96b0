"""Helpers for ragged arrays, stored as a flat array of values and the ``offsets`` of the list boundaries."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each value's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def parent_indices_to_offsets(parent_indices: np.ndarray, num_lists: int) -> np.ndarray:
    """Convert parent indices to list offsets. Inverse of :func:`offsets_to_parent_indices`."""
    return lengths_to_offsets(np.bincount(parent_indices, minlength=num_lists))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each ``(start, length)`` pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list, returning zero for empty lists."""
    totals = np.zeros(
        (len(offsets) - 1, *values.shape[1:]),
        np.int64 if values.dtype == bool else values.dtype,
    )
    non_empty = np.diff(offsets) > 0
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def portions(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split a sequence into contiguous slices, each with a total size of at most ``limit`` plus one item."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    ).tolist()
    return [
        slice(start, end)
        for start, end in zip(starts, [*starts[1:], len(sizes)], strict=False)
    ]


def factorize(values: np.ndarray | pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode values, returning the distinct values in order of appearance and each value's index."""
    encoded = pc.dictionary_encode(values)
    return encoded.dictionary, encoded.indices.to_numpy()


def lookup_indices(values: np.ndarray | pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is not found."""
    return pc.index_in(values, value_set).fill_null(-1).to_numpy()


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flat(lists: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Flatten lists into values and offsets, treating null lists as empty. Inverse of :func:`to_list_array`."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )
