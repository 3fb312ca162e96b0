"""A batch of texts stored in a single UTF-8 buffer, with vectorised word splitting and hashing."""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from clickloom.llm.arrays import (
    GOLDEN_GAMMA,
    mix,
    lengths_to_offsets,
    portions,
    concat_ranges,
    segment_sums,
)

WHITE_SPACE = b" \t\n\v\f\r"

_LOWERCASE_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class TextArray:
    """Contiguous texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]`` and ``data`` has no unused bytes."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Self:
        """Build a ``TextArray`` from an Arrow string or binary column. Nulls become empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        column = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        if not len(column):
            return cls(b"", np.zeros(1, np.int64))
        _, offsets_buffer, data = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        return cls(
            data[offsets[0] : offsets[-1]].to_pybytes() if data else b"",
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> bytes:
        return self.data[self.offsets[index] : self.offsets[index + 1]]

    @property
    def codes(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self, binary: bool = False) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(np.ascontiguousarray(self.offsets, np.int64)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(
            pa.large_binary() if binary else pa.large_string(), len(self), buffers
        )

    def portions(self, chunk_bytes: int) -> Iterator[tuple[slice, Self]]:
        """Yield ``(row slice, texts)`` for consecutive chunks of about ``chunk_bytes``, without splitting a text."""
        for rows in portions(self.lengths, chunk_bytes):
            offsets = self.offsets[rows.start : rows.stop + 1]
            yield rows, type(self)(
                self.data[offsets[0] : offsets[-1]], offsets - offsets[0]
            )

    def translated(self, table: bytes) -> Self:
        return type(self)(self.data.translate(table), self.offsets)

    def lowered(self) -> Self:
        """Return a copy with ASCII letters lowercased."""
        return self.translated(_LOWERCASE_TABLE)

    def is_among(self, byte_values: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in ``byte_values``."""
        return np.frombuffer(
            self.data.translate(bytes(code in byte_values for code in range(256))), bool
        )

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each run of true values in ``mask``. Runs never cross text boundaries."""
        continues = np.zeros(len(mask) + 1, bool)
        np.logical_and(mask[1:], mask[:-1], out=continues[1:-1])
        continues[self.offsets] = False
        return (
            np.flatnonzero(mask & ~continues[:-1]),
            np.flatnonzero(mask & ~continues[1:]) + 1,
        )

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> Self:
        return type(self)(
            self.codes[concat_ranges(starts, ends - starts)].tobytes(),
            lengths_to_offsets(ends - starts),
        )

    def words(self, separators: bytes = WHITE_SPACE) -> tuple[Self, np.ndarray]:
        """Split on ``separators`` and return the flattened words with their per-text offsets."""
        starts, ends = self.runs(~self.is_among(separators))
        words = type(self)(
            self.data.translate(None, separators), lengths_to_offsets(ends - starts)
        )
        return words, np.searchsorted(starts, self.offsets)

    def eight_bytes(self) -> np.ndarray:
        """Return the 8-byte window starting at each byte offset as a little-endian uint64."""
        return np.ndarray(len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each text, computed in 8-byte blocks. Intended for short texts such as words."""
        blocks = self.eight_bytes()
        starts = self.offsets[:-1]
        lengths = self.lengths
        hashes = (
            blocks[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64) * GOLDEN_GAMMA
        long_rows = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_rows] - 1) // 8
        rows = np.repeat(long_rows, tail_counts)
        offsets = 8 * concat_ranges(1, tail_counts)
        tail_blocks = (
            blocks[starts[rows] + offsets]
            & _PREFIX_BYTE_MASKS[np.minimum(lengths[rows] - offsets, 8)]
        )
        hashes[long_rows] += segment_sums(
            mix(tail_blocks + offsets.view(np.uint64) * GOLDEN_GAMMA),
            lengths_to_offsets(tail_counts),
        )
        return mix(hashes)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ASCII-lowercased shingles of ``width`` words, with their per-text offsets.

        A text with fewer than ``width`` words produces a single shingle, and a text with no words produces none.
        """
        words, offsets = self.lowered().words()
        word_counts = np.diff(offsets)
        # Zero-pad each text to complete short shingles and keep them from crossing into the next text.
        padded_offsets = lengths_to_offsets(word_counts + width - 1)
        padded = np.zeros(padded_offsets[-1] + width, np.uint64)
        padded[concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes()
        hashes = np.zeros(padded_offsets[-1], np.uint64)
        for i in range(width):
            hashes *= GOLDEN_GAMMA
            hashes += padded[i : i + len(hashes)]
        shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
        return mix(
            hashes[concat_ranges(padded_offsets[:-1], shingle_counts)]
        ), lengths_to_offsets(shingle_counts)
