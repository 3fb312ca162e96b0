"""Token files in Zstandard's seekable format, with one independent frame per document::

    frame of document 0 | frame of document 1 | ... | catalogue | seek table

The seek table stores each frame's compressed size, decompressed size and checksum; the catalogue stores the document
ids. Both are skippable frames, so ``zstd -d`` decompresses a file to a flat sequence of little-endian token ids.
"""

import struct
from array import array
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from clickloom.llm.arrays import lengths_to_offsets

# Magic numbers and checksum flag of the seekable format. The catalogue could use any other skippable-frame magic.
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CATALOGUE_MAGIC = 0x184D2A50
_HAS_CHECKSUMS = 0x80

_FRAME_HEADER_FORMAT = "<II"
_FOOTER_FORMAT = "<IBI"
_ENTRY_BYTES = 12


class CorruptFileError(ValueError):
    """Raised when a token file is malformed or does not match its seek table."""


def checksum(content: bytes) -> int:
    """Return the seekable-format checksum of a frame's content: the low 32 bits of its XXH64 hash."""
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class SeekableWriter:
    """Streams compressed frames of ``id_width``-byte token ids to a file. Call :meth:`finish` to finalize it."""

    def __init__(self, sink: BinaryIO, id_width: int):
        self._sink, self._id_width = sink, id_width
        self._entries = bytearray()
        self._doc_ids = array("q")
        self._lacks_id = bytearray()
        self.documents = self.tokens = 0

    def add(
        self, doc_id: int | None, frame: bytes, n_tokens: int, content_checksum: int
    ) -> None:
        self._write(frame, n_tokens * self._id_width, content_checksum)
        self._doc_ids.append(doc_id or 0)
        self._lacks_id.append(doc_id is None)
        self.documents += 1
        self.tokens += n_tokens

    def finish(self) -> None:
        catalogue = (
            np.asarray(self._doc_ids, "<i8").tobytes()
            + self._lacks_id
            + bytes([self._id_width])
        )
        self._write(
            _pack_skippable_frame(
                _CATALOGUE_MAGIC, catalogue + struct.pack("<I", checksum(catalogue))
            ),
            0,
            checksum(b""),
        )
        footer = struct.pack(
            _FOOTER_FORMAT, self.documents + 1, _HAS_CHECKSUMS, _FOOTER_MAGIC
        )
        self._sink.write(
            _pack_skippable_frame(_SEEK_TABLE_MAGIC, bytes(self._entries) + footer)
        )

    def _write(
        self, frame: bytes, decompressed_size: int, content_checksum: int
    ) -> None:
        self._sink.write(frame)
        self._entries += struct.pack(
            "<III", len(frame), decompressed_size, content_checksum
        )


class SeekableReader:
    """Loads a file's seek table and catalogue on open, then reads frames on demand."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        table_end = source.size() - struct.calcsize(_FOOTER_FORMAT)
        if table_end < 0:
            raise CorruptFileError("the file is too short to hold a seek table")
        n_frames, flags, magic = struct.unpack(
            _FOOTER_FORMAT, source.read_at(struct.calcsize(_FOOTER_FORMAT), table_end)
        )
        if (flags, magic) != (
            _HAS_CHECKSUMS,
            _FOOTER_MAGIC,
        ) or not 0 < n_frames * _ENTRY_BYTES <= table_end:
            raise CorruptFileError("the file does not end in a seek table")
        entries = source.read_at(
            n_frames * _ENTRY_BYTES, table_end - n_frames * _ENTRY_BYTES
        )
        compressed_sizes, decompressed_sizes, self._checksums = (
            np.frombuffer(entries, "<u4").reshape(-1, 3).T.astype(np.int64)
        )
        self._offsets = lengths_to_offsets(compressed_sizes).tolist()

        n_documents = n_frames - 1
        catalogue = self._frame(n_documents)[struct.calcsize(_FRAME_HEADER_FORMAT) :]
        if struct.pack("<I", checksum(catalogue[:-4])) != catalogue[-4:]:
            raise CorruptFileError("the catalogue fails its checksum")
        self._id_width = catalogue[-5]
        null_mask = np.frombuffer(catalogue, bool, n_documents, 8 * n_documents)
        self.doc_ids = pa.array(
            np.frombuffer(catalogue, "<i8", n_documents), mask=null_mask
        )
        self.token_counts = decompressed_sizes[:-1] // self._id_width
        self._decompressor = zstandard.ZstdDecompressor()

    def ids(self, index: int) -> np.ndarray:
        """Return the token ids of the document at ``index`` in the file."""
        try:
            content = self._decompressor.decompress(self._frame(index))
        except zstandard.ZstdError as error:
            raise CorruptFileError(f"frame {index} cannot be decompressed") from error
        if checksum(content) != self._checksums[index]:
            raise CorruptFileError(f"frame {index} fails its checksum")
        return np.frombuffer(content, f"<u{self._id_width}")

    def _frame(self, index: int) -> bytes:
        start, end = self._offsets[index : index + 2]
        return self._source.read_at(end - start, start)


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_FRAME_HEADER_FORMAT, magic, len(content)) + content
