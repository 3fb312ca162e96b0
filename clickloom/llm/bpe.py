"""Byte-pair encoding (BPE) with chunk-level deduplication, and decoding.

Texts are split by content-defined chunking: a rolling hash picks boundaries from nearby bytes only, so a repeated
passage yields the same chunks in every document. Spark counts chunks across the corpus and encodes the shared ones
once. A boundary may split a token, so the text around it is re-encoded over a growing window until the window's tokens
are consistent with the chunks on both sides.
"""

from collections.abc import Iterator
from copy import copy

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    explode,
    floor,
    lit,
    log2,
    octet_length,
    xxhash64,
)

from clickloom.llm.arrays import (
    to_list_array,
    flat,
    mix,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from clickloom.llm.tables import hash_fraction, stored
from clickloom.llm.tasks import (
    TextCache,
    limit_arrow_batch_size,
    broadcast_per_worker,
    with_computed_columns,
)
from clickloom.llm.texts import WHITE_SPACE, TextArray
from clickloom.llm.tokenizer import BatchTokenizer, pack_token_ids
from clickloom.storage.workspace import release

CHUNK_BYTES = 256
MAX_SHARED_CHUNK_BYTES = 8 << 20

_SUB_BATCH_BYTES = 1 << 20
_HASH_WINDOW = 16
_GEAR_TABLE = mix(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_bytes: int = CHUNK_BYTES,
    shared_bytes: int = MAX_SHARED_CHUNK_BYTES,
    pack: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Add ``n_tokens`` and token ``ids`` columns, equivalent to tokenizing each full text without special tokens.

    The most frequent chunks, up to ``shared_bytes`` of text, are pre-encoded and broadcast. Other chunks are encoded
    once per batch. Neither ``chunk_bytes`` nor ``shared_bytes`` affects the output. ``pack`` stores the ids as one
    binary value of little-endian uint32s, and ``round_trip`` adds a ``decoded`` column in the same pass.

    Each input row produces one output row, regardless of its other columns. Null or empty texts have no ids.
    Existing columns with the same names as the output columns are overwritten.
    """
    spark = docs.sparkSession
    tokenizer = BatchTokenizer(tokenizer_path)
    frequent_chunks = find_frequent_chunks(docs, chunk_bytes, shared_bytes)
    tokenizer_bc = broadcast_per_worker(spark, tokenizer)
    encoded_chunks = with_computed_columns(
        frequent_chunks,
        lambda chunks: [tokenizer_bc.value.encode(chunks)],
        "ids array<int>",
        ["chunk"],
    ).toArrow()
    release(frequent_chunks)
    shared_cache = TextCache(
        tokenizer.encode,
        (
            TextArray.of(encoded_chunks["chunk"]),
            to_list_array(*flat(encoded_chunks["ids"])),
        ),
    )
    encoders_bc = broadcast_per_worker(spark, (tokenizer, shared_cache))

    def encode_batch(texts: TextArray) -> list:
        ids = encode_by_chunks(
            texts, find_chunk_boundaries(texts, chunk_bytes), *encoders_bc.value
        )
        columns = [
            ids.value_lengths(),
            pack_token_ids(ids).to_arrow(binary=True) if pack else ids,
        ]
        return [*columns, encoders_bc.value[0].decode(ids)] if round_trip else columns

    schema = f"n_tokens bigint, ids {'binary' if pack else 'array<int>'}{', decoded string' if round_trip else ''}"
    return with_computed_columns(
        docs, encode_batch, schema, portion_bytes=_SUB_BATCH_BYTES
    )


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode the ``ids`` array into a ``decoded`` column, keeping special tokens. Null ids give an empty string."""
    limit_arrow_batch_size(df.sparkSession)
    tokenizer = BatchTokenizer(tokenizer_path)

    @arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(tokenizer.decode, batches)

    return df.withColumn("decoded", decode_ids("ids"))


def find_frequent_chunks(
    docs: DataFrame,
    chunk_bytes: int = CHUNK_BYTES,
    shared_bytes: int = MAX_SHARED_CHUNK_BYTES,
) -> DataFrame:
    """Return the most frequently repeated chunks, up to ``shared_bytes`` in total. Chunks are counted by hash."""

    def split_into_chunks(texts: TextArray) -> list:
        chunk_offsets = np.union1d(
            find_chunk_boundaries(texts, chunk_bytes), texts.offsets
        )
        return [
            to_list_array(
                TextArray(texts.data, chunk_offsets).to_arrow(),
                np.searchsorted(chunk_offsets, texts.offsets),
            )
        ]

    chunked = with_computed_columns(
        docs.select("text"), split_into_chunks, "chunks array<string>"
    )
    chunks = chunked.select(explode("chunks").alias("chunk"))
    hashed_chunks = chunks.withColumns(
        {"key": xxhash64("chunk"), "size": octet_length("chunk")}
    )
    repeated_keys = stored(
        hashed_chunks.filter(col("size") <= shared_bytes)
        .groupBy("key", "size")
        .count()
        .filter("count > 1")
    )

    # Bin chunks by log2(count) and take the highest bins first, sampling by hash from the bin that fills the budget.
    count_bin = floor(log2("count"))
    remaining_bytes = shared_bytes
    is_selected = lit(False)
    for exponent, bin_bytes in sorted(
        repeated_keys.groupBy(count_bin).sum("size").collect(), reverse=True
    ):
        is_selected |= (count_bin == exponent) & (
            hash_fraction("key") < remaining_bytes / bin_bytes
        )
        remaining_bytes -= bin_bytes
    candidates = (
        repeated_keys.filter(is_selected)
        .toArrow()
        .sort_by([("count", "descending"), ("key", "ascending")])
    )
    release(repeated_keys)
    within_budget = candidates.filter(
        np.cumsum(candidates["size"].to_numpy()) <= shared_bytes
    ).drop_columns("count")
    selected_keys = broadcast(
        docs.sparkSession.createDataFrame(within_budget, "key bigint, size int")
    )
    return stored(
        hashed_chunks.join(selected_keys, ["key", "size"], "left_semi")
        .select("chunk")
        .distinct()
    )


def find_chunk_boundaries(texts: TextArray, chunk_bytes: int) -> np.ndarray:
    """Return the offsets where the Gear hash of the previous 16 bytes is low, about one per ``chunk_bytes``.

    Boundaries never split a UTF-8 character. They also keep a minimum spacing, since a run of one repeated character
    could otherwise produce a boundary at every position.
    """
    rolling_hash, span = _GEAR_TABLE[texts.codes], 1
    while span < _HASH_WINDOW:
        rolling_hash[span:] += rolling_hash[:-span] << span
        span *= 2
    boundaries = np.flatnonzero(rolling_hash[:-1] < (1 << 16) // chunk_bytes) + 1
    offset_in_text = (
        boundaries
        - texts.offsets[np.searchsorted(texts.offsets, boundaries, "right") - 1]
    )
    boundaries = boundaries[
        (offset_in_text >= _HASH_WINDOW) & (texts.codes[boundaries] & 0xC0 != 0x80)
    ]
    return boundaries[np.diff(boundaries, prepend=0) >= _HASH_WINDOW]


def encode_by_chunks(
    texts: TextArray,
    boundaries: np.ndarray,
    tokenizer: BatchTokenizer,
    shared_cache: TextCache | None = None,
) -> pa.ListArray:
    """Encode each distinct chunk missing from ``shared_cache`` once, then fix the tokens around ``boundaries``.

    Each boundary has a window extending a few words to either side. The window is consistent if its separately encoded
    halves match the end and start of the adjacent chunks, and encoding it whole preserves its first and last tokens.
    Otherwise its radius doubles. A boundary whose window overlaps the previous one is dropped, which merges two
    chunks; in the worst case a text becomes a single chunk.
    """
    # Copy the cache so that chunks not shared across the corpus are cached for this batch only.
    batch_cache = copy(shared_cache) if shared_cache else TextCache(tokenizer.encode)
    is_word_edge = np.zeros(len(texts.data) + 1, bool)
    is_word_edge[texts.runs(~texts.is_among(WHITE_SPACE))[1]] = is_word_edge[
        texts.offsets
    ] = True
    word_edges = np.flatnonzero(is_word_edge)
    radius = np.ones(len(boundaries), np.int64)
    while True:
        text_idx = np.searchsorted(texts.offsets, boundaries)
        edge_idx = np.searchsorted(word_edges, boundaries)
        text_start = texts.offsets[text_idx - 1]
        text_end = texts.offsets[text_idx]
        left = np.maximum(
            word_edges.take(edge_idx - 1 - radius, mode="clip"), text_start
        )
        right = np.minimum(word_edges.take(edge_idx + radius, mode="clip"), text_end)
        window_fits = (
            (left > text_start)
            & (right < text_end)
            & (left >= np.append(0, right)[:-1])
        )
        boundaries = boundaries[window_fits]
        radius = radius[window_fits]
        left = left[window_fits]
        right = right[window_fits]

        chunk_offsets = np.union1d(boundaries, texts.offsets)
        cached_ids, cache_idx = batch_cache(TextArray(texts.data, chunk_offsets))
        windows = texts.excerpts(
            np.concatenate([left, boundaries, left]),
            np.concatenate([boundaries, right, right]),
        )
        encoded = pa.concat_arrays(
            [tokenizer.encode(windows), cached_ids.take(cache_idx)]
        )
        segments = _EncodedSegments(encoded, np.searchsorted(chunk_offsets, boundaries))
        is_consistent = segments.agreement()
        if is_consistent.all():
            return segments.spliced(np.searchsorted(chunk_offsets, texts.offsets))
        radius[~is_consistent] *= 2


class _EncodedSegments:
    """Token ids of the boundary windows (left halves, right halves, then full windows), followed by the chunks."""

    def __init__(self, token_ids: pa.ListArray, next_chunk_idx: np.ndarray):
        values, offsets = flat(token_ids)
        self._ids = values.to_numpy()
        self._start = offsets[:-1]
        self._end = offsets[1:]
        self._size = np.diff(offsets)
        self._first_chunk = 3 * len(next_chunk_idx)
        self._tail, self._head, self._window = np.arange(self._first_chunk).reshape(
            3, -1
        )
        self._after = self._first_chunk + next_chunk_idx

    def agreement(self) -> np.ndarray:
        tail = self._tail
        head = self._head
        ones = np.ones(len(self._after), np.int64)
        return (
            self._alike(self._after - 1, tail, self._size[tail], at_end=True)
            & self._alike(self._after, head, self._size[head], at_end=False)
            & self._alike(self._window, tail, ones, at_end=False)
            & self._alike(self._window, head, ones, at_end=True)
        )

    def spliced(self, chunk_offsets: np.ndarray) -> pa.ListArray:
        """Concatenate the token ids of each text's chunks, replacing each pair of half windows with the full window."""
        start, end = np.zeros((2, len(self._size), 2), np.int64)
        start[self._after, 0], end[self._after, 0] = (
            self._start[self._window],
            self._end[self._window],
        )
        start[:, 1], end[:, 1] = self._start, self._end
        start[self._after, 1] += self._size[self._head]
        end[self._after - 1, 1] -= self._size[self._tail]
        start = start[self._first_chunk :].ravel()
        end = end[self._first_chunk :].ravel()
        return to_list_array(
            self._ids[concat_ranges(start, end - start)],
            lengths_to_offsets(end - start)[2 * chunk_offsets],
        )

    def _alike(
        self, left: np.ndarray, right: np.ndarray, count: np.ndarray, at_end: bool
    ) -> np.ndarray:
        """Return whether each pair of segments shares a prefix (or suffix, if ``at_end``) of ``count`` ids."""
        in_bounds = count <= np.minimum(self._size[left], self._size[right])
        count = count * in_bounds
        left_idx, right_idx = (
            concat_ranges(self._end[seg] - count if at_end else self._start[seg], count)
            for seg in (left, right)
        )
        return in_bounds & (
            segment_sums(
                self._ids[left_idx] != self._ids[right_idx], lengths_to_offsets(count)
            )
            == 0
        )
