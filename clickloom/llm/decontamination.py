"""Benchmark contamination detection using word-level Wu-Manber multi-pattern search."""

import math

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from clickloom.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    factorize,
    parent_indices_to_offsets,
    lookup_indices,
    concat_ranges,
)
from clickloom.llm.tables import stored
from clickloom.llm.tasks import with_computed_columns
from clickloom.llm.texts import TextArray
from clickloom.storage.workspace import release

WINDOW_WORDS = 10
BENCHMARK_BYTES_PER_PASS = 8 << 20

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_BLOCK_WORDS = 3
_LANE_WORDS = 256
_MATCHES_SCHEMA = "n_words bigint, hit_words array<int>, item_ids array<string>"


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    pass_bytes: int = BENCHMARK_BYTES_PER_PASS,
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` (zero-based positions), the matching ``item_ids`` and a ``contaminated`` flag.

    A word is a run of ASCII alphanumerics and non-ASCII characters, with A-Z lowercased. A pattern is any ``window``
    consecutive words of a benchmark item ``(item_id, text)``, or the whole item if it is shorter. A word is a hit if
    it is part of a pattern match. Item ids are returned as sorted strings.

    The corpus is never shuffled. The benchmark is broadcast in shards of about ``pass_bytes``, with one corpus pass
    per shard; the number of passes does not affect the result. Each pass replaces the previous intermediate table.

    Null and empty texts never match. Items with the same id count as one, and a null id becomes an empty string.
    Each row of ``docs`` produces one row. Existing columns with the same names as the output columns are overwritten.
    """
    if window < 1:
        raise ValueError(f"a window needs at least one word, got {window}")
    items = benchmark.select(
        coalesce(col("item_id").cast("string"), lit("")).alias("item_id"), "text"
    ).distinct()
    benchmark_bytes = items.agg(
        zeroifnull(F.sum(octet_length("text") + octet_length("item_id")))
    ).first()[0]
    num_passes = max(math.ceil(benchmark_bytes / pass_bytes), 1)

    empty_matches = {
        "hits_so_far": array().cast("array<int>"),
        "items_so_far": array().cast("array<string>"),
    }
    output_columns = {"n_words", "hit_words", "item_ids", "contaminated"}
    result = checkpoint = docs.select(struct("*").alias("row")).withColumns(
        empty_matches
    )
    for pass_idx in range(num_passes):
        if pass_idx:
            checkpoint, prev_checkpoint = stored(result), checkpoint
            release(prev_checkpoint)
        shard = items.filter(
            col("text").isNotNull()
            & (pmod(xxhash64("item_id", "text"), num_passes) == pass_idx)
        )
        index_bc = docs.sparkSession.sparkContext.broadcast(
            _build_benchmark_index(shard.toArrow(), window)
        )
        result = _run_search_pass(checkpoint, index_bc)
    return result.select(
        *(
            col("row")[name].alias(name)
            for name in docs.columns
            if name.lower() not in output_columns
        ),
        "n_words",
        sort_array("hits_so_far").alias("hit_words"),
        sort_array("items_so_far").alias("item_ids"),
        (size("hits_so_far") > 0).alias("contaminated"),
    )


def _run_search_pass(df: DataFrame, index_bc: Broadcast) -> DataFrame:
    matches = with_computed_columns(
        df,
        lambda texts: _find_matches(texts, **index_bc.value),
        _MATCHES_SCHEMA,
        ["row.text"],
    )
    return matches.select(
        "row",
        "n_words",
        array_union("hits_so_far", "hit_words").alias("hits_so_far"),
        array_union("items_so_far", "item_ids").alias("items_so_far"),
    )


def _build_benchmark_index(items: pa.Table, window: int) -> dict:
    """Build the benchmark's vocabulary, item ids and one set of search tables per pattern length.

    The shortest pattern in a set caps all of its shifts, so a one-word item must not share a set with longer patterns.
    """
    words, offsets = TextArray.of(items["text"]).lowered().words(_SEPARATORS)
    vocabulary, symbols = factorize(words.to_arrow())
    item_ids, row_to_item = factorize(items["item_id"].combine_chunks())
    word_counts = np.diff(offsets)
    sets = []
    for length in np.unique(np.minimum(word_counts[word_counts > 0], window)):
        rows = np.flatnonzero(np.minimum(word_counts, window) == length)
        window_counts = word_counts[rows] - length + 1
        patterns = np.lib.stride_tricks.sliding_window_view(symbols, length)[
            concat_ranges(offsets[rows], window_counts)
        ]
        patterns, pattern_idx = np.unique(patterns, axis=0, return_inverse=True)
        pattern_idx, item_idx = _distinct_pairs(
            pattern_idx, np.repeat(row_to_item[rows], window_counts)
        )
        sets.append(
            (
                build_search_tables(patterns),
                item_idx,
                parent_indices_to_offsets(pattern_idx, len(patterns)),
            )
        )
    return {"vocabulary": vocabulary, "item_ids": item_ids, "sets": sets}


def _find_matches(
    texts: TextArray, vocabulary: pa.Array, item_ids: pa.Array, sets: list
) -> list:
    words, offsets = texts.lowered().words(_SEPARATORS)
    symbols = lookup_indices(words.to_arrow(), vocabulary)
    is_hit = np.zeros(len(words), bool)
    matched_docs = [np.empty(0, np.int64)]
    matched_items = [np.empty(0, np.int64)]
    for tables, pattern_items, item_offsets in sets:
        length = tables["patterns"].shape[1]
        start, pattern_idx = find_occurrences(symbols, **tables)
        doc_idx = np.searchsorted(offsets, start, "right") - 1
        within_doc = start + length <= offsets[doc_idx + 1]
        is_hit[start[within_doc, None] + np.arange(length)] = True
        doc_idx, pattern_idx = _distinct_pairs(
            doc_idx[within_doc], pattern_idx[within_doc]
        )
        item_counts = item_offsets[pattern_idx + 1] - item_offsets[pattern_idx]
        matched_docs.append(np.repeat(doc_idx, item_counts))
        matched_items.append(
            pattern_items[concat_ranges(item_offsets[pattern_idx], item_counts)]
        )
    doc_idx, item_idx = _distinct_pairs(
        np.concatenate(matched_docs), np.concatenate(matched_items)
    )
    hits = np.flatnonzero(is_hit)
    hit_offsets = np.searchsorted(hits, offsets)
    return [
        np.diff(offsets),
        to_list_array(
            hits - np.repeat(offsets[:-1], np.diff(hit_offsets)), hit_offsets
        ),
        to_list_array(
            item_ids.take(item_idx), parent_indices_to_offsets(doc_idx, len(texts))
        ),
    ]


def build_search_tables(patterns: np.ndarray) -> dict:
    """Build the Wu-Manber tables for equal-length patterns, given one per row.

    ``shifts`` maps the hash of a window's last block of symbols to the distance it can advance without skipping a
    match. ``buckets`` holds the pattern keys, sorted by suffix block hash and then by prefix block hash.
    """
    num_patterns, length = patterns.shape
    block_size = min(_BLOCK_WORDS, length)
    hash_bits = max((16 * num_patterns).bit_length(), 12)
    symbols = patterns.ravel()
    starts = np.arange(num_patterns) * length
    shifts = np.full(1 << hash_bits, min(length - block_size + 1, 255), np.uint8)
    for end_pos in range(block_size - 1, length):
        shifts[_block_hashes(symbols, starts + end_pos, block_size, hash_bits)] = min(
            length - 1 - end_pos, 255
        )
    keys = _bucket_keys(symbols, starts + length - 1, length, hash_bits)
    members = np.argsort(keys)
    return {
        "patterns": patterns,
        "shifts": shifts,
        "buckets": keys[members],
        "members": members,
    }


def find_occurrences(
    symbols: np.ndarray,
    patterns: np.ndarray,
    shifts: np.ndarray,
    buckets: np.ndarray,
    members: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each match's start position and pattern index. The scan is vectorized over lanes, one cursor per lane."""
    length = patterns.shape[1]
    hash_bits = len(shifts).bit_length() - 1
    cursors = np.arange(length - 1, len(symbols), _LANE_WORDS)
    lane_ends = np.minimum(cursors + _LANE_WORDS, len(symbols))
    match_starts = [cursors[:0]]
    matched_patterns = [cursors[:0]]
    while len(cursors):
        shift = shifts[
            _block_hashes(symbols, cursors, min(_BLOCK_WORDS, length), hash_bits)
        ]
        candidate_ends = cursors[shift == 0]
        keys = _bucket_keys(symbols, candidate_ends, length, hash_bits)
        low = np.searchsorted(buckets, keys)
        high = np.searchsorted(buckets, keys, "right")
        start = np.repeat(candidate_ends - length + 1, high - low)
        pattern_idx = members[concat_ranges(low, high - low)]
        is_match = (
            symbols[start[:, None] + np.arange(length)] == patterns[pattern_idx]
        ).all(axis=1)
        match_starts.append(start[is_match])
        matched_patterns.append(pattern_idx[is_match])
        cursors = cursors + np.maximum(shift, 1)
        cursors, lane_ends = (
            cursors[cursors < lane_ends],
            lane_ends[cursors < lane_ends],
        )
    return np.concatenate(match_starts), np.concatenate(matched_patterns)


def _block_hashes(
    symbols: np.ndarray, end_positions: np.ndarray, block_size: int, hash_bits: int
) -> np.ndarray:
    hashes = np.zeros(len(end_positions), np.uint64)
    for offset in range(block_size):
        hashes = (
            hashes + symbols[end_positions - offset].astype(np.uint64)
        ) * GOLDEN_GAMMA
    return (hashes >> (64 - hash_bits)).astype(np.int64)


def _bucket_keys(
    symbols: np.ndarray, end_positions: np.ndarray, length: int, hash_bits: int
) -> np.ndarray:
    block_size = min(_BLOCK_WORDS, length)
    return _block_hashes(
        symbols, end_positions, block_size, hash_bits
    ) << 31 | _block_hashes(
        symbols, end_positions - length + block_size, block_size, 31
    )


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(first.astype(np.int64) << 32 | second), 1 << 32)
