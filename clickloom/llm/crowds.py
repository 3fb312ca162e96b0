"""Exact link counts for large groups of near-duplicates, without materializing a row per pair.

Each text is assigned to one *block* of bounded size, so each pair of texts belongs to one pair of blocks. Two blocks
are compared only if they share a bucket. A task computes all their overlaps by matrix multiplication, and emits only
per-text link totals and a spanning forest that preserves connectivity.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    greatest,
    lit,
    pmod,
    struct,
    xxhash64,
)

from clickloom.llm.arrays import factorize, flat, offsets_to_parent_indices
from clickloom.llm.components import find_min_reachable_nodes
from clickloom.llm.tables import stored
from clickloom.llm.tasks import arrow_schema, to_record_batch, limit_arrow_batch_size
from clickloom.operators.skew import salted_join
from clickloom.storage.workspace import release

BLOCK_TEXTS = 1_024
BLOCK_SHINGLES = 500_000

_SHINGLES_PER_PRODUCT = 2_048
_LINK_TOTALS_SCHEMA = "digest binary, other binary, partners bigint"


def assign_blocks(bucket_members: DataFrame) -> DataFrame:
    """Assign a ``block`` to each ``digest`` in ``(bucket, members, digest, size)`` rows and materialize the result.

    Texts are grouped by their largest bucket, then split into blocks of about ``BLOCK_TEXTS`` texts or
    ``BLOCK_SHINGLES`` shingles, whichever is reached first. Blocks sort by their group's total load, ascending.
    """
    largest_bucket = F.max(struct("members", "bucket"))["bucket"].alias("home")
    load = greatest(F.max("size"), lit(BLOCK_SHINGLES // BLOCK_TEXTS)).alias("load")
    texts = stored(bucket_members.groupBy("digest").agg(largest_bucket, load))
    bucket_loads = texts.groupBy("home").agg(F.sum("load").alias("total"))
    part = pmod(xxhash64("digest"), ceil(col("total") / BLOCK_SHINGLES)).alias("part")
    block = struct("total", "home", part).alias("block")
    blocks = stored(
        salted_join(texts, bucket_loads, ["home"], ["digest"]).select("digest", block)
    )
    release(texts)
    return blocks


def compute_block_link_totals(
    members: DataFrame, texts: DataFrame, percent: int
) -> DataFrame:
    """Return ``(digest, other, partners)`` link totals for ``(block, digest, size, shingles, rows)`` texts.

    ``members`` maps each ``block`` to its ``bucket`` values. A text's ``partners`` sum to the total ``rows`` of the
    texts it links to, and ``other`` is a text in the same connected component.
    """
    limit_arrow_batch_size(texts.sparkSession)
    schema = arrow_schema(_LINK_TOTALS_SCHEMA)

    def compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left_block, right_block, is_same_block in zip(
                *batch.columns, strict=True
            ):
                yield to_record_batch(
                    _totals(
                        left_block.values,
                        right_block.values,
                        is_same_block.as_py(),
                        percent,
                    ),
                    schema,
                )

    # Force a sort-merge join: blocks compress well, so Spark would underestimate their size and might broadcast them.
    blocks = (
        texts.groupBy("block")
        .agg(collect_list(struct("digest", "size", "shingles", "rows")))
        .hint("merge")
    )
    bucket_blocks = members.select("bucket", "block").distinct()
    candidates = bucket_blocks.join(
        bucket_blocks.toDF("bucket", "heavier"), "bucket"
    ).filter(col("block") <= col("heavier"))
    block_pairs = candidates.select("block", "heavier").distinct()
    joined = block_pairs.join(blocks.toDF("block", "ours"), "block").join(
        blocks.toDF("heavier", "theirs"), "heavier"
    )
    is_same_block = (col("block") == col("heavier")).alias("is_same")
    totals = joined.select("ours", "theirs", is_same_block).mapInArrow(
        compare_blocks, _LINK_TOTALS_SCHEMA
    )
    return totals.groupBy("digest", "other").agg(F.sum("partners").alias("partners"))


def _totals(
    left_block: pa.StructArray,
    right_block: pa.StructArray,
    is_same_block: bool,
    percent: int,
) -> list:
    """Return ``(digest, other, partners)`` columns for the texts linked across two blocks, or within one."""
    texts = left_block if is_same_block else pa.concat_arrays([left_block, right_block])
    left = slice(0, len(left_block))
    right = slice(len(texts) - len(right_block), len(texts))
    set_sizes, row_counts = (texts.field(name).to_numpy() for name in ("size", "rows"))
    overlap = _intersection_sizes(texts.field("shingles"), left, right)
    adjacency = (100 + percent) * overlap >= percent * (
        set_sizes[left, None] + set_sizes[right]
    )
    if is_same_block:
        adjacency = np.triu(adjacency, 1)
    link_counts = np.zeros(len(texts), np.int64)
    link_counts[left] += adjacency @ row_counts[right]
    link_counts[right] += row_counts[left] @ adjacency

    src, dst = np.nonzero(adjacency)
    parents = find_min_reachable_nodes(src, dst + right.start, len(texts))
    # Only one text per component points into the other block, so a block's remaining rows repeat across its
    # comparisons and collapse on aggregation.
    roots, first_idx, component = np.unique(
        parents[right], return_index=True, return_inverse=True
    )
    parents[right] = right.start + first_idx[component]
    parents[right.start + first_idx] = roots
    linked_idx = np.flatnonzero(link_counts)
    digests = texts.field("digest")
    return [
        digests.take(linked_idx),
        digests.take(parents[linked_idx]),
        link_counts[linked_idx],
    ]


def _intersection_sizes(sets: pa.ListArray, left: slice, right: slice) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the ``left`` and ``right`` sets."""
    shingles, offsets = flat(sets)
    unique_shingles, shingle_idx = factorize(shingles)

    def count_shingles(side: slice) -> np.ndarray:
        return np.bincount(
            shingle_idx[offsets[side.start] : offsets[side.stop]],
            minlength=len(unique_shingles),
        )

    is_shared = (
        (count_shingles(left) > 0)
        & (count_shingles(right) > 0)
        & (np.bincount(shingle_idx) > 1)
    )
    shared_mask = is_shared[shingle_idx]
    set_idx = offsets_to_parent_indices(offsets)[shared_mask]
    tile_idx, column_idx = np.divmod(
        (np.cumsum(is_shared) - 1)[shingle_idx[shared_mask]], _SHINGLES_PER_PRODUCT
    )
    overlap = np.zeros((left.stop - left.start, right.stop - right.start), np.int64)
    for tile in range(tile_idx.max(initial=-1) + 1):
        in_tile = tile_idx == tile
        incidence = np.zeros((len(sets), column_idx[in_tile].max() + 1), np.float32)
        incidence[set_idx[in_tile], column_idx[in_tile]] = 1
        overlap += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlap
