"""Shared steps of the two near-duplicate joins: shingle sets, exact Jaccard verification and clustering.

Each join uses its own bucketing scheme to put similar texts in a common bucket. A bucket may hold a third of the
corpus, so its pairs are never enumerated. Members are first compared with a pivot, which links a large group of
near-duplicates in linear time. After that, a pair is verified only if its texts are still in different components and
an exact overlap bound allows a match. The resulting clusters equal those of an all-pairs comparison in every bucket.
"""

import math
from collections.abc import Callable
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from clickloom.llm.arrays import (
    to_list_array,
    flat,
    lengths_to_offsets,
    offsets_to_parent_indices,
    lookup_indices,
    segment_sums,
)
from clickloom.llm.blocks import (
    TextBlocks,
    group_by_partition,
    aggregate_corpus_counts,
    hash_to_partition,
)
from clickloom.llm.components import connected_components
from clickloom.llm.crowds import compute_block_link_totals, assign_blocks
from clickloom.llm.tables import stored, text_digest, unique_column_name
from clickloom.llm.texts import TextArray
from clickloom.operators.parsing import with_columns_evaluated_once
from clickloom.operators.skew import salted_join
from clickloom.storage.workspace import release

TILE_MEMBERS = 512
LARGE_BUCKET_THRESHOLD = 32

_SUB_BATCH_BYTES = 1 << 20
_PARITY_WORDS = 8

PairFilter = Callable[[DataFrame], DataFrame]


def _keep_all_pairs(pairs: DataFrame) -> DataFrame:
    return pairs


def validate_similarity_params(width: int, percent: int) -> None:
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            f"a shingle needs a word and a similarity 1 to 100 percent, got {width} and {percent}"
        )


def build_shingle_sets(
    texts: DataFrame, sizes: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return the shingle set ``size`` and potentially shared 64-bit ``shingles`` of each distinct ``(digest, text)``.

    Shingles unique to one text cannot be in an intersection, so they only count towards ``size``. The rest are listed
    by ascending frequency, in a globally consistent order. A text that shares less than ``percent`` of its set cannot
    match and gets an empty list, which prunes most of a typical corpus. ``parity`` is a bitmap over 512 hash bins, with
    a bit set if its bin holds an odd number of the listed shingles.

    Shingles are counted by partition id plus 32 hash bits. A collision can only overestimate a shingle's frequency.
    """
    blocks = TextBlocks(texts.withColumn("weight", lit(1)), sizes)
    n_partitions = blocks.count

    def to_fingerprints(shingles: np.ndarray) -> np.ndarray:
        return hash_to_partition(shingles, n_partitions) << 32 | shingles.astype(
            np.uint32
        )

    def count_shingles(block: pa.Table) -> pa.Table:
        fingerprints, counts = np.unique(
            to_fingerprints(_distinct_shingles(block, width)[0]), return_counts=True
        )
        return group_by_partition(
            fingerprints >> 32,
            keys=fingerprints.astype(np.int32),
            counts=counts.astype(np.int32),
        )

    def select_shared_shingles(block: pa.Table, lookups: pa.Table) -> list:
        shingles, offsets = _distinct_shingles(block, width)
        keys, key_offsets = flat(lookups["keys"])
        shared_fingerprints = lookups["part"].to_numpy().astype(np.int64)[
            offsets_to_parent_indices(key_offsets)
        ] << 32 | keys.to_numpy().view(np.uint32)
        indices = lookup_indices(
            to_fingerprints(shingles), pa.array(shared_fingerprints)
        )
        size = np.diff(offsets)
        n_shared = segment_sums(indices >= 0, offsets)
        can_link = 100 * n_shared >= percent * size
        selected = np.flatnonzero((indices >= 0) & np.repeat(can_link, size))
        frequency = flat(lookups["totals"])[0].to_numpy()[indices[selected]]
        selected_offsets = lengths_to_offsets(n_shared * can_link)
        # Each set is already sorted by hash, so the stable sort breaks frequency ties by hash.
        rarest_first = selected[
            np.lexsort((frequency, offsets_to_parent_indices(selected_offsets)))
        ]
        shingle_lists = to_list_array(
            shingles[rarest_first].view(np.int64), selected_offsets
        )
        return [
            size,
            shingle_lists,
            _compute_parity_bitmaps(shingles[selected], selected_offsets),
        ]

    lookups = aggregate_corpus_counts(
        blocks.ask(count_shingles, "keys array<int>, counts array<int>"), least=2
    )
    return stored(
        blocks.conclude(
            lookups,
            select_shared_shingles,
            "size bigint, shingles array<bigint>, parity array<bigint>",
        )
    )


def find_similarity_components(
    members: DataFrame,
    sets: DataFrame,
    percent: int,
    pair_filter: PairFilter = _keep_all_pairs,
) -> DataFrame:
    """Return the connected ``component`` of every ``digest`` that is similar to another in the same bucket.

    ``members`` is a materialized table of ``(bucket, digest, size, reach)``. ``reach`` is an upper bound on the text's
    overlap with the texts it must be compared with in that bucket. ``pair_filter`` can prune ``(digest, other)`` pairs
    before their sets are intersected.
    """

    def find_links(pairs: DataFrame) -> DataFrame:
        return stored(
            _verified(
                pair_filter(_filter_candidate_pairs(pairs, percent)), sets, percent
            ).drop("similarity")
        )

    unsettled = _init_singleton_components(members)
    links = None
    pivot_priority = col("reach") / col("size")
    pending_pairs = math.inf
    intermediates = []
    for seed in count():
        new_links = find_links(_generate_pivot_pairs(unsettled, pivot_priority))
        links = new_links if links is None else links.union(new_links)
        components = connected_components(links)
        unsettled = stored(
            _find_unresolved_members(members, components).join(
                _select_parity_bitmaps(sets), "digest"
            )
        )
        intermediates += [new_links, components, unsettled]
        prev_pending_pairs = pending_pairs
        n_rows, pending_pairs = unsettled.agg(
            F.count("*"), F.sum(col("members") * col("is_outsider").cast("int"))
        ).first()
        # Another pivot pass only pays off while many pairs remain and the last pass at least halved them.
        if (
            not n_rows
            or pending_pairs <= TILE_MEMBERS * n_rows
            or 2 * pending_pairs > prev_pending_pairs
        ):
            break
        pivot_priority = xxhash64(lit(seed), "digest")
    new_links = find_links(_remaining_pairs(unsettled, percent))
    components = connected_components(links.union(new_links))
    release(*intermediates, new_links)
    return components


def find_all_links(
    members: DataFrame,
    sets: DataFrame,
    percent: int,
    pair_filter: PairFilter = _keep_all_pairs,
) -> DataFrame:
    """Return every link as ``(digest, other, similarity)``. See :func:`find_similarity_components` for arguments."""
    candidates = _drop_singleton_buckets(members, sets)
    links = _find_remaining_links(candidates, sets, percent, pair_filter)
    release(candidates)
    return links


def compute_link_totals(
    members: DataFrame,
    sets: DataFrame,
    weights: DataFrame,
    percent: int,
    pair_filter: PairFilter = _keep_all_pairs,
) -> DataFrame:
    """Materialize ``(digest, other, partners)`` with the connectivity of :func:`find_all_links` in far fewer rows.

    ``weights`` holds the row count (``rows``) per ``digest``, and a text's ``partners`` sum to the row count of all
    its linked texts. A bucket is dense if more than ``LARGE_BUCKET_THRESHOLD`` members resemble a random pivot. Links
    between texts in dense buckets are counted per block; only links involving other texts are enumerated.
    """
    candidates = _drop_singleton_buckets(members, sets)
    large_bucket_members = candidates.filter(col("members") > LARGE_BUCKET_THRESHOLD)
    pivot_matches = _generate_pivot_pairs(
        large_bucket_members, xxhash64("bucket", "digest"), "listed", "parity"
    ).filter(_passes_parity_filter(percent))
    dense_buckets = stored(
        pivot_matches.groupBy("bucket")
        .count()
        .filter(col("count") > LARGE_BUCKET_THRESHOLD)
    )
    blocks = assign_blocks(
        salted_join(large_bucket_members, dense_buckets, ["bucket"], ["digest"])
    )
    texts = sets.join(blocks.join(weights, "digest"), "digest")
    block_totals = compute_block_link_totals(
        candidates.join(blocks, "digest"), texts, percent
    )

    unsettled = candidates.join(blocks, "digest", "left").withColumn(
        "is_outsider", col("block").isNull()
    )
    links = _find_remaining_links(unsettled, sets, percent, pair_filter)
    symmetric_links = links.select("digest", "other").union(
        links.select("other", "digest")
    )
    partner_weights = weights.select(
        col("digest").alias("other"), col("rows").alias("partners")
    )
    totals = stored(
        block_totals.unionByName(
            salted_join(symmetric_links, partner_weights, ["other"], ["digest"])
        )
    )
    release(candidates, dense_buckets, blocks, links)
    return totals


def assign_duplicate_clusters(index: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``class_id`` and the representative flag ``is_first`` to materialized ``(doc_id, digest, has_words)`` rows.

    ``class_id`` is the cluster's minimum ``doc_id``. A text with no words is a singleton, even if it has duplicates.
    """
    row_key = struct(col("doc_id").isNull().alias("lacks_id"), "doc_id", "digest")
    labelled = salted_join(index, components, ["digest"], ["doc_id"], "left")
    labelled = stored(labelled.withColumn("component", coalesce("component", "digest")))
    representatives = stored(
        labelled.groupBy("component").agg(F.min(row_key).alias("leader"))
    )
    representative = when(col("has_words"), col("leader")).otherwise(row_key)
    joined = salted_join(labelled, representatives, ["component"], ["doc_id"])
    return joined.select(
        *index.columns,
        representative["doc_id"].alias("class_id"),
        (representative == row_key).alias("is_first"),
    )


def select_cluster_representatives(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return one unmodified row of ``docs`` per cluster. Ties on id and text go to the smallest JSON encoding."""
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "rank")
    representative_keys = clusters.filter("is_first").select(
        struct("doc_id", "digest").alias(key_col)
    )
    matched = docs.withColumn(
        key_col, struct("doc_id", text_digest().alias("digest"))
    ).join(representative_keys, key_col, "left_semi")
    tiebreaker = to_json(struct("*").dropFields("text"))
    ranked = matched.withColumn(rank_col, tiebreaker).withColumn(
        rank_col, row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
    )
    return ranked.filter(col(rank_col) == 1).drop(key_col, rank_col)


def _distinct_shingles(block: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, deduplicated shingles as flat values and offsets."""
    sets, sizes = [], []
    for _, texts in TextArray.of(block["text"]).portions(_SUB_BATCH_BYTES):
        shingles, offsets = texts.shingles(width)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_new = np.ones(len(shingles) + 1, bool)
        is_new[1:-1] = shingles[1:] != shingles[:-1]
        is_new[offsets] = True
        sets.append(shingles[is_new[:-1]])
        sizes.append(segment_sums(is_new[:-1], offsets))
    return np.concatenate(sets), lengths_to_offsets(np.concatenate(sizes))


def _compute_parity_bitmaps(shingles: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    bitmap_lengths = _PARITY_WORDS * (np.diff(offsets) > 0)
    bitmaps = np.zeros(bitmap_lengths.sum(), np.uint64)
    bitmap_offsets = lengths_to_offsets(bitmap_lengths)
    word_indices = bitmap_offsets[offsets_to_parent_indices(offsets)] + (
        shingles // 64 % _PARITY_WORDS
    ).view(np.int64)
    np.bitwise_xor.at(bitmaps, word_indices, np.uint64(1) << shingles % 64)
    return to_list_array(bitmaps.view(np.int64), bitmap_offsets)


def _select_parity_bitmaps(sets: DataFrame) -> DataFrame:
    return sets.select("digest", F.size("shingles").alias("listed"), "parity").filter(
        col("listed") > 0
    )


def _init_singleton_components(members: DataFrame) -> DataFrame:
    return members.withColumns({"component": col("digest"), "is_outsider": lit(True)})


def _drop_singleton_buckets(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Materialize the members of buckets with more than one member, all flagged ``is_outsider``."""
    bucket_sizes = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("members"))
        .filter("members > 1")
    )
    return stored(
        salted_join(
            _init_singleton_components(members), bucket_sizes, ["bucket"], ["digest"]
        ).join(_select_parity_bitmaps(sets), "digest")
    )


def _find_remaining_links(
    unsettled: DataFrame, sets: DataFrame, percent: int, pair_filter: PairFilter
) -> DataFrame:
    return stored(
        _verified(
            pair_filter(
                _filter_candidate_pairs(_remaining_pairs(unsettled, percent), percent)
            ),
            sets,
            percent,
        )
    )


def _member_struct(name: str, *extra_cols: str) -> Column:
    return struct(
        "digest", "size", "reach", "component", "is_outsider", *extra_cols
    ).alias(name)


def _generate_pivot_pairs(
    members: DataFrame, pivot_priority: Column, *extra_cols: str
) -> DataFrame:
    pivot = F.max(struct(pivot_priority, _member_struct("member", *extra_cols)))[
        "member"
    ].alias("one")
    pivots = members.filter("is_outsider").groupBy("bucket").agg(pivot)
    return salted_join(
        members.select("bucket", "digest", _member_struct("another", *extra_cols)),
        pivots,
        ["bucket"],
        ["digest"],
    )


def _find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return members of multi-component buckets, flagging those outside the largest component as ``is_outsider``."""
    labelled = members.join(components, "digest", "left").withColumn(
        "component", coalesce("component", "digest")
    )
    component_sizes = labelled.groupBy("bucket", "component").count()
    largest = F.max(struct("count", "component")).alias("largest")
    unresolved_buckets = (
        component_sizes.groupBy("bucket")
        .agg(F.sum("count").alias("members"), largest)
        .filter("members > largest.count")
    )
    joined = salted_join(labelled, unresolved_buckets, ["bucket"], ["digest"])
    return joined.withColumn(
        "is_outsider", col("component") != col("largest.component")
    ).drop("largest")


def _remaining_pairs(unsettled: DataFrame, percent: int) -> DataFrame:
    """Pair each ``is_outsider`` member with its candidate matches in the bucket, using tiles of bounded size.

    The parity filter runs inside the join and prunes nearly all the near misses around a large near-duplicate cluster.
    """
    n_tiles = ceil(col("members") / TILE_MEMBERS)
    left = col("one")
    right = col("another")
    tile_id = pmod(xxhash64("digest"), n_tiles)
    all_tile_ids = explode(sequence(lit(0), n_tiles - 1))
    tiled = unsettled.select(
        "bucket", tile_id.alias("tile"), _member_struct("another", "listed", "parity")
    )
    replicated = unsettled.filter("is_outsider").withColumn("tile", all_tile_ids)
    outsiders = replicated.select(
        "bucket", "tile", _member_struct("one", "listed", "parity")
    )
    is_canonical_pair = ~right["is_outsider"] | (left["digest"] < right["digest"])
    return outsiders.join(tiled, ["bucket", "tile"]).filter(
        _passes_parity_filter(percent) & is_canonical_pair
    )


def _passes_parity_filter(percent: int) -> Column:
    """Apply the bitmap filter: each differing parity bit implies an unshared shingle (Sandes et al., 2020)."""
    left, right = col("one"), col("another")
    hamming_distance = sum(
        bit_count(left["parity"][i].bitwiseXOR(right["parity"][i]))
        for i in range(_PARITY_WORDS)
    )
    return _is_similar(
        (left["listed"] + right["listed"] - hamming_distance) / 2,
        left["size"],
        right["size"],
        percent,
    )


def _filter_candidate_pairs(pairs: DataFrame, percent: int) -> DataFrame:
    left, right = col("one"), col("another")
    can_link = _is_similar(
        least(left["reach"], right["reach"]), left["size"], right["size"], percent
    )
    digests = (left["digest"], right["digest"])
    candidates = pairs.filter((left["component"] != right["component"]) & can_link)
    return candidates.select(
        least(*digests).alias("digest"), greatest(*digests).alias("other")
    ).distinct()


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    nonempty_sets = sets.filter(F.size("shingles") > 0).select(
        "digest", "size", "shingles"
    )
    joined = pairs.join(nonempty_sets, "digest").join(
        nonempty_sets.toDF("other", "other_size", "other_shingles"), "other"
    )
    with_overlap = with_columns_evaluated_once(
        joined,
        overlap=F.size(array_intersect("shingles", "other_shingles")).cast("bigint"),
    )
    overlap, size, other_size = map(col, ("overlap", "size", "other_size"))
    links = with_overlap.filter(_is_similar(overlap, size, other_size, percent))
    return links.select(
        "digest", "other", (overlap / (size + other_size - overlap)).alias("similarity")
    )


def _is_similar(
    overlap: Column, size: Column, other_size: Column, percent: int
) -> Column:
    """Test the Jaccard threshold in integer arithmetic: ``100 * intersection >= percent * union``."""
    return (100 + percent) * overlap >= percent * (size + other_size)
