"""MinHash signatures and near-duplicate detection with locality-sensitive hashing (LSH).

A signature holds the minimum hash of a text's shingles under each of many universal hash permutations. The fraction
of positions at which two signatures match estimates the Jaccard similarity of the texts.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    size,
    substring,
    xxhash64,
)

from clickloom.llm.arrays import GOLDEN_GAMMA, factorize, mix
from clickloom.llm.similarity import (
    validate_similarity_params,
    assign_duplicate_clusters,
    find_similarity_components,
    build_shingle_sets,
)
from clickloom.llm.tables import stored, text_digest
from clickloom.llm.tasks import with_computed_columns
from clickloom.llm.texts import TextArray
from clickloom.operators.skew import lookup_join, salted_join
from clickloom.storage.workspace import release

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
NUM_BANDS = 24
ROWS_PER_BAND = 5

# b-bit MinHash: keep only the low bits of each minimum (Li and König, 2010). The collision rate is 1 in 65,536.
_SIGNATURE_VALUE_BYTES = 2
_CACHE_BLOCK_BYTES = 256 << 10


def with_signatures(
    docs: DataFrame,
    column_mapping: Mapping[str, str],
    width: int = SHINGLE_WORDS,
    n_permutations: int = NUM_BANDS * ROWS_PER_BAND,
) -> DataFrame:
    """Add a binary MinHash signature for each text column in ``column_mapping``, under its mapped output name.

    Shingles are n-grams of ``width`` words, split on ASCII whitespace with A-Z lowercased. A shorter text forms a
    single shingle. Texts that are null, empty or have no words get a signature with all bits set. Returns one row per
    input row. Existing columns with the same names as the output columns are overwritten.
    """

    def compute_signatures(*columns: TextArray) -> list:
        unique_texts, indices = factorize(
            pa.concat_arrays([column.to_arrow() for column in columns])
        )
        minhashes = [
            _compute_minhashes(texts, width, n_permutations)
            for _, texts in TextArray.of(unique_texts).portions(_CACHE_BLOCK_BYTES)
        ]
        data = np.concatenate(minhashes).astype(f"<u{_SIGNATURE_VALUE_BYTES}").tobytes()
        signatures = TextArray(
            data,
            np.arange(len(unique_texts) + 1) * n_permutations * _SIGNATURE_VALUE_BYTES,
        ).to_arrow(binary=True)
        return [signatures.take(rows) for rows in indices.reshape(len(columns), -1)]

    return with_computed_columns(
        docs,
        compute_signatures,
        ", ".join(f"{name} binary" for name in column_mapping.values()),
        list(column_mapping),
    )


def signature_similarity(left_col: str, right_col: str) -> Column:
    """Return the fraction of positions at which two signature columns match, from 0 to 1."""
    starts = sequence(lit(1), octet_length(left_col), lit(_SIGNATURE_VALUE_BYTES))

    def matches_at(start: Column) -> Column:
        return substring(left_col, start, _SIGNATURE_VALUE_BYTES) == substring(
            right_col, start, _SIGNATURE_VALUE_BYTES
        )

    matches = F.filter(starts, matches_at)
    return size(matches) / size(starts)


def minhash_classes(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = SIMILAR_PERCENT,
    bands: int = NUM_BANDS,
    band_rows: int = ROWS_PER_BAND,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, the text ``digest``, ``class_id`` and ``is_first`` for each row.

    Texts are linked if their signatures match on a full band and their exact Jaccard similarity is at least
    ``percent``, so there are no false positives. A pair with similarity ``s`` is missed with probability
    ``(1 - s ** band_rows) ** bands``, below 1 in 10,000 by default. Each cluster is a connected component, identified
    by its minimum id.

    Texts that are null or have no words are never linked. Duplicate input rows produce duplicate output rows, and rows
    that share only an id are separate documents. A null id identifies a cluster only if the cluster has no other id.
    Other columns are ignored.
    """
    validate_similarity_params(width, percent)
    texts = docs.select("doc_id", "text", text_digest().alias("digest"))
    doc_signatures = with_signatures(
        texts, {"text": "signature"}, width, bands * band_rows
    ).drop("text")
    band_bytes = band_rows * _SIGNATURE_VALUE_BYTES
    index = stored(
        doc_signatures.withColumn(
            "has_words", col("signature") != lit(b"\xff" * bands * band_bytes)
        )
    )

    band_starts = range(1, bands * band_bytes, band_bytes)
    band_hashes = (
        xxhash64(lit(start), substring("signature", start, band_bytes))
        for start in band_starts
    )
    signatures = index.filter("has_words").select("digest", "signature").distinct()
    buckets = signatures.select("digest", explode(array(*band_hashes)).alias("bucket"))
    shared_buckets = (
        buckets.groupBy("bucket").count().filter(col("count") > 1).drop("count")
    )
    candidates = stored(salted_join(buckets, shared_buckets, ["bucket"], ["digest"]))

    candidate_digests = stored(candidates.select("digest").distinct())
    texts_with_size = texts.withColumn("bytes", octet_length("text"))
    candidate_texts = stored(
        lookup_join(texts_with_size, candidate_digests, ["digest"], ["doc_id"])
    )
    shingle_sets = build_shingle_sets(candidate_texts, candidate_texts, width, percent)
    set_sizes = shingle_sets.select(
        "digest", "size", size("shingles").alias("reach")
    ).filter(col("reach") > 0)
    bucket_members = stored(candidates.join(set_sizes, "digest"))

    components = find_similarity_components(bucket_members, shingle_sets, percent)
    clusters = assign_duplicate_clusters(index.drop("signature"), components)
    release(
        index,
        candidates,
        candidate_digests,
        candidate_texts,
        shingle_sets,
        bucket_members,
        components,
    )
    return clusters.drop("has_words")


def _compute_minhashes(texts: TextArray, width: int, n_permutations: int) -> np.ndarray:
    """Compute each text's minimum ``(a * shingle + b) % 2 ** 32`` for every permutation ``(a, b)``, with ``a`` odd."""
    shingles, offsets = texts.shingles(width)
    shingles = shingles.astype(np.uint32)
    has_words = np.diff(offsets) > 0
    seeds = mix(np.arange(1, n_permutations + 1, dtype=np.uint64) * GOLDEN_GAMMA)
    minhashes = np.full(
        (n_permutations, len(texts)), np.iinfo(np.uint32).max, np.uint32
    )
    starts = offsets[:-1][has_words]
    permuted = np.empty_like(shingles)
    for row, a, b in zip(
        minhashes,
        seeds.astype(np.uint32) | 1,
        (seeds >> 32).astype(np.uint32),
        strict=True,
    ):
        np.multiply(shingles, a, out=permuted)
        permuted += b
        row[has_words] = np.minimum.reduceat(permuted, starts)
    return minhashes.T
