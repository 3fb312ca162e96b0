"""Exact Jaccard similarity join on word n-grams, using multiple prefix filtering (Rong et al., 2013).

Under any global ordering, two sets with enough overlap must share one of their first few shingles. Candidate pairs are
generated by joining on prefixes under the first ordering, which puts rare shingles first. They must also share a prefix
shingle under each additional ordering before their full sets are compared.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_overlap,
    coalesce,
    col,
    floor,
    lit,
    octet_length,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from clickloom.llm.components import connected_components
from clickloom.llm.similarity import (
    PairFilter,
    find_all_links,
    validate_similarity_params,
    assign_duplicate_clusters,
    compute_link_totals,
    find_similarity_components,
    build_shingle_sets,
)
from clickloom.llm.tables import stored, text_digest
from clickloom.operators.skew import salted_join
from clickloom.storage.workspace import release

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
NUM_ORDERINGS = 3


def jaccard_classes(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = SIMILAR_PERCENT,
    orders: int = NUM_ORDERINGS,
    count_links: bool = False,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``digest``, ``n_shingles``, ``class_id`` and ``is_first`` per row.

    A text's shingles are its distinct ``width``-word n-grams, split on ASCII whitespace with A-Z lowercased; a shorter
    text is one shingle. Two texts are linked if their Jaccard similarity is at least ``percent`` percent. A cluster is
    a connected component, identified by its minimum id. Exact duplicates are joined as one text and never expanded
    into pairs.

    Texts that are null or have no words have no shingles or links. Duplicate rows produce duplicate results, and rows
    that only share an id are separate documents. A null id identifies a cluster only if the cluster has no other id.
    Other columns are ignored.

    ``count_links`` adds the ``n_links`` of :func:`jaccard_link_counts` from the same index, at that function's cost.
    """
    with _build_prefix_index(docs, width, percent, orders) as (
        doc_index,
        shingle_sets,
        bucket_members,
        pair_filter,
    ):
        text_stats = shingle_sets.select(
            "digest",
            col("size").alias("n_shingles"),
            (col("size") > 0).alias("has_words"),
        )
        if count_links:
            labels = _compute_components_with_link_counts(
                doc_index, shingle_sets, bucket_members, percent, pair_filter
            )
            text_stats = text_stats.join(
                labels.drop("component"), "digest", "left"
            ).fillna({"n_links": 0})
        else:
            labels = find_similarity_components(
                bucket_members, shingle_sets, percent, pair_filter
            )
        doc_stats = stored(
            salted_join(doc_index.drop("bytes"), text_stats, ["digest"], ["doc_id"])
        )
    clusters = assign_duplicate_clusters(doc_stats, labels.drop("n_links"))
    release(labels, doc_stats)
    return clusters.select(
        "doc_id",
        "digest",
        "n_shingles",
        "class_id",
        "is_first",
        *["n_links"] * count_links
    )


def find_jaccard_pairs(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = SIMILAR_PERCENT,
    orders: int = NUM_ORDERINGS,
) -> tuple[DataFrame, DataFrame]:
    """Return the ``(doc_id, other_id, similarity)`` links between distinct texts, and each row's ``representative``.

    A text's representative is the minimum id among its exact duplicates. Each link appears once, smaller id first.
    Groups of near-duplicates have quadratically many links; :func:`jaccard_classes` finds the same clusters without
    enumerating them. Nulls and duplicates are handled as in that function.
    """
    with _build_prefix_index(docs, width, percent, orders) as (
        doc_index,
        shingle_sets,
        bucket_members,
        pair_filter,
    ):
        links = find_all_links(bucket_members, shingle_sets, percent, pair_filter)
        representatives = stored(
            doc_index.groupBy("digest").agg(F.min("doc_id").alias("representative"))
        )
        membership = stored(
            salted_join(doc_index, representatives, ["digest"], ["doc_id"]).select(
                "doc_id", "representative"
            )
        )
    links_with_ids = links.join(representatives, "digest").join(
        representatives.toDF("other", "partner"), "other"
    )
    sorted_ids = sort_array(array("representative", "partner"))
    return (
        links_with_ids.select(
            sorted_ids[0].alias("doc_id"), sorted_ids[1].alias("other_id"), "similarity"
        ),
        membership,
    )


def jaccard_link_counts(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = SIMILAR_PERCENT,
    orders: int = NUM_ORDERINGS,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_links``, the number of other rows it links to, including exact duplicates.

    Each link is verified once and weighted by the texts' duplicate counts. Linked texts of equal size that differ only
    in shingles unique to each are treated as exact duplicates. Other large groups of near-duplicates are compared in
    blocks, which takes quadratic time but bounded memory and does not materialize their pairs.
    Nulls and duplicates are handled as in :func:`jaccard_classes`, so a text that is null or has no words has no links.
    """
    with _build_prefix_index(docs, width, percent, orders) as (
        doc_index,
        shingle_sets,
        bucket_members,
        pair_filter,
    ):
        link_counts = _compute_components_with_link_counts(
            doc_index, shingle_sets, bucket_members, percent, pair_filter
        )
        docs_with_counts = salted_join(
            doc_index, link_counts, ["digest"], ["doc_id"], "left"
        )
        result = stored(
            docs_with_counts.select("doc_id", zeroifnull("n_links").alias("n_links"))
        )
    release(link_counts)
    return result


def _compute_components_with_link_counts(
    doc_index: DataFrame,
    shingle_sets: DataFrame,
    bucket_members: DataFrame,
    percent: int,
    pair_filter: PairFilter,
) -> DataFrame:
    """Compute and materialize ``component`` and ``n_links`` for every ``digest`` whose text has words.

    Texts with the same set size and the same shared shingles overlap equally with every other text. If they also link
    to each other, they form a group and only one representative is joined, weighted by the group's total row count.
    """
    num_shared = size("shingles").cast("bigint")
    is_collapsible = (100 + percent) * num_shared >= 2 * percent * col("size")
    signature = unhex(sha2(to_json(struct("size", "shingles")), 256))
    group_key = when(is_collapsible, signature).otherwise(col("digest")).alias("kind")
    texts = stored(
        shingle_sets.filter(col("size") > 0)
        .select("digest", group_key)
        .join(doc_index.groupBy("digest").count(), "digest")
    )
    groups = stored(
        texts.groupBy("kind").agg(
            F.min("digest").alias("digest"), F.sum("count").alias("rows")
        )
    )
    representative_members = stored(bucket_members.join(groups, "digest", "left_semi"))
    links = compute_link_totals(
        representative_members,
        shingle_sets,
        groups.select("digest", "rows"),
        percent,
        pair_filter,
    )
    labels = connected_components(links.drop("partners"))

    totals = links.groupBy("digest").agg(F.sum("partners").alias("partners"))
    component = coalesce("component", "digest").alias("component")
    n_links = (col("rows") - 1 + zeroifnull("partners")).alias("n_links")
    group_stats = (
        groups.join(labels, "digest", "left")
        .join(totals, "digest", "left")
        .select("kind", component, n_links)
    )
    result = stored(
        salted_join(texts, group_stats, ["kind"], ["digest"]).select(
            "digest", "component", "n_links"
        )
    )
    release(texts, groups, representative_members, links, labels)
    return result


@contextmanager
def _build_prefix_index(
    docs: DataFrame, width: int, percent: int, orders: int
) -> Iterator[tuple[DataFrame, DataFrame, DataFrame, PairFilter]]:
    """Yield the document index, shingle sets, first-ordering prefix buckets and a filter for the other orderings.

    The intermediate tables are released when the ``with`` block completes.
    """
    validate_similarity_params(width, percent)
    texts = docs.select("doc_id", "text", text_digest().alias("digest"))
    doc_index = stored(
        texts.select("doc_id", "digest", octet_length("text").alias("bytes"))
    )
    shingle_sets = build_shingle_sets(texts, doc_index, width, percent)
    candidate_sets = shingle_sets.filter(size("shingles") > 0)

    # Positional filter: the position of the first shingle two texts share gives an upper bound on their overlap.
    prefix_shingles = candidate_sets.select(
        "*", posexplode(_prefix(col("shingles"), percent)).alias("place", "bucket")
    )
    bucket_members = stored(
        prefix_shingles.select(
            "bucket", "digest", "size", (size("shingles") - col("place")).alias("reach")
        )
    )
    extra_prefix_columns = [
        _prefix(_permute_shingles(seed), percent) for seed in range(1, orders)
    ]
    prefixes = stored(
        candidate_sets.select(
            "digest",
            array(*extra_prefix_columns).cast("array<array<bigint>>").alias("ours"),
        )
    )

    def filter_by_extra_prefixes(pairs: DataFrame) -> DataFrame:
        joined = pairs.join(prefixes, "digest").join(
            prefixes.toDF("other", "theirs"), "other"
        )
        overlaps = zip_with("ours", "theirs", arrays_overlap)
        return joined.filter(~array_contains(overlaps, False)).select(pairs.columns)

    yield doc_index, shingle_sets, bucket_members, filter_by_extra_prefixes
    release(doc_index, shingle_sets, bucket_members, prefixes)


def _permute_shingles(seed: int) -> Column:
    return sort_array(
        transform("shingles", lambda shingle: xxhash64(lit(seed), shingle))
    )


def _prefix(sorted_shingles: Column, percent: int) -> Column:
    """Return the shared shingles in a prefix. Those unique to the text are omitted but sort first in every ordering."""
    min_overlap = floor((percent * col("size") + 99) / 100)
    return F.slice(sorted_shingles, 1, (size("shingles") - min_overlap + 1).cast("int"))
