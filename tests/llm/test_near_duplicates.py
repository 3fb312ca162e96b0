"""Test the Jaccard and MinHash similarity joins against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from clickloom.llm import blocks, components, crowds, jobs, similarity
from clickloom.llm.jaccard import (
    jaccard_classes,
    jaccard_link_counts,
    find_jaccard_pairs,
)
from clickloom.llm.minhash import signature_similarity, minhash_classes, with_signatures
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    brute_force_clusters,
    corpus,
    edited,
    families,
    generate_text,
    get_shingles,
    with_conflicting_columns,
)
from tests.support import collect_dicts, frame, collect_tuples


def _expected_clusters(rows, width, threshold_pct):
    return Counter(
        zip(
            (doc_id for doc_id, _ in rows),
            brute_force_clusters(rows, width, threshold_pct),
            strict=True,
        )
    )


def _expected_clusters_with_links(rows, width, threshold_pct):
    link_counts = Counter()
    for (i, a), (j, b) in combinations(
        enumerate(get_shingles(text, width) for _, text in rows), 2
    ):
        if 100 * len(a & b) >= threshold_pct * len(a | b) > 0:
            link_counts.update((i, j))
    cluster_ids = brute_force_clusters(rows, width, threshold_pct)
    return Counter(
        (rows[i][0], cluster_id, link_counts[i])
        for i, cluster_id in enumerate(cluster_ids)
    )


def _generate_near_duplicates(seed, num_docs, max_edits):
    """Generate near-duplicates whose edits recur across documents, so that few have unique shingles."""
    rng = random.Random(seed)
    words = generate_text(seed, 200).split()
    edit_positions = (
        rng.sample(range(5, 200, 5), rng.randint(1, max_edits)) for _ in range(num_docs)
    )
    return [
        " ".join("edited" if i in positions else word for i, word in enumerate(words))
        for positions in edit_positions
    ]


@pytest.fixture
def small_groups(monkeypatch, salt_early):
    """Lower the size limits so that small inputs exercise many blocks, tiles and pivot changes."""
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(similarity, "TILE_MEMBERS", 3)


@pytest.mark.parametrize(("width", "percent", "orders"), [(4, 85, 3), (2, 60, 1)])
def test_jaccard_join_finds_all_clusters(spark, small_groups, width, percent, orders):
    rows = families()
    result = jaccard_classes(
        with_conflicting_columns(corpus(spark, rows)), width, percent, orders
    ).toArrow()
    assert Counter(
        collect_tuples(result.select(["doc_id", "class_id"]))
    ) == _expected_clusters(rows, width, percent)
    shingle_counts = Counter(
        (doc_id, len(get_shingles(text, width))) for doc_id, text in rows
    )
    assert (
        Counter(collect_tuples(result.select(["doc_id", "n_shingles"])))
        == shingle_counts
    )


def test_jaccard_join_finds_all_similar_pairs_of_distinct_texts(spark, small_groups):
    rows = sorted(row for row in families() if row[0] is not None)
    canonical_ids = {text or "": doc_id for doc_id, text in reversed(rows)}
    shingle_sets = sorted(
        (doc_id, get_shingles(text, 5)) for text, doc_id in canonical_ids.items()
    )
    pair_stats = (
        (left_id, right_id, len(a & b), len(a | b))
        for (left_id, a), (right_id, b) in combinations(shingle_sets, 2)
    )
    expected = [
        (left_id, right_id, overlap / union_size)
        for left_id, right_id, overlap, union_size in pair_stats
        if 100 * overlap >= 80 * union_size > 0
    ]
    pairs, membership = find_jaccard_pairs(corpus(spark, rows))
    assert sorted(collect_tuples(pairs)) == sorted(expected)
    assert sorted(collect_tuples(membership)) == sorted(
        (doc_id, canonical_ids[text or ""]) for doc_id, text in rows
    )


def test_jaccard_join_counts_links_per_row(spark, small_groups):
    rows, link_counts = families(), Counter()
    for (i, a), (j, b) in combinations(
        enumerate(get_shingles(text, 5) for _, text in rows), 2
    ):
        if 100 * len(a & b) >= 80 * len(a | b) > 0:
            link_counts.update((i, j))
    result = jaccard_link_counts(with_conflicting_columns(corpus(spark, rows)))
    assert Counter(collect_tuples(result)) == Counter(
        (doc_id, link_counts[i]) for i, (doc_id, _) in enumerate(rows)
    )


def test_clusters_include_link_counts(spark, small_groups):
    near_duplicates = [f"{generate_text(6, 40)} own{i}" for i in range(9)]
    star_cluster = [
        generate_text(7, 13),
        *(f"{generate_text(7, 13)} own{i}" for i in range(4)),
    ]
    rows = [
        *families(),
        *enumerate([*near_duplicates, near_duplicates[0], *star_cluster], 1_000),
    ]
    link_counts = Counter()
    for (i, a), (j, b) in combinations(
        enumerate(get_shingles(text, 4) for _, text in rows), 2
    ):
        if 100 * len(a & b) >= 85 * len(a | b) > 0:
            link_counts.update((i, j))
    expected = Counter(
        (rows[i][0], cluster_id, link_counts[i])
        for i, cluster_id in enumerate(brute_force_clusters(rows, 4, 85))
    )
    result = jaccard_classes(corpus(spark, rows), 4, 85, count_links=True)
    assert (
        Counter(collect_tuples(result.select("doc_id", "class_id", "n_links")))
        == expected
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = generate_text(0, 21, vocabulary=10**9).split()
    long_text = generate_text(1, 60_000)
    texts = [
        " ".join(words[:20]),
        " ".join(words[:17]),
        " ".join(words[4:]),
        long_text,
        edited(long_text, 50, 0),
    ]
    texts.append(f"{long_text[:300_000]} {generate_text(2, 20_000)}")
    result = jaccard_classes(corpus(spark, texts[:3]), width=1, percent=85).union(
        jaccard_classes(corpus(spark, list(enumerate(texts))[3:]))
    )
    assert sorted(collect_tuples(result.select("doc_id", "class_id"))) == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
        (4, 3),
        (5, 5),
    ]


def test_dense_cluster_verifies_linear_number_of_pairs(spark, monkeypatch):
    pair_counts = []
    original_verify = similarity._verified

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(similarity, "_verified", verify_spy)
    base = generate_text(0, 200)
    result = jaccard_classes(
        corpus(spark, [edited(base, 1, seed) for seed in range(600)])
    )
    assert collect_tuples(result.select("class_id").distinct()) == [(0,)]
    assert sum(pair_counts) < 30 * 600


def test_counts_dense_cluster_links_without_materializing_pairs(spark, monkeypatch):
    pair_counts = []
    original_remaining_pairs = similarity._remaining_pairs

    def remaining_pairs_spy(*args):
        pairs = original_remaining_pairs(*args)
        pair_counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(similarity, "_remaining_pairs", remaining_pairs_spy)
    rows = list(enumerate(_generate_near_duplicates(0, 400, 3)))
    result = jaccard_classes(corpus(spark, rows), 4, 85, count_links=True)
    assert Counter(
        collect_tuples(result.select("doc_id", "class_id", "n_links"))
    ) == _expected_clusters_with_links(rows, 4, 85)
    assert sum(pair_counts) < len(rows)


def test_links_within_between_and_outside_blocks_are_counted_once(
    spark, small_groups, monkeypatch
):
    monkeypatch.setattr(crowds, "BLOCK_TEXTS", 16)
    texts = [
        *_generate_near_duplicates(1, 130, 3),
        *_generate_near_duplicates(1, 50, 12),
        *_generate_near_duplicates(2, 110, 3),
        *_generate_near_duplicates(3, 12, 2),
    ]
    rows = [*families(), *enumerate([*texts, *texts[::7]], 1_000)]
    result = jaccard_classes(corpus(spark, rows), 4, 85, count_links=True)
    assert Counter(
        collect_tuples(result.select("doc_id", "class_id", "n_links"))
    ) == _expected_clusters_with_links(rows, 4, 85)


def test_minhash_join_finds_all_clusters(spark, small_groups):
    rows = families()
    result = minhash_classes(with_conflicting_columns(corpus(spark, rows)))
    assert Counter(
        collect_tuples(result.select("doc_id", "class_id"))
    ) == _expected_clusters(rows, 5, 80)


@pytest.mark.parametrize(
    "join", [jaccard_classes, jaccard_link_counts, minhash_classes]
)
def test_empty_corpus(spark, join):
    assert collect_tuples(join(corpus(spark, []))) == []


def test_signatures_estimate_jaccard_similarity(spark):
    base = generate_text(0, 50_000)
    pairs = [
        (base, edited(base, num_edits, num_edits))
        for num_edits in (0, 300, 1_000, 3_000, 10_000, 40_000)
    ]
    pairs += [(text, text) for text in EDGE_CASE_TEXTS] + [
        (None, " "),
        ("a b", "A\nB"),
        ("a b", "b a"),
        ("a", ""),
    ]
    signatures = with_signatures(
        frame(spark, pairs, "one string, other string"),
        {"one": "ours", "other": "theirs"},
    )
    for row in collect_dicts(
        signatures.withColumn("estimate", signature_similarity("ours", "theirs"))
    ):
        left = get_shingles(row["one"], 5)
        right = get_shingles(row["other"], 5)
        assert (row["ours"] == row["theirs"]) == (left == right)
        exact = 1 if left == right else len(left & right) / len(left | right)
        assert row["estimate"] == pytest.approx(exact, abs=0.12)


def test_connected_components_of_chain_and_star_graphs_across_shards(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "LINKS_PER_SHARD", 40)
    rng = random.Random(0)
    chain, star = ([rng.randbytes(16) for _ in range(size)] for size in (150, 80))
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((leaf, star[0]) for leaf in star[1:]),
    ]
    labels = components.connected_components(
        frame(spark, edges, "digest binary, other binary")
    )
    assert sorted(collect_tuples(labels)) == sorted(
        (node, min(component)) for component in (chain, star) for node in component
    )


def test_job_matches_brute_force_on_sample_corpus(spark, sample_dir, sample_docs):
    rows = [(doc_id, doc["text"]) for doc_id, doc in sample_docs.items()]
    result = jobs.jaccard_components(spark, sample_dir)
    assert Counter(
        collect_tuples(result.select("doc_id", "component_id"))
    ) == _expected_clusters(rows, 4, 85)
