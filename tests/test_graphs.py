"""Compare page importance (PageRank), click depth and connected components with reference solutions."""

import random
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest

from clickloom.operators import graphs, identity
from clickloom.plans.behaviour import page_importance
from tests.support import at, make_events_df, frame, fetch_sql_rows, collect_tuples


def make_visits_from_transitions(spark, transitions):
    """Build an events DataFrame with one visit per page transition."""
    rows = [
        {"session_id": str(visit_id), "page_url": page, "ts": at(f"12:00:0{step}")}
        for visit_id, transition in enumerate(transitions)
        for step, page in enumerate(transition)
    ]
    return make_events_df(spark, rows)


def solve_expected_scores(transitions):
    page_index = {
        page: i
        for i, page in enumerate(
            {page for transition in transitions for page in transition}
        )
    }
    weights = np.zeros((len(page_index), len(page_index)))
    for source, target in transitions:
        weights[page_index[source], page_index[target]] += 1
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(page_index)) - 0.85 * transition_matrix.T,
        np.full(len(page_index), 0.15 / len(page_index)),
    )
    return dict(zip(page_index, scores, strict=True))


def test_page_importance_matches_exact_pagerank(spark, sample_dir):
    expected = solve_expected_scores(
        fetch_sql_rows(sample_dir, "SELECT from_page, to_page FROM page_moves")
    )
    assert dict(collect_tuples(page_importance(spark, sample_dir))) == pytest.approx(
        expected, abs=1e-7
    )


def test_page_importance_handles_hub_dangling_and_source_nodes(spark, salt_early):
    transitions = [("/", f"/{leaf}") for leaf in range(12)]
    transitions += [("/1", "/"), ("/2", "/"), ("/2", "/"), ("/2", ""), ("/ad", "/")]
    scores_df = graphs.page_importance(
        make_visits_from_transitions(spark, transitions), tolerance=1e-4
    )
    assert dict(collect_tuples(scores_df)) == pytest.approx(
        solve_expected_scores(transitions), abs=1e-4
    )


def test_click_depth_follows_only_outgoing_edges_on_long_chain(spark, salt_early):
    chain = ["/", *(f"/step-{i}" for i in range(1, 15))]
    leaves = [f"/leaf-{i}" for i in range(9)]
    transitions = [
        *pairwise(chain),
        (chain[-1], "/"),
        *(("/", leaf) for leaf in leaves),
        ("/ad", "/"),
        ("/alone", "/alone"),
    ]
    expected = {page: depth for depth, page in enumerate(chain)} | dict.fromkeys(
        leaves, 1
    )
    expected |= {"/ad": None, "/alone": None}
    assert (
        dict(
            collect_tuples(
                graphs.page_click_depth(
                    make_visits_from_transitions(spark, transitions)
                )
            )
        )
        == expected
    )


def test_click_depth_is_null_without_home_page(spark):
    assert dict(
        collect_tuples(
            graphs.page_click_depth(make_visits_from_transitions(spark, [("/a", "/b")]))
        )
    ) == {"/a": None, "/b": None}


def test_connected_components_handles_chain_hub_and_random_edges(spark, salt_early):
    rng = random.Random(5)
    edges = [
        *pairwise(range(40)),
        *((100, leaf) for leaf in range(101, 130)),
        (129, 130),
    ]
    edges += [tuple(rng.sample(range(200, 300), 2)) for _ in range(50)]
    edges = [(str(source), str(target)) for source, target in edges]

    expected = []
    for edge in map(set, edges):
        expected = [
            *(group for group in expected if not group & edge),
            edge.union(*(g for g in expected if g & edge)),
        ]

    actual = defaultdict(list)
    components_df = identity.connected_components(
        frame(spark, [*edges, ("x", "x")], "node string, target string")
    )
    for node, component in collect_tuples(components_df):
        actual[component].append(node)
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))
