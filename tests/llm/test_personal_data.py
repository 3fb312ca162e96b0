"""Tests for PII detection: regex patterns, CRF inference against brute force, and held-out span accuracy.

All addresses, numbers and keys in this module are synthetic.
"""

import random
import re
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm.crf import Chains
from clickloom.llm.personal_data import (
    SPANS_SCHEMA,
    find_personal_data,
    pattern_spans,
    train_tagger,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_dicts

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
}
PII_TEMPLATES = [
    ("phone", "", "(###) ###-####"),
    ("id_number", "", "###-##-####"),
    ("pin", "PIN ", "####"),
    (None, "in ", "####"),
    (None, "", "## ###"),
]


def _generate_example(seed):
    rng = random.Random(seed)
    pii_type, cue, template = rng.choice(PII_TEMPLATES)
    prefix, value = f"é {generate_text(seed, rng.randint(0, 6))} {cue}", re.sub(
        "#", lambda _: str(rng.randrange(10)), template
    )
    spans = [(pii_type, len(prefix), len(prefix) + len(value))] if pii_type else []
    return f"{prefix}{value}. {generate_text(-seed, rng.randint(0, 6))}", spans


def _train_model(spark, examples):
    return train_tagger(
        spark.createDataFrame(examples, f"text string, spans {SPANS_SCHEMA}")
    )


def _detect_spans(spark, rows, tagger, column="spans"):
    result = collect_dicts(
        find_personal_data(with_conflicting_columns(corpus(spark, rows)), tagger)
    )
    return [[tuple(span.values()) for span in row[column]] for row in result]


@pytest.fixture(scope="module")
def tagger(spark):
    edge_cases = [
        (None, None),
        ("", []),
        ("plain", None),
        ("plain words", [None, ("pin", None, 3)]),
    ]
    return _train_model(spark, [*map(_generate_example, range(800)), *edge_cases])


def test_viterbi_and_expectations_match_brute_force():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 1, 5, 7, 11])
    scores = rng.normal(size=(3, 11))
    transitions = rng.normal(size=(3, 3))
    chains = Chains(offsets)
    best_states = []
    marginals = np.zeros((3, 11))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(offsets):
        tokens = np.arange(start, end)
        paths = np.array(list(product(range(3), repeat=end - start)))
        weights = np.exp(
            scores[paths, tokens].sum(axis=1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        best_states.extend(paths[weights.argmax()])
        for path, probability in zip(paths, weights / weights.sum(), strict=True):
            marginals[path, tokens] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual_marginals, actual_transition_counts = chains.expectations(
        scores[:, chains.order], transitions
    )
    assert actual_marginals == pytest.approx(marginals[:, chains.order])
    assert actual_transition_counts == pytest.approx(transition_counts)
    assert (
        chains.best_states(scores[:, chains.order], transitions).tolist()
        == np.array(best_states)[chains.order].tolist()
    )


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(["a", "@", ".", "_", "-", " ", "1", "25", "1.", "a@b.c"]),
        max_size=25,
    ).map("".join)
)
def test_optimized_patterns_match_reference_patterns(text):
    matches = [
        (pii_type, match)
        for pii_type, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    expected = [
        (pii_type, *m.span())
        for pii_type, m in matches
        if pii_type == "email" or max(map(int, m[0].split("."))) <= 255
    ]
    assert [
        span for span in pattern_spans(text) if span[0] in REFERENCE_PATTERNS
    ] == expected


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        ("é 4111 1111-1111 1111.", [("card", 2, 21)]),
        ("4111 1111 1111 1112", []),
        ("0 0 0 0 4111 1111 1111 1111", []),
        ("256.1.1.1.1 0001.2.3.255", [("ip", 12, 24)]),
        ("+1 (555) 010-9999) +12 345", [("phone", 0, 17)]),
        ("+4222222222222", [("card", 1, 14), ("phone", 0, 14)]),
        pytest.param(
            "9" * 300_000 + ".1.1.1 " + "a" * 300_000 + " @", [], id="long runs"
        ),
    ],
)
def test_drops_matches_that_fail_validation(text, spans):
    assert pattern_spans(text) == spans


def test_detects_held_out_spans_by_shape_and_context(spark, tagger):
    texts, spans = zip(*map(_generate_example, range(1_000, 1_200)), strict=True)
    assert (
        sum(
            actual == expected
            for actual, expected in zip(
                _detect_spans(spark, texts, tagger), spans, strict=True
            )
        )
        >= 198
    )


def test_preserves_pattern_spans_and_adds_tagger_spans(spark, tagger):
    text = "ba 123-45-6789 or (555) 010-1234 or\n+1 (555) 010-9999 or x@example.com"
    assert _detect_spans(spark, [text], tagger, "pattern_spans") == [
        [("email", 57, 70), ("phone", 36, 53)]
    ]
    (spans,) = _detect_spans(spark, [text], tagger)
    assert spans == [
        ("email", 57, 70),
        ("phone", 18, 32),
        ("phone", 36, 53),
        ("id_number", 3, 14),
    ]


def test_handles_edge_case_rows(spark, tagger):
    long_text = generate_text(0, 40_000)
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, f"{long_text} 123-45-6789")] * 2]
    long_text_spans = [("id_number", len(long_text) + 1, len(long_text) + 12)]
    assert (
        _detect_spans(spark, rows, tagger)
        == [[]] * len(EDGE_CASE_TEXTS) + [long_text_spans] * 2
    )
    assert _detect_spans(spark, [None], tagger) == [[]]
    assert _detect_spans(spark, [], tagger) == []


def test_only_patterns_match_without_training_examples(spark):
    assert _detect_spans(
        spark, ["x@example.com 123-45-6789"], _train_model(spark, [])
    ) == [[("email", 0, 13)]]
