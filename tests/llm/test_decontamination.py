"""Test the multi-pattern search against a brute-force n-gram lookup."""

import hashlib
import re
from collections import defaultdict

import pytest

from clickloom.llm import jobs
from clickloom.llm.decontamination import find_benchmark_passages
from clickloom.llm.tables import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    lowered,
    generate_text,
    with_conflicting_columns,
)
from tests.support import frame, collect_tuples

RESULT_COLUMNS = ["doc_id", "n_words", "hit_words", "item_ids", "contaminated"]


def _split_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text)))


def _brute_force_matches(rows, items, window=10):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = _split_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index[words[start : start + window]].add(
                "" if item_id is None else str(item_id)
            )
    lengths = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = _split_words(text)
        hits = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    hits.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(words), sorted(hits), sorted(matched_ids), bool(hits)


def _run_decontamination(spark, rows, items, **options):
    docs = with_conflicting_columns(corpus(spark, rows))
    benchmark = frame(spark, items, "item_id bigint, text string")
    return collect_tuples(
        find_benchmark_passages(docs, benchmark, **options).select(RESULT_COLUMNS)
    )


def test_matches_whole_words_ignoring_case_and_punctuation(spark):
    items = [(10, "the quick brown fox jumps"), (9, "Brown, fox; JUMPS!"), (1, "dog")]
    rows = [(0, "A QUICK-brown fox jumps over"), (1, "hotdog quick brown"), (2, "fox")]
    assert _run_decontamination(spark, rows, items, window=3) == [
        (0, 6, [1, 2, 3, 4], ["10", "9"], True),
        (1, 3, [], [], False),
        (2, 1, [], [], False),
    ]


@pytest.mark.parametrize("pass_bytes", [1 << 20, 4_000])
def test_dense_overlaps_and_edge_cases_match_brute_force(spark, pass_bytes):
    items = [(i % 25, generate_text(i, 4 + i % 14, vocabulary=3)) for i in range(30)]
    items += [*enumerate(EDGE_CASE_TEXTS, 100), (None, generate_text(99, 12)), items[0]]
    rows = [
        *enumerate(
            [
                *(generate_text(-n, 5 * n, vocabulary=3) for n in range(80)),
                *EDGE_CASE_TEXTS,
            ]
        ),
        (None, generate_text(99, 30)),
    ]
    rows += [rows[20], (5, f"{generate_text(7, 150_000)} {generate_text(99, 11)}")]
    result = _run_decontamination(spark, rows, items, pass_bytes=pass_bytes)
    expected = _brute_force_matches(rows, items)
    assert sorted(result, key=repr) == sorted(expected, key=repr)


def test_empty_tables(spark):
    assert _run_decontamination(spark, [], [(1, "a b")]) == []
    assert _run_decontamination(spark, ["a b"], []) == [(0, 2, [], [], False)]
    assert _run_decontamination(spark, [None], [(1, "a b")]) == [(0, 0, [], [], False)]


def test_job_matches_brute_force_on_sample_corpus(spark, sample_dir, sample_docs):
    rows = [(doc_id, doc["text"]) for doc_id, doc in sample_docs.items()]
    expected = [
        (
            doc_id,
            num_words,
            len(hits),
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, num_words, hits, item_ids, contaminated in _brute_force_matches(
            rows, collect_tuples(read_table(spark, sample_dir, "benchmark"))
        )
    ]
    assert any(row[-1] for row in expected)
    assert sorted(collect_tuples(jobs.decontamination(spark, sample_dir))) == sorted(
        expected
    )
