"""Tests for language model scores against reference implementations of the textbook definitions."""

import math
import random
import zlib
from collections import Counter
from fractions import Fraction
from statistics import mean

import pytest
from pyspark.sql.functions import col, lit

from clickloom.llm import blocks, jobs
from clickloom.llm.scoring import score_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    lowered,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import collect_dicts, collect_tuples


def _get_bit_contexts(text, depth):
    """Yield ``(prefix, context, bit)`` for each bit of the text and its end marker.

    The prefix holds the earlier bits of the same byte. The context holds the preceding bytes, most recent first.
    """
    symbols = [255] * depth + [*lowered(text).encode(), 255]
    for index in range(depth, len(symbols)):
        bits = f"{symbols[index]:08b}"
        yield from (
            (bits[:n], symbols[index - depth : index][::-1], bits[n]) for n in range(8)
        )


def _context_tree_probability(events, depth):
    """Recursively compute the context tree weighting (CTW) probability of ``(context, bit)`` events."""
    kt_estimate, bit_counts = Fraction(1), Counter()
    for _, bit in events:
        kt_estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * bit_counts.total() + 2)
        bit_counts[bit] += 1
    if not depth:
        return kt_estimate
    children = (
        [(c[1:], bit) for c, bit in events if c[0] == symbol]
        for symbol in {c[0] for c, _ in events}
    )
    return (
        kt_estimate
        + math.prod(_context_tree_probability(child, depth - 1) for child in children)
    ) / 2


def _log10_probability(text, train_texts, depth):
    train_events = [
        event
        for train_text in train_texts
        for event in _get_bit_contexts(train_text, depth)
    ]
    total = 0
    for prefix, context, bit in _get_bit_contexts(text, depth):
        events = [(c, b) for p, c, b in train_events if p == prefix]
        total += math.log10(
            _context_tree_probability([*events, (context, bit)], depth)
            / _context_tree_probability(events, depth)
        )
    return total


def _expected_baseline_scores(texts, train_texts):
    counts = Counter(token for text in train_texts for token in [*words_of(text), None])
    for text in texts:
        tokens = [*words_of(text), None]
        score = sum(math.log10(counts[token] + 1) for token in tokens)
        score -= len(tokens) * math.log10(counts.total() + len(counts) + 1)
        yield len(tokens), sum(
            token in counts for token in tokens
        ), counts.total(), pytest.approx(score, rel=1e-9)


def _get_baseline_values(row):
    return row["n_tokens"], row["n_known"], row["train_tokens"], row["base_score"]


@pytest.mark.parametrize("depth", [2, 4, 6])
def test_score_matches_ctw_conditional_probability(spark, depth):
    train_texts = ["abra cadabra", "Abracé", "Abracé", ""]
    held_out_texts = ["cadabra abra", "zébra", None]
    result = collect_dicts(
        score_documents(
            corpus(spark, train_texts + held_out_texts), col("doc_id") < 4, depth
        ).orderBy("doc_id")
    )
    for row, text in zip(result, train_texts + held_out_texts, strict=True):
        assert row["score"] == pytest.approx(
            _log10_probability(text, train_texts, depth), rel=1e-6
        )
        assert row["bits_per_byte"] * (len((text or "").encode()) + 1) == pytest.approx(
            -row["score"] * math.log2(10)
        )


def test_handles_edge_case_rows_across_multiple_blocks(spark, monkeypatch, salt_early):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 400_000)
    noise = "".join(random.Random(0).choices("abcdefghijklmnopqrstuvwxyz ", k=500))
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 350_000), *["copy of a text"] * 20]
    rows = [*enumerate(texts), (3, "x"), (-1, generate_text(1, 99)), (-2, noise)]
    rows.append((None, "never learned from"))
    result = collect_dicts(
        score_documents(
            with_conflicting_columns(corpus(spark, rows)), col("doc_id") >= 0
        )
    )
    rows_by_id = {row["doc_id"]: row for row in result}
    expected = _expected_baseline_scores(
        [text for _, text in rows], [text for _, text in rows[:-3]]
    )
    assert len(result) == len(rows)
    assert [_get_baseline_values(rows_by_id[doc_id]) for doc_id, _ in rows] == list(
        expected
    )
    assert rows_by_id[-1]["bits_per_byte"] < 2 < 6 < rows_by_id[-2]["bits_per_byte"]


def test_handles_empty_training_set_and_empty_corpus(spark):
    (row,) = collect_dicts(score_documents(corpus(spark, ["a b"]), lit(False)))
    assert (_get_baseline_values(row), row["bits_per_byte"]) == (
        (3, 0, 0, 0),
        pytest.approx(8),
    )
    assert collect_tuples(score_documents(corpus(spark, []), lit(True))) == []


def test_lm_scores_job_on_sample_corpus(spark, sample_dir, sample_docs):
    texts = {doc_id: sample_docs[doc_id]["text"] for doc_id in sorted(sample_docs)}
    held_out = [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts]
    train_texts = [
        text
        for text, is_held_out in zip(texts.values(), held_out, strict=True)
        if not is_held_out
    ]
    result = collect_dicts(jobs.lm_scores(spark, sample_dir).orderBy("doc_id"))
    assert [row["held_out"] for row in result] == held_out
    assert list(map(_get_baseline_values, result)) == list(
        _expected_baseline_scores(texts.values(), train_texts)
    )
    assert mean(row["bits_per_byte"] for row in result if row["held_out"]) < 2.8
