"""Test language identification: compare the lattice with exhaustive segmentation and check held-out accuracy."""

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from clickloom.llm import jobs
from clickloom.llm.language import (
    Lattice,
    Vocabulary,
    identify_language,
    train_language_model,
)
from clickloom.llm.tables import resolve_vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    make_texts,
    with_conflicting_columns,
)
from tests.support import collect_dicts, frame, collect_tuples

TRAINING_EXAMPLES = [
    ("en", "the weather is nice and the children are playing in the garden"),
    ("de", "das Wetter ist schön und die Kinder spielen im Garten"),
    ("ja", "天気が良くて、子供たちは庭で遊んでいます"),
    ("en", None),
    ("xx", "123"),
    (None, "nobody said what this is"),
]


def _enumerate_segmentations(word, pieces):
    if not word:
        yield []
    for end in range(1, len(word) + 1):
        if word[:end] in pieces:
            yield from (
                [pieces.index(word[:end]), *rest]
                for rest in _enumerate_segmentations(word[end:], pieces)
            )


def _train_model(spark, examples):
    docs = frame(spark, examples, "lang string, text string")
    return train_language_model(docs, resolve_vocabulary_path(jobs.PIECE_VOCABULARY))


def test_lattice_marginalizes_over_all_segmentations():
    vocabulary = Vocabulary([b"ab", b"ba", b"aba", b" a", b"bab", "é".encode()])
    words = [" ababa", "b", "abé", "baab"]
    log_probs = np.log(
        np.random.default_rng(0).dirichlet(np.ones(len(vocabulary.pieces)))
    )
    lattice = Lattice(make_texts(words), vocabulary)
    expected_counts = np.zeros(len(log_probs))
    for word, log_likelihood in zip(
        words, lattice.log_likelihoods(log_probs[lattice.piece]), strict=True
    ):
        paths = list(_enumerate_segmentations(word.encode(), vocabulary.pieces))
        assert log_likelihood == pytest.approx(
            np.logaddexp.reduce([log_probs[path].sum() for path in paths])
        )
        for path in paths:
            np.add.at(
                expected_counts, path, np.exp(log_probs[path].sum() - log_likelihood)
            )
    assert np.bincount(
        lattice.piece, lattice.edge_posteriors(log_probs[lattice.piece]), len(log_probs)
    ) == pytest.approx(expected_counts)


def test_handles_edge_case_rows(spark):
    model = _train_model(spark, TRAINING_EXAMPLES)
    assert model.languages == ["de", "en", "ja"]
    assert np.exp(model.log_probabilities).sum(axis=0) == pytest.approx(1, abs=1e-3)
    german_with_english_prefix = (
        "the children " * 2_000 + "die Kinder spielen " * 100_000
    )
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "́", "THE GARDEN!!", german_with_english_prefix]),
        (None, "子供"),
        (None, "子供"),
    ]
    result = collect_dicts(
        identify_language(with_conflicting_columns(corpus(spark, rows)), model)
    )
    assert [row["doc_id"] for row in result if row["lang_pred"] == "und"] == [
        0,
        1,
        2,
        4,
        10,
    ]
    assert [row["lang_pred"] for row in result[-4:]] == ["en", "de", "ja", "ja"]
    assert all(
        row["score"] == 0 if row["lang_pred"] == "und" else 1 / 3 <= row["score"] <= 1
        for row in result
    )
    assert collect_tuples(identify_language(corpus(spark, [None]), model)) == [
        (0, None, "und", 0)
    ]
    assert collect_tuples(identify_language(corpus(spark, []), model)) == []


def test_breaks_ties_alphabetically(spark):
    model = _train_model(spark, [("b", "same words"), ("a", "same words")])
    assert collect_tuples(identify_language(corpus(spark, ["words"]), model)) == [
        (0, "words", "a", pytest.approx(0.5))
    ]


def test_predicts_undetermined_without_training_data(spark):
    docs = corpus(spark, ["words"]).withColumn("lang", lit("en"))
    assert collect_tuples(identify_language(docs, _train_model(spark, []))) == [
        (0, "words", "en", "und", 0)
    ]


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir, sample_docs):
    result = collect_dicts(jobs.language_id(spark, sample_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in result
    )
    correct_counts = Counter(
        row["lang_pred"] == sample_docs[row["doc_id"]]["lang"]
        for row in result
        if row["held_out"]
    )
    assert len(result) == len(sample_docs)
    assert correct_counts[True] >= 0.98 * correct_counts.total()
