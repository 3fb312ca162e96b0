"""Tests for the quality classifier: gradients, low-quality passage detection and held-out accuracy."""

from collections import Counter

import numpy as np
import pytest

from clickloom.llm import attention, jobs
from clickloom.llm.quality import (
    PASSAGE_WORDS,
    extract_passage_features,
    score_quality,
    train_quality_model,
)
from clickloom.llm.tables import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    make_texts,
    with_conflicting_columns,
)
from tests.support import collect_dicts, frame, collect_tuples


def _make_document(number):
    """Build a document of twelve passages, one of which is synthetic spam if ``number`` is odd."""
    passages = [
        generate_text(100 * number + index, PASSAGE_WORDS) for index in range(12)
    ]
    if number % 2:
        passages[number % 12] = passages[number % 12].upper().replace(" ", "!!! ")
    return "\n".join(passages)


def _make_labels_df(spark, rows):
    return frame(spark, rows, "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(120)] + [
        (None, 1),
        (3, None),
        (4, 1),
        (999, 0),
    ]
    docs = [
        *enumerate(map(_make_document, range(120))),
        (0, _make_document(0)),
        (None, "no id"),
    ]
    return train_quality_model(
        corpus(spark, docs), _make_labels_df(spark, labels), max_passages=1_000
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 1, 4, 6])
    labels = np.array([1, 0, 0.5])
    instances = rng.normal(size=(6, 5))
    weights = {
        name: rng.normal(size=value.shape) / 2
        for name, value in attention.init_weights(5, rng).items()
    }

    def compute_loss(name, delta):
        probability = attention.forward(
            {**weights, name: weights[name] + delta}, instances, offsets
        ).probability
        return -np.mean(
            labels * np.log(probability) + (1 - labels) * np.log(1 - probability)
        )

    for name, gradient in attention.compute_gradients(
        weights, instances, offsets, labels
    ).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        assert (gradient * step).sum() == pytest.approx(
            (compute_loss(name, step) - compute_loss(name, -step)) / 2, rel=1e-4
        )


def test_attention_identifies_spam_passage_in_unseen_documents(spark, model):
    result = collect_dicts(
        score_quality(
            corpus(
                spark, [(doc_id, _make_document(doc_id)) for doc_id in range(500, 560)]
            ),
            model,
        )
    )
    assert all((row["score"] < 0.5) == row["doc_id"] % 2 for row in result)
    assert all(
        row["key_passage"] == row["doc_id"] % 12 for row in result if row["doc_id"] % 2
    )


def test_features_are_independent_of_other_texts_in_batch():
    texts = [*EDGE_CASE_TEXTS, _make_document(1), None]
    unbatched_features = np.vstack(
        [extract_passage_features(make_texts([text]))[0] for text in texts]
    )
    assert extract_passage_features(make_texts(texts))[0] == pytest.approx(
        unbatched_features
    )


def test_handles_edge_case_rows(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, f"{generate_text(0, 1_000 * PASSAGE_WORDS)} {_make_document(11)}")]
        * 2,
    ]
    result = collect_dicts(
        score_quality(with_conflicting_columns(corpus(spark, rows)), model)
    )
    assert all(0 <= row["score"] <= 1 for row in result)
    assert result[0]["score"] == result[1]["score"]
    assert [row["key_passage"] for row in result[-2:]] == [1_011, 1_011]
    assert collect_tuples(score_quality(corpus(spark, []), model)) == []


def test_score_is_one_half_without_labels(spark):
    docs_df = corpus(spark, ["some words"])
    assert (
        collect_dicts(
            score_quality(
                docs_df, train_quality_model(docs_df, _make_labels_df(spark, []))
            )
        )[0]["score"]
        == 0.5
    )


def test_held_out_accuracy_on_sample_corpus(spark, large_dir):
    labels = dict(
        collect_tuples(
            read_table(spark, large_dir, "labels").select("doc_id", "quality")
        )
    )
    held_out = [
        row
        for row in collect_dicts(jobs.quality_scores(spark, large_dir))
        if row["held_out"]
    ]
    confusion_matrix = Counter(
        (labels[row["doc_id"]], row["predicted"])
        for row in held_out
        if row["doc_id"] in labels
    )
    assert confusion_matrix[1, 1] >= 0.98 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 0] >= 0.9 * (
        confusion_matrix[0, 0] + confusion_matrix[0, 1]
    )
