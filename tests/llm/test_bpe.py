"""Test that chunked BPE encoding exactly matches tokenizing the full text."""

import hashlib
import json
import random
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickloom.llm import bpe, jobs
from clickloom.llm.tokenizer import BatchTokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    make_texts,
    with_conflicting_columns,
)
from tests.support import collect_dicts, collect_tuples

FRAGMENTS = [
    *"ab  \n\t'.!1é漢",
    "é",
    " ",
    "'s",
    "'re",
    "the",
    "ing",
    "tion",
    "   ",
    "<|endoftext|>",
    "Σ",
    "İ",
]


def _random_text(seed, length=300):
    return "".join(random.Random(seed).choices(FRAGMENTS, k=length))


def _reference_encode(path, texts):
    return [
        e.ids
        for e in Tokenizer.from_file(path).encode_batch(
            [t or "" for t in texts], add_special_tokens=False
        )
    ]


@pytest.fixture(scope="module")
def unsplit_tokenizer(byte_tokenizer, tmp_path_factory):
    """Write a byte-level tokenizer with regex splitting disabled, so that tokens can span any chunk boundary."""
    config = json.loads(Path(byte_tokenizer).read_text())
    config["pre_tokenizer"]["use_regex"] = False
    path = tmp_path_factory.mktemp("tokenizer") / "unsplit.json"
    path.write_text(json.dumps(config))
    return str(path)


@pytest.mark.parametrize(
    "kind", ["word_tokenizer", "byte_tokenizer", "unsplit_tokenizer"]
)
@pytest.mark.parametrize("chunk_bytes", [8, 40])
def test_chunked_encoding_matches_full_text_encoding(request, kind, chunk_bytes):
    path = request.getfixturevalue(kind)
    values = [*EDGE_CASE_TEXTS, *map(_random_text, range(300))]
    texts = make_texts(values)
    boundaries = bpe.find_chunk_boundaries(texts, chunk_bytes)
    assert len(boundaries) > 1_000
    assert bpe.encode_by_chunks(
        texts, boundaries, BatchTokenizer(path)
    ).to_pylist() == _reference_encode(path, values)


def test_chunk_boundaries_are_shift_invariant():
    passage = generate_text(0, 600)
    boundaries = [
        bpe.find_chunk_boundaries(make_texts([prefix + passage]), 64) - len(prefix)
        for prefix in ("", generate_text(1, 33))
    ]
    assert (
        [offset for offset in boundaries[0] if offset > 40]
        == [offset for offset in boundaries[1] if offset > 40]
        != []
    )


def test_finds_repeated_chunks_within_byte_budget(spark):
    passage = generate_text(0, 600)
    docs = corpus(
        spark, [f"{generate_text(seed, 40)} {passage}" for seed in range(1, 6)]
    )
    chunks = [chunk for (chunk,) in collect_tuples(bpe.find_frequent_chunks(docs, 64))]
    assert all(chunk in passage for chunk in chunks)
    assert sum(map(len, chunks)) > 0.8 * len(passage)
    assert (
        0
        < sum(
            len(chunk)
            for (chunk,) in collect_tuples(
                bpe.find_frequent_chunks(docs, 64, shared_bytes=700)
            )
        )
        <= 700
    )


@pytest.mark.parametrize("kind", ["word_tokenizer", "byte_tokenizer"])
def test_edge_case_round_trip_matches_reference_tokenizer(request, spark, kind):
    path = request.getfixturevalue(kind)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 200_000)]),
        (None, generate_text(1, 500)),
        (3, generate_text(1, 500)),
        (3, generate_text(1, 500)),
    ]
    result = collect_dicts(
        bpe.decode(
            bpe.encode(with_conflicting_columns(corpus(spark, rows)), path), path
        )
    )
    ids = _reference_encode(path, [text for _, text in rows])
    assert [(row["doc_id"], row["n_tokens"], row["ids"]) for row in result] == [
        (doc_id, len(token_ids), token_ids)
        for (doc_id, _), token_ids in zip(rows, ids, strict=True)
    ]
    assert [row["decoded"] for row in result] == Tokenizer.from_file(path).decode_batch(
        ids, skip_special_tokens=False
    )


def test_encodes_empty_corpus_and_null_text(spark, word_tokenizer):
    assert collect_tuples(bpe.encode(corpus(spark, []), word_tokenizer)) == []
    encoded = bpe.encode(
        corpus(spark, [None]), word_tokenizer, pack=True, round_trip=True
    )
    assert collect_tuples(encoded) == [(0, None, 0, b"", "")]


def test_job_matches_reference_on_sample_corpus(
    spark, sample_dir, sample_docs, word_tokenizer
):
    ids = _reference_encode(
        word_tokenizer, [doc["text"] for doc in sample_docs.values()]
    )
    decoded = Tokenizer.from_file(word_tokenizer).decode_batch(
        ids, skip_special_tokens=False
    )
    expected = [
        (
            doc_id,
            len(token_ids),
            hashlib.sha256(np.array(token_ids, "<u4")).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, token_ids, text in zip(sample_docs, ids, decoded, strict=True)
    ]
    assert sorted(collect_tuples(jobs.bpe_round_trip(spark, sample_dir))) == sorted(
        expected
    )
