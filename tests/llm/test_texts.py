"""Tests for splitting and hashing text batches and applying vectorized functions to DataFrames."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm import tasks
from clickloom.llm.arrays import portions
from clickloom.llm.tables import with_id_range
from clickloom.llm.texts import TextArray
from tests.llm.support import corpus, get_shingles, make_texts, words_of
from tests.support import collect_tuples

TEXT_BATCHES = st.lists(st.none() | st.text("abAB é\n\t\x00", max_size=40), max_size=6)


@settings(deadline=None, database=None)
@given(TEXT_BATCHES)
def test_word_splitting_matches_regex_reference(values):
    words, offsets = make_texts(values).lowered().words()
    word_list = words.to_arrow().to_pylist()
    assert [
        word_list[start:end] for start, end in zip(offsets, offsets[1:], strict=False)
    ] == list(map(words_of, values))


@settings(deadline=None, database=None)
@given(TEXT_BATCHES, st.integers(1, 4))
def test_hashing_preserves_shingle_overlap(values, width):
    hashes, offsets = make_texts(values).shingles(width)
    hash_sets = [
        set(hashes[start:end].tolist())
        for start, end in zip(offsets, offsets[1:], strict=False)
    ]
    shingle_sets = [get_shingles(value, width) for value in values]
    assert [len(a & b) for a in hash_sets for b in hash_sets] == [
        len(a & b) for a in shingle_sets for b in shingle_sets
    ]


def test_words_differing_by_one_character_or_length_have_distinct_hashes():
    words = {"x" * length for length in range(40)} | {
        "\x00" * length for length in range(40)
    }
    words |= {"x" * index + "y" + "x" * (39 - index) for index in range(40)}
    assert len(set(make_texts(list(words)).hashes().tolist())) == len(words)


def test_text_array_respects_arrow_slice_bounds():
    assert TextArray.of(
        pa.array(["a", "bc", None, "d"])[1:3]
    ).to_arrow().to_pylist() == ["bc", ""]


def test_chunks_cover_each_element_exactly_once():
    assert portions(np.array([4, 4, 30, 0, 1]), 8) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]
    assert portions(np.array([], int), 8) == []


def test_cache_computes_each_text_once_until_full(monkeypatch):
    monkeypatch.setattr(tasks, "MEMO_KEYS", 2)
    cache_misses = []
    cache = tasks.TextCache(
        lambda texts: cache_misses.extend(texts.to_arrow().to_pylist())
        or pa.array(texts.lengths)
    )
    for batch in ([], ["a", "a"], ["bb", "a"], ["bb", "ccc"], ["a", "ccc"]):
        values, indices = cache(make_texts(batch))
        assert values.take(indices).to_pylist() == list(map(len, batch))
    assert cache_misses == ["a", "bb", "ccc", "ccc"]


def test_cache_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        TextArray, "hashes", lambda texts: np.zeros(len(texts), np.uint64)
    )
    cache = tasks.TextCache(lambda texts: pa.array(texts.lengths))
    for batch in (["a", "bb"], ["ccc", "bb", "a"]):
        values, indices = cache(make_texts(batch))
        assert values.take(indices).to_pylist() == list(map(len, batch))


def test_computed_columns_preserve_row_alignment_across_chunks(spark):
    docs_df = corpus(spark, ["x" * length for length in range(50)])
    result_df = tasks.with_computed_columns(
        docs_df, lambda texts: [texts.lengths], "size bigint", portion_bytes=60
    )
    assert sorted(collect_tuples(result_df.drop("text"))) == [
        (length, length) for length in range(50)
    ]


def test_id_ranges_are_monotonic(spark):
    ids = [None, -(2**63), -5, *range(40), 2**53, 2**53 + 1, 2**63 - 1]
    range_by_id = dict(
        collect_tuples(
            with_id_range(
                corpus(spark, [(doc_id, "") for doc_id in ids]), "range", 5
            ).drop("text")
        )
    )
    assert [range_by_id[doc_id] for doc_id in ids] == sorted(range_by_id.values())
    assert len(set(range_by_id.values())) == 5
