"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
from os.path import commonprefix

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import least, levenshtein, when

from clickloom.llm import jobs
from clickloom.llm.lines import deduplicate_lines
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import bag, collect_dicts, frame, collect_tuples

RESULT_SCHEMA = "doc_id bigint, text string, n_lines bigint, n_removed bigint"


def _within_one_edit(left, right):
    prefix_length = len(commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    return left[1:] == right[1:] or left[1:] == right or left == right[1:]


def _brute_force_line_dedup(texts, min_length):
    seen = []
    for doc_id, text in enumerate(texts):
        retained_lines, num_seen_before = [], len(seen)
        for line in text.split("\n"):
            matches = (
                (
                    _within_one_edit(prev, line)
                    if min(len(prev), len(line)) >= min_length
                    else prev == line
                )
                for prev in seen
            )
            if not any(matches):
                retained_lines.append(line)
            if line.strip():
                seen.append(line)
        yield doc_id, "\n".join(retained_lines), len(seen) - num_seen_before, len(
            text.split("\n")
        ) - len(retained_lines)


def _mutate_line(line, rng):
    for _ in range(rng.choice([0, 1, 1, 2])):
        pos = rng.choice([0, len(line), len(line) // 2, rng.randint(0, len(line))])
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "🙂"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


@pytest.mark.parametrize("min_length", [1, 20])
def test_random_edits_match_brute_force_across_line_lengths(
    spark, salt_early, min_length
):
    rng = random.Random(min_length)
    lengths = [
        0,
        1,
        2,
        5,
        15,
        16,
        17,
        19,
        20,
        23,
        24,
        25,
        31,
        32,
        33,
        47,
        48,
        49,
        191,
        192,
        193,
        1_700,
    ]
    base_lines = ["".join(rng.choices("abé", k=length)) for length in lengths]
    texts = [
        "\n".join(_mutate_line(rng.choice(base_lines), rng) for _ in range(12))
        for _ in range(60)
    ]
    result = deduplicate_lines(corpus(spark, texts), min_fuzzy_length=min_length)
    assert sorted(collect_tuples(result)) == list(
        _brute_force_line_dedup(texts, min_length)
    )


def test_deduplicates_lines_in_edge_case_rows(spark):
    footer = "All rights reserved, 2025."
    long_line = generate_text(0, 40_000)
    rows = [
        (2, f"Step 1\n\n{footer}\nStep 1"),
        (2, f"Step 1\n\n{footer}\nStep 1"),
        (
            3,
            f"Step 2\n\nAll rights reserved, 2026.\nAll rights reserved, 1999.\n{long_line}",
        ),
        (4, f"{long_line[:100_000]}#{long_line[100_000:]}"),
        (None, "Step 2"),
        (5, None),
        (6, ""),
    ]
    expected = [
        (2, f"Step 1\n\n{footer}", 3, 1),
        (2, f"Step 1\n\n{footer}", 3, 1),
        (3, f"\nAll rights reserved, 1999.\n{long_line}", 4, 2),
        (4, "", 1, 1),
        (None, "Step 2", 1, 0),
        (5, None, 0, 0),
        (6, "", 0, 0),
    ]
    result = deduplicate_lines(with_conflicting_columns(corpus(spark, rows))).toArrow()
    assert bag(result.select(["doc_id", "text", "n_lines", "n_removed"])) == bag(
        frame(spark, expected, RESULT_SCHEMA)
    )
    assert all(
        set(result[name].to_pylist()) == {f"own {name}"}
        for name in CONFLICTING_COLUMNS
        if name != "n_lines"
    )


def test_deduplicates_across_distinct_rows_with_same_id(spark):
    result = deduplicate_lines(corpus(spark, [(1, "both\none"), (1, "both\ntwo")]))
    assert sorted("\n".join(row["text"] for row in collect_dicts(result)).split()) == [
        "both",
        "one",
        "two",
    ]


def test_zero_max_edits_removes_only_exact_duplicates(spark):
    line = generate_text(0, 10)
    assert collect_tuples(
        deduplicate_lines(corpus(spark, [f"{line}\n{line}!\n{line}"]), 0)
    ) == [(0, f"{line}\n{line}!", 3, 1)]
    with pytest.raises(ValueError, match="negative"):
        deduplicate_lines(corpus(spark, []), -1)


@pytest.mark.parametrize(("max_edits", "min_length"), [(2, 20), (3, 1)])
def test_larger_max_edits_matches_all_pairs_levenshtein(
    spark, salt_early, max_edits, min_length
):
    rng = random.Random(max_edits)
    base_lines = [
        "".join(rng.choices("abé", k=length))
        for length in (1, 3, 8, 19, 20, 21, 22, 47, 64, 130)
    ]
    lines = [
        _mutate_line(_mutate_line(rng.choice(base_lines), rng), rng) or "a"
        for _ in range(400)
    ]
    docs = corpus(spark, lines)
    max_distance = when(
        least(F.length("text"), F.length("other")) >= min_length, max_edits
    ).otherwise(0)
    pairs = docs.crossJoin(docs.toDF("earlier", "other")).filter("earlier < doc_id")
    expected = set(
        collect_tuples(
            pairs.filter(levenshtein("text", "other") <= max_distance).select("doc_id")
        )
    )
    assert (
        set(
            collect_tuples(
                deduplicate_lines(docs, max_edits, min_length)
                .filter("text = ''")
                .select("doc_id")
            )
        )
        == expected
    )


def test_removes_dated_footer_within_two_edits(spark):
    first, second, third = (
        f"Last updated on 2026-{day}" for day in ("09-14", "09-25", "10-03")
    )
    result = deduplicate_lines(
        corpus(spark, [f"{first}\nStep 1", f"{second}\n\n{third}\nStep 22", None]), 2
    )
    assert sorted(collect_tuples(result)) == [
        (0, f"{first}\nStep 1", 2, 0),
        (1, f"\n{third}\nStep 22", 3, 1),
        (2, None, 0, 0),
    ]


def test_empty_corpus(spark):
    assert collect_tuples(deduplicate_lines(corpus(spark, []))) == []


def test_job_removes_duplicate_lines_without_python_udfs(
    spark, sample_dir, sample_docs
):
    result = jobs.line_dedup(spark, sample_dir)
    lines = [
        line
        for row in collect_dicts(result)
        for line in row["text"].split("\n")
        if line
    ]
    distinct = {
        line for doc in sample_docs.values() for line in doc["text"].split("\n")
    }
    assert (
        0.95 * len(distinct) < len(lines) == len(set(lines) & distinct) < len(distinct)
    )
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()
