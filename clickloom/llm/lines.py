"""Exact and fuzzy line deduplication across a corpus, using only built-in Spark functions.

Two lines are one edit apart if they become equal after deleting a character at the same offset in both, or from the
longer one only. Each line therefore emits its deletion variants as hashed keys, tagged with their position. Lines
that share a key are all within one edit of each other, so each is compared only with the earliest, which avoids an
all-pairs comparison.

Emitting a variant per character would produce a row per byte of the corpus, so two lossless prefilters first apply
the same idea to longer deletions. A line can only have a near duplicate if it shares its first or last half with
another line, and two variants can only match if their lines are equal once the enclosing segment is removed.

For a threshold of k edits, a line of length n would have O(n^k) variants. Larger thresholds therefore split each
line into k + 1 segments, at least one of which is unchanged by k edits (Li et al., 2011), and verify the candidate
pairs that share a segment.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    left,
    levenshtein,
    lit,
    ltrim,
    posexplode,
    right,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from clickloom.llm.tables import stored, unique_column_name
from clickloom.operators.parsing import with_columns_evaluated_once
from clickloom.operators.skew import lookup_join, salted_join
from clickloom.storage.workspace import release

MAX_EDITS = 1
MIN_FUZZY_LENGTH = 20

_SEGMENT_LENGTH = 24
_SEGMENTS_PER_SPLIT = 8


def deduplicate_lines(
    docs: DataFrame,
    max_edits: int = MAX_EDITS,
    min_fuzzy_length: int = MIN_FUZZY_LENGTH,
) -> DataFrame:
    """Remove duplicate lines from ``text``, adding the original (``n_lines``) and removed (``n_removed``) line counts.

    Lines are split on line feeds and ordered by ``doc_id``, then line number. A line is removed if any earlier line,
    retained or not, equals it or is within ``max_edits`` insertions, deletions or substitutions. Fuzzy matching only
    applies between lines of at least ``min_fuzzy_length`` characters, so "Step 1" does not remove "Step 2". Blank
    lines are preserved as formatting and not counted. Results are exact for any threshold, but above 1 the cost is
    quadratic for groups of lines that share a long segment and are not within the threshold of the group's earliest.

    Returns one row per input row. Other columns are unchanged unless they share a name with an output column. Null
    text stays null, and text with all lines removed becomes empty. Rows with the same id and text are one document and
    get the same result. Other rows that share an id are ordered by text hash, and null ids sort first.
    """
    if max_edits < 0:
        raise ValueError(f"the edit bound cannot be negative, got {max_edits}")
    split_docs = docs.select(
        _document_key().alias("document"), _split_lines().alias("lines")
    )
    lines = split_docs.select(
        "document", posexplode("lines").alias("line_no", "line")
    ).filter(~_is_blank(col("line")))
    if max_edits > 1:
        return _rebuild_documents(
            docs, _deduplicate_by_segments(lines, max_edits, min_fuzzy_length)
        )
    with_length = lines.withColumn("length", F.length("line"))
    affix_hashes = when(
        (col("length") >= min_fuzzy_length) & lit(max_edits > 0),
        _prefix_suffix_hashes(),
    ).alias("halves")
    line_hashes = [xxhash64(lit(seed), "line") for seed in range(2)]
    unique_lines = with_length.groupBy(*line_hashes, affix_hashes).agg(
        F.min(struct("document", "line_no")).alias("place")
    )
    first_occurrences = stored(unique_lines.select("place", "halves"))

    affix_matches = _keep_duplicate_keys(
        first_occurrences.select("place", explode("halves").alias("key"))
    )
    candidate_docs = split_docs.join(_collect_line_numbers(affix_matches), "document")
    line_structs = transform(
        "line_nos", lambda i: struct(i.alias("line_no"), col("lines")[i].alias("line"))
    )
    exploded = candidate_docs.select("document", inline(line_structs))
    candidates = stored(
        exploded.select(struct("document", "line_no").alias("place"), "line")
    )

    variants = _generate_deletion_variants(candidates)
    retained_lines = stored(
        _collect_line_numbers(
            first_occurrences.join(
                _find_near_duplicates(candidates, variants, max_edits),
                "place",
                "left_anti",
            )
        )
    )
    release(first_occurrences, candidates, variants)
    return _rebuild_documents(docs, retained_lines)


def _document_key() -> Column:
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def _split_lines() -> Column:
    return split("text", "\n")


def _is_blank(line: Column) -> Column:
    return ltrim(line, lit(" \t\v\f\r")) == ""


def _prefix_suffix_hashes() -> Column:
    """Hash a line's prefix and suffix, each at most half the length of the shorter line in any possible match.

    Lengths are rounded down, so most lines use the same keys whether they are the longer or shorter line of a pair.
    """
    length = col("length")

    def hash_affixes(min_length: Column) -> list[Column]:
        affix_length = shiftright(min_length, 4) * 8
        starts = (1, length - affix_length + 1)
        return [
            xxhash64(lit(side), substring("line", start, affix_length))
            for side, start in enumerate(starts)
        ]

    return when(
        length % 16 == 0, array(*hash_affixes(length), *hash_affixes(length - 1))
    ).otherwise(array(*hash_affixes(length)))


def _keep_duplicate_keys(df: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` occurs more than once."""
    duplicate_keys = df.groupBy("key").count().filter(col("count") > 1).drop("count")
    return salted_join(df, duplicate_keys, ["key"], ["place"])


def _collect_line_numbers(positions: DataFrame) -> DataFrame:
    return (
        positions.select("place.*")
        .groupBy("document")
        .agg(collect_set("line_no").alias("line_nos"))
    )


def _generate_deletion_variants(candidates: DataFrame) -> DataFrame:
    """Materialize a ``key`` for each ``offset`` where deleting a character could make a line match another."""
    # Emit each line at its own width, and as the result of a deletion from a line one character longer.
    widths = explode(array(F.length("line"), F.length("line") + 1)).alias("width")
    gaps = candidates.select("place", col("line").alias("gap"), widths)
    gaps = gaps.withColumns({"key": xxhash64("width"), "offset": lit(0)})
    max_length = candidates.agg(zeroifnull(F.max(F.length("line")))).first()[0]
    sizes = [_SEGMENT_LENGTH]
    while sizes[0] * _SEGMENTS_PER_SPLIT < max_length:
        sizes.insert(0, sizes[0] * _SEGMENTS_PER_SPLIT)
    for size in sizes:
        gaps = _narrow_gaps(gaps, size)
    segments = stored(gaps)
    variants = stored(
        _narrow_gaps(_keep_duplicate_keys(segments), 1).select("key", "place", "offset")
    )
    release(segments)
    return variants


def _find_near_duplicates(
    candidates: DataFrame, variants: DataFrame, max_edits: int
) -> DataFrame:
    """Return the positions of distinct lines that are within ``max_edits`` of an earlier line."""
    groups = variants.groupBy("key").agg(
        F.min("place").alias("earlier"), count("*").alias("lines")
    )
    matches = salted_join(
        variants, groups.filter("lines > 1"), ["key"], ["place"]
    ).filter("earlier < place")
    pairs = (
        matches.groupBy("place", "earlier")
        .agg(F.min("offset").alias("offset"))
        .join(candidates, "place")
    )
    line_pairs = pairs.join(candidates.toDF("earlier", "earlier_line"), "earlier")
    return line_pairs.filter(
        _is_within_edit_distance(col("line"), col("earlier_line"), max_edits)
    ).select("place")


def _is_within_edit_distance(line: Column, other: Column, max_edits: int) -> Column:
    """Check whether two lines differ only at ``offset``, and by at most ``max_edits``.

    Spark's ``levenshtein`` takes quadratic time even with a threshold, so the common prefix and suffix are trimmed.
    """
    offset = col("offset")
    suffix_length = greatest(F.length(line), F.length(other)) - offset - 1
    trimmed = (
        substring(text, offset + 1, F.length(text) - offset - suffix_length)
        for text in (line, other)
    )
    affixes_match = (left(line, offset) == left(other, offset)) & (
        right(line, suffix_length) == right(other, suffix_length)
    )
    return affixes_match & (levenshtein(*trimmed) <= max_edits)


def _narrow_gaps(gaps: DataFrame, size: int) -> DataFrame:
    """Split each gap into gaps of at most ``size`` characters, one per row.

    A row represents a line with one substring deleted: ``key`` hashes the surrounding text, ``gap`` is the substring,
    ``offset`` is its position, and ``width`` is its length in the longer line. Narrowing in stages hashes each
    character a few times instead of once per variant.
    """
    width = col("width")
    start = col("skipped")
    gap = col("gap")
    starts = explode(sequence(lit(0), width - 1, lit(size))).alias("skipped")
    new_width = least(lit(size), width - start)
    gap_length = new_width - col("missing")
    affixes = (substring(gap, 1, start), substring(gap, start + gap_length + 1, width))
    return (
        gaps.withColumn("missing", width - F.length(gap))
        .select("*", starts)
        .select(
            "place",
            substring(gap, start + 1, gap_length).alias("gap"),
            (col("offset") + start).alias("offset"),
            new_width.alias("width"),
            xxhash64("key", *affixes).alias("key"),
        )
    )


def _deduplicate_by_segments(
    lines: DataFrame, max_edits: int, min_fuzzy_length: int
) -> DataFrame:
    """Materialize each document's line numbers that have no earlier match, for an arbitrary ``max_edits``.

    Each line is first compared with the earliest line containing one of its segments, which resolves large groups of
    near duplicates in linear time. Only the remaining lines are compared with all other earlier candidates.
    """
    first_occurrences = stored(
        lines.groupBy("line").agg(F.min(struct("document", "line_no")).alias("place"))
    )
    fuzzy_lines = first_occurrences.filter(F.length("line") >= min_fuzzy_length)
    candidate_keys = fuzzy_lines.select(
        "place", explode(_candidate_segment_hashes(max_edits)).alias("key")
    )
    segment_hashes = array(
        *(_segment_hash(max_edits, index) for index in range(max_edits + 1))
    )
    # Nearly all keys are unique, so count them without carrying their positions through the shuffle.
    duplicate_keys = stored(
        candidate_keys.groupBy("key").count().filter(col("count") > 1).drop("count")
    )
    inverted_index = stored(
        lookup_join(candidate_keys, duplicate_keys, ["key"], ["place"]).select(
            "key", col("place").alias("earlier")
        )
    )
    earliest = inverted_index.groupBy("key").agg(F.min("earlier").alias("earliest"))
    segment_keys = fuzzy_lines.select("place", explode(segment_hashes).alias("key"))
    matches = stored(
        salted_join(segment_keys, earliest, ["key"], ["place"]).filter(
            "earliest < place"
        )
    )
    first_pass_duplicates = stored(
        _verified(
            matches.select("place", col("earliest").alias("earlier")),
            fuzzy_lines,
            max_edits,
        )
    )
    pairs = (
        matches.join(first_pass_duplicates, "place", "left_anti")
        .join(inverted_index, "key")
        .filter("earliest < earlier AND earlier < place")
    )
    near_duplicates = first_pass_duplicates.union(
        _verified(pairs.select("place", "earlier"), fuzzy_lines, max_edits)
    )
    retained_lines = stored(
        _collect_line_numbers(
            first_occurrences.join(near_duplicates, "place", "left_anti")
        )
    )
    release(
        first_occurrences,
        duplicate_keys,
        inverted_index,
        matches,
        first_pass_duplicates,
    )
    return retained_lines


def _segment_hash(
    max_edits: int, index: int, length_delta: int = 0, shift: int = 0
) -> Column:
    """Hash the substring matching segment ``index`` of a line shorter by ``length_delta``, offset by ``shift``."""
    length = F.length("line").cast("bigint") - length_delta
    start, end = (
        floor(length * n / (max_edits + 1)).cast("int") for n in (index, index + 1)
    )
    return xxhash64(
        length, lit(index), substring("line", start + shift + 1, end - start)
    )


def _candidate_segment_hashes(max_edits: int) -> Column:
    """Hash every substring that could be a segment of another line within ``max_edits``.

    At least one unchanged segment has no more edits than segments on each side of it, which bounds its shift.
    """
    hashes = (
        _segment_hash(max_edits, index, shift + suffix_delta, shift)
        for index in range(max_edits + 1)
        for shift in range(-index, index + 1)
        for suffix_delta in range(index - max_edits, max_edits - index + 1)
    )
    return array(*hashes)


def _verified(pairs: DataFrame, lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the positions of lines within ``max_edits`` of their ``earlier`` line, trimming common affixes first."""
    line_pairs = (
        pairs.distinct()
        .join(lines, "place")
        .join(lines.toDF("earlier_line", "earlier"), "earlier")
    )
    texts = (col("line"), col("earlier_line"))
    prefix_length = col("head")
    suffix_length = col("tail")
    min_length = least(*map(F.length, texts))
    with_prefix = with_columns_evaluated_once(
        line_pairs, head=_common_affix_length(left, *texts, min_length)
    )
    with_affixes = with_columns_evaluated_once(
        with_prefix,
        tail=_common_affix_length(right, *texts, min_length - prefix_length),
    )
    trimmed = (
        substring(
            text, prefix_length + 1, F.length(text) - prefix_length - suffix_length
        )
        for text in texts
    )
    return with_affixes.filter(levenshtein(*trimmed, max_edits) >= 0).select("place")


def _common_affix_length(
    get_affix: Callable[[Column, Column], Column],
    line: Column,
    other: Column,
    max_length: Column,
) -> Column:
    """Find the length of two lines' common prefix or suffix, up to ``max_length``, by binary search."""

    def try_extend(acc: Column, step: Column) -> Column:
        length = acc + step
        return when(
            (length <= max_length)
            & (get_affix(line, length) == get_affix(other, length)),
            length,
        ).otherwise(acc)

    return aggregate(lit([1 << bit for bit in reversed(range(31))]), lit(0), try_extend)


def _rebuild_documents(docs: DataFrame, retained_lines: DataFrame) -> DataFrame:
    key_col, retained_col, lines_col, blanks_col = (
        unique_column_name(docs, name)
        for name in ("document", "kept", "lines", "blanks")
    )
    joined = docs.withColumn(key_col, _document_key()).join(
        retained_lines.toDF(key_col, retained_col), key_col, "left"
    )
    with_lines = joined.withColumns(
        {retained_col: coalesce(retained_col, array()), lines_col: _split_lines()}
    )
    with_blanks = with_lines.withColumn(
        blanks_col,
        array_compact(transform(lines_col, lambda line, i: when(_is_blank(line), i))),
    )
    n_lines = zeroifnull(array_size(lines_col) - array_size(blanks_col)).cast("bigint")
    output_lines = transform(
        sort_array(concat(retained_col, blanks_col)), lambda i: col(lines_col)[i]
    )
    output_cols = {
        "text": array_join(output_lines, "\n"),
        "n_lines": n_lines,
        "n_removed": n_lines - array_size(retained_col),
    }
    return with_blanks.withColumns(output_cols).drop(
        key_col, retained_col, lines_col, blanks_col
    )
