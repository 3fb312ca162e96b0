"""DuckDB reference queries that define the expected output of the exact corpus jobs.

The queries read ``documents``, which must have unique ids, and ``benchmark``. They implement each definition
directly, without hashed keys, so they are only suitable for small tables.
"""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_ALPHANUMERIC_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WHITESPACE_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+')"
)

BENCHMARK_HITS_SQL = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS_SQL} AS words FROM documents),
items AS (SELECT coalesce(item_id::VARCHAR, '') AS item_id, {_ALPHANUMERIC_WORDS_SQL} AS words FROM benchmark),
patterns AS (
    SELECT DISTINCT item_id, least(len(words), 10) AS width, words[place:place + 9] AS passage
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS place FROM items WHERE len(words) > 0)
),
passages AS (
    SELECT doc_id, place, width, words[place:place + width - 1] AS passage
    FROM (
        SELECT *, unnest(generate_series(1, len(words) - width + 1)) AS place
        FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM patterns)) AS width FROM docs)
    )
),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS word_no
    FROM passages JOIN patterns USING (width, passage)
)
SELECT doc_id, n_words, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(word_no) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

JACCARD_COMPONENTS_SQL = f"""
WITH RECURSIVE docs AS (SELECT doc_id, {_WHITESPACE_WORDS_SQL} AS words FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, array_to_string(words[place:place + 3], ' ') AS shingle
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 3, 1))) AS place FROM docs WHERE len(words) > 0)
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY one, other
),
links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)
),
reached(doc_id, target) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = target
),
degrees AS (SELECT one AS doc_id, count(*) AS partners FROM links WHERE one <> other GROUP BY one)
SELECT doc_id, n_shingles, min(target) AS component_id, coalesce(partners, 0) AS n_links
FROM sizes JOIN reached USING (doc_id) LEFT JOIN degrees USING (doc_id) GROUP BY doc_id, n_shingles, partners
"""

DEDUPLICATED_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents),
lines AS MATERIALIZED (
    SELECT doc_id, line, regexp_matches(line, '[^\x20\x09-\x0D]') AS is_filled,
        row_number() OVER (ORDER BY doc_id, line_no) AS place
    FROM (SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS line_no FROM split)
),
firsts AS (SELECT line, min(place) AS place FROM lines WHERE is_filled GROUP BY line),
-- One edit of a line of twenty characters or more leaves nine unchanged at one of its ends.
ends AS (SELECT *, unnest([left(line, 9), right(line, 9)]) AS edge FROM firsts WHERE length(line) >= 20),
pairs AS (
    SELECT a.place, a.line AS one, b.line AS other, list_position(list_transform(
        list_zip(string_split(a.line, ''), string_split(b.line, '')), lambda pair: pair[1] IS DISTINCT FROM pair[2]
    ), true) AS fork
    FROM ends a JOIN ends b USING (edge) WHERE b.place < a.place AND abs(length(a.line) - length(b.line)) <= 1
),
kept AS (
    SELECT place FROM firsts
    EXCEPT
    SELECT place FROM pairs WHERE one[fork + 1:] IN (other[fork + 1:], other[fork:]) OR one[fork:] = other[fork + 1:]
),
rewritten AS (
    SELECT doc_id, count(*) FILTER (is_filled) AS n_lines, count(kept.place) AS n_kept,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (kept.place IS NOT NULL OR NOT is_filled), '') AS text
    FROM lines LEFT JOIN kept USING (place) GROUP BY doc_id
)
SELECT doc_id, text, coalesce(n_lines, 0) AS n_lines, coalesce(n_lines - n_kept, 0) AS n_removed
FROM split LEFT JOIN rewritten USING (doc_id)
"""
