"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string
from itertools import combinations

import pyarrow as pa
from pyspark.sql.functions import lit

from clickloom.llm.texts import TextArray
from tests.support import frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "12 345 !!!",
    "It's  ÉTÉ,\r\ndéjà vu İstanbul ΟΔΟΣ straße",
    "漢字とかな、空白なし。" * 40,
    "🙂 👩‍👩‍👧 \x00 \x1c <|endoftext|>a<|startoftext|>",
    "a" * 3_000,
    "ab " * 2_000,
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = [
    *("score", "lang_pred", "n_words", "n_lines", "ids", "spans"),
    *(
        "digest",
        "key",
        "rank",
        "lines",
        "kept",
        "document",
        "original",
        "row",
        "block",
        "weight",
    ),
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_texts(values):
    return TextArray.of(pa.array(values, pa.string()))


def corpus(spark, rows):
    """Build a documents DataFrame from ``(doc_id, text)`` pairs, or from texts with their index as the ID."""
    pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    return frame(spark, pairs, "doc_id bigint, text string")


def with_conflicting_columns(docs):
    return docs.withColumns({name: lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def generate_text(seed, num_words, vocabulary=5_000):
    rng = random.Random(seed)
    return " ".join(word(rng.randrange(vocabulary)) for _ in range(num_words))


def word(word_id):
    return "".join(
        "bdfgklmnpr"[int(digit)] + "aeiou"[pos % 5]
        for pos, digit in enumerate(str(word_id))
    )


def edited(text, num_edits, seed):
    """Return the text with ``num_edits`` randomly chosen words replaced by unique tokens."""
    rng, words = random.Random(seed), text.split()
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"edit{seed}at{pos}"
    return " ".join(words)


def lowered(text):
    return (text or "").translate(_LOWER)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lowered(text))


def get_shingles(text, width):
    words = words_of(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_clusters(rows, width, threshold_pct):
    """Return the minimum ID in each ``(doc_id, text)`` row's connected component, using all-pairs comparison."""
    shingle_sets = [get_shingles(text, width) for _, text in rows]
    clusters = [{i} for i in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        left, right = shingle_sets[i], shingle_sets[j]
        if left and 100 * min(len(left), len(right)) >= threshold_pct * max(
            len(left), len(right)
        ):
            overlap = len(left & right)
            if 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap):
                merged = clusters[i] | clusters[j]
                for member in merged:
                    clusters[member] = merged
    return [
        min((rows[i][0] for i in members if rows[i][0] is not None), default=None)
        for members in clusters
    ]


def families():
    """Return rows with near-duplicates above and below the thresholds, a chain, a shared passage and all edge cases."""
    base = generate_text(1, 150)
    passage = generate_text(2, 70)
    chain_words = generate_text(3, 400).split()
    texts = [
        *(edited(base, i % 7, i) for i in range(60)),
        *(" ".join(chain_words[start : start + 200]) for start in range(0, 200, 10)),
        *(f"{passage} {generate_text(100 + i, i)}" for i in range(25)),
        *(generate_text(200 + i, 12, vocabulary=2) for i in range(40)),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        base.upper().replace(" ", "\n"),
        "one two",
        "ONE  two",
        "two one",
    ]
    rows = list(
        zip(random.Random(0).sample(range(-50, 500), len(texts)), texts, strict=True)
    )
    return [
        *rows,
        rows[0],
        (rows[1][0], generate_text(4, 30)),
        (None, base),
        (None, generate_text(5, 30)),
    ]
