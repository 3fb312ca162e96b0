"""Personal data (PII) detection, using strict regexes for standard formats and a trained tagger for the rest."""

import re
from bisect import bisect_left
from collections import defaultdict
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length, xxhash64

from clickloom.llm.arrays import segment_sums
from clickloom.llm.tagger import Tagger, fit_tagger
from clickloom.llm.tasks import with_computed_columns
from clickloom.llm.texts import TextArray

MAX_EXAMPLES = 5_000
MAX_EXAMPLE_BYTES = 2_000
EPOCHS = 5
SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"

Span = tuple[str, int, int]


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ip(text: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in text.split(".")
    )


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


# Maps each PII kind to a regex (captured in group 1) and a validator. Where present, the second alternative consumes
# a run that fails to match at its start. It would fail at every later offset too, and retrying takes quadratic time.
_PATTERNS = {
    "email": (
        re.compile(
            r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+"
        ),
        bool,
    ),
    "ip": (re.compile(r"([0-9]++(?:\.[0-9]+){3})|[0-9]+"), _is_ip),
    "card": (re.compile(r"([0-9](?:[ -]?[0-9])+)"), _is_card),
    "phone": (
        re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
        lambda text: 9 <= len(_extract_digits(text)) <= 15,
    ),
}
PATTERN_KINDS = tuple(_PATTERNS)


def train_tagger(
    labelled: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_EXAMPLE_BYTES,
    epochs: int = EPOCHS,
) -> Tagger:
    """Train a tagger on a small table of ``text`` and its ``spans``, each with a ``kind``, ``start`` and ``end``.

    Uses up to ``max_examples`` distinct rows of at most ``max_bytes`` each, sampled by hash. Null texts and incomplete
    spans are skipped, and null ``spans`` are treated as empty. If the table has no spans, the tagger detects nothing.
    """
    examples = (
        labelled.select("text", "spans")
        .filter(octet_length("text") <= max_bytes)
        .distinct()
    )
    sample = (
        examples.orderBy(xxhash64("text", "spans"), "text")
        .limit(max_examples)
        .toArrow()
    )
    flattened = (
        (row, span)
        for row, spans in enumerate(sample["spans"].to_pylist())
        for span in spans or ()
        if span
    )
    spans = [(row, span["kind"], span["start"], span["end"]) for row, span in flattened]
    return fit_tagger(
        TextArray.of(sample["text"]),
        [span for span in spans if None not in span],
        epochs,
    )


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add each full text's regex matches as ``pattern_spans``, and those plus the tagger's spans as ``spans``.

    Tagger spans that overlap a regex match are dropped. Offsets are in code points and end-exclusive. Spans are sorted
    by kind (in ``PATTERN_KINDS`` order, then by name) and then by start. Null or empty text has no spans. Returns one
    row per input row. Existing columns with the same names as the output columns are overwritten.
    """

    def detect_spans(texts: TextArray) -> list:
        tagger_spans = defaultdict(list)
        for row, *span in tagger.spans(texts):
            tagger_spans[row].append(tuple(span))
        can_match = segment_sums(texts.is_among(b"0123456789@"), texts.offsets).tolist()
        strings = (
            texts[row].decode(errors="replace") if is_candidate else ""
            for row, is_candidate in enumerate(can_match)
        )
        regex_spans = list(map(pattern_spans, strings))
        return [
            regex_spans,
            [
                _merge_spans(spans, tagger_spans[row]) if row in tagger_spans else spans
                for row, spans in enumerate(regex_spans)
            ],
        ]

    return with_computed_columns(
        docs,
        detect_spans,
        f"pattern_spans {SPANS_SCHEMA}, spans {SPANS_SCHEMA}",
        portion_bytes=2 << 20,
    )


def pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches. Matches that fail validation are dropped, not retried."""
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in _PATTERNS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if match[1] and is_valid(match[1])
    ]


def _merge_spans(regex_spans: list[Span], tagger_spans: list[Span]) -> list[Span]:
    intervals = sorted((start, end) for _, start, end in regex_spans)
    starts = [start for start, _ in intervals]
    max_ends = list(accumulate((end for _, end in intervals), max, initial=0))
    non_overlapping = [
        (kind, start, end)
        for kind, start, end in tagger_spans
        if max_ends[bisect_left(starts, end)] <= start
    ]
    kind_order = {kind: index for index, kind in enumerate(PATTERN_KINDS)}
    return sorted(
        regex_spans + non_overlapping,
        key=lambda span: (kind_order.get(span[0], len(kind_order)), span),
    )
