"""Helpers for lossless JSON parsing and canonicalization for comparison.

Spark's parsers convert fractional numbers to doubles, which loses precision and turns ``1e400`` into the string
``"Infinity"``. To avoid this, numbers are quoted before parsing, delimited by markers derived from the text's hash,
and unquoted in the output.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_replace,
    replace,
    to_json,
    try_parse_json,
    xxhash64,
)

from clickloom.functions import ColumnOrName

# Anchored at the end of the previous match: captures any strings and punctuation, then the next number.
_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)([\d-][\d.eE+-]*+)'


def unique_number_marker(text: ColumnOrName) -> Column:
    """Derive a marker from the text's hash to avoid collisions with its content."""
    return xxhash64(text).cast("string")


def quote_numbers(text: ColumnOrName, marker: ColumnOrName) -> Column:
    """Replace each number in valid JSON text with a marker-delimited string."""
    replacement = concat(
        lit("$1"), _opening(marker), lit("$2"), _closing_marker(marker)
    )
    return regexp_replace(text, lit(_NEXT_NUMBER_PATTERN), replacement)


def unquote_numbers(fragment: ColumnOrName, marker: ColumnOrName) -> Column:
    """Restore the original numeric literals in a fragment of :func:`quote_numbers` output."""
    return replace(replace(fragment, _opening(marker)), _closing_marker(marker))


def canonicalize_json(text: ColumnOrName) -> Column:
    """Normalize whitespace, escapes, key order and trailing zeros in JSON text.

    Invalid JSON is returned unchanged.
    """
    return coalesce(to_json(try_parse_json(text)), text)


def _opening(marker: ColumnOrName) -> Column:
    return concat(lit('"'), marker, lit("<"))


def _closing_marker(marker: ColumnOrName) -> Column:
    return concat(lit(">"), marker, lit('"'))
