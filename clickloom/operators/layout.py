"""The key-value layout of the counter store, and conversions to and from typed counters.

============================  ======================  ==========================================
Key                           Field                   Counts
============================  ======================  ==========================================
``FAMILY``                    name                    all-time events, for one dimension
``FAMILY:ENTITY``             name                    all-time events, for two dimensions
``event_counts:TYPE:MINUTE``  empty                   the minute's events of that type
``error_rate:MINUTE``         ``total``, ``errors``   the minute's events and errors
``unique_users:MINUTE``       empty                   the minute's distinct users, estimated
============================  ======================  ==========================================

Key components are not escaped, and may be empty or contain colons. The minute is always the last 19 characters.
"""

from collections.abc import Collection, Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    left,
    length,
    lit,
    pmod,
    right,
    substr,
    substring_index,
    when,
    xxhash64,
    zeroifnull,
)

from clickloom.functions.times import timestamp_literal
from clickloom.operators.counters import FAMILIES

# Maps each minute family to the regex for the key segment between family and minute, and to its valid fields.
MINUTE_FAMILIES = {
    "event_counts": (":.*:", ("",)),
    "error_rate": (":", ("total", "errors")),
    "unique_users": (":", ("",)),
}
ALL_FAMILIES = (*FAMILIES, *MINUTE_FAMILIES)
ENTRY_KEY = ("counter_key", "counter_field")

# Part of the storage format: a store must be read with the same bucket count it was written with.
_NUM_BUCKETS = 16
_MINUTE_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:00"
_MINUTE_LENGTH = 19


def encode_counters(counters: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Encode counters as ``(counter_key, counter_field, amount)``, followed by any ``extra_cols``."""
    key_parts = [
        part
        for part in ("family", "entity", "window_label")
        if part in counters.columns
    ]
    key = concat_ws(":", *key_parts).alias("counter_key")
    return counters.select(
        key, col("name").alias("counter_field"), col("n").alias("amount"), *extra_cols
    )


def decode_counters(
    entries: DataFrame,
    families: Collection[str] = ALL_FAMILIES,
    entity: str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Decode the entries of ``families``, optionally for one ``entity``, into counters with a ``window_label``.

    Keys written by other applications are skipped. The columns in ``keep`` are passed through.
    """
    if entity is not None:
        entries = entries.filter(
            col("counter_key").isin([f"{family}:{entity}" for family in families])
        )
    key = col("counter_key")
    family, key_suffix = _split_counter_key()
    parsed_entity = when(
        family == "event_counts",
        left(key_suffix, length(key_suffix) - _MINUTE_LENGTH - 1),
    ).when(
        family.isin(
            [name for name, (entity_column, _) in FAMILIES.items() if entity_column]
        ),
        key_suffix,
    )
    return entries.filter(reduce(or_, map(_matches_family, families))).select(
        family.alias("family"),
        parsed_entity.alias("entity"),
        when(family.isin(*MINUTE_FAMILIES), right(key, lit(_MINUTE_LENGTH))).alias(
            "window_label"
        ),
        col("counter_field").alias("name"),
        col("amount").alias("n"),
        *keep,
    )


def shard_columns() -> dict[str, Column]:
    """Return an entry's shard columns: its family and a hash bucket of the rest of its key."""
    family, key_suffix = _split_counter_key()
    key_family = when(family.isin(*ALL_FAMILIES), family).otherwise("other")
    return {"key_family": key_family, "bucket": _bucket(key_suffix)}


def in_shards(families: Collection[str], entity: str | None = None) -> Column:
    """Return a predicate on :func:`shard_columns` matching the shards of ``families``, or of one entity in them."""
    is_family_match = col("key_family").isin(*families)
    return (
        is_family_match
        if entity is None
        else is_family_match & (col("bucket") == _bucket(lit(entity)))
    )


def add_entries(entries: DataFrame) -> DataFrame:
    """Sum the partial amounts of each entry, such as those from successive batches, keeping the latest expiry."""
    grouped = entries.groupBy(*ENTRY_KEY)
    return grouped.agg(
        F.sum("amount").alias("amount"), F.max("expires_at").alias("expires_at")
    )


def diff_entries(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each entry of ``after`` with its ``previous`` amount (null if new) and the delta as ``added``."""
    join_keys = list(ENTRY_KEY)
    joined = after.join(
        before.select(*join_keys, col("amount").alias("previous")), join_keys, "left"
    )
    delta = col("amount") - zeroifnull("previous")
    return joined.select(
        *join_keys, "previous", delta.alias("added"), "amount", "expires_at"
    )


def filter_unexpired(df: DataFrame, as_of: datetime) -> DataFrame:
    """Keep the rows whose ``expires_at`` is after ``as_of`` or null (no expiry)."""
    return df.filter(
        col("expires_at").isNull() | (col("expires_at") > timestamp_literal(as_of))
    )


def clear_all_time_expiry(entries: DataFrame) -> DataFrame:
    """Clear any expiry that an export has on all-time entries, since those never expire."""
    is_all_time = reduce(or_, map(_matches_family, FAMILIES))
    return entries.withColumn("expires_at", when(~is_all_time, col("expires_at")))


def _split_counter_key() -> tuple[Column, Column]:
    family = substring_index("counter_key", ":", 1)
    return family, substr("counter_key", length(family) + 2)


def _bucket(entity: Column) -> Column:
    return pmod(xxhash64(entity), _NUM_BUCKETS).cast("string")


def _matches_family(family: str) -> Column:
    """Match the entries of ``family``. The leading prefix check can be pushed down to Parquet to skip the others."""
    key = col("counter_key")
    if family in MINUTE_FAMILIES:
        infix_pattern, fields = MINUTE_FAMILIES[family]
        has_minute = key.rlike(rf"(?s)\A{family}{infix_pattern}{_MINUTE_PATTERN}\z")
        return (
            key.startswith(f"{family}:")
            & has_minute
            & col("counter_field").isin(*fields)
        )
    entity_column, _ = FAMILIES[family]
    return key.startswith(f"{family}:") if entity_column else key == family
