"""Joins for skewed data, where a hot key such as the ``guest`` user or the home page has a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

ROWS_PER_SALT = 50_000
MAX_SALTS = 4_096
MAX_HOT_KEYS = 10_000
MAX_BROADCAST_ROWS = 250_000
MAX_BROADCAST_BYTES = 32 << 20


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the most frequent keys and the number of salts each needs, as ``(key_hash, salts)``.

    The result has at most ``MAX_HOT_KEYS`` rows of two numbers, so it is safe to broadcast. Any key beyond that limit
    accounts for less than 0.01% of the rows and is joined without salting.
    """
    key_counts_df = (
        rows.groupBy(xxhash64(*keys).alias("key_hash"))
        .count()
        .filter(col("count") > ROWS_PER_SALT)
    )
    return (
        key_counts_df.orderBy(desc("count"), "key_hash")
        .limit(MAX_HOT_KEYS)
        .select("key_hash", _salt_count())
    )


def find_hot_keys_approx(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Approximate :func:`find_hot_keys` with a frequent-items sketch to avoid shuffling high-cardinality keys.

    The sketch finds every key with more than 0.01% of the rows. Counts can vary between runs, so materialize the result.
    """
    top_keys = expr(
        f"approx_top_k(key_hash, {MAX_HOT_KEYS}, {4 * MAX_HOT_KEYS})"
    ).alias("heaviest")
    key_counts_df = (
        rows.select(xxhash64(*keys).alias("key_hash"))
        .agg(top_keys)
        .select(inline("heaviest"))
    )
    return key_counts_df.filter(col("count") > ROWS_PER_SALT).select(
        col("item").alias("key_hash"), _salt_count()
    )


def with_salt_count(
    rows: DataFrame, hot_keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``salts``, the number of salts for each row's key, which is 1 unless the key is hot."""
    joined_df = rows.withColumn("key_hash", xxhash64(*keys)).join(
        broadcast(hot_keys_df), "key_hash", "left"
    )
    return joined_df.withColumn("salts", coalesce("salts", lit(1))).drop("key_hash")


def with_salt(
    rows: DataFrame,
    hot_keys_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
) -> DataFrame:
    """Assign each row one of its key's salts by hashing ``spread_by``, so task retries are deterministic."""
    salt = pmod(xxhash64(*spread_by), col("salts"))
    return (
        with_salt_count(rows, hot_keys_df, keys).withColumn("salt", salt).drop("salts")
    )


def explode_salts(
    rows: DataFrame, hot_keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replicate each row once per salt of its key. Only hot keys have more than one salt."""
    salt = explode(sequence(lit(0), col("salts") - 1))
    return (
        with_salt_count(rows, hot_keys_df, keys).withColumn("salt", salt).drop("salts")
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    may_broadcast: bool = True,
) -> DataFrame:
    """Inner- or left-join to a table with one row per key, salting the hot keys of ``rows`` to spread them over tasks.

    Disable ``may_broadcast`` when either side is much larger than Spark estimates. Spark estimates the size of
    exploded rows from their source table, and would collect all of them on the driver to broadcast them.
    """
    hot_keys_df = find_hot_keys(rows, keys)
    salted_df = with_salt(rows, hot_keys_df, keys, spread_by)
    replicated_df = explode_salts(lookup, hot_keys_df, keys)
    return salted_df.join(
        replicated_df if may_broadcast else replicated_df.hint("merge"),
        [*keys, "salt"],
        how,
    ).drop("salt")


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether ``df`` fits ``MAX_BROADCAST_ROWS`` and ``MAX_BROADCAST_BYTES``, stopping once past the row limit."""
    row_sizes_df = df.select(
        sum(map(_estimate_field_bytes, df.schema)).alias("bytes")
    ).limit(MAX_BROADCAST_ROWS + 1)
    row_count, total_bytes = row_sizes_df.agg(
        count("*"), zeroifnull(F.sum("bytes"))
    ).first()
    return row_count <= MAX_BROADCAST_ROWS and total_bytes <= MAX_BROADCAST_BYTES


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Inner- or left-join to a narrow, usually small lookup table, such as one that grows only with elapsed time.

    The lookup table is scanned first to check its size, so it should be materialized. If :func:`is_broadcastable`
    is true, it is broadcast and ``rows`` is not shuffled. Otherwise the join is salted.
    """
    if is_broadcastable(lookup):
        lookup = broadcast(lookup)
    else:
        hot_keys_df = find_hot_keys(rows, keys)
        rows = with_salt(rows, hot_keys_df, keys, spread_by)
        lookup = explode_salts(lookup, hot_keys_df, keys)
        keys = [*keys, "salt"]
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [col(key) == col(alias) for key, alias in key_aliases.items()]
    if condition is not None:
        join_conditions.append(condition)
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        "salt", *key_aliases.values()
    )


def replicate_rows(rows: DataFrame, count_col: str, keys: Sequence[str]) -> DataFrame:
    """Replicate each row by its ``count_col``, which must be positive. Hot keys are expanded across many tasks."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks_df = rows.withColumn(
        "salt", explode(sequence(lit(1), count_col, lit(ROWS_PER_SALT)))
    )
    copy_indices = sequence("salt", least(col("salt") + ROWS_PER_SALT - 1, count_col))
    return (
        chunks_df.repartition(num_partitions, *keys, "salt")
        .withColumn("salt", explode(copy_indices))
        .drop("salt", count_col)
    )


def _salt_count() -> Column:
    return least(ceil(col("count") / ROWS_PER_SALT), lit(MAX_SALTS)).alias("salts")


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, StringType | BinaryType):
        return 8 + zeroifnull(octet_length(field.name)).cast("bigint")
    if isinstance(field.dataType, AtomicType):
        return lit(8)
    return 8 + zeroifnull(octet_length(col(field.name).cast("string"))).cast("bigint")
