"""Helpers for reading corpus tables (``<data_dir>/<name>.parquet``) and splitting, sampling and materializing rows."""

import math
import os
from collections.abc import Callable

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    pmod,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from clickloom.session import with_defaults
from clickloom.storage.commits import Change, CommitLog, Delivery
from clickloom.storage.folders import Folder
from clickloom.storage.workspace import materialize

_IDS_PER_RANGE = 50


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a public tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"give the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, name)


def fold(n_folds: int) -> Column:
    """Return the fold index: the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``. Null ids have no fold."""
    return crc32(col("doc_id").cast("string")) % n_folds


def is_in_fold(n_folds: int, fold_index: int) -> Column:
    return fold(n_folds).eqNullSafe(fold_index)


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a scratch table in the shared directory and clean up its shuffle files."""
    settings = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
        "spark.sql.parquet.compression.codec": "zstd",
    }
    with with_defaults(df.sparkSession, settings):
        return materialize(df)


def load_or_materialize(
    spark: SparkSession, work_dir: str, name: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load the Parquet table ``name`` from ``work_dir``, computing it first unless an earlier run committed it.

    Each attempt writes to its own directory, which becomes visible only on commit, so partial output is never read.
    """
    root = Folder(spark, work_dir)
    commit_log = CommitLog(spark, work_dir)
    if not commit_log.newest().has_taken(Delivery(name)):
        attempt_dir = root.new_name(f"{name}-")
        compute().write.parquet(root / attempt_dir)
        commit_log.commit([Change(name, [attempt_dir])], Delivery(name))
    (committed_dir,) = commit_log.newest().folders[name]
    return spark.read.parquet(root / committed_dir)


def hash_fraction(column: str) -> Column:
    """Hash the column's value to a deterministic, uniformly distributed number in [0, 1)."""
    return pmod(xxhash64(column), 1 << 53) / (1 << 53)


def sample_by_id(df: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` rows by ``doc_id`` hash, skipping null ids. A pre-filter keeps the shuffle small."""
    fraction = hash_fraction("doc_id")
    candidates = df.filter(
        col("doc_id").isNotNull() & (fraction * df.count() < 2 * limit + 20)
    )
    return candidates.orderBy(fraction).limit(limit)


def with_id_range(
    df: DataFrame, output_col: str, n_ranges: int | None = None
) -> DataFrame:
    """Add each row's ``doc_id`` range index, using about ``n_ranges`` equal-frequency ranges. Null ids come first.

    ``n_ranges`` defaults to the number of shuffle partitions. Unlike the partitions of a sort, the boundaries are fixed
    before the shuffle, so a retried task assigns every row to the same range.
    """
    n_ranges = n_ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = sorted(
        doc_id
        for (doc_id,) in sample_by_id(
            df.select("doc_id"), _IDS_PER_RANGE * n_ranges
        ).collect()
    )
    quantiles = {
        float(sample[len(sample) * i // n_ranges]) for i in range(1, n_ranges) if sample
    }
    # The last finite split exceeds every id; it is only there because Bucketizer requires at least two buckets.
    splits = [-math.inf, *sorted(quantiles), 2.0**64, math.inf]
    keyed = df.withColumn(
        f"{output_col}_at", coalesce(col("doc_id").cast("double"), lit(-(2.0**64)))
    )
    bucketed = Bucketizer(
        splits=splits, inputCol=f"{output_col}_at", outputCol=output_col
    ).transform(keyed)
    return bucketed.withColumn(output_col, col(output_col).cast("int")).drop(
        f"{output_col}_at"
    )


def text_digest() -> Column:
    """Return a 128-bit hash of ``text``, to match duplicates without shuffling the text. Null is treated as empty."""
    return unhex(substring(sha2(coalesce("text", lit("")), 256), 1, 32))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    return (
        unique_column_name(df, f"{name}_")
        if name in map(str.lower, df.columns)
        else name
    )


def pack_original_rows(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, packing the full row into an ``original`` struct to avoid column collisions."""
    return docs.select("doc_id", "text", struct("*").alias("original"))


def restore_original_rows(df: DataFrame, **overrides: Column) -> DataFrame:
    """Unpack the ``original`` struct, applying ``overrides`` only to the columns it contains."""
    original = col("original")
    names = df.schema["original"].dataType.names
    return df.select(
        *(overrides.get(name, original[name]).alias(name) for name in names)
    )
