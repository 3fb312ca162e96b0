"""Working storage in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from clickloom.storage.folders import Folder

_SCRATCH_NAMES: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be left unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clickloom-"))
    return sc.getCheckpointDir()


def job_folder(spark: SparkSession, work_dir: str | None) -> str:
    """Return a job's output and checkpoint directory: ``work_dir`` to resume from, or a new path if unset."""
    return work_dir or f"{shared_root(spark)}/clickloom/jobs/{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it.

    Used to avoid repeating a large scan across branches of a plan, and to truncate lineage in loops. Unlike a cache,
    the table survives executor loss. It also gives Spark accurate size statistics, so a later join broadcasts the
    table only if it is under ``spark.sql.autoBroadcastJoinThreshold``, and shuffles it otherwise.
    """
    spark = rows.sparkSession
    scratch_dir = _scratch_folder(spark)
    name = scratch_dir.new_name("rows-")
    rows.write.parquet(scratch_dir / name)
    materialized_df = spark.read.schema(rows.schema).parquet(scratch_dir / name)
    _SCRATCH_NAMES[materialized_df] = name
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete tables created by :func:`materialize`, ignoring other DataFrames. Call only after their last use."""
    for df in dfs:
        if df in _SCRATCH_NAMES:
            _scratch_folder(df.sparkSession).remove_own(_SCRATCH_NAMES.pop(df))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Partitions lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def release_scratch(spark: SparkSession) -> None:
    """Delete all scratch tables created by this session. Call once their results are no longer needed."""
    _scratch_folder(spark).remove_all_own()


@cache
def _scratch_folder(spark: SparkSession) -> Folder:
    return Folder(spark, f"{shared_root(spark)}/clickloom/scratch")
