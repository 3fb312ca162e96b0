"""A table that any Parquet reader can query, because its directory contains only active data files::

    table/<column>=<value>/.../part-*.parquet
    table-work/change-<id>/...     staged files, not yet moved into the table
    table-work/replaced/...        files removed from the table
    table-work/_commits/...

Each change is staged and committed before its files are moved. The next table operation completes any interrupted
change, so no rows are lost or duplicated. The moves are not atomic, so a reader may see a partially applied change.
"""

import json
from collections.abc import Sequence
from contextlib import suppress
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from clickloom.session import with_defaults
from clickloom.storage.commits import Change, CommitConflict, CommitLog, Delivery
from clickloom.storage.committed import listing_settings, empty_dataframe
from clickloom.storage.folders import Folder

_IN_PROGRESS = "unfinished"
# The fixed schema of Spark's ``binaryFile`` source, which opens a file only if its ``content`` is selected.
_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class OpenTable:
    """A partitioned Parquet table. Supports concurrent appends, but only one job at a time may replace files."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_by: Sequence[str]
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self.partition_by = list(partition_by)
        self._root = Folder(spark, path)
        self._work = Folder(spark, f"{self._root.path}-work")
        self._commits = CommitLog(spark, self._work.path)
        self._data_files = "*/" * len(self.partition_by) + "part-*"

    def read(self, relative_paths: Sequence[str] | None = None) -> DataFrame:
        """Read the table, or only the given files or directories, adding ``file`` and ``file_bytes`` columns."""
        self._finish()
        paths = [
            self._root / name
            for name in ([""] if relative_paths is None else relative_paths)
            if self._root.has(name)
        ]
        if not paths:
            return empty_dataframe(
                self.spark,
                StructType([*self.schema])
                .add("file", "string")
                .add("file_bytes", "long"),
            )
        with with_defaults(self.spark, listing_settings(self.spark)):
            df = (
                self.spark.read.schema(self.schema)
                .option("basePath", self._root.path)
                .parquet(*paths)
            )
        metadata_cols = (
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_size").alias("file_bytes"),
        )
        return df.select(*self.schema.names, *metadata_cols)

    def files(self) -> DataFrame:
        """List each data file's partition values, ``file`` and ``file_bytes`` without opening it."""
        self._finish()
        partition_fields = [self.schema[name] for name in self.partition_by]
        if not self._root.has():
            return empty_dataframe(
                self.spark,
                StructType(partition_fields)
                .add("file", "string")
                .add("file_bytes", "long"),
            )
        reader = self.spark.read.format("binaryFile").schema(
            StructType([*StructType.fromDDL(_FILE_LISTING_SCHEMA), *partition_fields])
        )
        with with_defaults(self.spark, listing_settings(self.spark)):
            listing_df = reader.load(self._root.path)
        metadata_cols = (
            col("_metadata.file_path").alias("file"),
            col("length").alias("file_bytes"),
        )
        return listing_df.select(*self.partition_by, *metadata_cols)

    def stream(self) -> DataFrame | None:
        """Read the table as a stream, or return ``None`` if it does not exist. Only safe for append-only tables."""
        return (
            self.spark.readStream.schema(self.schema).parquet(self._root.path)
            if self._root.has()
            else None
        )

    def append(self, df: DataFrame, delivery: Delivery | None = None) -> None:
        """Append ``df`` unless ``delivery`` is already committed. Rebalances so file counts follow partition size."""
        if not self._commits.newest().has_taken(delivery):
            self._commit(
                df.to(self.schema).hint("rebalance", *self.partition_by), [], delivery
            )
        self._finish()

    def files_of(self, df: DataFrame) -> list[str]:
        """Return the paths of the source files of ``df``, relative to the table root."""
        paths = df.select("file").distinct().toArrow()["file"].to_pylist()
        return [
            "/".join(unquote(path).split("/")[-1 - len(self.partition_by) :])
            for path in paths
        ]

    def swap(self, files: list[str], df: DataFrame) -> None:
        """Replace ``files`` with the contents of ``df``, without repartitioning it."""
        self._commit(df.to(self.schema), files)
        self._finish()

    def leftovers(self) -> list[str]:
        """List replaced or staged files orphaned by other runs. They are safe to delete while no job is running."""
        return [
            self._work / name for name in self._work.matching(f"*/{self._data_files}")
        ]

    def _commit(
        self, df: DataFrame, outdated: list[str], delivery: Delivery | None = None
    ) -> None:
        staging_dir = self._work.new_name("change-")
        df.write.partitionBy(*self.partition_by).parquet(self._work / staging_dir)
        self._work.create_text(f"{staging_dir}/_outdated.json", json.dumps(outdated))
        self._commits.commit([Change(_IN_PROGRESS, added=[staging_dir])], delivery)

    def _finish(self) -> None:
        for staging_dir in self._commits.newest().folders.get(_IN_PROGRESS, []):
            for name in self._work.matching(f"{staging_dir}/{self._data_files}"):
                _move(self._work, name, self._root, name.partition("/")[2])
            for name in json.loads(
                self._work.read_text(f"{staging_dir}/_outdated.json")
            ):
                _move(self._root, name, self._work, f"replaced/{name}")
                self._work.remove_own(f"replaced/{name}")
            # A concurrent job may have already completed the same change.
            with suppress(CommitConflict):
                self._commits.commit([Change(_IN_PROGRESS, outdated=[staging_dir])])
            self._work.remove_own(staging_dir)


def _move(source: Folder, name: str, target: Folder, new_name: str) -> None:
    """Move a file idempotently, treating a missing source as already moved by an earlier attempt."""
    if not source.move(name, target, new_name) and source.has(name):
        raise OSError(f"cannot move {source / name} to {target / new_name}")
