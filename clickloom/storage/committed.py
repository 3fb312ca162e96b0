"""Output tables with atomic commits and idempotent writes: an already committed delivery is skipped.

Spark's overwrite mode exposes partial results to readers, and its append mode duplicates a replayed batch. Here each
batch is written to a new directory, and a commit marker, written last, lists the active directories::

    table/_commits/0/7.json
    table/batch=<id>/part-*.parquet

Nothing is overwritten, so a job can fail at any point and be safely rerun.
"""

import time
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from clickloom.session import with_defaults
from clickloom.storage.commits import Change, CommitLog, Delivery, Marker
from clickloom.storage.folders import Folder

RETENTION_SETTING = "spark.clickloom.retentionSeconds"
RETENTION_SECONDS = 86_400


class CommittedTable:
    """A table of Parquet or JSON batches that gives readers a consistent snapshot.

    With ``merge``, an associative aggregation, each batch holds only a delta and batches are merged on read.
    ``layout`` defines string partition columns. Only full-table writes use it, as partitioning a small batch would
    create many small files. Files are sorted by ``sort_by``. Tables that share ``commits`` can commit together.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        layout: Mapping[str, Column] | None = None,
        sort_by: Sequence[str] = (),
        file_format: str = "parquet",
        commits: CommitLog | None = None,
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self.commits = commits or CommitLog(spark, path)
        self._root = Folder(spark, path)
        self._name = self._root.path.rpartition("/")[2] if commits else "rows"
        self._merge = merge
        self._layout = dict(layout or {})
        self._sort_by = sort_by
        self._format = file_format
        self._unused_since: dict[str, float | None] = {}

    def read(
        self, partition_filter: Column | None = None, at: Marker | None = None
    ) -> DataFrame:
        """Read the latest version, or the version at a marker. ``partition_filter`` prunes on the layout columns."""
        batches = self.batches(at)
        df = self._scan(batches, partition_filter)
        return self._merge(df) if self._merge and len(batches) > 1 else df

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """Read the rows that match ``keys``, semi-joining on its columns before the merge."""
        return self._merge(
            self._scan(self.batches()).join(keys, keys.columns, "left_semi")
        )

    def batches(self, at: Marker | None = None) -> list[str]:
        return (at or self.commits.newest()).folders.get(self._name, [])

    def has_taken(self, delivery: Delivery | None) -> bool:
        return self.commits.newest().has_taken(delivery)

    def append(self, df: DataFrame, delivery: Delivery | None = None) -> None:
        """Append rows, unless the delivery is already committed."""
        if not self.has_taken(delivery):
            self.commits.commit([self.addition(df)], delivery)

    def replace(
        self,
        df: DataFrame | None,
        delivery: Delivery | None = None,
        at: Marker | None = None,
    ) -> None:
        """Replace the current batches, or those at a marker, with ``df``. If ``df`` is ``None``, just remove them."""
        if not self.has_taken(delivery):
            self.commits.commit([self.replacement(df, at)], delivery)
            self.sweep()

    def fold(self, more_than: int = 1) -> None:
        """Compact the batches into one if their count exceeds ``more_than``. Concurrent appends are safe."""
        marker = self.commits.newest()
        if len(self.batches(marker)) > more_than:
            df = self.read(at=marker)
            self.replace(
                df if self._merge or self._layout else df.hint("rebalance"), at=marker
            )
        self.sweep()

    def addition(self, df: DataFrame) -> Change:
        """Stage ``df`` as an uncommitted batch and return the change that appends it."""
        null_partition_columns = {
            name: lit(None).cast("string") for name in self._layout
        }
        return Change(
            self._name,
            [self._write(df.to(self.schema).withColumns(null_partition_columns))],
        )

    def replacement(self, df: DataFrame | None, at: Marker | None = None) -> Change:
        """Stage ``df``, if given, and return the change that :meth:`replace` commits."""
        outdated = self.batches(at)
        self._unused_since.update(dict.fromkeys(outdated))
        if df is None:
            return Change(self._name, [], outdated)
        partitioned = df.to(self.schema).withColumns(self._layout)
        # Rebalance so that each small partition is written by one task and large ones are split across tasks.
        rebalanced = (
            partitioned.hint("rebalance", *self._layout)
            if self._layout
            else partitioned
        )
        return Change(self._name, [self._write(rebalanced)], outdated)

    def sweep(self, retention: float | None = None) -> None:
        """Delete batches written by this instance that were replaced at least ``retention`` seconds ago.

        The default comes from the session's ``RETENTION_SETTING`` and is the time in-flight reads have to finish.
        """
        if retention is None:
            retention = float(
                self.spark.conf.get(RETENTION_SETTING, str(RETENTION_SECONDS))
            )
        now = time.monotonic()
        for name in set(self._unused_since) - set(self.batches()):
            unused_since = self._unused_since[name] = (
                self._unused_since.get(name) or now
            )
            if now - unused_since >= retention:
                self._root.remove_own(name)
                self._unused_since.pop(name, None)

    def leftovers(self) -> list[str]:
        """Return the paths of replaced or uncommitted batches. They are safe to delete while no job is running."""
        active_batches = self.batches()
        return [
            self._root / name
            for name in self._root.matching("batch=*")
            if name not in active_batches
        ]

    def _scan(
        self, batches: Sequence[str], partition_filter: Column | None = None
    ) -> DataFrame:
        if not batches:
            return empty_dataframe(self.spark, self.schema)
        read_schema = StructType([*self.schema])
        for name in self._layout:
            read_schema.add(name, "string")
        reader = (
            self.spark.read.format(self._format)
            .schema(read_schema)
            .option("basePath", self._root.path)
        )
        with with_defaults(self.spark, listing_settings(self.spark)):
            df = reader.load([self._root / name for name in batches])
        if partition_filter is not None:
            is_unpartitioned = col(next(iter(self._layout))).isNull()
            df = (
                df.filter(is_unpartitioned | partition_filter)
                .withColumns(self._layout)
                .filter(partition_filter)
            )
        return df.select(*self.schema.names)

    def _write(self, df: DataFrame) -> str:
        name = self._root.new_name("batch=b")
        sorted_df = (
            df.sortWithinPartitions(*self._layout, *self._sort_by)
            if self._sort_by
            else df
        )
        sorted_df.write.format(self._format).partitionBy(*self._layout).save(
            self._root / name
        )
        return name


def publish(df: DataFrame, path: str, sort_by: Sequence[str] = ()) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and read it back."""
    table = CommittedTable(
        df.sparkSession, path, df.schema.simpleString(), sort_by=sort_by
    )
    table.replace(df)
    return table.read()


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        *(lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )


def listing_settings(spark: SparkSession) -> dict[str, int]:
    """Return settings that cap file listing parallelism. By default, Spark starts one task per directory."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism
    }
