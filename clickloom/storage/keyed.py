"""Merge-on-read tables with upserts by key, so write cost scales with batch size rather than table size."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number

from clickloom.storage.commits import Delivery
from clickloom.storage.committed import CommittedTable


class KeyedTable:
    """A table with one row per key and last-write-wins semantics."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        layout: Mapping[str, Column] | None = None,
    ):
        self._keys = list(keys)
        schema = f"{schema}, revision bigint, withdrawn boolean"
        self._revisions = CommittedTable(
            spark, path, schema, self._latest, layout, self._keys if layout else ()
        )

    def read(self, partition_filter: Column | None = None) -> DataFrame:
        return (
            self._revisions.read(partition_filter)
            .filter(~col("withdrawn"))
            .drop("revision", "withdrawn")
        )

    def upsert(
        self,
        df: DataFrame,
        delivery: Delivery | None = None,
        withdraw: Column | None = None,
    ) -> None:
        """Upsert rows, one per key. Rows matching ``withdraw`` are written as tombstones that delete their key."""
        self._revisions.append(self._stamped(df, withdraw), delivery)

    def replace(self, df: DataFrame, delivery: Delivery | None = None) -> None:
        self._revisions.replace(self._stamped(df), delivery)

    def retain(self, filter_fn: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite the table with only the rows returned by ``filter_fn``. Concurrent upserts are safe."""
        marker = self._revisions.commits.newest()
        self._revisions.replace(
            filter_fn(self._revisions.read(at=marker).filter(~col("withdrawn"))),
            at=marker,
        )

    def batches(self) -> list[str]:
        return self._revisions.batches()

    def fold(self, more_than: int = 1) -> None:
        self._revisions.fold(more_than)

    def _stamped(self, df: DataFrame, withdraw: Column | None = None) -> DataFrame:
        revision = lit(self._revisions.commits.newest().version + 1)
        return df.withColumns(
            {
                "revision": revision,
                "withdrawn": lit(False) if withdraw is None else withdraw,
            }
        )

    def _latest(self, revisions: DataFrame) -> DataFrame:
        window = Window.partitionBy(*self._keys).orderBy(desc("revision"))
        return (
            revisions.withColumn("age", row_number().over(window))
            .filter(col("age") == 1)
            .drop("age")
        )
