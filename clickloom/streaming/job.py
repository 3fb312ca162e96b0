"""Shared streaming job infrastructure: settings, checkpointing, idempotent writes and background maintenance."""

import json
import logging
from abc import ABC, abstractmethod
from contextlib import suppress
from threading import Lock, Thread
from typing import Protocol, Self, TypeVar

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickloom.session import with_defaults
from clickloom.storage.commits import Delivery
from clickloom.storage.folders import Folder
from clickloom.storage.workspace import cached

log = logging.getLogger(__name__)

BATCHES_PER_FOLD = 30
UPKEEP_SECONDS = 60


class Compactable(Protocol):
    def fold(self, more_than: int) -> None: ...


Table = TypeVar("Table", bound=Compactable)


def start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    progress_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that triggers every ``interval``, or uses the ``availableNow`` trigger if none is given.

    Unless the session overrides them, the defaults are the RocksDB state store, since state may outgrow the heap, and
    one shuffle partition per core. The query copies these settings at startup, so the session is left unchanged.
    """
    defaults = {
        "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism,
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
    }
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with with_defaults(spark, defaults):
        return (
            writer.option("checkpointLocation", progress_dir).trigger(**trigger).start()
        )


def progress_folder(spark: SparkSession, work_dir: str) -> Folder:
    return Folder(spark, f"{work_dir}/progress")


class StreamingJob(ABC):
    """Base class for jobs that write micro-batches to committed tables.

    After a crash, Spark replays the last batch with the same :class:`Delivery`. Tables that already committed it skip
    the write, which gives exactly-once semantics. Batches only append; compaction is left to :meth:`upkeep`, which
    runs in a background thread and does not block the stream.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, work_dir: str):
        self.spark = spark
        self.progress = progress_folder(spark, work_dir)
        self._tables: list[Compactable] = []
        self._one_upkeep = Lock()

    def keep(self, table: Table) -> Table:
        """Register a table for compaction whenever it has more than ``BATCHES_PER_FOLD`` batches."""
        self._tables.append(table)
        return table

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any stateful aggregation."""
        return stream_df

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        """Reduce a micro-batch to the rows to write. The result is cached and reused for all output tables."""
        return batch_df

    @abstractmethod
    def write(self, batch_df: DataFrame, delivery: Delivery) -> None:
        """Write a reduced micro-batch, which is never empty."""

    def upkeep(self) -> None:
        """Run maintenance. Called every ``UPKEEP_SECONDS``, even when idle, and at the end of :meth:`catch_up`."""
        for table in self._tables:
            table.fold(BATCHES_PER_FOLD)

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Run a micro-batch every ``interval``, such as ``"30 seconds"``. If unset, process the backlog and stop."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._process)
        )
        query = start_query(self.spark, writer, self.progress.path, interval)
        Thread(
            target=self._tend, args=[query], name="clickloom-upkeep", daemon=True
        ).start()
        return query

    def catch_up(self, stream_df: DataFrame) -> Self:
        """Process all data that has arrived since the last run, blocking until done."""
        self.start(stream_df).awaitTermination()
        with self._one_upkeep:
            self.upkeep()
        return self

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark stores the query ID in the checkpoint, so it is stable across restarts.
        query_id = json.loads(self.progress.read_text("metadata"))["id"]
        with cached(self.reduce(batch_df)) as reduced_df:
            # The count also forces Spark to commit its state when every table skips a replayed batch.
            if reduced_df.count():
                self.write(reduced_df, Delivery(query_id, batch_id))

    def _tend(self, query: StreamingQuery) -> None:
        # Query failures are reported to the caller that started the query.
        with suppress(StreamingQueryException):
            while not query.awaitTermination(UPKEEP_SECONDS):
                try:
                    with self._one_upkeep:
                        self.upkeep()
                except Exception:
                    log.exception("upkeep failed, and will be tried again")
