"""Optional sinks for the main job. None reads the all-time counters, so cost scales with batch size, not store size."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators.layout import MINUTE_FAMILIES
from clickloom.operators.overview import build_live_overview
from clickloom.operators.snapshots import build_snapshot, unexpired_snapshots
from clickloom.sources.archive import Archive
from clickloom.sources.stores import LiveStore, overview_table, snapshot_table
from clickloom.storage.commits import Delivery
from clickloom.streaming import job


class CountedBatch(NamedTuple):
    """The input passed to each sink after a batch's counts are committed to the store."""

    events: DataFrame
    store: LiveStore
    written_at: datetime
    delivery: Delivery


class Sink(ABC):
    @abstractmethod
    def write(self, batch: CountedBatch) -> None:
        """Write a batch. Must be idempotent, since batches can be replayed."""

    def upkeep(self, store: LiveStore, now: datetime) -> None:
        """Run periodic maintenance. Does nothing by default."""


class ArchiveSink(Sink):
    """Appends a batch's events to the archive. Use ``repair_archive`` to backfill events missed by a failed write."""

    def __init__(self, spark: SparkSession, path: str):
        self._archive = Archive(spark, path)

    def write(self, batch: CountedBatch) -> None:
        self._archive.append(batch.events, batch.delivery)


class SnapshotSink(Sink):
    """Takes a snapshot after each batch. Expired snapshots are purged whenever the table is due for compaction."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = snapshot_table(spark, path)

    def write(self, batch: CountedBatch) -> None:
        error_counters_df = batch.store.counters(batch.written_at, ["error_rate"])
        self._table.upsert(
            build_snapshot(batch.store.summary(), error_counters_df, batch.written_at),
            batch.delivery,
        )

    def upkeep(self, store: LiveStore, now: datetime) -> None:
        if len(self._table.batches()) > job.BATCHES_PER_FOLD:
            self._table.retain(partial(unexpired_snapshots, as_of=now))


class OverviewSink(Sink):
    """Replaces the published overview after each batch."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = overview_table(spark, path)

    def write(self, batch: CountedBatch) -> None:
        minute_counters_df = batch.store.counters(batch.written_at, MINUTE_FAMILIES)
        self._table.replace(
            build_live_overview(batch.store.summary(), minute_counters_df),
            batch.delivery,
        )


class ServingSink(Sink):
    """Sends changed entries to serving stores through writer functions that upsert absolute values.

    Changes are queued in a transactional outbox, which is committed with the counts and cleared only after every
    writer succeeds. A failed write is therefore retried by the next batch or maintenance run, even after a restart.
    """

    def __init__(self, writers: Sequence[Callable[[DataFrame], None]]):
        self.receivers = list(writers)
        # Concurrent outbox flushes could overwrite a newer value with a stale one.
        self._one_delivery = Lock()

    def write(self, batch: CountedBatch) -> None:
        self.upkeep(batch.store, batch.written_at)

    def upkeep(self, store: LiveStore, now: datetime) -> None:
        with self._one_delivery:
            store.outbox.fold(job.BATCHES_PER_FOLD)
            latest_commit = store.commits.newest()
            if store.outbox.batches(latest_commit):
                for write_entries in self.receivers:
                    write_entries(store.undelivered(latest_commit, now))
                store.outbox.replace(None, at=latest_commit)
