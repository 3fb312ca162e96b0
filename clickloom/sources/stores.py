"""Stores maintained by the jobs: all-time counters, per-minute counters, snapshots and quarantined records."""

from collections.abc import Collection
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, lit

from clickloom.functions.times import timestamp_literal
from clickloom.operators import live_minutes, positions, summary
from clickloom.operators.counters import FAMILIES, count_events
from clickloom.operators.layout import (
    ALL_FAMILIES,
    ENTRY_KEY,
    add_entries,
    decode_counters,
    encode_counters,
    in_shards,
    shard_columns,
    filter_unexpired,
)
from clickloom.operators.overview import OVERVIEW_SCHEMA
from clickloom.operators.parsing import drop_nulls, with_minute_window
from clickloom.operators.retention import MINUTE_TTL_SECONDS
from clickloom.operators.snapshots import SNAPSHOT_KEY
from clickloom.schemas import (
    COUNTER_ENTRIES_SCHEMA,
    VALIDATION_ERRORS_TYPE,
    RECORD_KEY_SCHEMA,
    SNAPSHOTS_SCHEMA,
)
from clickloom.storage.commits import CommitLog, Delivery, Marker
from clickloom.storage.committed import CommittedTable
from clickloom.storage.keyed import KeyedTable
from clickloom.storage.workspace import materialize

QUARANTINED_RECORDS_SCHEMA = f"{RECORD_KEY_SCHEMA}, appended_at timestamp, payload binary, faults {VALIDATION_ERRORS_TYPE}"
EXPORT_DELIVERY = Delivery("exported_store")

# Each row is either an all-time entry with its new amount or a minute window whose entries changed.
_CHANGES_SCHEMA = (
    "counter_key string, counter_field string, window_start timestamp, amount bigint"
)


class CounterTable(CommittedTable):
    """Counter entries in the key-value layout. Each delivery is applied atomically and exactly once."""

    def __init__(
        self, spark: SparkSession, path: str, commits: CommitLog | None = None
    ):
        super().__init__(
            spark,
            path,
            COUNTER_ENTRIES_SCHEMA,
            add_entries,
            shard_columns(),
            ["counter_key"],
            commits=commits,
        )

    def counters(
        self,
        families: Collection[str],
        entity: str | None = None,
        at: Marker | None = None,
    ) -> DataFrame:
        """Read the counters in ``families``, optionally for one entity. Other families and buckets are pruned."""
        return decode_counters(
            self.read(in_shards(families, entity), at), families, entity
        )

    def add_events(self, events: DataFrame, delivery: Delivery) -> None:
        self.append(_encode_without_expiry(count_events(events)), delivery)

    def rebuild(self, events: DataFrame, delivery: Delivery | None = None) -> None:
        """Replace every entry with the all-time counts of ``events``."""
        self.replace(_encode_without_expiry(count_events(events)), delivery)

    def subtract(self, counters: DataFrame) -> None:
        """Rewrite the table with ``counters`` subtracted, dropping entries that are no longer positive."""
        marker = self.commits.newest()
        decrements = _encode_without_expiry(counters.withColumn("n", -col("n")))
        self.replace(
            add_entries(self.read(at=marker).unionByName(decrements)).filter(
                col("amount") > 0
            ),
            at=marker,
        )


class LiveStore:
    """All-time and per-minute counters for the dashboard. A ``lifetime`` of ``None`` disables expiry.

    All tables commit under one marker, so readers never see a partial batch. The store can also hold a small counter
    summary, an outbox of changes pending for a serving store, and the log offsets consumed by a restore.
    """

    def __init__(
        self, spark: SparkSession, path: str, lifetime: int | None = MINUTE_TTL_SECONDS
    ):
        self.lifetime = lifetime
        self.commits = CommitLog(spark, path)
        make_table = partial(CommittedTable, spark, commits=self.commits)
        self.all_time = CounterTable(spark, f"{path}/all_time", self.commits)
        merge = partial(live_minutes.merge_counts, lifetime=lifetime)
        self.minutes = make_table(
            f"{path}/minutes", live_minutes.MINUTE_COUNTS_SCHEMA, merge
        )
        self.outbox = make_table(f"{path}/outbox", _CHANGES_SCHEMA, _latest_amounts)
        self._summary = make_table(f"{path}/summary", summary.SUMMARY_SCHEMA)
        self._positions = make_table(f"{path}/positions", positions.POSITIONS_SCHEMA)

    def start_from(self, exported: DataFrame) -> None:
        """Initialize an empty store from exported counts. Repeated calls have no effect."""
        if self.commits.newest().has_taken(EXPORT_DELIVERY):
            return
        if self.commits.newest().version:
            raise ValueError("only an empty store can start from an export")
        all_time = self.all_time.replacement(
            _encode_without_expiry(decode_counters(exported, FAMILIES))
        )
        minutes = self.minutes.replacement(
            live_minutes.from_entries(exported, self.lifetime or MINUTE_TTL_SECONDS)
        )
        self.commits.commit([all_time, minutes], EXPORT_DELIVERY)

    def add_events(
        self,
        events: DataFrame,
        processed_at: datetime,
        delivery: Delivery,
        totals: DataFrame | None = None,
        for_serving: bool = False,
    ) -> None:
        """Add a batch of events to the counters, unless its delivery is already committed.

        ``totals`` holds the all-time counters that the batch changes, with their updated ``n`` and an ``is_new`` flag.
        It is used to update the summary, and the outbox if ``for_serving`` is set, without reading the counters.
        """
        if self.commits.newest().has_taken(delivery):
            return
        changes = [
            self.all_time.addition(_encode_without_expiry(count_events(events))),
            self.minutes.addition(
                live_minutes.aggregate_by_minute(
                    events.withColumn("processed_at", timestamp_literal(processed_at))
                )
            ),
            self._summary.replacement(
                None
                if totals is None
                else summary.update_summary(self.summary(), totals, events)
            ),
        ]
        if for_serving:
            minutes = with_minute_window(events).select("window_start").distinct()
            changes.append(
                self.outbox.addition(
                    encode_counters(totals).unionByName(
                        minutes, allowMissingColumns=True
                    )
                )
            )
        self.commits.commit(changes, delivery)

    def totals_with(self, events: DataFrame) -> DataFrame:
        """Compute ``totals`` for an uncommitted batch by adding its counts to the stored counters."""
        increments = _encode_without_expiry(count_events(events))
        stored = self.all_time.read_keys(increments.select(*ENTRY_KEY)).withColumn(
            "is_new", lit(False)
        )
        by_key = stored.unionByName(increments.withColumn("is_new", lit(True))).groupBy(
            *ENTRY_KEY
        )
        entries = by_key.agg(
            F.sum("amount").alias("amount"), bool_and("is_new").alias("is_new")
        )
        return decode_counters(entries, FAMILIES, keep=["is_new"])

    def restore(self, events: DataFrame, consumed_positions: DataFrame) -> None:
        """Rebuild the store from ``events``, using each event's ``processed_at`` as its write time."""
        partial_counts = materialize(live_minutes.aggregate_by_minute(events))
        self.commits.commit(
            [
                self.all_time.replacement(_encode_without_expiry(count_events(events))),
                self.minutes.replacement(
                    live_minutes.merge_counts(partial_counts, self.lifetime)
                ),
                self._positions.replacement(consumed_positions),
                self._summary.replacement(None),
            ]
        )

    def unrestored(self, records: DataFrame) -> DataFrame:
        """Filter out records already counted by a restore. Accepts batch or streaming DataFrames."""
        return (
            positions.filter_unconsumed(records, self._positions.read())
            if self._positions.batches()
            else records
        )

    def entries(self, as_of: datetime) -> DataFrame:
        """Return all entries that are unexpired at ``as_of``, in the key-value layout."""
        marker = self.commits.newest()
        return self.all_time.read(at=marker).unionByName(
            self._as_entries(self.minutes.read(at=marker), as_of)
        )

    def undelivered(self, at: Marker, as_of: datetime) -> DataFrame:
        """Return the entries pending in the outbox, with total amounts rather than deltas."""
        changes = self.outbox.read(at=at)
        # Filter on the key so Parquet can skip files of all-time entries. Timestamp columns may lack statistics.
        changed_minutes = drop_nulls(
            changes.filter(col("counter_key").isNull()), "window_start"
        )
        minutes = self.minutes.read_keys(changed_minutes.select("window_start"))
        all_time = drop_nulls(changes, "counter_key").drop("window_start")
        return self._as_entries(minutes, as_of).unionByName(
            all_time, allowMissingColumns=True
        )

    def counters(
        self,
        as_of: datetime,
        families: Collection[str] = ALL_FAMILIES,
        entity: str | None = None,
    ) -> DataFrame:
        """Read report input: the counters in ``families`` unexpired at ``as_of``, optionally for one entity."""
        marker = self.commits.newest()
        all_time = [family for family in families if family in FAMILIES]
        if len(all_time) == len(families):
            return self.all_time.counters(families, entity, marker)
        minutes = decode_counters(
            self._as_entries(self.minutes.read(at=marker), as_of), families, entity
        )
        return (
            minutes.unionByName(self.all_time.counters(all_time, entity, marker))
            if all_time
            else minutes
        )

    def summary(self) -> DataFrame:
        """Return the stored summary of the all-time counters, or compute it if none is stored."""
        return (
            self._summary.read()
            if self._summary.batches()
            else summary.summarise(self.all_time.counters)
        )

    def fold(self, more_than: int = 1) -> None:
        for table in (self.all_time, self.minutes, self._summary):
            table.fold(more_than)

    def _as_entries(self, minutes: DataFrame, as_of: datetime) -> DataFrame:
        return filter_unexpired(live_minutes.to_entries(minutes, self.lifetime), as_of)


class ServingTable(KeyedTable):
    """A file-backed serving store. Entries are upserted rather than incremented, so writes are idempotent."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, COUNTER_ENTRIES_SCHEMA, ENTRY_KEY, shard_columns()
        )

    def counters(
        self,
        as_of: datetime,
        families: Collection[str] = ALL_FAMILIES,
        entity: str | None = None,
    ) -> DataFrame:
        """Read the counters that are unexpired at ``as_of``. See :meth:`LiveStore.counters`."""
        return decode_counters(
            filter_unexpired(self.read(in_shards(families, entity)), as_of),
            families,
            entity,
        )


def snapshot_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the snapshot table, keyed by second. A later snapshot overwrites an earlier one in the same second."""
    return KeyedTable(spark, path, SNAPSHOTS_SCHEMA, SNAPSHOT_KEY)


def overview_table(spark: SparkSession, path: str) -> CommittedTable:
    """Return the table that holds the published overview as a single JSON document."""
    return CommittedTable(spark, path, OVERVIEW_SCHEMA, file_format="json")


def quarantine_table(spark: SparkSession, path: str) -> CommittedTable:
    """Return the table of records with invalid payloads, including their log positions and validation errors."""
    return CommittedTable(spark, path, QUARANTINED_RECORDS_SCHEMA)


def _encode_without_expiry(counters: DataFrame) -> DataFrame:
    return encode_counters(counters, lit(None).cast("timestamp").alias("expires_at"))


def _latest_amounts(changes: DataFrame) -> DataFrame:
    """Return the latest amount per entry. All-time amounts only increase, so the maximum is the latest."""
    return changes.groupBy(*ENTRY_KEY, "window_start").agg(
        F.max("amount").alias("amount")
    )
