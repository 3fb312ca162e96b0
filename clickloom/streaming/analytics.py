"""The main streaming job: consume the event topics, update the counters, and write to the optional sinks."""

import logging
from abc import abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit, pmod, xxhash64

from clickloom.functions.times import timestamp_literal
from clickloom.functions.topics import DEFAULT_PREFIX
from clickloom.operators.counters import DIMENSIONS, FAMILIES, running_totals
from clickloom.operators.layout import clear_all_time_expiry
from clickloom.operators.parsing import drop_nulls, classify_records
from clickloom.operators.retention import MINUTE_TTL_SECONDS
from clickloom.schemas import EVENT_COLUMNS
from clickloom.sources.archive import Archive
from clickloom.sources.key_value import export_entries, redis_connector
from clickloom.sources.stores import (
    EXPORT_DELIVERY,
    LiveStore,
    ServingTable,
    quarantine_table,
)
from clickloom.storage.commits import Delivery
from clickloom.storage.committed import CommittedTable
from clickloom.storage.open_table import OpenTable
from clickloom.streaming.job import StreamingJob
from clickloom.streaming.sinks import (
    ArchiveSink,
    CountedBatch,
    OverviewSink,
    ServingSink,
    Sink,
    SnapshotSink,
)

log = logging.getLogger(__name__)

SINK_FAILURES_SCHEMA = "batch_id bigint, sink string, failed_at timestamp, error string"

_INITIAL_COUNTERS_SCHEMA = "entity string, name string, n bigint, family string"


def wall_clock() -> datetime:
    return datetime.now(UTC)


@dataclass(frozen=True)
class AnalyticsSettings:
    """Analytics job settings. Setting a sink's destination enables it. ``minute_lifetime=None`` disables expiry."""

    topic_prefix: str = DEFAULT_PREFIX
    minute_lifetime: int | None = MINUTE_TTL_SECONDS
    archive_path: str | None = None
    snapshot_path: str | None = None
    overview_path: str | None = None
    serving_path: str | None = None
    redis_url: str | None = None

    @property
    def needs_totals(self) -> bool:
        return any(
            (self.snapshot_path, self.overview_path, self.serving_path, self.redis_url)
        )


class ConsumerJob(StreamingJob):
    """Base class for topic consumers. Routes invalid records to ``quarantine`` and valid events to ``consume``."""

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str,
        topic_prefix: str,
        event_columns: Sequence[str],
    ):
        super().__init__(spark, work_dir)
        self.topic_prefix = topic_prefix
        self.event_columns = event_columns
        self.quarantine = self.keep(quarantine_table(spark, f"{work_dir}/quarantine"))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return classify_records(stream_df, self.event_columns, self.topic_prefix)

    def write(self, batch_df: DataFrame, delivery: Delivery) -> None:
        any_invalid, any_valid = batch_df.agg(
            bool_or(~col("is_valid")), bool_or("is_valid")
        ).first()
        if any_invalid:
            self.quarantine.append(
                batch_df.filter(~col("is_valid")).hint("rebalance"), delivery
            )
        if any_valid:
            self.consume(batch_df, delivery)

    @abstractmethod
    def consume(self, batch_df: DataFrame, delivery: Delivery) -> None:
        """Write the rows where ``is_valid`` is true. The batch is unfiltered but has at least one valid row."""


class AnalyticsJob(ConsumerJob):
    """Aggregates topic records into a :class:`LiveStore`.

    A failure to write the counts stops the job. A failure in one of the ``sinks`` is logged and recorded in
    ``failures``; the job continues, and the sink is retried on the next batch.

    Most sinks need the running totals of the counters that a batch updated. If such a sink is enabled on the first
    run, the totals are kept in Spark's state store, where a batch accesses only its own keys. Spark cannot add state
    to an existing query, so if such a sink is only enabled later, each batch looks up its totals in ``store`` instead.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str,
        settings: AnalyticsSettings | None = None,
        clock: Callable[[], datetime] = wall_clock,
    ):
        self.settings = settings = settings or AnalyticsSettings()
        required_cols = EVENT_COLUMNS if settings.archive_path else (*DIMENSIONS, "ts")
        super().__init__(spark, work_dir, settings.topic_prefix, required_cols)
        self.clock = clock
        self.store = self.keep(
            LiveStore(spark, f"{work_dir}/counters", settings.minute_lifetime)
        )
        self.failures = self.keep(
            CommittedTable(spark, f"{work_dir}/sink_failures", SINK_FAILURES_SCHEMA)
        )
        self.serving = (
            self.keep(ServingTable(spark, settings.serving_path))
            if settings.serving_path
            else None
        )
        self.sinks = self._optional_sinks()
        self._opening = OpenTable(
            spark, f"{work_dir}/opening_counters", _INITIAL_COUNTERS_SCHEMA, ["family"]
        )

    def start_from(self, export_df: DataFrame) -> None:
        """Bootstrap the counters and the serving table from a store export. Call before the job's first run."""
        self.store.start_from(export_df)
        if self.serving and not self.progress.has():
            self.serving.replace(clear_all_time_expiry(export_df), EXPORT_DELIVERY)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        records_df = super().prepare(self.store.unrestored(stream_df))
        if not self.progress.has("metadata") and self.settings.needs_totals:
            if self.store.all_time.batches():
                self._opening.append(
                    self.store.all_time.counters(FAMILIES), Delivery("store")
                )
            self.progress.create_text("keeps_totals", "")
        if not self.progress.has("keeps_totals"):
            return records_df
        totals_df = running_totals(
            records_df.filter("is_valid"), self._opening.stream()
        )
        return records_df.unionByName(totals_df, allowMissingColumns=True)

    def consume(self, batch_df: DataFrame, delivery: Delivery) -> None:
        events_df = batch_df.filter("is_valid").select(*self.event_columns)
        totals_df = None
        if "is_new" in batch_df.columns:
            totals_df = drop_nulls(batch_df, "family").select(
                "family", "entity", "name", "n", "is_new"
            )
        elif self.settings.needs_totals:
            totals_df = self.store.totals_with(events_df)
        batch = CountedBatch(events_df, self.store, self.clock(), delivery)
        self.store.add_events(
            events_df,
            batch.written_at,
            delivery,
            totals_df,
            for_serving="serving" in self.sinks,
        )
        for name, sink in self.sinks.items():
            with self._outlasting(name, delivery.number):
                sink.write(batch)

    def upkeep(self) -> None:
        for name, sink in self.sinks.items():
            with self._outlasting(name):
                sink.upkeep(self.store, self.clock())
        super().upkeep()

    def _optional_sinks(self) -> dict[str, Sink]:
        settings = self.settings
        sink_configs = {
            "archive": (ArchiveSink, settings.archive_path),
            "snapshot": (SnapshotSink, settings.snapshot_path),
            "overview": (OverviewSink, settings.overview_path),
        }
        sinks = {
            name: sink_cls(self.spark, path)
            for name, (sink_cls, path) in sink_configs.items()
            if path
        }
        writers = [self.serving.upsert] if self.serving else []
        if settings.redis_url:
            writers.append(
                partial(export_entries, connect=redis_connector(settings.redis_url))
            )
        return sinks | ({"serving": ServingSink(writers)} if writers else {})

    @contextmanager
    def _outlasting(
        self, sink_name: str, batch_id: int | None = None
    ) -> Iterator[None]:
        """Log, record and suppress a sink failure. ``batch_id`` is ``None`` during maintenance."""
        try:
            yield
        except Exception as error:
            log.exception(
                "sink %s failed in batch %s; the counts are stored", sink_name, batch_id
            )
            failure_df = self.spark.range(1, numPartitions=1).select(
                lit(batch_id).alias("batch_id"),
                lit(sink_name).alias("sink"),
                timestamp_literal(self.clock()).alias("failed_at"),
                lit(f"{type(error).__name__}: {error}").alias("error"),
            )
            self.failures.append(failure_df)


class ArchiveJob(ConsumerJob):
    """Archives every consumed event. Unlike the optional sink, it has its own checkpoint, so it never skips a batch.

    Each batch is committed in ``deliveries`` chunks, so a crash during a large batch only requires rewriting the
    chunk in progress. The number of chunks must not change while a batch is partially committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str,
        archive: Archive | None = None,
        topic_prefix: str = DEFAULT_PREFIX,
        deliveries: int = 1,
    ):
        super().__init__(spark, work_dir, topic_prefix, EVENT_COLUMNS)
        self.archive = archive or Archive(spark, f"{work_dir}/archive")
        self.deliveries = deliveries

    def consume(self, batch_df: DataFrame, delivery: Delivery) -> None:
        chunk_col = pmod(xxhash64("user_id", "timestamp_text"), self.deliveries)
        for chunk_id in range(self.deliveries):
            events_df = batch_df.filter(col("is_valid") & (chunk_col == chunk_id))
            self.archive.append(
                events_df, Delivery(f"{delivery.source}/{chunk_id}", delivery.number)
            )
