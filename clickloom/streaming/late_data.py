"""Event stream jobs that keep their state in tables because watermarks cannot express their late-data policies.

A watermark tracks the maximum event time, so one producer with a clock ten years ahead would make every other event
late. These jobs instead use each event's own delay or recorded processing times, or allow unbounded lateness.
"""

from collections.abc import Callable
from functools import partial
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from clickloom.functions.aggregates import sum_columns, count_total_and_errors
from clickloom.functions.rates import is_error
from clickloom.functions.times import HOUR, MINUTE, tumbling_window_index, add_seconds
from clickloom.operators import retention, sessions, submissions
from clickloom.operators.parsing import RECORD_KEY, with_minute_window
from clickloom.operators.visits import VISIT_KEY
from clickloom.schemas import EVENT_COLUMNS, EVENTS_SCHEMA, RECORD_KEY_SCHEMA
from clickloom.storage.commits import CommitLog, Delivery
from clickloom.storage.committed import CommittedTable
from clickloom.storage.keyed import KeyedTable
from clickloom.storage.workspace import cached
from clickloom.streaming.job import StreamingJob

MAX_LISTED_CELLS = 2_000

_NUM_VISIT_BUCKETS = 8


class BoundedLateness(StreamingJob):
    """Counts events per minute, routing those that reached the log over ``bound`` seconds late to ``late_events``."""

    def __init__(self, spark: SparkSession, work_dir: str, bound: int | None = HOUR):
        super().__init__(spark, work_dir)
        self.bound = bound
        counts_schema = (
            "window_start timestamp, counted bigint, errors bigint, too_late bigint"
        )
        self.table = self.keep(
            CommittedTable(spark, f"{work_dir}/table", counts_schema, self._add_up)
        )
        late_events_schema = (
            f"{RECORD_KEY_SCHEMA}, appended_at timestamp, {EVENTS_SCHEMA}"
        )
        self.late_events = self.keep(
            CommittedTable(spark, f"{work_dir}/late_events", late_events_schema)
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        is_late = (
            lit(False)
            if self.bound is None
            else col("appended_at") > add_seconds("ts", self.bound)
        )
        return with_minute_window(stream_df).select(
            "window_start",
            (~is_late).cast("bigint").alias("counted"),
            (~is_late & is_error()).cast("bigint").alias("errors"),
            is_late.cast("bigint").alias("too_late"),
            when(is_late, struct(*RECORD_KEY, "appended_at", *EVENT_COLUMNS)).alias(
                "event"
            ),
        )

    def write(self, batch_df: DataFrame, delivery: Delivery) -> None:
        self.late_events.append(
            batch_df.filter(col("too_late") > 0).select("event.*"), delivery
        )
        self.table.append(self._add_up(batch_df), delivery)

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        return df.groupBy("window_start").agg(
            *sum_columns("counted", "errors", "too_late")
        )


class UserSessions(StreamingJob):
    """Sessionizes events by user. Each batch appends its sessions, which merge with any they extend or bridge."""

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str,
        gap: int = sessions.SESSION_GAP_SECONDS,
    ):
        super().__init__(spark, work_dir)
        self.gap = gap
        merge = partial(sessions.merge_sessions, gap=gap)
        self.table = self.keep(
            CommittedTable(spark, f"{work_dir}/table", sessions.SESSIONS_SCHEMA, merge)
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("user_id", "event_type", "ts")

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return sessions.session_totals(batch_df, self.gap)

    def write(self, batch_df: DataFrame, delivery: Delivery) -> None:
        self.table.append(batch_df, delivery)


class ErrorsAfterSubmit(StreamingJob):
    """Finds submissions followed by errors, regardless of arrival order.

    Submissions and errors are partitioned by ``cell``, which combines the hour with a hash bucket of the visit key.
    Each batch reads the relevant partitions and recomputes only the affected visits and minutes.
    """

    def __init__(self, spark: SparkSession, work_dir: str, within: int = MINUTE):
        super().__init__(spark, work_dir)
        self.within = within
        self.table = self.keep(
            KeyedTable(
                spark, f"{work_dir}/table", submissions.MATCHES_SCHEMA, RECORD_KEY
            )
        )
        layout = {"cell": self._cell(tumbling_window_index("ts", HOUR))}
        self._signals = self.keep(
            CommittedTable(
                spark, f"{work_dir}/signals", submissions.SIGNALS_SCHEMA, layout=layout
            )
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return submissions.extract_signals(stream_df)

    def write(self, batch_df: DataFrame, delivery: Delivery) -> None:
        self._signals.append(batch_df, delivery)
        hours = sequence(
            *(
                tumbling_window_index(add_seconds("ts", factor * self.within), HOUR)
                for factor in (-2, 2)
            )
        )
        signals_df = _read_partitions(
            self._signals, batch_df.select(explode(transform(hours, self._cell)))
        )
        with cached(
            submissions.find_affected_signals(signals_df, batch_df, self.within)
        ) as affected_df:
            self.table.upsert(
                submissions.errors_after_submit(affected_df, self.within), delivery
            )

    @staticmethod
    def _cell(hour: Column) -> Column:
        return (
            hour * _NUM_VISIT_BUCKETS + pmod(xxhash64(*VISIT_KEY), _NUM_VISIT_BUCKETS)
        ).cast("string")


class WindowExpiry(StreamingJob):
    """Maintains the unexpired minute windows, using recorded processing times that ``read_clock`` reloads per call.

    Records and clock rows may arrive in any order. Each micro-batch is aggregated to one row per recorded batch and
    window. That row is appended to a journal and stays pending until its clock row arrives. Its window is then
    replayed from the journal in processing-time order; the journal is partitioned by hour, so other hours are pruned.
    Expired windows are evicted whenever the clock advances, even if no records arrived.
    """

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str,
        read_clock: Callable[[], DataFrame],
        lifetime: int = retention.MINUTE_TTL_SECONDS,
    ):
        super().__init__(spark, work_dir)
        self.read_clock = read_clock
        self.lifetime = lifetime
        self._commits = CommitLog(spark, work_dir)
        self._one_change = Lock()
        self._clock_rows = None
        make_table = partial(CommittedTable, spark, commits=self._commits)
        key_schema = "batch_id bigint, window_start timestamp"
        window_schema = (
            "window_start timestamp, total bigint, errors bigint, expires_at timestamp"
        )
        self.table = make_table(f"{work_dir}/table", window_schema)
        self._cell = tumbling_window_index("window_start", HOUR).cast("string")
        journal_schema = f"{key_schema}, added bigint, added_errors bigint"
        self._journal = make_table(
            f"{work_dir}/journal", journal_schema, layout={"cell": self._cell}
        )
        self._waiting = make_table(f"{work_dir}/waiting", key_schema)
        for table in (self.table, self._journal, self._waiting):
            self.keep(table)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            with_minute_window(stream_df)
            .filter(col("batch_id").isNotNull())
            .select("batch_id", "window_start", "event_type")
        )

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy("batch_id", "window_start").agg(
            *count_total_and_errors("added", "added_errors")
        )

    def write(self, batch_df: DataFrame, delivery: Delivery) -> None:
        with self._one_change:
            if not self.table.has_taken(delivery):
                self._commits.commit(
                    [
                        self._journal.addition(batch_df),
                        self._waiting.addition(batch_df),
                    ],
                    delivery,
                )
            self._advance(self.read_clock())

    def upkeep(self) -> None:
        with self._one_change:
            clock_df = self.read_clock()
            if clock_df.count() != self._clock_rows:
                self._advance(clock_df)
        super().upkeep()

    def _advance(self, clock_df: DataFrame) -> None:
        pending_df = self._waiting.read()
        ready_windows_df = (
            pending_df.join(clock_df, "batch_id", "left_semi")
            .select("window_start")
            .distinct()
        )
        journal_df = _read_partitions(
            self._journal, ready_windows_df.select(self._cell)
        )
        writes_df = journal_df.join(ready_windows_df, "window_start", "left_semi").join(
            clock_df, "batch_id"
        )
        replayed_df = retention.minute_lives(writes_df, self.lifetime).select(
            *self.table.schema.names
        )
        windows_df = (
            self.table.read()
            .join(ready_windows_df, "window_start", "left_anti")
            .union(replayed_df)
        )
        unexpired_df = windows_df.filter(
            col("expires_at") > clock_df.agg(F.max("processed_at")).scalar()
        )
        still_pending_df = pending_df.join(clock_df, "batch_id", "left_anti")
        self._commits.commit(
            [
                self.table.replacement(unexpired_df),
                self._waiting.replacement(still_pending_df),
            ]
        )
        self._clock_rows = clock_df.count()


def _read_partitions(table: CommittedTable, partitions_df: DataFrame) -> DataFrame:
    """Read the partitions listed in a single-column DataFrame, or the full table if over ``MAX_LISTED_CELLS``."""
    partitions = [
        value
        for (value,) in partitions_df.distinct().limit(MAX_LISTED_CELLS + 1).collect()
    ]
    return table.read(
        col("cell").isin(partitions) if len(partitions) <= MAX_LISTED_CELLS else None
    )
