"""Replay jobs that reconstruct historical store state from the log and recorded batch processing times."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_micros

from clickloom.functions.times import parse_event_time, timestamp_literal
from clickloom.operators import positions, retention, snapshots
from clickloom.operators.counters import DIMENSIONS
from clickloom.operators.parsing import consumed_events
from clickloom.operators.retention import MINUTE_TTL_SECONDS
from clickloom.operators.skew import lookup_join
from clickloom.sources.stores import LiveStore, snapshot_table
from clickloom.sources.tables import read_for_parsing, read_table
from clickloom.storage.workspace import job_folder, materialize
from clickloom.streaming.job import progress_folder

SUMMARY_ENDPOINT = "/analytics/summary"


def batch_touched_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minute windows updated by each batch, with the increments and resulting totals.

    Traces a window's metrics back to the batches that produced them. TTL expiry is ignored.
    """
    return retention.touched_windows(_read_processed_events(spark, data_dir))


def late_event_merge(
    spark: SparkSession, data_dir: str, *, lifetime: int = MINUTE_TTL_SECONDS
) -> DataFrame:
    """Return each minute window's retention periods, as late events refresh its TTL or recreate it after expiry.

    A recreated window showed only partial counts on the dashboard. ``merged_later`` counts the events that arrived
    after a period's first write.
    """
    return retention.minute_lives(
        retention.aggregate_counter_writes(_read_processed_events(spark, data_dir)),
        lifetime,
    )


def lifetime_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    lifetimes: Sequence[int] = (300, 900, 3_600, 10_800, 86_400),
) -> DataFrame:
    """Compare candidate TTLs for minute windows by number of restarts and storage usage.

    Returns one row per TTL, in seconds. ``key_hours`` is the total retention time across all windows.
    """
    return retention.compare_ttls(
        retention.aggregate_counter_writes(_read_processed_events(spark, data_dir)),
        lifetimes,
    )


def retained_error_windows(
    spark: SparkSession, data_dir: str, *, lifetime: int = MINUTE_TTL_SECONDS
) -> DataFrame:
    """Reconstruct the error timeline as of each hour boundary.

    Returns one row per hour (``as_of``) and unexpired minute window, with counts since the window's last restart.
    This reproduces what the dashboard showed at the time, which cannot be derived from the archive.
    """
    return retention.retained_error_windows(
        _read_processed_events(spark, data_dir), lifetime
    )


def retained_throughput(
    spark: SparkSession, data_dir: str, *, lifetime: int = MINUTE_TTL_SECONDS
) -> DataFrame:
    """Reconstruct throughput by event type as of each hour boundary.

    A late event refreshes only its own type's TTL, so a window can have fewer events here than in the error timeline.
    """
    return retention.retained_throughput(
        _read_processed_events(spark, data_dir), lifetime
    )


def retained_unique_users(
    spark: SparkSession, data_dir: str, *, lifetime: int = MINUTE_TTL_SECONDS
) -> DataFrame:
    """Return the exact distinct user count of each unexpired minute window as of each hour boundary.

    As in the store, only users seen since the window's last restart are counted.
    """
    return retention.retained_unique_users(
        _read_processed_events(spark, data_dir), lifetime
    )


def restore_live_store(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    as_of: datetime | None = None,
    lifetime: int = MINUTE_TTL_SECONDS,
) -> DataFrame:
    """Rebuild the main job's store, including minute keys, as of a given time (by default, the last batch).

    Writes the store and its consumed offsets to the main job's store path, so the job can start in the same
    ``work_dir`` and count only the remaining records. The job must not have run there before. Returns the store in
    key-value layout.
    """
    job_dir = job_folder(spark, work_dir)
    batch_times = read_table(spark, data_dir, "micro_batches")
    if progress_folder(spark, job_dir).has():
        raise ValueError(
            f"a job has run in {job_dir} and would not read the log again; restore to a new folder"
        )
    if as_of is None:
        last_batch_micros = batch_times.agg(F.max(unix_micros("processed_at"))).first()[
            0
        ]
        as_of = datetime.fromtimestamp(0, UTC) + timedelta(
            microseconds=last_batch_micros or 0
        )
    is_consumed = coalesce(col("processed_at") <= timestamp_literal(as_of), lit(False))
    # Derive counts and offsets from the same file listing, since the log may still be growing.
    log = read_for_parsing(spark, data_dir, "topic_records")
    records = lookup_join(log, batch_times, ["batch_id"], ["record_offset"], "left")
    events = materialize(
        consumed_events(records.filter(is_consumed)).select(
            *DIMENSIONS, "ts", "processed_at"
        )
    )
    store = LiveStore(spark, f"{job_dir}/counters", lifetime)
    store.restore(
        events,
        positions.get_consumed_positions(records.withColumn("is_taken", is_consumed)),
    )
    return store.entries(as_of)


def latest_window_metrics(
    spark: SparkSession, data_dir: str, *, lifetime: int = MINUTE_TTL_SECONDS
) -> DataFrame:
    """Return the retained error count and the latest window's metrics as of each logged summary call.

    The latest window is the unexpired minute with the greatest event time. A single producer whose clock runs ahead
    can therefore pin it for a full TTL, which is visible in ``latest_minute``.
    """
    calls = read_table(spark, data_dir, "dashboard_calls").filter(
        col("endpoint") == SUMMARY_ENDPOINT
    )
    return retention.latest_window_metrics(
        calls, _read_processed_events(spark, data_dir), lifetime
    )


def metric_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    lifetime: int = MINUTE_TTL_SECONDS,
) -> DataFrame:
    """Backfill snapshots of cumulative metrics and breakdowns, one for each second with a write.

    Covers periods when snapshots were disabled. Event and user counts never decrease; ``total_errors`` and
    ``error_rate`` reflect only unexpired minute windows. ``ttl`` is the snapshot's expiry time in epoch seconds.
    """
    table = snapshot_table(spark, f"{job_folder(spark, work_dir)}/snapshots")
    table.upsert(
        snapshots.backfill_snapshots(_read_processed_events(spark, data_dir), lifetime)
    )
    return table.read().select(
        parse_event_time("sk").alias("snapshot_ts"), *snapshots.METRICS, "ttl"
    )


def snapshot_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative count of each event type and device at every snapshot.

    Values are forward-filled into all later snapshots, so stacked charts have no gaps.
    """
    return snapshots.backfill_breakdowns(_read_processed_events(spark, data_dir))


def _read_processed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    events = consumed_events(read_for_parsing(spark, data_dir, "topic_records"))
    return retention.with_processing_time(
        events, read_table(spark, data_dir, "micro_batches")
    )
