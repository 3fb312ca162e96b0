"""Streaming jobs that process all available log records, then read back and return their output tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from clickloom.functions.times import HOUR
from clickloom.functions.topics import DEFAULT_PREFIX
from clickloom.operators import drilldowns, overview
from clickloom.operators.counters import FAMILIES
from clickloom.operators.layout import encode_counters
from clickloom.operators.parsing import consumed_events
from clickloom.operators.retention import MINUTE_TTL_SECONDS
from clickloom.operators.sessions import SESSION_GAP_SECONDS
from clickloom.sources.stores import overview_table
from clickloom.sources.tables import read_table, stream_table
from clickloom.sources.topics import TopicFolders
from clickloom.storage.workspace import job_folder
from clickloom.streaming import late_data, live_tables
from clickloom.streaming.analytics import AnalyticsJob, AnalyticsSettings, ArchiveJob
from clickloom.streaming.publisher import start_publisher


def stream_analytics_job(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    prefix: str = DEFAULT_PREFIX,
    archive_path: str | None = None,
    snapshot_path: str | None = None,
) -> DataFrame:
    """Run the main job with expiry disabled, and return its exact counters with each key's serving TTL.

    Returns one row per key and field: the eleven all-time counter families, plus per-minute type and error counts.
    Per-minute distinct user estimates are stored but not returned. Setting an optional sink's path enables it.
    """
    settings = AnalyticsSettings(
        prefix,
        minute_lifetime=None,
        archive_path=archive_path,
        snapshot_path=snapshot_path,
    )
    job = AnalyticsJob(spark, job_folder(spark, work_dir), settings).catch_up(
        _read_record_stream(spark, data_dir)
    )
    counters = job.store.counters(
        job.clock(), [*FAMILIES, "event_counts", "error_rate"]
    )
    return encode_counters(
        counters,
        when(col("window_label").isNotNull(), MINUTE_TTL_SECONDS).alias("ttl_seconds"),
    )


def stream_live_dashboard(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Republish the overview and take a snapshot after every batch, using wall-clock time; return the final metrics.

    Runs the main job in its production configuration and stops once it has caught up. The output schema matches
    ``dashboard_summary``.
    """
    job_dir = job_folder(spark, work_dir)
    settings = AnalyticsSettings(
        snapshot_path=f"{job_dir}/snapshots", overview_path=f"{job_dir}/overview"
    )
    AnalyticsJob(spark, job_dir, settings).catch_up(
        _read_record_stream(spark, data_dir)
    )
    return overview.flatten_overview(
        overview_table(spark, settings.overview_path).read()
    )


def stream_serving_store(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Sync the counters to a separate serving store, and serve the logged drill-down requests from that store only.

    Both stores are bootstrapped from the exported counters. Each batch syncs only changed entries, and failed writes
    are retried later. Returns one row per entry of each requested entity, ranked within its facet.
    """
    job_dir = job_folder(spark, work_dir)
    job = AnalyticsJob(
        spark, job_dir, AnalyticsSettings(serving_path=f"{job_dir}/serving")
    )
    job.start_from(read_table(spark, data_dir, "stored_counters"))
    counters = job.catch_up(_read_record_stream(spark, data_dir)).serving.counters(
        job.clock(), drilldowns.DRILLDOWN_FAMILIES
    )
    return drilldowns.get_lookup_entries(
        read_table(spark, data_dir, "dashboard_calls"), counters
    )


def requests_to_dashboard(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Run the pipeline end to end: requests to topics, topics to counters, and counters to headline metrics.

    The single output row is read from the stored counters with expiry disabled, so it shows whether any stage lost
    data. ``total_errors`` is derived from minute windows, so it excludes errors without an event time.
    """
    job_dir = job_folder(spark, work_dir)
    topics = TopicFolders(spark, f"{job_dir}/topics")
    start_publisher(
        stream_table(spark, data_dir, "ingest_requests"), topics, f"{job_dir}/publisher"
    ).awaitTermination()
    job = AnalyticsJob(
        spark, f"{job_dir}/analytics", AnalyticsSettings(minute_lifetime=None)
    )
    job.catch_up(topics.subscribe())
    return overview.headline_metrics(partial(job.store.counters, job.clock()))


def stream_archive_events(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Append every consumed event to the archive, partitioned by event type and date.

    Nothing is dropped, so counters can always be rebuilt: duplicates are retained, late events are partitioned by
    event date, and events without an event time get a null ``event_date``. Invalid payloads are quarantined.
    """
    return (
        ArchiveJob(spark, job_folder(spark, work_dir))
        .catch_up(_read_record_stream(spark, data_dir))
        .archive.read()
    )


def stream_window_event_counts(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Maintain event counts per minute and event type.

    This table feeds the throughput chart. Late events update the row for their event-time window.
    """
    job = live_tables.WindowEventCounts(spark, job_folder(spark, work_dir))
    return job.catch_up(_read_event_stream(spark, data_dir)).table.read()


def stream_window_unique_users(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Maintain an approximate distinct user count per minute.

    Users are deduplicated across batches, using only a small sketch per minute.
    """
    job = live_tables.WindowUniqueUsers(spark, job_folder(spark, work_dir))
    return job.catch_up(_read_event_stream(spark, data_dir)).table.read()


def stream_error_alerts(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Maintain a table of minutes whose error rate exceeds the danger threshold.

    A minute has a row only while its error rate is above 5%, so an alerting system can monitor the table directly.
    """
    job = live_tables.ErrorAlerts(spark, job_folder(spark, work_dir))
    return job.catch_up(_read_event_stream(spark, data_dir)).table.read()


def stream_user_totals(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Maintain running totals per user.

    Returns one row per user with ``total``, ``errors``, and the earliest and latest event times. Both times are null
    if none of the user's timestamps could be parsed.
    """
    job = live_tables.UserTotals(spark, job_folder(spark, work_dir))
    return job.catch_up(_read_event_stream(spark, data_dir)).table.read()


def stream_top_pages(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None, limit: int = 10
) -> DataFrame:
    """Maintain a leaderboard of the top pages by hit count.

    Counts are tracked for all pages, so a page entering the leaderboard includes its earlier hits.
    """
    job = live_tables.TopPages(spark, job_folder(spark, work_dir), limit)
    return job.catch_up(_read_event_stream(spark, data_dir)).table.read()


def stream_dedup_events(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate retried events and append the distinct events to a table.

    Events have no ID, so the deduplication key is user, type, timestamp text, session, page and device. A retry may
    have a different IP address or metadata.
    """
    job = live_tables.DistinctEvents(spark, job_folder(spark, work_dir))
    return job.catch_up(_read_event_stream(spark, data_dir)).table.read()


def stream_bounded_lateness(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    bound: int | None = HOUR,
) -> DataFrame:
    """Count events per minute, routing those more than ``bound`` seconds late to a separate table.

    Use this when metrics must become final. Each minute has ``counted``, ``errors`` and ``too_late`` counts; events
    past the bound are stored in the ``late_events`` table. With ``bound=None``, all events are counted.
    """
    job = late_data.BoundedLateness(spark, job_folder(spark, work_dir), bound)
    return job.catch_up(_read_event_stream(spark, data_dir)).table.read()


def stream_user_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    gap: int = SESSION_GAP_SECONDS,
) -> DataFrame:
    """Sessionize events per user, merging sessions when a late event closes the gap between them.

    Returns one row per session, open or closed. A session ends after an event-time gap of more than ``gap`` seconds.
    """
    job = late_data.UserSessions(spark, job_folder(spark, work_dir), gap)
    return job.catch_up(_read_event_stream(spark, data_dir)).table.read()


def stream_errors_after_submit(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Join form submissions to errors that follow within one minute in the same visit.

    Identifies failing forms. Returns one row per matched submission, with its log position, page, number of
    ``errors`` and first error time.
    """
    job = late_data.ErrorsAfterSubmit(spark, job_folder(spark, work_dir))
    return job.catch_up(_read_event_stream(spark, data_dir)).table.read()


def stream_window_expiry(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    lifetime: int = MINUTE_TTL_SECONDS,
) -> DataFrame:
    """Maintain minute windows, evicting each ``lifetime`` seconds after its last write in recorded processing time.

    Records are buffered until their batch has a recorded processing time. Files may arrive out of order.
    """
    read_batch_times = partial(read_table, spark, data_dir, "micro_batches")
    job = late_data.WindowExpiry(
        spark, job_folder(spark, work_dir), read_batch_times, lifetime
    )
    return job.catch_up(_read_event_stream(spark, data_dir)).table.read()


def _read_record_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "topic_records")


def _read_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return consumed_events(_read_record_stream(spark, data_dir))
