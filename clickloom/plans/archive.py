"""Jobs that write and maintain the partitioned archive and its derived tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from clickloom.operators.drilldowns import FILTER_ENDPOINT, USER
from clickloom.operators.parsing import classify_records
from clickloom.plans.sample_dates import FIRST_SCANNED_DAY, LAST_SCANNED_DAY
from clickloom.schemas import EVENT_COLUMNS
from clickloom.sources import upkeep
from clickloom.sources.archive import SMALL_FILE_BYTES, Archive, partition_folder
from clickloom.sources.daily import DAYS_PER_COMMIT, DailyMetrics
from clickloom.sources.stores import CounterTable, quarantine_table
from clickloom.sources.tables import (
    archived_events,
    read_for_parsing,
    read_table,
    stream_table,
)
from clickloom.storage.commits import Delivery
from clickloom.storage.workspace import job_folder, materialize, release
from clickloom.streaming.analytics import ArchiveJob

LOG_DELIVERIES = 3

_INITIAL_LOAD = Delivery("archived_events")


def scan_archive(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    types: Sequence[str] | None = ("error", "purchase"),
    first_day: date | None = FIRST_SCANNED_DAY,
    last_day: date | None = LAST_SCANNED_DAY,
) -> DataFrame:
    """Write the events partitioned by type and day, then read the given types and days with partition pruning.

    The date range is inclusive, and ``None`` disables a filter. The archive is written only once per ``work_dir``.
    """
    return _initialize_archive(spark, data_dir, job_folder(spark, work_dir)).read(
        types, first_day, last_day
    )


def compact_archive(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    small_bytes: int = SMALL_FILE_BYTES,
) -> DataFrame:
    """Append the log's new events to the archive in several batches, compact small files and return partition stats.

    Late events leave small files in many old partitions, which slows every read. Returns one row per event type and
    day, with event stats and file counts before and after. Reruns in the same ``work_dir`` ingest only new log files.
    """
    job_dir = job_folder(spark, work_dir)
    archive = _initialize_archive(spark, data_dir, job_dir)
    job = ArchiveJob(spark, job_dir, archive, deliveries=LOG_DELIVERIES)
    job.catch_up(stream_table(spark, data_dir, "topic_records"))
    before = (
        archive.compact(small_bytes)
        .groupBy("folder")
        .agg(count("*").alias("files_before"))
    )
    after = archive.partitions(
        count("*").alias("n"),
        count_distinct("user_id").alias("users"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        count_distinct("file").alias("files_after"),
    )
    joined = after.select("partition.*", "*").join(
        before, partition_folder() == col("folder")
    )
    return joined.select(
        "partition.*", *after.columns[1:-1], "files_before", "files_after"
    )


def repair_archive(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Backfill the archive in ``work_dir`` with log events that are missing because of failed writes.

    Returns one row per event type and day, with the number of rows ``added``. The repair is append-only, so no file is
    rewritten, and a rerun adds only the events that are missing at that point.
    """
    job_dir = job_folder(spark, work_dir)
    archive = _initialize_archive(spark, data_dir, job_dir)
    records = materialize(
        classify_records(
            read_for_parsing(spark, data_dir, "topic_records"), EVENT_COLUMNS
        )
    )
    quarantine_table(spark, f"{job_dir}/repair_quarantine").replace(
        records.filter(~col("is_valid"))
    )
    before = archive.partitions(count("*").alias("rows_before"))
    upkeep.backfill_missing_events(archive, records.filter("is_valid"))
    release(records)
    after = archive.partitions(
        count("*").alias("rows_after"), count_distinct("user_id").alias("users")
    )
    joined = after.join(before, "partition", "left").fillna({"rows_before": 0})
    rows_added = col("rows_after") - col("rows_before")
    return joined.select(
        "partition.*", "rows_before", rows_added.alias("added"), "rows_after", "users"
    )


def erase_users(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    erasure_list: str | None = None,
) -> DataFrame:
    """Erase users from the archive and subtract their events from the all-time counters, since neither has a TTL.

    ``erasure_list`` is the path to a Parquet table of ``user_id``; if omitted, the users looked up in logged user
    drill-downs are erased. Returns one row per archive partition and counter entry, with its ``previous`` count and
    any ``remaining`` count. Superseded files from earlier runs are moved aside and logged for manual deletion.
    """
    job_dir = job_folder(spark, work_dir)
    archive = _initialize_archive(spark, data_dir, job_dir)
    counters = CounterTable(spark, f"{job_dir}/counters")
    counters.rebuild(archive.read(), _INITIAL_LOAD)
    if erasure_list:
        users = spark.read.parquet(erasure_list)
    else:
        is_user_lookup = col("endpoint") == FILTER_ENDPOINT + USER.dimension
        calls = read_table(spark, data_dir, "dashboard_calls").filter(is_user_lookup)
        users = calls.select(col("lookup_value").alias("user_id"))

    def read_store_counts(count_col: str) -> DataFrame:
        day = coalesce(col("partition.event_date").cast("string"), lit(""))
        row_counts = archive.partitions(count("*").alias("n"))
        partitions = row_counts.select(lit("archive"), "partition.event_type", day, "n")
        entries = counters.read().select(
            lit("counters"), "counter_key", "counter_field", "amount"
        )
        return partitions.union(entries).toDF(
            "store", "entry_key", "entry_field", count_col
        )

    before = materialize(read_store_counts("previous"))
    upkeep.erase_users(archive, counters, users)
    return before.join(read_store_counts("remaining"), before.columns[:-1], "left")


def backfill_daily_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
    only_missing: bool = False,
    settled_history: bool = False,
    days_per_commit: int = DAYS_PER_COMMIT,
) -> DataFrame:
    """Write daily summary metrics to a table partitioned by day.

    Only partitions in the date range are overwritten, ``days_per_commit`` at a time. With ``only_missing``, existing
    partitions are skipped, which resumes an interrupted backfill. With ``settled_history``, earlier days that were
    already processed are not rescanned for late events.
    """
    table = DailyMetrics(spark, f"{job_folder(spark, work_dir)}/daily_metrics")
    first_day = first_day or date.min
    last_day = last_day or date.max
    events = archived_events(spark, data_dir)
    table.backfill(
        events, first_day, last_day, only_missing, settled_history, days_per_commit
    )
    return table.read()


def _initialize_archive(spark: SparkSession, data_dir: str, job_dir: str) -> Archive:
    archive = Archive(spark, f"{job_dir}/archive")
    archive.append(archived_events(spark, data_dir), _INITIAL_LOAD)
    return archive
