"""Jobs for the key-value counter store: dashboard queries, incremental merges and full rebuilds."""

from collections.abc import Collection
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickloom.operators import audits, drilldowns, overview
from clickloom.operators.counters import DIMENSIONS
from clickloom.operators.layout import (
    MINUTE_FAMILIES,
    decode_counters,
    diff_entries,
    filter_unexpired,
)
from clickloom.operators.parsing import classify_records
from clickloom.plans.sample_dates import COUNTERS_EXPORTED_AT
from clickloom.sources.stores import CounterTable, overview_table, quarantine_table
from clickloom.sources.tables import archived_events, read_for_parsing, read_table
from clickloom.storage.commits import Delivery
from clickloom.storage.workspace import job_folder, materialize


def dashboard_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    as_of: datetime = COUNTERS_EXPORTED_AT,
) -> DataFrame:
    """Write the dashboard overview as one JSON document, and return its totals, breakdowns and top-N lists.

    Entries that have expired by ``as_of`` are excluded, so ``total_errors`` covers only unexpired minutes. Each row
    holds one metric value in ``figure``, identified by ``section`` and ``name``.
    """
    table = overview_table(spark, f"{job_folder(spark, work_dir)}/overview")
    table.replace(
        overview.overview(partial(_read_stored_counters, spark, data_dir, as_of=as_of))
    )
    return overview.flatten_overview(table.read())


def dashboard_timelines(
    spark: SparkSession, data_dir: str, *, as_of: datetime = COUNTERS_EXPORTED_AT
) -> DataFrame:
    """Decode the store's unexpired minute keys into the throughput, unique-user and error timelines.

    Returns one row per minute. Keys expire independently, so some metrics may be null and ``throughput`` may differ
    from ``total``.
    """
    return overview.build_timelines(
        _read_stored_counters(spark, data_dir, MINUTE_FAMILIES, as_of)
    )


def drilldown_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every logged drill-down call against the store, including calls with no match.

    Returns one row per call, with its result size. A high ``not_found`` rate means that lookup values are spelled
    differently from the stored ones.
    """
    calls = read_table(spark, data_dir, "dashboard_calls")
    return drilldowns.resolve_lookups(
        calls, _read_stored_counters(spark, data_dir, drilldowns.DRILLDOWN_FAMILIES)
    )


def counter_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile user, page and device totals against their drill-downs to detect lost or duplicate writes.

    Both sides count the same events, so a consistent store returns no rows. A missing side is null.
    """
    return audits.find_counter_mismatches(
        _read_stored_counters(spark, data_dir, audits.AUDITED_FAMILIES)
    )


def merge_counter_store(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    delivery_no: int = 0,
) -> DataFrame:
    """Merge the log's events into the store, and return each entry alongside its exported amount.

    The store is loaded from the export once. Each later log needs a higher ``delivery_no``; a repeated one is ignored.
    """
    job_dir = job_folder(spark, work_dir)
    exported = read_table(spark, data_dir, "stored_counters")
    store = CounterTable(spark, f"{job_dir}/counters")
    store.replace(exported, Delivery("stored_counters"))

    delivery = Delivery("topic_records", delivery_no)
    if not store.has_taken(delivery):
        records = materialize(
            classify_records(
                read_for_parsing(spark, data_dir, "topic_records"), DIMENSIONS
            )
        )
        quarantine_table(spark, f"{job_dir}/quarantine").append(
            records.filter(~col("is_valid")), delivery
        )
        store.add_events(records.filter("is_valid"), delivery)
    return diff_entries(exported, store.read())


def rebuild_counter_store(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Recompute the all-time counters from the archive after the store is lost, overwriting any earlier export.

    Minute keys are not rebuilt because their expiry depends on their write time; use ``restore_live_store`` for
    those.
    """
    store = CounterTable(spark, f"{job_folder(spark, work_dir)}/counters")
    store.rebuild(archived_events(spark, data_dir))
    return store.read().drop("expires_at")


def _read_stored_counters(
    spark: SparkSession,
    data_dir: str,
    families: Collection[str],
    as_of: datetime | None = None,
) -> DataFrame:
    entries = read_table(spark, data_dir, "stored_counters")
    return decode_counters(
        filter_unexpired(entries, as_of) if as_of else entries, families
    )
