"""Cumulative metric snapshots: one per second in which events were written, with a seven-day TTL."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lead,
    lit,
    max_by,
    sequence,
    unix_seconds,
    when,
    zeroifnull,
)

from clickloom.functions import ColumnOrName
from clickloom.functions.aggregates import (
    collect_sorted_records_if,
    sum_if,
    sum_columns,
    count_total_and_errors,
)
from clickloom.functions.rates import error_rate
from clickloom.functions.times import (
    DAY,
    timestamp_literal,
    minute_of,
    tumbling_window_index,
    truncate_to_second,
    snapshot_label,
)
from clickloom.operators.counters import in_families
from clickloom.operators.ordering import join_intervals, with_running_aggregates
from clickloom.operators.parsing import drop_nulls
from clickloom.operators.retention import (
    MINUTE_TTL_SECONDS,
    MINUTE_KEY,
    counter_states,
    live_store_intervals,
)
from clickloom.operators.summary import unique_users
from clickloom.storage.workspace import materialize

HISTORY_KEY = "snapshot"
SNAPSHOT_KEY = ("pk", "sk")
SNAPSHOT_TTL_SECONDS = 7 * DAY
METRICS = ("total_events", "total_unique_users", "total_errors", "error_rate")


def to_snapshot_rows(metrics: DataFrame, taken_at: ColumnOrName) -> DataFrame:
    """Convert metrics and their breakdowns to snapshot table rows, keyed by ``taken_at`` at second precision."""
    return metrics.select(
        lit(HISTORY_KEY).alias("pk"),
        snapshot_label(taken_at).alias("sk"),
        *METRICS,
        "event_breakdown",
        "device_counts",
        (unix_seconds(taken_at) + SNAPSHOT_TTL_SECONDS).alias("ttl"),
    )


def build_snapshot(
    summary: DataFrame, error_counters: DataFrame, taken_at: datetime
) -> DataFrame:
    """Build a snapshot from a summary and the unexpired ``error_rate`` counters.

    ``error_rate`` covers only the latest minute, while ``total_errors`` covers all unexpired minutes.
    """

    def is_error_rate_field(name: str) -> Column:
        return in_families("error_rate") & (col("name") == name)

    def latest_count(name: str) -> Column:
        return max_by("n", when(is_error_rate_field(name), col("window_label")))

    metrics = summary.unionByName(error_counters, allowMissingColumns=True).agg(
        zeroifnull(sum_if(in_families("event_type_counts"), "n")).alias("total_events"),
        unique_users().alias("total_unique_users"),
        zeroifnull(sum_if(is_error_rate_field("errors"), "n")).alias("total_errors"),
        zeroifnull(error_rate(latest_count("errors"), latest_count("total"))).alias(
            "error_rate"
        ),
        collect_sorted_records_if(
            in_families("event_type_counts"), "name", "name", "n"
        ).alias("event_breakdown"),
        collect_sorted_records_if(
            in_families("device_counts"), "name", "name", "n"
        ).alias("device_counts"),
    )
    return to_snapshot_rows(metrics, timestamp_literal(taken_at))


def unexpired_snapshots(snapshots: DataFrame, as_of: datetime) -> DataFrame:
    """Return the snapshots that have not expired by ``as_of``. A null ``ttl`` never expires."""
    return snapshots.filter(
        col("ttl").isNull() | (col("ttl") > unix_seconds(timestamp_literal(as_of)))
    )


def backfill_breakdowns(events: DataFrame) -> DataFrame:
    """Compute the cumulative count of every event type and device seen so far, at each snapshot."""
    grouping_sets = [("processed_at", "event_type"), ("processed_at", "device")]
    deltas = events.groupingSets(
        grouping_sets, "processed_at", "event_type", "device"
    ).agg(count("*").alias("added"))
    deltas = materialize(deltas)
    snapshot_times = deltas.select(
        truncate_to_second("processed_at").alias("snapshot_ts")
    ).distinct()
    return _cumulative_breakdowns(
        deltas, materialize(_number_and_accumulate(snapshot_times))
    )


def backfill_snapshots(
    events: DataFrame, lifetime: int = MINUTE_TTL_SECONDS
) -> DataFrame:
    """Reconstruct the snapshot table rows that a job would have written at the recorded processing times.

    The events are parsed and aggregated once. Each user is counted at their first write, which turns the distinct
    user count into a running sum.
    """
    grouping_sets = [
        ("processed_at", "event_type"),
        ("processed_at", "device"),
        ("processed_at", "window_start"),
        ("user_id",),
    ]
    counts = (
        events.withColumns(
            {"window_start": minute_of("ts"), "first_write": col("processed_at")}
        )
        .groupingSets(
            grouping_sets,
            "processed_at",
            "event_type",
            "device",
            "window_start",
            "user_id",
        )
        .agg(
            *count_total_and_errors("added", "added_errors"),
            F.min("first_write").alias("first_write"),
        )
    )
    # first_write equals processed_at in the first three grouping sets, so this merges only the per-user rows.
    by_write = counts.groupBy(
        col("first_write").alias("processed_at"), "event_type", "device", "window_start"
    )
    deltas = materialize(
        by_write.agg(
            *sum_columns("added", "added_errors"), count("user_id").alias("new_users")
        )
    )
    per_second = deltas.groupBy(
        truncate_to_second("processed_at").alias("snapshot_ts")
    ).agg(
        F.max("processed_at").alias("last_write"),
        sum_if(col("event_type").isNotNull(), "added").alias("new_events"),
        *sum_columns("new_users"),
    )
    states = counter_states(drop_nulls(deltas, "window_start"), MINUTE_KEY, lifetime)
    intervals = live_store_intervals(states, lifetime, ["total", "errors"])
    totals = _number_and_accumulate(
        per_second, total_events="new_events", total_unique_users="new_users"
    )
    metrics = materialize(
        join_intervals(totals, "last_write", intervals).withColumns(
            {
                "total_errors": zeroifnull("total_errors"),
                "error_rate": zeroifnull(error_rate("latest.errors", "latest.total")),
            }
        )
    )
    breakdowns = (
        _cumulative_breakdowns(deltas, metrics)
        .groupBy("snapshot_ts")
        .agg(
            collect_sorted_records_if(
                col("facet") == "events", "name", "name", "n"
            ).alias("event_breakdown"),
            collect_sorted_records_if(
                col("facet") == "devices", "name", "name", "n"
            ).alias("device_counts"),
        )
    )
    return to_snapshot_rows(metrics.join(breakdowns, "snapshot_ts"), "snapshot_ts")


def _number_and_accumulate(per_second: DataFrame, **sums: str) -> DataFrame:
    """Add a 1-based ``snapshot_no`` and the given running sums, ordered by snapshot time."""
    return with_running_aggregates(
        per_second,
        tumbling_window_index("snapshot_ts", DAY),
        ["snapshot_ts"],
        {"snapshot_no": lit(1), **sums},
    )


def _cumulative_breakdowns(deltas: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute running counts per event type and device, and forward-fill each count until its next change."""
    snapshot_index = snapshots.select("snapshot_ts", "snapshot_no")
    facet = when(col("event_type").isNotNull(), "events").when(
        col("device").isNotNull(), "devices"
    )
    changes = deltas.filter(facet.isNotNull()).select(
        truncate_to_second("processed_at").alias("snapshot_ts"),
        facet.alias("facet"),
        coalesce("event_type", "device").alias("name"),
        "added",
    )
    window = Window.partitionBy("facet", "name").orderBy("snapshot_no")
    last_no = coalesce(
        lead("snapshot_no").over(window) - 1,
        snapshot_index.agg(F.max("snapshot_no")).scalar(),
    )
    counts = changes.join(snapshot_index, "snapshot_ts").select(
        "facet",
        "name",
        F.sum("added").over(window).alias("n"),
        "snapshot_no",
        last_no.alias("last_no"),
    )
    # If two batches share a second, both rows have the same running sum. Drop the first, whose range is empty.
    filled = counts.filter(col("snapshot_no") <= col("last_no")).withColumn(
        "snapshot_no", explode(sequence("snapshot_no", "last_no"))
    )
    return filled.join(snapshot_index, "snapshot_no").select(
        "snapshot_ts", "facet", "name", "n"
    )
