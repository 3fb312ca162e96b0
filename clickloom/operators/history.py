"""Range queries over the snapshot history: newest first, with inclusive bounds, excluding expired snapshots."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    least,
    lit,
    row_number,
    sort_array,
    struct,
    unix_seconds,
    when,
)

from clickloom.functions.times import (
    HOUR,
    parse_event_time,
    timestamp_literal,
    tumbling_window_index,
)
from clickloom.operators.ordering import top_n
from clickloom.operators.parsing import with_columns_evaluated_once, drop_nulls
from clickloom.operators.skew import lookup_join
from clickloom.operators.snapshots import HISTORY_KEY, METRICS, unexpired_snapshots
from clickloom.storage.workspace import materialize

HISTORY_ENDPOINT = "/analytics/history"
DEFAULT_START = datetime(2000, 1, 1, tzinfo=UTC)
DEFAULT_LIMIT = 60

_MAX_LONG = 2**63 - 1


def history(
    snapshots: DataFrame,
    as_of: datetime,
    start: datetime = DEFAULT_START,
    end: datetime | None = None,
    limit: int | None = DEFAULT_LIMIT,
) -> DataFrame:
    """Return the latest unexpired snapshots between ``start`` and ``end``, which defaults to ``as_of``."""
    unexpired = _parse_snapshot_times(unexpired_snapshots(snapshots, as_of))
    in_range = unexpired.filter(
        col("taken_at").between(
            timestamp_literal(start), timestamp_literal(end or as_of)
        )
    )
    return top_n(in_range, [desc("taken_at"), desc("sk")], limit).drop("taken_at")


def refused_calls(calls: DataFrame) -> DataFrame:
    """Return the invalid history calls with their arguments and rejection reason."""
    return drop_nulls(_parse_history_calls(calls), "reason").select(
        "call_id", "range_start", "range_end", "max_rows", "reason"
    )


def resolve_history_calls(calls: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute the result of each logged history call. Cost scales roughly with output size, not calls times snapshots.

    Each call scans hourly snapshot statistics from newest to oldest within its range, skips fully expired hours, and
    stops once it is guaranteed to reach its row limit. It is then joined to the selected hours only.
    """
    valid_calls = _parse_history_calls(calls).filter(
        col("reason").isNull() & (col("start") <= col("end")) & (col("wanted") > 0)
    )
    hour = tumbling_window_index("taken_at", HOUR).alias("hour")
    snapshots_by_hour = materialize(
        _parse_snapshot_times(snapshots).select(hour, "taken_at", "sk", "ttl", *METRICS)
    )
    is_unexpired = col("ttl").isNull() | (col("ttl") > col("now"))
    is_match = is_unexpired & col("taken_at").between(col("start"), col("end"))
    matches = lookup_join(
        _expand_calls_by_hour(valid_calls, snapshots_by_hour),
        snapshots_by_hour,
        ["hour"],
        ["call_id"],
        condition=is_match,
    )

    call_window = Window.partitionBy("call_id")
    ranked = matches.select(
        "call_id",
        row_number()
        .over(call_window.orderBy(desc("taken_at"), desc("sk")))
        .alias("rank_no"),
        least(count("*").over(call_window), col("wanted"))
        .cast("int")
        .alias("snapshot_count"),
        "sk",
        *METRICS,
    )
    return ranked.filter(col("rank_no") <= col("snapshot_count"))


def _parse_snapshot_times(snapshots: DataFrame) -> DataFrame:
    return drop_nulls(
        with_columns_evaluated_once(
            snapshots.filter(col("pk") == HISTORY_KEY), taken_at=parse_event_time("sk")
        ),
        "taken_at",
    )


def _parse_history_calls(calls: DataFrame) -> DataFrame:
    """Parse history call arguments, apply defaults and add a rejection ``reason``, which is null for valid calls."""

    def parse_bound(col_name: str, default: Column) -> Column:
        return when(col(col_name) != "", parse_event_time(col_name)).otherwise(default)

    parsed = with_columns_evaluated_once(
        calls.filter(col("endpoint") == HISTORY_ENDPOINT),
        start=parse_bound("range_start", timestamp_literal(DEFAULT_START)),
        end=parse_bound("range_end", col("called_at")),
        wanted=coalesce("max_rows", lit(DEFAULT_LIMIT)),
    )
    reason = (
        when(col("start").isNull(), "unreadable_start")
        .when(col("end").isNull(), "unreadable_end")
        .when(col("wanted") < 0, "negative_max_rows")
    )
    return parsed.withColumn("reason", reason)


def _expand_calls_by_hour(calls: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Explode each call into one row per ``hour`` it needs. Statistics (60 bytes per hour) are sent to every task."""
    expiry = coalesce("ttl", lit(_MAX_LONG))
    hourly_stats = snapshots.groupBy("hour").agg(
        count("*").alias("snapshots"),
        F.min("taken_at").alias("first"),
        F.max("taken_at").alias("last"),
        F.min(expiry).alias("soonest"),
        F.max(expiry).alias("latest"),
    )
    stats_newest_first = hourly_stats.agg(
        sort_array(collect_list(struct("*")), asc=False)
    ).scalar()
    now = col("now")
    start = col("start")
    end = col("end")

    def may_match(stats: Column) -> Column:
        return (
            (stats["latest"] > now) & (stats["last"] >= start) & (stats["first"] <= end)
        )

    def make_accumulator(hours_needed: Column, guaranteed_rows: Column) -> Column:
        return struct(
            hours_needed.alias("needed"), guaranteed_rows.cast("bigint").alias("sure")
        )

    def accumulate_hour(acc: Column, stats: Column) -> Column:
        all_match = (
            (stats["soonest"] > now)
            & (stats["first"] >= start)
            & (stats["last"] <= end)
        )
        is_below_limit = acc["sure"] < col("wanted")
        guaranteed_rows = acc["sure"] + all_match.cast("int") * stats["snapshots"]
        return make_accumulator(
            acc["needed"] + is_below_limit.cast("int"), guaranteed_rows
        )

    call_cols = ["call_id", "wanted", "start", "end", "now"]
    calls_with_stats = calls.withColumns(
        {"now": unix_seconds("called_at"), "hours": stats_newest_first}
    )
    hours_needed = aggregate(
        "hours", make_accumulator(lit(0), lit(0)), accumulate_hour
    )["needed"]
    candidates = calls_with_stats.withColumn("hours", F.filter("hours", may_match))
    return candidates.select(
        *call_cols, explode(F.slice("hours.hour", 1, hours_needed)).alias("hour")
    )
