"""Sessionization: split each user's events wherever the time between them exceeds an inactivity gap.

To avoid sorting a user's raw events, time is bucketed into slots as long as the gap. A slot cannot contain a session
break, so a plain aggregation reduces it to one interval. Only these intervals are sorted and merged, at most 48 per
user per day with the default gap.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from clickloom.functions.aggregates import sum_columns, count_total_and_errors
from clickloom.functions.times import DAY, minute_of, tumbling_window_index, add_seconds
from clickloom.operators.ordering import with_running_aggregates
from clickloom.operators.parsing import drop_nulls
from clickloom.operators.skew import salted_join
from clickloom.storage.workspace import materialize

SESSION_GAP_SECONDS = 1_800

SESSIONS_SCHEMA = "user_id string, session_start timestamp, session_end timestamp, n bigint, errors bigint"


def user_sessions(events_df: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Return each user's numbered sessions with event, purchase and exact distinct page counts."""
    slotted_df = drop_nulls(events_df, "ts").withColumn(
        "slot", tumbling_window_index("ts", gap)
    )
    purchases = count_if(col("event_type") == "purchase").alias("purchases")
    page_stats_df = materialize(
        slotted_df.groupBy("user_id", "slot", "page_url").agg(
            *_session_bounds("ts", "ts"), count("*").alias("n"), purchases
        )
    )
    session_numbers_df = _sessionize(
        page_stats_df.groupBy("user_id", "slot").agg(*_session_bounds()), gap
    ).select("user_id", "slot", "session_no")
    return (
        salted_join(
            page_stats_df, session_numbers_df, ["user_id", "slot"], ["page_url"]
        )
        .groupBy("user_id", "session_no")
        .agg(
            *_session_bounds(),
            *sum_columns("n", "purchases"),
            count_distinct("page_url").alias("pages"),
        )
    )


def session_totals(events_df: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Return sessions with event and error counts, in the schema that :func:`merge_sessions` accepts."""
    grouped_by_slot = drop_nulls(events_df, "ts").groupBy(
        "user_id", tumbling_window_index("ts", gap)
    )
    return merge_sessions(
        grouped_by_slot.agg(*_session_bounds("ts", "ts"), *count_total_and_errors("n")),
        gap,
    )


def merge_sessions(sessions: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Merge sessions that overlap or are at most ``gap`` seconds apart, such as those from different batches."""
    merged_df = (
        _sessionize(sessions, gap)
        .groupBy("user_id", "session_no")
        .agg(*_session_bounds(), *sum_columns("n", "errors"))
    )
    return merged_df.drop("session_no")


def users_online(sessions: DataFrame) -> DataFrame:
    """Count session starts, session ends and online users for each minute in which a session starts or ends."""
    boundaries_df = sessions.unpivot([], ["session_start", "session_end"], "end", "at")
    is_start = col("end") == "session_start"
    minutes_df = boundaries_df.groupBy(minute_of("at").alias("window_start")).agg(
        count_if(is_start).alias("started"), count_if(~is_start).alias("ended")
    )
    net_change = {"online": col("started") - col("ended")}
    running_df = with_running_aggregates(
        materialize(minutes_df),
        tumbling_window_index("window_start", DAY),
        ["window_start"],
        net_change,
    )
    return running_df.withColumn("online", col("online") + col("ended"))


def _sessionize(intervals_df: DataFrame, gap: int) -> DataFrame:
    """Add ``session_no``. An interval starts a new session if it begins more than ``gap`` after all earlier ones end."""
    user_window = Window.partitionBy("user_id").orderBy("session_start")
    max_prior_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_session_flag = when(
        col("session_start") <= add_seconds(max_prior_end, gap), 0
    ).otherwise(1)
    return intervals_df.withColumn("session_no", new_session_flag).withColumn(
        "session_no", F.sum("session_no").over(user_window)
    )


def _session_bounds(
    start_col: str = "session_start", end_col: str = "session_end"
) -> list[Column]:
    return [
        F.min(start_col).alias("session_start"),
        F.max(end_col).alias("session_end"),
    ]
