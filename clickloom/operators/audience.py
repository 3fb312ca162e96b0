"""Exact daily audience metrics. Events are first reduced to one row per user and day to avoid skew from heavy users."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    first,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
    year,
    zeroifnull,
)

from clickloom.functions.aggregates import sum_if, count_total_and_errors
from clickloom.functions.rates import error_rate, rounded_ratio
from clickloom.functions.times import day_of
from clickloom.operators.ordering import with_running_aggregates
from clickloom.operators.parsing import drop_nulls, with_minute_window
from clickloom.storage.workspace import materialize

DAYS_PER_WEEK = 7

DAILY_METRICS_SCHEMA = (
    "event_date date, total bigint, errors bigint, rate double, users bigint, pages bigint, "
    "peak_minute timestamp, peak_events bigint, events_to_date bigint, users_to_date bigint"
)


def daily_active_users(events: DataFrame) -> DataFrame:
    """Count active, new and rolling seven-day active users for each day.

    Each active day counts a user as weekly active for seven days or until their next active day, whichever is sooner.
    These intervals never overlap, so the weekly count is a plain sum and needs no second distinct count.
    """
    user_window = Window.partitionBy("user_id").orderBy("event_date")
    interval_days = least(
        datediff(lead("event_date").over(user_window), "event_date"), lit(DAYS_PER_WEEK)
    )
    intervals = (
        _user_days(events)
        .select(
            "event_date",
            interval_days.alias("days"),
            lag("event_date").over(user_window).isNull().alias("is_new"),
        )
        .groupBy("event_date", "days", "is_new")
        .agg(count("*").alias("users"))
    )
    is_active_day = col("later") == 0
    daily_counts = (
        intervals.withColumn("later", explode(sequence(lit(0), col("days") - 1)))
        .groupBy(date_add("event_date", "later").alias("event_date"))
        .agg(
            sum_if(is_active_day, "users").alias("active_users"),
            zeroifnull(sum_if(is_active_day & col("is_new"), "users")).alias(
                "new_users"
            ),
            F.sum("users").alias("weekly_users"),
        )
    )
    return drop_nulls(daily_counts, "active_users")


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Compute daily retention for cohorts of users grouped by first active date."""
    return (
        _user_days(events)
        .withColumn(
            "cohort_date", F.min("event_date").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_date", datediff("event_date", "cohort_date").alias("day_no"))
        .agg(count("*").alias("active_users"))
        .withColumn(
            "cohort_size",
            first("active_users").over(
                Window.partitionBy("cohort_date").orderBy("day_no")
            ),
        )
        .withColumn("retention", rounded_ratio("active_users", "cohort_size", 4))
    )


def daily_metrics(events: DataFrame) -> DataFrame:
    """Compute the non-cumulative summary metrics for each day."""
    dimensions = ("user_id", "page_url", "window_start")
    counts = (
        with_minute_window(events)
        .withColumn("event_date", day_of("ts"))
        .groupingSets(
            [("event_date", name) for name in dimensions], "event_date", *dimensions
        )
        .agg(*count_total_and_errors())
    )
    is_user = col("user_id").isNotNull()
    peak = F.min(
        when(
            col("window_start").isNotNull(),
            struct(-col("total"), "window_start", "total"),
        )
    )
    metrics = counts.groupBy("event_date").agg(
        sum_if(is_user, "total").alias("total"),
        sum_if(is_user, "errors").alias("errors"),
        count("user_id").alias("users"),
        count("page_url").alias("pages"),
        peak["window_start"].alias("peak_minute"),
        peak["total"].alias("peak_events"),
    )
    return metrics.withColumn("rate", error_rate())


def cumulative_daily_totals(
    totals: DataFrame, first_seen_dates: DataFrame
) -> DataFrame:
    """Compute cumulative event and user counts from each day's ``total`` and each user's first ``event_date``."""
    daily_counts = totals.join(
        first_seen_dates.groupBy("event_date").agg(count("*").alias("new_users")),
        "event_date",
        "left",
    )
    running_sums = {"events_to_date": "total", "users_to_date": "new_users"}
    return with_running_aggregates(
        materialize(daily_counts), year("event_date"), ["event_date"], running_sums
    ).select("event_date", *running_sums)


def _user_days(events: DataFrame) -> DataFrame:
    return (
        drop_nulls(events, "ts")
        .select("user_id", day_of("ts").alias("event_date"))
        .distinct()
    )
