"""Metrics over tumbling event-time windows. Late events count towards their original window, and nothing expires."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_estimate,
    struct,
)

from clickloom.functions.aggregates import count_total_and_errors, user_sketch
from clickloom.functions.rates import error_rate, error_severity, percent_of_max
from clickloom.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    hour_of,
    tumbling_window_index,
    add_seconds,
    short_label,
    window_label,
)
from clickloom.operators.ordering import (
    with_running_aggregates,
    with_rolling_aggregates,
)
from clickloom.operators.parsing import drop_nulls, with_minute_window
from clickloom.operators.reports import rank_pages
from clickloom.operators.skew import lookup_join
from clickloom.storage.workspace import materialize


def window_event_counts(events: DataFrame) -> DataFrame:
    """Count events per minute and type. Supports streaming input."""
    counts = (
        with_minute_window(events)
        .groupBy("window_start", "event_type")
        .agg(count("*").alias("n"))
    )
    return counts.select(
        "window_start",
        add_seconds("window_start", MINUTE).alias("window_end"),
        "event_type",
        "n",
    )


def window_error_rate(events: DataFrame) -> DataFrame:
    """Compute the event count, error count, error rate and severity per minute. Supports streaming input."""
    counts = (
        with_minute_window(events)
        .groupBy("window_start")
        .agg(*count_total_and_errors())
    )
    return counts.withColumn("rate", error_rate()).withColumn(
        "severity", error_severity()
    )


def window_unique_users(events: DataFrame, exact: bool = False) -> DataFrame:
    """Count distinct users per minute. The estimate supports streaming and shuffles one sketch per minute per task."""
    unique_users = (
        count_distinct("user_id") if exact else hll_sketch_estimate(user_sketch())
    )
    return (
        with_minute_window(events)
        .groupBy("window_start")
        .agg(unique_users.alias("unique_users"))
    )


def throughput_timeline(events: DataFrame) -> DataFrame:
    """Count events per minute and type, with each minute's sequence number, total and percentage of the peak."""
    minute_window = Window.partitionBy("window_start")
    is_first_in_minute = col("event_type") == F.min("event_type").over(minute_window)
    counts = materialize(
        window_event_counts(events).withColumns(
            {
                "total": F.sum("n").over(minute_window),
                "opens": is_first_in_minute.cast("int"),
            }
        )
    )
    numbered = with_running_aggregates(
        counts,
        tumbling_window_index("window_start", DAY),
        ["window_start", "event_type"],
        {"seq_no": "opens"},
    )
    return numbered.select(
        window_label("window_start").alias("window_label"),
        "event_type",
        short_label("window_start").alias("short_label"),
        "seq_no",
        "n",
        "total",
        percent_of_max("total", counts.agg(F.max("total")).scalar()).alias(
            "pct_of_peak"
        ),
    )


def rolling_error_rate(events: DataFrame, window_seconds: int = HOUR) -> DataFrame:
    """Compute event counts and the error rate over the trailing ``window_seconds`` for each minute with events."""
    rolling_aggs = {
        "total": F.sum("total"),
        "errors": F.sum("errors"),
        "active_minutes": count("*"),
    }
    return with_rolling_aggregates(
        window_error_rate(events), "window_start", window_seconds, rolling_aggs
    ).select(
        "window_start",
        "total",
        "errors",
        col("active_minutes").cast("int"),
        error_rate().alias("rate"),
    )


def hourly_top_pages(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return each hour's top pages by hits, with their hits and rank in the previous hour.

    The previous rank can exceed ``limit``. To avoid ranking a full hour, it is computed by counting the pages that
    rank at or above the given page, which each task can pre-aggregate.
    """
    hits = materialize(
        drop_nulls(events, "ts", "page_url")
        .groupBy(hour_of("ts").alias("hour_start"), "page_url")
        .agg(count("*").alias("hits"))
    )
    previous_hour_hits = hits.withColumn("hour_start", add_seconds("hour_start", HOUR))
    top_pages = rank_pages(hits, limit, "hour_start")
    top_pages = materialize(
        top_pages.join(
            previous_hour_hits.withColumnRenamed("hits", "previous_hits"),
            ["hour_start", "page_url"],
            "left",
        )
    )

    previous_sort_keys = previous_hour_hits.select(
        "hour_start",
        struct(col("hits").alias("previous_hits"), "page_url").alias("rival"),
    )
    ranks_at_or_above = col("rival") >= struct("previous_hits", "page_url")
    previous_ranks = (
        lookup_join(
            previous_sort_keys,
            drop_nulls(top_pages, "previous_hits"),
            ["hour_start"],
            ["rival"],
        )
        .groupBy("hour_start", "rank_no")
        .agg(count_if(ranks_at_or_above).alias("previous_rank"))
    )
    return top_pages.join(previous_ranks, ["hour_start", "rank_no"], "left").fillna(
        {"previous_hits": 0}
    )
