"""Unsupervised bot detection for users who behave like crawlers or scripts.

There are no labels, so the human baseline is the median and spread of a few features across all users. A user is
flagged as automated if they are an outlier in the directions typical of bots. Negative deviations are clipped to zero,
so looking normal on one feature cannot offset an extreme value on another.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    flatten,
    get,
    greatest,
    isnull,
    lit,
    log1p,
    nullif,
    percentile_approx,
    size,
    sort_array,
    try_divide,
    unix_seconds,
    xxhash64,
    zeroifnull,
)

from clickloom.functions.aggregates import sum_if, sum_columns
from clickloom.functions.times import hour_of, minute_of
from clickloom.operators.parsing import drop_nulls
from clickloom.operators.reports import rank_pages
from clickloom.operators.skew import lookup_join
from clickloom.schemas import STANDARD_EVENT_TYPES
from clickloom.storage.workspace import materialize

AUTOMATION_THRESHOLD = 3.0
# Pseudo-count of events used to shrink each user's features towards the population median.
PRIOR_EVENTS = 20

# For a normal distribution, this quantile lies one standard deviation above the median.
_ONE_SIGMA_QUANTILE = 0.8413
_MIN_STDDEV = 0.1
_TYPE_COUNT_COLUMNS = [f"of_{name}" for name in (*STANDARD_EVENT_TYPES, "other_types")]


def automated_users(
    events: DataFrame, threshold: float = AUTOMATION_THRESHOLD
) -> DataFrame:
    """Return each user's features, ``score`` and ``is_automated`` flag.

    The features are events and pages per minute, the distance from the average event type distribution, and the share
    of inter-event gaps that match the previous gap. The score is their mean positive deviation, in standard deviations.
    """
    users = materialize(_aggregate_user_activity(events))
    total = F.col("total_events")
    mean_shares = users.agg(
        *(zeroifnull(avg(F.col(name) / total)) for name in _TYPE_COUNT_COLUMNS)
    ).first()
    share_diffs = (
        F.abs(F.col(name) / total - share)
        for name, share in zip(_TYPE_COUNT_COLUMNS, mean_shares, strict=True)
    )
    features = {
        "events_per_minute": zeroifnull(try_divide("timed_events", "minutes")),
        "pages_per_minute": zeroifnull(try_divide("pages", "minutes")),
        "mix_distance": sum(share_diffs) / 2,
        "regularity": F.col("even_gaps") / total,
    }
    user_features = users.withColumns(features)

    scaled = (
        log1p("events_per_minute"),
        log1p("pages_per_minute"),
        F.col("mix_distance"),
        F.col("regularity"),
    )
    medians = user_features.agg(
        *(zeroifnull(percentile_approx(col, 0.5)) for col in scaled)
    ).first()
    deviations = [
        (col - median) * total / (total + PRIOR_EVENTS)
        for col, median in zip(scaled, medians, strict=True)
    ]
    stddev_exprs = (
        greatest(percentile_approx(dev, _ONE_SIGMA_QUANTILE), lit(_MIN_STDDEV))
        for dev in deviations
    )
    pairs = zip(deviations, user_features.agg(*stddev_exprs).first(), strict=True)
    score = sum(greatest(dev / stddev, lit(0.0)) for dev, stddev in pairs) / len(
        deviations
    )
    return user_features.select(
        "user_id",
        "total_events",
        *(F.round(name, 2).alias(name) for name in features),
        F.round(score, 2).alias("score"),
        (score >= threshold).alias("is_automated"),
    )


def human_top_pages(
    events: DataFrame, user_flags: DataFrame, limit: int | None = 10
) -> DataFrame:
    """Return the top pages excluding users marked automated in ``user_flags``, with each page's excluded hit count."""
    bot_users = materialize(
        user_flags.filter("is_automated").select("user_id", "is_automated")
    )
    hits = (
        lookup_join(
            drop_nulls(events, "page_url"),
            bot_users,
            ["user_id"],
            ["page_url", "ts"],
            "left",
        )
        .groupBy("page_url")
        .agg(
            count_if(isnull("is_automated")).alias("hits"),
            count("is_automated").alias("automated_hits"),
        )
    )
    return rank_pages(hits.filter(F.col("hits") > 0), limit)


def _aggregate_user_activity(events: DataFrame) -> DataFrame:
    """Aggregate activity per user. Timing is tracked per session, or else per IP, so shared ids do not inflate rates.

    Events are not sorted. A client has at most 3,600 distinct seconds per hour, regardless of event volume.
    """
    client = xxhash64(coalesce(nullif("session_id", lit("")), "ip_address")).alias(
        "client"
    )
    event_type = F.col("event_type")
    type_conditions = (
        *(event_type == name for name in STANDARD_EVENT_TYPES),
        ~event_type.isin(*STANDARD_EVENT_TYPES),
    )
    per_minute = events.groupBy("user_id", client, minute_of("ts").alias("minute")).agg(
        count("*").alias("total_events"),
        *(
            count_if(cond).alias(name)
            for cond, name in zip(type_conditions, _TYPE_COUNT_COLUMNS, strict=True)
        ),
        count_distinct("page_url").alias("pages"),
        collect_set(unix_seconds("ts")).alias("seconds"),
    )
    has_timestamp = F.col("minute").isNotNull()
    per_hour = per_minute.groupBy("user_id", "client", hour_of("minute")).agg(
        *sum_columns("total_events", *_TYPE_COUNT_COLUMNS),
        count("minute").alias("minutes"),
        sum_if(has_timestamp, "total_events").alias("timed_events"),
        sum_if(has_timestamp, "pages").alias("pages"),
        sort_array(flatten(collect_list("seconds"))).alias("seconds"),
    )
    by_user = per_hour.withColumn(
        "even_gaps", _count_regular_gaps(F.col("seconds"))
    ).groupBy("user_id")
    return by_user.agg(
        *sum_columns(
            "total_events",
            *_TYPE_COUNT_COLUMNS,
            "minutes",
            "timed_events",
            "pages",
            "even_gaps",
        )
    )


def _count_regular_gaps(seconds: Column) -> Column:
    """Count the gaps in a sorted array of epoch seconds that are within one second of the previous gap."""

    def is_regular_gap(second: Column, index: Column) -> Column:
        return (
            F.abs(second - 2 * get(seconds, index - 1) + get(seconds, index - 2)) <= 1
        )

    return size(F.filter(seconds, is_regular_gap))
