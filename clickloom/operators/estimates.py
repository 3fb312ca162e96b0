"""Approximate metrics from bounded-size sketches. Each task pre-aggregates its rows, so only sketches are shuffled."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    struct,
    unix_micros,
    when,
)

from clickloom.functions.aggregates import user_sketch
from clickloom.functions.times import DAY, HOUR, day_of, hour_of, period_start
from clickloom.operators.ordering import with_rolling_aggregates
from clickloom.operators.parsing import drop_nulls, with_minute_window

PERCENTILES = (50, 90, 95, 99)

# A KLL sketch of this size has about 0.02% rank error and, unlike percentile_approx, stores 64-bit values exactly.
QUANTILE_SKETCH_SIZE = 16_384

# A frequent-items sketch of this size is accurate to within about 0.02% of the total row count.
MAX_TRACKED_ITEMS = 10_000
SKETCH_MERGE_BUCKETS = 64


def minute_sketches(events: DataFrame) -> DataFrame:
    """Build one mergeable HLL sketch of ``users`` per minute."""
    return (
        with_minute_window(events)
        .groupBy("window_start")
        .agg(user_sketch().alias("users"))
    )


def users_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per hour, per day and overall by merging the minute sketches."""
    periods = sketches.withColumns(
        {"hour": hour_of("window_start"), "day": period_start("window_start", DAY)}
    )
    merged = periods.groupingSets([("hour",), ("day",), ()], "hour", "day").agg(
        F.min("window_start").alias("first_minute"),
        count("*").alias("minutes"),
        hll_sketch_estimate(hll_union_agg("users")).alias("unique_users"),
    )
    grain = (
        when(col("hour").isNotNull(), "hour")
        .when(col("day").isNotNull(), "day")
        .otherwise("all")
    )
    return merged.filter(col("minutes") > 0).select(
        grain.alias("grain"),
        coalesce("hour", "day", "first_minute").alias("period_start"),
        "minutes",
        "unique_users",
    )


def rolling_unique_users(sketches: DataFrame, window_seconds: int = HOUR) -> DataFrame:
    """Estimate distinct users over the trailing ``window_seconds`` for each minute that has a sketch."""
    rolling = with_rolling_aggregates(
        sketches, "window_start", window_seconds, {"users": hll_union_agg("users")}
    )
    return rolling.select(
        "window_start", hll_sketch_estimate("users").alias("unique_users")
    )


def dimension_reach(events: DataFrame) -> DataFrame:
    """Return the exact event count and estimated distinct users for each page, device and event type.

    A task falls back to sort-based aggregation when it builds sketches for more than 128 groups. Pages are aggregated
    separately so that the low-cardinality device and type dimensions avoid that sort.
    """

    def aggregate_reach(dimensions: dict[str, str]) -> DataFrame:
        groups = _unpivot_dimensions(events, dimensions, "user_id").groupBy(
            "name", "dimension"
        )
        return groups.agg(
            count("*").alias("n"),
            hll_sketch_estimate(user_sketch()).alias("unique_users"),
        )

    reach = aggregate_reach({"page": "page_url"}).union(
        aggregate_reach({"device": "device", "type": "event_type"})
    )
    return reach.select("dimension", "name", "n", "unique_users")


def heavy_hitters(
    events: DataFrame, min_share: float = 0.005, max_tracked: int = MAX_TRACKED_ITEMS
) -> DataFrame:
    """Find the pages and users with at least ``min_share`` of the events, using ``max_tracked`` counters per task.

    The threshold is 10% below ``min_share`` so that sketch error causes no false negatives. Sketches are merged in
    two stages so that no single task has to read all of them.
    """
    threshold = min_share * 0.9
    values = _unpivot_dimensions(events, {"page": "page_url", "user": "user_id"})
    partial_sketches = (
        values.withColumn("merger", spark_partition_id() % SKETCH_MERGE_BUCKETS)
        .groupBy("dimension", "merger")
        .agg(
            call_function(
                "approx_top_k_accumulate", col("name"), lit(max_tracked)
            ).alias("sketch"),
            count("*").alias("n"),
        )
    )
    merged = partial_sketches.groupBy("dimension").agg(
        call_function("approx_top_k_combine", col("sketch"), lit(max_tracked)).alias(
            "sketch"
        ),
        F.sum("n").alias("dimension_total"),
    )
    top_items = call_function(
        "approx_top_k_estimate", col("sketch"), lit(math.ceil(1 / threshold))
    )
    candidates = merged.select(
        "dimension", inline(top_items).alias("name", "estimate"), "dimension_total"
    )
    return candidates.filter(col("estimate") >= col("dimension_total") * threshold)


def arrival_delay_quantiles(
    consumed_events: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of the delay between event time and log append time, by hour of arrival."""
    delay = unix_micros("appended_at") - unix_micros("ts")
    delays = drop_nulls(consumed_events, "ts").select(
        hour_of("appended_at").alias("hour_start"), delay.alias("delay_micros")
    )
    return _quantiles(delays, "hour_start", "delay_micros", "n", percentiles)


def user_activity_quantiles(
    events: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate daily percentiles of the number of events per active user."""
    user_days = drop_nulls(events, "ts").groupBy(
        day_of("ts").alias("event_date"), "user_id"
    )
    activity = user_days.agg(count("*").alias("events_per_user"))
    return _quantiles(activity, "event_date", "events_per_user", "users", percentiles)


def _quantiles(
    df: DataFrame,
    key_col: str,
    value_col: str,
    count_col: str,
    percentiles: Sequence[int],
) -> DataFrame:
    def quantile_struct(percentile: int) -> Column:
        estimate = kll_sketch_get_quantile_bigint("sketch", lit(percentile / 100))
        return struct(
            lit(percentile).alias("percentile"),
            col(count_col),
            estimate.alias(value_col),
        )

    sketch = kll_sketch_agg_bigint(value_col, QUANTILE_SKETCH_SIZE).alias("sketch")
    sketches = df.groupBy(key_col).agg(count("*").alias(count_col), sketch)
    return sketches.select(key_col, inline(array(*map(quantile_struct, percentiles))))


def _unpivot_dimensions(
    events: DataFrame, dimensions: dict[str, str], *id_cols: str
) -> DataFrame:
    """Unpivot the dimension columns into one ``(dimension, name)`` row per non-null value."""
    aliased = events.select(
        *id_cols,
        *(col(source).alias(dimension) for dimension, source in dimensions.items()),
    )
    return drop_nulls(
        aliased.unpivot(list(id_cols), list(dimensions), "dimension", "name"), "name"
    )
