"""Per-minute counters of a running job, stored as one partial aggregate per batch and merged on read.

A row holds a minute's counts for one event type or, if the type is null, the rollup over all types. The two kinds
expire independently, because a write refreshes the TTL of only the rollup and its own event type.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    when,
)

from clickloom.functions.aggregates import (
    sum_if,
    sum_columns,
    count_total_and_errors,
    user_sketch,
)
from clickloom.functions.times import parse_event_time, add_seconds, window_label
from clickloom.operators.counters import in_families
from clickloom.operators.layout import MINUTE_FAMILIES, decode_counters, encode_counters
from clickloom.operators.parsing import drop_nulls, with_minute_window
from clickloom.operators.retention import MINUTE_TYPE_KEY, with_ttl_generation

MINUTE_COUNTS_SCHEMA = (
    "window_start timestamp, event_type string, total bigint, errors bigint, users binary, exported_users bigint, "
    "first_write timestamp, last_write timestamp"
)


def aggregate_by_minute(events: DataFrame) -> DataFrame:
    """Compute per-minute partial aggregates for each ``processed_at``. Rollup rows include a user sketch."""
    grouping_type = explode(array("event_type", lit(None))).alias("counted_as")
    is_rollup = col("counted_as").isNull()
    return (
        with_minute_window(events)
        .select("window_start", "processed_at", "event_type", "user_id", grouping_type)
        .groupBy("window_start", "counted_as", "processed_at")
        .agg(
            *count_total_and_errors(),
            when(is_rollup, user_sketch(when(is_rollup, col("user_id")))).alias(
                "users"
            ),
        )
        .withColumnsRenamed({"counted_as": "event_type", "processed_at": "first_write"})
        .withColumns(
            {
                "last_write": col("first_write"),
                "exported_users": lit(None).cast("bigint"),
            }
        )
    )


def from_entries(entries: DataFrame, lifetime: int) -> DataFrame:
    """Convert exported minute entries to partial aggregates, inferring write time as expiry minus ``lifetime``.

    An export has a user count but no sketch, so that count is kept as a lower bound for later estimates.
    """
    counters = decode_counters(
        drop_nulls(entries, "expires_at"), MINUTE_FAMILIES, keep=["expires_at"]
    )
    windowed = drop_nulls(
        counters.withColumn("window_start", parse_event_time("window_label")),
        "window_start",
    )
    written_at = add_seconds(F.max("expires_at"), -lifetime)
    return windowed.groupBy("window_start", col("entity").alias("event_type")).agg(
        sum_if(in_families("event_counts") | (col("name") == "total"), "n").alias(
            "total"
        ),
        sum_if(col("name") == "errors", "n").alias("errors"),
        lit(None).cast("binary").alias("users"),
        sum_if(in_families("unique_users"), "n").alias("exported_users"),
        written_at.alias("first_write"),
        written_at.alias("last_write"),
    )


def merge_counts(portions: DataFrame, lifetime: int | None) -> DataFrame:
    """Merge consecutive partial aggregates. If ``lifetime`` is set, drop counts expired as of the latest write."""
    if lifetime is not None:
        generations = with_ttl_generation(
            portions, MINUTE_TYPE_KEY, lifetime, "first_write", "last_write"
        )
        expires_at = add_seconds(
            F.max("last_write").over(Window.partitionBy(*MINUTE_TYPE_KEY, "life_no")),
            lifetime,
        )
        latest_write = portions.agg(F.max("last_write")).scalar()
        portions = generations.withColumn("expires_at", expires_at).filter(
            col("expires_at") > latest_write
        )
    return portions.groupBy(*MINUTE_TYPE_KEY).agg(
        *sum_columns("total", "errors"),
        when(col("event_type").isNull(), hll_union_agg("users")).alias("users"),
        F.max("exported_users").alias("exported_users"),
        F.min("first_write").alias("first_write"),
        F.max("last_write").alias("last_write"),
    )


def to_entries(counts: DataFrame, lifetime: int | None) -> DataFrame:
    """Encode merged minute counts as key-value entries."""

    def build_entry(family: str, name: str, amount: Column) -> Column:
        return struct(
            lit(family).alias("family"), lit(name).alias("name"), amount.alias("n")
        )

    rollup_entries = array(
        build_entry("error_rate", "total", col("total")),
        build_entry("error_rate", "errors", col("errors")),
        build_entry(
            "unique_users", "", greatest(hll_sketch_estimate("users"), "exported_users")
        ),
    )
    per_type_entries = array(build_entry("event_counts", "", col("total")))
    counters = counts.select(
        inline(
            when(col("event_type").isNull(), rollup_entries).otherwise(per_type_entries)
        ),
        col("event_type").alias("entity"),
        window_label("window_start").alias("window_label"),
        "last_write",
    )
    expires_at = (
        lit(None).cast("timestamp")
        if lifetime is None
        else add_seconds("last_write", lifetime)
    )
    return encode_counters(drop_nulls(counters, "n"), expires_at.alias("expires_at"))
