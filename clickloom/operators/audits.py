"""Audit the log, counter store and archive for missing, duplicate, misrouted and unprocessed records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    lit,
    sha2,
    shiftright,
    substring_index,
    unhex,
    unix_micros,
    when,
    zeroifnull,
)

from clickloom.functions.aggregates import sum_if, sum_columns
from clickloom.functions.rates import rounded_ratio
from clickloom.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    day_of,
    hour_of,
    minute_of,
    tumbling_window_index,
    add_seconds,
)
from clickloom.functions.topics import DEFAULT_PREFIX, is_subscribed, topic_name
from clickloom.functions.validation import json_type
from clickloom.operators.counters import in_families
from clickloom.operators.drilldowns import DRILLDOWNS
from clickloom.operators.ordering import pair_consecutive_rows, with_running_aggregates
from clickloom.operators.parsing import decode_records, drop_nulls, with_json_fields
from clickloom.operators.reports import LISTING_FAMILIES, listed_dimension
from clickloom.schemas import EVENT_COLUMNS
from clickloom.storage.workspace import materialize

AUDITED_FAMILIES = (
    *LISTING_FAMILIES.values(),
    *(drilldown.family("events") for drilldown in DRILLDOWNS),
)
OFFSET_BLOCK_BITS = 16
RETRY_WINDOW_SECONDS = 7_200


def find_offset_gaps(
    records: DataFrame, block_bits: int = OFFSET_BLOCK_BITS
) -> DataFrame:
    """Find the ranges of missing offsets in each topic partition.

    Each partition is processed in blocks of ``2**block_bits`` offsets, so a hot partition is spread across many tasks.
    """
    block = shiftright("record_offset", block_bits)
    pairs = pair_consecutive_rows(
        records, ["topic", "partition_no"], block, ["record_offset", "appended_at"]
    )
    prev_offset = col("before.record_offset")
    next_offset = col("after.record_offset")
    return pairs.filter(next_offset - prev_offset > 1).select(
        "topic",
        "partition_no",
        (prev_offset + 1).alias("first_missing"),
        (next_offset - 1).alias("last_missing"),
        (next_offset - prev_offset - 1).alias("missing"),
        col("before.appended_at").alias("before_at"),
        col("after.appended_at").alias("after_at"),
    )


def topic_health(
    records: DataFrame, batches: DataFrame, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Return each topic's invalid, misrouted, missing-timestamp and pending record counts and maximum processing lag.

    Records are pre-aggregated before joining to the batch timestamps, so the join has one row per topic and batch.
    """
    is_valid = col("is_valid")
    count_exprs = {
        "records": count("*"),
        "invalid": count_if(~is_valid),
        "misrouted": count_if(col("topic") != topic_name("event_type", prefix)),
        "untimed": count_if(is_valid & col("ts").isNull()),
    }
    batch_counts = (
        decode_records(records)
        .groupBy("topic", "batch_id")
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            F.min("appended_at").alias("oldest"),
        )
    )
    lag_micros = unix_micros("processed_at") - unix_micros("oldest")
    return (
        batch_counts.join(batches, "batch_id", "left")
        .groupBy("topic", is_subscribed("topic", prefix).alias("subscribed"))
        .agg(
            *sum_columns(*count_exprs),
            zeroifnull(sum_if(col("processed_at").isNull(), "records")).alias(
                "pending"
            ),
            (F.max(lag_micros) / MICROS_PER_SECOND).alias("max_lag_seconds"),
        )
    )


def consumer_backlog(
    records: DataFrame, batches: DataFrame, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Count records appended and processed per minute on subscribed topics, and the backlog at each minute's end."""
    subscribed = records.filter(is_subscribed("topic", prefix))
    arrival_counts = materialize(
        subscribed.groupBy(minute_of("appended_at").alias("minute"), "batch_id").count()
    )
    appended = arrival_counts.select(
        "minute", col("count").alias("appended"), lit(0).alias("processed")
    )
    processed = arrival_counts.join(batches, "batch_id").select(
        minute_of("processed_at"), lit(0), "count"
    )
    throughput = (
        appended.union(processed)
        .groupBy("minute")
        .agg(*sum_columns("appended", "processed"))
    )
    return with_running_aggregates(
        throughput,
        tumbling_window_index("minute", DAY),
        ["minute"],
        {"waiting": col("appended") - col("processed")},
    )


def find_counter_mismatches(counters: DataFrame) -> DataFrame:
    """Find users, pages and devices whose listed total differs from their drill-down sum.

    Uses a single aggregation instead of a join.
    """
    is_listing = col("entity").isNull()
    dimension = coalesce(listed_dimension(), substring_index("family", "_", 1))
    totals = (
        counters.filter(in_families(*AUDITED_FAMILIES))
        .groupBy(
            dimension.alias("dimension"), coalesce("entity", "name").alias("entity")
        )
        .agg(
            sum_if(is_listing, "n").alias("listed_total"),
            sum_if(~is_listing, "n").alias("drilldown_total"),
        )
    )
    mismatches = totals.filter(~col("listed_total").eqNullSafe(col("drilldown_total")))
    return mismatches.withColumn(
        "difference", zeroifnull("listed_total") - zeroifnull("drilldown_total")
    )


def reconcile_outputs(counters: DataFrame, archived: DataFrame) -> DataFrame:
    """Return each event type's all-time count, sum of per-minute counts and archived row count for comparison."""
    type_counters = counters.filter(in_families("event_type_counts", "event_counts"))
    counts = type_counters.select(
        coalesce("entity", "name").alias("event_type"), "family", "n"
    ).unionByName(
        archived.select("event_type", lit("archive").alias("family"), lit(1).alias("n"))
    )
    family_by_column = {
        "counted": "event_type_counts",
        "windowed": "event_counts",
        "archived": "archive",
    }
    totals = (
        zeroifnull(sum_if(in_families(family), "n")).alias(name)
        for name, family in family_by_column.items()
    )
    return counts.groupBy("event_type").agg(*totals)


def count_duplicate_events(events: DataFrame) -> DataFrame:
    """Measure overcounting from retries (rows identical in every event column) per event type and day."""
    return (
        events.groupBy(*EVENT_COLUMNS)
        .agg(count("*").alias("copies"))
        .groupBy("event_type", day_of("ts").alias("event_date"))
        .agg(
            F.sum("copies").alias("n"),
            count("*").alias("distinct_events"),
            F.max("copies").alias("most_copies"),
        )
        .withColumn(
            "surplus_rate", rounded_ratio(col("n") - col("distinct_events"), "n", 4)
        )
    )


def count_request_retries(
    requests: DataFrame, window_seconds: int = RETRY_WINDOW_SECONDS
) -> DataFrame:
    """Count hourly retries: requests whose body was posted to the same endpoint at most ``window_seconds`` earlier.

    Only body digests are shuffled. Identical requests are pre-aggregated by minute, where all but the first are
    retries, so a retry storm is reduced to one row per minute before the window function runs.
    """
    if window_seconds < MINUTE:
        raise ValueError(
            f"retries are looked for over a minute or more, got {window_seconds} seconds"
        )
    minute_counts = (
        drop_nulls(requests, "body")
        .groupBy(
            unhex(sha2("body", 256)).alias("digest"),
            "endpoint",
            minute_of("received_at"),
        )
        .agg(
            count("*").alias("n"),
            F.min("received_at").alias("first"),
            F.max("received_at").alias("last"),
        )
    )
    prev_received_at = lag("last").over(
        Window.partitionBy("digest", "endpoint").orderBy("first")
    )
    original_count = when(
        col("first") <= add_seconds(prev_received_at, window_seconds), 0
    ).otherwise(1)
    return (
        minute_counts.withColumn("retries", col("n") - original_count)
        .groupBy("endpoint", hour_of("first").alias("hour_start"))
        .agg(F.sum("n").alias("requests"), *sum_columns("retries"))
        .withColumn("retry_rate", rounded_ratio("retries", "requests", 4))
    )


def profile_metadata_keys(events: DataFrame) -> DataFrame:
    """Count occurrences of each top-level metadata key by event type and JSON type."""
    parsed = with_json_fields(
        drop_nulls(events, "metadata"),
        col("metadata"),
        members=("$", "map<string, variant>"),
    )
    return (
        parsed.select("event_type", explode("members").alias("member", "value"))
        .groupBy("event_type", "member", json_type("value").alias("json_type"))
        .agg(count("*").alias("n"))
    )
