"""Per-minute counters with an expire-after-write TTL, replayed using recorded processing times.

Late events are never dropped. A late event refreshes its minute's TTL, or restarts the counter from zero if it has
expired. The period from a start to its expiry is one *generation* (``life_no``). Events are first aggregated to one
*write* per counter and processing time, so later steps scale with the number of batches rather than event volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    min_by,
    sequence,
    struct,
    timestamp_seconds,
    unix_micros,
    when,
    zeroifnull,
)

from clickloom.functions.aggregates import sum_if, sum_columns, count_total_and_errors
from clickloom.functions.rates import error_rate, rounded_ratio
from clickloom.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    tumbling_window_index,
    add_seconds,
)
from clickloom.operators.ordering import join_intervals
from clickloom.operators.parsing import with_minute_window
from clickloom.operators.skew import lookup_join
from clickloom.storage.workspace import materialize

MINUTE_TTL_SECONDS = 3_600

MINUTE_KEY = ("window_start",)
MINUTE_TYPE_KEY = ("window_start", "event_type")


def with_processing_time(events_df: DataFrame, batches_df: DataFrame) -> DataFrame:
    """Add the batch's ``processed_at`` to each event, dropping events with no matching batch."""
    return lookup_join(
        events_df,
        batches_df.select("batch_id", "processed_at"),
        ["batch_id"],
        ["record_offset"],
    )


def aggregate_counter_writes(
    events_df: DataFrame, counter_key: Sequence[str] = MINUTE_KEY
) -> DataFrame:
    """Count events (``added``) and errors (``added_errors``) per counter and processing time."""
    return (
        with_minute_window(events_df)
        .groupBy(*counter_key, "processed_at")
        .agg(*count_total_and_errors("added", "added_errors"))
    )


def with_ttl_generation(
    writes_df: DataFrame,
    counter_key: Sequence[str],
    lifetime: int,
    start_col: str = "processed_at",
    end_col: str = "processed_at",
) -> DataFrame:
    """Number each counter's generations from 1. A row may cover several writes, from ``start_col`` to ``end_col``."""
    counter_window = Window.partitionBy(*counter_key).orderBy(start_col, end_col)
    is_within_ttl = col(start_col) < add_seconds(
        lag(end_col).over(counter_window), lifetime
    )
    flagged_df = writes_df.withColumn("life_no", when(is_within_ttl, 0).otherwise(1))
    return flagged_df.withColumn(
        "life_no", F.sum("life_no").over(counter_window).cast("int")
    )


def counter_states(
    writes_df: DataFrame, counter_key: Sequence[str], lifetime: int
) -> DataFrame:
    """Return each counter's state after every write, valid ``until`` its next write or expiry."""
    generation_window = Window.partitionBy(*counter_key, "life_no").orderBy(
        "processed_at"
    )
    expires_at = add_seconds("processed_at", lifetime)
    return with_ttl_generation(writes_df, counter_key, lifetime).withColumns(
        {
            "total": F.sum("added").over(generation_window),
            "errors": F.sum("added_errors").over(generation_window),
            "expires_at": expires_at,
            "until": coalesce(lead("processed_at").over(generation_window), expires_at),
        }
    )


def minute_lives(writes_df: DataFrame, lifetime: int = MINUTE_TTL_SECONDS) -> DataFrame:
    """Return one row per minute and generation, with the number of events merged in after its first write."""
    return (
        with_ttl_generation(writes_df, MINUTE_KEY, lifetime)
        .groupBy("window_start", "life_no")
        .agg(
            F.min("processed_at").alias("first_write"),
            add_seconds(F.max("processed_at"), lifetime).alias("expires_at"),
            F.sum("added").alias("total"),
            F.sum("added_errors").alias("errors"),
            (F.sum("added") - min_by("added", "processed_at")).alias("merged_later"),
        )
    )


def compare_ttls(writes_df: DataFrame, ttls: Sequence[int]) -> DataFrame:
    """Compare TTLs by counter restarts, events counted only after a restart, and storage used in key-hours."""
    counter_window = Window.partitionBy("window_start").orderBy("processed_at")
    write_micros = unix_micros("processed_at")
    gaps_df = writes_df.withColumns(
        {
            "idle": write_micros - lag(write_micros).over(counter_window),
            "to_next": lead(write_micros).over(counter_window) - write_micros,
        }
    )
    ttl_micros = col("lifetime").cast("bigint") * MICROS_PER_SECOND
    retained_micros = F.sum(least("to_next", ttl_micros).cast("decimal(28, 0)"))
    return (
        gaps_df.withColumn("longest_idle", F.max("idle").over(counter_window))
        .withColumn("lifetime", explode(lit(sorted(set(ttls)))))
        .groupBy("lifetime")
        .agg(
            count_if(col("idle") >= ttl_micros).alias("restarts"),
            zeroifnull(sum_if(col("longest_idle") >= ttl_micros, "added")).alias(
                "events_after_restart"
            ),
            rounded_ratio(retained_micros, lit(HOUR * MICROS_PER_SECOND), 2).alias(
                "key_hours"
            ),
        )
    )


def touched_windows(events_df: DataFrame) -> DataFrame:
    """Return the minutes updated by each batch, with their increments and running totals, ignoring expiry."""
    running_window = Window.partitionBy("window_start").orderBy(
        "processed_at", "batch_id"
    )
    return (
        with_minute_window(events_df)
        .groupBy("batch_id", "window_start", "processed_at")
        .agg(
            *count_total_and_errors("added", "added_errors"),
            count_distinct("user_id").alias("batch_users"),
        )
        .withColumns(
            {
                "total": F.sum("added").over(running_window),
                "errors": F.sum("added_errors").over(running_window),
            }
        )
        .withColumn("rate", error_rate())
        .drop("processed_at")
    )


def retained_error_windows(
    events_df: DataFrame, lifetime: int = MINUTE_TTL_SECONDS
) -> DataFrame:
    """Return hourly snapshots of the error timeline. A write of any event type refreshes a minute's TTL."""
    snapshots_df = _sample_hourly(
        counter_states(aggregate_counter_writes(events_df), MINUTE_KEY, lifetime)
    )
    return snapshots_df.select(
        "as_of",
        "window_start",
        "total",
        "errors",
        error_rate().alias("rate"),
        "expires_at",
    )


def retained_throughput(
    events_df: DataFrame, lifetime: int = MINUTE_TTL_SECONDS
) -> DataFrame:
    """Return hourly snapshots of the throughput timeline. Each event type within a minute expires independently."""
    snapshots_df = _sample_hourly(
        counter_states(
            aggregate_counter_writes(events_df, MINUTE_TYPE_KEY),
            MINUTE_TYPE_KEY,
            lifetime,
        )
    )
    return snapshots_df.select(
        "as_of", *MINUTE_TYPE_KEY, col("total").alias("n"), "expires_at"
    )


def retained_unique_users(
    events_df: DataFrame, lifetime: int = MINUTE_TTL_SECONDS
) -> DataFrame:
    """Return hourly snapshots of the unique-user timeline. The distinct count resets when a minute restarts."""
    snapshots_df = _sample_hourly(_states_with_unique_users(events_df, lifetime))
    return snapshots_df.select(
        "as_of", "window_start", col("users").alias("unique_users"), "expires_at"
    )


def latest_window_metrics(
    calls_df: DataFrame, events_df: DataFrame, lifetime: int = MINUTE_TTL_SECONDS
) -> DataFrame:
    """Return the total errors in unexpired minutes and the latest minute's metrics, as of each call."""
    intervals_df = live_store_intervals(
        _states_with_unique_users(events_df, lifetime),
        lifetime,
        ["total", "errors", "users"],
    )
    return join_intervals(calls_df, "called_at", intervals_df).select(
        "call_id",
        zeroifnull("alive_minutes").alias("alive_minutes"),
        zeroifnull("total_errors").alias("total_errors"),
        col("latest.window_start").alias("latest_minute"),
        zeroifnull("latest.users").alias("latest_unique_users"),
        zeroifnull(error_rate("latest.errors", "latest.total")).alias(
            "latest_error_rate"
        ),
    )


def live_store_intervals(
    states_df: DataFrame, lifetime: int, metric_cols: Sequence[str]
) -> DataFrame:
    """Return the state of the whole store over time as disjoint ``[since, until)`` intervals.

    Each interval has ``alive_minutes``, ``total_errors`` and the ``metric_cols`` of the ``latest`` minute. A state is
    added to a running sum when written and subtracted when it ends. No state lasts longer than ``lifetime``, so time
    is split into blocks of that length, and each block needs only its own states and those of the previous block.
    """

    def build_delta(time_col: str, sign: int, state: Column) -> Column:
        delta_cols = (
            lit(sign).alias("minutes"),
            (col("errors") * sign).alias("errors"),
        )
        return struct(col(time_col).alias("at"), *delta_cols, state.alias("state"))

    block_index = tumbling_window_index("processed_at", lifetime)
    start_delta = build_delta(
        "processed_at", 1, struct("window_start", "processed_at", *metric_cols)
    )
    deltas_df = (
        states_df.withColumn("block", explode(array(block_index, block_index + 1)))
        .select(
            "block", inline(array(start_delta, build_delta("until", -1, lit(None))))
        )
        .groupBy("block", "at")
        .agg(*sum_columns("minutes", "errors"), F.max("state").alias("state"))
    )

    block_window = Window.partitionBy("block").orderBy(unix_micros("at"))
    ttl_window = block_window.rangeBetween(
        1 - lifetime * MICROS_PER_SECOND, Window.currentRow
    )
    block_start = timestamp_seconds(col("block") * lifetime)
    return deltas_df.select(
        greatest("at", block_start).alias("since"),
        least(lead("at").over(block_window), add_seconds(block_start, lifetime)).alias(
            "until"
        ),
        F.sum("minutes").over(block_window).alias("alive_minutes"),
        F.sum("errors").over(block_window).alias("total_errors"),
        F.max("state").over(ttl_window).alias("latest"),
    ).filter(col("since") < col("until"))


def _states_with_unique_users(events_df: DataFrame, lifetime: int) -> DataFrame:
    """Return minute states with the exact distinct ``users`` since the restart, each counted at their first write."""
    write_key = ["window_start", "processed_at"]
    user_writes_df = materialize(
        aggregate_counter_writes(events_df, ["window_start", "user_id"])
    )
    writes_df = user_writes_df.groupBy(*write_key).agg(
        *sum_columns("added", "added_errors")
    )
    states_df = materialize(counter_states(writes_df, MINUTE_KEY, lifetime))
    new_users_df = (
        lookup_join(
            user_writes_df,
            states_df.select(*write_key, "life_no"),
            write_key,
            ["user_id"],
        )
        .groupBy("window_start", "life_no", "user_id")
        .agg(F.min("processed_at").alias("processed_at"))
        .groupBy(*write_key)
        .agg(count("*").alias("users"))
    )
    generation_window = Window.partitionBy("window_start", "life_no").orderBy(
        "processed_at"
    )
    return states_df.join(new_users_df, write_key, "left").withColumn(
        "users", F.sum("users").over(generation_window)
    )


def _sample_hourly(states_df: DataFrame) -> DataFrame:
    hours = explode(
        sequence(
            tumbling_window_index("processed_at", HOUR),
            tumbling_window_index("until", HOUR),
        )
    )
    hourly_df = states_df.withColumn("hour_no", hours).withColumn(
        "as_of", timestamp_seconds(col("hour_no") * HOUR)
    )
    return hourly_df.filter(
        (col("processed_at") <= col("as_of")) & (col("as_of") < col("until"))
    )
