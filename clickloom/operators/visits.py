"""Visit-level analytics. A visit is the set of events that share a ``user_id`` and ``session_id``.

A bot may keep a session open for days or flood it within minutes, so no operator here sorts a whole visit in one
task. Events are ordered within short time slices first, and then only the few rows that each slice emits are combined.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    struct,
    when,
)

from clickloom.functions.rates import rounded_ratio
from clickloom.functions.times import day_of, period_start, truncate_to_second
from clickloom.functions.validation import json_string
from clickloom.operators.ordering import pair_consecutive_rows
from clickloom.operators.parsing import (
    with_columns_evaluated_once,
    drop_nulls,
    with_json_fields,
)
from clickloom.operators.skew import salted_join, find_hot_keys_approx, with_salt_count
from clickloom.storage.workspace import materialize

# session_id comes first because Spark sorts fastest when the key prefixes differ.
VISIT_KEY = ("session_id", "user_id")
SLICE_SECONDS = 600

# Purchase funnel steps in order, mapping each event type to its output count column.
PURCHASE_STEPS = {
    "page_view": "viewed",
    "click": "clicked",
    "form_submit": "submitted",
    "purchase": "purchased",
}


def filter_visit_events(events: DataFrame) -> DataFrame:
    return drop_nulls(events, "session_id", "ts")


def with_referrer(events: DataFrame) -> DataFrame:
    """Add ``referrer`` from the top-level metadata field of that name, or null if it is missing or not a string."""
    parsed = with_json_fields(events, col("metadata"), member=("$.referrer", "variant"))
    return with_columns_evaluated_once(
        parsed, referrer=json_string(col("member"))
    ).drop("is_json", "member")


def referrer_attribution(events: DataFrame) -> DataFrame:
    """Attribute visits, users, signups and purchases to each visit's first referrer (first-touch attribution)."""
    first_referrer = F.min(when(col("referrer").isNotNull(), struct("ts", "referrer")))[
        "referrer"
    ]
    visits = (
        with_referrer(filter_visit_events(events))
        .groupBy(*VISIT_KEY)
        .agg(
            first_referrer.alias("referrer"),
            bool_or(col("event_type") == "signup").alias("signed_up"),
            bool_or(col("event_type") == "purchase").alias("purchased"),
        )
    )
    per_referrer = visits.groupBy("referrer").agg(
        count("*").alias("visits"),
        count_distinct("user_id").alias("users"),
        count_if("signed_up").alias("signup_visits"),
        count_if("purchased").alias("purchase_visits"),
    )
    return per_referrer.withColumn(
        "purchase_rate", rounded_ratio("purchase_visits", "visits", 4)
    )


def entry_and_exit_pages(events: DataFrame) -> DataFrame:
    """Count entries, exits and bounces (single-page visits) for each page."""
    view = struct("ts", "page_url")
    visits = (
        drop_nulls(filter_visit_events(events), "page_url")
        .groupBy(*VISIT_KEY)
        .agg(
            F.min(view)["page_url"].alias("entry"),
            F.max(view)["page_url"].alias("exit"),
            (F.min("page_url") == F.max("page_url")).alias("bounced"),
        )
    )
    is_entry = col("end") == "entry"
    return (
        visits.unpivot("bounced", ["entry", "exit"], "end", "page_url")
        .groupBy("page_url")
        .agg(
            count_if(is_entry).alias("entries"),
            count_if(~is_entry).alias("exits"),
            count_if(is_entry & col("bounced")).alias("bounces"),
        )
        .withColumn("bounce_rate", rounded_ratio("bounces", "entries", 4))
    )


def funnel(events: DataFrame, steps: dict[str, str] = PURCHASE_STEPS) -> DataFrame:
    """Count the visits per day that reach each funnel step, with each step strictly after the previous one.

    For the first step and for non-funnel events, only the earliest row per visit is needed. Later steps are pruned
    per time slice. The visit's progress at the start of a slice is unknown, so each slice keeps the rows that would
    advance it from any step (at most ten for four steps), plus its first row, which may determine the visit date.
    """
    event_types = list(steps)
    step = when(col("event_type").isin(event_types), col("event_type")).alias("step")
    is_later_step = col("event_type").isin(event_types[1:])
    events = filter_visit_events(events)
    df = events.groupBy(*VISIT_KEY, step, when(is_later_step, col("ts"))).agg(
        F.min("ts").alias("ts")
    )
    df = _with_time_slices(
        df.select(*VISIT_KEY, "ts", "step"), events.filter(is_later_step)
    )

    slice_window = Window.partitionBy(*VISIT_KEY, "slice")
    df = df.withColumn("opening", F.min("ts").over(slice_window))
    df, step_time_cols = _with_step_times(
        df, slice_window, event_types, len(event_types)
    )
    candidates = df.filter(
        col("ts").isin(*map(col, ["opening", *step_time_cols]))
    ).select(*VISIT_KEY, "ts", "step")

    df, step_time_cols = _with_step_times(
        candidates, Window.partitionBy(*VISIT_KEY), event_types, 1
    )
    visits = df.groupBy(*VISIT_KEY, *step_time_cols).agg(
        day_of(F.min("ts")).alias("visit_date")
    )
    counts = (
        count(time_col).alias(name)
        for time_col, name in zip(step_time_cols, steps.values(), strict=True)
    )
    return visits.groupBy("visit_date").agg(count("*").alias("visits"), *counts)


def page_moves(events: DataFrame) -> DataFrame:
    """Return ``(user_id, from_page, to_page)`` for each page change in a visit, breaking timestamp ties by URL."""
    views = drop_nulls(filter_visit_events(events), "page_url").select(
        *VISIT_KEY, "ts", "page_url"
    )
    pairs = pair_consecutive_rows(
        _with_time_slices(views.distinct(), views),
        VISIT_KEY,
        col("slice"),
        ["ts", "page_url"],
    )
    moves = pairs.select(
        "user_id",
        col("before.page_url").alias("from_page"),
        col("after.page_url").alias("to_page"),
    )
    return moves.filter(col("from_page") != col("to_page"))


def page_transitions(events: DataFrame) -> DataFrame:
    """Count transitions and distinct users per page pair, with the pair's share of transitions out of ``from_page``."""
    transitions = materialize(
        page_moves(events)
        .groupBy("from_page", "to_page")
        .agg(count("*").alias("moves"), count_distinct("user_id").alias("users"))
    )
    outbound_totals = transitions.groupBy("from_page").agg(
        F.sum("moves").alias("departures")
    )
    return salted_join(transitions, outbound_totals, ["from_page"], ["to_page"]).select(
        "from_page",
        "to_page",
        "moves",
        "users",
        (col("moves") / col("departures")).alias("share"),
    )


def _with_time_slices(df: DataFrame, events: DataFrame) -> DataFrame:
    """Add each row's ``slice`` start time. Slices span ten minutes, or one second for hot keys in ``events``."""
    keys = [*VISIT_KEY, "slice"]
    default_slice = period_start("ts", SLICE_SECONDS)
    hot_keys = materialize(
        find_hot_keys_approx(events.withColumn("slice", default_slice), keys)
    )
    sliced = with_salt_count(df.withColumn("slice", default_slice), hot_keys, keys)
    return sliced.withColumn(
        "slice",
        when(col("salts") > 1, truncate_to_second("ts")).otherwise(default_slice),
    ).drop("salts")


def _with_step_times(
    df: DataFrame, window: WindowSpec, event_types: Sequence[str], num_start_steps: int
) -> tuple[DataFrame, list[str]]:
    """Add the time each step is reached in ``window``, starting from each of the first ``num_start_steps`` steps.

    Returns the DataFrame and the names of the new columns.
    """
    step_time_cols = []
    for depth in range(len(event_types)):
        step_times = {}
        for start_step in range(min(num_start_steps, len(event_types) - depth)):
            is_next_step = col("step") == event_types[start_step + depth]
            if depth:
                is_next_step &= col("ts") > col(f"reached_{start_step}_{depth - 1}")
            step_times[f"reached_{start_step}_{depth}"] = F.min(
                when(is_next_step, col("ts"))
            ).over(window)
        df = df.withColumns(step_times)
        step_time_cols.extend(step_times)
    return df, step_time_cols
