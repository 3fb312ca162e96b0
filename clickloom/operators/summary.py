"""An incrementally updatable summary of the all-time counters, used by the overview and the snapshots.

A summary is a DataFrame of counters with every event type and device, but only the top pages and users. The ``sizes``
family holds the overall counts of pages, users and user events.
"""

from collections.abc import Callable, Collection
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, when, zeroifnull

from clickloom.functions.aggregates import sum_if
from clickloom.functions.rates import rounded_ratio
from clickloom.operators.counters import in_families

SUMMARY_SCHEMA = "family string, name string, n bigint"
TOP_LIST_LENGTH = 5

_SIZES, _USER_EVENTS = "sizes", "user_events"
_PAGES, _USERS = "top_pages", "events_per_user"
_UNTRUNCATED_FAMILIES = ("event_type_counts", "device_counts")


def summarise(read_counters: Callable[[Collection[str]], DataFrame]) -> DataFrame:
    """Build a summary from the full counters, which ``read_counters`` loads by family."""
    sizes = read_counters([_PAGES, _USERS]).groupBy("family").count()
    user_events = read_counters([_USERS]).agg(lit(_USER_EVENTS), zeroifnull(F.sum("n")))
    return _top_counters(read_counters).union(_to_size_rows(sizes.union(user_events)))


def update_summary(
    summary: DataFrame, totals: DataFrame, events: DataFrame
) -> DataFrame:
    """Update the summary with a batch of ``events``, given the new ``totals`` of the counters that the batch changed.

    Counts only increase, so the new top N can only come from the previous top N or the top N changed counters.
    """
    new_entries = totals.filter(col("is_new") & in_families(_PAGES, _USERS)).select(
        "family", lit(1)
    )
    size_deltas = _to_size_rows(
        new_entries.union(events.select(lit(_USER_EVENTS), lit(1)))
    )
    changed = _top_counters(lambda families: totals.filter(in_families(*families)))
    merged_count = (
        when(in_families(_SIZES), F.sum("n")).otherwise(F.max("n")).alias("n")
    )
    return _truncate_top_lists(
        summary.union(changed)
        .union(size_deltas)
        .groupBy("family", "name")
        .agg(merged_count)
    )


def all_time_totals(summary: DataFrame) -> DataFrame:
    """Compute the same row as :func:`clickloom.operators.reports.all_time_totals`, using only the summary."""
    return summary.agg(
        zeroifnull(sum_if(in_families("event_type_counts"), "n")).alias("total_events"),
        _size(_USERS).alias("total_unique_users"),
        _size(_PAGES).alias("total_unique_pages"),
        rounded_ratio(_size(_USER_EVENTS), _size(_USERS), 2).alias(
            "avg_events_per_user"
        ),
        zeroifnull(F.max(when(in_families(_USERS), col("n")))).alias(
            "max_events_per_user"
        ),
    )


def unique_users() -> Column:
    """Return an aggregate expression for a summary's distinct user count."""
    return _size(_USERS)


def _size(name: str) -> Column:
    return zeroifnull(sum_if(in_families(_SIZES) & (col("name") == name), "n"))


def _top_counters(read_counters: Callable[[Collection[str]], DataFrame]) -> DataFrame:
    dfs = (
        read_counters(_UNTRUNCATED_FAMILIES),
        read_counters([_PAGES]).orderBy(desc("n"), desc("name")).limit(TOP_LIST_LENGTH),
        read_counters([_USERS]).orderBy(desc("n"), "name").limit(TOP_LIST_LENGTH),
    )
    return reduce(DataFrame.union, (df.select("family", "name", "n") for df in dfs))


def _truncate_top_lists(merged: DataFrame) -> DataFrame:
    """Limit pages and users to their top N. A single window avoids recomputing ``merged`` for each family."""
    # Rows of the other families each get their own window partition, so none are dropped.
    keys = ["family", when(~in_families(_PAGES, _USERS), col("name"))]
    order = [desc("n"), when(in_families(_PAGES), col("name")).desc(), "name"]
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    # Repartition first: the groups are already small, so a pre-shuffle sort and limit would only waste memory.
    return (
        merged.repartition(*keys)
        .withColumn("place", rank)
        .filter(col("place") <= TOP_LIST_LENGTH)
        .drop("place")
    )


def _to_size_rows(named_counts: DataFrame) -> DataFrame:
    return named_counts.toDF("name", "n").select(
        lit(_SIZES).alias("family"), "name", "n"
    )
