"""All-time dashboard reports built from a counters DataFrame: breakdowns, top lists, totals and filter options."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, when, zeroifnull

from clickloom.functions.aggregates import sum_if
from clickloom.functions.rates import percentage, rounded_ratio
from clickloom.operators.counters import case_when, family_counts, in_families
from clickloom.operators.ordering import with_row_number, top_n

# Maps each drill-down dimension to the counter family that holds its totals.
LISTING_FAMILIES = {
    "page": "top_pages",
    "user": "events_per_user",
    "device": "device_counts",
}
TOTALS_FAMILIES = ("event_type_counts", "events_per_user", "top_pages")


def event_counts(counters_df: DataFrame) -> DataFrame:
    """Return the event count per event type."""
    return family_counts(counters_df, "event_type_counts")


def device_breakdown(counters_df: DataFrame) -> DataFrame:
    """Return the event count per device and its percentage of all events that have a device."""
    devices_df = family_counts(counters_df, "device_counts")
    return devices_df.withColumn(
        "with_device", devices_df.agg(F.sum("n")).scalar()
    ).select("device", "n", percentage("n", "with_device").alias("pct"))


def top_pages(counters_df: DataFrame, limit: int | None = 10) -> DataFrame:
    """Return the pages with the most hits. An event of any type counts as a hit."""
    return rank_pages(family_counts(counters_df, "top_pages", "hits"), limit)


def rank_pages(hits_df: DataFrame, limit: int | None, *keys: str) -> DataFrame:
    """Rank ``(page_url, hits)`` rows in dashboard order: by hits, then by URL, both descending."""
    ranked_df = top_n(hits_df, [desc("hits"), desc("page_url")], limit, keys)
    return ranked_df.select(*keys, "rank_no", *hits_df.drop(*keys).columns)


def top_users(counters_df: DataFrame, limit: int | None = 20) -> DataFrame:
    """Return the users with the most events, breaking ties by user ID in ascending lexicographic order."""
    users_df = family_counts(counters_df, "events_per_user", "total")
    return top_n(users_df, [desc("total"), "user_id"], limit).select(
        "rank_no", "user_id", "total"
    )


def all_time_totals(counters_df: DataFrame) -> DataFrame:
    """Return one row of exact totals and per-user statistics, all zero if there are no counters."""
    is_user_counter = in_families("events_per_user")
    user_count = count_if(is_user_counter)
    return counters_df.filter(in_families(*TOTALS_FAMILIES)).agg(
        zeroifnull(sum_if(in_families("event_type_counts"), "n")).alias("total_events"),
        user_count.alias("total_unique_users"),
        count_if(in_families("top_pages")).alias("total_unique_pages"),
        rounded_ratio(sum_if(is_user_counter, "n"), user_count, 2).alias(
            "avg_events_per_user"
        ),
        zeroifnull(F.max(when(is_user_counter, col("n")))).alias("max_events_per_user"),
    )


def filter_options(counters_df: DataFrame) -> DataFrame:
    """Return every page, user and device ranked in menu order: pages as in the top list, the others by name."""
    options_df = counters_df.filter(in_families(*LISTING_FAMILIES.values())).select(
        listed_dimension().alias("dimension"), "name", "n"
    )
    is_page = col("dimension") == "page"
    menu_order = [
        when(is_page, col("n")).desc(),
        when(is_page, col("name")).desc(),
        "name",
    ]
    return with_row_number(options_df, menu_order, "rank_no", ["dimension"]).select(
        "dimension", "name", "rank_no"
    )


def listed_dimension() -> Column:
    """Map a counter's family to its dimension in ``LISTING_FAMILIES``, or to null for other families."""
    return case_when(
        col("family"),
        {family: lit(dimension) for dimension, family in LISTING_FAMILIES.items()},
    )
