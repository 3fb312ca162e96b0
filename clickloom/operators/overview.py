"""Build the dashboard overview and its three timelines from counters that include the per-minute families."""

from collections.abc import Callable, Collection
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    inline,
    lit,
    map_entries,
    max_by,
    struct,
    substring_index,
    transform,
    transform_values,
    try_element_at,
    when,
    zeroifnull,
)

from clickloom.functions.aggregates import (
    collect_map_if,
    collect_sorted_records_if,
    sum_if,
)
from clickloom.functions.rates import error_rate, percentage
from clickloom.functions.times import parse_event_time
from clickloom.operators import reports, summary
from clickloom.operators.counters import in_families
from clickloom.operators.layout import MINUTE_FAMILIES
from clickloom.operators.ordering import with_running_aggregates
from clickloom.operators.summary import TOP_LIST_LENGTH
from clickloom.storage.workspace import materialize

# Returns the counters for the given families, so each report section reads only the families it needs.
CounterReader = Callable[[Collection[str]], DataFrame]

OVERVIEW_SCHEMA = """
    total_events bigint, total_unique_users bigint, total_unique_pages bigint, total_errors bigint,
    latest_unique_users bigint, latest_error_rate double,
    event_breakdown map<string, bigint>,
    devices struct<counts: map<string, bigint>, percentages: map<string, double>>,
    top_pages array<struct<page_url: string, hits: bigint>>,
    top_users array<struct<user_id: string, total: bigint>>,
    user_stats struct<avg_events_per_user: double, max_events_per_user: bigint>,
    throughput_timeline array<struct<window: string, by_type: map<string, bigint>, total: bigint>>,
    unique_users_timeline array<struct<window: string, unique_users: bigint>>,
    error_timeline array<struct<window: string, total: bigint, errors: bigint, rate: double>>
"""


def minute_metrics(counters_df: DataFrame) -> DataFrame:
    """Return one row per stored minute. Keys expire independently, so any of the three metric groups may be missing."""
    is_event_count = in_families("event_counts")
    is_error_rate = in_families("error_rate")

    def sum_error_field(name: str) -> Column:
        return sum_if(
            is_error_rate, when(col("name") == name, col("n")).otherwise(0)
        ).alias(name)

    minutes_df = (
        counters_df.filter(in_families(*MINUTE_FAMILIES))
        .groupBy("window_label")
        .agg(
            sum_if(is_event_count, "n").alias("throughput"),
            sum_if(is_event_count, lit(1)).alias("type_count"),
            collect_map_if(is_event_count, "entity").alias("by_type"),
            sum_if(in_families("unique_users"), "n").alias("unique_users"),
            sum_error_field("total"),
            sum_error_field("errors"),
        )
    )
    return minutes_df.withColumn("rate", error_rate())


def build_timelines(counters_df: DataFrame) -> DataFrame:
    """Return the throughput, unique-user and error timelines in one DataFrame, numbered oldest first."""
    minutes_df = materialize(minute_metrics(counters_df).drop("by_type"))
    numbered_df = with_running_aggregates(
        minutes_df,
        substring_index("window_label", "T", 1),
        ["window_label"],
        {"seq_no": lit(1)},
    )
    return numbered_df.select("window_label", "seq_no", *minutes_df.columns[1:])


def overview(
    read_counters: CounterReader, top_list_length: int = TOP_LIST_LENGTH
) -> DataFrame:
    """Return the overview as one nested row, with zeros and empty collections if there are no counters.

    Users and pages are first reduced to totals and top lists. The final aggregation collects only what appears in the
    document: those results, the event type and device breakdowns, and the unexpired minutes.
    """
    return _build_overview_document(
        reports.all_time_totals(read_counters(reports.TOTALS_FAMILIES)),
        read_counters,
        top_list_length,
    )


def build_live_overview(
    summary_df: DataFrame, minute_counters_df: DataFrame
) -> DataFrame:
    """Build the overview from the all-time counter summary and the per-minute counters."""

    def read_counters(families: Collection[str]) -> DataFrame:
        return (
            minute_counters_df
            if families == MINUTE_FAMILIES
            else summary_df.filter(in_families(*families))
        )

    return _build_overview_document(
        summary.all_time_totals(summary_df), read_counters, TOP_LIST_LENGTH
    )


def _build_overview_document(
    totals_df: DataFrame, read_counters: CounterReader, top_list_length: int
) -> DataFrame:
    sections = {
        "totals": totals_df,
        "counter": read_counters(["event_type_counts", "device_counts"]).select(
            "family", "name", "n"
        ),
        "page": reports.top_pages(read_counters(["top_pages"]), top_list_length),
        "person": reports.top_users(
            read_counters(["events_per_user"]), top_list_length
        ),
        "minute": minute_metrics(read_counters(MINUTE_FAMILIES)),
    }
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (df.select(struct("*").alias(section)) for section, df in sections.items()),
    )

    def get_total(name: str) -> Column:
        return F.max(f"totals.{name}").alias(name)

    def collect_breakdown(family: str) -> Column:
        return collect_map_if(
            col("counter.family") == family, "counter.name", "counter.n"
        )

    def collect_timeline(required_col: str, *fields: Column | str) -> Column:
        label = col("minute.window_label")
        return collect_sorted_records_if(
            col(required_col).isNotNull(), label, label.alias("window"), *fields
        )

    device_counts = collect_breakdown("device_counts")
    device_total = sum_if(col("counter.family") == "device_counts", "counter.n")
    device_percentages = transform_values(
        device_counts, lambda _, n: percentage(n, device_total)
    )
    throughput = collect_timeline(
        "minute.throughput", "minute.by_type", col("minute.throughput").alias("total")
    )
    unique_users = collect_timeline("minute.unique_users", "minute.unique_users")
    errors = collect_timeline(
        "minute.total", "minute.total", "minute.errors", "minute.rate"
    )
    return combined_df.agg(
        get_total("total_events"),
        get_total("total_unique_users"),
        get_total("total_unique_pages"),
        zeroifnull(F.sum("minute.errors")).alias("total_errors"),
        zeroifnull(try_element_at(unique_users, lit(-1))["unique_users"]).alias(
            "latest_unique_users"
        ),
        zeroifnull(try_element_at(errors, lit(-1))["rate"]).alias("latest_error_rate"),
        collect_breakdown("event_type_counts").alias("event_breakdown"),
        struct(
            device_counts.alias("counts"), device_percentages.alias("percentages")
        ).alias("devices"),
        collect_sorted_records_if(
            col("page").isNotNull(), "page.rank_no", "page.page_url", "page.hits"
        ).alias("top_pages"),
        collect_sorted_records_if(
            col("person").isNotNull(),
            "person.rank_no",
            "person.user_id",
            "person.total",
        ).alias("top_users"),
        struct(
            get_total("avg_events_per_user"), get_total("max_events_per_user")
        ).alias("user_stats"),
        throughput.alias("throughput_timeline"),
        unique_users.alias("unique_users_timeline"),
        errors.alias("error_timeline"),
    )


def headline_metrics(read_counters: CounterReader) -> DataFrame:
    """Return the headline metrics: all-time totals, retained errors and the latest minute's error rate."""
    errors_df = minute_metrics(read_counters(["error_rate"])).agg(
        struct(
            zeroifnull(F.sum("errors")).alias("total_errors"),
            parse_event_time(F.max("window_label")).alias("latest_minute"),
            zeroifnull(max_by("rate", "window_label")).alias("latest_error_rate"),
        )
    )
    totals_df = reports.all_time_totals(read_counters(reports.TOTALS_FAMILIES))
    return (
        totals_df.withColumn("held", errors_df.scalar())
        .select("*", "held.*")
        .drop("held")
    )


def flatten_overview(overview_df: DataFrame) -> DataFrame:
    """Flatten an overview into ``(section, name, rank_no, figure)`` rows, excluding its timelines."""

    def build_metric(
        section: str, name: Column, value: Column, rank_no: Column | None = None
    ) -> Column:
        return struct(
            lit(section).alias("section"),
            name.alias("name"),
            lit(rank_no).cast("int").alias("rank_no"),
            value.cast("double").alias("figure"),
        )

    def flatten_map(section: str, map_col: str) -> Column:
        return transform(
            map_entries(map_col),
            lambda entry: build_metric(section, entry["key"], entry["value"]),
        )

    def flatten_list(section: str, name_field: str, value_field: str) -> Column:
        return transform(
            section,
            lambda item, index: build_metric(
                section, item[name_field], item[value_field], index + 1
            ),
        )

    total_paths = (
        "total_events",
        "total_unique_users",
        "total_unique_pages",
        "user_stats.avg_events_per_user",
        "user_stats.max_events_per_user",
        "total_errors",
        "latest_error_rate",
        "latest_unique_users",
    )
    metrics = concat(
        array(
            *(
                build_metric("totals", lit(path.rpartition(".")[2]), col(path))
                for path in total_paths
            )
        ),
        flatten_map("event_breakdown", "event_breakdown"),
        flatten_map("device_counts", "devices.counts"),
        flatten_map("device_percentages", "devices.percentages"),
        flatten_list("top_pages", "page_url", "hits"),
        flatten_list("top_users", "user_id", "total"),
    )
    return overview_df.select(inline(metrics))
