"""The dashboard's all-time reports, computed from the archive."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators import counters, drilldowns, reports
from clickloom.sources.tables import archived_events
from clickloom.storage.committed import publish
from clickloom.storage.workspace import job_folder


def event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all events by type.

    Event types are free text, so a misspelt type gets its own row.
    """
    return reports.event_counts(
        _count_archived_events(spark, data_dir, "event_type_counts")
    )


def device_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by device, with each device's percentage.

    ``pct`` excludes events without a device. Percentages are rounded independently, so they may not sum to 100.
    """
    return reports.device_breakdown(
        _count_archived_events(spark, data_dir, "device_counts")
    )


def top_pages(
    spark: SparkSession, data_dir: str, *, limit: int | None = 10
) -> DataFrame:
    """Return the top pages by hit count.

    All event types count as hits. URLs are used as sent, including the query string. ``limit=None`` returns all pages.
    """
    return reports.top_pages(
        _count_archived_events(spark, data_dir, "top_pages"), limit
    )


def top_users(
    spark: SparkSession, data_dir: str, *, limit: int | None = 20
) -> DataFrame:
    """Return the top users by event count.

    Shared IDs such as ``guest`` are ranked like any other. ``limit=None`` returns all users.
    """
    return reports.top_users(
        _count_archived_events(spark, data_dir, "events_per_user"), limit
    )


def all_time_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact event, user and page counts, and the mean and maximum events per user.

    Feeds the dashboard's headline cards. Always returns one row, with zeros if there are no events.
    """
    return reports.all_time_totals(
        _count_archived_events(spark, data_dir, *reports.TOTALS_FAMILIES)
    )


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every page, user and device available for drill-down, in menu order.

    ``rank_no`` is the rank within each ``dimension``. Pages are sorted by descending hits, users and devices by name.
    """
    return reports.filter_options(
        _count_archived_events(spark, data_dir, *reports.LISTING_FAMILIES.values())
    )


def ranked_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the entries of each event type and device breakdown, and normalize the counts for bar charts.

    A breakdown is one ``facet`` of one ``entity`` in a ``scope``: the whole site, a page, a user or a device.
    ``pct_of_max`` is 100 for the largest count in each breakdown.
    """
    return drilldowns.ranked_breakdowns(
        _count_archived_events(spark, data_dir, *drilldowns.BREAKDOWN_FAMILIES)
    )


def dimension_counts(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Write event counts grouped by each dimension (type, user, page, device) and each pair of dimensions.

    These pre-aggregates let reports and drill-downs avoid rescanning the events. ``grouping_name`` identifies each
    row's grouping columns; the other dimensions are null.
    """
    counts = counters.dimension_counts(archived_events(spark, data_dir))
    return publish(
        counts,
        f"{job_folder(spark, work_dir)}/dimension_counts",
        sort_by=["grouping_name"],
    )


def page_drilldown(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    page_url: str | None = None,
) -> DataFrame:
    """Write nested reports for one or all pages, and return the flattened rows: hits by type and by device.

    ``total_hits`` is repeated on each row of a page. Device counts may sum to less, since some events have no device.
    """
    return _drill(spark, data_dir, work_dir, drilldowns.PAGE, page_url).drop("rank_no")


def user_drilldown(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    user_id: str | None = None,
) -> DataFrame:
    """Write nested reports for one or all users, and return the flattened rows: types, devices and top pages.

    Only the top twenty pages are listed, but ``total_events`` includes all of the user's events.
    """
    return _drill(spark, data_dir, work_dir, drilldowns.USER, user_id)


def device_drilldown(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    device: str | None = None,
) -> DataFrame:
    """Write nested reports for one or all devices, and return the flattened rows: types and top pages.

    Only the top twenty pages are listed, but ``total_events`` includes all of the device's events.
    """
    return _drill(spark, data_dir, work_dir, drilldowns.DEVICE, device)


def _count_archived_events(
    spark: SparkSession, data_dir: str, *families: str
) -> DataFrame:
    return counters.count_events(archived_events(spark, data_dir), families)


def _drill(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None,
    drilldown: drilldowns.Drilldown,
    filter_value: str | None,
) -> DataFrame:
    events = archived_events(spark, data_dir)
    if filter_value is not None:
        events = events.filter(events[drilldown.key] == filter_value)
    nested_reports = drilldowns.drilldown_reports(
        counters.count_events(events, drilldown.families), drilldown
    )
    published_reports = publish(
        nested_reports, f"{job_folder(spark, work_dir)}/{drilldown.dimension}_reports"
    )
    return drilldowns.flatten_reports(published_reports, drilldown)
