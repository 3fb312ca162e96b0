"""Dashboard queries, served from a counter store and a snapshot table."""

from collections.abc import Callable
from datetime import datetime
from functools import partial
from typing import Self

from pyspark.sql import DataFrame

from clickloom.functions.rates import error_severity
from clickloom.operators import drilldowns, history, overview, reports
from clickloom.operators.layout import decode_counters, filter_unexpired
from clickloom.sources.stores import LiveStore, ServingTable


class Dashboard:
    """Dashboard reports evaluated at ``as_of``. Each method reads only the keys that it needs.

    ``read_counters`` returns the counters for the given families, optionally filtered to one entity.
    """

    def __init__(
        self,
        read_counters: Callable[..., DataFrame],
        as_of: datetime,
        snapshots: DataFrame | None = None,
    ):
        self._read = read_counters
        self.as_of = as_of
        self.snapshots = snapshots

    @classmethod
    def of_store(
        cls,
        store: LiveStore | ServingTable,
        as_of: datetime,
        snapshots: DataFrame | None = None,
    ) -> Self:
        """Create a dashboard from a running job's store. Each drill-down scans only its own families and bucket."""
        return cls(partial(store.counters, as_of), as_of, snapshots)

    @classmethod
    def of_entries(
        cls, entries: DataFrame, as_of: datetime, snapshots: DataFrame | None = None
    ) -> Self:
        """Create a dashboard from exported key-value entries."""
        return cls(
            partial(decode_counters, filter_unexpired(entries, as_of)), as_of, snapshots
        )

    def summary(self) -> DataFrame:
        """Return the full overview as a single nested row."""
        return overview.overview(self._read)

    def event_counts(self) -> DataFrame:
        """Return all-time event counts by type."""
        return reports.event_counts(self._counters("event_type_counts"))

    def devices(self) -> DataFrame:
        """Return all-time event counts and percentages by device."""
        return reports.device_breakdown(self._counters("device_counts"))

    def top_pages(self, *, limit: int | None = 10) -> DataFrame:
        """Return the pages with the most hits."""
        return reports.top_pages(self._counters("top_pages"), limit).orderBy("rank_no")

    def top_users(self, *, limit: int | None = 20) -> DataFrame:
        """Return the users with the most events."""
        return reports.top_users(self._counters("events_per_user"), limit).orderBy(
            "rank_no"
        )

    def filters(self) -> DataFrame:
        """Return the pages, users and devices available for drill-down, in menu order."""
        return reports.filter_options(
            self._counters(*reports.LISTING_FAMILIES.values())
        ).orderBy("dimension", "rank_no")

    def throughput(self) -> DataFrame:
        """Return total and per-type event counts for each unexpired minute, oldest first."""
        return self._timeline("event_counts", "throughput", "by_type")

    def unique_users(self) -> DataFrame:
        """Return the approximate distinct user count for each unexpired minute, oldest first."""
        return self._timeline("unique_users", "unique_users")

    def error_rate(self) -> DataFrame:
        """Return the error rate and severity for each unexpired minute, oldest first."""
        return self._timeline("error_rate", "total", "errors", "rate").withColumn(
            "severity", error_severity()
        )

    def page(self, *, value: str) -> DataFrame:
        """Return a page's hits by type and device, or no rows for an unknown page."""
        return self._drill(drilldowns.PAGE, value)

    def user(self, *, value: str) -> DataFrame:
        """Return a user's top pages and event counts by type and device, or no rows for an unknown user."""
        return self._drill(drilldowns.USER, value)

    def device(self, *, value: str) -> DataFrame:
        """Return a device's top pages and event counts by type, or no rows for an unknown device."""
        return self._drill(drilldowns.DEVICE, value)

    def history(
        self,
        *,
        start: datetime = history.DEFAULT_START,
        end: datetime | None = None,
        limit: int | None = history.DEFAULT_LIMIT,
    ) -> DataFrame:
        """Return the snapshots from ``start`` to ``end``, newest first."""
        if self.snapshots is None:
            raise ValueError("the history needs a snapshot table")
        return history.history(self.snapshots, self.as_of, start, end, limit).orderBy(
            "rank_no"
        )

    def _counters(self, *families: str) -> DataFrame:
        return self._read(families)

    def _timeline(self, family: str, *metrics: str) -> DataFrame:
        return (
            overview.minute_metrics(self._counters(family))
            .select("window_label", *metrics)
            .orderBy("window_label")
        )

    def _drill(self, drilldown: drilldowns.Drilldown, value: str) -> DataFrame:
        return drilldowns.drilldown_reports(
            self._read(drilldown.families, value), drilldown
        )
