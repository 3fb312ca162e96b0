"""Daily metrics table, with the history needed to compute a day without rescanning earlier days."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_seconds

from clickloom.functions.times import DAY, day_of
from clickloom.operators import audience
from clickloom.storage.commits import CommitLog
from clickloom.storage.committed import CommittedTable
from clickloom.storage.open_table import OpenTable
from clickloom.storage.workspace import materialize, release

DAYS_PER_COMMIT = 7


class DailyMetrics:
    """One row per day, partitioned by date, plus history tables of daily event counts and user first-seen dates."""

    def __init__(self, spark: SparkSession, path: str):
        self._days = OpenTable(
            spark, path, audience.DAILY_METRICS_SCHEMA, ["event_date"]
        )
        self._history = CommitLog(spark, f"{path}-history")
        self._totals, self._first_days = (
            CommittedTable(
                spark,
                f"{path}-history/{name}",
                f"event_date date, {column}",
                commits=self._history,
            )
            for name, column in (
                ("totals", "total bigint"),
                ("first_days", "user_id string"),
            )
        )

    def read(self) -> DataFrame:
        return self._days.read().select(*self._days.schema.names)

    def backfill(
        self,
        events: DataFrame,
        first_day: date,
        last_day: date,
        only_missing: bool = False,
        settled_history: bool = False,
        days_per_commit: int = DAYS_PER_COMMIT,
    ) -> None:
        """Overwrite a date range in batches. Each batch reads only its own events and is committed before the next."""
        self._update_history(
            events, first_day if settled_history else date.min, last_day
        )
        stored_days, event_days = (
            _collect_dates(df) for df in (self._days.read(), self._totals.read())
        )
        candidate_days = (
            event_days - stored_days if only_missing else event_days | stored_days
        )
        target_days = sorted(
            day for day in candidate_days if first_day <= day <= last_day
        )
        cumulative_totals = materialize(
            audience.cumulative_daily_totals(
                self._totals.read(), self._first_days.read()
            )
        )
        for start in range(0, len(target_days), days_per_commit):
            days = target_days[start : start + days_per_commit]
            in_batch = col("event_date").isin(list(map(_date_literal, days)))
            metrics = audience.daily_metrics(
                _filter_date_range(events, days[0], days[-1]).filter(in_batch)
            )
            outdated_files = self._days.files_of(
                self._days.read([f"event_date={day}" for day in days])
            )
            self._days.swap(
                outdated_files, metrics.join(cumulative_totals, "event_date")
            )
        release(cumulative_totals)

    def _update_history(
        self, events: DataFrame, recount_from: date, last_day: date
    ) -> None:
        """Recount daily events, and recompute first-seen dates only from the earliest day whose count changed."""
        old_counts = dict(self._totals.read().collect())
        since = min(recount_from, max(old_counts, default=date.min))
        totals = materialize(
            _filter_date_range(events, since, last_day)
            .groupBy("event_date")
            .agg(count("*").alias("total"))
        )
        new_counts = dict(totals.collect())
        changed_days = [
            day
            for day, _ in old_counts.items() ^ new_counts.items()
            if since <= day <= last_day
        ]
        if changed_days:
            is_earlier = col("event_date") < _date_literal(min(changed_days))
            user_activity = _filter_date_range(
                events, min(changed_days), last_day
            ).select("event_date", "user_id")
            by_user = (
                self._first_days.read()
                .filter(is_earlier)
                .union(user_activity)
                .groupBy("user_id")
            )
            first_days = self._first_days.replacement(
                by_user.agg(F.min("event_date").alias("event_date"))
            )
            counts = self._totals.replacement(
                self._totals.read().filter(is_earlier).union(totals.filter(~is_earlier))
            )
            self._history.commit([first_days, counts])
        release(totals)


def _collect_dates(df: DataFrame) -> set[date]:
    return {day for (day,) in df.select("event_date").collect()}


def _date_literal(day: date) -> Column:
    return lit(day.isoformat()).cast("date")


def _filter_date_range(events: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Return events in an inclusive date range with ``event_date`` added. Filters on ``ts`` for predicate pushdown."""
    first, last = ((day - date(1970, 1, 1)).days * DAY for day in (first_day, last_day))
    start, end = (timestamp_seconds(lit(seconds)) for seconds in (first, last + DAY))
    return events.filter((col("ts") >= start) & (col("ts") < end)).withColumn(
        "event_date", day_of("ts")
    )
