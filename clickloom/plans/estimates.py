"""Approximate aggregation jobs that accept a small, known error in exchange for bounded state."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators import estimates
from clickloom.operators.parsing import consumed_events
from clickloom.sources.tables import archived_events, read_for_parsing
from clickloom.storage.committed import publish
from clickloom.storage.workspace import job_folder


def merge_user_sketches(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Write per-minute user sketches, and merge them to estimate distinct users per hour, per day and overall.

    Distinct counts are not additive, but sketches are mergeable, so any period can be queried without the raw events.
    """
    sketches = estimates.minute_sketches(archived_events(spark, data_dir))
    return estimates.users_by_period(
        publish(sketches, f"{job_folder(spark, work_dir)}/minute_sketches")
    )


def rolling_hour_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users over a one-hour window that slides every minute.

    Each estimate merges sixty per-minute sketches, which avoids processing every event sixty times.
    """
    return estimates.rolling_unique_users(
        estimates.minute_sketches(archived_events(spark, data_dir))
    )


def approx_dimension_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users for each page, device and event type.

    ``n`` is the exact event count. Compare it with ``unique_users`` to tell a wide audience from a few heavy users.
    """
    return estimates.dimension_reach(archived_events(spark, data_dir))


def approx_heavy_hitters(
    spark: SparkSession, data_dir: str, *, share: float = 0.005
) -> DataFrame:
    """Find the pages and users that account for at least ``share`` of the traffic, without counting every value.

    These are the hot keys that skew other jobs. The result may include false positives just below ``share``.
    """
    return estimates.heavy_hitters(archived_events(spark, data_dir), share)


def approx_arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly percentiles of event arrival delay, to help tune lateness and retention settings.

    Returns one row per hour and percentile. ``delay_micros`` is negative when producer clocks run ahead.
    """
    return estimates.arrival_delay_quantiles(
        consumed_events(read_for_parsing(spark, data_dir, "topic_records"))
    )


def approx_user_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of events per user.

    Crawlers and the shared ``guest`` id distort the mean and the maximum; percentiles better reflect a typical user.
    """
    return estimates.user_activity_quantiles(archived_events(spark, data_dir))
