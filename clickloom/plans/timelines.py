"""Per-minute and hourly event-time metrics, computed from the archive."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators import errors, minutes
from clickloom.sources.tables import archived_events


def window_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count, error count, error rate and severity per minute.

    ``severity`` sets the colour in the dashboard's error timeline. Minutes without events are omitted.
    """
    return minutes.window_error_rate(archived_events(spark, data_dir))


def window_unique_users(
    spark: SparkSession, data_dir: str, *, exact: bool = False
) -> DataFrame:
    """Return the approximate or exact distinct user count per minute.

    The approximate count is typically within 1% and is much cheaper, since it avoids shuffling user IDs.
    """
    return minutes.window_unique_users(archived_events(spark, data_dir), exact)


def throughput_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event counts per minute and type, with each minute's volume relative to the peak minute.

    The output is ready to chart: ``seq_no`` is the axis position, ``short_label`` the axis label and
    ``pct_of_peak`` the bar height.
    """
    return minutes.throughput_timeline(archived_events(spark, data_dir))


def rolling_hour_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling one-hour event count and error rate for each minute.

    Per-minute rates are too noisy for SLO tracking. The window is time-based rather than row-based, and
    ``active_minutes`` counts how many of its 60 minutes had events.
    """
    return minutes.rolling_error_rate(archived_events(spark, data_dir))


def hourly_top_pages(
    spark: SparkSession, data_dir: str, *, limit: int = 10
) -> DataFrame:
    """Return each hour's top pages by hit count, with their rank in the previous hour.

    Identifies trending pages. ``previous_rank`` can be much greater than ``limit``, and is null if the page had no
    hits in the previous hour.
    """
    return minutes.hourly_top_pages(archived_events(spark, data_dir), limit)


def error_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error rate, severity and affected user count per page and device.

    Helps locate the source of an error spike. ``affected_users`` distinguishes a broken page from a problem limited
    to one user.
    """
    return errors.error_hotspots(archived_events(spark, data_dir))


def error_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive minutes above the danger threshold into incidents, with their size, users and top error page.

    Returns one row per incident, for postmortems. An incident ends at a healthy minute or a minute with no events.
    """
    return errors.error_incidents(archived_events(spark, data_dir))
