"""Machine learning jobs that run on archived events."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from clickloom.models import (
    anomalies,
    automation,
    propensity,
    recommendations,
    rhythm,
    segments,
)
from clickloom.plans.sample_dates import TRAINING_CUTOFF
from clickloom.sources.tables import archived_events


def purchase_propensity(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = TRAINING_CUTOFF,
    max_iterations: int = propensity.MAX_ITERATIONS,
) -> DataFrame:
    """Predict the purchase probability of each visit starting at or after ``cutoff``.

    Features use only the first event, so the score is available while the visit is still active. ``purchased`` is the
    observed label, included for evaluation.
    """
    return propensity.purchase_propensity(
        archived_events(spark, data_dir), cutoff, max_iterations
    )


def page_recommendations(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend ten pages per user, excluding pages they had visited by ``cutoff``.

    ``score`` approximates the fraction of similar users who visited the page. Users with fewer than ten unvisited
    pages get all remaining pages.
    """
    return recommendations.page_recommendations(
        archived_events(spark, data_dir), cutoff
    )


def throughput_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = TRAINING_CUTOFF,
    history_days: int = rhythm.HISTORY_DAYS,
) -> DataFrame:
    """Forecast hourly event counts per standard event type for the three days from ``cutoff``.

    Intended for capacity planning. Returns one row per type and hour, with the ``forecast`` and ``actual`` counts.
    """
    return rhythm.throughput_forecast(
        archived_events(spark, data_dir), cutoff, history_days
    )


def user_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = segments.NUM_SEGMENTS,
    max_iterations: int = segments.MAX_ITERATIONS,
) -> DataFrame:
    """Cluster users into segments by their distribution of event types.

    Separates buyers, readers and users with frequent errors. Segment numbers are arbitrary; a large ``distance``
    indicates that a user is a poor fit for their segment.
    """
    return segments.user_segments(
        archived_events(spark, data_dir), count, max_iterations=max_iterations
    )


def automated_user_detection(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = automation.AUTOMATION_THRESHOLD,
) -> DataFrame:
    """Score each user for bot-like behaviour, so dashboards can exclude crawlers and scripts.

    Each row includes the features behind its ``score``. Users with fewer events need stronger evidence to be flagged.
    """
    return automation.automated_users(archived_events(spark, data_dir), threshold)


def human_top_pages(
    spark: SparkSession, data_dir: str, *, limit: int | None = 10
) -> DataFrame:
    """Return the top pages by hit count excluding bot traffic, along with the number of excluded hits.

    Compare with ``top_pages`` to find pages whose rank is inflated by bots.
    """
    events = archived_events(spark, data_dir)
    return automation.human_top_pages(events, automation.automated_users(events), limit)


def traffic_anomaly_detection(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = anomalies.ANOMALY_THRESHOLD,
    span_days: int = anomalies.SPAN_DAYS,
    last_day: date | None = None,
) -> DataFrame:
    """Flag minutes whose throughput or error rate deviates from the time-of-day baseline.

    A fixed threshold would be too low at the evening peak and too high at night. Returns one row per minute, with
    expected values and deviations; ``anomaly`` is null for normal minutes.
    """
    return anomalies.traffic_anomalies(
        archived_events(spark, data_dir), threshold, span_days, last_day
    )
