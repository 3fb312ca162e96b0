"""Audience and site navigation analytics, computed from the archive."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators import audience, graphs, identity, sessions, visits
from clickloom.sources.tables import archived_events


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's active, new and seven-day active users.

    A user is new on the day they first appear in the archive. ``weekly_users`` covers a day and the six before it.
    """
    return audience.daily_active_users(archived_events(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of each day's new users return on each later day.

    Returns one row per ``cohort_date`` and ``day_no`` with any active users. Active days need not be consecutive.
    """
    return audience.retention_cohorts(archived_events(spark, data_dir))


def user_sessions(
    spark: SparkSession, data_dir: str, *, gap: int = sessions.SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionize each user's events, starting a new session after more than ``gap`` seconds of inactivity.

    ``session_id`` is ignored because producers often omit it. Returns one row per session, with its event, purchase
    and page counts.
    """
    return sessions.user_sessions(archived_events(spark, data_dir), gap)


def users_online(
    spark: SparkSession, data_dir: str, *, gap: int = sessions.SESSION_GAP_SECONDS
) -> DataFrame:
    """Count users with an open session per minute, including those with no event in that minute.

    Returns a row for each minute in which a session starts or ends. Between rows, the count is ``online - ended``.
    """
    return sessions.users_online(
        sessions.session_totals(archived_events(spark, data_dir), gap)
    )


def entry_and_exit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries, exits and bounces for each page.

    A visit is one user's events under one ``session_id``. A bounce is a visit with only one distinct page.
    """
    return visits.entry_and_exit_pages(archived_events(spark, data_dir))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the visits per day that reach each funnel step: page view, click, form submission and purchase.

    The largest drop-off shows where buyers are lost. Each step must occur strictly after the previous one, and a
    visit is assigned to the day of its first event.
    """
    return visits.funnel(archived_events(spark, data_dir))


def referrer_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute visits, signups and purchases to each visit's first referrer.

    The referrer is read from the metadata. Visits without one are grouped under a null ``referrer``.
    """
    return visits.referrer_attribution(
        archived_events(spark, data_dir, for_parsing=True)
    )


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page-to-page transitions.

    A transition is a page change within a visit. ``share`` is the probability that a transition out of ``from_page``
    goes to ``to_page``.
    """
    return visits.page_transitions(archived_events(spark, data_dir))


def page_importance(
    spark: SparkSession, data_dir: str, *, tolerance: float = graphs.SCORE_TOLERANCE
) -> DataFrame:
    """Compute a PageRank-style score for each page from the observed transitions.

    Hit counts favour pages with many clicks, whereas this score favours pages that many paths lead to.
    """
    return graphs.page_importance(archived_events(spark, data_dir), tolerance=tolerance)


def page_click_depth(
    spark: SparkSession, data_dir: str, *, front_page: str = graphs.FRONT_PAGE
) -> DataFrame:
    """Compute the shortest path length from the front page to each page over the observed transitions.

    Deeper pages are harder to find. A null ``depth`` means the page is unreachable from the front page, so its
    visitors arrive from outside the site.
    """
    return graphs.page_click_depth(archived_events(spark, data_dir), front_page)


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user ids into connected components, linked by shared sessions.

    Counting groups avoids double-counting people with several ids. Links are transitive, including through a shared
    id such as ``guest``.
    """
    return identity.linked_user_groups(archived_events(spark, data_dir))
