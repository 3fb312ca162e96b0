"""Data quality checks for the log and the archive."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.functions.topics import DEFAULT_PREFIX
from clickloom.operators import audits
from clickloom.sources.tables import archived_events, read_for_parsing, read_table


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges in each topic partition that were never consumed.

    Returns one row per gap. The arrival times of the records on either side show when the consumer was down.
    """
    return audits.find_offset_gaps(read_table(spark, data_dir, "topic_records"))


def topic_health(
    spark: SparkSession, data_dir: str, *, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Report each topic's invalid, misrouted, missing-timestamp and pending records, and its maximum lag.

    Topics that do not match ``prefix`` are included with ``subscribed`` false, since their events are never counted.
    """
    records = read_for_parsing(spark, data_dir, "topic_records")
    return audits.topic_health(
        records, read_table(spark, data_dir, "micro_batches"), prefix
    )


def consumer_backlog(
    spark: SparkSession, data_dir: str, *, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Compute the backlog of unprocessed records per minute, which shows stalls and how fast the job caught up.

    Minutes in which no records were appended or processed are omitted.
    """
    records = read_table(spark, data_dir, "topic_records")
    return audits.consumer_backlog(
        records, read_table(spark, data_dir, "micro_batches"), prefix
    )


def request_retry_audit(
    spark: SparkSession, data_dir: str, *, within: int = audits.RETRY_WINDOW_SECONDS
) -> DataFrame:
    """Count retries per endpoint and hour: requests that resend a recent body under a new id, publishing duplicates.

    ``within`` is the lookback window, in seconds, in which an identical body counts as a retry.
    """
    return audits.count_request_retries(
        read_table(spark, data_dir, "ingest_requests"), within
    )


def duplicate_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicates from retries inflate the counts for each event type and day.

    Duplicates match on every column. ``surplus_rate`` is the fraction of rows that deduplication would remove.
    """
    return audits.count_duplicate_events(archived_events(spark, data_dir))


def metadata_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys in each event type's free-form metadata, with their JSON types.

    A key with multiple types indicates inconsistent producers. Metadata that is not a JSON object is skipped.
    """
    return audits.profile_metadata_keys(
        archived_events(spark, data_dir, for_parsing=True)
    )
