"""Ingestion jobs: request validation, event publishing and topic record parsing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickloom.functions.topics import DEFAULT_PREFIX
from clickloom.operators import ingestion, parsing
from clickloom.sources.tables import read_for_parsing, stream_table
from clickloom.sources.topics import TopicFolders
from clickloom.storage.workspace import job_folder
from clickloom.streaming.publisher import start_publisher


def ingest_single_events(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Publish or quarantine each single-event request, and return one receipt per request.

    A receipt's ``status`` is ``sent`` (with its ``topic``), ``invalid`` or ``bad_topic``. Rejected bodies are stored
    with their validation errors, so the producer can be fixed and the request resubmitted.
    """
    records = _publish(spark, data_dir, work_dir, prefix, ingestion.SINGLE_ENDPOINT)
    return ingestion.extract_receipts(records, prefix).select(
        "request_id", "status", "topic"
    )


def ingest_event_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Publish or quarantine each event batch as a unit, and return one receipt per request.

    One invalid element rejects the entire batch, so a producer can retry without duplicating the valid events.
    ``event_count`` is the number of records published, or 0 for a rejected request.
    """
    records = _publish(spark, data_dir, work_dir, prefix, ingestion.BATCH_ENDPOINT)
    return ingestion.extract_receipts(records, prefix).select(
        "request_id", "status", "event_count"
    )


def stream_publish_events(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Publish events from both endpoints to one topic per event type, and return the published records.

    Each ``payload`` has exactly the eight event fields, so consumers get the same schema regardless of the input.
    Records are keyed by ``request_id`` and ``element_no``.
    """
    return ingestion.extract_published_events(
        _publish(spark, data_dir, work_dir, prefix), prefix
    )


def validation_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count schema validation failures by endpoint, field and error type.

    Every error in a body is counted, not just the first. Many ``faults`` across few ``requests`` indicate large
    batches from a single producer rather than a widespread problem.
    """
    return ingestion.validation_failures(
        read_for_parsing(spark, data_dir, "ingest_requests")
    )


def parse_topic_records(
    spark: SparkSession, data_dir: str, *, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Parse every record in the subscribed topics and derive its event time, day and minute.

    Invalid payloads are retained with ``is_valid`` false and no event data, so they can be traced to their offsets.
    """
    return parsing.parse_records(
        read_for_parsing(spark, data_dir, "topic_records"), prefix
    )


def _publish(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None,
    prefix: str,
    endpoint: str | None = None,
) -> DataFrame:
    """Publish requests not yet processed by a run in ``work_dir``, and return the records of all topics."""
    job_dir = job_folder(spark, work_dir)
    requests = stream_table(spark, data_dir, "ingest_requests")
    if endpoint:
        requests = requests.filter(col("endpoint") == endpoint)
    topics = TopicFolders(spark, f"{job_dir}/topics")
    start_publisher(requests, topics, f"{job_dir}/progress", prefix).awaitTermination()
    return topics.read()
