"""Ingest posted requests and publish the resulting events, receipts and rejections to their topics."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clickloom.functions.topics import DEFAULT_PREFIX
from clickloom.operators.ingestion import build_outgoing_records
from clickloom.sources.topics import Topics
from clickloom.streaming.job import start_query


def start_publisher(
    requests_df: DataFrame,
    topics: Topics,
    checkpoint_dir: str,
    prefix: str = DEFAULT_PREFIX,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish a stream of requests. A later run with the same ``checkpoint_dir`` processes only new requests."""
    return start_query(
        requests_df.sparkSession,
        topics.writer(build_outgoing_records(requests_df, prefix)),
        checkpoint_dir,
        interval,
    )
