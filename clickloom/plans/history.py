"""Jobs that query and expire the stored snapshot history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_seconds

from clickloom.functions.times import timestamp_literal
from clickloom.operators import history
from clickloom.operators.snapshots import unexpired_snapshots
from clickloom.plans.sample_dates import LOG_ENDS_AT
from clickloom.sources.tables import read_table
from clickloom.storage.committed import publish
from clickloom.storage.workspace import job_folder


def snapshot_history(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Resolve each logged history call to the latest unexpired snapshots in its range, and write out rejected calls.

    Returns one row per call and snapshot. A call is rejected if a bound cannot be parsed or ``max_rows`` is negative.
    """
    calls = read_table(spark, data_dir, "dashboard_calls")
    publish(
        history.refused_calls(calls), f"{job_folder(spark, work_dir)}/refused_calls"
    )
    return history.resolve_history_calls(
        calls, read_table(spark, data_dir, "stored_snapshots")
    )


def expire_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    as_of: datetime = LOG_ENDS_AT,
) -> DataFrame:
    """Write the snapshots that have not expired by ``as_of``, and return them with their remaining TTL in seconds.

    Expiry depends only on ``ttl``, and a null ``ttl`` never expires. The written snapshots keep all their columns.
    """
    unexpired = unexpired_snapshots(
        read_table(spark, data_dir, "stored_snapshots"), as_of
    )
    published = publish(unexpired, f"{job_folder(spark, work_dir)}/surviving_snapshots")
    seconds_left = col("ttl") - unix_seconds(timestamp_literal(as_of))
    return published.select(
        "pk", "sk", "total_events", "ttl", seconds_left.alias("seconds_left")
    )
