"""Export counter entries to Redis for serving dashboard reads."""

from collections.abc import Callable, Iterator
from itertools import islice
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, unix_millis, when, zeroifnull

from clickloom.functions.aggregates import sum_if
from clickloom.functions.rates import error_rate

PIPELINE_BATCH_SIZE = 1_000


def redis_connector(url: str) -> Callable[[], Any]:
    """Return a factory that opens a connection per task. Executors need the optional ``redis`` package."""

    def connect() -> Any:
        try:
            import redis
        except ImportError as error:
            raise ImportError(
                "exporting to Redis needs the 'redis' package on every executor"
            ) from error
        return redis.Redis.from_url(url)

    return connect


def build_write_commands(entries: DataFrame) -> DataFrame:
    """Build the Redis write command for each entry, with the key's expiry in epoch milliseconds.

    Pages form a sorted set, keys without fields are plain strings, and the rest are hashes. Each minute's error hash
    also gets a ``rate`` field. The commands set values instead of incrementing them, so task retries are idempotent.
    """
    key = col("counter_key")
    field = col("counter_field")
    errors, total = (
        zeroifnull(sum_if(field == name, "amount")) for name in ("errors", "total")
    )
    rates = (
        entries.filter(key.startswith("error_rate:"))
        .groupBy("counter_key", lit("rate").alias("counter_field"))
        .agg(
            error_rate(errors, total).cast("string").alias("amount"),
            F.max("expires_at").alias("expires_at"),
        )
    )
    command = (
        when(key == "top_pages", array(lit("ZADD"), key, "amount", field))
        .when(
            key.rlike("^(event_counts|unique_users):"), array(lit("SET"), key, "amount")
        )
        .otherwise(array(lit("HSET"), key, field, "amount"))
    )
    values = entries.withColumn("amount", col("amount").cast("string")).unionByName(
        rates
    )
    return values.select(
        command.alias("command"), unix_millis("expires_at").alias("expiry")
    )


def export_entries(entries: DataFrame, connect: Callable[[], Any]) -> None:
    """Write entries to Redis from the executors in pipelined batches, using one connection per partition."""

    def write_partition(rows: Iterator[Row]) -> None:
        with connect() as client:
            while batch := list(islice(rows, PIPELINE_BATCH_SIZE)):
                pipeline = client.pipeline(transaction=False)
                for command, expiry in batch:
                    pipeline.execute_command(*command)
                    if expiry is not None:
                        pipeline.execute_command("PEXPIREAT", command[1], expiry)
                pipeline.execute()

    build_write_commands(entries).foreachPartition(write_partition)
