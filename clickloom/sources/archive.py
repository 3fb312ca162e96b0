"""The raw event archive, stored as plain Parquet and partitioned by event type, then date."""

import hashlib
import re
from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    dense_rank,
    floor,
    lit,
    sha2,
    struct,
    substring,
    when,
)

from clickloom.functions.aggregates import sum_if
from clickloom.functions.times import day_of
from clickloom.operators.skew import lookup_join
from clickloom.schemas import EVENT_COLUMNS, EVENTS_SCHEMA
from clickloom.session import with_settings
from clickloom.storage.commits import Delivery
from clickloom.storage.open_table import OpenTable
from clickloom.storage.workspace import materialize

PARTITION_COLUMNS = ("event_type", "event_date")
SMALL_FILE_BYTES = 32 << 20
TARGET_FILE_BYTES = 128 << 20

# Event types are free text, but directory names must be non-empty, short and, on some file systems, ASCII. The few
# types that are unsafe as partition values are hashed. Every file also stores the original type in ``exact_type``.
_SAFE_PARTITION_VALUE_PATTERN = r"[A-Za-z0-9][A-Za-z0-9_.:/ -]{0,63}"
_DIGEST_LENGTH = 32
_COMPACTION_SETTINGS = {
    # A read task may buffer all its rows for the shuffle, using many times their on-disk size.
    "spark.sql.files.maxPartitionBytes": SMALL_FILE_BYTES,
    # A write task sorts its rows by partition unless the concurrent writer limit exceeds the number of files it writes.
    "spark.sql.maxConcurrentOutputFileWriters": 2,
}


class Archive:
    """Event table partitioned by type and UTC event date. Events without an event time have a null date."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = OpenTable(
            spark,
            path,
            f"{EVENTS_SCHEMA}, exact_type string, event_date date",
            PARTITION_COLUMNS,
        )

    def append(self, events: DataFrame, delivery: Delivery | None = None) -> None:
        """Append events, including late ones, to their event-date partitions. Skip deliveries already committed."""
        columns = {
            "exact_type": col("event_type"),
            "event_type": _type_partition_value(),
            "event_date": day_of("ts"),
        }
        self.table.append(events.withColumns(columns), delivery)

    def read(
        self,
        types: Collection[str] | None = None,
        first_day: date | None = None,
        last_day: date | None = None,
    ) -> DataFrame:
        """Read events for the given types and inclusive date range, pruning all other partitions."""
        events = self.table.read(
            None if types is None else sorted(set(map(_type_partition_folder, types)))
        )
        if first_day or last_day:
            events = events.filter(
                col("event_date").between(
                    str(first_day or date.min), str(last_day or date.max)
                )
            )
        return events.withColumn("event_type", col("exact_type")).select(
            *EVENT_COLUMNS, "event_date"
        )

    def partitions(self, *agg_exprs: Column) -> DataFrame:
        """Materialize per-partition aggregates of the current data. They may use the event columns and ``file``."""
        events = self.table.read().withColumn("event_type", col("exact_type"))
        return materialize(
            events.groupBy(struct(*PARTITION_COLUMNS).alias("partition")).agg(
                *agg_exprs
            )
        )

    def compact(
        self, small_bytes: int = SMALL_FILE_BYTES, target_bytes: int = TARGET_FILE_BYTES
    ) -> DataFrame:
        """Compact small files in partitions that have several, reading no other files. Concurrent appends are safe.

        Each output file is written by its own task, which streams rows without sorting or buffering them.
        Returns a scratch table of the pre-compaction files, each with its ``folder`` and an ``is_merged`` flag.
        """
        files = self.table.files().select(
            struct(*PARTITION_COLUMNS).alias("folder"), "file", "file_bytes"
        )
        is_small = col("file_bytes") < small_bytes
        partition_window = Window.partitionBy("folder").orderBy("file")
        preceding_bytes = sum_if(is_small, "file_bytes").over(partition_window) - col(
            "file_bytes"
        )
        binned_files = files.withColumn(
            "bin", when(is_small, floor(preceding_bytes / target_bytes))
        )
        should_merge = count("bin").over(Window.partitionBy("folder", "bin")) > 1
        # This window has only two partitions, which is acceptable because the input has just one row per file.
        task_id = (
            dense_rank().over(Window.partitionBy("is_merged").orderBy("folder", "bin"))
            - 1
        )
        compaction_plan = materialize(
            binned_files.withColumn("is_merged", should_merge).withColumn(
                "task", task_id
            )
        )
        files_to_merge = compaction_plan.filter("is_merged").select("file", "task")
        if num_tasks := files_to_merge.agg(F.max("task") + 1).first()[0]:
            file_names = self.table.files_of(files_to_merge)
            events_with_task = lookup_join(
                self.table.read(file_names), files_to_merge, ["file"], ["user_id", "ts"]
            )
            with with_settings(compaction_plan.sparkSession, _COMPACTION_SETTINGS):
                self.table.swap(
                    file_names, events_with_task.repartitionById(num_tasks, "task")
                )
        return compaction_plan

    def events_of(self, users: DataFrame) -> DataFrame:
        """Return the users' events with their ``file``. ``users`` must be materialized and unique on ``user_id``."""
        events = self.table.read().withColumn("event_type", col("exact_type"))
        return lookup_join(events, users, ["user_id"], ["file", "ts"])

    def remove_users(self, users: DataFrame, files: list[str]) -> None:
        """Rewrite the given files without these users' events. No other files are read."""
        events = self.table.read(files)
        flagged = lookup_join(
            events,
            users.withColumn("is_listed", lit(True)),
            ["user_id"],
            ["file", "ts"],
            "left",
        )
        self.table.swap(
            files,
            flagged.filter(col("is_listed").isNull()).hint(
                "rebalance", *PARTITION_COLUMNS
            ),
        )


def partition_folder() -> Column:
    """Build the ``folder`` struct returned by :meth:`Archive.compact` from ``event_type`` and ``event_date``."""
    return struct(_type_partition_value().alias("event_type"), "event_date")


def _type_partition_value() -> Column:
    event_type = col("event_type")
    digest = concat(lit("~"), substring(sha2(event_type, 256), 1, _DIGEST_LENGTH))
    return when(
        event_type.rlike(rf"\A{_SAFE_PARTITION_VALUE_PATTERN}\z"), event_type
    ).otherwise(digest)


def _type_partition_folder(event_type: str) -> str:
    if re.fullmatch(_SAFE_PARTITION_VALUE_PATTERN, event_type):
        return "event_type=" + event_type.replace(":", "%3A").replace("/", "%2F")
    return (
        "event_type=~"
        + hashlib.sha256(event_type.encode()).hexdigest()[:_DIGEST_LENGTH]
    )
