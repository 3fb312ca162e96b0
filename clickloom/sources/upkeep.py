"""Store maintenance: backfill events missing from the archive and erase user data."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    unix_micros,
)

from clickloom.functions.json_text import canonicalize_json
from clickloom.functions.times import day_of
from clickloom.operators.counters import DIMENSIONS, FAMILIES, count_events
from clickloom.operators.skew import is_broadcastable, lookup_join, replicate_rows
from clickloom.schemas import EVENT_COLUMNS
from clickloom.sources.archive import Archive
from clickloom.sources.stores import CounterTable
from clickloom.storage.workspace import materialize, release

log = logging.getLogger(__name__)

MAX_LISTED_DAYS = 2_000

_USER_FAMILIES = [
    family for family, dimensions in FAMILIES.items() if "user_id" in dimensions
]


def backfill_missing_events(archive: Archive, logged: DataFrame) -> None:
    """Append the fewest rows needed to archive each of the stored ``logged`` events as many times as it was logged.

    Archived rows have no offset, so events are compared by content hash. Only the dates present in the log are read,
    and only their hashes are shuffled. Duplicate events are shuffled as a single row with a count.
    """
    logged_dates = logged.select(day_of("ts").cast("string")).dropna().distinct()
    days = [day for (day,) in logged_dates.limit(MAX_LISTED_DAYS + 1).collect()]
    archived = archive.read()
    # Fall back to scanning the whole archive if the log has too many dates for an IN filter.
    if len(days) <= MAX_LISTED_DAYS:
        archived = archived.filter(
            col("event_date").isNull() | col("event_date").cast("string").isin(days)
        )
    deltas = logged.select(_content_hash(), lit(1).alias("copies")).union(
        archived.select(_content_hash(), lit(-1))
    )
    missing = materialize(
        deltas.groupBy("content")
        .agg(F.sum("copies").alias("copies"))
        .filter(col("copies") > 0)
    )
    if not missing.isEmpty():
        events = logged.select(_content_hash(), *EVENT_COLUMNS)
        if is_broadcastable(missing):
            events = events.join(broadcast(missing), "content", "left_semi")
        archive.append(
            replicate_rows(
                events.dropDuplicates(["content"]).join(missing, "content"),
                "copies",
                ["content"],
            )
        )
    release(missing)


def erase_users(
    archive: Archive, counters: CounterTable, users: DataFrame
) -> list[str]:
    """Remove all events of the ``user_id`` values in ``users`` from both the archive and the counters.

    Counters are updated first, while the archive still holds the events to subtract. Only users still present in the
    counters are subtracted, so retrying an interrupted run subtracts nothing twice. If any of their counters disagrees
    with the archive, e.g. after a lost or duplicate write, all counters are instead rebuilt from the remaining events.

    Replaced files are deleted if this run wrote them. Files from other runs are removed from the stores but never
    deleted here: their paths are returned and logged, and the erasure is complete only once they are deleted.
    """
    users = materialize(users.select("user_id").dropna().distinct())
    events = materialize(archive.events_of(users).select(*DIMENSIONS, "file"))
    all_user_counters = counters.counters(_USER_FAMILIES).withColumn(
        "user_id", coalesce("entity", "name")
    )
    stored_counters = materialize(
        lookup_join(all_user_counters, users, ["user_id"], ["name"])
    )
    counted_users = materialize(stored_counters.select("user_id").distinct())
    counted_events = lookup_join(
        events, counted_users, ["user_id"], ["file", "page_url"]
    )
    is_consistent = _counters_equal(
        stored_counters, count_events(counted_events, _USER_FAMILIES)
    )
    if is_consistent and not counted_users.isEmpty():
        counters.subtract(count_events(counted_events))

    if files := archive.table.files_of(events):
        archive.remove_users(users, files)
    if not is_consistent:
        counters.rebuild(archive.read())
    release(users, events, stored_counters, counted_users)

    counters.sweep(retention=0)
    orphaned_paths = [*archive.table.leftovers(), *counters.leftovers()]
    if orphaned_paths:
        log.warning(
            "earlier runs left files that may hold erased data; delete them to finish: %s",
            orphaned_paths,
        )
    return orphaned_paths


def _counters_equal(left: DataFrame, right: DataFrame) -> bool:
    key_columns = ["family", "entity", "name"]
    deltas = left.select(*key_columns, "n").union(right.select(*key_columns, -col("n")))
    return (
        deltas.groupBy(key_columns)
        .agg(F.sum("n").alias("n"))
        .filter(col("n") != 0)
        .isEmpty()
    )


def _content_hash() -> Column:
    string_columns = (name for name in EVENT_COLUMNS if name not in ("metadata", "ts"))
    content = struct(
        *string_columns,
        canonicalize_json("metadata").alias("metadata"),
        unix_micros("ts").alias("ts"),
    )
    return unhex(sha2(to_json(content), 256)).alias("content")
