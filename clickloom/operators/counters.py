"""All-time event counts by event type, user, page and device, and by each pair of those dimensions.

A *counters* DataFrame has the columns ``(family, entity, name, n)``. In the ``user_pages`` family, the entity is a user
and the name is a page; single-dimension families have a null entity. Every dashboard report takes this schema, so the
same code runs on raw events, an exported key-value store and the streaming job's live store.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    current_timestamp,
    grouping_id,
    inline,
    lit,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from clickloom.operators.parsing import drop_nulls

DIMENSIONS = ("event_type", "user_id", "page_url", "device")

GROUPINGS = {
    "type": ("event_type",),
    "user": ("user_id",),
    "page": ("page_url",),
    "device": ("device",),
    "page_type": ("page_url", "event_type"),
    "page_device": ("page_url", "device"),
    "user_type": ("user_id", "event_type"),
    "user_device": ("user_id", "device"),
    "user_page": ("user_id", "page_url"),
    "device_type": ("device", "event_type"),
}

# Maps each all-time key family in the counter store to its (entity, name) source columns.
FAMILIES = {
    "event_type_counts": (None, "event_type"),
    "events_per_user": (None, "user_id"),
    "top_pages": (None, "page_url"),
    "device_counts": (None, "device"),
    "page_events": ("page_url", "event_type"),
    "page_devices": ("page_url", "device"),
    "user_events": ("user_id", "event_type"),
    "user_devices": ("user_id", "device"),
    "user_pages": ("user_id", "page_url"),
    "device_events": ("device", "event_type"),
    "device_pages": ("device", "page_url"),
}


def dimension_counts(
    events: DataFrame, groupings: Collection[str] = tuple(GROUPINGS)
) -> DataFrame:
    """Count events over several grouping sets, in one scan and one shuffle of partial counts.

    An event with a null page or device is excluded only from the groupings that use that column.
    """
    group_cols = [
        name
        for name in DIMENSIONS
        if any(name in GROUPINGS[grouping] for grouping in groupings)
    ]
    grouping_sets = [GROUPINGS[grouping] for grouping in groupings]
    filtered_events = drop_nulls(
        events,
        *(
            name
            for name in group_cols
            if all(name in grouping_set for grouping_set in grouping_sets)
        ),
    )
    counts = filtered_events.groupingSets(grouping_sets, *group_cols).agg(
        count("*").alias("n"), grouping_id().alias("unused")
    )

    # The grouping ID sets a bit for each column omitted from the grouping set. Any other null came from the input.
    column_bits = {
        name: 1 << position for position, name in enumerate(reversed(group_cols))
    }
    null_mask = sum(
        when(col(name).isNull(), bit).otherwise(0) for name, bit in column_bits.items()
    )
    grouping_by_id = {
        sum(bit for name, bit in column_bits.items() if name not in GROUPINGS[g]): lit(
            g
        )
        for g in groupings
    }
    return counts.filter(col("unused") == null_mask).select(
        case_when(col("unused"), grouping_by_id).alias("grouping_name"),
        *(
            _col_or_null(name if name in group_cols else None).alias(name)
            for name in DIMENSIONS
        ),
        "n",
    )


def to_counters(
    counts: DataFrame, families: Collection[str] = tuple(FAMILIES)
) -> DataFrame:
    """Convert :func:`dimension_counts` output to counters.

    The ``page_device`` grouping produces both ``page_devices`` and ``device_pages``.
    """
    structs_by_grouping: dict[str, list[Column]] = {}
    for family in families:
        structs_by_grouping.setdefault(_get_grouping(family), []).append(
            _counter_struct(family)
        )
    counters = case_when(
        col("grouping_name"),
        {
            grouping: array(*structs)
            for grouping, structs in structs_by_grouping.items()
        },
    )
    return counts.filter(col("grouping_name").isin(*structs_by_grouping)).select(
        inline(counters), "n"
    )


def count_events(
    events: DataFrame, families: Collection[str] = tuple(FAMILIES)
) -> DataFrame:
    """Compute counters for the given families, reading only the columns they need."""
    groupings = list(dict.fromkeys(map(_get_grouping, families)))
    return to_counters(dimension_counts(events, groupings), families)


def running_totals(
    events: DataFrame, initial_counters: DataFrame | None = None
) -> DataFrame:
    """Return the counters changed by each micro-batch, with their cumulative ``n`` and an ``is_new`` flag.

    Intended for update output mode. ``initial_counters`` is a stream of the counter values before the first event.
    """
    counters = (
        when(_has_family_dimensions(family), _counter_struct(family))
        for family in FAMILIES
    )
    # In a stream this is the batch timestamp from the offset log, so it stays the same when a batch is replayed.
    batch_time = current_timestamp().alias("batch_time")
    counts = drop_nulls(
        events.select(inline(array(*counters)), lit(1).alias("n"), batch_time), "family"
    )
    if initial_counters is not None:
        counts = counts.unionByName(
            initial_counters.withColumn("batch_time", timestamp_seconds(lit(0)))
        )
    is_new = F.min("batch_time") == F.max("batch_time")
    totals = counts.groupBy("family", "entity", "name").agg(
        F.sum("n").alias("n"),
        is_new.alias("is_new"),
        (unix_seconds(F.max("batch_time")) > 0).alias("has_events"),
    )
    return totals.filter("has_events").drop("has_events")


def family_counts(counters: DataFrame, family: str, count_col: str = "n") -> DataFrame:
    """Select one family using the event column names, such as ``(user_id, page_url, n)`` for ``user_pages``."""
    column_aliases = zip(("entity", "name"), FAMILIES[family], strict=True)
    keys = [
        col(column).alias(dimension)
        for column, dimension in column_aliases
        if dimension
    ]
    return counters.filter(in_families(family)).select(*keys, col("n").alias(count_col))


def in_families(*families: str) -> Column:
    return col("family").isin(*families)


def case_when(key: Column, cases: dict[object, Column]) -> Column:
    """Build a CASE expression that maps ``key`` to its result in ``cases``, or null if nothing matches."""
    (first_key, first_result), *remaining_cases = cases.items()
    expr = when(key == first_key, first_result)
    for value, result in remaining_cases:
        expr = expr.when(key == value, result)
    return expr


def _counter_struct(family: str) -> Column:
    entity_col, name_col = FAMILIES[family]
    return struct(
        lit(family).alias("family"),
        _col_or_null(entity_col).alias("entity"),
        col(name_col).alias("name"),
    )


def _has_family_dimensions(family: str) -> Column:
    entity_col, name_col = FAMILIES[family]
    return col(name_col).isNotNull() & col(entity_col or name_col).isNotNull()


def _get_grouping(family: str) -> str:
    columns = set(FAMILIES[family]) - {None}
    return next(
        grouping
        for grouping, grouping_set in GROUPINGS.items()
        if set(grouping_set) == columns
    )


def _col_or_null(name: str | None) -> Column:
    return col(name) if name else lit(None).cast("string")
