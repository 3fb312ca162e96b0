"""Aggregate expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    collect_list,
    count,
    count_if,
    hll_sketch_agg,
    map_from_entries,
    sort_array,
    struct,
    when,
    xxhash64,
)

from clickloom.functions import ColumnOrName, to_column
from clickloom.functions.rates import is_error

# 2**14 registers: at most 16 KB per sketch and a standard error of 0.8%. Nearly exact at low cardinality.
SKETCH_PRECISION = 14


def count_total_and_errors(
    total_alias: str = "total", errors_alias: str = "errors"
) -> list[Column]:
    """Return event count and error count aggregates with the given aliases."""
    return [count("*").alias(total_alias), count_if(is_error()).alias(errors_alias)]


def sum_columns(*names: str) -> list[Column]:
    """Sum each column, preserving its name."""
    return [F.sum(name).alias(name) for name in names]


def sum_if(condition: Column, value: ColumnOrName) -> Column:
    """Sum ``value`` over rows matching the condition, or return null if none match."""
    return F.sum(when(condition, to_column(value)))


def user_sketch(user_id: ColumnOrName = "user_id") -> Column:
    """Build a mergeable HyperLogLog sketch of user IDs, hashed first because the sketch ignores empty strings."""
    return hll_sketch_agg(
        when(to_column(user_id).isNotNull(), xxhash64(user_id)), SKETCH_PRECISION
    )


def collect_map_if(
    condition: Column, key: ColumnOrName = "name", value: ColumnOrName = "n"
) -> Column:
    """Collect matching rows into a map. Expects pre-aggregated input with one row per key in each group."""
    entry = when(
        condition, struct(to_column(key).alias("name"), to_column(value).alias("value"))
    )
    return map_from_entries(sort_array(collect_list(entry)))


def collect_sorted_records_if(
    condition: Column, sort_key: ColumnOrName, *fields: ColumnOrName
) -> Column:
    """Collect matching rows into an array of structs by ascending ``sort_key``, for top-N lists and timelines."""
    entry = when(
        condition,
        struct(to_column(sort_key).alias("position"), struct(*fields).alias("record")),
    )
    return array_sort(collect_list(entry), _compare_by_position)["record"]


def _compare_by_position(left: Column, right: Column) -> Column:
    """Compare by position only, since records may contain maps, which are not orderable."""
    return (
        when(left["position"] < right["position"], -1)
        .when(left["position"] > right["position"], 1)
        .otherwise(0)
    )
