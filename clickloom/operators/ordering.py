"""Order-dependent operations that avoid putting an entire table or key in a single window partition.

Each operation splits the ordering into blocks of adjacent rows and processes the blocks independently. Dependencies
across blocks are handled separately, usually in a much smaller pass over one summary row per block.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lag,
    least,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    unix_micros,
    zeroifnull,
)

from clickloom.functions import ColumnOrName, to_column
from clickloom.functions.times import MICROS_PER_SECOND, MINUTE, tumbling_window_index
from clickloom.operators.skew import lookup_join
from clickloom.storage.workspace import materialize


def with_running_aggregates(
    df: DataFrame,
    block: Column,
    order_by: Sequence[ColumnOrName],
    sums: Mapping[str, ColumnOrName],
    minima: Mapping[str, ColumnOrName] | None = None,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add running sums and minima, partitioned by ``keys`` and ordered by ``order_by``.

    ``block`` assigns each row to a block and must be non-decreasing in the sort order. ``df`` is read twice.
    """
    agg_funcs = {name: F.sum for name in sums} | {name: F.min for name in minima or {}}
    inputs = {**sums, **(minima or {})}
    blocked_df = df.withColumn("_block", block)

    # Without keys this window has a single partition, but it only processes one row per block.
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_df = (
        blocked_df.groupBy(*keys, "_block")
        .agg(
            *(
                agg_func(inputs[name]).alias(f"_{name}")
                for name, agg_func in agg_funcs.items()
            )
        )
        .withColumns(
            {
                f"_{name}": agg_func(f"_{name}").over(preceding_blocks)
                for name, agg_func in agg_funcs.items()
            }
        )
    )

    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    results = {}
    for name, agg_func in agg_funcs.items():
        in_block = agg_func(inputs[name]).over(running_window)
        prefix = col(f"_{name}")
        results[name] = (
            zeroifnull(in_block) + zeroifnull(prefix)
            if name in sums
            else least(in_block, prefix)
        )
    return (
        blocked_df.join(prefix_df, [*keys, "_block"])
        .withColumns(results)
        .drop("_block", *(f"_{n}" for n in results))
    )


def with_row_number(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number per key, for keys of any size. ``order_by`` must define a total order.

    The blocks are the range partitions of a distributed sort. Their bounds are sampled, so the sort is materialized.
    """
    position_cols = {
        "_range": spark_partition_id(),
        "_id": monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*keys, *order_by).withColumns(position_cols))
    # IDs are consecutive within a partition, so one offset per key and partition converts them to row numbers.
    running_count = F.sum(count("*")).over(Window.partitionBy(*keys).orderBy("_range"))
    offsets_df = materialize(
        sorted_df.groupBy(*keys, "_range").agg(
            (running_count - F.max("_id")).alias("_shift")
        )
    )
    return sorted_df.join(offsets_df, [*keys, "_range"]).select(
        *df.columns, (col("_id") + col("_shift")).alias(output_col)
    )


def top_n(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    limit: int | None,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``limit`` rows with their ``rank_no``, per key if ``keys`` is given. ``None`` keeps all rows.

    Spark applies a constant rank limit in each task before the shuffle, so hot keys add no extra cost.
    """
    if limit is None:
        return with_row_number(df, order_by, "rank_no", keys)
    if limit < 0:
        raise ValueError(f"a limit cannot be negative, got {limit}")
    # Without keys the window has a single partition, so apply the limit before ranking.
    candidates_df = df if keys else df.orderBy(*order_by).limit(limit)
    ranked_df = candidates_df.withColumn(
        "rank_no", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(col("rank_no") <= limit) if keys else ranked_df


def pair_consecutive_rows(
    df: DataFrame, keys: Sequence[str], block: Column, fields: Sequence[str]
) -> DataFrame:
    """Return each pair of consecutive rows per key, ordered by ``fields``, as ``before`` and ``after`` structs.

    ``block`` splits each key's rows into blocks and must be non-decreasing in the sort order.
    """
    blocked_df = df.select(
        *keys, block.alias("_block"), struct(*fields).alias("after")
    ).repartition(*keys, "_block")
    in_block_df = blocked_df.withColumn(
        "before",
        lag("after").over(Window.partitionBy(*keys, "_block").orderBy("after")),
    )
    bounds_df = blocked_df.groupBy(*keys, "_block").agg(
        F.min("after").alias("after"), F.max("after").alias("before")
    )
    cross_block_df = bounds_df.withColumn(
        "before", lag("before").over(Window.partitionBy(*keys).orderBy("_block"))
    )
    return (
        in_block_df.unionByName(cross_block_df)
        .filter(col("before").isNotNull())
        .drop("_block")
    )


def with_rolling_aggregates(
    df: DataFrame,
    time_col: ColumnOrName,
    seconds: int,
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Add rolling aggregates over the rows less than ``seconds`` older than the current row, including that row.

    Blocks are ``seconds`` long. Each row is replicated to the next block so that every frame fits within one block.
    """
    block_index = tumbling_window_index(time_col, seconds)
    rolling_window = (
        Window.partitionBy("_block")
        .orderBy(unix_micros(to_column(time_col)))
        .rangeBetween(1 - seconds * MICROS_PER_SECOND, Window.currentRow)
    )
    return (
        df.withColumn("_block", explode(array(block_index, block_index + 1)))
        .withColumns(
            {
                name: aggregate.over(rolling_window)
                for name, aggregate in aggregates.items()
            }
        )
        .filter(col("_block") == block_index)
        .drop("_block")
    )


def join_intervals(df: DataFrame, time_col: str, intervals_df: DataFrame) -> DataFrame:
    """Left-join each row to the single interval ``[since, until)`` that contains its ``time_col``.

    Intervals are exploded into the one-minute blocks they overlap, which turns the range join into an equi-join.
    """
    minutes = sequence(
        tumbling_window_index("since", MINUTE), tumbling_window_index("until", MINUTE)
    )
    exploded_df = materialize(intervals_df.withColumn("_block", explode(minutes)))
    in_interval = (col("since") <= col(time_col)) & (col(time_col) < col("until"))
    blocked_df = df.withColumn("_block", tumbling_window_index(time_col, MINUTE))
    return lookup_join(
        blocked_df, exploded_df, ["_block"], df.columns, "left", in_interval
    ).drop("_block", "since", "until")
