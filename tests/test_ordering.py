"""Compare two-stage window operations and salted joins with their naive, single-partition equivalents."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    floor,
    lag,
    lit,
    row_number,
    struct,
    timestamp_seconds,
    zeroifnull,
)

from clickloom.operators import ordering, skew
from clickloom.session import with_settings
from tests.support import bag, frame, collect_tuples


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(3)
    positions = rng.sample(range(-200, 200), 150)
    data = [
        (
            rng.choice(["hot", "hot", "hot", "a", ""]),
            position,
            rng.choice([None, *range(9)]),
        )
        for position in positions
    ]
    return frame(spark, data, "key string, place bigint, value bigint")


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_sum_and_min_accumulate_across_blocks(rows, keys):
    running_window = Window.partitionBy(*keys).orderBy("place")
    expected_df = rows.withColumns(
        {
            "sum": zeroifnull(F.sum("value").over(running_window)),
            "least": F.min("value").over(running_window),
        }
    )
    actual_df = ordering.with_running_aggregates(
        rows,
        floor(col("place") / 7),
        ["place"],
        {"sum": "value"},
        {"least": "value"},
        keys,
    )
    assert bag(actual_df.select(expected_df.columns)) == bag(expected_df)


def test_row_numbers_are_consecutive_across_range_partitions(spark, rows):
    order_by = [desc("value"), "place"]
    shuffle_conf = {
        "spark.sql.shuffle.partitions": 9,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with with_settings(spark, shuffle_conf):
        actual_df = ordering.with_row_number(rows, order_by, "number", ["key"])
    expected_df = rows.withColumn(
        "number", row_number().over(Window.partitionBy("key").orderBy(*order_by))
    )
    assert len(actual_df.inputFiles()) >= 9
    assert bag(actual_df) == bag(expected_df)


def test_top_n_accepts_none_or_zero_limit_and_rejects_negative(rows):
    assert [
        ordering.top_n(rows, ["place"], limit).count() for limit in (None, 0, 5)
    ] == [150, 0, 5]
    with pytest.raises(ValueError, match="negative"):
        ordering.top_n(rows, ["place"], -1)


def test_pairs_consecutive_rows_across_empty_blocks(rows):
    pairs_df = ordering.pair_consecutive_rows(
        rows, ["key"], floor(col("place") / 5), ["place"]
    )
    expected_df = rows.select(
        "key",
        lag("place").over(Window.partitionBy("key").orderBy("place")).alias("before"),
        "place",
    )
    assert bag(
        pairs_df.select("key", col("before.place").alias("before"), "after.place")
    ) == bag(expected_df.dropna())


def test_rolling_window_excludes_lower_bound(rows):
    actual_df = ordering.with_rolling_aggregates(
        rows, timestamp_seconds("place"), 20, {"sum": F.sum("value")}
    )
    assert bag(actual_df) == bag(
        rows.withColumn(
            "sum", F.sum("value").over(Window.orderBy("place").rangeBetween(-19, 0))
        )
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_when_hot_key_limit_is_exceeded(
    spark, rows, how, salt_early, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 2)
    rows = rows.union(rows.limit(40).withColumn("key", lit(None)))
    lookup_df = frame(
        spark,
        [("hot", 1), ("", 2), (None, 3), ("unused", 4)],
        "key string, found bigint",
    )
    assert bag(skew.salted_join(rows, lookup_df, ["key"], ["place"], how)) == bag(
        rows.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("broadcast_limit", [2, 3])
def test_lookup_join_uses_salting_above_broadcast_row_limit(
    spark, rows, broadcast_limit, salt_early, monkeypatch, capsys
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_limit)
    lookup_df = frame(
        spark, [("hot", 1), ("hot", 5), ("", 2)], "key string, found bigint"
    )
    condition = col("found") < col("value")
    joined_df = skew.lookup_join(rows, lookup_df, ["key"], ["place"], "left", condition)
    joined_df.explain()
    assert ("salt" in capsys.readouterr().out) == (broadcast_limit == 2)
    assert bag(joined_df) == bag(
        rows.join(lookup_df, (rows.key == lookup_df.key) & condition, "left").drop(
            lookup_df.key
        )
    )


def test_is_broadcastable_enforces_byte_limit_despite_low_row_count(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 5_000)
    short_url_df, long_url_df = (
        frame(spark, [("/" * length, 1), (None, None)], "url string, n bigint")
        for length in (10, 6_000)
    )
    assert [
        skew.is_broadcastable(df)
        for df in (
            short_url_df,
            long_url_df,
            long_url_df.select(array(struct("url")).alias("urls")),
        )
    ] == [
        True,
        False,
        False,
    ]


def test_salting_splits_hot_key_into_small_groups(rows, salt_early):
    salted_df = skew.with_salt(
        rows, skew.find_hot_keys(rows, ["key"]), ["key"], ["place"]
    )
    assert (
        max(
            size
            for *_, size in collect_tuples(salted_df.groupBy("key", "salt").count())
        )
        <= 3 * skew.ROWS_PER_SALT
    )
