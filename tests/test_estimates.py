"""Compare sketch estimates with exact results, on edge-case data and on data large enough to saturate the sketches."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit, timestamp_micros, timestamp_millis, when

from clickloom.cli import discover_jobs
from clickloom.operators import estimates
from clickloom.plans.sql import load_ground_truth_query
from tests.support import assert_matches_sql, at, frame, fetch_sql_rows, collect_tuples

EXACT_USERS = {
    "window_unique_users": load_ground_truth_query("archived_minute_users"),
    "rolling_hour_unique_users": load_ground_truth_query("rolling_hour_users"),
    "merge_user_sketches": load_ground_truth_query("users_by_period"),
    "approx_dimension_reach": load_ground_truth_query("dimension_reach"),
}
QUANTILE_VALUES = {
    "approx_arrival_delay_quantiles": load_ground_truth_query("arrival_delays"),
    "approx_user_activity_quantiles": load_ground_truth_query("daily_user_activity"),
}


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name", EXACT_USERS)
def test_distinct_user_estimates_are_within_tolerance_and_other_columns_match(
    spark, data_dir, name
):
    estimated = {
        row[:-1]: row[-1]
        for row in collect_tuples(discover_jobs()[name](spark, data_dir))
    }
    exact = {row[:-1]: row[-1] for row in fetch_sql_rows(data_dir, EXACT_USERS[name])}
    assert estimated.keys() == exact.keys()
    assert min(estimated.values()) >= 1
    assert all(
        abs(estimated[key] - user_count) <= 0.05 * user_count + 2
        for key, user_count in exact.items()
    )
    assert sum(
        abs(estimated[key] - user_count) <= 0.03 * user_count
        for key, user_count in exact.items()
    ) >= 0.95 * len(exact)


def test_window_unique_users_matches_sql_in_exact_mode(spark, awkward_dir):
    counts_df = discover_jobs()["window_unique_users"](spark, awkward_dir, exact=True)
    assert_matches_sql(counts_df, awkward_dir, EXACT_USERS["window_unique_users"])


@pytest.mark.parametrize("name", QUANTILE_VALUES)
def test_quantiles_are_input_values_within_rank_tolerance(spark, data_dir, name):
    values = defaultdict(list)
    for key, value in sorted(fetch_sql_rows(data_dir, QUANTILE_VALUES[name])):
        values[key].append(value)
    actual = collect_tuples(discover_jobs()[name](spark, data_dir))
    assert sorted(row[:2] for row in actual) == [
        (key, percentile) for key in values for percentile in (50, 90, 95, 99)
    ]
    for key, percentile, n, quantile in actual:
        assert n == len(values[key])
        ranks = [rank for rank, value in enumerate(values[key], 1) if value == quantile]
        assert any(abs(rank - n * percentile / 100) <= n / 1000 + 1 for rank in ranks)


def test_quantiles_stay_within_tolerance_after_sketch_compaction(spark):
    n = 1_000_003
    shuffled_df = spark.range(n, numPartitions=7).select(
        timestamp_micros(lit(0)).alias("appended_at"),
        timestamp_micros(-(col("id") * 7919 % n)).alias("ts"),
    )
    for _, percentile, _, delay in collect_tuples(
        estimates.arrival_delay_quantiles(shuffled_df)
    ):
        assert abs(delay - n * percentile / 100) <= n / 1000


def test_extreme_arrival_delay_preserves_microsecond_precision(spark):
    arrival_df = frame(
        spark,
        [(at("12:00:00.000001"), at("9999-01-01"))],
        "appended_at timestamp, ts timestamp",
    )
    assert {
        delay % 1_000_000
        for *_, delay in collect_tuples(estimates.arrival_delay_quantiles(arrival_df))
    } == {1}


def test_heavy_hitters_include_frequent_values_and_exclude_infrequent_values(
    spark, data_dir
):
    exact = {
        row[:2]: row[2:]
        for row in fetch_sql_rows(
            data_dir, load_ground_truth_query("page_and_user_counts")
        )
    }
    actual = {
        row[:2]: row[2:]
        for row in collect_tuples(
            discover_jobs()["approx_heavy_hitters"](spark, data_dir)
        )
    }
    required, allowed = (
        {key for key, (n, total) in exact.items() if n >= min_share * total}
        for min_share in (0.005, 0.004)
    )
    assert required <= actual.keys() <= allowed
    for key, (estimate, total) in actual.items():
        assert (pytest.approx(estimate, abs=total / 1000), total) == exact[key]


def test_merged_dense_sketches_are_accurate_within_two_percent(spark):
    user_count = 300_000
    events_df = spark.range(3 * user_count, numPartitions=5).select(
        (col("id") % user_count).cast("string").alias("user_id"),
        timestamp_millis("id").alias("ts"),
    )
    sketches_df = estimates.minute_sketches(events_df)
    period_estimates = [
        row[-1] for row in collect_tuples(estimates.users_by_period(sketches_df))
    ]
    _, rolling_estimate = max(
        collect_tuples(estimates.rolling_unique_users(sketches_df))
    )
    assert [*period_estimates, rolling_estimate] == pytest.approx(
        [user_count] * 4, rel=0.02
    )


def test_detects_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    n, bucket = 400_000, col("id") % 1000
    unique_id = col("id").cast("string")
    user = (
        when(bucket < 333, "guest")
        .when(bucket < 338, "")
        .when(bucket < 341, "light")
        .otherwise(unique_id)
    )
    events_df = spark.range(n, numPartitions=5).select(
        user.alias("user_id"), when(bucket < 10, "/").alias("page_url")
    )
    actual = {
        (dimension, name): counts
        for dimension, name, *counts in collect_tuples(
            estimates.heavy_hitters(events_df)
        )
    }
    assert actual == {
        ("user", "guest"): [pytest.approx(0.333 * n, abs=n / 1000), n],
        ("user", ""): [pytest.approx(0.005 * n, abs=n / 1000), n],
        ("page", "/"): [n / 100, n / 100],
    }
