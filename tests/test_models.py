"""Test the ML models for holdout accuracy, data leakage across the training cutoff and detection of injected cases."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import chain, islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    explode,
    floor,
    lit,
    posexplode,
    sequence,
    timestamp_seconds,
    when,
)

from clickloom.functions.times import day_of, timestamp_literal
from clickloom.models import anomalies, automation, propensity, rhythm, segments
from clickloom.models.recommendations import PRIOR_USERS, SIGNATURE_USERS
from clickloom.plans import learning
from clickloom.plans.sample_dates import TRAINING_CUTOFF as CUTOFF
from clickloom.plans.sql import load_queries, load_ground_truth_query
from clickloom.schemas import STANDARD_EVENT_TYPES
from clickloom.sources.tables import archived_events
from tests.support import (
    assert_matches_sql,
    at,
    bag,
    collect_dicts,
    make_events_df,
    fetch_sql_rows,
    collect_tuples,
)


def count_user_page_hits(data_dir, comparison_op):
    """Count hits per user and page, on the side of the training cutoff selected by `comparison_op`."""
    hits_by_user = defaultdict(Counter)
    query = f"SELECT user_id, page_url FROM counted_events WHERE page_url IS NOT NULL AND ts {comparison_op} '2026-09-18'"
    for user_id, page_url in fetch_sql_rows(data_dir, query):
        hits_by_user[user_id][page_url] += 1
    return hits_by_user


def test_propensity_meets_auc_threshold_and_is_calibrated(spark, large_dir):
    scored_df = learning.purchase_propensity(spark, large_dir)
    assert_matches_sql(
        scored_df.drop("score"), large_dir, load_ground_truth_query("later_visits")
    )
    visits_pdf = pd.DataFrame(collect_dicts(scored_df))
    positives = visits_pdf.purchased.sum()
    negatives = (~visits_pdf.purchased).sum()
    auc = (
        visits_pdf.score.rank()[visits_pdf.purchased].sum()
        - positives * (positives + 1) / 2
    ) / (positives * negatives)
    assert auc >= 0.75
    assert visits_pdf.score.mean() == pytest.approx(
        visits_pdf.purchased.mean(), rel=0.15
    )


def test_propensity_scores_edge_case_visits_without_data_leakage(spark, awkward_dir):
    daily_session_id = concat("session_id", day_of("ts").cast("string"))
    events_df = archived_events(spark, awkward_dir).withColumn(
        "session_id", daily_session_id
    )
    scored_df = propensity.purchase_propensity(events_df, CUTOFF)
    scores = {row["score"] for row in collect_dicts(scored_df)}
    assert len(scores) > 10
    assert all(0 <= score <= 1 for score in scores)

    future_purchase = {
        "event_type": lit("purchase"),
        "ts": timestamp_literal(at("2040-01-01")),
    }
    rescored_df = propensity.purchase_propensity(
        events_df.union(events_df.dropna(subset="ts").withColumns(future_purchase)),
        CUTOFF,
    )
    assert bag(rescored_df.drop("purchased")) == bag(scored_df.drop("purchased"))


def test_propensity_falls_back_to_prior_without_purchases(spark):
    events_df = make_events_df(
        spark,
        [{"ts": CUTOFF - timedelta(days=1)}, {"session_id": "later", "ts": CUTOFF}],
    )
    assert collect_tuples(propensity.purchase_propensity(events_df, CUTOFF)) == [
        ("u", "later", CUTOFF, False, 0.333333)
    ]


def test_recommendations_outperform_popularity_baseline(spark, large_dir):
    train = count_user_page_hits(large_dir, "<")
    holdout = count_user_page_hits(large_dir, ">=")
    user_counts = Counter(page for pages in train.values() for page in pages)
    popular_pages = sorted(user_counts, key=lambda page: (-user_counts[page], page))
    baseline_hits = sum(
        page in holdout[user]
        for user, seen in train.items()
        for page in islice((page for page in popular_pages if page not in seen), 10)
    )
    hits = sum(
        page in holdout[user]
        for user, _, page, _ in collect_tuples(
            learning.page_recommendations(spark, large_dir)
        )
    )
    assert hits > 1.15 * baseline_hits


def test_recommendations_match_brute_force_scoring(spark, awkward_dir, salt_early):
    train = count_user_page_hits(awkward_dir, "<")
    user_counts = Counter(page for pages in train.values() for page in pages)

    def compute_smoothed_tf_idf(page, hits):
        return (
            math.log1p(hits)
            * math.log(len(train) / user_counts[page])
            * user_counts[page]
            / (user_counts[page] + SIGNATURE_USERS)
        )

    signatures = {
        user: max((compute_smoothed_tf_idf(page, seen[page]), page) for page in seen)[1]
        for user, seen in train.items()
    }
    expected = []
    for user, seen in sorted(train.items()):
        group = [
            train[other] for other in train if signatures[other] == signatures[user]
        ]
        scores = {
            page: (sum(page in pages for pages in group) + n * PRIOR_USERS / len(train))
            / (len(group) + PRIOR_USERS)
            for page, n in user_counts.items()
        }
        top_pages = sorted(
            (-score, page) for page, score in scores.items() if page not in seen
        )[:10]
        expected += [
            (user, rank, page, scores[page])
            for rank, (_, page) in enumerate(top_pages, 1)
        ]

    assert (
        sorted(collect_tuples(learning.page_recommendations(spark, awkward_dir)))
        == expected
    )
    assert len(expected) < 10 * len(
        train
    ), "some user should have fewer than ten pages left"


def test_segments_have_low_inertia_and_assign_users_to_nearest_centroid(
    spark, sample_dir
):
    shares_sql = ", ".join(
        f"avg((event_type = '{name}')::INT)" for name in STANDARD_EVENT_TYPES
    )
    expected = sorted(
        fetch_sql_rows(
            sample_dir,
            f"SELECT user_id, count(*), {shares_sql} FROM counted_events GROUP BY user_id",
        )
    )
    actual = sorted(collect_tuples(learning.user_segments(spark, sample_dir)))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]

    features = np.array([row[2:] for row in expected])
    labels = np.array([row[2] for row in actual])
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(labels)), labels]
    assert [row[3] for row in actual] == pytest.approx(assigned_distances)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        assigned_distances.sum()
        <= 0.6 * ((features - features.mean(axis=0)) ** 2).sum()
    )


def test_identical_feature_vectors_share_segment_with_fewer_vectors_than_segments(
    spark,
):
    event_type_by_user = {"a": "click", "b": "click", "c": "unlisted"}
    events_df = make_events_df(
        spark,
        [
            {"user_id": user, "event_type": event_type}
            for user, event_type in event_type_by_user.items()
        ],
    )
    a, b, c = sorted(collect_tuples(segments.user_segments(events_df)))
    assert a[2] == b[2] != c[2]
    assert a[3] == b[3] == c[3] == 0


def test_forecast_outperforms_mean_baseline_without_data_leakage(spark, large_dir):
    events_df = archived_events(spark, large_dir)
    forecast_df = rhythm.throughput_forecast(events_df, CUTOFF)
    hourly_means_sql = """
        SELECT event_type, count(*) / 264 FROM counted_events WHERE ts >= '2026-09-07' AND ts < '2026-09-18' GROUP BY 1
    """
    hourly_pdf = pd.DataFrame(collect_dicts(forecast_df))
    baseline = hourly_pdf.event_type.map(
        dict(fetch_sql_rows(large_dir, hourly_means_sql))
    )
    assert len(hourly_pdf) == 576
    assert (hourly_pdf.actual - hourly_pdf.forecast).abs().sum() <= 0.45 * (
        hourly_pdf.actual - baseline
    ).abs().sum()

    assert_matches_sql(
        forecast_df.where("actual > 0").drop("forecast"),
        large_dir,
        load_ground_truth_query("later_hourly_counts"),
    )
    train_only_forecast_df = rhythm.throughput_forecast(
        events_df.where(col("ts") < timestamp_literal(CUTOFF)), CUTOFF
    )
    assert bag(train_only_forecast_df.drop("actual")) == bag(forecast_df.drop("actual"))


def replicate_events(events_df, day):
    copies = when(day_of("ts") == day, 15).otherwise(1)
    return events_df.withColumn("copy", explode(sequence(lit(1), copies))).drop("copy")


@pytest.mark.parametrize("day", ["2026-09-10", "2026-09-12"])
def test_full_day_traffic_spike_is_flagged_without_skewing_forecast(
    spark, large_dir, day
):
    events_df = archived_events(spark, large_dir)
    baseline_forecast, spike_forecast = (
        rhythm.throughput_forecast(df, CUTOFF).agg(F.sum("forecast")).first()[0]
        for df in (events_df, replicate_events(events_df, day))
    )
    assert spike_forecast == pytest.approx(baseline_forecast, rel=0.1)
    active_minutes_df = anomalies.traffic_anomalies(
        replicate_events(events_df, day)
    ).where("total > 0")
    anomaly_counts = Counter(
        collect_tuples(
            active_minutes_df.where(day_of("window_start") == day).select("anomaly")
        )
    )
    assert anomaly_counts[("rush",)] > 0.95 * anomaly_counts.total() > 1_000


@pytest.mark.parametrize("hours", [22, 24])
def test_long_outage_is_flagged_without_gap_filling_to_outlier_timestamps(
    spark, large_dir, hours
):
    start = at("2026-09-10")
    outage = (
        timestamp_literal(start),
        timestamp_literal(start + timedelta(hours=hours, microseconds=-1)),
    )
    minutes_df = anomalies.traffic_anomalies(
        archived_events(spark, large_dir).where(~col("ts").between(*outage))
    )
    low_traffic_counts = Counter(
        collect_tuples(
            minutes_df.where("anomaly = 'lull'").select(
                col("window_start").between(*outage)
            )
        )
    )
    assert low_traffic_counts[(True,)] > 0.8 * 60 * hours
    assert low_traffic_counts[(False,)] < 100
    assert 14 * 1_440 <= minutes_df.count() < 15 * 1_440


@pytest.mark.parametrize(
    ("days", "outage", "thin"),
    [
        (30, range(24 * 1440 + 600, 24 * 1440 + 960), range(2 * 1440, 2 * 1440 + 120)),
        (60, range(16 * 1440, 56 * 1440), range(58 * 1440, 60 * 1440)),
        (30, range(60, 23 * 60), range(1440, 2 * 1440)),
    ],
    ids=["six hours on day 25", "forty days and a thin end", "most of the first day"],
)
def test_detects_traffic_drops_outside_training_window(spark, days, outage, thin):
    minute, start = col("id"), at("2026-09-01")
    total = (
        when(minute.between(outage[0], outage[-1]), 0)
        .when(minute.between(thin[0], thin[-1]), 1)
        .otherwise(20)
    )
    event_types = explode(array_repeat(lit("click"), total)).alias("event_type")
    ts = timestamp_seconds(start.timestamp() + minute * 60).alias("ts")
    events_df = spark.range(days * 1440).select(event_types, ts)
    timestamp_outliers = [
        {"ts": at(day)} for day in [*["1970-01-01"] * 1_000, "2027-03-01", "2036-02-07"]
    ]
    minute_rows = collect_dicts(
        anomalies.traffic_anomalies(
            events_df.union(
                make_events_df(spark, timestamp_outliers).select(events_df.columns)
            )
        )
    )
    low_traffic_minutes = {
        row["window_start"] for row in minute_rows if row["anomaly"] == "lull"
    }
    assert low_traffic_minutes == {
        start + timedelta(minutes=n) for n in chain(outage, thin)
    }
    assert len(minute_rows) == days * 1440 + 3


def test_training_logs_when_max_iterations_is_reached(spark, sample_dir, caplog):
    learning.user_segments(spark, sample_dir, max_iterations=1)
    learning.purchase_propensity(spark, sample_dir, max_iterations=1)
    assert caplog.text.count("after 1 iterations") == 2


def test_forecast_is_zero_without_history(spark):
    forecast_df = rhythm.throughput_forecast(
        make_events_df(spark, [{"ts": CUTOFF}]), CUTOFF
    )
    assert Counter(collect_tuples(forecast_df.select("actual", "forecast"))) == {
        (1, 0.0): 1,
        (0, 0.0): 575,
    }


def test_flags_only_injected_spike_outage_and_error_burst(spark):
    minute = col("id")
    seasonal_baseline = when(minute % 1440 < 720, 24).otherwise(36) + minute % 3
    total = (
        when(minute == 2000, 120).when(minute == 2600, 0).otherwise(seasonal_baseline)
    )
    is_error = col("pos") < when(minute == 3000, 15).otherwise(1)
    events_df = (
        spark.range(3 * 1440)
        .select("id", posexplode(array_repeat(lit(0), total.cast("int"))))
        .select(
            when(is_error, "error").otherwise("click").alias("event_type"),
            timestamp_seconds(at("00:00:00").timestamp() + minute * 60).alias("ts"),
        )
    )
    bad_timestamps_df = make_events_df(
        spark, [{"ts": at("1970-01-01")}, {"ts": None}]
    ).select(events_df.columns)
    flagged_df = (
        anomalies.traffic_anomalies(events_df.union(bad_timestamps_df))
        .select("window_start", "anomaly")
        .dropna()
    )
    injected = {2000: "rush", 2600: "lull", 3000: "error_burst"}
    assert dict(collect_tuples(flagged_df)) == {
        at("00:00:00") + timedelta(minutes=n): anomaly
        for n, anomaly in injected.items()
    }


def test_detects_sustained_error_increase_below_single_minute_threshold(spark):
    minute = floor(col("id") / 20)
    index_in_minute = col("id") % 20
    is_error = index_in_minute < when(minute.between(2000, 2059), 4).otherwise(
        minute % 2
    )
    events_df = spark.range(3 * 1440 * 20).select(
        when(is_error, "error").otherwise("click").alias("event_type"),
        timestamp_seconds(minute * 60).alias("ts"),
    )
    bursts_df = anomalies.traffic_anomalies(events_df).where("anomaly = 'error_burst'")
    flagged_minutes = {
        int(row["window_start"].timestamp()) // 60 for row in collect_dicts(bursts_df)
    }
    assert set(range(2010, 2060)) <= flagged_minutes <= set(range(2000, 2060))


def test_flags_injected_bots_but_not_shared_guest_id(spark, large_dir):
    def make_bot_events(
        user_id, event_type, event_count, interval_seconds, url_template="/login"
    ):
        base_fields = {"user_id": user_id, "event_type": event_type}
        return [
            {
                **base_fields,
                "page_url": url_template.format(n),
                "ts": CUTOFF + timedelta(seconds=interval_seconds * n),
            }
            for n in range(event_count)
        ]

    bots = [
        make_bot_events("crawler", "page_view", 200, 3, "/{}"),
        make_bot_events("form script", "form_submit", 6_000, 1),
        make_bot_events("click script", "click", 6_000, 1),
        make_bot_events("slow script", "form_submit", 500, 60),
        make_bot_events("script under a fresh id", "form_submit", 19, 1),
    ]
    edge_case_events = [
        {"user_id": "untimed", "session_id": None}
    ] * 50 + make_bot_events("brief", "page_view", 4, 3, "/{}")
    injected_df = make_events_df(spark, list(chain(edge_case_events, *bots)))
    users_df = automation.automated_users(
        archived_events(spark, large_dir).union(injected_df)
    )
    predictions = dict(collect_tuples(users_df.select("user_id", "is_automated")))
    assert [predictions[rows[0]["user_id"]] for rows in bots] == [True] * len(bots)
    assert [predictions[user] for user in ("guest", "untimed", "brief")] == [False] * 3
    assert sum(predictions.values()) - len(bots) <= len(predictions) / 500
