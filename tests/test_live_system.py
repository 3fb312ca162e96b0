"""Test the analytics job and every dashboard query end to end on a small stream with hand-computed results."""

import json
from datetime import timedelta

import pytest

from clickloom.dashboard import Dashboard
from clickloom.operators.audits import reconcile_outputs
from clickloom.plans.replay import metric_snapshots, restore_live_store
from clickloom.schemas import COUNTER_ENTRIES_SCHEMA
from clickloom.sources.archive import Archive
from clickloom.sources.stores import LiveStore, snapshot_table
from clickloom.sources.tables import stream_table
from clickloom.streaming import job as streaming_job
from clickloom.streaming.analytics import AnalyticsJob, AnalyticsSettings
from tests.support import (
    add_input_file,
    at,
    bag,
    collect_dicts,
    make_event_json,
    frame,
    make_log_rows,
    collect_tuples,
)

# Maps each batch's processing time to its events: (user, event type, event time, page, device).
BATCHES = {
    "12:01:30": [
        ("user-1", "click", "12:00:00Z", "/home", "mobile"),
        ("user-1", "page_view", "12:00:10.500Z", "/products", "mobile"),
        ("user-2", "error", "12:00:59.999999+00:00", "/cart", "desktop"),
        ("user-2", "click", "12:01:00Z", "/home", "desktop"),
        ("user-10", "click", "12:01:20Z", None, "tablet"),
    ],
    "12:30:00": [
        ("user-1", "error", "14:00:30+02:00", "/home", None),
        ("user-3", "purchase", "12:29:05Z", "/cart", "mobile"),
        ("user-3", "purchase", "12:29:05Z", "/cart", "mobile"),
        ("user-10", "error", "12:29:40Z", None, None),
    ],
    "12:45:00": [(None, "click", "12:44:00Z", None, None)],
    "13:10:00": [
        ("user-2", "error", "12:01:45Z", "/products", "TV"),
        ("user-1", "signup", "13:09:00Z", "/products", "mobile"),
        ("user-4", "logout", "not-a-time", "/about", "desktop"),
    ],
}
END = at("13:10:00")


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("live")


@pytest.fixture(scope="module")
def job(spark, folder):
    """Run the analytics job with all sinks enabled, restarting it for each batch."""
    sinks = ("archive", "snapshot", "overview", "serving")
    settings = AnalyticsSettings(
        **{f"{sink}_path": f"{folder}/{sink}" for sink in sinks}
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(streaming_job, "BATCHES_PER_FOLD", 1)
        for batch_id, (now, events) in enumerate(BATCHES.items()):
            payloads = [
                make_event_json(
                    user_id=user,
                    event_type=event_type,
                    timestamp=f"2026-04-13T{time}",
                    page_url=page,
                    device=device,
                )
                for user, event_type, time, page, device in events
            ]
            add_input_file(
                folder,
                "topic_records",
                make_log_rows(payloads, 10 * batch_id, batch_id=batch_id),
            )
            add_input_file(folder, "micro_batches", [(batch_id, at(now))])
            job = AnalyticsJob(
                spark, f"{folder}/work", settings, clock=lambda now=now: at(now)
            )
            job.catch_up(stream_table(spark, folder, "topic_records"))
    assert collect_tuples(job.failures.read()) == []
    return job


@pytest.fixture
def dashboard(spark, job):
    snapshots_df = snapshot_table(spark, job.settings.snapshot_path).read()
    return lambda as_of=END: Dashboard.of_store(job.store, as_of, snapshots_df)


def minute(time):
    return f"2026-04-13T{time}:00"


def test_publishes_overview_as_single_nested_document(folder, job, dashboard):
    document = json.loads(
        max(
            folder.glob("overview/*/part-*.json"), key=lambda path: path.stat().st_mtime
        ).read_text()
    )
    assert collect_dicts(dashboard().summary()) == [document]
    assert document == {
        "total_events": 12,
        "total_unique_users": 5,
        "total_unique_pages": 4,
        "total_errors": 4,
        "latest_unique_users": 1,
        "latest_error_rate": 0.0,
        "event_breakdown": {
            "error": 4,
            "click": 3,
            "purchase": 2,
            "logout": 1,
            "page_view": 1,
            "signup": 1,
        },
        "devices": {
            "counts": {"mobile": 5, "desktop": 3, "TV": 1, "tablet": 1},
            "percentages": {
                "mobile": 50.0,
                "desktop": 30.0,
                "TV": 10.0,
                "tablet": 10.0,
            },
        },
        "top_pages": [
            {"page_url": page, "hits": hits}
            for page, hits in [
                ("/products", 3),
                ("/home", 3),
                ("/cart", 3),
                ("/about", 1),
            ]
        ],
        "top_users": [
            {"user_id": f"user-{user}", "total": n}
            for user, n in [(1, 4), (2, 3), (10, 2), (3, 2), (4, 1)]
        ],
        "user_stats": {"avg_events_per_user": 2.4, "max_events_per_user": 4},
        "throughput_timeline": [
            {"window": minute("12:00"), "by_type": {"error": 2}, "total": 2},
            {"window": minute("12:01"), "by_type": {"error": 1}, "total": 1},
            {
                "window": minute("12:29"),
                "by_type": {"error": 1, "purchase": 2},
                "total": 3,
            },
            {"window": minute("13:09"), "by_type": {"signup": 1}, "total": 1},
        ],
        "unique_users_timeline": [
            {"window": minute(time), "unique_users": n}
            for time, n in [("12:00", 2), ("12:01", 1), ("12:29", 2), ("13:09", 1)]
        ],
        "error_timeline": [
            {"window": minute("12:00"), "total": 4, "errors": 2, "rate": 0.5},
            {"window": minute("12:01"), "total": 1, "errors": 1, "rate": 1.0},
            {"window": minute("12:29"), "total": 3, "errors": 1, "rate": 0.3333},
            {"window": minute("13:09"), "total": 1, "errors": 0, "rate": 0.0},
        ],
    }


def test_serving_store_matches_live_store(job, dashboard):
    assert bag(job.serving.counters(END)) == bag(job.store.counters(END))
    assert collect_dicts(
        Dashboard.of_store(job.serving, END).user(value="user-1")
    ) == collect_dicts(dashboard().user(value="user-1"))


def test_overview_metrics_are_zero_for_empty_store(spark):
    [document] = collect_dicts(
        Dashboard.of_entries(frame(spark, [], COUNTER_ENTRIES_SCHEMA), END).summary()
    )
    assert document.pop("devices") == {"counts": {}, "percentages": {}}
    assert document.pop("user_stats") == {
        "avg_events_per_user": 0,
        "max_events_per_user": 0,
    }
    assert all(value in (0, [], {}) for value in document.values())


def test_minute_windows_expire_one_hour_after_last_write(dashboard):
    later_dashboard = dashboard(at("13:45:00"))
    assert collect_tuples(later_dashboard.error_rate()) == [
        (minute("12:01"), 1, 1, 1.0, "danger"),
        (minute("13:09"), 1, 0, 0.0, "success"),
    ]
    assert collect_tuples(later_dashboard.unique_users()) == [
        (minute("12:01"), 1),
        (minute("13:09"), 1),
    ]
    assert collect_tuples(later_dashboard.throughput()) == [
        (minute("12:01"), 1, {"error": 1}),
        (minute("13:09"), 1, {"signup": 1}),
    ]
    assert collect_tuples(dashboard(at("14:10:00")).error_rate()) == []
    assert (
        sum(n for _, n in collect_tuples(dashboard(at("14:10:00")).event_counts()))
        == 12
    )


def test_rankings_and_filters_are_in_display_order(dashboard):
    assert collect_tuples(dashboard().top_pages(limit=2)) == [
        (1, "/products", 3),
        (2, "/home", 3),
    ]
    assert collect_tuples(dashboard().top_users(limit=3)) == [
        (1, "user-1", 4),
        (2, "user-2", 3),
        (3, "user-10", 2),
    ]
    assert ("TV", 1, 10.0) in collect_tuples(dashboard().devices())
    assert [row["name"] for row in collect_dicts(dashboard().filters())] == [
        *("TV", "desktop", "mobile", "tablet"),
        *("/products", "/home", "/cart", "/about"),
        *("user-1", "user-10", "user-2", "user-3", "user-4"),
    ]


def test_drilldowns_by_page_user_and_device(dashboard):
    assert collect_dicts(dashboard().page(value="/home")) == [
        {
            "page_url": "/home",
            "total_hits": 3,
            "events": {"click": 2, "error": 1},
            "devices": {"desktop": 1, "mobile": 1},
        }
    ]
    assert collect_dicts(dashboard().user(value="user-1")) == [
        {
            "user_id": "user-1",
            "total_events": 4,
            "events": {"click": 1, "error": 1, "page_view": 1, "signup": 1},
            "devices": {"mobile": 3},
            "pages": [{"name": "/home", "count": 2}, {"name": "/products", "count": 2}],
        }
    ]
    assert collect_tuples(dashboard().device(value="tablet")) == [
        ("tablet", 1, {"click": 1}, [])
    ]
    assert collect_tuples(dashboard().page(value="/missing")) == []


def test_history_has_one_snapshot_per_batch_with_valid_events(dashboard):
    metrics = ("sk", "total_events", "total_unique_users", "total_errors", "error_rate")
    assert collect_tuples(dashboard().history().select(*metrics)) == [
        ("2026-04-13T13:10:00+00:00", 12, 5, 4, 0.0),
        ("2026-04-13T12:30:00+00:00", 9, 4, 3, 0.3333),
        ("2026-04-13T12:01:30+00:00", 5, 3, 1, 0.0),
    ]
    assert dashboard().history(start=at("12:01:30"), end=at("12:30:00")).count() == 2
    assert dashboard(at("12:30:00") + timedelta(days=7)).history().count() == 1


def test_backfill_is_idempotent_and_matches_streaming_snapshots(spark, folder, job):
    for _ in range(2):
        metric_snapshots(spark, str(folder), work_dir=f"{folder}/backfill")
    expected_df = snapshot_table(spark, job.settings.snapshot_path).read()
    backfilled_df = snapshot_table(spark, f"{folder}/backfill/snapshots").read()
    assert collect_dicts(backfilled_df.orderBy("sk")) == collect_dicts(
        expected_df.orderBy("sk")
    )


def test_live_store_supports_point_in_time_restore_from_log(spark, folder, job):
    assert bag(restore_live_store(spark, str(folder))) == bag(job.store.entries(END))
    restored_dashboard = Dashboard.of_entries(
        restore_live_store(spark, str(folder), as_of=at("13:01:30")), at("13:01:30")
    )
    assert collect_tuples(
        restored_dashboard.error_rate().select("window_label", "total")
    ) == [(minute("12:00"), 4), (minute("12:29"), 3)]


def test_each_record_is_archived_or_quarantined(spark, job):
    reconciled_df = reconcile_outputs(
        job.store.counters(END), Archive(spark, job.settings.archive_path).read()
    )
    assert sorted(collect_tuples(reconciled_df)) == [
        ("click", 3, 0, 3),
        ("error", 4, 4, 4),
        ("logout", 1, 0, 1),
        ("page_view", 1, 0, 1),
        ("purchase", 2, 2, 2),
        ("signup", 1, 1, 1),
    ]
    assert collect_tuples(job.quarantine.read().select("record_offset")) == [(20,)]


def test_bootstrapping_store_from_export_is_idempotent(spark, job, tmp_path):
    new_store = LiveStore(spark, tmp_path)
    for _ in range(2):
        new_store.start_from(job.store.entries(END))
    assert bag(new_store.entries(END)) == bag(job.store.entries(END))
