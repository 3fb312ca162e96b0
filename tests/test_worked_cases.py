"""Test each job on a small input against hand-computed results."""

from datetime import timedelta

from clickloom.operators import history
from clickloom.plans import audits, behaviour, replay
from clickloom.schemas import DASHBOARD_CALLS_SCHEMA, SNAPSHOTS_SCHEMA
from tests.support import (
    add_input_file,
    at,
    make_event_json,
    frame,
    make_log_rows,
    collect_tuples,
)


def add_events(data_dir, *events):
    columns = ("user_id", "session_id", "page_url")
    rows = [
        {
            **dict(zip(columns, values, strict=True)),
            "event_type": "click",
            "ts": at(time),
        }
        for time, *values in events
    ]
    add_input_file(data_dir, "archived_events", rows)


def add_writes(data_dir, users_by_batch_time):
    """Add a micro-batch at each batch time, with one event per listed user in the 12:00 minute window."""
    add_input_file(
        data_dir,
        "micro_batches",
        [(batch_id, at(time)) for batch_id, time in enumerate(users_by_batch_time)],
    )
    for batch_id, users in enumerate(users_by_batch_time.values()):
        payloads = [make_event_json(user_id=user) for user in users]
        add_input_file(
            data_dir,
            "topic_records",
            make_log_rows(payloads, 10 * batch_id, batch_id=batch_id),
        )


def test_backlog_grows_until_a_batch_consumes_its_records(spark, tmp_path):
    add_input_file(
        tmp_path, "micro_batches", [(0, at("12:00:40")), (1, at("12:03:00"))]
    )
    arrivals = [
        ("12:00:10", 0, 2),
        ("12:00:50", 1, 3),
        ("12:01:00", 1, 1),
        ("12:03:30", None, 5),
    ]
    for index, (time, batch_id, record_count) in enumerate(arrivals):
        rows = make_log_rows(
            ["{}"] * record_count, 10 * index, appended_at=at(time), batch_id=batch_id
        )
        add_input_file(tmp_path, "topic_records", rows)
    add_input_file(tmp_path, "topic_records", make_log_rows(["{}"], topic="foreign"))
    assert sorted(collect_tuples(audits.consumer_backlog(spark, str(tmp_path)))) == [
        (at("12:00:00"), 5, 2, 3),
        (at("12:01:00"), 1, 0, 4),
        (at("12:03:00"), 5, 4, 5),
    ]


def test_same_body_and_endpoint_within_two_hours_counts_as_retry(spark, tmp_path):
    requests = [
        ("10:00:00", "a"),
        ("10:30:00", "a"),
        ("10:40:00", "b"),
        ("12:30:00", "a"),
        ("12:40:01", "b"),
    ]
    requests.append(("12:50:00", None))
    rows = [
        (request_id, at(time), "/event", body)
        for request_id, (time, body) in enumerate(requests)
    ]
    add_input_file(
        tmp_path, "ingest_requests", [*rows, (9, at("10:10:00"), "/events/batch", "a")]
    )
    assert sorted(collect_tuples(audits.request_retry_audit(spark, str(tmp_path)))) == [
        ("/event", at("10:00:00"), 3, 1, 0.3333),
        ("/event", at("12:00:00"), 2, 1, 0.5),
        ("/events/batch", at("10:00:00"), 1, 0, 0.0),
    ]


def test_users_are_online_from_first_through_last_minute_of_session(spark, tmp_path):
    times_by_user = {
        "a": ["12:00:00", "12:30:00", "13:00:01"],
        "b": ["12:10:05", "12:10:50"],
        "c": ["12:30:59"],
    }
    events = [(time, user) for user in times_by_user for time in times_by_user[user]]
    add_events(tmp_path, *((time, user, None, None) for time, user in events))
    assert sorted(collect_tuples(behaviour.users_online(spark, str(tmp_path)))) == [
        (at("12:00:00"), 1, 0, 1),
        (at("12:10:00"), 1, 1, 2),
        (at("12:30:00"), 1, 2, 2),
        (at("13:00:00"), 1, 1, 1),
    ]


def test_single_page_session_is_a_bounce_but_returning_to_entry_page_is_not(
    spark, tmp_path
):
    paths = {
        ("a", "1"): ["/", "/cart"],
        ("a", "2"): ["/", "/"],
        ("b", "1"): ["/", "/cart", "/"],
        ("c", None): ["/"],
    }
    page_views = (
        (f"12:0{n}:00", *session_key, page)
        for session_key, path in paths.items()
        for n, page in enumerate(path)
    )
    add_events(tmp_path, *page_views)
    assert sorted(
        collect_tuples(behaviour.entry_and_exit_pages(spark, str(tmp_path)))
    ) == [
        ("/", 3, 2, 1, 0.3333),
        ("/cart", 0, 1, 0, 0.0),
    ]


def test_longer_ttl_reduces_counter_resets_and_increases_storage(spark, tmp_path):
    add_writes(tmp_path, {"12:00:00": "a", "12:30:00": "ab", "14:00:00": "abc"})
    comparison_df = replay.lifetime_comparison(
        spark, str(tmp_path), lifetimes=[1_800, 3_600, 7_200]
    )
    assert sorted(collect_tuples(comparison_df)) == [
        (1_800, 2, 5, 1.5),
        (3_600, 1, 3, 2.5),
        (7_200, 0, 0, 4.0),
    ]


def test_unique_users_reset_after_window_expires(spark, tmp_path):
    add_writes(tmp_path, {"12:10:00": "ab", "12:50:00": "bc", "14:30:00": "a"})
    assert sorted(
        collect_tuples(replay.retained_unique_users(spark, str(tmp_path)))
    ) == [
        (at("13:00:00"), at("12:00:00"), 3, at("13:50:00")),
        (at("15:00:00"), at("12:00:00"), 1, at("15:30:00")),
    ]


def test_history_lookup_stays_bounded_when_latest_snapshots_are_expired(
    spark, monkeypatch
):
    now = at("12:00:00")
    join_inputs = []
    original_join = history.lookup_join

    def spy_lookup_join(df, *args, **kwargs):
        join_inputs.append(df)
        return original_join(df, *args, **kwargs)

    monkeypatch.setattr(history, "lookup_join", spy_lookup_join)
    snapshot_times = [
        (now - timedelta(minutes=10 * age)).isoformat() for age in range(2_000)
    ]
    rows = [
        {"pk": "snapshot", "sk": sk, "ttl": 0 if age < 500 else None}
        for age, sk in enumerate(snapshot_times)
    ]
    call = {
        "call_id": 1,
        "called_at": now,
        "endpoint": history.HISTORY_ENDPOINT,
        "max_rows": 30,
    }
    result_df = history.resolve_history_calls(
        frame(spark, [call], DASHBOARD_CALLS_SCHEMA),
        frame(spark, rows, SNAPSHOTS_SCHEMA),
    )
    assert [
        sk for (sk,) in collect_tuples(result_df.orderBy("rank_no").select("sk"))
    ] == snapshot_times[500:530]
    assert join_inputs[0].count() == 6
