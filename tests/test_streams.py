"""Test streaming jobs with arbitrary batch boundaries, restarts, crashes and sink failures."""

import json
import time
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from clickloom.dashboard import Dashboard
from clickloom.operators.parsing import consumed_events
from clickloom.plans import streams
from clickloom.plans.replay import restore_live_store
from clickloom.plans.sql import load_queries, load_ground_truth_query
from clickloom.schemas import COUNTER_ENTRIES_SCHEMA
from clickloom.sources import tables
from clickloom.sources.archive import Archive
from clickloom.sources.stores import LiveStore, overview_table, snapshot_table
from clickloom.sources.tables import read_table, stream_table
from clickloom.streaming import analytics, late_data
from clickloom.streaming import job as streaming_job
from clickloom.streaming.analytics import AnalyticsJob, AnalyticsSettings
from tests.support import (
    add_input_file,
    assert_matches_sql,
    at,
    bag,
    collect_dicts,
    make_event_json,
    frame,
    make_log_rows,
    run_concurrently,
    collect_tuples,
)

EXPECTED_QUERIES = {
    name: query
    for name, query in load_queries().items()
    if name.startswith("stream_") and hasattr(streams, name)
}
EXPECTED_QUERIES["stream_window_unique_users"] = load_ground_truth_query(
    "consumed_minute_users"
)


def add_log_file(data_dir, *events, **columns):
    """Add one file of ``(type, time)`` events to the log."""
    payloads = [
        make_event_json(
            event_type=event_type, timestamp=f"2026-04-13T{event_time}Z", session_id="s"
        )
        for event_type, event_time in events
    ]
    file_count = len(list(Path(data_dir).glob("topic_records.parquet/*")))
    add_input_file(
        data_dir, "topic_records", make_log_rows(payloads, 100 * file_count, **columns)
    )


def wait_until(condition):
    deadline = time.monotonic() + 120
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


@pytest.fixture(scope="module")
def after_a_crash(request, spark, awkward_dir, tmp_path_factory):
    """Return each job's result after three batches, deleting the second's checkpoint commit to simulate a crash."""
    records, batches = (
        pq.read_table(f"{awkward_dir}/{table}.parquet")
        for table in ("topic_records", "micro_batches")
    )
    batch_times = dict(zip(*batches.to_pydict().values(), strict=True))
    sorted_records = sorted(
        records.to_pylist(),
        key=lambda record: batch_times.get(record["batch_id"], at("00:00:00")),
    )
    root = tmp_path_factory.mktemp("crashes")

    def run_with_crash(session, name):
        def process_batch(batch_records):
            add_input_file(root / name, "topic_records", batch_records)
            return getattr(streams, name)(
                session, f"{root}/{name}", work_dir=f"{root}/{name}/work"
            )

        for table in ("micro_batches", "stored_counters", "dashboard_calls"):
            add_input_file(
                root / name, table, pq.read_table(f"{awkward_dir}/{table}.parquet")
            )
        process_batch(sorted_records[:200])
        process_batch(sorted_records[200:560])
        for commit_file in ("1", ".1.crc"):
            (root / name / "work/progress/commits" / commit_file).unlink()
        return process_batch(sorted_records[560:])

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(streaming_job, "BATCHES_PER_FOLD", 1)
        return run_concurrently(request, spark, run_with_crash)


def test_alert_is_retracted_at_exactly_five_percent_error_rate(spark, tmp_path):
    def get_alerts():
        return collect_tuples(
            streams.stream_error_alerts(
                spark, str(tmp_path), work_dir=str(tmp_path / "work")
            )
        )

    add_log_file(tmp_path, ("error", "12:00:01"))
    assert get_alerts() == [(at("12:00:00"), 1, 1, 1.0)]
    add_log_file(tmp_path, *[("click", "12:00:59")] * 19)
    assert get_alerts() == []


def test_late_event_merges_two_sessions(spark, tmp_path):
    def get_sessions():
        return sorted(
            collect_tuples(
                streams.stream_user_sessions(
                    spark, str(tmp_path), work_dir=str(tmp_path / "work")
                )
            )
        )

    add_log_file(tmp_path, ("click", "12:00:00"), ("click", "13:00:00"))
    assert len(get_sessions()) == 2
    add_log_file(tmp_path, ("error", "12:30:00"))
    assert get_sessions() == [("u", at("12:00:00"), at("13:00:00"), 3, 1)]


def test_window_expiry_follows_batch_time_regardless_of_arrival_order(spark, tmp_path):
    def get_live_windows():
        live_df = streams.stream_window_expiry(
            spark, str(tmp_path), work_dir=f"{tmp_path}/work", lifetime=60
        )
        return sorted(collect_tuples(live_df))

    add_input_file(tmp_path, "micro_batches", [(0, at("12:05:00"))])
    add_log_file(tmp_path, ("error", "12:00:00"), ("error", "12:01:00"), batch_id=0)
    add_log_file(tmp_path, ("click", "12:01:00"), batch_id=2)
    assert get_live_windows() == [
        (at("12:00:00"), 1, 1, at("12:06:00")),
        (at("12:01:00"), 1, 1, at("12:06:00")),
    ]
    add_input_file(
        tmp_path, "micro_batches", [(1, at("12:05:30")), (2, at("12:06:00"))]
    )
    assert get_live_windows() == [(at("12:01:00"), 1, 0, at("12:07:00"))]
    add_log_file(tmp_path, ("click", "12:01:00"), batch_id=1)
    assert get_live_windows() == [(at("12:01:00"), 3, 1, at("12:07:00"))]
    add_input_file(tmp_path, "micro_batches", [(3, at("18:00:00"))])
    assert get_live_windows() == []


def test_running_job_reloads_batch_times_and_evicts_without_new_records(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(streaming_job, "UPKEEP_SECONDS", 0.5)
    add_input_file(tmp_path, "micro_batches", [(0, at("12:05:00"))])
    add_log_file(tmp_path, *[("click", "12:00:00")] * 2, batch_id=0)
    job = late_data.WindowExpiry(
        spark, f"{tmp_path}/work", partial(read_table, spark, tmp_path, "micro_batches")
    )
    query = job.start(
        consumed_events(stream_table(spark, tmp_path, "topic_records")),
        interval="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        add_input_file(tmp_path, "micro_batches", [(1, at("12:06:00"))])
        add_log_file(tmp_path, *[("click", "12:00:00")] * 3, batch_id=1)
        query.processAllAvailable()
        assert collect_tuples(job.table.read().select("total")) == [(5,)]
        add_input_file(tmp_path, "micro_batches", [(2, at("18:00:00"))])
        wait_until(lambda: job.table.read().isEmpty())
    finally:
        query.stop()


def test_replaying_a_minute_reads_only_its_hourly_journal_partition(
    spark, tmp_path, monkeypatch
):
    def get_totals():
        live_df = streams.stream_window_expiry(
            spark, str(tmp_path), work_dir=f"{tmp_path}/work"
        )
        return sorted(collect_tuples(live_df.select("window_start", "total")))

    add_input_file(
        tmp_path, "micro_batches", [(0, at("12:05:00")), (1, at("12:06:00"))]
    )
    add_log_file(tmp_path, ("click", "09:00:00"), ("click", "12:00:00"), batch_id=0)
    with monkeypatch.context() as patch:
        patch.setattr(streaming_job, "BATCHES_PER_FOLD", 0)
        get_totals()
    # Deliberately corrupt the 09:00 file so that any job that opens it fails.
    for file in (tmp_path / "work/journal").rglob("part-*.parquet"):
        if at("09:00:00") in pq.ParquetFile(file).read()["window_start"].to_pylist():
            file.write_bytes(b"damaged")
    add_log_file(tmp_path, ("click", "12:00:30"), batch_id=1)
    assert get_totals() == [(at("09:00:00"), 1), (at("12:00:00"), 2)]


def test_out_of_order_backlog_is_processed_in_bounded_batches(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "BATCH_BYTES_PER_CORE", 1)
    live_df = streams.stream_window_expiry(spark, awkward_dir, work_dir=str(tmp_path))
    assert_matches_sql(live_df, awkward_dir, EXPECTED_QUERIES["stream_window_expiry"])
    assert (tmp_path / "progress/commits/1").exists()


def test_batch_skips_stored_counters_and_drilldown_reads_only_its_bucket(
    spark, tmp_path
):
    sink_paths = {
        f"{sink}_path": f"{tmp_path}/{sink}"
        for sink in ("snapshot", "overview", "serving")
    }
    job = AnalyticsJob(
        spark,
        str(tmp_path),
        AnalyticsSettings(**sink_paths),
        clock=lambda: at("12:30:00"),
    )
    users = ["u", *map(str, range(999))]
    entries = [
        entry
        for user in users
        for entry in (("events_per_user", user), (f"user_events:{user}", "click"))
    ]
    job.start_from(
        frame(spark, [(*entry, 2, None) for entry in entries], COUNTER_ENTRIES_SCHEMA)
    )
    add_log_file(tmp_path, ("click", "12:00:00"))
    job.catch_up(stream_table(spark, tmp_path, "topic_records"))

    # Deliberately corrupt these files to verify that they are never opened.
    serving_files = list(tmp_path.glob("serving/*/key_family=user_events/*/part-*"))
    other_bucket_files = [
        file
        for file in serving_files
        if "user_events:u" not in pq.ParquetFile(file).read()[0].to_pylist()
    ]
    for file in [*tmp_path.glob("counters/all_time/**/part-*"), *other_bucket_files]:
        file.write_text("damaged")
    add_input_file(
        tmp_path,
        "topic_records",
        make_log_rows([make_event_json(), make_event_json(user_id="new")], 100),
    )
    job.catch_up(stream_table(spark, tmp_path, "topic_records"))

    assert collect_tuples(job.failures.read()) == []
    (overview,) = collect_dicts(
        overview_table(spark, sink_paths["overview_path"]).read()
    )
    assert (overview["total_unique_users"], overview["top_users"][0]) == (
        1_001,
        {"user_id": "u", "total": 4},
    )
    assert len(other_bucket_files) == len(serving_files) - 1 > 10
    assert collect_dicts(Dashboard.of_store(job.serving, job.clock()).user(value="u"))[
        0
    ]["events"] == {"click": 4}


def test_sinks_can_be_toggled_between_runs(spark, tmp_path):
    sink_settings = AnalyticsSettings(
        snapshot_path=f"{tmp_path}/snapshots", serving_path=f"{tmp_path}/serving"
    )
    for run_index, settings in enumerate([None, sink_settings, None, sink_settings]):
        add_input_file(
            tmp_path,
            "topic_records",
            make_log_rows(
                [make_event_json(), make_event_json(user_id=str(run_index))],
                10 * run_index,
            ),
        )
        job = AnalyticsJob(
            spark, str(tmp_path), settings, clock=partial(at, f"12:3{run_index}:00")
        )
        job.catch_up(stream_table(spark, tmp_path, "topic_records"))
    snapshots_df = (
        snapshot_table(spark, sink_settings.snapshot_path)
        .read()
        .select("total_events", "total_unique_users")
    )
    assert sorted(collect_tuples(snapshots_df)) == [(4, 3), (8, 5)]
    assert collect_tuples(
        job.serving.counters(job.clock(), ["user_events"], "u").select("n")
    ) == [(4,)]


def test_failed_serving_write_is_retried_after_restart_without_new_records(
    spark, tmp_path
):
    def run_job():
        job = AnalyticsJob(
            spark,
            f"{tmp_path}/work",
            AnalyticsSettings(serving_path=f"{blocked_path}/serving"),
        )
        return job.catch_up(stream_table(spark, tmp_path, "topic_records"))

    blocked_path = tmp_path / "outputs"
    blocked_path.write_text("a file where the sink needs a folder")
    add_log_file(tmp_path, ("click", "12:00:00"))
    assert (0, "serving") in collect_tuples(
        run_job().failures.read().select("batch_id", "sink")
    )
    blocked_path.unlink()
    job = run_job()
    assert bag(job.serving.read()) == bag(job.store.entries(job.clock())) != {}
    assert job.store.outbox.batches() == []


def test_counting_survives_sink_failures_and_sinks_resume_on_next_batch(
    spark, tmp_path
):
    blocked_path = tmp_path / "outputs"
    blocked_path.write_text("a file where the sinks need a folder")
    settings = AnalyticsSettings(
        archive_path=f"{blocked_path}/archive",
        snapshot_path=f"{blocked_path}/snapshots",
    )
    job = AnalyticsJob(spark, str(tmp_path / "work"), settings)
    add_log_file(tmp_path, ("click", "12:00:00"))
    job.catch_up(stream_table(spark, tmp_path, "topic_records"))
    blocked_path.unlink()
    add_log_file(tmp_path, ("error", "12:00:00"))
    job.catch_up(stream_table(spark, tmp_path, "topic_records"))

    assert sorted(collect_tuples(job.failures.read().select("batch_id", "sink"))) == [
        (0, "archive"),
        (0, "snapshot"),
    ]
    assert collect_tuples(
        Archive(spark, settings.archive_path).read().select("event_type")
    ) == [("error",)]
    assert collect_tuples(
        snapshot_table(spark, settings.snapshot_path).read().select("total_events")
    ) == [(2,)]


def test_counter_store_write_failure_stops_job(spark, tmp_path, monkeypatch):
    def fail(*_, **__):
        raise OSError("store is down")

    monkeypatch.setattr(LiveStore, "add_events", fail)
    add_log_file(tmp_path, ("click", "12:00:00"))
    with pytest.raises(StreamingQueryException, match="store is down"):
        streams.stream_analytics_job(spark, str(tmp_path))


def test_running_job_skips_unsubscribed_topics_and_processes_new_records(
    spark, tmp_path
):
    add_log_file(tmp_path, ("click", "12:00:00"), topic="events.click")
    job = AnalyticsJob(
        spark, str(tmp_path / "work"), AnalyticsSettings(topic_prefix="shop")
    )
    query = job.start(
        stream_table(spark, tmp_path, "topic_records"), interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert [path.name for path in (tmp_path / "work").iterdir()] == ["progress"]
        add_log_file(tmp_path, ("error", "12:00:00"), topic="shop.error")
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.sinks == {}
    assert collect_tuples(
        job.store.counters(job.clock(), ["event_type_counts"]).select("name", "n")
    ) == [("error", 1)]


def test_live_dashboard_totals_match_full_log(spark, awkward_dir):
    metrics_df = streams.stream_live_dashboard(spark, awkward_dir)
    totals_df = metrics_df.filter(
        "name IN ('total_events', 'total_unique_users', 'total_errors')"
    ).select("name", "figure")
    assert_matches_sql(
        totals_df, awkward_dir, load_ground_truth_query("consumed_totals")
    )


def test_purges_expired_snapshots_and_keeps_latest_per_second(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(streaming_job, "BATCHES_PER_FOLD", 1)
    settings = AnalyticsSettings(snapshot_path=str(tmp_path / "snapshots"))
    for now in ("2026-04-06T12:00:00", "12:00:00.1", "12:00:00.9"):
        job = AnalyticsJob(
            spark, str(tmp_path / "work"), settings, clock=partial(at, now)
        )
        add_log_file(tmp_path, ("click", "12:00:00"))
        job.catch_up(stream_table(spark, tmp_path, "topic_records"))
    snapshots_df = (
        snapshot_table(spark, settings.snapshot_path)
        .read()
        .select("sk", "total_events")
    )
    assert collect_tuples(snapshots_df) == [("2026-04-13T12:00:00+00:00", 3)]


def test_redis_receives_new_totals_only_for_changed_counters(
    spark, tmp_path, monkeypatch
):
    command_log = tmp_path / "commands"

    class RecordingClient:
        """Fake Redis connection and pipeline that records commands to a file."""

        def __enter__(self):
            return self

        def __exit__(self, *_):
            return False

        def pipeline(self, transaction):
            self.queued = []
            return self

        def execute_command(self, *command):
            self.queued.append(json.dumps(command) + "\n")

        def execute(self):
            with command_log.open("ab", buffering=0) as file:
                file.write("".join(self.queued).encode())

    monkeypatch.setattr(analytics, "redis_connector", lambda url: RecordingClient)
    settings = AnalyticsSettings(redis_url="redis://cache.invalid")
    job = AnalyticsJob(
        spark, str(tmp_path / "work"), settings, clock=lambda: at("12:30:00")
    )
    earlier_event = make_event_json(
        user_id="other", event_type="scroll", timestamp="2026-04-13T11:00:00Z"
    )
    for payloads in (
        [earlier_event, make_event_json(page_url="/")],
        [make_event_json(page_url="/")],
    ):
        command_log.write_text("")
        add_input_file(tmp_path, "topic_records", make_log_rows(payloads))
        job.catch_up(stream_table(spark, tmp_path, "topic_records"))

    families = ("event_counts:click", "error_rate", "unique_users")
    minute_keys = {family: f"{family}:2026-04-13T12:00:00" for family in families}
    assert {
        tuple(json.loads(line)) for line in command_log.read_text().splitlines()
    } == {
        ("ZADD", "top_pages", "2", "/"),
        ("HSET", "event_type_counts", "click", "2"),
        ("HSET", "events_per_user", "u", "2"),
        ("HSET", "page_events:/", "click", "2"),
        ("HSET", "user_events:u", "click", "2"),
        ("HSET", "user_pages:u", "/", "2"),
        ("SET", minute_keys["event_counts:click"], "2"),
        ("SET", minute_keys["unique_users"], "1"),
        ("HSET", minute_keys["error_rate"], "total", "2"),
        ("HSET", minute_keys["error_rate"], "errors", "0"),
        ("HSET", minute_keys["error_rate"], "rate", "0.0"),
        *(
            ("PEXPIREAT", key, at("13:30:00").timestamp() * 1000)
            for key in minute_keys.values()
        ),
    }
