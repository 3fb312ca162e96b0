"""Tests for the partitioned archive, its maintenance, and jobs that can be rerun over their own output."""

from collections import Counter
from datetime import date
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from clickloom.operators import audience, skew
from clickloom.operators.counters import to_counters, family_counts
from clickloom.operators.reports import top_users
from clickloom.plans.archive import (
    LOG_DELIVERIES,
    backfill_daily_metrics,
    compact_archive,
    erase_users,
    repair_archive,
)
from clickloom.plans.counter_store import merge_counter_store, rebuild_counter_store
from clickloom.plans.reports import dimension_counts
from clickloom.plans.sql import load_queries, load_ground_truth_query
from clickloom.sources import upkeep
from clickloom.sources.archive import Archive
from clickloom.sources.stores import CounterTable, quarantine_table
from clickloom.storage import open_table
from clickloom.storage.commits import Delivery
from tests.support import (
    add_input_file,
    assert_matches_sql,
    at,
    bag,
    make_event_json,
    make_events_df,
    frame,
    make_log_rows,
    collect_tuples,
)

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
EDGE_CASE_EVENT_TYPES = [
    "click",
    "Click",
    "",
    " ",
    "a/b",
    "..",
    "a:b=c%20",
    "*",
    "défilement",
    "007",
    "x" * 400,
    NULL_PARTITION,
]


def read_raw_archive(archive_path, columns="event_type, user_id"):
    """Read the Parquet files directly, as an external reader would, and return a multiset of rows."""
    return Counter(
        duckdb.sql(f"SELECT {columns} FROM '{archive_path}/**/*.parquet'").fetchall()
    )


def list_data_files(directory):
    return set(directory.rglob("*.parquet"))


def find_files_containing(directory, text):
    return [
        file
        for file in list_data_files(directory)
        if text in str(pq.ParquetFile(file).read().to_pylist())
    ]


def inject_failure(monkeypatch, target, name, fail_after):
    """Patch a function to fail once after ``fail_after`` calls, and return the list that records its calls."""
    original, calls = getattr(target, name), []

    def fail_once(*args):
        calls.append(args)
        if len(calls) == fail_after + 1:
            raise OSError("interrupted")
        return original(*args)

    monkeypatch.setattr(target, name, fail_once)
    return calls


@pytest.fixture
def archive_path(tmp_path):
    return tmp_path / "archive"


def test_edge_case_event_types_round_trip(spark, archive_path):
    rows = [
        {"event_type": name, "ts": ts}
        for name in EDGE_CASE_EVENT_TYPES
        for ts in (None, at("23:59:59"))
    ]
    events_df = make_events_df(spark, rows)
    archive = Archive(spark, archive_path)
    for _ in range(2):
        archive.append(events_df)
    archive.compact()

    assert bag(archive.read().drop("event_date")) == bag(events_df.union(events_df))
    assert len(list_data_files(archive_path)) == len(rows)
    assert read_raw_archive(archive_path, "exact_type") == {
        (name,): 4 for name in EDGE_CASE_EVENT_TYPES
    }
    partition_values = {
        name
        for (name,) in collect_tuples(
            spark.read.parquet(str(archive_path)).select("event_type")
        )
    }
    assert partition_values >= {"click", "Click", "a/b", "007"}
    filtered_df = archive.read(
        ["", "a/b", "absent"], first_day=date(2026, 4, 13)
    ).select("event_type", "event_date")
    assert set(collect_tuples(filtered_df)) == {
        ("", date(2026, 4, 13)),
        ("a/b", date(2026, 4, 13)),
    }


def test_read_prunes_partitions_by_event_type_and_date(spark, archive_path):
    rows = [
        {"event_type": name, "ts": at(f"2026-04-1{day}")}
        for name in ("click", "error")
        for day in range(4)
    ]
    archive = Archive(spark, archive_path)
    archive.append(make_events_df(spark, rows))
    # Deliberately corrupt these files to verify that they are never opened.
    for file in list_data_files(archive_path) - set(
        archive_path.glob("*=error/*-1[12]/*")
    ):
        file.write_text("damaged")
    assert (
        len(
            collect_tuples(
                archive.read(["error"], date(2026, 4, 11), date(2026, 4, 12))
            )
        )
        == 2
    )


@pytest.mark.parametrize("moves", [None, 0, 2])
def test_compaction_recovers_from_interruption_and_skips_single_file_partitions(
    spark, archive_path, failing_commits, monkeypatch, moves
):
    archive = Archive(spark, archive_path)
    archive.append(make_events_df(spark, [{"event_type": "error"}, {}]))
    archive.append(make_events_df(spark, [{}, {"user_id": "other"}]))
    expected = read_raw_archive(archive_path)
    skipped_files = list_data_files(archive_path / "event_type=error")

    if moves is not None:
        inject_failure(monkeypatch, open_table, "_move", moves)
    with (
        failing_commits()
        if moves is None
        else pytest.raises(OSError, match="interrupted")
    ):
        archive.compact()
    for _ in range(2):
        Archive(spark, archive_path).compact()
        assert read_raw_archive(archive_path) == expected
        assert len(list_data_files(archive_path) - skipped_files) == 1


def test_compaction_respects_file_size_thresholds(spark, archive_path):
    archive = Archive(spark, archive_path)
    for _ in range(6):
        archive.append(make_events_df(spark, [{}]))
    files = list_data_files(archive_path)
    archive.compact(small_bytes=10)
    assert list_data_files(archive_path) == files
    archive.compact(target_bytes=2 * files.pop().stat().st_size)
    assert 1 < len(list_data_files(archive_path)) <= 3
    assert read_raw_archive(archive_path) == {("click", "u"): 6}
    assert archive.table.leftovers() == []


def test_compaction_writes_at_most_one_file_per_task(spark, archive_path):
    timestamps = [None, *(at(f"2026-04-1{day}") for day in range(4))]
    events_df = make_events_df(
        spark,
        [
            {"event_type": name, "ts": ts}
            for name in ("click", "error")
            for ts in timestamps
        ],
    )
    archive = Archive(spark, archive_path)
    for _ in range(2):
        archive.append(events_df)
    archive.compact()
    task_ids = [file.name.split("-")[1] for file in list_data_files(archive_path)]
    assert len(task_ids) == len(set(task_ids)) == 2 * len(timestamps)
    assert bag(archive.read().drop("event_date")) == bag(events_df.union(events_df))


def test_compaction_reads_only_files_it_merges(spark, archive_path):
    archive = Archive(spark, archive_path)
    archive.append(
        make_events_df(
            spark,
            [{"event_type": "error"}, *({"user_id": str(n)} for n in range(5_000))],
        )
    )
    skipped_contents = {
        file: file.read_bytes() for file in list_data_files(archive_path)
    }
    for _ in range(2):
        archive.append(make_events_df(spark, [{}]))
    expected = read_raw_archive(archive_path)

    # Deliberately corrupt these files to verify that they are never opened.
    for file, content in skipped_contents.items():
        file.write_bytes(b"x" * len(content))
    archive.compact(small_bytes=max(map(len, skipped_contents.values())))
    for file, content in skipped_contents.items():
        file.write_bytes(content)
    assert len(list_data_files(archive_path) - set(skipped_contents)) == 1
    assert read_raw_archive(archive_path) == expected


def test_file_counts_handle_edge_case_types_null_dates_and_duplicates(spark, tmp_path):
    dates_by_ts = {None: None, at("12:00:00"): date(2026, 4, 13)}
    rows = [
        {"user_id": "u", "event_type": name, "ts": ts}
        for name in EDGE_CASE_EVENT_TYPES
        for ts in dates_by_ts
    ]
    add_input_file(
        tmp_path,
        "archived_events",
        [*rows, *rows, {"user_id": "u"}, {"event_type": "click"}],
    )
    add_input_file(
        tmp_path,
        "topic_records",
        make_log_rows(
            [
                None,
                *(
                    make_event_json(event_type=name)
                    for name in EDGE_CASE_EVENT_TYPES * 2
                ),
            ]
        ),
    )
    result_df = compact_archive(spark, str(tmp_path)).drop(
        "users", "first_ts", "last_ts"
    )
    expected = [
        (name, day, *((4, 2, 1) if day else (2, 1, 1)))
        for name in EDGE_CASE_EVENT_TYPES
        for day in dates_by_ts.values()
    ]
    assert Counter(collect_tuples(result_df)) == Counter(expected)


def test_compacting_empty_archive_returns_no_rows(spark, tmp_path):
    for table in ("archived_events", "topic_records"):
        add_input_file(tmp_path, table, [])
    assert collect_tuples(compact_archive(spark, str(tmp_path))) == []


def test_compacted_archive_contains_existing_and_new_events(
    spark, awkward_dir, tmp_path, archive_path
):
    partitions_df = compact_archive(spark, awkward_dir, work_dir=str(tmp_path))
    assert_matches_sql(
        partitions_df.drop("files_before", "files_after"),
        awkward_dir,
        load_ground_truth_query("archive_partitions"),
    )
    row_counts, files_before, files_after = zip(
        *collect_tuples(partitions_df.select("n", "files_before", "files_after")),
        strict=True,
    )
    assert (min(files_before), max(files_before), set(files_after)) == (
        1,
        1 + LOG_DELIVERIES,
        {1},
    )
    assert (
        len(list_data_files(archive_path)),
        read_raw_archive(archive_path).total(),
    ) == (sum(files_after), sum(row_counts))


def test_compaction_rerun_ingests_only_new_records(spark, tmp_path, archive_path):
    add_input_file(
        tmp_path,
        "archived_events",
        [{"user_id": "u", "event_type": "click", "ts": at("11:00:00")}],
    )
    for num_records, expected in [(2, 3), (5, 8), (0, 8)]:
        add_input_file(
            tmp_path,
            "topic_records",
            make_log_rows([make_event_json()] * num_records, 10 * num_records),
        )
        result_df = compact_archive(spark, str(tmp_path), work_dir=str(tmp_path))
        assert collect_tuples(result_df.select("n", "files_after")) == [(expected, 1)]
        assert read_raw_archive(archive_path) == {("click", "u"): expected}


def test_repair_is_idempotent_and_adds_only_missing_events(
    spark, tmp_path, archive_path, monkeypatch
):
    def run_repair():
        return collect_tuples(
            repair_archive(spark, str(tmp_path), work_dir=str(tmp_path)).select(
                "rows_before", "added"
            )
        )

    event = {
        "user_id": "u",
        "event_type": "click",
        "timestamp_text": "2026-04-13T12:00:00Z",
        "ts": at("12:00:00"),
    }
    add_input_file(
        tmp_path,
        "archived_events",
        [{**event, "metadata": '{ "b": "\\u0041", "a": 1.50 }'}, event, event],
    )
    add_input_file(
        tmp_path,
        "topic_records",
        make_log_rows(
            [
                *[make_event_json(metadata={"a": 1.5, "b": "A"})] * 3,
                make_event_json(),
                "{",
            ]
        ),
    )
    assert run_repair() == [(3, 2)]
    files = list_data_files(archive_path)
    assert run_repair() == [(5, 0)]

    add_input_file(
        tmp_path,
        "topic_records",
        make_log_rows(
            [make_event_json(), make_event_json(), make_event_json(device="")], 10
        ),
    )
    inject_failure(monkeypatch, open_table, "_move", 0)
    with pytest.raises(OSError, match="interrupted"):
        run_repair()
    assert run_repair() == [(7, 0)]
    assert files < list_data_files(archive_path)
    assert quarantine_table(spark, tmp_path / "repair_quarantine").read().count() == 1


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_repair_restores_all_copies_of_heavily_duplicated_event(
    spark, archive_path, monkeypatch, salt_early, broadcast_rows
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    archive = Archive(spark, archive_path)
    archive.append(make_events_df(spark, [{}, {}, {"user_id": "v"}, {"user_id": "v"}]))
    upkeep.backfill_missing_events(
        archive,
        make_events_df(spark, [*[{}] * 35, {"user_id": "v"}, *[{"user_id": "w"}] * 4]),
    )
    assert read_raw_archive(archive_path) == {
        ("click", "u"): 35,
        ("click", "v"): 2,
        ("click", "w"): 4,
    }


def test_erasure_removes_user_from_all_files(spark, tmp_path):
    events = [
        ("erased", "click"),
        ("erased", "error"),
        ("kept", "click"),
        ("kept", "scroll"),
    ]
    add_input_file(
        tmp_path,
        "archived_events",
        [
            {"user_id": user_id, "event_type": event_type}
            for user_id, event_type in events
        ],
    )
    frame(
        spark, [("erased",), ("erased",), ("unknown",), (None,)], "user_id string"
    ).write.parquet(f"{tmp_path}/list")
    result_df = erase_users(
        spark,
        str(tmp_path),
        work_dir=f"{tmp_path}/work",
        erasure_list=f"{tmp_path}/list",
    )
    archive_counts_df = result_df.filter(col("store") == "archive").select(
        "entry_key", "previous", "remaining"
    )
    assert sorted(collect_tuples(archive_counts_df)) == [
        ("click", 2, 1),
        ("error", 1, None),
        ("scroll", 1, 1),
    ]
    assert find_files_containing(tmp_path / "work", "erased") == []


@pytest.mark.parametrize("comes_back", [False, True])
def test_erasure_retry_does_not_decrement_counters_twice(
    spark, tmp_path, archive_path, monkeypatch, comes_back
):
    def open_stores():
        return Archive(spark, archive_path), CounterTable(spark, tmp_path / "counters")

    def ingest_batch(batch_id, *rows):
        archive, counters = open_stores()
        archive.append(make_events_df(spark, rows))
        counters.add_events(make_events_df(spark, rows), Delivery("log", batch_id))

    erasure_df = frame(spark, [("erased",)], "user_id string")
    ingest_batch(0, {"user_id": "erased"}, {}, {}, {"event_type": "scroll"})
    unaffected_files = list_data_files(archive_path / "event_type=scroll")
    inject_failure(monkeypatch, Archive, "remove_users", 0)
    with pytest.raises(OSError, match="interrupted"):
        upkeep.erase_users(*open_stores(), erasure_df)
    if comes_back:
        ingest_batch(1, {"user_id": "erased"})

    orphan_paths = list(map(Path, upkeep.erase_users(*open_stores(), erasure_df)))
    assert read_raw_archive(archive_path) == {("click", "u"): 2, ("scroll", "u"): 1}
    assert unaffected_files < list_data_files(archive_path)
    counts_df = (
        open_stores()[1]
        .counters(["event_type_counts", "events_per_user"])
        .select("name", "n")
    )
    assert sorted(collect_tuples(counts_df)) == [("click", 2), ("scroll", 1), ("u", 3)]
    assert all(
        any(map(file.is_relative_to, orphan_paths))
        for file in find_files_containing(tmp_path, "erased")
    )


@pytest.mark.parametrize(
    ("key", "factor"), [("events_per_user", 0), ("user_pages:erased", 2)]
)
def test_erasure_is_complete_despite_lost_or_duplicate_writes(
    spark, tmp_path, archive_path, key, factor
):
    archive = Archive(spark, archive_path)
    counters = CounterTable(spark, tmp_path / "counters")
    events_df = make_events_df(
        spark, [{"user_id": "erased", "page_url": "/"}, {"page_url": "/"}]
    )
    archive.append(events_df)
    counters.rebuild(events_df.filter("user_id = 'u'"))
    expected = bag(counters.read())
    counters.rebuild(events_df)
    corrupted_amount = when(col("counter_key") == key, factor).otherwise(1) * col(
        "amount"
    )
    counters.replace(
        counters.read().withColumn("amount", corrupted_amount).filter("amount > 0")
    )

    assert (
        upkeep.erase_users(
            archive, counters, frame(spark, [("erased",)], "user_id string")
        )
        == []
    )
    assert bag(counters.read()) == expected
    assert find_files_containing(tmp_path, "erased") == []


def test_resumed_backfill_keeps_committed_days_and_computes_only_missing_days(
    spark, awkward_dir, tmp_path, monkeypatch
):
    calls = inject_failure(monkeypatch, audience, "daily_metrics", 2)
    with pytest.raises(OSError, match="interrupted"):
        backfill_daily_metrics(
            spark, awkward_dir, work_dir=str(tmp_path), days_per_commit=3
        )
    assert spark.read.parquet(f"{tmp_path}/daily_metrics").count() == 6
    metrics_df = backfill_daily_metrics(
        spark,
        awkward_dir,
        work_dir=str(tmp_path),
        only_missing=True,
        days_per_commit=99,
    )
    assert_matches_sql(
        metrics_df, awkward_dir, load_queries()["backfill_daily_metrics"]
    )
    assert [
        events_df.select("event_date").distinct().count() for (events_df,) in calls[3:]
    ] == [metrics_df.count() - 6]


def test_backfill_overwrites_date_range_and_fills_missing_days(spark, tmp_path):
    def add_events(user_id, *days):
        rows = [
            {"user_id": user_id, "event_type": "click", "ts": at(f"2026-04-{day}")}
            for day in days
        ]
        add_input_file(tmp_path, "archived_events", rows)

    def run_backfill(**options):
        metrics_df = backfill_daily_metrics(
            spark, str(tmp_path), work_dir=str(tmp_path / "work"), **options
        )
        rows = collect_tuples(
            metrics_df.select("event_date", "total", "events_to_date", "users_to_date")
        )
        return {event_date.day: tuple(metrics) for event_date, *metrics in rows}

    add_events("a", 11, 12, 13, 14)
    assert run_backfill(first_day=date(2026, 4, 12), last_day=date(2026, 4, 13)) == {
        12: (1, 2, 1),
        13: (1, 3, 1),
    }
    add_events("b", 12, 13)
    assert run_backfill(first_day=date(2026, 4, 13), last_day=date(2026, 4, 13)) == {
        12: (1, 2, 1),
        13: (2, 5, 2),
    }
    assert run_backfill(only_missing=True) == {
        11: (1, 1, 1),
        12: (1, 2, 1),
        13: (2, 5, 2),
        14: (1, 6, 2),
    }
    add_events("c", 11, 15)
    assert run_backfill(first_day=date(2026, 4, 15), settled_history=True)[15] == (
        1,
        7,
        3,
    )
    assert run_backfill(first_day=date(2026, 4, 15))[15] == (1, 8, 3)


def test_rebuild_fully_overwrites_previous_export(spark, awkward_dir, tmp_path):
    add_input_file(
        tmp_path, "archived_events", [{"user_id": "gone", "event_type": "click"}]
    )
    for data_dir in (str(tmp_path), awkward_dir):
        rebuilt_df = rebuild_counter_store(
            spark, data_dir, work_dir=str(tmp_path / "work")
        )
    assert_matches_sql(rebuilt_df, awkward_dir, load_queries()["rebuild_counter_store"])


def test_reports_can_read_stored_dimension_counts(spark, awkward_dir):
    counters_df = to_counters(dimension_counts(spark, awkward_dir))
    assert_matches_sql(top_users(counters_df), awkward_dir, load_queries()["top_users"])
    transposed_df = family_counts(counters_df, "device_pages").select(
        "page_url", "device", "n"
    )
    assert bag(transposed_df) == bag(family_counts(counters_df, "page_devices"))
