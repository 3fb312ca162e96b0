"""Test committed tables and scratch storage: atomic commits, idempotent writes, compaction and cleanup."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring

from clickloom.session import with_defaults, with_settings
from clickloom.storage import workspace
from clickloom.storage.commits import Change, CommitConflict, CommitLog, Delivery
from clickloom.storage.committed import RETENTION_SETTING, CommittedTable
from clickloom.storage.folders import Folder
from clickloom.storage.keyed import KeyedTable
from tests.support import frame, collect_tuples

COUNTS_SCHEMA = "name string, n bigint"


@pytest.fixture
def counts(spark):
    return lambda **values: frame(spark, list(values.items()), COUNTS_SCHEMA)


def read_sorted_rows(table):
    return sorted(collect_tuples(table.read()))


def add_up(rows):
    return rows.groupBy("name").agg(F.sum("n").alias("n"))


def test_append_is_idempotent_per_delivery(spark, tmp_path, counts):
    for delivery in [
        Delivery("log", 0),
        Delivery("log", 0),
        Delivery("log", 1),
        Delivery("log", 0),
        Delivery("other"),
    ]:
        CommittedTable(spark, tmp_path, COUNTS_SCHEMA).append(counts(a=1), delivery)
    assert (
        read_sorted_rows(CommittedTable(spark, tmp_path, COUNTS_SCHEMA))
        == [("a", 1)] * 3
    )


def test_reader_keeps_its_snapshot_when_table_is_replaced(spark, tmp_path, counts):
    table = CommittedTable(spark, tmp_path, COUNTS_SCHEMA)
    assert read_sorted_rows(table) == []
    table.replace(counts(a=1))
    snapshot_df = table.read()
    table.replace(counts(b=2))
    assert (collect_tuples(snapshot_df), read_sorted_rows(table)) == (
        [("a", 1)],
        [("b", 2)],
    )


def test_uncommitted_write_is_never_visible(spark, tmp_path, counts, failing_commits):
    table = CommittedTable(spark, tmp_path, COUNTS_SCHEMA)
    with failing_commits():
        table.append(counts(a=1), Delivery("log"))
    assert read_sorted_rows(table) == []
    table.append(counts(a=1), Delivery("log"))
    assert read_sorted_rows(table) == [("a", 1)]
    assert len(table.leftovers()) == 1


@pytest.mark.parametrize("rival_change", ["append", "replace"])
def test_compaction_conflicts_with_concurrent_replace_but_not_append(
    spark, tmp_path, counts, monkeypatch, rival_change
):
    table = CommittedTable(spark, tmp_path, COUNTS_SCHEMA)
    concurrent_writer = CommittedTable(spark, tmp_path, COUNTS_SCHEMA)
    table.append(counts(a=1))
    table.append(counts(b=1))

    def commit_after_concurrent_write(commit_log, *args):
        monkeypatch.undo()
        getattr(concurrent_writer, rival_change)(counts(c=1))
        commit_log.commit(*args)

    monkeypatch.setattr(CommitLog, "commit", commit_after_concurrent_write)
    if rival_change == "append":
        table.fold()
        assert read_sorted_rows(table) == [("a", 1), ("b", 1), ("c", 1)]
    else:
        with pytest.raises(CommitConflict):
            table.fold()
        assert read_sorted_rows(table) == [("c", 1)]


def test_snapshot_survives_many_commits_and_commit_cost_stays_constant(
    spark, tmp_path, counts, monkeypatch
):
    table = CommittedTable(spark, tmp_path, COUNTS_SCHEMA)
    table.replace(counts(a=1))
    snapshot_df = table.read()
    existence_checks = []
    original_has = Folder.has
    monkeypatch.setattr(
        Folder,
        "has",
        lambda *args: existence_checks.append(args) or original_has(*args),
    )
    checks_per_commit = []
    for _ in range(150):
        existence_checks.clear()
        table.replace(None)
        checks_per_commit.append(len(existence_checks))
    assert checks_per_commit[-1] == checks_per_commit[1]
    assert collect_tuples(snapshot_df) == [("a", 1)]
    existence_checks.clear()
    assert CommitLog(spark, tmp_path).newest().version == 151
    assert len(existence_checks) < 40


def test_tables_sharing_a_commit_log_update_atomically(
    spark, tmp_path, counts, failing_commits
):
    commit_log = CommitLog(spark, tmp_path)
    table_a, table_b = (
        CommittedTable(spark, tmp_path / name, COUNTS_SCHEMA, commits=commit_log)
        for name in ("one", "other")
    )
    changes = [table_a.addition(counts(a=1)), table_b.addition(counts(b=2))]
    with failing_commits():
        commit_log.commit(changes)
    with pytest.raises(CommitConflict):
        commit_log.commit([*changes, Change("one", outdated=["batch=unknown"])])
    assert (read_sorted_rows(table_a), read_sorted_rows(table_b)) == ([], [])
    commit_log.commit(changes)
    assert (
        read_sorted_rows(table_a),
        read_sorted_rows(table_b),
        commit_log.newest().version,
    ) == ([("a", 1)], [("b", 2)], 1)


def test_cleanup_deletes_only_files_written_by_current_run(spark, tmp_path, counts):
    CommittedTable(spark, tmp_path, COUNTS_SCHEMA).replace(counts(a=0))
    previous_run_paths = set(tmp_path.rglob("*"))
    table = CommittedTable(spark, tmp_path, COUNTS_SCHEMA)
    with with_settings(spark, {RETENTION_SETTING: 0}):
        for n in range(1, 5):
            table.replace(counts(a=n))
    assert previous_run_paths <= set(tmp_path.rglob("*"))
    assert len(list(tmp_path.glob("batch=*"))) == 2
    assert read_sorted_rows(table) == [("a", 4)]


def test_compaction_preserves_sums_and_partitions_rows(spark, tmp_path, counts):
    table = CommittedTable(
        spark,
        tmp_path,
        COUNTS_SCHEMA,
        add_up,
        layout={"initial": substring("name", 1, 1)},
    )
    for batch_id in range(5):
        table.append(
            counts(every=1, **{f"only{batch_id % 2}": 10}), Delivery("log", batch_id)
        )
        table.fold(more_than=3)
    table.append(counts(every=99), Delivery("log", 4))
    assert read_sorted_rows(table) == [("every", 5), ("only0", 30), ("only1", 20)]
    assert len(table.batches()) == 2
    # Deliberately corrupt this file to verify that partition pruning skips it.
    next(tmp_path.glob("*/initial=o/part-*")).write_text("damaged")
    assert collect_tuples(table.read(col("initial") == "e")) == [("every", 5)]


def test_upsert_inserts_updates_and_deletes_keys(spark, tmp_path, counts):
    table = KeyedTable(spark, tmp_path, COUNTS_SCHEMA, ["name"])
    for change in [
        {"a": 5, "b": 1, "c": 1},
        {"a": 2},
        {"b": 0, "c": 0},
        {"d": 0},
        {"c": 7},
    ]:
        table.upsert(counts(**change), withdraw=col("n") == 0)
        table.fold(more_than=3)
    assert read_sorted_rows(table) == [("a", 2), ("c", 7)]


def test_scratch_tables_can_be_released_individually(spark):
    released_df, retained_df = (workspace.materialize(spark.range(3)) for _ in range(2))
    files = [Path(urlparse(file).path) for file in released_df.inputFiles()]
    workspace.release(released_df, released_df, retained_df.select("id"))
    assert not any(file.exists() for file in files)
    assert retained_df.count() == 3


def test_session_releases_only_its_own_scratch_tables(spark):
    other_session = spark.newSession()
    own_df, other_df = (
        workspace.materialize(session.range(3)) for session in (spark, other_session)
    )
    own_files = [Path(urlparse(file).path) for file in own_df.inputFiles()]
    assert all(
        file.exists() and file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        for file in own_files
    )
    workspace.release_scratch(spark)
    assert not any(file.exists() for file in own_files)
    assert other_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_settings_are_restored_and_defaults_do_not_override_explicit_values(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.adaptive.enabled"
    original_value = spark.conf.get(configured_key)
    for context_manager, expected in [
        (with_settings, "7"),
        (with_defaults, original_value),
    ]:
        with context_manager(spark, {configured_key: 7, unset_key: False}):
            assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
                expected,
                "false",
            )
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
            original_value,
            None,
        )
