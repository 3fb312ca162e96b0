"""End-to-end CLI tests, from ingest requests to report output."""

import json

import pytest

from clickloom import cli
from tests.support import add_input_file, at, make_event_json


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def invoke_cli(*args):
        cli.main(list(map(str, args)))
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return invoke_cli


def test_publish_count_and_report(run, tmp_path):
    requests = [
        (request_id, at("12:00:00"), "/event", make_event_json(page_url="/a:b"))
        for request_id in range(2)
    ]
    add_input_file(tmp_path, "ingest_requests", requests)
    topic_args = ("--topics", tmp_path / "topics")
    store_args = ("--work-dir", tmp_path / "counting")
    run(
        "publish",
        tmp_path / "ingest_requests.parquet",
        *topic_args,
        "--work-dir",
        tmp_path / "publishing"
    )
    run("count", *topic_args, *store_args)
    run("fold", *store_args)
    assert run("report", "page", "--value", "/a:b", *store_args) == [
        {"page_url": "/a:b", "total_hits": 2, "events": {"click": 2}, "devices": {}}
    ]


def test_job_parameters_are_exposed_as_cli_options(run, spark, tmp_path):
    rows = [
        {"user_id": "u", "event_type": event_type, "ts": at("12:00:00")}
        for event_type in ("click", "scroll", "error")
    ]
    add_input_file(tmp_path, "archived_events", rows)
    assert run("run", "top_users", tmp_path, "--limit", 1) == [
        {"rank_no": 1, "user_id": "u", "total": 3}
    ]
    date_args = ("--first-day", "2026-04-13", "--last-day", "2026-04-13")
    assert (
        run(
            "run",
            "scan_archive",
            tmp_path,
            *date_args,
            "--types",
            "click",
            "scroll",
            "--output",
            tmp_path / "out"
        )
        == []
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2


def test_date_option_does_not_default_to_sample_date(run, tmp_path, capsys):
    with pytest.raises(SystemExit):
        run("run", "expire_snapshots", tmp_path)
    assert "required: --as-of" in capsys.readouterr().err


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.discover_jobs())
