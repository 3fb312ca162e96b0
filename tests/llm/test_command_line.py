"""Test the command-line interface for corpus jobs."""

import pyarrow.parquet as pq
import pytest

from clickloom.llm import __main__ as command_line
from clickloom.llm.token_files import read_token_files
from tests.support import make_arrow_table, bag


def test_job_accepts_options_and_writes_output(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    pq.write_table(
        make_arrow_table([(1, "a b"), (2, None)], "doc_id bigint, text string"),
        tmp_path / "documents.parquet",
    )
    command_line.main(
        [
            "token_files",
            str(tmp_path),
            f"{tmp_path}/result",
            "--work-dir",
            f"{tmp_path}/tokens",
        ]
    )
    result = pq.read_table(tmp_path / "result", columns=["doc_id", "start", "n_tokens"])
    assert (
        bag(result)
        == bag(read_token_files(spark, f"{tmp_path}/tokens").drop("ids"))
        == {(1, 0, 3): 1, (2, 3, 1): 1}
    )


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        command_line.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in command_line.JOBS)
