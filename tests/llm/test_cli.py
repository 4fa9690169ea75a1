"""Tests for the command-line interface to the text operators."""

import pytest

from ridemill.llm import cli
from ridemill.llm.queries import read_documents
from ridemill.llm.token_files import TokenFiles


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in cli.JOBS)


def test_job_rejects_options_of_other_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["common_lines", "corpus", "report", "--files", "ids"])
    assert "unrecognized arguments" in capsys.readouterr().err


def test_job_writes_report_and_token_files(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    report_dir = str(tmp_path / "report")
    token_dir = str(tmp_path / "files")
    cli.main(["stored_tokens", small_dir, report_dir, "--files", token_dir])
    n_documents = read_documents(spark, small_dir).count()
    assert (
        spark.read.parquet(report_dir).count()
        == TokenFiles(spark, token_dir).index.count()
    )
    assert spark.read.parquet(report_dir).count() == n_documents
