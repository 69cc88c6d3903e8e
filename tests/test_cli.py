"""Tests for the command-line interface."""

import pytest

from countyscope import cli
from countyscope.jobs import find_jobs


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda *_: spark)


def test_list_prints_every_job_with_summary(capsys):
    assert cli.main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines[::2]] == list(find_jobs())
    assert all(line.endswith(".") for line in lines[1::2])


def test_run_rejects_unknown_option(small_dir, capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "top_counties", small_dir, "colour=red"])
    assert "no option colour" in capsys.readouterr().err
