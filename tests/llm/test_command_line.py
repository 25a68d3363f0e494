import runpy

import pytest


@pytest.mark.usefixtures("spark")
def test_cli_runs_corpus_job_with_options(small, monkeypatch, capsys):
    monkeypatch.setattr(
        "sys.argv", ["llm", "token_counts", small, "--limit", "-1", "--show", "2"]
    )
    runpy.run_module("tillhouse.llm")
    assert capsys.readouterr().out.count("true") == 2
