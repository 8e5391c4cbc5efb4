"""End-to-end tests for the CLI and the README examples."""

import os
import re
from pathlib import Path

import pytest

from loadbay.cli import main
from tests.helpers import bag


def extract_readme_examples(language):
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    return re.findall(f"```{language}\n(.*?)```", readme, re.DOTALL)


def test_list_prints_plan_descriptions(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert lines and all(re.fullmatch(r"\w+ +[A-Z].*\.", line) for line in lines)


def test_run_writes_all_result_rows(spark, data_dir, duck, tmp_path):
    main(["run", "to_est", data_dir, "--output", f"{tmp_path}/result"])
    run_ids = duck.sql("SELECT run_id FROM workflow_runs").fetchall()
    assert bag(spark.read.parquet(f"{tmp_path}/result"), "run_id") == bag(run_ids)


def test_run_rejects_unknown_plan(capsys):
    with pytest.raises(SystemExit):
        main(["run", "nonsense", "anywhere"])
    assert "no plan 'nonsense'" in capsys.readouterr().err
