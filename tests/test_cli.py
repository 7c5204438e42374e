"""End-to-end CLI tests, from CSV import to a saved run."""

import pandas as pd

from panelcast.cli import main
from panelcast.plans.catalog import JOBS

CONFIGURATIONS_YAML = """
- config_name: quick
  train_years: [2010, 2011, 2012, 2013]
  test_rule: year >= 2014
  features: [global_all, t0_return_1, day]
  target: t0_return
  remove_outliers: true
  boosting: {n_trees: 3}
- config_name: misspelt
  features: [golbal_all]
"""


def test_list_command_prints_every_job(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


def test_job_command_prints_result(spark, tiny_data, capsys):
    main(["job", "information_ratio", "--data", tiny_data])
    assert "annual_volatility" in capsys.readouterr().out


def test_import_csv_then_run_configuration_file(spark, small_data, tmp_path):
    (tmp_path / "csv").mkdir()
    lines = pd.read_parquet(f"{small_data}/panel_lines.parquet").sort_values("line_no")
    for file_name, file_lines in lines.groupby("file_name"):
        (tmp_path / "csv" / file_name).write_text("\n".join(file_lines.line_text))
    (tmp_path / "runs.yaml").write_text(CONFIGURATIONS_YAML)

    data_args = ["--data", f"{tmp_path}/data"]
    main(["import-csv", f"{tmp_path}/csv", *data_args])
    main(
        [
            "run",
            f"{tmp_path}/runs.yaml",
            *data_args,
            "--work",
            f"{tmp_path}/work",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    statuses = pd.read_parquet(tmp_path / "out").set_index("config_name").status
    assert statuses.to_dict() == {"quick": "done", "misspelt": "invalid"}
    assert (
        len(list(tmp_path.glob("work/configured_runs/*/run=quick_own-*/model.json")))
        == 1
    )
