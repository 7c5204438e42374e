"""Tests that model job metrics match the stored predictions and that test data does not leak into training."""

import shutil
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pytest import approx

from panelcast.configuration import RunConfiguration, read_configurations
from panelcast.models import runs
from panelcast.models.boosting import Boosting
from panelcast.models.per_entity import StumpConfig
from panelcast.models.runs import IncompleteRunError, Run
from panelcast.plans import configured, datasets, directions, training
from panelcast.plans.options import RunOptions
from tests.support import to_pandas, reference_information_ratio, run_reference_sql

# Job logic doesn't depend on model size, so most tests use a small model.
FAST_BOOSTING = Boosting(n_trees=8, depth=3, l2=0.5)
FAST_CLASSIFIER = Boosting(n_trees=8, depth=3, loss="logistic")


@pytest.fixture(scope="module")
def work(tmp_path_factory):
    return tmp_path_factory.mktemp("work")


@pytest.fixture(scope="module")
def panel(small_data):
    return to_pandas(run_reference_sql("prepare_panel", small_data))


@pytest.fixture(scope="module")
def labelled(panel):
    return panel.dropna(subset="t1_return")


@pytest.fixture(scope="module")
def train(labelled):
    return labelled[labelled.year.between(2010, 2013)]


@pytest.fixture(scope="module")
def test(labelled):
    return labelled[labelled.year == 2014]


def read_predictions(base_dir, run_name):
    (path,) = base_dir.glob(f"**/run={run_name}-*/{runs.PREDICTIONS_DIR}")
    return pq.read_table(path).to_pandas()


def assert_metrics_match(metrics, predictions):
    error = predictions.prediction - predictions.t1_return
    assert metrics.mae == approx(error.abs().mean())
    assert metrics.mse == approx((error**2).mean())
    assert metrics.r2 == approx(1 - metrics.mse / predictions.t1_return.var(ddof=0))
    assert metrics.correlation == approx(
        predictions.prediction.corr(predictions.t1_return)
    )
    assert metrics.ir_test == approx(reference_information_ratio(predictions))
    assert metrics.ir_valid == approx(
        reference_information_ratio(predictions, "prediction")
    )


def test_holdout_targets_do_not_leak_into_predictions(spark, tiny_data, tmp_path):
    raw = pq.read_table(f"{tiny_data}/panel_raw.parquet")
    is_holdout = pc.greater_equal(raw["trade_date"], "2014")
    perturbed_targets = pc.if_else(
        is_holdout, pc.multiply(raw["t1_return"], -3.0), raw["t1_return"]
    )
    pq.write_table(
        raw.set_column(4, "t1_return", perturbed_targets),
        tmp_path / "panel_raw.parquet",
    )
    shutil.copy(f"{tiny_data}/feature_sets.parquet", tmp_path)
    options = RunOptions(learner=FAST_BOOSTING)
    baseline, perturbed = (
        to_pandas(training.model_test_run(spark, data_dir, options=options))
        .set_index("row_id")
        .sort_index()
        for data_dir in (tiny_data, str(tmp_path))
    )
    assert not baseline.t1_return.equals(perturbed.t1_return)
    np.testing.assert_allclose(baseline.prediction, perturbed.prediction, atol=1e-15)


def test_training_on_all_history(spark, small_data, labelled):
    (metrics,) = training.model_train_only(
        spark, small_data, options=RunOptions(learner=FAST_BOOSTING)
    ).collect()
    assert (metrics.n_train, metrics.n_trees) == (len(labelled), FAST_BOOSTING.n_trees)
    assert metrics.n_columns == 77 + labelled.day.nunique()
    assert metrics.ir_train == approx(reference_information_ratio(labelled))
    assert (
        metrics.train_mse
        < metrics.target_variance
        == approx(labelled.t1_return.var(ddof=0))
    )


def test_reload_preserves_predictions_and_rejects_incomplete_run(
    spark, odd_data, tmp_path
):
    result = to_pandas(
        training.model_reload_scoring(
            spark, odd_data, str(tmp_path), learner=FAST_BOOSTING
        )
    )
    assert len(result) == run_reference_sql("flatten_panel", odd_data).num_rows
    assert np.isfinite(result.prediction).all() and result.prediction.equals(
        result.original_prediction
    )
    in_sample = result[result.in_training]
    assert (
        (in_sample.prediction - in_sample.t1_return) ** 2
    ).mean() < in_sample.t1_return.var(ddof=0)

    (run_dir,) = tmp_path.glob("model_reload_scoring/*/run")
    shutil.copytree(
        run_dir, tmp_path / "partial", ignore=shutil.ignore_patterns(runs.METRICS_FILE)
    )
    with pytest.raises(IncompleteRunError):
        Run.load(spark, f"{tmp_path}/partial")


def test_sweep_scores_each_scenario_and_restart_reruns_only_incomplete_ones(
    spark, small_data, train, test, tmp_path, monkeypatch
):
    original_save_run = runs.save_run

    def fail_on_last_scenario(session, run_dir, *args):
        if str(tmp_path) in run_dir and "group_scores" in run_dir:
            raise InterruptedError
        return original_save_run(session, run_dir, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(runs, "save_run", fail_on_last_scenario)
        training.scenario_sweep(spark, small_data, str(tmp_path), learner=FAST_BOOSTING)
    result = to_pandas(
        training.scenario_sweep(spark, small_data, str(tmp_path), learner=FAST_BOOSTING)
    ).set_index("set_name")

    first_dir, retry_dir = sorted((tmp_path / "scenario_sweep").iterdir())
    assert [
        len(list(attempt.glob(f"*/{runs.MODEL_FILE}")))
        for attempt in (first_dir, retry_dir)
    ] == [2, 1]
    assert result.n_columns.to_dict() == {
        "all_families": 82,
        "global_scores": 9,
        "group_scores": 27,
    }
    for name, metrics in result.iterrows():
        assert_metrics_match(
            metrics,
            read_predictions(retry_dir if name == "group_scores" else first_dir, name),
        )
        assert (metrics.n_train, metrics.n_test) == (len(train), len(test))
        assert (
            metrics.train_mse
            < metrics.train_variance
            == approx(train.t1_return.var(ddof=0))
        )


def test_feature_importance_counts_splits(spark, small_data):
    report = to_pandas(
        training.feature_importance_report(spark, small_data, learner=FAST_BOOSTING)
    )
    for _, group in report.groupby("set_name"):
        ranked = group.sort_values(
            ["importance", "feature_index"], ascending=[False, True]
        )
        assert ranked.place.tolist() == list(range(1, len(group) + 1))
        assert set(group.total_splits) == {group.importance.sum()}
        assert (
            FAST_BOOSTING.n_trees < group.importance.sum() <= FAST_BOOSTING.n_trees * 7
        )
    names = (
        report[report.set_name == "all_families"]
        .sort_values("feature_index")
        .features.tolist()
    )
    assert names[-5:] == [
        "day_Friday",
        "day_Monday",
        "day_Thursday",
        "day_Tuesday",
        "day_Wednesday",
    ]


def test_boosting_curve(spark, small_data, train, test):
    curve = (
        to_pandas(training.boosting_curve(spark, small_data, learner=FAST_BOOSTING))
        .set_index("n_trees")
        .sort_index()
    )
    assert curve.index.tolist() == list(range(1, FAST_BOOSTING.n_trees + 1))
    assert curve.train_mse.is_monotonic_decreasing
    assert (
        curve.train_mse[1]
        < curve.base_train_mse[1]
        == approx(train.t1_return.var(ddof=0))
    )
    assert curve.base_test_mse[1] == approx(
        ((test.t1_return - train.t1_return.mean()) ** 2).mean()
    )
    assert curve.index[curve.is_best].tolist() == [curve.test_mse.idxmin()]


def test_reports_status_for_each_configuration(spark, small_data, panel, labelled):
    fast_configs = [
        replace(config, boosting={"n_trees": 2})
        for config in read_configurations(spark, small_data)
    ]
    result = to_pandas(configured.run_configurations(spark, fast_configs, small_data))
    assert result.groupby("config_name").status.agg(list).to_dict() == {
        "a_rebuild": ["skipped"],
        "b_standard": ["done"] * 3,
        "c_recent": ["done"],
        "d_weak_stocks": ["done"],
        "e_too_early": ["empty"],
        "f_unknown_column": ["invalid"],
        "g_unknown_mode": ["invalid"],
    }
    assert result[result.status != "done"].loc[:, "n_train":].isna().all(axis=None)
    recent = result.set_index("config_name").loc["c_recent"]
    assert recent.n_train == labelled.year.isin([2015, 2016]).sum()
    assert recent.n_test == sum(panel.year == 2017)
    assert recent[["ir_train", "ir_test", "ir_valid", "mse"]].isna().tolist() == [
        False,
        True,
        False,
        True,
    ]


def test_invalid_rules_are_reported_without_blocking_other_configurations(
    spark, tiny_data, tmp_path, caplog
):
    rules = [
        "day RLIKE '(Mon'",
        "assert_true(year > 2010) IS NULL",
        "rand() < 0.5",
        "year IN (SELECT 2010)",
    ]
    rules += [
        "java_method('java.lang.System', 'lineSeparator') != ''",
        "year = 2010 AND row_id % 3 = 0",
    ]
    names = [f"rule_{i}" for i in range(len(rules))]
    common = {
        "test_years": [["2014"]] * len(rules),
        "features": [["t0_return"]] * len(rules),
    }
    pq.write_table(
        pa.table({"config_name": names, "train_rule": rules, **common}),
        tmp_path / "run_configs.parquet",
    )
    shutil.copy(f"{tiny_data}/panel_raw.parquet", tmp_path)
    selected = to_pandas(datasets.select_by_rules(spark, str(tmp_path)))
    assert selected.groupby("side").config_name.agg(set).to_dict() == {
        "train": {names[-1]},
        "test": set(names),
    }
    assert all(f"{name}: unusable train rule" in caplog.text for name in names[:-1])
    fast_configs = [
        replace(config, boosting={"n_trees": 2})
        for config in read_configurations(spark, str(tmp_path))
    ]
    result = to_pandas(
        configured.run_configurations(spark, fast_configs, str(tmp_path))
    ).sort_values("config_name")
    assert result.status.tolist() == ["invalid"] * 5 + ["done"]


@pytest.fixture
def own_table(tmp_path):
    """Write a custom table with no date, entity or signal columns and return its path."""
    pdf = pd.DataFrame(
        np.random.default_rng(0).normal(size=(600, 2)), columns=["useful", "noise"]
    )
    pdf.assign(
        row_id=pdf.index, y=pdf.useful, note=pdf.index.map("note {}".format)
    ).to_parquet(tmp_path / "own")
    return f"{tmp_path}/own"


def test_configuration_supports_custom_table_and_passthrough_columns(
    spark, own_table, tmp_path
):
    common = {
        "train_rule": "row_id < 500",
        "test_rule": "row_id >= 500",
        "boosting": {"n_trees": 2},
    }
    valid_config = RunConfiguration(
        "good",
        table=own_table,
        target="y",
        features=["useful"],
        carry=["note"],
        **common,
    )
    invalid_cases = {
        "a": {"table": f"{tmp_path}/none"},
        "b": {"carry": ["nothing"]},
        "c": {"boosting": {"trees": 2}},
    }
    configs = [
        valid_config,
        *(
            replace(valid_config, config_name=name, **case)
            for name, case in invalid_cases.items()
        ),
    ]
    result = to_pandas(
        configured.run_configurations(spark, configs, str(tmp_path), f"{tmp_path}/work")
    )
    assert (
        result.sort_values("config_name").status.tolist() == ["invalid"] * 3 + ["done"]
        and result.mse.max() < 0.1
    )
    predictions = read_predictions(tmp_path, "good_own")
    assert sorted(predictions.note) == [f"note {i}" for i in range(500, 600)]


def test_all_run_modes_apply_custom_options(spark, own_table, tmp_path):
    options = RunOptions(
        own_table,
        "y",
        ["useful"],
        "row_id < 500",
        "row_id >= 500",
        ["note"],
        True,
        FAST_BOOSTING,
    )
    classifier_options = replace(options, learner=FAST_CLASSIFIER)
    (metrics,) = training.model_train_only(
        spark, str(tmp_path), options=options
    ).collect()
    assert (metrics.n_train, metrics.n_columns, metrics.ir_train) == (
        approx(450, abs=5),
        1,
        None,
    )
    classified = to_pandas(
        directions.direction_model_test(
            spark, str(tmp_path), options=classifier_options
        )
    )
    assert (
        set(classified.n_train) == {metrics.n_train}
        and classified.accuracy[0] > 0.95
        and classified.note.is_unique
    )

    jobs = {
        "test": replace(options, remove_outliers=False),
        "eval": options,
        "direction": classifier_options,
    }
    jobs["train"] = replace(options, features=["noise"])
    result = to_pandas(training.named_table_runs(spark, str(tmp_path), jobs=jobs))
    assert (result.note == "note " + result.row_id.astype(str)).all() and set(
        result.n_offered
    ) == {500}
    assert result.groupby("job").n_train.max()[["test", "eval"]].tolist() == [
        500,
        metrics.n_train,
    ]
    predictions = result.pivot(index="row_id", columns="job", values="prediction")
    correlations = predictions.corrwith(pd.read_parquet(own_table).y)
    assert correlations["train"] < 0.4 < 0.7 < correlations.drop("train").min()
    assert predictions["eval"].abs().max() < predictions["test"].abs().max()
    eval_result = to_pandas(
        training.model_eval_run(spark, str(tmp_path), options=options)
    ).set_index("row_id")
    np.testing.assert_allclose(eval_result.prediction.sort_index(), predictions["eval"])
