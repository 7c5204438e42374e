"""Jobs that train the next-day return model, generate forecasts and save the run."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.models.boosting import Boosting
from panelcast.models.fitting import fit_model
from panelcast.models.isolation import mark_outliers
from panelcast.models.model import add_predictions
from panelcast.models.permutation import (
    IMPORTANCE_SCHEMA,
    compute_permutation_importance,
)
from panelcast.models.runs import (
    Run,
    RunSpec,
    execute_runs,
    build_metrics_table,
    build_predictions_table,
    save_run,
)
from panelcast.models.specs import Learner, ModelSpec
from panelcast.operators.metrics import REGRESSION_METRIC_NAMES
from panelcast.operators.prepare import prepare_new_rows
from panelcast.operators.selection import in_years, labelled_in_years
from panelcast.plans.defaults import (
    FORECAST_SETTINGS,
    TEST_SETTINGS,
    TEST_YEARS,
    TRAIN_YEARS,
)
from panelcast.plans.options import DEFAULT_LEARNERS, RunOptions
from panelcast.plans.stored import (
    read_all_features,
    get_or_build_flattened_panel,
    get_or_build_prepared_panel,
)
from panelcast.schema import (
    DATE,
    PREDICTION,
    RETURN,
    ROW_KEY,
    SCORING_COLUMNS,
    SIGNAL,
    TARGET,
    YEAR,
)
from panelcast.session import wide_rows
from panelcast.sources.folders import (
    new_job_folder,
    materialize,
    get_resumable_folder,
    write_and_reload,
)
from panelcast.sources.tables import (
    read_feature_sets,
    read_table,
    create_small_table,
    table_path,
)


def model_test_run(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Train on past years, forecast a later year, evaluate the forecasts and save a new run."""
    panel_df = options.panel(spark, data_dir, work_dir).rows
    runs = execute_runs(
        panel_df,
        [options.spec("test", panel_df, data_dir)],
        new_job_folder(spark, "model_test_run", work_dir),
    )
    output_cols = (
        *SCORING_COLUMNS,
        "n_train",
        "ir_train",
        "ir_test",
        PREDICTION,
        *REGRESSION_METRIC_NAMES,
        "ir_valid",
        *options.carry,
    )
    return build_predictions_table(spark, runs, options.carried(panel_df)).select(
        *dict.fromkeys(output_cols)
    )


def model_eval_run(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    options: RunOptions = RunOptions(carry=("t0_return_1", "rsi_price_est_14")),
) -> DataFrame:
    """Train on past years, forecast the unlabelled feed and save a new run.

    If ``options`` sets a table or a test rule, forecast the corresponding test rows instead.
    """
    panel_df = options.panel(spark, data_dir, work_dir).rows
    spec = options.spec("eval", panel_df, data_dir)
    if not (options.table or options.test_rule):
        history_df = get_or_build_flattened_panel(spark, data_dir, work_dir).rows.drop(
            YEAR
        )
        with wide_rows(spark):
            unlabelled_df = materialize(
                prepare_new_rows(
                    history_df, read_table(spark, data_dir, "panel_unlabeled")
                )
            )
        panel_df = panel_df.withColumn("is_new", F.lit(False)).unionByName(
            unlabelled_df.withColumn("is_new", F.lit(True))
        )
        spec = replace(
            spec,
            model=replace(spec.model, train=spec.model.train & ~F.col("is_new")),
            test=F.col("is_new"),
        )
    runs = execute_runs(
        panel_df, [spec], new_job_folder(spark, "model_eval_run", work_dir)
    )
    output_cols = (*ROW_KEY, SIGNAL, *options.carry, "ir_train", PREDICTION, "ir_valid")
    return build_predictions_table(spark, runs, options.carried(panel_df)).select(
        *dict.fromkeys(output_cols)
    )


def model_train_only(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Train on all labelled history and save the model for later use."""
    panel_df = options.panel(spark, data_dir, work_dir).rows
    spec = replace(options, train_rule=options.train_rule or "true").spec(
        "train", panel_df, data_dir
    )
    runs = execute_runs(
        panel_df,
        [spec],
        new_job_folder(spark, "model_train_only", work_dir),
        with_train_error=True,
    )
    return build_metrics_table(spark, runs).selectExpr(
        "n_train",
        "n_columns",
        "train_variance AS target_variance",
        "ir_train",
        "n_trees",
        "train_mse",
    )


def named_table_runs(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    jobs: Mapping[str, RunOptions] | None = None,
) -> DataFrame:
    """Run the test, evaluation, train-only and direction jobs directly on a table and return their forecasts.

    ``jobs`` maps each job type to its options, which must all reference the same table. By default all four
    train on ``daily_returns`` through 2016 and forecast 2017, and all but the test job drop outliers.
    """
    if jobs is None:
        default_options = RunOptions(
            table_path(data_dir, "daily_returns"),
            features=(RETURN, SIGNAL),
            train_rule=f"{DATE} BETWEEN '2005-01-01' AND '2016-12-31'",
            test_rule=f"{DATE} BETWEEN '2017-01-01' AND '2017-12-31' AND {TARGET} IS NOT NULL",
            carry=("received_at",),
        )
        jobs = {
            job_type: replace(default_options, remove_outliers=job_type != "test")
            for job_type in DEFAULT_LEARNERS
        }
    tables = {options.table for options in jobs.values()}
    if len(tables) != 1:
        raise ValueError("the jobs must name one table")
    shared_options = RunOptions(
        tables.pop(),
        carry=[name for options in jobs.values() for name in options.carry],
    )
    panel_df = shared_options.panel(spark, data_dir, work_dir).rows
    specs = [
        options.spec(job_type, panel_df, data_dir, {"job": job_type})
        for job_type, options in jobs.items()
    ]
    runs = execute_runs(
        panel_df,
        specs,
        new_job_folder(spark, "named_table_runs", work_dir),
        with_train_error=True,
    )
    output_cols = (
        "job",
        *SCORING_COLUMNS,
        *shared_options.carry,
        "n_offered",
        "n_train",
        PREDICTION,
    )
    return build_predictions_table(
        spark, runs, shared_options.carried(panel_df), job="string"
    ).select(*dict.fromkeys(output_cols))


def estimator_comparison(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    learners: Mapping[str, Learner] | None = None,
) -> DataFrame:
    """Run the test job with several learners on the same rows and features, and compare their forecasts."""
    learners = learners or {
        "boosted_trees": TEST_SETTINGS,
        "random_forest": RandomForestRegressor(
            numTrees=100, maxDepth=6, minInstancesPerNode=20, seed=0
        ),
        # The weekday columns are collinear with the intercept, so Spark may fall back to an iterative solver.
        "linear": LinearRegression(maxIter=10_000, tol=1e-15),
    }
    panel = get_or_build_prepared_panel(spark, data_dir, work_dir)
    features = read_all_features(spark, data_dir)
    specs = [
        RunSpec(
            ModelSpec(features, in_years(TRAIN_YEARS), learner),
            in_years(TEST_YEARS),
            {"estimator": name},
        )
        for name, learner in learners.items()
    ]
    job_dir = get_resumable_folder(spark, "estimator_comparison", work_dir)
    runs = execute_runs(
        panel.rows, specs, job_dir, panel.version, with_train_error=True
    )
    result_cols = (
        "n_train",
        "train_variance",
        "ir_test",
        PREDICTION,
        "train_mse",
        *REGRESSION_METRIC_NAMES,
        "ir_valid",
    )
    return build_predictions_table(spark, runs, estimator="string").select(
        "estimator", *SCORING_COLUMNS, *result_cols
    )


def model_reload_scoring(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    learner: Learner = FORECAST_SETTINGS,
) -> DataFrame:
    """Save a run, reload its model from storage and score the full prepared panel with it."""
    panel_df = get_or_build_prepared_panel(spark, data_dir, work_dir).rows
    spec = ModelSpec(read_all_features(spark, data_dir), in_years(TRAIN_YEARS), learner)
    job_dir = new_job_folder(spark, "model_reload_scoring", work_dir)
    original_model = fit_model(panel_df, spec)
    reloaded_model = None
    if original_model:
        save_run(spark, f"{job_dir}/run", original_model, {})
        reloaded_model = Run.load(spark, f"{job_dir}/run").model()
    forecasts_df = add_predictions(
        panel_df, prediction=reloaded_model, original_prediction=original_model
    ).select(
        *ROW_KEY,
        TARGET,
        spec.trains.alias("in_training"),
        PREDICTION,
        "original_prediction",
        YEAR,
    )
    with wide_rows(spark):
        return write_and_reload(forecasts_df, f"{job_dir}/forecasts", YEAR).drop(YEAR)


def scenario_sweep(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    learner: Learner = TEST_SETTINGS,
) -> DataFrame:
    """Run the test job once per feature set and compare the metrics."""
    panel = get_or_build_prepared_panel(spark, data_dir, work_dir)
    specs = [
        RunSpec(model_spec, in_years(TEST_YEARS), {"set_name": name})
        for name, model_spec in _build_scenario_specs(spark, data_dir, learner).items()
    ]
    job_dir = get_resumable_folder(spark, "scenario_sweep", work_dir)
    runs = execute_runs(
        panel.rows, specs, job_dir, panel.version, with_train_error=True
    )
    split_stat_cols = (
        "n_train",
        "n_test",
        "train_variance",
        "test_variance",
        "ir_train",
        "ir_test",
    )
    metrics_df = build_metrics_table(spark, runs, set_name="string")
    return metrics_df.select(
        "set_name",
        "n_columns",
        *split_stat_cols,
        "train_mse",
        *REGRESSION_METRIC_NAMES,
        "ir_valid",
    )


def feature_importance_report(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    learner: Learner = TEST_SETTINGS,
) -> DataFrame:
    """Report split-count feature importance for each scenario's model and write one CSV file per scenario."""
    panel_df = get_or_build_prepared_panel(spark, data_dir, work_dir).rows
    specs = [
        RunSpec(model_spec, labels={"set_name": name})
        for name, model_spec in _build_scenario_specs(spark, data_dir, learner).items()
    ]
    job_dir = new_job_folder(spark, "feature_importance_report", work_dir)
    report_rows = []
    for run in filter(None, execute_runs(panel_df, specs, job_dir)):
        ranking = run.model().importance()
        total_splits = sum(n_splits for _, _, n_splits in ranking)
        report_rows += [
            (run.figures["set_name"], *row, total_splits, rank)
            for rank, row in enumerate(ranking, start=1)
        ]
    feature_ddl = "set_name string, feature_index int, features string"
    return create_small_table(
        spark,
        report_rows,
        f"{feature_ddl}, importance long, total_splits long, place int",
    )


def permutation_importance(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    learner: Learner = TEST_SETTINGS,
    n_repeats: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Compute permutation importance by shuffling each feature's values across the test rows."""
    panel_df = get_or_build_prepared_panel(spark, data_dir, work_dir).rows
    features = read_all_features(spark, data_dir)
    model = fit_model(panel_df, ModelSpec(features, in_years(TRAIN_YEARS), learner))
    if model is None:
        return create_small_table(spark, [], IMPORTANCE_SCHEMA)
    return compute_permutation_importance(
        panel_df.filter(labelled_in_years(TEST_YEARS)), model, features, n_repeats, seed
    )


def boosting_curve(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    learner: Boosting = TEST_SETTINGS,
) -> DataFrame:
    """Compute training and test MSE after each boosting iteration to show where overfitting starts."""
    panel_df = get_or_build_prepared_panel(spark, data_dir, work_dir).rows
    split_dfs = [
        panel_df.filter(labelled_in_years(years)) for years in (TRAIN_YEARS, TEST_YEARS)
    ]
    model = fit_model(
        split_dfs[0], ModelSpec(read_all_features(spark, data_dir), learner=learner)
    )
    staged_errors = (model.staged_errors(df) if model else [] for df in split_dfs)
    # A model with nothing to learn has no trees, so pad the curve by repeating its baseline error.
    train_mse, test_mse = (
        errors + errors[-1:] * (learner.n_trees + 1 - len(errors))
        for errors in staged_errors
    )
    stages = range(1, len(test_mse))
    best_stage = min(stages, key=test_mse.__getitem__, default=None)
    curve_rows = [
        (n, train_mse[0], test_mse[0], train_mse[n], test_mse[n], n == best_stage)
        for n in stages
    ]
    mse_ddl = (
        "base_train_mse double, base_test_mse double, train_mse double, test_mse double"
    )
    return create_small_table(
        spark, curve_rows, f"n_trees int, {mse_ddl}, is_best boolean"
    )


def outlier_mask(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Flag the most anomalous 10% of training rows as outliers."""
    train_df = get_or_build_prepared_panel(spark, data_dir, work_dir).rows.filter(
        labelled_in_years(TRAIN_YEARS)
    )
    return mark_outliers(
        train_df, read_all_features(spark, data_dir), ROW_KEY, seed=seed
    )


def outlier_filtered_model(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    learner: Learner = TEST_SETTINGS,
) -> DataFrame:
    """Evaluate the return model with and without the most anomalous 10% of its training rows."""
    panel_df = get_or_build_prepared_panel(spark, data_dir, work_dir).rows
    model_spec = ModelSpec(
        read_all_features(spark, data_dir), in_years(TRAIN_YEARS), learner
    )
    specs = [
        RunSpec(model_spec, in_years(TEST_YEARS), {"fit_name": "all"}),
        RunSpec(
            model_spec,
            in_years(TEST_YEARS),
            {"fit_name": "inliers"},
            remove_outliers=True,
        ),
    ]
    runs = execute_runs(
        panel_df, specs, new_job_folder(spark, "outlier_filtered_model", work_dir)
    )
    metrics_df = build_metrics_table(spark, runs, fit_name="string")
    test_stat_cols = ("n_test", "test_variance", "ir_test")
    return metrics_df.select(
        "fit_name",
        "n_offered",
        *test_stat_cols,
        "n_train",
        *REGRESSION_METRIC_NAMES,
        "ir_train",
        "ir_valid",
    )


def _build_scenario_specs(
    spark: SparkSession, data_dir: str, learner: Learner
) -> dict[str, ModelSpec]:
    return {
        name: ModelSpec(features, in_years(TRAIN_YEARS), learner)
        for name, features in read_feature_sets(spark, data_dir).items()
    }
