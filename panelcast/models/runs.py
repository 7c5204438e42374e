"""Model runs: fit, predict, evaluate and persist, with one folder per run.

A run folder contains the model, its predictions, a feature importance report and the run's metrics.
The metrics file is written last and marks the run as complete. Completed runs are looked up by a key derived
from their spec, so restarting a job only recomputes incomplete runs. Existing output is never overwritten.
"""

import csv
import io
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial, reduce
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from panelcast.functions.cleaning import quoted
from panelcast.functions.threads import run_in_threads
from panelcast.models.fitting import (
    count_matching_rows,
    fit_boosted_models,
    fit_model,
    run_fits_concurrently,
)
from panelcast.models.isolation import mark_outliers
from panelcast.models.model import MODEL_FILE, Model
from panelcast.models.shared_passes import can_share_passes, fit_with_shared_passes
from panelcast.models.specs import ModelSpec
from panelcast.operators.metrics import (
    CONFUSION_CELLS,
    REGRESSION_METRIC_NAMES,
    compute_classification_metrics,
    regression_metric_exprs,
)
from panelcast.operators.segments import GroupSegmenter
from panelcast.operators.strategy import score_signal
from panelcast.schema import DATE, ENTITY, PREDICTION, ROW_ID, ROW_KEY, SIGNAL, TARGET
from panelcast.session import wide_rows
from panelcast.sources import folders

IMPORTANCE_FILE = "feature_importance.csv"
METRICS_FILE = "figures.json"
PREDICTIONS_DIR = "predictions"
OUTLIER_MASK_DIR = "outlier_mask"
# The label the model was trained to predict, stored in each prediction row alongside the scoring columns.
OUTCOME = "outcome"
PREDICTION_TYPES = {
    ROW_ID: "bigint",
    DATE: "date",
    ENTITY: "string",
    **dict.fromkeys((SIGNAL, TARGET, OUTCOME, PREDICTION), "double"),
}

DIRECTION_METRICS = ("accuracy", "precision_score", "auc")
METRIC_TYPES = {
    **dict.fromkeys(("n_offered", "n_train", "n_test", *CONFUSION_CELLS), "bigint"),
    **dict.fromkeys(("n_columns", "n_trees"), "int"),
    **dict.fromkeys(
        ("train_mean", "train_variance", "train_mse", "test_variance"), "double"
    ),
    **dict.fromkeys(
        (
            *REGRESSION_METRIC_NAMES,
            *DIRECTION_METRICS,
            "ir_train",
            "ir_test",
            "ir_valid",
        ),
        "double",
    ),
}


class IncompleteRunError(FileNotFoundError):
    """Raised when a run folder is missing a required file."""


@dataclass(frozen=True, eq=False)
class RunSpec:
    """A model spec, an optional test row filter, and ``labels`` that identify the run in reports.

    If ``labelled`` is false, test targets are ignored and no test error metrics are computed. If
    ``remove_outliers`` is true, the most anomalous 10% of training rows are excluded from the fit. The
    ``carry`` columns are stored with the predictions, in addition to the standard scoring columns.
    """

    model: ModelSpec
    test: Column | None = None
    labels: Mapping[str, str | int | float] = field(default_factory=dict)
    labelled: bool = True
    remove_outliers: bool = False
    carry: Sequence[str] = ()

    @cached_property
    def tests(self) -> Column:
        """The predicate that selects the rows to predict."""
        if self.test is None:
            return F.lit(False)
        return (
            self.test & F.col(self.model.target).isNotNull()
            if self.labelled
            else self.test
        )

    def key(self, panel_version: str) -> str:
        """Return a cache key, used as the folder name, that covers every input affecting the run."""
        data_config = [
            panel_version,
            str(self.tests),
            self.labelled,
            self.remove_outliers,
            list(self.carry),
        ]
        slug = re.sub(
            r"[^A-Za-z0-9]+", "_", " ".join(map(str, self.labels.values())) or "model"
        )
        digest = folders.short_digest(
            [dict(self.labels), data_config, self.model.describe()]
        )
        return f"{slug[:60]}-{digest}"


@dataclass(frozen=True, eq=False)
class Run:
    """A completed run's folder and metrics."""

    spark: SparkSession
    folder: str
    figures: Mapping[str, Any]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a run from ``folder``, raising ``IncompleteRunError`` if a required file is missing."""
        for filename in (METRICS_FILE, MODEL_FILE, IMPORTANCE_FILE):
            if not folders.exists(spark, f"{folder}/{filename}"):
                raise IncompleteRunError(f"{folder} lacks {filename}")
        return cls(spark, folder, folders.read_json(spark, f"{folder}/{METRICS_FILE}"))

    def model(self) -> Model:
        """Load the saved model, including its column layout, categories and null handling."""
        return Model.load(self.spark, self.folder)


def save_run(
    spark: SparkSession, folder: str, model: Model, figures: Mapping[str, Any]
) -> Run:
    """Write the model, its importance report and finally its metrics, which mark the run as complete."""
    csv_buffer = io.StringIO()
    csv_rows = [("", "features", "importance"), *model.importance()]
    csv.writer(csv_buffer, lineterminator="\n").writerows(csv_rows)
    figures = {
        "n_train": model.n_train,
        "n_columns": len(model.layout.names),
        "n_trees": model.n_trees,
        "train_mean": model.target_mean,
        "train_variance": model.target_variance,
        **figures,
    }
    model.save(spark, folder)
    folders.write_text(spark, f"{folder}/{IMPORTANCE_FILE}", csv_buffer.getvalue())
    folders.write_json(spark, f"{folder}/{METRICS_FILE}", figures)
    return Run(spark, folder, figures)


def execute_runs(
    panel: DataFrame,
    specs: Sequence[RunSpec],
    folder: str,
    panel_version: str = "",
    with_train_error: bool = False,
    share_bins: bool = False,
) -> list[Run | None]:
    """Execute one run per spec, reusing completed runs in ``folder``.

    The result is None for a spec whose training set or requested test set is empty. ``panel_version``
    identifies the panel's content, so runs on an older panel aren't reused. All boosted models are trained in
    the same passes over the data. Use ``share_bins`` for dozens of runs on overlapping rows: they then also
    share one binned copy of those rows, if their learner supports it.
    """
    spark = panel.sparkSession
    keys = [spec.key(panel_version) for spec in specs]
    runs = _load_completed_runs(spark, folder, keys)
    pending = {key: spec for key, spec in zip(keys, specs) if key not in runs}
    row_counts = count_matching_rows(
        panel,
        [
            predicate
            for spec in pending.values()
            for predicate in (spec.model.trains, spec.tests)
        ],
    )
    run_metrics = {
        key: {**spec.labels, "run": key, "n_offered": n_candidates, "n_test": n_test}
        for (key, spec), n_candidates, n_test in zip(
            pending.items(), row_counts[::2], row_counts[1::2]
        )
        if n_candidates and (n_test or spec.test is None)
    }
    attempt_dir = f"{folder}/{folders.generate_unique_name()}"
    max_train_rows = max(row_counts[::2], default=0)
    with wide_rows(spark), folders.releasing_scratch(spark) as scratch_dir:
        filter_tasks = {
            key: partial(
                _materialize_inliers,
                panel,
                pending[key].model,
                f"{attempt_dir}/run={key}",
                f"{scratch_dir}/inliers_{key}",
            )
            for key in run_metrics
            if pending[key].remove_outliers
        }
        inlier_dfs = dict(
            zip(filter_tasks, run_in_threads(spark, list(filter_tasks.values())))
        )
        input_dfs = [inlier_dfs.get(key, panel) for key in run_metrics]
        model_specs = [pending[key].model for key in run_metrics]
        if share_bins and can_share_passes(model_specs) and not inlier_dfs:
            models = dict(enumerate(fit_with_shared_passes(panel, model_specs)))
        else:
            models = fit_boosted_models(input_dfs, model_specs)
        execute = partial(_execute_run, panel, with_train_error=with_train_error)
        run_tasks = [
            partial(
                execute,
                input_df,
                pending[key],
                f"{attempt_dir}/run={key}",
                run_metrics[key],
                models.get(index),
            )
            for index, (key, input_df) in enumerate(zip(run_metrics, input_dfs))
        ]
        runs |= zip(
            run_metrics,
            run_fits_concurrently(
                spark, run_tasks, max_train_rows if len(models) < len(run_tasks) else 0
            ),
        )
    return [runs.get(key) for key in keys]


def build_metrics_table(
    spark: SparkSession, runs: Sequence[Run | None], **label_types: str
) -> DataFrame:
    """Return one row per run with its stored metrics and the labels in ``label_types`` (name to SQL type)."""
    reader = spark.read.schema(
        _to_ddl_schema({"run": "string", **label_types, **METRIC_TYPES})
    )
    return reader.json([f"{run.folder}/{METRICS_FILE}" for run in runs if run])


def build_predictions_table(
    spark: SparkSession,
    runs: Sequence[Run | None],
    carried: Sequence[StructField] = (),
    **label_types: str,
) -> DataFrame:
    """Read the runs' stored predictions and ``carried`` columns, joined to each run's metrics and labels."""
    base_schema = StructType.fromDDL(_to_ddl_schema(PREDICTION_TYPES))
    reader = spark.read.schema(
        StructType(
            [
                *base_schema,
                *(extra for extra in carried if extra.name not in base_schema.names),
            ]
        )
    )
    predictions_df = reader.parquet(
        *(f"{run.folder}/{PREDICTIONS_DIR}" for run in runs if run)
    )
    run_key = F.regexp_extract(
        "_metadata.file_path", f"/run=([^/]+)/{PREDICTIONS_DIR}/", 1
    )
    # Safe to broadcast: the metrics table has only one row per run.
    metrics_df = F.broadcast(build_metrics_table(spark, runs, **label_types))
    return predictions_df.withColumn("run", run_key).join(metrics_df, "run")


def _to_ddl_schema(column_types: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {sql_type}" for name, sql_type in column_types.items())


def _load_completed_runs(
    spark: SparkSession, folder: str, keys: Sequence[str]
) -> dict[str, Run]:
    runs = {}
    for attempt in folders.list_names(spark, folder):
        for name in folders.list_names(spark, f"{folder}/{attempt}"):
            key = name.removeprefix("run=")
            path = f"{folder}/{attempt}/{name}"
            if key in keys and folders.exists(spark, f"{path}/{METRICS_FILE}"):
                runs[key] = Run.load(spark, path)
    return runs


def _materialize_inliers(
    panel: DataFrame, spec: ModelSpec, folder: str, path: str
) -> DataFrame:
    """Write the run's outlier mask under ``folder`` and materialize the inlier training rows at ``path``."""
    with folders.releasing_scratch(panel.sparkSession):
        train_df = panel.filter(spec.trains)
        mask_df = folders.write_and_reload(
            mark_outliers(train_df, spec.features, ROW_KEY),
            f"{folder}/{OUTLIER_MASK_DIR}",
        )
        return folders.write_and_reload(
            train_df.join(mask_df.filter("NOT is_inlier"), ROW_ID, "left_anti"), path
        )


def _execute_run(
    panel: DataFrame,
    offered: DataFrame,
    spec: RunSpec,
    folder: str,
    figures: Mapping[str, Any],
    model: Model | None,
    with_train_error: bool,
) -> Run:
    with folders.releasing_scratch(panel.sparkSession):
        train_df = offered.filter(spec.model.trains)
        model = model or fit_model(train_df, spec.model)

        reports = [_ratio(train_df, TARGET, "ir_train")]
        if with_train_error:
            mse = F.avg((F.col(PREDICTION) - spec.model.label) ** 2)
            reports.append(model.predict(train_df).agg(mse.alias("train_mse")))
        if spec.test is not None:
            predictions_df = model.predict(panel.filter(spec.tests)).withColumn(
                OUTCOME, spec.model.label
            )
            output_cols = map(quoted, dict.fromkeys([*PREDICTION_TYPES, *spec.carry]))
            reports += _build_test_reports(
                folders.write_and_reload(
                    predictions_df.select(*output_cols), f"{folder}/{PREDICTIONS_DIR}"
                ),
                spec,
            )
        return save_run(
            panel.sparkSession,
            folder,
            model,
            {**_collect_report_metrics(reports), **figures},
        )


def _build_test_reports(forecasts: DataFrame, spec: RunSpec) -> list[DataFrame]:
    reports = (
        [] if spec.model.direction else [_ratio(forecasts, PREDICTION, "ir_valid")]
    )
    if not spec.labelled:
        return reports
    if spec.model.direction:
        single_group_df = forecasts.select(
            PREDICTION, OUTCOME, F.lit("test").alias("side")
        )
        metrics_df = compute_classification_metrics(
            single_group_df,
            GroupSegmenter.plan(single_group_df, ["side"], [PREDICTION]),
            OUTCOME,
        )
        metrics_df = metrics_df.select(*DIRECTION_METRICS, *CONFUSION_CELLS)
    else:
        metrics_df = forecasts.agg(*regression_metric_exprs(outcome=OUTCOME))
        metrics_df = metrics_df.selectExpr(
            "outcome_variance AS test_variance", *REGRESSION_METRIC_NAMES
        )
    return [*reports, metrics_df, _ratio(forecasts, TARGET, "ir_test")]


def _ratio(rows: DataFrame, target: str, name: str) -> DataFrame:
    return score_signal(rows, target=target).select(
        F.col("information_ratio").alias(name)
    )


def _collect_report_metrics(reports: Sequence[DataFrame]) -> dict[str, Any]:
    """Collect single-row reports into one metrics dict, unioning them so Spark computes them in parallel."""
    report_rows = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), reports
    ).collect()
    return {
        name: value
        for row in report_rows
        for name, value in row.asDict().items()
        if value is not None
    }
