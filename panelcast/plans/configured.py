"""Configuration-driven entry point for panel preparation and model evaluation."""

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import fields, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.configuration import RunConfiguration, read_configurations
from panelcast.models.boosting import Boosting
from panelcast.models.runs import RunSpec, execute_runs, build_metrics_table
from panelcast.plans.options import DEFAULT_LEARNERS, RunOptions
from panelcast.plans.stored import get_or_build_prepared_panel
from panelcast.sources.folders import get_resumable_folder
from panelcast.sources.tables import read_feature_sets, create_small_table

log = logging.getLogger(__name__)

MODES = ("test", "eval")


def configured_runs(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run every configuration in the ``run_configs`` table."""
    return run_configurations(
        spark, read_configurations(spark, data_dir), data_dir, work_dir
    )


def run_configurations(
    spark: SparkSession,
    configurations: Sequence[RunConfiguration],
    data_dir: str,
    work_dir: str | None = None,
) -> DataFrame:
    """Run configurations on the tables in ``data_dir``, persisting the panel and runs in ``work_dir``.

    Returns one row per configuration and feature set, with a ``status`` of "skipped" (evaluation not
    requested), "invalid" (the reason is logged), "empty" (the train or test set has no rows) or "done".
    All configurations are validated first; the valid runs are then trained in parallel.
    """
    if any(
        configuration.build_prepare or not configuration.table
        for configuration in configurations
    ):
        get_or_build_prepared_panel(
            spark,
            data_dir,
            work_dir,
            any(configuration.build_prepare for configuration in configurations),
        )
    status_rows = []
    panels_by_table = {}
    specs_by_table = defaultdict(list)
    for configuration in configurations:
        config_name, table = configuration.config_name, configuration.table
        if not configuration.build_eval:
            status_rows.append((config_name, "none", "skipped"))
            continue
        for set_name, features in _resolve_feature_sets(
            spark, data_dir, configuration
        ).items():
            try:
                if table not in panels_by_table:
                    panels_by_table[table] = RunOptions(table).panel(
                        spark, data_dir, work_dir
                    )
                specs_by_table[table].append(
                    _build_validated_spec(
                        panels_by_table[table].rows,
                        data_dir,
                        configuration,
                        set_name,
                        features,
                    )
                )
                status_rows.append((config_name, set_name, None))
            except (ValueError, AnalysisException) as error:
                log.warning(
                    "%s, %s: invalid configuration: %s", config_name, set_name, error
                )
                status_rows.append((config_name, set_name, "invalid"))

    runs_dir = get_resumable_folder(spark, "configured_runs", work_dir)
    runs = [
        run
        for table, panel in panels_by_table.items()
        for run in execute_runs(
            panel.rows, specs_by_table[table], runs_dir, panel.version
        )
    ]
    metrics_df = build_metrics_table(
        spark, runs, config_name="string", set_name="string"
    )
    run_status = F.when(F.col("run").isNotNull(), "done").otherwise("empty")
    join_keys = ["config_name", "set_name"]
    return (
        create_small_table(
            spark, status_rows, "config_name string, set_name string, status string"
        )
        .join(metrics_df, join_keys, "left")
        .withColumn("status", F.coalesce("status", run_status))
        .select(
            *join_keys,
            "status",
            "n_train",
            "n_test",
            "ir_train",
            "ir_test",
            "ir_valid",
            "mse",
        )
    )


def _resolve_feature_sets(
    spark: SparkSession, data_dir: str, configuration: RunConfiguration
) -> Mapping[str, Sequence[str]]:
    custom_features = configuration.features
    return (
        {"own": custom_features}
        if custom_features
        else read_feature_sets(spark, data_dir)
    )


def _build_validated_spec(
    panel: DataFrame,
    data_dir: str,
    configuration: RunConfiguration,
    set_name: str,
    features: Sequence[str],
) -> RunSpec:
    mode = configuration.run_mode
    boosting_params = configuration.boosting or {}
    if mode not in MODES:
        raise ValueError(f"unknown run mode {mode!r}")
    if unknown_params := set(boosting_params) - {
        field.name for field in fields(Boosting)
    }:
        raise ValueError(f"unknown boosting settings {sorted(unknown_params)}")
    options = RunOptions(
        target=configuration.target,
        features=features,
        train_rule=configuration.train_rule,
        test_rule=configuration.test_rule,
        carry=configuration.carry,
        remove_outliers=configuration.remove_outliers,
        learner=replace(DEFAULT_LEARNERS[mode], **boosting_params),
    )
    labels = {"config_name": configuration.config_name, "set_name": set_name}
    return options.spec(
        mode,
        panel,
        data_dir,
        labels,
        configuration.train_years,
        configuration.test_years,
    )
