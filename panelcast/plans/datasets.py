"""Jobs that select, split and encode training and test datasets."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.configuration import read_configurations
from panelcast.functions.dates import weekday_name
from panelcast.operators.cleaning import nullify_non_finite, with_year
from panelcast.operators.encoding import align_columns, fit_layout, fit_layouts
from panelcast.operators.flatten import flatten
from panelcast.operators.selection import (
    InvalidRuleError,
    held_out,
    in_years,
    labelled_in_years,
    select_by_index,
    build_split_condition,
    explode_by_conditions,
)
from panelcast.plans.defaults import TEST_YEARS, TRAIN_YEARS
from panelcast.plans.stored import (
    get_or_build_flattened_panel,
    get_or_build_prepared_panel,
)
from panelcast.schema import (
    DATE,
    ENTITY,
    FAMILY_SCORES,
    ROW_ID,
    ROW_KEY,
    SCORING_COLUMNS,
    SIGNAL,
    TARGET,
    YEAR,
)
from panelcast.sources.folders import new_job_folder, write_and_reload, write_json
from panelcast.sources.tables import read_feature_sets, read_table

log = logging.getLogger(__name__)


def select_period(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    years: Sequence[str] = TRAIN_YEARS,
) -> DataFrame:
    """Return the scoring columns and global scores for labelled rows in the given years."""
    labelled_df = get_or_build_flattened_panel(spark, data_dir, work_dir).rows.filter(
        labelled_in_years(years)
    )
    return labelled_df.select(
        ROW_ID, YEAR, DATE, ENTITY, SIGNAL, TARGET, *FAMILY_SCORES["global"]
    )


def select_by_rules(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply each configuration's train and test filters, logging and skipping invalid rules."""
    panel_df = get_or_build_prepared_panel(spark, data_dir, work_dir).rows
    config_names, split_names, conditions = [], [], []
    for configuration in read_configurations(spark, data_dir):
        for split_name, (rule, years) in configuration.sides.items():
            try:
                conditions.append(build_split_condition(panel_df, rule, years))
            except InvalidRuleError as error:
                log.warning(
                    "%s: unusable %s rule: %s",
                    configuration.config_name,
                    split_name,
                    error,
                )
                continue
            config_names.append(configuration.config_name)
            split_names.append(split_name)
    return explode_by_conditions(panel_df, conditions, "choice").select(
        select_by_index("choice", config_names, "string").alias("config_name"),
        select_by_index("choice", split_names, "string").alias("side"),
        *ROW_KEY,
        TARGET,
    )


def period_split(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the training, test and unlabelled splits as tables and return summary statistics for each."""
    flattened_df = get_or_build_flattened_panel(spark, data_dir, work_dir).rows
    splits = {
        "train": flattened_df.filter(labelled_in_years(TRAIN_YEARS)),
        "test": flattened_df.filter(labelled_in_years(TEST_YEARS)),
        "unlabeled": with_year(flatten(align_unlabeled_columns(spark, data_dir))),
    }
    output_dir = new_job_folder(spark, "period_split", work_dir)
    summary_dfs = [
        write_and_reload(split_df, f"{output_dir}/{split_name}").agg(
            F.lit(split_name).alias("side"),
            F.count("*").alias("n_rows"),
            F.count_distinct(ENTITY).alias("n_entities"),
            F.count_distinct(DATE).alias("n_dates"),
            F.count(SIGNAL).alias("n_signal"),
            F.min(DATE).alias("first_date"),
            F.max(DATE).alias("last_date"),
            F.avg(TARGET).alias("target_mean"),
            F.stddev_samp(TARGET).alias("target_std"),
        )
        for split_name, split_df in splits.items()
    ]
    return reduce(DataFrame.unionByName, summary_dfs)


def random_holdout(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Assign labelled rows to a random 75/25 train/test split that is deterministic for a given seed."""
    flattened_df = flatten(
        read_table(spark, data_dir, "panel_raw").select(*SCORING_COLUMNS)
    )
    split_name = F.when(held_out(seed), "test").otherwise("train")
    return flattened_df.filter(F.col(TARGET).isNotNull()).withColumn("side", split_name)


def one_hot_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each row's weekday using the categories seen in the training years."""
    df = with_year(read_table(spark, data_dir, "daily_returns")).withColumn(
        "day", weekday_name(DATE)
    )
    layout = fit_layout(df.filter(in_years(TRAIN_YEARS)), ["day"])
    column_names = F.lit(layout.names).cast("array<string>").alias("column_names")
    return df.select(
        ROW_ID,
        "day",
        column_names,
        F.array(*layout.flags()).cast("array<int>").alias("flags"),
    )


def feature_matrix(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build each feature set's train and test matrices with a shared layout, and save the layouts as JSON."""
    panel_df = get_or_build_prepared_panel(spark, data_dir, work_dir).rows
    feature_sets = read_feature_sets(spark, data_dir)
    is_train = labelled_in_years(TRAIN_YEARS)
    layouts = fit_layouts(
        panel_df, [(features, is_train) for features in feature_sets.values()]
    )
    layout_metadata = {
        name: {"names": layout.names, **vars(layout)}
        for name, layout in zip(feature_sets, layouts)
    }
    write_json(
        spark,
        f"{new_job_folder(spark, 'feature_matrix', work_dir)}/layouts.json",
        layout_metadata,
    )

    vectors = F.array(*(layout.vector() for layout in layouts)).cast(
        "array<array<double>>"
    )
    return (
        panel_df.filter(is_train | labelled_in_years(TEST_YEARS))
        .select("*", F.posexplode(vectors).alias("scenario", "feature_values"))
        .select(
            select_by_index("scenario", list(feature_sets), "string").alias("set_name"),
            ROW_ID,
            F.when(is_train, "train").otherwise("test").alias("side"),
            DATE,
            ENTITY,
            TARGET,
            F.size("feature_values").alias("n_columns"),
            "feature_values",
        )
    )


def align_unlabeled_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the unlabelled feed to the raw panel schema, filling missing scores with 0 and the target with null."""
    raw_schema = read_table(spark, data_dir, "panel_raw").schema
    unlabelled_df = read_table(spark, data_dir, "panel_unlabeled")
    return nullify_non_finite(
        align_columns(unlabelled_df, raw_schema, unknown=[TARGET])
    )
