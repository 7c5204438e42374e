"""Jobs that model the direction of the next-day return, alone or together with its magnitude."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.cleaning import to_indicator
from panelcast.functions.statistics import exact_mean
from panelcast.models.fitting import fit_models
from panelcast.models.model import Model, add_predictions
from panelcast.models.runs import (
    DIRECTION_METRICS,
    OUTCOME,
    execute_runs,
    build_predictions_table,
)
from panelcast.models.specs import Learner, ModelSpec
from panelcast.operators.metrics import DECISION_THRESHOLD, CONFUSION_CELLS, PROB_UP
from panelcast.operators.selection import labelled_in_years, select_by_index
from panelcast.plans.defaults import (
    SMALL_CLASSIFIER,
    SMALL_REGRESSOR,
    TEST_YEARS,
    TRAIN_YEARS,
)
from panelcast.plans.options import RunOptions
from panelcast.plans.stored import read_all_features, get_or_build_prepared_panel
from panelcast.schema import PREDICTION, ROW_KEY, TARGET
from panelcast.sources.folders import new_job_folder

RETURN_CLASSES = ("large_loss", "small_loss", "small_gain", "large_gain")


def direction_model_test(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Train a classifier to predict whether the next-day return is positive, and evaluate it on a later year."""
    panel_df = options.panel(spark, data_dir, work_dir).rows
    output_dir = new_job_folder(spark, "direction_model_test", work_dir)
    runs = execute_runs(
        panel_df, [options.spec("direction", panel_df, data_dir)], output_dir
    )
    direction_cols = {
        "went_up": F.col(OUTCOME).cast("int"),
        PROB_UP: F.col(PREDICTION),
        "predicted_up": to_indicator(F.col(PREDICTION) > DECISION_THRESHOLD),
    }
    output_cols = (
        *ROW_KEY,
        "went_up",
        "n_train",
        *direction_cols,
        *DIRECTION_METRICS,
        *CONFUSION_CELLS,
        *options.carry,
    )
    return (
        build_predictions_table(spark, runs, options.carried(panel_df))
        .withColumns(direction_cols)
        .select(*dict.fromkeys(output_cols))
    )


def sign_then_size_model(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    learner: Learner = SMALL_REGRESSOR,
) -> DataFrame:
    """Forecast the next-day return by combining a direction model with a magnitude model."""
    train_df, test_df = _load_train_test_split(spark, data_dir, work_dir)
    features = read_all_features(spark, data_dir)
    specs = [
        ModelSpec(features, learner=learner, target=target_col)
        for target_col in ("went_up", "size")
    ]
    direction_model, size_model = fit_models(train_df, specs)
    prob_up = F.least(F.greatest(PROB_UP, F.lit(0.0)), F.lit(1.0))
    expected_size = F.greatest("expected_size", F.lit(0.0))
    return add_predictions(
        test_df, prob_up=direction_model, expected_size=size_model
    ).select(
        *ROW_KEY,
        TARGET,
        _target_mean(direction_model).alias("base_rate"),
        _target_mean(size_model).alias("base_size"),
        prob_up.alias(PROB_UP),
        expected_size.alias("expected_size"),
        F.when(prob_up > DECISION_THRESHOLD, expected_size)
        .otherwise(-expected_size)
        .alias(PREDICTION),
    )


def return_class_model(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    learner: Learner = SMALL_CLASSIFIER,
) -> DataFrame:
    """Classify the next-day return as a large or small gain or loss.

    Three binary classifiers estimate P(gain), P(large | gain) and P(large | loss).
    Their log losses sum to the four-class log loss.
    """
    train_df, test_df = _load_train_test_split(spark, data_dir, work_dir)
    threshold = F.lit(train_df.agg(exact_mean("size")).first()[0]).cast("double")
    features = read_all_features(spark, data_dir)
    is_gain = F.col("went_up") == 1
    binary_tasks = {
        "gain": (F.lit(True), "went_up"),
        "if_gain": (is_gain, "large"),
        "if_loss": (~is_gain, "large"),
    }
    specs = [
        ModelSpec(features, train_filter, learner, target_col)
        for train_filter, target_col in binary_tasks.values()
    ]
    models = fit_models(
        train_df.withColumn("large", to_indicator(F.col("size") > threshold)), specs
    )

    # If the training set has no gains (or no losses), that size model is missing and its probability defaults to 0.5.
    fitted_models = {
        name: model
        for name, model in zip(binary_tasks, models)
        if model or name == "gain"
    }
    scored_df = add_predictions(
        test_df.withColumns(dict.fromkeys(binary_tasks, F.lit(0.5))), **fitted_models
    )
    p_gain, p_large_if_gain, p_large_if_loss = map(F.col, binary_tasks)
    class_probs = [
        (1 - p_gain) * p_large_if_loss,
        (1 - p_gain) * (1 - p_large_if_loss),
        p_gain * (1 - p_large_if_gain),
        p_gain * p_large_if_gain,
    ]
    target = F.col(TARGET)
    actual_index = (
        to_indicator(target >= -threshold)
        + to_indicator(target > 0)
        + to_indicator(target > threshold)
    )
    predicted_index = (
        F.array_position(F.array(*class_probs), F.greatest(*class_probs)) - 1
    ).cast("int")
    return scored_df.select(
        *ROW_KEY,
        TARGET,
        threshold.alias("cut"),
        select_by_index(actual_index, RETURN_CLASSES, "string").alias("actual_class"),
        *(
            prob.alias(f"prob_{name}")
            for name, prob in zip(RETURN_CLASSES, class_probs)
        ),
        select_by_index(predicted_index, RETURN_CLASSES, "string").alias(
            "predicted_class"
        ),
    )


def _load_train_test_split(
    spark: SparkSession, data_dir: str, work_dir: str | None
) -> tuple[DataFrame, DataFrame]:
    label_cols = {"went_up": to_indicator(F.col(TARGET) > 0), "size": F.abs(TARGET)}
    panel_df = get_or_build_prepared_panel(spark, data_dir, work_dir).rows.withColumns(
        label_cols
    )
    return panel_df.filter(labelled_in_years(TRAIN_YEARS)), panel_df.filter(
        labelled_in_years(TEST_YEARS)
    )


def _target_mean(model: Model | None) -> Column:
    return F.lit(model and model.target_mean).cast("double")
