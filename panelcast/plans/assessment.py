"""Jobs that evaluate a feed of external forecasts against realised returns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import metrics
from panelcast.operators.cleaning import with_year
from panelcast.operators.flatten import deduplicate_by_key
from panelcast.operators.matching import FORECAST_ID, MODEL_NAME, join_outcomes
from panelcast.operators.metrics import PROB_UP
from panelcast.operators.ranking import PORTFOLIO, compute_portfolio_returns
from panelcast.operators.segments import GroupSegmenter
from panelcast.operators.strategy import (
    with_annualised_metrics,
    compare_information_ratios,
    log_return_moments,
)
from panelcast.schema import DATE, ENTITY, PREDICTION, SIGNAL, TARGET, YEAR
from panelcast.sources.folders import materialize
from panelcast.sources.tables import read_table


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model's return forecasts by R squared, absolute and squared error, and correlation."""
    return (
        _read_forecasts_with_outcomes(spark, data_dir, PREDICTION, how="left")
        .groupBy(MODEL_NAME)
        .agg(F.count("*").alias("n_forecasts"), *metrics.regression_metric_exprs())
        .drop("outcome_variance")
    )


def direction_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model's predicted probability of a gain by accuracy, precision and exact ROC AUC."""
    segments = GroupSegmenter.plan(
        read_table(spark, data_dir, "forecasts"), [MODEL_NAME], [PROB_UP]
    )
    metrics_df = metrics.compute_classification_metrics(
        _read_scorable_forecasts(spark, data_dir, PROB_UP), segments
    )
    return metrics_df.select(
        MODEL_NAME, "n_scored", "n_up", "accuracy", "precision_score", "auc"
    )


def direction_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of direction predictions per model and year."""
    return metrics.confusion_matrix(
        with_year(_read_scorable_forecasts(spark, data_dir, PROB_UP)),
        [MODEL_NAME, YEAR],
    )


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's yearly area under the ROC curve without ranking its forecasts."""
    return metrics.approximate_auc(
        with_year(_read_scorable_forecasts(spark, data_dir, PROB_UP)),
        [MODEL_NAME, YEAR],
    )


def forecast_information_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the signal's realised and predicted information ratios with that of trading on each model."""
    scorable_df = materialize(_read_scorable_forecasts(spark, data_dir, PREDICTION))
    signal_target_pairs = {
        "ir_test": (SIGNAL, TARGET),
        "ir_valid": (SIGNAL, PREDICTION),
        "ir_traded": (PREDICTION, TARGET),
    }
    return (
        scorable_df.groupBy(MODEL_NAME)
        .agg(F.count("*").alias("n_scored"))
        .join(
            compare_information_ratios(scorable_df, MODEL_NAME, signal_target_pairs),
            MODEL_NAME,
            "left",
        )
        .withColumn("overestimate", F.col("ir_valid") - F.col("ir_test"))
    )


def forecast_rank_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each date's entities into quintiles by each model's earliest forecast and report yearly returns."""
    scorable_df = _read_scorable_forecasts(spark, data_dir, PREDICTION, "issued_at")
    earliest_df = deduplicate_by_key(
        scorable_df, [MODEL_NAME, DATE, ENTITY], ["issued_at", FORECAST_ID]
    )
    segments = GroupSegmenter.plan(
        read_table(spark, data_dir, "forecasts"), [MODEL_NAME, DATE], [PREDICTION]
    )
    yearly_groups = with_year(
        compute_portfolio_returns(earliest_df, segments, 5)
    ).groupBy(MODEL_NAME, YEAR, PORTFOLIO)
    summary_df = with_annualised_metrics(
        yearly_groups.agg(
            F.sum("n_positions").alias("n_positions"),
            log_return_moments().alias("moments"),
        )
    )
    metric_cols = ("n_dates", "n_positions", "annual_return", "information_ratio")
    return summary_df.select(
        MODEL_NAME, YEAR, F.col(PORTFOLIO).alias("quintile"), *metric_cols
    )


def _read_forecasts_with_outcomes(
    spark: SparkSession, data_dir: str, *values: str, how: str = "inner"
) -> DataFrame:
    returns_df = read_table(spark, data_dir, "daily_returns")
    return join_outcomes(
        read_table(spark, data_dir, "forecasts"), returns_df, *values, how=how
    )


def _read_scorable_forecasts(
    spark: SparkSession, data_dir: str, value: str, *others: str
) -> DataFrame:
    return _read_forecasts_with_outcomes(spark, data_dir, value, *others).filter(
        f"{value} IS NOT NULL AND {TARGET} IS NOT NULL"
    )
