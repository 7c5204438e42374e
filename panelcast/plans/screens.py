"""Jobs that screen features using correlation and regularised linear regression."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.models.linear import LeastSquares
from panelcast.operators import screening
from panelcast.operators.encoding import numeric_features
from panelcast.operators.selection import in_years, labelled_in_years
from panelcast.plans.defaults import TRAIN_YEARS
from panelcast.plans.stored import (
    read_all_features,
    load_flattened_rows,
    get_or_build_prepared_panel,
)
from panelcast.schema import RETURN, SCORES, TARGET
from panelcast.sources.tables import create_small_table

RAW_INPUTS = (RETURN, *SCORES)


def feature_target_screen(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Screen each numeric feature using its correlation with the next-day return and a t-test."""
    panel_df, features = _load_panel_and_features(spark, data_dir, work_dir)
    return screening.target_screen(
        panel_df.filter(labelled_in_years(TRAIN_YEARS)), features
    )


def feature_correlations(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute pairwise correlations over the full prepared panel to identify redundant features."""
    return screening.pair_correlations(
        *_load_panel_and_features(spark, data_dir, work_dir)
    )


def feature_drift(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Measure each feature's yearly drift relative to the training period."""
    panel_df, features = _load_panel_and_features(spark, data_dir, work_dir)
    labelled_df = panel_df.filter(F.col(TARGET).isNotNull())
    return screening.yearly_drift(labelled_df, features, in_years(TRAIN_YEARS))


def generated_feature_screen(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Screen log, root and interaction terms of the raw inputs against the next-day return."""
    return screening.derived_screen(
        _load_training_rows(spark, data_dir, work_dir), RAW_INPUTS
    )


def ridge_weights(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    penalties: Sequence[float] = (0.01, 0.5, 10.0),
) -> DataFrame:
    """Fit ridge regressions on the raw inputs, as a baseline that spreads weight across correlated scores."""
    least_squares = LeastSquares.measure(
        _load_training_rows(spark, data_dir, work_dir), RAW_INPUTS, TARGET
    )
    report_rows = []
    for penalty in penalties if least_squares else ():
        weights = least_squares.ridge(penalty)
        train_mse = least_squares.mse(weights)
        report_rows += [
            (penalty, feature, weight, train_mse)
            for feature, weight in zip(RAW_INPUTS, weights)
        ]
    return create_small_table(
        spark,
        report_rows,
        "penalty double, feature string, weight double, train_mse double",
    )


def elastic_net_selection(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    l1_shares: Sequence[float] = (1.0, 0.5),
    penalties: Sequence[float] = (0.1, 0.03, 0.01),
) -> DataFrame:
    """Select features from the raw inputs using lasso and elastic net at several regularisation strengths."""
    least_squares = LeastSquares.measure(
        _load_training_rows(spark, data_dir, work_dir), RAW_INPUTS, TARGET
    )
    report_rows = []
    for l1_share in l1_shares if least_squares else ():
        for penalty in penalties:
            weights, objective = least_squares.elastic_net(penalty, l1_share)
            report_rows += [
                (l1_share, penalty, feature, objective, weight, weight != 0)
                for feature, weight in zip(RAW_INPUTS, weights.tolist())
            ]
    base_schema = "l1_share double, penalty double, feature string, objective double"
    return create_small_table(
        spark, report_rows, f"{base_schema}, weight double, selected boolean"
    )


def _load_panel_and_features(
    spark: SparkSession, data_dir: str, work_dir: str | None
) -> tuple[DataFrame, tuple[str, ...]]:
    panel_df = get_or_build_prepared_panel(spark, data_dir, work_dir).rows
    return panel_df, numeric_features(panel_df, read_all_features(spark, data_dir))


def _load_training_rows(
    spark: SparkSession, data_dir: str, work_dir: str | None
) -> DataFrame:
    return load_flattened_rows(spark, data_dir, work_dir).filter(
        labelled_in_years(TRAIN_YEARS)
    )
