"""Tests for sketch error bounds, optimality of linear model weights and outlier detection."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import settings
from pytest import approx

from panelcast.models import linear
from panelcast.models.isolation import mark_outliers
from panelcast.operators import metrics
from panelcast.plans import assessment, flattening, screens, training
from panelcast.schema import FAMILY_SCORES, VALUE_COLUMNS
from tests.support import assert_tables_equal, to_pandas, run_reference_sql


@pytest.fixture(params=["small_data", "odd_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def exact_auc(probabilities, went_up):
    n_up, n_down = went_up.sum(), (~went_up).sum()
    u_statistic = probabilities.rank()[went_up].sum() - n_up * (n_up + 1) / 2
    return u_statistic / (n_up * n_down) if n_up and n_down else np.nan


def load_standardised_data(data_dir):
    pdf = to_pandas(run_reference_sql("flatten_panel | training_rows", data_dir))[
        list(VALUE_COLUMNS)
    ].fillna(0)
    scaled = ((pdf - pdf.mean()) / pdf.std(ddof=0)).loc[:, pdf.nunique() > 1]
    scaled = scaled.reindex(columns=pdf.columns, fill_value=0.0)
    return scaled.drop(columns="t1_return"), scaled.t1_return


@pytest.mark.parametrize("tables", ["medium_data", "odd_data"])
def test_approx_quantiles_are_within_rank_error(spark, request, tables):
    data_path = request.getfixturevalue(tables)
    result = to_pandas(
        flattening.approx_feature_quantiles(spark, data_path)
    ).sort_values("pct")
    raw = pd.read_parquet(f"{data_path}/panel_raw.parquet")
    assert set(result.column_name) == {
        name for name in VALUE_COLUMNS if np.isfinite(raw[name]).any()
    }
    for name, group in result.groupby("column_name"):
        values = np.sort(raw[name][np.isfinite(raw[name])])
        quantiles = group.cut_value.to_numpy()
        target_ranks = len(values) * np.arange(101) / 100
        nearest_ranks = target_ranks.clip(
            values.searchsorted(quantiles) + 1, values.searchsorted(quantiles, "right")
        )
        assert set(group.n_values) == {len(values)} and np.isin(quantiles, values).all()
        assert (quantiles[0], quantiles[-1]) == (values[0], values[-1]) and (
            np.diff(quantiles) >= 0
        ).all()
        assert np.abs(nearest_ranks - target_ranks).max() <= 0.001 * len(values) + 1


def test_approx_monthly_coverage_is_within_tolerance(spark, data_dir):
    result = to_pandas(flattening.approx_monthly_coverage(spark, data_dir)).set_index(
        ["family", "month_start"]
    )
    pdf = to_pandas(run_reference_sql("panel_raw | valid_rows", data_dir))
    pdf["month"] = pd.to_datetime(pdf.trade_date).dt.to_period("M")
    n_checked = 0
    for family, score_cols in FAMILY_SCORES.items():
        covered = pdf.dropna(subset=score_cols, how="all")
        for month, group in covered.groupby("month"):
            actual = result.loc[(family, month.start_time.date())]
            trailing_year = covered[covered.month.between(month - 11, month)]
            entity_days = group[["entity_id", "trade_date"]].drop_duplicates()
            exact_counts = [
                group.entity_id.nunique(),
                len(entity_days),
                trailing_year.entity_id.nunique(),
            ]
            assert (actual.n_rows, actual.tolist()[1:]) == (
                len(group),
                approx(exact_counts, rel=0.05),
            )
            n_checked += 1
    assert n_checked == len(result)


def test_approx_yearly_auc_is_within_tolerance(spark, data_dir):
    result = to_pandas(assessment.approx_auc(spark, data_dir)).set_index(
        ["model_name", "year"]
    )
    groups = to_pandas(run_reference_sql("direction_calls", data_dir)).groupby(
        ["model_name", "year"]
    )
    assert len(result) == len(groups)
    for key, group in groups:
        actual = result.loc[key]
        went_up = group.went_up == 1
        assert (actual.n_up, actual.n_down) == (went_up.sum(), (~went_up).sum())
        assert actual.approx_auc == approx(
            exact_auc(group.prob_up, went_up), abs=0.0025, nan_ok=True
        )


def test_approx_auc_handles_clustered_probabilities_and_class_imbalance(spark):
    rng = np.random.default_rng(0)
    went_up = rng.random(100_000) < 0.003
    probabilities = 0.5 + 1e-13 * np.maximum(rng.normal(went_up, 1), 0)
    pdf = pd.DataFrame(
        {"group": 1, "prob_up": probabilities, "t1_return": went_up - 0.5}
    )
    (actual,) = metrics.approximate_auc(
        spark.createDataFrame(pdf).repartition(9), ["group"]
    ).collect()
    assert actual.approx_auc == approx(exact_auc(pdf.prob_up, went_up), abs=0.0025)


def test_ridge_gradient_is_zero_at_fitted_weights(spark, data_dir):
    features, target = load_standardised_data(data_dir)
    for penalty, group in to_pandas(screens.ridge_weights(spark, data_dir)).groupby(
        "penalty"
    ):
        weights = group.set_index("feature").weight
        errors = features @ weights - target
        assert (
            features.T @ errors / len(errors) + penalty * weights
        ).abs().max() < 1e-10
        assert group.train_mse.iloc[0] == approx((errors**2).mean())


def test_elastic_net_weights_are_optimal(spark, data_dir):
    features, target = load_standardised_data(data_dir)
    fits = to_pandas(screens.elastic_net_selection(spark, data_dir)).groupby(
        ["l1_share", "penalty"]
    )
    assert len(fits) == 6
    for (l1_ratio, penalty), group in fits:
        weights = group.set_index("feature").weight
        l1 = penalty * l1_ratio
        l2 = penalty * (1 - l1_ratio)
        errors = features @ weights - target
        gradient = features.T @ errors / len(errors) + l2 * weights
        assert (
            (gradient + l1 * np.sign(weights)).abs() <= l1 * (weights == 0) + 1e-9
        ).all()
        assert group.selected.tolist() == (weights != 0).tolist()
        objective = (
            (errors**2).mean() / 2
            + l1 * weights.abs().sum()
            + l2 / 2 * (weights**2).sum()
        )
        assert group.objective.iloc[0] == approx(objective)


def test_elastic_net_raises_when_not_converged(monkeypatch):
    monkeypatch.setattr(linear, "MAX_SWEEPS", 2)
    with pytest.raises(ArithmeticError):
        linear.LeastSquares(
            np.array([[1, 0.99, 0.5], [0.99, 1, 0.45], [0.5, 0.45, 1]])
        ).elastic_net(0.001, 0.5)


def test_isolated_row_is_outlier_regardless_of_partitioning(spark):
    values = np.random.default_rng(0).normal(size=(1000, 4))
    values[0], values[1], values[2] = 50, 0, np.nan
    df = spark.createDataFrame(
        pd.DataFrame(values, columns=list("abcd")).reset_index(names="row_id")
    )
    marked_df = mark_outliers(df, list("abcd"), ["row_id"])
    assert_tables_equal(
        mark_outliers(df.repartition(3), list("abcd"), ["row_id"]), marked_df
    )
    scores = to_pandas(marked_df).set_index("row_id")
    assert scores.anomaly_score.idxmax() == 0 and scores.is_inlier.sum() == 900
    assert scores.anomaly_score[1] == scores.anomaly_score[2]


def test_identical_rows_are_all_inliers(spark):
    df = spark.range(50).selectExpr("id AS row_id", "1D AS a")
    assert to_pandas(mark_outliers(df, ["a"], ["row_id"])).is_inlier.all()


def test_panel_outliers_are_further_from_mean_than_inliers(spark, small_data):
    mask = to_pandas(training.outlier_mask(spark, small_data)).set_index("row_id")
    long_pdf = to_pandas(run_reference_sql("feature_cells | training_rows", small_data))
    values = long_pdf.pivot(index="row_id", columns="feature", values="x").fillna(0)
    distance = ((values - values.mean()) / values.std()).abs().mean(axis=1)
    assert (
        mask.is_inlier.mean() == approx(0.9, abs=0.001)
        and mask.anomaly_score.between(0, 1).all()
    )
    assert (
        mask.anomaly_score[~mask.is_inlier].min()
        > mask.anomaly_score[mask.is_inlier].max()
    )
    assert distance[~mask.is_inlier].mean() > distance[mask.is_inlier].mean()
