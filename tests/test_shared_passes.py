"""Tests that models trained in shared passes match MLlib and need no more passes than the largest model."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.models import bins, fitting, shared_passes
from panelcast.models.boosting import Boosting
from panelcast.models.fitting import fit_model, fit_models
from panelcast.models.model import Model, add_predictions
from panelcast.models.specs import ModelSpec
from tests.support import to_pandas
from tests.test_boosting import FEATURES, generate_examples, table

SMALL_BOOSTING = Boosting(n_trees=7, depth=3, l2=0.5)


@pytest.mark.parametrize("task_rows", [10_000, 1000])
def test_mixed_models_on_continuous_features_match_mllib(
    spark, monkeypatch, passes, tmp_path, task_rows
):
    monkeypatch.setattr(shared_passes, "BLOCK_ROWS", 700)
    monkeypatch.setattr(fitting, "MAX_TASK_ROWS", task_rows)
    train_df = table(spark, generate_examples(3000))
    test_df = table(spark, generate_examples(500, seed=1))
    specs = [
        ModelSpec(FEATURES, learner=SMALL_BOOSTING),
        ModelSpec(
            FEATURES[::-1],
            F.col("c") > 0,
            replace(SMALL_BOOSTING, n_trees=3, depth=4, n_bins=16),
        ),
        ModelSpec(
            FEATURES[3::-1],
            learner=replace(SMALL_BOOSTING, loss="logistic"),
            direction=True,
        ),
    ]
    shared_models = fit_models(train_df, specs)
    assert len(passes) == SMALL_BOOSTING.n_trees * SMALL_BOOSTING.depth
    shared_models[2].save(spark, str(tmp_path))
    shared_models[2] = Model.load(spark, str(tmp_path))

    monkeypatch.setattr(fitting, "MAX_SHARED_COLUMNS", 0)
    for shared_model, mllib_model in zip(
        shared_models, fit_models(train_df, specs), strict=True
    ):
        predictions = to_pandas(
            add_predictions(test_df, own=shared_model, mllib=mllib_model)
        )
        np.testing.assert_allclose(predictions.own, predictions.mllib, atol=1e-9)
        assert shared_model.split_counts() == mllib_model.split_counts()
    assert len(passes) == SMALL_BOOSTING.n_trees * SMALL_BOOSTING.depth


def test_model_is_independent_of_where_histograms_are_merged(spark, monkeypatch):
    df = table(spark, generate_examples(2000))
    spec = ModelSpec(FEATURES, learner=SMALL_BOOSTING)
    baseline = fit_model(df, spec)
    monkeypatch.setattr(fitting, "MAX_TASK_ROWS", 700)
    monkeypatch.setattr(shared_passes, "COLLECTED_SUMS", 0)
    predictions = to_pandas(
        add_predictions(df, one=baseline, other=fit_model(df, spec))
    )
    np.testing.assert_allclose(predictions.one, predictions.other, atol=1e-9)


def test_bin_edges_approximate_quantiles_on_large_input(spark):
    df = spark.range(300_000).select(
        F.array(F.pmod(F.col("id") * 7919, F.lit(300_000.0))).alias("cells")
    )
    (edges,) = bins.FeatureBins.at_midpoints(df, 300_000, 100).edges
    np.testing.assert_allclose(edges, 3000 * np.arange(1, 100), atol=60)
