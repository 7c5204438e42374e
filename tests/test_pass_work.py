"""Tests that training passes read, aggregate and transfer only what a tree level needs, without changing the models."""

import numpy as np
from pyspark.sql import functions as F

from panelcast.models import fitting, levels, shared_passes
from panelcast.models.bins import FeatureBins
from panelcast.models.boosting import Boosting
from panelcast.models.model import add_predictions
from panelcast.models.specs import ModelSpec
from tests.support import to_pandas
from tests.test_boosting import FEATURES, generate_examples, table


def test_low_cardinality_columns_are_bit_packed_with_separate_histograms(spark):
    n_bins = [2, 256, 5, 1, 128, 129, 3, 2, 17]
    rng = np.random.default_rng(0)
    values = rng.integers(0, n_bins, (2000, len(n_bins)))
    labels = rng.normal(size=2000)
    df = spark.createDataFrame(
        zip((1.0 * values).tolist(), labels[:, None].tolist()), ["cells", "labels"]
    )
    bins = FeatureBins(range(len(n_bins)), [np.arange(n - 1) + 0.5 for n in n_bins])
    ((block, (residuals,)),) = bins.blocks(df, 1, len(values)).collect()
    assert len(block) == 5

    level = levels.TreeLevel(bins.fields, [], [(2, 1)], [2, 1], False, 1, 0.0)
    hists = levels.init_histograms(level)
    levels.accumulate_histograms(hists, level, block, residuals, None)
    for actual, mask in zip(
        levels.to_column_histograms(level, hists),
        (values[:, 2] > 1, values[:, 2] <= 1),
        strict=True,
    ):
        expected = [
            (labels + 1j)[mask & (column == i)].sum()
            for column, n in zip(values.T, n_bins)
            for i in range(n)
        ]
        np.testing.assert_allclose(actual, expected, atol=1e-11)


def test_incremental_root_histograms_give_same_model_as_full_recompute(
    spark, monkeypatch
):
    corrected_models = []
    original_grow_level = shared_passes._grow_level

    def spy_grow_level(blocks, models):
        corrected_models.extend(
            model for model in models.values() if model.level.correction
        )
        original_grow_level(blocks, models)

    monkeypatch.setattr(shared_passes, "_grow_level", spy_grow_level)
    monkeypatch.setattr(fitting, "MAX_TASK_ROWS", 1000)
    df = table(spark, generate_examples(2000))
    learner = Boosting(n_trees=12, depth=4, min_leaf_rows=120)
    specs = [
        ModelSpec(FEATURES, learner=learner),
        ModelSpec(FEATURES[::-2], F.col("c") > -0.5, learner),
    ]
    incremental_models = fitting.fit_models(df, specs)
    monkeypatch.setattr(shared_passes, "FRESH_ROOT_TREES", 1)
    for incremental, recomputed in zip(
        incremental_models, fitting.fit_models(df, specs), strict=True
    ):
        predictions = to_pandas(add_predictions(df, one=incremental, other=recomputed))
        np.testing.assert_allclose(
            predictions.one, predictions.other, atol=1e-12, rtol=0
        )
        assert incremental.split_counts() == recomputed.split_counts()
    # The first root has no previous tree, and the second is recomputed after the full-size first boosting step.
    assert len(corrected_models) == len(specs) * (learner.n_trees - 2)


def test_task_grid_parallelizes_across_models_before_partitioning_rows():
    assert shared_passes._plan_task_grid(800_000, 50, 12, shared_passes.TASK_ROWS) == (
        3,
        4,
    )
    assert shared_passes._plan_task_grid(800_000, 1, 12, shared_passes.TASK_ROWS) == (
        12,
        1,
    )
    assert shared_passes._plan_task_grid(
        20 * shared_passes.TASK_ROWS, 50, 12, shared_passes.TASK_ROWS
    ) == (20, 4)


def test_histogram_packing_drops_empty_bins_and_is_lossless():
    rng = np.random.default_rng(0)
    level = levels.TreeLevel([(0, 0, 255), (1, 0, 250)], [], [], [1, 2], False, 1, 0.0)
    dense = rng.normal(size=(2, 505)) + 1j * rng.integers(1, 2**33, (2, 505))
    sparse = (dense.real + 3j) * (rng.random(dense.shape) < 0.1)
    histograms = [
        dense,
        sparse,
        dense.real + 0j,
        1j * sparse.imag,
        np.zeros_like(dense),
    ]
    np.testing.assert_array_equal(
        levels.merge_histograms(level, map(levels.packed, histograms)), sum(histograms)
    )
    assert sum(array.nbytes for array in levels.packed(sparse)) < sparse.nbytes / 10
