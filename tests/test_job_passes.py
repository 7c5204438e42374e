"""Tests that a job scans its data once per tree level, however many models it fits."""

from dataclasses import replace

import pytest

from panelcast.configuration import read_configurations
from panelcast.models import shared_passes
from panelcast.models.boosting import Boosting
from panelcast.plans import configured, training
from panelcast.plans.options import RunOptions

TWO_STUMPS = Boosting(n_trees=2, depth=1, min_leaf_rows=1)
CLASSIFIER = replace(TWO_STUMPS, loss="logistic")
LEARNER = {"learner": TWO_STUMPS}
OPTIONS = {"options": RunOptions(learner=TWO_STUMPS)}
SEARCH_OPTIONS = {"n_generations": 1, "n_trials": 2}


@pytest.fixture(autouse=True)
def lean_passes(monkeypatch):
    """Assert that every pass reads deserialised (uncompressed) blocks and aggregates only the bins that exist."""
    original_grow_level = shared_passes._grow_level

    def checked_grow_level(blocks, models):
        assert blocks.getStorageLevel().deserialized
        for model in models.values():
            n_bins = sum(len(model.bins.edges[column]) + 1 for column in model.columns)
            assert model.level.n_sums == len(model.level.nodes) * n_bins
        original_grow_level(blocks, models)

    monkeypatch.setattr(shared_passes, "_grow_level", checked_grow_level)


def test_configurations_with_different_settings_share_passes(spark, tiny_data, passes):
    boosting = {"n_trees": 2, "depth": 1, "min_leaf_rows": 1}
    fast_configs = [
        replace(config, boosting=boosting)
        for config in read_configurations(spark, tiny_data)
    ]
    assert (
        configured.run_configurations(spark, fast_configs, tiny_data)
        .filter("status = 'done'")
        .count()
        == 5
    )
    assert passes == [5, 5]


def test_runs_with_different_rows_and_losses_share_passes(spark, tiny_data, passes):
    daily_options = RunOptions(
        f"{tiny_data}/daily_returns.parquet", features=["t0_return"], learner=TWO_STUMPS
    )
    jobs = {
        "test": daily_options,
        "direction": replace(daily_options, learner=CLASSIFIER, remove_outliers=True),
    }
    training.named_table_runs(spark, tiny_data, jobs=jobs)
    assert passes == [2, 2]
