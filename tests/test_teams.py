"""Long fits run in one barrier stage instead of one job per tree level, and produce the same models."""

from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.models import fitting, shared_passes, teams
from panelcast.models.boosting import Boosting
from panelcast.models.model import add_predictions
from panelcast.models.specs import ModelSpec
from tests.support import to_pandas
from tests.test_boosting import FEATURES, generate_examples, table

LONG_BOOSTING = Boosting(n_trees=22, depth=3, l2=0.5)


def assert_same_models(df, actual_models, expected_models):
    for actual, expected in zip(actual_models, expected_models, strict=True):
        predictions = to_pandas(add_predictions(df, one=actual, other=expected))
        np.testing.assert_allclose(
            predictions.one, predictions.other, atol=1e-12, rtol=0
        )
        assert actual.split_counts() == expected.split_counts()


def test_barrier_fit_avoids_per_level_jobs_and_produces_same_models(
    spark, monkeypatch, passes
):
    monkeypatch.setattr(shared_passes, "MIN_TASK_ROWS", 600)
    monkeypatch.setattr(shared_passes, "BLOCK_ROWS", 333)
    df = table(spark, generate_examples(2000))
    specs = [
        ModelSpec(FEATURES, learner=LONG_BOOSTING),
        ModelSpec(FEATURES[::-2], F.col("c") > 0, replace(LONG_BOOSTING, n_trees=3)),
        ModelSpec(
            FEATURES[3::-1],
            learner=replace(LONG_BOOSTING, loss="logistic"),
            direction=True,
        ),
    ]
    barrier_models = fitting.fit_models(df, specs)
    assert not passes
    monkeypatch.setattr(shared_passes, "barrier_slots", lambda _: 0)
    assert_same_models(df, barrier_models, fitting.fit_models(df, specs))
    assert len(passes) == LONG_BOOSTING.n_trees * LONG_BOOSTING.depth


def test_team_grid_distributes_rows_and_bounds_shard_size():
    def plan_grid(n_models, n_rows):
        model = SimpleNamespace(n_levels=99, n_rows=n_rows, n_bytes=90 * n_rows)
        return shared_passes._plan_team_grid([model] * n_models, 12)

    assert [
        plan_grid(1, 10**7),
        plan_grid(4, 10**6),
        plan_grid(50, 10**5),
        plan_grid(50, 10**7),
    ] == [(1, 12), (4, 3), (6, 2), (3, 4)]
    assert plan_grid(1, 10**8) is None


def test_team_retries_after_worker_failure(spark, tmp_path):
    def flaky_task(worker, item):
        first_gathered = worker.swap(item + worker.rank)
        if worker.rank and not (tmp_path / "failed").exists():
            (tmp_path / "failed").touch()
            raise OSError("a failure that is made up for the test")
        return first_gathered, worker.swap(-worker.rank)

    assert teams.run_in_teams(spark, flaky_task, [[10]], 2, str(tmp_path)) == [
        ([10, 11], [0, -1])
    ]
    assert (tmp_path / "failed").exists()


def test_workers_load_only_their_shard_of_model_rows_and_features():
    bins = np.arange(40, dtype=np.uint8).reshape(4, 10)
    errors = np.where(np.arange(10) % 2, np.arange(10), np.nan)
    shards = [
        next(
            shared_passes._load_worker_blocks(
                teams.TeamWorker(rank, 2), [(bins, errors, None)], [3]
            )
        )
        for rank in (0, 1)
    ]
    assert [shard_bins.tolist() for shard_bins, _, _ in shards] == [
        [[31, 33, 35]],
        [[37, 39]],
    ]
    assert [shard_errors.tolist() for _, shard_errors, _ in shards] == [
        [1, 3, 5],
        [7, 9],
    ]


def test_barrier_fit_produces_same_models_on_subsets_of_shared_binned_table(
    spark, monkeypatch, passes
):
    df = table(spark, generate_examples(2000))
    specs = [
        ModelSpec(FEATURES, F.col("c") < 0.5, LONG_BOOSTING),
        ModelSpec(FEATURES[:0:-1], F.col("c") > 0, LONG_BOOSTING),
    ]
    barrier_models = shared_passes.fit_with_shared_passes(df, specs)
    assert not passes
    monkeypatch.setattr(shared_passes, "barrier_slots", lambda _: 0)
    assert_same_models(
        df, barrier_models, shared_passes.fit_with_shared_passes(df, specs)
    )
