"""Tests that training passes read blocks from the shared directory if it is mounted, or else from Spark's cache."""

import os
import pickle

import numpy as np

from panelcast.models import fitting, shared_passes
from panelcast.models.boosting import Boosting
from panelcast.models.model import add_predictions
from panelcast.models.specs import ModelSpec
from tests.support import to_pandas
from tests.test_boosting import FEATURES, generate_examples, table


def test_memory_mapped_blocks_survive_cache_loss_and_yield_same_models_as_cached_blocks(
    spark, monkeypatch
):
    paths = set()
    original_grow_level = shared_passes._grow_level

    def spy_grow_level(blocks, models):
        original_grow_level(blocks, models)
        assert blocks.isCheckpointed()
        for bins, model_states in blocks.unpersist(blocking=True).collect():
            paths.update(
                array_ref[0]
                for errors, _ in model_states.values()
                for array_ref in (bins, errors)
            )

    monkeypatch.setattr(fitting, "MAX_TASK_ROWS", 500)
    monkeypatch.setattr(shared_passes, "UPDATE_TREES", 1)
    df = table(spark, generate_examples(1000))
    specs = [
        ModelSpec(FEATURES, learner=Boosting(n_trees=4, depth=2)),
        ModelSpec(
            FEATURES,
            learner=Boosting(n_trees=3, depth=2, loss="logistic"),
            direction=True,
        ),
    ]
    with monkeypatch.context() as patch:
        patch.setattr(shared_passes, "_grow_level", spy_grow_level)
        mmap_models = fitting.fit_models(df, specs)
    assert paths and not any(map(os.path.exists, paths))

    monkeypatch.setattr(shared_passes, "mounted_path", lambda *_: None)
    for mmap_model, cached_model in zip(
        mmap_models, fitting.fit_models(df, specs), strict=True
    ):
        predictions = to_pandas(add_predictions(df, one=mmap_model, other=cached_model))
        np.testing.assert_array_equal(predictions.one, predictions.other)


def test_serialised_task_input_fills_two_packets_regardless_of_row_count(
    spark, monkeypatch
):
    payload_sizes = []
    original_grow_level = shared_passes._grow_level

    def spy_grow_level(blocks, models):
        original_grow_level(blocks, models)
        payload_sizes.extend(
            len(pickle.dumps(partition)) for partition in blocks.glom().collect()
        )

    monkeypatch.setattr(shared_passes, "_grow_level", spy_grow_level)
    monkeypatch.setattr(shared_passes, "UPDATE_TREES", 1)
    for n_rows in (100, 30_000):
        fitting.fit_model(
            table(spark, generate_examples(n_rows)),
            ModelSpec(FEATURES, learner=Boosting(n_trees=2, depth=1)),
        )
    assert len(payload_sizes) == 4 and all(
        2 * 2**16 < size < 3 * 2**16 for size in payload_sizes
    )
