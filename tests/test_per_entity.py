"""Tests that per-entity boosting takes one shuffle and that hot keys get the same trees through aggregation."""

import pytest
from pyspark.sql import functions as F

from panelcast.models import per_entity
from panelcast.operators.segments import LARGE_GROUP_CONF_KEY
from tests.test_boosting import FEATURES, generate_examples, table


def test_only_hot_entities_need_a_shuffle_per_tree(spark, setting, monkeypatch):
    df = table(spark, generate_examples(900).assign(entity_id=["a", "b", None] * 300))
    calls = []
    original_best_stumps = per_entity._best_stumps

    def spy_best_stumps(*args):
        calls.append(1)
        return original_best_stumps(*args)

    def predict():
        filters = (F.col("c") < 0.5, F.col("c") >= 0.5)
        return dict(
            per_entity.predict_per_entity(
                df, FEATURES, *filters, 20, per_entity.StumpConfig(4, 1.0)
            ).collect()
        )

    monkeypatch.setattr(per_entity, "_best_stumps", spy_best_stumps)
    baseline = predict()
    assert baseline and not calls
    setting(LARGE_GROUP_CONF_KEY, "24")
    assert predict() == pytest.approx(baseline) and len(calls) == 4
