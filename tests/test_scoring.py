"""Tests that vectorized tree scoring matches the corresponding saved MLlib model."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from panelcast.models.boosting import Boosting, Node, build_gbt_model
from panelcast.models.fitting import fit_model
from panelcast.models.model import Model, add_predictions
from panelcast.models.specs import ModelSpec
from tests.support import to_pandas
from tests.test_boosting import FEATURES, generate_examples, table


def to_mllib_only_model(model):
    return Model(
        model.inputs,
        model.fitted,
        model.n_train,
        model.target_mean,
        model.target_variance,
    )


@pytest.mark.parametrize("loss", ["squared", "logistic"])
def test_vectorized_predictions_of_saved_model_match_mllib(
    spark, tmp_path, capsys, loss
):
    learner = Boosting(n_trees=2, depth=8, min_leaf_rows=1, l2=0.5, loss=loss)
    spec = ModelSpec(FEATURES, learner=learner, direction=loss == "logistic")
    fit_model(table(spark, generate_examples(2000)), spec).save(spark, str(tmp_path))
    model = Model.load(spark, str(tmp_path))
    edge_values = F.expr(
        "get(array(a, a, a, double('nan'), double('-inf'), NULL), int(row_id % 6))"
    )
    test_df = table(spark, generate_examples(500, seed=1)).withColumn("a", edge_values)
    predictions = to_pandas(
        add_predictions(test_df, own=model, mllib=to_mllib_only_model(model))
    )
    np.testing.assert_allclose(predictions.own, predictions.mllib, atol=1e-14, rtol=0)
    assert model.predict(test_df.where("row_id < 0")).collect() == []
    model.predict(test_df).explain()
    assert "ArrowEvalPython" in capsys.readouterr().out


def test_vectorized_staged_errors_match_mllib(spark, monkeypatch, setting):
    df = table(spark, generate_examples(1000)).repartition(3)
    model = fit_model(
        df, ModelSpec(FEATURES, learner=Boosting(n_trees=4, depth=2, l2=0.5))
    )
    expected = to_mllib_only_model(model).staged_errors(df)
    monkeypatch.delattr(type(model.fitted), "evaluateEachIteration")
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "70")
    np.testing.assert_allclose(model.staged_errors(df), expected, rtol=1e-12)


def test_builds_mllib_model_without_spark_write_jobs(spark, monkeypatch):
    for file_format in ("parquet", "text"):
        monkeypatch.delattr(DataFrameWriter, file_format)
    stump = Node(0.0, 4, 1, 0.5, (Node(-1.0, 3), Node(3.0, 1)))
    model = build_gbt_model(spark, [stump, Node(0.25, 4)], 2)
    assert [model.predict(Vectors.dense(9, value)) for value in (0.5, 0.6)] == [
        -0.75,
        3.25,
    ]
