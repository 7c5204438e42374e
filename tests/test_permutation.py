"""Tests that re-evaluating only the branches affected by a permutation gives the same metrics as full rescoring."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import functions as F

from panelcast.functions.draws import derive_round_keys, permute_index, permute_indices
from panelcast.models import fitting, permutation
from panelcast.models.boosting import Boosting
from panelcast.models.specs import ModelSpec
from tests.support import to_pandas
from tests.test_boosting import FEATURES, generate_examples, table


def test_numpy_permutation_matches_spark_expression(spark):
    key = F.xxhash64(F.lit(7))
    expected = to_pandas(
        spark.range(1001).select(
            "id", permute_index(F.col("id"), 1001, key).alias("to")
        )
    )
    round_keys = np.array(spark.range(1).select(derive_round_keys(key)).first())
    assert permute_indices(expected.id.to_numpy(), 1001, round_keys).tolist() == [
        expected.to.tolist()
    ]


@pytest.mark.parametrize(
    ("features", "shared_columns"),
    [(FEATURES, 512), (FEATURES[:-1], 0)],
    ids=["own", "mllib"],
)
def test_incremental_importance_matches_full_rescoring(
    spark, monkeypatch, features, shared_columns
):
    monkeypatch.setattr(fitting, "MAX_SHARED_COLUMNS", shared_columns)
    monkeypatch.setattr(permutation, "BLOCK_VALUES", 2000)
    train_pdf = generate_examples(3000)
    train_pdf.loc[:24, ["c", "t1_return"]] = [np.nan, 9.0]
    model = fitting.fit_model(
        table(spark, train_pdf),
        ModelSpec(features, learner=Boosting(n_trees=4, l2=0.5)),
    )
    # These edge-case values are synthetic.
    edge_values = F.expr(
        "get(array(double('nan'), NULL, double('-inf'), 0D, -0D), int(row_id % 8))"
    )
    test_df = table(spark, generate_examples(600, seed=1)).withColumns(
        {
            "c": F.when(F.col("row_id") % 8 < 5, edge_values).otherwise(F.col("c")),
            "t1_return": F.when(F.col("row_id") > 3, F.col("t1_return")),
        }
    )

    def compute_importance():
        importance = to_pandas(
            permutation.compute_permutation_importance(test_df, model, features, 3, 5)
        )
        return importance.set_index(["feature", "repeat_no"]).sort_index()

    incremental = compute_importance()
    monkeypatch.setattr(permutation, "GBTRegressionModel", LinearRegressionModel)
    pd.testing.assert_frame_equal(incremental, compute_importance(), rtol=0, atol=1e-12)
    assert (
        len(incremental) == 3 * len(features)
        and (incremental.mse_increase[["a", "b", "c"]] != 0).all()
    )
