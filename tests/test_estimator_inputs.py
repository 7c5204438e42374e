"""Tests that an estimator's input is encoded once, however many times it is scanned."""

from pyspark.ml.regression import LinearRegression

from panelcast.models.fitting import fit_model
from panelcast.models.specs import ModelSpec
from tests.test_boosting import generate_examples, table


def test_estimator_input_is_persisted_during_fit_and_unpersisted_after(
    spark, monkeypatch
):
    calls, original_fit = [], LinearRegression.fit

    def spy_fit(estimator, vectors_df):
        calls.append((vectors_df, vectors_df.storageLevel))
        return original_fit(estimator, vectors_df)

    monkeypatch.setattr(LinearRegression, "fit", spy_fit)
    assert (
        fit_model(
            table(spark, generate_examples(200)),
            ModelSpec(["a", "b"], learner=LinearRegression()),
        ).n_train
        == 200
    )
    ((vectors_df, storage_level_during_fit),) = calls
    assert storage_level_during_fit.useDisk and not vectors_df.storageLevel.useDisk
