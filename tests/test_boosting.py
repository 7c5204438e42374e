"""Tests for boosted models: fit quality, leaf values and save/load round trips."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelcast.functions.draws import permute_index, seeded_uniform
from panelcast.models import fitting, shared_passes
from panelcast.models.boosting import Boosting
from panelcast.models.fitting import ModelSpec, fit_model, fit_models
from panelcast.models.model import Model, add_predictions
from panelcast.models.per_entity import StumpConfig, predict_per_entity
from panelcast.models.permutation import compute_permutation_importance
from panelcast.sources.folders import materialize
from tests.support import to_pandas

FEATURES = ("a", "b", "c", "sparse", "constant", "empty", "colour")
FAST_BOOSTING = Boosting(n_trees=6, depth=3, learning_rate=0.3, l2=0.5)


def generate_examples(n_rows, seed=0):
    """Generate rows whose target depends on a feature interaction, a missing value and a category."""
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame(rng.uniform(-1, 1, (n_rows, 4)), columns=FEATURES[:4])
    pdf["sparse"] = pdf["sparse"].where(rng.random(n_rows) < 0.5)
    pdf = pdf.assign(
        constant=7.0, empty=np.nan, colour=rng.choice(["red", "Blue", None], n_rows)
    )
    signal = 2 * pdf.a * pdf.b + pdf["sparse"].isna() + (pdf.colour == "red")
    return pdf.assign(
        row_id=np.arange(n_rows), t1_return=signal + rng.normal(0, 0.1, n_rows)
    )


def table(spark, pdf):
    return materialize(
        spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))
    )


@pytest.fixture(scope="module")
def full_size_fit(spark):
    """Fit a model with default settings concurrently with the other tests; yield its future and a holdout set."""
    feature_names = [f"x{i}" for i in range(82)]
    pdf = pd.DataFrame(
        np.random.default_rng(0).normal(size=(12_000, 82)), columns=feature_names
    )
    pdf["t1_return"] = pdf.x30 + 2 * pdf.x30 * pdf.x60
    with ThreadPoolExecutor(1) as pool:
        yield pool.submit(
            fit_model, table(spark, pdf[:10_000]), ModelSpec(feature_names)
        ), table(spark, pdf[10_000:])


@pytest.mark.usefixtures("full_size_fit")
def test_splits_on_rare_predictive_values_in_two_million_rows(spark):
    rare_masks = [F.col("id") % 40_000 == i for i in range(8)]
    value = seeded_uniform(1, "id")
    columns = [F.when(mask, value) for mask in rare_masks[:6]] + [
        F.when(~rare_masks[6], value),
        7 - rare_masks[7].cast("double"),
    ]
    feature_cols = {f"rare_{i}": column for i, column in enumerate(columns)}
    target = seeded_uniform(2, "id") + F.when(F.col("id") % 40_000 < 8, 6).otherwise(0)
    df = spark.range(2_000_000).withColumns({**feature_cols, "t1_return": target})
    spec = ModelSpec(list(feature_cols), learner=Boosting(n_trees=2))
    assert all(fit_model(df, spec).split_counts())
    assert all(shared_passes.fit_with_shared_passes(df, [spec])[0].split_counts())


def test_leaf_value_is_l2_regularised_mean_residual(spark):
    pdf = pd.DataFrame({"a": [0.0] * 30 + [1.0] * 50, "b": [0.0, 1.0] * 40})
    pdf["t1_return"] = 8 * pdf.a + pdf.b
    model = fit_model(
        table(spark, pdf),
        ModelSpec(["a", "b"], learner=Boosting(n_trees=2, depth=1, l2=10)),
    )
    scored = to_pandas(model.predict(table(spark, pdf)))
    first_tree = np.where(scored.a, 3 * 50 / (50 + 10), -5 * 30 / (30 + 10))
    second_tree = 0.1 * (scored.b - 0.5) * 40 / (40 + 10)
    np.testing.assert_allclose(scored.prediction, 5.5 + first_tree + second_tree)


def test_model_learns_interactions_nulls_and_categories(spark, tmp_path):
    train_df = table(spark, generate_examples(12_000))
    test_df = table(spark, generate_examples(1000, seed=1))
    model = fit_model(
        train_df,
        ModelSpec(FEATURES, learner=Boosting(n_trees=50, learning_rate=0.3, l2=0.5)),
    )
    scored = to_pandas(add_predictions(test_df, prediction=model))
    assert (
        (scored.prediction - scored.t1_return) ** 2
    ).mean() < 0.05 * scored.t1_return.var()
    assert (np.diff(model.staged_errors(train_df)) <= 0).all()
    assert model.layout.names == [*FEATURES[:-1], "colour_Blue", "colour_red"]
    assert {name for _, name, n_splits in model.importance() if not n_splits} == {
        "constant",
        "empty",
    }

    model.save(spark, str(tmp_path))
    edge_case_df = test_df.withColumns(
        {"colour": F.lit("green"), "a": F.lit(None), "b": F.lit(float("inf"))}
    )
    predictions = to_pandas(
        add_predictions(
            edge_case_df, first=model, second=Model.load(spark, str(tmp_path))
        )
    )
    assert (
        np.isfinite(predictions["first"]).all()
        and (predictions["first"] == predictions["second"]).all()
    )


def test_classifier_probabilities_predict_direction(spark):
    def shift_target(pdf):
        return table(spark, pdf.assign(t1_return=pdf.t1_return - 1))

    learner = Boosting(n_trees=30, learning_rate=0.5, loss="logistic")
    model = fit_model(
        shift_target(generate_examples(4000)),
        ModelSpec(FEATURES, learner=learner, direction=True),
    )
    scored = to_pandas(
        add_predictions(shift_target(generate_examples(1000, seed=1)), chance=model)
    )
    assert scored.chance.between(0, 1).all()
    assert ((scored.chance > 0.5) == (scored.t1_return > 0)).mean() > 0.9


def test_multi_task_fit_matches_single_task_fit(spark, monkeypatch):
    df = table(spark, generate_examples(5000))
    specs = [
        ModelSpec(FEATURES, F.col("c") > threshold, FAST_BOOSTING)
        for threshold in (-1, 0, 5)
    ]
    *single_task_models, empty_input_model = fit_models(df, specs)
    monkeypatch.setattr(fitting, "MAX_TASK_ROWS", 1000)
    *multi_task_models, _ = fit_models(df.repartition(7), specs)
    assert empty_input_model is None
    for single_task_model, multi_task_model in zip(
        single_task_models, multi_task_models
    ):
        predictions = to_pandas(
            add_predictions(df, one=single_task_model, other=multi_task_model)
        )
        np.testing.assert_allclose(predictions.one, predictions.other, atol=1e-9)


@pytest.mark.parametrize("task_rows", [10_000, 1000])
def test_shared_pass_models_match_mllib(spark, monkeypatch, task_rows):
    for name, value in {
        "TASK_ROWS": task_rows,
        "BLOCK_ROWS": 700,
        "CHECKPOINT_TREES": 2,
    }.items():
        monkeypatch.setattr(shared_passes, name, value)
    # With so few distinct values, both implementations compute the same bins and must choose the same splits.
    df = table(spark, generate_examples(3000).round(dict.fromkeys(FEATURES[:4], 1)))
    learner = Boosting(n_trees=6, depth=3)
    specs = [
        ModelSpec(FEATURES, learner=learner),
        ModelSpec(FEATURES[2:], F.col("colour") == "red", learner),
        ModelSpec((), learner=learner),
    ]
    for expected, actual in zip(
        fit_models(df, specs),
        shared_passes.fit_with_shared_passes(df, specs),
        strict=True,
    ):
        predictions = to_pandas(
            add_predictions(df.where("colour = 'red'"), alone=expected, together=actual)
        )
        np.testing.assert_allclose(predictions.alone, predictions.together, atol=1e-9)
        assert (expected.n_train, expected.split_counts()) == (
            actual.n_train,
            actual.split_counts(),
        )


@pytest.mark.parametrize(
    ("features", "target"),
    [((), "t1_return"), (FEATURES, "constant"), (["empty"], "t1_return")],
)
def test_predicts_mean_when_there_is_no_signal(spark, features, target):
    pdf = generate_examples(100)
    model = fit_model(
        table(spark, pdf), ModelSpec(features, learner=FAST_BOOSTING, target=target)
    )
    assert not any(model.split_counts())
    scored = to_pandas(add_predictions(table(spark, pdf), prediction=model))
    np.testing.assert_allclose(scored.prediction, pdf[target].mean())


def reference_boosted_stumps(train_pdf, test_pdf, n_trees):
    """Fit boosted stumps by exhaustive search over low-cardinality columns; return test predictions by row ID."""
    fitted, predicted = (
        np.full(len(pdf), train_pdf.t1_return.mean()) for pdf in (train_pdf, test_pdf)
    )
    for _ in range(n_trees):
        residuals = train_pdf.t1_return - fitted
        splits = [(feature, threshold) for feature in "ab" for threshold in (-1, 0)]
        feature, threshold = max(
            splits,
            key=lambda s: residuals.groupby(train_pdf[s[0]] <= s[1])
            .transform("mean")
            .var(),
        )
        leaf_values = 0.1 * residuals.groupby(train_pdf[feature] <= threshold).mean()
        fitted += leaf_values.reindex(train_pdf[feature] <= threshold).to_numpy()
        predicted += leaf_values.reindex(test_pdf[feature] <= threshold).to_numpy()
    return dict(zip(test_pdf.row_id, predicted))


def test_per_entity_boosting_matches_reference_across_entity_sizes(spark, either_way):
    pdf = (
        generate_examples(900)
        .assign(entity_id=["big"] * 700 + ["small"] * 180 + ["tiny"] * 20)
        .round({"a": 0, "b": 0})
    )
    pdf["t1_return"] += np.where(pdf.entity_id == "big", pdf.a + pdf.b, -pdf.b)
    is_train = F.col("c") < 0.5
    is_test = F.col("c") >= 0.5
    actual = predict_per_entity(
        table(spark, pdf),
        ["a", "b", "empty"],
        is_train,
        is_test,
        20,
        StumpConfig(n_trees=3),
    )
    expected = {}
    for _, group in pdf[pdf.entity_id != "tiny"].groupby("entity_id"):
        expected |= reference_boosted_stumps(
            group[group.c < 0.5], group[group.c >= 0.5], 3
        )
    assert dict(actual.collect()) == pytest.approx(expected)


def test_permute_index_yields_roughly_uniform_permutations(spark):
    indices_df = spark.range(3 * 1200).selectExpr("id DIV 3 AS key", "id % 3 AS place")
    permuted = to_pandas(
        indices_df.withColumn("to", permute_index(F.col("place"), 3, F.col("key")))
    )
    counts = permuted.groupby("key").to.agg(tuple).value_counts()
    assert (
        all(sorted(order) == [0, 1, 2] for order in counts.index)
        and counts.between(150, 250).all()
    )


def test_permutation_increases_error_only_for_used_features(spark):
    model = fit_model(
        table(spark, generate_examples(2000)),
        ModelSpec(FEATURES, learner=FAST_BOOSTING),
    )
    pdf = generate_examples(900, seed=1)
    test_df = table(spark, pdf)
    importance, repartitioned = (
        to_pandas(compute_permutation_importance(df, model, FEATURES, 2, 0))
        for df in (test_df, test_df.repartition(3))
    )
    importance, repartitioned = (
        result.set_index(["feature", "repeat_no"]).sort_index()
        for result in (importance, repartitioned)
    )
    pd.testing.assert_frame_equal(importance, repartitioned)
    scored = to_pandas(model.predict(test_df))
    assert importance.base_mse.tolist() == pytest.approx(
        [((scored.prediction - scored.t1_return) ** 2).mean()] * 14
    )
    assert importance.n_splits.sum() == 2 * sum(model.split_counts())
    assert (
        importance.loc[["constant", "empty"], ["n_changed", "mse_increase"]] == 0
    ).all(axis=None)
    assert (
        importance.mse_increase[["sparse", "colour"]] > 0.3
    ).all() and importance.mse_increase["colour"].nunique() == 2
    for name in FEATURES:
        expected = 900 * (
            1 - (pdf[name].value_counts(normalize=True, dropna=False) ** 2).sum()
        )
        assert (importance.n_changed[name] - expected).abs().max() < 60


@pytest.mark.parametrize(
    "wrong", [{"loss": "hinge"}, {"depth": 0}, {"learning_rate": 0}, {"n_trees": 0}]
)
def test_invalid_boosting_config_raises(wrong):
    with pytest.raises(ValueError):
        Boosting(**wrong)


def test_default_config_learns_interaction_among_82_continuous_features(full_size_fit):
    model_future, holdout_df = full_size_fit
    scored = to_pandas(model_future.result().predict(holdout_df))
    assert model_future.result().n_trees == 300
    assert (
        1
        - ((scored.prediction - scored.t1_return) ** 2).mean() / scored.t1_return.var()
        > 0.9
    )
