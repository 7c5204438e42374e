"""Train one small gradient-boosted model per entity, in parallel.

Each entity has few rows and daily returns are mostly noise, so the trees are decision stumps. A single shuffle
co-locates an entity's rows for all boosting rounds. Hot (skewed) entities get the same trees through grouped
aggregation: each round sums the residuals by entity, column and bin, then appends each entity's best split
to a model table. The sums are partially aggregated before the shuffle, so an entity may have any number of rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.statistics import exact_mean
from panelcast.models.bins import as_matrix
from panelcast.operators.encoding import fit_layout
from panelcast.operators.segments import GroupSegmenter, repartition_by_row_count
from panelcast.schema import ENTITY, PREDICTION, ROW_ID, TARGET
from panelcast.sources.folders import materialize, materialize_steps

STUMPS_SCHEMA = "array<struct<column: int, bin: int, left: double, right: double>>"


@dataclass(frozen=True)
class StumpConfig:
    """Hyperparameters for per-entity boosting. Missing values go in a separate bin, above all others."""

    n_trees: int = 20
    learning_rate: float = 0.1
    min_leaf_rows: int = 10
    n_bins: int = 16


def predict_per_entity(
    rows: DataFrame,
    features: Sequence[str],
    train: Column,
    test: Column,
    min_rows: int,
    settings: StumpConfig = StumpConfig(),
) -> DataFrame:
    """Fit one model per entity and return ``row_id`` and ``prediction`` for its test rows.

    Entities with fewer than ``min_rows`` labelled training rows are skipped. Bins and trees are fitted only
    on the entity's own training rows.
    """

    def build_predictions() -> DataFrame:
        is_train = train & F.col(TARGET).isNotNull()
        feature_array = (
            fit_layout(rows.filter(is_train), features).vector().alias("cells")
        )
        label = F.when(is_train, F.col(TARGET)).alias("label")
        is_test = test.alias("tests")
        examples_df = rows.filter(is_train | test).select(
            ROW_ID, ENTITY, label, is_test, feature_array
        )
        segmenter = GroupSegmenter.plan(examples_df, [ENTITY], [ROW_ID])
        keyed_df = examples_df.filter(F.col(ENTITY).isNotNull())
        unskewed_df = (
            keyed_df.filter(~segmenter.is_long) if segmenter.is_split else keyed_df
        )
        grouped = repartition_by_row_count(
            unskewed_df, segmenter.n_rows, [ENTITY]
        ).groupBy(ENTITY)
        scored_df = grouped.applyInArrow(
            fit_predict,
            examples_df.select(ROW_ID, F.col("label").alias(PREDICTION)).schema,
        )
        if not segmenter.is_split:
            return scored_df
        return scored_df.union(
            _boost_by_aggregation(
                keyed_df.filter(segmenter.is_long), segmenter, min_rows, settings
            )
        )

    def fit_predict(entity: pa.Table) -> pa.Table:
        return _boost_entity(entity.sort_by(ROW_ID), min_rows, settings)

    return materialize_steps(rows.sparkSession, build_predictions)


def _boost_entity(entity: pa.Table, min_rows: int, settings: StumpConfig) -> pa.Table:
    """Fit boosted stumps for one entity in memory and return predictions for its test rows."""
    is_train = entity["label"].is_valid().to_numpy()
    is_test = entity["tests"].fill_null(False).to_numpy()
    labels = entity["label"].to_numpy()[is_train]
    if len(labels) < max(min_rows, 1) or not is_test.any():
        return pa.table({ROW_ID: entity[ROW_ID][:0], PREDICTION: np.empty(0)})

    feature_matrix = as_matrix(entity["cells"])
    n_bins = settings.n_bins
    n_rows = len(labels)
    sorted_values = np.sort(feature_matrix[:, is_train])
    ranks = np.ceil(
        np.outer((~np.isnan(sorted_values)).sum(axis=1), np.arange(1, n_bins) / n_bins)
    ).astype(int)
    edges = np.take_along_axis(sorted_values, ranks - 1, axis=1)
    bins = np.where(
        np.isnan(feature_matrix),
        n_bins,
        sum(edge[:, None] < feature_matrix for edge in edges.T),
    )
    histogram_indices = (
        bins[:, is_train] + (n_bins + 1) * np.arange(len(bins))[:, None]
    ).ravel()

    def cumulative_bin_sums(values: np.ndarray) -> np.ndarray:
        histogram = np.bincount(
            histogram_indices, np.tile(values, len(bins)), (n_bins + 1) * len(bins)
        )
        return histogram.reshape(-1, n_bins + 1).cumsum(axis=1).ravel()

    n_left = cumulative_bin_sums(np.ones(n_rows))
    valid_splits = np.flatnonzero(
        np.minimum(n_left, n_rows - n_left) >= max(settings.min_leaf_rows, 1)
    )
    n_left, n_right = n_left[valid_splits], n_rows - n_left[valid_splits]
    predictions = np.full(len(entity), labels.mean() if np.ptp(labels) else labels[0])
    for _ in range(settings.n_trees if len(valid_splits) else 0):
        residuals = labels - predictions[is_train]
        left_sums = cumulative_bin_sums(residuals)[valid_splits]
        left = left_sums / n_left
        right = (residuals.sum() - left_sums) / n_right
        gains = (left - right) ** 2 * (n_left * n_right / n_rows)
        best = gains.astype(np.float32).argmax()
        if gains[best] > 0:
            column, last_left_bin = divmod(valid_splits[best], n_bins + 1)
            predictions += settings.learning_rate * np.where(
                bins[column] <= last_left_bin, left[best], right[best]
            )
    return pa.table(
        {ROW_ID: entity[ROW_ID].filter(is_test), PREDICTION: predictions[is_test]}
    )


def _boost_by_aggregation(
    examples_df: DataFrame,
    segmenter: GroupSegmenter,
    min_rows: int,
    settings: StumpConfig,
) -> DataFrame:
    """Fit boosted stumps with distributed aggregations and predict the test rows, for entities of any size."""
    is_eligible = (F.count("label") >= min_rows) & F.bool_or("tests")
    models_df = (
        examples_df.groupBy(ENTITY)
        .agg(F.when(is_eligible, exact_mean("label")).alias("base"))
        .dropna()
    )
    models_df = materialize(
        models_df.withColumn("stumps", F.array().cast(STUMPS_SCHEMA))
    )
    binned_df = materialize(_bin_features(examples_df, segmenter, settings.n_bins))
    for _ in range(settings.n_trees):
        train_df = segmenter.join(
            binned_df.filter(F.col("label").isNotNull()), models_df
        )
        best_df = _best_stumps(
            train_df.withColumn("residual", F.col("label") - _forecast()), settings
        )
        updated_stumps = F.array_compact(F.array_append("stumps", F.col("stump")))
        models_df = materialize(
            models_df.join(best_df, ENTITY, "left").select(
                ENTITY, "base", updated_stumps.alias("stumps")
            )
        )
    return segmenter.join(binned_df.filter("tests"), models_df).select(
        ROW_ID, _forecast().alias(PREDICTION)
    )


def _bin_features(
    examples_df: DataFrame, segmenter: GroupSegmenter, n_bins: int
) -> DataFrame:
    """Replace ``cells`` with ``bins``, using quantiles of each entity's training rows as bin edges."""
    quantiles = F.percentile_approx(
        "value", [edge / n_bins for edge in range(1, n_bins)]
    )
    edges_df = (
        examples_df.filter(F.col("label").isNotNull())
        .select(ENTITY, F.posexplode_outer("cells").alias("column", "value"))
        .groupBy(ENTITY, "column")
        .agg(F.coalesce(quantiles, F.array()).alias("edges"))
        .groupBy(ENTITY)
        .agg(
            F.sort_array(F.collect_list(F.struct("column", "edges")))["edges"].alias(
                "edges"
            )
        )
    )

    def assign_bin(value: Column, edges: Column) -> Column:
        return F.when(value.isNull(), n_bins).otherwise(
            F.size(F.filter(edges, lambda edge: edge < value))
        )

    binned_df = segmenter.join(examples_df, edges_df).withColumn(
        "bins", F.zip_with("cells", "edges", assign_bin)
    )
    return binned_df.drop("cells", "edges")


def _best_stumps(rows: DataFrame, settings: StumpConfig) -> DataFrame:
    """Return the ``stump`` that most reduces each entity's squared ``residual``, omitting entities with no gain."""
    bin_window = Window.partitionBy(ENTITY, "column").orderBy("bin")
    running_window = bin_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = bin_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    split_stats = {
        f"{name}_left": F.sum(name).over(running_window) for name in ("n", "sum")
    }
    split_stats |= {
        f"{name}_right": F.sum(name).over(full_window)
        - F.sum(name).over(running_window)
        for name in ("n", "sum")
    }
    left = F.expr("try_divide(sum_left, n_left)")
    right = F.expr("try_divide(sum_right, n_right)")
    gain = (left - right) ** 2 * F.expr("double(n_left) * n_right / (n_left + n_right)")
    leaf_values = (
        (settings.learning_rate * mean).alias(name)
        for name, mean in (("left", left), ("right", right))
    )
    # Compare gains in single precision so equivalent splits tie regardless of summation order.
    # Ties go to the lowest column, then the lowest bin.
    sort_key = F.struct(gain.cast("float"), -F.col("column"), -F.col("bin"))
    return (
        rows.select(ENTITY, "residual", F.posexplode("bins").alias("column", "bin"))
        .groupBy(ENTITY, "column", "bin")
        .agg(F.count("*").alias("n"), F.sum("residual").alias("sum"))
        .withColumns(split_stats)
        .filter((F.least("n_left", "n_right") >= settings.min_leaf_rows) & (gain > 0))
        .groupBy(ENTITY)
        .agg(F.max_by(F.struct("column", "bin", *leaf_values), sort_key).alias("stump"))
    )


def _forecast() -> Column:
    def add_leaf_value(acc: Column, stump: Column) -> Column:
        goes_left = F.get("bins", stump["column"]) <= stump["bin"]
        return acc + F.when(goes_left, stump["left"]).otherwise(stump["right"])

    return F.aggregate("stumps", F.col("base"), add_leaf_value)
