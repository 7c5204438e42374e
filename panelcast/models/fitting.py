"""Fit boosted trees or any MLlib estimator on named features, individually or in batches."""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark import StorageLevel
from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.statistics import exact_mean, population_variance
from panelcast.functions.threads import run_in_threads
from panelcast.models.boosting import Boosting, with_internal_columns
from panelcast.models.inputs import InputSpec
from panelcast.models.model import LABEL, Model
from panelcast.models.shared_passes import (
    MIN_TASK_ROWS,
    TrainingSet,
    fit_training_sets,
    supports_shared_passes,
)
from panelcast.models.specs import ModelSpec
from panelcast.operators.encoding import fit_layout
from panelcast.operators.selection import any_of
from panelcast.session import wide_rows
from panelcast.sources.folders import ensure_checkpoint_dir

# Limit the rows per task to keep retries cheap.
MAX_TASK_ROWS = 2_000_000
# Shared passes allocate all bins for every column, which is wasteful for high-cardinality string features.
MAX_SHARED_COLUMNS = 512


def fit_model(rows: DataFrame, spec: ModelSpec) -> Model | None:
    """Fit one model on all its training rows, or return None if there are none.

    Tree models treat missing values as distinct from all others; other estimators read them as 0.
    """
    return fit_models(rows, [spec])[0]


def fit_models(rows: DataFrame, specs: Sequence[ModelSpec]) -> list[Model | None]:
    """Fit one model per spec, as in ``fit_model``."""
    with wide_rows(rows.sparkSession):
        models = fit_boosted_models([rows] * len(specs), specs)
        remaining_specs = {i: spec for i, spec in enumerate(specs) if i not in models}
        row_counts = count_matching_rows(
            rows, [spec.trains for spec in remaining_specs.values()]
        )
        fits = [
            partial(_fit_estimator, rows, spec) for spec in remaining_specs.values()
        ]
        models |= zip(
            remaining_specs,
            run_fits_concurrently(rows.sparkSession, fits, max(row_counts, default=0)),
        )
    return [models[i] for i in range(len(specs))]


def fit_boosted_models(
    dfs: Sequence[DataFrame], specs: Sequence[ModelSpec]
) -> dict[int, Model]:
    """Fit the specs that support shared passes, each on its DataFrame, and return the models by spec index.

    Models share bins only if they have the same training rows, which prevents leakage from other rows.
    """
    groups = defaultdict(list)
    for i, (df, spec) in enumerate(zip(dfs, specs, strict=True)):
        if supports_shared_passes(spec.learner):
            groups[id(df), str(spec.trains), spec.learner.n_bins].append(i)
    if not groups:
        return {}
    loaders = [
        partial(TrainingSet.of, dfs[group[0]], [specs[i] for i in group])
        for group in groups.values()
    ]
    loaded = zip(run_in_threads(dfs[0].sparkSession, loaders), groups.values())
    eligible = {
        data: group
        for data, group in loaded
        if data.n_rows and 0 < len(data.layout.names) <= MAX_SHARED_COLUMNS
    }
    spec_indices = [i for group in eligible.values() for i in group]
    return dict(zip(spec_indices, fit_training_sets(list(eligible), MAX_TASK_ROWS)))


def count_matching_rows(rows: DataFrame, conditions: Sequence[Column]) -> list[int]:
    """Count the rows matching each condition in a single scan, filtering out rows that match none."""
    return (
        list(rows.filter(any_of(conditions)).agg(*map(F.count_if, conditions)).first())
        if conditions
        else []
    )


def run_fits_concurrently[T](
    spark: SparkSession, fits: Sequence[Callable[[], T]], n_rows: int
) -> list[T]:
    """Run fits of up to ``n_rows`` rows each, with enough concurrency to saturate the cluster.

    Large fits therefore run sequentially, so only one binned copy of the rows is cached at a time.
    """
    return run_in_threads(
        spark,
        fits,
        max(
            spark.sparkContext.defaultParallelism // _choose_task_count(spark, n_rows),
            1,
        ),
    )


def _fit_estimator(rows: DataFrame, spec: ModelSpec) -> Model | None:
    spark = rows.sparkSession
    train_df = rows.filter(spec.trains)
    label_stats = train_df.agg(
        F.count("*"), exact_mean(spec.label), population_variance(spec.label)
    ).first()
    n_rows, _, variance = label_stats
    if not n_rows:
        return None
    layout = fit_layout(train_df, spec.features)
    baseline = Model(InputSpec(layout), None, *label_stats)
    if not (variance and layout.names):
        return baseline

    is_boosted = isinstance(spec.learner, Boosting)
    estimator = with_internal_columns(
        spec.learner.estimator() if is_boosted else spec.learner
    )
    features_df = train_df.select(
        layout.vector().alias("cells"), spec.label.alias(LABEL)
    )
    inputs = (
        InputSpec.for_trees(layout, features_df)
        if estimator.hasParam("maxBins")
        else InputSpec(layout)
    )
    # Sort the rows so that floating-point sums don't depend on the input file layout.
    features_df = features_df.repartition(
        _choose_task_count(spark, n_rows)
    ).sortWithinPartitions(LABEL, "cells")
    ensure_checkpoint_dir(spark)
    # Estimators scan their input several times, so persist it to avoid repeating the sort and encoding.
    vectors_df = (
        inputs.attach(features_df, F.col("cells"))
        .drop("cells")
        .persist(StorageLevel.DISK_ONLY)
    )
    try:
        model = Model(inputs, estimator.fit(vectors_df), *label_stats)
    finally:
        vectors_df.unpersist()
    if not is_boosted:
        return model
    return (
        replace(model, fitted=spec.learner.penalise(spark, model.fitted))
        if any(model.split_counts())
        else baseline
    )


def _choose_task_count(spark: SparkSession, n_rows: int) -> int:
    target_tasks = min(n_rows // MIN_TASK_ROWS, spark.sparkContext.defaultParallelism)
    return max(target_tasks, math.ceil(n_rows / MAX_TASK_ROWS), 1)
