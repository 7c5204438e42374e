"""Shared training utilities for the text classifiers: bounded stratified sampling and the Adam optimizer."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.draws import seeded_uniform
from panelcast.sources.tables import collect_at_most

MAX_CLASSES = 1000
# Texts larger than this fraction of the per-class byte budget are excluded from the sample.
MAX_TEXT_SHARE = 1 / 8
OVERSAMPLING_FACTOR = 2


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training a classifier.

    The sample contains untruncated texts, up to ``max_rows`` rows and ``max_bytes`` bytes in total, both split
    evenly across classes. These limits bound training memory and time regardless of corpus size.
    """

    max_rows: int = 4000
    max_bytes: int = 2**25
    steps: int = 250
    learning_rate: float = 0.02
    seed: int = 0


def sample_per_class(
    df: DataFrame, key: str, config: TrainingConfig
) -> tuple[DataFrame, dict]:
    """Return up to ``max_rows`` distinct rows, sampled evenly per ``label``, and each label's input row count.

    Adds a ``draw`` column, a seeded hash of ``key``. Rows are downsampled before the shuffle at a rate
    derived from the label counts, so only about twice the sample size is shuffled.
    """
    df = df.filter(F.col("label").isNotNull())
    label_counts = dict(
        collect_at_most(df.groupBy("label").count(), MAX_CLASSES, "classes")
    )
    df = df.withColumn("draw", seeded_uniform(config.seed, key))
    if not label_counts:
        return df, label_counts
    rows_per_class = config.max_rows // len(label_counts)
    sampling_rates = [
        F.lit(item)
        for label, n in label_counts.items()
        for item in (label, OVERSAMPLING_FACTOR * rows_per_class / n)
    ]
    candidates_df = df.filter(
        F.col("draw") < F.create_map(*sampling_rates)[F.col("label")]
    ).distinct()
    rank = F.row_number().over(Window.partitionBy("label").orderBy("draw", key))
    return (
        candidates_df.withColumn("rank", rank)
        .filter(F.col("rank") <= rows_per_class)
        .drop("rank"),
        label_counts,
    )


def collect_texts(
    sampled_df: DataFrame, n_classes: int, config: TrainingConfig
) -> dict[object, pa.Array]:
    """Collect the binary ``text`` values per ``label``, ordered by ``draw``, up to the row and byte limits."""
    rows_per_class, bytes_per_class = (
        limit // max(n_classes, 1) for limit in (config.max_rows, config.max_bytes)
    )
    size = F.length("text")
    cumulative_window = (
        Window.partitionBy("label")
        .orderBy("draw", "text")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    within_limits = (F.count("*").over(cumulative_window) <= rows_per_class) & (
        F.sum(size).over(cumulative_window) <= bytes_per_class
    )
    selected_df = (
        sampled_df.filter(size <= bytes_per_class * MAX_TEXT_SHARE)
        .withColumn("fits", within_limits)
        .filter("fits")
    )
    sample = selected_df.select("label", "draw", "text").toArrow()
    sample = sample.sort_by([(name, "ascending") for name in sample.column_names])
    return {
        label.as_py(): sample["text"]
        .filter(pc.equal(sample["label"], label))
        .combine_chunks()
        for label in sample["label"].unique()
    }


def optimize_with_adam(
    weights: Sequence[np.ndarray],
    compute_gradients: Callable[[], Sequence[np.ndarray]],
    config: TrainingConfig,
) -> None:
    """Update ``weights`` in place using Adam, with gradient clipping and a learning rate that decays to zero."""
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(1, config.steps + 1):
        grads = compute_gradients()
        clip_scale = 1 / max(
            1.0, float(sum(np.square(grad).sum() for grad in grads)) ** 0.5
        )
        learning_rate = config.learning_rate * min(
            1.0, 2 * (1 - (step - 1) / config.steps)
        )
        for weight, grad, m, v in zip(
            weights, grads, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (clip_scale * grad - m)
            v += 0.01 * (np.square(clip_scale * grad) - v)
            weight -= (
                learning_rate
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
            )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5
