"""A quality classifier: a convolutional network over the bytes of the whole document.

The text is split into overlapping chunks so that every run of ``FILTER_BYTES`` bytes falls within one.
Learned filters are convolved over each chunk and max-pooled. A dense layer maps the maxima, and how
often each occurs, to hidden features of the chunk; the counts detect repetition even of words never
seen in training. Mean and max pooling of each feature over all chunks then give a single probability.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.batches import (
    PAD_SYMBOL,
    iter_byte_windows,
    find_run_starts,
    with_batch_columns,
)
from panelcast.llm.training import (
    TrainingConfig,
    collect_texts,
    optimize_with_adam,
    sample_per_class,
    sigmoid,
)

FILTER_BYTES = 4
CHUNK_POSITIONS = 64
# Number of chunks convolved at a time, small enough to keep their activations in the CPU cache.
CHUNKS_PER_BLOCK = 64
TEXTS_PER_STEP = 16


class QualityModel(NamedTuple):
    """The classifier's weights; ``filters`` has shape (offsets, symbols, filters)."""

    filters: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(cls, n_filters: int, n_hidden: int, rng: np.random.Generator) -> Self:
        """Create a randomly initialised model, which scores every text 0.5 until trained."""
        filters = rng.normal(0, 0.1, (FILTER_BYTES, PAD_SYMBOL + 1, n_filters))
        dense = rng.normal(0, (2 * n_filters) ** -0.5, (2 * n_filters, n_hidden))
        weights = (
            filters,
            dense,
            np.zeros(n_hidden),
            np.zeros((2, n_hidden)),
            np.zeros(1),
        )
        return cls(*(weight.astype(np.float32) for weight in weights))

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability that each text is high quality."""
        shape = (len(texts), len(self.dense_bias))
        sums = np.zeros(shape)
        maxima = np.full(shape, -1.0)
        total_weights = np.zeros((len(texts), 1))
        for text_indices, symbols in _iter_chunks(texts):
            hidden = self._traits(self._pool(symbols)[0])
            weights = _chunk_weights(symbols)
            starts = find_run_starts(text_indices)
            unique_indices = text_indices[starts]
            sums[unique_indices] += np.add.reduceat(weights * hidden, starts)
            total_weights[unique_indices] += np.add.reduceat(weights, starts)
            maxima[unique_indices] = np.maximum(
                maxima[unique_indices], np.maximum.reduceat(hidden, starts)
            )
        return self._combine(sums / total_weights, maxima)

    def gradients(self, texts: pa.Array, labels: np.ndarray) -> tuple[np.ndarray, ...]:
        """Compute the gradients of the mean cross-entropy loss over whole texts."""
        blocks = []
        for text_indices, symbols in _iter_chunks(texts):
            pooled, is_max = self._pool(symbols)
            blocks.append(
                (
                    text_indices,
                    _chunk_weights(symbols),
                    pooled,
                    _symbols_at_max_activation(symbols, is_max),
                )
            )
        text_indices, weights, pooled, argmax_symbols = map(
            np.concatenate, zip(*blocks)
        )
        starts = find_run_starts(text_indices)
        hidden = self._traits(pooled)
        mean_weights = weights / np.add.reduceat(weights, starts)[text_indices]
        means = np.add.reduceat(mean_weights * hidden, starts)
        maxima = np.maximum.reduceat(hidden, starts)
        grad_logits = (self._combine(means, maxima) - labels) / len(labels)

        is_hidden_max = hidden == maxima[text_indices]
        max_weights = (
            is_hidden_max
            / np.add.reduceat(is_hidden_max, starts, dtype=int)[text_indices]
        )
        grad_hidden = grad_logits[text_indices, None] * (
            mean_weights * self.outputs[0] + max_weights * self.outputs[1]
        )
        grad_dense_out = grad_hidden * (1 - hidden**2)
        n_filters = self.filters.shape[-1]
        grad_pooled = (grad_dense_out @ self.dense[:n_filters].T).ravel()
        flat_indices = (argmax_symbols * n_filters + np.arange(n_filters)).swapaxes(
            0, 1
        )
        grad_filters = [
            np.bincount(indices.ravel(), grad_pooled, self.filters[0].size)
            for indices in flat_indices
        ]
        return (
            np.reshape(grad_filters, self.filters.shape),
            pooled.T @ grad_dense_out,
            grad_dense_out.sum(axis=0),
            np.stack([grad_logits @ means, grad_logits @ maxima]),
            grad_logits.sum(keepdims=True),
        )

    def _pool(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each chunk's maximum filter activations with their log counts, and a mask of where they occur."""
        activations = self.filters[0].take(symbols[:CHUNK_POSITIONS], axis=0)
        for offset in range(1, FILTER_BYTES):
            activations += self.filters[offset].take(
                symbols[offset : offset + CHUNK_POSITIONS], axis=0
            )
        activations[1:][symbols[1:CHUNK_POSITIONS] == PAD_SYMBOL] = -np.inf
        maxima = activations.max(axis=0)
        is_max = activations == maxima
        max_counts = is_max.view(np.uint8).sum(axis=0, dtype=np.uint8)
        return np.hstack([maxima, np.log(max_counts, dtype=maxima.dtype)]), is_max

    def _traits(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh(pooled @ self.dense + self.dense_bias)

    def _combine(self, means: np.ndarray, maxima: np.ndarray) -> np.ndarray:
        return sigmoid(means @ self.outputs[0] + maxima @ self.outputs[1] + self.bias)


def _iter_chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return iter_byte_windows(
        texts, CHUNK_POSITIONS + FILTER_BYTES - 1, FILTER_BYTES - 1, CHUNKS_PER_BLOCK
    )


def _chunk_weights(symbols: np.ndarray) -> np.ndarray:
    """Return each chunk's mean-pooling weight (its byte count, at least 1) as a column vector."""
    return np.maximum((symbols != PAD_SYMBOL).sum(axis=0), 1)[:, None]


def _symbols_at_max_activation(symbols: np.ndarray, is_max: np.ndarray) -> np.ndarray:
    """Return the input symbols at each filter's maximum activation, with shape (chunks, offsets, filters)."""
    positions = (
        is_max * np.arange(CHUNK_POSITIONS, dtype=np.uint8)[:, None, None]
    ).max(axis=0)
    return np.stack(
        [
            np.take_along_axis(symbols.T, positions + offset, 1)
            for offset in range(FILTER_BYTES)
        ],
        1,
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    n_filters: int = 32,
    n_hidden: int = 16,
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train a classifier for ``label`` (1 good, 0 bad) on a sample of ``docs`` limited by ``training``.

    ``docs`` and ``labels`` are joined on ``key``. Other label values, null keys and labels without a
    matching document are ignored. Texts are deduplicated by key, and null text is treated as empty.
    Training uses balanced classes, and the output bias is then adjusted to the true class priors. If the
    sample lacks a class, every text scores the smoothed fraction of good labels, or 0.5 without any labels.
    """
    texts = docs.select(
        F.col(key).alias("id"),
        F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"),
    )
    valid_labels = labels.select(
        F.col(key).alias("id"), F.col(label).cast("double").alias("label")
    )
    valid_labels = valid_labels.filter(F.col("label").isin(0, 1)).join(
        texts.select("id").distinct(), "id"
    )
    sampled_ids, class_counts = sample_per_class(valid_labels, "id", training)
    # Broadcast the sampled ids (at most ``max_rows``) to avoid shuffling texts outside the sample.
    sampled_df = (
        texts.join(F.broadcast(sampled_ids), "id")
        .groupBy(sampled_ids.columns)
        .agg(F.max("text").alias("text"))
    )
    texts_by_class = collect_texts(sampled_df, 2, training)

    rng = np.random.default_rng(training.seed)
    model = QualityModel.random(n_filters, n_hidden, rng)
    if len(texts_by_class) == 2:
        targets = np.repeat(list(texts_by_class), TEXTS_PER_STEP // 2)

        def compute_batch_gradients() -> tuple[np.ndarray, ...]:
            batch = [
                group.take(rng.choice(len(group), TEXTS_PER_STEP // 2))
                for group in texts_by_class.values()
            ]
            return model.gradients(pa.concat_arrays(batch), targets)

        optimize_with_adam(model, compute_batch_gradients, training)
    return model._replace(
        bias=model.bias
        + math.log((class_counts.get(1, 0) + 1) / (class_counts.get(0, 0) + 1))
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add ``quality_score``, the probability from 0 to 1 that the whole text is high quality.

    Null text is scored as an empty string, and memory use is bounded regardless of text length. The score
    depends only on the text, so duplicate rows are kept and score identically, and nulls in other columns
    have no effect. An existing ``quality_score`` column is replaced, and empty input gives empty output.
    No shuffle is required.
    """
    return with_batch_columns(
        docs,
        F.col(text).cast("binary"),
        lambda texts: [model.probabilities(texts)],
        "quality_score double",
    )
