"""Language identification with a byte-level bidirectional gated recurrent unit (GRU) network.

Each text is split into consecutive windows. A forward and a backward GRU read each window, and
their hidden states give per-byte language probabilities. Document probabilities are the mean over
all bytes, so for a multilingual text they approximate each language's proportion;
pooling by sentence instead gives the span of each language.
Windows from all texts are batched together, so the cost per byte does not depend on text length.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.batches import (
    PAD_SYMBOL,
    iter_byte_windows,
    extract_windows,
    concat_text_bytes,
    find_run_starts,
    with_batch_columns,
)
from panelcast.llm.training import (
    TrainingConfig,
    collect_texts,
    optimize_with_adam,
    sample_per_class,
)

UNDETERMINED_LANGUAGE = "und"
WINDOW_BYTES = 128
# Windows per batch. The scoring batch is sized so that the hidden states fit in the CPU cache.
SCORING_BATCH_WINDOWS = 256
TRAINING_BATCH_WINDOWS = 32
N_SYMBOLS = PAD_SYMBOL + 1
# Matches a sentence or line terminator and any trailing whitespace.
SENTENCE_END_PATTERN = re.compile(r"(?:[.!?]\s|。|！|？|\n)\s*".encode())
SPAN_SCHEMA = "struct<start: long, end: long, lang: string, score: double>"


class GruStep(NamedTuple):
    """GRU activations after one byte. Each array has shape (directions, windows, units)."""

    state: np.ndarray
    reset: np.ndarray
    keep: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray


class BidirectionalGru(NamedTuple):
    """GRU weights. Axis 0 of ``inputs`` and ``recurrent`` is the gate: reset, update (``keep``), candidate (``proposal``)."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(cls, n_units: int, n_classes: int, rng: np.random.Generator) -> Self:
        """Initialize random weights. Padding saturates the update gate, so it never changes the hidden state."""
        input_weights = rng.normal(0, 0.3, (3, 2, N_SYMBOLS, n_units))
        input_weights[1] += np.linspace(-1, 3, n_units)
        input_weights[1, :, PAD_SYMBOL] = 1e4
        recurrent_weights = rng.normal(0, n_units**-0.5, (3, 2, n_units, n_units))
        output_weights = rng.normal(0, 0.1, (2, n_classes, n_units))
        weights = (
            input_weights.reshape(3, -1, n_units),
            recurrent_weights,
            output_weights,
            np.zeros((n_classes, 1)),
        )
        return cls(*(weight.astype(np.float32) for weight in weights))

    def label(self, symbols: np.ndarray) -> np.ndarray:
        """Return per-position class probabilities with shape (positions, classes, windows)."""
        return self._probabilities(
            [self.outputs @ step.state.mT for step in self._read(symbols)]
        )

    def gradients(
        self, symbols: np.ndarray, classes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compute gradients of the mean per-byte cross-entropy using backpropagation through time."""
        state, reset, update, recurrent_term, candidate = map(
            np.stack, zip(*self._read(symbols))
        )
        prev_state = np.concatenate([np.zeros_like(state[:1]), state[:-1]])
        logit_grads = self._probabilities(self.outputs @ state.mT)
        logit_grads[:, classes, np.arange(len(classes))] -= 1
        is_byte = symbols != PAD_SYMBOL
        logit_grads *= is_byte[:, None] / is_byte.sum()
        logit_grads = np.stack([logit_grads, logit_grads[::-1]], axis=1)

        # Partial derivatives of the hidden state with respect to each gate's input and recurrent term.
        d_candidate = (1 - update) * (1 - candidate**2)
        d_reset = d_candidate * recurrent_term * reset * (1 - reset)
        d_update = (prev_state - candidate) * update * (1 - update)
        d_input = np.stack([d_reset, d_update, d_candidate])
        d_recurrent = np.stack([d_reset, d_update, d_candidate * reset], axis=1)

        state_grads = logit_grads.mT @ self.outputs
        recurrent_transposed = self.recurrent.mT.copy()
        for t in range(len(symbols) - 1, 0, -1):
            grads_via_gates = (state_grads[t] * d_recurrent[t]) @ recurrent_transposed
            state_grads[t - 1] += state_grads[t] * update[t] + grads_via_gates.sum(
                axis=0
            )

        n_units = state.shape[-1]
        flat_indices = (
            _bidirectional_indices(symbols)[..., None] * n_units + np.arange(n_units)
        ).ravel()
        input_grads = [
            np.bincount(
                flat_indices, (state_grads * d_gate).ravel(), self.inputs[0].size
            )
            for d_gate in d_input
        ]
        return (
            np.reshape(input_grads, self.inputs.shape),
            (prev_state.mT[:, None] @ (state_grads[:, None] * d_recurrent)).sum(axis=0),
            (logit_grads @ state).sum(axis=0),
            logit_grads[:, 0].sum(axis=(0, 2))[:, None],
        )

    def _read(self, symbols: np.ndarray) -> Iterator[GruStep]:
        state = np.zeros(
            (2, symbols.shape[1], self.inputs.shape[-1]), self.inputs.dtype
        )
        # sigmoid(x) = (1 + tanh(x / 2)) / 2; halving the weights up front saves one array pass per byte.
        gate_scales = np.array([0.5, 0.5, 1], self.inputs.dtype)[:, None, None]
        input_weights = self.inputs * gate_scales
        recurrent_weights = self.recurrent * gate_scales[..., None]
        for indices in _bidirectional_indices(symbols):
            input_terms = input_weights.take(indices, axis=1, mode="clip")
            recurrent_terms = state @ recurrent_weights
            gates, (reset, update, candidate) = input_terms[:2], input_terms
            gates += recurrent_terms[:2]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            candidate += np.multiply(reset, recurrent_terms[2], out=recurrent_terms[0])
            state = state - np.tanh(candidate, out=candidate)
            state *= update
            state += candidate
            yield GruStep(state, reset, update, recurrent_terms[2], candidate)

    def _probabilities(
        self, direction_logits: list[np.ndarray] | np.ndarray
    ) -> np.ndarray:
        direction_logits = np.asarray(direction_logits)
        logits = direction_logits[:, 0] + direction_logits[::-1, 1] + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _bidirectional_indices(symbols: np.ndarray) -> np.ndarray:
    """Return the input-weight row indices for the forward and backward directions at each time step."""
    return np.stack([symbols, symbols[::-1] + N_SYMBOLS], axis=1)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label of each output class."""

    languages: tuple[str, ...]
    network: BidirectionalGru

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return mean per-byte probabilities with shape (texts, languages); empty texts get zeros."""
        sums = np.zeros((len(texts), len(self.languages)))
        for text_indices, symbols in iter_byte_windows(
            texts, WINDOW_BYTES, 0, SCORING_BATCH_WINDOWS
        ):
            window_sums = (
                self.network.label(symbols) * (symbols != PAD_SYMBOL)[:, None]
            ).sum(axis=0)
            run_starts = find_run_starts(text_indices)
            sums[text_indices[run_starts]] += np.add.reduceat(
                window_sums.T, run_starts, dtype=float
            )
        return sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-9)

    def spans(self, texts: pa.Array) -> list[list[tuple[int, int, str, float]]]:
        """Return, per text, a ``SPAN_SCHEMA`` tuple for each run of sentences with the same predicted language."""
        data, offsets = concat_text_bytes(texts)
        sentence_ends = [
            match.end()
            for text_range in pairwise(offsets)
            for match in SENTENCE_END_PATTERN.finditer(data, *text_range)
        ]
        boundaries = np.union1d(offsets, np.array(sentence_ends, int))
        sums = self._sums_between(texts, boundaries)
        text_indices = offsets.searchsorted(boundaries[:-1], "right") - 1
        classes = sums.argmax(axis=1)

        spans = [[] for _ in range(len(texts))]
        for run_start, run_end in pairwise(
            [
                *find_run_starts(text_indices * len(self.languages) + classes),
                len(text_indices),
            ]
        ):
            text_spans = spans[text_indices[run_start]]
            language = self.languages[classes[run_start]]
            start = text_spans[-1][1] if text_spans else 0
            content = data[boundaries[run_start] : boundaries[run_end]]
            n_characters = len(content.tobytes().decode(errors="replace"))
            score = (
                sums[run_start:run_end, classes[run_start]].sum()
                / sums[run_start:run_end].sum()
            )
            text_spans.append(
                (
                    start,
                    start + n_characters,
                    language,
                    0.0 if language == UNDETERMINED_LANGUAGE else score,
                )
            )
        return spans

    def _sums_between(self, texts: pa.Array, boundaries: np.ndarray) -> np.ndarray:
        """Sum per-byte probabilities between consecutive boundaries, given as offsets into the concatenated texts."""
        sums = np.zeros((len(boundaries) - 1, len(self.languages)))
        byte_offset = 0
        for _, symbols in iter_byte_windows(
            texts, WINDOW_BYTES, 0, SCORING_BATCH_WINDOWS
        ):
            byte_probabilities = self.network.label(symbols).transpose(2, 0, 1)[
                symbols.T != PAD_SYMBOL
            ]
            segment_ids = (
                boundaries.searchsorted(
                    byte_offset + np.arange(len(byte_probabilities)), "right"
                )
                - 1
            )
            run_starts = find_run_starts(segment_ids)
            sums[segment_ids[run_starts]] += np.add.reduceat(
                byte_probabilities, run_starts, dtype=float
            )
            byte_offset += len(byte_probabilities)
        return sums


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    language: str = "lang",
    n_units: int = 16,
    training: TrainingConfig = TrainingConfig(),
) -> LanguageModel:
    """Train a language classifier on a sample of ``docs`` whose size is limited by ``training``.

    Rows with a null language, a null text or a text without letters are ignored, and duplicate
    rows count once. Languages are weighted equally. If there are no valid rows, the model only predicts
    ``und``.
    """
    examples = docs.select(
        F.col(text).alias("text"), F.col(language).cast("string").alias("label")
    )
    sampled_df, class_counts = sample_per_class(examples, "text", training)
    sampled_df = sampled_df.filter(_has_letter("text")).withColumn(
        "text", F.col("text").cast("binary")
    )
    texts_by_language = collect_texts(sampled_df, len(class_counts), training)
    rng = np.random.default_rng(training.seed)
    network = BidirectionalGru.random(n_units, max(len(texts_by_language), 1), rng)
    if len(texts_by_language) > 1:
        data, offsets = concat_text_bytes(
            pa.concat_arrays(list(texts_by_language.values()))
        )
        class_offsets = np.cumsum([0, *map(len, texts_by_language.values())])

        def compute_batch_gradients() -> tuple[np.ndarray, ...]:
            classes = rng.integers(len(texts_by_language), size=TRAINING_BATCH_WINDOWS)
            text_indices = rng.integers(
                class_offsets[classes], class_offsets[classes + 1]
            )
            text_starts = offsets[text_indices]
            text_ends = offsets[text_indices + 1]
            window_starts = rng.integers(
                text_starts,
                np.maximum(text_starts, text_ends - WINDOW_BYTES // 2),
                endpoint=True,
            )
            return network.gradients(
                extract_windows(data, window_starts, text_ends, WINDOW_BYTES), classes
            )

        optimize_with_adam(network, compute_batch_gradients, training)
    return LanguageModel(tuple(texts_by_language) or (UNDETERMINED_LANGUAGE,), network)


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the whole text, and its probability ``lang_score``.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model had no
    training data. Ties resolve to the language that sorts first. Each prediction depends only on the row's full
    text, so duplicate rows are kept with identical results and nulls in other columns have no effect. Existing
    output columns are overwritten, and empty input gives an empty result. No shuffle is required.
    """

    def predict_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        probabilities = model.probabilities(texts)
        scores = probabilities.max(axis=1)
        languages = np.where(
            scores > 0,
            np.take(model.languages, probabilities.argmax(axis=1)),
            UNDETERMINED_LANGUAGE,
        )
        return languages, np.where(languages == UNDETERMINED_LANGUAGE, 0, scores)

    return with_batch_columns(
        docs,
        _scorable_bytes(text),
        predict_batch,
        "lang_pred string, lang_score double",
    )


def detect_language_spans(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_spans``, which splits the whole text wherever the predicted language changes between sentences.

    Each span has zero-based ``start`` and ``end`` character offsets (end exclusive), its ``lang`` and that
    language's mean probability ``score``. Null texts and texts without letters have no spans. Ties, long
    texts, duplicate rows, an existing output column and empty input are handled as in ``identify_language``.
    """
    return with_batch_columns(
        docs,
        _scorable_bytes(text),
        lambda texts: [model.spans(texts)],
        f"lang_spans array<{SPAN_SCHEMA}>",
    )


def _scorable_bytes(text: str) -> Column:
    return F.when(_has_letter(text), F.col(text).cast("binary"))


def _has_letter(text: str) -> Column:
    return F.col(text).rlike(r"\p{L}")
