"""Mix sources into a single training order whose proportions follow a time-varying curriculum.

Each source's share is integrated over training time, which gives its cumulative token demand and, at
the end of training, its token target. The source's documents are shuffled and concatenated, repeating
for multiple epochs if the target requires it. Inverting the demand curve at a document's token offset
gives its training position, and a range sort by that position interleaves all sources.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.cleaning import unique_column_name
from panelcast.llm.frames import (
    hash_range_bucket,
    get_shuffle_partitions,
    split_skewed_partitions,
)
from panelcast.sources.folders import materialize
from panelcast.sources.tables import collect_at_most, create_small_table

Source = str | None

MAX_SOURCES = 100_000
RANGES_PER_PARTITION = 4
# A quadratic curve over one span of the schedule: its initial value, its initial rate, and the rate's slope.
CURVE_SCHEMA = "struct<start: double, rate: double, slope: double>"
DEMAND_SCHEMA = f"struct<size: long, target: double, spans: array<struct<own: {CURVE_SCHEMA}, all: {CURVE_SCHEMA}>>>"


@dataclass(frozen=True)
class MixingSchedule:
    """Per-source weights at ``times`` (training progress from 0 to 1); shares are linearly interpolated."""

    times: Sequence[float]
    weights: Mapping[Source, Sequence[float]]

    def __post_init__(self) -> None:
        if (self.times[0], self.times[-1]) != (0, 1) or any(
            a >= b for a, b in pairwise(self.times)
        ):
            raise ValueError("the times must rise from 0 to 1")
        if any(
            len(values) != len(self.times) or min(values) < 0
            for values in self.weights.values()
        ):
            raise ValueError("every source needs a weight of at least 0 for each time")

    @classmethod
    def warming_up(cls, weights: Mapping[Source, float], until: float = 0.2) -> Self:
        """Build a schedule that starts uniform, is constant after ``until``, and averages to ``weights``.

        If a uniform warmup alone would exceed a source's weight, the start is only as uniform as the weights allow.
        """
        shares = _safe_divide(
            np.array(list(weights.values()), float), sum(weights.values())
        )
        uniformity = min(1, shares.min(initial=1) * len(shares) * (2 / until - 1))
        initial_shares = shares + uniformity * (1 / max(len(shares), 1) - shares)
        final_shares = (shares - initial_shares * until / 2) / (1 - until / 2)
        return cls(
            (0, until, 1),
            dict(zip(weights, zip(initial_shares, final_shares, final_shares))),
        )

    def shares(self, sources: Sequence[Source]) -> np.ndarray:
        """Return normalised shares with shape (sources, times); sources missing from the schedule get 0."""
        zero_weights = [0.0] * len(self.times)
        weights = np.reshape(
            [self.weights.get(source, zero_weights) for source in sources],
            (-1, len(zero_weights)),
        )
        return _safe_divide(weights, weights.sum(axis=0))


def word_count(text: str) -> Column:
    """Count the words separated by ASCII whitespace; null text counts as 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def allocate_capped_budget(
    budget: float, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate a budget in proportion to ``weights``, redistributing any excess until no cap is exceeded."""
    is_capped = np.zeros(len(weights), bool)
    while True:
        allocation = _safe_divide(
            (budget - caps[is_capped].sum()) * weights, weights[~is_capped].sum()
        )
        exceeds_cap = ~is_capped & (allocation > caps)
        if not exceeds_cap.any():
            return np.where(is_capped, caps, allocation)
        is_capped |= exceeds_cap


def assign_positions(
    docs: DataFrame,
    schedule: MixingSchedule | Callable[[list[Source]], MixingSchedule],
    size: Column,
    source: str = "source",
    key: str = "doc_id",
    budget: float | None = None,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, the source's ``target`` and the row's training ``positions``.

    ``size`` is a row's token count, and ``budget`` the token count of the whole run, which defaults to
    the corpus size. Each target is capped at ``max_epochs`` times the source's size. A row gets one
    position, in tokens from the start of training, for each epoch in which its midpoint falls within the
    target, so a source deviates from its target by at most half a document. ``schedule`` may be a callable
    that receives the sources found, in code point order with null last. More than ``MAX_SOURCES`` sources
    raise an error.

    Null is treated as a regular source. Rows with a null or non-positive size, and sources with zero
    weight, get no positions. Duplicate rows and rows with null keys count as separate documents. The result
    is independent of partitioning, except that rows with the same source, key and size may swap positions;
    large groups of such rows are split across tasks. Documents are never split, regardless of length.
    Existing columns with the four output names are replaced, and empty input gives empty output.
    """
    source_col, hash_col, bucket_col, offset_col, demand_col = (
        unique_column_name(docs, prefix)
        for prefix in ("origin", "draw", "line", "before", "demand")
    )
    df = docs.withColumns(
        {
            source_col: F.col(source).cast("string"),
            "size": F.greatest(size.cast("long"), F.lit(0)),
        }
    )
    df = df.withColumn(hash_col, F.xxhash64(F.lit(seed), key, "size"))
    # Bucket each source by hash range so that the cumulative sum of a skewed source is spread over many tasks.
    n_ranges = RANGES_PER_PARTITION * get_shuffle_partitions(docs)
    df, _ = split_skewed_partitions(
        df.withColumn(bucket_col, hash_range_bucket(F.col(hash_col), n_ranges)),
        bucket_col,
        F.col(hash_col),
        key,
    )
    df = df.withColumn(
        bucket_col, F.struct(source_col, F.col(bucket_col).alias("range"))
    )
    bucket_sizes = materialize(df.groupBy(bucket_col).agg(F.sum("size").alias("size")))
    totals = collect_at_most(
        bucket_sizes.groupBy(F.col(bucket_col)[source_col]).sum("size"),
        MAX_SOURCES,
        "sources",
    )
    sizes = dict(sorted(totals, key=lambda total: (total[0] is None, total[0])))

    schedule = schedule(list(sizes)) if callable(schedule) else schedule
    demands = _compute_demands(
        sizes, schedule, sum(sizes.values()) if budget is None else budget, max_epochs
    )
    demands = create_small_table(
        docs.sparkSession,
        zip(sizes, demands),
        f"{source_col} string, {demand_col} {DEMAND_SCHEMA}",
    )

    source_window = Window.partitionBy(F.col(bucket_col)[source_col]).orderBy(
        F.col(bucket_col)["range"]
    )
    bucket_offsets = bucket_sizes.select(
        bucket_col, _cumulative_size_before(source_window).alias(offset_col)
    )
    bucket_window = Window.partitionBy(bucket_col).orderBy(hash_col, key, "size")
    joined = df.join(bucket_offsets, bucket_col).withColumn(
        offset_col, F.col(offset_col) + _cumulative_size_before(bucket_window)
    )
    joined = joined.drop(source_col).join(
        F.broadcast(demands),
        F.col(bucket_col)[source_col].eqNullSafe(F.col(source_col)),
    )
    demand = F.col(demand_col)
    new_cols = {
        "source_size": demand["size"],
        "target": demand["target"],
        "positions": _compute_positions(demand, F.col(offset_col)),
    }
    return joined.withColumns(new_cols).drop(
        source_col, hash_col, bucket_col, offset_col, demand_col
    )


def build_training_order(assigned: DataFrame, key: str = "doc_id") -> DataFrame:
    """Explode the output of ``assign_positions`` to one row per ``position``, sorted by position and key."""
    return (
        assigned.withColumn("position", F.explode("positions"))
        .drop("positions")
        .orderBy("position", key)
    )


def _compute_demands(
    sizes: Mapping[Source, int],
    schedule: MixingSchedule,
    budget: float,
    max_epochs: float,
) -> list[tuple]:
    """Return one ``DEMAND_SCHEMA`` tuple per source.

    Each span holds two cumulative curves: the fraction of the source's target, and the tokens of all sources.
    """
    shares = schedule.shares(list(sizes))
    span_lengths = np.diff(schedule.times)
    areas = span_lengths * (shares[:, :-1] + shares[:, 1:]) / 2
    targets = allocate_capped_budget(
        budget, areas.sum(axis=1), max_epochs * np.array(list(sizes.values()), float)
    )
    curves = np.stack(
        [areas.cumsum(axis=1) - areas, shares[:, :-1], np.diff(shares) / span_lengths],
        axis=-1,
    )
    curves = _safe_divide(curves, areas.sum(axis=1)[:, None, None])
    total_curve = np.tensordot(targets, curves, 1)
    return [
        (
            size,
            target,
            [
                (tuple(curve[span]), tuple(total_curve[span]))
                for span in np.flatnonzero(area)
            ],
        )
        for size, target, curve, area in zip(sizes.values(), targets, curves, areas)
    ]


def _compute_positions(demand: Column, offset: Column) -> Column:
    """For each epoch that includes the row, compute the cumulative token demand of all sources at its midpoint."""
    midpoint = offset + F.col("size") / 2

    def position_in_epoch(epoch: Column) -> Column:
        progress = (epoch * demand["size"] + midpoint) / demand["target"]
        span = F.element_at(
            F.filter(demand["spans"], lambda span: span["own"]["start"] < progress), -1
        )
        curve = span["own"]
        total_curve = span["all"]
        delta = progress - span["own"]["start"]
        # Solve rate * t + slope * t² / 2 = delta, using the form that stays valid when the slope is 0.
        time = (
            2
            * delta
            / (
                curve["rate"]
                + F.sqrt(
                    F.greatest(
                        curve["rate"] ** 2 + 2 * curve["slope"] * delta, F.lit(0)
                    )
                )
            )
        )
        return total_curve["start"] + time * (
            total_curve["rate"] + time * total_curve["slope"] / 2
        )

    last_epoch = F.ceil((demand["target"] - midpoint) / demand["size"]) - 1
    is_sampled = (F.col("size") > 0) & (midpoint < demand["target"])
    return F.when(
        is_sampled, F.transform(F.sequence(F.lit(0), last_epoch), position_in_epoch)
    ).otherwise(F.array())


def _cumulative_size_before(window: Window) -> Column:
    return F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, 0)) - F.col(
        "size"
    )


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.zeros(np.shape(numerator)), where=denominator > 0
    )
