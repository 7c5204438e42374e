"""Window functions and recurrences over ordered series of any length.

A short series is a single window partition. A long one is split into segments, each prefixed with
overlap rows: copies of the preceding rows along with their running totals. The same window
expressions then handle both cases in one shuffle, and the overlap rows are dropped at the end.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelcast.operators.segments import SEGMENT, GroupSegmenter
from panelcast.sources.folders import materialize

POSITION = "_position"
IS_OVERLAP_COPY = "_copy"
RESUME_PREFIX = "_resume_"

# Covers one block of the decayed sums used by 14- and 28-row exponential moving averages.
LOOKBACK_ROWS = 4096
# Weights within a block span at most e^320, which neither overflows nor underflows a double.
BLOCK_LOG_RANGE = 320
# Larger terms are divided by this value and summed separately, as block scaling could overflow them.
LARGE_MAGNITUDE = 2.0**512


@dataclass(frozen=True)
class OrderedSeries:
    """A DataFrame partitioned for ordered window computations per key.

    A series can resume from an earlier computation: if the first row has a column
    ``RESUME_PREFIX + name``, it seeds the running total, decayed sum or forward-filled column ``name``.
    """

    rows: DataFrame
    segments: GroupSegmenter
    value: str
    lookback: int
    blocks: tuple[str, ...] = ()

    @classmethod
    def open(
        cls,
        df: DataFrame,
        segments: GroupSegmenter,
        value_col: str,
        totals: Mapping[str, Column] | None = None,
        lookback: int = LOOKBACK_ROWS,
    ) -> Self:
        """Partition ``df``, adding a 1-based ``POSITION`` and a running sum for each of ``totals``.

        Windows may look up to ``lookback`` rows back at ``value_col``, the order columns,
        the totals and any column derived from them.
        """
        series = cls(segments.assign(df), segments, value_col, lookback)
        increments = {
            name: series._resumed(name, increment)
            for name, increment in (totals or {}).items()
        }
        increments[POSITION] = F.lit(1)
        series = series.add({IS_OVERLAP_COPY: F.lit(False)})
        if not segments.is_split:
            series = replace(series, rows=segments.spread(series.rows))
            return series.add(
                {
                    name: series._running_sum(increment)
                    for name, increment in increments.items()
                }
            )

        combined_df = series.rows.unionByName(
            series._copies(increments), allowMissingColumns=True
        )
        return replace(series, rows=segments.spread(combined_df)).add(
            {
                name: F.coalesce(F.last(name, True).over(series.running), F.lit(0))
                + series._running_sum(F.when(~F.col(IS_OVERLAP_COPY), increment))
                for name, increment in increments.items()
            }
        )

    @property
    def window(self) -> WindowSpec:
        """The ordered window over each series. Ordering by block number first only avoids an extra sort."""
        order_cols = (*self.blocks[-1:], *self.segments.order)
        return Window.partitionBy(*self.segments.partition).orderBy(*order_cols)

    @property
    def running(self) -> WindowSpec:
        """The window frame from the start of the segment to the current row."""
        return self.window.rowsBetween(Window.unboundedPreceding, 0)

    def trailing(self, size: int) -> WindowSpec:
        """Return a window frame of the current row and the ``size - 1`` preceding rows."""
        self._require_lookback(size - 1)
        return self.window.rowsBetween(1 - size, 0)

    def lag(self, name: str, offset: int = 1) -> Column:
        """Return the named column lagged by ``offset`` rows."""
        self._require_lookback(offset)
        return F.lag(name, offset).over(self.window)

    def add(self, columns: Mapping[str, Column]) -> Self:
        """Add or replace columns."""
        return replace(self, rows=self.rows.withColumns(dict(columns)))

    def add_decayed_sums(self, terms: Mapping[str, tuple[Column, float]]) -> Self:
        """Add a running sum for each ``(term, decay)``, weighting every term by decay^age.

        Scaling a term by decay^-position turns the recurrence into a running sum. To avoid overflow,
        the scale resets for each block of rows, and each block carries over the previous block's sum.
        Older terms have weights below e^-80, far below double precision.
        """
        series = self
        for size in sorted({_block_size(decay) for _, decay in terms.values()}):
            block_terms = {
                name: term
                for name, term in terms.items()
                if _block_size(term[1]) == size
            }
            series = series._add_blocked_sums(block_terms, size)
        return series

    def add_held(self, columns: Mapping[str, Column]) -> Self:
        """Add columns whose nulls are forward-filled with the last non-null value, with no lookback limit."""
        masked_cols = {
            name: F.when(~F.col(IS_OVERLAP_COPY), self._resumed(name, c))
            for name, c in columns.items()
        }
        unfilled = self.add(masked_cols)
        filled = unfilled.add(
            {name: F.last(name, True).over(self.running) for name in columns}
        )
        if not self.segments.is_split:
            return filled

        partition_cols = self.segments.partition
        last_values_df = (
            unfilled.rows.filter(self.segments.is_long)
            .groupBy(*partition_cols)
            .agg(*(_last_non_null(name).alias(name) for name in columns))
        )
        carryover_cols = {
            f"_opening_{n}": F.last(n, True).over(self._earlier_segments)
            for n in columns
        }
        carryover_df = F.broadcast(
            last_values_df.withColumns(carryover_cols).drop(*columns)
        )
        filled_df = filled.rows.join(carryover_df, partition_cols, "left").withColumns(
            {name: F.coalesce(name, f"_opening_{name}") for name in columns}
        )
        return replace(self, rows=filled_df.select(*filled.rows.columns))

    def tail(self, size: int) -> Self:
        """Keep the last ``size`` rows of each segment, so later windows skip rows that are not needed."""
        return self._where(F.lead(POSITION, size).over(self.window).isNull())

    def since(self, condition: Column, lead_in: int) -> Self:
        """Keep the rows starting ``lead_in`` rows before the first one that matches the condition."""
        full_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        first_position = F.min(F.when(condition, F.col(POSITION))).over(full_window)
        return self._where(F.col(POSITION) >= first_position - lead_in)

    def close(self) -> DataFrame:
        """Return the original rows with the added columns, dropping overlap rows and helper columns."""
        return self.rows.filter(~F.col(IS_OVERLAP_COPY)).drop(
            IS_OVERLAP_COPY, SEGMENT, POSITION, *self.blocks
        )

    def last_rows(self, columns: Sequence[str]) -> DataFrame:
        """Return each series' length as ``n_rows``, with the given columns from its last row."""
        last_row = F.max_by(
            F.struct(F.col(POSITION).alias("n_rows"), *columns), POSITION
        )
        return (
            self.tail(1)
            .rows.filter(~F.col(IS_OVERLAP_COPY))
            .groupBy(*self.segments.keys)
            .agg(last_row.alias("_last"))
            .select(*self.segments.keys, "_last.*")
        )

    @property
    def _earlier_segments(self) -> WindowSpec:
        segment_window = Window.partitionBy(*self.segments.keys).orderBy(SEGMENT)
        return segment_window.rowsBetween(Window.unboundedPreceding, -1)

    def _where(self, condition: Column) -> Self:
        return replace(
            self,
            rows=self.rows.withColumn("_kept", condition).filter("_kept").drop("_kept"),
        )

    def _running_sum(self, increment: Column) -> Column:
        return F.coalesce(F.sum(increment).over(self.running), F.lit(0))

    def _resumed(self, name: str, value: Column) -> Column:
        return (
            F.coalesce(RESUME_PREFIX + name, value)
            if RESUME_PREFIX + name in self.rows.columns
            else value
        )

    def _require_lookback(self, offset: int) -> None:
        if offset > self.lookback:
            raise ValueError(
                f"open the series with a lookback of at least {offset} rows"
            )

    def _copies(self, increments: Mapping[str, Column]) -> DataFrame:
        """Build the overlap rows: each segment's last rows and running totals, assigned to later segments."""
        keys = self.segments.keys
        partition_cols = self.segments.partition
        resume_cols = [
            name for name in self.rows.columns if name.startswith(RESUME_PREFIX)
        ]
        tails_df = materialize(
            self.rows.filter(self.segments.is_long)
            .withColumns(
                {
                    name: self._running_sum(increment)
                    for name, increment in increments.items()
                }
            )
            .withColumn(
                IS_OVERLAP_COPY,
                F.lead(SEGMENT, max(self.lookback, 1)).over(self.window).isNull(),
            )
            .filter(IS_OVERLAP_COPY)
            .select(
                *partition_cols,
                *self.segments.order,
                self.value,
                *resume_cols,
                *increments,
                IS_OVERLAP_COPY,
            )
        )
        offsets = {
            f"_offset_{name}": F.coalesce(
                F.sum(name).over(self._earlier_segments), F.lit(0)
            )
            for name in increments
        }
        key_window = Window.partitionBy(*keys)
        # If the next segment is shorter than the lookback, the tail is also copied to later segments.
        overlap_window = key_window.orderBy("_end").rangeBetween(0, self.lookback)
        destinations_df = (
            tails_df.groupBy(*partition_cols)
            .agg(*(F.max_by(name, POSITION).alias(name) for name in increments))
            .withColumns(
                {**offsets, "_next": F.lead(SEGMENT).over(key_window.orderBy(SEGMENT))}
            )
            .withColumn("_end", F.col(f"_offset_{POSITION}") + F.col(POSITION))
            .select(
                *partition_cols,
                *offsets,
                F.collect_list("_next").over(overlap_window).alias("_to"),
            )
        )
        return (
            tails_df.join(F.broadcast(destinations_df), partition_cols)
            .withColumns(
                {name: F.col(f"_offset_{name}") + F.col(name) for name in increments}
            )
            .withColumn(SEGMENT, F.explode("_to"))
            .drop("_to", *offsets)
        )

    def _add_blocked_sums(
        self, terms: Mapping[str, tuple[Column, float]], size: int
    ) -> Self:
        self._require_lookback(size)
        block_col = f"_block_{size}"
        block_offset = F.col(POSITION) - F.col(block_col) * size
        scales = {
            name: F.pow(F.lit(decay), size // 2 - block_offset)
            for name, (_, decay) in terms.items()
        }
        block_window = (
            Window.partitionBy(*self.segments.partition, block_col)
            .orderBy(*self.segments.order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        series = replace(self, blocks=(*self.blocks, block_col)).add(
            {block_col: F.floor(F.col(POSITION) / size)}
        )
        preceding_window = series.window.rowsBetween(Window.unboundedPreceding, -1)
        block_sums, decayed_sums = {}, {}
        for name, (term, decay) in terms.items():
            value = F.zeroifnull(self._resumed(name, term))
            small_value = F.when(F.abs(value) <= LARGE_MAGNITUDE, value).otherwise(0.0)
            parts = {
                "ordinary": small_value,
                "huge": (value - small_value) / LARGE_MAGNITUDE,
            }
            block_sums[name] = F.struct(
                *(
                    F.sum(part * scales[name]).over(block_window).alias(n)
                    for n, part in parts.items()
                )
            )
            carryover = F.last(
                F.when(block_offset == size - 1, F.col(name)), True
            ).over(preceding_window)
            small_sum, large_sum = (
                (F.col(name)[n] + F.zeroifnull(carryover[n] * decay**size))
                / scales[name]
                for n in parts
            )
            decayed_sums[name] = small_sum + large_sum * LARGE_MAGNITUDE
        return series.add(block_sums).add(decayed_sums)


def _block_size(decay: float) -> int:
    """Return the largest power of four that ``BLOCK_LOG_RANGE`` allows, so similar decays share blocks."""
    if not 0 < decay < 1:
        raise ValueError(f"a decay must lie strictly between 0 and 1, not {decay}")
    return 4 ** max(int(math.log(BLOCK_LOG_RANGE / -math.log(decay), 4)), 0)


def _last_non_null(name: str) -> Column:
    return F.max_by(name, F.when(F.col(name).isNotNull(), F.col(POSITION)))
