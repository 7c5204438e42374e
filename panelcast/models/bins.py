"""Compute candidate split thresholds and encode training rows with at most one byte per column."""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from panelcast.models.inputs import MISSING_SENTINEL, QUANTILES, rare_value_thresholds
from panelcast.models.levels import BitField, bits_for_bins

CHUNK_ROWS = 2**15
SLICE_ROWS = 2**10
# Approximate number of weighted points in a column's quantile sketch, and the minimum per chunk.
SKETCH_POINTS_PER_COLUMN = 2**16
SKETCH_POINTS_PER_CHUNK = 32
BIN_EDGES_SCHEMA = "place long, edges array<double>, rare array<double>"


@dataclass(frozen=True, eq=False)
class FeatureBins:
    """The source feature index and upper bin edges of each binned column. The last bin is unbounded."""

    sources: Sequence[int]
    edges: Sequence[np.ndarray]

    @classmethod
    def at_midpoints(cls, examples: DataFrame, n_rows: int, n_bins: int) -> Self:
        """Compute roughly equal-frequency bins from the ``cells`` of all rows, using MLlib's midpoint rule.

        Each rare-value threshold is appended as a two-bin column, like the indicators in ``InputSpec``.
        """

        def compute_edges(sketch: pa.Table) -> pa.Table:
            values, weights = (
                np.frombuffer(b"".join(sketch["points"].to_pylist())).reshape(-1, 2).T
            )
            values, inverse = np.unique(values, return_inverse=True)
            ranks = np.bincount(inverse, weights).cumsum()
            edges = _midpoint_thresholds(values, ranks, n_bins)
            rare = _rare_thresholds(values, ranks)
            arrays = {
                key: pa.array([cuts], pa.list_(pa.float64()))
                for key, cuts in (("edges", edges), ("rare", rare))
            }
            return pa.table({"place": sketch["place"][:1], **arrays})

        compute_sketch = partial(
            _compute_sketch_points, math.ceil(n_rows / SKETCH_POINTS_PER_COLUMN)
        )
        sketch_df = examples.select("cells").mapInArrow(
            compute_sketch, "place long, points binary"
        )
        edge_rows = sorted(
            sketch_df.groupBy("place")
            .applyInArrow(compute_edges, BIN_EDGES_SCHEMA)
            .collect()
        )
        columns = [(source, edges) for source, edges, _ in edge_rows]
        columns += [
            (source, [threshold]) for source, _, rare in edge_rows for threshold in rare
        ]
        return cls(
            [source for source, _ in columns], [np.array(edges) for _, edges in columns]
        )

    @classmethod
    def at_quantiles(cls, examples: DataFrame, n_columns: int, n_bins: int) -> Self:
        """Compute quantile bins from the non-missing ``cells`` of all rows, reserving the last bin for nulls."""
        values = examples.select(F.posexplode("cells").alias("column", "value")).filter(
            F.abs("value") < MISSING_SENTINEL
        )
        probabilities = np.linspace(0, 1, max(n_bins, 4) - 1)[1:-1].tolist()
        by_column = dict(
            values.groupBy("column")
            .agg(F.percentile_approx("value", probabilities))
            .collect()
        )
        quantiles = (by_column.get(column, [0.0]) for column in range(n_columns))
        edges = [
            np.unique([math.nextafter(cuts[0], -math.inf), *cuts, MISSING_SENTINEL / 2])
            for cuts in quantiles
        ]
        return cls(range(n_columns), edges)

    def columns_of(self, feature_indices: Sequence[int]) -> list[int]:
        """Return the binned column indices of the given features in order, then those of their rare-value columns."""
        selected = set(feature_indices)
        return list(
            dict.fromkeys(
                [
                    *feature_indices,
                    *(i for i, src in enumerate(self.sources) if src in selected),
                ]
            )
        )

    @cached_property
    def fields(self) -> list[BitField]:
        """Each column's bit field in a binned row. Columns with few bins share a byte and are aggregated together."""
        fields, used_bits = [], [0] * len(self.edges)
        for n_bins in (len(edges) + 1 for edges in self.edges):
            byte = next(
                i
                for i, n_used in enumerate(used_bits)
                if n_used + bits_for_bins(n_bins) <= 8
            )
            fields.append((byte, used_bits[byte], n_bins))
            used_bits[byte] += bits_for_bins(n_bins)
        return fields

    def blocks(self, examples: DataFrame, n_partitions: int, block_rows: int) -> RDD:
        """Return row blocks of binned ``cells`` (bytes by rows) and ``labels`` (models by rows, NaN for null).

        Rows are binned before the shuffle, then sorted so that sums don't depend on the input file layout.
        """
        n_bytes = 1 + max((byte for byte, _, _ in self.fields), default=0)

        def encode_bins(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in _iter_chunks(batches, CHUNK_ROWS):
                features, bins = _to_filled_matrix(chunk["cells"]), np.zeros(
                    (len(chunk), n_bytes), np.uint8
                )
                for source, edges, (byte, shift, _) in zip(
                    self.sources, self.edges, self.fields
                ):
                    bins[:, byte] |= (
                        edges.searchsorted(features[source]).astype(np.uint8) << shift
                    )
                yield from pa.table(
                    {"bins": [row.tobytes() for row in bins], "labels": chunk["labels"]}
                ).to_batches()

        binned_df = examples.mapInArrow(
            encode_bins, "bins binary, labels array<double>"
        )
        sorted_df = binned_df.repartition(n_partitions).sortWithinPartitions(
            "labels", "bins"
        )
        packed_df = sorted_df.mapInArrow(
            partial(_pack_blocks, block_rows), "n_rows long, bins binary, labels binary"
        )
        return packed_df.rdd.map(_unpack_block)


def _iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_rows: int
) -> Iterator[pa.Table]:
    buffer = None
    for table in map(pa.table, batches):
        buffer = table if buffer is None else pa.concat_tables([buffer, table])
        while len(buffer) >= chunk_rows:
            yield buffer[:chunk_rows]
            buffer = buffer[chunk_rows:]
    if buffer:
        yield buffer


def as_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists of doubles to a columns-by-rows matrix, with NaN for null."""
    return np.ascontiguousarray(
        pc.list_flatten(lists).to_numpy().reshape(len(lists), -1).T
    )


def _to_filled_matrix(features: pa.ChunkedArray) -> np.ndarray:
    """Like ``as_matrix``, but fill nulls with ``MISSING_SENTINEL``. Works in slices to avoid a second full copy."""
    matrix = np.empty((len(features[0]), len(features)))
    for start in range(0, len(features), SLICE_ROWS):
        values = as_matrix(features[start : start + SLICE_ROWS])
        matrix[:, start : start + SLICE_ROWS] = np.where(
            np.abs(values) < MISSING_SENTINEL, values, MISSING_SENTINEL
        )
    return matrix


def _compute_sketch_points(
    step: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each column's (median, count) per run of ``step`` sorted values. Extremes and nulls get separate runs."""
    for chunk in _iter_chunks(batches, CHUNK_ROWS):
        for column, values in enumerate(
            map(np.sort, _to_filled_matrix(chunk["cells"]))
        ):
            n_valid = values.searchsorted(MISSING_SENTINEL)
            n_runs = max(math.ceil(n_valid / step), SKETCH_POINTS_PER_CHUNK)
            bounds = np.union1d(
                np.arange(n_runs + 1) * n_valid // n_runs,
                [1, max(n_valid - 1, 0), len(values)],
            )
            points = np.column_stack(
                [values[(bounds[:-1] + bounds[1:]) // 2], np.diff(bounds)]
            )
            yield pa.record_batch({"place": [column], "points": [points.tobytes()]})


def _midpoint_thresholds(
    values: np.ndarray, ranks: np.ndarray, n_bins: int
) -> list[float]:
    """Return the midpoints between distinct values whose ``ranks`` best approximate equal-frequency bins."""
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= n_bins:
        return midpoints.tolist()
    midpoint_ranks = (ranks[:-1] + ranks[1:]) / 2
    indices = [-1]
    for nearest in midpoint_ranks.searchsorted(
        np.full(n_bins - 1, ranks[-1] / n_bins).cumsum(), "right"
    ):
        indices.append(max(nearest, indices[-1] + 1))
    return midpoints[[i for i in indices[1:] if i < len(midpoints)]].tolist()


def _rare_thresholds(values: np.ndarray, ranks: np.ndarray) -> list[float]:
    n_valid = ranks[values < MISSING_SENTINEL].max(initial=0)
    quantiles = values[ranks.searchsorted(np.multiply(QUANTILES, n_valid))].tolist()
    return (
        sorted(set(rare_value_thresholds(n_valid / ranks[-1], quantiles)))
        if n_valid
        else []
    )


def _pack_blocks(
    block_rows: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _iter_chunks(batches, block_rows):
        bins = b"".join(block["bins"].to_numpy())
        labels = as_matrix(block["labels"]).tobytes()
        yield pa.record_batch(
            {"n_rows": [len(block)], "bins": [bins], "labels": [labels]}
        )


def _unpack_block(block: Row) -> tuple[np.ndarray, np.ndarray]:
    bins = np.frombuffer(block.bins, np.uint8).reshape(block.n_rows, -1)
    return bins.T.copy(), np.frombuffer(block.labels).reshape(-1, block.n_rows)
