"""Histogram aggregation and split finding for one level of a boosted tree.

Node n has children 2n + 1 and 2n + 2. Each histogram bin is a complex number holding the residual sum in its
real part and the row count in its imaginary part, so one addition updates both. A node's histogram
concatenates the bins of all its columns.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

MAX_BINS = 256
# A node's index within its level must fit in one byte.
MAX_DEPTH = 8
# Gains this close differ only by floating-point summation order. Ties go to the first column and bin.
TIE_TOLERANCE = 1e-10

# A column's byte index and bit offset in a binned row, and its number of bins.
BitField = tuple[int, int, int]
# The column and last left bin of each node in the completed levels. None routes all rows left.
Splits = list[tuple[int, int] | None]
# The splits, and a leaf value for each position in the level below them.
Tree = tuple[Splits, list[float]]
# A node's total and, if it is worth splitting, the column, the last left bin and the left child's total.
SplitChoice = tuple[complex, tuple[int, int, complex] | None]
# A bitmap of a level's non-zero bins, followed by their residual sums and row counts.
PackedHistogram = tuple[np.ndarray, np.ndarray, np.ndarray]


class TreeLevel(NamedTuple):
    """The ``nodes`` below ``splits`` for which a model needs histograms.

    ``recent`` holds the trees not yet applied to the stored errors. If the root histogram is known up to a
    ``correction`` tree, that tree's values are summed instead, without row counts; most of them are 0.
    """

    columns: list[BitField]
    recent: list[Tree]
    splits: Splits
    nodes: list[int]
    is_logistic: bool
    min_leaf_rows: int
    least_gain: float
    correction: Tree | None = None

    @property
    def n_sums(self) -> int:
        """The total number of histogram bins across all nodes and columns."""
        return len(self.nodes) * sum(n_bins for _, _, n_bins in self.columns)


def bits_for_bins(n_bins: int) -> int:
    """Return the number of bits needed to encode ``n_bins`` bins."""
    return max(n_bins - 1, 1).bit_length()


def apply_pending_trees(
    level: TreeLevel, bins: np.ndarray, errors: np.ndarray
) -> np.ndarray:
    """Subtract the predictions of the trees in ``level.recent`` from the rows' errors."""
    for splits, leaf_values in level.recent:
        errors = errors - np.take(leaf_values, _route_rows(splits, level.columns, bins))
    return errors


def init_histograms(level: TreeLevel) -> dict[int, np.ndarray]:
    """Allocate a zeroed histogram, indexed by node and byte value, for each byte used by the level's columns."""
    used_bytes = {byte for byte, _, _ in level.columns}
    return dict(
        zip(
            used_bytes,
            np.zeros((len(used_bytes), len(level.nodes) * MAX_BINS), complex),
        )
    )


def accumulate_histograms(
    sums: dict[int, np.ndarray],
    level: TreeLevel,
    bins: np.ndarray,
    errors: np.ndarray,
    signs: np.ndarray | None,
) -> None:
    """Add a block's residuals to ``sums`` from ``init_histograms``. A NaN error marks a row the model doesn't use."""
    if level.correction:
        _add_corrections(sums, level, bins, errors)
        return
    slots = [0] * (len(level.splits) + 1)
    for slot, node in enumerate(level.nodes, start=1):
        slots[node - len(level.splits)] = slot
    slots = _route_rows(level.splits, level.columns, bins, slots)
    is_active = (slots > 0) & ~np.isnan(errors)
    rows = slice(None) if is_active.all() else np.flatnonzero(is_active)
    bins = bins if isinstance(rows, slice) else _gather_rows(bins, sums, rows)
    residuals = apply_pending_trees(level, bins, errors[rows])
    if level.is_logistic:
        residuals = signs[rows] - np.tanh(signs[rows] - residuals)
    node_offsets = (slots[rows] - 1).astype(np.uint16) * MAX_BINS
    increments = residuals + 1j
    indices = np.empty(len(node_offsets), np.intp)
    for byte, histogram in sums.items():
        indices[:] = node_offsets + bins[byte] if len(level.nodes) > 1 else bins[byte]
        np.add.at(histogram, indices, increments)


def to_column_histograms(level: TreeLevel, sums: dict[int, np.ndarray]) -> np.ndarray:
    """Convert per-byte histograms to one histogram per node, indexed by column and bin."""
    histograms = []
    for byte, shift, n_bins in level.columns:
        histogram = sums[byte].reshape(
            len(level.nodes), -1, 1 << bits_for_bins(n_bins), 1 << shift
        )[:, :, :n_bins]
        histograms.append(
            histogram[:, 0, :, 0]
            if 2 * n_bins > MAX_BINS
            else histogram.sum(axis=(1, 3))
        )
    return np.concatenate(histograms, axis=1)


def packed(sums: np.ndarray) -> PackedHistogram:
    """Compress histograms losslessly for transfer. Small nodes fill few bins, and most counts fit in two bytes."""
    is_nonzero = sums.ravel() != 0
    nonzero_sums = sums.take(np.flatnonzero(is_nonzero))
    counts = nonzero_sums.imag.astype(
        np.min_scalar_type(int(nonzero_sums.imag.max(initial=0)))
    )
    return np.packbits(is_nonzero), nonzero_sums.real.copy(), counts


def merge_histograms(
    level: TreeLevel, partial_histograms: Iterable[PackedHistogram]
) -> np.ndarray:
    """Merge ``packed`` partial histograms into one histogram per node, indexed by column and bin."""
    sums = np.zeros(level.n_sums, complex)
    for bitmap, residuals, counts in partial_histograms:
        nonzero_sums = residuals.astype(complex)
        nonzero_sums.imag = counts
        np.add.at(sums, np.flatnonzero(np.unpackbits(bitmap).view(bool)), nonzero_sums)
    return sums.reshape(len(level.nodes), -1)


def choose_splits(level: TreeLevel, sums: Iterable[np.ndarray]) -> list[SplitChoice]:
    """Find the split that most reduces the squared error for each node's histogram."""
    offsets = np.cumsum([0, *(n_bins for _, _, n_bins in level.columns)])
    return [
        _find_best_split(histogram, offsets, level.min_leaf_rows, level.least_gain)
        for histogram in sums
    ]


def _find_best_split(
    sums: np.ndarray, offsets: np.ndarray, min_leaf_rows: int, min_gain: float
) -> SplitChoice:
    total = complex(sums[: offsets[1]].sum())
    if total.imag < 2 * min_leaf_rows:
        return total, None
    # Mean-centred residuals sum to 0 within each column, so a single cumulative sum covers all columns.
    mean, left = total.real / total.imag, sums.copy()
    left.real -= mean * sums.imag
    left.imag[offsets[1:-1]] -= total.imag
    left = left.cumsum()
    count_products = left.imag * (total.imag - left.imag)
    count_products[count_products < min_leaf_rows * (total.imag - min_leaf_rows)] = (
        np.inf
    )
    gains = np.square(left.real) / count_products
    max_gain = gains.max()
    if not max_gain > min_gain:
        return total, None
    best_idx = int((gains >= max_gain * (1 - TIE_TOLERANCE)).argmax())
    column = int(offsets.searchsorted(best_idx, "right")) - 1
    return total, (
        column,
        best_idx - int(offsets[column]),
        complex(sums[offsets[column] : best_idx + 1].sum()),
    )


def _add_corrections(
    sums: dict[int, np.ndarray], level: TreeLevel, bins: np.ndarray, errors: np.ndarray
) -> None:
    splits, leaf_values = level.correction
    corrections = np.take(leaf_values, _route_rows(splits, level.columns, bins))
    rows = np.flatnonzero((corrections != 0) & ~np.isnan(errors))
    corrections = corrections[rows]
    for byte, histogram in sums.items():
        histogram += np.bincount(
            bins[byte].take(rows, mode="wrap"), corrections, MAX_BINS
        )


def _gather_rows(
    bins: np.ndarray, used_bytes: Iterable[int], rows: np.ndarray
) -> np.ndarray:
    """Select rows from a block, copying only ``used_bytes`` and leaving the rest uninitialised."""
    gathered = np.empty((len(bins), len(rows)), np.uint8)
    for byte in used_bytes:
        bins[byte].take(rows, out=gathered[byte], mode="wrap")
    return gathered


def _route_rows(
    splits: Splits,
    columns: Sequence[BitField],
    bins: np.ndarray,
    leaf_ids: Sequence[int] = range(2**MAX_DEPTH),
) -> np.ndarray:
    """Return each row's position in the level below the splits, mapped to a byte through ``leaf_ids``."""
    return np.broadcast_to(
        _route_subtree(0, splits, columns, bins, leaf_ids), bins.shape[1]
    )


def _route_subtree(
    node: int,
    splits: Splits,
    columns: Sequence[BitField],
    bins: np.ndarray,
    leaf_ids: Sequence[int],
) -> np.ndarray:
    if node >= len(splits):
        return np.array(leaf_ids[node - len(splits)], np.uint8)
    left_ids = _route_subtree(2 * node + 1, splits, columns, bins, leaf_ids)
    if splits[node] is None:
        return left_ids
    column, last_left_bin = splits[node]
    byte, shift, n_bins = columns[column]
    column_bits = (
        bins[byte]
        if 2 * n_bins > MAX_BINS
        else bins[byte] & ((1 << bits_for_bins(n_bins)) - 1 << shift)
    )
    routed_ids = (column_bits > last_left_bin << shift).view(np.uint8)
    routed_ids *= (
        _route_subtree(2 * node + 2, splits, columns, bins, leaf_ids) - left_ids
    )
    routed_ids += left_ids
    return routed_ids
