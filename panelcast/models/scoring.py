"""Vectorized batch inference for boosted trees.

MLlib traverses each tree one row at a time. Comparing a whole column against a node's threshold is faster,
even though every row is then evaluated at every node.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.models.bins import as_matrix
from panelcast.models.inputs import MISSING_SENTINEL

# Either a leaf value or a split, [column, threshold, left child, right child]. Values <= threshold go left.
TreeNode = float | list


def predict_from_trees(
    trees: Sequence[TreeNode], feature_array: Column, is_classifier: bool
) -> Column:
    """Return the sum of leaf values for ``feature_array``, or the positive-class probability for a classifier."""

    @F.arrow_udf("double")
    def predict_batch(list_array: pa.Array) -> pa.Array:
        raw_prediction = sum(_iter_leaf_values(trees, list_array))
        return pa.array(
            (1 + np.tanh(raw_prediction)) / 2 if is_classifier else raw_prediction
        )

    return predict_batch(feature_array)


def compute_staged_mse(
    trees: Sequence[TreeNode], df: DataFrame, feature_array: Column, target: Column
) -> list[float]:
    """Compute the mean squared error after each boosting iteration in a single scan."""

    def sum_squared_errors(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sse, n_rows = np.zeros(len(trees)), 0
        for batch in batches:
            targets = batch["target"].to_numpy()
            sse += [
                np.square(preds - targets).sum()
                for preds in accumulate(_iter_leaf_values(trees, batch["cells"]))
            ]
            n_rows += len(batch)
        yield pa.record_batch(
            {"tree": range(len(trees)), "squares": sse, "n_rows": [n_rows] * len(trees)}
        )

    labelled_df = df.select(feature_array.alias("cells"), target.alias("target"))
    partial_sums_df = labelled_df.mapInArrow(
        sum_squared_errors, "tree long, squares double, n_rows long"
    )
    return [
        mse
        for _, mse in sorted(
            partial_sums_df.groupBy("tree")
            .agg(F.sum("squares") / F.sum("n_rows"))
            .collect()
        )
    ]


def _iter_leaf_values(
    trees: Sequence[TreeNode], list_array: pa.Array
) -> Iterator[np.ndarray]:
    """Yield one array per tree with the leaf value for each row."""
    matrix = as_matrix(pa.chunked_array([list_array]))
    matrix = np.where(np.abs(matrix) < MISSING_SENTINEL, matrix, MISSING_SENTINEL)
    for tree in trees:
        leaf_values = []
        leaf_indices = _assign_leaf_indices(tree, matrix, leaf_values)
        yield np.broadcast_to(np.take(leaf_values, leaf_indices), len(list_array))


def _assign_leaf_indices(
    node: TreeNode, matrix: np.ndarray, leaf_values: list[float]
) -> np.ndarray:
    """Append the subtree's leaves to ``leaf_values`` and return each row's index into that list.

    Indices are uint8, so a tree can have at most 256 leaves.
    """
    if not isinstance(node, list):
        leaf_values.append(node)
        return np.uint8(len(leaf_values) - 1)
    column, threshold, left_child, right_child = node
    left_indices = _assign_leaf_indices(left_child, matrix, leaf_values)
    leaf_indices = (matrix[column] > threshold).view(np.uint8)
    leaf_indices *= (
        _assign_leaf_indices(right_child, matrix, leaf_values) - left_indices
    )
    leaf_indices += left_indices
    return leaf_indices
