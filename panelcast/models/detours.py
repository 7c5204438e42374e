"""Compute how a boosted model's prediction changes when a single feature value is replaced.

A tree reads only the features on a row's decision path, so the leaf changes only if the new value flips one of
those splits. Traversing only the flipped branches covers all features at the cost of a few predictions.
"""

from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import SparkSession

from panelcast.models.model import Model
from panelcast.sources.folders import releasing_scratch

NODE_FIELDS = (
    "id",
    "prediction",
    "leftChild",
    "rightChild",
    "split.featureIndex",
    "split.leftCategoriesOrThreshold",
)


class FlatTree(NamedTuple):
    """A tree as arrays, root first. Node n's children are at 2n and 2n + 1 in ``children``; a leaf points to itself."""

    columns: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    values: np.ndarray
    depth: int


def read_trees(spark: SparkSession, model: Model) -> list[FlatTree]:
    """Extract the weighted trees of a boosted regression model, mapping splits to its layout's columns."""
    with releasing_scratch(spark) as tmp_dir:
        model.fitted.save(f"{tmp_dir}/fitted")
        nodes_df = spark.read.parquet(f"{tmp_dir}/fitted/data")
        nodes = sorted(
            nodes_df.select(
                "treeID", *(f"nodeData.{name}" for name in NODE_FIELDS)
            ).collect()
        )
    cuts = dict(enumerate(model.inputs.cuts, len(model.layout.names)))
    weights = model.fitted.treeWeights
    trees = []
    for tree_id, tree_nodes in groupby(nodes, lambda node: node.treeID):
        flat_nodes, depths = [], {0: 0}
        for _, node_id, value, left, right, feature_index, threshold in tree_nodes:
            if left < 0:
                flat_nodes.append(
                    (0, np.inf, (node_id, node_id), weights[tree_id] * value)
                )
            else:
                flat_nodes.append(
                    (
                        *cuts.get(feature_index, (feature_index, *threshold)),
                        (left, right),
                        0.0,
                    )
                )
                depths[left] = depths[right] = depths[node_id] + 1
        trees.append(FlatTree(*map(np.ravel, zip(*flat_nodes)), max(depths.values())))
    return trees


def compute_prediction_deltas(
    trees: Sequence[FlatTree], features: np.ndarray, alternatives: np.ndarray
) -> np.ndarray:
    """Return the change in each row's prediction when each of the ``alternatives`` is substituted individually.

    ``features`` has shape (rows, columns); ``alternatives`` and the result have shape (rows, columns, alternatives).
    """
    row_offsets = np.arange(len(features)) * features.shape[1]
    n_alts = alternatives.shape[2]
    features = features.ravel()
    alts_by_cell = alternatives.reshape(-1, n_alts)
    deltas = np.zeros(alternatives.shape)
    for tree in trees:
        node_ids = np.zeros(len(row_offsets), np.intp)
        path = []
        for _ in range(tree.depth):
            cell_idx = row_offsets + tree.columns[node_ids]
            thresholds = tree.thresholds[node_ids]
            goes_right = features[cell_idx] > thresholds
            diverges = (
                alts_by_cell.take(cell_idx, axis=0) > thresholds[:, None]
            ) != goes_right[:, None]
            for prev_cell_idx, already_diverged, _ in path:
                same_feature_rows = np.flatnonzero(prev_cell_idx == cell_idx)
                diverges[same_feature_rows] &= ~already_diverged[same_feature_rows]
            path.append((cell_idx, diverges, tree.children[2 * node_ids + ~goes_right]))
            node_ids = tree.children[2 * node_ids + goes_right]
        baseline = tree.values[node_ids]
        for level, (cell_idx, diverges, siblings) in enumerate(path, start=1):
            rows, alt_idx = np.divmod(np.flatnonzero(diverges), n_alts)
            replaced_idx = cell_idx[rows]
            offsets = row_offsets[rows]
            node_ids = siblings[rows]
            flat_idx = replaced_idx * n_alts + alt_idx
            values = alts_by_cell.take(flat_idx)
            for _ in range(level, tree.depth):
                split_idx = offsets + tree.columns[node_ids]
                goes_right = (
                    np.where(split_idx == replaced_idx, values, features[split_idx])
                    > tree.thresholds[node_ids]
                )
                node_ids = tree.children[2 * node_ids + goes_right]
            np.add.at(deltas.ravel(), flat_idx, tree.values[node_ids] - baseline[rows])
    return deltas
