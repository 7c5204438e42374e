"""Outlier detection with an isolation forest (Liu, Ting and Zhou, 2008).

The algorithm builds each tree on a small sample, so the forest has a fixed size. Spark draws
the samples and builds the trees in parallel, then scores all rows in a single scan.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.draws import seeded_uniform
from panelcast.operators.encoding import FeatureLayout, fit_layout
from panelcast.schema import ROW_ID
from panelcast.sources.folders import materialize

N_TREES = 100
SAMPLE_ROWS = 256
CONTAMINATION = 0.1
# The outlier threshold is an approximate quantile, so its rank may be off by this fraction of the rows.
QUANTILE_RELATIVE_ERROR = 0.0001


def mark_outliers(
    df: DataFrame,
    features: Sequence[str],
    keep_columns: Sequence[str],
    contamination: float = CONTAMINATION,
    seed: int = 0,
) -> DataFrame:
    """Return ``keep_columns`` with ``anomaly_score`` and ``is_inlier``, false for the top ``contamination`` fraction.

    Null features are treated as 0. Rows tied at the threshold are inliers.
    """
    score = anomaly_score(df, fit_layout(df, features), seed)
    scored_df = materialize(df.select(*keep_columns, score.alias("anomaly_score")))
    (threshold,) = scored_df.approxQuantile(
        "anomaly_score", [1 - contamination], QUANTILE_RELATIVE_ERROR
    ) or [1.0]
    return scored_df.withColumn("is_inlier", F.col("anomaly_score") <= threshold)


def anomaly_score(df: DataFrame, layout: FeatureLayout, seed: int = 0) -> Column:
    """Fit an isolation forest on ``df`` and return a score column in (0, 1], where higher is more anomalous."""
    n_rows = df.count()
    if n_rows < 2:
        return F.lit(0.5)
    sample_size = min(SAMPLE_ROWS, n_rows)
    max_depth = math.ceil(math.log2(sample_size))

    def fit_tree(sample: pa.Table) -> pa.Table:
        tree_id = sample["tree"][0].as_py()
        matrix = _to_zero_filled_matrix(
            sample.sort_by("draw")["features"][:sample_size]
        )
        nodes = _grow_tree(matrix, max_depth, np.random.default_rng([seed, tree_id]))
        return pa.table({"tree": [tree_id], "nodes": [nodes.tobytes()]})

    # Sample a shared pool first to avoid exploding the full table once per tree.
    pool_size = min(N_TREES * sample_size, n_rows)
    trees_df = (
        df.filter(seeded_uniform(seed, F.lit("pool"), ROW_ID) < pool_size / n_rows)
        .select(ROW_ID, layout.vector().alias("features"))
        .withColumn("tree", F.explode(F.sequence(F.lit(1), F.lit(N_TREES))))
        .withColumn("draw", seeded_uniform(seed, "tree", ROW_ID))
        .filter(F.col("draw") < 1.5 * sample_size / pool_size)
        .groupBy("tree")
        .applyInArrow(fit_tree, "tree long, nodes binary")
    )
    forest = [
        np.frombuffer(nodes).reshape(3, -1) for _, nodes in sorted(trees_df.collect())
    ]

    @F.arrow_udf("double")
    def score(vectors: pa.Array) -> pa.Array:
        matrix = _to_zero_filled_matrix(vectors)
        mean_path_length = sum(
            _path_lengths(nodes, max_depth, matrix) for nodes in forest
        ) / len(forest)
        return pa.array(2 ** (-mean_path_length / _average_path_length(sample_size)))

    return score(layout.vector())


def _to_zero_filled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length lists to a columns-by-rows matrix, filling nulls with 0."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return np.nan_to_num(values.reshape(len(vectors), -1).T)


def _average_path_length(n_rows: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``n_rows`` rows."""
    if n_rows <= 2:
        return max(n_rows - 1.0, 0.0)
    return 2 * (math.log(n_rows - 1) + np.euler_gamma) - 2 * (n_rows - 1) / n_rows


def _grow_tree(
    matrix: np.ndarray, max_depth: int, rng: np.random.Generator
) -> np.ndarray:
    """Build a tree and return each node's column, threshold and path length. Node n has children 2n and 2n + 1."""
    nodes = np.zeros((3, 2 ** (max_depth + 1)))
    columns, thresholds, lengths = nodes
    thresholds[:] = np.inf
    stack = [(1, 0, matrix)]
    while stack:
        node, depth, samples = stack.pop()
        low = samples.min(axis=1, initial=np.inf)
        high = samples.max(axis=1, initial=-np.inf)
        if depth == max_depth or not (low < high).any():
            lengths[node << (max_depth - depth)] = depth + _average_path_length(
                samples.shape[1]
            )
            continue
        columns[node] = column = rng.choice(np.flatnonzero(low < high))
        fraction = rng.random()
        thresholds[node] = (1 - fraction) * low[column] + fraction * high[column]
        goes_right = samples[column] > thresholds[node]
        stack += [
            (2 * node, depth + 1, samples[:, ~goes_right]),
            (2 * node + 1, depth + 1, samples[:, goes_right]),
        ]
    return nodes


def _path_lengths(nodes: np.ndarray, max_depth: int, matrix: np.ndarray) -> np.ndarray:
    columns = nodes[0].astype(np.intp)
    thresholds = nodes[1]
    lengths = nodes[2]
    values = matrix.T.ravel()
    row_offsets = np.arange(matrix.shape[1]) * len(matrix)
    node_ids = np.ones(len(row_offsets), np.intp)
    for _ in range(max_depth):
        goes_right = (
            values[row_offsets + columns[node_ids]] > thresholds[node_ids]
            if len(values)
            else 0
        )
        node_ids = 2 * node_ids + goes_right
    return lengths[node_ids]
