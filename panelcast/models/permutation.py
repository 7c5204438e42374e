"""Permutation importance: the increase in model error when one feature is permuted across rows."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.cleaning import quoted
from panelcast.functions.draws import derive_round_keys, permute_index, permute_indices
from panelcast.models.detours import compute_prediction_deltas, read_trees
from panelcast.models.inputs import MISSING_SENTINEL
from panelcast.models.model import Model
from panelcast.operators.encoding import text_features
from panelcast.operators.selection import select_by_index
from panelcast.schema import ROW_ID, TARGET
from panelcast.sources.folders import materialize
from panelcast.sources.tables import with_stored_row_numbers

IMPORTANCE_SCHEMA = """
    feature string, repeat_no int, n_test long, n_splits long, n_changed long,
    base_mse double, shuffled_mse double, mse_increase double
"""
DELTA_SCHEMA = "feature int, repeat_no int, n_changed long, increase double"
# Approximate number of permuted values per block of rows, and approximate maximum number of blocks per task.
BLOCK_VALUES = 2**20
BLOCKS_PER_TASK = 8


def compute_permutation_importance(
    rows: DataFrame,
    model: Model,
    features: Sequence[str],
    n_repeats: int,
    seed: int,
    target: str = TARGET,
) -> DataFrame:
    """Compute importance on labelled rows, returning one ``IMPORTANCE_SCHEMA`` row per feature and repeat.

    The encoded columns of a text feature are permuted together. Rows are indexed once and each permutation
    is a keyed mapping of those indices, so only the permuted values need to be sent to other rows. For the
    numeric features of a boosted regressor, only the affected tree branches are re-evaluated; otherwise each
    permuted row is fully rescored.
    """
    layout = model.layout
    feature_names = [*layout.numeric, *text_features(rows, features)]
    spans = [layout.span(name) for name in feature_names]
    text_cols = [
        F.lit(None) if name in layout.numeric else F.col(quoted(name))
        for name in feature_names
    ]
    scored_df = model.predict(rows, "base").select(
        ROW_ID,
        F.col(target).alias("actual"),
        (F.col("base") - F.col(target)).alias("miss"),
        layout.vector().alias("cells"),
        F.array(*text_cols).cast("array<string>").alias("texts"),
    )
    scored_df = with_stored_row_numbers(materialize(scored_df.orderBy(ROW_ID)), "place")
    n_rows, n_labelled, base_mse = scored_df.agg(
        F.count("*"), F.count("miss"), F.avg(F.col("miss") ** 2)
    ).first()

    n_traversed = (
        len(layout.numeric) if isinstance(model.fitted, GBTRegressionModel) else 0
    )
    deltas_df = _deltas_by_rescoring(
        scored_df,
        n_rows,
        model,
        dict(list(enumerate(spans))[n_traversed:]),
        n_repeats,
        seed,
    )
    if n_traversed and n_rows and n_repeats > 0:
        deltas_df = deltas_df.unionByName(
            _deltas_by_tree_traversal(scored_df, n_rows, model, n_repeats, seed)
        )

    split_counts = model.split_counts()
    base_mse_col = F.lit(base_mse).cast("double")
    return (
        deltas_df.groupBy("feature", "repeat_no")
        .agg(F.sum("n_changed").alias("n_changed"), F.sum("increase").alias("increase"))
        .withColumn("mse_increase", F.try_divide("increase", F.lit(n_labelled)))
        .select(
            select_by_index("feature", feature_names, "string").alias("feature"),
            "repeat_no",
            F.lit(n_rows).cast("long").alias("n_test"),
            select_by_index(
                "feature", [sum(split_counts[slice(*span)]) for span in spans], "long"
            ).alias("n_splits"),
            "n_changed",
            base_mse_col.alias("base_mse"),
            (base_mse_col + F.col("mse_increase")).alias("shuffled_mse"),
            "mse_increase",
        )
    )


def _deltas_by_rescoring(
    scored_df: DataFrame,
    n_rows: int,
    model: Model,
    spans: Mapping[int, tuple[int, int]],
    n_repeats: int,
    seed: int,
) -> DataFrame:
    """Rescore the permuted rows, returning one ``DELTA_SCHEMA`` row per input row and permutation.

    ``spans`` maps the index of each feature to permute to its range of encoded columns.
    """
    padded_spans = [
        spans.get(feature, (0, 0)) for feature in range(max(spans, default=0) + 1)
    ]
    start, end = (
        select_by_index("feature", [span[bound] for span in padded_spans], "int")
        for bound in (0, 1)
    )
    original = F.struct(
        F.slice("cells", start + 1, end - start).alias("cells"),
        F.get("texts", "feature").alias("text"),
    )
    permuted_df = _explode_permutations(scored_df, spans, n_repeats, seed).select(
        permute_index(F.col("place"), n_rows, F.col("key")).alias("place"),
        F.struct("feature", "repeat_no", original.alias("value")).alias("gift"),
    )
    # An explicit partition count stops AQE from coalescing these partitions, which are small but slow to score.
    n_partitions = int(scored_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    joined_df = (
        permuted_df.repartition(n_partitions, "place")
        .join(scored_df, "place")
        .select("*", "gift.*")
    )
    prefix = F.slice("cells", 1, start)
    suffix = F.slice("cells", end + 1, len(model.layout.names))
    return model.predict(
        joined_df, "shuffled", F.concat(prefix, "value.cells", suffix)
    ).select(
        "feature",
        "repeat_no",
        (F.col("value") != original).cast("long").alias("n_changed"),
        ((F.col("shuffled") - F.col("actual")) ** 2 - F.col("miss") ** 2).alias(
            "increase"
        ),
    )


def _deltas_by_tree_traversal(
    scored_df: DataFrame, n_rows: int, model: Model, n_repeats: int, seed: int
) -> DataFrame:
    """Return one ``DELTA_SCHEMA`` row per row block and permutation of a boosted regressor's numeric features."""
    spark = scored_df.sparkSession
    n_features = len(model.layout.numeric)
    fill_value = model.inputs.filler
    permutations_df = _explode_permutations(
        spark.range(1), range(n_features), n_repeats, seed
    )
    permutations = sorted(
        permutations_df.select(
            "feature", "repeat_no", derive_round_keys(F.col("key"))
        ).collect()
    )
    features, repeats, keys = zip(*permutations)
    trees = read_trees(spark, model)
    block_rows = math.ceil(BLOCK_VALUES / (len(model.layout.names) * n_repeats))

    def compute_block_deltas(block: pa.Table, routed_values: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        original = _to_canonical_matrix(block["cells"])
        permuted = original[:, :, None].repeat(n_repeats, axis=2)
        for offsets, values in zip(
            routed_values["slots"].to_pylist(), routed_values["values"].to_pylist()
        ):
            permuted.put(np.frombuffer(offsets, np.int32), np.frombuffer(values))
        n_changed = (
            permuted.view(np.int64) != original.view(np.int64)[:, :, None]
        ).sum(axis=0)
        deltas = compute_prediction_deltas(
            trees,
            *(
                np.where(np.abs(x) < MISSING_SENTINEL, x, fill_value)
                for x in (original, permuted)
            ),
        )
        errors = block["miss"].to_numpy()[:, None, None]
        is_labelled = block["miss"].is_valid().to_numpy()
        sse_increases = (deltas * (deltas + 2 * errors))[is_labelled].sum(axis=0)
        return pa.table(
            {
                "feature": pa.array(features, pa.int32()),
                "repeat_no": pa.array(repeats, pa.int32()),
                "n_changed": n_changed[:n_features].ravel(),
                "increase": sse_increases[:n_features].ravel(),
            }
        )

    n_blocks = math.ceil(n_rows / block_rows)
    n_partitions = max(
        min(n_blocks, 2 * spark.sparkContext.defaultParallelism),
        math.ceil(n_blocks / BLOCKS_PER_TASK),
    )
    route_values = partial(
        _route_permuted_values,
        np.reshape(keys, (n_features, n_repeats, -1)),
        n_rows,
        block_rows,
    )
    routed = scored_df.select("place", "cells").repartition(n_partitions, "place")
    routed = routed.mapInArrow(route_values, "block long, slots binary, values binary")
    blocks = scored_df.selectExpr(
        f"place DIV {block_rows} AS block", "place", "miss", "cells"
    )
    blocks, routed = (
        df.repartition(n_partitions, "block").groupBy("block")
        for df in (blocks, routed)
    )
    return blocks.cogroup(routed).applyInArrow(compute_block_deltas, DELTA_SCHEMA)


def _route_permuted_values(
    keys: np.ndarray, n_rows: int, block_rows: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield permuted values by destination block, with flat offsets into its (row, column, repeat) array."""
    (n_features, n_repeats, _), chunk_size = keys.shape, 2 * block_rows
    for chunk in (
        batch[start : start + chunk_size]
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    ):
        matrix, row_indices = (
            _to_canonical_matrix(chunk["cells"]),
            chunk["place"].to_numpy(),
        )
        block_ids, rows = np.divmod(
            np.concatenate(
                [
                    permute_indices(row_indices, n_rows, feature_keys)
                    for feature_keys in keys
                ]
            ),
            block_rows,
        )
        offsets = (
            rows * (matrix.shape[1] * n_repeats) + np.arange(len(rows))[:, None]
        ).astype(np.int32)
        sort_order = block_ids.astype(np.min_scalar_type(n_rows // block_rows)).argsort(
            axis=None, kind="stable"
        )
        offsets, values = offsets.take(sort_order), matrix.T[:n_features].repeat(
            n_repeats, axis=0
        ).take(sort_order)
        block_sizes = np.bincount(block_ids.ravel())
        block_slices = [
            slice(*bounds)
            for bounds in pairwise([0, *block_sizes[block_sizes > 0].cumsum()])
        ]
        serialized = (
            [array[block_slice].tobytes() for block_slice in block_slices]
            for array in (offsets, values)
        )
        yield pa.record_batch(
            [np.flatnonzero(block_sizes), *serialized], ["block", "slots", "values"]
        )


def _to_canonical_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to a matrix in which equal values are bitwise equal. Nulls become negative NaN."""
    flattened = pc.list_flatten(list_array)
    values, is_null = (
        array.to_numpy(zero_copy_only=False)
        for array in (flattened, flattened.is_null())
    )
    return np.select(
        [is_null, np.isnan(values)], [-np.nan, np.nan], values + 0.0
    ).reshape(len(list_array), -1)


def _explode_permutations(
    rows: DataFrame, features: Iterable[int], n_repeats: int, seed: int
) -> DataFrame:
    """Replicate each row per ``feature`` and ``repeat_no``, adding the ``key`` of that permutation."""
    exploded_df = rows.withColumn("feature", _explode_ints(features)).withColumn(
        "repeat_no", _explode_ints(range(1, n_repeats + 1))
    )
    return exploded_df.withColumn(
        "key", F.xxhash64(F.lit(seed), "feature", "repeat_no")
    )


def _explode_ints(values: Iterable[int]) -> Column:
    return F.explode(F.lit(list(values)).cast("array<int>"))
