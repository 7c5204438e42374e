"""Distributed connected components using alternating large-star and small-star iterations.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). After each iteration,
every task also contracts its own edges locally, which eliminates most of the iterations. Each
iteration is materialized to shared storage, so losing an executor only recomputes part of one iteration.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.batches import chunk_by_size
from panelcast.llm.frames import with_group_aggregates
from panelcast.sources.folders import materialize

EDGE_SCHEMA = "node long, root long"


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots have no row of their own.

    ``edges`` must have two non-null long columns. Edge direction, duplicates and self-loops are ignored.
    """
    star_edges = _contract_edges(edges.toDF("node", "root"))
    while not _has_converged(star_edges):
        star_edges = _contract_edges(_small_star(_large_star(star_edges)))
    return star_edges.distinct()


def find_local_roots(left: np.ndarray, right: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node in the component of each node in ``range(n_nodes)``, given in-memory edges."""
    roots = np.arange(n_nodes)
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        left, right = roots[left], roots[right]
    return roots


def to_star_edges(edge_arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Contract two-row edge arrays into ``EDGE_SCHEMA`` batches with the same connectivity and fewer edges."""
    for chunk in chunk_by_size(edge_arrays, lambda edges: edges.nbytes):
        nodes, endpoints = np.unique(np.hstack(chunk), return_inverse=True)
        roots = nodes[find_local_roots(*endpoints.reshape(2, -1), len(nodes))]
        yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)


def _contract_edges(edges: DataFrame) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return to_star_edges(
            np.stack([batch["node"], batch["root"]]) for batch in batches
        )

    return materialize(edges.distinct().mapInArrow(contract_partition, EDGE_SCHEMA))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    symmetric_edges = edges.union(edges.select("root", "node")).toDF("centre", "node")
    neighbours = with_group_aggregates(
        symmetric_edges, "centre", "node", lowest=F.min("node")
    )
    return neighbours.filter(F.col("node") > F.col("centre")).select(
        "node", F.least("centre", "lowest").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    neighbours = with_group_aggregates(edges, "node", "root", lowest=F.min("root"))
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return neighbours.select(source_node.alias("node"), F.col("lowest").alias("root"))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root points to another node."""
    roots_by_node = edges.union(edges.select("root", "root")).groupBy("node")
    conflicts = roots_by_node.agg((F.min("root") != F.max("root")).alias("is_disputed"))
    return not conflicts.agg(F.bool_or("is_disputed")).first()[0]
