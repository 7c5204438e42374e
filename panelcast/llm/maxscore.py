"""Exact top-k search by inner product with MaxScore (Turtle and Flood, 1995).

Rows and queries are maps from terms to signed integer weights. Each shard of the rows is built into an
inverted index that gives an upper bound on every term's score contribution. Query terms whose combined
bounds are below the current k-th best score are non-essential: a row matching only those terms can't
reach the top k. Only the essential posting lists are traversed; the others are probed for a candidate
while its score plus their remaining bounds still reaches the threshold. Per-shard results are merged.

Queries are partitioned into blocks and rows into shards, and each task searches one shard for one block.
Neither side is collected or broadcast, so both may be of any size.
"""

import math
from collections.abc import Callable, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from panelcast.llm.frames import (
    is_finite_vector,
    deduplicate_by_id,
    get_shuffle_partitions,
)
from panelcast.sources.folders import materialize, materialize_steps

SHARD_POSTINGS = 2**20
# With squared norms below this limit, no inner product or partial sum can overflow 64 bits.
MAX_SQUARED_NORM = 2.0**62
HITS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.int64())]
)


class PostingList(NamedTuple):
    """Row indices and weights for one term. Terms found in most rows are stored densely, with ``rows`` a slice."""

    rows: np.ndarray | slice
    weights: np.ndarray
    lowest: int
    highest: int
    lowest_row: int
    highest_row: int

    def probe(self, rows: np.ndarray) -> np.ndarray:
        """Look up the term's weight in each of the given rows, or 0 where it is absent."""
        if isinstance(self.rows, slice):
            return self.weights.take(rows)
        positions = self.rows.searchsorted(rows)
        return self.weights.take(positions, mode="clip") * (
            self.rows.take(positions, mode="clip") == rows
        )


class IndexShard:
    """An inverted index over one shard of rows, which are numbered in id order."""

    def __init__(self, rows: pa.Table) -> None:
        rows = rows.sort_by("id")
        terms = rows["terms"].combine_chunks()
        encoded = terms.flatten().dictionary_encode()
        term_ids = encoded.indices.to_numpy()
        order = term_ids.argsort(kind="stable")
        self.ids = rows["id"].to_numpy()
        self.terms = encoded.dictionary
        self._rows = pc.list_parent_indices(terms).to_numpy()[order]
        self._weights = rows["weights"].combine_chunks().flatten().to_numpy()[order]
        self._bounds = np.append(0, np.bincount(term_ids).cumsum())
        self._postings: dict[int, PostingList] = {}

    def postings(self, term_id: int) -> PostingList:
        """Return the posting list for the term at index ``term_id`` in ``terms``."""
        if term_id not in self._postings:
            term_slice = slice(*self._bounds[term_id : term_id + 2])
            rows = self._rows[term_slice]
            weights = self._weights[term_slice]
            extrema = [weights.argmin(), weights.argmax()]
            postings = PostingList(
                rows, weights, *weights[extrema].tolist(), *rows[extrema].tolist()
            )
            if 2 * len(rows) > len(self.ids):
                postings = postings._replace(
                    rows=slice(None), weights=postings.probe(np.arange(len(self.ids)))
                )
            self._postings[term_id] = postings
        return self._postings[term_id]

    def search(
        self, query: Sequence[tuple[PostingList, int]], k: int, excluded_id: int | None
    ) -> np.ndarray:
        """Return the top ``k`` ids and scores as a two-row array, for a query of (postings, weight) pairs."""
        terms = [
            (max(weight * plist.lowest, weight * plist.highest, 0), plist, weight)
            for plist, weight in query
        ]
        terms.sort(key=lambda term: -term[0])
        remaining_bounds = list(accumulate(bound for bound, _, _ in reversed(terms)))[
            ::-1
        ]
        is_allowed = (
            self.ids != excluded_id
            if excluded_id is not None
            else np.ones(len(self.ids), bool)
        )
        threshold = self._threshold(query, k, is_allowed)
        n_essential = sum(bound >= threshold for bound in remaining_bounds)

        # A row that matches no query term scores 0, which may still reach the threshold.
        scores = np.zeros(len(self.ids), np.int64)
        is_candidate = np.full(len(self.ids), threshold <= 0)
        for _, plist, weight in terms[:n_essential]:
            scores[plist.rows] += weight * plist.weights
            is_candidate[plist.rows] = True
        rows = np.flatnonzero(is_candidate & is_allowed)
        scores = scores[rows]
        for (_, plist, weight), bound in zip(
            terms[n_essential:], remaining_bounds[n_essential:]
        ):
            candidates = np.flatnonzero(scores >= threshold - bound)
            rows = rows[candidates]
            scores = scores[candidates] + weight * plist.probe(rows)

        candidates = np.flatnonzero(scores >= threshold)
        top_k = candidates[np.argsort(-scores[candidates], kind="stable")[:k]]
        return np.stack([self.ids[rows[top_k]], scores[top_k]])

    def _threshold(
        self, query: Sequence[tuple[PostingList, int]], k: int, is_allowed: np.ndarray
    ) -> int:
        """Compute a lower bound on the k-th best score from each term's best row and the shard's first rows."""
        best_rows = {
            plist.highest_row if weight > 0 else plist.lowest_row
            for plist, weight in query
        }
        rows = np.array(sorted(best_rows.union(range(min(k + 1, len(self.ids))))))
        rows = rows[is_allowed[rows]]
        if len(rows) < k:
            return np.iinfo(np.int64).min
        scores = sum(
            (weight * plist.probe(rows) for plist, weight in query),
            np.zeros(len(rows), np.int64),
        )
        return int(np.sort(scores)[-k])


def quantised_terms(vector: str, scale: float) -> Column:
    """Quantise a dense vector to a map of index to floor(scale * component); null unless all are finite."""
    entries = F.transform(
        vector,
        lambda value, index: F.struct(index, F.floor(value.cast("double") * scale)),
    )
    return F.when(is_finite_vector(F.col(vector)), F.map_from_entries(entries))


def search_top_k(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    key: str = "vec_id",
    terms: str = "terms",
    skip_own: bool = False,
    shard_postings: int = SHARD_POSTINGS,
) -> DataFrame:
    """Return up to ``k`` top-scoring rows per query, as ``query_id``, ``rank``, ``key`` and ``score``.

    Both inputs need an integer ``key`` column and a map column ``terms``. A missing term has weight 0, so
    every row is a candidate, even with a score of 0 or less. Ties are broken by the smaller key.
    ``skip_own`` excludes the row with the same key as the query. ``shard_postings`` only affects task size.

    Rows and queries are dropped if their key, their map or any weight is null, or if their weights are
    large enough to overflow a score. Both inputs are deduplicated by key, and other columns are ignored.
    If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")

    def search_shard(shard_rows: pa.Table, query_block: pa.Table) -> pa.Table:
        if not (len(shard_rows) and len(query_block)):
            return HITS_SCHEMA.empty_table()
        shard = IndexShard(shard_rows)
        query_terms = query_block["terms"].combine_chunks()
        term_ids = (
            pc.index_in(query_terms.flatten(), shard.terms).fill_null(-1).to_numpy()
        )
        weights = query_block["weights"].combine_chunks().flatten().to_numpy()
        hits = []
        offsets = accumulate(pc.list_value_length(query_terms).to_pylist(), initial=0)
        for query_id, (start, end) in zip(
            query_block["id"].to_pylist(), pairwise(offsets)
        ):
            pairs = zip(term_ids[start:end].tolist(), weights[start:end].tolist())
            query = [
                (shard.postings(term_id), weight)
                for term_id, weight in pairs
                if term_id >= 0 and weight
            ]
            hits.append(
                np.insert(
                    shard.search(query, k, query_id if skip_own else None),
                    0,
                    query_id,
                    axis=0,
                )
            )
        return pa.table(list(np.hstack(hits)), schema=HITS_SCHEMA)

    def compute_top_k() -> DataFrame:
        index_df, query_df = (
            materialize(_filter_valid_rows(df, key, terms)) for df in (rows, queries)
        )
        n_shards = _count_partitions(index_df, shard_postings)
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        n_blocks = max(
            _count_partitions(query_df, shard_postings), math.ceil(n_cores / n_shards)
        )
        shards = _group_by_grid_cell(
            index_df, n_shards, n_blocks, lambda shard, block: shard * n_blocks + block
        )
        blocks = _group_by_grid_cell(
            query_df, n_blocks, n_shards, lambda block, shard: shard * n_blocks + block
        )
        hits = shards.cogroup(blocks).applyInArrow(
            search_shard, "query_id long, id long, score long"
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        )
        return hits.select(
            "query_id", rank.alias("rank"), F.col("id").alias(key), "score"
        ).filter(F.col("rank") <= k)

    return materialize_steps(rows.sparkSession, compute_top_k)


def _filter_valid_rows(rows: DataFrame, key: str, terms: str) -> DataFrame:
    vectors = rows.select(
        F.col(key).cast("long").alias("id"),
        F.map_keys(terms).alias("terms"),
        F.map_values(terms).cast("array<long>").alias("weights"),
    )
    squared_norm = F.aggregate(
        "weights", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return deduplicate_by_id(vectors.filter(squared_norm < MAX_SQUARED_NORM))


def _count_partitions(rows: DataFrame, postings_per_partition: int) -> int:
    return (
        rows.agg(F.sum(F.size("terms") + 1)).first()[0] or 0
    ) // postings_per_partition + 1


def _group_by_grid_cell(
    rows: DataFrame, n_buckets: int, n_other: int, cell_id: Callable[..., Column]
) -> GroupedData:
    """Hash rows into ``n_buckets``, replicate each once per bucket of the other side, and group by grid cell."""
    replicated = rows.withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1)))
    )
    with_cell = replicated.withColumn(
        "cell", cell_id(F.pmod(F.xxhash64("id"), F.lit(n_buckets)), F.col("other"))
    )
    # An explicit partition count stops Spark from coalescing these partitions, which are small but slow to search.
    return (
        with_cell.drop("other")
        .repartition(get_shuffle_partitions(rows), "cell")
        .groupBy("cell")
    )
