"""SimHash near-duplicate detection, using meet-in-the-middle ball hashing to find similar pairs.

Two fingerprints are within a Hamming radius if and only if their Hamming balls of half that radius
intersect. Each distinct fingerprint therefore emits all its variants within half the radius, and equal
variants are grouped. Every fingerprint in a group gets an edge to the one nearest the variant, which
yields the same connected components as emitting all pairs. Edges are verified and deduplicated.

A radius of 4 gives 2,081 variants per fingerprint, too many to shuffle individually. Variants are instead
partitioned by a routing key (``route``), the XOR of their bit slices. A fingerprint's variants map to few
routing keys, so one row is shuffled per key and the variants are expanded after the shuffle. Flipping any
bit changes the routing key, which spreads a dense cluster of near-duplicates over many tasks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, repeat
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.cleaning import unique_column_name
from panelcast.llm.batches import (
    find_run_starts,
    iter_sorted_groups,
    with_batch_columns,
    iter_word_blocks,
)
from panelcast.llm.components import EDGE_SCHEMA, to_star_edges, connected_components
from panelcast.llm.frames import (
    aggregate_with_salts,
    salted_join,
    row_hash,
    get_shuffle_partitions,
    with_group_aggregates,
)
from panelcast.sources.folders import materialize, materialize_steps

N_BITS = 64
HASH_SEED = 42
MAX_RADIUS = 8
# Target number of variants per routing key. The key width scales with the corpus size to maintain it.
ROUTE_VARIANTS = 2**17


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed integer. A bit is set if it is set in over half of the shingle hashes."""
    bit_counts = np.zeros(N_BITS, np.int64)
    n_shingles = 0
    for shingles in _iter_shingle_blocks(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, N_BITS)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles), signed=True)


def _iter_shingle_blocks(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    overlap, n_words = [], 0
    for block in iter_word_blocks(text.lower()):
        words = overlap + block
        yield map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
        overlap = words[max(len(words) - shingle_words + 1, 0) :]
        n_words = n_words + len(block)
    if 0 < n_words < shingle_words:
        yield iter([b" ".join(overlap)])


def with_fingerprints(
    docs: DataFrame, text_col: str = "text", shingle_words: int = 4
) -> DataFrame:
    """Add or replace the ``fingerprint`` column with the 64-bit SimHash of the full text.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text shorter than
    ``shingle_words`` words forms a single shingle; a text that is null or has no words gets fingerprint 0.
    Very long texts are processed in blocks of words and are not truncated.
    """

    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        return [
            [compute_simhash(text or b"", shingle_words) for text in texts.to_pylist()]
        ]

    return with_batch_columns(
        docs, F.col(text_col).cast("binary"), compute_fingerprints, "fingerprint long"
    )


@dataclass(frozen=True)
class HammingBall:
    """Bit masks (``flips``) within half a radius, grouped by their XOR offset to the routing key (``detours``)."""

    radius: int
    route_bits: int
    flips: np.ndarray
    detours: np.ndarray
    bounds: np.ndarray

    @classmethod
    def around(cls, n_fingerprints: int, radius: int) -> Self:
        """Build the ball of half the radius, rounded up, with routing keys sized for ``n_fingerprints``."""
        if not 0 <= radius <= MAX_RADIUS:
            raise ValueError(f"the distance must be from 0 to {MAX_RADIUS} bits")
        bits = [1 << position for position in range(N_BITS)]
        distances = range(math.ceil(radius / 2) + 1)
        masks = np.array(
            [
                sum(flipped_bits)
                for distance in distances
                for flipped_bits in combinations(bits, distance)
            ],
            np.uint64,
        )
        route_bits = max(
            (n_fingerprints * len(masks) // ROUTE_VARIANTS).bit_length(), 1
        )
        masks = masks[_compute_routing_key(masks, route_bits).argsort()]
        key_offsets, starts = np.unique(
            _compute_routing_key(masks, route_bits), return_index=True
        )
        return cls(
            radius, route_bits, masks, key_offsets, np.append(starts, len(masks))
        )

    def routed(self, df: DataFrame) -> DataFrame:
        """Explode each ``fingerprint`` into one row per distinct routing key (``route``) of its variants."""
        slices = (
            F.shiftrightunsigned("fingerprint", start)
            for start in range(0, N_BITS, self.route_bits)
        )
        base_key = reduce(lambda a, b: a.bitwiseXOR(b), slices).bitwiseAND(
            2**self.route_bits - 1
        )
        key_offset = F.explode(
            F.from_json(F.lit(str(self.detours.tolist())), "array<long>")
        )
        exploded_df = df.withColumn("own", base_key).withColumn("detour", key_offset)
        return exploded_df.select(
            "fingerprint", F.col("own").bitwiseXOR(F.col("detour")).alias("route")
        )

    def links(self, routing_key: int, fingerprints: np.ndarray) -> np.ndarray:
        """Return a 2 x N array of verified edges between fingerprints that share a variant with this routing key."""
        offset_indices = self.detours.searchsorted(
            _compute_routing_key(fingerprints, self.route_bits) ^ np.uint64(routing_key)
        )
        counts = np.diff(self.bounds)[offset_indices]
        ends = counts.cumsum()
        sources = np.repeat(fingerprints, counts)
        variants = (
            sources
            ^ self.flips[
                np.arange(ends[-1])
                + np.repeat(self.bounds[offset_indices + 1] - ends, counts)
            ]
        )

        order = variants.argsort()
        duplicate_indices = np.flatnonzero(np.diff(variants[order]) == 0)
        collision_indices = order[np.union1d(duplicate_indices, duplicate_indices + 1)]
        sources = sources[collision_indices]
        variants = variants[collision_indices]
        sources = sources[
            np.lexsort((sources, np.bitwise_count(sources ^ variants), variants))
        ]
        run_starts = find_run_starts(variants)
        nearest = np.repeat(
            sources[run_starts], np.diff(run_starts, append=len(sources))
        )
        is_edge = (sources != nearest) & (
            np.bitwise_count(sources ^ nearest) <= self.radius
        )
        return np.stack([sources[is_edge], nearest[is_edge]])


def _compute_routing_key(values: np.ndarray, route_bits: int) -> np.ndarray:
    slices = values >> np.arange(0, N_BITS, route_bits, dtype=np.uint64)[:, None]
    return np.bitwise_xor.reduce(slices) & np.uint64(2**route_bits - 1)


def cluster_fingerprints(df: DataFrame, max_distance: int) -> DataFrame:
    """Return the ``connected_components`` of ``fingerprint`` values within Hamming distance ``max_distance``."""
    ball = HammingBall.around(df.count(), max_distance)

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_star_edges(
            ball.links(
                group["route"][0].as_py(),
                group["fingerprint"].to_numpy().view(np.uint64),
            ).view(np.int64)
            for group in iter_sorted_groups(batches, "route")
        )

    # An explicit partition count stops Spark from coalescing these partitions, which are small but fan out.
    n_partitions = get_shuffle_partitions(df)
    distinct_df = (
        df.select("fingerprint")
        .distinct()
        .repartition(n_partitions, F.xxhash64("fingerprint"))
    )
    routed_df = ball.routed(distinct_df).repartition(n_partitions, "route")
    return connected_components(
        routed_df.sortWithinPartitions("route").mapInArrow(find_edges, EDGE_SCHEMA)
    )


def cluster_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Return each input row's ``key``, ``fingerprint`` and ``component_id``, the smallest key in its cluster.

    Documents are connected if their fingerprints (see ``with_fingerprints``) differ in at most ``max_distance``
    bits, with no false negatives. Null and empty texts therefore form one cluster. Duplicate rows are kept and
    get the same result. Rows with a null key are clustered normally, but ``component_id`` is null only if every
    key in the cluster is null. Other columns are ignored, and empty input gives an empty result.
    """
    clustered_df = _with_representatives(
        docs, key, text_col, shingle_words, max_distance
    )
    return clustered_df.select(
        F.col("row.id").alias(key),
        "fingerprint",
        F.col("keeper.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each ``cluster_near_duplicates`` cluster.

    The row with the smallest key is kept. Ties are broken by a content hash.
    """
    row_id_col = unique_column_name(docs, "row")
    rank_col = unique_column_name(docs, "rank")
    clustered_df = _with_representatives(
        docs, key, text_col, shingle_words, max_distance
    )
    representatives_df = (
        clustered_df.filter(F.col("row") == F.col("keeper"))
        .select(F.col("row").alias(row_id_col))
        .distinct()
    )
    # Cast to the exact type of the materialized join key so the window and the join share one shuffle of the texts.
    keyed_df = docs.withColumn(
        row_id_col,
        _row_identity(key, text_col).cast(
            representatives_df.schema[row_id_col].dataType
        ),
    )
    ranked_df = keyed_df.withColumn(
        rank_col,
        F.row_number().over(Window.partitionBy(row_id_col).orderBy(row_hash(docs))),
    )
    return (
        ranked_df.filter(F.col(rank_col) == 1)
        .join(representatives_df, row_id_col, "left_semi")
        .drop(row_id_col, rank_col)
    )


def _row_identity(key: str, text_col: str) -> Column:
    """Build a row ID that distinguishes rows with null or duplicate keys and sorts by key, nulls last."""
    return F.struct(
        F.col(key).isNull().alias("unnamed"),
        F.col(key).alias("id"),
        F.xxhash64(text_col).alias("text"),
    )


def _with_representatives(
    docs: DataFrame, key: str, text_col: str, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each input row's ID (``row``), its ``fingerprint`` and its cluster representative's ID (``keeper``)."""

    def build_result() -> DataFrame:
        texts_df = docs.select(
            _row_identity(key, text_col).alias("row"), F.col(text_col).alias("text")
        )
        hashed_df = materialize(
            with_fingerprints(texts_df, "text", shingle_words).drop("text")
        )
        roots_df = cluster_fingerprints(hashed_df, max_distance).withColumnRenamed(
            "node", "fingerprint"
        )
        groups_df = aggregate_with_salts(
            hashed_df, "fingerprint", "row", first=F.min("row")
        ).join(roots_df, "fingerprint", "left")
        groups_df = materialize(
            groups_df.withColumn("root", F.coalesce("root", "fingerprint"))
        )
        groups_df = with_group_aggregates(
            groups_df, "root", "fingerprint", keeper=F.min("first")
        )
        return salted_join(hashed_df, groups_df, "fingerprint", "row").select(
            "row", "fingerprint", "keeper"
        )

    return materialize_steps(docs.sparkSession, build_result)
