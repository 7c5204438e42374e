"""Near-duplicate embeddings: learned binary codes, multi-index Hamming tables, exact reranking.

Equal vectors are indexed once. Every other step moves only codes until it is known which vectors
have a candidate: a partner that shares a substring and lies within the Hamming radius. Only those
fetch their vector and are reranked by cosine. A pair counts in the first table that it shares, so it
is judged once and no list of pairs is ever shuffled; tasks return link counts and a spanning forest.

A bucket of any size is cut into blocks, and each pair of blocks is a *cell* of bounded size. Members
of a hot group of near copies (see ``cliques``) are compared only with the rest of their bucket, never with
each other, so such a group costs in proportion to its size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.draws import seeded_uniform
from panelcast.llm.batches import map_groups, with_batch_columns
from panelcast.llm.binary_codes import (
    BinaryEncoder,
    fit_binary_encoder,
    normalize_vectors,
)
from panelcast.llm.cliques import NO_CLIQUE, CliqueModel
from panelcast.llm.components import connected_components, find_local_roots
from panelcast.llm.frames import (
    aggregate_with_salts,
    is_finite_vector,
    salted_join,
    deduplicate_by_id,
    with_group_aggregates,
)
from panelcast.sources.folders import materialize, materialize_steps

# A task compares about so many substrings at a time.
COMPARISONS_PER_CHUNK = 2**21
# A bucket of n rows is cut into blocks of this many times the root of n. That spreads even a modest
# group of near copies over several tasks, and spares a vast one most of its copying between cells.
BLOCK_GROWTH_FACTOR = 10


@dataclass(frozen=True)
class IndexConfig:
    """How the index is built.

    The code and the cliques are learned from at most ``sample_rows`` vectors; then every vector is indexed.
    ``recall`` is the share of pairs right at the threshold to retrieve; closer pairs fare better.
    ``block_rows``, the most in a block, only sizes the tasks.
    """

    sample_rows: int = 4096
    recall: float = 0.995
    block_rows: int = 4096
    seed: int = 0


def cluster_similar_vectors(
    embeddings: DataFrame,
    threshold: float,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str | None = None,
    indexing: IndexConfig = IndexConfig(),
) -> DataFrame:
    """Per integer ``key``: ``n_links``, ``component_id`` (the smallest key it reaches) and ``kept``.

    Two vectors link if the index finds them and their cosine in double precision is at least
    ``threshold``; equal vectors always do. They must be equally long and, if ``label`` is given, have
    the same label. A vector with a null label, or that is null, zero or not finite throughout, links
    with nothing. Rows with a null key are left out, and rows that share a key count as one of them,
    a usable one if there is any. Other columns are ignored; an empty table gives an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")

    def steps() -> DataFrame:
        vectors = _prepare_vectors(embeddings, key, vector, label)
        coder, cliques = _fit_index(
            vectors.filter(F.col("vector").isNotNull()), threshold, indexing
        )
        rows = materialize(deduplicate_by_id(_with_codes(vectors, coder, cliques)))
        first = F.min(F.struct(F.col("id").alias("node"), "scope", "code", "clique"))
        distinct = aggregate_with_salts(
            rows, "digest", "id", first=first, copies=F.count("*")
        )
        distinct = materialize(distinct.select("*", "first.*").drop("first"))

        cells = _assign_cells(
            distinct.filter(F.col("scope").isNotNull()), indexing.block_rows
        )
        found = materialize(
            _rerank(_retrieve(cells, coder), vectors, coder, threshold).union(
                _build_clique_edges(distinct)
            )
        )
        partners = found.groupBy("node").agg(F.sum("partners").alias("partners"))
        roots = connected_components(found.select("node", "root"))
        linked = distinct.join(partners, "node", "left").join(roots, "node", "left")
        component = F.coalesce("root", "node")
        return salted_join(rows, linked, "digest", "id").select(
            F.col("id").alias(key),
            (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links"),
            component.alias("component_id"),
            (F.col("id") == component).alias("kept"),
        )

    return materialize_steps(embeddings.sparkSession, steps)


def _prepare_vectors(
    embeddings: DataFrame, key: str, vector: str, label: str | None
) -> DataFrame:
    """``id``; if usable, ``vector`` and the ``scope`` it is compared in; a 128-bit ``digest`` of both."""
    group = F.col(label) if label else F.lit(0)
    is_usable = (
        group.isNotNull()
        & is_finite_vector(F.col(vector))
        & F.exists(vector, lambda part: part != 0)
    )
    rows = embeddings.select(
        F.col(key).cast("long").alias("id"),
        group.alias("label"),
        F.when(is_usable, F.col(vector)).alias("vector"),
    )
    scope = F.when(F.col("vector").isNotNull(), F.xxhash64("label", F.size("vector")))
    alone = F.when(F.col("vector").isNull(), F.col("id"))
    halves = (
        F.xxhash64(F.lit(half), "label", scope, "vector", alone).alias(half)
        for half in ("high", "low")
    )
    return rows.filter(F.col("id").isNotNull()).select(
        "id", scope.alias("scope"), F.struct(*halves).alias("digest"), "vector"
    )


def _fit_index(
    vectors: DataFrame, threshold: float, indexing: IndexConfig
) -> tuple[BinaryEncoder, CliqueModel]:
    n_rows, largest_scope = (
        vectors.groupBy("scope").count().agg(F.sum("count"), F.max("count")).first()
    )
    drawn = vectors.select(seeded_uniform(indexing.seed, "id").alias("draw"), "vector")
    thinned = drawn.filter(F.col("draw") * (n_rows or 0) < 2 * indexing.sample_rows)
    distinct = thinned.groupBy("vector").agg(F.min("draw").alias("draw"))
    sample = (
        distinct.orderBy("draw", "vector")
        .limit(indexing.sample_rows)
        .toArrow()["vector"]
    )
    units = normalize_vectors(sample.combine_chunks())
    return fit_binary_encoder(
        units, largest_scope, threshold, indexing.recall, indexing.seed
    ), CliqueModel.fit(units, threshold)


def _with_codes(
    vectors: DataFrame, coder: BinaryEncoder, cliques: CliqueModel
) -> DataFrame:
    def codes(block: pa.Array) -> tuple[pa.Array, np.ndarray]:
        substrings = coder.substrings(normalize_vectors(block, len(coder.centre)))
        return pa.FixedSizeListArray.from_arrays(
            substrings.ravel(), coder.n_tables
        ), cliques.assign(block)

    return with_batch_columns(
        vectors, F.col("vector"), codes, "code array<int>, clique int"
    ).drop("vector")


def _build_clique_edges(distinct: DataFrame) -> DataFrame:
    """Per ``node`` in a clique: its number of ``partners`` there, and the clique's smallest node as ``root``."""
    members = distinct.filter(F.col("clique") != NO_CLIQUE)
    members = members.select(
        "node", "copies", F.struct("scope", "clique").alias("group")
    )
    counted = with_group_aggregates(
        members, "group", "node", n_members=F.sum("copies"), root=F.min("node")
    )
    return counted.select(
        "node", (F.col("n_members") - F.col("copies")).alias("partners"), "root"
    )


def _assign_cells(distinct: DataFrame, block_rows: int) -> DataFrame:
    """Each code in the cells of its bucket in every ``table``; ``side`` tells a cell's two blocks apart."""
    entries = distinct.select("*", F.posexplode("code").alias("table", "substring"))
    entries = entries.withColumn("bucket", F.xxhash64("scope", "table", "substring"))
    # As a stored table of known size it is broadcast if small, and else joined with hot keys split.
    large = materialize(_find_skewed_buckets(entries, block_rows).hint("rebalance"))
    sized = entries.join(large, "bucket", "left").fillna({"n_loose": 1, "n_tight": 0})
    is_tight = F.col("clique") == F.col("main_clique")
    n_loose = F.col("n_loose")
    n_tight = F.col("n_tight")
    draw, other = F.xxhash64("node"), F.col("other")
    own = F.when(is_tight, n_loose + F.pmod(draw, n_tight)).otherwise(
        F.pmod(draw, n_loose)
    )
    n_faced = F.when(is_tight, n_loose).otherwise(n_loose + n_tight)
    paired = sized.filter(n_faced > 0).withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_faced - 1))
    )
    cell = F.xxhash64("bucket", F.least(own, other), F.greatest(own, other))
    side = F.signum(own - other).cast("byte")
    return paired.select(
        cell.alias("cell"),
        side.alias("side"),
        "table",
        "node",
        "digest",
        "copies",
        "code",
        "clique",
    )


def _find_skewed_buckets(entries: DataFrame, block_rows: int) -> DataFrame:
    """Per bucket of over one block: its ``main_clique``, that clique's ``n_tight`` blocks and ``n_loose`` others."""
    main = F.max(F.when(F.col("clique") != NO_CLIQUE, F.struct("count", "clique")))
    sizes = entries.groupBy("bucket", "clique").count().groupBy("bucket")
    sizes = sizes.agg(F.sum("count").alias("n_rows"), main.alias("main"))
    n_rows = F.col("n_rows")
    n_members = F.coalesce("main.count", F.lit(0))
    block = F.least(BLOCK_GROWTH_FACTOR * F.sqrt(n_rows), F.lit(block_rows))
    return sizes.filter(n_rows > block).select(
        "bucket",
        F.col("main.clique").alias("main_clique"),
        F.ceil(n_members / block).alias("n_tight"),
        F.ceil((n_rows - n_members) / block).alias("n_loose"),
    )


def _iter_candidate_pairs(
    cell: pa.RecordBatch, coder: BinaryEncoder
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """In stripes: rows of the cell, the rows they face, and which of those pairs are candidates here."""
    codes = cell["code"].flatten().to_numpy().reshape(len(cell), -1).T
    table = cell["table"][0].as_py()
    sides = cell["side"].to_numpy()
    cliques = cell["clique"].to_numpy()
    left = np.flatnonzero(sides <= 0)
    right = np.flatnonzero(sides >= 0)
    facing = codes.take(right, axis=1)[:, None]
    stripe_rows = COMPARISONS_PER_CHUNK // codes.size + 1
    for start in range(0, len(left), stripe_rows):
        stripe = left[start : start + stripe_rows]
        differing = np.bitwise_count(codes.take(stripe, axis=1)[:, :, None] ^ facing)
        is_candidate = differing[:table].all(axis=0) & (
            differing.sum(axis=0, dtype=np.int16) <= coder.radius
        )
        is_candidate &= (cliques[stripe, None] != cliques[right]) | (
            cliques[right] == NO_CLIQUE
        )
        yield stripe, right, (
            is_candidate if sides[0] else is_candidate & (stripe[:, None] < right)
        )


def _retrieve(cells: DataFrame, coder: BinaryEncoder) -> DataFrame:
    """The entries that have a candidate in their cell."""

    def with_candidates(cell: pa.RecordBatch) -> pa.RecordBatch | None:
        is_wanted = np.zeros(len(cell), bool)
        for left, right, is_candidate in (
            _iter_candidate_pairs(cell, coder) if len(cell) > 1 else ()
        ):
            is_wanted[left] |= is_candidate.any(axis=1)
            is_wanted[right] |= is_candidate.any(axis=0)
        return cell.filter(is_wanted) if is_wanted.any() else None

    return map_groups(cells, "cell", with_candidates, cells.schema)


def _rerank(
    entries: DataFrame, vectors: DataFrame, coder: BinaryEncoder, threshold: float
) -> DataFrame:
    """Per cell and linked ``node``: its number of ``partners`` and a ``root`` that it reaches there."""

    def links(cell: pa.RecordBatch) -> pa.RecordBatch:
        units = normalize_vectors(cell["vector"])
        nodes = cell["node"].to_numpy()
        copies = cell["copies"].to_numpy()
        partners = np.zeros(len(cell), np.int64)
        roots = np.arange(len(cell))
        for left, right, is_candidate in _iter_candidate_pairs(cell, coder):
            is_link = is_candidate & (units[left] @ units[right].T >= threshold)
            partners[left] += is_link @ copies[right]
            partners[right] += copies[left] @ is_link
            one, other = is_link.nonzero()
            roots = find_local_roots(roots[left[one]], roots[right[other]], len(cell))[
                roots
            ]
        return pa.record_batch(
            {"node": nodes, "partners": partners, "root": nodes[roots]}
        ).filter(partners > 0)

    originals = vectors.select("digest", "vector").dropDuplicates(["digest"])
    return map_groups(
        entries.join(originals, "digest"),
        "cell",
        links,
        "node long, partners long, root long",
    )
