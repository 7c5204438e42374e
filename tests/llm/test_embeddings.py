"""Tests for embedding deduplication and exact top-k search, checked against brute force."""

import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelcast.llm import embedding_dedup, queries
from panelcast.llm.binary_codes import fit_binary_encoder, fit_rotation
from panelcast.llm.cliques import NO_CLIQUE, CliqueModel
from panelcast.llm.embedding_dedup import IndexConfig, cluster_similar_vectors
from panelcast.llm.maxscore import (
    PostingList,
    IndexShard,
    quantised_terms,
    search_top_k,
)
from panelcast.sources.tables import create_small_table
from tests.llm.support import index_by_key, min_reachable_ids, with_clashing_columns
from tests.support import assert_tables_equal

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"
TERMS_SCHEMA = "vec_id long, terms map<string, long>"
NAN, INF = float("nan"), float("inf")


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(vectors, cosines, rng):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def compute_groups_and_true_links(spark, vectors, labels, index_config=IndexConfig()):
    """Return the clustering result for each vector and the brute-force adjacency matrix."""
    vectors = vectors.astype(np.float32)
    df = create_small_table(
        spark,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
        EMBEDDINGS_SCHEMA,
    )
    rows_by_id = index_by_key(
        cluster_similar_vectors(df, 0.93, label="label", indexing=index_config),
        "vec_id",
    )
    normalized = l2_normalize(vectors.astype(float))
    is_link = (
        (normalized @ normalized.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )
    return [rows_by_id[vec_id] for vec_id in range(len(vectors))], is_link


def test_rotation_reduces_quantisation_error_and_balances_bits():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(2000, 16)) * np.geomspace(3, 0.1, 16)
    rotation = fit_rotation(points, rng)
    np.testing.assert_allclose(rotation @ rotation.T, np.eye(16), atol=1e-9)
    assert (
        np.abs(points @ rotation).sum()
        > np.abs(points @ np.linalg.qr(rng.normal(size=(16, 16))).Q).sum()
    )
    shifted = l2_normalize(points + 2)
    encoder = fit_binary_encoder(shifted, len(points), 0.99, 0.99, seed=0)
    assert (
        np.abs(
            ((shifted - encoder.centre) @ encoder.planes >= 0).mean(axis=0) - 0.5
        ).max()
        < 0.15
    )


@pytest.mark.parametrize("offset", [0, 1])
def test_high_recall_and_no_false_positives_near_threshold(spark, offset):
    rng = np.random.default_rng(offset)
    originals = l2_normalize(rng.normal(size=(1500, 64)) + offset)
    neighbors = make_vectors_at_cosine(
        originals, rng.uniform(0.92, 0.94, (1500, 1)), rng
    )
    labels = np.append(
        np.arange(1500) % 3, np.arange(1500) % 3 + (np.arange(1500) < 100)
    )
    actual, is_link = compute_groups_and_true_links(
        spark,
        np.vstack([originals, 7 * neighbors]),
        labels,
        IndexConfig(sample_rows=1000),
    )
    n_links = np.array([row.n_links for row in actual])
    assert (n_links <= is_link.sum(axis=1)).all()
    assert n_links.sum() / is_link.sum() >= 0.97


def test_skewed_group_split_into_blocks_has_exact_counts_and_components(spark):
    rng = np.random.default_rng(2)
    base_vectors = l2_normalize(rng.normal(size=(400, 64)))
    cluster = make_vectors_at_cosine(
        np.tile(base_vectors[0], (300, 1)), np.float64(0.995), rng
    )
    vectors = np.vstack(
        [base_vectors, cluster, cluster[:20], np.tile(base_vectors[1], (200, 1))]
    )
    actual, is_link = compute_groups_and_true_links(
        spark, vectors, np.zeros(len(vectors), int), IndexConfig(block_rows=64)
    )
    assert [row.n_links for row in actual] == is_link.sum(axis=1).tolist()
    components = min_reachable_ids(range(len(vectors)), is_link)
    assert [(row.component_id, row.kept) for row in actual] == [
        (min_id, min_id == vec_id) for vec_id, min_id in components.items()
    ]


def test_all_pairs_in_clique_meet_similarity_threshold():
    rng = np.random.default_rng(3)
    centres = l2_normalize(rng.normal(size=(2, 3)))
    vectors = make_vectors_at_cosine(
        np.tile(centres, (1000, 1)), rng.uniform(0.95, 1, (2000, 1)), rng
    )
    model = CliqueModel.fit(vectors[:200], 0.93)
    clique_ids = model.assign(pa.array(vectors.tolist()))
    same_clique = (clique_ids[:, None] == clique_ids) & (clique_ids != NO_CLIQUE)
    assert 0.93 <= (vectors @ vectors.T)[same_clique].min() < 0.935
    invalid_vectors = pa.array([None, [], [0.0] * 3, [*model.centres[0], 9.0]])
    assert (model.assign(invalid_vectors) == NO_CLIQUE).all()


def test_links_within_and_around_cliques_are_counted_once(spark):
    rng = np.random.default_rng(4)
    base_vectors = l2_normalize(rng.normal(size=(300, 64)))
    base_vectors[1:2] = make_vectors_at_cosine(base_vectors[:1], np.float64(0.9), rng)
    clusters = make_vectors_at_cosine(
        np.tile(base_vectors[:2], (300, 1)), rng.uniform(0.975, 1, (600, 1)), rng
    )
    vectors = np.vstack([base_vectors, clusters, clusters[:50]])
    actual, is_link = compute_groups_and_true_links(
        spark, vectors, rng.integers(2, size=len(vectors)), IndexConfig(block_rows=32)
    )
    n_links = np.array([row.n_links for row in actual])
    assert (
        n_links <= is_link.sum(axis=1)
    ).all() and n_links.sum() >= 0.99 * is_link.sum()
    assert [row.component_id for row in actual] == list(
        min_reachable_ids(range(len(vectors)), is_link).values()
    )


def test_large_near_duplicate_group_is_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    input_row_counts = []
    original_retrieve = embedding_dedup._retrieve

    def retrieve_spy(cells_df, encoder):
        input_row_counts.append(cells_df.count())
        return original_retrieve(cells_df, encoder)

    monkeypatch.setattr(embedding_dedup, "_retrieve", retrieve_spy)
    embedding_expr = (
        "transform(sequence(1, 16), place -> 1 + hash(id, place) / 2e10) AS embedding"
    )
    groups_df = cluster_similar_vectors(
        spark.range(50_000).selectExpr("id AS vec_id", embedding_expr), 0.93
    )
    assert groups_df.groupBy("n_links", "component_id").count().collect() == [
        (49_999, 0, 50_000)
    ]
    assert input_row_counts == [0]


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, NAN], [1.0, INF]] * 2
    rows = [(10 + n, vector, 0) for n, vector in enumerate(invalid_vectors)]
    rows += [
        (1, [1.0, 0.0], 0),
        (1, [1.0, 0.0], 0),
        (1, None, 0),
        (2, [3e38, 1e38], 0),
        (3, [1e-30, 0.7e-30], 0),
    ]
    rows += [
        (4, [1.0, 0.0], None),
        (5, [1.0, 0.0], None),
        (6, [1.0, 0.0], 1),
        (7, [1.0, 0.0, 0.0], 0),
    ]
    df = with_clashing_columns(
        create_small_table(spark, [*rows, (None, [1.0, 0.0], 0)], EMBEDDINGS_SCHEMA)
    )
    expected = {vec_id: (vec_id, 0, vec_id, True) for vec_id, _, _ in rows}
    expected |= {1: (1, 1, 1, True), 2: (2, 2, 1, False), 3: (3, 1, 1, False)}
    assert (
        index_by_key(cluster_similar_vectors(df, 0.93, label="label"), "vec_id")
        == expected
    )


def test_empty_input_returns_no_groups_or_hits(spark, tmp_path):
    create_small_table(spark, [], EMBEDDINGS_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert queries.embedding_groups(spark, str(tmp_path)).collect() == []
    assert queries.top_inner_products(spark, str(tmp_path)).collect() == []


def reference_top_k(rows, query, k, excluded_id):
    scores = {
        vec_id: sum(weight * terms.get(term, 0) for term, weight in query.items())
        for vec_id, terms in rows
    }
    return sorted(
        (pair for pair in scores.items() if pair[0] != excluded_id),
        key=lambda pair: (-pair[1], pair[0]),
    )[:k]


def shard_top_k(rows, query, k, excluded_id):
    int_list_type = pa.list_(pa.int64())
    columns = {
        "terms": pa.array([list(terms) for _, terms in rows], int_list_type),
        "weights": pa.array([list(terms.values()) for _, terms in rows], int_list_type),
    }
    shard = IndexShard(pa.table({"id": [vec_id for vec_id, _ in rows], **columns}))
    query_postings = [
        (shard.postings(i), query[term])
        for i, term in enumerate(shard.terms.to_pylist())
        if term in query
    ]
    return list(zip(*shard.search(query_postings, k, excluded_id).tolist()))


SPARSE_VECTORS = st.dictionaries(st.integers(0, 7), st.integers(-4, 4))


@given(
    st.lists(SPARSE_VECTORS, min_size=1, max_size=30),
    SPARSE_VECTORS,
    st.integers(1, 6),
    st.none() | st.integers(-5, 0),
)
def test_shard_search_matches_brute_force(vectors, query, k, excluded_id):
    rows = [(-i, terms) for i, terms in enumerate(vectors)]
    assert shard_top_k(rows, query, k, excluded_id) == reference_top_k(
        rows, query, k, excluded_id
    )


def test_frequent_low_weight_term_is_probed_only_for_competitive_rows(monkeypatch):
    rows = [
        (vec_id, {0: 1} if vec_id % 3 == 0 else {2: 1}) for vec_id in range(3000)
    ] + [(3000, {0: 1, 1: 90}), (3001, {1: 5})]
    probe_sizes = []
    original_probe = PostingList.probe
    monkeypatch.setattr(
        PostingList,
        "probe",
        lambda self, candidates: probe_sizes.append(len(candidates))
        or original_probe(self, candidates),
    )
    assert shard_top_k(rows, {0: 1, 1: 1}, 1, None) == [(3000, 91)]
    assert probe_sizes[-1] == 1 and max(probe_sizes) < 5


def test_top_inner_products_match_reference_sql(spark, medium_data):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS SELECT * FROM '{medium_data}/embeddings.parquet'"
        )
        expected = pa.table(connection.sql(queries.TOP_INNER_PRODUCTS_SQL))
    assert_tables_equal(queries.top_inner_products(spark, medium_data), expected)


def test_merge_across_shards_and_query_blocks_breaks_ties_by_smallest_id(spark):
    rng = random.Random(0)
    rows = [
        (vec_id, {term: rng.randint(-2, 2) for term in rng.sample("abcdefghij", 3)})
        for vec_id in range(300)
    ]
    df = create_small_table(spark, rows, TERMS_SCHEMA)
    result_df = search_top_k(
        df, df.filter("vec_id < 100"), 4, skip_own=True, shard_postings=150
    )
    expected = {
        vec_id: reference_top_k(rows, terms, 4, vec_id) for vec_id, terms in rows[:100]
    }
    assert sorted(result_df.collect()) == [
        (vec_id, rank, *hit)
        for vec_id in expected
        for rank, hit in enumerate(expected[vec_id], 1)
    ]


def test_search_excludes_invalid_vectors(spark):
    vectors = [
        [1.0, -0.001],
        None,
        [1.0, None],
        [NAN, 1.0],
        [-INF, 1.0],
        [3e38, 1.0],
        [],
        [-1.0],
        [0.0, 0.0, 9.0],
    ]
    rows = [(vec_id, vector, None) for vec_id, vector in enumerate(vectors)] * 2 + [
        (None, [1.0, 1.0], None)
    ]
    df = with_clashing_columns(
        create_small_table(spark, rows, EMBEDDINGS_SCHEMA)
    ).withColumn("terms", quantised_terms("embedding", 256))
    result_df = search_top_k(df, df.filter(F.col("vec_id") < 6), 5)
    assert sorted(result_df.collect()) == [
        (0, 1, 0, 256**2 + 1),
        (0, 2, 6, 0),
        (0, 3, 8, 0),
        (0, 4, 7, -(256**2)),
    ]
