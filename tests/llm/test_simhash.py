"""Tests for SimHash fingerprints, Hamming ball hashing and connected components, checked against brute force."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from panelcast.llm import batches, queries
from panelcast.llm.components import connected_components
from panelcast.llm.simhash import (
    drop_near_duplicates,
    compute_simhash,
    cluster_fingerprints,
    cluster_near_duplicates,
)
from panelcast.sources.tables import create_small_table
from tests.llm.support import (
    index_by_key,
    create_documents_df,
    generate_text,
    min_reachable_ids,
    read_table_rows,
    with_clashing_columns,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def within_hamming_distance(fingerprints, distance):
    values = np.array(fingerprints, np.uint64)
    return np.bitwise_count(values[:, None] ^ values) <= distance


@pytest.mark.parametrize("block_bytes", [1, 7, 2**20])
def test_simhash_matches_reference(monkeypatch, block_bytes):
    monkeypatch.setattr(batches, "WORD_BLOCK_BYTES", block_bytes)
    for text in (
        "",
        " \n",
        "One",
        "a  b\tC",
        "a b c d",
        "a b c d e",
        "É\xa0x \x1c y\x0bz w v",
        "x " * 9,
        generate_text(1),
    ):
        assert compute_simhash(text.encode(), 4) % 2**64 == reference_simhash(text)


def test_groups_match_brute_force(spark, small_data):
    docs = read_table_rows(small_data, "documents")
    ids = [row["doc_id"] for row in docs]
    fingerprints = [reference_simhash(row["text"]) for row in docs]
    components = min_reachable_ids(ids, within_hamming_distance(fingerprints, 4))
    expected = {
        doc_id: (doc_id, f"{fingerprint:016x}", components[doc_id])
        for doc_id, fingerprint in zip(ids, fingerprints)
    }
    assert len(set(components.values())) < len(set(fingerprints))
    assert index_by_key(queries.simhash_groups(spark, small_data)) == expected


@pytest.mark.parametrize("distance", [0, 1, 3, 4])
def test_clustering_matches_brute_force_on_chains_and_dense_clusters(spark, distance):
    rng = random.Random(distance)

    def flip_random_bits(value, max_bits):
        return value ^ sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, max_bits))
        )

    fingerprints = [
        0,
        2**64 - 1,
        2**63,
        *(flip_random_bits(12345, 4) for _ in range(400)),
    ]
    for _ in range(600):
        fingerprints.append(flip_random_bits(fingerprints[-1], distance + 1))
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    expected = min_reachable_ids(
        signed_fingerprints, within_hamming_distance(fingerprints, distance)
    )
    result_df = cluster_fingerprints(
        create_small_table(spark, zip(signed_fingerprints), "fingerprint long"),
        distance,
    )
    assert sorted(result_df.collect()) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_connected_components_handles_long_path_and_high_degree_node_across_partitions(
    spark, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.shuffle.partitions", 3)
    path_edges_df = spark.range(300).select("id", F.col("id") + 1)
    star_edges_df = spark.range(1000, 3000).select("id", F.lit(2999))
    expected = {
        **dict.fromkeys(range(1, 301), 0),
        **dict.fromkeys(range(1001, 3000), 1000),
    }
    assert sorted(
        connected_components(
            path_edges_df.union(star_edges_df).union(path_edges_df)
        ).collect()
    ) == sorted(expected.items())


def test_edge_case_rows_are_clustered_and_deduplicated(spark):
    long_text = generate_text(1, 250_000)
    rows = [
        (5, None),
        (3, ""),
        (9, " \n"),
        (7, long_text),
        (8, long_text + " end"),
        (None, long_text.upper()),
    ]
    rows += [
        (1, generate_text(2)),
        (1, generate_text(2)),
        (1, generate_text(3)),
        (None, generate_text(4)),
        (None, generate_text(4)),
    ]
    docs_df = with_clashing_columns(create_documents_df(spark, rows))
    actual = [
        (row.doc_id, row.component_id)
        for row in cluster_near_duplicates(docs_df).collect()
    ]
    expected = [
        (5, 3),
        (3, 3),
        (9, 3),
        (7, 7),
        (8, 7),
        (None, 7),
        *[(1, 1)] * 3,
        *[(None, None)] * 2,
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        1,
        1,
        3,
        7,
        None,
    ]


def test_empty_input_returns_no_groups(spark):
    assert cluster_near_duplicates(create_documents_df(spark, [])).collect() == []
