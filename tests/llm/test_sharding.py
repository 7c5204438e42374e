"""Tests for jump consistent hashing and for writing and reading shards."""

import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from panelcast.llm import queries
from panelcast.llm.sharding import (
    jump_hash,
    find_rows_to_reshard,
    read_shards,
    write_shards,
)
from tests.llm.support import (
    index_by_key,
    create_documents_df,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)


def reference_jump_hash(key, n_shards):
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    shard_sizes = Counter(row.shard for row in rows)
    assert sorted((row.shard, row.slot) for row in rows) == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]


@pytest.mark.parametrize("n_shards", [1, 2, 24, 1000, 2**31 - 1])
def test_jump_hash_matches_reference(n_shards):
    keys = [
        0,
        1,
        2**64 - 1,
        *np.random.default_rng(0).integers(2**64, size=300, dtype=np.uint64).tolist(),
    ]
    assert jump_hash(np.array(keys, np.uint64), n_shards).tolist() == [
        reference_jump_hash(key, n_shards) for key in keys
    ]


def test_shards_are_balanced_and_adding_a_shard_moves_minimal_keys():
    keys = np.random.default_rng(0).integers(2**64, size=240_000, dtype=np.uint64)
    before = jump_hash(keys, 24)
    after = jump_hash(keys, 25)
    assert np.abs(np.bincount(before) / 10_000 - 1).max() < 0.05
    assert set(after[after != before]) == {24} and (
        after != before
    ).mean() == pytest.approx(1 / 25, rel=0.05)


def test_every_document_is_read_back_from_its_shard(spark, small_data):
    actual = index_by_key(queries.jump_shards(spark, small_data))
    assert_contiguous_slots(actual.values())
    docs = read_table_rows(small_data, "documents")
    assert len(actual) == len(docs)
    for doc in docs:
        row = actual[doc["doc_id"]]
        text_bytes = doc["text"].encode()
        key_hash = xxhash.xxh64_intdigest(b"%d" % doc["doc_id"], 42)
        assert (row.size, row.text_crc32, row.law) == (
            len(text_bytes) + 8,
            zlib.crc32(text_bytes),
            "key",
        )
        assert (row.shard, row.grown_shard) == (
            reference_jump_hash(key_hash, 24),
            reference_jump_hash(key_hash, 25),
        )


def test_hot_key_is_split_across_files_without_changing_slots(spark, setting, tmp_path):
    docs_df = create_documents_df(
        spark, [(7 if n % 2 else n, f"text {n}") for n in range(400)]
    )
    assignments = []
    for n_partitions in (2, 12):
        setting("spark.sql.shuffle.partitions", n_partitions)
        assignments.append(
            index_by_key(write_shards(docs_df, f"{tmp_path}/{n_partitions}", 2), "text")
        )
    sharded_df = read_shards(spark, f"{tmp_path}/12")
    assert (
        assignments[0] == assignments[1] == index_by_key(sharded_df, "text")
        and len(sharded_df.inputFiles()) == 12
    )
    assert {row.new_shard for row in find_rows_to_reshard(sharded_df, 3).collect()} == {
        2
    }


def test_edge_case_rows_get_unique_slots(spark, tmp_path):
    rows = [(None, None), (None, "x"), (1, ""), (1, ""), (2, generate_text(1, 200_000))]
    actual = write_shards(
        with_clashing_columns(create_documents_df(spark, rows)), f"{tmp_path}/odd", 3
    ).collect()
    assert_contiguous_slots(actual)
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    assert len({(row.doc_id, row.shard) for row in actual}) == 3
    assert (
        write_shards(create_documents_df(spark, []), f"{tmp_path}/empty", 3).collect()
        == []
    )
