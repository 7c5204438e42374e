"""Tests for skew handling when a row has too many duplicates for a single task."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from panelcast.llm.frames import hash_range_bucket, split_skewed_partitions
from panelcast.llm.mixing import assign_positions, word_count
from panelcast.llm.queries import standard_schedule
from panelcast.llm.sharding import write_shards
from panelcast.operators.segments import LARGE_GROUP_CONF_KEY
from tests.llm.support import create_documents_df, generate_text, with_clashing_columns

N_COPIES = 1000


@pytest.fixture
def docs(spark):
    """Return documents in equal thirds: distinct rows, duplicates of one ID, and duplicates with a null ID."""
    distinct_rows = [
        (doc_id, generate_text(doc_id, 1 + doc_id % 5), None, "ab"[doc_id % 2])
        for doc_id in range(N_COPIES)
    ]
    duplicate_rows = [
        (7, "the same words", None, "a"),
        (None, "no id", None, "b"),
    ] * N_COPIES
    return with_clashing_columns(
        create_documents_df(spark, distinct_rows + duplicate_rows)
    )


def test_duplicates_are_split_across_partitions_preserving_order(docs, setting):
    sort_key = F.xxhash64("doc_id")
    df = docs.withColumn("part", hash_range_bucket(sort_key, 8))
    assert split_skewed_partitions(df, "part", sort_key, "doc_id") == (df, 0)
    setting(LARGE_GROUP_CONF_KEY, "24")
    split_df, n_added = split_skewed_partitions(df, "part", sort_key, "doc_id")
    partition_ids, sort_values = zip(
        *sorted(split_df.select("part", sort_key).collect())
    )
    assert list(sort_values) == sorted(
        value for (value,) in df.select(sort_key).collect()
    )
    assert (
        partition_ids[-1] < 8 + n_added
        and max(Counter(partition_ids).values()) < N_COPIES / 2
    )


def test_skew_splitting_preserves_shard_slots(docs, setting, tmp_path):
    def write_and_collect_slots(dir_name):
        sharded_df = write_shards(docs, str(tmp_path / dir_name), 4)
        return sorted(sharded_df.select("shard", "slot", "doc_id", "text").collect())

    baseline = write_and_collect_slots("whole")
    setting(LARGE_GROUP_CONF_KEY, "24")
    assert write_and_collect_slots("split") == baseline
    assert (
        max(pq.read_metadata(file).num_rows for file in tmp_path.glob("split/*/part-*"))
        < N_COPIES / 2
    )


def test_skew_splitting_preserves_training_positions(docs, setting):
    def collect_positions():
        assigned_df = assign_positions(docs, standard_schedule, word_count("text"))
        return Counter(
            (row.doc_id, row.text, *row.positions) for row in assigned_df.collect()
        )

    baseline = collect_positions()
    setting(LARGE_GROUP_CONF_KEY, "24")
    assert collect_positions() == baseline and baseline.total() == 3 * N_COPIES
