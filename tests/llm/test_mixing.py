"""Tests for curriculum mixing: per-source targets, document repetition and training order."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.llm import queries
from panelcast.llm.mixing import (
    MixingSchedule,
    assign_positions,
    allocate_capped_budget,
    build_training_order,
    word_count,
)
from tests.llm.support import (
    index_by_key,
    create_documents_df,
    get_physical_plan,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)


def test_excess_budget_is_redistributed_within_caps():
    targets = allocate_capped_budget(
        100, np.array([5.0, 2, 1, 1, 0]), np.array([10.0, 30, 100, 100, 100])
    )
    assert targets.tolist() == [10, 30, 30, 30, 0]
    assert allocate_capped_budget(100, np.ones(2), np.array([3.0, 0])).tolist() == [
        3,
        0,
    ]


@pytest.mark.parametrize(
    ("times", "weights"),
    [((0, 0.5), (1, 1)), ((0, 0, 1), (1, 1, 1)), ((0, 1), (1, -1))],
)
def test_rejects_invalid_schedules(times, weights):
    with pytest.raises(ValueError):
        MixingSchedule(times, {"web": weights})


def test_warmup_preserves_overall_source_weights():
    for weights, starts_uniform in (([5, 2, 1], True), ([999, 1], False)):
        schedule = MixingSchedule.warming_up(dict(enumerate(weights)))
        shares = schedule.shares(range(len(weights)))
        np.testing.assert_allclose(
            np.trapezoid(shares, schedule.times), np.divide(weights, sum(weights))
        )
        assert np.allclose(shares[:, 0], 1 / len(weights)) == starts_uniform


def test_sampled_size_per_source_is_within_half_a_document_of_target(
    spark, small_data, setting
):
    actual = index_by_key(queries.curriculum_mix(spark, small_data))
    docs = read_table_rows(small_data, "documents")
    sizes = {
        doc["doc_id"]: len(re.findall(r"[^\x20\x09-\x0D]+", doc["text"]))
        for doc in docs
    }
    assert {doc_id: row.size for doc_id, row in actual.items()} == sizes
    sources = sorted({doc["source"] for doc in docs})
    weights = np.resize([5, 2, 1], len(sources))
    for source, weight in zip(sources, weights):
        source_rows = [row for row in actual.values() if row.source == source]
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert source_rows[0].target == pytest.approx(
            sum(sizes.values()) * weight / weights.sum()
        )
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2
        )
        repeat_counts = {row.taken / row.size for row in source_rows}
        assert (
            repeat_counts <= {0, 1, 2, 3}
            and max(repeat_counts) - min(repeat_counts) <= 1
        )
    setting("spark.sql.shuffle.partitions", 3)
    assert index_by_key(queries.curriculum_mix(spark, small_data)) == actual


def test_training_order_follows_schedule(spark):
    docs_df = create_documents_df(
        spark,
        [
            (n, "two words", None, ("web", "web", "books", "code")[n % 4])
            for n in range(8000)
        ],
    )
    schedule = MixingSchedule(
        (0, 0.5, 1), {"web": (4, 2, 0), "books": (0, 2, 2), "code": (0, 0, 2)}
    )
    ordered_df = build_training_order(
        assign_positions(docs_df, schedule, word_count("text"))
    )
    assert "rangepartitioning(position" in get_physical_plan(
        ordered_df
    ) and "SinglePartition" not in get_physical_plan(ordered_df)
    rows = ordered_df.collect()
    assert len(rows) == 8000
    assert (
        np.abs(
            np.array([row.position for row in rows]) - (2 * np.arange(8000) + 1)
        ).max()
        <= 3
    )
    sources = np.array([row.source for row in rows]).reshape(20, -1)
    for source, weights in schedule.weights.items():
        expected_shares = (
            np.interp((np.arange(20) + 0.5) / 20, schedule.times, weights) / 4
        )
        np.testing.assert_allclose(
            (sources == source).mean(axis=1), expected_shares, atol=0.006
        )


def test_assign_positions_handles_edge_case_rows(spark):
    rows = [
        (1, "a b", None, "Z"),
        (1, "a b", None, "Z"),
        (None, "c", None, "Z"),
        (2, None, None, "Z"),
    ]
    rows += [
        (3, " ", None, "a"),
        (4, generate_text(1, 200_000), None, "é"),
        (5, "x y z", None, None),
    ]
    docs_df = with_clashing_columns(create_documents_df(spark, rows))
    assigned_df = assign_positions(
        docs_df, queries.standard_schedule, word_count("text")
    )
    assert sorted(assigned_df.columns) == sorted(docs_df.columns)
    actual = Counter(
        assigned_df.select(
            "doc_id", "size", "source_size", "target", F.size("positions")
        ).collect()
    )
    expected = [
        (1, 2, 5, 15, 3),
        (1, 2, 5, 15, 3),
        (None, 1, 5, 15, 3),
        (2, 0, 5, 15, 0),
        (3, 0, 0, 0, 0),
    ]
    assert actual == Counter(
        [*expected, (4, 200_000, 200_000, 199_984, 1), (5, 3, 3, 9, 3)]
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_corpus_without_words_returns_empty_training_order(spark, rows):
    assigned_df = assign_positions(
        create_documents_df(spark, rows), queries.standard_schedule, F.col("n_chars")
    )
    assert (
        assigned_df.count() == len(rows)
        and build_training_order(assigned_df).collect() == []
    )
