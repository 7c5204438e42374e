"""Tests that hot keys are detected, split into ordered segments and distributed across tasks."""

import pytest
from pyspark.sql import functions as F

from panelcast.operators.segments import LARGE_GROUP_CONF_KEY, SEGMENT, GroupSegmenter
from tests.support import assert_tables_equal, to_pandas

N_ROWS = 30_000


@pytest.fixture
def rows(spark, setting):
    """Return skewed data: a third of the rows on one key, a third on the null key and the rest on many keys."""
    setting(LARGE_GROUP_CONF_KEY, "2000")
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id % 500) END AS key"
    return spark.range(N_ROWS).selectExpr("id", key_expr)


def test_only_hot_keys_are_split_and_segments_preserve_order(rows):
    assigned = to_pandas(
        GroupSegmenter.plan(rows, ["key"], ["id"]).assign(rows)
    ).fillna({"key": "none"})
    segmented = assigned.dropna().sort_values("id")
    assert len(assigned) == N_ROWS
    assert segmented.key.value_counts().to_dict() == {
        "hot": N_ROWS / 3,
        "none": N_ROWS / 3,
    }
    assert segmented.groupby("key")[SEGMENT].is_monotonic_increasing.all()
    assert segmented.groupby(["key", SEGMENT]).size().max() < N_ROWS / 50


def test_evenly_distributed_keys_are_not_split(rows):
    assert not GroupSegmenter.plan(rows.where("key != 'hot'"), ["key"], ["id"]).is_split


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(rows, how):
    lookup_df = (
        rows.where("key IS NULL OR key != '2'")
        .groupBy("key")
        .agg(F.count("*").alias("n"))
    )
    salted_df = GroupSegmenter.plan(rows, ["key"], ["id"]).join(rows, lookup_df, how)
    assert_tables_equal(salted_df, rows.join(lookup_df, "key", how))
