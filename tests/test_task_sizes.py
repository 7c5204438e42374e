"""Task sizes stay bounded as tables grow, without unnecessary shuffles."""

import pytest
from pyspark.sql import functions as F

from panelcast.operators import segments
from panelcast.operators.features import add_lags, with_features
from panelcast.operators.flatten import flatten
from tests.support import assert_tables_equal


@pytest.mark.parametrize(
    "step",
    [flatten, lambda df: with_features(df, add_lags)],
    ids=["flatten", "features"],
)
def test_window_partition_count_scales_with_row_count(spark, monkeypatch, step):
    key_exprs = (
        "id AS row_id",
        "date_add('2010-01-01', int(id % 4)) AS trade_date",
        "string(id DIV 4) AS entity_id",
    )
    df = spark.range(6000).selectExpr(
        *key_exprs, "id / 1e6 AS t0_return", "0D AS t1_return"
    )
    expected = step(df).toArrow()
    monkeypatch.setattr(segments, "TASK_ROWS", 250)
    assert_tables_equal(step(df), expected)
    partition_sizes = (
        step(df)
        .withColumn("task", F.spark_partition_id())
        .toArrow()["task"]
        .value_counts()
    )
    assert max(partition_sizes.field("counts").to_pylist()) < 500
