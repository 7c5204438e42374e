"""Tests that panel preparation avoids redundant work."""

import re

import pyarrow.parquet as pq

from panelcast.operators.features import (
    add_bands,
    add_drawdowns,
    add_price,
    with_features,
)
from panelcast.plans.stored import get_or_build_prepared_panel

KEY_EXPRESSIONS = (
    "id AS row_id",
    "date_add('2010-01-01', int(id)) AS trade_date",
    "'one' AS entity_id",
)


def test_only_scores_and_labels_are_dictionary_encoded(spark, tmp_path):
    raw = spark.range(300).selectExpr(
        *KEY_EXPRESSIONS,
        "id % 2 / 1e3 AS t0_return",
        "0D AS t1_return",
        "1D AS global_all",
    )
    raw.write.parquet(f"{tmp_path}/panel_raw.parquet")
    (file,) = get_or_build_prepared_panel(
        spark, str(tmp_path), str(tmp_path)
    ).rows.inputFiles()
    columns = pq.read_metadata(file).row_group(0).to_dict()["columns"]
    dict_encoded = [col for col in columns if col["has_dictionary_page"]]
    assert [
        col["path_in_schema"]
        for col in dict_encoded
        if col["physical_type"] == "DOUBLE"
    ] == ["global_all"]


def test_each_price_window_aggregate_is_computed_once(spark, capsys):
    df = spark.range(30).selectExpr(*KEY_EXPRESSIONS, "id / 1e3 AS t0_return")
    with_features(df, add_price, add_bands, add_drawdowns).explain()
    aggregates = re.findall(
        r"(\w+)\(price_est#\d+[^()]*\) windowspecdefinition", capsys.readouterr().out
    )
    assert sorted(aggregates) == [
        "avg",
        "first",
        "max",
        "min",
        "stddev_pop",
        "stddev_samp",
    ]
