"""Tests for row selection, train/test splitting and feature encoding."""

import json

import numpy as np
import pandas as pd
import pytest

from panelcast.operators.encoding import fit_layout
from panelcast.operators.selection import (
    InvalidRuleError,
    held_out,
    parse_rule,
    build_split_condition,
)
from panelcast.plans import datasets
from panelcast.sources.tables import create_small_table
from tests.support import to_pandas, run_reference_sql


@pytest.fixture
def rows(spark):
    values = [
        (1, 2010, 0.1, "Monday"),
        (2, 2011, None, None),
        (3, 2012, -0.1, "Friday"),
    ]
    return create_small_table(
        spark, values, "row_id long, year int, t1_return double, day string"
    ).repartition(2)


@pytest.mark.parametrize(
    ("rule", "years", "selected"),
    [
        (None, ["2010", "2010", " 2011", "02012"], [1, 3]),
        ("", ["2010.0", "soon", None, "2012", "9" * 30], [3]),
        (None, None, []),
        ("day != 'Monday' -- a remark", ["2010"], [3]),
        ("year = 2011", ["2010"], [2]),
    ],
)
def test_rule_overrides_year_filter(rows, rule, years, selected):
    assert (
        sorted(
            row.row_id
            for row in rows.where(build_split_condition(rows, rule, years)).collect()
        )
        == selected
    )


@pytest.mark.parametrize(
    "rule",
    [
        "year >",
        " ",
        "year + 1",
        "turnover > 1",
        "*",
        "max(year) > 1",
        "day > 5",
        "1 / (year - 2010) > 0",
    ],
)
def test_invalid_rule_raises(rows, rule):
    with pytest.raises(InvalidRuleError):
        parse_rule(rows, rule)


def test_read_failure_is_not_reported_as_invalid_rule(spark, tmp_path):
    # This file is deliberately corrupted for the test.
    (tmp_path / "part-0.parquet").write_text("no Parquet")
    with pytest.raises(Exception, match="FAILED_READ_FILE") as exc_info:
        parse_rule(spark.read.schema("year int").parquet(str(tmp_path)), "year = 2010")
    assert not isinstance(exc_info.value, InvalidRuleError)


def test_select_by_rules_filters_rows_and_logs_invalid_rules(spark, small_data, caplog):
    result = to_pandas(datasets.select_by_rules(spark, small_data))
    panel = to_pandas(run_reference_sql("prepare_panel", small_data))
    row_ids_by_split = result.groupby(["config_name", "side"]).row_id.agg(sorted)
    expected = {
        ("c_recent", "train"): "year in [2015, 2016] and t1_return.notna()",
        ("c_recent", "test"): "year == 2017",
        (
            "d_weak_stocks",
            "train",
        ): "2009 <= year <= 2014 and rsi_price_est_14 < 55 and t1_return.notna()",
        ("f_unknown_column", "test"): "year == 2014 and t1_return.notna()",
    }
    for split_key, condition in expected.items():
        assert row_ids_by_split[split_key] == sorted(panel.query(condition).row_id)
    empty_splits = {
        ("f_unknown_column", "train"),
        ("e_too_early", "train"),
        ("g_unknown_mode", "test"),
    }
    assert not empty_splits & set(row_ids_by_split.index)
    assert "f_unknown_column: unusable train rule" in caplog.text


def test_layout_puts_numeric_features_first_and_fits_categories_on_training_rows_only(
    rows,
):
    features = ["day", "t1_return", "nothing", None, "year", "t1_return"]
    layout = fit_layout(rows.where("year < 2012"), features)
    assert layout.names == ["t1_return", "year", "day_Monday"]
    vectors = dict(rows.select("row_id", layout.vector()).collect())
    assert vectors == {1: [0.1, 2010, 1], 2: [None, 2011, 0], 3: [-0.1, 2012, 0]}


def test_feature_matrix_matches_get_dummies_aligned_to_training_columns(
    spark, small_data, tmp_path
):
    result = to_pandas(datasets.feature_matrix(spark, small_data, str(tmp_path)))
    panel = to_pandas(run_reference_sql("prepare_panel", small_data)).query(
        "2010 <= year <= 2014 and t1_return.notna()"
    )
    panel = panel.sort_values("row_id")
    saved_layouts = json.loads(
        next(tmp_path.glob("feature_matrix/*/layouts.json")).read_text()
    )
    for set_name, features in pd.read_parquet(
        f"{small_data}/feature_sets.parquet"
    ).to_numpy():
        columns = pd.get_dummies(panel[panel.year < 2014][features]).columns
        actual = result[result.set_name == set_name].sort_values("row_id")
        assert saved_layouts[set_name]["names"] == list(columns)
        assert (actual.side == "test").tolist() == (panel.year == 2014).tolist()
        expected = pd.get_dummies(panel[features])[columns].to_numpy(float)
        np.testing.assert_allclose(
            np.stack(actual.feature_values), expected, rtol=1e-9, atol=1e-12
        )


def test_holdout_samples_a_quarter_per_entity_per_year_and_overall(spark, small_data):
    result = to_pandas(datasets.random_holdout(spark, small_data)).sort_values(
        "row_id", ignore_index=True
    )
    expected = to_pandas(run_reference_sql("flatten_panel", small_data)).dropna(
        subset="t1_return"
    )
    expected = expected.sort_values("row_id", ignore_index=True)
    pd.testing.assert_frame_equal(
        result.drop(columns="side"), expected[result.columns[:-1]]
    )
    for group_keys in (
        result.entity_id,
        [day.year for day in result.trade_date],
        [0] * len(result),
    ):
        counts = (result.side == "test").groupby(group_keys).agg(["sum", "size"])
        assert (
            (counts["sum"] - counts["size"] / 4).abs() <= 3 * np.sqrt(counts["size"])
        ).all()


def test_holdout_depends_on_seed_not_partitioning(spark):
    def collect_holdout(df, seed):
        return set(df.where(held_out(seed, key="id")).collect())

    df = spark.range(1000)
    assert (
        collect_holdout(df, 1)
        == collect_holdout(df.repartition(7), 1)
        != collect_holdout(df, 2)
    )
