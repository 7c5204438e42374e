"""Physical plan regression tests for shuffle counts, pruning and predicate pushdown."""

import re

import pytest

from panelcast.operators.features import PANEL_FEATURES, with_features
from panelcast.plans import backtests, datasets, flattening
from panelcast.plans.stored import get_or_build_flattened_panel, load_flattened_rows


@pytest.fixture
def plan_of(capsys, setting):
    setting("spark.sql.maxMetadataStringLength", "2000")

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan):
    return set(re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]))


def test_flattening_shuffles_once(spark, tiny_data, plan_of):
    assert plan_of(flattening.flatten_panel(spark, tiny_data)).count("Exchange") == 1


def test_all_features_share_one_shuffle_and_use_no_python_udfs(
    spark, tiny_data, plan_of
):
    plan = plan_of(
        with_features(
            get_or_build_flattened_panel(spark, tiny_data).rows.drop("year"),
            *PANEL_FEATURES
        )
    )
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 2)
    assert "Python" not in plan


def test_information_ratio_scans_only_required_columns(spark, tiny_data, plan_of):
    plan = plan_of(backtests.information_ratio(spark, tiny_data))
    assert get_scanned_columns(plan) == {
        "trade_date",
        "entity_id",
        "group_e_all_sg90",
        "t1_return",
    }


def test_select_period_prunes_partitions_and_columns(spark, tiny_data, plan_of):
    plan = plan_of(datasets.select_period(spark, tiny_data, years=["2011", "2012"]))
    assert re.search(r"PartitionFilters: \[year#\d+ IN \(2011,2012\)\]", plan)
    assert "PushedFilters: [IsNotNull(t1_return)]" in plan
    assert len(get_scanned_columns(plan)) == 14


def test_year_filter_is_pushed_below_flattening_when_no_panel_is_stored(
    spark, tiny_data, tmp_path, plan_of
):
    plan = plan_of(
        load_flattened_rows(spark, tiny_data, str(tmp_path)).filter("year = 2011")
    )
    assert plan.index("Exchange") < plan.index("= 2011")
