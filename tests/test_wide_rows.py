"""Wide rows skip whole-stage codegen so the JVM can JIT-compile the code, even with Spark's default config."""

import pytest
from pyspark.sql import DataFrameWriter

from panelcast.models.boosting import Boosting
from panelcast.models.fitting import fit_model
from panelcast.models.runs import RunSpec, execute_runs
from panelcast.models.specs import ModelSpec
from panelcast.plans import training
from panelcast.plans.stored import get_or_build_prepared_panel
from panelcast.session import CODEGEN_MAX_FIELDS_CONF_KEY, DEFAULT_SPARK_CONF, wide_rows

MAX_FUSED_FIELDS = DEFAULT_SPARK_CONF[CODEGEN_MAX_FIELDS_CONF_KEY]


@pytest.fixture
def limits(spark, monkeypatch):
    """Unset the session's whole-stage codegen field limit and record its value at each Parquet write."""
    recorded_limits = []
    original_parquet = DataFrameWriter.parquet

    def recording_parquet(writer, path):
        recorded_limits.append(spark.conf.get(CODEGEN_MAX_FIELDS_CONF_KEY))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", recording_parquet)
    spark.conf.unset(CODEGEN_MAX_FIELDS_CONF_KEY)
    yield recorded_limits
    spark.conf.set(CODEGEN_MAX_FIELDS_CONF_KEY, MAX_FUSED_FIELDS)


def test_wide_rows_preserves_session_config(spark, limits):
    with pytest.raises(KeyError), wide_rows(spark):
        raise KeyError
    assert spark.conf.get(CODEGEN_MAX_FIELDS_CONF_KEY, None) is None
    spark.conf.set(CODEGEN_MAX_FIELDS_CONF_KEY, "70")
    with wide_rows(spark):
        assert spark.conf.get(CODEGEN_MAX_FIELDS_CONF_KEY) == "70"
    assert spark.conf.get(CODEGEN_MAX_FIELDS_CONF_KEY) == "70"


def test_panel_preparation_applies_codegen_field_limit(spark, tmp_path, limits):
    key_exprs = (
        "id AS row_id",
        "date_add('2010-01-01', int(id)) AS trade_date",
        "'one' AS entity_id",
    )
    spark.range(50).selectExpr(
        *key_exprs, "id / 1e3 AS t0_return", "0D AS t1_return"
    ).write.save(f"{tmp_path}/panel_raw.parquet")
    assert get_or_build_prepared_panel(spark, str(tmp_path)).rows.count() == 50
    assert (
        limits == [MAX_FUSED_FIELDS, MAX_FUSED_FIELDS]
        and spark.conf.get(CODEGEN_MAX_FIELDS_CONF_KEY, None) is None
    )


def test_outlier_flagging_and_model_fitting_apply_codegen_field_limit(
    spark, tmp_path, limits
):
    key_exprs = (
        "id AS row_id",
        "date_add('2010-01-01', int(id)) AS trade_date",
        "'one' AS entity_id",
    )
    df = spark.range(100).selectExpr(
        *key_exprs, "sin(id) AS group_e_all_sg90", "sin(id) / 100 AS t1_return"
    )
    spec = ModelSpec(["group_e_all_sg90"], learner=Boosting(n_trees=1, depth=1))
    assert fit_model(df, spec).n_trees == 1
    assert all(execute_runs(df, [RunSpec(spec, remove_outliers=True)], str(tmp_path)))
    assert (
        set(limits) == {MAX_FUSED_FIELDS}
        and spark.conf.get(CODEGEN_MAX_FIELDS_CONF_KEY, None) is None
    )


def test_full_panel_scoring_applies_codegen_field_limit(spark, tiny_data, limits):
    training.model_reload_scoring(
        spark, tiny_data, learner=Boosting(n_trees=1, depth=1)
    )
    assert (
        set(limits) == {MAX_FUSED_FIELDS}
        and spark.conf.get(CODEGEN_MAX_FIELDS_CONF_KEY, None) is None
    )
