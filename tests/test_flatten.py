"""Tests for flattening and merging, using datasets small enough to verify by hand."""

import logging
from datetime import date

import pytest
from pyspark.sql import functions as F

from panelcast.operators.flatten import flatten
from panelcast.operators.merge import MergedPanel
from panelcast.operators.prepare import prepare, prepare_new_rows
from panelcast.plans import flattening
from panelcast.plans.stored import get_or_build_prepared_panel
from panelcast.schema import PanelColumns
from panelcast.sources.tables import read_table, create_small_table
from panelcast.sources.upsert_table import UpsertTable
from tests.support import assert_tables_equal, run_reference_sql

RAW_SCHEMA = "row_id long, trade_date string, entity_id string, t0_return double, t1_return double"


def test_flatten_backfills_then_forward_fills_and_deduplicates_by_target(spark, caplog):
    rows = [
        (0, "2024-01-02", "A", None, 1.0),
        (1, "2024-01-02", "A", 0.01, None),
        (2, "2024-01-02", "B", 0.02, float("nan")),
        (3, "2024-01-02", "A", 0.01, 3.0),
        (4, "2024-01-03", "B", None, None),
        (5, "2024-01-03", "B", None, 7.0),
        (6, "2024-01-02", "A", None, None),
        (7, "2024-01-02", "A", 0.05, None),
        (8, "2024-02-30", "A", 0.01, 9.0),
    ]
    raw_df = create_small_table(
        spark, rows, "n int, day string, id string, label double, `x.y` double"
    )
    with caplog.at_level(logging.INFO, "panelcast"):
        result = flatten(raw_df, PanelColumns("day", "id", ("n",), target="label"))
    assert sorted(map(tuple, result.collect())) == [
        (0, date(2024, 1, 2), "A", 0.01, 1.0),
        (2, date(2024, 1, 2), "B", 0.02, None),
        (4, date(2024, 1, 3), "B", None, 7.0),
        (6, date(2024, 1, 2), "A", 0.05, 3.0),
    ]
    assert "rejected 1 of 9 rows" in caplog.text


def test_flatten_is_idempotent(spark, odd_data):
    flattened_df = flattening.flatten_panel(spark, odd_data)
    assert_tables_equal(
        flatten(flattened_df), run_reference_sql("flatten_panel", odd_data)
    )


def test_prepare_works_without_stored_panel(spark, odd_data):
    assert_tables_equal(
        prepare(read_table(spark, odd_data, "panel_raw")),
        run_reference_sql("prepare_panel", odd_data),
    )


def test_new_rows_take_lags_from_history_and_sort_after_it_on_same_date(spark):
    history_df = flatten(
        create_small_table(spark, [(9, "2018-01-02", "A", 0.1, 0.0)], RAW_SCHEMA)
    )
    new_rows = [
        (1, "2018-01-02", "A", 0.2, None),
        (2, "2018-01-03", "A", 0.3, None),
        (3, "2018-01-03", "B", 0.4, None),
    ]
    prepared_df = prepare_new_rows(
        history_df, create_small_table(spark, new_rows, RAW_SCHEMA).drop("t1_return")
    )
    assert dict(prepared_df.select("row_id", "t0_return_1").collect()) == {
        1: 0.1,
        2: 0.2,
        3: None,
    }


def test_validation_quarantines_full_rows_and_rejects_schema_mismatch(
    spark, odd_data, tmp_path
):
    violations_df = flattening.panel_validation(spark, odd_data, str(tmp_path))
    quarantined_df = spark.read.parquet(f"{tmp_path}/panel_validation/*/quarantine")
    raw_df = read_table(spark, odd_data, "panel_raw")
    assert quarantined_df.columns == [*raw_df.columns, "reason"]
    assert_tables_equal(
        quarantined_df.select("row_id"),
        violations_df.filter("rejected").select("row_id").distinct(),
    )

    raw_df.drop("global_all").withColumn("t0_return", F.lit("x")).write.parquet(
        f"{tmp_path}/panel_raw.parquet"
    )
    with pytest.raises(
        ValueError, match="t0_return is string, not double; global_all is missing"
    ):
        flattening.panel_validation(spark, str(tmp_path))


def test_stored_panel_is_reused_until_its_source_changes(spark, tmp_path):
    def append_and_count(*rows):
        if rows:
            create_small_table(spark, rows, RAW_SCHEMA).write.mode("append").parquet(
                f"{tmp_path}/panel_raw.parquet"
            )
        n_rows = get_or_build_prepared_panel(
            spark, str(tmp_path), str(tmp_path)
        ).rows.count()
        return n_rows, len(list(tmp_path.glob("prepared_panel/*/*")))

    assert append_and_count((1, "2018-01-02", "A", 0.1, 0.0)) == (1, 1)
    assert append_and_count() == (1, 1)
    assert append_and_count((2, "2018-01-03", "A", 0.1, 0.0)) == (2, 2)


def test_incremental_merge_handles_interruption_and_replayed_updates(
    spark, odd_data, tmp_path, monkeypatch
):
    panel = MergedPanel(read_table(spark, odd_data, "panel_raw"), str(tmp_path))
    updates_df = read_table(spark, odd_data, "panel_updates")
    panel.merge(updates_df.filter("row_id < 70"))

    original_upsert = UpsertTable.upsert

    def fail_on_panel_upsert(table, batch, rows):
        if table is panel.table:
            raise InterruptedError
        original_upsert(table, batch, rows)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(UpsertTable, "upsert", fail_on_panel_upsert)
        panel.merge(updates_df.filter("row_id >= 70"))
    panel.merge(updates_df.filter("row_id >= 40"))
    assert_tables_equal(
        panel.table.read().drop("year"),
        run_reference_sql("merge_panel_updates", odd_data),
    )


def test_merge_writes_only_updated_year_partitions(spark, tmp_path):
    raw_df = create_small_table(
        spark,
        [(1, "2016-01-04", "A", 0.1, None), (2, "2017-01-04", "A", None, None)],
        RAW_SCHEMA,
    )
    panel = MergedPanel(raw_df, str(tmp_path))
    panel.merge(
        create_small_table(
            spark,
            [(1, "2017-01-04", "A", 0.2, 0.3), (2, "soon", "A", 0.2, 0.3)],
            RAW_SCHEMA,
        )
    )
    assert [
        partition.name
        for partition in tmp_path.glob(f"flattened/layer={1:012d}_*/year=*")
    ] == ["year=2017"]
    assert dict(panel.table.read().select("row_id", "t0_return").collect()) == {
        1: 0.1,
        2: 0.2,
    }
    assert dict(panel.quarantine.read().select("trade_date", "reason").collect()) == {
        "soon": "bad_date"
    }
