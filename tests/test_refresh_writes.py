"""Tests that an incremental refresh writes its wide rows without shuffling them."""

from panelcast.operators.merge import IncrementalFeaturePanel
from panelcast.sources.folders import FileTracker


def test_year_partitioned_tables_are_written_without_a_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    original_write_parts = FileTracker.write_parts

    def explain_and_write(tracker, df, *args):
        df.explain()
        return original_write_parts(tracker, df, *args)

    monkeypatch.setattr(FileTracker, "write_parts", explain_and_write)
    df = spark.range(10).selectExpr(
        "DATE '2010-01-04' AS trade_date", "string(id) AS entity_id", "2010 AS year"
    )
    panel = IncrementalFeaturePanel(df, str(tmp_path))
    for table in (panel.table, panel.merged.table):
        table.upsert(0, df)
        assert table.read().count() == 10
    plans = capsys.readouterr().out
    assert plans.count("Range") == 2 and "Exchange" not in plans
