"""Tests that the CSV export writes a single compressed copy of the prepared panel and still detects missing rows."""

import gzip

import pytest
from pyspark.sql import functions as F

from panelcast.plans import ingest
from panelcast.sources import csv_files
from tests.test_sources import write_raw_parquet


def test_export_writes_single_compressed_copy_and_validates_row_count(
    spark, tmp_path, monkeypatch
):
    write_raw_parquet(
        tmp_path / "panel_raw.parquet", list("ABCD"), [0.1, 0.2, 0.3, 0.4]
    )
    original_read_csv = csv_files.read_csv
    monkeypatch.setattr(
        csv_files,
        "read_csv",
        lambda *args: original_read_csv(*args).filter("entity_id != 'C'"),
    )
    with pytest.raises(ValueError, match="wrote 4, read back 3"):
        ingest.prepared_csv_export(spark, str(tmp_path), f"{tmp_path}/work")
    assert not (tmp_path / "work/prepared_panel").exists()
    csv_texts = [
        gzip.decompress(path.read_bytes()).decode()
        for path in tmp_path.glob("work/**/year=*/part-*.csv.gz")
    ]
    assert all(text.startswith("row_id,") for text in csv_texts)
    assert sum(len(text.splitlines()) - 1 for text in csv_texts) == 4


def test_export_is_empty_when_panel_has_no_valid_rows(spark, tmp_path):
    write_raw_parquet(tmp_path / "given.parquet", list("AB"), [0.1, 0.2])
    invalid_dates_df = spark.read.parquet(f"{tmp_path}/given.parquet").withColumn(
        "trade_date", F.col("entity_id")
    )
    invalid_dates_df.write.parquet(f"{tmp_path}/panel_raw.parquet")
    assert ingest.prepared_csv_export(
        spark, str(tmp_path), f"{tmp_path}/work"
    ).isEmpty()
