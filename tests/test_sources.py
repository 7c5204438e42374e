"""Tests for CSV import and export, shared storage helpers and the upsert table."""

import math
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from panelcast.plans import ingest
from panelcast.plans.stored import (
    get_or_build_flattened_panel,
    get_or_build_prepared_panel,
)
from panelcast.schema import CSV_HEADER
from panelcast.sources import csv_files, folders, upsert_table
from panelcast.sources.tables import collect_at_most, read_table, create_small_table
from panelcast.sources.upsert_table import UpsertTable
from tests.support import assert_tables_equal

LINES_SCHEMA = "file_name string, line_no long, line_text string"


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", "2000")
    (tmp_path / "large.csv").write_text(
        "".join(f"large.csv {n}\r\n" for n in range(1, 3001))
    )
    (tmp_path / "small.csv").write_text("small.csv 1\nsmall.csv 2")
    scanned_df = csv_files.scan_files(spark, str(tmp_path))
    split_index = csv_files.build_split_index(scanned_df)
    assert split_index.count() > 10
    lines = csv_files.with_line_numbers(scanned_df, split_index).collect()
    assert len(lines) == 3002
    assert all(text == f"{name} {line_no}" for name, line_no, text in lines)
    setting("spark.sql.files.maxPartitionBytes", "3000")
    with pytest.raises(PySparkException, match="changed since they were counted"):
        csv_files.with_line_numbers(scanned_df, split_index).collect()


def test_lines_round_trip_through_part_files(spark, odd_data, tmp_path):
    lines_df = read_table(spark, odd_data, "panel_lines")
    (avg_line_bytes,) = lines_df.selectExpr("avg(octet_length(line_text) + 1)").first()
    csv_files.write_lines_in_parts(
        lines_df, f"{tmp_path}/files", part_bytes=int(64 * avg_line_bytes)
    )
    scanned_df = csv_files.scan_files(spark, f"{tmp_path}/files", in_parts=True)
    reloaded_df = csv_files.with_line_numbers(
        scanned_df, csv_files.build_split_index(scanned_df)
    )
    assert len(list(tmp_path.glob("files/file_name=big.csv/*"))) == 5
    assert_tables_equal(
        reloaded_df.filter("line_text != ''"), lines_df.filter("line_text != ''")
    )


def test_rejects_embedded_line_breaks(spark, tmp_path):
    with pytest.raises(PySparkException, match="line 2 of a.csv holds a line break"):
        csv_files.write_lines_in_parts(
            create_small_table(spark, [("a.csv", 2, "x\ny")], LINES_SCHEMA),
            f"{tmp_path}/files",
        )


def test_import_orders_rows_by_file_and_line_and_quarantines_lines_with_extra_fields(
    spark, tmp_path
):
    (tmp_path / "csv").mkdir()
    header = ",".join(CSV_HEADER)
    # The malformed lines are synthetic.
    (tmp_path / "csv/b.csv").write_text(f"{header}\n2011-01-05,007,#DIV/0!,.5\n")
    (tmp_path / "csv/a.csv").write_text(
        f'{header}\n2011-01-03,"A,1",1e-2\n\n{"," * 40}\n2011-01-04,NA\n'
    )
    raw_df = ingest.import_csv_files(spark, f"{tmp_path}/csv", str(tmp_path))
    assert [row[1:5] for row in raw_df.orderBy("row_id").collect()] == [
        ("2011-01-03", "A,1", 0.01, None),
        ("2011-01-04", None, None, None),
        ("2011-01-05", "007", None, 0.5),
    ]
    (quarantine_dir,) = tmp_path.glob("imports/*/records/is_loaded=false")
    quarantined_df = spark.read.parquet(str(quarantine_dir)).select(
        "file_name", "line_no", "line_text"
    )
    assert quarantined_df.collect() == [("a.csv", 4, "," * 40)]


def test_import_maps_columns_by_each_files_header(spark, tmp_path):
    files = {
        "a.csv": 'T1_return,note,rp_entity_id,"Date",t1_return\n0.5,"x,""y",A,2011-01-03,9\n0.25\n1,2,3,4,5,6\n',
        "b.csv": "trade_date,entity_id,t0_return\n2011-01-04,B,-1\n",
        "c.csv": "2011-01-05,C,0.1\n2011-01-06,C,0.2\n",
    }
    (tmp_path / "csv").mkdir()
    for name, text in files.items():
        (tmp_path / "csv" / name).write_text(text)
    raw_df = ingest.import_csv_files(spark, f"{tmp_path}/csv", str(tmp_path))
    assert [row[1:6] for row in raw_df.orderBy("row_id").collect()] == [
        ("2011-01-03", "A", None, 0.5, None),
        (None, None, None, 0.25, None),
        ("2011-01-04", "B", -1.0, None, None),
    ]
    file_a, file_b, file_c = (
        spark.read.parquet(f"{tmp_path}/imports/*/files").orderBy("file_name").collect()
    )
    assert (file_a.unknown_columns, file_b.unknown_columns) == (
        ["note"],
        [],
    ) and "t0_return" in file_a.absent_columns
    assert (file_a.refused, file_b.refused, file_c.refused) == (False, False, True)


def write_raw_parquet(path, entity_ids, returns):
    dates = [f"{2010 + i % 2}-01-04" for i in range(len(entity_ids))]
    columns = {
        "row_id": range(len(entity_ids)),
        "trade_date": dates,
        "entity_id": entity_ids,
        "t0_return": returns,
    }
    pq.write_table(
        pa.table({**columns, "t1_return": returns[::-1]}), path, compression="none"
    )


def test_export_statistics_match_source_panel(spark, tmp_path):
    entity_ids = ["", " A ", "007", "1E5", "null", 'q"r,s', "two\nlines", "\\"]
    returns = [
        0.1 + 0.2,
        None,
        -1 / 3,
        5e-324,
        1.2345678901234567e22,
        -0.0,
        math.nan,
        0.12345678901234568,
    ]
    write_raw_parquet(tmp_path / "panel_raw.parquet", entity_ids, returns)
    stats = ingest.prepared_csv_export(
        spark, str(tmp_path), f"{tmp_path}/work"
    ).collect()
    panel_df = get_or_build_prepared_panel(
        spark, str(tmp_path), f"{tmp_path}/work"
    ).rows
    rows = panel_df.collect()
    assert len(stats) == 2 * sum(dtype == "double" for _, dtype in panel_df.dtypes)
    for year, column, *actual, abs_sum in stats:
        values = [
            row[column] for row in rows if row.year == year and row[column] is not None
        ]
        assert actual == [
            4,
            len(values),
            min(values, default=None),
            max(values, default=None),
        ]
        assert abs_sum == (
            pytest.approx(sum(map(abs, values)), rel=1e-15) if values else None
        )
    (export_dir,) = tmp_path.glob("work/prepared_csv_export/*")
    exported = csv_files.read_csv(spark, str(export_dir), panel_df.schema).collect()
    assert sorted(row.entity_id for row in exported) == sorted(entity_ids)


def test_modified_part_file_of_same_size_triggers_rebuild(spark, tmp_path):
    table_dir = tmp_path / "panel_raw.parquet"
    table_dir.mkdir()
    for value in (0.25, 0.75):
        write_raw_parquet(table_dir / "part-0.parquet", ["A"], [value])
        os.utime(table_dir, (0, 0))
        assert (
            get_or_build_flattened_panel(spark, str(tmp_path)).rows.first().t0_return
            == value
        )


def test_read_table_does_not_modify_session_config(spark, tiny_data):
    session = spark.newSession()
    session.conf.unset("spark.sql.codegen.maxFields")
    original_conf = session.conf.getAll
    read_table(session, tiny_data, "panel_raw")
    assert session.conf.getAll == original_conf


def test_materialize_steps_keeps_result_and_deletes_intermediate_files(spark):
    intermediate_files = []

    def run_steps():
        df = folders.materialize(spark.range(3))
        intermediate_files.extend(df.inputFiles())
        return df

    assert folders.materialize_steps(spark, run_steps).count() == 3
    assert intermediate_files and not any(
        folders.exists(spark, file) for file in intermediate_files
    )


@pytest.mark.parametrize(
    "copy", [[("a", 1.0, None)], [("a", 1.0, None), ("", None, 2.0)]]
)
def test_export_validation_detects_missing_rows_and_shifted_values(spark, copy):
    schema = "id string, x double, y double"
    original_df = create_small_table(spark, [("a", 1.0, None), ("", 2.0, None)], schema)
    with pytest.raises(ValueError, match="lost or changed"):
        ingest.require_same_rows(original_df, create_small_table(spark, copy, schema))


def test_write_text_does_not_overwrite_existing_file(spark, tmp_path):
    folders.write_text(spark, f"{tmp_path}/note", "é")
    with pytest.raises(FileExistsError):
        folders.write_text(spark, f"{tmp_path}/note", "other")
    assert folders.read_text(spark, f"{tmp_path}/note") == "é"


def test_collect_at_most_raises_when_row_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 3 things"):
        collect_at_most(spark.range(4), 3, "things")


def test_upserts_replace_all_rows_per_key_ignore_replays_and_survive_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(upsert_table, "MAX_LAYERS", 2)
    table = UpsertTable(spark, str(tmp_path), ("key",), kept_commits=4)

    def upsert(batch_id, *rows):
        table.upsert(
            batch_id, create_small_table(spark, rows, "key string, year int, value int")
        )

    def read_values(**options):
        return sorted(row.value for row in table.read(**options).collect())

    assert table.read() is None
    upsert(0, ("a", 2010, 1), ("a", 2010, 2), ("b", 2010, 3), ("c", 2011, 4))
    upsert(1, ("a", 2010, 5))
    upsert(1, ("a", 2010, 99))
    assert read_values() == [3, 4, 5]
    upsert(2, ("b", 2010, 6), ("b", 2010, 7))
    upsert(3)
    upsert(4, ("a", 2010, 8))
    assert read_values() == [4, 6, 7, 8]
    assert read_values(parts=[2011, 2012]) == [4]
    assert read_values(before=2) == [3, 4, 5]
    assert len(table.read([2010]).inputFiles()) == 2


def test_cleanup_deletes_only_superseded_files_written_by_same_instance(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(upsert_table, "MAX_LAYERS", 2)
    UpsertTable(spark, str(tmp_path), ("id",)).upsert(
        0, spark.range(5000).selectExpr("id", "2010 AS year", "0 AS n")
    )
    (existing_file,) = tmp_path.glob("layer=*/*/*.parquet")
    table = UpsertTable(spark, str(tmp_path), ("id",))
    for batch_id in range(1, 8):
        table.upsert(
            batch_id,
            spark.range(batch_id, 9).selectExpr(
                "id", "2010 AS year", f"{batch_id} AS n"
            ),
        )
    assert [row.n for row in table.read().orderBy("id").take(10)] == [
        0,
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        7,
        0,
    ]
    assert any(file.endswith(existing_file.name) for file in table.read().inputFiles())
    assert len(list(tmp_path.glob("layer=*"))) == 3 and table.batches() == [0, 6, 7]
