"""Streaming jobs match the batch result regardless of row order, micro-batch boundaries and restarts."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from panelcast.models.boosting import Boosting
from panelcast.models.runs import Run
from panelcast.operators.cleaning import filter_rejected_rows
from panelcast.operators.merge import IncrementalFeaturePanel
from panelcast.plans import streams
from panelcast.plans.catalog import JOBS
from panelcast.sources.csv_files import scan_files
from panelcast.sources.folders import list_names, get_session_folder
from panelcast.sources.tables import read_table
from panelcast.sources.upsert_table import UpsertTable
from panelcast.streaming.flatten import FlattenStream
from panelcast.streaming.indicators import N_BUCKETS
from panelcast.streaming.ingest import CsvIngestStream
from tests.support import assert_tables_equal, run_reference_sql

# (job name, streamed input tables, last table written in each micro-batch)
STREAMS = [
    ("stream_flatten", ["panel_raw"], "groups"),
    ("stream_indicators", ["daily_returns"], "year_ends"),
    ("stream_information_ratio", ["daily_returns"], "daily"),
    ("stream_forecast_errors", ["forecasts", "daily_returns"], "monthly"),
]


def write_input_batch(batch, input_dir, table_name, batch_index):
    table_dir = Path(input_dir, f"{table_name}.parquet")
    table_dir.mkdir(exist_ok=True)
    pq.write_table(batch, table_dir / f"delivery-{batch_index}.parquet")


def write_input_split(source_dir, input_dir, table_name, split_index):
    """Write one of three random, disjoint splits of a table to ``input_dir``."""
    table = pq.read_table(f"{source_dir}/{table_name}.parquet")
    splits = np.array_split(np.random.default_rng(3).permutation(table.num_rows), 3)
    write_input_batch(
        table.take(splits[split_index]), input_dir, table_name, split_index
    )


def run_with_crash_before_write(last_table, monkeypatch, run_stream):
    """Run a stream and fail its next micro-batch after all tables except ``last_table`` are written."""
    original_upsert = UpsertTable.upsert

    def failing_upsert(table, batch_id, df):
        if table.path.endswith(last_table):
            raise InterruptedError
        original_upsert(table, batch_id, df)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "upsert", failing_upsert)
        run_stream()


@pytest.mark.parametrize(("name", "tables", "last_table"), STREAMS)
def test_matches_batch_with_out_of_order_input_and_crash(
    spark, odd_data, tmp_path, monkeypatch, name, tables, last_table
):
    def run_stream():
        return JOBS[name](spark, str(tmp_path), f"{tmp_path}/work")

    for split_index in range(3):
        for table_name in tables:
            write_input_split(odd_data, tmp_path, table_name, split_index)
        if split_index == 1:
            run_with_crash_before_write(last_table, monkeypatch, run_stream)
        else:
            result_df = run_stream()
    assert_tables_equal(result_df, run_reference_sql(name, odd_data))
    if name == "stream_flatten":
        quarantine_df = FlattenStream(
            spark, f"{tmp_path}/work/{name}"
        ).quarantine.read()
        rejected_df = filter_rejected_rows(read_table(spark, odd_data, "panel_raw"))
        assert_tables_equal(
            quarantine_df.select("row_id", "reason"),
            rejected_df.select("row_id", "reason"),
        )


def test_indicators_update_incrementally_without_rewriting_history(
    spark, tiny_data, tmp_path, either_way
):
    table = pq.read_table(f"{tiny_data}/daily_returns.parquet").sort_by("trade_date")
    for batch_index, batch in enumerate([table.slice(0, 800), table.slice(800)]):
        write_input_batch(batch, tmp_path, "daily_returns", batch_index)
        result_df = streams.stream_indicators(spark, str(tmp_path), f"{tmp_path}/work")
    assert_tables_equal(result_df, run_reference_sql("stream_indicators", tiny_data))
    second_batch_df = spark.read.parquet(
        f"{tmp_path}/work/stream_indicators/indicators/layer={1:012d}_*/*"
    )
    assert (
        second_batch_df.selectExpr("min(trade_date)").first()[0]
        == table["trade_date"][800].as_py()
    )


@pytest.fixture
def parts_read(monkeypatch):
    """Record which ``UpsertTable`` partitions are scanned, e.g. ``year=2012``."""
    partitions = set()
    original_scan = UpsertTable._scan

    def recording_scan(table, folders, schema):
        partitions.update(folder.rpartition("/")[2] for folder in folders)
        return original_scan(table, folders, schema)

    monkeypatch.setattr(UpsertTable, "_scan", recording_scan)
    return partitions


def make_late_row(table):
    """Return a late-arriving copy of a 2012 row with a new ID, and its month as ``yyyyMM``."""
    dates = table["trade_date"].cast("string").to_pandas()
    date = dates[dates.str.startswith("2012", na=False)].mode()[0]
    row = table.filter(
        pc.and_(pa.array(dates == date), table["entity_id"].is_valid())
    ).slice(0, 1)
    return row.set_column(0, row.field(0), pa.array([10**12])), date[:7].replace(
        "-", ""
    )


@pytest.mark.parametrize(("name", "tables", "last_table"), STREAMS)
def test_late_row_scans_only_affected_partitions_and_leaves_no_scratch_files(
    spark, tiny_data, tmp_path, monkeypatch, parts_read, name, tables, last_table
):
    def run_stream():
        return JOBS[name](spark, str(tmp_path), f"{tmp_path}/work")

    scratch_before = list_names(spark, f"{get_session_folder(spark)}/scratch")
    for table_name in tables:
        write_input_batch(
            pq.read_table(f"{tiny_data}/{table_name}.parquet"), tmp_path, table_name, 0
        )
    run_stream()
    late_row, year_month = make_late_row(
        pq.read_table(f"{tiny_data}/{tables[0]}.parquet")
    )
    write_input_batch(late_row, tmp_path, tables[0], 1)
    parts_read.clear()
    run_with_crash_before_write(last_table, monkeypatch, run_stream)
    if name == "stream_indicators":
        assert (
            len(
                {
                    int(partition.removeprefix("part=")) % N_BUCKETS
                    for partition in parts_read
                }
            )
            == 1
        )
    else:
        assert parts_read == {f"year_month={year_month}"}
    assert list_names(spark, f"{get_session_folder(spark)}/scratch") == scratch_before


def test_merge_scans_one_month_partition_and_no_raw_rows(
    spark, tiny_data, tmp_path, parts_read
):
    raw_df = read_table(spark, tiny_data, "panel_raw")
    IncrementalFeaturePanel(raw_df, str(tmp_path)).merged.build()
    late_row, year_month = make_late_row(
        pq.read_table(f"{tiny_data}/panel_raw.parquet")
    )
    fail_on_read_df = raw_df.where("assert_true(row_id < 0) IS NULL")
    IncrementalFeaturePanel(fail_on_read_df, str(tmp_path)).merged.merge(
        spark.createDataFrame(late_row)
    )
    assert parts_read == {f"year_month={year_month}"}


def test_incremental_refresh_is_idempotent_and_recovers_from_interruption(
    spark, tiny_data, tmp_path, monkeypatch
):
    panel = IncrementalFeaturePanel(
        read_table(spark, tiny_data, "panel_raw"), str(tmp_path)
    )
    updates_df = read_table(spark, tiny_data, "panel_updates")
    (median_row_id,) = updates_df.selectExpr("median(row_id)").first()
    panel.refresh(updates_df.where(updates_df.row_id <= median_row_id))
    panel.merged.merge(updates_df.where(updates_df.row_id > median_row_id))
    panel.refresh(updates_df)
    expected = run_reference_sql("refresh_prepared_panel", tiny_data)
    assert_tables_equal(panel.table.read().select(expected.column_names), expected)
    written_partitions = {
        path.name for path in tmp_path.glob(f"prepared/layer={2:012d}_*/year=*")
    }
    assert written_partitions == {
        f"year={year}"
        for year in expected.filter(expected["affected"])["year"].to_pylist()
    }


def test_csv_ingest_recovers_from_crash_and_quarantines_malformed_lines(
    spark, tiny_data, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = CsvIngestStream(spark, f"{tmp_path}/work")

    def run_stream():
        job.catch_up(scan_files(spark, str(landing_dir), batch_bytes=2**30))

    lines_pdf = (
        pq.read_table(f"{tiny_data}/panel_lines.parquet").sort_by("line_no").to_pandas()
    )
    for file_index, (file_name, file_lines) in enumerate(
        lines_pdf.groupby("file_name")
    ):
        (landing_dir / file_name).write_text("\n".join(file_lines.line_text) + "\n")
        if file_index == 1:
            run_with_crash_before_write("panel", monkeypatch, run_stream)
    # These malformed lines are synthetic test data.
    (landing_dir / "bad.csv").write_text(
        f"header\n2011-02-30,A\n2011-02-03,NA\n{',' * 40}\n"
    )
    run_stream()
    assert_tables_equal(
        job.panel.read(), run_reference_sql("stream_csv_ingest", tiny_data)
    )
    reasons_df = (
        job.quarantine.read().where("file_name = 'bad.csv'").select("line_no", "reason")
    )
    assert sorted(reasons_df.collect()) == [
        (2, "bad_date"),
        (3, "missing_entity"),
        (4, "too_many_fields"),
    ]


def test_scoring_reuses_model_and_updates_forecasts(spark, odd_data, tmp_path):
    for split_index in range(3):
        write_input_split(odd_data, tmp_path, "panel_raw", split_index)
        write_input_split(odd_data, tmp_path, "panel_unlabeled", split_index)
        result_df = streams.stream_model_scoring(
            spark, str(tmp_path), f"{tmp_path}/work", Boosting(n_trees=5)
        )

    (model_dir,) = tmp_path.glob("work/stream_model_scoring/model/*")
    model = Run.load(spark, str(model_dir)).model()
    flattened = run_reference_sql(
        "align_unlabeled_columns | valid_rows | filled_rows | first_per_target",
        odd_data,
    )
    expected_df = model.predict(spark.createDataFrame(flattened))
    assert_tables_equal(result_df, expected_df.select(*result_df.columns))
