"""Jobs that ingest CSV files and export the prepared panel as CSV."""

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.cleaning import quoted
from panelcast.operators import csv_lines
from panelcast.operators.prepare import prepare
from panelcast.operators.selection import select_by_index
from panelcast.plans.stored import load_prepared_rows
from panelcast.schema import (
    FILE_NAME,
    LINE_TEXT,
    ORIGIN,
    RAW_PANEL_SCHEMA,
    ROW_ID,
    YEAR,
)
from panelcast.sources import csv_files
from panelcast.sources.folders import new_job_folder, materialize, write_and_reload
from panelcast.sources.tables import read_table, table_path

log = logging.getLogger(__name__)


def load_by_header(
    scans_by_origin: Mapping[str, DataFrame], output_dir: str
) -> DataFrame:
    """Load ``scan_files`` results into one table, mapping each file's fields to columns by its header.

    Records are written to ``records`` under ``output_dir``. Lines with too many fields are quarantined
    there with their raw text. The ``files`` table reports each file's unknown and missing columns, and
    whether it was rejected for lacking a date or entity column. Missing columns are filled with null.
    """
    report_dfs, parsed_dfs = [], []
    for origin, scanned_df in scans_by_origin.items():
        splits_df = csv_lines.with_header_mapping(
            csv_files.build_split_index(scanned_df), csv_files.HEADER, RAW_PANEL_SCHEMA
        )
        lines_df = csv_files.with_line_numbers(
            scanned_df, splits_df, "n_fields", "places", "refused"
        ).filter("NOT refused")
        parsed_df = csv_lines.parse_lines(
            csv_lines.classify_lines(lines_df, F.col("n_fields")), RAW_PANEL_SCHEMA
        )
        origin_col = F.lit(origin).alias(ORIGIN)
        parsed_dfs.append(parsed_df.select(origin_col, "*"))
        report_dfs.append(
            splits_df.select(
                origin_col, FILE_NAME, "refused", "unknown_columns", "absent_columns"
            ).distinct()
        )
    report_df = write_and_reload(
        reduce(DataFrame.union, report_dfs), f"{output_dir}/files"
    )
    if n_rejected := report_df.filter("refused").count():
        log.warning(
            "refused %d files whose header lacks the date or entity; see %s/files",
            n_rejected,
            output_dir,
        )
    return _write_records(reduce(DataFrame.union, parsed_dfs), output_dir)


def import_csv_files(spark: SparkSession, path: str, data_dir: str) -> DataFrame:
    """Create ``panel_raw`` in ``data_dir`` from CSV files, in file and line order. See ``load_by_header``."""
    records_df = load_by_header(
        {path: csv_files.scan_files(spark, path)},
        new_job_folder(spark, "imports", data_dir),
    )
    return write_and_reload(
        csv_lines.with_row_ids(records_df.drop(ORIGIN, ROW_ID)),
        table_path(data_dir, "panel_raw"),
    )


def csv_read_panel(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Parse the archived CSV files into typed rows, padding short lines and quarantining those with extra fields."""
    output_dir = new_job_folder(spark, "csv_read_panel", work_dir)
    csv_files.write_lines_in_parts(
        read_table(spark, data_dir, "panel_lines"), f"{output_dir}/files"
    )
    scanned_df = csv_files.scan_files(spark, f"{output_dir}/files", in_parts=True)
    lines_df = csv_files.with_line_numbers(
        scanned_df, csv_files.build_split_index(scanned_df)
    )
    return _write_records(
        csv_lines.parse_lines(csv_lines.classify_lines(lines_df)), output_dir
    )


def csv_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a load audit that reconciles the line counts of each input file."""
    return csv_lines.audit_files(
        csv_lines.classify_lines(read_table(spark, data_dir, "panel_lines"))
    )


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types from a full scan of each file, to detect non-numeric values in numeric columns."""
    return csv_lines.infer_column_types(
        csv_lines.classify_lines(read_table(spark, data_dir, "panel_lines"))
    )


def prepare_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the prepared panel from the archived CSV lines: parse, flatten and add features."""
    parsed_df = csv_lines.parse_lines(
        csv_lines.classify_lines(read_table(spark, data_dir, "panel_lines"))
    )
    return prepare(
        csv_lines.with_row_ids(materialize(csv_lines.select_loaded_records(parsed_df)))
    )


def prepared_csv_export(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    compression: str = "gzip",
) -> DataFrame:
    """Export the prepared panel as CSV partitioned by year, verify the files and return their control totals.

    The checksum is computed during the write, so the panel is read only once. ``compression`` may be "none".
    """
    panel_df = load_prepared_rows(spark, data_dir, work_dir)
    observation = Observation()
    output_dir = new_job_folder(spark, "prepared_csv_export", work_dir)
    csv_files.write_csv(
        panel_df.observe(observation, *_checksum_exprs(panel_df)),
        output_dir,
        YEAR,
        compression=compression,
    )
    exported_df = csv_files.read_csv(spark, output_dir, panel_df.schema)
    require_same_rows(panel_df, exported_df, observation)

    double_cols = [name for name, dtype in panel_df.dtypes if dtype == "double"]
    return (
        exported_df.select(
            YEAR, F.posexplode(F.array(*double_cols)).alias("column_name", "value")
        )
        .groupBy(YEAR, "column_name")
        .agg(
            F.count("*").alias("n_rows"),
            F.count("value").alias("n_filled"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.sum(F.abs("value")).alias("abs_total"),
        )
        .withColumn(
            "column_name", select_by_index("column_name", double_cols, "string")
        )
    )


def _write_records(parsed_df: DataFrame, output_dir: str) -> DataFrame:
    """Write loaded records and rejected lines to separate partitions in one pass, and return the loaded records."""
    rejected_text = F.when(~F.col(csv_lines.IS_LOADED), F.col(LINE_TEXT))
    return csv_lines.select_loaded_records(
        write_and_reload(
            parsed_df.withColumn(LINE_TEXT, rejected_text),
            f"{output_dir}/records",
            csv_lines.IS_LOADED,
        )
    )


def require_same_rows(
    original: DataFrame, copy: DataFrame, observation: Observation | None = None
) -> None:
    """Raise ``ValueError`` unless both DataFrames have the same row count and checksum over all columns.

    If ``observation`` is given, its metrics are used instead of rescanning ``original``.
    """
    checksum_exprs = _checksum_exprs(original)
    expected = (
        observation.get
        if observation
        else original.agg(*checksum_exprs).first().asDict()
    )
    actual = copy.agg(*checksum_exprs).first().asDict()
    if expected != actual:
        raise ValueError(
            f"rows were lost or changed: wrote {expected['n_rows']}, read back {actual['n_rows']}"
        )


def _checksum_exprs(rows: DataFrame) -> list[Column]:
    # xxhash64 skips nulls, so hash an IS NULL flag alongside each column.
    hash_args = ", ".join(
        f"{name}, {name} IS NULL" for name in map(quoted, rows.columns)
    )
    return [
        F.count("*").alias("n_rows"),
        F.expr(f"sum(cast(xxhash64({hash_args}) AS decimal(20)))").alias("total"),
    ]
