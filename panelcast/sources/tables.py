"""Helpers for the input tables, each stored as a Parquet file or directory in the data directory."""

from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.functions.cleaning import unique_column_name

MAX_SETTINGS_ROWS = 10_000
# Approximate total size of the input files read per micro-batch.
BATCH_BYTES = 2**36


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of the named table."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the named Parquet table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read the named table as a stream of its existing and newly arriving files."""
    schema = read_table(spark, data_dir, table_name).schema
    # The file source requires a directory or a glob; the braces form a glob that also matches a single file.
    path_glob = f"{data_dir}/{{{table_name}.parquet}}"
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path_glob)
    )


def create_small_table(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame whose size is known to the optimiser from local rows and a DDL schema."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def to_parquet_bytes(rows: Iterable[tuple], schema_ddl: str) -> bytes:
    """Serialize local rows with a DDL schema to Parquet bytes without running a Spark job."""
    buffer = pa.BufferOutputStream()
    pq.write_table(_to_arrow_table(rows, StructType.fromDDL(schema_ddl)), buffer)
    return buffer.getvalue().to_pybytes()


def _to_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising ``ValueError`` if there are more than ``limit``."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows


def with_stored_row_numbers(
    parquet_df: DataFrame, output_col: str, *group_cols: str
) -> DataFrame:
    """Add zero-based row numbers to a Parquet table in write order, per ``group_cols`` group.

    A row's number is its index in its file plus the row count of preceding files, so no rows are shuffled.
    """
    file_col = unique_column_name(parquet_df, "file")
    offset_col = unique_column_name(parquet_df, "first")
    metadata = parquet_df.metadataColumn("_metadata")
    indexed_df = parquet_df.withColumns(
        {file_col: metadata.file_path, output_col: metadata.row_index}
    )
    task_id = F.regexp_extract(file_col, r"/part-(\d+)[^/]*$", 1).try_cast("long")
    cumulative_window = (
        Window.partitionBy(*group_cols)
        .orderBy(task_id, file_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    counts_df = indexed_df.groupBy(file_col, *group_cols).agg(
        F.count("*").alias(offset_col)
    )
    offsets_df = counts_df.withColumn(
        offset_col, F.sum(offset_col).over(cumulative_window) - F.col(offset_col)
    )
    # Safe to broadcast: one row per file, bounded by the file listing Spark already holds for the scan.
    joined_df = indexed_df.join(F.broadcast(offsets_df), [file_col, *group_cols])
    return joined_df.withColumn(output_col, F.col(output_col) + F.col(offset_col)).drop(
        file_col, offset_col
    )


def read_feature_sets(spark: SparkSession, data_dir: str) -> dict[str, tuple[str, ...]]:
    """Return each scenario's features, keyed and sorted by feature set name."""
    feature_sets_df = read_table(spark, data_dir, "feature_sets")
    rows = collect_at_most(feature_sets_df, MAX_SETTINGS_ROWS, "feature sets")
    return {
        row.set_name: tuple(row.features)
        for row in sorted(rows, key=lambda row: row.set_name)
    }
