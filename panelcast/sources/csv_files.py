"""Read and write CSV files, either as numbered lines or as tables.

A source file is either a plain file or a multipart file with the layout
``file_name=<name>/first_line=<number>/<part>``. Large plain files are read in parallel splits.
"""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.schema import FILE_NAME, LINE_NO, LINE_TEXT
from panelcast.sources.folders import list_names, materialize

FIRST_LINE = "first_line"
HEADER = "header"
PART_BYTES = 2**28

# These options preserve whitespace, empty strings, quotes and nulls in a write/read round trip.
LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Numeric text compresses poorly, so higher compression levels are much slower and save little space.
FAST_GZIP_OPTIONS = {"zlib.compress.level": "BEST_SPEED"}


def write_lines_in_parts(
    lines_df: DataFrame, output_dir: str, part_bytes: int = PART_BYTES
) -> None:
    """Write numbered lines as CSV part files of about ``part_bytes``, so that no task writes a large file.

    Gaps in the numbering are filled with blank lines to preserve line numbers.
    """
    (avg_line_bytes,) = lines_df.agg(F.avg(F.octet_length(LINE_TEXT) + 1)).first()
    lines_per_part = math.ceil(part_bytes / (avg_line_bytes or 1))
    partition_cols = [FILE_NAME, FIRST_LINE]
    line_no = F.col(LINE_NO)
    line_text = F.col(LINE_TEXT)
    prev_line_no = F.lag(line_no).over(
        Window.partitionBy(*partition_cols).orderBy(line_no)
    )
    gap = line_no - F.coalesce(prev_line_no + 1, F.col(FIRST_LINE))
    line_break_error = F.raise_error(
        F.format_string("line %d of %s holds a line break", LINE_NO, FILE_NAME)
    )
    padded_text = F.concat(
        F.repeat(F.lit("\n"), gap.cast("int")),
        F.when(line_text.contains("\n"), line_break_error).otherwise(line_text),
    )
    (
        lines_df.withColumn(
            FIRST_LINE, line_no - F.pmod(line_no - 1, F.lit(lines_per_part))
        )
        .withColumn(LINE_TEXT, padded_text)
        .sortWithinPartitions(*partition_cols, LINE_NO)
        .select(*partition_cols, LINE_TEXT)
        .write.partitionBy(*partition_cols)
        .text(output_dir)
    )


def scan_files(
    spark: SparkSession,
    path: str,
    in_parts: bool = False,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Read the lines under ``path`` with their file and split metadata, as a stream if ``batch_bytes`` is set."""
    reader = (
        spark.readStream.option("maxBytesPerTrigger", batch_bytes)
        if batch_bytes
        else spark.read
    )
    # With no part files there are no partition directories to discover, and the two layouts are equivalent.
    if in_parts and (
        batch_bytes or any(FILE_NAME in entry for entry in list_names(spark, path))
    ):
        schema = f"value string, {FILE_NAME} string, {FIRST_LINE} long"
        text_df = reader.schema(schema).option("lineSep", "\n").text(path)
        file_name = F.coalesce(FILE_NAME, F.lit(""))
        first_line = F.col(FIRST_LINE)
        file_key = file_name
    else:
        text_df = reader.text(path)
        file_name = F.col("_metadata.file_name")
        first_line = F.lit(1)
        file_key = F.col("_metadata.file_path")
    return text_df.select(
        file_name.alias(FILE_NAME),
        file_key.alias("file"),
        first_line.alias(FIRST_LINE),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias(LINE_TEXT),
    )


def build_split_index(scanned_df: DataFrame) -> DataFrame:
    """Return the line range and file ``header`` of each split in a ``scan_files`` result or micro-batch.

    Each task counts the lines of its splits in read order, and the cumulative counts give each split's
    offset. No task needs a whole file, and the full text is never parsed, copied or shuffled.
    """
    split_stats_df = (
        _with_monotonic_id(scanned_df)
        .groupBy("file", FIRST_LINE, "path", "split")
        .agg(
            F.count("*").alias("n_lines"),
            F.min("serial").alias("first_serial"),
            F.min_by(LINE_TEXT, "serial").alias("opening"),
            # Including collect_set makes Spark use hash aggregation instead of sorting the lines.
            F.collect_set(FILE_NAME)[0].alias(FILE_NAME),
        )
    )
    preceding_window = (
        Window.partitionBy("file", "path")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = split_stats_df.withColumn(
        "first_no",
        F.col(FIRST_LINE) + F.zeroifnull(F.sum("n_lines").over(preceding_window)),
    )
    header = F.max(F.when(F.col("first_no") == 1, F.col("opening")).otherwise("")).over(
        Window.partitionBy("file")
    )
    return materialize(offsets_df.withColumn(HEADER, header).drop("opening"))


def with_line_numbers(
    scanned_df: DataFrame, splits: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return the lines with their line numbers and ``extra_cols`` from the ``build_split_index`` result."""
    # Safe to broadcast: one row per split, bounded by the split list Spark already holds for the scan.
    offsets_df = F.broadcast(
        splits.select(
            "path", "split", "first_serial", "n_lines", "first_no", *extra_cols
        )
    )
    index_in_split = F.col("serial") - F.col("first_serial")
    stale_index_error = F.raise_error(
        "the files, or how they are split, changed since they were counted; run the job again"
    )
    line_no = F.when(
        index_in_split.between(0, F.col("n_lines") - 1),
        F.col("first_no") + index_in_split,
    ).otherwise(stale_index_error)
    joined_df = _with_monotonic_id(scanned_df).join(
        offsets_df, ["path", "split"], "left"
    )
    return joined_df.select(FILE_NAME, line_no.alias(LINE_NO), LINE_TEXT, *extra_cols)


def _with_monotonic_id(scanned_df: DataFrame) -> DataFrame:
    return scanned_df.withColumn("serial", F.monotonically_increasing_id())


def write_csv(
    rows: DataFrame, path: str, *split_by: str, compression: str = "none"
) -> None:
    """Write a DataFrame as CSV files with headers, partitioned by ``split_by``."""
    rows.write.options(**LOSSLESS_CSV_OPTIONS, **FAST_GZIP_OPTIONS).partitionBy(
        *split_by
    ).csv(path, compression=compression)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by ``write_csv``, failing on a header mismatch or a malformed value."""
    strict_options = {"mode": "FAILFAST", "enforceSchema": False, "multiLine": True}
    # Treat only unquoted empty fields as null; by default a quoted empty string would become null too.
    return (
        spark.read.options(**LOSSLESS_CSV_OPTIONS, **strict_options, nullValue="\0")
        .schema(schema)
        .csv(path)
    )
