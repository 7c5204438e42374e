"""Ingest CSV files into the raw panel as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.cleaning import (
    REJECTION_REASON,
    rejection_reason,
    filter_valid_rows,
    with_year,
)
from panelcast.operators.csv_lines import IS_LOADED, classify_lines, parse_lines
from panelcast.schema import FILE_NAME, LINE_NO, LINE_TEXT, YEAR
from panelcast.sources.csv_files import with_line_numbers, build_split_index
from panelcast.streaming.batches import StreamJob


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Parse numbered lines into typed fields. Rejected lines get a ``reason`` and keep their raw text."""
    parsed_df = parse_lines(classify_lines(lines_df))
    validated_df = parsed_df.withColumn(
        REJECTION_REASON,
        F.when(F.col(IS_LOADED), rejection_reason(parsed_df)).otherwise(
            "too_many_fields"
        ),
    )
    return validated_df.withColumn(
        LINE_TEXT, F.when(F.col(REJECTION_REASON).isNotNull(), F.col(LINE_TEXT))
    ).drop(IS_LOADED)


def select_accepted_records(validated_df: DataFrame) -> DataFrame:
    """Return the records from ``validate_lines`` that have a valid date and entity."""
    return with_year(
        filter_valid_rows(
            validated_df.filter(F.col(REJECTION_REASON).isNull()).drop(
                REJECTION_REASON, LINE_TEXT
            )
        )
    )


class CsvIngestStream(StreamJob):
    """Appends valid records from a ``scan_files`` stream to ``panel`` and rejected lines to ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.panel = self._table("panel", split_by=YEAR)
        self.quarantine = self._table("quarantine", split_by=REJECTION_REASON)

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        return validate_lines(with_line_numbers(batch_df, build_split_index(batch_df)))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        rejected_df = batch_df.filter(F.col(REJECTION_REASON).isNotNull())
        self.quarantine.upsert(
            batch_id,
            rejected_df.select(FILE_NAME, LINE_NO, LINE_TEXT, REJECTION_REASON),
        )
        self.panel.upsert(batch_id, select_accepted_records(batch_df))
