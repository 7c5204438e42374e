"""Validate panel rows and separate out those without a valid date or entity."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.cleaning import finite_sql, quoted, parse_iso_date
from panelcast.schema import DATE, DEFAULT_PANEL_COLUMNS, YEAR, YEAR_MONTH, PanelColumns

log = logging.getLogger(__name__)

REJECTION_REASON = "reason"


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    return df.selectExpr(
        *(
            (
                f"{finite_sql(quoted(name))} AS {quoted(name)}"
                if dtype in ("double", "float")
                else quoted(name)
            )
            for name, dtype in df.dtypes
        )
    )


def filter_valid_rows(
    df: DataFrame, columns: PanelColumns = DEFAULT_PANEL_COLUMNS
) -> DataFrame:
    """Return rows that have an entity and a valid date, with the date parsed and non-finite values set to null."""
    parsed_df = nullify_non_finite(df).withColumn(
        columns.date, _parse_date(df, columns)
    )
    return parsed_df.filter(
        F.col(columns.date).isNotNull() & F.col(columns.entity).isNotNull()
    )


def rejection_reason(
    df: DataFrame, columns: PanelColumns = DEFAULT_PANEL_COLUMNS
) -> Column:
    """Return the reason ``filter_valid_rows`` rejects a row, or null if the row is valid."""
    missing_entity = F.when(F.col(columns.entity).isNull(), "missing_entity")
    return missing_entity.when(_parse_date(df, columns).isNull(), "bad_date")


def filter_rejected_rows(
    df: DataFrame, columns: PanelColumns = DEFAULT_PANEL_COLUMNS
) -> DataFrame:
    """Return the rows that ``filter_valid_rows`` rejects, with their original values and a ``reason`` column."""
    return df.withColumn(REJECTION_REASON, rejection_reason(df, columns)).filter(
        F.col(REJECTION_REASON).isNotNull()
    )


def count_valid_rows(
    df: DataFrame, columns: PanelColumns = DEFAULT_PANEL_COLUMNS
) -> int:
    """Count the valid rows and log how many are rejected."""
    n_rows, n_rejected = df.agg(
        F.count("*"), F.count(rejection_reason(df, columns))
    ).first()
    level = logging.WARNING if n_rejected else logging.INFO
    log.log(
        level,
        "rejected %d of %d rows without a valid date or entity",
        n_rejected,
        n_rows,
    )
    return n_rows - n_rejected


def with_year(df: DataFrame) -> DataFrame:
    """Add the year column used to partition stored tables."""
    return df.withColumn(YEAR, F.year(DATE))


def collect_years(df: DataFrame) -> list[int]:
    """Return the sorted distinct years of already validated rows."""
    return sorted(year for (year,) in df.select(F.year(DATE)).distinct().collect())


def with_month(df: DataFrame) -> DataFrame:
    """Add the year-month column (e.g. 201403) used to partition incrementally updated tables."""
    return df.withColumn(YEAR_MONTH, 100 * F.year(DATE) + F.month(DATE))


def collect_months(df: DataFrame) -> list[int]:
    """Return the sorted distinct year-months, ignoring null dates."""
    return sorted(
        month
        for (month,) in with_month(df).select(YEAR_MONTH).dropna().distinct().collect()
    )


def _parse_date(df: DataFrame, columns: PanelColumns) -> Column:
    is_date_type = dict(df.dtypes)[columns.date] == "date"
    return F.col(columns.date) if is_date_type else parse_iso_date(columns.date)
