"""Data quality reports on missing, conflicting and out-of-order panel data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.cleaning import (
    finite_or_null,
    finite_sql,
    quoted,
    parse_iso_date,
)
from panelcast.operators.segments import salted_join
from panelcast.operators.selection import select_by_index
from panelcast.operators.series import POSITION, OrderedSeries
from panelcast.schema import (
    DATE,
    ENTITY,
    DEFAULT_PANEL_COLUMNS,
    RETURN,
    ROW_ID,
    ROW_KEY,
    TARGET,
    VALUE_COLUMNS,
)
from panelcast.sources.folders import materialize

REJECTION_PROBLEMS = ("missing_entity", "bad_date")
LABEL_TOLERANCE = 1e-9


def find_row_problems(
    raw_df: DataFrame, value_cols: Sequence[str] = VALUE_COLUMNS
) -> DataFrame:
    """Return one row per raw row and failed check, flagging the failures that cause rejection."""
    quoted_cols = list(map(quoted, value_cols))
    max_abs_sql = f"greatest({', '.join(f'abs({name})' for name in quoted_cols)})"
    first_finite_sql = f"coalesce({', '.join(map(finite_sql, quoted_cols))})"
    checks = {
        "missing_entity": F.col(ENTITY).isNull(),
        "bad_date": parse_iso_date(DATE).isNull(),
        "non_finite_value": F.expr(f"{max_abs_sql} >= double('inf')"),
        "impossible_return": F.least(finite_or_null(RETURN), finite_or_null(TARGET))
        <= -1,
        "no_values": F.expr(first_finite_sql).isNull(),
    }
    problems = F.array(
        *(F.when(condition, problem) for problem, condition in checks.items())
    )
    return (
        raw_df.select(ROW_ID, F.explode(problems).alias("problem"), DATE, ENTITY)
        .filter(F.col("problem").isNotNull())
        .withColumn("rejected", F.col("problem").isin(*REJECTION_PROBLEMS))
    )


def count_nulls(df: DataFrame, value_cols: Sequence[str], suffix: str) -> DataFrame:
    """Return the row count, null count and null rate per column, in output columns ending in ``suffix``."""
    non_null_counts_sql = ", ".join(
        f"'{name}', count({quoted(name)})" for name in value_cols
    )
    return (
        df.selectExpr("count(*) AS n_rows", f"map({non_null_counts_sql}) AS filled")
        .selectExpr("n_rows", "explode(filled) AS (column_name, n_filled)")
        .selectExpr(
            "column_name",
            f"n_rows AS n_{suffix}",
            f"n_rows - n_filled AS missing_{suffix}",
            f"try_divide(n_rows - n_filled, n_rows) AS share_{suffix}",
        )
    )


def find_value_conflicts(
    df: DataFrame, value_cols: Sequence[str] = VALUE_COLUMNS
) -> DataFrame:
    """Find each date, entity and column for which valid rows have conflicting values.

    Conflicts are rare, so they are first detected by comparing each column's min and max within a
    group. Per-value counts are then computed only for the conflicting groups and columns.
    """
    conflict_flags_sql = ", ".join(
        f"min({name}) < max({name})" for name in map(quoted, value_cols)
    )
    conflict_flags_df = df.groupBy(*DEFAULT_PANEL_COLUMNS.group).agg(
        F.expr(f"array({conflict_flags_sql})").alias("differs")
    )
    conflicts_df = materialize(
        conflict_flags_df.filter(F.array_contains("differs", True))
    )
    packed_df = df.select(*ROW_KEY, F.array(*value_cols).alias("cells"))
    conflict_keys = (*DEFAULT_PANEL_COLUMNS.group, "column_name")
    return (
        salted_join(packed_df, conflicts_df, DEFAULT_PANEL_COLUMNS.group)
        .select(
            *ROW_KEY,
            "differs",
            F.posexplode_outer("cells").alias("column_name", "value"),
        )
        .filter(F.get("differs", "column_name") & F.col("value").isNotNull())
        .groupBy(*conflict_keys, "value")
        .agg(
            F.count("*").alias("n"),
            F.min(ROW_ID).alias("first"),
            F.max(ROW_ID).alias("last"),
        )
        .groupBy(*conflict_keys)
        .agg(
            F.sum("n").alias("n_values"),
            F.count("*").alias("n_distinct"),
            F.min_by("value", "first").alias("earliest_value"),
            F.max_by("value", "last").alias("latest_value"),
            (F.max("value") - F.min("value")).alias("spread"),
        )
        .withColumn("column_name", select_by_index("column_name", value_cols, "string"))
    )


def summarise_history_coverage(df: DataFrame) -> DataFrame:
    """Summarise valid rows per entity: date range, longest gap, max rows per date and out-of-order count.

    A row is out of order if it arrives after the first row of any later date. That threshold is
    computed on one row per date, so no window partition has to hold all of an entity's rows.
    """
    df = df.select(*ROW_KEY)
    desc_window = Window.partitionBy(ENTITY).orderBy(F.desc(DATE))
    later_dates_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    date_stats_df = (
        df.groupBy(*DEFAULT_PANEL_COLUMNS.group)
        .agg(F.count("*").alias("n"), F.min(ROW_ID).alias("first_row"))
        .withColumn("overtaken_at", F.min("first_row").over(later_dates_window))
        .withColumn("gap", F.datediff(F.lag(DATE).over(desc_window), DATE))
    )
    return (
        salted_join(df, date_stats_df, DEFAULT_PANEL_COLUMNS.group)
        .groupBy(ENTITY)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col(ROW_ID) == F.col("first_row")).alias("n_dates"),
            F.min(DATE).alias("first_date"),
            F.max(DATE).alias("last_date"),
            F.max("n").alias("max_rows_per_date"),
            F.max("gap").alias("longest_gap"),
            F.count_if(F.col(ROW_ID) > F.col("overtaken_at")).alias("n_out_of_order"),
        )
    )


def find_label_mismatches(returns_df: DataFrame) -> DataFrame:
    """Find labels that differ from the next date's return. Expects one row per date and entity."""
    window = Window.partitionBy(ENTITY).orderBy(DATE)
    label = F.col(TARGET)
    next_return = F.col("next_return")
    problem = (
        F.when(F.abs(label - next_return) > LABEL_TOLERANCE, "mismatch")
        .when(label.isNull() & next_return.isNotNull(), "label_missing")
        .when(label.isNotNull() & next_return.isNull(), "return_missing")
    )
    comparison_df = returns_df.select(
        DATE,
        ENTITY,
        F.lead(DATE).over(window).alias("next_date"),
        TARGET,
        F.lead(RETURN).over(window).alias("next_return"),
    )
    return comparison_df.withColumn("problem", problem).dropna(
        subset=["next_date", "problem"]
    )


def find_missing_positions(series: OrderedSeries) -> DataFrame:
    """Return the zero-based positions of null values in a series, and the position preceding each."""
    output_cols = (*reversed(series.segments.order), series.value)
    lagged_cols = (series.lag(name).alias(name) for name in output_cols)
    current_row = F.struct(
        (F.col(POSITION) - 1).alias("place"),
        *output_cols,
        F.lit(True).alias("is_missing"),
    )
    previous_row = F.struct(
        (F.col(POSITION) - 2).alias("place"),
        *lagged_cols,
        F.lit(False).alias("is_missing"),
    )
    lagged_df = series.add({"here": current_row, "previous": previous_row}).close()
    # Emit the previous row only at the start of a gap; if it is null too, it already has its own entry.
    is_gap_start = F.col("previous")[series.value].isNotNull() | (
        F.col("previous.place") < 0
    )
    entries = F.when(is_gap_start, F.array("previous", "here")).otherwise(
        F.array("here")
    )
    return lagged_df.filter(F.col(series.value).isNull()).select(
        *series.segments.keys, F.inline(entries)
    )
