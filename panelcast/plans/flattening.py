"""Jobs that flatten and prepare the sparse raw panel and report on its data quality."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import quality, sketches
from panelcast.operators.cleaning import (
    nullify_non_finite,
    filter_rejected_rows,
    filter_valid_rows,
)
from panelcast.operators.flatten import (
    fill_nulls_in_groups,
    flatten,
    deduplicate_with_counts,
)
from panelcast.operators.matching import get_first_reported_returns
from panelcast.operators.merge import MergedPanel, IncrementalFeaturePanel
from panelcast.operators.segments import GroupSegmenter
from panelcast.plans.stored import load_flattened_rows, get_or_build_prepared_panel
from panelcast.schema import (
    FAMILY_SCORES,
    ORIGIN,
    DEFAULT_PANEL_COLUMNS,
    RAW_PANEL_SCHEMA,
    RETURN,
    ROW_ID,
    ROW_KEY,
    SIGNAL,
    TARGET,
    VALUE_COLUMNS,
    require_schema,
)
from panelcast.sources.folders import (
    fingerprint_table,
    new_job_folder,
    get_resumable_folder,
)
from panelcast.sources.tables import read_table, table_path

# Feature columns returned by refresh_prepared_panel, in addition to the price-based and five-day features.
LISTED_FEATURES = ("delta_date", "year", "t0_return_1", "t0_return_29", "ratio_0_5")
TREND_FLAGS = ("slow_invest_pace", "downtrend_3d", "uptrend_3d")


def fill_scattered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill, then forward-fill, nulls within each date and entity group."""
    valid_df = filter_valid_rows(read_table(spark, data_dir, "panel_raw"))
    return fill_nulls_in_groups(
        valid_df,
        GroupSegmenter.plan(
            valid_df, DEFAULT_PANEL_COLUMNS.group, DEFAULT_PANEL_COLUMNS.order
        ),
    )


def dedupe_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate daily returns by date, entity and target, keeping the first row and the row count per key."""
    returns_df = read_table(spark, data_dir, "daily_returns").select(
        *ROW_KEY, RETURN, TARGET, SIGNAL
    )
    return deduplicate_with_counts(
        filter_valid_rows(returns_df),
        [*DEFAULT_PANEL_COLUMNS.group, TARGET],
        DEFAULT_PANEL_COLUMNS.order,
    )


def flatten_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the raw panel to one dense row per date, entity and target."""
    return flatten(read_table(spark, data_dir, "panel_raw"))


def prepare_panel(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Flatten the raw panel, add all model features and write the result partitioned by year."""
    return get_or_build_prepared_panel(spark, data_dir, work_dir, rebuild=True).rows


def merge_panel_updates(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert late-arriving and corrected rows into the stored flattened panel and return the full table."""
    panel = MergedPanel(
        *_resolve_raw_panel_and_folder(spark, data_dir, "merge_panel_updates", work_dir)
    )
    panel.merge(read_table(spark, data_dir, "panel_updates"))
    return panel.table.read().select(ORIGIN, *ROW_KEY, "touched", *VALUE_COLUMNS)


def refresh_prepared_panel(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally update the prepared panel with new dates and late-arriving rows, and return its main columns."""
    panel = IncrementalFeaturePanel(
        *_resolve_raw_panel_and_folder(
            spark, data_dir, "refresh_prepared_panel", work_dir
        )
    )
    panel.refresh(read_table(spark, data_dir, "panel_updates"))
    refreshed_df = panel.table.read()
    price_cols = sorted(
        (name for name in refreshed_df.columns if "price_est" in name),
        key=lambda name: name.startswith("rsi"),
    )
    five_day_cols = [name for name in refreshed_df.columns if name.endswith("_5d")]
    key_cols = (ORIGIN, ROW_ID, "affected", *DEFAULT_PANEL_COLUMNS.group)
    return refreshed_df.select(
        *key_cols,
        RETURN,
        TARGET,
        SIGNAL,
        *LISTED_FEATURES,
        *price_cols,
        *TREND_FLAGS,
        *five_day_cols,
    )


def _resolve_raw_panel_and_folder(
    spark: SparkSession, data_dir: str, job: str, work_dir: str | None
) -> tuple[DataFrame, str]:
    """Return the raw panel and the job's output directory, which changes whenever the raw files do."""
    version = fingerprint_table(spark, table_path(data_dir, "panel_raw"))
    return (
        read_table(spark, data_dir, "panel_raw"),
        f"{get_resumable_folder(spark, job, work_dir)}/{version}",
    )


def panel_validation(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Validate the raw panel's schema, quarantine rejected rows and report row-level data quality issues."""
    raw_df = read_table(spark, data_dir, "panel_raw")
    require_schema(raw_df.schema, RAW_PANEL_SCHEMA)
    filter_rejected_rows(raw_df).write.parquet(
        f"{new_job_folder(spark, 'panel_validation', work_dir)}/quarantine"
    )
    return quality.find_row_problems(raw_df)


def missing_value_profile(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report each value column's null count and null rate before and after flattening."""
    raw_nulls_df = quality.count_nulls(
        filter_valid_rows(read_table(spark, data_dir, "panel_raw")),
        VALUE_COLUMNS,
        "raw",
    )
    flat_nulls_df = quality.count_nulls(
        load_flattened_rows(spark, data_dir, work_dir), VALUE_COLUMNS, "flat"
    )
    metric_cols = (
        "n_raw",
        "missing_raw",
        "n_flat",
        "missing_flat",
        "share_raw",
        "share_flat",
    )
    return raw_nulls_df.join(flat_nulls_df, "column_name").select(
        "column_name", *metric_cols
    )


def flatten_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting values among rows with the same date and entity."""
    return quality.find_value_conflicts(
        filter_valid_rows(read_table(spark, data_dir, "panel_raw"))
    )


def entity_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each entity's raw history: date range, gaps, rows per date and out-of-order rows."""
    return quality.summarise_history_coverage(
        filter_valid_rows(read_table(spark, data_dir, "panel_raw"))
    )


def target_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels that do not match the return recorded on the entity's next date."""
    returns_df = read_table(spark, data_dir, "daily_returns").select(
        *ROW_KEY, RETURN, TARGET
    )
    return quality.find_label_mismatches(get_first_reported_returns(returns_df))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the percentiles of every return and score column, for range checks and binning."""
    return sketches.estimate_percentiles(
        nullify_non_finite(read_table(spark, data_dir, "panel_raw")), VALUE_COLUMNS
    )


def approx_monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct entities each score family covers per month and trailing year."""
    return sketches.estimate_monthly_coverage(
        filter_valid_rows(read_table(spark, data_dir, "panel_raw")), FAMILY_SCORES
    )
