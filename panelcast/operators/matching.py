"""Join forecasts to realised returns."""

from pyspark.sql import DataFrame

from panelcast.operators.cleaning import nullify_non_finite, filter_valid_rows
from panelcast.operators.flatten import deduplicate_with_counts
from panelcast.operators.segments import GroupSegmenter
from panelcast.schema import DEFAULT_PANEL_COLUMNS, SCORING_COLUMNS

FORECAST_ID = "forecast_id"
MODEL_NAME = "model_name"


def get_first_reported_returns(returns_df: DataFrame) -> DataFrame:
    """Return the first reported row for each valid date and entity, ignoring later corrections."""
    return deduplicate_with_counts(
        filter_valid_rows(returns_df),
        DEFAULT_PANEL_COLUMNS.group,
        DEFAULT_PANEL_COLUMNS.order,
    ).drop("n_copies")


def deduplicate_forecasts(forecasts_df: DataFrame, *value_cols: str) -> DataFrame:
    """Return distinct forecasts with their keys and ``value_cols``, with non-finite values set to null."""
    return nullify_non_finite(
        forecasts_df.select(
            FORECAST_ID, MODEL_NAME, *DEFAULT_PANEL_COLUMNS.group, *value_cols
        )
    ).distinct()


def join_outcomes(
    forecasts_df: DataFrame, returns_df: DataFrame, *value_cols: str, how: str = "inner"
) -> DataFrame:
    """Join each forecast's ``value_cols`` to the first reported target and signal for its date and entity."""
    segmenter = GroupSegmenter.plan(
        forecasts_df, DEFAULT_PANEL_COLUMNS.group, [FORECAST_ID]
    )
    outcomes_df = get_first_reported_returns(returns_df.select(*SCORING_COLUMNS))
    return segmenter.join(
        deduplicate_forecasts(forecasts_df, *value_cols), outcomes_df, how
    )
