"""Build the prepared panel: flattened rows with all model features."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.encoding import align_columns
from panelcast.operators.features import (
    N_LAGS,
    PANEL_FEATURES,
    RECURRENT_FEATURES,
    WINDOW_FEATURES,
    with_features,
)
from panelcast.operators.flatten import flatten
from panelcast.schema import DEFAULT_PANEL_COLUMNS, PanelColumns
from panelcast.sources.folders import materialize


def prepare(
    raw_df: DataFrame, columns: PanelColumns = DEFAULT_PANEL_COLUMNS
) -> DataFrame:
    """Flatten a sparse raw panel and add all features."""
    return with_features(
        materialize(flatten(raw_df, columns)), *PANEL_FEATURES, columns=columns
    )


def prepare_new_rows(
    history_df: DataFrame,
    feed_df: DataFrame,
    columns: PanelColumns = DEFAULT_PANEL_COLUMNS,
) -> DataFrame:
    """Flatten and add features to a sparse feed that continues the series in the flattened ``history_df``.

    The feed is first aligned to the history's schema, so it may omit the target or some score
    columns. On dates present in both, history rows sort first.
    """
    aligned_df = align_columns(feed_df, history_df.schema, unknown=[columns.target])
    return add_features_with_history(
        history_df, materialize(flatten(aligned_df, columns)), columns
    )


def add_features_with_history(
    history_df: DataFrame, df: DataFrame, columns: PanelColumns = DEFAULT_PANEL_COLUMNS
) -> DataFrame:
    """Add all features to the flattened ``df``, using ``history_df`` as lookback context."""
    new_df = df.withColumn("is_new", F.lit(True))
    lookback_df = history_df.select(
        *columns.group, *columns.order, columns.returns, F.lit(False).alias("is_new")
    )
    features_df = with_features(
        new_df.unionByName(lookback_df, allowMissingColumns=True),
        *RECURRENT_FEATURES,
        lambda series: series.since(F.col("is_new"), lead_in=N_LAGS),
        *WINDOW_FEATURES,
        columns=replace(columns, order=("is_new", *columns.order)),
    )
    return features_df.filter("is_new").drop("is_new")
