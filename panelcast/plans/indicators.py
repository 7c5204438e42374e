"""Jobs that compute time series features from each entity's daily returns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import features
from panelcast.operators.cleaning import filter_valid_rows
from panelcast.operators.quality import find_missing_positions
from panelcast.schema import DATE, ENTITY, RETURN, ROW_KEY
from panelcast.sources.tables import read_table


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the year, weekday, month and number of days since the entity's previous row."""
    return _compute_features(spark, data_dir, features.add_calendar)


def return_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add lags 1 to 29 of each entity's daily return."""
    return features.with_features(
        _read_valid_returns(spark, data_dir), features.add_lags
    )


def momentum_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply the current return by the previous one to five returns."""
    return _compute_features(spark, data_dir, features.add_momentum)


def price_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound each entity's returns into a price index with base 100."""
    return _compute_features(
        spark, data_dir, features.add_log_return, features.add_price
    )


def rolling_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price's 14-row moving average, standard deviation and Bollinger bands."""
    return _compute_features(spark, data_dir, features.add_price, features.add_bands)


def rolling_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-row price range and the current price's distance from the rolling high and low."""
    return _compute_features(
        spark, data_dir, features.add_price, features.add_drawdowns
    )


def weighted_mean_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 14- and 28-row exponentially weighted moving averages of each entity's returns."""
    return _compute_features(spark, data_dir, features.add_weighted_means)


def relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price's 14- and 28-row relative strength index (RSI)."""
    return _compute_features(
        spark, data_dir, features.add_price, features.add_relative_strength
    )


def trend_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag three consecutive losses, three consecutive gains and steadily shrinking returns."""
    return _compute_features(spark, data_dir, features.add_trend_flags)


def recent_return_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling statistics over the current return and the previous five."""
    return _compute_features(spark, data_dir, features.add_recent_stats)


def missing_return_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the positions of missing returns in each series, along with the preceding positions."""
    return find_missing_positions(
        features.build_return_series(_read_valid_returns(spark, data_dir))
    )


def latest_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's latest price and indicators, for screening ahead of the next trading day."""
    returns_df = _read_valid_returns(spark, data_dir)
    series = features.build_return_series(
        returns_df, features.add_price, features.add_relative_strength
    )
    price_col, *rsi_cols = features.get_added_columns(series.rows, returns_df)
    rolling_series = features.add_drawdowns(
        features.add_bands(series.tail(features.BAND_WINDOW_SIZE))
    )
    flagged_series = features.add_trend_flags(rolling_series)
    indicator_cols = [
        price_col,
        *features.get_added_columns(rolling_series.rows, series.rows),
        *rsi_cols,
        *features.get_added_columns(flagged_series.rows, rolling_series.rows),
    ]
    days_stale = F.datediff(returns_df.agg(F.max(DATE)).scalar(), DATE).alias(
        "days_stale"
    )
    return (
        flagged_series.last_rows([DATE, *indicator_cols])
        .join(read_table(spark, data_dir, "entities"), ENTITY, "left")
        .select(
            ENTITY, "entity_name", "sector", DATE, "n_rows", days_stale, *indicator_cols
        )
    )


def _read_valid_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_rows(
        read_table(spark, data_dir, "daily_returns").select(*ROW_KEY, RETURN)
    )


def _compute_features(
    spark: SparkSession, data_dir: str, *wanted: features.FeatureTransform
) -> DataFrame:
    return features.with_features(_read_valid_returns(spark, data_dir), *wanted).drop(
        RETURN
    )
