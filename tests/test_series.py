"""Tests for time series features against reference values, with and without segmenting long series."""

from datetime import date, timedelta
from functools import partial

import numpy as np
import pandas as pd
import pytest

from panelcast.operators import features
from panelcast.operators.segments import LARGE_GROUP_CONF_KEY
from panelcast.schema import PanelColumns
from panelcast.sources.folders import materialize
from panelcast.sources.tables import create_small_table
from tests.support import to_pandas

NAN = np.nan
SERIES_SCHEMA = "row_id long, trade_date date, entity_id string, t0_return double"


def compute_series_features(spark, values, *feature_fns, **options):
    """Compute features for a single entity with three values per date and return them in series order."""
    rows = [
        (i, date(2010, 1, 1) + timedelta(i // 3), "A", value)
        for i, value in enumerate(values)
    ]
    df = materialize(create_small_table(spark, rows[::-1], SERIES_SCHEMA))
    result = features.with_features(df, *feature_fns, **options)
    return to_pandas(result).sort_values("row_id", ignore_index=True)


def assert_close(actual, expected, tolerance=1e-6):
    np.testing.assert_allclose(
        np.asarray(actual, float), expected, rtol=tolerance, atol=1e-12
    )


def test_price_compounding_skips_null_and_invalid_returns(spark):
    result = compute_series_features(
        spark, [0.1, None, -0.5, -1.0, -3.0, 1.0], features.add_price
    )
    assert_close(result.price_est, [110, NAN, 55, NAN, NAN, 110])


def test_rolling_std_uses_sample_stddev_and_bands_use_population_stddev(spark):
    add_bands = partial(features.add_bands, size=3, price="t0_return")
    result = compute_series_features(spark, [1.0, 2.0, 4.0, 8.0, None, 3.0], add_bands)
    assert_close(result.mean_t0_return_3, [1, 1.5, 2.333333, 4.666667, 6, 5.5])
    assert_close(
        result.std_t0_return_3, [NAN, 0.707107, 1.527525, 3.055050, 2.828427, 3.535534]
    )
    population_std = (result.upper_bb_t0_return_3 - result.lower_bb_t0_return_3) / 4
    assert_close(population_std, [0, 0.5, 1.247219, 2.494438, 2, 2.5])


def test_drawdown_is_null_when_window_starts_with_null(spark):
    add_drawdowns = partial(features.add_drawdowns, size=3, price="t0_return")
    result = compute_series_features(spark, [None, 5.0, 3.0, 1.0, None], add_drawdowns)
    assert_close(result.drawdown_max_t0_return_3, [NAN, NAN, NAN, 0.8, 2 / 3])
    assert_close(result.max_decrease_t0_return_3, [NAN, NAN, NAN, 0.8, NAN])


@pytest.mark.parametrize("unit", [1.0, 1e154, 1e300])
def test_rsi_matches_known_values(spark, unit):
    add_rsi = partial(features.add_relative_strength, sizes=[3], price="t0_return")
    result = compute_series_features(
        spark, [unit * price for price in (100, 102, 101, 105, 104, 107)], add_rsi
    )
    assert_close(
        result.rsi_t0_return_3, [NAN, 100, 57.142857, 88, 69.291339, 84.305835]
    )


def test_ewma_forward_fills_nulls(spark):
    add_ewma = partial(features.add_weighted_means, sizes=[3])
    result = compute_series_features(spark, [None, 1.0, 2.0, 4.0, None, None], add_ewma)
    assert_close(result.ewma_3, [NAN, 1, 1.6, 2.736842, 2.736842, 2.736842])


@pytest.mark.parametrize("long_group", ["1000000", "20000"])
def test_long_series_with_flat_periods_and_gaps_matches_pandas(
    spark, setting, long_group
):
    setting(LARGE_GROUP_CONF_KEY, long_group)
    returns = pd.Series(np.random.default_rng(1).normal(0, 0.02, 45_000))
    returns[::97] = NAN
    returns[9_000:21_000] = 0.0
    returns[27_000:39_000] = NAN
    feature_fns = (
        *features.PANEL_FEATURES,
        partial(features.add_weighted_means, sizes=[3, 28]),
    )
    result = compute_series_features(
        spark, returns.astype(object).where(returns.notna(), None), *feature_fns
    )

    price = 100 * (1 + returns).cumprod()
    assert_close(result.price_est, price, 1e-9)
    assert result.price_est[8_999:21_000].nunique() == 1
    assert (result.std_price_est_14[9_020:21_000] == 0).all()
    assert_close(
        result.mean_price_est_14, price.rolling(14, min_periods=1).mean(), 1e-9
    )
    assert_close(result.t0_return_29, returns.shift(29), 0)
    for size in (3, 28):
        assert_close(result[f"ewma_{size}"], returns.ewm(com=size - 1).mean(), 1e-9)
    change = price.diff()
    for size in (14, 28):
        avg_gain, avg_abs_change = (
            series.ewm(com=size - 1).mean()
            for series in (change.clip(lower=0), change.abs())
        )
        expected = (100 * avg_gain / avg_abs_change).where(change.abs() > 0).ffill()
        assert_close(result[f"rsi_price_est_{size}"], expected, 1e-9)


def test_supports_custom_column_names(spark):
    rows = [(date(2020, 1, day), 7, day, 0.1) for day in (1, 2)]
    df = create_small_table(spark, rows, "d date, id int, n int, r double")
    columns = PanelColumns(date="d", entity="id", order=("n",), returns="r")
    result = to_pandas(
        features.with_features(df, *features.PANEL_FEATURES, columns=columns)
    ).sort_values("n")
    assert_close(result.r_1, [NAN, 0.1])
    assert_close(result.price_est, [110, 121])


def test_rejects_window_exceeding_declared_lookback(spark):
    with pytest.raises(ValueError, match="lookback"):
        compute_series_features(spark, [0.1], features.add_bands, lookback=5)
