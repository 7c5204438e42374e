"""Time-series features computed from each entity's daily returns.

Every ``add_`` function takes and returns an ``OrderedSeries``. All transforms passed to
``with_features`` share one shuffle. Windows are row-based, not date-based, and include null rows.
"""

import operator
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.cleaning import to_indicator
from panelcast.functions.dates import weekday_name
from panelcast.operators.segments import GroupSegmenter
from panelcast.operators.series import LOOKBACK_ROWS, OrderedSeries
from panelcast.schema import DEFAULT_PANEL_COLUMNS, YEAR, PanelColumns

PRICE = "price_est"
LOG_GROWTH = "_log_growth"

# Default feature parameters: starting price, lag counts, and Bollinger band and smoothing windows.
START_PRICE = 100.0
N_LAGS = 29
N_RECENT_LAGS = 5
BAND_WINDOW_SIZE = 14
BAND_NUM_STDDEVS = 2
SMOOTHING_WINDOW_SIZES = (14, 28)

FeatureTransform = Callable[[OrderedSeries], OrderedSeries]


def build_return_series(
    rows: DataFrame,
    *features: FeatureTransform,
    columns: PanelColumns = DEFAULT_PANEL_COLUMNS,
    lookback: int = LOOKBACK_ROWS,
) -> OrderedSeries:
    """Build a date-ordered series per entity and apply the feature transforms. Keys must not be null."""
    segmenter = GroupSegmenter.plan(
        rows, [columns.entity], [columns.date, *columns.order]
    )
    cumulative_sums = {LOG_GROWTH: _log_return(columns.returns)}
    series = OrderedSeries.open(
        rows, segmenter, columns.returns, cumulative_sums, lookback
    )
    return reduce(lambda acc, transform: transform(acc), features, series)


def with_features(
    rows: DataFrame,
    *features: FeatureTransform,
    columns: PanelColumns = DEFAULT_PANEL_COLUMNS,
    lookback: int = LOOKBACK_ROWS,
) -> DataFrame:
    """Append feature columns to ``rows``. The transforms can read the key and return columns."""
    # Pack the input row into one struct, so each window step copies it instead of rebuilding it.
    input_df = rows.select(
        *columns.group, *columns.order, columns.returns, F.struct("*").alias("_row")
    )
    result_df = build_return_series(
        input_df, *features, columns=columns, lookback=lookback
    ).close()
    return result_df.select("_row.*", *get_added_columns(result_df, input_df))


def get_added_columns(result_df: DataFrame, input_df: DataFrame) -> list[str]:
    """Return the columns added in ``result_df``, excluding underscore-prefixed temporary columns."""
    return [
        name
        for name in result_df.columns
        if name not in input_df.columns and name[0] != "_"
    ]


def add_calendar(series: OrderedSeries) -> OrderedSeries:
    """Add the days since the entity's previous row, the year, the weekday name and the month."""
    date_col = series.segments.order[0]
    return series.add(
        {
            "delta_date": F.datediff(date_col, series.lag(date_col)),
            YEAR: F.year(date_col),
            "day": weekday_name(date_col),
            "month": F.month(date_col),
        }
    )


def add_lags(series: OrderedSeries, count: int = N_LAGS) -> OrderedSeries:
    """Add ``count`` lagged returns, fetched six at a time to reduce the number of window frames."""
    stride = N_RECENT_LAGS + 1
    series = _with_recent_returns(series)
    offsets = range(stride, count + 1, stride)
    series = series.add(
        {f"_recent_{offset}": series.lag("_recent_0", offset) for offset in offsets}
    )
    return series.add(
        {
            f"{series.value}_{k}": F.col(f"_recent_{k - k % stride}.back_{k % stride}")
            for k in range(1, count + 1)
        }
    )


def add_momentum(series: OrderedSeries) -> OrderedSeries:
    """Add cumulative products of the current raw return and its first five lags; null if any factor is null."""
    _, *products = accumulate(_recent_returns(), operator.mul)
    return _with_recent_returns(series).add(
        {f"ratio_0_{k}": product for k, product in enumerate(products, start=1)}
    )


def add_trend_flags(series: OrderedSeries) -> OrderedSeries:
    """Add flags for six strictly decreasing returns, three consecutive losses and three consecutive gains."""
    recent_returns = _recent_returns()
    patterns = {
        "slow_invest_pace": [
            later < earlier for later, earlier in pairwise(recent_returns)
        ],
        "downtrend_3d": [value < 0 for value in recent_returns[:3]],
        "uptrend_3d": [value > 0 for value in recent_returns[:3]],
    }
    flags = {
        name: to_indicator(reduce(operator.and_, conditions))
        for name, conditions in patterns.items()
    }
    return _with_recent_returns(series).add(flags)


def add_recent_stats(series: OrderedSeries) -> OrderedSeries:
    """Add the rolling min, max, mean and sample variance of the current and previous five returns."""
    window = series.trailing(N_RECENT_LAGS + 1)
    agg_funcs = {"min": F.min, "max": F.max, "mean": F.avg, "var": F.var_samp}
    return series.add(
        {
            f"{prefix}_{series.value}_{N_RECENT_LAGS}d": agg_func(series.value).over(
                window
            )
            for prefix, agg_func in agg_funcs.items()
        }
    )


def add_log_return(series: OrderedSeries) -> OrderedSeries:
    """Add the gross return and the log return, which is null for losses of 100% or more."""
    gross_return = 1 + F.col(series.value)
    return series.add(
        {"t0_ratio": gross_return, f"log_{series.value}": _log_return(series.value)}
    )


def add_price(series: OrderedSeries) -> OrderedSeries:
    """Add a price index that compounds returns from 100; null for rows without a log return."""
    has_price = _log_return(series.value).isNotNull()
    return series.add({PRICE: F.when(has_price, START_PRICE * F.exp(LOG_GROWTH))})


def add_bands(
    series: OrderedSeries, size: int = BAND_WINDOW_SIZE, price: str = PRICE
) -> OrderedSeries:
    """Add the moving average, sample stddev and Bollinger bands. The bands use the population stddev."""
    series = _with_rolling_aggregates(
        series,
        size,
        _mean=F.avg(price),
        _spread=F.stddev_pop(price),
        _std=F.stddev_samp(price),
    )
    mean = F.col("_mean")
    band_offset = BAND_NUM_STDDEVS * F.col("_spread")
    return series.add(
        {
            f"mean_{price}_{size}": mean,
            f"std_{price}_{size}": F.col("_std"),
            f"upper_bb_{price}_{size}": mean + band_offset,
            f"lower_bb_{price}_{size}": mean - band_offset,
        }
    )


def add_drawdowns(
    series: OrderedSeries, size: int = BAND_WINDOW_SIZE, price: str = PRICE
) -> OrderedSeries:
    """Add the rolling price range and the current price's distance from the high and low, as ratios.

    All four columns are null if the first price in the window is null.
    """
    series = _with_rolling_aggregates(
        series, size, _opening=F.first(price), _high=F.max(price), _low=F.min(price)
    )
    has_range = F.col("_opening").isNotNull()
    high = F.col("_high")
    low = F.col("_low")
    ratios = {
        "drawdown_min": F.try_divide(high - low, low),
        "drawdown_max": F.try_divide(high - low, high),
        "max_decrease": F.try_divide(high - F.col(price), high),
        "min_decrease": F.try_divide(low - F.col(price), low),
    }
    return series.add(
        {
            f"{prefix}_{price}_{size}": F.when(has_range, ratio)
            for prefix, ratio in ratios.items()
        }
    )


def rsi_state_columns(size: int) -> tuple[str, str]:
    """Return the names of the temporary columns holding the RSI's weighted gains and losses."""
    return f"_rises_{size}", f"_falls_{size}"


def add_relative_strength(
    series: OrderedSeries,
    sizes: Sequence[int] = SMOOTHING_WINDOW_SIZES,
    price: str = PRICE,
) -> OrderedSeries:
    """Add the RSI: gains as a percentage of all exponentially weighted absolute price changes to date."""
    series = series.add({"_change": F.col(price) - series.lag(price)})
    change = F.col("_change")
    decay_terms, rsi_exprs = {}, {}
    for size in sizes:
        gains_col, losses_col = rsi_state_columns(size)
        decay_terms[gains_col] = (F.when(change > 0, change), 1 - 1 / size)
        decay_terms[losses_col] = (F.when(change < 0, -change), 1 - 1 / size)
        gain_ratio = F.try_divide(
            F.col(gains_col), F.col(gains_col) + F.col(losses_col)
        )
        rsi_exprs[f"rsi_{price}_{size}"] = F.when(change != 0, 100 * gain_ratio)
    return series.add_decayed_sums(decay_terms).add_held(rsi_exprs)


def add_weighted_means(
    series: OrderedSeries, sizes: Sequence[int] = SMOOTHING_WINDOW_SIZES
) -> OrderedSeries:
    """Add exponentially weighted moving averages of all returns to date; null rows only decay the weights."""
    value = F.col(series.value)
    decay_terms, ewma_exprs = {}, {}
    for size in sizes:
        total_col = f"_total_{size}"
        weight_col = f"_weight_{size}"
        decay_terms[total_col] = (value, 1 - 1 / size)
        decay_terms[weight_col] = (F.when(value.isNotNull(), 1.0), 1 - 1 / size)
        ewma_exprs[f"ewma_{size}"] = F.when(
            value.isNotNull(), F.try_divide(total_col, weight_col)
        )
    return series.add_decayed_sums(decay_terms).add_held(ewma_exprs)


# Recurrent features depend on the full history; window features look back at most N_LAGS rows.
RECURRENT_FEATURES = (add_price, add_relative_strength)
WINDOW_FEATURES = (
    add_calendar,
    add_log_return,
    add_lags,
    add_momentum,
    add_bands,
    add_drawdowns,
    add_trend_flags,
    add_recent_stats,
)
PANEL_FEATURES = (*RECURRENT_FEATURES, *WINDOW_FEATURES)


def _log_return(return_col: str) -> Column:
    return F.log(1 + F.col(return_col))


def _with_rolling_aggregates(
    series: OrderedSeries, size: int, **agg_exprs: Column
) -> OrderedSeries:
    """Add aggregates over the last ``size`` rows as temporary columns, since Spark recomputes inlined ones on each use."""
    return series.add(
        {
            name: agg_expr.over(series.trailing(size))
            for name, agg_expr in agg_exprs.items()
        }
    )


def _with_recent_returns(series: OrderedSeries) -> OrderedSeries:
    """Add a struct of the current and previous five returns, computed once and shared across features."""
    if "_recent_0" in series.rows.columns:
        return series
    lags = (
        series.lag(series.value, k).alias(f"back_{k}")
        for k in range(1, N_RECENT_LAGS + 1)
    )
    return series.add(
        {"_recent_0": F.struct(F.col(series.value).alias("back_0"), *lags)}
    )


def _recent_returns() -> list[Column]:
    return [F.col(f"_recent_0.back_{k}") for k in range(N_RECENT_LAGS + 1)]
