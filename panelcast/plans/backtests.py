"""Backtest jobs that trade on a signal's sign and score the result by its information ratio."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.dates import market_regime
from panelcast.operators import sectors, strategy
from panelcast.operators.features import PRICE
from panelcast.operators.segments import salted_join
from panelcast.plans.stored import load_flattened_rows, get_or_build_prepared_panel
from panelcast.schema import DATE, ENTITY, RETURN, SCORES, SIGNAL, TARGET, YEAR
from panelcast.sources.folders import materialize
from panelcast.sources.tables import read_table, create_small_table

INFORMATION_RATIO = "information_ratio"
COUNT_COLUMNS = ("n_dates", "n_positions")

# Standard relative strength index (RSI) thresholds.
OVERSOLD, OVERBOUGHT = 30, 70
# Tolerance for Bollinger Band breakouts, relative to price, so floating-point noise does not trigger trades.
BAND_MARGIN = 1e-6


def information_ratio(
    spark: SparkSession,
    data_dir: str,
    date: str = DATE,
    entity: str = ENTITY,
    signal: str = SIGNAL,
    target: str = TARGET,
) -> DataFrame:
    """Compute the news signal's annualised return, volatility and information ratio on the raw panel."""
    raw_df = read_table(spark, data_dir, "panel_raw")
    return strategy.score_signal(
        raw_df, date=date, entity=entity, signal=signal, target=target
    )


def daily_strategy_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean daily return of going long on positive signals and short on negative ones."""
    return strategy.daily_returns(_read_positions(spark, data_dir))


def strategy_equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound the strategy's daily returns into an equity curve with its running peak and drawdown."""
    return strategy.compute_equity_curve(
        strategy.compute_scorable_daily_returns(_read_positions(spark, data_dir))
    )


def ir_by_year_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the signal's information ratio for every year and every contiguous year range."""
    spans_df = strategy.ratio_by_year_span(
        strategy.compute_scorable_daily_returns(_read_positions(spark, data_dir))
    )
    return spans_df.select(
        "first_year", "last_year", *COUNT_COLUMNS, "annual_return", INFORMATION_RATIO
    )


def ir_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the signal's information ratio per entity."""
    summary_df = strategy.summarise_performance(
        strategy.compute_scorable_daily_returns(
            _read_positions(spark, data_dir), [ENTITY]
        ),
        [ENTITY],
    )
    return summary_df.select(
        ENTITY, *COUNT_COLUMNS, "annual_return", "annual_volatility", INFORMATION_RATIO
    )


def rolling_information_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entity's rolling information ratio over its trailing trading year."""
    daily_df = strategy.compute_scorable_daily_returns(
        _read_positions(spark, data_dir), [ENTITY]
    )
    rolling_df = strategy.with_rolling_ratio(daily_df, [ENTITY])
    return rolling_df.select(
        DATE, ENTITY, F.col("n_dates").cast("int"), "log_return", INFORMATION_RATIO
    )


def ir_by_regime_and_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the signal's information ratio per sector before, during and after the market crisis."""
    returns_df = read_table(spark, data_dir, "daily_returns")
    enriched_df = sectors.with_sector(
        returns_df, read_table(spark, data_dir, "entities")
    )
    group_cols = ["regime", sectors.SECTOR]
    positions_df = materialize(
        strategy.positions(
            enriched_df.withColumn("regime", market_regime(F.year(DATE))), group_cols
        )
    )
    daily_df = materialize(strategy.daily_returns(positions_df, group_cols))

    is_scorable = F.col("log_return").isNotNull()
    scorable_df = positions_df.join(
        daily_df.filter(~is_scorable), [*group_cols, DATE], "left_anti"
    )
    entity_counts_df = scorable_df.groupBy(*group_cols).agg(
        F.count_distinct(ENTITY).alias("n_entities")
    )
    summary_df = strategy.summarise_performance(
        daily_df.filter(is_scorable), group_cols
    ).join(entity_counts_df, group_cols)
    return summary_df.select(
        *group_cols, *COUNT_COLUMNS, "n_entities", "annual_return", INFORMATION_RATIO
    )


def ir_all_signals(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backtest each of the 36 news scores as the trading signal."""
    flattened_df = load_flattened_rows(spark, data_dir, work_dir)
    positions_df = strategy.build_strategy_positions(
        flattened_df, {name: F.signum(name) for name in SCORES}, "signal_name"
    )
    # Add a placeholder row per score so that scores with no trades still appear in the report.
    placeholder_df = create_small_table(spark, zip(SCORES), "signal_name string")
    daily_df = strategy.compute_scorable_daily_returns(
        positions_df, ["signal_name"]
    ).unionByName(placeholder_df, True)
    return strategy.summarise_performance(daily_df, ["signal_name"]).select(
        "signal_name", *COUNT_COLUMNS, "annual_return", INFORMATION_RATIO
    )


def indicator_backtest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backtest the trend, RSI and Bollinger Band indicators alongside the news signal, per year."""

    def compute_side(buy: Column, sell: Column) -> Column:
        return buy.cast("int") - sell.cast("int")

    rsi = F.col("rsi_price_est_14")
    price = F.col(PRICE)
    margin = BAND_MARGIN * price
    sides = {
        "news": F.signum(SIGNAL),
        "trend": compute_side(F.col("uptrend_3d"), F.col("downtrend_3d")),
        "rsi": compute_side(rsi < OVERSOLD, rsi > OVERBOUGHT),
        "bands": compute_side(
            F.col("lower_bb_price_est_14") - price > margin,
            price - F.col("upper_bb_price_est_14") > margin,
        ),
    }
    positions_df = strategy.build_strategy_positions(
        get_or_build_prepared_panel(spark, data_dir, work_dir).rows, sides, "strategy"
    )
    daily_df = strategy.compute_scorable_daily_returns(
        positions_df, ["strategy"]
    ).withColumn(YEAR, F.year(DATE))
    return strategy.summarise_performance(daily_df, ["strategy", YEAR]).select(
        "strategy", YEAR, *COUNT_COLUMNS, "n_trades", INFORMATION_RATIO
    )


def sector_return_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each entity's return with the same date's sector and market returns, and add its excess return."""
    returns_df = materialize(_read_entity_returns(spark, data_dir))
    excess_return = (F.col(RETURN) - F.col("sector_return")).alias("excess_return")
    return salted_join(
        returns_df, sectors.compute_sector_returns(returns_df), [DATE, sectors.SECTOR]
    ).select(
        DATE,
        ENTITY,
        sectors.SECTOR,
        "n_in_sector",
        RETURN,
        "market_return",
        "sector_return",
        excess_return,
    )


def sector_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly pairwise correlations between sector returns."""
    return sectors.compute_yearly_correlations(
        sectors.compute_sector_returns(_read_entity_returns(spark, data_dir))
    )


def _read_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return strategy.positions(read_table(spark, data_dir, "daily_returns"))


def _read_entity_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    returns_df = read_table(spark, data_dir, "daily_returns")
    return sectors.compute_entity_returns(
        returns_df, read_table(spark, data_dir, "entities")
    )
