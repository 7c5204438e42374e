"""Returns and information ratios of a strategy that trades on the sign of a signal.

Positions are first aggregated to one row per date (and group). Windows run only on these daily
rows, so their size is bounded by the number of dates rather than the number of positions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelcast.functions.statistics import exact_mean
from panelcast.operators.cleaning import filter_valid_rows
from panelcast.schema import DATE, ENTITY, SIGNAL, TARGET, YEAR

# Trading days per year, used to annualise daily metrics.
TRADING_DAYS = 252
START_EQUITY = 100.0


def positions(
    rows: DataFrame,
    group_cols: Sequence[str] = (),
    date: str = DATE,
    entity: str = ENTITY,
    signal: str = SIGNAL,
    target: str = TARGET,
) -> DataFrame:
    """Return distinct, non-null (date, entity, signal, target) rows per group, with ``side`` and ``earning``."""
    column_mapping = {DATE: date, ENTITY: entity, "signal": signal, "outcome": target}
    valid_df = filter_valid_rows(
        rows.select(
            *group_cols,
            *(F.col(source).alias(name) for name, source in column_mapping.items())
        )
    )
    deduplicated_df = valid_df.filter(
        "signal IS NOT NULL AND outcome IS NOT NULL"
    ).distinct()
    side = F.signum("signal")
    return deduplicated_df.withColumns(
        {"side": side, "earning": side * F.col("outcome")}
    )


def build_strategy_positions(
    rows: DataFrame, sides: Mapping[str, Column], strategy_col: str
) -> DataFrame:
    """Return one position per labelled row and strategy with a non-null side, named in ``strategy_col``."""
    return (
        rows.filter(F.col(TARGET).isNotNull())
        .select(
            DATE,
            TARGET,
            *(side.cast("double").alias(name) for name, side in sides.items())
        )
        .unpivot([DATE, TARGET], list(sides), strategy_col, "side")
        .filter(F.col("side").isNotNull())
        .withColumn("earning", F.col("side") * F.col(TARGET))
    )


def daily_returns(positions_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute position counts, mean return and log return per group and date."""
    daily_df = positions_df.groupBy(*group_cols, DATE).agg(
        F.count("*").alias("n_positions"),
        F.count_if(F.col("side") > 0).alias("n_long"),
        F.count_if(F.col("side") < 0).alias("n_short"),
        exact_mean("earning").alias("avg_return"),
    )
    return daily_df.withColumn("log_return", F.log(1 + F.col("avg_return")))


def compute_scorable_daily_returns(
    positions_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute daily returns, excluding dates with a loss of 100% or more, whose log return is undefined."""
    return daily_returns(positions_df, group_cols).filter(
        F.col("log_return").isNotNull()
    )


def log_return_moments(window: WindowSpec | None = None) -> Column:
    """Return a struct of the count, mean, variance, min and max of log returns over a group or window."""
    agg_funcs = {
        "n": F.count,
        "mean": F.avg,
        "variance": F.var_pop,
        "low": F.min,
        "high": F.max,
    }
    stats = {name: agg_func("log_return") for name, agg_func in agg_funcs.items()}
    return F.struct(
        *(
            (stat if window is None else stat.over(window)).alias(name)
            for name, stat in stats.items()
        )
    )


def with_annualised_metrics(rows: DataFrame) -> DataFrame:
    """Replace ``moments`` with the date count, annualised return and volatility, and information ratio."""
    moments = F.col("moments")
    variance = F.when(moments["low"] < moments["high"], moments["variance"]).when(
        moments["n"] > 0, 0.0
    )
    annual_return = TRADING_DAYS * moments["mean"]
    annual_volatility = F.sqrt(TRADING_DAYS * variance)
    metrics = {
        "n_dates": moments["n"],
        "annual_return": annual_return,
        "annual_volatility": annual_volatility,
        "information_ratio": F.try_divide(annual_return, annual_volatility),
    }
    return rows.withColumns(metrics).drop("moments")


def summarise_performance(
    daily_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate daily returns into counts, annualised return and volatility, and information ratio per group."""
    totals_df = daily_df.groupBy(*group_cols).agg(
        F.zeroifnull(F.sum("n_positions")).alias("n_positions"),
        F.zeroifnull(F.sum(F.col("n_long") + F.col("n_short"))).alias("n_trades"),
        log_return_moments().alias("moments"),
    )
    return with_annualised_metrics(totals_df)


def score_signal(
    rows: DataFrame, group_cols: Sequence[str] = (), **column_names: str
) -> DataFrame:
    """Compute the information ratio of trading on a signal, overall or per group.

    ``column_names`` may override the ``date``, ``entity``, ``signal`` and ``target`` columns.
    """
    summary_df = summarise_performance(
        compute_scorable_daily_returns(
            positions(rows, group_cols, **column_names), group_cols
        ),
        group_cols,
    )
    metric_cols = (
        "n_dates",
        "n_positions",
        "annual_return",
        "annual_volatility",
        "information_ratio",
    )
    return summary_df.select(*group_cols, *metric_cols)


def compare_information_ratios(
    rows: DataFrame, group_col: str, pairs: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Compute one information ratio column per named ``(signal, target)`` pair, by group, in a single pass."""
    pair_structs = [
        F.struct(
            F.lit(name).alias("_ratio"),
            F.col(signal).alias(SIGNAL),
            F.col(target).alias(TARGET),
        )
        for name, (signal, target) in pairs.items()
    ]
    ratios_df = score_signal(
        rows.select(group_col, DATE, ENTITY, F.inline(F.array(*pair_structs))),
        [group_col, "_ratio"],
    )
    ratio = F.col("information_ratio")
    return ratios_df.groupBy(group_col).agg(
        *(F.max(F.when(F.col("_ratio") == name, ratio)).alias(name) for name in pairs)
    )


def with_expanding_ratio(daily_df: DataFrame) -> DataFrame:
    """Add annualised metrics over an expanding window ending on each scored date."""
    expanding_window = Window.orderBy(DATE).rowsBetween(Window.unboundedPreceding, 0)
    return with_annualised_metrics(
        daily_df.withColumn("moments", log_return_moments(expanding_window))
    )


def with_rolling_ratio(
    daily_df: DataFrame, group_cols: Sequence[str], size: int = TRADING_DAYS
) -> DataFrame:
    """Add annualised metrics over a rolling window of the last ``size`` scored dates in each group.

    Spark would recompute a sliding frame for every row. With dates split into blocks of ``size``,
    each frame is a suffix of one block plus a prefix of the next, and both are running aggregates.
    """
    row_index = F.row_number().over(Window.partitionBy(*group_cols).orderBy(DATE)) - 1
    block_window = Window.partitionBy(*group_cols, "block")
    suffix_moments = log_return_moments(
        block_window.orderBy(F.desc(DATE)).rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_moments = log_return_moments(
        block_window.orderBy(DATE).rowsBetween(Window.unboundedPreceding, 0)
    )
    moments_df = (
        daily_df.withColumn("block", F.floor(row_index / size))
        .withColumn("rest", suffix_moments)
        .withColumn("start", prefix_moments)
        .withColumn(
            "rest",
            F.lag("rest", size).over(
                Window.partitionBy(*group_cols).orderBy("block", DATE)
            ),
        )
        .withColumn("moments", _merge_moments(F.col("start"), F.col("rest")))
    )
    return with_annualised_metrics(moments_df.drop("block", "start", "rest"))


def ratio_by_year_span(daily_df: DataFrame) -> DataFrame:
    """Compute annualised metrics for every year range whose first and last years have scored dates."""
    years = F.collect_set(YEAR).over(Window.partitionBy())
    span_window = Window.partitionBy("first_year").orderBy(YEAR)
    span_window = span_window.rangeBetween(Window.unboundedPreceding, 0)
    return with_annualised_metrics(
        daily_df.withColumn(YEAR, F.year(DATE))
        .withColumn("_years", years)
        .withColumn("first_year", F.explode("_years"))
        .filter(F.col("first_year") <= F.col(YEAR))
        .select(
            "first_year",
            F.col(YEAR).alias("last_year"),
            F.sum("n_positions").over(span_window).alias("n_positions"),
            log_return_moments(span_window).alias("moments"),
        )
        .dropDuplicates(["first_year", "last_year"])
    )


def compute_equity_curve(daily_df: DataFrame) -> DataFrame:
    """Compound daily returns into an equity curve starting at 100, with its running peak and drawdown."""
    expanding_window = Window.orderBy(DATE).rowsBetween(Window.unboundedPreceding, 0)
    return (
        daily_df.withColumn(
            "equity", START_EQUITY * F.exp(F.sum("log_return").over(expanding_window))
        )
        .withColumn(
            "peak",
            F.greatest(F.lit(START_EQUITY), F.max("equity").over(expanding_window)),
        )
        .withColumn("drawdown", (F.col("peak") - F.col("equity")) / F.col("peak"))
        .withColumn("worst_drawdown", F.max("drawdown").over(expanding_window))
        .select(DATE, "avg_return", "equity", "peak", "drawdown", "worst_drawdown")
    )


def _merge_moments(left: Column, right: Column) -> Column:
    """Merge the moments of two sets of dates; ``right`` may be empty or null."""
    n = left["n"] + right["n"]
    weight = right["n"] / n
    delta = right["mean"] - left["mean"]
    within_variance = (1 - weight) * left["variance"] + weight * right["variance"]
    merged = F.struct(
        n.alias("n"),
        (left["mean"] + weight * delta).alias("mean"),
        (within_variance + weight * (1 - weight) * delta * delta).alias("variance"),
        F.least(left["low"], right["low"]).alias("low"),
        F.greatest(left["high"], right["high"]).alias("high"),
    )
    return F.when(right["n"] > 0, merged).otherwise(left)
