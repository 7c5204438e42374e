"""Quantile portfolios formed by ranking each date's forecasts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.segments import SEGMENT, GroupSegmenter
from panelcast.schema import TARGET

PORTFOLIO = "portfolio"


def compute_portfolio_returns(
    scored_df: DataFrame, segmenter: GroupSegmenter, n_portfolios: int
) -> DataFrame:
    """Compute ``n_positions`` and ``log_return`` per group and ``portfolio``, where 1 holds the lowest values.

    ``segmenter`` supplies the grouping keys and must be ordered by the column to rank. Ties get their average
    rank and so fall in the same portfolio. Portfolios that lose 100% or more are dropped.
    """
    value_counts_df = scored_df.groupBy(*segmenter.keys, *segmenter.order).agg(
        F.count("*").alias("n"),
        F.sum(TARGET).alias("total"),
        F.min(TARGET).alias("low"),
        F.max(TARGET).alias("high"),
    )
    # The average rank minus 0.5 is n_below + n / 2; doubling it keeps the arithmetic in exact integers.
    portfolio = F.expr(
        f"int(1 + {n_portfolios} * (2 * n_below + n) DIV (2 * n_group)) AS {PORTFOLIO}"
    )
    mean_return = F.when(
        F.min("low") < F.max("high"), F.sum("total") / F.sum("n")
    ).otherwise(F.min("low"))
    return (
        _with_ranks(value_counts_df, segmenter)
        .groupBy(*segmenter.keys, portfolio)
        .agg(
            F.sum("n").alias("n_positions"), F.log(1 + mean_return).alias("log_return")
        )
        .filter(F.col("log_return").isNotNull())
    )


def _with_ranks(value_counts_df: DataFrame, segmenter: GroupSegmenter) -> DataFrame:
    """Add the count of lower-ranked rows (``n_below``) and the group size (``n_group``), segment by segment."""
    ranked_df = _with_cumulative_counts(
        segmenter.assign(value_counts_df),
        segmenter.partition,
        segmenter.order,
        "n_below",
        "n_group",
    )
    if not segmenter.is_split:
        return ranked_df
    segment_sizes_df = (
        segmenter.assign(value_counts_df.filter(segmenter.is_long))
        .groupBy(*segmenter.partition)
        .agg(F.sum("n").alias("n"))
    )
    offsets_df = _with_cumulative_counts(
        segment_sizes_df, segmenter.keys, [SEGMENT], "_before", "_all"
    ).drop("n")
    group_count_exprs = {
        "n_below": F.col("n_below") + F.zeroifnull("_before"),
        "n_group": F.coalesce("_all", "n_group"),
    }
    return ranked_df.join(
        F.broadcast(offsets_df), segmenter.partition, "left"
    ).withColumns(group_count_exprs)


def _with_cumulative_counts(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    preceding_col: str,
    total_col: str,
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_cols)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            preceding_col: F.zeroifnull(F.sum("n").over(preceding_window)),
            total_col: F.sum("n").over(full_window),
        }
    )
