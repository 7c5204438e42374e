"""Sector-level and market-level returns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.statistics import correlation, exact_mean
from panelcast.operators.matching import get_first_reported_returns
from panelcast.operators.segments import salted_join
from panelcast.schema import DATE, ENTITY, RETURN, ROW_KEY, YEAR

SECTOR = "sector"
UNKNOWN_SECTOR = "unknown"
MIN_COMMON_DATES = 3


def with_sector(returns_df: DataFrame, entities_df: DataFrame) -> DataFrame:
    """Add the sector to raw return rows, using a salted join because they can be heavily skewed by entity."""
    return salted_join(
        returns_df, _sector_lookup(entities_df), [ENTITY], "left"
    ).fillna({SECTOR: UNKNOWN_SECTOR})


def compute_entity_returns(returns_df: DataFrame, entities_df: DataFrame) -> DataFrame:
    """Get the first reported return per entity and date, drop non-finite ones and add the sector."""
    first_reported_df = get_first_reported_returns(
        returns_df.select(*ROW_KEY, RETURN)
    ).dropna(subset=[RETURN])
    return first_reported_df.join(_sector_lookup(entities_df), ENTITY, "left").fillna(
        {SECTOR: UNKNOWN_SECTOR}
    )


def compute_sector_returns(entity_returns_df: DataFrame) -> DataFrame:
    """Compute the size and mean return per date and sector, along with the mean market return."""
    sector_returns_df = entity_returns_df.groupBy(DATE, SECTOR).agg(
        F.count("*").alias("n_in_sector"),
        exact_mean(RETURN).alias("sector_return"),
        F.sum(RETURN).alias("_total"),
    )
    date_window = Window.partitionBy(DATE)
    min_return = F.min("sector_return").over(date_window)
    max_return = F.max("sector_return").over(date_window)
    market_mean = F.sum("_total").over(date_window) / F.sum("n_in_sector").over(
        date_window
    )
    return sector_returns_df.withColumn(
        "market_return",
        F.when(min_return < max_return, market_mean).otherwise(min_return),
    ).drop("_total")


def compute_yearly_correlations(sector_returns_df: DataFrame) -> DataFrame:
    """Compute the correlation of raw and excess-over-market returns per year and sector pair.

    The self-join runs on the output of ``compute_sector_returns`` (one row per date and sector), never on entity rows.
    """

    def select_with_suffix(suffix: str) -> DataFrame:
        return sector_returns_df.select(
            DATE,
            F.col(SECTOR).alias(f"sector_{suffix}"),
            F.col("sector_return").alias(f"return_{suffix}"),
            (F.col("sector_return") - F.col("market_return")).alias(f"excess_{suffix}"),
        )

    def pair_correlation(prefix: str) -> Column:
        return correlation(F.col(f"{prefix}_a"), F.col(f"{prefix}_b"), MIN_COMMON_DATES)

    pairs_df = (
        select_with_suffix("a")
        .join(select_with_suffix("b"), DATE)
        .filter("sector_a < sector_b")
    )
    return pairs_df.groupBy(F.year(DATE).alias(YEAR), "sector_a", "sector_b").agg(
        F.count("*").alias("n_dates"),
        pair_correlation("return").alias("correlation"),
        pair_correlation("excess").alias("excess_correlation"),
    )


def _sector_lookup(entities_df: DataFrame) -> DataFrame:
    return entities_df.select(ENTITY, SECTOR)
