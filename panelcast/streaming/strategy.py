"""Incrementally update the signal strategy's daily returns from a stream with duplicate and late rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.cleaning import collect_months, with_month, with_year
from panelcast.operators.strategy import daily_returns, positions, with_expanding_ratio
from panelcast.schema import DATE, ENTITY, SIGNAL, TARGET, YEAR
from panelcast.streaming.batches import StreamJob, filter_new_keys


class StrategyStream(StreamJob):
    """Appends new positions to ``positions`` and recomputes the affected dates in ``daily``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.positions = self._table("positions")
        self.daily = self._table("daily", DATE, split_by=YEAR)

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.select(DATE, ENTITY, SIGNAL, TARGET)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        positions_df = with_month(positions(batch_df))
        self.positions.upsert(
            batch_id,
            filter_new_keys(
                positions_df, self.positions, positions_df.columns, batch_id
            ),
        )

        # Safe to broadcast: there is at most one row per calendar date.
        dates_df = batch_df.select(DATE).dropna().distinct()
        affected_df = self.positions.read(collect_months(dates_df)).join(
            F.broadcast(dates_df), DATE, "left_semi"
        )
        self.daily.upsert(batch_id, with_year(daily_returns(affected_df)))

    def current(self) -> DataFrame:
        """Return each date that has a return, with the expanding-window information ratio up to that date."""
        expanding_df = with_expanding_ratio(
            self.daily.read().filter(F.col("log_return").isNotNull())
        )
        return expanding_df.select(
            DATE, "n_positions", "n_dates", "log_return", "information_ratio"
        )
