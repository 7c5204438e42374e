"""Incrementally update monthly forecast error metrics from streams of forecasts and returns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.dates import month_start
from panelcast.operators.cleaning import collect_months, filter_valid_rows, with_month
from panelcast.operators.matching import (
    FORECAST_ID,
    MODEL_NAME,
    deduplicate_forecasts,
    get_first_reported_returns,
)
from panelcast.operators.segments import salted_join
from panelcast.schema import (
    DATE,
    DEFAULT_PANEL_COLUMNS,
    PREDICTION,
    ROW_KEY,
    TARGET,
    YEAR,
    YEAR_MONTH,
)
from panelcast.streaming.batches import StreamJob, filter_new_keys, union_with_stored

MONTH = "month_start"


def union_feeds(forecasts_df: DataFrame, returns_df: DataFrame) -> DataFrame:
    """Union the two streams so that a single checkpoint tracks the progress of both."""
    return forecasts_df.unionByName(returns_df, allowMissingColumns=True)


class ForecastErrorStream(StreamJob):
    """Stores the forecasts and returns from ``union_feeds`` and recomputes the affected months in ``monthly``.

    A stream-stream join can't be used: an outcome is replaced when a row with a lower ID arrives.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.forecasts = self._table("forecasts")
        self.outcomes = self._table("outcomes", *DEFAULT_PANEL_COLUMNS.group)
        self.monthly = self._table("monthly", MODEL_NAME, MONTH, split_by=YEAR)

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.filter(F.col(DATE).isNotNull()).select(
            FORECAST_ID, MODEL_NAME, *ROW_KEY, PREDICTION, TARGET
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        is_forecast = F.col(FORECAST_ID).isNotNull()
        batch_forecasts_df = with_month(
            deduplicate_forecasts(batch_df.filter(is_forecast), PREDICTION)
        )
        self.forecasts.upsert(
            batch_id,
            filter_new_keys(
                batch_forecasts_df, self.forecasts, [FORECAST_ID], batch_id
            ),
        )
        batch_returns_df = filter_valid_rows(
            batch_df.filter(~is_forecast).select(*ROW_KEY, TARGET)
        )
        self.outcomes.upsert(
            batch_id,
            with_month(
                get_first_reported_returns(
                    union_with_stored(batch_returns_df, self.outcomes, batch_id)
                )
            ),
        )

        months = collect_months(batch_df)
        forecasts_df = self.forecasts.read(months)
        outcomes_df = self.outcomes.read(months).drop(YEAR_MONTH)
        joined_df = salted_join(
            forecasts_df, outcomes_df, DEFAULT_PANEL_COLUMNS.group, "left", FORECAST_ID
        )
        error = F.col(PREDICTION) - F.col(TARGET)
        metrics_df = joined_df.groupBy(
            MODEL_NAME, month_start(DATE).alias(MONTH), F.year(DATE).alias(YEAR)
        ).agg(
            F.count("*").alias("n_forecasts"),
            F.count(error).alias("n_scored"),
            F.avg(error).alias("bias"),
            F.avg(F.abs(error)).alias("mae"),
            F.avg(error * error).alias("mse"),
        )
        self.monthly.upsert(batch_id, metrics_df)

    def current(self) -> DataFrame:
        """Return the current error metrics per model and month."""
        return self.monthly.read().drop(YEAR)
