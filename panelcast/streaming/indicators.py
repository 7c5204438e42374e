"""Incrementally update prices and indicators per entity from a stream of returns."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.operators import features
from panelcast.operators.cleaning import filter_valid_rows
from panelcast.operators.segments import salted_join
from panelcast.operators.series import RESUME_PREFIX
from panelcast.schema import DATE, ENTITY, RETURN, ROW_ID, ROW_KEY
from panelcast.sources.folders import materialize
from panelcast.streaming.batches import StreamJob

INDICATOR_FEATURES = (
    features.add_price,
    features.add_bands,
    features.add_relative_strength,
    features.add_trend_flags,
)
INPUT_COLUMNS = (*ROW_KEY, RETURN)
# A series can be resumed from one row's state columns plus enough warm-up rows for the longest window.
STATE_COLUMNS = (
    features.LOG_GROWTH,
    *(
        name
        for size in features.SMOOTHING_WINDOW_SIZES
        for name in features.rsi_state_columns(size)
    ),
    *(f"rsi_{features.PRICE}_{size}" for size in features.SMOOTHING_WINDOW_SIZES),
)
WARMUP_ROWS = features.BAND_WINDOW_SIZE - 1
# Each table partition holds one year of one entity bucket. Its ID is year * N_BUCKETS + bucket.
PARTITION_COLUMN = "part"
N_BUCKETS = 16


class IndicatorStream(StreamJob):
    """Recomputes each entity in ``indicators`` only from its earliest date in the batch onward.

    ``year_ends`` stores a copy of the last rows per entity and year. A batch therefore reads only its
    entities' buckets, and only ``year_ends`` for the years before each bucket's earliest incoming row.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.indicators = self._table("indicators", ROW_ID, split_by=PARTITION_COLUMN)
        self.year_ends = self._table(
            "year_ends", ENTITY, PARTITION_COLUMN, split_by=PARTITION_COLUMN
        )

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        return filter_valid_rows(batch_df.select(*INPUT_COLUMNS)).withColumn(
            "is_settled", F.lit(False)
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.indicators.batches(before=batch_id):
            input_df = batch_df.unionByName(
                self._affected_rows(batch_df, batch_id), allowMissingColumns=True
            )
            indicators_df = materialize(_with_indicators(materialize(input_df)))
            self.indicators.upsert(
                batch_id,
                indicators_df.filter("NOT is_settled").drop("is_settled", "restart"),
            )
            affected_years_df = indicators_df.filter(
                ~F.col("is_settled") | (F.year(DATE) == F.year("restart"))
            )
        else:
            self.indicators.upsert(
                batch_id, _with_indicators(batch_df).drop("is_settled")
            )
            affected_years_df = self.indicators.read()
        self.year_ends.upsert(
            batch_id,
            _get_warmup_rows(affected_years_df, ENTITY, PARTITION_COLUMN).select(
                *INPUT_COLUMNS, *STATE_COLUMNS, PARTITION_COLUMN
            ),
        )

    def current(self) -> DataFrame:
        """Return all rows processed so far with their indicators."""
        df = self.indicators.read()
        return df.select(
            *ROW_KEY,
            *features.get_added_columns(
                df, df.select(*INPUT_COLUMNS, PARTITION_COLUMN)
            ),
        )

    def _affected_rows(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the stored rows from each entity's ``restart`` date onward, plus warm-up rows with the prior state."""
        restart_dates_df = materialize(
            batch_df.groupBy(ENTITY).agg(F.min(DATE).alias("restart"))
        )
        min_partition_by_bucket = dict(
            restart_dates_df.groupBy(_entity_bucket())
            .agg(F.min(_partition_id("restart")))
            .collect()
        )
        partitions = {
            partition
            for partition in map(int, self.indicators.parts(before=batch_id))
            if partition % N_BUCKETS in min_partition_by_bucket
        }
        affected_partitions = {
            partition
            for partition in partitions
            if partition >= min_partition_by_bucket[partition % N_BUCKETS]
        }
        recent_df = self.indicators.read(affected_partitions, before=batch_id).select(
            *INPUT_COLUMNS, *STATE_COLUMNS
        )
        year_ends_df = self.year_ends.read(
            partitions - affected_partitions, before=batch_id
        ).drop(PARTITION_COLUMN)
        history_df = salted_join(
            recent_df.unionByName(year_ends_df), restart_dates_df, [ENTITY]
        )
        history_df = history_df.withColumn("is_settled", F.col(DATE) < F.col("restart"))

        is_oldest = F.col("age") == F.max("age").over(Window.partitionBy(ENTITY))
        resume_columns = (
            F.when(is_oldest, F.col(name)).alias(RESUME_PREFIX + name)
            for name in STATE_COLUMNS
        )
        warmup_df = _get_warmup_rows(history_df.filter("is_settled"), ENTITY).select(
            *INPUT_COLUMNS, "is_settled", "restart", *resume_columns
        )
        recompute_df = history_df.filter("NOT is_settled").select(
            *INPUT_COLUMNS, "is_settled"
        )
        return warmup_df.unionByName(recompute_df, allowMissingColumns=True)


def _with_indicators(df: DataFrame) -> DataFrame:
    indicators_df = features.build_return_series(df, *INDICATOR_FEATURES).close()
    temp_columns = [
        name
        for name in indicators_df.columns
        if name.startswith("_") and name not in STATE_COLUMNS
    ]
    return indicators_df.drop(*temp_columns).withColumn(
        PARTITION_COLUMN, _partition_id(DATE)
    )


def _entity_bucket() -> Column:
    return F.pmod(F.xxhash64(ENTITY), F.lit(N_BUCKETS))


def _partition_id(date_column: str) -> Column:
    return F.year(date_column) * N_BUCKETS + _entity_bucket()


def _get_warmup_rows(df: DataFrame, *keys: str) -> DataFrame:
    latest_first_window = Window.partitionBy(*keys).orderBy(
        F.desc(DATE), F.desc(ROW_ID)
    )
    return df.withColumn("age", F.row_number().over(latest_first_window)).filter(
        F.col("age") <= WARMUP_ROWS
    )
