"""Base class and helpers shared by the streaming jobs.

These jobs accept arbitrarily late rows, so their state can't expire. State lives in the stored
tables rather than in executor memory, and each micro-batch reads only the months it affects.
A micro-batch reads the tables as of the previous batch and commits under its own batch ID, so
processing is idempotent when Spark replays a batch after a restart.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from panelcast.operators.cleaning import collect_months
from panelcast.schema import YEAR_MONTH
from panelcast.sources.folders import releasing_scratch
from panelcast.sources.upsert_table import UpsertTable


class StreamJob(ABC):
    """Base class for jobs that merge micro-batches into tables under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the tables."""

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start the streaming query from its last checkpoint, with the given Spark trigger."""
        writer = stream_df.writeStream.foreachBatch(self._handle)
        writer = writer.trigger(**trigger) if trigger else writer
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        """Preprocess a micro-batch for ``process``. The result is cached, so it is computed only once."""
        return batch_df

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        with releasing_scratch(self.spark):
            prepared_df = self._hold(self.prepare(batch_df))
            try:
                self.process(prepared_df, batch_id)
            finally:
                prepared_df.unpersist()

    def _hold(self, prepared_df: DataFrame) -> DataFrame:
        return prepared_df.persist()

    def _table(self, name: str, *keys: str, split_by: str = YEAR_MONTH) -> UpsertTable:
        return UpsertTable(self.spark, f"{self.folder}/{name}", keys, split_by)


def union_with_stored(df: DataFrame, table: UpsertTable, batch_id: int) -> DataFrame:
    """Union ``df`` with the rows stored for the same keys before this batch."""
    if not table.batches(before=batch_id):
        return df
    keys = list(table.keys)
    stored_df = table.read(collect_months(df), before=batch_id)
    matched_df = stored_df.join(df.select(*keys).distinct(), keys, "left_semi")
    return df.unionByName(matched_df.select(*df.columns))


def filter_new_keys(
    df: DataFrame, table: UpsertTable, keys: Sequence[str], batch_id: int
) -> DataFrame:
    """Return the rows of ``df`` whose keys were not in the table before this batch."""
    if not table.batches(before=batch_id):
        return df
    return df.join(
        table.read(collect_months(df), before=batch_id), list(keys), "left_anti"
    )
