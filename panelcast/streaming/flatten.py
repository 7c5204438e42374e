"""Incrementally flatten a stream of sparse rows into one dense row per date and entity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.models.model import Model
from panelcast.operators.cleaning import (
    REJECTION_REASON,
    filter_rejected_rows,
    filter_valid_rows,
    with_month,
)
from panelcast.operators.segments import repartition_by_row_count
from panelcast.schema import DEFAULT_PANEL_COLUMNS, ROW_ID, TARGET, VALUE_COLUMNS
from panelcast.sources.folders import materialize
from panelcast.streaming.batches import StreamJob, union_with_stored


class FlattenStream(StreamJob):
    """Maintains in ``groups`` each column's non-null value with the lowest ``row_id`` seen so far.

    Each value is stored with the ID of its source row. Incoming rows and stored groups then share
    a schema, so a single aggregation merges them regardless of arrival order.
    """

    def __init__(
        self, spark: SparkSession, folder: str, values: Sequence[str] = VALUE_COLUMNS
    ) -> None:
        super().__init__(spark, folder)
        self.values = values
        self.groups = self._table("groups", *DEFAULT_PANEL_COLUMNS.group)
        self.quarantine = self._table("quarantine", split_by=REJECTION_REASON)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.upsert(batch_id, filter_rejected_rows(batch_df))
        state_exprs = self._state_columns()
        row_state_df = repartition_by_row_count(
            filter_valid_rows(batch_df), batch_df.count(), DEFAULT_PANEL_COLUMNS.group
        ).selectExpr(
            *DEFAULT_PANEL_COLUMNS.group,
            *(f"{row_expr} AS {name}" for name, (row_expr, _) in state_exprs.items()),
        )
        aggregations = (
            F.expr(f"{merge_expr} AS {name}")
            for name, (_, merge_expr) in state_exprs.items()
        )
        updated_df = (
            union_with_stored(row_state_df, self.groups, batch_id)
            .groupBy(*DEFAULT_PANEL_COLUMNS.group)
            .agg(*aggregations)
        )
        self.groups.upsert(batch_id, self._finish(with_month(updated_df)))

    def _hold(self, prepared_df: DataFrame) -> DataFrame:
        # Spark's cache uses four bytes per null, so cached sparse rows are many times larger than their files.
        return materialize(prepared_df)

    def _state_columns(self) -> dict[str, tuple[str, str]]:
        """Map each state column to its per-row SQL expression and the SQL aggregate that merges it."""
        state_exprs = {
            "first_row_id": (ROW_ID, "min(first_row_id)"),
            "n_rows": ("1L", "sum(n_rows)"),
        }
        if TARGET in self.values:
            state_exprs["low_target"] = (TARGET, "min(low_target)")
            state_exprs["high_target"] = (TARGET, "max(high_target)")
            state_exprs["restated"] = (
                "false",
                "coalesce(min(low_target) < max(high_target), false)",
            )
        for name in self.values:
            state_exprs[name] = (name, f"min_by({name}, {name}_row)")
            state_exprs[f"{name}_row"] = (
                f"if({name} IS NULL, NULL, {ROW_ID})",
                f"min({name}_row)",
            )
        return state_exprs

    def _finish(self, updated_df: DataFrame) -> DataFrame:
        return updated_df


class ScoringStream(FlattenStream):
    """Flattens a model's features and rescores each group whenever it is updated."""

    def __init__(self, spark: SparkSession, folder: str, model: Model) -> None:
        super().__init__(spark, folder, model.layout.numeric)
        self.model = model

    def _finish(self, updated_df: DataFrame) -> DataFrame:
        return self.model.predict(updated_df)
