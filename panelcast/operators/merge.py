"""Upsert late-arriving and corrected rows into a stored flattened or prepared panel."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.cleaning import (
    REJECTION_REASON,
    collect_months,
    filter_rejected_rows,
    filter_valid_rows,
    with_month,
    with_year,
)
from panelcast.operators.features import PANEL_FEATURES, with_features
from panelcast.operators.flatten import flatten, deduplicate_by_key
from panelcast.operators.prepare import add_features_with_history
from panelcast.operators.segments import salted_join
from panelcast.schema import (
    DATE,
    ENTITY,
    ORIGIN,
    DEFAULT_PANEL_COLUMNS,
    ROW_ID,
    YEAR,
    YEAR_MONTH,
)
from panelcast.sources.folders import materialize, releasing_scratch
from panelcast.sources.upsert_table import UpsertTable

# Origin is part of the sort key, so these values must sort raw rows before updates.
RAW, UPDATE = "raw", "update"
MERGED_PANEL_COLUMNS = replace(DEFAULT_PANEL_COLUMNS, order=(ORIGIN, ROW_ID))


class MergedPanel:
    """A flattened panel of raw rows and their updates, stored under ``path`` and partitioned by year.

    Flattened rows don't record the lineage of filled values, so each updated date and entity is
    recomputed from its source rows, which are partitioned by month. All other rows are left unchanged.
    ``raw_df`` is read only for the initial build; a different raw panel needs a different path.
    """

    def __init__(self, raw_df: DataFrame, path: str) -> None:
        spark = raw_df.sparkSession
        self.raw = raw_df
        self.table = UpsertTable(
            spark, f"{path}/flattened", DEFAULT_PANEL_COLUMNS.group, gathers=False
        )
        self.sources = UpsertTable(
            spark, f"{path}/sources", MERGED_PANEL_COLUMNS.order, YEAR_MONTH
        )
        self.quarantine = UpsertTable(
            spark, f"{path}/quarantine", (ROW_ID,), REJECTION_REASON
        )

    def build(self) -> None:
        """Write the source rows and the flattened panel, unless the panel is already built."""
        if not self.table.batches():
            raw_df = self.raw.withColumn(ORIGIN, F.lit(RAW))
            self.sources.upsert(0, with_month(filter_valid_rows(raw_df)))
            self.table.upsert(
                0,
                with_year(
                    flatten(raw_df, MERGED_PANEL_COLUMNS).withColumn(
                        "touched", F.lit(False)
                    )
                ),
            )

    def merge(self, updates_df: DataFrame) -> None:
        """Recompute and upsert the updated keys. Idempotent, even after an interrupted run."""
        self.build()
        deduplicated_df = deduplicate_by_key(
            updates_df.select(*self.raw.columns), [ROW_ID], [ROW_ID]
        )
        self.quarantine.upsert(
            self.quarantine.next_batch(), filter_rejected_rows(deduplicated_df)
        )
        valid_df = filter_valid_rows(deduplicated_df.withColumn(ORIGIN, F.lit(UPDATE)))
        self.sources.upsert(self.sources.next_batch(), with_month(valid_df))
        with releasing_scratch(updates_df.sparkSession):
            updated_keys_df = materialize(
                filter_valid_rows(
                    updates_df.select(*DEFAULT_PANEL_COLUMNS.group)
                ).distinct()
            )
            source_df = self.sources.read(collect_months(updated_keys_df)).drop(
                YEAR_MONTH
            )
            merged_df = flatten(
                materialize(
                    salted_join(source_df, updated_keys_df, DEFAULT_PANEL_COLUMNS.group)
                ),
                MERGED_PANEL_COLUMNS,
            )
            self.table.upsert(
                self.table.next_batch(),
                with_year(merged_df.withColumn("touched", F.lit(True))),
            )


class IncrementalFeaturePanel:
    """A ``MergedPanel`` with all model features, stored in ``table`` and partitioned by year.

    An update changes its entity's features from its date onward, so those rows are rewritten and flagged
    ``affected``. Only the key and return columns are read from the entity's earlier rows.
    """

    def __init__(self, raw_df: DataFrame, path: str) -> None:
        self.merged = MergedPanel(raw_df, path)
        self.table = UpsertTable(
            raw_df.sparkSession,
            f"{path}/prepared",
            DEFAULT_PANEL_COLUMNS.group,
            gathers=False,
        )

    def refresh(self, updates_df: DataFrame) -> None:
        """Merge the updates and recompute the affected features. Idempotent, even after an interrupted run."""
        with releasing_scratch(updates_df.sparkSession):
            if not self.table.batches():
                self.merged.build()
                prepared_df = with_features(
                    self._flattened(), *PANEL_FEATURES, columns=MERGED_PANEL_COLUMNS
                )
                self.table.upsert(0, prepared_df.withColumn("affected", F.lit(False)))
            self.merged.merge(updates_df)

            start_dates_df = (
                filter_valid_rows(updates_df.select(*DEFAULT_PANEL_COLUMNS.group))
                .groupBy(ENTITY)
                .agg(F.min(DATE).alias("restart"))
            )
            start_dates_df = materialize(start_dates_df)
            (first_year,) = start_dates_df.agg(F.min(F.year("restart"))).first()
            affected_years = [
                year
                for year in self.merged.table.parts()
                if first_year and int(year) >= first_year
            ]
            is_affected = F.col(DATE) >= F.col("restart")
            history_df = salted_join(
                self._flattened(), start_dates_df, [ENTITY]
            ).filter(~is_affected)
            affected_df = salted_join(
                self._flattened(affected_years), start_dates_df, [ENTITY]
            ).filter(is_affected)
            prepared_df = add_features_with_history(
                history_df, affected_df.drop("restart"), MERGED_PANEL_COLUMNS
            )
            self.table.upsert(
                self.table.next_batch(), prepared_df.withColumn("affected", F.lit(True))
            )

    def _flattened(self, years: list[str] | None = None) -> DataFrame:
        return self.merged.table.read(years).drop(YEAR, "touched")
