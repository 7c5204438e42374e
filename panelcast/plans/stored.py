"""The flattened and prepared panels, cached as Parquet tables and shared across jobs.

Each table is built on first use and keyed by a fingerprint of the raw panel's files. With a
``work_dir`` the cache persists across Spark applications; otherwise it is scoped to the current one.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelcast.operators.cleaning import with_year
from panelcast.operators.features import PANEL_FEATURES, with_features
from panelcast.operators.flatten import flatten
from panelcast.schema import SCORES, YEAR
from panelcast.session import wide_rows
from panelcast.sources import folders
from panelcast.sources.tables import read_feature_sets, read_table, table_path

FULL_FEATURE_SET = "all_families"
SCHEMA_FILE = "_schema.json"


@dataclass(frozen=True)
class StoredPanel:
    """A table partitioned by year, with the fingerprint of its source data."""

    rows: DataFrame
    version: str


def get_or_build_flattened_panel(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    rebuild: bool = False,
) -> StoredPanel:
    """Return the flattened panel with a year column, building and caching it if needed."""
    cache = _PanelCache.of(spark, data_dir, work_dir, "flattened_panel")
    return cache.get_or_build(lambda: _flatten_raw(spark, data_dir), rebuild)


def load_flattened_rows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the flattened panel for a single read. On a cache miss, compute only what the query needs."""
    cached_panel = _PanelCache.of(spark, data_dir, work_dir, "flattened_panel").get()
    return cached_panel.rows if cached_panel else _flatten_raw(spark, data_dir)


def get_or_build_prepared_panel(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    rebuild: bool = False,
) -> StoredPanel:
    """Return the flattened panel with all model features, building and caching it if needed."""
    cache = _PanelCache.of(spark, data_dir, work_dir, "prepared_panel")
    return cache.get_or_build(
        lambda: _prepare_flattened(spark, data_dir, work_dir, rebuild), rebuild
    )


def load_prepared_rows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the prepared panel for a single read. On a cache miss, compute it without caching the result."""
    cached_panel = _PanelCache.of(spark, data_dir, work_dir, "prepared_panel").get()
    return (
        cached_panel.rows
        if cached_panel
        else _prepare_flattened(spark, data_dir, work_dir)
    )


def read_all_features(spark: SparkSession, data_dir: str) -> tuple[str, ...]:
    """Return the feature names in the feature set that includes every score family."""
    return read_feature_sets(spark, data_dir).get(FULL_FEATURE_SET, ())


def _flatten_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_year(flatten(read_table(spark, data_dir, "panel_raw")))


def _prepare_flattened(
    spark: SparkSession, data_dir: str, work_dir: str | None, rebuild: bool = False
) -> DataFrame:
    return with_features(
        get_or_build_flattened_panel(spark, data_dir, work_dir, rebuild).rows.drop(
            YEAR
        ),
        *PANEL_FEATURES,
    )


def _disable_dictionary_options(df: DataFrame) -> dict[str, bool]:
    """Return Parquet options that disable dictionary encoding for high-cardinality returns and derived features."""
    continuous_cols = (
        name for name, dtype in df.dtypes if dtype == "double" and name not in SCORES
    )
    return {f"parquet.enable.dictionary#{name}": False for name in continuous_cols}


@dataclass(frozen=True)
class _PanelCache:
    """On-disk cache holding the builds of one panel for one version of the raw data."""

    spark: SparkSession
    folder: str
    version: str

    @classmethod
    def of(
        cls, spark: SparkSession, data_dir: str, work_dir: str | None, panel_name: str
    ) -> Self:
        version = folders.fingerprint_table(spark, table_path(data_dir, "panel_raw"))
        return cls(
            spark,
            f"{work_dir or folders.get_session_folder(spark)}/{panel_name}/{version}",
            version,
        )

    def get(self) -> StoredPanel | None:
        path = folders.find_latest_complete_attempt(
            self.spark, self.folder, SCHEMA_FILE
        )
        if path is None:
            return None
        schema = StructType.fromJson(
            folders.read_json(self.spark, f"{path}/{SCHEMA_FILE}")
        )
        return StoredPanel(self.spark.read.schema(schema).parquet(path), self.version)

    def get_or_build(
        self, build_fn: Callable[[], DataFrame], rebuild: bool
    ) -> StoredPanel:
        if not rebuild and (cached_panel := self.get()):
            return cached_panel
        with wide_rows(self.spark):
            path = f"{self.folder}/{folders.generate_unique_name()}"
            df = build_fn()
            df.write.options(**_disable_dictionary_options(df)).partitionBy(
                YEAR
            ).parquet(path)
        folders.write_json(self.spark, f"{path}/{SCHEMA_FILE}", df.schema.jsonValue())
        return self.get()
