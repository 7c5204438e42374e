"""Run configurations, loaded from the ``run_configs`` table or from a file."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession

from panelcast.schema import TARGET
from panelcast.sources.tables import MAX_SETTINGS_ROWS, collect_at_most, read_table

try:
    import yaml
except ImportError:
    yaml = None


@dataclass(frozen=True)
class RunConfiguration:
    """Settings for the preparation and evaluation steps of a run.

    ``train_rule`` and ``test_rule`` are SQL predicates on the prepared panel that override that split's
    years. ``features`` overrides the scenarios. ``run_mode`` is "test", or "eval" to forecast unlabeled
    rows. ``table`` names a Parquet table to use instead of the prepared panel, ``carry`` lists passthrough
    columns to store with the forecasts, and ``boosting`` overrides the mode's ``Boosting`` settings.
    """

    config_name: str
    build_prepare: bool | None = False
    build_eval: bool | None = True
    run_mode: str | None = "test"
    train_years: Sequence[str] | None = None
    test_years: Sequence[str] | None = None
    features: Sequence[str] | None = None
    train_rule: str | None = None
    test_rule: str | None = None
    target: str = TARGET
    remove_outliers: bool = False
    table: str | None = None
    carry: Sequence[str] = ()
    boosting: Mapping[str, float] | None = None

    @property
    def sides(self) -> dict[str, tuple[str | None, Sequence[str] | None]]:
        """The SQL predicate and years for the train and test splits."""
        return {
            "train": (self.train_rule, self.train_years),
            "test": (self.test_rule, self.test_years),
        }


def read_configurations(spark: SparkSession, data_dir: str) -> list[RunConfiguration]:
    """Read the configurations in the ``run_configs`` table, sorted by name."""
    configs_df = read_table(spark, data_dir, "run_configs")
    rows = collect_at_most(configs_df, MAX_SETTINGS_ROWS, "configurations")
    return sorted(
        (RunConfiguration(**row.asDict()) for row in rows), key=lambda c: c.config_name
    )


def load_configurations(path: str) -> list[RunConfiguration]:
    """Load one configuration or a list of them from a JSON or YAML file. YAML requires PyYAML."""
    config_path = Path(path)
    if config_path.suffix != ".json" and yaml is None:
        raise ValueError(f"{path} is not a .json file, and PyYAML is not installed")
    content = (json.loads if config_path.suffix == ".json" else yaml.safe_load)(
        config_path.read_text()
    )
    entries = content if isinstance(content, list) else [content]
    return [
        RunConfiguration(**{"config_name": config_path.stem, **entry})
        for entry in entries
    ]
