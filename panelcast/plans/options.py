"""The four model run types and their user-configurable options."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from panelcast.models.runs import PREDICTION_TYPES, RunSpec
from panelcast.models.specs import Learner, ModelSpec
from panelcast.operators.cleaning import nullify_non_finite, with_year
from panelcast.operators.encoding import numeric_features
from panelcast.operators.selection import Years, build_split_condition
from panelcast.plans.defaults import (
    DIRECTION_SETTINGS,
    FORECAST_SETTINGS,
    TEST_SETTINGS,
    TEST_YEARS,
    TRAIN_YEARS,
)
from panelcast.plans.stored import (
    StoredPanel,
    read_all_features,
    get_or_build_prepared_panel,
)
from panelcast.schema import ROW_ID, SCORING_COLUMNS, TARGET, YEAR
from panelcast.sources.folders import fingerprint_table

# "test" and "direction" runs evaluate their predictions against labels; "eval" and "train" runs do not.
DEFAULT_LEARNERS = {
    "test": TEST_SETTINGS,
    "eval": FORECAST_SETTINGS,
    "train": FORECAST_SETTINGS,
    "direction": DIRECTION_SETTINGS,
}


@dataclass(frozen=True)
class RunOptions:
    """User overrides for a model run. Unset options fall back to the job's defaults.

    ``table`` is the path of a Parquet table to use instead of the prepared panel. ``train_rule`` and
    ``test_rule`` are SQL predicates that replace the split's year filter. ``carry`` lists passthrough
    columns to output with the predictions. ``learner`` is a ``Boosting`` or any MLlib estimator.
    """

    table: str | None = None
    target: str = TARGET
    features: Sequence[str] | None = None
    train_rule: str | None = None
    test_rule: str | None = None
    carry: Sequence[str] = ()
    remove_outliers: bool = False
    learner: Learner | None = None

    def panel(
        self, spark: SparkSession, data_dir: str, work_dir: str | None
    ) -> StoredPanel:
        """Load the input data: ``table`` if set, otherwise the prepared panel."""
        if self.table is None:
            return get_or_build_prepared_panel(spark, data_dir, work_dir)
        return StoredPanel(
            _with_scoring_columns(spark.read.parquet(self.table)),
            fingerprint_table(spark, self.table),
        )

    def carried(self, df: DataFrame) -> list[StructField]:
        """Return the schema fields of the ``carry`` columns, without duplicates."""
        return [df.schema[name] for name in dict.fromkeys(self.carry)]

    def spec(
        self,
        run_type: str,
        df: DataFrame,
        data_dir: str,
        labels: Mapping[str, str] | None = None,
        train_years: Years = TRAIN_YEARS,
        test_years: Years = TEST_YEARS,
    ) -> RunSpec:
        """Build the spec for a ``DEFAULT_LEARNERS`` run type. Raise ``ValueError`` if an option is invalid for ``df``."""
        if unknown_cols := [
            name
            for name in (*(self.features or ()), *self.carry)
            if name not in df.columns
        ]:
            raise ValueError(f"unknown columns {unknown_cols}")
        if not numeric_features(df, [self.target]):
            raise ValueError(f"the target {self.target!r} is not a numeric column")
        features = (
            read_all_features(df.sparkSession, data_dir)
            if self.features is None
            else self.features
        )
        train_filter = build_split_condition(
            df, self.train_rule, train_years, self.target
        )
        should_predict = run_type != "train" or self.test_rule
        return RunSpec(
            ModelSpec(
                features,
                train_filter,
                self.learner or DEFAULT_LEARNERS[run_type],
                self.target,
                run_type == "direction",
            ),
            (
                build_split_condition(df, self.test_rule, test_years, self.target)
                if should_predict
                else None
            ),
            labels or {},
            labelled=run_type in ("test", "direction"),
            remove_outliers=self.remove_outliers,
            carry=self.carry,
        )


def _with_scoring_columns(df: DataFrame) -> DataFrame:
    """Cast scoring columns, add the year if absent and nullify non-finite values.

    Missing scoring columns are added as null, so ratios that depend on them are also null.
    """
    if ROW_ID not in df.columns:
        raise ValueError(f"the table needs a column {ROW_ID} that tells its rows apart")
    scoring_cols = {
        name: F.col(name) if name in df.columns else F.lit(None)
        for name in SCORING_COLUMNS
    }
    typed_df = df.withColumns(
        {
            name: column.try_cast(PREDICTION_TYPES[name])
            for name, column in scoring_cols.items()
        }
    )
    return nullify_non_finite(typed_df if YEAR in df.columns else with_year(typed_df))
