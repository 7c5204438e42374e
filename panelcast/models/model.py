"""Fitted model wrapper for prediction, feature importance and persistence."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.models.inputs import VECTOR_COLUMN, InputSpec
from panelcast.models.scoring import TreeNode, compute_staged_mse, predict_from_trees
from panelcast.operators.encoding import FeatureLayout
from panelcast.schema import PREDICTION, TARGET
from panelcast.sources import folders

MODEL_FILE = "model.json"
ESTIMATOR_DIR = "estimator"
LABEL = "_label"
FORECAST = "_forecast"
CHANCES = "_chances"
# Column names set on every estimator, keyed by MLlib parameter name.
COLUMN_PARAMETERS = {
    "featuresCol": VECTOR_COLUMN,
    "labelCol": LABEL,
    "predictionCol": FORECAST,
    "probabilityCol": CHANCES,
    "rawPredictionCol": "_margins",
}
SPLIT_PATTERN = re.compile(r"If \(feature (\d+) ")


@dataclass(frozen=True, eq=False)
class Model:
    """An MLlib model with its input spec and training target statistics.

    If there was nothing to fit, ``fitted`` is None and the model predicts the target mean. Trees trained by
    panelcast rather than MLlib are also stored in ``trees``, which is then used for prediction.
    """

    inputs: InputSpec
    fitted: Transformer | None
    n_train: int
    target_mean: float
    target_variance: float
    trees: Sequence[TreeNode] = ()

    @property
    def layout(self) -> FeatureLayout:
        """The layout of the model's feature columns."""
        return self.inputs.layout

    @property
    def n_trees(self) -> int:
        """The number of trees in the ensemble, or 0 if the model is not a tree ensemble."""
        return len(getattr(self.fitted, "treeWeights", ()))

    def predict(
        self,
        rows: DataFrame,
        output_col: str = PREDICTION,
        feature_array: Column | None = None,
    ) -> DataFrame:
        """Add a prediction column, which for classifiers holds the positive-class probability.

        Features are read from ``feature_array`` if given, otherwise from the feature columns.
        """
        if self.fitted is None:
            return rows.withColumn(output_col, F.lit(self.target_mean))
        is_classifier = self.fitted.hasParam("probabilityCol")
        if self.trees:
            feature_array = (
                self.layout.vector() if feature_array is None else feature_array
            )
            return rows.withColumn(
                output_col, predict_from_trees(self.trees, feature_array, is_classifier)
            )
        prediction = (
            vector_to_array(F.col(CHANCES))[1] if is_classifier else F.col(FORECAST)
        )
        scored_df = self.fitted.transform(self.inputs.attach(rows, feature_array))
        return scored_df.withColumn(output_col, prediction).drop(
            *COLUMN_PARAMETERS.values()
        )

    def staged_errors(self, rows: DataFrame, target: str = TARGET) -> list[float]:
        """Return a boosted model's MSE on labelled rows after 0, 1, 2... trees, or [] if there are no rows."""
        labelled_df = rows.withColumn(LABEL, F.col(target).cast("double"))
        (baseline_mse,) = labelled_df.agg(
            F.avg((F.col(LABEL) - self.target_mean) ** 2)
        ).first()
        if baseline_mse is None or self.fitted is None:
            return [] if baseline_mse is None else [baseline_mse]
        if self.trees:
            return [
                baseline_mse,
                *compute_staged_mse(
                    self.trees, labelled_df, self.layout.vector(), F.col(LABEL)
                ),
            ]
        return [
            baseline_mse,
            *self.fitted.evaluateEachIteration(
                self.inputs.attach(labelled_df), "squared"
            ),
        ]

    def split_counts(self) -> list[int]:
        """Count the tree nodes that split on each feature column."""
        counts = [0] * len(self.layout.names)
        column_indices = self.inputs.columns
        for vector_index in SPLIT_PATTERN.findall(
            getattr(self.fitted, "toDebugString", "")
        ):
            counts[column_indices[int(vector_index)]] += 1
        return counts

    def importance(self) -> list[tuple[int, str, int]]:
        """Return (index, name, split count) for each feature column, sorted by split count descending."""
        counts = self.split_counts()
        return sorted(
            zip(range(len(counts)), self.layout.names, counts), key=lambda row: -row[2]
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the MLlib model first, then its metadata (columns, categories and null handling)."""
        if self.fitted:
            PipelineModel([self.fitted]).save(f"{folder}/{ESTIMATOR_DIR}")
        metadata = {
            **vars(self),
            "inputs": self.inputs.to_json(),
            "fitted": self.fitted is not None,
        }
        folders.write_json(spark, f"{folder}/{MODEL_FILE}", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model written by ``save``."""
        metadata = folders.read_json(spark, f"{folder}/{MODEL_FILE}")
        fitted = (
            PipelineModel.load(f"{folder}/{ESTIMATOR_DIR}").stages[0]
            if metadata["fitted"]
            else None
        )
        return cls(
            **{
                **metadata,
                "inputs": InputSpec.from_json(metadata["inputs"]),
                "fitted": fitted,
            }
        )


def add_predictions(rows: DataFrame, **models: Model | None) -> DataFrame:
    """Add one prediction column per model, named after its keyword argument.

    Returns an empty DataFrame if any model is None, meaning it had no training data.
    """
    if not all(models.values()):
        return rows.limit(0).withColumns(
            dict.fromkeys(models, F.lit(None).cast("double"))
        )
    for output_col, model in models.items():
        rows = model.predict(rows, output_col)
    return rows
