"""Gradient-boosted trees: MLlib's, with an L2 penalty on the leaves."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import Estimator, Transformer
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from panelcast.models.model import COLUMN_PARAMETERS
from panelcast.models.scoring import TreeNode
from panelcast.sources.folders import releasing_scratch, write_bytes, write_text
from panelcast.sources.tables import to_parquet_bytes

# Per loss, its estimator and an upper bound on its second derivative.
LOSSES = {"squared": (GBTRegressor, 1.0), "logistic": (GBTClassifier, 0.25)}
# The running forecasts are written to the shared folder after so many trees.
CHECKPOINT_TREES = 5
# The node table of a saved MLlib tree ensemble.
NODE_SCHEMA = """
    treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>,
    rawCount: long, gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>
"""


@dataclass(frozen=True)
class Boosting:
    """How trees are boosted. ``loss`` is "squared", or "logistic" for a 0/1 target.

    Every tree sees all rows and columns and is grown on what the trees before it leave. The first
    takes a full step, in place of a constant; the others are shrunk by ``learning_rate``.
    """

    n_trees: int = 300
    depth: int = 5
    learning_rate: float = 0.1
    l2: float = 0.0
    min_leaf_rows: int = 20
    n_bins: int = 255
    loss: str = "squared"
    seed: int = 0

    def __post_init__(self) -> None:
        if self.loss not in LOSSES:
            raise ValueError(f"unknown loss {self.loss!r}")
        if not (0 < self.learning_rate <= 1 and self.l2 >= 0 and self.n_bins >= 2):
            raise ValueError("need a rate in (0, 1], l2 >= 0 and at least two bins")
        if min(self.n_trees, self.depth, self.min_leaf_rows) < 1:
            raise ValueError("counts of trees, levels and rows must be positive")

    def estimator(self) -> Estimator:
        """The MLlib estimator. Its gradients are twice the residuals, so its step is half the rate."""
        return LOSSES[self.loss][0](
            maxIter=self.n_trees,
            maxDepth=self.depth,
            stepSize=self.learning_rate / 2,
            minInstancesPerNode=self.min_leaf_rows,
            maxBins=self.n_bins,
            checkpointInterval=CHECKPOINT_TREES,
            seed=self.seed,
        )

    def penalise(self, spark: SparkSession, trees: Transformer) -> Transformer:
        """The same trees with each leaf's ``sum / n`` replaced by ``sum / (n + l2)``.

        MLlib has no such penalty, so it is applied to the node table of the saved model, and the result
        is again an MLlib model. It plays no part in choosing the splits.
        """
        if not self.l2:
            return trees
        with releasing_scratch(spark) as folder:
            trees.save(f"{folder}/fitted")
            nodes = spark.read.parquet(f"{folder}/fitted/data")
            node = F.col("nodeData")
            (mean,) = (
                nodes.filter("treeID = 0 AND nodeData.id = 0")
                .select("nodeData.prediction")
                .first()
            )
            centre = F.when(F.col("treeID") == 0, mean).otherwise(0.0)
            kept = node["rawCount"] / (
                node["rawCount"] + self.l2 / LOSSES[self.loss][1]
            )
            shrunk = node.withField(
                "prediction", centre + kept * (node["prediction"] - centre)
            )
            nodes.withColumn("nodeData", shrunk).write.parquet(
                f"{folder}/penalised/data"
            )
            for part, form in (("metadata", "text"), ("treesMetadata", "parquet")):
                spark.read.load(f"{folder}/fitted/{part}", form).write.save(
                    f"{folder}/penalised/{part}", form
                )
            return type(trees).load(f"{folder}/penalised")


class Node(NamedTuple):
    """A leaf's ``value``, or a split whose first child takes the rows at or below the threshold."""

    value: float
    n_rows: int
    column: int = -1
    threshold: float = 0.0
    children: tuple["Node", ...] = ()

    @property
    def gain(self) -> float:
        """The variance of the children's values over the node's rows."""
        return (
            sum(
                child.n_rows * (child.value - self.value) ** 2
                for child in self.children
            )
            / self.n_rows
        )

    def branch(self) -> TreeNode:
        """The tree from here down, with only what a forecast needs."""
        return (
            [self.column, float(self.threshold), *map(Node.branch, self.children)]
            if self.children
            else self.value
        )


def build_gbt_model(
    spark: SparkSession, roots: Sequence[Node], n_columns: int, classifies: bool = False
) -> Transformer:
    """The MLlib model that adds up the given trees, made by way of its saved form."""

    def described(kind: str, **sizes: int) -> str:
        package = "classification" if "Classification" in kind else "regression"
        origin = {
            "class": f"org.apache.spark.ml.{package}.{kind}",
            "uid": kind,
            "sparkVersion": spark.version,
        }
        parameters = {"paramMap": {}, "defaultParamMap": {"impurity": "variance"}}
        return json.dumps({**origin, "timestamp": 0, **parameters, **sizes})

    nodes = []
    for tree, root in enumerate(roots):
        ordered = [root]
        for number, node in enumerate(ordered):
            children = (len(ordered), len(ordered) + 1) if node.children else (-1, -1)
            split = (node.column, [node.threshold], -1)
            moments = [node.n_rows * node.value**power for power in range(3)]
            nodes.append(
                (
                    tree,
                    (
                        number,
                        node.value,
                        0.0,
                        moments,
                        node.n_rows,
                        node.gain,
                        *children,
                        split,
                    ),
                )
            )
            ordered += node.children
    trees = [
        (tree, described("DecisionTreeRegressionModel"), 1.0)
        for tree in range(len(roots))
    ]
    ensemble = GBTClassificationModel if classifies else GBTRegressionModel
    model = described(ensemble.__name__, numFeatures=n_columns, numTrees=len(roots))
    with releasing_scratch(spark) as folder:
        write_bytes(
            spark, f"{folder}/data/part-0", to_parquet_bytes(nodes, NODE_SCHEMA)
        )
        write_bytes(
            spark,
            f"{folder}/treesMetadata/part-0",
            to_parquet_bytes(trees, "_1 int, _2 string, _3 double"),
        )
        write_text(spark, f"{folder}/metadata/part-0", model)
        return with_internal_columns(ensemble.load(folder))


def with_internal_columns[T: (Estimator, Transformer)](stage: T) -> T:
    """A copy of an estimator or model that reads and writes the library's columns."""
    names = COLUMN_PARAMETERS.items()
    return stage.copy(
        {stage.getParam(name): column for name, column in names if stage.hasParam(name)}
    )
