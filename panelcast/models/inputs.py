"""Assemble MLlib feature vectors from a layout's null-filled columns and rare-value indicators."""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.operators.encoding import FeatureLayout

VECTOR_COLUMN = "_vector"
# Fill value for tree models. It exceeds every real value, so a split can isolate missing values.
MISSING_SENTINEL = 1e300
RARE_SHARE = 0.01
QUANTILES = (0, RARE_SHARE, *(i / 8 for i in range(1, 8)), 1 - RARE_SHARE, 1)
SKETCH_ACCURACY = 1000


@dataclass(frozen=True)
class InputSpec:
    """A model's inputs: the ``layout`` columns with missing values set to ``filler``, followed by a
    ``column > threshold`` indicator for each (column, threshold) pair in ``cuts``."""

    layout: FeatureLayout
    filler: float = 0.0
    cuts: tuple[tuple[int, float], ...] = ()

    @classmethod
    def for_trees(cls, layout: FeatureLayout, features_df: DataFrame) -> Self:
        """Build a tree model's input spec from a DataFrame whose first column holds the training feature arrays.

        MLlib picks thresholds at evenly spaced quantiles of a sample, so it can miss rare values.
        This scans all rows for such values and adds dedicated thresholds for them.
        """
        values_df = features_df.select(
            F.posexplode(features_df[0]).alias("column", "value")
        )
        valid_value = F.when(F.abs("value") < MISSING_SENTINEL, F.col("value"))
        quantiles = F.percentile_approx(
            valid_value, list(map(float, QUANTILES)), SKETCH_ACCURACY
        )
        stats = (
            values_df.groupBy("column")
            .agg(F.count(valid_value) / F.count("*"), quantiles)
            .collect()
        )
        cuts = {
            (column, cut)
            for column, fraction, qs in stats
            if fraction
            for cut in rare_value_thresholds(fraction, qs)
        }
        return cls(layout, MISSING_SENTINEL, tuple(sorted(cuts)))

    @property
    def columns(self) -> list[int]:
        """The layout index of each input's source column."""
        return [*range(len(self.layout.names)), *(column for column, _ in self.cuts)]

    def attach(self, df: DataFrame, features: Column | None = None) -> DataFrame:
        """Add ``VECTOR_COLUMN``, built from the feature columns or from a ``features`` array in layout order."""
        features = self.layout.vector() if features is None else features
        filled = F.transform(
            features,
            lambda x: F.when(F.abs(x) < MISSING_SENTINEL, x).otherwise(self.filler),
        )
        indicators_sql = ", ".join(
            f"{VECTOR_COLUMN}[{column}] > {threshold!r}D"
            for column, threshold in self.cuts
        )
        vector = array_to_vector(
            F.concat(
                VECTOR_COLUMN, F.expr(f"array({indicators_sql})").cast("array<double>")
            )
        )
        # Mark the indicators as binary so that MLlib can split on them without sampling for thresholds.
        binary_attrs = [
            {"idx": i} for i in range(len(self.layout.names), len(self.columns))
        ]
        metadata = (
            {
                "ml_attr": {
                    "attrs": {"binary": binary_attrs},
                    "num_attrs": len(self.columns),
                }
            }
            if binary_attrs
            else {}
        )
        return (
            df.withColumn(VECTOR_COLUMN, filled)
            .withColumn(VECTOR_COLUMN, vector)
            .withMetadata(VECTOR_COLUMN, metadata)
        )

    def to_json(self) -> dict:
        """Return the spec as a JSON-serialisable dict."""
        return {**vars(self.layout), "filler": self.filler, "cuts": self.cuts}

    @classmethod
    def from_json(cls, data: dict) -> Self:
        """Restore a spec from the output of ``to_json``."""
        layout = FeatureLayout(
            tuple(data["numeric"]), tuple(map(tuple, data["categories"]))
        )
        return cls(layout, data["filler"], tuple(map(tuple, data["cuts"])))


def rare_value_thresholds(
    non_null_fraction: float, quantiles: list[float]
) -> list[float]:
    """Return split thresholds for a column that is rarely missing, almost always missing, or nearly constant."""
    minimum, low, *octiles, high, maximum = quantiles
    cuts = (
        [MISSING_SENTINEL / 2]
        if 0 < min(non_null_fraction, 1 - non_null_fraction) < RARE_SHARE
        else []
    )
    if non_null_fraction < RARE_SHARE:
        cuts += [value for value in octiles if value < maximum]
    if low == high:
        cuts += [
            value
            for value in (math.nextafter(low, -math.inf), high)
            if minimum <= value < maximum
        ]
    return cuts
