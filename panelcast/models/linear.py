"""Regularised linear models on standardised columns.

These models depend on the data only through the correlation matrix, so one distributed scan supports
any number of penalties. The size of the remaining problem depends only on the number of features.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame

from panelcast.operators.moments import column_pairs, merged_moments

CONVERGENCE_TOLERANCE = 1e-13
MAX_SWEEPS = 100_000


@dataclass(frozen=True)
class LeastSquares:
    """The correlation matrix of the features and the target, which comes last. Entries for constant columns are 0."""

    correlations: np.ndarray

    @classmethod
    def measure(
        cls, rows: DataFrame, features: Sequence[str], target: str
    ) -> Self | None:
        """Compute correlations from labelled rows, treating null features as 0. Return None for empty input."""
        columns = [*features, target]
        moments = merged_moments(
            rows.fillna(0, list(features)), columns, column_pairs
        ).collect()
        if not moments:
            return None
        cross_products = np.zeros((len(columns), len(columns)))
        i, j = np.triu_indices(len(columns))
        cross_products[i, j] = cross_products[j, i] = [
            row.xy for row in sorted(moments)
        ]
        norms = np.sqrt(cross_products.diagonal().clip(min=0))
        scales = np.divide(1, norms, out=np.zeros_like(norms), where=norms > 0)
        return cls(cross_products * np.outer(scales, scales))

    def mse(self, weights: np.ndarray) -> float:
        """Return the mean squared error of the weighted features against the standardised target."""
        coefficients = np.append(weights, -1.0)
        return float(coefficients @ self.correlations @ coefficients)

    def ridge(self, penalty: float) -> np.ndarray:
        """Return the weights that minimise the MSE plus ``penalty`` times their squared L2 norm."""
        feature_corr = self.correlations[:-1, :-1]
        target_corr = self.correlations[-1, :-1]
        return np.linalg.solve(
            feature_corr + penalty * np.eye(len(feature_corr)), target_corr
        )

    def elastic_net(self, penalty: float, l1_ratio: float) -> tuple[np.ndarray, float]:
        """Return elastic-net weights and objective; raise ``ArithmeticError`` if coordinate descent won't converge."""
        feature_corr = self.correlations[:-1, :-1]
        target_corr = self.correlations[-1, :-1]
        l1 = penalty * l1_ratio
        l2 = penalty * (1 - l1_ratio)
        weights = np.zeros(len(feature_corr))
        for _ in range(MAX_SWEEPS):
            prev_weights = weights.copy()
            for i in np.flatnonzero(feature_corr.diagonal()):
                residual_corr = (
                    target_corr[i]
                    - feature_corr[i] @ weights
                    + feature_corr[i, i] * weights[i]
                )
                weights[i] = (residual_corr - min(max(residual_corr, -l1), l1)) / (
                    feature_corr[i, i] + l2
                )
            if np.abs(weights - prev_weights).max(initial=0) < CONVERGENCE_TOLERANCE:
                break
        else:
            raise ArithmeticError(
                f"the weights for penalty {penalty} didn't settle in {MAX_SWEEPS} sweeps"
            )
        objective = (
            self.mse(weights) / 2
            + l1 * np.abs(weights).sum()
            + l2 / 2 * weights @ weights
        )
        return weights, float(objective)
