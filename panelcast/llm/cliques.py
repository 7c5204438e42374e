"""Detect cliques: large clusters of vectors in which every pair is guaranteed to meet the similarity threshold.

Two vectors that are each within half the threshold angle of a centroid are within the full angle of each
other, so their edges can be counted without pairwise comparisons. This is purely an optimization: no
choice of centroids produces a false match, and vectors outside all cliques are compared as usual.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelcast.llm.binary_codes import normalize_vectors

NO_CLIQUE = 0
# Minimum sampled vectors for a cluster to get a centroid; this also bounds the number of centroids.
MIN_SAMPLED_MEMBERS = 8
# Prevents rounding error from admitting a pair just below the threshold.
COSINE_MARGIN = 1e-9
CHUNK_ROWS = 256


@dataclass(frozen=True)
class CliqueModel:
    """Unit-length clique centroids and the minimum cosine similarity to a centroid required for membership."""

    centres: np.ndarray
    least_cosine: float

    @classmethod
    def fit(cls, unit_vectors: np.ndarray, threshold: float) -> Self:
        """Greedily fit a centroid to each dense cluster in a sample of unit vectors, densest first."""
        chunks = np.array_split(unit_vectors, len(unit_vectors) // CHUNK_ROWS + 1)
        n_neighbors = np.concatenate(
            [(chunk @ unit_vectors.T >= threshold).sum(axis=1) for chunk in chunks]
        )
        centroids = []
        is_unassigned = np.ones(len(unit_vectors), bool)
        for seed_index in np.argsort(-n_neighbors, kind="stable"):
            if (
                is_unassigned[seed_index]
                and n_neighbors[seed_index] >= MIN_SAMPLED_MEMBERS
            ):
                members = np.flatnonzero(
                    is_unassigned
                    & (unit_vectors @ unit_vectors[seed_index] >= threshold)
                )
                if len(members) >= MIN_SAMPLED_MEMBERS:
                    vector_sum, is_unassigned[members] = (
                        unit_vectors[members].sum(axis=0),
                        False,
                    )
                    centroids.append(vector_sum / np.linalg.norm(vector_sum))
        return cls(
            np.reshape(centroids, (-1, unit_vectors.shape[1])),
            math.sqrt((1 + threshold) / 2) + COSINE_MARGIN,
        )

    def assign(self, vectors: pa.Array) -> np.ndarray:
        """Return the 1-based clique id of each vector's nearest centroid, or ``NO_CLIQUE`` if none is close enough."""
        width = self.centres.shape[1]
        cosines = np.insert(
            normalize_vectors(vectors, width) @ self.centres.T,
            NO_CLIQUE,
            self.least_cosine,
            axis=1,
        )
        fits_width = pc.list_value_length(vectors).fill_null(0).to_numpy() <= width
        return np.where(fits_width, cosines.argmax(axis=1), NO_CLIQUE)
