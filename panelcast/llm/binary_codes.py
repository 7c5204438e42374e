"""Binary codes for vectors using iterative quantization (ITQ; Gong and Lazebnik, 2011).

Unit vectors are centered, projected onto their principal components and rotated toward the vertices
of a hypercube, which balances the bits. A single rotation gives too few bits for high recall, so the
code concatenates several, each learned from a different random initialization. The code is split into
substrings, one per table, for multi-index hashing (Norouzi et al., 2012).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ROTATION_BITS = 64
ROTATION_ITERATIONS = 30
# Substring length targets about this many vectors per bucket, clipped to SUBSTRING_BITS_RANGE.
TARGET_BUCKET_ROWS = 32
SUBSTRING_BITS_RANGE = (8, 30)
MAX_TABLES = 256
N_PROBE_PAIRS = 2048


@dataclass(frozen=True)
class BinaryEncoder:
    """Encodes vectors as ``n_tables`` substrings; similar vectors are within Hamming distance ``radius``."""

    centre: np.ndarray
    planes: np.ndarray
    n_tables: int
    radius: int

    def substrings(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the integer value of each code substring, with shape ``(n_vectors, n_tables)``."""
        n_bits = self.planes.shape[1] // self.n_tables
        bits = ((unit_vectors - self.centre) @ self.planes >= 0).reshape(
            len(unit_vectors), self.n_tables, n_bits
        )
        return (bits @ (1 << np.arange(n_bits))).astype(np.int32)


def normalize_vectors(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Truncate or pad finite vectors to ``width`` and L2-normalize them as rows of a float64 matrix.

    A null or zero vector becomes a row of zeros.
    """
    width = width or pc.max(pc.list_value_length(vectors)).as_py() or 1
    fixed_size_vectors = pc.list_slice(
        vectors.fill_null([]), 0, width, return_fixed_size_list=True
    )
    matrix = (
        fixed_size_vectors.flatten()
        .fill_null(0)
        .to_numpy()
        .astype(float)
        .reshape(-1, width)
    )
    # Scale by the largest component first to avoid overflow or underflow when squaring.
    max_abs = np.abs(matrix).max(axis=1, keepdims=True)
    matrix /= np.where(max_abs > 0, max_abs, 1)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)


def fit_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Fit an ITQ rotation by alternating between sign assignment and solving the orthogonal Procrustes problem."""
    rotation = np.linalg.qr(rng.normal(size=(points.shape[1],) * 2)).Q
    for _ in range(ROTATION_ITERATIONS):
        u, _, vt = np.linalg.svd(points.T @ np.copysign(1, points @ rotation))
        rotation = u @ vt
    return rotation


def fit_binary_encoder(
    unit_vectors: np.ndarray, n_rows: int, threshold: float, recall: float, seed: int
) -> BinaryEncoder:
    """Fit an encoder on sample vectors for an index that compares at most ``n_rows`` vectors.

    Tables are added until they reach the target ``recall`` on synthetic pairs with cosine similarity
    exactly ``threshold``, the hardest true matches. If no table count is enough, the substrings are
    shortened, in the worst case to zero bits, which falls back to comparing all pairs.
    """
    if not len(unit_vectors):
        return BinaryEncoder(np.zeros(1), np.zeros((1, 0)), 1, 0)
    rng = np.random.default_rng(seed)
    mean = unit_vectors.mean(axis=0)
    centered = unit_vectors - mean
    components = np.linalg.eigh(centered.T @ centered).eigenvectors[:, -ROTATION_BITS:]
    probe_pairs = _sample_pairs_at_cosine(threshold, unit_vectors, rng) - mean

    planes = components[:, :0]
    for n_bits in range(
        np.clip(
            math.ceil(math.log2(n_rows / TARGET_BUCKET_ROWS)), *SUBSTRING_BITS_RANGE
        ),
        0,
        -1,
    ):
        is_retrieved = np.zeros(N_PROBE_PAIRS, bool)
        distances = np.zeros(N_PROBE_PAIRS, int)
        for end in range(n_bits, n_bits * MAX_TABLES + 1, n_bits):
            while planes.shape[1] < end:
                planes = np.hstack(
                    [planes, components @ fit_rotation(centered @ components, rng)]
                )
            substring_distances = np.not_equal(
                *(probe_pairs @ planes[:, end - n_bits : end] >= 0)
            ).sum(axis=1)
            is_retrieved |= substring_distances == 0
            distances += substring_distances
            if is_retrieved.mean() >= recall:
                return BinaryEncoder(
                    mean, planes[:, :end], end // n_bits, int(distances.max())
                )
    return BinaryEncoder(mean, planes[:, :0], 1, 0)


def _sample_pairs_at_cosine(
    cosine: float, unit_vectors: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Generate pairs at the given cosine by rotating sampled vectors, half toward other samples and half at random."""
    anchors, targets = unit_vectors[
        rng.integers(len(unit_vectors), size=(2, N_PROBE_PAIRS))
    ]
    directions = 1e-6 * rng.normal(size=anchors.shape)
    directions[::2] += targets[::2]
    directions -= (directions * anchors).sum(axis=1, keepdims=True) * anchors
    directions /= np.maximum(np.linalg.norm(directions, axis=1, keepdims=True), 1e-12)
    return np.stack([anchors, cosine * anchors + math.sqrt(1 - cosine**2) * directions])
