"""Deterministic random numbers and permutations."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

SHUFFLE_ROUNDS = 24
XXH64_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


def seeded_uniform(seed: int, *keys: Column | str) -> Column:
    """Return a uniform value in [0, 1) determined by the seed and the row's keys.

    Unlike ``rand``, this doesn't depend on partitioning or row order, so a retried task
    produces the same values.
    """
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed).cast("long"), *keys), 11
    ) / float(2**53)


def permute_index(index: Column, size: int, key: Column) -> Column:
    """Map an index through the pseudorandom permutation of ``range(size)`` determined by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012): each round pairs up all indices and
    swaps each pair based on a hash bit shared by both. Every row is computed independently.
    """

    def swap(current: Column, round_number: Column) -> Column:
        partner = F.pmod(
            F.pmod(F.xxhash64(key, round_number), F.lit(size)) - current, F.lit(size)
        )
        return F.when(
            F.xxhash64(key, round_number, F.greatest(current, partner)) < 0, partner
        ).otherwise(current)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(SHUFFLE_ROUNDS)), index.cast("long"), swap
    )


def derive_round_keys(key: Column) -> Column:
    """Derive the per-round keys that define a permutation for ``permute_indices``."""
    return F.array(
        *(
            F.xxhash64(key, F.lit(round_number))
            for round_number in range(1, SHUFFLE_ROUNDS + 1)
        )
    )


def permute_indices(
    indices: np.ndarray, size: int, round_keys: np.ndarray
) -> np.ndarray:
    """Permute the indices once per row of ``derive_round_keys`` output; the NumPy version of ``permute_index``."""
    for round_key in round_keys.T[:, :, None]:
        partners = round_key % size - indices
        partners += (partners >> 63) & size
        indices = indices ^ (
            (indices ^ partners)
            & (_xxhash64(np.maximum(indices, partners), round_key) >> 63)
        )
    return indices


def _xxhash64(values: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with XXH64, returning signed values to match Spark."""
    prime1, prime2, prime3, prime4, prime5 = map(np.uint64, XXH64_PRIMES)
    hashes = values.view(np.uint64) * prime2
    hashes = (hashes << 31 | hashes >> 33) * prime1 ^ (
        seeds.view(np.uint64) + prime5 + 8
    )
    hashes = (hashes << 27 | hashes >> 37) * prime1 + prime4
    for shift, prime in ((33, prime2), (29, prime3)):
        hashes ^= hashes >> shift
        hashes *= prime
    return (hashes ^ hashes >> 32).view(np.int64)
