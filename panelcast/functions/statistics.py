"""Aggregates that return an exact result, or null, for constant input.

Merging partial means introduces floating-point error, so the variance of equal values may be nonzero.
Constant input is therefore detected by comparing the minimum with the maximum.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_multiple_values(value: Column | str) -> Column:
    """Return whether a group contains at least two distinct values."""
    return F.min(value) < F.max(value)


def exact_mean(value: Column | str) -> Column:
    """Return the mean, with no rounding error when all values are equal."""
    return F.when(has_multiple_values(value), F.avg(value)).otherwise(F.min(value))


def population_variance(value: Column | str) -> Column:
    """Return the population variance: exactly 0 for constant input, null if there are no values."""
    return F.when(has_multiple_values(value), F.var_pop(value)).when(
        F.count(value) > 0, 0.0
    )


def correlation(left: Column, right: Column, min_rows: int = 2) -> Column:
    """Return the Pearson correlation over rows where both values are non-null, or null if either is constant."""
    x = F.when(right.isNotNull(), left)
    y = F.when(left.isNotNull(), right)
    raw_corr = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    clipped_corr = F.when(F.abs(raw_corr) > 1, F.signum(raw_corr)).otherwise(raw_corr)
    return F.when(
        (F.count(x) >= min_rows) & has_multiple_values(x) & has_multiple_values(y),
        clipped_corr,
    )
