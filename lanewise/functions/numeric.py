"""Numeric expressions that handle nulls, NaN and infinities safely."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, when

EPSILON = 1e-9


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_finite(*values: Column | str) -> Column:
    """Return whether all values are finite. Never true if any value is null.

    Spark sorts NaN above infinity, so two comparisons suffice, and they allow predicate pushdown.
    """
    conditions = [
        (value > -math.inf) & (value < math.inf) for value in map(as_column, values)
    ]
    return reduce(lambda left, right: left & right, conditions)


def is_positive(value: Column | str) -> Column:
    """Return whether the value is finite and greater than zero."""
    value = as_column(value)
    return (value > 0) & (value < math.inf)


def finite_or_null(value: Column | str) -> Column:
    value = as_column(value)
    return when(F.abs(value) < math.inf, value)


def zero_if_negligible(value: Column) -> Column:
    """Treat magnitudes below `EPSILON` as floating-point error and replace them with zero."""
    return when(F.abs(value) < EPSILON, 0.0).otherwise(value)


def weighted_co_moment(x: Column, y: Column, weight: Column) -> Column:
    """Aggregate the weighted sum of products of `x` and `y` deviations from their weighted means.

    Uses Spark's online covariance aggregates for numerical stability. The naive formula subtracts
    two large sums and suffers catastrophic cancellation when values are large and close together.
    """
    n_rows = count("*")
    co_moment_wx, co_moment_wy = (n_rows * covar_pop(weight, value) for value in (x, y))
    moment_about_unweighted_means = (
        n_rows * covar_pop(weight * x, y) - avg(x) * co_moment_wy
    )
    return moment_about_unweighted_means - co_moment_wx * co_moment_wy / F.sum(weight)
