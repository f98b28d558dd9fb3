"""Column expressions for ``array<double>`` vectors.

Squared differences are always summed from the first coordinate to the last, both here and in the
NumPy kernels, so floating-point ties are consistent between the two.
"""

import math
import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    coalesce,
    expr,
    flatten,
    get,
    isnotnull,
    lit,
    size,
    sqrt,
    transform,
    try_divide,
    zip_with,
)


def is_finite_vector(vec: Column | str, dim: Column | int | None = None) -> Column:
    """Check that ``vec`` is non-empty, has only finite values and has length ``dim``, if given."""
    # NaN sorts above infinity, and array_contains returns null if it finds a null and no match.
    is_valid = (array_max(vec) < math.inf) & ~array_contains(vec, -math.inf)
    if dim is not None:
        is_valid = (size(vec) == dim) & is_valid
    return isnotnull(vec) & coalesce(is_valid, lit(False))


def squared_distance(
    a: Column | str, b: Column | str, dim: int | None = None
) -> Column:
    """Return the squared Euclidean distance. A small ``dim`` unrolls the sum for codegen."""
    if dim is not None and 0 < dim <= 32:
        diffs = [get(a, axis) - get(b, axis) for axis in range(dim)]
        return reduce(operator.add, [diff * diff for diff in diffs])
    squared_diffs = zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return array_sum(squared_diffs)


def distance(a: Column | str, b: Column | str, dim: int | None = None) -> Column:
    """Return the Euclidean distance."""
    return sqrt(squared_distance(a, b, dim))


def pair_distances(vecs: Column) -> Column:
    """Return the distance for each unordered pair in a small array of vectors."""

    def distances_to_preceding(vec: Column, index: Column) -> Column:
        return transform(F.slice(vecs, 1, index), lambda other: distance(other, vec))

    return flatten(transform(vecs, distances_to_preceding))


def mean_pair_distance(vecs: Column) -> Column:
    """Return the mean pairwise distance, or null for fewer than two vectors."""
    n = size(vecs).cast("double")
    return try_divide(array_sum(pair_distances(vecs)), n * (n - 1) / 2)


def mean_vector(column: str, dim: int) -> Column:
    """Aggregate a vector column to its element-wise mean."""
    return _aggregate_per_dimension("avg", column, dim)


def median_vector(column: str, dim: int) -> Column:
    """Aggregate a vector column to its element-wise median. Intended for small samples."""
    return _aggregate_per_dimension("median", column, dim)


def sum_vector(column: str, dim: int) -> Column:
    """Aggregate a vector column to its element-wise sum."""
    return _aggregate_per_dimension("sum", column, dim)


def array_sum(values: Column) -> Column:
    """Sum an array of doubles from left to right."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _aggregate_per_dimension(agg_name: str, column: str, dim: int) -> Column:
    agg_exprs = ", ".join(f"{agg_name}(`{column}`[{axis}])" for axis in range(dim))
    return expr(f"array({agg_exprs})")
