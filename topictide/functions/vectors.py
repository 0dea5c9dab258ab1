"""Double-precision vector arithmetic on array columns.

A summary holds the sufficient statistics of a set of vectors: the count `n`, the element-wise sum
`linear_sum` and the sum of squared norms `squared_sum`. Summaries are merged by addition.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    lit,
    sqrt,
    transform,
    when,
    zip_with,
)


def squared_norm(vector: Column) -> Column:
    """Return the squared L2 norm, or null if the vector or any of its elements is null."""
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two vectors."""
    products = zip_with(left, right, lambda a, b: a.cast("double") * b)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def squared_distance(left: Column, right: Column) -> Column:
    """Return the squared Euclidean distance between two vectors."""
    return squared_norm(zip_with(left, right, lambda a, b: a.cast("double") - b))


def distance(left: Column, right: Column) -> Column:
    """Return the Euclidean distance between two vectors."""
    return sqrt(squared_distance(left, right))


def vector_mean(vector: Column, weight: Column | None = None) -> Column:
    """Compute the weighted mean vector per group, with partial aggregation before the shuffle."""
    return vector_to_array(Summarizer.mean(array_to_vector(vector), weight))


def vector_variance(vector: Column) -> Column:
    """Aggregate a group's vectors into their mean squared distance from the centroid."""
    axis_variances = vector_to_array(Summarizer.variance(array_to_vector(vector)))
    sample_variance = aggregate(axis_variances, lit(0.0), lambda acc, x: acc + x)
    return sample_variance * (count("*") - 1) / count("*")


def summary_mean() -> Column:
    """Return the centroid of the row's summary. The result is not normalized."""
    return transform("linear_sum", lambda value: value / col("n"))


def summary_variance() -> Column:
    """Return the mean squared distance to the centroid. Rounding can make it slightly negative."""
    return col("squared_sum") / col("n") - squared_norm(summary_mean())


def radius(variance: Column) -> Column:
    """Convert a variance to a root-mean-square radius, clamping negative variances to zero."""
    return when(variance < 0, 0.0).otherwise(sqrt(variance))
