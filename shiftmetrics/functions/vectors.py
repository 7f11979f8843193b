"""Vector arithmetic on short arrays of doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def vector_sum(vector: Column | str) -> Column:
    """Return the sum of an array's elements."""
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x)


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two arrays of equal length."""
    return vector_sum(F.zip_with(left, right, lambda a, b: a * b))


def mean_vector(vector: str, size: int) -> Column:
    """Aggregate arrays of length ``size`` into their element-wise mean."""
    return F.array(*(F.avg(F.col(vector)[index]) for index in range(size)))
