"""Array-of-float helpers evaluated JVM-side (higher-order functions, no UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equal-length arrays, summed in double precision in order."""
    prods = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(prods, F.lit(0.0), lambda acc, v: acc + v)


def dot_const(a: Column, weights: list[float]) -> Column:
    """Dot product of an array column with a constant vector."""
    w = F.array(*[F.lit(float(x)) for x in weights])
    return dot(a, w)


def euclidean(a: Column, b: Column) -> Column:
    diffs = F.zip_with(a, b, lambda x, y: (x.cast("double") - y.cast("double")) * (x.cast("double") - y.cast("double")))
    return F.sqrt(F.aggregate(diffs, F.lit(0.0), lambda acc, v: acc + v))
