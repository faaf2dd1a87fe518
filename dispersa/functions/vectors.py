"""Column expressions over vectors stored as ``array<double>``.

When the dimension is known at planning time the squared distance is
unrolled into plain arithmetic on ``v[i]``, which whole-stage code generation
compiles; higher-order functions are interpreted and several times slower.
The ``zip_with`` form is kept for inputs whose dimension varies by row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sq_dist(a: str | Column, b: str | Column, dim: int | None = None) -> Column:
    """Squared Euclidean distance between two vectors.

    With ``dim`` the sum is unrolled left to right over the coordinates;
    without it, ``zip_with`` and ``aggregate`` handle any length (the caller
    must make sure both vectors have the same length).
    """
    a, b = _col(a), _col(b)
    if dim is not None:
        if dim < 1:
            raise ValueError("dimension must be at least 1")
        total = None
        for i in range(dim):
            d = a.getItem(i) - b.getItem(i)
            term = d * d
            total = term if total is None else total + term
        return total
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: (x - y) * (x - y)),
        F.lit(0.0).cast("double"),
        lambda s, x: s + x,
    )


def distance(a: str | Column, b: str | Column, dim: int | None = None) -> Column:
    """Euclidean distance between two vectors."""
    return F.sqrt(sq_dist(a, b, dim))


def min_sq_dist_to_set(v: str | Column, centers: Column, dim: int | None = None) -> Column:
    """Smallest squared distance from ``v`` to the vectors in the array ``centers``."""
    v = _col(v)
    return F.array_min(F.transform(centers, lambda c: sq_dist(v, c, dim)))


def is_finite(x: str | Column) -> Column:
    """True when a double is neither null, NaN nor infinite."""
    x = _col(x)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def vector_problem(v: str | Column) -> Column:
    """First problem of a vector: 'null', 'null_element', 'not_finite' or null."""
    v = _col(v)
    return (
        F.when(v.isNull(), F.lit("null"))
        .when(F.exists(v, lambda x: x.isNull()), F.lit("null_element"))
        .when(F.exists(v, lambda x: F.isnan(x) | (F.abs(x) == F.lit(float("inf")))), F.lit("not_finite"))
    )
