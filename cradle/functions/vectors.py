"""Checks and distances for fixed-length numeric vectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def vector_problem(col: Column | str, dim: int) -> Column:
    """Reason a vector is unusable, or NULL when it is fine.

    Checks in order: ``null_vector`` (the array is NULL), ``wrong_length``
    (not ``dim`` elements), ``bad_element`` (an element is NULL, NaN or
    infinite).
    """
    v = F.col(col) if isinstance(col, str) else col
    bad = F.exists(
        v,
        lambda x: x.isNull() | F.isnan(x) | (x == float("inf")) | (x == float("-inf")),
    )
    return (
        F.when(v.isNull(), F.lit("null_vector"))
        .when(F.size(v) != dim, F.lit("wrong_length"))
        .when(bad, F.lit("bad_element"))
    )


def euclidean_distance(a: list[Column], b: list[Column]) -> Column:
    """``sqrt(sum((a_i - b_i)^2))`` over scalar double columns.

    The sum is written out term by term and added left to right, which keeps
    the expression inside generated code and makes equal inputs give
    bit-identical distances (important for tie-breaking).
    """
    if len(a) != len(b) or not a:
        raise ValueError("vectors must have the same, non-zero length")
    total = None
    for x, y in zip(a, b):
        d = x - y
        term = d * d
        total = term if total is None else total + term
    return F.sqrt(total)
