"""Column expressions for numbers and numeric arrays. All of them support whole-stage code generation."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Return true for a finite number, and false for null, NaN or infinity."""
    return F.coalesce(F.abs(value) < math.inf, F.lit(False))


def all_finite(array_col: Column | str, width: int) -> Column:
    """Return whether an array consists of exactly ``width`` finite numbers. The result is never null."""
    # array_contains returns null rather than false if an element is null, and NaN sorts above all other doubles.
    no_null_or_neg_inf = ~F.array_contains(array_col, -math.inf)
    return F.coalesce(
        (F.size(array_col) == width)
        & no_null_or_neg_inf
        & (F.array_max(array_col) < math.inf),
        F.lit(False),
    )


def dot(left: str, right: str, width: int) -> Column:
    """Return the dot product of two array columns of ``width`` elements."""
    return F.expr(" + ".join(f"`{left}`[{i}] * `{right}`[{i}]" for i in range(width)))


def norm(array_col: str, width: int) -> Column:
    """Return the Euclidean norm of an array column of ``width`` elements."""
    return F.sqrt(dot(array_col, array_col, width))


def apply_affine_transform(
    array_col: str, matrix: Iterable[Iterable[float]], origin: Sequence[float]
) -> Column:
    """Compute ``matrix @ (array_col - origin)`` for a constant matrix and origin."""
    offsets = [
        f"(get(`{array_col}`, {i}) - {float(coord)!r}D)"
        for i, coord in enumerate(origin)
    ]
    rows = (
        " + ".join(
            f"{float(weight)!r}D * {offset}" for weight, offset in zip(row, offsets)
        )
        for row in matrix
    )
    return F.expr(f"array({', '.join(rows)})")


def squared_distance(array_col: str, point: Iterable[float]) -> Column:
    """Return the squared Euclidean distance between an array column and a fixed point."""
    # Use get: bounds-checked indexing makes the generated method too large for the JVM to compile.
    return F.expr(
        " + ".join(
            f"pow(get(`{array_col}`, {i}) - {float(coord)!r}D, 2)"
            for i, coord in enumerate(point)
        )
    )


def squared(value: Column) -> Column:
    return value * value


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either value is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(value), F.lit(0))
