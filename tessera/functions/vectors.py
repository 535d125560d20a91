"""Columns that hold vectors as arrays of numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite_vector(vector: Column) -> Column:
    """Whether an array has elements, all of them finite numbers: none is NULL, NaN
    or infinite. False for a NULL array."""
    number = vector.cast("array<double>")
    finite = F.forall(number, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return F.coalesce(finite & (F.size(number) > 0), F.lit(False))
