"""Helpers over ARRAY<INT> columns, built on Spark's higher-order functions
(``transform``, ``filter``, ``exists``, ``aggregate``). Each works row by row
inside the JVM, so series of any length stay on their executor."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.columns import ColumnOrName, _col, int_div


def _fahrenheit(t: Column, offset: int) -> Column:
    return int_div(t.cast("bigint") * 9, 5) + F.lit(offset).cast("bigint")


def to_fahrenheit(arr: ColumnOrName, offset: int = 32) -> Column:
    """Each reading as ``(t * 9) div 5 + offset`` (BIGINT, truncating toward
    zero); NULL elements stay NULL."""
    return F.transform(_col(arr), lambda t: _fahrenheit(t, offset))


def elements_above(arr: ColumnOrName, threshold: int) -> Column:
    """Readings strictly above ``threshold``, in order; NULL elements dropped."""
    return F.filter(_col(arr), lambda t: t > threshold)


def contains_value(arr: ColumnOrName, value: int) -> Column:
    """True if some element equals ``value``; else NULL if some element is
    NULL; else false (three-valued, as SQL ``exists``)."""
    return F.exists(_col(arr), lambda t: t == value)


def exact_sum(arr: ColumnOrName) -> Column:
    """BIGINT sum of the elements; NULL if any element is NULL; 0 when empty."""
    return F.aggregate(_col(arr), F.lit(0).cast("bigint"), lambda acc, t: acc + t)


def integer_mean(arr: ColumnOrName) -> Column:
    """``sum div size`` truncating toward zero; NULL for a NULL or empty array
    or one with a NULL element."""
    a = _col(arr)
    return F.aggregate(
        a,
        F.lit(0).cast("bigint"),
        lambda acc, t: acc + t,
        lambda acc: F.when(F.size(a) > 0, int_div(acc, F.size(a))),
    )


def integer_mean_fahrenheit(arr: ColumnOrName, offset: int = 32) -> Column:
    """``((sum div size) * 9) div 5 + offset``: the integer mean, then Fahrenheit,
    truncating at both divisions."""
    return _fahrenheit(integer_mean(arr), offset)
