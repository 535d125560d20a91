"""Grouped and global aggregations.

All of these are hash aggregations that Spark splits into a partial step
before the shuffle and a final step after it, so a key that holds a third of
the rows is combined on each executor first and never piles up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def frequency(df: DataFrame, *keys: str | Column, name: str = "count") -> DataFrame:
    """Rows per key (NULL is a key of its own), as the keys plus ``name``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_present(df: DataFrame, keys: list[str | Column], column: str, name: str) -> DataFrame:
    """Per group, the number of rows whose ``column`` is not NULL (0 if none)."""
    return df.groupBy(*keys).agg(F.count(column).alias(name))


def count_distinct_values(df: DataFrame, column: str, name: str = "count") -> DataFrame:
    """One row: the exact number of distinct non-NULL values of ``column``."""
    return df.agg(F.count_distinct(column).alias(name))


def summary(df: DataFrame, **aggregates: Column) -> DataFrame:
    """One row of several global aggregates computed in a single pass."""
    return df.agg(*[agg.alias(name) for name, agg in aggregates.items()])
