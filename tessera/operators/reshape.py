"""Pivots."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_pivot(
    df: DataFrame,
    keys: list[str],
    pivot_column: str,
    labels: Mapping[object, str],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Turn the listed values of ``pivot_column`` into columns.

    For each value ``v`` with label ``labels[v]`` and each aggregate ``name``
    the result has a column ``<label>_<name>``; a group without rows for a
    value gets NULL there. Listing the values spares Spark the extra job that
    would find them, and other values only create rows.
    """
    values = list(labels)
    aggs = [agg.alias(name) for name, agg in aggregates.items()]
    pivoted = df.groupBy(*keys).pivot(pivot_column, values).agg(*aggs)
    renames = {}
    for value, label in labels.items():
        for name in aggregates:
            source = f"{value}_{name}" if len(aggregates) > 1 else f"{value}"
            renames[source] = f"{label}_{name}"
    return pivoted.withColumnsRenamed(renames)
