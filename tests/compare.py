"""Comparing Spark results with expected results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.6g}")
    if isinstance(value, decimal.Decimal):
        return str(value.normalize()) if value == value.to_integral() else str(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return int(value)
    return value


def bag(rows) -> Counter:
    """Rows as a multiset of normalised tuples."""
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(actual, expected) -> None:
    a, e = bag(actual), bag(expected)
    if a != e:
        only_a = list((a - e).items())[:5]
        only_e = list((e - a).items())[:5]
        raise AssertionError(f"rows differ: only in result {only_a}; only expected {only_e}")
