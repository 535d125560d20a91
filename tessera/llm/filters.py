"""Bloom filters of a fixed size.

A filter tells which rows can have a partner before they are moved for a join.
It never misses one, and its size does not grow with the data, so it can be sent
to every task. Rows let through by chance are dropped by the join.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2**26 bits are 8 MB on the driver and in each worker.
FILTER_BITS = 1 << 26


def _words(hashes: DataFrame, bits: int) -> DataFrame:
    """The filter of the column ``hash`` as its non-zero 64-bit words: ``cell``
    and ``value``, at most ``bits / 64`` rows."""
    places = hashes.select(F.pmod("hash", F.lit(bits)).alias("bit")).select(
        F.shiftright("bit", 6).alias("cell"), F.expr("shiftleft(1L, int(bit & 63))").alias("value")
    )
    return places.groupBy("cell").agg(F.bit_or("value").alias("value"))


def bloom_filter(hashes: DataFrame, bits: int = FILTER_BITS) -> np.ndarray:
    """A bit array holding every value of the column ``hash``. Spark merges the
    bits into 64-bit words first, so at most ``bits / 64`` rows reach the driver.
    ``bits`` is a power of two."""
    found = _words(hashes, bits).toArrow()
    table = np.zeros(bits // 64, np.uint64)
    table[found["cell"].to_numpy()] = found["value"].to_numpy().view(np.uint64)
    return table


def may_hold(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each of ``hashes`` (unsigned) may be in the filter."""
    bit = hashes & np.uint64(len(table) * 64 - 1)
    return (table[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1


def split_by_filter(
    rows: DataFrame, key: Column, listed: DataFrame, listed_key: str, bits: int = FILTER_BITS
) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``key`` may be in ``listed``, and those whose key is not.

    The test is a join with the filter's words, which are few enough to send to
    every task at any size of the tables, so no row is moved. ``listed`` must not
    be derived from ``rows`` without a stored table between them.
    """
    words = F.broadcast(_words(listed.select(F.xxhash64(listed_key).alias("hash")), bits))
    bit = F.pmod(F.xxhash64(key), F.lit(bits))
    place = bit.bitwiseAND(F.lit(63)).cast("int")
    is_set = F.call_function("shiftright", words["value"], place).bitwiseAND(F.lit(1)) == 1
    match = (words["cell"] == F.shiftright(bit, 6)) & is_set
    return rows.join(words, match, "left_semi"), rows.join(words, match, "left_anti")
