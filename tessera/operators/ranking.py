"""Top-k and top-n per group.

``top_k`` is a sort followed by a limit, which Spark runs as a per-partition
top-k and a final merge of k rows per partition, never a full sort.
``top_n_per_group`` filters a rank computed over a window; Spark pushes the
rank limit below the shuffle, so each partition keeps only its top ranks per
group before any rows move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows in ``order``; ties at the cut are kept arbitrarily."""
    if k < 0:
        raise ValueError("k must not be negative")
    return df.orderBy(*order).limit(k)


def top_n_per_group(
    df: DataFrame,
    partition: list[str],
    order: list[Column],
    n: int,
    rank_name: str = "rank",
    dense: bool = True,
) -> DataFrame:
    """Rows whose rank within their ``partition`` group is at most ``n``.

    With ``dense=True`` equal values share a rank and the next value takes
    the next integer, so ties can give more than ``n`` rows per group.
    """
    window = Window.partitionBy(*partition).orderBy(*order)
    rank = F.dense_rank() if dense else F.rank()
    return df.withColumn(rank_name, rank.over(window)).where(F.col(rank_name) <= n)
