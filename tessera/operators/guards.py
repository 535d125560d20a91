"""Size checks that run before a plan relies on a side being small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """Whether ``df`` has at most ``limit`` rows.

    Takes at most ``limit + 1`` rows of a one-column constant projection:
    Spark scans partitions a few at a time and stops once it has enough, so
    the check on a large input touches a few partitions, not all of them,
    and the driver receives at most ``limit + 1`` tiny rows.
    """
    return len(df.select(F.lit(1).alias("one")).take(limit + 1)) <= limit
