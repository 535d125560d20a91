"""Groups of records that are linked, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import stored


def _toward_smallest(edges: DataFrame) -> DataFrame:
    """Each node's neighbours tied to the smallest node of the neighbourhood.

    ``edges`` holds rows ``(a, b)``: node and neighbour. A node with very many
    neighbours costs one partially aggregated minimum and an equi-join, which
    adaptive execution splits; its neighbours are never gathered.
    """
    smallest = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return edges.join(smallest, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for undirected ``edges``
    with integer columns ``a`` and ``b``.

    Alternates two steps until nothing changes: larger neighbours move to the
    smallest node nearby, then smaller ones do. Long chains shrink by a
    constant factor each time, so few rounds suffice. Every round is written to
    the cluster's shared folder. Loops and repeated edges do no harm.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, seen = stored(edges, "links"), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _toward_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        tied = _toward_smallest(large)
        small = tied.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        roots = tied.select("a", F.col("low").alias("b"))
        edges = stored(small.unionByName(roots).distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        seen = state
