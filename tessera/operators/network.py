"""Scores for the nodes of a network, and the shortest ways between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.storage import stored

# Steps between two stored tables of scores.
STEPS = 4


def page_rank(links: DataFrame, source: str, target: str, damping: float = 0.85, tolerance: float = 2e-5) -> DataFrame:
    """``node`` and ``score`` for every value of the columns ``source`` and
    ``target``: its PageRank. Scores are positive and add up to 1.

    Each row is a link, so repeated rows weigh more; rows with a NULL end are
    left out. A node without outgoing links counts as linked to every node.
    ``tolerance`` is the largest relative error of a score. No links give an
    empty result.

    Every node starts each step with weight 1 and receives its share of its
    sources' weights. What nodes without outgoing links and random jumps pass
    on is the same for all nodes, so scaling the weights at the end accounts
    for it.
    """
    ends = links.select(F.col(source).alias("source"), F.col(target).alias("target")).na.drop()
    counted = stored(ends.groupBy("source", "target").agg(F.count("*").alias("n")), "links")
    leaving = counted.groupBy("source").agg(F.sum("n").alias("leaving"))
    shares = stored(
        counted.join(leaving, "source").select("source", "target", (damping * F.col("n") / F.col("leaving")).alias("share")),
        "link-shares",
    )
    arrivals = counted.select(F.col("target").alias("node"), "n", F.lit(True).alias("is_end")).unionByName(
        leaving.select(F.col("source").alias("node"), F.lit(0).cast("bigint").alias("n"), F.lit(False).alias("is_end"))
    )
    nodes = stored(arrivals.groupBy("node").agg(F.sum("n").alias("n"), F.min("is_end").alias("is_end")), "nodes")
    size, total = nodes.agg(F.count("*"), F.sum("n")).first()
    if not size:
        return nodes.select("node", F.lit(0.0).alias("score"))
    # A start near the result: all weights together, passed on by arrivals.
    passed = damping / (1 - damping) * size / total
    weights = nodes.select("node", (1 + passed * F.col("n")).alias("weight"))
    gap = 1.0
    while gap > tolerance:
        earlier = weights.withColumnRenamed("weight", "before")
        for _ in range(STEPS):
            received = (
                shares.join(weights.withColumnRenamed("node", "source"), "source")
                .groupBy(F.col("target").alias("node"))
                .agg(F.sum(F.col("share") * F.col("weight")).alias("received"))
            )
            weights = nodes.join(received, "node", "left").select(
                "node", "is_end", (1 + F.coalesce("received", F.lit(0.0))).alias("weight")
            )
        both = stored(weights.join(earlier, "node"), "weights")
        moved, total_weight, least, at_ends = both.agg(
            F.sum(F.abs(F.col("weight") - F.col("before"))),
            F.sum("weight"),
            F.min("weight"),
            F.sum(F.col("weight") * F.col("is_end").cast("int")),
        ).first()
        # All later steps together move no more than this, as a share of the least
        # weight; doubled, as scaling adds an error of its own.
        gap = 2 * moved * damping**STEPS / (1 - damping**STEPS) / least
        # Scale the weights so that a step keeps their total; steps alone approach it slowly.
        scale = size / ((1 - damping) * total_weight + damping * at_ends)
        weights = both.select("node", (scale * F.col("weight")).alias("weight"))
    total_weight *= scale
    return weights.select("node", (F.col("weight") / total_weight).alias("score"))


def shortest_paths(links: DataFrame, source: str, target: str, length: str, starts: list[str]) -> DataFrame:
    """``start``, ``node``, ``length`` and ``links`` for every node that can be reached
    from one of ``starts``: the length of the shortest way, and the fewest links among
    the ways of that length.

    Each row is a link in one direction. Rows with a NULL end and those whose length is
    not above 0 are left out; lengths are integers. A start has no row for itself.

    Each step follows the links of those nodes only that the step before has brought
    nearer, and is stored, so there are as many steps as links in the longest way.
    """
    ends = links.select(F.col(source).alias("source"), F.col(target).alias("target"), F.col(length).cast("bigint").alias("length"))
    shortest = ends.where("length > 0").na.drop().groupBy("source", "target").agg(F.min("length").alias("length"))
    shortest = stored(shortest, "links")
    rows = [(s, s, (0, 0), True) for s in sorted(set(starts))]
    reached = links.sparkSession.createDataFrame(
        rows, "start string, node string, way struct<length: bigint, links: int>, is_nearer boolean"
    )
    while not reached.where("is_nearer").isEmpty():
        onward = F.struct((F.col("way.length") + F.col("length")).alias("length"), (F.col("way.links") + 1).alias("links"))
        found = reached.where("is_nearer").join(shortest, F.col("node") == F.col("source"))
        ways = reached.select("start", "node", "way", F.col("way").alias("before")).unionByName(
            found.select("start", F.col("target").alias("node"), onward.alias("way")), allowMissingColumns=True
        )
        nearest = ways.groupBy("start", "node").agg(F.min("way").alias("way"), F.min("before").alias("before"))
        is_nearer = F.col("before").isNull() | (F.col("way") < F.col("before"))
        reached = stored(nearest.select("start", "node", "way", is_nearer.alias("is_nearer")), "ways")
    return reached.where("node <> start").select("start", "node", "way.length", "way.links")
