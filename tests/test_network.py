"""PageRank against a direct solution of its equations, and shortest ways against a
plain search."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.operators.network import page_rank, shortest_paths
from tessera.plans import flights


def solved(links: list[tuple[str, str]], damping: float = 0.85) -> dict[str, float]:
    nodes = sorted({end for link in links for end in link})
    passed = np.zeros((len(nodes), len(nodes)))
    for a, b in links:
        passed[nodes.index(b), nodes.index(a)] += 1
    leaving = passed.sum(axis=0)
    passed = np.where(leaving > 0, passed / np.maximum(leaving, 1), 1 / len(nodes))
    jumps = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(zip(nodes, np.linalg.solve(np.eye(len(nodes)) - damping * passed, jumps), strict=True))


@pytest.mark.parametrize(
    "links",
    [
        [("A", "B"), ("A", "B"), ("A", "C"), ("B", "A"), ("a", "A"), ("C", "C"), ("B", "end"), (" A", "end")],
        [("A", "B"), ("B", "A")],
        [("A", "A")],
        [("A", "B"), ("B", "C"), ("C", "D")],
    ],
    ids=["mixed", "ring", "itself", "chain"],
)
def test_scores_solve_the_equations(spark, links):
    rows = spark.createDataFrame([*links, (None, "A"), ("X", None)], "origin string, destination string")
    found = {r["node"]: r["score"] for r in page_rank(rows, "origin", "destination").collect()}
    assert found == pytest.approx(solved(links), rel=1e-4)


def test_no_links(spark):
    rows = spark.createDataFrame([("A", None)], "origin string, destination string")
    assert page_rank(rows, "origin", "destination").collect() == []


def test_all_departures(spark, sf0001):
    found = {r["airport"]: r["score"] for r in flights.flights_airport_rank(spark, sf0001).collect()}
    rows = spark.read.parquet(f"{sf0001}/flight_delays.parquet").select("origin", "destination").na.drop().collect()
    assert found == pytest.approx(solved([tuple(r) for r in rows]), rel=1e-4)


def searched(links: list[tuple], starts: list[str]) -> set[tuple]:
    """Shortest ways by trying every link until nothing gets shorter."""
    usable = {link for link in links if None not in link and link[2] > 0}
    best = {(s, s): (0, 0) for s in starts}
    changed = True
    while changed:
        changed = False
        for start in starts:
            for a, b, miles in usable:
                if (start, a) in best:
                    way = (best[start, a][0] + miles, best[start, a][1] + 1)
                    if way < best.get((start, b), (float("inf"), 0)):
                        best[start, b], changed = way, True
    return {(start, node, *way) for (start, node), way in best.items() if node != start}


def test_shortest_paths(spark):
    links = [("A", "B", 5), ("A", "B", 3), ("B", "C", 3), ("A", "C", 6), ("C", "D", 1), ("D", "A", 1), ("D", "E", 9)]
    links += [("A", "E", 0), ("A", "F", None), (None, "A", 1), ("A", None, 1), ("a", "G", 1), ("E", "E", 2), ("E", "H", 1)]
    rows = spark.createDataFrame(links + links[:4], "source string, target string, length int")
    starts = ["A", "D", "H", "nowhere"]
    found = [tuple(r) for r in shortest_paths(rows, "source", "target", "length", starts).collect()]
    assert len(found) == len(set(found)) and set(found) == searched(links, starts)
    assert ("A", "C", 6, 1) in found
    assert shortest_paths(rows.limit(0), "source", "target", "length", starts).collect() == []


def test_shortest_trips_over_all_departures(spark, odd):
    found = [tuple(r) for r in flights.flights_shortest_trips(spark, odd).collect()]
    rows = spark.read.parquet(f"{odd}/flight_delays.parquet").select("origin", "destination", "distance").collect()
    assert len(found) == len(set(found)) and set(found) == searched([tuple(r) for r in rows], ["SEA", "SFO", "JFK"])
