"""Nearest vectors against a comparison of all pairs."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from tessera.operators import neighbors
from tessera.plans.embeddings import embeddings_nearest


def checked(found, vectors: dict[int, list[float]], count: int = 10) -> float:
    """The share of rows that are as similar as the true neighbours, after a check of
    everything that must be exact."""
    ids = np.array(sorted(vectors))
    units = np.array([vectors[i] for i in ids], float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    likeness = units @ units.T
    np.fill_diagonal(likeness, -np.inf)
    tenth = np.sort(likeness, axis=1)[:, -count]
    place = {i: k for k, i in enumerate(ids.tolist())}
    rows = [(place[r[0]], place[r[1]], r[2]) for r in found]
    assert len({r[:2] for r in rows}) == len(rows) == count * len(ids)
    assert max(abs(likeness[a, b] - s) for a, b, s in rows) < 1e-9
    assert np.unique([a for a, _, _ in rows], return_counts=True)[1].tolist() == [count] * len(ids)
    return float(np.mean([s >= tenth[a] - 1e-9 for a, _, s in rows]))


@pytest.mark.parametrize(("cluster_rows", "piece_rows"), [(5_000, 8_000), (60, 50)])
def test_nearest(spark, monkeypatch, cluster_rows, piece_rows):
    monkeypatch.setattr(neighbors, "CLUSTER_ROWS", cluster_rows)
    monkeypatch.setattr(neighbors, "PIECE_ROWS", piece_rows)
    pick = np.random.default_rng(2)
    families = pick.standard_normal((12, 16))
    vectors = {i: (families[i % 12] + pick.standard_normal(16) * 0.7).tolist() for i in range(900)}
    vectors |= {i: vectors[5] for i in range(1_000, 1_060)}  # many copies
    odd = [(2_000, None), (2_001, []), (2_002, [0.0] * 16), (2_003, [math.nan] * 16), (2_004, [None] * 16), (None, [1.0] * 16)]
    others = [(3_000, [1.0, 0.0]), (3_001, [2.0, 0.0]), (3_002, [0.0, 1.0]), (3_003, [7.0])]
    frame = spark.createDataFrame([*vectors.items(), *odd, *others], "id bigint, vector array<double>")
    found = neighbors.nearest_vectors(frame.selectExpr("*", "1 as cluster", "2 as same"), "id", "vector").collect()
    small = {(r["id"], r["neighbor_id"]): round(r["similarity"], 9) for r in found if r["id"] >= 3_000}
    assert small == {(a, b): float({a, b} == {3_000, 3_001}) for a in range(3_000, 3_003) for b in range(3_000, 3_003) if a != b}
    assert checked([r for r in found if r["id"] < 3_000], vectors) >= 0.9


def test_stored_embeddings(spark, odd, monkeypatch):
    monkeypatch.setattr(neighbors, "CLUSTER_ROWS", 50)
    rows = spark.read.parquet(os.path.join(odd, "embeddings.parquet")).collect()
    usable = {r["vec_id"]: r["embedding"] for r in rows if r["embedding"] and all(x is not None and math.isfinite(x) for x in r["embedding"])}
    assert checked(embeddings_nearest(spark, odd).collect(), usable) >= 0.9


def test_no_vectors(spark):
    frame = spark.createDataFrame([], "id bigint, vector array<double>")
    assert neighbors.nearest_vectors(frame, "id", "vector").collect() == []
