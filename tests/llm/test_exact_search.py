"""Exact search against a comparison of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tessera.llm import exact_search


def slow_best(vectors: dict[int, list[int]], queries: list[int], count: int) -> set[tuple]:
    found = set()
    for q in queries:
        scores = [
            (-sum(a * b for a, b in zip(vectors[q], v, strict=True)), i)
            for i, v in vectors.items()
            if i != q and len(v) == len(vectors[q])
        ]
        found |= {(q, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:count], 1)}
    return found


@pytest.mark.parametrize("rows", [(4_096, 65_536), (1, 40)])
def test_best_matches(spark, monkeypatch, rows):
    monkeypatch.setattr(exact_search, "BLOCK_ROWS", rows)
    monkeypatch.setattr(exact_search, "QUERY_ROWS", 12)
    monkeypatch.setattr(exact_search, "LIST_ROWS", 64)
    monkeypatch.setattr(exact_search, "FIRST_ROWS", 2)
    pick = np.random.default_rng(4)
    families = pick.integers(-9, 9, (8, 6))
    vectors = {i: (families[i % 8] + pick.integers(-2, 3, 6)).tolist() for i in range(400)}
    vectors |= {i: vectors[i - 400] for i in range(400, 440)}  # ties
    vectors |= {450: [0] * 6, 460: [1, 2], 470: [3, 4], 480: [7]}
    odd = [(500, None), (510, []), (520, [1, None, 1, 1, 1, 1]), (None, [99] * 6)]
    frame = spark.createDataFrame([*vectors.items(), *odd], "id bigint, vector array<bigint>")
    frame = frame.selectExpr("*", "1 as block", "'x' as score")
    found = exact_search.best_matches(frame, "id % 10 = 0", 5).collect()
    assert {tuple(r) for r in found} == slow_best(vectors, [i for i in vectors if i % 10 == 0], 5)
    assert len(found) == len({tuple(r) for r in found})


def test_embeddings_in_steps(spark, scratch):
    values = {0: [0.5, -0.001], 50: [1.0, 0.25], 7: [0.999, 0.0], 8: None, 9: [math.nan, 1.0], 10: [math.inf, 1.0]}
    spark.createDataFrame([*values.items()], "vec_id bigint, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    found = exact_search.embedding_matches(spark, scratch)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    steps = {i: [math.floor(256 * x) for x in v] for i, v in values.items() if i in (0, 7, 50)}
    assert {tuple(r) for r in found.collect()} == slow_best(steps, [0, 50], 5)


def test_no_vectors(spark):
    frame = spark.createDataFrame([], "id bigint, vector array<bigint>")
    assert exact_search.best_matches(frame, "true").collect() == []
