"""Whitening against plain double-precision and exact integer calculations."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tessera.llm import whitening


def turned(values: np.ndarray, seed: int) -> np.ndarray:
    """A symmetric matrix with these eigenvalues."""
    basis, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    matrix = (basis * values) @ basis.T
    return (matrix + matrix.T) / 2


@pytest.mark.parametrize(
    "values",
    [
        np.arange(1.0, 40.0),
        np.repeat([1.0, 2.0, 2.0 + 1e-12], 6),
        1e4 + 1e-5 * np.arange(30),
        np.logspace(-12, 3, 30),
        np.zeros(4),
        np.ones(1),
    ],
)
def test_eigenpairs(values):
    matrix = turned(values, 3)
    found, vectors = whitening.eigenpairs(matrix)
    size = max(values.max(), 1e-300)
    exact = matrix.astype(np.longdouble)
    assert np.abs(found - np.sort(values)).max() <= 1e-14 * size
    assert np.abs(exact @ vectors - vectors * found).max() <= 1e-15 * size
    assert np.abs(vectors.astype(np.longdouble).T @ vectors - np.eye(len(values))).max() <= 1e-15


def rows_of(vectors):
    return [(i, v if v is None else [None if x is None else float(x) for x in v], "x") for i, v in enumerate(vectors)]


SCHEMA = "vec_id bigint, embedding array<float>, vector string"


def test_embeddings(spark, scratch):
    pick = np.random.default_rng(1)
    good = (pick.standard_normal((300, 12)) * np.linspace(0.1, 1, 12) + 3).astype(np.float32)
    odd = [None, [], [None] * 12, [math.nan] * 12, [math.inf] + [0.0] * 11, [1.0, 2.0]]
    frame = spark.createDataFrame(rows_of([*odd, *good, good[0]]), SCHEMA)
    frame.write.parquet(f"{scratch}/embeddings.parquet")
    found = whitening.whitened_embeddings(spark, scratch).toPandas()
    used = [*good, good[0]]
    x = [[math.floor(1024 * float(c)) + 100_000 for c in v] for v in used]
    n, totals = len(x), [sum(column) for column in zip(*x, strict=True)]
    values, directions = np.linalg.eigh(np.cov(np.array(x, float).T, bias=True))
    assert len(found) == 8 * n and set(found["n"]) == {n}
    by_row = found.sort_values(["vec_id", "component"]).groupby("vec_id")
    whitened = np.stack([g["whitened"] for _, g in by_row])
    expected = (np.array(x) - np.array(totals) / n) @ directions[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    signs = np.sign((whitened * expected).sum(axis=0))
    assert np.abs(whitened - signs * expected).max() < 1e-8
    deviations = [sum((n * c - s) ** 2 for c, s in zip(v, totals, strict=True)) for v in x]
    assert [g["deviation"].iloc[0] for _, g in by_row] == deviations
    assert list(by_row.groups) == list(range(len(odd), len(odd) + n))
    shares = found.groupby("component")["explained"].agg(["min", "max"])
    assert np.allclose(shares["min"], values[::-1][:8] / values.sum(), rtol=1e-12) and (shares["min"] == shares["max"]).all()
    assert found["identity_error"].nunique() == 1 and found["identity_error"][0] < 1e-10


def test_vectors_that_do_not_vary(spark, scratch):
    for name, vectors in {"none": [], "one": [[1, 2]], "same": [[1, 2]] * 3, "line": [[1, 2], [1, 4]]}.items():
        spark.createDataFrame(rows_of(vectors), SCHEMA).write.parquet(f"{scratch}/{name}/embeddings.parquet")
        found = whitening.whitened_embeddings(spark, f"{scratch}/{name}").collect()
        assert [abs(r["whitened"]) for r in found] == ([1.0, 1.0] if name == "line" else [])
