"""Whitening vectors: turning them so that their components are uncorrelated and
have variance 1.

The components are the eigenvectors of the covariance of all vectors. Spark adds
up the covariance, whose size depends on the number of dimensions only. Its
eigenvectors are computed in single precision, which is fast, and then corrected
by the iteration of Ogita and Aishima, which needs nothing but matrix products in
higher precision and doubles the number of right digits each time. It can't tell
apart eigenvectors whose eigenvalues nearly coincide; those are found by solving
the small eigenproblem within their common subspace.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.vectors import is_finite_vector
from tessera.llm.tables import load, map_rows, slices

COMPONENTS = 8

# Corrections at most; from single precision about four are needed. A correction
# this small leaves an error of its square.
CORRECTIONS = 12
LAST_CORRECTION = 1e-9

# Eigenvalues closer together than this, relative to the largest, coincide.
CLOSE = 1e-9

# Whole numbers that represent the embeddings: so many to the unit, shifted.
STEPS_PER_UNIT = 1024
SHIFT = 100_000


class Moments(NamedTuple):
    """What is known of a table of vectors: how many there are, the sum of each
    dimension, and the covariance (divided by the number of vectors)."""

    count: int
    totals: np.ndarray
    covariance: np.ndarray


class Whitening(NamedTuple):
    """A fitted transform. ``components`` has one unit eigenvector in each column,
    by falling eigenvalue; ``variances`` are the eigenvalues and ``variance`` is the
    sum of all, also of components left out."""

    count: int
    totals: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    variance: float


def usable_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id`` and ``vector`` (double precision) of the vectors that can be used.

    Vectors that are NULL, empty or hold a NULL, NaN or infinite element are left
    out, and so are those with another length than most (of equally common lengths
    the greatest counts).
    """
    finite = rows.where(is_finite_vector(F.col(vector_col))).select(
        F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")
    )
    lengths = finite.groupBy(F.size("vector").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return finite.where(F.size("vector") == (usual["length"] if usual else 0))


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _summed(vectors: DataFrame, part: callable) -> np.ndarray:
    """The sum over all batches of the matrices that ``part`` makes of them. Each
    task adds up its own; Spark adds up those of the tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in slices(batches):
            if batch.num_rows:
                total = total + part(_matrix(batch["vector"], batch.num_rows))
        if not np.isscalar(total):
            row, column = np.indices(total.shape).reshape(2, -1)
            yield pa.record_batch([pa.array(row), pa.array(column), pa.array(total.ravel())], ["row", "column", "value"])

    sums = vectors.select("vector").mapInArrow(run, "row bigint, column bigint, value double")
    found = sums.groupBy("row", "column").agg(F.sum("value").alias("value")).toArrow()
    if not found.num_rows:
        return np.zeros((0, 0))
    row, column, value = (found[name].to_numpy() for name in ("row", "column", "value"))
    matrix = np.zeros((row.max() + 1, column.max() + 1))
    matrix[row, column] = value
    return matrix


def moments(vectors: DataFrame) -> Moments:
    """Count, sums and covariance of ``vectors.vector``. The mean is subtracted
    before anything is multiplied, so vectors far from zero lose no precision. Sums
    of whole numbers are exact up to 2**53."""
    ones_and_sums = _summed(vectors, lambda x: np.concatenate([[len(x)], x.sum(axis=0)])[None])
    if not ones_and_sums.size:
        return Moments(0, np.zeros(0), np.zeros((0, 0)))
    count, totals = int(ones_and_sums[0, 0]), ones_and_sums[0, 1:]
    mean = totals / count

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return centred.T @ centred

    return Moments(count, totals, _summed(vectors, products) / count)


def _norm(matrix: np.ndarray) -> np.longdouble:
    return np.sqrt((matrix * matrix).sum())


def _separated(matrix: np.ndarray, vectors: np.ndarray, values: np.ndarray, closest: float) -> np.ndarray:
    """``vectors`` with each group whose ``values`` (ascending) lie closer together
    than ``closest`` replaced by the eigenvectors within the group's subspace."""
    starts = [0, *(np.flatnonzero(np.diff(values) > closest) + 1).tolist(), len(values)]
    for start, stop in zip(starts, starts[1:], strict=False):
        if stop - start > 1:
            basis = vectors[:, start:stop]
            within = basis.T @ matrix @ basis - values[start:stop].mean() * (basis.T @ basis)
            _, turned = np.linalg.eigh((within + within.T).astype(np.float64))
            vectors[:, start:stop] = basis @ turned
    return vectors


def eigenpairs(symmetric: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in ascending order and unit eigenvectors, in double precision."""
    scale = np.abs(symmetric).max(initial=0.0) or 1.0
    matrix = symmetric.astype(np.longdouble) / scale
    size = _norm(matrix)
    _, start = np.linalg.eigh(matrix.astype(np.float32))
    vectors = start.astype(np.longdouble)
    for _ in range(CORRECTIONS):
        skew = np.eye(len(matrix)) - vectors.T @ vectors
        turned = vectors.T @ matrix @ vectors
        turned = (turned + turned.T) / 2
        values = np.diag(turned) / (1 - np.diag(skew))
        order = np.argsort(values)
        vectors, values = vectors[:, order], values[order]
        skew, turned = skew[np.ix_(order, order)], turned[np.ix_(order, order)]
        error = _norm(turned - np.diag(values)) + size * _norm(skew)
        closest = max(2 * error, CLOSE * size)
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > closest
        correction = np.where(apart, (turned + values * skew) / np.where(apart, gaps, 1), skew / 2)
        vectors = vectors + vectors @ correction
        if np.abs(correction).max(initial=0.0) <= LAST_CORRECTION:
            break
        vectors = _separated(matrix, vectors, values, closest)
    vectors /= np.sqrt((vectors * vectors).sum(axis=0))
    return (values * scale).astype(np.float64), vectors.astype(np.float64)


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """The whitening of ``vectors.vector`` to at most so many components. Directions
    in which all vectors agree can't be scaled to variance 1 and are left out."""
    found = moments(vectors)
    values, directions = eigenpairs(found.covariance) if found.count else (np.zeros(0), found.covariance)
    values, directions = values[::-1], directions[:, ::-1]
    varying = values > len(values) * np.finfo(np.float64).eps * values.max(initial=0.0)
    kept = np.flatnonzero(varying)[:components]
    return Whitening(found.count, found.totals, directions[:, kept], values[kept], float(np.trace(found.covariance)))


def whiten(vectors: DataFrame, whitening: Whitening) -> DataFrame:
    """``id`` and ``vector`` (the whitened components) for every row."""
    mean = whitening.totals / max(whitening.count, 1)
    scaled = whitening.components / np.sqrt(whitening.variances)

    def run(batch: pa.RecordBatch) -> pa.Table:
        turned = (_matrix(batch["vector"], batch.num_rows) - mean) @ scaled
        ends = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * turned.shape[1])
        return pa.table([batch["id"], pa.ListArray.from_arrays(ends, pa.array(turned.ravel()))], ["id", "vector"])

    return map_rows(vectors, run, f"id {vectors.schema['id'].dataType.simpleString()}, vector array<double>")


def identity_error(vectors: DataFrame) -> float:
    """How far the covariance of whitened ``vectors`` is from the identity: the
    largest difference of an entry."""
    covariance = moments(vectors).covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0.0))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The eight strongest whitened components of every embedding, one in each row.

    Embeddings are counted in whole steps of 1/1024, which makes their sums exact.
    ``deviation`` is the squared distance from the mean times the squared number of
    vectors, NULL if it exceeds a 64-bit number.
    """
    usable = usable_vectors(load(spark, folder, "embeddings"))
    steps = F.transform("vector", lambda x: (F.floor(x * STEPS_PER_UNIT) + SHIFT).cast("double"))
    vectors = usable.select("id", steps.alias("vector"))
    whitening = fit(vectors)
    whitened = whiten(vectors.select(F.struct("id", "vector").alias("id"), "vector"), whitening)
    error = identity_error(whitened)
    totals = F.array(*[F.lit(int(total)) for total in whitening.totals])
    whole = "decimal(19,0)"
    distance = F.aggregate(
        F.zip_with("id.vector", totals, lambda x, total: (x.cast("bigint") * whitening.count - total).cast(whole)),
        F.lit(0).cast("decimal(38,0)"),
        lambda sum_, x: (sum_ + x * x).cast("decimal(38,0)"),
    )
    shares = F.array(*[F.lit(float(v / whitening.variance)) for v in whitening.variances])
    measured = whitened.select("id.id", distance.try_cast("bigint").alias("deviation"), "vector")
    return measured.select("id", "deviation", F.posexplode("vector")).select(
        F.col("id").alias("vec_id"),
        (F.col("pos") + 1).alias("component"),
        F.lit(whitening.count).cast("bigint").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.get(shares, F.col("pos")).cast("double").alias("explained"),
        F.lit(error).alias("identity_error"),
    )
