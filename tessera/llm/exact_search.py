"""Exact search for the best-matching vectors, without random access.

The score of two vectors is their inner product, a sum with one part for each
dimension. Candidates are held in one list for each dimension, sorted by their
part. All lists are read from the top, in step. What has been read gives every
candidate a lower bound of its score; the last parts read give an upper bound, as
nothing further down is larger. Reading stops as soon as no candidate outside the
lists read so far can be among the best. The few inside that still can get their
full score.

Candidates and queries are cut into blocks, and each pair of blocks is one piece of
work. The best of all pieces are the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.vectors import is_finite_vector
from tessera.llm.tables import groups, load, stored

BEST = 5

# Vectors in a block: of candidates at least and at most, and of queries.
BLOCK_ROWS = (4_096, 65_536)
QUERY_ROWS = 16_384

# Candidates whose lists are read together; they fit in a processor's cache.
LIST_ROWS = 4_096
FIRST_ROWS = 128

# Whole numbers that represent the embeddings: so many to the unit.
STEPS_PER_UNIT = 256


class SortedLists:
    """One list of candidates for each dimension, in both orders, so that the
    largest parts come first whatever the sign of the query."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        rising = np.argsort(vectors.T, axis=1)
        self.rows = np.stack([rising[:, ::-1], rising])
        self.values = np.stack([np.take_along_axis(vectors.T, rows, axis=1) for rows in self.rows])

    def best(self, query: np.ndarray, own_id: int, count: int, floor: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``count`` best candidates other than ``own_id``, and
        of all that equal the last. Those below ``floor`` may be missing."""
        lists = (query < 0).astype(int), np.arange(len(query))
        lowest, size = self.values[*lists, -1] @ query, len(self.ids)
        weight, least = query[:, None], (self.values[*lists, -1] * query)[:, None]
        own = np.flatnonzero(self.ids == own_id)
        lower, read, depth = np.zeros(size), [], 0
        while True:
            further = slice(depth, min(depth + max(depth // 4, FIRST_ROWS), size))
            rows, depth = self.rows[*lists, further].ravel(), further.stop
            parts = self.values[*lists, further] * weight - least
            lower += np.bincount(rows, parts.ravel(), size)
            read.append(rows)
            last = parts[:, -1]
            lower[own] = 0
            if size - len(own) > count:
                floor = max(floor, np.partition(lower, -count)[-count] + lowest)
            if last.sum() + lowest < floor or depth == size:
                break
        # A part that has been read adds nothing to what may still come.
        known = sum(np.bincount(rows, np.repeat(last, len(rows) // len(last)), size) for rows in read)
        is_able = lower + last.sum() - known + lowest >= floor
        is_able[own] = False
        able = np.flatnonzero(is_able)
        scores = self.vectors[able] @ query
        if len(scores) > count:
            enough = scores >= np.partition(scores, -count)[-count]
            able, scores = able[enough], scores[enough]
        return self.ids[able], scores


def _first(ids: np.ndarray, scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort([ids, -scores])[:count]
    return ids[order], scores[order]


def _search(ids: np.ndarray, vectors: np.ndarray, queries: np.ndarray, sought: np.ndarray, count: int) -> Iterator[tuple]:
    """For each query its id and the ids and scores of its best candidates."""
    found = [(np.zeros(0, np.int64), np.zeros(0))] * len(queries)
    for start in range(0, len(ids), LIST_ROWS):
        lists = SortedLists(ids[start : start + LIST_ROWS], vectors[start : start + LIST_ROWS])
        for i, (query_id, query) in enumerate(zip(queries, sought, strict=True)):
            known_ids, known = found[i]
            floor = known[-1] if len(known) == count else -np.inf
            more_ids, more = lists.best(query, query_id, count, floor)
            found[i] = _first(np.concatenate([known_ids, more_ids]), np.concatenate([known, more]), count)
    return ((query_id, *best) for query_id, best in zip(queries, found, strict=True))


def best_matches(candidates: DataFrame, is_query: str, count: int = BEST) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id`` and ``score`` of the ``count`` best
    candidates for every query, by falling inner product; of equal scores the
    smaller id comes first.

    ``candidates`` has a whole number ``id`` and an array ``vector`` of whole
    numbers. Rows for which the SQL condition ``is_query`` holds are also queries;
    a query never finds a row with its own id. Rows with a NULL id take no part, and
    neither do NULL or empty vectors or those with NULL elements. Only vectors of
    equal length are compared. Scores must stay below 2**53. Where there are fewer
    than ``count`` others, all are returned.
    """
    usable = candidates.where(F.col("id").isNotNull() & is_finite_vector(F.col("vector"))).select(
        F.col("id").cast("bigint").alias("id"),
        F.col("vector").cast("array<bigint>").alias("vector"),
        F.expr(is_query).alias("is_query"),
    )
    usable = stored(usable, "vectors")
    rows, sought = usable.agg(F.count("*"), F.count_if("is_query")).first()
    tasks = usable.sparkSession.sparkContext.defaultParallelism
    blocks = -(-rows // int(np.clip(rows / (2 * tasks), *BLOCK_ROWS))) if rows else 1
    query_blocks = max(-(-sought // QUERY_ROWS), 1)

    def dealt(seed: int, parts: int):
        return F.pmod(F.xxhash64(F.lit(seed), "id", "vector"), F.lit(parts)).cast("int")

    def every(parts: int):
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    length = F.size("vector").alias("length")
    held = usable.select(length, dealt(1, blocks).alias("block"), every(query_blocks).alias("query_block"), "id", "vector", F.lit(False).alias("asks"))
    asked = usable.where("is_query").select(
        length, every(blocks).alias("block"), dealt(2, query_blocks).alias("query_block"), "id", "vector", F.lit(True).alias("asks")
    )
    piece = ["length", "block", "query_block"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, piece):
            ids, asks = group["id"].to_numpy(), group["asks"].to_numpy()
            vectors = group["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1).astype(np.float64)
            for query_id, found, scores in _search(ids[~asks], vectors[~asks], ids[asks], vectors[asks], count):
                columns = [pa.array(np.full(len(found), query_id)), pa.array(found), pa.array(scores.astype(np.int64))]
                yield pa.record_batch(columns, ["query_id", "id", "score"])

    together = held.unionByName(asked).repartition(*piece).sortWithinPartitions(*piece)
    best = together.mapInArrow(search, "query_id bigint, id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "id", "score")


def embedding_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth, by id.
    Embeddings are compared in whole steps of 1/256."""
    rows = load(spark, folder, "embeddings").where(is_finite_vector(F.col("embedding")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS_PER_UNIT))
    found = best_matches(rows.select(F.col("vec_id").alias("id"), steps.alias("vector")), "id % 50 = 0")
    return found.withColumnRenamed("id", "vec_id")
