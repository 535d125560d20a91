"""The most similar vectors for every vector of a table.

Comparing all pairs would take work that grows with the square of the table. Vectors
are therefore kept by cluster: each belongs to the centre that it is most similar
to, and is compared with the vectors of the few clusters whose centres are nearest
to it. How many clusters that takes is measured: for a sample of vectors the true
neighbours are found among all rows, and enough clusters are searched to hold them.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.vectors import is_finite_vector
from tessera.storage import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Vectors in a cluster on average, and the most clusters. Centres are found from so
# many sampled vectors for each.
CLUSTER_ROWS = 5_000
MOST_CLUSTERS = 4_096
SAMPLED_PER_CLUSTER = 40

# Vectors whose true neighbours are found to measure the share that is not missed.
MEASURED = 200
LEAST_RECALL = 0.95

# Vectors on either side of one piece of work.
PIECE_ROWS = 8_000


def _units(column: pa.Array | pa.ChunkedArray, rows: int) -> np.ndarray:
    """Vectors scaled to length 1, one in each row."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    vectors = column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # so that no square overflows
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _centres(sample: np.ndarray, count: int, steps: int = 8) -> np.ndarray:
    """Centres of ``count`` clusters of the sampled unit vectors."""
    pick = np.random.default_rng(1)
    centres = sample[pick.choice(len(sample), count, replace=False)]
    for _ in range(steps if count > 1 else 0):
        nearest = np.concatenate([(part @ centres.T).argmax(axis=1) for part in np.array_split(sample, len(sample) // 4096 + 1)])
        order = np.argsort(nearest, kind="stable")
        used, starts = np.unique(nearest[order], return_index=True)
        sums = np.add.reduceat(sample[order], starts)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres[used] = np.where(lengths > 0, sums / np.maximum(lengths, 1e-300), centres[used])
    return centres


def _sampled(vectors: DataFrame, count: int) -> np.ndarray:
    found = vectors.orderBy(F.xxhash64(F.lit("sample"), "vector")).limit(count).select("vector").toArrow()
    return _units(found["vector"], found.num_rows)


def _clusters_to_search(held: DataFrame, centres: np.ndarray, sample: np.ndarray, count: int) -> int:
    """How many clusters hold ``LEAST_RECALL`` of the true neighbours of ``sample``."""
    places = np.argsort(np.argsort(-(sample @ centres.T), axis=1), axis=1)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                units = _units(batch["vector"], batch.num_rows)
                likeness = sample @ units.T
                best = np.argsort(-likeness, axis=1)[:, : count + 1]
                asked = np.repeat(np.arange(len(sample)), best.shape[1])
                rows = best.ravel()
                columns = [asked, likeness[asked, rows], places[asked, batch["cluster"].to_numpy()[rows]]]
                yield pa.record_batch([pa.array(c) for c in columns], ["asked", "likeness", "place"])

    found = held.select("cluster", "vector").mapInArrow(nearest, "asked bigint, likeness double, place bigint")
    first = Window.partitionBy("asked").orderBy(F.desc("likeness"))
    best = found.withColumn("n", F.row_number().over(first)).where(F.col("n").between(2, count + 1))  # the first is itself
    held_by = best.groupBy("place").count().orderBy("place").toArrow()
    if not held_by.num_rows:
        return 1
    share = np.cumsum(held_by["count"].to_numpy()) / sum(held_by["count"].to_pylist())
    return int(held_by["place"][int(np.searchsorted(share, LEAST_RECALL))].as_py()) + 1


def nearest_vectors(rows: DataFrame, id_col: str, vector_col: str, count: int = 10) -> DataFrame:
    """``id``, ``neighbor_id`` and ``similarity`` (the cosine) of the ``count``
    vectors most similar to each vector.

    At least nine in ten of the neighbours are as similar as the true ones; each
    similarity is exact. Vectors that are NULL, all zeros or hold a NULL, NaN or
    infinite element are left out, and so are rows without an id. Ids are whole
    numbers that do not repeat. Only vectors of equal length are compared; where
    fewer than ``count`` others can be, all of them are returned.

    Copies of a vector are looked up once, and as many of them are kept as neighbours
    as anyone can need, so any number of copies costs no more than one.
    """
    vector = F.col(vector_col).cast("array<double>")
    usable = rows.select(F.col(id_col).cast("bigint").alias("id"), vector.alias("vector")).where(
        F.col("id").isNotNull() & is_finite_vector(F.col("vector")) & F.exists("vector", lambda x: x != 0)
    )
    same = F.struct(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector")).alias("same")
    copies = Window.partitionBy("same").orderBy("id")
    kept = usable.select("id", same, "vector").withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= count + 1)
    kept = stored(kept, "vectors")
    sizes = kept.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length, total = sizes or (0, 0)
    usual = kept.where(F.size("vector") == length)
    clusters = int(np.clip(total // CLUSTER_ROWS, 1, MOST_CLUSTERS))
    sample = _sampled(usual, max(clusters * SAMPLED_PER_CLUSTER, MEASURED)) if total else np.zeros((0, 1))
    centres = _centres(sample, clusters) if total else sample

    def at_home(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster = (_units(batch["vector"], batch.num_rows) @ centres.T).argmax(axis=1)
                yield pa.record_batch([*batch.columns, pa.array(cluster)], [*batch.schema.names, "cluster"])

    schema = "id bigint, same struct<col1: bigint, col2: bigint>, vector array<double>, copy int"
    placed = stored(usual.mapInArrow(at_home, f"{schema}, cluster bigint"), "clusters")
    searched = _clusters_to_search(placed, centres, sample[:MEASURED], count) if clusters > 1 else 1
    held = dict(placed.groupBy("cluster").count().toPandas().itertuples(index=False))
    held = np.array([held.get(cluster, 0) for cluster in range(clusters)])

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                order = np.argsort(-(_units(batch["vector"], batch.num_rows) @ centres.T), axis=1)
                seen = np.cumsum(held[order], axis=1) - held[order]
                asks = (np.arange(clusters) < searched) | (seen <= count)  # further ones, where these hold too few
                asks[:, 0] = False  # searched before
                row, place = np.nonzero(asks)
                columns = [*batch.select(["id", "vector"]).take(pa.array(row)).columns, pa.array(order[row, place])]
                yield pa.record_batch(columns, ["id", "vector", "cluster"])

    # Vectors of other lengths are one cluster for each length.
    other = kept.where(F.size("vector") != length).withColumn("cluster", -F.size("vector").cast("bigint"))
    members = placed.unionByName(other).select("cluster", "id", "vector")
    nothing = F.lit(None).cast("double").alias("least")
    asking = members.join(kept.where("copy = 1").select("id"), "id", "left_semi").select("id", "vector", "cluster", nothing)
    found = stored(_compared(members, asking, count + 1), "neighbors-at-home")
    # Only what is more similar than the last one found at home is of use from other clusters.
    last = found.groupBy("asked").agg(F.count("*").alias("n"), F.min("similarity").alias("least")).where(F.col("n") > count)
    asking = placed.where("copy = 1").select("id", "vector").mapInArrow(visits, "id bigint, vector array<double>, cluster bigint")
    asking = asking.join(last, F.col("id") == F.col("asked"), "left").select("id", "vector", "cluster", "least")
    found = found.unionByName(_compared(members, asking, count + 1))

    best = Window.partitionBy("asked").orderBy(F.desc("similarity"), "neighbor_id")
    first = found.withColumn("n", F.row_number().over(best)).where(F.col("n") <= count + 1)
    listed = first.groupBy("asked").agg(F.array_sort(F.collect_list(F.struct("n", "neighbor_id", "similarity"))).alias("near"))
    answers = kept.where("copy = 1").join(listed, F.col("id") == F.col("asked")).select(F.col("same").alias("asked_for"), "near")
    everyone = usable.select("id", same).join(answers, F.col("same") == F.col("asked_for"))
    others = F.slice(F.filter("near", lambda x: x["neighbor_id"] != F.col("id")), 1, count)
    return everyone.select("id", F.inline(others)).select("id", "neighbor_id", "similarity")


def _compared(members: DataFrame, asking: DataFrame, count: int) -> DataFrame:
    """``asked``, ``neighbor_id`` and ``similarity``: for each row of ``asking`` the
    ``count`` most similar of the cluster's ``members``, without those that are less
    similar than ``least``. Both sides of a cluster are
    cut into parts, and each pair of parts is one piece of work."""
    both = members.select("cluster", "id", "vector", F.lit(False).alias("asks")).unionByName(
        asking.select("cluster", "id", "vector", F.lit(True).alias("asks"), "least"), allowMissingColumns=True
    )
    parts = both.groupBy("cluster").agg(
        F.ceil(F.count_if(~F.col("asks")) / PIECE_ROWS).cast("int").alias("member_parts"),
        F.ceil(F.count_if("asks") / PIECE_ROWS).cast("int").alias("asking_parts"),
    ).where("member_parts > 0 and asking_parts > 0")
    other_parts = F.when(F.col("asks"), F.col("member_parts")).otherwise(F.col("asking_parts"))
    own_parts = F.when(F.col("asks"), F.col("asking_parts")).otherwise(F.col("member_parts"))
    dealt = both.join(parts, "cluster").select(
        "cluster", "id", "vector", "asks", "least",
        F.pmod(F.xxhash64("id"), own_parts).alias("own"),
        F.explode(F.sequence(F.lit(0), other_parts - 1)).alias("other"),
    )
    piece = dealt.select(
        "cluster",
        F.when(F.col("asks"), F.col("other")).otherwise(F.col("own")).alias("members"),
        F.when(F.col("asks"), F.col("own")).otherwise(F.col("other")).alias("askers"),
        "id", "vector", "asks", "least",
    )

    def compare(table: pa.Table) -> pa.Table:
        ids, asks = table["id"].to_numpy(), table["asks"].to_numpy()
        units = _units(table["vector"], len(ids))
        there, there_ids, asking_units, asking_ids = units[~asks], ids[~asks], units[asks], ids[asks]
        least = np.nan_to_num(table["least"].to_numpy().astype(np.float64), nan=-np.inf)[asks]
        kept, columns = min(count, len(there)), []
        for start in range(0, len(asking_ids), 1_000):
            here, here_ids = asking_units[start : start + 1_000], asking_ids[start : start + 1_000]
            likeness = here @ there.T
            best = np.argpartition(-likeness, kept - 1, axis=1)[:, :kept] if kept else np.zeros((len(here), 0), int)
            values = np.take_along_axis(likeness, best, axis=1)
            row, place = np.nonzero(values >= least[start : start + 1_000, None])
            columns.append((here_ids[row], there_ids[best[row, place]], values[row, place]))
        asked, near, similarity = (np.concatenate(c) for c in zip(*columns, strict=True)) if columns else ([], [], [])
        kinds = (pa.int64(), pa.int64(), pa.float64())
        arrays = [pa.array(c, k) for c, k in zip((asked, near, similarity), kinds, strict=True)]
        return pa.table(arrays, ["asked", "neighbor_id", "similarity"])

    return piece.groupBy("cluster", "members", "askers").applyInArrow(
        compare, "asked bigint, neighbor_id bigint, similarity double"
    )
