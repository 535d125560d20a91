"""Dealing records out to shards of nearly equal size.

Every record belongs for good to one of a few thousand virtual slots, chosen by
a hash of its id. Only slots are assigned to shards: a small versioned map
says which shard holds which slot. When sizes drift or shards are added, a new
version moves a few slots and all other records stay where they are.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.tables import id_and_text, load
from tessera.storage import run_folder

SLOTS = 4096

# Editing a map stops once the largest and smallest shard differ by no more than
# this share of an average shard, so that no records move for little.
TOLERANCE = 0.01


def slot_records(docs: DataFrame, slots: int = SLOTS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per record: ``id``, ``size`` (UTF-8 bytes of the text plus one;
    a NULL text has no bytes), ``text_crc32`` and its ``virtual_slot``.

    The slot depends on the id alone, so copies of one text spread over the
    slots. Records without an id are told apart by their text.
    """
    rows = id_and_text(docs, id_col, text_col)
    key = F.xxhash64("id", F.when(F.col("id").isNull(), F.col("text")))
    return rows.select(
        "id",
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 1).alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).cast("bigint").alias("text_crc32"),
        F.pmod(key, F.lit(slots)).cast("int").alias("virtual_slot"),
    )


def slot_sizes(records: DataFrame) -> dict[int, tuple[int, int]]:
    """Bytes and rows of each occupied slot; at most one entry per slot."""
    found = records.groupBy("virtual_slot").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    return {r["virtual_slot"]: (r["size"], r["n"]) for r in found}


def balance(sizes: dict[int, int], shards: int, slots: int = SLOTS, current: list[int] | None = None) -> list[int]:
    """The shard of every slot, so that shards hold nearly equal bytes.

    Without a ``current`` map the largest slots are placed first, each on the
    lightest shard. With one, slots move only off the heaviest shard onto the
    lightest, and only until the two are nearly equal.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    load_of = [0] * shards
    if current is None:
        placed = [slot % shards for slot in range(slots)]
        lightest = [(0, shard) for shard in range(shards)]
        for slot in sorted(sizes, key=lambda s: (-sizes[s], s)):
            held, shard = heapq.heappop(lightest)
            placed[slot] = shard
            load_of[shard] = held + sizes[slot]
            heapq.heappush(lightest, (load_of[shard], shard))
        return placed
    placed = [shard if shard < shards else -1 for shard in current]
    for slot, shard in enumerate(placed):
        if shard >= 0:
            load_of[shard] += sizes.get(slot, 0)
    for slot in sorted((s for s, shard in enumerate(placed) if shard < 0), key=lambda s: (-sizes.get(s, 0), s)):
        placed[slot] = min(range(shards), key=lambda k: (load_of[k], k))
        load_of[placed[slot]] += sizes.get(slot, 0)
    while True:
        heavy = max(range(shards), key=lambda k: load_of[k])
        light = min(range(shards), key=lambda k: load_of[k])
        gap = load_of[heavy] - load_of[light]
        movable = [s for s, shard in enumerate(placed) if shard == heavy and 0 < sizes.get(s, 0) < gap]
        if not movable or gap <= TOLERANCE * sum(load_of) / shards:
            return placed
        slot = min(movable, key=lambda s: (abs(gap - 2 * sizes[s]), s))
        placed[slot] = light
        load_of[heavy] -= sizes[slot]
        load_of[light] += sizes[slot]


def save_map(spark: SparkSession, folder: str, placed: list[int], version: int) -> None:
    """Store a version of the slot map; an existing version is never changed."""
    rows = spark.createDataFrame(list(enumerate(placed)), "virtual_slot int, shard int")
    rows.coalesce(1).write.mode("errorifexists").parquet(f"{folder.rstrip('/')}/version={version}")


def read_map(spark: SparkSession, folder: str, version: int | None = None) -> tuple[int, list[int]]:
    """A stored version of the slot map, the newest by default."""
    maps = spark.read.parquet(folder)
    if version is None:
        version = maps.agg(F.max("version")).first()[0]
    rows = maps.where(F.col("version") == version).select("virtual_slot", "shard").collect()
    return version, [shard for _, shard in sorted((r["virtual_slot"], r["shard"]) for r in rows)]


def rebalance(spark: SparkSession, records: DataFrame, folder: str, shards: int) -> int:
    """Edit the newest stored map for the records' present sizes and the given
    number of shards, store it as the next version, and return that version."""
    version, placed = read_map(spark, folder)
    sizes = {slot: size for slot, (size, _) in slot_sizes(records).items()}
    save_map(spark, folder, balance(sizes, shards, len(placed), placed), version + 1)
    return version + 1


def place(records: DataFrame, placed: list[int], sizes: dict[int, tuple[int, int]]) -> DataFrame:
    """The records with their ``shard`` and their ``position`` in it, which
    runs from 0 without gaps.

    Positions are counted within each virtual slot and shifted by the rows of
    the shard's earlier slots, so no task numbers a whole shard.
    """
    spark, filled, starts = records.sparkSession, {}, []
    for slot, shard in enumerate(placed):
        starts.append((slot, shard, filled.get(shard, 0)))
        filled[shard] = filled.get(shard, 0) + sizes.get(slot, (0, 0))[1]
    lookup = spark.createDataFrame(starts, "virtual_slot int, shard int, first_position bigint")
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("id", "text_crc32", "size"))
    numbered = records.withColumn("within", within - 1)
    return numbered.join(F.broadcast(lookup), "virtual_slot").withColumn(
        "position", F.col("first_position") + F.col("within")
    )


def shard_documents(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """All documents dealt to ``shards`` shards of nearly equal bytes.

    Stores the slot map it makes in the cluster's shared folder as version 1.
    ``slot`` is the document's position in its shard; ``virtual_slot`` is the
    fixed slot that the map assigns. An empty table gives an empty result.
    """
    records = slot_records(load(spark, folder, "documents"))
    sizes = slot_sizes(records)
    maps = run_folder(spark, "slot-map")
    save_map(spark, maps, balance({slot: size for slot, (size, _) in sizes.items()}, shards), version=1)
    version, placed = read_map(spark, maps)
    return place(records, placed, sizes).select(
        F.col("id").alias("doc_id"),
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        F.lit(version).alias("map_version"),
    )
