"""Near-duplicate documents by SimHash.

A document's fingerprint has 64 bits; each is the majority vote of that bit
over the hashes of its word shingles. Texts that differ little have
fingerprints that differ in few bits.

Close fingerprints are found without comparing all pairs. The 64 bits are cut
into blocks, three more than the bits that may differ. Differing bits touch at
most that many blocks, so a close pair agrees on at least three whole blocks
(about 32 bits), and only fingerprints that share three blocks are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.tables import groups, id_and_text, load, map_rows, stored, text_bytes

SHINGLE_WORDS = 3
MAX_BITS = 3
SHARED_BLOCKS = 3
HASH_SEED = 42

# Fingerprints that agree on the same blocks are compared in cells of at most
# about twice this many.
CELL_ROWS = 20_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a UTF-8 text.

    A-Z count as a-z and ASCII white space separates words. A text shorter than
    a shingle is one shingle; a text without words has fingerprint 0. A bit is
    set if more than half of the shingle hashes have it.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    width = min(shingle_words, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[: len(words) - width]]).tolist()
    digest = xxhash.xxh64_intdigest
    votes, total = np.zeros(64, np.int64), len(starts)
    stops = (ends[width - 1 :] - 1).tolist()
    for first in range(0, total, 1 << 16):
        part = range(first, min(first + (1 << 16), total))
        hashes = np.fromiter((digest(joined[starts[i] : stops[i]], HASH_SEED) for i in part), np.uint64, len(part))
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > total, bitorder="little").view("<u8")[0])


def fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id`` and ``fingerprint`` (the 64 bits as a signed number) per document."""

    def run(batch: pa.RecordBatch) -> pa.Table:
        values = [fingerprint(text, shingle_words) for text in text_bytes(batch["text"])]
        return pa.table([batch["id"], pa.array(np.array(values, np.uint64).view(np.int64))], ["id", "fingerprint"])

    rows = id_and_text(docs, id_col, text_col)
    return map_rows(rows, run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint bigint")


def block_masks(max_bits: int, shared: int = SHARED_BLOCKS) -> list[int]:
    """A mask for every choice of ``shared`` blocks out of ``max_bits + shared``."""
    count = max_bits + shared
    edges = [round(i * 64 / count) for i in range(count + 1)]
    blocks = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(edges, edges[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(blocks, shared)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _links_within(members: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect whatever is connected among ``members``, at most one
    for each: a fingerprint leaves the search as soon as it has been reached."""
    left = members
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = np.bitwise_count(left ^ one) <= max_bits
            if near.any():
                found = left[near]
                for other in found.view(np.int64).tolist():
                    yield int(one.view(np.int64)), other
                reached.extend(found)
                left = left[~near]


def close_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` between distinct values of ``prints.fingerprint``
    that differ in at most ``max_bits`` bits.

    Not every pair is listed: any two fingerprints joined by a chain of close
    pairs are joined by a chain of links. A set of blocks on which very many
    fingerprints agree is cut into parts, and each pair of parts is one cell,
    so its comparisons spread over tasks of bounded size.
    """
    masks = F.explode(F.array(*[F.lit(_signed(m)) for m in block_masks(max_bits)]))
    keyed = (
        prints.select("fingerprint", masks.alias("mask"))
        .withColumn("value", F.col("fingerprint").bitwiseAND(F.col("mask")))
    )
    sizes = keyed.groupBy("mask", "value").agg(
        F.count("*").alias("n"), F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b")
    )
    pairs = sizes.where(f"n = 2 and bit_count(a ^ b) <= {int(max_bits)}").select("a", "b")
    parts = F.ceil(F.col("n") / CELL_ROWS).cast("int")
    crowded = sizes.where("n > 2").select("mask", "value", parts.alias("parts"))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    cells = (
        keyed.join(crowded, ["mask", "value"])
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("mask", "value", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "fingerprint")
    )
    cell = ["mask", "value", "low", "high"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, cell):
            found = list(_links_within(group["fingerprint"].to_numpy().view(np.uint64), max_bits))
            if found:
                a, b = zip(*found, strict=True)
                yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    together = cells.repartition(*cell).sortWithinPartitions(*cell)
    return pairs.unionByName(together.mapInArrow(link, "a bigint, b bigint")).distinct()


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``id``, ``fingerprint`` and ``component`` of every document.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits; ``component`` is the smallest id that a document reaches over links,
    itself included. Copies share one fingerprint and are compared once. NULL
    and empty texts have fingerprint 0 and are linked like any other.
    """
    prints = stored(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    groups = connected_components(close_fingerprints(distinct, max_bits))
    named = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = named.groupBy("component").agg(F.min("first_id").alias("smallest"))
    labels = named.join(smallest, "component").select("fingerprint", F.col("smallest").alias("component"))
    return prints.join(labels, "fingerprint").select("id", "fingerprint", "component")


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    found = near_duplicates(load(spark, folder, "documents"))
    return found.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
