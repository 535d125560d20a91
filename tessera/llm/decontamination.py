"""Finding benchmark passages inside training documents.

Winnowing: of every nine neighbouring five-word hashes the smallest is kept as
a fingerprint. Two texts that share thirteen words in a row share such a group
of nine, so they keep a common fingerprint. Document fingerprints that also
occur in the benchmark are extended to the thirteen-word windows around them,
and an exact join with the benchmark's windows confirms or rejects each one.

Which fingerprints occur in the benchmark is looked up in a Bloom filter of
fixed size. It never misses one; false hits only add rows that the join drops.
Benchmark texts of fewer than thirteen words form one window each and are
looked up at every position.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.filters import bloom_filter, may_hold
from tessera.llm.tables import id_and_text, join_on, load, map_rows, stored, text_bytes
from tessera.llm.words import run_hashes, word_hashes, words_of

WINDOW = 13
GRAM = 5
GROUP = WINDOW - GRAM + 1

# A document is contaminated when at least one in so many of its words is hit.
CONTAMINATED_ONE_IN = 20

def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbouring values."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = pick(values[:-step], values[step:]) if len(values) > step else values[:0]
        reach += step
    return values


def fingerprint_positions(grams: np.ndarray) -> np.ndarray:
    """Positions whose hash is the smallest of some group of neighbours."""
    smallest = _slide(grams, GROUP, np.minimum)
    if not len(smallest):
        return np.empty(0, np.int64)
    edge = np.zeros(GROUP - 1, np.uint64)
    largest = _slide(np.concatenate([edge, smallest, edge]), GROUP, np.maximum)
    return np.flatnonzero(largest == grams)


def benchmark_windows(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Distinct windows of the benchmark texts: ``item``, ``passage`` (the
    words joined by spaces), ``length`` in words, and in ``hashes`` what the
    Bloom filter must hold for the window to be found."""

    def windows(batch: pa.RecordBatch) -> pa.Table:
        rows = []
        for item, text in zip(batch["id"].to_pylist(), text_bytes(batch["text"]), strict=True):
            words = words_of(text)
            length = min(len(words), WINDOW)
            if not length:
                continue
            hashes = word_hashes(words)
            wholes = run_hashes(hashes, length)
            for start in range(len(words) - length + 1):
                keep = [wholes[start]]
                if length == WINDOW:
                    grams = run_hashes(hashes[start : start + length], GRAM)
                    keep.append(grams.min())
                passage = b" ".join(words[start : start + length]).decode()
                rows.append((item, passage, length, np.array(keep, np.uint64).view(np.int64).tolist()))
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        kinds = (batch.schema.field("id").type, pa.string(), pa.int32(), pa.list_(pa.int64()))
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["item", "passage", "length", "hashes"])

    rows = id_and_text(benchmark, id_col, text_col)
    item_type = rows.schema["id"].dataType.simpleString()
    schema = f"item {item_type}, passage string, length int, hashes array<bigint>"
    return map_rows(rows, windows, schema).dropDuplicates(["item", "passage"])


def candidate_windows(words: list[bytes], table: np.ndarray, short: list[int]) -> Iterator[tuple[int, int]]:
    """Start and length of the document windows that may be in the benchmark."""
    hashes = word_hashes(words)
    grams = run_hashes(hashes, GRAM)
    hits = fingerprint_positions(grams)
    hits = hits[may_hold(table, grams[hits])]
    if len(hits):
        starts = np.unique((hits[:, None] - np.arange(GROUP)).ravel())
        starts = starts[(starts >= 0) & (starts <= len(words) - WINDOW)]
        for start in starts[may_hold(table, run_hashes(hashes, WINDOW, starts))].tolist():
            yield start, WINDOW
    for length in short:
        for start in np.flatnonzero(may_hold(table, run_hashes(hashes, length))).tolist():
            yield start, length


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """One row per document: ``id``, ``n_words``, ``n_hit`` (words inside a
    benchmark window), ``items`` (sorted ids, as text, of the benchmark texts
    found) and ``contaminated``.

    NULL and empty texts have no words and no hits; nor has any document when
    the benchmark is empty. Repeated rows each get their own result row.
    """
    windows = stored(benchmark_windows(benchmark, item_id_col, item_text_col), "benchmark-windows")
    lengths = [r["length"] for r in windows.select("length").distinct().collect()]
    short = sorted(n for n in lengths if n < WINDOW)
    table = docs.sparkSession.sparkContext.broadcast(bloom_filter(windows.select(F.explode("hashes").alias("hash"))))

    def scan(batch: pa.RecordBatch) -> pa.Table:
        counts, found = [], []
        for text in text_bytes(batch["text"]):
            words = words_of(text)
            counts.append(len(words))
            found.append(
                [
                    {"start": start, "length": length, "passage": b" ".join(words[start : start + length]).decode()}
                    for start, length in candidate_windows(words, table.value, short)
                ]
            )
        window = pa.struct([("start", pa.int32()), ("length", pa.int32()), ("passage", pa.string())])
        return pa.table(
            [batch["id"], batch["text_hash"], pa.array(counts, pa.int64()), pa.array(found, pa.list_(window))],
            ["id", "text_hash", "n_words", "windows"],
        )

    rows = id_and_text(docs, id_col, text_col).withColumn("text_hash", F.xxhash64("text"))
    schema = (
        f"id {rows.schema['id'].dataType.simpleString()}, text_hash bigint, n_words bigint, "
        "windows array<struct<start: int, length: int, passage: string>>"
    )
    scanned = stored(map_rows(rows, scan, schema), "scanned-documents")
    candidates = scanned.where(F.size("windows") > 0).dropDuplicates(["id", "text_hash"])
    hits = candidates.select("id", "text_hash", F.inline("windows")).join(windows.select("item", "passage"), "passage")
    places = hits.select("id", "text_hash", "start", "length").distinct()
    covered = F.explode(F.sequence(F.col("start"), F.col("start") + F.col("length") - 1))
    words = places.select("id", "text_hash", covered.alias("word")).distinct()
    per_text = words.groupBy("id", "text_hash").agg(F.count("*").alias("n_hit"))
    item = F.col("item").cast("string")
    items = hits.groupBy("id", "text_hash").agg(F.array_sort(F.collect_set(item)).alias("items"))
    found = join_on(per_text, items, ["id", "text_hash"])
    n_hit = F.coalesce("n_hit", F.lit(0))
    return join_on(scanned, found, ["id", "text_hash"], "left").select(
        "id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (n_hit * CONTAMINATED_ONE_IN >= F.col("n_words"))).alias("contaminated"),
    )


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats the benchmark, and which items.

    ``items_sha256`` is the digest of the found item ids, sorted as text and
    joined by commas.
    """
    found = contamination(load(spark, folder, "documents"), load(spark, folder, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )
