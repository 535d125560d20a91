"""Counting a text's tokens without producing them.

Byte-pair encoding starts from single characters and keeps joining the adjacent
pair that ranks first in the vocabulary. Each join removes one symbol, so the
number of tokens is the number of characters minus the number of joins. A heap
holds the joinable pairs and a linked list the remaining symbols.
"""

from __future__ import annotations

import re
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import id_and_text, load, map_rows
from tessera.llm.vocabulary import BPE, marked_words, model_path, read_vocabulary

# Bytes of words and counts that a worker remembers before it starts afresh. A text
# without spaces is one word, so words are not counted.
REMEMBERED_BYTES = 150 << 20
WORD_BYTES = 150  # of every word, beside its letters


def joined_symbols(word: str, costs: dict[str, float]) -> list[int]:
    """Where each symbol ends once no adjacent pair of ``word`` can be joined,
    by the position where it starts; 0 marks a position inside a symbol."""
    size = len(word)
    ends = list(range(1, size + 1))
    before = list(range(-1, size))
    pairs = [(costs[pair], i, i + 2) for i in range(size - 1) if (pair := word[i : i + 2]) in costs]
    heapify(pairs)
    while pairs:
        _, start, end = heappop(pairs)
        middle = ends[start]
        if not 0 < middle < end or ends[middle] != end:
            continue  # one of the two symbols has been joined to another since
        ends[start], ends[middle], before[end] = end, 0, start
        previous = before[start]
        if previous >= 0 and (pair := word[previous:end]) in costs:
            heappush(pairs, (costs[pair], previous, end))
        if end < size and (pair := word[start : ends[end]]) in costs:
            heappush(pairs, (costs[pair], start, ends[end]))
    return ends


def count_word(word: str, costs: dict[str, float], has_bytes: bool = True) -> int:
    """Tokens of one marked word: its characters less the joins. A character
    outside the vocabulary counts once for each of its bytes."""
    count = len(word) - joined_symbols(word, costs).count(0)
    if has_bytes:
        count += sum(len(c.encode()) - 1 for c in word if c not in costs)
    return count


class Counts(dict):
    """Token counts of words, worked out when first asked for."""

    def __init__(self, costs: dict[str, float], has_bytes: bool):
        super().__init__()
        self.costs, self.has_bytes, self.held = costs, has_bytes, 0

    def __missing__(self, word: str) -> int:
        if self.held >= REMEMBERED_BYTES:
            self.clear()
            self.held = 0
        self.held += WORD_BYTES + len(word.encode())
        count = self[word] = count_word(word, self.costs, self.has_bytes)
        return count


def token_counts(docs: DataFrame, model: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every document under a
    byte-pair SentencePiece model, without begin or end tokens.

    ``model`` is the path of the vocabulary file, read on the driver only. NULL
    and empty texts have no bytes and no tokens.
    """
    vocabulary = read_vocabulary(model_path(model))
    if vocabulary["kind"] != BPE:
        raise ValueError("the vocabulary is not one of byte-pair merges")
    costs = {piece: cost for piece, (_, cost) in vocabulary["ranks"].items()}
    shared = docs.sparkSession.sparkContext.broadcast(
        {"costs": costs, "has_bytes": bool(vocabulary["bytes"]), "word": vocabulary["word"]}
    )

    def count(batch: pa.RecordBatch) -> pa.Table:
        known = shared.value
        # Kept with the broadcast value, so that later tasks of this worker find it.
        counts = known.setdefault("counts", Counts(known["costs"], known["has_bytes"]))
        word = re.compile(known["word"])
        texts = [t or "" for t in batch["text"].to_pylist()]
        totals = [sum(map(counts.__getitem__, marked_words(text, word))) for text in texts]
        return pa.table([batch["id"], batch["n_bytes"], pa.array(totals, pa.int64())], ["id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    rows = id_and_text(docs, id_col, text_col).withColumn("n_bytes", size)
    return map_rows(rows, count, f"id {rows.schema['id'].dataType.simpleString()}, n_bytes bigint, n_tokens bigint")


def document_tokens(spark: SparkSession, folder: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    return token_counts(load(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
