"""Turning texts into SentencePiece token ids and back.

The distinct words of a batch are sorted, which puts them in the order of a
depth-first walk through their trie. A forward pass finds, for every prefix, the
last piece of its best segmentation. Neighbouring words share prefixes, so each
word resumes from the results of the prefix it has in common with the one
before.

Which segmentation is best depends on the model. For a unigram model it is the
one with the highest total score (Viterbi). A byte-pair model is defined by its
merges, and the highest total would give other ids than the model was made
with. There the last piece of a prefix is the only one that the merges leave
standing beside the piece before it.
"""

from __future__ import annotations

import re
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import id_and_text, load, map_rows
from tessera.llm.token_counts import joined_symbols
from tessera.llm.vocabulary import BPE, marked_words, model_path, read_vocabulary

# What a worker remembers before it forgets: pairs of pieces, and bytes of words and
# their ids. A text without spaces is one word, so words are not counted.
REMEMBERED_PAIRS = 200_000
REMEMBERED_BYTES = 40 << 20
WORD_BYTES = 200  # of every word, beside its letters

# Cost of a character that no piece covers, above that of any piece.
UNCOVERED = 1e6


class Encoder:
    """Finds the token ids of marked words; see the module's description."""

    def __init__(self, vocabulary: dict):
        self.costs = {piece: cost for piece, (_, cost) in vocabulary["ranks"].items()}
        self.tokens = {piece: number.to_bytes(4, "little") for piece, (number, _) in vocabulary["ranks"].items()}
        self.endings = {piece[i:] for piece in self.costs for i in range(len(piece))}
        self.byte_ids, self.unknown = vocabulary["bytes"], vocabulary["unknown"]
        self.merges = vocabulary["kind"] == BPE
        self.word = re.compile(vocabulary["word"])
        self.ids: dict[str, bytes] = {}
        self.held = 0
        self.pairs: dict[tuple[str, str], bool] = {}

    def stands(self, left: str, right: str) -> bool:
        """Whether merging ``left + right`` ends in exactly these two pieces."""
        known = self.pairs.get((left, right))
        if known is None:
            ends = joined_symbols(left + right, self.costs)
            known = ends[len(left)] == len(left) + len(right) and (not left or ends[0] == len(left))
            if len(self.pairs) >= REMEMBERED_PAIRS:
                self.pairs.clear()
            self.pairs[left, right] = known
        return known

    def step(self, word: str, end: int, starts: list[int], totals: list[float]) -> tuple[int, float]:
        """Where the last piece of ``word[:end]`` starts, and the total cost so far."""
        best, last = totals[end - 1] + UNCOVERED, end - 1
        start = end - 1
        while start >= 0 and (piece := word[start:end]) in self.endings:
            if piece in self.costs:
                if not self.merges:
                    best, last = min((best, last), (totals[start] + self.costs[piece], start))
                elif self.stands(word[starts[start] : start], piece):
                    return start, 0.0
            start -= 1
        return last, best

    def learn(self, words: set[str]) -> None:
        """Encode ``words``, sharing the work on common prefixes."""
        starts, totals, previous = [0], [0.0], ""
        for word in sorted(words):
            shared = len(commonprefix([previous, word]))
            del starts[shared + 1 :], totals[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                start, total = self.step(word, end, starts, totals)
                starts.append(start)
                totals.append(total)
            self.ids[word] = self.read_back(word, starts)
            self.held += WORD_BYTES + len(word) + len(self.ids[word])
            previous = word

    def read_back(self, word: str, starts: list[int]) -> bytes:
        """The ids of a word, from where the last piece of each prefix starts."""
        found, end = [], len(word)
        while end:
            piece, end = word[starts[end] : end], starts[end]
            found.append(self.tokens.get(piece) or self.spelled(piece))
        return b"".join(reversed(found))

    def spelled(self, character: str) -> bytes:
        """Ids of a character that is no piece: those of its bytes, if the model
        has them."""
        ids = [self.byte_ids[b] for b in character.encode()] if self.byte_ids else [self.unknown]
        return np.array(ids, "<i4").tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as consecutive 32-bit numbers."""
        words = [marked_words(text or "", self.word) for text in texts]
        wanted = set().union(*words)
        if self.held >= REMEMBERED_BYTES:  # frequent words are wanted again, others rarely
            self.ids = {word: self.ids[word] for word in wanted & self.ids.keys()}
            self.held = sum(WORD_BYTES + len(word) + len(ids) for word, ids in self.ids.items())
        self.learn(wanted - self.ids.keys())
        return [b"".join(map(self.ids.__getitem__, found)) for found in words]


def encode(docs: DataFrame, model: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``tokens`` (an array of ids) of every document.

    ``model`` is the path of the vocabulary file, read on the driver only. No
    begin or end tokens are added. A NULL text has NULL tokens and an empty text
    has none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(model_path(model)))

    def run(batch: pa.RecordBatch) -> pa.Table:
        known = shared.value
        if "encoder" not in known:  # kept with the broadcast value for later tasks of this worker
            known["encoder"] = Encoder(known)
        found = known["encoder"].encode(batch["text"].to_pylist())
        offsets = np.concatenate([[0], np.cumsum([len(ids) // 4 for ids in found])]).astype(np.int32)
        values = pa.array(np.frombuffer(b"".join(found), "<i4"))
        tokens = pa.ListArray.from_arrays(pa.array(offsets), values, mask=batch["text"].is_null())
        return pa.table([batch["id"], tokens], ["id", "tokens"])

    rows = id_and_text(docs, id_col, text_col)
    return map_rows(rows, run, f"id {rows.schema['id'].dataType.simpleString()}, tokens array<int>")


def decode(encoded: DataFrame, model: str | None = None, id_col: str = "id", tokens_col: str = "tokens") -> DataFrame:
    """``id`` and ``text`` for rows of token ids; the exact inverse of
    :func:`encode`, but for the character "▁": the format writes spaces as it, so
    it comes back as a space. NULL tokens give a NULL text. Bytes that form no
    character become the replacement character."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(model_path(model))["pieces"])

    def run(batch: pa.RecordBatch) -> pa.Table:
        tokens = batch["tokens"]
        pieces = pa.array(shared.value, pa.binary()).take(tokens.flatten())
        ends = np.cumsum(pc.fill_null(pc.list_value_length(tokens), 0).to_numpy(), dtype=np.int32)
        offsets = pa.array(np.concatenate([np.zeros(1, np.int32), ends]))
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, pieces, mask=tokens.is_null()), b"")
        texts = [raw if raw is None else raw.decode(errors="replace")[1:] for raw in joined.to_pylist()]
        return pa.table([batch["id"], pa.array(texts, pa.string())], ["id", "text"])

    rows = encoded.select(F.col(id_col).alias("id"), F.col(tokens_col).alias("tokens"))
    return map_rows(rows, run, f"id {rows.schema['id'].dataType.simpleString()}, text string")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text:
    ``restored`` is false only for texts that contain the character "▁"."""
    docs = load(spark, folder, "documents")
    text_hash = F.xxhash64("text").alias("text_hash")
    encoded = encode(docs.select(F.struct("doc_id", text_hash).alias("key"), "text"), id_col="key")
    decoded = decode(encoded.select(F.struct("id", "tokens").alias("row"), "tokens"), id_col="row")
    return decoded.select(
        "id.id.doc_id",
        "id.tokens",
        F.size("id.tokens").alias("n_tokens"),
        (F.xxhash64("text") == F.col("id.id.text_hash")).alias("restored"),
    )
