"""Telling the language of a text from its character n-grams.

Each language has a Bloom filter of the four-character sequences typical of it.
The filters are bit-sliced: a table holds, at each position, a mask with one
bit per language, so a single lookup returns every language that knows a
sequence. Each table has room for 64 languages, and there are as many tables as
the languages need. A language's hits, less the hits expected by chance from how
full its filter is, decide.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.tables import id_and_text, load, map_rows

UNKNOWN = "und"

# Training reads about this many labelled texts, chosen by a hash of the id.
TRAINING_ROWS = 20_000
# The most frequent typical sequences kept for each language.
GRAMS_PER_LANGUAGE = 20_000
# A sequence is typical of a language that uses it at least this often,
# relative to the language that uses it most.
TYPICAL_SHARE = 0.5

CELLS = 1 << 19
# Languages whose bits fit in one mask.
MASK_BITS = 64
_FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


@dataclass
class Grams:
    """The four-character sequences of a batch of texts, one per letter: the
    character before it (a space at a word's start), the letter, and the next
    two characters of the word."""

    codes: np.ndarray
    text: np.ndarray


def letters() -> np.ndarray:
    """For every code point, itself if it is a letter, else a space."""
    return np.fromiter((c if chr(c).isalpha() else 32 for c in range(0x110000)), np.uint32, 0x110000)


def grams(texts: list[str | None], alphabet: np.ndarray) -> Grams:
    """Sequences of the texts, in lower case, with each one's text number."""
    lowered = [(t or "").lower() for t in texts]
    points = alphabet[np.frombuffer((" " + "   ".join(lowered) + "    ").encode("utf-32-le"), np.uint32)].astype(np.uint64)
    at = np.flatnonzero(points[1:-2] != 32)
    third = points[at + 2]
    fourth = np.where(third == 32, np.uint64(32), points[at + 3])
    codes = points[at] << np.uint64(48) ^ points[at + 1] << np.uint64(32) ^ third << np.uint64(16) ^ fourth
    ends = np.cumsum([len(t) + 3 for t in lowered])
    return Grams(codes, np.searchsorted(ends, at, side="right"))


@dataclass
class LanguageModel:
    """Bit-sliced Bloom filters: ``languages[i]`` has bit ``i % 64`` of the cells
    in row ``i // 64``."""

    languages: list[str]
    cells: np.ndarray
    chance: np.ndarray
    alphabet: np.ndarray


def _cells_of(codes: np.ndarray, size: int) -> list[np.ndarray]:
    shift = np.uint64(65 - size.bit_length())
    return [(codes ^ codes >> np.uint64(31)) * np.uint64(f) >> shift for f in _FACTORS]


def _bit(masks: np.ndarray, language: int) -> np.ndarray:
    """Whether each mask has the bit of a language, given by its number."""
    return (masks >> np.uint64(language % MASK_BITS) & np.uint64(1)) == 1


def train(docs: DataFrame, lang_col: str = "lang", id_col: str = "doc_id", text_col: str = "text") -> LanguageModel:
    """Learn a model from the texts whose language is given.

    Rows without a language or text teach nothing; without any labelled row the
    model knows no language.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    total = labelled.count()
    part = F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) < (TRAINING_ROWS / max(total, 1)) * (1 << 20)
    sample = labelled.where(part).select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
    alphabet = letters()
    shared = docs.sparkSession.sparkContext.broadcast(alphabet)

    def count(batch: pa.RecordBatch) -> pa.Table:
        langs, number = np.unique(np.array(batch["lang"].to_pylist(), object), return_inverse=True)
        found = grams(batch["text"].to_pylist(), shared.value)
        parts = []
        for k, lang in enumerate(langs):
            codes, n = np.unique(found.codes[number[found.text] == k], return_counts=True)
            columns = [pa.array([lang] * len(codes), pa.string()), pa.array(codes.view(np.int64)), pa.array(n, pa.int64())]
            parts.append(pa.table(columns, ["lang", "gram", "n"]))
        return pa.concat_tables(parts)

    counts = map_rows(sample, count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("lang"))
    typical = counts.withColumn("share", share).withColumn("highest", F.max("share").over(Window.partitionBy("gram")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    kept = (
        typical.where(F.col("share") >= TYPICAL_SHARE * F.col("highest"))
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= GRAMS_PER_LANGUAGE)
        .select("lang", "gram")
        .toArrow()
    )
    names = kept["lang"].to_pylist()
    languages = sorted(set(names))
    places = {lang: k for k, lang in enumerate(languages)}
    table, bit = np.divmod(np.array([places[x] for x in names], np.int64), MASK_BITS)
    cells = np.zeros((-(-len(languages) // MASK_BITS), CELLS), np.uint64)
    for at in _cells_of(kept["gram"].to_numpy().view(np.uint64), CELLS):
        np.bitwise_or.at(cells, (table, at), np.uint64(1) << bit.astype(np.uint64))
    filled = [np.count_nonzero(_bit(cells[k // MASK_BITS], k)) / CELLS for k in range(len(languages))]
    return LanguageModel(languages, cells, np.array(filled) ** len(_FACTORS), alphabet)


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``language``, ``score`` and ``letters`` of every document.

    The score is the share of the text's sequences that are typical of the
    language, from 0 to 1. Equal scores go to the first language by name. A
    NULL text, a text without letters, and every text under a model that knows
    no language are ``und`` with score 0; ``letters``, how many letters the text
    has, tells them apart.
    """
    shared = docs.sparkSession.sparkContext.broadcast(asdict(model))

    def run(batch: pa.RecordBatch) -> pa.Table:
        known = shared.value
        found = grams(batch["text"].to_pylist(), known["alphabet"])
        first, second = _cells_of(found.codes, known["cells"].shape[1])
        rows, names = batch.num_rows, [*known["languages"], UNKNOWN]
        total = np.bincount(found.text, minlength=rows)
        best, score = np.zeros(rows, np.int64), np.zeros(rows)
        for k, chance in enumerate(known["chance"]):
            if k % MASK_BITS == 0:
                cells = known["cells"][k // MASK_BITS]
                masks = cells[first] & cells[second]
            hits = np.bincount(found.text[_bit(masks, k)], minlength=rows)
            own = np.clip((hits - total * chance) / (1 - chance), 0, None) / np.maximum(total, 1)
            better = own > score
            best[better], score[better] = k, own[better]
        best[total == 0] = len(names) - 1
        score = np.clip(score, 0, 1)
        language = pa.array([names[k] for k in best], pa.string())
        columns = [batch["id"], language, pa.array(score, pa.float64()), pa.array(total, pa.int64())]
        return pa.table(columns, ["id", "language", "score", "letters"])

    rows = id_and_text(docs, id_col, text_col)
    kind = rows.schema["id"].dataType.simpleString()
    return map_rows(rows, run, f"id {kind}, language string, score double, letters bigint")


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept out of training: a third of them, by id."""
    return F.crc32(F.col(id_col).cast("string")) % 3 == 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from the labels of two thirds."""
    docs = load(spark, folder, "documents")
    found = identify(docs, train(docs.where(~held_out())))
    return found.select(
        F.col("id").alias("doc_id"),
        F.coalesce(held_out("id"), F.lit(False)).alias("held_out"),
        F.col("language").alias("lang_pred"),
        "score",
    )
