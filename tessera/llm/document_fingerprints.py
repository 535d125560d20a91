"""MinHash fingerprints of documents.

A document is the set of its five-word shingles. Each of many random hash
functions orders all shingles anew, and the fingerprint keeps which one comes
first under each. Two fingerprints agree in about as many places as their
documents have shingles in common, relative to all shingles of both.

Near-duplicates are found from fingerprints: documents that agree on a whole
band of neighbouring places, and in most places overall, are candidates. The
shingles of candidates are then compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.filters import bloom_filter, may_hold
from tessera.llm.tables import groups, id_and_text, join_on, load, map_rows, stored, text_bytes
from tessera.llm.words import run_hashes, word_hashes, words_of

SHINGLE_WORDS = 5
HASHES = 128

# The functions x -> a * x + b (mod 2**32), with odd a, drawn once.
_RANDOM = np.random.default_rng(20240229)
MULTIPLIERS = _RANDOM.integers(0, 1 << 31, (HASHES, 1), np.uint32) * np.uint32(2) + np.uint32(1)
OFFSETS = _RANDOM.integers(0, 1 << 32, (HASHES, 1), np.uint32)

# Documents that share this part of all their shingles are near-duplicates.
SIMILAR = 0.8

# 16 bands of 4 places: of the pairs at that similarity 99.98 % share a band.
BANDS, PLACES = 16, 4

# Texts that share a band are candidates if their fingerprints agree in this part
# of all places. Of the pairs at the similarity above 99.99 % do.
LIKELY = 0.64

# Candidates are compared in cells of at most about twice this many documents and
# this many bytes of shingles.
CELL_ROWS = 2_000
CELL_BYTES = 32 << 20

# Documents in a block of neighbours, and the most blocks.
BLOCK_ROWS = 4_000
MOST_BLOCKS = 10_000


def shingles(text: bytes, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """32-bit hashes of a text's word shingles. A text with fewer words is one
    shingle; a text without words has none."""
    words = words_of(text)
    width = min(shingle_words, len(words))
    return (run_hashes(word_hashes(words), width) >> np.uint64(32)).astype(np.uint32) if width else np.empty(0, np.uint32)


def minhash(hashes: np.ndarray) -> np.ndarray:
    """The fingerprint of a set of shingle hashes: 16 bits for each function."""
    lowest = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(hashes), 4096):
        mixed = hashes[start : start + 4096] * MULTIPLIERS
        mixed += OFFSETS
        np.minimum(lowest, mixed.min(axis=1), out=lowest)
    return (lowest >> np.uint32(8)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of places in which two fingerprints agree."""
    return float(np.mean(a == b))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``fingerprint`` (hexadecimal) of every document. NULL and
    empty texts share one fingerprint."""

    def run(batch: pa.RecordBatch) -> pa.Table:
        found = [minhash(shingles(text)).tobytes().hex() for text in text_bytes(batch["text"])]
        return pa.table([batch["id"], pa.array(found, pa.string())], ["id", "fingerprint"])

    rows = id_and_text(docs, id_col, text_col)
    return map_rows(rows, run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint string")


def hash_of(text: str) -> Column:
    """What a text is known by; NULL counts as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def candidate_groups(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents as ``id`` and ``text_hash``, and the distinct texts with a likely
    near-duplicate as ``text_hash``, ``first_id``, ``n_bytes`` (of their shingles)
    and ``candidates`` (which group: texts tied by likely pairs, directly or through
    others)."""

    def run(batch: pa.RecordBatch) -> pa.Table:
        sets = [shingles(text) for text in text_bytes(batch["text"])]
        marks = [minhash(s) for s in sets]
        bands = pa.ListArray.from_arrays(
            pa.array(np.arange(0, (len(marks) + 1) * BANDS, BANDS, np.int32)),
            pa.array(np.frombuffer(b"".join(m[: BANDS * PLACES].tobytes() for m in marks), np.int64)),
        )
        # A byte of each place is enough to compare fingerprints.
        short = pa.array([m.astype(np.uint8).tobytes() for m in marks], pa.binary())
        sizes = pa.array([s.nbytes for s in sets], pa.int64())
        return pa.table([batch["id"], batch["text_hash"], sizes, short, bands], ["id", "text_hash", "n_bytes", "mark", "bands"])

    rows = docs.select("id", "text", hash_of("text").alias("text_hash"))
    schema = "id bigint, text_hash bigint, n_bytes bigint, mark binary, bands array<bigint>"
    marked = stored(map_rows(rows, run, schema), "minhash-bands")
    found = connected_components(likely_pairs(marked))
    texts = marked.groupBy("text_hash").agg(F.min("id").alias("first_id"), F.max("n_bytes").alias("n_bytes"))
    named = found.select(F.col("node").alias("text_hash"), F.col("component").alias("candidates"))
    return marked.select("id", "text_hash"), stored(named.join(texts, "text_hash"), "minhash-candidates")


def likely_pairs(marked: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of texts that share a band and have like fingerprints,
    enough of them to connect whatever all such pairs connect.

    Each text is compared with the smallest one of every band it shares, its centre.
    Those like their centre are tied by it and need no comparison with each other;
    the few that are not are compared with all others around the same centre.
    """
    texts = marked.groupBy("text_hash").agg(F.any_value("bands").alias("bands"))
    banded = texts.select("text_hash", F.posexplode("bands").alias("band", "value"))
    shared = banded.groupBy("band", "value").agg(F.min("text_hash").alias("b"), F.count("*").alias("n")).where("n > 1")
    around = banded.join(shared, ["band", "value"]).where("text_hash <> b").select(F.col("text_hash").alias("a"), "b")
    around = stored(around.distinct(), "minhash-centres")
    held = around.select(F.explode(F.array("a", "b")).alias("text_hash")).distinct()
    marks = marked.join(held, "text_hash", "left_semi").groupBy("text_hash").agg(F.any_value("mark").alias("mark"))
    marks = stored(marks, "minhash-marks")

    def beside_centre(batch: pa.RecordBatch) -> pa.Table:
        own, centre = (_places(batch[c]) for c in ("mark", "centre"))
        is_like = pa.array(np.mean(own == centre, axis=1) >= LIKELY)
        return pa.table([batch["a"], batch["b"], batch["mark"], is_like], ["a", "b", "mark", "tied"])

    both = around.join(marks.withColumnRenamed("text_hash", "a"), "a").join(marks.toDF("b", "centre"), "b")
    compared = map_rows(both.select("a", "b", "mark", "centre"), beside_centre, "a bigint, b bigint, mark binary, tied boolean")
    compared = stored(compared, "minhash-compared")

    # Around each centre the tied texts form parts with negative numbers, the free
    # ones parts from 0. Every free part meets every part, itself included.
    parts = compared.groupBy("b").agg(
        F.ceil(F.count_if(F.col("tied")) / CELL_ROWS).cast("int").alias("tied_parts"),
        F.ceil(F.count_if(~F.col("tied")) / CELL_ROWS).cast("int").alias("free_parts"),
    )
    own = F.expr("cast(if(tied, -1 - pmod(a, tied_parts), pmod(a, free_parts)) as int)")
    cells = (
        compared.join(parts.where("free_parts > 0"), "b")
        .withColumn("part", own)
        .withColumn("other", F.expr("explode(sequence(if(tied, 0, -tied_parts), free_parts - 1))"))
        .select("b", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "a", "mark", "tied")
    )
    keys = ["b", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, keys):
            names = group["a"].to_numpy()
            found = list(_like_within(_places(group["mark"].combine_chunks()), group["tied"].to_numpy()))
            if found:
                a, b = np.array(found).T
                yield pa.record_batch([pa.array(names[a]), pa.array(names[b])], ["a", "b"])

    others = cells.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a bigint, b bigint")
    return compared.where("tied").select("a", "b").unionByName(others)


def _places(marks: pa.Array) -> np.ndarray:
    """Fingerprints, one in each row."""
    return np.frombuffer(b"".join(marks.to_pylist()), np.uint8).reshape(-1, HASHES)


def _like_within(marks: np.ndarray, tied: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of like fingerprints that connect whatever is connected. Tied ones
    are connected already: each free one needs at most one pair with them. In a
    group without tied ones, each is left alone as soon as it has been reached."""
    fixed, rest = np.flatnonzero(tied), np.flatnonzero(~tied)
    if len(fixed):
        for one in rest.tolist():
            near = np.mean(marks[fixed] == marks[one], axis=1) >= LIKELY
            if near.any():
                yield one, int(fixed[near.argmax()])
        return
    reached: list[int] = []
    while len(rest):
        if not reached:
            reached, rest = [int(rest[0])], rest[1:]
        one = reached.pop()
        near = np.mean(marks[rest] == marks[one], axis=1) >= LIKELY
        for other in rest[near].tolist():
            yield one, other
            reached.append(other)
        rest = rest[~near]


def _similar_within(members: list[np.ndarray], least: float) -> Iterator[tuple[int, int]]:
    """Pairs of similar shingle sets that connect whatever is connected, at most
    one for each set: it leaves the search as soon as it has been reached."""
    sizes = np.array([len(m) for m in members])
    _, numbers = np.unique(np.concatenate(members), return_inverse=True)
    parts = np.split(numbers, np.cumsum(sizes)[:-1])
    owner = np.repeat(np.arange(len(members)), sizes)
    left = np.ones(len(members), bool)
    held = np.zeros(len(numbers) + 1, bool)
    for first in range(len(members)):
        if not left[first]:
            continue
        left[first], reached = False, [first]
        while reached and left.any():
            one = reached.pop()
            held[:] = False
            held[parts[one]] = True
            common = np.bincount(owner[held[numbers]], minlength=len(members))
            union = np.maximum(sizes + sizes[one] - common, 1)
            near = np.flatnonzero(left & ((common / union >= least) | ((sizes == 0) & (sizes[one] == 0))))
            for other in near.tolist():
                yield one, other
            reached += near.tolist()
            left[near] = False
            if len(near):
                keep = left[owner]
                owner, numbers = owner[keep], numbers[keep]


def near_duplicates(docs: DataFrame, least: float = SIMILAR, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``text_hash`` and ``similar_id`` of every document: the smallest id
    that it reaches over pairs of documents sharing at least ``least`` of their
    shingles, itself included. Where ids repeat, ``text_hash`` (:func:`hash_of`)
    tells the documents apart.

    Copies are compared once. Only candidates' shingles are moved, and a large
    group of candidates is cut into parts whose pairs are compared in separate
    cells. Texts without words are alike. Ids are integers.
    """
    rows = id_and_text(docs, id_col, text_col).withColumn("id", F.col("id").cast("bigint"))
    marked, candidates = candidate_groups(rows)
    keys = candidates.select(F.xxhash64("first_id").alias("hash"))
    wanted = docs.sparkSession.sparkContext.broadcast(bloom_filter(keys))

    def cut(batch: pa.RecordBatch) -> pa.Table:
        batch = batch.filter(pa.array(may_hold(wanted.value, batch["id_hash"].to_numpy().view(np.uint64))))
        sets = [np.unique(shingles(text)).tobytes() for text in text_bytes(batch["text"])]
        return pa.table([batch["id"], batch["text_hash"], pa.array(sets, pa.binary())], ["first_id", "text_hash", "shingles"])

    hashed = rows.withColumns({"id_hash": F.xxhash64("id"), "text_hash": hash_of("text")})
    cells = ["candidates", "low", "high"]
    cut_into = F.ceil(F.greatest(F.count("*") / CELL_ROWS, F.sum("n_bytes") / CELL_BYTES)).cast("int")
    sizes = candidates.groupBy("candidates").agg(cut_into.alias("parts"))
    split = (
        candidates.join(sizes, "candidates")
        .withColumn("part", F.pmod("text_hash", "parts").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("first_id", "text_hash", "candidates", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    )
    moved = map_rows(hashed, cut, "first_id bigint, text_hash bigint, shingles binary").dropDuplicates(["first_id", "text_hash"])
    members = join_on(split, moved, ["first_id", "text_hash"]).select(*cells, "text_hash", "shingles")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, cells):
            names = group["text_hash"].to_numpy()
            found = list(_similar_within([np.frombuffer(s, np.uint32) for s in group["shingles"].to_pylist()], least))
            if found:
                a, b = np.array(found).T
                yield pa.record_batch([pa.array(names[a]), pa.array(names[b])], ["a", "b"])

    together = members.repartition(*cells).sortWithinPartitions(*cells)
    similar = connected_components(together.mapInArrow(compare, "a bigint, b bigint"))
    named = marked.join(similar, marked["text_hash"] == similar["node"], "left").select(
        "id", "text_hash", F.coalesce("component", "text_hash").alias("component")
    )
    smallest = named.groupBy("component").agg(F.min("id").alias("similar_id"))
    return named.join(smallest, "component").select("id", "text_hash", "similar_id")


def _blocks(ids: DataFrame) -> tuple[list[int], dict[int, list[int]]]:
    """Bounds that cut the ids into blocks of neighbours, and for the first id
    of each block the blocks that end just before it (the last block is followed
    by the first)."""
    total = ids.count()
    count = min(max(total // BLOCK_ROWS, 1), MOST_BLOCKS)
    shares = [k / count for k in range(1, count)]
    bounds = sorted(set(ids.agg(F.percentile_approx("id", shares, 10 * count)).first()[0] or [])) if shares else []
    block = F.lit(0)
    if bounds:
        lookup = F.array(*[F.lit(b) for b in bounds])
        block = F.size(F.filter(lookup, lambda b: b <= F.col("id")))
    firsts = sorted(tuple(r) for r in ids.groupBy(block.alias("block")).agg(F.min("id")).collect())
    before: dict[int, list[int]] = {}
    for k, (_, first) in enumerate(firsts):
        before.setdefault(first, []).append(firsts[k - 1][0])
    return bounds, before


def beside_next(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents arranged so that each is followed by the next one by id.

    Rows have ``block``, ``borrowed``, ``id``, ``text_hash``, ``packed`` (the
    compressed text) and ``label``. The rows of ``labels`` (``id``, ``text_hash``,
    ``label``) have no text and stand right before the documents with their id and
    hash, which spares a join with the texts.
    Partitions hold whole blocks, in order. The row that follows a block's last
    one is added to it, marked as ``borrowed``. Texts are moved once, and no task
    receives more than its blocks. Ids are integers; NULL counts as the smallest.
    """
    rows = id_and_text(docs, id_col, text_col)
    lowest = -(1 << 63)
    rows = rows.select(F.coalesce(F.col("id").cast("bigint"), F.lit(lowest)).alias("id"), "text", hash_of("text").alias("text_hash"))
    bounds, before = _blocks(rows.select("id"))
    label_rows = labels.select(F.coalesce("id", F.lit(lowest)).alias("id"), "text_hash", "label").distinct()

    def pack(batch: pa.RecordBatch) -> pa.Table:
        ids = batch["id"].to_numpy()
        blocks = np.searchsorted(np.array(bounds, np.int64), ids, side="right")
        compress = zstandard.ZstdCompressor(level=3).compress
        out = []
        hashes = batch["text_hash"].to_pylist()
        for row, block, known, text in zip(ids.tolist(), blocks.tolist(), hashes, text_bytes(batch["text"]), strict=True):
            packed = compress(text)
            out.append((block, False, row, known, packed))
            out += [(earlier, True, row, known, packed) for earlier in before.get(row, [])]
        kinds = (pa.int32(), pa.bool_(), pa.int64(), pa.int64(), pa.binary())
        columns = [pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)]
        return pa.table(columns, ["block", "borrowed", "id", "text_hash", "packed"])

    def place(batch: pa.RecordBatch) -> pa.Table:
        blocks = np.searchsorted(np.array(bounds, np.int64), batch["id"].to_numpy(), side="right")
        columns = [pa.array(blocks, pa.int32()), batch["id"], batch["text_hash"], batch["label"]]
        return pa.table(columns, ["block", "id", "text_hash", "label"])

    packed = map_rows(rows, pack, "block int, borrowed boolean, id bigint, text_hash bigint, packed binary")
    placed = map_rows(label_rows, place, "block int, id bigint, text_hash bigint, label bigint")
    labelled = placed.withColumn("borrowed", F.lit(False))
    together = packed.unionByName(labelled, allowMissingColumns=True)
    return together.repartition("block").sortWithinPartitions("block", "borrowed", "id", "text_hash", F.asc_nulls_first("packed"))


def edited_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How fingerprints respond to an edit, for every document.

    The edit replaces the last quarter of a text's characters with the first as
    many of the next document by id (the first one follows the last). Returns
    ``id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` (likeness of the two), ``near_next``
    (likeness to the next document) and ``similar_id`` (:func:`near_duplicates`).
    NULL texts count as empty.
    """
    names = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "similar_id"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        held = similar = None
        for batch in batches:
            out = []
            for block, borrowed, row, _, packed, label in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if packed is None:
                    similar = label
                    continue
                raw = unpack(packed)
                text, mark = raw.decode(), minhash(shingles(raw))
                if held and held[0] == block:
                    out.append(compared(*held[1:], text, mark))
                held = None if borrowed else (block, row, similar, text, mark)
            columns = zip(*out, strict=True) if out else [[]] * len(names)
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    def compared(row: int, similar: int, text: str, mark: np.ndarray, following: str, next_mark: np.ndarray) -> tuple:
        cut = len(text) // 4
        edited = (text[: len(text) - cut] + following[:cut]).encode()
        edited_mark = minhash(shingles(edited))
        return (
            None if row == -(1 << 63) else row,
            len(text),
            hashlib.sha256(edited).hexdigest(),
            mark.tobytes().hex(),
            edited_mark.tobytes().hex(),
            likeness(mark, edited_mark),
            likeness(mark, next_mark),
            similar,
        )

    schema = (
        "id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double, similar_id bigint"
    )
    labels = near_duplicates(docs, id_col=id_col, text_col=text_col).withColumnRenamed("similar_id", "label")
    return beside_next(docs, labels, id_col, text_col).mapInArrow(run, schema)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, of their edited texts, and their likeness."""
    return edited_fingerprints(load(spark, folder, "documents")).withColumnRenamed("id", "doc_id")
