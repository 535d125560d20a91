from __future__ import annotations

import hashlib

import numpy as np
import pytest

from tessera.llm import document_fingerprints as prints
from tests.llm.conftest import invented


@pytest.mark.parametrize("block_rows", [3, 4_000])
def test_edits_take_from_the_next_document(spark, monkeypatch, block_rows):
    monkeypatch.setattr(prints, "BLOCK_ROWS", block_rows)
    docs = [(5 * i - 20, None if i == 7 else invented(i, 10 * (i % 9))) for i in range(40)]
    table = spark.createDataFrame(docs[::-1], "doc_id bigint, text string").repartition(5)
    found = {r["id"]: r for r in prints.edited_fingerprints(table).collect()}
    assert len(found) == len(docs)
    for k, (row, text) in enumerate(docs):
        own, following = text or "", docs[(k + 1) % len(docs)][1] or ""
        cut = len(own) // 4
        edited = own[: len(own) - cut] + following[:cut]
        assert found[row]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert found[row]["n_chars"] == len(own)


def test_likeness_estimates_the_shared_shingles():
    words = invented(1, 900).split()
    a, b = " ".join(words[:600]).encode(), " ".join(words[200:800]).encode()
    first, second = set(prints.shingles(a).tolist()), set(prints.shingles(b).tolist())
    exact = len(first & second) / len(first | second)
    assert abs(prints.likeness(prints.minhash(prints.shingles(a)), prints.minhash(prints.shingles(b))) - exact) < 0.15


def test_equal_texts_have_equal_fingerprints(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, "a b c"), (3, ""), (4, None)], "doc_id bigint, text string")
    found = {r["id"]: r["fingerprint"] for r in prints.fingerprints(docs).collect()}
    assert found[1] == found[2] != found[3] == found[4]
    assert np.all(prints.minhash(prints.shingles(b"")) == 0xFFFF)


@pytest.mark.parametrize("cell_rows", [2, 2_000])
def test_near_duplicates_against_all_pairs(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(prints, "CELL_ROWS", cell_rows)
    texts: list[str | None] = [None, "", "one two", "one two"]
    for seed in range(8):
        words = invented(seed, 200).split()
        for copy in range(6):  # each copy changes a little more
            texts.append(" ".join(words))
            words[copy * 30] = f"changed{copy}"
    docs = spark.createDataFrame([(i + 5, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    sets = [set(prints.shingles((t or "").encode()).tolist()) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a == b or len(a & b) >= 0.8 * len(a | b):
                    group[i] = min(group[i], group[j])
    found = {r["id"]: r["similar_id"] for r in prints.near_duplicates(docs).collect()}
    assert found == {i + 5: root + 5 for i, root in enumerate(group)}


def test_documents_that_share_an_id_keep_their_own_groups(spark):
    one, other = invented(1, 80), invented(2, 80)
    rows = [(1, one), (2, other), (7, one), (7, other), (7, invented(3, 80)), (7, None)]
    found = prints.edited_fingerprints(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    marks = {prints.minhash(prints.shingles((t or "").encode())).tobytes().hex(): t for _, t in rows}
    groups = {(r["id"], marks[r["fingerprint"]]): r["similar_id"] for r in found}
    assert groups == {(1, one): 1, (2, other): 2, (7, one): 1, (7, other): 2, (7, rows[4][1]): 7, (7, None): 7}


def test_texts_with_a_third_in_common_are_no_candidates(spark):
    """They share bands all the time, as each has the same 60 words and 60 of its own."""
    common = invented(0, 60)
    rows = [(i, f"{common} {invented(i + 1, 60)}") for i in range(3_000)]
    rows += [(i + 3_000, text + " end") for i, text in rows[:5]]
    docs = spark.createDataFrame(rows, "id bigint, text string").repartition(8)
    _, candidates = prints.candidate_groups(docs)
    sizes = [r["count"] for r in candidates.groupBy("candidates").count().collect()]
    assert len(sizes) >= 5 and max(sizes) < 10


@pytest.mark.parametrize("cell_rows", [3, 2_000])
def test_likely_pairs_connect_what_all_pairs_connect(spark, monkeypatch, cell_rows):
    """Fingerprints that share their first band and agree with some of the others:
    three families, chained in part, none of them like the text that is the centre."""
    monkeypatch.setattr(prints, "CELL_ROWS", cell_rows)
    pick = np.random.default_rng(5)
    bases = pick.integers(0, 256, (3, prints.HASHES), np.uint8)
    marks = bases[pick.integers(0, 3, 60)]
    for k, mark in enumerate(marks):
        changed = pick.choice(prints.HASHES, 10 + k % 25, replace=False)
        mark[changed] = pick.integers(0, 256, len(changed), np.uint8)
    rows = [(k, bytearray(m.tobytes()), [7, *range(100 * k, 100 * k + prints.BANDS - 1)]) for k, m in enumerate(marks)]
    marked = spark.createDataFrame(rows, "text_hash bigint, mark binary, bands array<bigint>")

    def grouped(pairs):
        group = list(range(len(marks)))
        for _ in marks:
            for a, b in pairs:
                group[a] = group[b] = min(group[a], group[b])
        return group

    alike = [(a, b) for a in range(60) for b in range(a) if np.mean(marks[a] == marks[b]) >= prints.LIKELY]
    found = [tuple(r) for r in prints.likely_pairs(marked).collect()]
    assert grouped(found) == grouped(alike)
    assert len(set(grouped(alike))) > 2
