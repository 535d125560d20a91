"""Benchmark hits against a search for every window at every position."""

from __future__ import annotations

import re

from tessera.llm.decontamination import contamination
from tests.llm.conftest import invented, odd_texts


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def slow_hits(text: str | None, items: list[tuple]) -> tuple[int, int, set]:
    found, hit, own = set(), set(), words(text)
    for item, passage in items:
        wanted = words(passage)
        size = min(13, len(wanted))
        windows = {tuple(wanted[i : i + size]) for i in range(len(wanted) - size + 1)} if size else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item))
    return len(own), len(hit), found


def test_against_every_window(spark):
    items = [
        (10, invented(3, 60)),
        (2, invented(4, 13)),
        (7, "two words"),
        (8, invented(50, 12)),
        (9, ""),
        (11, None),
        (12, invented(3, 60)),
    ]
    passage = " ".join(invented(3, 60).split()[20:33])
    docs = [*odd_texts(), f"x {passage} y", passage.upper(), f"{invented(60, 400)} {invented(4, 13)}", "b " + invented(50, 12)]
    rows = list(enumerate(docs))
    found = contamination(
        spark.createDataFrame(rows, "doc_id bigint, text string"),
        spark.createDataFrame(items, "item_id bigint, text string"),
    ).collect()
    assert len(found) == len(rows)
    for r in found:
        n_words, n_hit, hits = slow_hits(docs[r["id"]], items)
        assert (r["n_words"], r["n_hit"], r["items"]) == (n_words, n_hit, sorted(hits))
        assert r["contaminated"] == (n_hit > 0 and 20 * n_hit >= n_words)


def test_empty_benchmark(spark, documents):
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    assert {r["n_hit"] for r in contamination(documents, benchmark).collect()} == {0}
