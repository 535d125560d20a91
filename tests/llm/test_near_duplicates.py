"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import re

import numpy as np
import xxhash

from tessera.llm import simhash
from tessera.llm.components import connected_components


def slow_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    width = min(3, len(words))
    runs = [" ".join(words[i : i + width]) for i in range(len(words) - width + 1)] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_reachable(values: list[int], max_bits: int) -> list[int]:
    """For each value the position of the first value it is linked to, by brute force."""
    group = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= max_bits and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def test_fingerprints(documents):
    texts = {r["doc_id"]: r["text"] for r in documents.collect()}
    for r in simhash.near_duplicates(documents).collect():
        assert r["fingerprint"] % (1 << 64) == slow_fingerprint(texts[r["id"]])


def close_values(count: int) -> list[int]:
    """Random fingerprints, and families that drift apart a few bits at a time."""
    pick, values = np.random.default_rng(5), []
    while len(values) < count:
        value = int(pick.integers(0, 1 << 63))
        for _ in range(int(pick.integers(1, 12))):
            values.append(value)
            for bit in pick.integers(0, 64, int(pick.integers(0, 5))).tolist():
                value ^= 1 << bit
    return sorted(set(values))


def test_links_join_what_all_pairs_join(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL_ROWS", 2)  # so that crowded blocks are cut into parts
    values = close_values(250)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    prints = spark.createDataFrame([(v,) for v in signed], "fingerprint bigint")
    links = simhash.close_fingerprints(prints)
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    expected = smallest_reachable(values, 3)
    classes: dict[int, set] = {}
    for i, v in enumerate(signed):
        classes.setdefault(found.get(v, v), set()).add(i)
    wanted: dict[int, set] = {}
    for i, root in enumerate(expected):
        wanted.setdefault(root, set()).add(i)
    assert sorted(map(sorted, classes.values())) == sorted(map(sorted, wanted.values()))


def test_long_chains_and_hubs_form_one_component(spark):
    chain = [(i, i + 1) for i in range(200)]
    hub = [(1000, 1000 + i) for i in range(1, 300)]
    edges = spark.createDataFrame([*chain, *chain, *hub, (5, 5)], "a bigint, b bigint")
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert all(found[i] == 0 for i in range(201)) and all(found[1000 + i] == 1000 for i in range(300))


def test_component_is_the_smallest_id(spark):
    text = "one text that is here more than once"
    docs = spark.createDataFrame([(9, text), (4, text), (7, "another"), (2, None), (1, "")], "doc_id bigint, text string")
    found = {r["id"]: r["component"] for r in simhash.near_duplicates(docs).collect()}
    assert found == {9: 4, 4: 4, 7: 7, 2: 1, 1: 1}
