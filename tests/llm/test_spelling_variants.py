"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tessera.llm import spelling_variants as sv


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def slow_variants(texts: list[str | None], letters: int = 6, least: int = 5, times: int = 5) -> set[tuple]:
    runs = (run for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), run) for run in runs)
    counts = {w: n for w, n in counts.items() if len(w) >= letters and n >= least}
    near = {w: [v for v in counts if one_edit(v, w)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    forms = {w: v for w, v in best.items() if counts[v] >= times * counts[w]}

    def root(word):
        while word in forms:
            word = forms[word]
        return word

    return {(w, forms.get(w), root(w), n, len(near[w]), counts.get(forms.get(w))) for w, n in counts.items()}


def similar_words(seed: int, count: int, letters: str = "abé") -> list[str]:
    pick = random.Random(seed)
    return sorted({"".join(pick.choice(letters) for _ in range(pick.randint(1, 7))) for _ in range(count)})


@pytest.mark.parametrize("seed", range(8))
def test_pairs(seed):
    words = similar_words(seed, 20 * (seed + 1))
    found = sv.one_edit_pairs(words)
    expected = {(a, b) for a in words for b in words if a < b and one_edit(a, b)}
    assert len(found) == len(expected) and {tuple(sorted((words[a], words[b]))) for a, b in found} == expected


def test_very_long_words():
    run = "a" * 50_000
    words = [run, run + "a", run[:-1] + "b", "b" + run[1:], run + "bb"]
    found = {tuple(sorted(pair)) for pair in sv.one_edit_pairs(words)}
    assert found == {(0, 1), (0, 2), (0, 3)} | ({(1, 2)} if one_edit(words[1], words[2]) else set())


def corpus(seed: int) -> list[str | None]:
    """Made-up texts whose words have typing errors."""
    pick, texts = random.Random(seed), []
    stems = ["Harbour", "harbor", "naïveté", "windmills", "window", "ÀÉcole", "aaaaaa", "lantern"]
    for _ in range(400):
        words = []
        for _ in range(30):
            word = pick.choice(stems[: pick.randint(1, 8)])
            if pick.random() < 0.15:
                i = pick.randrange(len(word))
                word = word[:i] + pick.choice(["", "e", "a" + word[i]]) + word[i + 1 :]
            words.append(word)
        texts.append(pick.choice([" ", ", ", "9", "×ß ", "日"]).join(words))
    chain = "mountain " * 600 + "mountein " * 100 + "mountejn " * 15
    return [*texts, chain, None, "", "...", "short words", "word " * 50_000]


@pytest.mark.parametrize("crowd", [20_000, 3])
def test_every_column(spark, monkeypatch, crowd):
    monkeypatch.setattr(sv, "STATE_WORDS", crowd)  # so that crowded states are divided
    monkeypatch.setattr(sv, "PART_BYTES", 50)
    texts = corpus(1)
    docs = spark.createDataFrame([(t, "x", "y") for t in texts], "text string, word string, n string")
    found = sv.spelling_variants(docs)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    expected = slow_variants(texts)
    assert len(expected) > 40 and ("mountejn", "mountein", "mountain", 15, 1, 100) in expected
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_without_words(spark):
    for texts in ([], [(None,), ("",), ("a b",)]):
        assert sv.spelling_variants(spark.createDataFrame(texts, "text string")).collect() == []
