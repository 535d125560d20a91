"""Documents made up for the tests of the corpus operations."""

from __future__ import annotations

import random

import pytest

SYLLABLES = ["ba", "ce", "di", "fo", "gu", "é", "ß", "ka", "lo", "mi", "7", "日"]


def invented(seed: int, words: int) -> str:
    """Invented prose: random syllables, some punctuation, line breaks and capitals."""
    pick = random.Random(seed)
    out = []
    for _ in range(words):
        word = "".join(pick.choice(SYLLABLES) for _ in range(pick.randint(1, 4)))
        out.append(pick.choice([word, word, word.upper(), word + ",", word + ".\n"]))
    return " ".join(out)


def odd_texts() -> list[str | None]:
    """Usual texts, and all that tends to go wrong."""
    return [
        *[invented(seed, 60) for seed in range(6)],
        invented(0, 60),
        invented(1, 60) + " end",
        None,
        "",
        " ",
        "\0\t\n",
        "word",
        "two words",
        "!!! ... ???",
        "🎉 日本語 naïve",
        invented(99, 20_000),
        None,
    ]


@pytest.fixture(scope="session")
def documents(spark):
    """Odd texts under ids that skip numbers and repeat once, with columns whose
    names the operations use themselves."""
    texts = odd_texts()
    rows = [(3 * i, text, i, "x", "en") for i, text in enumerate(texts)]
    rows.append(rows[2])
    return spark.createDataFrame(rows, "doc_id bigint, text string, id int, fingerprint string, lang string")


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.limit(0)
