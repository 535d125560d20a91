"""Words of texts and hashes of word sequences, a whole text at a time."""

from __future__ import annotations

import zlib

import numpy as np

# ASCII letters become lower case; all other ASCII except digits separates words.
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text: runs of digits, letters and non-ASCII characters,
    with A-Z in lower case."""
    return text.translate(_FOLD).split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    h = np.fromiter(map(zlib.crc32, words), np.uint64, len(words)) + np.uint64(1)
    h *= np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(29))


def run_hashes(words: np.ndarray, length: int, starts: np.ndarray | None = None) -> np.ndarray:
    """A hash of the ``length`` words from each start (by default every one)."""
    count = max(len(words) - length + 1, 0)
    out = np.full(count if starts is None else len(starts), length, np.uint64)
    for k in range(length):
        out *= np.uint64(0xD6E8FEB86659FD93)
        out += words[k : k + count] if starts is None else words[starts + k]
    return out ^ (out >> np.uint64(32))
