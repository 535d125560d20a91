"""Reading SentencePiece vocabulary files and preparing texts for them."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator

SPACE = "▁"

# Values that the file format defines.
NORMAL, UNKNOWN, BYTE = 1, 2, 6
UNIGRAM, BPE = 1, 2


def model_path(path: str | None, name: str = "piece_bpe_32k.model") -> str:
    """``path``, or else ``name`` in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a protocol buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = varint()
        if key & 7 == 0:
            yield key >> 3, varint()
            continue
        size = {1: 8, 5: 4}.get(key & 7) or varint()
        yield key >> 3, data[at : at + size]
        at += size


def read_vocabulary(path: str) -> dict:
    """Pieces of a SentencePiece model file, as plain values that can be sent to
    executors.

    ``ranks`` maps each ordinary piece to its id and cost (the negative score),
    ``pieces`` lists the UTF-8 bytes of every id, ``bytes`` the ids that stand
    for single bytes (empty if the model has none), ``kind`` is UNIGRAM or BPE
    and ``word`` a pattern that cuts a marked text where no piece can reach
    across.

    The models this reads keep texts as they are, except that a space is put in
    front and spaces are marked; others are refused.
    """
    with open(path, "rb") as file:
        fields = list(_fields(file.read()))
    trainer = dict(_fields(next((v for k, v in fields if k == 2), b"")))
    normalizer = dict(_fields(next((v for k, v in fields if k == 3), b"")))
    if normalizer.get(2) or not normalizer.get(3, 1) or normalizer.get(4, 1) or trainer.get(24):
        raise ValueError(f"{path} changes texts in ways that are not supported")
    ranks, pieces, byte_ids, unknown = {}, [], {}, 0
    for number, field in enumerate(v for k, v in fields if k == 1):
        entry = dict(_fields(field))
        piece, kind = entry[1].decode(), entry.get(3, NORMAL)
        pieces.append(piece.replace(SPACE, " ").encode() if kind == NORMAL else b"")
        if kind == NORMAL:
            ranks[piece] = (number, -struct.unpack("<f", entry.get(2, b"\0" * 4))[0])
        elif kind == BYTE:
            byte_ids[int(piece[3:-1], 16)] = number
            pieces[-1] = bytes([int(piece[3:-1], 16)])
        elif kind == UNKNOWN:
            unknown, pieces[-1] = number, "�".encode()
    longer = [p for p in ranks if len(p) > 1]
    inner_space = any(SPACE in p.lstrip(SPACE) for p in longer)
    line_break = "" if any("\n" in p for p in longer) else r"\n"
    word = f"{SPACE}*[^{SPACE}{line_break}]+|{SPACE}+" + (r"|\n" if line_break else "")
    return {
        "ranks": ranks,
        "pieces": pieces,
        "bytes": [byte_ids[b] for b in range(256)] if len(byte_ids) == 256 else [],
        "unknown": unknown,
        "kind": trainer.get(3, UNIGRAM),
        "word": "(?s:.+)" if inner_space else word,
    }


def marked_words(text: str, word: re.Pattern) -> list[str]:
    """Words of a text with its spaces marked; an empty text has none."""
    return word.findall(SPACE + text.replace(" ", SPACE)) if text else []
