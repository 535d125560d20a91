"""Finding credentials in texts with a trigram index.

Every rule is a regular expression. Its syntax tree yields a Boolean query of
trigrams that any matching text must contain. Each batch of texts is indexed by
the trigrams the rules ask for (trigram to texts that hold it); intersecting
and uniting these postings leaves the few texts on which the rule itself is
run. A rule from which no trigram follows, such as a run of hexadecimal digits,
is run on every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from re import _parser as syntax

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import id_and_text, load, map_rows, text_bytes


@dataclass(frozen=True)
class Rule:
    """A kind of secret. A match counts if its ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    any_case: bool = False

    @property
    def flags(self) -> int:
        return re.ASCII | (re.IGNORECASE if self.any_case else 0)


# General rules: assigned passwords and keys, cloud access keys, long hexadecimal runs.
GENERAL_RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
        any_case=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Publicly documented formats of issued credentials.
ISSUED_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("google", r"AIza[0-9A-Za-z_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]*"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"[rs]k_live_[0-9A-Za-z]{16,}"),
)

RULES = GENERAL_RULES + ISSUED_RULES

MASK = "<redacted>"

# The most strings that a part of a pattern is expanded into.
MAX_STRINGS = 64

# A query is a list of alternatives for each condition: all conditions must hold,
# and a condition holds if all trigrams of one of its alternatives occur.
Query = list[list[frozenset[bytes]]]


def _trigrams(text: str) -> frozenset[bytes]:
    raw = text.encode().lower()
    return frozenset(raw[i : i + 3] for i in range(len(raw) - 2))


def _required(strings: set[str]) -> Query:
    """What follows from a text containing one of ``strings``."""
    needed = {_trigrams(s) for s in strings}
    weakest = [t for t in needed if not any(other < t for other in needed)]
    return [] if frozenset() in weakest else [sorted(weakest, key=sorted)]


def _read(node: tuple) -> tuple[set[str] | None, Query]:
    """All strings that part of a pattern can match, if few; else what any
    match requires."""
    kind, value = node
    if kind is syntax.LITERAL:
        return {chr(value)}, []
    if kind is syntax.IN:
        chars: set[str] = set()
        for what, item in value:
            if what is syntax.LITERAL:
                chars.add(chr(item))
            elif what is syntax.RANGE and item[1] - item[0] < 8:
                chars.update(map(chr, range(item[0], item[1] + 1)))
            else:
                return None, []
        return (chars, []) if len(chars) <= 8 else (None, [])
    if kind is syntax.SUBPATTERN:
        return _read_sequence(value[3])
    if kind is syntax.BRANCH:
        branches = [_read_sequence(branch) for branch in value[1]]
        if all(strings is not None for strings, _ in branches):
            return set().union(*(strings for strings, _ in branches)), []
        return None, []
    if kind is syntax.MAX_REPEAT:
        least, most, inner = value
        strings, query = _read_sequence(inner)
        if strings is not None and most <= 1:
            return strings | ({""} if least == 0 else set()), []
        return None, (_required(strings) if strings is not None else query) if least else []
    if kind is syntax.AT:
        return {""}, []
    return None, []


def _read_sequence(nodes: list[tuple]) -> tuple[set[str] | None, Query]:
    run, query, exact = {""}, [], True
    for node in nodes:
        strings, inner = _read(node)
        if strings is not None and len(run) * len(strings) <= MAX_STRINGS:
            run = {a + b for a, b in product(run, strings)}
            continue
        query += _required(run) + inner
        run, exact = (strings if strings is not None else {""}), False
    return (run, []) if exact else (None, query + _required(run))


def trigram_query(pattern: str, flags: int = 0) -> Query:
    """Trigrams, in lower case, that every match of ``pattern`` contains; an
    empty query if none follow from it."""
    strings, query = _read_sequence(list(syntax.parse(pattern, flags)))
    return _required(strings) if strings is not None else query


def postings(texts: list[bytes], wanted: list[bytes]) -> dict[bytes, np.ndarray]:
    """For each wanted trigram the sorted numbers of the texts that hold it."""
    raw = np.frombuffer(b"\0\0".join(texts).lower() + b"\0\0", np.uint8)
    codes = raw[:-2].astype(np.uint32) << 16
    codes |= raw[1:-1].astype(np.uint32) << 8
    codes |= raw[2:]
    keys = np.array([int.from_bytes(t, "big") for t in wanted], np.uint32)
    is_wanted = np.zeros(1 << 24, bool)
    is_wanted[keys] = True
    at = np.flatnonzero(is_wanted[codes])
    ends = np.cumsum([len(t) + 2 for t in texts])
    holder, found = np.searchsorted(ends, at, side="right"), codes[at]
    return {t: np.unique(holder[found == key]) for t, key in zip(wanted, keys, strict=True)}


def candidates(query: Query, index: dict[bytes, np.ndarray], texts: int) -> np.ndarray:
    """Numbers of the texts that satisfy ``query``."""
    left = np.arange(texts)
    for alternatives in query:
        held = np.zeros(texts, bool)
        for trigrams in alternatives:
            holders = np.ones(texts, bool)
            for trigram in trigrams:
                with_it = np.zeros(texts, bool)
                with_it[index[trigram]] = True
                holders &= with_it
            held |= holders
        left = left[held[left]]
    return left


def _matches(rule: Rule, expression: re.Pattern, text: str) -> Iterator[tuple[str, int, int]]:
    for match in expression.finditer(text):
        if match.end(rule.group) - match.start(rule.group) >= rule.least:
            yield rule.kind, match.start(), match.end()


class Scanner:
    """Applies rules to batches of texts."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        self.queries = [trigram_query(rule.pattern, rule.flags) for rule in rules]
        self.wanted = sorted({t for query in self.queries for condition in query for option in condition for t in option})

    def spans(self, texts: list[bytes]) -> list[list[tuple[str, int, int]]]:
        """Kind, start and end of the secrets in each text, ordered by start and
        then by the order of the rules."""
        index = postings(texts, self.wanted)
        found: list[list[tuple[str, int, int]]] = [[] for _ in texts]
        for rule, query in zip(self.rules, self.queries, strict=True):
            expression = re.compile(rule.pattern, rule.flags)
            for number in candidates(query, index, len(texts)).tolist():
                found[number] += _matches(rule, expression, texts[number].decode())
        return [sorted(spans, key=lambda span: span[1]) for spans in found]


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``secrets`` of every document: an array of ``kind``, ``start``
    and ``end`` (characters, end exclusive), ordered by start and then by the
    order of the rules.

    Per kind, matches are taken from the left without overlap. NULL and empty
    texts hold no secrets. Repeated rows each get their own result row.
    """
    scanner = Scanner(rules)
    secret = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def scan(batch: pa.RecordBatch) -> pa.Table:
        rows = [
            [{"kind": kind, "start": start, "end": end} for kind, start, end in spans]
            for spans in scanner.spans(text_bytes(batch["text"]))
        ]
        return pa.table([batch["id"], pa.array(rows, pa.list_(secret))], ["id", "secrets"])

    rows = id_and_text(docs, id_col, text_col)
    kind = rows.schema["id"].dataType.simpleString()
    return map_rows(rows, scan, f"id {kind}, secrets array<struct<kind: string, start: int, end: int>>")


def mask(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with each secret, or run of overlapping ones, replaced by MASK."""
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], MASK]
        at = max(at, end)
    return "".join(parts) + text[at:]


def redact(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """``docs`` with the secrets in their texts masked; all else is unchanged."""
    scanner = Scanner(rules)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        column = batch[text_col]
        found = scanner.spans(text_bytes(column))
        if not any(found):
            return batch
        texts = [mask(t, spans) if spans else t for t, spans in zip(column.to_pylist(), found, strict=True)]
        return batch.set_column(batch.schema.get_field_index(text_col), text_col, pa.array(texts, column.type))

    return map_rows(docs, run, docs.schema)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document.

    ``spans`` lists all of them as ``kind:start:end``; ``base_sha256`` is the
    digest of the list that the general rules alone give.
    """
    found = find_secrets(load(spark, folder, "documents"))
    general = [rule.kind for rule in GENERAL_RULES]

    def listed(secrets):
        text = F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
        return F.array_join(text, ",")

    def of_kinds(*kinds):
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    return found.select(
        F.col("id").alias("doc_id"),
        *[F.size(of_kinds(kind)).cast("bigint").alias(f"n_{kind}") for kind in general],
        F.sha2(listed(of_kinds(*general)), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
