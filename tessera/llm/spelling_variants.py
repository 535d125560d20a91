"""Spelling variants: words that are one edit away from a far more frequent word.

Words within one edit of each other are found without comparing all pairs. The
vocabulary is an acceptor, a finite automaton that accepts exactly its words. The
acceptor, a transducer that makes one edit, and the acceptor again are composed:
what passes through all three is a pair of words that are one edit apart.

One acceptor for a whole corpus would not fit in a task. An edit lies in the
first or in the second half of a word, and the other half is the same in both
words. So each half that words share is an initial state of its own, and the
words behind it form a separate, small acceptor.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import groups, slices, stored

MIN_LETTERS = 6
MIN_COUNT = 5
TIMES_AS_FREQUENT = 5

# Words behind one initial state; where there are more, the part of the word that
# may differ is halved again. Two letters in one place allow about 8,000.
STATE_WORDS = 20_000

# Text counted in a worker before its counts are passed on, and cut at once.
COUNTED_BYTES = 16 << 20
PART_BYTES = 1 << 20

# By Latin-1 code: A-Z become a-z, a-z and À-ÿ stay, all else separates words.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 192 else 32 for c in range(256))


def words_of(text: str) -> Iterator[list[bytes]]:
    """Words of a text as Latin-1 bytes, in lists of bounded size."""
    letters = text.encode("latin-1", "replace").translate(_FOLD)
    start = 0
    while start < len(letters):
        stop = letters.find(b" ", start + PART_BYTES)
        stop = len(letters) if stop < 0 else stop
        yield letters[start:stop].split()
        start = stop


def count_words(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS) -> DataFrame:
    """``word`` and ``n``, its number of occurrences, over whole texts.

    Words are runs of A-Z, a-z and À-ÿ with A-Z in lower case; those with fewer
    than ``min_letters`` letters are left out. A NULL text has no words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, read = Counter(), 0

        def counted() -> pa.RecordBatch:
            words = [word.decode("latin-1") for word in counts]
            return pa.record_batch([pa.array(words, pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in slices(batches):
            for text in batch["text"].to_pylist():
                for words in words_of(text or ""):
                    counts.update([word for word in words if len(word) >= min_letters])
            read += batch.nbytes
            if read >= COUNTED_BYTES:
                yield counted()
                counts, read = Counter(), 0
        yield counted()

    texts = docs.select(F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


class Acceptor:
    """The smallest automaton that accepts exactly the given sorted, distinct words.

    States are numbered so that arcs lead to lower numbers; the last is the initial
    one. An arc also holds how many accepted words come before those it leads to,
    so that a path through the automaton adds up to the word's position.
    """

    def __init__(self, words: list[str]):
        self.arcs: list[dict[str, tuple[int, int]]] = []
        self.accepts: list[bool] = []
        self.size: list[int] = []
        self._known: dict[tuple, int] = {}
        path, previous = [(False, [])], ""
        for word in words:
            shared = len(commonprefix([previous, word]))
            self._close(path, previous, shared)
            path.extend((False, []) for _ in word[shared:])
            path[-1] = (True, path[-1][1])
            previous = word
        self._close(path, previous, 0)
        self._state(*path[0])

    def _close(self, path: list[tuple[bool, list]], word: str, length: int) -> None:
        """Finish the states of ``word`` beyond its first ``length`` letters."""
        while len(path) > length + 1:
            state = self._state(*path.pop())
            path[-1][1].append((word[len(path) - 1], state))

    def _state(self, accepts: bool, arcs: list[tuple[str, int]]) -> int:
        """The state from which exactly these words go on; equal ones are one."""
        alike = (accepts, *arcs)
        if alike not in self._known:
            self._known[alike] = len(self.arcs)
            before, numbered = int(accepts), {}
            for letter, state in arcs:
                numbered[letter] = (state, before)
                before += self.size[state]
            self.arcs.append(numbered)
            self.accepts.append(accepts)
            self.size.append(before)
        return self._known[alike]

    def _same_ending(self, a: int, b: int, i: int, j: int, skipped: str = "") -> Iterator[tuple[int, int]]:
        """Positions of the words that go on alike from the states ``a`` and ``b``,
        where the next letter is not ``skipped``."""
        open_pairs = [(a, b, i, j)]
        while open_pairs:
            a, b, i, j = open_pairs.pop()
            if a == b:
                yield from zip(range(i, i + self.size[a]), range(j, j + self.size[a]), strict=True)
                continue
            if self.accepts[a] and self.accepts[b]:
                yield i, j
            for letter in self.arcs[a].keys() & self.arcs[b].keys():
                if letter != skipped:
                    (next_a, more_i), (next_b, more_j) = self.arcs[a][letter], self.arcs[b][letter]
                    open_pairs.append((next_a, next_b, i + more_i, j + more_j))
            skipped = ""

    def one_edit_pairs(self) -> list[tuple[int, int]]:
        """Positions of all pairs of words that differ in one inserted, deleted or
        replaced letter, each pair once.

        This walks the acceptor composed with a one-edit transducer and itself.
        Before the edit both sides are in the same state; at each state one side
        takes another letter, or one letter more, and then both must end alike.
        A letter added to a run of the same letter counts as added at its end.
        """
        from_state: list[list[tuple[int, int]]] = []
        for state, arcs in enumerate(self.arcs):
            found = []
            for letter, (after, i) in arcs.items():
                found += [(i + a, i + b) for a, b in from_state[after]]
                found += self._same_ending(state, after, 0, i, skipped=letter)
                for other, (after_other, j) in arcs.items():
                    if letter < other:
                        found += self._same_ending(after, after_other, i, j)
            from_state.append(found)
        return from_state[-1]


def one_edit_pairs(words: list[str]) -> list[tuple[int, int]]:
    """Positions in ``words`` (distinct) of all pairs that are one edit apart."""
    start = len(commonprefix(words))
    ends = [word[start:][::-1] for word in words]
    stop = len(commonprefix(ends))
    # What all words share cannot differ; reversed or not, the pairs are the same.
    order = sorted(range(len(words)), key=lambda i: ends[i][stop:])
    return [(order[a], order[b]) for a, b in Acceptor([ends[i][stop:] for i in order]).one_edit_pairs()]


def _behind_shared_parts(words: DataFrame) -> DataFrame:
    """``state``, ``word`` and ``n``: the words behind each initial state.

    In a pair the shorter word has ``letters`` letters, and the words differ
    between the letters ``low`` and ``high`` only. That part starts as the whole
    word and is halved, at first once, then for states with too many words.
    """
    letters = F.explode(F.array(F.char_length("word"), F.char_length("word") - 1))
    parts = words.select("word", "n", letters.alias("letters")).withColumns({"low": F.lit(0), "high": F.col("letters")})
    finished = None
    while True:
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        halves = F.array(
            F.struct(F.col("low"), middle.alias("high")), F.struct(middle.alias("low"), F.col("high"))
        )
        halved = parts.select("word", "n", "letters", F.inline(halves)).where("low < high")
        shared = (F.left("word", F.col("low")), F.right("word", F.col("letters") - F.col("high")))
        keyed = halved.withColumn("state", F.xxhash64("letters", "low", "high", *shared))
        sizes = keyed.where("high - low > 1").groupBy("state").agg(F.count("*").alias("words"))
        crowded = stored(sizes.where(F.col("words") > STATE_WORDS).select("state"), "crowded-states")
        small = keyed.join(crowded, "state", "left_anti").select("state", "word", "n")
        finished = small if finished is None else finished.unionByName(small)
        if crowded.isEmpty():
            return finished
        parts = keyed.join(crowded, "state", "left_semi").drop("state")


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all words that are one edit apart, in
    both directions. ``words`` has distinct values of ``word``, and ``n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, ["state"]):
            if group.num_rows > 1:
                spelled, counts = group["word"].to_pylist(), group["n"].to_pylist()
                pairs = one_edit_pairs(spelled)
                rows = [(spelled[a], spelled[b], counts[b]) for a, b in pairs + [(b, a) for a, b in pairs]]
                if rows:
                    columns = zip(*rows, strict=True)
                    yield pa.record_batch([pa.array(c) for c in columns], ["word", "near", "near_n"])

    behind = _behind_shared_parts(words).repartition("state").sortWithinPartitions("state")
    return behind.mapInArrow(run, "word string, near string, near_n bigint").distinct()


def _followed(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word that is reached over ``form``. Each
    round doubles the steps taken. A form is several times as frequent as its word,
    so a chain has few steps and no loops."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(onward, "root", "left"), "roots")
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where("next is not null").isEmpty():
            return roots


def spelling_variants(
    docs: DataFrame,
    text_col: str = "text",
    min_letters: int = MIN_LETTERS,
    min_count: int = MIN_COUNT,
    times_as_frequent: int = TIMES_AS_FREQUENT,
) -> DataFrame:
    """The words of a corpus, each with the word that it is a variant of.

    One row for every distinct word with at least ``min_letters`` letters and
    ``min_count`` occurrences ``n``. ``n_near`` counts the words one edit away.
    ``form`` is the most frequent of them (of equals the first in code-point order)
    and ``form_n`` its count, if that is at least ``times_as_frequent`` times
    ``n``; else both are NULL. ``root`` is the end of the chain of forms, or the
    word itself.

    NULL and empty texts have no words, an empty table gives no rows, repeated rows
    count each time, and other columns are not read.
    """
    counted = count_words(docs, text_col, min_letters).where(F.col("n") >= min_count)
    words = stored(counted, "words")
    rank = F.min(F.struct((-F.col("near_n")).alias("minus_n"), F.col("near")))
    nearest = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), rank.alias("first"))
    is_form = -F.col("first.minus_n") >= times_as_frequent * F.col("n")
    known = words.join(nearest, "word", "left").select(
        "word",
        F.when(is_form, F.col("first.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
        F.when(is_form, -F.col("first.minus_n")).alias("form_n"),
    )
    known = stored(known, "word-forms")
    roots = _followed(known.where("form is not null"))
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
