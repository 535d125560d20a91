"""Plain-text analyses: a text file is read one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.display import preview
from tessera.plans.tables import load
from tessera.sources.readers import read_text


def line_count(spark: SparkSession, path: str) -> DataFrame:
    """One row: the number of lines of the text at ``path``; empty and
    repeated lines count."""
    return read_text(spark, path).agg(F.count(F.lit(1)).alias("count"))


def preview_lines(spark: SparkSession, path: str, n: int = 20, width: int = 20) -> DataFrame:
    """``n`` lines of the text (whichever are found first), each longer than
    ``width`` characters cut to ``width - 3`` characters plus ``...``."""
    return preview(read_text(spark, path), n, width)


def word_counts(lines: DataFrame, column: str = "value") -> DataFrame:
    """``word``, ``count`` (occurrences) and ``lines`` (rows that hold it) for
    every word of the text. A word is a run of letters and combining marks, in
    lower case; accents tell words apart."""
    words = F.transform(F.regexp_extract_all(column, F.lit(r"([\p{L}\p{M}]+)")), F.lower)
    ordered = lines.select(F.array_sort(words).alias("words"))
    marked = F.transform(
        "words",
        lambda word, i: F.struct(word.alias("word"), ((i == 0) | (word != F.get("words", i - 1))).alias("first")),
    )
    each = ordered.select(F.inline(marked))
    return each.groupBy("word").agg(F.count(F.lit(1)).alias("count"), F.count_if("first").alias("lines"))


def novel_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often every word of the novel occurs, and in how many lines."""
    return word_counts(load(spark, folder, "novel_lines"))
