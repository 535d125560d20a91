"""Writers for Parquet, JSON Lines, CSV and Avro folders and managed tables.

``mode`` is Spark's save mode: ``errorifexists`` (the default) fails when the
target exists, ``overwrite`` replaces it. Each writer runs one job in which
every task writes its own file, so nothing passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tessera.sources.formats import avro_format


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a Parquet folder."""
    df.write.mode(mode).parquet(path)


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write JSON Lines. Timestamps are written as ISO-8601 text with an offset."""
    df.write.mode(mode).json(path)


def write_csv(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    header: bool = False,
    keep_spaces: bool = False,
    sep: str = ",",
) -> None:
    """Write CSV files.

    By default the CSV writer trims leading and trailing white space from
    strings and writes no header. ``keep_spaces=True`` writes every string as
    it is, so the files can be read back into equal values.
    """
    writer = df.write.mode(mode).option("header", header).option("sep", sep)
    if keep_spaces:
        writer = writer.option("ignoreLeadingWhiteSpace", False).option(
            "ignoreTrailingWhiteSpace", False
        )
    writer.csv(path)


def write_avro(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write Avro files; every column must have a plain name."""
    df.write.format(avro_format(df.sparkSession)).mode(mode).save(path)


def save_table(
    df: DataFrame, name: str, mode: str = "errorifexists", fmt: str | None = "parquet"
) -> None:
    """Save ``df`` as a managed table; ``fmt=None`` uses the session's default format."""
    writer = df.write.mode(mode)
    if fmt is not None:
        writer = writer.format(fmt)
    writer.saveAsTable(name)


def save_bucketed(df: DataFrame, name: str, key: str, buckets: int) -> None:
    """Save ``df`` as a new managed table arranged by ``key``.

    Rows with equal keys share one of ``buckets`` files, sorted by key, so joining
    and grouping tables by keys that they are arranged by, in the same number of
    buckets, moves no rows. Choose ``buckets`` for files that fit a task's memory.
    """
    df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).format("parquet").saveAsTable(name)
