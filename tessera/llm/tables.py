"""Reading, storing and mapping over tables of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.storage import stored, table_path

__all__ = ["groups", "id_and_text", "join_on", "load", "map_rows", "slices", "stored", "text_bytes"]

# Rows handed to a Python function at once. Texts can be megabytes long, so
# batches are cut by size as well; see ``slices``.
BATCH_BYTES = 4 << 20


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The two columns an operation needs, as ``id`` and ``text``; whatever
    other columns ``docs`` has, their names cannot clash with later ones."""
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most about ``BATCH_BYTES``, so a run of
    very long texts never has to be expanded in memory together."""
    for batch in batches:
        rows = max(1, int(batch.num_rows * BATCH_BYTES / max(batch.nbytes, 1)))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def map_rows(
    df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | pa.Table], schema: str | StructType
) -> DataFrame:
    """``df`` with ``function`` applied to bounded Arrow batches of its rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out = function(batch)
            yield from out.to_batches() if isinstance(out, pa.Table) else [out]

    return df.mapInArrow(run, schema)


def groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Rows with equal ``keys``, one table at a time, from batches sorted by
    them. A group may continue over several batches. Keys are integers."""
    kept = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if kept is None else pa.concat_tables([kept, table])
        values = np.column_stack([table[k].to_numpy() for k in keys])
        cuts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1).tolist()]
        for start, stop in zip(cuts, cuts[1:], strict=False):
            yield table.slice(start, stop - start)
        kept = table.slice(cuts[-1])
    if kept is not None and kept.num_rows:
        yield kept


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; NULL becomes the empty text."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def join_on(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on equal ``keys``, where NULL equals NULL; the keys appear once."""
    renamed = right.withColumnsRenamed({k: f"right_{k}" for k in keys})
    on = [F.col(k).eqNullSafe(F.col(f"right_{k}")) for k in keys]
    return left.join(renamed, on, how).drop(*[f"right_{k}" for k in keys])
