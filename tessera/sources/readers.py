"""Readers for text, CSV, JSON, Avro and Parquet files and catalog tables.

CSV and JSON are parsed row by row, so a declared schema is the fast path:
inference costs an extra pass over the files (or over a sample of them).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tessera.sources.formats import avro_format

# A NULL marker that text never holds. With it, an empty field reads as NULL
# while a quoted empty field ("") reads as empty text; with the default marker
# (the empty string) both read as NULL.
NULL_MARKER = "\u0000"


def read_text(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per line, in a single STRING column ``value``."""
    return spark.read.text(path)


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: str | StructType | None = None,
    header: bool = True,
    sep: str = ",",
    infer: bool | None = None,
    empty_text: bool = True,
    multi_line: bool = False,
) -> DataFrame:
    """CSV files with a header line.

    With ``schema`` (a DDL string or StructType) the columns are named and
    typed as declared and no inference pass runs. Without it the types are
    inferred from all rows (``infer`` defaults to True then).
    With ``empty_text`` an empty field is NULL but a quoted empty field is
    empty text, so files written from a table read back into equal rows.
    ``multi_line`` reads line breaks inside quoted text; Spark then reads each
    file in one task.
    """
    reader = spark.read.option("header", header).option("sep", sep).option("multiLine", multi_line)
    if empty_text:
        reader = reader.option("nullValue", NULL_MARKER)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True if infer is None else infer).csv(path)


def read_csv_strings(
    spark: SparkSession, path: str | list[str], sep: str = ",", empty_text: bool = True
) -> DataFrame:
    """CSV with names from the header and every column as STRING
    (``empty_text`` as in :func:`read_csv`)."""
    reader = spark.read.option("header", True).option("sep", sep)
    if empty_text:
        reader = reader.option("nullValue", NULL_MARKER)
    return reader.csv(path)


def read_csv_sampled(
    spark: SparkSession,
    path: str | list[str],
    ratio: float,
    header: bool = True,
    empty_text: bool = True,
    text_columns: tuple[str, ...] = (),
    unparsed: str = "unparsed",
) -> DataFrame:
    """CSV whose column types are inferred from a sampled fraction of the rows.

    A later line may hold a value that its column's sampled type cannot. Such a
    line is kept whole in the extra column ``unparsed``, which is NULL for all
    others. ``text_columns`` stay text, so codes keep their leading zeros.
    ``empty_text`` is as in :func:`read_csv`.
    """
    if not 0.0 < ratio <= 1.0:
        raise ValueError(f"sampling ratio must lie in (0, 1], got {ratio}")
    reader = spark.read.option("header", header)
    if empty_text:
        reader = reader.option("nullValue", NULL_MARKER)
    sampled = reader.option("inferSchema", True).option("samplingRatio", ratio).csv(path).schema
    fields = [StructField(f.name, StringType() if f.name in text_columns else f.dataType) for f in sampled]
    schema = StructType([*fields, StructField(unparsed, StringType())])
    return reader.option("inferSchema", False).option("columnNameOfCorruptRecord", unparsed).schema(schema).csv(path)


def read_csv_headerless(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """CSV read with no options: STRING columns ``_c0``, ``_c1``, ..."""
    return spark.read.csv(path)


def read_json(
    spark: SparkSession, path: str | list[str], schema: str | StructType | None = None
) -> DataFrame:
    """JSON Lines; without a schema Spark infers one, sorting columns by name."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_avro(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Avro files, with the schema stored in them."""
    return spark.read.format(avro_format(spark)).load(path)


def read_parquet(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Parquet files, with the schema stored in them."""
    if isinstance(path, str):
        return spark.read.parquet(path)
    return spark.read.parquet(*path)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """A table or view by name (``db.table``, ``global_temp.view`` or plain)."""
    return spark.table(name)


def inferred_schema(spark: SparkSession, df: DataFrame) -> DataFrame:
    """The schema of ``df`` as rows: position (from 1), name, type, nullable.

    The type is Spark's short lower-case name, such as ``string`` or ``int``.
    Only the schema travels through the driver: one row per column.
    """
    rows = [
        (i, field.name, field.dataType.simpleString(), field.nullable)
        for i, field in enumerate(df.schema.fields, start=1)
    ]
    return spark.createDataFrame(
        rows, "position INT, name STRING, type STRING, nullable BOOLEAN"
    )
