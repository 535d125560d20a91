"""Names of data source formats.

Spark ships Avro as a separate module; where it is on the class path but its
short name ``avro`` is not registered, the format class name still loads it.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

AVRO_SHORT_NAME = "avro"
AVRO_CLASS_NAME = "org.apache.spark.sql.avro.AvroFileFormat"


def avro_format(spark: SparkSession) -> str:
    """The format name under which this session can read and write Avro."""
    try:
        # Resolving the short name needs no files: an empty, schema-only read
        # fails at once when the short name is not registered.
        spark.read.format(AVRO_SHORT_NAME).schema("x INT").load([]).schema
    except Exception:
        return AVRO_CLASS_NAME
    return AVRO_SHORT_NAME
