"""Previews of a few rows with long text shortened, as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tessera.functions.columns import shorten


def preview(df: DataFrame, n: int = 20, width: int = 20) -> DataFrame:
    """Up to ``n`` rows, in no particular order, with every STRING value
    longer than ``width`` characters cut to ``width - 3`` characters plus
    ``...``. Only the first rows found are read."""
    cols = [
        shorten(F.col(f.name), width).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.limit(n).select(*cols)
