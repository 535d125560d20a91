"""Scalar column helpers.

Bad input never stops a job: parsing and casting use Spark's ``try_`` forms,
which give NULL where the plain forms would raise with ANSI mode on.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Text layouts of the call log: a date, and a date with a 12-hour clock time.
DATE_FORMAT = "MM/dd/yyyy"
TIMESTAMP_FORMAT = "MM/dd/yyyy hh:mm:ss a"

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: ColumnOrName, fmt: str = DATE_FORMAT) -> Column:
    """Text such as ``06/28/2018`` to a TIMESTAMP at midnight; NULL unless the
    whole text matches ``fmt``."""
    return F.try_to_timestamp(_col(c), F.lit(fmt))


def parse_timestamp(c: ColumnOrName, fmt: str = TIMESTAMP_FORMAT) -> Column:
    """Text such as ``06/28/2018 01:58:43 PM`` (12-hour clock) to a TIMESTAMP;
    NULL unless the whole text matches ``fmt``."""
    return F.try_to_timestamp(_col(c), F.lit(fmt))


def digits_to_int(c: ColumnOrName) -> Column:
    """Text of an optionally signed whole number to INT; NULL for anything
    else, including empty text or text with a space in it."""
    c = _col(c)
    return F.when(c.rlike(r"^[+-]?[0-9]+$"), c.try_cast("int"))


def int_div(a: ColumnOrName, b: ColumnOrName | int) -> Column:
    """Integer division truncating toward zero (SQL ``a div b``), as BIGINT."""
    b = F.lit(b) if isinstance(b, int) else _col(b)
    return F.call_function("div", _col(a), b)


def delay_class(delay: ColumnOrName, close_gaps: bool = False) -> Column:
    """Label a departure delay in minutes.

    The bounds are strict on both sides, so delays of exactly
    60, 120 and 360 minutes fall through to ``No Delays`` together with
    zero, negative and NULL delays, and the long class carries a trailing
    space. ``close_gaps=True`` gives each boundary to the lower class and
    drops the space.
    """
    d = _col(delay)
    if close_gaps:
        return (
            F.when(d > 360, "Very Long Delays")
            .when(d > 120, "Long Delays")
            .when(d > 60, "Short Delays")
            .when(d > 0, "Tolerable Delays")
            .otherwise("No Delays")
        )
    return (
        F.when(d > 360, "Very Long Delays")
        .when((d > 120) & (d < 360), "Long Delays ")
        .when((d > 60) & (d < 120), "Short Delays")
        .when((d > 0) & (d < 60), "Tolerable Delays")
        .otherwise("No Delays")
    )


def compact_date_text(c: ColumnOrName) -> Column:
    """``MMddHHmm`` to ``MM/dd HH:mm`` by character position.

    Nothing is validated and characters after the eighth are ignored; NULL
    or text shorter than eight characters gives NULL.
    """
    c = _col(c)
    return F.when(
        F.length(c) >= 8,
        F.concat(
            F.substring(c, 1, 2), F.lit("/"), F.substring(c, 3, 2), F.lit(" "),
            F.substring(c, 5, 2), F.lit(":"), F.substring(c, 7, 2),
        ),
    )


# SQL bodies of the functions that SQL text can call once registered.
COMPACT_DATE_SQL = (
    "CASE WHEN length(d) >= 8 THEN concat(substring(d, 1, 2), '/', substring(d, 3, 2), ' ', "
    "substring(d, 5, 2), ':', substring(d, 7, 2)) END"
)
CUBED_SQL = "try_multiply(try_multiply(x, x), x)"

_FUNCTION_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def register_sql_function(
    spark: SparkSession, name: str, params: str, returns: str, body: str
) -> str:
    """Register (or replace) a session function whose body is a SQL expression.

    Unlike a Python UDF, the body is inlined into the calling query, so it
    runs in generated JVM code and the optimizer can see through it.
    Example: ``register_sql_function(spark, "cubed", "x BIGINT", "BIGINT", CUBED_SQL)``.
    """
    if not _FUNCTION_NAME.match(name):
        raise ValueError(f"not a plain function name: {name!r}")
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}"
    )
    return name


def shorten(c: ColumnOrName, width: int = 20) -> Column:
    """Text cut for display: up to ``width`` characters are kept as they are;
    longer text becomes its first ``width - 3`` characters and ``...``."""
    if width < 4:
        raise ValueError("width must be at least 4")
    c = _col(c)
    return F.when(F.length(c) > width, F.concat(F.substring(c, 1, width - 3), F.lit("..."))).otherwise(c)
