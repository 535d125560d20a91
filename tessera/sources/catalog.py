"""Databases, managed and external tables, and session and global views.

These are thin, named uses of Spark's own catalog: a job that needs a table or
a view passes its rows through it, and drops what it created.
"""

from __future__ import annotations

import contextlib
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


def _checked(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain table or view name: {name!r}")
    return name


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, name: str, location: str | None = None) -> str:
    """Create database ``name`` if absent, with its managed tables in
    ``location`` when given, and return the name. The session's current
    database is left as it is; address tables as ``<name>.<table>``."""
    _checked(name)
    where = f" LOCATION {_quoted(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{where}")
    return name


@contextlib.contextmanager
def using_database(
    spark: SparkSession, name: str, location: str | None = None
) -> Iterator[str]:
    """Create database ``name`` if absent, make it current, and restore the
    earlier current database on exit.

    ``location`` places the database's managed tables in a chosen folder,
    such as a run folder in shared storage.
    """
    earlier = spark.catalog.currentDatabase()
    create_database(spark, name, location)
    spark.catalog.setCurrentDatabase(name)
    try:
        yield name
    finally:
        spark.catalog.setCurrentDatabase(earlier)


def create_managed_table(spark: SparkSession, name: str, columns: str, fmt: str = "parquet") -> None:
    """Create an empty managed table from a column list such as ``a INT, b STRING``."""
    spark.sql(f"CREATE TABLE {_checked(name)} ({columns}) USING {_format(fmt)}")


def _format(fmt: str) -> str:
    if not re.match(r"^[A-Za-z][A-Za-z0-9_.]*$", fmt):
        raise ValueError(f"not a data source format name: {fmt!r}")
    return fmt


def create_external_table(
    spark: SparkSession,
    name: str,
    columns: str,
    path: str,
    fmt: str = "csv",
    header: bool = True,
    empty_text: bool = True,
) -> None:
    """Declare a table over files that already exist; the catalog owns only
    the metadata, so dropping the table keeps the files.

    For CSV, ``header`` says whether the first line names the columns, and
    ``empty_text`` reads a quoted empty field as empty text (an empty field
    stays NULL).
    """
    options = f"path {_quoted(path)}"
    if fmt == "csv":
        options += f", header {_quoted(str(header).lower())}"
        if empty_text:
            options += ", nullValue '\\u0000'"
    spark.sql(f"CREATE TABLE {_checked(name)} ({columns}) USING {_format(fmt)} OPTIONS ({options})")


def create_table_as(spark: SparkSession, name: str, query: DataFrame, fmt: str = "parquet") -> None:
    """Materialise ``query`` as a new managed table (create-table-as-select)."""
    query.write.format(fmt).mode("errorifexists").saveAsTable(_checked(name))


def drop_table(spark: SparkSession, name: str) -> bool:
    """Drop a table if present and report whether it existed.

    A managed table's files are deleted with it; an external table's stay.
    """
    existed = spark.catalog.tableExists(_checked(name))
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    return existed


def publish_view(df: DataFrame, name: str, scope: str = "session") -> str:
    """Register ``df`` as a view and return the name to read it by.

    ``scope="session"`` makes a temporary view of this session;
    ``scope="global"`` makes it visible to every session of the application
    under ``global_temp.<name>``.
    """
    _checked(name)
    if scope == "session":
        df.createOrReplaceTempView(name)
        return name
    if scope == "global":
        df.createOrReplaceGlobalTempView(name)
        return f"{global_namespace(df.sparkSession)}.{name}"
    raise ValueError(f"unknown view scope {scope!r}")


def publish_view_sql(spark: SparkSession, name: str, query: str, scope: str = "session") -> str:
    """Create or replace a view from SQL text and return the name to read it by.

    A view made from SQL keeps its text and is resolved again where it is
    read, so a global view's text may name only tables and global views; a
    session view it names would be missing in other sessions.
    """
    _checked(name)
    if scope == "session":
        spark.sql(f"CREATE OR REPLACE TEMP VIEW {name} AS {query}")
        return name
    if scope == "global":
        spark.sql(f"CREATE OR REPLACE GLOBAL TEMP VIEW {name} AS {query}")
        return f"{global_namespace(spark)}.{name}"
    raise ValueError(f"unknown view scope {scope!r}")


def drop_view(spark: SparkSession, name: str, scope: str = "session") -> bool:
    """Drop a session or global view and report whether one was removed."""
    _checked(name)
    if scope == "session":
        return bool(spark.catalog.dropTempView(name))
    if scope == "global":
        return bool(spark.catalog.dropGlobalTempView(name))
    raise ValueError(f"unknown view scope {scope!r}")


def drop_view_sql(spark: SparkSession, name: str, scope: str = "session") -> bool:
    """Drop a view with SQL ``DROP VIEW IF EXISTS`` and report whether one
    was removed. A global view is named through its namespace, since a bare
    name only reaches session views."""
    _checked(name)
    if scope == "session":
        existed = any(t.name == name and t.isTemporary for t in spark.catalog.listTables())
        spark.sql(f"DROP VIEW IF EXISTS {name}")
        return existed
    if scope == "global":
        namespace = global_namespace(spark)
        existed = spark.catalog.tableExists(f"{namespace}.{name}")
        spark.sql(f"DROP VIEW IF EXISTS {namespace}.{name}")
        return existed
    raise ValueError(f"unknown view scope {scope!r}")


def global_namespace(spark: SparkSession) -> str:
    """The database that holds global views (``global_temp`` by default)."""
    return spark.conf.get("spark.sql.globalTempDatabase", "global_temp")
