"""Readers, writers and catalog helpers.

Readers return lazy DataFrames; writers run one Spark job and return nothing;
catalog helpers manage databases, tables and views by name.
"""

from tessera.sources.catalog import (
    create_database,
    create_external_table,
    create_managed_table,
    create_table_as,
    drop_table,
    drop_view,
    drop_view_sql,
    publish_view,
    publish_view_sql,
    using_database,
)
from tessera.sources.readers import (
    inferred_schema,
    read_avro,
    read_csv,
    read_csv_headerless,
    read_csv_sampled,
    read_csv_strings,
    read_json,
    read_parquet,
    read_table,
    read_text,
)
from tessera.sources.writers import (
    save_table,
    write_avro,
    write_csv,
    write_json,
    write_parquet,
)

__all__ = [
    "create_database",
    "create_external_table",
    "create_managed_table",
    "create_table_as",
    "drop_table",
    "drop_view",
    "drop_view_sql",
    "inferred_schema",
    "publish_view",
    "publish_view_sql",
    "read_avro",
    "read_csv",
    "read_csv_headerless",
    "read_csv_sampled",
    "read_csv_strings",
    "read_json",
    "read_parquet",
    "read_table",
    "read_text",
    "save_table",
    "using_database",
    "write_avro",
    "write_csv",
    "write_json",
    "write_parquet",
]
