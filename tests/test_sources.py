"""Readers, writers, tables and views, on small rows built here."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException

from tessera.plans import candy, fire_calls, flights, text
from tessera.sources import (
    create_external_table,
    create_table_as,
    drop_table,
    drop_view,
    drop_view_sql,
    inferred_schema,
    publish_view,
    publish_view_sql,
    read_avro,
    read_csv,
    read_csv_headerless,
    read_csv_strings,
    read_json,
    read_parquet,
    read_table,
    save_table,
    using_database,
    write_avro,
    write_csv,
    write_json,
    write_parquet,
)
from tessera.storage import fresh_name
from tests.compare import assert_same_rows

# Made-up departure rows for the test, with the odd values real files hold:
# an empty date, a date with a space, codes with spaces and case, NULLs,
# a comma and a quote inside text, and a repeated row.
ODD_FLIGHTS = [
    ("02190925", 5, 800, "SEA", "SFO"),
    ("02190925", 5, 800, "SEA", "SFO"),
    ("", -3, None, " SFO", "ORD"),
    ("0101 0825", None, 100, "sfo", 'O"R,D'),
    (None, 7, 1200, None, "JFK "),
]


def test_csv_keeps_text_exactly(spark, scratch):
    df = spark.createDataFrame(ODD_FLIGHTS, flights.FLIGHTS_DDL)
    write_csv(df, f"{scratch}/f", header=True, keep_spaces=True)
    back = read_csv(spark, f"{scratch}/f", flights.FLIGHTS_DDL)
    assert_same_rows(back.collect(), ODD_FLIGHTS)
    strings = read_csv_strings(spark, f"{scratch}/f")
    assert strings.dtypes == [(c, "string") for c in df.columns]


def test_csv_defaults_trim_and_drop_names(spark, scratch):
    df = spark.createDataFrame([(" a ", 1), (None, 2)], "s STRING, n INT")
    write_csv(df, f"{scratch}/c")
    back = read_csv_headerless(spark, f"{scratch}/c")
    assert back.columns == ["_c0", "_c1"]
    assert_same_rows(back.collect(), [("a", "1"), (None, "2")])


def test_string_cast_gives_null_on_bad_text(spark, scratch):
    with open(f"{scratch}/bad.csv", "w") as f:
        f.write("date,delay,distance,origin,destination\n01010600,12,99999999999,SEA,SFO\n01010700,x,1.5,SEA,SFO\n")
    got = flights.load_strings_cast(spark, f"{scratch}/bad.csv", "bad_text_view").collect()
    assert_same_rows(got, [("01010600", 12, None, "SEA", "SFO"), ("01010700", None, None, "SEA", "SFO")])


def test_parquet_sink_fails_when_present_and_overwrite_replaces(spark, scratch):
    write_parquet(spark.range(3), f"{scratch}/p")
    with pytest.raises(AnalysisException):
        write_parquet(spark.range(5), f"{scratch}/p")
    write_parquet(spark.range(5), f"{scratch}/p", mode="overwrite")
    assert read_parquet(spark, f"{scratch}/p").count() == 5


def test_json_and_avro_round_trips(spark, scratch):
    df = spark.createDataFrame(
        [(1, "Año ", 1.5, True, dt.datetime(2018, 1, 2, 3, 4, 5, 6))], "b BIGINT, a STRING, f FLOAT, t BOOLEAN, ts TIMESTAMP"
    )
    write_avro(df, f"{scratch}/avro")
    back = read_avro(spark, f"{scratch}/avro")
    assert back.dtypes == df.dtypes and back.collect() == df.collect()
    write_json(df, f"{scratch}/json")
    js = read_json(spark, f"{scratch}/json")
    assert js.columns == ["a", "b", "f", "t", "ts"]
    row = js.first()
    assert row["a"] == "Año " and row["b"] == 1 and row["ts"].startswith("2018-01-02T03:04:05")


def test_managed_table_drop_deletes_data(spark, scratch):
    db = fresh_name("t")
    with using_database(spark, db, location=f"{scratch}/wh"):
        save_table(spark.range(4), "nums")
        with pytest.raises(AnalysisException):
            save_table(spark.range(4), "nums")
        assert read_table(spark, "nums").count() == 4
        assert os.path.isdir(f"{scratch}/wh/nums")
        assert drop_table(spark, "nums") is True
        assert not os.path.exists(f"{scratch}/wh/nums")
        assert drop_table(spark, "nums") is False


def test_using_database_restores_current(spark, scratch):
    before = spark.catalog.currentDatabase()
    with using_database(spark, fresh_name("db"), location=f"{scratch}/wh") as db:
        assert spark.catalog.currentDatabase() == db
    assert spark.catalog.currentDatabase() == before


def test_catalog_tables_job(spark, scratch):
    df = spark.createDataFrame(ODD_FLIGHTS, flights.FLIGHTS_DDL)
    db = fresh_name("flights_db")
    back = flights.catalog_tables(spark, df, db, f"{scratch}/wh")
    assert_same_rows(back.collect(), ODD_FLIGHTS)
    assert not spark.catalog.tableExists(f"{db}.us_delay_flights_empty")
    assert not os.path.exists(f"{scratch}/wh/us_delay_flights_empty")


def test_external_table_drop_keeps_files(spark, scratch):
    df = spark.createDataFrame(ODD_FLIGHTS, flights.FLIGHTS_DDL)
    write_csv(df, f"{scratch}/ext", header=True, keep_spaces=True)
    rows = flights.external_table(spark, f"{scratch}/ext", fresh_name("ext"))
    assert_same_rows(rows.collect(), ODD_FLIGHTS)
    files = [n for n in os.listdir(f"{scratch}/ext") if n.endswith(".csv")]
    assert files
    # Without the header option each file's header line would be a row.
    name = fresh_name("ext_nohdr")
    create_external_table(spark, name, flights.FLIGHTS_DDL, f"{scratch}/ext", header=False)
    assert read_table(spark, name).count() == len(ODD_FLIGHTS) + len(files)
    drop_table(spark, name)


def test_view_scopes(spark):
    df = spark.createDataFrame(ODD_FLIGHTS, flights.FLIGHTS_DDL)
    rows, dropped = flights.origin_view(spark, df, "SEA", "v_sea_global", "global")
    assert dropped is True and rows.count() == 2
    name = publish_view(df.where("origin = 'SEA'"), "v_sea_shared", scope="global")
    assert spark.newSession().table(name).count() == 2
    drop_view(spark, "v_sea_shared", "global")
    rows, dropped = flights.origin_view(spark, df, "SEA", "v_sea_session", "session")
    assert dropped is True and rows.count() == 2
    assert drop_view(spark, "v_sea_session") is False
    name = publish_view(df, "shared_view", scope="global")
    other = spark.newSession()
    assert other.table(name).count() == len(ODD_FLIGHTS)
    publish_view_sql(spark, "local_view", "SELECT 1 AS x")
    assert not other.catalog.tableExists("local_view")
    assert drop_view(spark, "shared_view", "global") is True
    assert drop_view(spark, "local_view") is True
    publish_view(df, "sql_dropped", scope="global")
    publish_view(df, "sql_dropped")
    assert drop_view_sql(spark, "sql_dropped", "global") is True
    assert drop_view_sql(spark, "sql_dropped", "global") is False
    assert drop_view_sql(spark, "sql_dropped") is True
    assert drop_view_sql(spark, "sql_dropped") is False


def test_inferred_schema_report(spark, scratch):
    rows = [("CA", "Red", 10), ("ca", None, None), (None, "Blue ", 100)]
    write_csv(spark.createDataFrame(rows, "State STRING, Color STRING, Count INT"), f"{scratch}/m", header=True)
    got = candy.csv_schema_report(spark, f"{scratch}/m", "mnm_test").collect()
    assert [tuple(r) for r in got] == [(1, "State", "string", True), (2, "Color", "string", True), (3, "Count", "int", True)]
    schema = inferred_schema(spark, spark.range(1))
    assert [tuple(r) for r in schema.collect()] == [(1, "id", "bigint", False)]


def test_text_line_count_and_preview(spark, scratch):
    lines = ["", "En un lugar de la Mancha", "", "\tniño — año ", "x" * 5000, "En un lugar de la Mancha"]
    with open(f"{scratch}/novel.txt", "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    assert text.line_count(spark, f"{scratch}/novel.txt").first()["count"] == len(lines)
    shown = [r["value"] for r in text.preview_lines(spark, f"{scratch}/novel.txt", n=20).collect()]
    assert len(shown) == len(lines)
    assert sorted(shown) == sorted(v if len(v) <= 20 else v[:17] + "..." for v in lines)
    assert text.preview_lines(spark, f"{scratch}/novel.txt", n=2).count() == 2


def test_fire_calls_load_fails_if_present(spark, scratch, sf0001):
    raw = spark.read.parquet(f"{sf0001}/fire_calls.parquet")
    write_csv(raw, f"{scratch}/csv", header=True, keep_spaces=True)
    with using_database(spark, fresh_name("fc"), location=f"{scratch}/wh"):
        loaded = fire_calls.load_csv(spark, f"{scratch}/csv", f"{scratch}/pq", "loaded")
        assert_same_rows(loaded.collect(), raw.collect())
        assert_same_rows(read_table(spark, "loaded").collect(), raw.collect())
        with pytest.raises(AnalysisException):
            fire_calls.load_csv(spark, f"{scratch}/csv", f"{scratch}/pq", "loaded_again")
        with pytest.raises(AnalysisException):
            fire_calls.load_csv(spark, f"{scratch}/csv", f"{scratch}/pq2", "loaded")


def test_global_view_from_sql_is_read_through_its_namespace(spark):
    df = spark.createDataFrame(ODD_FLIGHTS, flights.FLIGHTS_DDL)
    source = publish_view(df, "all_departures_for_sql", scope="global")
    name = publish_view_sql(spark, "sea_departures_sql", f"SELECT * FROM {source} WHERE origin = 'SEA'", "global")
    assert name.endswith(".sea_departures_sql") and not name.startswith("sea")
    assert spark.newSession().table(name).count() == 2
    assert drop_view_sql(spark, "sea_departures_sql", "global") is True
    assert drop_view(spark, "all_departures_for_sql", "global") is True


def test_create_table_as_fails_when_present(spark, scratch):
    with using_database(spark, fresh_name("ctas"), location=f"{scratch}/wh"):
        create_table_as(spark, "totals", spark.range(3))
        with pytest.raises(AnalysisException):
            create_table_as(spark, "totals", spark.range(5))
        assert read_table(spark, "totals").count() == 3


def test_run_folders_are_fresh_and_inside_the_shared_folder(spark):
    from tessera.storage import run_folder, shared_folder

    first, second = run_folder(spark, "job"), run_folder(spark, "job")
    assert first != second
    assert first.startswith(shared_folder(spark) + "/")
