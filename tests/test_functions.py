"""Column and array helpers on small rows built here, odd rows included."""

from __future__ import annotations

import contextlib
import datetime as dt
import io


from tessera.functions import arrays, columns


def _one(spark, value, ddl, expr):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


def test_compact_date_text(spark):
    cases = {
        "02190925": "02/19 09:25",
        "0101 0825": "01/01  0:82",   # a space inside shifts the characters
        "010416105": "01/04 16:10",   # a ninth character is ignored
        "3071244": None,              # seven characters
        "": None,
        None: None,
    }
    rows = spark.createDataFrame([(k,) for k in cases], "date STRING")
    got = {r["date"]: r["fm"] for r in rows.select("date", columns.compact_date_text("date").alias("fm")).collect()}
    assert got == cases


def test_compact_date_function_from_sql(spark):
    columns.register_sql_function(spark, "fmt_compact", "d STRING", "STRING", columns.COMPACT_DATE_SQL)
    assert spark.sql("SELECT fmt_compact('02190925') AS r").first()["r"] == "02/19 09:25"
    assert spark.sql("SELECT fmt_compact('0219') AS r").first()["r"] is None
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        spark.sql("SELECT fmt_compact('02190925')").explain()
    assert "Python" not in out.getvalue()


def test_delay_class_bounds(spark):
    delays = [-5, 0, 1, 59, 60, 61, 119, 120, 121, 359, 360, 361, None]
    df = spark.createDataFrame([(d,) for d in delays], "delay INT")
    got = dict(df.select("delay", columns.delay_class("delay").alias("c")).collect())
    assert got[-5] == got[0] == got[60] == got[120] == got[360] == got[None] == "No Delays"
    assert got[1] == got[59] == "Tolerable Delays"
    assert got[61] == got[119] == "Short Delays"
    assert got[121] == got[359] == "Long Delays "
    assert got[361] == "Very Long Delays"
    fixed = dict(df.select("delay", columns.delay_class("delay", close_gaps=True).alias("c")).collect())
    assert fixed[60] == "Tolerable Delays" and fixed[120] == "Short Delays" and fixed[360] == "Long Delays"


def test_parse_date_and_timestamp(spark):
    df = spark.createDataFrame(
        [("06/28/2018", "06/28/2018 12:05:00 AM"), ("2018-03-04", "06/28/2018 12:05:00 PM"),
         (None, "06/28/2018 13:58:43"), ("13/01/2018", None)],
        "d STRING, t STRING",
    )
    got = df.select(columns.parse_date("d").alias("d"), columns.parse_timestamp("t").alias("t")).collect()
    assert got[0]["d"] == dt.datetime(2018, 6, 28) and got[0]["t"] == dt.datetime(2018, 6, 28, 0, 5)
    assert got[1]["d"] is None and got[1]["t"] == dt.datetime(2018, 6, 28, 12, 5)
    assert got[2]["d"] is None and got[2]["t"] is None
    assert got[3]["d"] is None and got[3]["t"] is None


def test_digits_to_int(spark):
    cases = {"02": 2, "32": 32, " 1": None, "0 ": None, "": None, None: None, "-1": -1, "ab": None}
    df = spark.createDataFrame([(k,) for k in cases], "s STRING")
    got = dict(df.select("s", columns.digits_to_int("s").alias("m")).collect())
    assert got == cases


def test_cubed_is_null_on_overflow(spark):
    columns.register_sql_function(spark, "cubed", "x BIGINT", "BIGINT", columns.CUBED_SQL)
    values = [*range(1, 9), 2_097_151, 2_097_152, -2_097_152, 3_000_000, None]
    df = spark.createDataFrame([(v,) for v in values], "id BIGINT")
    got = dict(df.selectExpr("id", "cubed(id)").collect())
    exact = {v: v**3 for v in values if v is not None and -(2**63) <= v**3 < 2**63}
    assert got == {v: exact.get(v) for v in values}


def test_shorten_counts_code_points(spark):
    values = ["corto", "a" * 20, "a" * 21, "ñ" * 25, "\tdash — ok and more text"]
    df = spark.createDataFrame([(v,) for v in values], "v STRING")
    got = [r["s"] for r in df.select(columns.shorten("v", 20).alias("s")).collect()]
    assert got == ["corto", "a" * 20, "a" * 17 + "...", "ñ" * 17 + "...", "\tdash — ok and mo..."]


def test_int_div_truncates_toward_zero(spark):
    df = spark.createDataFrame([(-7, 2), (7, 2), (-89991, 5)], "a INT, b INT")
    assert [r["q"] for r in df.select(columns.int_div("a", "b").alias("q")).collect()] == [-3, 3, -17998]


def test_array_helpers_on_two_short_series(spark):
    df = spark.createDataFrame(
        [([35, 36, 32, 30, 40, 42, 38],), ([31, 32, 34, 55, 56],)], "c ARRAY<INT>"
    )
    got = df.select(
        arrays.to_fahrenheit("c", 31).alias("f"),
        arrays.elements_above("c", 38).alias("h"),
        arrays.contains_value("c", 38).alias("e"),
        arrays.exact_sum("c").alias("s"),
        arrays.integer_mean("c").alias("m"),
        arrays.integer_mean_fahrenheit("c").alias("mf"),
    ).collect()
    assert got[0]["f"] == [94, 95, 88, 85, 103, 106, 99]
    assert got[0]["h"] == [40, 42] and got[1]["h"] == [55, 56]
    assert got[0]["e"] is True and got[1]["e"] is False
    assert got[0]["s"] == 253 and got[1]["s"] == 208
    assert got[0]["m"] == 36 and got[0]["mf"] == 96


def test_array_helpers_on_odd_series(spark):
    df = spark.createDataFrame(
        [(1, [-7, 0]), (2, []), (3, None), (4, [38, None]), (5, [1, None]), (6, [-9999, 9999, 2_000_000_000, 2_000_000_000])],
        "id INT, c ARRAY<INT>",
    )
    got = {
        r["id"]: r
        for r in df.select(
            "id",
            arrays.to_fahrenheit("c", 31).alias("f"),
            arrays.elements_above("c", 38).alias("h"),
            arrays.contains_value("c", 38).alias("e"),
            arrays.exact_sum("c").alias("s"),
            arrays.integer_mean("c").alias("m"),
            arrays.integer_mean_fahrenheit("c").alias("mf"),
        ).collect()
    }
    assert got[1]["s"] == -7 and got[1]["m"] == -3
    assert got[2]["f"] == [] and got[2]["h"] == [] and got[2]["e"] is False and got[2]["s"] == 0
    assert got[2]["m"] is None and got[2]["mf"] is None
    assert all(got[3][k] is None for k in ("f", "h", "e", "s", "m", "mf"))
    assert got[4]["e"] is True and got[4]["s"] is None and got[4]["f"] == [99, None] and got[4]["h"] == []
    assert got[5]["e"] is None and got[5]["m"] is None
    assert got[6]["s"] == 4_000_000_000 and got[6]["f"][0] == -17967
