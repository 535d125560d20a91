"""Analyses on small rows built here: the worked cases and the edges."""

from __future__ import annotations

import datetime as dt
import decimal

from tessera.functions import columns
from tessera.plans import candy, fire_calls, flights, temperatures
from tests.compare import assert_same_rows


def _flights(spark, rows):
    return spark.createDataFrame(rows, flights.FLIGHTS_DDL)


def test_second_series_worked_values(spark):
    series = spark.createDataFrame([(1, [31, 32, 34, 55, 56])], "series_id BIGINT, celsius ARRAY<INT>")
    assert temperatures.fahrenheit(series, offset=31).first()["Fahrenheit"] == [86, 88, 92, 130, 131]
    assert temperatures.mean(series).first()["avgCelsius"] == 41
    assert temperatures.mean_fahrenheit(series).first()["avgFhanrenheit"] == 105


def test_status_labels_and_dropped_delay(spark):
    rows = [("01010600", 10, 700, "SEA", "SFO"), ("01010700", 11, 700, "SEA", "SFO"), ("01020700", 30, 700, "SEA", "SFO")]
    got = flights.status(_flights(spark, rows))
    assert got.columns == ["date", "distance", "origin", "destination", "flight_status"]
    assert_same_rows(got.collect(), [("01010600", 700, "SEA", "SFO", "On-time"), ("01010700", 700, "SEA", "SFO", "Delayed")])


def test_union_keeps_duplicates(spark):
    rows = [("01010600", 5, 700, "SEA", "SFO"), ("01010600", 5, 700, "SEA", "SFO"), ("01010700", 1, 700, "SEA", "SFO"),
            ("01010700", 0, 700, "SEA", "SFO"), ("02010700", 9, 700, "SEA", "SFO"), ("01010700", 9, 700, "SEA", "SFX")]
    got = flights.union_with_slice(_flights(spark, rows)).collect()
    assert len(got) == 6
    assert_same_rows(got, [rows[0]] * 4 + [rows[2]] * 2)


def test_month_pivot_rounding_and_overflow(spark):
    rows = (
        [("0101", d, 1, "SEA", "AAA") for d in (1, 2)]           # JAN mean 1.5
        + [("0201", d, 1, "SEA", "AAA") for d in (0, 0, 1)]      # FEB mean 0.333.. -> 0.33
        + [("0101", d, 1, "SEA", "BBB") for d in [1] + [0] * 7]  # JAN mean 0.125 -> 0.13 (half away from zero)
        + [("0201", d, 1, "SEA", "BBB") for d in [-1] + [0] * 199]  # FEB mean -0.005 -> -0.01
        + [("0101", 150, 1, "SEA", "CCC"), ("0101", None, 1, "SEA", "CCC")]  # mean 150 does not fit
        + [("0301", 7, 1, "SEA", "DDD"), (None, 8, 1, "SEA", None)]  # no JAN or FEB flight
        + [("0101", 5, 1, "SFO", "AAA")]                           # another origin
    )
    got = {r["destination"]: tuple(r)[1:] for r in flights.month_pivot(_flights(spark, rows)).collect()}
    d = decimal.Decimal
    assert got == {
        "AAA": (d("1.50"), 2, d("0.33"), 1),
        "BBB": (d("0.13"), 1, d("-0.01"), 0),
        "CCC": (None, 150, None, None),
        "DDD": (None, None, None, None),
        None: (None, None, None, None),
    }
    assert [r["destination"] for r in flights.month_pivot(_flights(spark, rows)).collect()][0] is None


def test_worst_routes_ties_at_rank_three(spark):
    totals = spark.createDataFrame(
        [("SEA", "A", 9), ("SEA", "B", 7), ("SEA", "C", 7), ("SEA", "D", 5), ("SEA", "E", 5), ("SEA", "F", 1),
         ("SEA", "G", None), ("JFK", "A", None)],
        "origin STRING, destination STRING, TotalDelays BIGINT",
    )
    got = flights.worst_routes(totals).collect()
    assert_same_rows(got, [("SEA", "A", 9, 1), ("SEA", "B", 7, 2), ("SEA", "C", 7, 2), ("SEA", "D", 5, 3),
                           ("SEA", "E", 5, 3), ("JFK", "A", None, 1)])


def test_fire_call_semantics_on_odd_rows(spark):
    # Made-up call rows: a trailing space and upper case in the type, a NULL
    # type, a date in another layout, 31 December 2018 (ISO week 1 of 2019),
    # and two equally slow rows in different neighborhoods.
    ddl = "CallType STRING, CallDate STRING, Neighborhood STRING, Zipcode INT, Delay FLOAT"
    rows = [
        ("Medical Incident", "12/31/2018", "Bayview", 94102, 3.0),
        ("Medical Incident ", "12/31/2018", "Mission", 94103, 9.5),
        ("MEDICAL INCIDENT", "2018-03-04", None, None, 9.5),
        (None, "01/02/2018", None, 94102, 9.5),
        ("Alarms", "01/02/2018", "Mission", 94102, None),
        ("Alarms", "13/45/2018", "Bayview", 94102, 100.0),
    ]
    raw = spark.createDataFrame(rows, ddl)
    assert fire_calls.type_count(raw).first()["count"] == 4
    weeks = {r["week"]: r["count"] for r in fire_calls.by_week(raw).collect()}
    assert weeks == {1: 4}
    worst = fire_calls.worst_response(raw).collect()
    assert [tuple(r) for r in worst] == [(None, 9.5)]
    assert [r["year"] for r in fire_calls.years(raw).collect()] == [None, 2018]
    months = [tuple(r) for r in fire_calls.by_month(raw).collect()]
    assert months == [(1, 2), (12, 2)]
    neighborhoods = {r["Neighborhood"]: r["count"] for r in fire_calls.top_neighborhoods(raw).collect()}
    assert neighborhoods == {"Bayview": 1, "Mission": 2, None: 1}


def test_prepare_columns_in_order(spark):
    raw = spark.read.schema(fire_calls.FIRE_CALLS_DDL).csv([])
    prepared = fire_calls.prepare(raw)
    assert prepared.columns[-4:] == ["ResponseDelayedinMins", "IncidentDate", "OnWatchDate", "AvailableDtTS"]
    assert len(prepared.columns) == 28 and "CallDate" not in prepared.columns
    assert dict(prepared.dtypes)["IncidentDate"] == "timestamp"


def test_wall_clock_timestamps_at_noon_and_midnight(spark):
    df = spark.createDataFrame([("03/04/2018 12:00:00 PM",), ("03/04/2018 12:59:59 AM",)], "t STRING")
    got = [r["p"] for r in df.select(columns.parse_timestamp("t").alias("p")).collect()]
    assert got == [dt.datetime(2018, 3, 4, 12), dt.datetime(2018, 3, 4, 0, 59, 59)]


def test_in_year_keeps_only_parsed_dates_of_that_year(spark):
    raw = spark.createDataFrame(
        [("12/31/2018",), ("01/01/2019",), ("2018-03-04",), ("13/45/2018",), (None,), ("06/01/2018",)], "CallDate STRING"
    )
    got = sorted(r["CallDate"] for r in fire_calls.in_year(raw, 2018).collect())
    assert got == ["06/01/2018", "12/31/2018"]


def test_month_pivot_wider_decimal_keeps_large_means(spark):
    rows = [("0101", 150, 1, "SEA", "CCC"), ("0101", 151, 1, "SEA", "CCC")]
    got = flights.month_pivot(_flights(spark, rows), precision=6, scale=3).first()
    assert got["JAN_AvgDelay"] == decimal.Decimal("150.500") and got["FEB_AvgDelay"] is None


def test_worst_response_agrees_on_raw_and_prepared_rows_with_nan(spark):
    # Made-up call rows: a NaN delay, which sorts above every number, and a tie.
    ddl = "CallDate STRING, WatchDate STRING, AvailableDtTm STRING, Neighborhood STRING, Delay FLOAT"
    rows = [("01/02/2018", None, None, "B", 5.0), ("01/03/2018", None, None, "A", 5.0), ("01/04/2017", None, None, "C", 9.0)]
    raw = spark.createDataFrame(rows, ddl)
    assert [tuple(r) for r in fire_calls.worst_response(raw).collect()] == [("A", 5.0)]
    with_nan = raw.union(spark.createDataFrame([("01/05/2018", None, None, "N", float("nan"))], ddl))
    for calls in (with_nan, fire_calls.prepare(with_nan)):
        (row,) = fire_calls.worst_response(calls).collect()
        assert row["Neighborhood"] == "N" and row["ResponseDelayedinMins"] != row["ResponseDelayedinMins"]
