"""Every analysis on small rows written out here, with the rows it must give.

The inputs hold what real ones do: NULLs, repeated rows, ties, and values that
look alike but differ in case or in a space.
"""

from __future__ import annotations

import datetime as dt

import pytest

from tessera.plans import candy, fire_calls, flights, temperatures, text
from tests.compare import assert_same_rows

# Made-up calls: type, date, neighborhood, ZIP code, delay, number, alarms.
CALLS = [
    ("Medical Incident", "01/05/2018", "Bayview", 94102, 3.0, 1, 1),
    ("Medical Incident", "01/05/2018", "Bayview", 94102, 3.0, 1, 1),
    ("Medical Incident ", "02/05/2018", "Mission", 94103, 5.0, 2, 1),
    ("MEDICAL INCIDENT", "12/31/2017", "Mission", 94103, 7.5, 3, 2),
    ("Alarms", "12/31/2018", None, 94103, None, 4, None),
    ("Alarms", "2018-02-05", "Bayview", None, 5.5, 5, 3),
    (None, "02/06/2018", "Bayview", 94110, 9.0, 6, 1),
]
CALL_COLUMNS = (
    "CallType STRING, CallDate STRING, Neighborhood STRING, Zipcode INT, Delay FLOAT, IncidentNumber BIGINT, NumAlarms INT"
)


@pytest.fixture(scope="module")
def calls(spark):
    return spark.createDataFrame(CALLS, CALL_COLUMNS).selectExpr("*", "concat('t', IncidentNumber) AS AvailableDtTm")


CALL_RESULTS = {
    fire_calls.call_count: [(7,)],
    fire_calls.non_medical: [
        (2, "t2", "Medical Incident "), (3, "t3", "MEDICAL INCIDENT"), (4, "t4", "Alarms"), (5, "t5", "Alarms")
    ],
    fire_calls.type_count: [(4,)],
    fire_calls.types: [("Medical Incident",), ("Medical Incident ",), ("MEDICAL INCIDENT",), ("Alarms",)],
    fire_calls.slow_responses: [(7.5,), (5.5,), (9.0,)],
    fire_calls.years: [(None,), (2017,), (2018,)],
    fire_calls.top_types: [("Alarms", 2), ("Medical Incident", 2), ("MEDICAL INCIDENT", 1), ("Medical Incident ", 1)],
    fire_calls.top_type_zip: [
        ("Medical Incident", 94102, 2), ("Alarms", None, 1), ("Alarms", 94103, 1), ("MEDICAL INCIDENT", 94103, 1),
        ("Medical Incident ", 94103, 1),
    ],
    fire_calls.zip_neighborhoods: [("Bayview", 94102), ("Mission", 94103), (None, 94103)],
    fire_calls.response_stats: [(9, 5.5, 3.0, 9.0)],
    fire_calls.types_in_year: [("Medical Incident",), ("Medical Incident ",), ("Alarms",)],
    fire_calls.by_month: [(1, 2), (2, 2), (12, 1)],
    fire_calls.by_week: [(1, 3), (6, 2)],
    fire_calls.top_neighborhoods: [("Bayview", 3), (None, 1), ("Mission", 1)],
    fire_calls.worst_response: [("Bayview", 9.0)],
}
ORDERED_CALLS = {
    fire_calls.years, fire_calls.top_types, fire_calls.top_type_zip, fire_calls.by_month, fire_calls.by_week,
    fire_calls.top_neighborhoods,
}


@pytest.mark.parametrize("analysis", CALL_RESULTS, ids=lambda a: a.__name__)
def test_calls(calls, analysis):
    got, expected = [tuple(r) for r in analysis(calls).collect()], CALL_RESULTS[analysis]
    if analysis in ORDERED_CALLS:
        assert got == expected
    else:
        assert_same_rows(got, expected)


def test_top_lists_are_cut_at_their_length(spark):
    rows = [(f"type {i:02}", f"01/{1 + i}/2018".replace("/1/", "/01/")) for i in range(12) for _ in range(i + 1)]
    many = spark.createDataFrame(rows, "CallType STRING, CallDate STRING")
    assert [r["count"] for r in fire_calls.top_types(many).collect()] == list(range(12, 2, -1))


# Date, delay, distance, origin, destination.
FLIGHTS = [
    ("01010730", 20, 700, "SEA", "SFO"),
    ("01010730", 20, 700, "SEA", "SFO"),
    ("01011200", 20, 700, "SEA", "SFO"),
    ("02011200", 130, 1800, "SFO", "ORD"),
    ("02011300", 120, 1800, "SFO", "ORD"),
    ("0201", 400, 1800, "SFO", "ORD"),
    ("02011400", 361, 1000, "sfo", "ORD"),
    ("02011500", 60, 1001, " SFO", "ORD"),
    ("03011500", None, 2500, "JFK", "LAX"),
    ("03011600", -5, None, None, "LAX"),
    ("03011700", 61, 700, "SFO", "SEA"),
]
AIRPORTS = [
    ("Seattle", "WA", "USA", "SEA"),
    ("San Francisco", "CA", "USA", "SFO"),
    ("San Francisco", "CA", "USA", "SFO"),
    ("Nowhere", None, "USA", "NWH"),
]


@pytest.fixture(scope="module")
def departures(spark):
    return spark.createDataFrame(FLIGHTS, flights.FLIGHTS_DDL)


@pytest.fixture(scope="module")
def airports(spark):
    return spark.createDataFrame(AIRPORTS, "City STRING, State STRING, Country STRING, IATA STRING")


def test_flight_lists(departures):
    assert [tuple(r) for r in flights.long_haul(departures).collect()] == [
        (2500, "JFK", "LAX"), (1800, "SFO", "ORD"), (1800, "SFO", "ORD"), (1800, "SFO", "ORD"), (1001, " SFO", "ORD")
    ]
    delayed = flights.route_delays(departures).collect()
    assert [(r["delay"], r["origin"], r["destination"]) for r in delayed] == [(400, "SFO", "ORD"), (130, "SFO", "ORD")]
    assert delayed[1]["date_fm"] == "02/01 12:00"


def test_delay_labels(departures):
    got = {(r["delay"], r["origin"]): r["Flight_Delays"] for r in flights.delay_labels(departures).collect()}
    expected = {
        20: "Tolerable Delays", 130: "Long Delays ", 120: "No Delays", 400: "Very Long Delays", 361: "Very Long Delays",
        60: "No Delays", None: "No Delays", -5: "No Delays", 61: "Short Delays",
    }
    assert {delay: label for (delay, _), label in got.items()} == expected
    first = [(r["origin"], r["delay"]) for r in flights.delay_classes(departures).collect()]
    assert first == [
        (None, -5), (" SFO", 60), ("JFK", None), ("SEA", 20), ("SEA", 20), ("SEA", 20), ("SFO", 400), ("SFO", 130),
        ("SFO", 120), ("SFO", 61),
    ]


def test_route_totals(departures):
    expected = [("SEA", "SFO", 60), ("SFO", "ORD", 650), ("JFK", "LAX", None), ("SFO", "SEA", 61)]
    assert_same_rows(flights.route_totals(departures).collect(), expected)


def test_airport_joins(departures, airports):
    known = [f for f in FLIGHTS if f[3] in ("SEA", "SFO")]
    unknown = [f for f in FLIGHTS if f[3] not in ("SEA", "SFO")]
    place = {"SEA": [("Seattle", "WA")], "SFO": [("San Francisco", "CA")] * 2}
    matched = [f + p for f in known for p in place[f[3]]]
    alone = [f + (None, None) for f in unknown]
    coded = [row + (row[3],) for row in matched]
    unserved = (None,) * 5 + ("Nowhere", None, "NWH")
    assert_same_rows(flights.known_airport(departures, airports).collect(), known)
    assert_same_rows(flights.unknown_airport(departures, airports).collect(), unknown)
    assert_same_rows(flights.airport_left(departures, airports).collect(), matched + alone)
    assert_same_rows(flights.airport_right(departures, airports).collect(), [*coded, unserved])
    full = [*coded, unserved, *[row + (None,) for row in alone]]
    assert_same_rows(flights.airport_full(departures, airports).collect(), full)
    sliced = [("Seattle", "WA", "01010730", 20, 700, "SFO")] * 2
    assert_same_rows(flights.with_airport(departures, airports).collect(), sliced)


def test_one_way_routes(departures):
    expected = [("SFO", "ORD", 3), ("sfo", "ORD", 1), (" SFO", "ORD", 1), ("JFK", "LAX", 1)]
    assert_same_rows(flights.one_way_routes(departures).collect(), expected)


def test_airport_report(departures, airports):
    got = {r["origin"]: tuple(r)[1:] for r in flights.airport_report(departures, airports).collect()}
    assert got["SEA"] == ("Seattle", "WA", 3, 20.0, 1.0, "SFO")
    assert got["SFO"] == ("San Francisco", "CA", 4, 177.75, 1.0, "ORD")
    assert got["JFK"] == (None, None, 1, None, None, None)
    assert set(got) == {"SEA", "SFO", "JFK", "sfo", " SFO"}


def test_shared_view_is_read_elsewhere_and_dropped(spark, sf0001):
    got = flights.flights_shared_sql_view(spark, sf0001)
    raw = spark.read.parquet(f"{sf0001}/flight_delays.parquet").where("origin = 'SFO'")
    assert_same_rows(got.collect(), raw.select("date", "delay", "origin", "destination").collect())
    assert not [t.name for t in spark.catalog.listTables("global_temp") if t.name.startswith("sfo_departures")]


CANDY = [
    ("CA", "Red", 10), ("CA", "Red", 20), ("CA", "Red", None), ("CA", "RED", 30), ("CA", None, 40),
    ("NV", "Blue", 50), ("ca", "Blue", 60), (None, "Green", 70), ("TX", "Red", None),
]


@pytest.fixture(scope="module")
def bags(spark):
    return spark.createDataFrame(CANDY, "State STRING, Color STRING, Count INT")


def test_candy(bags):
    def rows(df):
        return [tuple(r) for r in df.collect()]

    assert rows(candy.per_state_color(bags)) == [
        ("CA", "Red", 2), (None, "Green", 1), ("CA", None, 1), ("CA", "RED", 1), ("NV", "Blue", 1), ("ca", "Blue", 1),
        ("TX", "Red", 0),
    ]
    assert rows(candy.group_count(bags)) == [(7,)]
    assert rows(candy.top_groups(bags, ("CA",))) == [("CA", "Red", 2), ("CA", None, 1), ("CA", "RED", 1)]
    assert rows(candy.top_groups(bags, ("CA", "NV"), k=2)) == [("CA", "Red", 2), ("CA", None, 1)]
    assert rows(candy.mean_count(bags)) == [(40.0,)]
    assert rows(candy.rows_by_state(bags)) == [("CA", 5), (None, 1), ("NV", 1), ("TX", 1), ("ca", 1)]
    assert rows(candy.count_summary(bags)) == [(280, 70, 10, 40.0, 7)]


def test_state_color_table(bags):
    table = candy.state_color_table(bags)
    assert table.columns == ["State", "Red", "Blue", "Green", "Yellow", "Orange", "Brown", "Other"]
    assert_same_rows(
        table.collect(),
        [
            ("CA", 2, 0, 0, 0, 0, 0, 2), ("NV", 0, 1, 0, 0, 0, 0, 0), ("ca", 0, 1, 0, 0, 0, 0, 0),
            (None, 0, 0, 1, 0, 0, 0, 0), ("TX", 0, 0, 0, 0, 0, 0, 0),
        ],
    )


def test_series_with_a_reading(spark):
    rows = [(1, [37, 38]), (2, [37]), (3, []), (4, None), (5, [None, 38]), (6, [None])]
    series = spark.createDataFrame(rows, "series_id BIGINT, celsius ARRAY<INT>")
    got = {r["series_id"]: tuple(r)[-1] for r in temperatures.has_value(series).collect()}
    assert (got[1], got[2], got[3], got[4], got[5]) == (True, False, False, None, True)


def test_word_counts(spark):
    lines = spark.createDataFrame([("Ñandú ÑANDÚ, que qué—que2que",), ("que",), ("que",), ("",), ("12 - '",)], "value STRING")
    assert_same_rows(text.word_counts(lines).collect(), [("ñandú", 2, 1), ("que", 5, 3), ("qué", 1, 1)])


def _full_calls(spark, rows):
    """Made-up call rows; columns that are not given are NULL."""
    names = [f.split(" ")[0] for f in fire_calls.FIRE_CALLS_DDL.split(", ")]
    full = [tuple({**dict.fromkeys(names), **row}[n] for n in names) for row in rows]
    return spark.createDataFrame(full, fire_calls.FIRE_CALLS_DDL)


def test_neighborhood_response(spark):
    rows = [
        {"RowID": f"{i}", "CallNumber": i // 2, "CallDate": "01/02/2018", "Neighborhood": "A", "Delay": float(i)}
        for i in range(1, 11)
    ]
    rows += [rows[0]] * 5
    rows += [
        {"RowID": "n", "CallNumber": 99, "CallDate": "01/02/2018", "Neighborhood": None, "Delay": float("nan")},
        {"RowID": "b", "CallNumber": 98, "CallDate": "01/03/2018", "Neighborhood": "B", "Delay": 9.0},
        {"RowID": "c", "CallNumber": 97, "CallDate": "2018-01-03", "Neighborhood": "B", "Delay": 99.0},
    ]
    assert_same_rows(
        fire_calls.neighborhood_response(_full_calls(spark, rows)).collect(),
        [(2018, "A", 6, 10, 5.5, 9.0, 0.5, 1), (2018, "B", 1, 1, 9.0, 9.0, 1.0, 1), (2018, None, 1, 0, None, None, None, 2)],
    )


def test_clean_calls(spark):
    rows = [
        {"RowID": "1", "CallDate": "01/02/2018", "CallType": "Alarms ", "City": "SF"},
        {"RowID": "1", "CallDate": "01/02/2018", "CallType": "Alarms ", "City": "SF"},
        {"RowID": "2", "CallDate": "01/02/2018", "CallType": "ALARMS", "City": "sf"},
        {"RowID": "3", "CallDate": "01/02/2018", "CallType": " Alarms"},
        {"RowID": "4", "CallDate": "2018-01-02", "CallType": "ALARMS"},
        {"RowID": "5", "CallDate": "01/02/2018", "AvailableDtTm": "13:00", "CallType": "ALARMS"},
    ]
    good, unreadable = fire_calls.clean(_full_calls(spark, rows))
    got = {r["RowID"]: (r["CallType"], r["City"]) for r in good.collect()}
    assert got == {"1": ("Alarms", "SF"), "2": ("Alarms", "SF"), "3": ("Alarms", None)}
    assert sorted(r["RowID"] for r in unreadable.collect()) == ["4", "5"] and len(unreadable.columns) == 28


def test_json_round_trip_keeps_delays_and_columns(spark, scratch):
    rows = [{"RowID": "1", "Delay": 0.1}, {"RowID": "2", "Delay": float("nan")}, {"RowID": "3"}]
    prepared = fire_calls.prepare(_full_calls(spark, rows))
    back = fire_calls.json_roundtrip(spark, prepared, f"{scratch}/json")
    assert back.columns == sorted(prepared.columns)
    kinds = dict(back.dtypes)
    assert (kinds["ResponseDelayedinMins"], kinds["Zipcode"], kinds["ALSUnit"], kinds["City"]) == (
        "double", "bigint", "boolean", "string"
    )
    delays = {r["RowID"]: r["ResponseDelayedinMins"] for r in back.collect()}
    assert delays["1"] == prepared.where("RowID = 1").first()["ResponseDelayedinMins"]
    assert delays["2"] != delays["2"] and delays["3"] is None


def test_sampled_read_loses_no_value(spark, scratch):
    rows = [{"CallNumber": i, "StationArea": "01", "Zipcode": 94102} for i in range(3000)]
    fire_calls.write_csv(_full_calls(spark, rows).coalesce(1), f"{scratch}/csv", header=True, keep_spaces=True)
    odd = _full_calls(spark, [{"CallNumber": 7, "StationArea": "02"}]).withColumn("Zipcode", fire_calls.F.lit("unknown"))
    fire_calls.write_csv(odd, f"{scratch}/csv", mode="append", header=True, keep_spaces=True)
    read = fire_calls.sampled_read(spark, f"{scratch}/csv", 0.001).cache()
    assert read.count() == 3001 and {r["StationArea"] for r in read.collect()} == {"01", "02"}
    if dict(read.dtypes)["Zipcode"] == "int":
        assert ["unknown" in r["unparsed"] for r in read.where("unparsed is not null").collect()] == [True]
    read.unpersist()


def test_yearly_store_has_few_files(spark, scratch, sf0001):
    raw = spark.read.parquet(f"{sf0001}/fire_calls.parquet").repartition(16)
    db = fire_calls.create_database(spark, fire_calls.fresh_name("yearly"), location=f"{scratch}/wh")
    stored = fire_calls.store_prepared(spark, raw, f"{scratch}/store", f"{db}.calls", by_year=True)
    years = stored.select("IncidentYear").distinct().count()
    assert len(stored.inputFiles()) <= 2 * years and stored.count() == raw.count()


def test_stored_months(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/fire_calls.parquet")
    stored = fire_calls.fire_by_month_stored(spark, sf0001)
    assert_same_rows(stored.collect(), fire_calls.by_month(raw).collect())


def test_readable_dates_in_prepared_calls(spark):
    row = fire_calls.prepare(_full_calls(spark, [{"CallDate": "06/28/2018", "AvailableDtTm": "06/28/2018 01:58:43 PM"}])).first()
    assert (row["IncidentDate"], row["AvailableDtTS"]) == (dt.datetime(2018, 6, 28), dt.datetime(2018, 6, 28, 13, 58, 43))
