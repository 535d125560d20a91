"""Analyses of departure delays and of the airport code list.

A departure row carries a compact ``MMddHHmm`` date (no year), a delay in
minutes (negative when early), a distance, and origin and destination codes.
Codes are compared exactly: ``sfo`` and `` SFO`` are not ``SFO``.

The airport list is small and fixed in size, so joins with it broadcast it
after a row-count check and never shuffle the departures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import (
    COMPACT_DATE_SQL,
    CUBED_SQL,
    compact_date_text,
    delay_class,
    digits_to_int,
    register_sql_function,
)
from tessera.operators.aggregates import frequency
from tessera.operators.joins import lookup_join, lookup_outer_join
from tessera.operators.network import page_rank, shortest_paths
from tessera.operators.ranking import top_k, top_n_per_group
from tessera.operators.reshape import labelled_pivot
from tessera.plans.tables import load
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
from tessera.sources.readers import read_csv, read_csv_strings, read_table
from tessera.sources.writers import save_table
from tessera.storage import fresh_name, run_folder

FLIGHTS = "flight_delays"
AIRPORTS = "airport_codes"

# Declared schema of the departure-delay CSV files.
FLIGHTS_DDL = "date STRING, delay INT, distance INT, origin STRING, destination STRING"

# Names under which SQL text can call the compact-date formatter and the cube.
COMPACT_DATE_FUNCTION = "format_compact_date"
CUBED_FUNCTION = "cubed"

# Origins and destinations of the route-delay report.
ROUTE_ORIGINS = ("SEA", "SFO", "JFK")
ROUTE_DESTINATIONS = ("SEA", "SFO", "JFK", "DEN", "ORD", "LAX", "ATL")


# ---------------------------------------------------------------- slices and labels

def route_slice(
    flights: DataFrame, origin: str = "SEA", destination: str = "SFO", date_prefix: str = "01010"
) -> DataFrame:
    """Departures on one route whose date starts with ``date_prefix`` and whose
    delay is positive. Every test is pushed down to the Parquet scan."""
    return flights.where(
        (F.col("origin") == origin)
        & (F.col("destination") == destination)
        & F.col("date").startswith(date_prefix)
        & (F.col("delay") > 0)
    )


def union_with_slice(flights: DataFrame, **slice_args: str) -> DataFrame:
    """All departures followed by the slice, duplicates kept, filtered again by
    the slice test; each slice row appears twice as often as in the slice.
    The filter reaches both branches of the union."""
    sliced = route_slice(flights, **slice_args)
    return route_slice(flights.union(sliced), **slice_args)


def with_readable_date(flights: DataFrame) -> DataFrame:
    """All columns plus ``date_fm`` (``MM/dd HH:mm`` from the compact date)."""
    return flights.withColumn("date_fm", compact_date_text("date"))


def long_haul(flights: DataFrame, miles: int = 1000, k: int = 10) -> DataFrame:
    """The ``k`` longest departures over ``miles``."""
    longer = flights.where(F.col("distance") > miles).select("distance", "origin", "destination")
    return top_k(longer, k, F.desc("distance"), F.asc_nulls_first("origin"), F.asc_nulls_first("destination"))


def route_delays(
    flights: DataFrame, origin: str = "SFO", destination: str = "ORD", minutes: int = 120, k: int = 20
) -> DataFrame:
    """The ``k`` most delayed departures on a route with delay over ``minutes``."""
    rows = flights.where(
        (F.col("origin") == origin) & (F.col("destination") == destination) & (F.col("delay") > minutes)
    )
    labelled = rows.select(compact_date_text("date").alias("date_fm"), "delay", "origin", "destination")
    return top_k(labelled, k, F.desc("delay"), F.asc_nulls_first("date_fm"))


def delay_labels(flights: DataFrame, close_gaps: bool = False) -> DataFrame:
    """Every departure's delay, origin and destination with its delay class."""
    return flights.select("delay", "origin", "destination", delay_class("delay", close_gaps).alias("Flight_Delays"))


def delay_classes(flights: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` labelled departures by origin, then delay descending."""
    return top_k(
        delay_labels(flights), k,
        F.asc_nulls_first("origin"), F.desc_nulls_last("delay"), F.asc_nulls_first("destination"),
    )


def status(flights: DataFrame, on_time_minutes: int = 10) -> DataFrame:
    """The slice labelled ``On-time`` (delay at most ``on_time_minutes``) or
    ``Delayed``, without the delay column."""
    labelled = route_slice(flights).withColumn(
        "status", F.when(F.col("delay") <= on_time_minutes, "On-time").otherwise("Delayed")
    )
    return labelled.drop("delay").withColumnRenamed("status", "flight_status")


def month_delays(flights: DataFrame, origin: str = "SEA") -> DataFrame:
    """Destination, month (the first two date characters as an integer, NULL
    if they are not one) and delay of every departure from ``origin``."""
    return flights.where(F.col("origin") == origin).select(
        "destination", digits_to_int(F.substring("date", 1, 2)).alias("month"), "delay"
    )


def _rounded_mean(total: str, count: str, precision: int = 4, scale: int = 2) -> Column:
    """Mean ``total / count`` rounded half away from zero to ``scale`` decimals,
    exactly, from the integer sum and count; NULL if it does not fit
    DECIMAL(precision, scale) or there are no values."""
    t, n = F.col(total), F.col(count)
    factor = 10**scale
    magnitude = F.when(n > 0, F.call_function("div", F.abs(t) * (2 * factor) + n, n * 2))
    signed = F.when(t < 0, -magnitude).otherwise(magnitude)
    limit = 10 ** (precision - scale) * factor
    value = (signed.cast("decimal(38,0)") / F.lit(factor)).try_cast(f"decimal({precision},{scale})")
    return F.when((n > 0) & (magnitude < limit), value)


def month_pivot(
    flights: DataFrame,
    origin: str = "SEA",
    months: dict[int, str] | None = None,
    precision: int = 4,
    scale: int = 2,
) -> DataFrame:
    """Per destination from ``origin``: mean and largest delay of each listed
    month as columns ``<label>_AvgDelay`` (DECIMAL(precision, scale), rounded
    half away from zero, NULL when it does not fit) and ``<label>_MaxDelay``,
    ordered by destination."""
    months = months or {1: "JAN", 2: "FEB"}
    pivoted = labelled_pivot(
        month_delays(flights, origin),
        ["destination"],
        "month",
        months,
        {"sum": F.sum("delay"), "n": F.count("delay"), "MaxDelay": F.max("delay")},
    )
    columns = ["destination"]
    for label in months.values():
        columns.append(_rounded_mean(f"{label}_sum", f"{label}_n", precision, scale).alias(f"{label}_AvgDelay"))
        columns.append(F.col(f"{label}_MaxDelay"))
    return pivoted.select(*columns).orderBy(F.asc_nulls_first("destination"))


def route_totals(
    flights: DataFrame,
    origins: tuple[str, ...] = ROUTE_ORIGINS,
    destinations: tuple[str, ...] = ROUTE_DESTINATIONS,
) -> DataFrame:
    """Sum of delays per route between the listed origins and destinations."""
    rows = flights.where(F.col("origin").isin(list(origins)) & F.col("destination").isin(list(destinations)))
    return rows.groupBy("origin", "destination").agg(F.sum("delay").alias("TotalDelays"))


def worst_routes(totals: DataFrame, n: int = 3) -> DataFrame:
    """Per origin, the destinations whose dense rank by total delay (largest
    first, NULL last) is at most ``n``."""
    ranked = top_n_per_group(totals, ["origin"], [F.desc_nulls_last("TotalDelays")], n)
    return ranked.select("origin", "destination", "TotalDelays", "rank")


# ---------------------------------------------------------------- airports

def with_airport(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Slice departures with their origin's city and state (inner join)."""
    joined = lookup_join(route_slice(flights), airports, "origin", "IATA", "inner")
    return joined.select("City", "State", "date", "delay", "distance", "destination")


def airport_left(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Every departure with its origin's city and state, or NULLs."""
    joined = lookup_join(flights, airports, "origin", "IATA", "left")
    return joined.select("date", "delay", "distance", "origin", "destination", "City", "State")


def airport_right(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Every airport row with each departure from it, or NULL flight columns."""
    joined = lookup_outer_join(flights, airports.select("City", "State", "IATA"), "origin", "IATA", "right")
    return joined.select("date", "delay", "distance", "origin", "destination", "City", "State", "IATA")


def airport_full(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Matched pairs plus unmatched rows of both sides."""
    joined = lookup_outer_join(flights, airports.select("City", "State", "IATA"), "origin", "IATA", "full")
    return joined.select("date", "delay", "distance", "origin", "destination", "City", "State", "IATA")


def known_airport(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Departures whose origin is a listed code (each departure once)."""
    return lookup_join(flights, airports.select("IATA"), "origin", "IATA", "semi")


def unknown_airport(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Departures whose origin is not a listed code (NULL included)."""
    return lookup_join(flights, airports.select("IATA"), "origin", "IATA", "anti")


def one_way_routes(flights: DataFrame) -> DataFrame:
    """Routes with departures but none the other way, and their number of
    departures. Rows without an origin or destination belong to no route.

    Departures are counted per route first, so the join handles routes only.
    """
    routes = flights.select("origin", "destination").na.drop()
    counts = frequency(routes, "origin", "destination", name="departures")
    ways_back = routes.select(F.col("destination").alias("origin"), F.col("origin").alias("destination")).distinct()
    return counts.join(ways_back, ["origin", "destination"], "left_anti")


def airport_rank(flights: DataFrame) -> DataFrame:
    """Every airport's importance in the network of departures: its PageRank,
    where a departure passes on importance from its origin to its destination."""
    return page_rank(flights, "origin", "destination").withColumnRenamed("node", "airport")


def airport_report(flights: DataFrame, airports: DataFrame, late_minutes: int = 10) -> DataFrame:
    """Per origin: its city and state, departures, mean delay, the share of
    delays above ``late_minutes``, and the destination with the largest total
    delay (the first by name among equals).

    Departures are summed per route in one pass; all else works on routes. If
    several airport rows have a code, the first by city and state counts.
    """
    routes = flights.where(F.col("origin").isNotNull()).groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("departures"),
        F.count("delay").alias("delays"),
        F.sum("delay").alias("minutes"),
        F.count_if(F.col("delay") > late_minutes).alias("late"),
    )
    ranked = F.struct(F.negative("minutes").alias("rank"), F.col("destination").alias("name"))
    worst = F.min(F.when(F.col("destination").isNotNull() & (F.col("delays") > 0), ranked))
    delays = F.nullif(F.sum("delays"), F.lit(0))
    report = routes.groupBy("origin").agg(
        F.sum("departures").alias("departures"),
        (F.sum("minutes") / delays).alias("avg_delay"),
        (F.sum("late") / delays).alias("delayed_share"),
        worst.getField("name").alias("worst_destination"),
    )
    place = F.struct(F.col("City").isNull(), F.col("City").alias("City"), F.col("State").isNull(), F.col("State").alias("State"))
    places = airports.groupBy("IATA").agg(F.min(place).alias("place"))
    joined = report.join(places, report["origin"] == places["IATA"], "left")
    return joined.select(
        "origin", "place.City", "place.State", "departures", "avg_delay", "delayed_share", "worst_destination"
    )


# ---------------------------------------------------------------- views, tables, SQL

def load_csv_view(spark: SparkSession, csv_path: str, view: str) -> DataFrame:
    """Read departure CSV files (header, declared schema) into a session view
    and return the rows read through it."""
    publish_view(read_csv(spark, csv_path, FLIGHTS_DDL), view)
    return read_table(spark, view)


def load_strings_cast(spark: SparkSession, csv_path: str, view: str) -> DataFrame:
    """Read departure CSV files with every column as text, then turn delay and
    distance into INT in place (NULL on bad text), and register a view."""
    text = read_csv_strings(spark, csv_path)
    typed = text.withColumns({c: F.col(c).try_cast("int") for c in ("delay", "distance")})
    publish_view(typed, view)
    return read_table(spark, view)


def load_airports_view(spark: SparkSession, tsv_path: str, view: str) -> DataFrame:
    """Read the tab-separated airport list (header, inferred types) into a
    session view and return the rows read through it."""
    publish_view(read_csv(spark, tsv_path, sep="\t", infer=True), view)
    return read_table(spark, view)


def readable_dates_view(spark: SparkSession, flights: DataFrame, view: str) -> DataFrame:
    """Register the compact-date formatter for SQL, replace ``view`` with the
    departures, and return them extended with ``date_fm`` by SQL text."""
    register_sql_function(spark, COMPACT_DATE_FUNCTION, "d STRING", "STRING", COMPACT_DATE_SQL)
    publish_view(flights, view)
    extended = spark.sql(f"SELECT *, {COMPACT_DATE_FUNCTION}(date) AS date_fm FROM {view}")
    publish_view(extended, view)
    return read_table(spark, view)


def distance_cubed(spark: SparkSession, flights: DataFrame, view: str) -> DataFrame:
    """Register the cube function for SQL and return every departure's
    distance and its cube, computed by SQL text over a session view."""
    register_sql_function(spark, CUBED_FUNCTION, "x BIGINT", "BIGINT", CUBED_SQL)
    publish_view(flights, view)
    return spark.sql(f"SELECT distance, {CUBED_FUNCTION}(distance) AS distance_cubed FROM {view}")


def origin_view(
    spark: SparkSession, flights: DataFrame, origin: str, view: str, scope: str
) -> tuple[DataFrame, bool]:
    """Publish the departures from ``origin`` as a view of ``scope``, read
    them through it, then drop the view. Returns the rows and whether the
    drop removed a view.

    A session view is defined by SQL text over the departures. A global
    view is published from the DataFrame, which keeps its resolved plan, so
    every session of the application can read it without the session
    objects it was built from.
    """
    if scope == "global":
        columns = ["date", "delay", "origin", "destination"]
        name = publish_view(flights.where(F.col("origin") == origin).select(*columns), view, scope="global")
        rows = read_table(spark, name)
        return rows, drop_view(spark, view, scope)
    source = fresh_name("departures")
    publish_view(flights, source)
    try:
        query = f"SELECT date, delay, origin, destination FROM {source} WHERE origin = '{_sql_text(origin)}'"
        name = publish_view_sql(spark, view, query, scope)
        rows = read_table(spark, name)
        dropped = drop_view(spark, view, scope)
    finally:
        drop_view(spark, source)
    return rows, dropped


def shared_sql_view(spark: SparkSession, flights: DataFrame, origin: str, table: str, view: str) -> DataFrame:
    """Store the departures as ``table``, define an application-wide view of
    those from ``origin`` by SQL text, read it from another session, and drop
    the view by SQL text. The table stays. Returns the rows the other session
    read."""
    save_table(flights, table, mode="errorifexists")
    query = f"SELECT date, delay, origin, destination FROM {table} WHERE origin = '{_sql_text(origin)}'"
    name = publish_view_sql(spark, view, query, scope="global")
    try:
        return read_table(spark.newSession(), name)
    finally:
        drop_view_sql(spark, view, scope="global")


def _sql_text(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def catalog_tables(spark: SparkSession, flights: DataFrame, database: str, location: str | None = None) -> DataFrame:
    """Create ``database`` and make it current, declare an empty managed table
    by DDL, save the departures as a second managed table (default format),
    drop the empty one with its data, and restore the current database.
    Both tables are created new: the job fails rather than touch tables that
    already exist. Returns the saved rows read back by name."""
    with using_database(spark, database, location):
        create_managed_table(spark, "us_delay_flights_empty", FLIGHTS_DDL)
        save_table(flights, "us_delay_flights", mode="errorifexists", fmt=None)
        drop_table(spark, "us_delay_flights_empty")
    return read_table(spark, f"{database}.us_delay_flights")


def external_table(spark: SparkSession, csv_path: str, table: str, header: bool = True) -> DataFrame:
    """Declare ``table`` over existing departure CSV files, read it by name,
    then drop the table; the files stay where they are, and so do the rows.
    Fails if a table of that name exists."""
    create_external_table(spark, table, FLIGHTS_DDL, csv_path, fmt="csv", header=header)
    rows = read_table(spark, table)
    drop_table(spark, table)
    return rows


def stored_route_totals(spark: SparkSession, flights: DataFrame, table: str) -> DataFrame:
    """Replace ``table`` with the route totals and read it back by name: an
    earlier table of that name is dropped (with its data, if managed) and the
    totals are materialised with create-table-as-select."""
    drop_table(spark, table)
    create_table_as(spark, table, route_totals(flights))
    return read_table(spark, table)


# ---------------------------------------------------------------- named queries

def _flights(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, FLIGHTS)


def _airports(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, AIRPORTS)


def flights_route_slice(spark: SparkSession, folder: str) -> DataFrame:
    """SEA to SFO departures on 1 January before 10 am with a positive delay."""
    return route_slice(_flights(spark, folder))


def flights_union_slice(spark: SparkSession, folder: str) -> DataFrame:
    """All departures plus that slice, filtered again: each slice row twice."""
    return union_with_slice(_flights(spark, folder))


def flights_status(spark: SparkSession, folder: str) -> DataFrame:
    """The slice labelled On-time or Delayed, without the delay."""
    return status(_flights(spark, folder))


def flights_long_haul(spark: SparkSession, folder: str) -> DataFrame:
    """The ten longest departures over 1,000 miles."""
    return long_haul(_flights(spark, folder))


def flights_route_delays(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most delayed SFO to ORD departures over two hours, with readable dates."""
    return route_delays(_flights(spark, folder))


def flights_delay_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Every departure with its delay class."""
    return delay_labels(_flights(spark, folder))


def flights_delay_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten labelled departures by origin, then delay descending."""
    return delay_classes(_flights(spark, folder))


def flights_month_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Destination, month number and delay of every SEA departure."""
    return month_delays(_flights(spark, folder))


def flights_month_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Per destination from SEA, January and February mean and largest delay as columns."""
    return month_pivot(_flights(spark, folder))


def flights_route_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Route totals stored as a managed table in a new database of shared storage."""
    work = run_folder(spark, "flights_route_totals")
    db = create_database(spark, fresh_name("flights"), location=f"{work}/warehouse")
    return stored_route_totals(spark, _flights(spark, folder), f"{db}.route_delay_totals")


def flights_worst_routes(spark: SparkSession, folder: str) -> DataFrame:
    """For SEA, SFO and JFK, the destinations ranked one to three by total delay."""
    return worst_routes(route_totals(_flights(spark, folder)))


def flights_with_airport(spark: SparkSession, folder: str) -> DataFrame:
    """Slice departures with their origin's city and state."""
    return with_airport(_flights(spark, folder), _airports(spark, folder))


def flights_airport_left(spark: SparkSession, folder: str) -> DataFrame:
    """Every departure with its origin's city and state, or NULLs."""
    return airport_left(_flights(spark, folder), _airports(spark, folder))


def flights_airport_right(spark: SparkSession, folder: str) -> DataFrame:
    """Every airport row with each departure from it, or NULL flight columns."""
    return airport_right(_flights(spark, folder), _airports(spark, folder))


def flights_airport_full(spark: SparkSession, folder: str) -> DataFrame:
    """Departures and airport rows matched on origin code, unmatched rows of both kept."""
    return airport_full(_flights(spark, folder), _airports(spark, folder))


def flights_known_airport(spark: SparkSession, folder: str) -> DataFrame:
    """Departures whose origin code is in the airport list."""
    return known_airport(_flights(spark, folder), _airports(spark, folder))


def flights_unknown_airport(spark: SparkSession, folder: str) -> DataFrame:
    """Departures whose origin code is not in the airport list."""
    return unknown_airport(_flights(spark, folder), _airports(spark, folder))


def flights_one_way_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Routes flown in one direction only, with their departures."""
    return one_way_routes(_flights(spark, folder))


def flights_airport_report(spark: SparkSession, folder: str) -> DataFrame:
    """Punctuality of every origin airport."""
    return airport_report(_flights(spark, folder), _airports(spark, folder))


def flights_airport_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Importance of every airport over all departures."""
    return airport_rank(_flights(spark, folder))


def flights_shortest_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The shortest way by air, with any number of changes, from SEA, SFO and JFK to
    every airport that can be reached: its miles and number of flights."""
    found = shortest_paths(_flights(spark, folder), "origin", "destination", "distance", list(ROUTE_ORIGINS))
    return found.select("start", F.col("node").alias("airport"), F.col("length").alias("miles"), F.col("links").alias("flights"))


def flights_shared_sql_view(spark: SparkSession, folder: str) -> DataFrame:
    """SFO departures read by another session through a view defined in SQL."""
    work = run_folder(spark, "flights_shared_view")
    db = create_database(spark, fresh_name("flights_db"), location=f"{work}/warehouse")
    return shared_sql_view(spark, _flights(spark, folder), "SFO", f"{db}.departures", fresh_name("sfo_departures"))


def flights_readable_date(spark: SparkSession, folder: str) -> DataFrame:
    """Every departure with date_fm, made by a SQL-callable function."""
    return readable_dates_view(spark, _flights(spark, folder), "us_delay_flights_tbl")


def flights_distance_cubed(spark: SparkSession, folder: str) -> DataFrame:
    """Every departure's distance and its cube, by a SQL-callable function."""
    return distance_cubed(spark, _flights(spark, folder), "departure_distances")


def flights_from_origin(spark: SparkSession, folder: str) -> DataFrame:
    """SFO departures read through an application-wide view, dropped afterwards."""
    rows, _ = origin_view(spark, _flights(spark, folder), "SFO", "us_origin_airport_SFO_global_tmp_view", "global")
    return rows


def flights_from_origin_temp(spark: SparkSession, folder: str) -> DataFrame:
    """JFK departures read through a session view defined in SQL, dropped afterwards."""
    rows, _ = origin_view(spark, _flights(spark, folder), "JFK", "us_origin_airport_JFK_tmp_view", "session")
    return rows


def flights_catalog_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Departures saved as a managed table in a new database and read back by name."""
    work = run_folder(spark, "flights_catalog")
    return catalog_tables(spark, _flights(spark, folder), fresh_name("flights_db"), f"{work}/warehouse")
