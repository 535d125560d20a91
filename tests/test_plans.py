"""Physical plans: filters reach the scan, only needed columns are read,
top-k and per-group limits avoid full sorts, small sides are broadcast,
and no Python runs in any query."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest

from tessera.plans import candy, fire_calls, flights, orders, temperatures


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_route_slice_pushes_every_test_to_the_scan(spark, sf001):
    plan = _plan(flights.flights_route_slice(spark, sf001))
    for pushed in ("StringStartsWith(date,01010)", "EqualTo(origin,SEA)", "EqualTo(destination,SFO)", "GreaterThan(delay,0)"):
        assert pushed in plan


def test_year_filter_pushes_a_text_test(spark, sf001):
    plan = _plan(fire_calls.fire_by_month(spark, sf001))
    assert "StringEndsWith(CallDate,2018)" in plan
    assert "ReadSchema: struct<CallDate:string>" in plan


def test_column_pruning(spark, sf001):
    plan = _plan(fire_calls.fire_top_types(spark, sf001))
    assert "ReadSchema: struct<CallType:string>" in plan


def test_top_k_does_not_sort_everything(spark, sf001):
    for df in (fire_calls.fire_top_types(spark, sf001), flights.flights_long_haul(spark, sf001)):
        assert "TakeOrderedAndProject" in _plan(df)


def test_rank_filter_becomes_group_limit(spark, sf001):
    df = flights.flights_worst_routes(spark, sf001)
    df.collect()
    assert "WindowGroupLimit" in _plan(df)


def test_airport_joins_broadcast_the_code_list(spark, sf001):
    for query in (flights.flights_airport_left, flights.flights_airport_right, flights.flights_airport_full,
                  flights.flights_known_airport, flights.flights_unknown_airport):
        df = query(spark, sf001)
        df.collect()
        plan = _plan(df)
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan, query.__name__


def test_tables_arranged_by_order_are_joined_in_place(spark, sf0001):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        df = orders.orders_items_stored(spark, sf0001)
        df.collect()
        final = _plan(df).split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # The one exchange brings together the sums of each status.
    assert "SortMergeJoin" in final and final.count(" Exchange (") == 1


def _named_queries():
    found = []
    for module in (fire_calls, flights, candy, temperatures):
        for name, value in sorted(vars(module).items()):
            if callable(value) and not name.startswith("_") and getattr(value, "__module__", "") == module.__name__:
                if list(inspect.signature(value).parameters) == ["spark", "folder"]:
                    found.append(value)
    return found


@pytest.mark.parametrize("query", _named_queries(), ids=lambda q: q.__name__)
def test_no_python_or_cartesian_products_in_any_query(spark, sf0001, query):
    plan = _plan(query(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
