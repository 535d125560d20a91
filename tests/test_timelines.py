"""Questions about rows in order, against plain loops over all rows."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from tessera.operators.timelines import count_near, funnel, latest_before, running_total, sessions
from tessera.plans import events as event_plans
from tessera.plans import orders as order_plans
from tests.compare import assert_same_rows

START = dt.datetime(2024, 3, 30, 20)
MINUTE = dt.timedelta(minutes=1)


def made_up_events(seed: int, count: int = 600) -> list[tuple]:
    """Events of a few users, one of them very busy, with equal times, repeated rows
    and NULLs."""
    pick = random.Random(seed)
    rows = []
    for i in range(count):
        user = pick.choice([1, 1, 1, 2, 3, pick.randint(4, 40), None])
        ts = None if pick.random() < 0.03 else START + pick.randint(0, 3_000) * 5 * MINUTE / pick.choice([1, 1, 3])
        rows.append((i // 2 if i % 9 == 0 else i, user, ts, pick.choice(["purchase", "error", "view", "Error", None])))
    return rows + rows[:20]


@pytest.fixture(scope="module")
def made_up():
    return made_up_events(1)


@pytest.fixture(scope="module")
def events(spark, made_up):
    schema = "event_id bigint, user_id bigint, ts timestamp_ntz, event_type string"
    # Columns with the names that the operators use themselves change nothing.
    clashing = ["key", "time", "row", "slot", "mark", "n"]
    return spark.createDataFrame(made_up, schema).repartition(7).select("*", *[F.lit("x").alias(c) for c in clashing])


def test_sessions(events, made_up):
    expected = []
    for user in {u for _, u, _, _ in made_up if u is not None}:
        times = sorted(ts for _, u, ts, _ in made_up if u == user and ts)
        for i, ts in enumerate(times):
            if i and ts - times[i - 1] < 30 * MINUTE:
                first, _, n = expected[-1][1:]
                expected[-1] = (user, first, ts, n + 1)
            else:
                expected.append((user, ts, ts, 1))
    found = sessions(events, "user_id", "ts")
    assert found.columns == ["user_id", "session_start", "session_end", "events"]
    assert_same_rows(found.collect(), expected)


def test_funnel(events, made_up):
    steps = ["view", "error", "view", "purchase"]
    expected = []
    for user in {u for _, u, _, _ in made_up if u is not None}:
        done, at = 0, None
        for ts, kind in sorted((ts, kind) for _, u, ts, kind in made_up if u == user and ts and kind):
            if done < len(steps) and kind == steps[done] and (at is None or ts > at):
                done, at = done + 1, ts
        expected.append((user, done, at))
    assert len({done for _, done, _ in expected}) > 3
    assert_same_rows(funnel(events, "user_id", "ts", "event_type", steps).collect(), expected)


def test_latest_before(events, made_up):
    purchases = [(u, ts, i) for i, u, ts, kind in made_up if kind == "purchase" and ts and u is not None]

    def latest(user, ts):
        earlier = [(t, i) for u, t, i in purchases if ts and u == user and t < ts]
        return max(earlier, default=(None, None))

    marks = events.where("event_type = 'purchase'")
    found = latest_before(events, marks, "user_id", "ts", {"ts": "purchase_ts", "event_id": "slot"})
    assert_same_rows(
        found.select("event_id", "user_id", "ts", "event_type", "purchase_ts", "slot", "row").collect(),
        [(*row, *latest(row[1], row[2]), "x") for row in made_up],
    )


def test_count_near(events, made_up):
    errors = [ts for _, _, ts, kind in made_up if kind == "error" and ts]
    found = count_near(events, events.where("event_type = 'error'"), "ts", "5 minutes", "n")
    expected = [(i, ts, None if ts is None else sum(abs(ts - e) <= 5 * MINUTE for e in errors)) for i, _, ts, _ in made_up]
    assert_same_rows(found.select("event_id", "ts", "n").collect(), expected)


def test_running_total(spark):
    pick = random.Random(3)
    rows = [(pick.choice([None, 1, 2, 3]), i, pick.choice([None, 1, 5, -2])) for i in range(500)]
    frame = spark.createDataFrame(rows, "day int, id int, value int").selectExpr("*", "'x' as range", "'y' as row")
    total, expected = 0, []
    for day, i, value in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1])):
        total += value or 0
        expected.append((day, i, value, "x", "y", total))
    assert_same_rows(running_total(frame.repartition(9), F.col("value"), ["day", "id"], "total").collect(), expected)


@pytest.mark.parametrize(
    ("plan", "tables", "sql"),
    [
        (order_plans.orders_items_stored, "orders lineitem", order_plans.STATUS_REVENUE_SQL),
        (event_plans.events_funnel, "events", event_plans.FUNNEL_SQL),
        (order_plans.orders_running_total, "orders", order_plans.RUNNING_TOTAL_SQL),
        (event_plans.events_sessions, "events", event_plans.SESSIONS_SQL),
        (event_plans.events_last_purchase, "events", event_plans.LAST_PURCHASE_SQL),
        (event_plans.events_near_errors, "events", event_plans.NEAR_ERRORS_SQL),
    ],
)
def test_stored_tables(spark, odd, plan, tables, sql):
    database = duckdb.connect()
    for table in tables.split():
        database.execute(f"create view {table} as from '{os.path.join(odd, table)}.parquet'")
    assert_same_rows(plan(spark, odd).collect(), database.execute(sql).fetchall())


def test_no_rows(spark, events):
    none = events.limit(0)
    assert sessions(none, "user_id", "ts").collect() == []
    assert funnel(none, "user_id", "ts", "event_type", ["view"]).collect() == []
    assert latest_before(none, events, "user_id", "ts", {"ts": "a"}).collect() == []
    assert latest_before(events, none, "user_id", "ts", {"ts": "a"}).where("a is not null").collect() == []
    assert running_total(none, F.lit(1), ["ts"], "total").collect() == []
    assert not math.prod(r["c"] or 0 for r in count_near(events, none, "ts", "1 hour", "c").collect())
