"""The streaming jobs over CSV files that arrive in several waves, with a
restart after every wave."""

from __future__ import annotations

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from tessera.plans import fire_calls
from tessera.sources.writers import write_csv
from tessera.streaming import daily_counts, ingest_prepared, run_until_caught_up, stored_counts, type_counts
from tests.compare import assert_same_rows


def _waves(raw):
    by_year = F.coalesce(F.year(fire_calls.incident_date()), F.lit(0))
    return [raw.where(by_year < 2005), raw.where((by_year >= 2005) & (by_year < 2012)), raw.where(by_year >= 2012)]


def test_ingest_resumes_without_loss_or_duplicates(spark, scratch, sf0001):
    raw = spark.read.parquet(f"{sf0001}/fire_calls.parquet")
    incoming, table, checkpoint = f"{scratch}/in", f"{scratch}/table", f"{scratch}/ckpt"
    for wave in _waves(raw) + [None]:
        if wave is not None:
            write_csv(wave, incoming, mode="append", header=True, keep_spaces=True)
        run_until_caught_up(ingest_prepared(spark, incoming, table, checkpoint), 600)
    stored = spark.read.parquet(table)
    assert stored.columns == fire_calls.prepare(raw).columns
    assert_same_rows(stored.collect(), fire_calls.prepare(raw).collect())


def test_type_counts_survive_restarts(spark, scratch, sf0001):
    raw = spark.read.parquet(f"{sf0001}/fire_calls.parquet")
    incoming, counts, checkpoint = f"{scratch}/in", f"{scratch}/counts", f"{scratch}/ckpt"
    for wave in _waves(raw) + [None]:
        if wave is not None:
            write_csv(wave, incoming, mode="append", header=True, keep_spaces=True)
        run_until_caught_up(type_counts(spark, incoming, counts, checkpoint), 600)
    expected = raw.where(F.col("CallType").isNotNull()).groupBy("CallType").count()
    assert_same_rows(stored_counts(spark, counts).collect(), expected.collect())


def test_prepared_timestamps_are_wall_clock(spark):
    raw = spark.createDataFrame(
        [("01/02/2018", "01/01/2018", "01/02/2018 12:30:00 AM", 1.5)],
        "CallDate STRING, WatchDate STRING, AvailableDtTm STRING, Delay FLOAT",
    )
    row = fire_calls.prepare(raw).first()
    assert row["IncidentDate"] == dt.datetime(2018, 1, 2) and row["OnWatchDate"] == dt.datetime(2018, 1, 1)
    assert row["AvailableDtTS"] == dt.datetime(2018, 1, 2, 0, 30) and row["ResponseDelayedinMins"] == 1.5


def test_ingest_stopped_mid_backlog_resumes_exactly_once(spark, scratch, sf0001):
    raw = spark.read.parquet(f"{sf0001}/fire_calls.parquet")
    incoming, table, checkpoint = f"{scratch}/in", f"{scratch}/table", f"{scratch}/ckpt"
    for wave in _waves(raw):
        write_csv(wave.coalesce(2), incoming, mode="append", header=True, keep_spaces=True)
    # One file per micro-batch, stopped as soon as the first batch is committed.
    query = ingest_prepared(spark, incoming, table, checkpoint, once=False, interval="1 second", max_files_per_trigger=1)
    deadline = time.time() + 300
    while not query.recentProgress and time.time() < deadline:
        time.sleep(0.2)
    query.stop()
    assert query.recentProgress, "the first micro-batch never finished"
    run_until_caught_up(ingest_prepared(spark, incoming, table, checkpoint), 600)
    assert_same_rows(spark.read.parquet(table).collect(), fire_calls.prepare(raw).collect())


def test_ingest_keeps_empty_text_apart_from_null(spark, scratch):
    # Made-up call rows: one with an empty call type, one with none.
    names = [f.split(" ")[0] for f in fire_calls.FIRE_CALLS_DDL.split(", ")]
    base = dict.fromkeys(names)
    rows = [dict(base, CallNumber=1, CallType="", CallDate="01/02/2018"), dict(base, CallNumber=2, CallType=None)]
    df = spark.createDataFrame([tuple(r[n] for n in names) for r in rows], fire_calls.FIRE_CALLS_DDL)
    write_csv(df, f"{scratch}/in", mode="append", header=True, keep_spaces=True)
    run_until_caught_up(ingest_prepared(spark, f"{scratch}/in", f"{scratch}/t", f"{scratch}/c"), 600)
    got = {r["CallNumber"]: r["CallType"] for r in spark.read.parquet(f"{scratch}/t").collect()}
    assert got == {1: "", 2: None}


def _calls(spark, rows):
    """Made-up call rows that carry only a type and a call date."""
    names = [f.split(" ")[0] for f in fire_calls.FIRE_CALLS_DDL.split(", ")]
    full = [tuple({**dict.fromkeys(names), "CallNumber": i, "CallType": t, "CallDate": d}[n] for n in names) for i, (t, d) in enumerate(rows)]
    return spark.createDataFrame(full, fire_calls.FIRE_CALLS_DDL).coalesce(1)


def test_files_with_old_dates_are_read(spark, scratch):
    incoming = f"{scratch}/in"
    jobs = {"ingest": ingest_prepared, "types": type_counts, "days": daily_counts}
    for wave in range(2):
        before = set(os.listdir(incoming)) if wave else set()
        write_csv(_calls(spark, [("Alarms", "01/02/2018")] * 3), incoming, mode="append", header=True, keep_spaces=True)
        if wave:
            month_ago = time.time() - 30 * 86_400
            for name in set(os.listdir(incoming)) - before:
                os.utime(f"{incoming}/{name}", (month_ago, month_ago))
        for name, job in jobs.items():
            run_until_caught_up(job(spark, incoming, f"{scratch}/{name}", f"{scratch}/{name}-progress"))
    assert spark.read.parquet(f"{scratch}/ingest").count() == 6
    assert [tuple(r) for r in stored_counts(spark, f"{scratch}/types").collect()] == [("Alarms", 6)]
    assert [tuple(r) for r in stored_counts(spark, f"{scratch}/days").collect()] == [(dt.date(2018, 1, 2), 6)]


def test_daily_counts_are_exact_in_any_order_and_keep_few_snapshots(spark, scratch):
    incoming, counts = f"{scratch}/in", f"{scratch}/counts"
    for day in ("12/31/2018", "01/01/2001", "2018-03-04", "06/15/2010", "01/01/2001", "12/31/2018"):
        write_csv(_calls(spark, [("x", day), (None, day)]), incoming, mode="append", header=True, keep_spaces=True)
    run_until_caught_up(daily_counts(spark, incoming, counts, f"{scratch}/progress", max_files_per_trigger=1))
    got = {r["day"]: r["count"] for r in stored_counts(spark, counts).collect()}
    assert got == {dt.date(2018, 12, 31): 4, dt.date(2001, 1, 1): 4, dt.date(2010, 6, 15): 2}
    assert len([f for f in os.listdir(counts) if f.startswith("snapshot=")]) == 3


def test_each_part_of_the_counts_is_updated_by_its_own_task(spark, scratch):
    incoming = f"{scratch}/in"
    write_csv(_calls(spark, [("Alarms", "01/02/2018"), ("Fire", "01/03/2018")]), incoming, mode="append", header=True, keep_spaces=True)
    tracker, parts = spark.sparkContext.statusTracker(), int(spark.conf.get("spark.sql.shuffle.partitions"))
    for name, job in {"types": type_counts, "days": daily_counts}.items():
        query = job(spark, incoming, f"{scratch}/{name}", f"{scratch}/{name}-progress")
        run_until_caught_up(query)
        stages = [s for j in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(j).stageIds]
        assert parts in [tracker.getStageInfo(s).numTasks for s in stages], name
        assert len([f for f in os.listdir(f"{scratch}/{name}/snapshot=0") if f.endswith(".parquet")]) == 1
