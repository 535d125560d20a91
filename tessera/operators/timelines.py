"""Questions about rows in order, answered without gathering them in one task.

A window over a whole table, or over all rows of one busy key, runs in a single
task. Each operator here cuts time into pieces that tasks work on side by side, and
carries from piece to piece only what later ones need to know.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.storage import stored


def running_total(rows: DataFrame, value: Column, order: list[str], name: str) -> DataFrame:
    """``rows`` with ``name``: the sum of ``value`` over each row and all before it.

    Rows are put in one order for the whole table by the columns ``order``,
    ascending with NULL last; those that equal in all of them come in any order. A
    NULL value adds nothing, and the total is 0 until something has been added. A
    column called ``name`` is replaced.

    The order is cut into ranges of about equal size. Each range is added up by
    itself and starts from the sum of the ranges before it.
    """
    keys = [f"key_{i}" for i in range(len(order))]
    own = [F.col(f"`{c}`") for c in rows.columns if c != name]
    packed = rows.select(
        F.struct(*own).alias("row"), value.alias("value"), *[F.col(c).alias(k) for c, k in zip(order, keys, strict=True)]
    )
    ascending = [F.asc_nulls_last(k) for k in keys]
    ranges = stored(packed.repartitionByRange(*ascending).withColumn("range", F.spark_partition_id()), "ranges")
    # One row for each range; there are as many as shuffle partitions.
    sums = ranges.groupBy("range").agg(F.sum("value").alias("total"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("range", F.sum("total").over(earlier).alias("start"))
    so_far = Window.partitionBy("range").orderBy(*ascending).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    added = ranges.withColumn("added", F.sum("value").over(so_far))
    nothing = F.lit(0).cast(added.schema["added"].dataType)
    total = F.coalesce("start", nothing) + F.coalesce("added", nothing)
    return added.join(F.broadcast(starts), "range").select("row.*", total.alias(name))


def sessions(events: DataFrame, key: str, time: str, idle: str = "30 minutes") -> DataFrame:
    """``key``, ``session_start``, ``session_end`` and ``events`` (rows) of every
    session.

    A session ends when the next event of the same key comes ``idle`` or more after
    the one before. Rows with a NULL key or time belong to none.

    Events within one slot of the length ``idle`` are never that far apart, so each
    slot is summed up first. What is left of even the busiest key is one row for each
    slot of time.
    """
    slots = (
        events.select(F.col(key).alias("key"), F.col(time).alias("time"))
        .na.drop()
        .groupBy("key", F.window("time", idle).alias("slot"))
        .agg(F.min("time").alias("first"), F.max("time").alias("last"), F.count("*").alias("events"))
    )
    in_order = Window.partitionBy("key").orderBy("first")
    pause_over = F.col("first") >= F.lag("last").over(in_order) + F.expr(f"interval {idle}")
    numbered = slots.withColumn("is_new", F.coalesce(pause_over, F.lit(False)).cast("bigint"))
    numbered = numbered.withColumn("session", F.sum("is_new").over(in_order))
    found = numbered.groupBy("key", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("events").alias("events")
    )
    return found.select(F.col("key").alias(key), "session_start", "session_end", "events")


def funnel(events: DataFrame, key: str, time: str, kind: str, steps: list[str]) -> DataFrame:
    """``key``, ``steps`` and ``reached_at``: how many of the ``steps`` each key gets
    through in their order, and the earliest time at which it has.

    A step is an event whose ``kind`` is the step's name, strictly later than the step
    before; whatever happens in between does not matter. A key without the first step
    has 0 and NULL, as has one whose events have no time. Rows with a NULL key are
    left out, and repeated rows change nothing.

    Each hour is summed up first: how far it takes a key that comes to it with no step
    done, with one, and so on. What is left of even the busiest key is one row for
    each hour, and these are followed in order.
    """
    names = F.array(*[F.lit(s) for s in steps])
    never = F.lit(None).cast(events.schema[time].dataType)

    def state(done: Column, at: Column) -> Column:
        return F.struct(done.cast("int").alias("steps"), at.alias("at"))

    def after_event(so_far: Column, event: Column) -> Column:
        is_next = event["kind"] == F.get(names, so_far["steps"])
        is_later = so_far["at"].isNull() | (event["at"] > so_far["at"])
        return F.when(is_next & is_later, state(so_far["steps"] + 1, event["at"])).otherwise(so_far)

    def after_hour(so_far: Column, hour: Column) -> Column:
        then = F.get(hour["ways"], so_far["steps"])
        return F.when(then["steps"] > so_far["steps"], then).otherwise(so_far)

    rows = events.select(F.col(key).alias("key"), F.col(time).alias("at"), F.col(kind).alias("kind")).where("key is not null")
    step = F.when(F.col("at").isNotNull() & F.col("kind").isin(steps), F.struct("at", "kind"))
    hours = rows.groupBy("key", F.to_date("at").alias("day"), F.hour("at").alias("hour")).agg(F.sort_array(F.collect_set(step)).alias("events"))
    ways = F.array(*[F.reduce("events", state(F.lit(done), never), after_event) for done in range(len(steps))])
    passed = F.when(F.size("events") > 0, F.struct("day", "hour", ways.alias("ways")))
    in_order = hours.select("key", passed.alias("hour")).groupBy("key").agg(F.sort_array(F.collect_list("hour")).alias("hours"))
    end = in_order.select("key", F.reduce("hours", state(F.lit(0), never), after_hour).alias("end"))
    return end.select(F.col("key").alias(key), F.col("end.steps").alias("steps"), F.col("end.at").alias("reached_at"))


def latest_before(
    rows: DataFrame, marks: DataFrame, key: str, time: str, found: dict[str, str], slot: str = "6 hours"
) -> DataFrame:
    """``rows`` with columns of the latest of ``marks`` that has the same ``key`` and
    a strictly earlier ``time``.

    ``found`` names the columns to take from ``marks`` and what to call them. Of
    marks at the same time the one with the greatest values counts, column by column
    in the order of ``found``. The new columns are NULL where there is no such mark,
    or where key or time is NULL; NULLs in ``marks`` are never found. Repeated rows are kept.

    Rows and marks are merged in order of time within slots of the length ``slot``.
    Each slot starts from the latest mark of the slots before it, so the rows of a
    busy key are spread over its slots.
    """
    known = F.col("key").isNotNull() & F.col("time").isNotNull()
    own = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c not in found.values()]).alias("row")
    asked = rows.select(F.col(key).alias("key"), F.col(time).alias("time"), own)
    taken = [F.col(c).alias(f"taken_{i}") for i, c in enumerate(found)]
    dated = marks.select(
        F.col(key).alias("key"), F.col(time).alias("time"), F.struct(F.col(time).alias("at"), *taken).alias("mark")
    ).where(known)
    slot_of = F.window("time", slot)["start"].alias("slot")
    of_slot = dated.groupBy("key", slot_of).agg(F.max("mark").alias("mark"))
    # The latest mark of a slot is one more mark, at the start of each later slot that has rows.
    used = asked.where(known).select("key", slot_of).distinct()
    before = Window.partitionBy("key").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        used.select("key", "slot", F.lit(None).cast(of_slot.schema["mark"].dataType).alias("mark"))
        .unionByName(of_slot)
        .groupBy("key", "slot")
        .agg(F.max("mark").alias("mark"))
        .select("key", "slot", F.max("mark").over(before).alias("mark"))
        .where("mark is not null")
    )
    # At equal times carried marks come first, then rows, then marks, which must be earlier.
    merged = (
        asked.where(known).select("key", slot_of, "time", F.lit(1).alias("turn"), "row")
        .unionByName(dated.select("key", slot_of, "time", F.lit(2).alias("turn"), "mark"), allowMissingColumns=True)
        .unionByName(carried.select("key", "slot", F.col("slot").alias("time"), F.lit(0).alias("turn"), "mark"), allowMissingColumns=True)
    )
    so_far = Window.partitionBy("key", "slot").orderBy("time", "turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    answered = merged.withColumn("latest", F.max("mark").over(so_far)).where("turn = 1").select("row", "latest")
    others = asked.where(~known).select("row", F.lit(None).cast(answered.schema["latest"].dataType).alias("latest"))
    columns = [F.col(f"latest.taken_{i}").alias(name) for i, name in enumerate(found.values())]
    return answered.unionByName(others).select("row.*", *columns)


def count_near(rows: DataFrame, marks: DataFrame, time: str, within: str, name: str) -> DataFrame:
    """``rows`` with ``name``: how many of ``marks`` have a ``time`` at most
    ``within`` before or after the row's own. NULL where the row has no time; marks
    without a time are not counted.

    The count is the difference of two running totals over all marks in order of
    time, asked once for each distinct time.
    """
    times = rows.select(F.col(time).alias("time")).na.drop().distinct()
    reach = F.expr(f"interval {within}")
    none = F.lit(0).cast("bigint")
    # Just before the reach begins, at the marks themselves, and just after it ends.
    asked = times.select(
        F.inline(
            F.array(
                F.struct((F.col("time") - reach).alias("at"), F.lit(0).alias("turn"), F.col("time").alias("asks"), none.alias("n")),
                F.struct((F.col("time") + reach).alias("at"), F.lit(2).alias("turn"), F.col("time").alias("asks"), none.alias("n")),
            )
        )
    )
    counted = marks.select(F.col(time).alias("at")).na.drop().groupBy("at").agg(F.count("*").alias("n")).withColumn("turn", F.lit(1))
    totals = running_total(asked.unionByName(counted, allowMissingColumns=True), F.col("n"), ["at", "turn"], "total")
    near = totals.where("asks is not null").groupBy("asks").agg((F.max("total") - F.min("total")).alias("near"))
    own = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c != name]).alias("row")
    joined = rows.select(own, F.col(time).alias("time")).join(near, F.col("time") == F.col("asks"), "left")
    return joined.select("row.*", F.col("near").alias(name))
