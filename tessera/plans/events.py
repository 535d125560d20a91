"""User events: sessions, progress to a purchase, the purchase before an event, and
errors around it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.timelines import count_near, funnel, latest_before, sessions
from tessera.plans.tables import load

FUNNEL_STEPS = ["signup", "view", "click", "purchase"]

# What the analyses return, for DuckDB over the same table.
SESSIONS_SQL = """
with marked as (
    select user_id, ts, coalesce(ts - lag(ts) over (partition by user_id order by ts) >= interval 30 minutes, true) as new
    from events where user_id is not null and ts is not null),
numbered as (select *, sum(new::int) over (partition by user_id order by ts rows unbounded preceding) as session from marked)
select user_id, min(ts) as session_start, max(ts) as session_end, count(*) as events from numbered group by user_id, session
"""

LAST_PURCHASE_SQL = """
with purchases as (
    select user_id, ts, max(event_id) as event_id from events
    where event_type = 'purchase' and user_id is not null and ts is not null group by all)
select e.event_id, e.user_id, e.ts, e.event_type, p.ts as purchase_ts, p.event_id as purchase_id
from events e asof left join purchases p on e.user_id = p.user_id and e.ts > p.ts
"""

NEAR_ERRORS_SQL = """
select event_id, ts, event_type, case when ts is not null then (
    select count(*) from events x where x.event_type = 'error'
    and x.ts between e.ts - interval 5 minutes and e.ts + interval 5 minutes
    ) - (coalesce(event_type, '') = 'error')::int end as errors
from events e
"""


FUNNEL_SQL = """
with known as (select * from events where user_id is not null),
first as (select user_id, min(ts) as reached from known where event_type = 'signup' group by user_id),
second as (select user_id, min(ts) as reached from known join first using (user_id) where event_type = 'view' and ts > reached group by user_id),
third as (select user_id, min(ts) as reached from known join second using (user_id) where event_type = 'click' and ts > reached group by user_id),
fourth as (select user_id, min(ts) as reached from known join third using (user_id) where event_type = 'purchase' and ts > reached group by user_id)
select user_id, (first.reached is not null)::int + (second.reached is not null)::int + (third.reached is not null)::int + (fourth.reached is not null)::int as steps,
    coalesce(fourth.reached, third.reached, second.reached, first.reached) as reached_at
from (select distinct user_id from known) left join first using (user_id) left join second using (user_id)
    left join third using (user_id) left join fourth using (user_id)
"""


def events_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """How far each user gets through signup, view, click and purchase, and when."""
    return funnel(load(spark, folder, "events"), "user_id", "ts", "event_type", FUNNEL_STEPS)


def events_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Every user's sessions, which end after 30 idle minutes: start, end and events."""
    return sessions(load(spark, folder, "events"), "user_id", "ts")


def events_last_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Every event with the same user's latest earlier purchase: its time and id, the
    largest of several at one time, or NULLs if there is none."""
    events = load(spark, folder, "events").select("event_id", "user_id", "ts", "event_type")
    purchases = events.where("event_type = 'purchase'")
    return latest_before(events, purchases, "user_id", "ts", {"ts": "purchase_ts", "event_id": "purchase_id"})


def events_near_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Every event with the number of other errors, of any user, at most five minutes
    before or after it; NULL for events without a time."""
    events = load(spark, folder, "events").select("event_id", "ts", "event_type")
    found = count_near(events, events.where("event_type = 'error'"), "ts", "5 minutes", "near")
    return found.selectExpr("event_id", "ts", "event_type", "near - if(event_type <=> 'error', 1, 0) as errors")
