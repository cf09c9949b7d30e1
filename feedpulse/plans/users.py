"""What single users do: their sessions, how their habits change between two periods, and who
received each message.

One account can hold a large share of all rows, so no job orders a user's whole log in one task:
rows are first brought down to one per user and slot of time, and only those are looked at in order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.functions.timeframes import as_date, on_days, time_between
from feedpulse.operators import activity
from feedpulse.plans.defaults import DEFAULT_END, DEFAULT_PERIODS, DEFAULT_START
from feedpulse.plans.user_day import USER_DAY_BACKFILL_SQL
from feedpulse.sources import tables

ATTRIBUTES = ["gender", "age", "os"]
#: A user's rows within one such slot are ordered by one task.
ATTRIBUTE_SLOT = "1 hour"


def user_sessions(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END,
                  gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Each user's feed actions and sent messages grouped into sessions.

    An event less than ``gap`` after the user's previous one belongs to the same session.  Events in one slot as
    long as the gap are always that close, so they are counted together before the shuffle, and sessions are
    found from one row per user and slot.
    """
    feed = tables.feed_actions(spark, data_dir).select("user_id", "time", "action", F.lit(0).alias("message"))
    sent = tables.message_actions(spark, data_dir).select(
        "user_id", "time", F.lit(None).cast("string").alias("action"), F.lit(1).alias("message"))
    slot = F.window("time", f"{gap // dt.timedelta(microseconds=1)} microseconds")["start"]
    slots = (feed.unionByName(sent).where(time_between("time", start, end)).groupBy("user_id", slot.alias("slot"))
             .agg(F.min("time").alias("first"), F.max("time").alias("last"),
                  F.count(F.when(F.col("action") == "view", 1)).alias("views"),
                  F.count(F.when(F.col("action") == "like", 1)).alias("likes"),
                  F.sum("message").alias("messages"), F.count(F.lit(1)).alias("events")))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    begins = F.coalesce(F.col("first") - F.lag("last").over(in_order) >= F.lit(gap), F.lit(True))
    return (slots.withColumn("begins", begins.cast("int")).withColumn("session", F.sum("begins").over(in_order))
            .groupBy("user_id", "session")
            .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"),
                 *[F.sum(c).alias(c) for c in ("views", "likes", "messages", "events")])
            .drop("session"))


def user_period_change(spark: SparkSession, data_dir: str, periods=DEFAULT_PERIODS) -> DataFrame:
    """Every user's active days and activity in two periods side by side.

    ``periods`` are two inclusive day ranges that don't overlap, the earlier or base one first.  Attributes are the
    latest known ones of either period.
    """
    before, after = periods
    if as_date(before[0]) <= as_date(after[1]) and as_date(after[0]) <= as_date(before[1]):
        raise ValueError(f"the periods overlap: {before} and {after}")
    wanted = on_days("time", *before) | on_days("time", *after)
    days = activity.user_day(tables.feed_actions(spark, data_dir).where(wanted),
                             tables.message_actions(spark, data_dir).where(wanted),
                             min(before[0], after[0], key=as_date), max(before[1], after[1], key=as_date))
    earlier = F.col("event_date").between(as_date(before[0]), as_date(before[1]))

    def sides(name: str, value) -> list:
        return [F.coalesce(F.sum(F.when(side, value)), F.lit(0)).cast("bigint").alias(f"{name}_{label}")
                for label, side in (("before", earlier), ("after", ~earlier))]

    latest = [F.max_by(a, F.when(F.col(a).isNotNull(), F.col("event_date"))).alias(a) for a in ATTRIBUTES]
    measures = [c for m in ("likes", "views", "messages_sent", "messages_received") for c in sides(m, F.col(m))]
    return days.groupBy("user_id").agg(*latest, *sides("days", F.lit(1)), *measures)


def message_receiver_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message with its receiver's gender, age and OS as last known when it was sent.

    What is known of a user comes from their own rows in both logs; among rows of the same instant the smallest value
    counts.  Each attribute is looked up on its own.  Time is cut into slots: a small table carries the latest
    values into each slot, and messages meet the receiver's rows of their own slot only.
    """
    messages = tables.message_actions(spark, data_dir)
    slot = F.window("time", ATTRIBUTE_SLOT)["start"].alias("slot")
    own = (tables.feed_actions(spark, data_dir).select("user_id", "time", *ATTRIBUTES)
           .unionByName(messages.select("user_id", "time", *ATTRIBUTES))
           .where(F.coalesce(*[F.col(a).cast("string") for a in ATTRIBUTES]).isNotNull())
           .groupBy("user_id", slot, "time").agg(*[F.min(a).alias(a) for a in ATTRIBUTES]))
    asked = messages.select(F.col("receiver_id").alias("user_id"), slot, "time", F.struct("*").alias("message"))

    known = own.unionByName(asked.select("user_id", "slot").distinct(), allowMissingColumns=True)
    by_slot = known.groupBy("user_id", "slot").agg(
        *[F.max_by(a, F.when(F.col(a).isNotNull(), F.col("time"))).alias(a) for a in ATTRIBUTES])
    earlier = Window.partitionBy("user_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = by_slot.select("user_id", "slot", *[F.last(a, True).over(earlier).alias(f"carried_{a}") for a in ATTRIBUTES])

    # Rows of the same instant see each other, whatever their order.
    up_to_now = Window.partitionBy("user_id", "slot").orderBy("time").rangeBetween(Window.unboundedPreceding, 0)
    found = own.unionByName(asked, allowMissingColumns=True).join(carried, ["user_id", "slot"], "left").select(
        "message", *[F.coalesce(F.last(a, True).over(up_to_now), f"carried_{a}").alias(f"receiver_{a}")
                     for a in ATTRIBUTES])
    return found.where(F.col("message").isNotNull()).select("message.*", *[f"receiver_{a}" for a in ATTRIBUTES])


# SQL statements of the same results over the raw tables, for the default parameters.

USER_SESSIONS_SQL = """
WITH e AS (SELECT user_id, time, action, 0 AS message FROM feed_actions
           UNION ALL SELECT user_id, time, NULL, 1 FROM message_actions),
w AS (SELECT *, lag(time) OVER (PARTITION BY user_id ORDER BY time) AS previous FROM e
      WHERE time >= TIMESTAMP '2025-03-01' AND time < TIMESTAMP '2025-03-31'),
s AS (SELECT *, count(*) FILTER (WHERE previous IS NULL OR time - previous >= INTERVAL 30 MINUTE)
                OVER (PARTITION BY user_id ORDER BY time) AS session FROM w)
SELECT user_id, min(time) AS session_start, max(time) AS session_end, count(*) FILTER (WHERE action = 'view') AS views,
       count(*) FILTER (WHERE action = 'like') AS likes, sum(message)::BIGINT AS messages, count(*) AS events
FROM s GROUP BY user_id, session
"""


def _period_change_sql() -> str:
    after = "event_date >= DATE '2025-03-16'"
    latest = ", ".join(f"arg_max({a}, event_date) FILTER (WHERE {a} IS NOT NULL) AS {a}" for a in ATTRIBUTES)
    sums = ", ".join(f"coalesce(sum({m}) FILTER (WHERE {side}), 0)::BIGINT AS {m}_{label}"
                     for m in ("likes", "views", "messages_sent", "messages_received")
                     for label, side in (("before", f"NOT {after}"), ("after", after)))
    return f"""
SELECT user_id, {latest}, count(*) FILTER (WHERE NOT {after}) AS days_before, count(*) FILTER (WHERE {after}) AS days_after, {sums}
FROM ({USER_DAY_BACKFILL_SQL}) GROUP BY user_id
"""


USER_PERIOD_CHANGE_SQL = _period_change_sql()

MESSAGE_RECEIVER_ATTRIBUTES_SQL = """
WITH o AS (SELECT user_id, time, gender, age, os FROM feed_actions
           UNION ALL SELECT user_id, time, gender, age, os FROM message_actions),
g AS (SELECT user_id AS uid, time AS at, min(gender) AS receiver_gender FROM o WHERE gender IS NOT NULL GROUP BY 1, 2),
a AS (SELECT user_id AS uid, time AS at, min(age) AS receiver_age FROM o WHERE age IS NOT NULL GROUP BY 1, 2),
s AS (SELECT user_id AS uid, time AS at, min(os) AS receiver_os FROM o WHERE os IS NOT NULL GROUP BY 1, 2)
SELECT m.*, receiver_gender, receiver_age, receiver_os
FROM message_actions m ASOF LEFT JOIN g ON m.receiver_id = g.uid AND m.time >= g.at
     ASOF LEFT JOIN a ON m.receiver_id = a.uid AND m.time >= a.at
     ASOF LEFT JOIN s ON m.receiver_id = s.uid AND m.time >= s.at
"""
