"""Per-user daily activity jobs: the building blocks, the daily load, the
backfill and the gender / OS / age slices with their tab-separated exports.

Each job takes a session and a data folder holding the app's tables.  Jobs
that store a table write below ``store`` (default: a folder under the
session's shared checkpoint folder, keyed by the input location) and return
what they stored, read back from the sink.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse import schemas
from feedpulse.functions.timeframes import as_date, as_datetime, ntz, on_any_day, on_days, report_day
from feedpulse.operators import activity, slices
from feedpulse.plans.defaults import DEFAULT_AS_OF, DEFAULT_FIRST_DAY, DEFAULT_LAST_DAY, DEFAULT_LAST_REFRESH
from feedpulse.session import reliable_checkpoint, shared_dir, source_tag
from feedpulse.sources import sinks, tables


def _logs(spark: SparkSession, data_dir: str):
    return tables.feed_actions(spark, data_dir), tables.message_actions(spark, data_dir)


def _store(spark: SparkSession, data_dir: str, name: str, store: str | None) -> str:
    return store or shared_dir(spark, name, source_tag(data_dir))


def feed_per_user(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each user's likes and views on D, with the user's attributes."""
    return activity.feed_per_user(tables.feed_actions(spark, data_dir), report_day(as_of))


def sent_per_user(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each sender's messages and distinct receivers on D."""
    return activity.sent_per_user(tables.message_actions(spark, data_dir), report_day(as_of))


def received_per_user(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each receiver's incoming messages and distinct senders on D."""
    return activity.received_per_user(tables.message_actions(spark, data_dir), report_day(as_of))


def message_user_day(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Sent and received counts joined, one row per user who sent or received on D."""
    return activity.message_user_day(tables.message_actions(spark, data_dir), report_day(as_of))


def user_day_rows(spark: SparkSession, data_dir: str, first_day, last_day) -> DataFrame:
    """The typed user-day rows for a day range, computed from both logs."""
    feed, messages = _logs(spark, data_dir)
    return activity.user_day(feed, messages, first_day, last_day)


def user_day_of_day(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """D's user-day rows, computed without storing them."""
    d = report_day(as_of)
    return user_day_rows(spark, data_dir, d, d)


def user_day_daily_load(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                        store: str | None = None, export: str | None = None) -> DataFrame:
    """Build D's user-day rows, store them as partition event_date = D of the
    user-day table (replacing any earlier load of D), export the three slices
    of D as tab-separated folders, and return the stored partition."""
    d = report_day(as_of)
    table = _store(spark, data_dir, "user_day", store)
    sinks.replace_days(user_day_rows(spark, data_dir, d, d), table, d, d)
    stored = sinks.read_day_partitions(spark, table, schemas.USER_DAY, d, d)
    export_slices(reliable_checkpoint(slices.slices_long(stored)), export or f"{table}_slices/event_date={d.isoformat()}")
    return stored


def user_day_backfill(spark: SparkSession, data_dir: str, first_day=DEFAULT_FIRST_DAY,
                      last_day=DEFAULT_LAST_DAY, store: str | None = None) -> DataFrame:
    """Rebuild the user-day table for every day of a range in one job,
    replacing each day's partition, and return the stored range."""
    table = _store(spark, data_dir, "user_day", store)
    sinks.replace_days(user_day_rows(spark, data_dir, first_day, last_day), table, first_day, last_day)
    return sinks.read_day_partitions(spark, table, schemas.USER_DAY, first_day, last_day)


def refresh_user_days(spark: SparkSession, data_dir: str, store: str, run_at, first_day=DEFAULT_FIRST_DAY,
                      last_day=DEFAULT_LAST_DAY) -> DataFrame:
    """Bring the user-day table below ``store`` up to the daily run at ``run_at``, rebuilding only touched days.

    A run sees the rows that landed before it.  The instant up to which the logs have been read is stored after
    each call; a day of the range is rebuilt if a row of it landed since.  Runs that were missed are
    caught up in one go: ``refreshed_at`` is the run that would have rebuilt the day last.  A call that stopped
    before storing its instant is simply repeated by the next one.  Returns the stored table.
    """
    table, marks = f"{store}/user_day", f"{store}/runs"
    read_to = sinks.latest_mark(spark, marks)
    run_at = as_datetime(run_at)
    seen = [log.where(F.col("ingested_at") < ntz(run_at)) for log in _logs(spark, data_dir)]
    fresh = [log.where(on_days("time", first_day, last_day)).select("time", "ingested_at") for log in seen]
    if read_to is not None:
        fresh = [log.where(F.col("ingested_at") >= ntz(read_to)) for log in fresh]
    # A row belongs to the first run after it landed, and all rows from before the first day's run to that one.
    clock = f"interval '{run_at:%H:%M:%S}' hour to second"
    run = F.date_trunc("day", F.max("ingested_at") - F.expr(clock)).cast("timestamp_ntz") + F.expr(f"interval 1 day + {clock}")
    first_run = ntz(f"{as_date(first_day)} {run_at:%H:%M:%S}")
    touched = reliable_checkpoint(fresh[0].unionByName(fresh[1]).groupBy(F.to_date("time").alias("event_date"))
                                  .agg(F.greatest(run, first_run).alias("refreshed_at")))
    days = [r[0] for r in touched.select("event_date").collect()]  # one per day of the range at most
    if days:
        feed, messages = (log.where(on_any_day("time", days)) for log in seen)
        rows = activity.user_day(feed, messages, first_day, last_day).join(F.broadcast(touched), "event_date")
        (sinks.rebalance_by(sinks.conform(rows, REFRESHED), "event_date").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(table))
    sinks.store_mark(spark, marks, run_at)
    return sinks.read_day_partitions(spark, table, REFRESHED) if days or read_to else spark.createDataFrame([], REFRESHED)


REFRESHED = T.StructType([*schemas.USER_DAY.fields, T.StructField("refreshed_at", T.TimestampNTZType())])


def user_day_incremental(spark: SparkSession, data_dir: str, first_day=DEFAULT_FIRST_DAY, last_day=DEFAULT_LAST_DAY,
                         last_run=DEFAULT_LAST_REFRESH, store: str | None = None) -> DataFrame:
    """The user-day table as daily runs up to ``last_run`` leave it, late rows included.

    Without a ``store`` of its own it starts from nothing; with one, it goes on from what is stored there.
    """
    root = store or shared_dir(spark, "user_day_incremental", source_tag(data_dir), uuid.uuid4().hex)
    return refresh_user_days(spark, data_dir, root, last_run, first_day, last_day)


def export_slices(long_slices: DataFrame, folder: str) -> None:
    """Write a long slice table as one tab-separated folder per dimension
    (``folder/dimension=gender``, ``=os``, ``=age``), each file with a header row.

    All three folders are replaced every time; a period without rows leaves
    headers only.  The table is read three times, so pass a stored one."""
    for dimension in schemas.ATTRIBUTES:
        rows = long_slices.where(F.col("dimension") == dimension).drop("dimension")
        sinks.write_tsv(rows, f"{folder}/dimension={dimension}")


def user_day_slices(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                    export: str | None = None) -> DataFrame:
    """D's user-day rows summed by gender, by OS and by exact age in one pass;
    each slice is also exported as a tab-separated folder."""
    d = report_day(as_of)
    result = reliable_checkpoint(slices.slices_long(user_day_rows(spark, data_dir, d, d)))
    folder = export or shared_dir(spark, "user_day_slices", source_tag(data_dir), d.isoformat())
    export_slices(result, folder)
    return result


def user_day_range_slices(spark: SparkSession, data_dir: str, first_day=DEFAULT_FIRST_DAY,
                          last_day=DEFAULT_LAST_DAY) -> DataFrame:
    """Gender, OS and age slices of every day of a range."""
    return slices.slices_long(user_day_rows(spark, data_dir, first_day, last_day))


# SQL statements of the same results over the raw tables, for the default parameters.
_D = "2025-03-29"

FEED_PER_USER_SQL = f"""
SELECT user_id, DATE '{_D}' AS event_date, min(gender) AS gender, min(age) AS age, min(os) AS os,
       count(*) FILTER (WHERE action = 'like') AS likes, count(*) FILTER (WHERE action = 'view') AS views
FROM feed_actions WHERE CAST(time AS DATE) = DATE '{_D}' GROUP BY user_id
"""

SENT_PER_USER_SQL = f"""
SELECT user_id, DATE '{_D}' AS event_date, count(*) AS messages_sent, count(DISTINCT receiver_id) AS users_sent,
       min(gender) AS gender, min(age) AS age, min(os) AS os
FROM message_actions WHERE CAST(time AS DATE) = DATE '{_D}' GROUP BY user_id
"""

RECEIVED_PER_USER_SQL = f"""
SELECT receiver_id AS user_id, DATE '{_D}' AS event_date, count(*) AS messages_received,
       count(DISTINCT user_id) AS users_received
FROM message_actions WHERE CAST(time AS DATE) = DATE '{_D}' AND receiver_id IS NOT NULL GROUP BY receiver_id
"""

MESSAGE_USER_DAY_SQL = f"""
WITH s AS ({SENT_PER_USER_SQL}), r AS ({RECEIVED_PER_USER_SQL})
SELECT coalesce(s.user_id, r.user_id) AS user_id, DATE '{_D}' AS event_date,
       coalesce(messages_sent, 0) AS messages_sent, coalesce(users_sent, 0) AS users_sent,
       coalesce(messages_received, 0) AS messages_received, coalesce(users_received, 0) AS users_received,
       gender, age, os
FROM s FULL JOIN r ON s.user_id = r.user_id
"""


def user_day_sql(first_day: str, last_day: str) -> str:
    """The user-day table for a day range, as plain SQL over both logs."""
    return user_day_where_sql(f"CAST(time AS DATE) BETWEEN DATE '{first_day}' AND DATE '{last_day}'")


def user_day_where_sql(where: str) -> str:
    """The user-day table over the log rows meeting ``where``, as plain SQL."""
    return f"""
WITH f AS (SELECT user_id, CAST(time AS DATE) AS event_date, min(gender) AS gender, min(age) AS age, min(os) AS os,
                  count(*) FILTER (WHERE action = 'like') AS likes, count(*) FILTER (WHERE action = 'view') AS views
           FROM feed_actions WHERE {where} GROUP BY 1, 2),
s AS (SELECT user_id, CAST(time AS DATE) AS event_date, count(*) AS messages_sent,
             count(DISTINCT receiver_id) AS users_sent, min(gender) AS gender, min(age) AS age, min(os) AS os
      FROM message_actions WHERE {where} GROUP BY 1, 2),
r AS (SELECT receiver_id AS user_id, CAST(time AS DATE) AS event_date, count(*) AS messages_received,
             count(DISTINCT user_id) AS users_received
      FROM message_actions WHERE ({where}) AND receiver_id IS NOT NULL GROUP BY 1, 2),
u AS (SELECT user_id, event_date FROM f UNION SELECT user_id, event_date FROM s
      UNION SELECT user_id, event_date FROM r)
SELECT u.user_id, u.event_date, coalesce(f.gender, s.gender) AS gender, coalesce(f.age, s.age) AS age,
       coalesce(f.os, s.os) AS os, coalesce(likes, 0) AS likes, coalesce(views, 0) AS views,
       coalesce(messages_sent, 0) AS messages_sent, coalesce(users_sent, 0) AS users_sent,
       coalesce(messages_received, 0) AS messages_received, coalesce(users_received, 0) AS users_received
FROM u LEFT JOIN f USING (user_id, event_date) LEFT JOIN s USING (user_id, event_date)
       LEFT JOIN r USING (user_id, event_date)
"""


def slices_sql(user_day: str) -> str:
    """Long gender / OS / age slices of a user-day table given as SQL."""
    sums = ", ".join(f"sum({m})::BIGINT AS {m}" for m in schemas.MEASURES)
    return f"""
WITH ud AS ({user_day})
SELECT event_date, 'gender' AS dimension, CAST(gender AS VARCHAR) AS value, {sums} FROM ud GROUP BY 1, 2, 3
UNION ALL SELECT event_date, 'os', os, {sums} FROM ud GROUP BY 1, 2, 3
UNION ALL SELECT event_date, 'age', CAST(age AS VARCHAR), {sums} FROM ud GROUP BY 1, 2, 3
"""


USER_DAY_DAILY_LOAD_SQL = user_day_sql(_D, _D)
USER_DAY_BACKFILL_SQL = user_day_sql("2025-03-01", "2025-03-30")
USER_DAY_SLICES_SQL = slices_sql(USER_DAY_DAILY_LOAD_SQL)
USER_DAY_RANGE_SLICES_SQL = slices_sql(USER_DAY_BACKFILL_SQL)

# Rows a stream counts: landed no earlier than their own time and before the
# midnight after their day plus two hours of lateness.
_STREAM_COUNTED = ("time <= ingested_at AND ingested_at < CAST(CAST(time AS DATE) AS TIMESTAMP)"
                   " + INTERVAL 1 DAY + INTERVAL 2 HOUR")
STREAM_USER_DAY_SQL = user_day_where_sql(_STREAM_COUNTED)
STREAM_DAU_SQL = f"""
SELECT 'feed' AS service, CAST(time AS DATE) AS date, count(DISTINCT user_id) AS users
FROM feed_actions WHERE {_STREAM_COUNTED} GROUP BY 2
UNION ALL
SELECT 'messenger', CAST(time AS DATE), count(DISTINCT user_id) FROM message_actions WHERE {_STREAM_COUNTED} GROUP BY 2
"""

_SEEN = "ingested_at < TIMESTAMP '2025-04-05 19:00:00' AND CAST(time AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-03-30'"
USER_DAY_INCREMENTAL_SQL = f"""
WITH r AS (SELECT CAST(time AS DATE) AS event_date, ingested_at FROM feed_actions WHERE {_SEEN}
           UNION ALL SELECT CAST(time AS DATE), ingested_at FROM message_actions WHERE {_SEEN}),
t AS (SELECT event_date, min(run) AS refreshed_at
      FROM (SELECT event_date, max(ingested_at) AS last_landed FROM r GROUP BY 1)
      JOIN (SELECT unnest(generate_series(TIMESTAMP '2025-03-01 19:00:00', TIMESTAMP '2025-04-05 19:00:00', INTERVAL 1 DAY)) AS run)
        ON run > last_landed GROUP BY 1)
SELECT u.*, refreshed_at FROM ({user_day_where_sql(_SEEN)}) u JOIN t USING (event_date)
"""
