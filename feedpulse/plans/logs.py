"""Typed views of the raw logs: the whole log, one day, a week, the live
alert period and one action.  These are the scans every other job starts
from; exposing them lets analysts query exactly the rows a job counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.timeframes import on_days, report_day, time_between
from feedpulse.operators import intraday
from feedpulse.plans.defaults import DEFAULT_AS_OF
from feedpulse.session import shared_dir, source_tag
from feedpulse.sources import sinks, tables


def scan_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole feed log with its declared schema."""
    return tables.feed_actions(spark, data_dir)


def scan_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole message log with its declared schema."""
    return tables.message_actions(spark, data_dir)


def feed_of_day(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Feed rows whose time falls on D."""
    d = report_day(as_of)
    return tables.feed_actions(spark, data_dir).where(on_days("time", d, d))


def feed_of_week(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Feed rows whose time falls on D - 6 to D."""
    d = report_day(as_of)
    return tables.feed_actions(spark, data_dir).where(on_days("time", d - dt.timedelta(days=6), d))


def feed_of_alert_period(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Feed rows from D 00:00 up to the start of the bucket holding as_of."""
    start, end = intraday.alert_period(as_of)
    return tables.feed_actions(spark, data_dir).where(time_between("time", start, end))


def likes_of_day(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Feed rows of D whose action is exactly 'like'."""
    return feed_of_day(spark, data_dir, as_of).where(F.col("action") == "like")


def log_day_store(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Store both logs unchanged, each partitioned by the date of ``time``, and return the stored rows.

    Device clocks may be far off, so min/max statistics of the raw files skip little; a
    job that filters on ``date`` here reads only its days.  A rerun replaces the store.
    """
    root = store or shared_dir(spark, "log_days", source_tag(data_dir))
    parts = []
    for log, rows in (("feed", tables.feed_actions(spark, data_dir)), ("messenger", tables.message_actions(spark, data_dir))):
        dated = rows.withColumn("date", F.to_date("time"))
        sinks.replace_table(dated, f"{root}/{log}", "date")
        parts.append(spark.read.schema(dated.schema).parquet(f"{root}/{log}").withColumn("log", F.lit(log)))
    return parts[0].unionByName(parts[1], allowMissingColumns=True).select(
        "log", "date", "user_id", "action", "receiver_id", "time", "gender", "age", "os", "ingested_at")


LOG_DAY_STORE_SQL = """
SELECT 'feed' AS log, CAST(time AS DATE) AS date, user_id, action, CAST(NULL AS BIGINT) AS receiver_id, time, gender, age,
       os, ingested_at FROM feed_actions
UNION ALL SELECT 'messenger', CAST(time AS DATE), user_id, NULL, receiver_id, time, gender, age, os, ingested_at
FROM message_actions
"""
SCAN_FEED_SQL = "SELECT * FROM feed_actions"
SCAN_MESSAGES_SQL = "SELECT * FROM message_actions"
FEED_OF_DAY_SQL = "SELECT * FROM feed_actions WHERE CAST(time AS DATE) = DATE '2025-03-29'"
FEED_OF_WEEK_SQL = ("SELECT * FROM feed_actions WHERE CAST(time AS DATE) BETWEEN DATE '2025-03-23'"
                    " AND DATE '2025-03-29'")
FEED_OF_ALERT_PERIOD_SQL = ("SELECT * FROM feed_actions WHERE time >= TIMESTAMP '2025-03-29 00:00:00'"
                            " AND time < TIMESTAMP '2025-03-30 14:45:00'")
LIKES_OF_DAY_SQL = FEED_OF_DAY_SQL + " AND action = 'like'"
