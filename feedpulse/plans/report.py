"""Daily KPI report jobs: DAU, totals, the six-KPI report, its digest text and
the seven-day trends, plus the KPI history for dashboards.

Each function takes a session and a data folder holding the app's tables and
returns a DataFrame; parameters default to :mod:`feedpulse.plans.defaults`.
The ``*_SQL`` constants state the same results in plain SQL over the raw
tables for the default parameters; the test suite checks the jobs against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse import schemas
from feedpulse.functions.timeframes import as_datetime
from feedpulse.operators import approx, kpis
from feedpulse.plans.defaults import DEFAULT_AS_OF, DEFAULT_FIRST_DAY, DEFAULT_LAST_DAY
from feedpulse.session import reliable_checkpoint, shared_dir, source_tag
from feedpulse.sources import sinks, tables


def _logs(spark: SparkSession, data_dir: str):
    return tables.feed_actions(spark, data_dir), tables.message_actions(spark, data_dir)


def dau(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily active users of feed and messenger (senders only) on D and D - 7."""
    return kpis.dau(spark, *_logs(spark, data_dir), as_of)


def daily_totals(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Likes, views and messages on D and D - 7."""
    return kpis.daily_totals(spark, *_logs(spark, data_dir), as_of)


def daily_report_rows(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The six KPIs of D beside their week-earlier values."""
    return kpis.daily_report(spark, *_logs(spark, data_dir), as_of)


def daily_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, store: str | None = None,
                 outbox: str | None = None) -> DataFrame:
    """The six KPIs of D beside their week-earlier values.

    Also stores the run's digest text in the outbox (once per as_of) and the
    seven rows of weekly_trends for the report's charts (replaced on rerun).
    One scan per log computes the daily stats of D - 7 to D (eight rows,
    checkpointed); the report, digest and trends all derive from them.
    """
    root = store or shared_dir(spark, "report", source_tag(data_dir))
    stamp = as_datetime(as_of).strftime("%Y%m%dT%H%M%S")
    stats = reliable_checkpoint(kpis.report_week_stats(spark, *_logs(spark, data_dir), as_of))
    rows = sinks.store_result(kpis.report_from_stats(stats, as_of), f"{root}/kpis/as_of={stamp}", REPORT_SCHEMA)
    sinks.append_outbox(kpis.digest_text(rows, as_of), outbox or shared_dir(spark, "outbox", source_tag(data_dir)),
                        schemas.OUTBOX)
    kpis.trends_from_stats(stats, as_of).write.mode("overwrite").parquet(f"{root}/trends/as_of={stamp}")
    return rows


REPORT_SCHEMA = T.StructType([
    T.StructField("report_date", T.DateType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("metric", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("week_ago", T.DoubleType()),
])


def daily_digest(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The digest text of the daily report, as one outbox row."""
    return kpis.digest_text(daily_report_rows(spark, data_dir, as_of), as_of)


def weekly_trends(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per day from D - 6 to D with DAUs, events and cr."""
    return kpis.weekly_trends(spark, *_logs(spark, data_dir), as_of)


def trend_dau(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Feed and messenger DAU for each of the last seven days."""
    return weekly_trends(spark, data_dir, as_of).select("date", "dau_feed", "dau_messenger")


def trend_events(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Views, likes and messages for each of the last seven days."""
    return weekly_trends(spark, data_dir, as_of).select("date", "views", "likes", "messages")


def trend_cr(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily likes-over-views ratio (3 decimals) for each of the last seven days."""
    return weekly_trends(spark, data_dir, as_of).select("date", "cr")


def dau_approx(spark: SparkSession, data_dir: str, first_day=DEFAULT_FIRST_DAY,
               last_day=DEFAULT_LAST_DAY) -> DataFrame:
    """Approximate daily active users of both services for every day of a range."""
    return approx.daily_users(spark, *_logs(spark, data_dir), first_day, last_day)


def kpi_daily_history(spark: SparkSession, data_dir: str, first_day=DEFAULT_FIRST_DAY,
                      last_day=DEFAULT_LAST_DAY) -> DataFrame:
    """The six KPIs with week-earlier values for every day of a range."""
    return kpis.kpi_history(spark, *_logs(spark, data_dir), first_day, last_day)


def digest_history_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every posted digest compared, KPI by KPI, with the report recomputed over today's logs.

    A KPI's entry is what follows its label on the first line that begins with it.  The
    recomputed values come from one history of the days the posted digests span.
    """
    posted = (tables.sent_messages(spark, data_dir).where(F.col("kind") == "digest")
              .select("message_id", "as_of", F.date_sub(F.to_date("as_of"), 1).alias("report_date"), "text"))
    first, last = posted.agg(F.min("report_date"), F.max("report_date")).first()
    if first is None:
        first, last = DEFAULT_FIRST_DAY, DEFAULT_FIRST_DAY
    history = kpis.kpi_history(spark, *_logs(spark, data_dir), first, last).select(
        "report_date", "metric", F.concat(kpis.report_label(), F.lit(": ")).alias("label"),
        kpis.report_entry().alias("recomputed"))
    lines = F.filter(F.split("text", "\n", -1), lambda line: line.startswith(F.col("label")))
    entry = F.get(F.transform(lines, lambda line: F.substr(line, F.length("label") + 1)), F.lit(0))
    return (posted.join(history, "report_date").withColumn("posted", entry)
            .select("message_id", "as_of", "report_date", "metric", "posted", "recomputed",
                    F.coalesce(F.col("posted") == F.col("recomputed"), F.lit(False)).alias("matches")))


# Shared SQL prelude: per-day aggregates of both logs over a calendar.
_DAILY_SQL = """
WITH cal AS (SELECT CAST(d AS DATE) AS date FROM generate_series(DATE '{first}', DATE '{last}', INTERVAL 1 DAY) t(d)),
f AS (SELECT CAST(time AS DATE) AS date, count(DISTINCT user_id) AS dau_feed,
             count(*) FILTER (WHERE action = 'view') AS views,
             count(*) FILTER (WHERE action = 'like') AS likes
      FROM feed_actions WHERE time >= TIMESTAMP '{first} 00:00:00' AND time < TIMESTAMP '{last}' + INTERVAL 1 DAY
      GROUP BY 1),
m AS (SELECT CAST(time AS DATE) AS date, count(DISTINCT user_id) AS dau_messenger, count(*) AS messages
      FROM message_actions WHERE time >= TIMESTAMP '{first} 00:00:00' AND time < TIMESTAMP '{last}' + INTERVAL 1 DAY
      GROUP BY 1),
s AS (SELECT cal.date, coalesce(dau_feed, 0)::BIGINT AS dau_feed, coalesce(dau_messenger, 0)::BIGINT AS dau_messenger,
             coalesce(views, 0)::BIGINT AS views, coalesce(likes, 0)::BIGINT AS likes,
             coalesce(messages, 0)::BIGINT AS messages
      FROM cal LEFT JOIN f USING (date) LEFT JOIN m USING (date))
"""

DAU_SQL = _DAILY_SQL.format(first="2025-03-22", last="2025-03-29") + """
SELECT service, date, users FROM (
  SELECT 'feed' AS service, date, dau_feed AS users FROM s
  UNION ALL SELECT 'messenger', date, dau_messenger FROM s)
WHERE date IN (DATE '2025-03-29', DATE '2025-03-22')
"""

DAILY_TOTALS_SQL = _DAILY_SQL.format(first="2025-03-22", last="2025-03-29") + """
SELECT date, likes, views, messages FROM s WHERE date IN (DATE '2025-03-29', DATE '2025-03-22')
"""

_KPI_LONG_SQL = """,
k AS (SELECT date, 'dau_messenger' AS metric, 1 AS position, dau_messenger::DOUBLE AS value FROM s
      UNION ALL SELECT date, 'dau_feed', 2, dau_feed::DOUBLE FROM s
      UNION ALL SELECT date, 'likes', 3, likes::DOUBLE FROM s
      UNION ALL SELECT date, 'views', 4, views::DOUBLE FROM s
      UNION ALL SELECT date, 'cr', 5, round_even(likes / nullif(views, 0) * 100, 0) / 100 FROM s
      UNION ALL SELECT date, 'messages', 6, messages::DOUBLE FROM s)
"""

DAILY_REPORT_SQL = _DAILY_SQL.format(first="2025-03-22", last="2025-03-29") + _KPI_LONG_SQL + """
SELECT DATE '2025-03-29' AS report_date, c.position::INT AS position, c.metric, c.value, p.value AS week_ago
FROM k c JOIN k p ON p.metric = c.metric AND p.date = DATE '2025-03-22'
WHERE c.date = DATE '2025-03-29'
"""

KPI_DAILY_HISTORY_SQL = _DAILY_SQL.format(first="2025-02-22", last="2025-03-30") + _KPI_LONG_SQL + """
SELECT c.date AS report_date, c.position::INT AS position, c.metric, c.value, p.value AS week_ago
FROM k c LEFT JOIN k p ON p.metric = c.metric AND p.date = c.date - INTERVAL 7 DAY
WHERE c.date >= DATE '2025-03-01'
"""

WEEKLY_TRENDS_SQL = _DAILY_SQL.format(first="2025-03-23", last="2025-03-29") + """
SELECT date, dau_feed, dau_messenger, views, likes, messages,
       round_even(likes / nullif(views, 0) * 1000, 0) / 1000 AS cr
FROM s
"""

TREND_DAU_SQL = _DAILY_SQL.format(first="2025-03-23", last="2025-03-29") + "SELECT date, dau_feed, dau_messenger FROM s"
TREND_EVENTS_SQL = _DAILY_SQL.format(first="2025-03-23", last="2025-03-29") + "SELECT date, views, likes, messages FROM s"
TREND_CR_SQL = _DAILY_SQL.format(first="2025-03-23", last="2025-03-29") + \
    "SELECT date, round_even(likes / nullif(views, 0) * 1000, 0) / 1000 AS cr FROM s"

_SHOW_SQL = """CASE WHEN metric = 'cr' THEN coalesce(CASE WHEN regexp_replace(printf('%.2f', {v}), '0+$', '') LIKE '%.'
     THEN regexp_replace(printf('%.2f', {v}), '0+$', '') || '0' ELSE regexp_replace(printf('%.2f', {v}), '0+$', '') END, 'n/a')
     ELSE coalesce(CAST(CAST({v} AS BIGINT) AS VARCHAR), 'n/a') END"""

def _digests_sql(reports: str, as_of: str) -> str:
    """The digest of each report date as an outbox row."""
    return f"""
WITH r AS ({reports})
SELECT 'kpi-daily' AS channel, 'digest' AS kind, {as_of} AS as_of, NULL::VARCHAR AS metric,
  'Report for ' || report_date || ':' || chr(10) || 'Week-earlier values in brackets.' || chr(10) || chr(10) ||
  string_agg(CASE metric WHEN 'dau_messenger' THEN 'Messenger DAU' WHEN 'dau_feed' THEN 'Feed DAU'
                         WHEN 'likes' THEN 'Likes' WHEN 'views' THEN 'Views' WHEN 'cr' THEN 'CR'
                         ELSE 'Messages' END
             || ': ' || {_SHOW_SQL.format(v="value")} || ' (' || {_SHOW_SQL.format(v="week_ago")} || ')' || chr(10),
             '' ORDER BY position) AS text
FROM r GROUP BY report_date
"""


DAILY_DIGEST_SQL = _digests_sql(DAILY_REPORT_SQL, "TIMESTAMP '2025-03-30 14:50:00'")
# One digest a day at 19:00, from 2025-03-01 to 2025-03-31.
DIGESTS_SQL = _digests_sql(_DAILY_SQL.format(first="2025-02-21", last="2025-03-30") + _KPI_LONG_SQL + """
SELECT c.date AS report_date, c.position, c.metric, c.value, p.value AS week_ago
FROM k c JOIN k p ON p.metric = c.metric AND p.date = c.date - 7
""", "report_date + INTERVAL 43 HOUR")

DIGEST_HISTORY_CHECK_SQL = _DAILY_SQL.format(first="2025-02-01", last="2025-04-30") + _KPI_LONG_SQL + f""",
h AS (SELECT c.date AS report_date, c.metric, c.value, p.value AS week_ago,
             CASE c.metric WHEN 'dau_messenger' THEN 'Messenger DAU: ' WHEN 'dau_feed' THEN 'Feed DAU: '
                           WHEN 'likes' THEN 'Likes: ' WHEN 'views' THEN 'Views: ' WHEN 'cr' THEN 'CR: '
                           ELSE 'Messages: ' END AS label
      FROM k c JOIN k p ON p.metric = c.metric AND p.date = c.date - 7),
e AS (SELECT message_id, as_of, report_date, h.metric,
             substr(list_filter(string_split(text, chr(10)), lambda x: starts_with(x, label))[1], length(label) + 1) AS posted,
             {_SHOW_SQL.format(v="value")} || ' (' || {_SHOW_SQL.format(v="week_ago")} || ')' AS recomputed
      FROM (SELECT message_id, as_of, text FROM sent_messages WHERE kind = 'digest') s
      JOIN h ON h.report_date = CAST(as_of AS DATE) - 1)
SELECT *, coalesce(posted = recomputed, false) AS matches FROM e
"""

DAU_APPROX_EXACT_SQL = _DAILY_SQL.format(first="2025-03-01", last="2025-03-30") + """
SELECT 'feed' AS service, date, dau_feed::DOUBLE AS users_estimate FROM s
UNION ALL SELECT 'messenger', date, dau_messenger::DOUBLE FROM s
"""
