"""Loading jobs: raw logs into clean tables plus quarantine, archived extract
bodies into typed rows, and report SQL text run against the logs.

The batch log load treats its input as the whole log: it rewrites every day
partition the input touches (dynamic partition overwrite), so rerunning it on
the same input changes nothing.  Incremental loading of new files is the job
of :mod:`feedpulse.streaming.ingest`, which applies the same row rules.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from feedpulse import schemas
from feedpulse.functions.timeframes import report_day
from feedpulse.operators import extracts, quality
from feedpulse.plans.defaults import DEFAULT_AS_OF
from feedpulse.session import shared_dir, source_tag
from feedpulse.sources import exports, sinks, sql_text, tables

FEED_COLUMNS = [f.name for f in schemas.FEED_ACTIONS.fields]
MESSAGE_COLUMNS = [f.name for f in schemas.MESSAGE_ACTIONS.fields]


def write_routed(routed: DataFrame, root: str) -> None:
    """Write routed rows in one pass: ``root/table=clean`` and
    ``root/table=quarantine``, each partitioned by event date.  The whole
    earlier load is replaced, so days that have left the input go as well."""
    (sinks.rebalance_by(routed, "table", "event_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("table", "event_date").parquet(root))


def read_clean(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """The clean table of a load root."""
    return tables.routed_table(spark, root, quality.CLEAN, columns)


def read_quarantine(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """The quarantine of a load root: refused rows with their reason."""
    return tables.routed_table(spark, root, quality.QUARANTINE, [*columns, "reason"])


def _root(spark: SparkSession, data_dir: str, name: str, store: str | None) -> str:
    return store or shared_dir(spark, "ingest", source_tag(data_dir), name)


def load_feed_log(spark: SparkSession, data_dir: str, store: str | None = None) -> str:
    """Load the feed log into the clean feed table and its quarantine in one
    scan; returns the load root."""
    root = _root(spark, data_dir, "feed_actions", store)
    classified = quality.classify_feed(tables.feed_actions(spark, data_dir))
    write_routed(quality.routed(classified, normalize_action=True), root)
    return root


def load_message_log(spark: SparkSession, data_dir: str, store: str | None = None) -> str:
    """Load the message log into the clean message table and its quarantine
    in one scan; returns the load root."""
    root = _root(spark, data_dir, "message_actions", store)
    classified = quality.classify_messages(tables.message_actions(spark, data_dir))
    write_routed(quality.routed(classified, normalize_action=False), root)
    return root


def feed_log_ingest(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Run the feed log load and return the clean feed table."""
    return read_clean(spark, load_feed_log(spark, data_dir, store), FEED_COLUMNS)


def feed_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed rows the load refuses, as stored, with their reason."""
    return quality.rejects(quality.classify_feed(tables.feed_actions(spark, data_dir)))


def message_log_ingest(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Run the message log load and return the clean message table."""
    return read_clean(spark, load_message_log(spark, data_dir, store), MESSAGE_COLUMNS)


def message_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message rows the load refuses, as stored, with their reason."""
    return quality.rejects(quality.classify_messages(tables.message_actions(spark, data_dir)))


def export_response_parse(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Parse archived extract bodies into typed rows; bad lines are written to
    a quarantine folder with their reason."""
    classified = exports.classify_lines(tables.export_lines(spark, data_dir))
    root = store or shared_dir(spark, "exports", source_tag(data_dir))
    exports.rejected_lines(classified).write.mode("overwrite").parquet(f"{root}/rejects")
    return exports.parsed_rows(classified).drop("fetched_at")


def export_response_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of extract bodies that yield no row, with the reason."""
    return exports.rejected_lines(exports.classify_lines(tables.export_lines(spark, data_dir)))


def extract_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user daily rows rebuilt from the latest fetch of each extract kind."""
    classified = exports.classify_lines(tables.export_lines(spark, data_dir))
    return extracts.merge(exports.parsed_rows(classified))


# The report's seven-day activity query, written with a {db} placeholder for
# the schema that holds the logs and named parameters for the days.
WEEKLY_ACTIVITY_TEMPLATE = """
SELECT CAST(time AS DATE) AS date, 'feed' AS service, COUNT(DISTINCT user_id) AS users, COUNT(user_id) AS events
FROM {db}.feed_actions
WHERE time >= CAST(:first_day AS TIMESTAMP_NTZ) AND time < CAST(:after_last_day AS TIMESTAMP_NTZ)
GROUP BY CAST(time AS DATE)
UNION ALL
SELECT CAST(time AS DATE) AS date, 'messenger' AS service, COUNT(DISTINCT user_id) AS users, COUNT(user_id) AS events
FROM {db}.message_actions
WHERE time >= CAST(:first_day AS TIMESTAMP_NTZ) AND time < CAST(:after_last_day AS TIMESTAMP_NTZ)
GROUP BY CAST(time AS DATE)
"""


def sql_template_source(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                        template: str = WEEKLY_ACTIVITY_TEMPLATE) -> DataFrame:
    """Run report SQL text with a {db} placeholder against the event tables:
    by default the daily users and events of both services for D - 6 to D."""
    d = report_day(as_of)
    logs = {"feed_actions": tables.feed_actions(spark, data_dir),
            "message_actions": tables.message_actions(spark, data_dir)}
    args = {"first_day": (d - dt.timedelta(days=6)).isoformat(),
            "after_last_day": (d + dt.timedelta(days=1)).isoformat()}
    return sql_text.run_template(spark, template, logs, args)


# SQL statements of the same results over the raw tables, for the default parameters.

_TIME_OK = """coalesce(time >= ingested_at - INTERVAL 14 DAY AND time <= ingested_at + INTERVAL 1 HOUR, false)"""
_ACTION = "lower(trim(action, ' '))"

FEED_LOG_INGEST_SQL = f"""
SELECT user_id, {_ACTION} AS action, time, gender, age, os, ingested_at FROM feed_actions
WHERE coalesce({_ACTION} IN ('view', 'like'), false) AND {_TIME_OK}
"""
FEED_LOG_REJECTS_SQL = f"""
SELECT *, CASE WHEN NOT coalesce({_ACTION} IN ('view', 'like'), false) THEN 'bad_action' ELSE 'bad_time' END AS reason
FROM feed_actions WHERE NOT (coalesce({_ACTION} IN ('view', 'like'), false) AND {_TIME_OK})
"""
MESSAGE_LOG_INGEST_SQL = f"SELECT * FROM message_actions WHERE receiver_id IS NOT NULL AND {_TIME_OK}"
MESSAGE_LOG_REJECTS_SQL = f"""
SELECT *, CASE WHEN receiver_id IS NULL THEN 'no_receiver' ELSE 'bad_time' END AS reason
FROM message_actions WHERE NOT (receiver_id IS NOT NULL AND {_TIME_OK})
"""

_EXPORT_CLASSIFY_SQL = r"""
WITH l AS (SELECT *, regexp_replace(line, '\r$', '') AS text FROM export_lines),
h AS (SELECT response_id, CASE text
        WHEN 'user_id' || chr(9) || 'event_date' || chr(9) || 'gender' || chr(9) || 'age' || chr(9) || 'os'
             || chr(9) || 'likes' || chr(9) || 'views' THEN 'feed'
        WHEN 'user_id' || chr(9) || 'messages_sent' || chr(9) || 'users_sent' || chr(9) || 'messages_received'
             || chr(9) || 'users_received' || chr(9) || 'gender' || chr(9) || 'os' || chr(9) || 'age'
             || chr(9) || 'event_date' THEN 'message' END AS kind
      FROM l WHERE line_no = 1),
k AS (SELECT l.*, h.kind, string_split(l.text, chr(9)) AS f FROM l LEFT JOIN h USING (response_id)),
v AS (SELECT *,
        CASE kind WHEN 'feed' THEN f[1] ELSE f[1] END AS user_raw,
        CASE kind WHEN 'feed' THEN f[2] ELSE f[9] END AS date_raw,
        CASE kind WHEN 'feed' THEN f[3] ELSE f[6] END AS gender_raw,
        CASE kind WHEN 'feed' THEN f[4] ELSE f[8] END AS age_raw,
        CASE kind WHEN 'feed' THEN f[5] ELSE f[7] END AS os_raw,
        CASE kind WHEN 'feed' THEN f[6] END AS likes_raw,
        CASE kind WHEN 'feed' THEN f[7] END AS views_raw,
        CASE kind WHEN 'message' THEN f[2] END AS ms_raw,
        CASE kind WHEN 'message' THEN f[3] END AS us_raw,
        CASE kind WHEN 'message' THEN f[4] END AS mr_raw,
        CASE kind WHEN 'message' THEN f[5] END AS ur_raw
      FROM k),
t AS (SELECT *,
        CASE WHEN regexp_full_match(user_raw, '[0-9]+') THEN try_cast(user_raw AS BIGINT) END AS user_id,
        CASE WHEN regexp_full_match(date_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date_raw AS DATE) END
          AS event_date,
        CASE WHEN regexp_full_match(gender_raw, '[0-9]+') THEN try_cast(gender_raw AS INT) END AS gender,
        CASE WHEN regexp_full_match(age_raw, '[0-9]+') THEN try_cast(age_raw AS INT) END AS age,
        CASE WHEN os_raw = '\N' THEN NULL ELSE array_to_string(list_transform(string_split(os_raw, '\\'),
             lambda x: replace(replace(x, '\t', chr(9)), '\n', chr(10))), '\') END AS os,
        CASE WHEN regexp_full_match(likes_raw, '[0-9]+') THEN try_cast(likes_raw AS BIGINT) END AS likes,
        CASE WHEN regexp_full_match(views_raw, '[0-9]+') THEN try_cast(views_raw AS BIGINT) END AS views,
        CASE WHEN regexp_full_match(ms_raw, '[0-9]+') THEN try_cast(ms_raw AS BIGINT) END AS messages_sent,
        CASE WHEN regexp_full_match(us_raw, '[0-9]+') THEN try_cast(us_raw AS BIGINT) END AS users_sent,
        CASE WHEN regexp_full_match(mr_raw, '[0-9]+') THEN try_cast(mr_raw AS BIGINT) END AS messages_received,
        CASE WHEN regexp_full_match(ur_raw, '[0-9]+') THEN try_cast(ur_raw AS BIGINT) END AS users_received
      FROM v),
c AS (SELECT *,
        CASE WHEN text = '' THEN 'empty'
             WHEN kind IS NULL THEN 'not_data'
             WHEN line_no = 1 THEN 'header'
             WHEN len(f) <> (CASE kind WHEN 'feed' THEN 7 ELSE 9 END) THEN 'field_count'
             WHEN user_id IS NOT NULL AND event_date IS NOT NULL
                  AND (gender_raw = '\N' OR gender IS NOT NULL) AND (age_raw = '\N' OR age IS NOT NULL)
                  AND (likes_raw IS NULL OR likes IS NOT NULL) AND (views_raw IS NULL OR views IS NOT NULL)
                  AND (ms_raw IS NULL OR messages_sent IS NOT NULL) AND (us_raw IS NULL OR users_sent IS NOT NULL)
                  AND (mr_raw IS NULL OR messages_received IS NOT NULL)
                  AND (ur_raw IS NULL OR users_received IS NOT NULL) THEN 'row'
             ELSE 'bad_value' END AS status
      FROM t)
"""

EXPORT_RESPONSE_PARSE_SQL = _EXPORT_CLASSIFY_SQL + """
SELECT response_id, line_no, kind, user_id, event_date, gender, age, os, likes, views,
       messages_sent, users_sent, messages_received, users_received
FROM c WHERE status = 'row'
"""
EXPORT_RESPONSE_REJECTS_SQL = _EXPORT_CLASSIFY_SQL + """
SELECT response_id, line_no, line, status AS reason FROM c WHERE status NOT IN ('row', 'header', 'empty')
"""
EXTRACT_MERGE_SQL = _EXPORT_CLASSIFY_SQL + """,
p AS (SELECT * FROM c WHERE status = 'row'
      QUALIFY row_number() OVER (PARTITION BY kind, event_date, user_id
                                 ORDER BY fetched_at DESC, response_id DESC, line_no) = 1),
fd AS (SELECT * FROM p WHERE kind = 'feed'), ms AS (SELECT * FROM p WHERE kind = 'message')
SELECT coalesce(fd.user_id, ms.user_id) AS user_id, coalesce(fd.event_date, ms.event_date) AS event_date,
       coalesce(fd.gender, ms.gender) AS gender, coalesce(fd.age, ms.age) AS age, coalesce(fd.os, ms.os) AS os,
       coalesce(fd.likes, 0) AS likes, coalesce(fd.views, 0) AS views,
       coalesce(ms.messages_sent, 0) AS messages_sent, coalesce(ms.users_sent, 0) AS users_sent,
       coalesce(ms.messages_received, 0) AS messages_received, coalesce(ms.users_received, 0) AS users_received
FROM fd FULL JOIN ms ON fd.user_id = ms.user_id AND fd.event_date = ms.event_date
"""

SQL_TEMPLATE_SOURCE_SQL = """
SELECT CAST(time AS DATE) AS date, 'feed' AS service, COUNT(DISTINCT user_id) AS users, COUNT(user_id) AS events
FROM feed_actions WHERE time >= TIMESTAMP '2025-03-23' AND time < TIMESTAMP '2025-03-30' GROUP BY 1
UNION ALL
SELECT CAST(time AS DATE), 'messenger', COUNT(DISTINCT user_id), COUNT(user_id)
FROM message_actions WHERE time >= TIMESTAMP '2025-03-23' AND time < TIMESTAMP '2025-03-30' GROUP BY 1
"""
