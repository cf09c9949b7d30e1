"""Jobs over the stored string-typed user-day table: audit, typed read,
de-duplication, slices as stored, the append-only load and the day upsert.

The stored table is read from ``user_day_loaded`` in the data folder.  Jobs
that change it never write in place: de-duplication commits a whole new snapshot
(see :func:`feedpulse.sources.sinks.commit_snapshot`) under ``store``, the upsert one that
replaces single days (see :mod:`feedpulse.sources.day_snapshots`).  Every run starts from the table as it is now, never from an
earlier run's snapshot.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse import schemas
from feedpulse.functions.timeframes import date_range, report_day
from feedpulse.operators import activity, slices, stored
from feedpulse.plans.defaults import DEFAULT_AS_OF, DEFAULT_FIRST_DAY, DEFAULT_SNAPSHOT_RANGES, DEFAULT_UPSERT_LAST_DAY
from feedpulse.plans.user_day import export_slices, user_day_rows, user_day_sql
from feedpulse.session import reliable_checkpoint, shared_dir, source_tag
from feedpulse.sources import sinks, tables
from feedpulse.sources.day_snapshots import DaySnapshots


def user_day_loaded_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored day: rows, distinct rows, users, split users, '.0' ids."""
    return stored.audit(tables.user_day_loaded(spark, data_dir))


def user_day_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table read into the typed user-day schema, row for row."""
    return stored.typed(tables.user_day_loaded(spark, data_dir))


def user_day_dedupe(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Rewrite the stored table without exact repeated rows, as a new snapshot."""
    root = store or shared_dir(spark, "user_day_dedupe", source_tag(data_dir))
    result = stored.dedupe(tables.user_day_loaded(spark, data_dir))
    return sinks.commit_snapshot(result, root, schemas.USER_DAY_STORED)


def slice_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures summed by stored (event_date, gender)."""
    return slices.slice_by(tables.user_day_loaded(spark, data_dir), "gender")


def slice_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures summed by stored (event_date, os)."""
    return slices.slice_by(tables.user_day_loaded(spark, data_dir), "os")


def slice_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures summed by stored (event_date, age)."""
    return slices.slice_by(tables.user_day_loaded(spark, data_dir), "age")


def loaded_slices_all(spark: SparkSession, data_dir: str, export: str | None = None) -> DataFrame:
    """All three slices of the stored table in one pass; each dimension is also
    written as a tab-separated folder with a header row."""
    result = reliable_checkpoint(slices.slices_long(tables.user_day_loaded(spark, data_dir)))
    export_slices(result, export or shared_dir(spark, "loaded_slices", source_tag(data_dir)))
    return result


def stored_table_tsv_round_trip(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Export the stored table as tab-separated text with a header row and
    read it back with the declared schema; the result equals the table."""
    target = folder or shared_dir(spark, "tsv", source_tag(data_dir), "user_day_loaded")
    sinks.write_tsv(tables.user_day_loaded(spark, data_dir), target)
    return sinks.read_tsv(spark, target, schemas.USER_DAY_STORED)


def append_day(spark: SparkSession, feed: DataFrame, messages: DataFrame, target: str,
               as_of=DEFAULT_AS_OF) -> DataFrame:
    """The original daily load: append D's user-day rows, in the stored types,
    to the table at ``target`` (created with its declared types if absent).

    Append only: rows already stored are never touched, so running it twice
    stores the day twice.  Returns the whole table after the load.
    """
    d = report_day(as_of)
    rows = stored.to_stored(activity.user_day(feed, messages, d, d))
    return sinks.append_rows(rows, target, schemas.USER_DAY_STORED)


def user_day_upsert(spark: SparkSession, data_dir: str, first_day=DEFAULT_FIRST_DAY,
                    last_day=DEFAULT_UPSERT_LAST_DAY, store: str | None = None) -> DataFrame:
    """Replace the stored rows of every day in the range by freshly computed
    ones, keep all other rows exactly, and commit the result as one new
    snapshot; a failed run leaves the current snapshot as it was.

    Only the replaced days are written; the snapshot refers to the stored table for all others.
    """
    root = store or shared_dir(spark, "user_day_upsert", "days", source_tag(data_dir))
    table = DaySnapshots(spark, root, schemas.USER_DAY_STORED)
    start = table.refer_to(tables.table_path(data_dir, "user_day_loaded"))
    fresh = stored.to_stored(user_day_rows(spark, data_dir, first_day, last_day))
    return table.read(table.replace(fresh, [d.isoformat() for d in date_range(first_day, last_day)], start))


def user_day_snapshots(spark: SparkSession, data_dir: str, ranges=DEFAULT_SNAPSHOT_RANGES,
                       store: str | None = None) -> DataFrame:
    """Publish one change of the stored table after another, and show each snapshot's days.

    Snapshot 0 is the stored table, copied day by day; each range of days then gives a snapshot with those days
    computed afresh.  ``changed`` says whether a day's rows differ from the snapshot before, in any column or
    number.  Days are summed once, however many snapshots share them.
    """
    root = store or shared_dir(spark, "user_day_snapshots", source_tag(data_dir), uuid.uuid4().hex)
    table = DaySnapshots(spark, root, schemas.USER_DAY_STORED)
    table.replace(tables.user_day_loaded(spark, data_dir))
    for first_day, last_day in ranges:
        fresh = stored.to_stored(user_day_rows(spark, data_dir, first_day, last_day))
        table.replace(fresh, [d.isoformat() for d in date_range(first_day, last_day)])
    sums = table.stored_days().groupBy("folder", "event_date").agg(
        F.count("*").alias("rows"), *[F.sum(m).alias(m) for m in schemas.MEASURES])
    return table.history().join(sums, "folder").select("snapshot", "event_date", "rows", *schemas.MEASURES, "changed")


def user_day_migrate(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Move the stored table to the typed one: one clean row per user and day.

    Writes ``user_day``, partitioned by day, and ``quarantine``, the unusable rows exactly
    as stored.  A rerun replaces both; the old table stays as it is.
    """
    root = store or shared_dir(spark, "user_day_migrate", source_tag(data_dir))
    old = tables.user_day_loaded(spark, data_dir)
    old.where(~stored.is_usable()).write.mode("overwrite").parquet(f"{root}/quarantine")
    sinks.replace_table(stored.merged_user_days(old), f"{root}/user_day", "event_date")
    return sinks.read_day_partitions(spark, f"{root}/user_day", schemas.USER_DAY)


# SQL statements of the same results over the raw tables, for the default parameters.

_SUMS = ", ".join(f"sum({m})::BIGINT AS {m}" for m in schemas.MEASURES)

USER_DAY_LOADED_AUDIT_SQL = """
WITH e AS (SELECT *, count(*) AS copies FROM user_day_loaded GROUP BY ALL),
u AS (SELECT event_date, user_id, count(*) AS variants, sum(copies) AS copies,
             sum(CASE WHEN user_id LIKE '%.0' THEN copies ELSE 0 END) AS dotted
      FROM e GROUP BY 1, 2)
SELECT event_date, sum(copies)::BIGINT AS rows, sum(variants)::BIGINT AS distinct_rows, count(*) AS users,
       count(*) FILTER (WHERE variants >= 2) AS split_users, sum(dotted)::BIGINT AS dotted_ids
FROM u GROUP BY 1
"""

USER_DAY_TYPED_SQL = """
SELECT CASE WHEN regexp_replace(user_id, '\\.0$', '') SIMILAR TO '[0-9]+'
            THEN try_cast(regexp_replace(user_id, '\\.0$', '') AS BIGINT) END AS user_id,
       CASE WHEN event_date SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' THEN try_cast(event_date AS DATE) END AS event_date,
       try_cast(gender AS INT) AS gender, try_cast(age AS INT) AS age, os,
       likes, views, messages_sent, users_sent, messages_received, users_received
FROM user_day_loaded
"""

USER_DAY_DEDUPE_SQL = "SELECT DISTINCT * FROM user_day_loaded"
STORED_TABLE_TSV_ROUND_TRIP_SQL = "SELECT * FROM user_day_loaded"

SLICE_GENDER_SQL = f"SELECT event_date, gender, {_SUMS} FROM user_day_loaded GROUP BY 1, 2"
SLICE_OS_SQL = f"SELECT event_date, os, {_SUMS} FROM user_day_loaded GROUP BY 1, 2"
SLICE_AGE_SQL = f"SELECT event_date, age, {_SUMS} FROM user_day_loaded GROUP BY 1, 2"

LOADED_SLICES_ALL_SQL = f"""
SELECT event_date, 'gender' AS dimension, CAST(gender AS VARCHAR) AS value, {_SUMS} FROM user_day_loaded GROUP BY 1, 2, 3
UNION ALL SELECT event_date, 'os', os, {_SUMS} FROM user_day_loaded GROUP BY 1, 2, 3
UNION ALL SELECT event_date, 'age', CAST(age AS VARCHAR), {_SUMS} FROM user_day_loaded GROUP BY 1, 2, 3
"""


def stored_rows_sql(user_day_sql: str) -> str:
    """Typed user-day rows given as SQL, converted to the stored types."""
    return f"""
SELECT CAST(user_id AS VARCHAR) AS user_id, strftime(event_date, '%Y-%m-%d') AS event_date,
       coalesce(gender, 0)::BIGINT AS gender, coalesce(age, 0)::BIGINT AS age, coalesce(os, '') AS os,
       likes, views, messages_sent, users_sent, messages_received, users_received
FROM ({user_day_sql})
"""


def upsert_sql(table: str, first_day: str, last_day: str) -> str:
    """The stored table with the days of a range computed afresh."""
    return f"""
SELECT * FROM {table} WHERE event_date NOT BETWEEN '{first_day}' AND '{last_day}'
UNION ALL {stored_rows_sql(user_day_sql(first_day, last_day))}
"""


USER_DAY_UPSERT_SQL = upsert_sql("user_day_loaded", DEFAULT_FIRST_DAY, DEFAULT_UPSERT_LAST_DAY)


def _snapshots_sql() -> str:
    tables_sql = ["t0 AS (SELECT * FROM user_day_loaded)"]
    tables_sql += [f"t{n} AS ({upsert_sql(f't{n - 1}', *days)})" for n, days in enumerate(DEFAULT_SNAPSHOT_RANGES, 1)]
    # A day's rows, repeats included, in an order of their own.
    days = " UNION ALL ".join(f"""
SELECT {n} AS snapshot, event_date, count(*) AS rows, {_SUMS}, md5(string_agg(CAST(t AS VARCHAR), '' ORDER BY CAST(t AS VARCHAR))) AS content
FROM t{n} t GROUP BY event_date""" for n in range(len(tables_sql)))
    return f"""
WITH {", ".join(tables_sql)}, d AS ({days})
SELECT snapshot, event_date, rows, {", ".join(schemas.MEASURES)},
       content IS DISTINCT FROM lag(content) OVER (PARTITION BY event_date ORDER BY snapshot) AS changed
FROM d
"""


USER_DAY_SNAPSHOTS_SQL = _snapshots_sql()

_BY_FEED = "coalesce(min({c}) FILTER (WHERE likes > 0 OR views > 0), min({c}) FILTER (WHERE NOT (likes > 0 OR views > 0)))"
USER_DAY_MIGRATE_SQL = f"""
SELECT user_id, event_date, {_BY_FEED.format(c='gender')} AS gender, {_BY_FEED.format(c='nullif(age, 0)')} AS age,
       {_BY_FEED.format(c="nullif(os, '')")} AS os, {", ".join(f"max({m}) AS {m}" for m in schemas.MEASURES)}
FROM ({USER_DAY_TYPED_SQL})
WHERE user_id IS NOT NULL AND event_date <> DATE '1970-01-01' GROUP BY 1, 2
"""
