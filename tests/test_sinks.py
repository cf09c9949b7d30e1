"""Sinks: day partitions replace rather than append, snapshots switch as one
change, tab-separated text round-trips NULL and '' apart, appends create the
table, and the outbox never takes a key twice."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from feedpulse import schemas
from feedpulse.sources import sinks

D1, D2 = dt.date(2025, 3, 1), dt.date(2025, 3, 2)


def fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def user_days(spark, rows):
    return spark.createDataFrame(rows, schemas.USER_DAY)


def row(uid, day, likes=1):
    return (uid, day, 0, 20, "iOS", likes, 0, 0, 0, 0, 0)


def test_replace_days_is_idempotent_and_clears_empty_days(spark):
    table = f"{fresh()}/user_day"
    sinks.replace_days(user_days(spark, [row(1, D1), row(2, D2)]), table, D1, D2)
    sinks.replace_days(user_days(spark, [row(1, D1), row(2, D2)]), table, D1, D2)
    assert sinks.read_day_partitions(spark, table, schemas.USER_DAY).count() == 2
    # A rerun of D1 alone, with new rows, replaces D1 and leaves D2.
    sinks.replace_days(user_days(spark, [row(3, D1, 7)]), table, D1, D1)
    got = sorted((r.user_id, r.event_date, r.likes)
                 for r in sinks.read_day_partitions(spark, table, schemas.USER_DAY).collect())
    assert got == [(2, D2, 1), (3, D1, 7)]
    # A day with no rows any more is emptied, not left stale.
    sinks.replace_days(user_days(spark, [row(3, D1, 7)]), table, D1, D2)
    got = [(r.user_id, r.event_date) for r in sinks.read_day_partitions(spark, table, schemas.USER_DAY).collect()]
    assert got == [(3, D1)]


def test_snapshots_switch_whole_tables(spark):
    root = fresh()
    assert sinks.latest_snapshot(spark, root, schemas.USER_DAY) is None
    sinks.commit_snapshot(user_days(spark, [row(1, D1)]), root, schemas.USER_DAY)
    sinks.commit_snapshot(user_days(spark, [row(2, D1), row(3, D1)]), root, schemas.USER_DAY)
    current = sinks.latest_snapshot(spark, root, schemas.USER_DAY)
    assert sorted(r.user_id for r in current.collect()) == [2, 3]


def test_tsv_round_trip_keeps_null_and_empty_apart(spark):
    path = f"{fresh()}/slice"
    df = spark.createDataFrame([("a\tb", 1), ("", 2), (None, 3), ('quote "x"', 4)], "os string, n bigint")
    sinks.write_tsv(df, path)
    back = sinks.read_tsv(spark, path, df.schema)
    assert sorted(back.collect(), key=lambda r: r.n) == sorted(df.collect(), key=lambda r: r.n)


def test_append_creates_then_appends(spark):
    path = f"{fresh()}/stored"
    rows = spark.createDataFrame([("1", "2025-03-01", 0, 0, "", 1, 1, 0, 0, 0, 0)], schemas.USER_DAY_STORED)
    assert sinks.append_rows(rows, path, schemas.USER_DAY_STORED).count() == 1
    assert sinks.append_rows(rows, path, schemas.USER_DAY_STORED).count() == 2


def test_outbox_takes_each_key_once(spark):
    path = f"{fresh()}/outbox"
    as_of = dt.datetime(2025, 3, 30, 14, 50)
    texts = spark.createDataFrame([("ops-alerts", "alert", as_of, "cr", "t1"),
                                   ("kpi-daily", "digest", as_of, None, "t2")], schemas.OUTBOX)
    sinks.append_outbox(texts, path, schemas.OUTBOX)
    sinks.append_outbox(texts.withColumn("text", F.lit("changed")), path, schemas.OUTBOX)
    stored = spark.read.parquet(path)
    assert sorted(r.text for r in stored.collect()) == ["t1", "t2"]


def test_not_posted_matches_null_metric(spark):
    as_of = dt.datetime(2025, 3, 30, 14, 50)
    cand = spark.createDataFrame([("kpi-daily", "digest", as_of, None, "x"),
                                  ("ops-alerts", "alert", as_of, "cr", "y")], schemas.OUTBOX)
    posted = spark.createDataFrame([("kpi-daily", "digest", as_of, None, "other text")], schemas.OUTBOX)
    assert [r.metric for r in sinks.not_posted(cand, posted).collect()] == ["cr"]
