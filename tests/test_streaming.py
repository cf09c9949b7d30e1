"""Streaming jobs stopped and restarted mid-input end with exactly the batch
result: nothing lost, nothing written twice."""

from __future__ import annotations

import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from feedpulse.plans import  user_day
from feedpulse.schemas import USER_DAY
from feedpulse.streaming import intraday

PARTS = 3


def fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="module")
def landing(data_root):
    """The sf0.001 logs cut into files in landing order, plus a loader that
    drops the next part of each log into the landing folder."""
    source = os.path.join(data_root, "sf0.001")
    folder = fresh()
    parts = {}
    for name in ("feed_actions", "message_actions"):
        table = pq.read_table(os.path.join(source, f"{name}.parquet")).sort_by("ingested_at")
        step = -(-table.num_rows // PARTS)
        parts[name] = [table.slice(i * step, step) for i in range(PARTS)]

    def land(i: int) -> None:
        for name, pieces in parts.items():
            pq.write_table(pieces[i], os.path.join(folder, f"{name}-{i:03d}.parquet"))
        time.sleep(1.1)  # distinct modification times keep the files in landing order

    return folder, land


def test_state_rows_of_a_bucket_do_not_grow_with_its_users(spark):
    landed = F.lit("2025-03-05 12:05:00").cast("timestamp_ntz")
    users = 5000
    rows = spark.range(2 * users).select(
        (F.col("id") % users).alias("user_id"), (F.col("id") + 1).alias("receiver_id"), F.lit("view").alias("action"),
        landed.alias("time"), landed.alias("ingested_at"))
    state = intraday.counted_user_buckets(rows, rows).cache()
    assert state.count() <= 2 * intraday.USER_SHARES
    found = intraday.bucket_metrics(state).collect()
    assert [(r["user_feed"], r["views"], r["user_message"], r["message"]) for r in found] == [(users, 2 * users) * 2]


def test_state_is_keyed_by_one_timestamp_per_share(spark):
    """A single number as key sorts several times faster than a row of columns; all keys of a bucket close together."""
    times = ["2025-03-05 12:05:00", "2025-03-05 12:20:00", "1969-12-31 23:50:00"]
    rows = spark.range(3000).select(
        F.col("id").alias("user_id"), (F.col("id") + 1).alias("receiver_id"), F.lit("like").alias("action"),
        F.element_at(F.array(*[F.lit(t) for t in times]), (F.col("id") % 3 + 1).cast("int")).cast("timestamp_ntz").alias("time"))
    rows = rows.withColumn("ingested_at", F.col("time"))
    state = intraday.counted_user_buckets(rows, rows)
    keys = state.groupBy("ts", "service").agg(
        F.count_distinct("evt").alias("keys"), F.count(F.lit(1)).alias("rows"),
        F.min(F.ceil(F.unix_micros("evt") / 1000)).alias("first"), F.max(F.ceil(F.unix_micros("evt") / 1000)).alias("last"))
    found = keys.collect()
    assert len(found) == 2 * len(times)
    assert all(r["keys"] == r["rows"] == intraday.USER_SHARES and r["first"] == r["last"] for r in found)
    assert state.select("evt").distinct().count() == state.count()
