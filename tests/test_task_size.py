"""Adaptive execution merges small shuffle partitions, but only as far as one task can sort in memory."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from feedpulse import schemas
from feedpulse.plans import alerts, user_day, users
from feedpulse.plans.defaults import DEFAULT_FIRST_DAY, DEFAULT_LAST_DAY
from feedpulse.sources import tables
from feedpulse.sources.sinks import conform

MERGED = "spark.sql.adaptive.coalescePartitions.minPartitionNum"
SPLIT = "spark.sql.files.minPartitionNum"


@pytest.fixture(scope="module")
def large(spark) -> str:
    """Tables made up for this test, whose shuffled rows take some 30 to 100 MB."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    noise = F.xxhash64("id")
    time = F.timestamp_seconds(F.lit(1740787200) + F.pmod(noise, F.lit(29 * 86400))).cast("timestamp_ntz")
    logs = spark.range(2_000_000).select(
        F.abs(noise).alias("user_id"), F.abs(F.xxhash64(noise)).alias("receiver_id"), F.lit("view").alias("action"),
        time.alias("time"), F.lit(1).alias("gender"), F.lit(30).alias("age"), F.lit("iOS").alias("os"), time.alias("ingested_at"))
    conform(logs, schemas.FEED_ACTIONS).write.parquet(f"{folder}/feed_actions.parquet")
    conform(logs, schemas.MESSAGE_ACTIONS).write.parquet(f"{folder}/message_actions.parquet")
    points = spark.range(3_000_000).select(
        F.lit("views").alias("metric"), (F.col("id") % 1000).cast("string").alias("segment"),
        F.timestamp_seconds(F.lit(1640995200) + F.floor(F.col("id") / 1000) * 900).cast("timestamp_ntz").alias("ts"),
        F.rand(1).alias("value"))
    conform(points, schemas.METRIC_SERIES).write.parquet(f"{folder}/metric_series.parquet")
    return folder


@pytest.fixture
def merging(spark):
    """Partitions are merged and files read together up to their wanted size, however many cores are free."""
    for setting in (MERGED, SPLIT):
        spark.conf.set(setting, "1")
    yield
    for setting in (MERGED, SPLIT):
        spark.conf.unset(setting)


JOBS = {
    "message_receiver_attributes": users.message_receiver_attributes,
    "user_sessions": users.user_sessions,
    "series_alert_latest": alerts.series_alert_latest,
    "user_day_backfill": lambda spark, folder: user_day.user_day_rows(spark, folder, DEFAULT_FIRST_DAY, DEFAULT_LAST_DAY),
    "user_period_change": users.user_period_change,
    "series_seasonal_alerts": alerts.series_seasonal_alerts,
    "centered_mean": alerts.series_bands,
    "deviation_prev": alerts.series_deviation,
    "lag": alerts.series_previous,
    "latest_rows": alerts.series_latest_rows,
    "rolling_quartiles": alerts.series_quartiles,
    "series_alert_history": alerts.series_alert_history,
}


@pytest.mark.parametrize("job", JOBS)
def test_large_shuffles_are_spread_over_tasks(spark, large, merging, job):
    assert JOBS[job](spark, large).rdd.getNumPartitions() > 1


@pytest.mark.parametrize("log", [tables.feed_actions, tables.message_actions])
def test_scans_are_spread_over_tasks(spark, large, merging, log):
    assert log(spark, large).rdd.getNumPartitions() > 1


def test_merged_partitions_stay_small(spark, large, merging):
    """Numbers take up to a hundred times their shuffled size once they are sorted."""
    assert alerts.series_deviation(spark, large).rdd.getNumPartitions() > 4
