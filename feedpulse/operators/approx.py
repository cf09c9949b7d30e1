"""Approximate distinct users, for cheap dashboards over long periods.

Each group keeps an Apache DataSketches HLL sketch (``hll_sketch_agg``):
partial aggregation merges fixed-size sketches instead of shuffling user ids,
so the cost per group stays constant however many users it holds.  With
``lg_config_k = 14`` the relative standard error is about 0.8%, which keeps
every estimate well inside a 5% error budget, and small groups are held as
exact coupon lists, so a group of a few users is counted exactly.  (Spark's
``approx_count_distinct`` has no such exact small-group mode: register
collisions make it miss by one in small groups, a 5% error at 20 users.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.timeframes import bucket_start, on_days, time_between
from feedpulse.operators.kpis import calendar_range

LG_CONFIG_K = 14


def estimate_distinct(col: str, lg_config_k: int = LG_CONFIG_K):
    """Estimated number of distinct values of ``col`` in a group, as a double."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_config_k)).cast("double")


def daily_users(spark: SparkSession, feed: DataFrame, messages: DataFrame, first_day, last_day) -> DataFrame:
    """(service, date, users_estimate) for every day of the range and both
    services; a day without rows gives exactly 0."""
    def per_day(log: DataFrame, service: str) -> DataFrame:
        return (log.where(on_days("time", first_day, last_day))
                .groupBy(F.to_date("time").alias("date"))
                .agg(estimate_distinct("user_id").alias("users"))
                .withColumn("service", F.lit(service)))

    # At most one row per day and service: a size fixed by the range.
    estimates = F.broadcast(per_day(feed, "feed").unionByName(per_day(messages, "messenger")))
    grid = calendar_range(spark, first_day, last_day).select(
        "date", F.explode(F.array(F.lit("feed"), F.lit("messenger"))).alias("service"))
    return (grid.join(estimates, ["date", "service"], "left")
            .select("service", "date", F.coalesce(F.col("users"), F.lit(0.0)).alias("users_estimate")))


def bucket_users(feed: DataFrame, messages: DataFrame, start, end) -> DataFrame:
    """(ts, user_feed_estimate, user_message_estimate) for every 15-minute
    bucket of [start, end) with a row in either log; an absent side gives 0."""
    def per_bucket(log: DataFrame, name: str) -> DataFrame:
        return (log.where(time_between("time", start, end))
                .groupBy(bucket_start("time").alias("ts"))
                .agg(estimate_distinct("user_id").alias(name)))

    joined = per_bucket(feed, "user_feed_estimate").join(per_bucket(messages, "user_message_estimate"), "ts", "full")
    zero = F.lit(0.0)
    return joined.select("ts", F.coalesce("user_feed_estimate", zero).alias("user_feed_estimate"),
                         F.coalesce("user_message_estimate", zero).alias("user_message_estimate"))
