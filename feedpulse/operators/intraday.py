"""15-minute feed and messenger metrics.

Buckets are ``[ts, ts + 15 minutes)`` aligned to the hour.  Each log is
aggregated by bucket on its own; the two bucket tables are then matched on
``ts`` (never on position), so a gap in one log cannot shift the other.
Empty buckets give no row.  The bucket tables hold at most one row per
bucket of the requested period, whatever the data volume.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.numbers import ratio
from feedpulse.functions.timeframes import bucket_start, covering_ranges, floor_bucket, hour_minute, report_day, time_between
from feedpulse.schemas import ATTRIBUTES, INTRADAY_METRICS


def alert_period(as_of):
    """(start, end) of the live alert period: yesterday 00:00 up to the start
    of the bucket holding ``as_of``, which is still open and left out."""
    return report_day(as_of), floor_bucket(as_of)


def _describe(df: DataFrame) -> DataFrame:
    return df.withColumn("date", F.to_date("ts")).withColumn("hm", hour_minute("ts"))


def feed_buckets(feed: DataFrame, start, end) -> DataFrame:
    """Per bucket with feed rows in [start, end): distinct users of any action,
    exact 'view' and 'like' rows, and cr = likes / views (NULL without views)."""
    agg = (feed.where(time_between("time", start, end))
           .groupBy(bucket_start("time").alias("ts"))
           .agg(F.count_distinct("user_id").alias("user_feed"),
                F.count(F.when(F.col("action") == "view", 1)).alias("views"),
                F.count(F.when(F.col("action") == "like", 1)).alias("likes")))
    return _describe(agg.withColumn("cr", ratio("likes", "views"))) \
        .select("ts", "date", "hm", "user_feed", "views", "likes", "cr")


def message_buckets(messages: DataFrame, start, end) -> DataFrame:
    """Per bucket with message rows in [start, end): distinct senders and rows."""
    agg = (messages.where(time_between("time", start, end))
           .groupBy(bucket_start("time").alias("ts"))
           .agg(F.count_distinct("user_id").alias("user_message"),
                F.count(F.lit(1)).alias("message")))
    return _describe(agg).select("ts", "date", "hm", "user_message", "message")


def combine_buckets(feed_side: DataFrame, message_side: DataFrame) -> DataFrame:
    """Match feed and message bucket rows on ts; an absent side gives 0 counts
    and a NULL cr."""
    zero = F.lit(0).cast("bigint")
    joined = feed_side.drop("date", "hm").join(message_side.drop("date", "hm"), "ts", "full")
    return _describe(joined).select(
        "ts", "date", "hm",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("user_feed", "views", "likes")],
        "cr",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("user_message", "message")])


def intraday_metrics(feed: DataFrame, messages: DataFrame, start, end) -> DataFrame:
    """Both logs' 15-minute metrics side by side for rows in [start, end)."""
    return combine_buckets(feed_buckets(feed, start, end), message_buckets(messages, start, end))


def to_long(wide: DataFrame) -> DataFrame:
    """Six (metric, ts, value) rows per bucket row; cr keeps its NULLs."""
    return (wide.select("ts", *[F.col(m).cast("double").alias(m) for m in INTRADAY_METRICS])
            .unpivot(["ts"], INTRADAY_METRICS, "metric", "value")
            .select("metric", "ts", "value"))


def _slice_counts(log: DataFrame, buckets: list, counts: dict[str, Column]) -> DataFrame:
    """Distinct users and summed ``counts`` of the given buckets by (ts, dimension, slice).

    The buckets become time ranges that the scan can prune by.  Rows are added up by user and attributes first, so a
    busy user is one row per bucket before the dimensions are spread out.
    """
    wanted = reduce(Column.__or__, [time_between("time", *r) for r in covering_ranges(buckets)], F.lit(False))
    ts = log.sparkSession.createDataFrame([(b,) for b in buckets], "ts timestamp_ntz")
    per_user = (log.where(wanted).groupBy(bucket_start("time").alias("ts"), "user_id", *ATTRIBUTES)
                .agg(*[F.sum(c.cast("bigint")).alias(name) for name, c in counts.items()]))
    slices = F.inline(F.array(*[F.struct(F.lit(a).alias("dimension"), F.col(a).cast("string").alias("slice"))
                                for a in ATTRIBUTES]))
    return (per_user.join(F.broadcast(ts), "ts", "left_semi").select("ts", "user_id", *counts, slices)
            .groupBy("ts", "dimension", "slice")
            .agg(F.count_distinct("user_id").alias("users"), *[F.sum(name).alias(name) for name in counts]))


def _slice_metrics(counted: DataFrame, metrics: dict[str, Column]) -> DataFrame:
    values = F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), c.cast("double").alias("value"))
                                for m, c in metrics.items()]))
    return counted.select("ts", "dimension", "slice", values)


def sliced_metrics(feed: DataFrame, messages: DataFrame, buckets: list) -> DataFrame:
    """The six metrics of the given buckets by gender, OS and age: (ts, dimension, slice, metric, value).

    Slices hold the attributes of the log rows as text, NULL being one of its own; a slice without rows in a
    bucket has no row.  ``buckets`` are bucket starts, so their number is bounded by the period they come from.
    """
    seen = _slice_counts(feed, buckets, {"views": F.coalesce(F.col("action") == "view", F.lit(False)).cast("int"),
                                         "likes": F.coalesce(F.col("action") == "like", F.lit(False)).cast("int")})
    sent = _slice_counts(messages, buckets, {"message": F.lit(1)})
    return _slice_metrics(seen, {"user_feed": F.col("users"), "views": F.col("views"), "likes": F.col("likes"),
                                 "cr": ratio("likes", "views")}) \
        .unionByName(_slice_metrics(sent, {"user_message": F.col("users"), "message": F.col("message")}))
