"""15-minute metrics and alerts from the event logs read as streams.

An event counts iff ``time <= ingested_at < bucket end + lateness``.  Both
logs are stacked into one stream and aggregated in two levels:

1. a watermarked streaming aggregate per bucket, service and share of the users
   counts rows, views and likes and keeps the share's distinct user ids.  State is
   written, scanned and removed by key, so its cost follows the number of buckets
   rather than that of active users, while a busy bucket still spreads over all
   state partitions.  The whole key is one timestamp, the bucket's close less a few
   microseconds that number the service and share: rows are sorted by their key
   before they are counted, and a single number sorts several times faster than a
   row of columns;
2. when ingestion passes a bucket's close (see :mod:`feedpulse.streaming.clock`)
   all its keys are emitted in the same micro-batch, and ``foreachBatch``
   reduces them to the bucket's metrics row.

Each micro-batch that closes buckets writes their rows under ``metrics/batch_id=N`` and
then judges them against the trailing band of the few buckets before them, writing
``alerts/batch_id=N`` and the outbox.  Those few are kept between batches and read
once after a start, so the work per closed bucket does not grow with what is stored.  Writes are overwrites
keyed by the batch id and the outbox append skips stored keys, so replaying a
batch after a failure repeats nothing; every verdict uses only buckets that
closed earlier, so it is final when written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse import schemas
from feedpulse.functions.numbers import ratio
from feedpulse.functions.timeframes import bucket_start, hour_minute
from feedpulse.operators import anomaly, intraday
from feedpulse.plans.defaults import DEFAULT_DISORDER, DEFAULT_LATENESS
from feedpulse.session import shared_dir, source_tag
from feedpulse.sources import sinks
from feedpulse.streaming import clock, sources
from feedpulse.streaming.sources import STATE_LAYOUT

BUCKET_LENGTH = "15 minutes"
#: A bucket's users are dealt by id into so many shares, each one state row.
USER_SHARES = 64
#: The logs in the order in which keys number them.
SERVICES = ("feed", "messenger")
#: Buckets that a verdict can depend on: the rows its band is smoothed over, and the history of the first of them.
HISTORY = max(p.k // 2 + p.n for p in (anomaly.COUNT_PRESET, anomaly.RATIO_PRESET))
ALERT_COLUMNS = ["metric", "ts", "value", "up", "low", "deviation"]
ALERT_SCHEMA = T.StructType([
    T.StructField("metric", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("up", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("deviation", T.DoubleType()),
])


def counted_user_buckets(feed: DataFrame, messages: DataFrame, lateness: str = DEFAULT_LATENESS,
                         disorder: str = DEFAULT_DISORDER) -> DataFrame:
    """Level one: (evt, ts, service, users, no_user, n, views, likes) per share of a closed bucket's users.

    ``users`` holds the distinct ids; ``no_user`` is 1 if rows without an id count as one more user.
    """
    delay = clock.delay_text(BUCKET_LENGTH, lateness, disorder)
    to_close = clock.interval(BUCKET_LENGTH) + clock.interval(lateness)
    share = F.pmod(F.xxhash64("user_id"), F.lit(USER_SHARES))
    parts = []
    for number, (log, action) in enumerate(((feed, F.col("action")), (messages, F.lit(None).cast("string")))):
        close = bucket_start("time") + to_close
        counted = (F.col("time") <= F.col("ingested_at")) & (F.col("ingested_at") < close)
        key = F.timestamp_micros(F.unix_micros(close.cast("timestamp")) - (share * len(SERVICES) + number))
        parts.append((log, key, counted, [F.col("user_id"), action.alias("action")]))
    shares = (clock.clocked_union(parts, delay, disorder).groupBy("evt")
              .agg(F.collect_set("user_id").alias("users"),
                   F.max(F.col("user_id").isNull().cast("int")).alias("no_user"),
                   F.count(F.lit(1)).alias("n"),
                   F.count(F.when(F.col("action") == "view", 1)).alias("views"),
                   F.count(F.when(F.col("action") == "like", 1)).alias("likes")))
    # Watermarks are whole milliseconds, as closes are, so they pass all keys of a bucket at once.
    below = F.pmod(-F.unix_micros("evt"), F.lit(1000))
    closed = F.timestamp_micros(F.unix_micros("evt") + below).cast("timestamp_ntz")
    service = F.element_at(F.array(*[F.lit(name) for name in SERVICES]), (below % len(SERVICES) + 1).cast("int"))
    return shares.select("evt", (closed - to_close).alias("ts"), service.alias("service"),
                         "users", "no_user", "n", "views", "likes")


def bucket_metrics(user_buckets: DataFrame) -> DataFrame:
    """Level two: one intraday metrics row per bucket."""
    feed, msg = F.col("service") == "feed", F.col("service") == "messenger"
    users = F.size("users") + F.col("no_user")

    def total(cond, value):
        return F.coalesce(F.sum(F.when(cond, value)), F.lit(0)).cast("bigint")

    agg = user_buckets.groupBy("ts").agg(
        total(feed, users).alias("user_feed"), total(feed, F.col("views")).alias("views"),
        total(feed, F.col("likes")).alias("likes"),
        total(msg, users).alias("user_message"), total(msg, F.col("n")).alias("message"))
    return agg.select("ts", F.to_date("ts").alias("date"), hour_minute("ts").alias("hm"),
                      "user_feed", "views", "likes", ratio("likes", "views").alias("cr"),
                      "user_message", "message")


def judge_buckets(history: DataFrame, new_buckets: DataFrame) -> DataFrame:
    """Alert rows among ``new_buckets``, given them and the HISTORY bucket rows before them."""
    judged = anomaly.verdicts(intraday.to_long(history), ["metric"])
    return (judged.join(new_buckets.select("ts"), "ts", "left_semi")
            .where(F.col("is_alert")).select(*ALERT_COLUMNS))


def last_buckets(spark: SparkSession, metrics_path: str, batch_id: int) -> list[Row]:
    """The latest HISTORY bucket rows that batches before ``batch_id`` stored."""
    stored = T.StructType([*schemas.INTRADAY.fields, T.StructField("batch_id", T.LongType())])
    rows = spark.read.schema(stored).parquet(metrics_path).where(F.col("batch_id") < batch_id)
    return rows.orderBy(F.desc("ts")).limit(HISTORY).select(*schemas.INTRADAY.fieldNames()).collect()


def run_intraday_stream(spark: SparkSession, folder: str, root: str, feed_glob: str | None = None,
                        message_glob: str | None = None, lateness: str = DEFAULT_LATENESS,
                        disorder: str = DEFAULT_DISORDER, outbox: str | None = None,
                        max_files_per_trigger: int | None = None, available_now: bool = True):
    """Run the metrics-and-alerts stream over everything available now (or
    continuously when ``available_now`` is False, returning the query)."""
    sources.require_complete(spark, root)
    feed = sources.feed_stream(spark, folder, feed_glob, max_files_per_trigger)
    messages = sources.message_stream(spark, folder, message_glob, max_files_per_trigger)
    metrics_path, alerts_path = f"{root}/metrics", f"{root}/alerts"
    outbox_path = outbox or f"{root}/outbox"
    # Both tables exist from the first run on, even before a bucket closes.
    for path, schema in ((metrics_path, schemas.INTRADAY), (alerts_path, ALERT_SCHEMA)):
        spark.createDataFrame([], schema).write.mode("append").parquet(path)

    before: list[Row] | None = None

    def finish(batch: DataFrame, batch_id: int) -> None:
        nonlocal before
        rows_path, found_path = f"{metrics_path}/batch_id={batch_id}", f"{alerts_path}/batch_id={batch_id}"
        closed = bucket_metrics(batch).collect()  # one row per bucket that closed
        if not closed:
            return
        if before is None:
            before = last_buckets(spark, metrics_path, batch_id)
        rows = spark.createDataFrame(closed, schemas.INTRADAY).coalesce(1)
        rows.write.mode("overwrite").parquet(rows_path)
        history = spark.createDataFrame([*before, *closed], schemas.INTRADAY)
        judge_buckets(history, rows).coalesce(1).write.mode("overwrite").parquet(found_path)
        before = sorted([*before, *closed], key=lambda row: row["ts"])[-HISTORY:]
        found = spark.read.schema(ALERT_SCHEMA).parquet(found_path)
        texts = found.select(
            F.lit("ops-alerts").alias("channel"), F.lit("alert").alias("kind"),
            (F.col("ts") + clock.interval(BUCKET_LENGTH)).alias("as_of"), "metric",
            anomaly.alert_text(F.col("metric"), F.col("value"), F.col("deviation")).alias("text"))
        sinks.append_outbox(texts, outbox_path, schemas.OUTBOX)

    writer = (counted_user_buckets(feed, messages, lateness, disorder).writeStream
              .outputMode("append").foreachBatch(finish)
              .option("checkpointLocation", f"{root}/_checkpoint"))
    if not available_now:
        return writer.trigger(processingTime="1 minute").start()
    sources.finish(spark, writer.trigger(availableNow=True).start(), root)
    return None


def _root(spark: SparkSession, data_dir: str, lateness: str, disorder: str) -> str:
    return shared_dir(spark, "streams", STATE_LAYOUT, source_tag(data_dir),
                      f"intraday_{clock.seconds(lateness)}_{clock.seconds(disorder)}")


def stream_intraday_metrics(spark: SparkSession, data_dir: str, lateness: str = DEFAULT_LATENESS,
                            disorder: str = DEFAULT_DISORDER) -> DataFrame:
    """Run the intraday stream over a data folder's logs and return every
    bucket row emitted so far.  Files may arrive up to ``disorder`` out of landing
    order; rows beyond that end this and every later run with an error that
    counts them, and a larger ``disorder`` reads the logs afresh."""
    root = _root(spark, data_dir, lateness, disorder)
    run_intraday_stream(spark, data_dir, root, sources.FEED_TABLE, sources.MESSAGE_TABLE, lateness, disorder,
                        shared_dir(spark, "outbox", source_tag(data_dir)))
    return spark.read.schema(schemas.INTRADAY).parquet(f"{root}/metrics").select(*schemas.INTRADAY.fieldNames())


def stream_alerts(spark: SparkSession, data_dir: str, lateness: str = DEFAULT_LATENESS,
                  disorder: str = DEFAULT_DISORDER) -> DataFrame:
    """Run the intraday stream over a data folder's logs and return every
    alert raised so far."""
    root = _root(spark, data_dir, lateness, disorder)
    run_intraday_stream(spark, data_dir, root, sources.FEED_TABLE, sources.MESSAGE_TABLE, lateness, disorder,
                        shared_dir(spark, "outbox", source_tag(data_dir)))
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{root}/alerts").select(*ALERT_COLUMNS)
