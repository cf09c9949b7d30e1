"""15-minute metric and anomaly-alert jobs.

Live jobs (``as_of``) cover yesterday 00:00 up to the start of the bucket
holding ``as_of``; range jobs cover ``[start, end)``.  Stored-series jobs read
the per-shard ``metric_series`` table, where a series is one (metric, segment)
and repeated points count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse import schemas
from feedpulse.functions.timeframes import as_datetime, ntz, time_between
from feedpulse.operators import anomaly, approx, intraday
from feedpulse.plans.defaults import DEFAULT_AS_OF, DEFAULT_END, DEFAULT_START
from feedpulse.session import reliable_checkpoint, shared_dir, source_tag
from feedpulse.sources import sinks, tables

SERIES_KEYS = ["metric", "segment"]
ALERT_CHANNEL = "ops-alerts"


def _logs(spark: SparkSession, data_dir: str):
    return tables.feed_actions(spark, data_dir), tables.message_actions(spark, data_dir)


# ---------------------------------------------------------------- live period

def feed_15min(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Feed metrics per closed bucket since yesterday's midnight."""
    start, end = intraday.alert_period(as_of)
    return intraday.feed_buckets(tables.feed_actions(spark, data_dir), start, end)


def messages_15min(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Messenger metrics per closed bucket since yesterday's midnight."""
    start, end = intraday.alert_period(as_of)
    return intraday.message_buckets(tables.message_actions(spark, data_dir), start, end)


def intraday_metrics(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Feed and messenger metrics side by side per closed bucket."""
    start, end = intraday.alert_period(as_of)
    return intraday.intraday_metrics(*_logs(spark, data_dir), start, end)


def intraday_metrics_long(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The six live metrics as one long (metric, ts, value) table."""
    return intraday.to_long(intraday_metrics(spark, data_dir, as_of))


def alert_bands(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                presets: dict[str, anomaly.Preset] | None = None) -> DataFrame:
    """Every live bucket's value with its centred smoothed band, for charts.

    ``presets`` gives single metrics their own detector settings."""
    banded = anomaly.bands(intraday_metrics_long(spark, data_dir, as_of), ["metric"], anomaly.CENTRED, presets=presets)
    return banded.select("metric", "ts", "value", "q25", "q75", "iqr", "up", "low")


def judge_latest(banded: DataFrame, keys: list[str]) -> DataFrame:
    """The latest row of each series with its verdict and deviation."""
    with_dev = banded.withColumn("deviation", anomaly.deviation(keys)).withColumn("is_alert", anomaly.is_alert())
    return anomaly.latest_rows(with_dev, keys).drop("rn")


def alerts_from_bands(banded: DataFrame, suffix: str = "") -> DataFrame:
    """One row per metric whose latest bucket lies outside its band, with text
    that ends in ``suffix``, such as a link to a dashboard."""
    latest = judge_latest(banded, ["metric"]).where(F.col("is_alert"))
    text = F.concat(anomaly.alert_text(F.col("metric"), F.col("value"), F.col("deviation")), F.lit(suffix))
    return latest.select("metric", "ts", "value", "up", "low", "deviation", text.alias("text"))


def live_alerts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per metric whose last closed bucket lies outside its band,
    with the alert text; possibly none."""
    return alerts_from_bands(alert_bands(spark, data_dir, as_of))


def alert_check(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                store: str | None = None, outbox: str | None = None, channel: str = ALERT_CHANNEL,
                suffix: str = "", presets: dict[str, anomaly.Preset] | None = None) -> DataFrame:
    """Judge the last closed bucket of each metric against its band.

    Returns one row per alerting metric with its text.  The texts are appended
    to the outbox (a rerun adds nothing) and the alerting metrics' band rows
    are stored for the charts (a rerun replaces them).  The band table, at
    most six rows per bucket of the live period, is computed once and
    checkpointed; verdicts and charts both read it.
    """
    root = store or shared_dir(spark, "alerts", source_tag(data_dir))
    stamp = _stamp(as_of)
    banded = reliable_checkpoint(alert_bands(spark, data_dir, as_of, presets))
    found = sinks.store_result(alerts_from_bands(banded, suffix), f"{root}/checks/as_of={stamp}", ALERT_SCHEMA)
    sinks.append_outbox(alert_outbox_rows(found, as_of, channel),
                        outbox or shared_dir(spark, "outbox", source_tag(data_dir)), schemas.OUTBOX)
    chart = banded.join(found.select("metric"), "metric", "left_semi")
    chart.write.mode("overwrite").parquet(f"{root}/charts/as_of={stamp}")
    return found


ALERT_SCHEMA = T.StructType([
    T.StructField("metric", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("up", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("deviation", T.DoubleType()),
    T.StructField("text", T.StringType()),
])


def _stamp(as_of) -> str:
    return as_datetime(as_of).strftime("%Y%m%dT%H%M%S")


def alert_outbox_rows(alerts: DataFrame, as_of, channel: str = ALERT_CHANNEL) -> DataFrame:
    """Outbox rows (channel, 'alert', as_of, metric, text) for alert rows."""
    return alerts.select(F.lit(channel).alias("channel"), F.lit("alert").alias("kind"),
                         ntz(as_of).alias("as_of"), "metric", "text")


def latest_verdicts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, ratio: bool = False) -> DataFrame:
    """The latest live bucket of each count metric (or of cr when ``ratio``)
    with its band, verdict and deviation, alerting or not."""
    banded = alert_bands(spark, data_dir, as_of)
    banded = banded.where((F.col("metric") == "cr") if ratio else (F.col("metric") != "cr"))
    return judge_latest(banded, ["metric"]).select("metric", "ts", "value", "up", "low", "is_alert", "deviation")


def count_metric_verdicts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Latest verdict of the five count metrics (a=4, n=4, k=8)."""
    return latest_verdicts(spark, data_dir, as_of, ratio=False)


def ratio_metric_verdict(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Latest verdict of the conversion rate (a=3, n=7, k=28)."""
    return latest_verdicts(spark, data_dir, as_of, ratio=True)


# ---------------------------------------------------------------- ranges

def intraday_metrics_range(spark: SparkSession, data_dir: str, start=DEFAULT_START,
                           end=DEFAULT_END) -> DataFrame:
    """Feed and messenger metrics for every bucket of [start, end)."""
    return intraday.intraday_metrics(*_logs(spark, data_dir), start, end)


def alert_history(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END,
                  presets: dict[str, anomaly.Preset] | None = None) -> DataFrame:
    """The verdict every bucket of [start, end) gets when it is the latest."""
    series = intraday.to_long(intraday_metrics_range(spark, data_dir, start, end))
    judged = anomaly.verdicts(series, ["metric"], presets=presets)
    return judged.select("metric", "ts", "value", "up", "low", "is_alert", "deviation")


def alert_drilldown(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Every alert of [start, end) by gender, OS and age, beside the same slices one bucket earlier.

    Only the alerting buckets and the ones before them are read from the logs again; there are at most as many as
    the period has buckets.  A slice without rows counts 0 (cr: NULL) in the bucket that lacks it.
    """
    judged = alert_history(spark, data_dir, start, end).withColumn(
        "previous_ts", F.lag("ts").over(Window.partitionBy("metric").orderBy("ts")))
    found = reliable_checkpoint(judged.where("is_alert").select("metric", "ts", "previous_ts"))
    buckets = {bucket for row in found.select("ts", "previous_ts").distinct().collect() for bucket in row}
    feed, messages = (log.where(time_between("time", start, end)) for log in _logs(spark, data_dir))
    slices = intraday.sliced_metrics(feed, messages, sorted(buckets)).withColumnRenamed("ts", "bucket")
    uses = F.inline(F.array(F.struct(F.col("ts").alias("bucket"), F.lit(True).alias("is_current")),
                            F.struct(F.col("previous_ts").alias("bucket"), F.lit(False).alias("is_current"))))
    absent = F.when(F.col("metric") != "cr", F.lit(0.0))
    return (slices.join(found.select("metric", "ts", uses), ["metric", "bucket"])
            .groupBy("metric", "ts", "dimension", "slice")
            .agg(F.max(F.when(F.col("is_current"), F.col("value"))).alias("value"),
                 F.max(F.when(~F.col("is_current"), F.col("value"))).alias("previous"))
            .withColumns({c: F.coalesce(c, absent) for c in ("value", "previous")})
            .withColumn("change", F.col("value") - F.col("previous")))


def intraday_users_approx(spark: SparkSession, data_dir: str, start=DEFAULT_START,
                          end=DEFAULT_END) -> DataFrame:
    """Approximate active feed users and senders per bucket of [start, end)."""
    return approx.bucket_users(*_logs(spark, data_dir), start, end)


def out_of_band_buckets(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The buckets of [start, end) whose verdict is an alert."""
    return alert_history(spark, data_dir, start, end).where(F.col("is_alert"))


def alert_daily_counts(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Alerts raised per day and metric over [start, end)."""
    return (alert_history(spark, data_dir, start, end).where(F.col("is_alert"))
            .groupBy(F.to_date("ts").alias("date"), "metric")
            .agg(F.count(F.lit(1)).alias("alerts")))


# ---------------------------------------------------------------- stored series

def stored_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stored points of every (metric, segment) series.

    Clustered by series first: that one shuffle serves both the removal of
    repeats and the windows that follow.
    """
    points = tables.metric_series(spark, data_dir).repartition(*SERIES_KEYS)
    return points.dropDuplicates(["metric", "segment", "ts"])


def series_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of the few points before every stored point."""
    banded = anomaly.bands(stored_points(spark, data_dir), SERIES_KEYS, anomaly.CENTRED)
    return banded.select("metric", "segment", "ts", "value", "q25", "q75")


def series_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centred smoothed band of every stored point."""
    banded = anomaly.bands(stored_points(spark, data_dir), SERIES_KEYS, anomaly.CENTRED)
    return banded.select("metric", "segment", "ts", "value", "q25", "q75", "iqr", "up", "low")


def series_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative change of every stored point from the previous point."""
    return stored_points(spark, data_dir).select(
        "metric", "segment", "ts", "value", anomaly.deviation(SERIES_KEYS).alias("deviation"))


def series_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored point with the value of the previous point of its series."""
    previous = F.lag("value").over(Window.partitionBy(*SERIES_KEYS).orderBy("ts"))
    return stored_points(spark, data_dir).select("metric", "segment", "ts", "value", previous.alias("previous"))


def series_latest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest (rn 1) and second-latest (rn 2) point of every series."""
    return anomaly.latest_rows(stored_points(spark, data_dir), SERIES_KEYS, 2) \
        .select("metric", "segment", "ts", "value", F.col("rn").cast("int").alias("rn"))


def series_alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored point judged as if it were the latest of its series."""
    judged = anomaly.verdicts(stored_points(spark, data_dir), SERIES_KEYS)
    return judged.select("metric", "segment", "ts", "value", "up", "low", "is_alert", "deviation")


def series_alert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest point of every series judged against its trailing band."""
    banded = anomaly.bands(stored_points(spark, data_dir), SERIES_KEYS, anomaly.TRAILING)
    return judge_latest(banded, SERIES_KEYS).select(
        "metric", "segment", "ts", "value", "up", "low", "is_alert", "deviation")


def series_seasonal_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored point judged against the same hour of the 28 days before, so that the daily rhythm raises no alert."""
    return anomaly.seasonal_verdicts(stored_points(spark, data_dir), SERIES_KEYS).select(
        "metric", "segment", "ts", "value", "pool_size", "q25", "q75", "low", "up", "is_alert")


def detector_backtest(spark: SparkSession, data_dir: str, widths=(2, 3, 4, 5), windows=(4, 7, 12)) -> DataFrame:
    """Alerts each stored metric would have raised under many detector settings."""
    return anomaly.backtest(stored_points(spark, data_dir), SERIES_KEYS, list(widths), list(windows))


# SQL statements of the same results over the raw tables, for the default parameters.

def intraday_sql(start: str, end: str) -> str:
    """Both logs' 15-minute metrics for rows in [start, end), as plain SQL."""
    return intraday_where_sql(f"time >= TIMESTAMP '{start}' AND time < TIMESTAMP '{end}'")


def intraday_where_sql(where: str) -> str:
    """Both logs' 15-minute metrics over the rows meeting ``where``."""
    return f"""
WITH f AS (SELECT time_bucket(INTERVAL 15 MINUTE, time) AS ts, count(DISTINCT user_id) AS user_feed,
                  count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'like') AS likes
           FROM feed_actions WHERE {where} GROUP BY 1),
m AS (SELECT time_bucket(INTERVAL 15 MINUTE, time) AS ts, count(DISTINCT user_id) AS user_message,
             count(*) AS message
      FROM message_actions WHERE {where} GROUP BY 1)
SELECT ts, CAST(ts AS DATE) AS date, strftime(ts, '%H:%M') AS hm,
       coalesce(user_feed, 0) AS user_feed, coalesce(views, 0) AS views, coalesce(likes, 0) AS likes,
       likes / nullif(views, 0) AS cr,
       coalesce(user_message, 0) AS user_message, coalesce(message, 0) AS message
FROM f FULL JOIN m USING (ts)
"""


def long_sql(wide: str) -> str:
    """The six metrics of a wide bucket table as (metric, ts, value) rows."""
    parts = [f"SELECT '{m}' AS metric, ts, CAST({m} AS DOUBLE) AS value FROM w"
             for m in schemas.INTRADAY_METRICS]
    return f"WITH w AS ({wide})\n" + "\nUNION ALL ".join(parts)


def bands_sql(series: str, keys: list[str], smoothing: str) -> str:
    """Quartiles, raw fences and smoothed bands of a series table, as SQL."""
    part = ", ".join(keys)
    frames = {
        anomaly.CENTRED: ("4 PRECEDING AND 3 FOLLOWING", "14 PRECEDING AND 13 FOLLOWING"),
        anomaly.TRAILING: ("4 PRECEDING AND CURRENT ROW", "14 PRECEDING AND CURRENT ROW"),
    }[smoothing]
    return f"""
WITH s AS ({series}),
q AS (SELECT *,
        CASE WHEN metric = 'cr' THEN (CASE WHEN count(value) OVER h7 = 7 THEN quantile_cont(value, 0.25) OVER h7 END)
             ELSE (CASE WHEN count(value) OVER h4 = 4 THEN quantile_cont(value, 0.25) OVER h4 END) END AS q25,
        CASE WHEN metric = 'cr' THEN (CASE WHEN count(value) OVER h7 = 7 THEN quantile_cont(value, 0.75) OVER h7 END)
             ELSE (CASE WHEN count(value) OVER h4 = 4 THEN quantile_cont(value, 0.75) OVER h4 END) END AS q75,
        1 - value / nullif(lag(value) OVER o, 0) AS deviation
      FROM s
      WINDOW o AS (PARTITION BY {part} ORDER BY ts),
             h4 AS (PARTITION BY {part} ORDER BY ts ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING),
             h7 AS (PARTITION BY {part} ORDER BY ts ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)),
r AS (SELECT *, q75 - q25 AS iqr,
        q75 + (CASE WHEN metric = 'cr' THEN 3 ELSE 4 END) * (q75 - q25) AS raw_up,
        q25 - (CASE WHEN metric = 'cr' THEN 3 ELSE 4 END) * (q75 - q25) AS raw_low
      FROM q)
SELECT *,
  CASE WHEN metric = 'cr' THEN avg(raw_up) OVER k28 ELSE avg(raw_up) OVER k8 END AS up,
  CASE WHEN metric = 'cr' THEN avg(raw_low) OVER k28 ELSE avg(raw_low) OVER k8 END AS low
FROM r
WINDOW k8 AS (PARTITION BY {part} ORDER BY ts ROWS BETWEEN {frames[0]}),
       k28 AS (PARTITION BY {part} ORDER BY ts ROWS BETWEEN {frames[1]})
"""


_ALERT_SQL = """
CASE WHEN value IS NOT NULL AND up IS NOT NULL AND low IS NOT NULL
     THEN round(value, 9) < round(low, 9) OR round(value, 9) > round(up, 9) ELSE false END"""

_LIVE = ("2025-03-29 00:00:00", "2025-03-30 14:45:00")
_RANGE = ("2025-03-01 00:00:00", "2025-03-31 00:00:00")
_STORED = "SELECT DISTINCT metric, segment, ts, value FROM metric_series"

FEED_15MIN_SQL = f"""
SELECT ts, date, hm, user_feed, views, likes, cr FROM ({intraday_sql(*_LIVE)}) WHERE user_feed > 0
"""
MESSAGES_15MIN_SQL = f"""
SELECT ts, date, hm, user_message, message FROM ({intraday_sql(*_LIVE)}) WHERE message > 0
"""
INTRADAY_METRICS_SQL = intraday_sql(*_LIVE)
INTRADAY_METRICS_LONG_SQL = long_sql(intraday_sql(*_LIVE))
INTRADAY_METRICS_RANGE_SQL = intraday_sql(*_RANGE)
ALERT_BANDS_SQL = f"""
SELECT metric, ts, value, q25, q75, iqr, up, low
FROM ({bands_sql(long_sql(intraday_sql(*_LIVE)), ['metric'], anomaly.CENTRED)})
"""


def alert_texts_sql(banded: str, keys: str) -> str:
    """The alerts among the latest rows of a band table, with their texts, as SQL."""
    return f"""
WITH b AS ({banded}),
l AS (SELECT *, {_ALERT_SQL} AS is_alert FROM b QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY ts DESC) = 1)
SELECT *,
       'Metric ' || metric || ':' || chr(10) || ' current value '
       || coalesce(printf('%.2f', round_even(value * 100, 0) / 100), 'n/a') || chr(10)
       || ' deviation from previous value '
       || coalesce(printf('%.2f', round_even(deviation * 100 * 100, 0) / 100), 'n/a') || '%' AS text
FROM l WHERE is_alert
"""


ALERT_CHECK_SQL = f"""
SELECT metric, ts, value, up, low, deviation, text
FROM ({alert_texts_sql(bands_sql(long_sql(intraday_sql(*_LIVE)), ['metric'], anomaly.CENTRED), 'metric')})
"""
ALERT_HISTORY_SQL = f"""
SELECT metric, ts, value, up, low, {_ALERT_SQL} AS is_alert, deviation
FROM ({bands_sql(long_sql(intraday_sql(*_RANGE)), ['metric'], anomaly.TRAILING)})
"""
ALERT_DAILY_COUNTS_SQL = f"""
SELECT CAST(ts AS DATE) AS date, metric, count(*) AS alerts FROM ({ALERT_HISTORY_SQL}) WHERE is_alert GROUP BY 1, 2
"""
SERIES_QUARTILES_SQL = f"""
SELECT metric, segment, ts, value, q25, q75 FROM ({bands_sql(_STORED, SERIES_KEYS, anomaly.CENTRED)})
"""
SERIES_BANDS_SQL = f"""
SELECT metric, segment, ts, value, q25, q75, iqr, up, low FROM ({bands_sql(_STORED, SERIES_KEYS, anomaly.CENTRED)})
"""
SERIES_DEVIATION_SQL = f"""
SELECT metric, segment, ts, value, 1 - value / nullif(lag(value) OVER (PARTITION BY metric, segment ORDER BY ts), 0)
       AS deviation
FROM ({_STORED})
"""
SERIES_LATEST_ROWS_SQL = f"""
SELECT metric, segment, ts, value, CAST(rn AS INT) AS rn FROM (
  SELECT *, row_number() OVER (PARTITION BY metric, segment ORDER BY ts DESC) AS rn FROM ({_STORED})) WHERE rn <= 2
"""
SERIES_ALERT_HISTORY_SQL = f"""
SELECT metric, segment, ts, value, up, low, {_ALERT_SQL} AS is_alert, deviation
FROM ({bands_sql(_STORED, SERIES_KEYS, anomaly.TRAILING)})
"""
SERIES_ALERT_LATEST_SQL = f"""
SELECT metric, segment, ts, value, up, low, is_alert, deviation FROM ({SERIES_ALERT_HISTORY_SQL})
QUALIFY row_number() OVER (PARTITION BY metric, segment ORDER BY ts DESC) = 1
"""

ALERT_DRILLDOWN_SQL = f"""
WITH h AS (SELECT metric, ts, is_alert, lag(ts) OVER (PARTITION BY metric ORDER BY ts) AS previous_ts
           FROM ({ALERT_HISTORY_SQL})),
u AS (SELECT metric, ts, ts AS bucket, true AS is_current FROM h WHERE is_alert
      UNION ALL SELECT metric, ts, previous_ts, false FROM h WHERE is_alert),
e AS (SELECT 'feed' AS log, time_bucket(INTERVAL 15 MINUTE, time) AS bucket, user_id, action, gender, os, age FROM feed_actions
      WHERE time >= TIMESTAMP '{_RANGE[0]}' AND time < TIMESTAMP '{_RANGE[1]}'
      UNION ALL
      SELECT 'messages', time_bucket(INTERVAL 15 MINUTE, time), user_id, NULL, gender, os, age FROM message_actions
      WHERE time >= TIMESTAMP '{_RANGE[0]}' AND time < TIMESTAMP '{_RANGE[1]}'),
d AS (SELECT log, bucket, user_id, action, 'gender' AS dimension, CAST(gender AS VARCHAR) AS slice FROM e
      UNION ALL SELECT log, bucket, user_id, action, 'os', os FROM e
      UNION ALL SELECT log, bucket, user_id, action, 'age', CAST(age AS VARCHAR) FROM e),
g AS (SELECT u.metric, u.ts, dimension, slice, is_current, count(DISTINCT user_id) AS users, count(*) AS n,
             count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'like') AS likes
      FROM u JOIN d ON d.bucket = u.bucket AND (log = 'messages') = (u.metric IN ('user_message', 'message'))
      GROUP BY ALL),
v AS (SELECT metric, ts, dimension, slice, is_current,
             CASE metric WHEN 'views' THEN views WHEN 'likes' THEN likes WHEN 'message' THEN n
                         WHEN 'cr' THEN likes / nullif(views, 0) ELSE users END::DOUBLE AS value FROM g),
p AS (SELECT metric, ts, dimension, slice,
             coalesce(max(value) FILTER (WHERE is_current), CASE WHEN metric <> 'cr' THEN 0 END) AS value,
             coalesce(max(value) FILTER (WHERE NOT is_current), CASE WHEN metric <> 'cr' THEN 0 END) AS previous
      FROM v GROUP BY metric, ts, dimension, slice)
SELECT *, value - previous AS change FROM p
"""

# Rows a stream counts: landed no earlier than their own time and before the
# close of their bucket plus two hours of lateness.
_STREAM_COUNTED = ("time <= ingested_at AND ingested_at < time_bucket(INTERVAL 15 MINUTE, time)"
                   " + INTERVAL 15 MINUTE + INTERVAL 2 HOUR")
STREAM_INTRADAY_METRICS_SQL = intraday_where_sql(_STREAM_COUNTED)
STREAM_ALERTS_SQL = f"""
SELECT metric, ts, value, up, low, deviation
FROM ({bands_sql(long_sql(intraday_where_sql(_STREAM_COUNTED)), ['metric'], anomaly.TRAILING)})
WHERE {_ALERT_SQL}
"""

_LIVE_LATEST_SQL = f"""
SELECT metric, ts, value, up, low, {_ALERT_SQL} AS is_alert, deviation
FROM ({bands_sql(long_sql(intraday_sql(*_LIVE)), ['metric'], anomaly.CENTRED)})
QUALIFY row_number() OVER (PARTITION BY metric ORDER BY ts DESC) = 1
"""
COUNT_METRIC_VERDICTS_SQL = f"SELECT * FROM ({_LIVE_LATEST_SQL}) WHERE metric <> 'cr'"
RATIO_METRIC_VERDICT_SQL = f"SELECT * FROM ({_LIVE_LATEST_SQL}) WHERE metric = 'cr'"
OUT_OF_BAND_BUCKETS_SQL = f"SELECT * FROM ({ALERT_HISTORY_SQL}) WHERE is_alert"
SERIES_PREVIOUS_SQL = f"""
SELECT metric, segment, ts, value, lag(value) OVER (PARTITION BY metric, segment ORDER BY ts) AS previous
FROM ({_STORED})
"""


# Each point joined with all values of its pool.
SERIES_SEASONAL_ALERTS_SQL = f"""
WITH s AS ({_STORED}),
p AS (SELECT s.metric, s.segment, s.ts, any_value(s.value) AS value, count(o.value) AS pool_size,
             quantile_cont(o.value, 0.25) AS q25, quantile_cont(o.value, 0.75) AS q75,
             CASE WHEN s.metric = 'cr' THEN 3 ELSE 4 END AS a, CASE WHEN s.metric = 'cr' THEN 7 ELSE 4 END AS n
      FROM s LEFT JOIN s o ON o.metric = s.metric AND o.segment = s.segment AND hour(o.ts) = hour(s.ts)
           AND CAST(o.ts AS DATE) BETWEEN CAST(s.ts AS DATE) - 28 AND CAST(s.ts AS DATE) - 1
      GROUP BY s.metric, s.segment, s.ts),
b AS (SELECT metric, segment, ts, value, pool_size, CASE WHEN pool_size >= n THEN q25 END AS q25,
             CASE WHEN pool_size >= n THEN q75 END AS q75, CASE WHEN pool_size >= n THEN q25 - a * (q75 - q25) END AS low,
             CASE WHEN pool_size >= n THEN q75 + a * (q75 - q25) END AS up FROM p)
SELECT *, {_ALERT_SQL} AS is_alert FROM b
"""


def _backtest_sql() -> str:
    parts = []
    for n in (4, 7, 12):
        frame = f"OVER (PARTITION BY metric, segment ORDER BY ts ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"
        for a in (2, 3, 4, 5):
            parts.append(f"""
SELECT metric, {a} AS a, {n} AS n, count(*) FILTER (WHERE value IS NOT NULL AND up IS NOT NULL) AS points,
       count(*) FILTER (WHERE {_ALERT_SQL}) AS alerts, count(DISTINCT segment) FILTER (WHERE {_ALERT_SQL}) AS segments
FROM (SELECT *, CASE WHEN metric = 'cr' THEN avg(u) OVER w2 ELSE avg(u) OVER w1 END AS up,
             CASE WHEN metric = 'cr' THEN avg(l) OVER w2 ELSE avg(l) OVER w1 END AS low
      FROM (SELECT *, q75 + {a} * (q75 - q25) AS u, q25 - {a} * (q75 - q25) AS l
            FROM (SELECT *, CASE WHEN count(value) {frame} = {n} THEN quantile_cont(value, 0.25) {frame} END AS q25,
                         CASE WHEN count(value) {frame} = {n} THEN quantile_cont(value, 0.75) {frame} END AS q75
                  FROM ({_STORED})))
      WINDOW w1 AS (PARTITION BY metric, segment ORDER BY ts ROWS BETWEEN {n} PRECEDING AND CURRENT ROW),
             w2 AS (PARTITION BY metric, segment ORDER BY ts ROWS BETWEEN {2 * n} PRECEDING AND CURRENT ROW))
GROUP BY metric""")
    return " UNION ALL ".join(parts)


DETECTOR_BACKTEST_SQL = _backtest_sql()
