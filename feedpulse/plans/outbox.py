"""The outbox: texts the report and alert bots are to post.

A candidate text is keyed by (channel, kind, as_of, metric).  It is pending
unless a text with the same key was already posted (``sent_messages``), and
it is appended to the outbox table at most once, however often the job runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse import schemas
from feedpulse.functions.timeframes import floor_bucket, ntz, report_day
from feedpulse.operators import anomaly, intraday, kpis
from feedpulse.plans import alerts, report
from feedpulse.plans.defaults import DEFAULT_AS_OF, DEFAULT_LAST_RUN, DEFAULT_START
from feedpulse.session import reliable_checkpoint, shared_dir, source_tag
from feedpulse.sources import sinks, tables


def outbox_path(spark: SparkSession, data_dir: str) -> str:
    return shared_dir(spark, "outbox", source_tag(data_dir))


def run_candidates(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The run's digest row and one row per alerting metric."""
    digest = report.daily_digest(spark, data_dir, as_of)
    alert_rows = alerts.alert_outbox_rows(alerts.live_alerts(spark, data_dir, as_of), as_of)
    return digest.unionByName(alert_rows)


def outbox_append(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, outbox: str | None = None) -> DataFrame:
    """Append the run's texts not yet posted to the outbox and return them.

    The returned rows are those whose key matches no posted text; texts are
    not compared.  Rows already in the outbox are not appended again, so a
    rerun with the same as_of adds nothing.
    """
    pending = sinks.not_posted(run_candidates(spark, data_dir, as_of), tables.sent_messages(spark, data_dir))
    pending = reliable_checkpoint(sinks.conform(pending, schemas.OUTBOX))
    sinks.append_outbox(pending, outbox or outbox_path(spark, data_dir), schemas.OUTBOX)
    return pending


def period_candidates(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_LAST_RUN,
                      digest_time: str = "19:00:00") -> DataFrame:
    """The texts of every run from ``start`` to ``end``: a digest a day, and an alert check after each bucket.

    All runs see the logs as they are now.  One bucket table and one KPI history serve them all.
    """
    feed, messages = tables.feed_actions(spark, data_dir), tables.message_actions(spark, data_dir)
    in_period = F.col("as_of").between(ntz(start), ntz(end))
    series = intraday.to_long(intraday.intraday_metrics(feed, messages, report_day(start), floor_bucket(end)))
    found = anomaly.replayed_alerts(series)
    alert_rows = found.select(F.lit(alerts.ALERT_CHANNEL).alias("channel"), F.lit("alert").alias("kind"), "as_of", "metric",
                              anomaly.alert_text(F.col("metric"), F.col("value"), F.col("deviation")).alias("text"))
    history = kpis.kpi_history(spark, feed, messages, report_day(start), report_day(end))
    run = F.date_add("report_date", 1).cast("timestamp_ntz") + F.expr(f"interval '{digest_time}' hour to second")
    return kpis.digest_texts(history, run).unionByName(alert_rows).where(in_period)


def outbox_pending(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_LAST_RUN) -> DataFrame:
    """The texts of a period's runs that were never posted, for the bots to catch up on."""
    return sinks.not_posted(period_candidates(spark, data_dir, start, end), tables.sent_messages(spark, data_dir))


# SQL statements of the same results over the raw tables, for the default parameters.
OUTBOX_APPEND_SQL = f"""
WITH cand AS (
  SELECT channel, kind, as_of, metric, text FROM ({report.DAILY_DIGEST_SQL})
  UNION ALL
  SELECT 'ops-alerts', 'alert', TIMESTAMP '2025-03-30 14:50:00', metric, text FROM ({alerts.ALERT_CHECK_SQL}))
SELECT * FROM cand c
WHERE NOT EXISTS (SELECT 1 FROM sent_messages s WHERE s.channel = c.channel AND s.kind = c.kind
                  AND s.as_of = c.as_of AND s.metric IS NOT DISTINCT FROM c.metric)
"""

# Every run judged on its own copy of the buckets that it sees.
_RUNS_SQL = f"""
SELECT r.as_of, l.* FROM (SELECT unnest(generate_series(TIMESTAMP '2025-03-01 00:05:00', TIMESTAMP '2025-03-31 18:50:00',
                                                        INTERVAL 15 MINUTE)) AS as_of) r
JOIN ({alerts.long_sql(alerts.intraday_sql('2025-02-28 00:00:00', '2025-03-31 18:45:00'))}) l
  ON l.ts >= date_trunc('day', r.as_of) - INTERVAL 1 DAY AND l.ts < r.as_of - INTERVAL 5 MINUTE
"""
OUTBOX_PENDING_SQL = f"""
WITH cand AS (
  SELECT channel, kind, as_of, metric, text FROM ({report.DIGESTS_SQL})
  UNION ALL
  SELECT 'ops-alerts', 'alert', as_of, metric, text
  FROM ({alerts.alert_texts_sql(alerts.bands_sql(_RUNS_SQL, ['as_of', 'metric'], anomaly.CENTRED), 'as_of, metric')}))
SELECT * FROM cand c
WHERE NOT EXISTS (SELECT 1 FROM sent_messages s WHERE s.channel = c.channel AND s.kind = c.kind
                  AND s.as_of = c.as_of AND s.metric IS NOT DISTINCT FROM c.metric)
"""
