"""Side effects of the jobs: what they store, and that reruns store nothing
twice (or, for the append-only load, exactly once more)."""

from __future__ import annotations

import glob
import os
import tempfile

from pyspark.sql import functions as F

from feedpulse import schemas
from feedpulse.operators import anomaly
from feedpulse.plans import alerts, ingest, report, stored, user_day
from feedpulse.session import shared_dir, source_tag
from feedpulse.sources import sinks, tables


def fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def outbox_of(spark, data_dir):
    return spark.read.parquet(shared_dir(spark, "outbox", source_tag(data_dir)))


def test_daily_report_stores_digest_once_and_trends(spark, sf001):
    store = fresh()
    first = report.daily_report(spark, sf001, store=store).collect()
    report.daily_report(spark, sf001, store=store)
    assert len(first) == 6
    digests = outbox_of(spark, sf001).where(F.col("kind") == "digest").collect()
    assert len([d for d in digests if d.as_of.isoformat(sep=" ") == "2025-03-30 14:50:00"]) == 1
    trends = spark.read.parquet(f"{store}/trends/as_of=20250330T145000")
    assert trends.count() == 7


def test_alert_check_stores_texts_once_and_charts(spark, sf001):
    store = fresh()
    found = alerts.alert_check(spark, sf001, store=store).collect()
    alerts.alert_check(spark, sf001, store=store)
    texts = outbox_of(spark, sf001).where(F.col("kind") == "alert").collect()
    for row in found:
        assert len([t for t in texts if t.metric == row.metric and t.text == row.text]) == 1
    charts = spark.read.parquet(f"{store}/charts/as_of=20250330T145000")
    assert {r.metric for r in charts.select("metric").distinct().collect()} == {r.metric for r in found}


def test_daily_load_replaces_its_day_and_exports_slices(spark, sf001):
    store, export = fresh(), fresh()
    first = user_day.user_day_daily_load(spark, sf001, store=store, export=export).count()
    again = user_day.user_day_daily_load(spark, sf001, store=store, export=export).count()
    assert first == again > 0
    for dim in ("gender", "os", "age"):
        files = glob.glob(os.path.join(local(export), f"dimension={dim}", "*.csv"))
        assert files
        with open(files[0], encoding="utf-8") as handle:
            assert handle.readline().rstrip("\n").split("\t")[:2] == ["event_date", "value"]


def test_backfill_over_overlapping_ranges_equals_one_run(spark, sf001):
    store = fresh()
    user_day.user_day_backfill(spark, sf001, store=store)
    once = sorted(sinks.read_day_partitions(spark, store, schemas.USER_DAY).collect())
    user_day.user_day_backfill(spark, sf001, "2025-03-10", "2025-03-20", store=store)
    after = sorted(sinks.read_day_partitions(spark, store, schemas.USER_DAY).collect())
    assert once == after and once


def test_upsert_and_dedupe_are_idempotent(spark, sf001):
    for job in (stored.user_day_upsert, stored.user_day_dedupe):
        store = fresh()
        first = sorted(job(spark, sf001, store=store).collect())
        second = sorted(job(spark, sf001, store=store).collect())
        assert first == second


def test_ingest_accounts_for_every_row(spark, sf001):
    store = fresh()
    root = ingest.load_feed_log(spark, sf001, store=store)
    clean = ingest.read_clean(spark, root, ingest.FEED_COLUMNS).count()
    quarantined = ingest.read_quarantine(spark, root, ingest.FEED_COLUMNS).count()
    assert clean + quarantined == tables.feed_actions(spark, sf001).count()
    ingest.load_feed_log(spark, sf001, store=store)
    assert ingest.read_clean(spark, root, ingest.FEED_COLUMNS).count() == clean


EMPTY_AS_OF = "2031-01-05 10:00:00"  # far past the logs: every period is empty


def test_jobs_on_a_period_without_rows(spark, sf001):
    assert user_day.user_day_daily_load(spark, sf001, EMPTY_AS_OF, store=fresh(), export=fresh()).count() == 0
    assert alerts.alert_check(spark, sf001, EMPTY_AS_OF, store=fresh()).count() == 0
    assert alerts.alert_bands(spark, sf001, EMPTY_AS_OF).count() == 0
    rows = {r.metric: (r.value, r.week_ago) for r in report.daily_report(spark, sf001, EMPTY_AS_OF, store=fresh())
            .collect()}
    assert rows["cr"] == (None, None) and rows["views"] == (0.0, 0.0) and len(rows) == 6
    assert [r.users for r in report.dau(spark, sf001, EMPTY_AS_OF).collect()] == [0, 0, 0, 0]
    text = report.daily_digest(spark, sf001, EMPTY_AS_OF).first().text
    assert "CR: n/a (n/a)" in text and "Views: 0 (0)" in text


def test_daily_load_empties_a_day_that_lost_its_rows(spark, sf001):
    store = fresh()
    user_day.user_day_daily_load(spark, sf001, store=store, export=fresh())
    # The same day recomputed from logs that no longer hold it must not keep the old rows.
    empty_logs = fresh()
    for name, schema in (("feed_actions", schemas.FEED_ACTIONS), ("message_actions", schemas.MESSAGE_ACTIONS)):
        spark.createDataFrame([], schema).write.parquet(f"{empty_logs}/{name}.parquet")
    assert user_day.user_day_daily_load(spark, empty_logs, store=store, export=fresh()).count() == 0


def test_alert_check_takes_channel_suffix_and_settings(spark, sf001):
    outbox = fresh() + "/outbox"
    # A negative width turns the band inside out, so every likes bucket with any spread alerts.
    found = alerts.alert_check(spark, sf001, store=fresh(), outbox=outbox, channel="night-shift", suffix="\nsee charts",
                               presets={"likes": anomaly.Preset(-50.0, 4, 8), "cr": anomaly.RATIO_PRESET}).collect()
    assert "likes" in {row.metric for row in found}
    texts = spark.read.parquet(outbox).collect()
    assert {t.channel for t in texts} == {"night-shift"}
    assert all(t.text.endswith("%\nsee charts") for t in texts)
