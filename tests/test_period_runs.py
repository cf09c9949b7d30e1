"""Runs replayed over a period against the same runs made one by one, and alerts by slice."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedpulse.functions.timeframes import BUCKET, covering_ranges
from feedpulse.operators import anomaly
from feedpulse.plans import alerts, outbox, report

# Just after midnight, at the digest's hour, and times of the day between; the last ones lie beyond the logs.
INSTANTS = ["2025-03-01 00:05:00", "2025-03-05 00:05:00", "2025-03-05 00:20:00", "2025-03-12 23:50:00", "2025-03-13 09:35:00",
            "2025-03-20 19:00:00", "2025-03-30 14:50:00", "2025-03-31 00:05:00", "2025-03-31 19:00:00"]


def test_replayed_runs_equal_single_runs(spark, sf001):
    replayed = outbox.period_candidates(spark, sf001).cache()
    for as_of in INSTANTS:
        job = report.daily_digest(spark, sf001, as_of) if as_of.endswith("19:00:00") else \
            alerts.alert_outbox_rows(alerts.live_alerts(spark, sf001, as_of), as_of)
        at = dt.datetime.fromisoformat(as_of)
        assert sorted(map(tuple, replayed.where(F.col("as_of") == at).collect())) == sorted(map(tuple, job.collect())), as_of


def test_outage_alerts_again_in_every_run(spark):
    """A made-up series that jumps and then stops: each run of that day and the next repeats the alert."""
    start = dt.datetime(2025, 3, 1, 12)
    values = [*([10.0, 11.0] * 8), 500.0]
    rows = [("views", start + n * BUCKET, v) for n, v in enumerate(values)]
    found = anomaly.replayed_alerts(spark.createDataFrame(rows, "metric string, ts timestamp_ntz, value double"))
    closed = rows[-1][1] + BUCKET
    runs = [r["as_of"] for r in found.where("value = 500").orderBy("as_of").collect()]
    assert runs[0] == closed + dt.timedelta(minutes=5)
    assert runs[-1] == dt.datetime(2025, 3, 2, 23, 50)
    assert len(runs) == (dt.datetime(2025, 3, 3) - closed) // BUCKET


def test_slices_add_up_to_the_alert(spark, sf001):
    found = alerts.out_of_band_buckets(spark, sf001).where("metric in ('views', 'likes', 'message')")
    totals = alerts.alert_drilldown(spark, sf001).groupBy("metric", "ts", "dimension").agg(F.sum("value").alias("total"))
    joined = found.join(totals, ["metric", "ts"])
    assert joined.count() == 3 * found.count() > 0
    assert joined.where("total != value").count() == 0


@pytest.mark.parametrize("most", [1, 2, 3, 64])
def test_covering_ranges(most):
    start = dt.datetime(2025, 3, 1)
    buckets = [start + n * BUCKET for n in (0, 1, 2, 9, 10, 40, 42, 43, 90)]
    ranges = covering_ranges(buckets, most)
    assert len(ranges) <= most
    assert all(sum(a <= b < e for a, e in ranges) == 1 for b in buckets)
    assert covering_ranges([]) == []
    if most == 64:
        assert sum((e - a) // BUCKET for a, e in ranges) == len(buckets)
