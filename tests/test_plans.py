"""Plan shape: time filters reach the Parquet scan, scans read only the
columns a job needs, and no job runs Python per row or funnels a window
through a single partition."""

from __future__ import annotations

import pytest

from feedpulse.plans import alerts, report, stored, user_day


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_is_pushed_to_the_scan(spark, sf001):
    plan = plan_of(user_day.feed_per_user(spark, sf001))
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time,2025-03-29T00:00)" in plan \
        or "GreaterThanOrEqual(time,2025-03-29T00:00)" in plan
    assert "LessThan(time,2025-03-30T00:00)" in plan
    assert "ReadSchema: struct<user_id:bigint,action:string,time:timestamp_ntz,gender:int,age:int,os:string>" in plan


def test_user_day_scans_each_log_once(spark, sf001):
    plan = plan_of(user_day.user_day_rows(spark, sf001, "2025-03-29", "2025-03-29"))
    assert plan.count("FileScan parquet") == 2
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan


JOBS = [
    lambda s, d: user_day.user_day_rows(s, d, "2025-03-01", "2025-03-30"),
    report.daily_report_rows, report.kpi_daily_history, report.weekly_trends,
    alerts.alert_bands, alerts.alert_history, alerts.series_bands, alerts.series_alert_latest,
    stored.user_day_loaded_audit, stored.user_day_typed,
]


@pytest.mark.parametrize("job", JOBS)
def test_no_python_and_no_single_partition(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan
    assert "SinglePartition" not in plan


def _bottom_aggregate(plan: str) -> str:
    """The aggregate operator closest to the scan (the last one printed)."""
    kinds = ("SortAggregate", "ObjectHashAggregate", "HashAggregate")
    positions = {k: plan.rfind(k) for k in kinds}
    if positions["HashAggregate"] >= 0 and positions["HashAggregate"] == positions["ObjectHashAggregate"] + 6:
        positions["HashAggregate"] = -1
    return max(positions, key=positions.get)


@pytest.mark.parametrize("job", [
    lambda s, d: user_day.user_day_rows(s, d, "2025-03-29", "2025-03-29"),
    user_day.feed_per_user, user_day.sent_per_user, report.daily_report_rows, alerts.alert_history,
])
def test_raw_rows_meet_a_hash_aggregate(spark, sf001, job):
    assert _bottom_aggregate(plan_of(job(spark, sf001))) == "HashAggregate"


def test_kpi_history_scans_each_log_once(spark, sf001):
    assert plan_of(report.kpi_daily_history(spark, sf001)).count("FileScan parquet") == 2


def test_stored_series_are_shuffled_once(spark, sf001):
    assert plan_of(alerts.series_deviation(spark, sf001)).count("Exchange") == 1
