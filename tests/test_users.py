"""Sessions at the edges of the gap, and jobs over users on empty logs and other parameters."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from compare import assert_same, duck
from feedpulse import schemas
from feedpulse.plans import audience, users


def _logs(spark, feed, messages) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(feed, schemas.FEED_ACTIONS).write.parquet(f"{folder}/feed_actions.parquet")
    spark.createDataFrame(messages, schemas.MESSAGE_ACTIONS).write.parquet(f"{folder}/message_actions.parquet")
    return folder


def test_sessions_end_exactly_at_the_gap(spark):
    day = dt.datetime(2025, 3, 5, 23, 50)
    minutes = [0, 7, 16, 26, 35, 35]  # a gap of ten minutes ends a session, nine do not
    feed = [{"user_id": 1, "action": "view", "time": day + dt.timedelta(minutes=m), "ingested_at": day} for m in minutes]
    sent = [{"user_id": 1, "receiver_id": 2, "time": day + dt.timedelta(minutes=44), "ingested_at": day}]
    rows = users.user_sessions(spark, _logs(spark, feed, sent), gap=dt.timedelta(minutes=10)).collect()
    found = sorted(((r["session_start"] - day).seconds // 60, (r["session_end"] - day).seconds // 60, r["events"], r["messages"])
                   for r in rows)
    assert found == [(0, 16, 3, 0), (26, 44, 4, 1)]


def test_empty_logs(spark):
    folder = _logs(spark, [], [])
    assert users.user_sessions(spark, folder).count() == 0
    assert users.user_period_change(spark, folder).count() == 0
    assert users.message_receiver_attributes(spark, folder).count() == 0
    growth = audience.user_growth(spark, folder).collect()
    assert len(growth) == 90 and not any(sum(r[2:]) for r in growth)


def test_periods_may_come_in_any_order_but_not_overlap(spark, sf0001):
    early, late = ("2025-03-01", "2025-03-15"), ("2025-03-16", "2025-03-30")
    turned = users.user_period_change(spark, sf0001, (late, early))
    names = {c: c.replace("_before", "_x").replace("_after", "_before").replace("_x", "_after") for c in turned.columns}
    assert_same(turned.toDF(*names.values()), duck(sf0001), users.USER_PERIOD_CHANGE_SQL)
    with pytest.raises(ValueError, match="overlap"):
        users.user_period_change(spark, sf0001, (early, ("2025-03-15", "2025-03-20")))
