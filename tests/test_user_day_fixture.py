"""The user-day table, the daily report and its digest on a hand-built day
with edge cases: midnight edges, receive-only users, repeated pairs, a NULL
receiver, a self-message and action spellings that count nowhere."""

from __future__ import annotations

import datetime as dt

import pytest

from feedpulse import schemas
from feedpulse.operators import activity, kpis, slices

D = dt.date(2025, 3, 29)
AS_OF = "2025-03-30 14:50:00"


def ts(text):
    return dt.datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def logs(spark):
    landed = ts("2025-03-30 00:00:00")
    feed = [
        (1, "view", ts("2025-03-22 10:00:00"), 0, 20, "iOS", landed),   # week-earlier day
        (1, "view", ts("2025-03-29 00:00:00"), 0, 20, "iOS", landed),   # first instant of D
        (1, "view", ts("2025-03-29 00:14:59"), 0, 20, "iOS", landed),
        (1, "like", ts("2025-03-29 00:15:00"), 0, 20, "iOS", landed),
        (2, "view", ts("2025-03-29 23:59:59"), 1, 30, "Android", landed),  # last second of D
        (2, "view", ts("2025-03-30 00:00:00"), 1, 30, "Android", landed),  # outside D
        (2, "Like", ts("2025-03-29 12:00:00"), 1, 30, "Android", landed),  # spelling counts nowhere
        (2, None, ts("2025-03-29 12:01:00"), None, None, None, landed),    # NULL action
    ]
    messages = [
        (1, 2, ts("2025-03-29 09:00:00"), 0, 20, "iOS", landed),
        (1, 2, ts("2025-03-29 09:05:00"), 0, 20, "iOS", landed),   # repeated pair
        (1, 4, ts("2025-03-29 09:10:00"), 0, 20, "iOS", landed),   # user 4 appears nowhere else
        (3, 1, ts("2025-03-29 10:00:00"), 1, 40, "iOS", landed),   # user 3 only sends
        (5, None, ts("2025-03-29 11:00:00"), 0, 50, "ios", landed),  # NULL receiver
        (6, 6, ts("2025-03-29 11:30:00"), 1, 60, "iOS", landed),   # self-message
    ]
    return (spark.createDataFrame(feed, schemas.FEED_ACTIONS),
            spark.createDataFrame(messages, schemas.MESSAGE_ACTIONS))


EXPECTED = {
    # user: gender, age, os, likes, views, sent, users_sent, received, users_received
    1: (0, 20, "iOS", 1, 2, 3, 2, 1, 1),
    2: (1, 30, "Android", 0, 1, 0, 0, 2, 1),
    3: (1, 40, "iOS", 0, 0, 1, 1, 0, 0),
    4: (None, None, None, 0, 0, 0, 0, 1, 1),
    5: (0, 50, "ios", 0, 0, 1, 0, 0, 0),
    6: (1, 60, "iOS", 0, 0, 1, 1, 1, 1),
}


def test_user_day_rows(logs):
    feed, messages = logs
    rows = activity.user_day(feed, messages, D, D).collect()
    got = {r.user_id: (r.gender, r.age, r.os, r.likes, r.views, r.messages_sent, r.users_sent,
                       r.messages_received, r.users_received) for r in rows}
    assert got == EXPECTED
    assert {r.event_date for r in rows} == {D}


def test_message_side_matches_user_day(logs):
    _, messages = logs
    rows = {r.user_id: r for r in activity.message_user_day(messages, D).collect()}
    assert set(rows) == {1, 2, 3, 4, 5, 6}
    assert rows[4].gender is None and rows[4].messages_received == 1
    assert sum(r.messages_sent for r in rows.values()) == 6
    assert sum(r.messages_received for r in rows.values()) == 5


def test_slices_add_up_to_day_totals(logs):
    feed, messages = logs
    days = activity.user_day(feed, messages, D, D)
    long = slices.slices_long(days).collect()
    for dim in ("gender", "os", "age"):
        part = [r for r in long if r.dimension == dim]
        assert sum(r.messages_sent for r in part) == 6
        assert sum(r.users_sent for r in part) == 4
    nulls = [r for r in long if r.dimension == "gender" and r.value is None]
    assert len(nulls) == 1 and nulls[0].messages_received == 1


def test_daily_report_and_digest(spark, logs):
    feed, messages = logs
    report = kpis.daily_report(spark, feed, messages, AS_OF)
    got = {r.metric: (r.position, r.value, r.week_ago) for r in report.collect()}
    assert got == {
        "dau_messenger": (1, 4.0, 0.0), "dau_feed": (2, 2.0, 1.0), "likes": (3, 1.0, 0.0),
        "views": (4, 3.0, 1.0), "cr": (5, 0.33, 0.0), "messages": (6, 6.0, 0.0),
    }
    text = kpis.digest_text(report, AS_OF).first().text
    assert text == ("Report for 2025-03-29:\nWeek-earlier values in brackets.\n\n"
                    "Messenger DAU: 4 (0)\nFeed DAU: 2 (1)\nLikes: 1 (0)\nViews: 3 (1)\n"
                    "CR: 0.33 (0.0)\nMessages: 6 (0)\n")


def test_cr_is_null_without_views(spark, logs):
    feed, messages = logs
    history = kpis.kpi_history(spark, feed, messages, "2025-03-20", "2025-03-21")
    rows = [r for r in history.collect() if r.metric == "cr"]
    assert len(rows) == 2 and all(r.value is None and r.week_ago is None for r in rows)
    assert len(history.collect()) == 12
