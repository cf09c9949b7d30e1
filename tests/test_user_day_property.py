"""The user-day pipeline against a plain-Python count of random small logs
with odd rows: NULL receivers and attributes, self-messages, repeated rows,
action and OS spellings, and events on both sides of midnight."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from feedpulse import schemas
from feedpulse.operators import activity

D = dt.date(2025, 3, 29)
LANDED = dt.datetime(2025, 3, 31)
TIMES = [dt.datetime(2025, 3, 28, 23, 59, 59), dt.datetime(2025, 3, 29, 0, 0), dt.datetime(2025, 3, 29, 12, 0),
         dt.datetime(2025, 3, 29, 23, 59, 59), dt.datetime(2025, 3, 30, 0, 0)]
users = st.integers(1, 5)


def maybe(strategy):
    return st.one_of(st.none(), strategy)


feed_rows = st.lists(st.tuples(users, st.sampled_from(["view", "like", "Like", "view ", "share", None]),
                               st.sampled_from(TIMES), maybe(st.integers(0, 1)), maybe(st.integers(18, 20)),
                               maybe(st.sampled_from(["iOS", "ios", "Android", " iOS"]))), max_size=25)
message_rows = st.lists(st.tuples(users, maybe(users), st.sampled_from(TIMES), maybe(st.integers(0, 1)),
                                  maybe(st.integers(18, 20)), maybe(st.sampled_from(["iOS", "Android "]))),
                        max_size=25)


def smallest(values):
    present = [v for v in values if v is not None]
    return min(present) if present else None


def brute_force(feed, messages):
    feed_day = [r for r in feed if r[2].date() == D]
    msg_day = [r for r in messages if r[2].date() == D]
    out = defaultdict(lambda: {"likes": 0, "views": 0, "sent": 0, "partners_sent": set(), "received": 0,
                               "partners_received": set(), "feed": [], "sent_rows": []})
    for uid, action, _, g, a, os in feed_day:
        u = out[uid]
        u["likes"] += action == "like"
        u["views"] += action == "view"
        u["feed"].append((g, a, os))
    for uid, rid, _, g, a, os in msg_day:
        u = out[uid]
        u["sent"] += 1
        u["sent_rows"].append((g, a, os))
        if rid is not None:
            u["partners_sent"].add(rid)
            r = out[rid]
            r["received"] += 1
            r["partners_received"].add(uid)
    rows = {}
    for uid, u in out.items():
        attrs = []
        for i in range(3):
            from_feed = smallest([x[i] for x in u["feed"]])
            attrs.append(from_feed if from_feed is not None else smallest([x[i] for x in u["sent_rows"]]))
        rows[uid] = (*attrs, u["likes"], u["views"], u["sent"], len(u["partners_sent"]), u["received"],
                     len(u["partners_received"]))
    return rows


@settings(max_examples=20, deadline=None)
@given(feed=feed_rows, messages=message_rows)
def test_user_day_matches_brute_force(spark, feed, messages):
    feed_df = spark.createDataFrame([(*r, LANDED) for r in feed], schemas.FEED_ACTIONS)
    msg_df = spark.createDataFrame([(*r, LANDED) for r in messages], schemas.MESSAGE_ACTIONS)
    got = {r.user_id: (r.gender, r.age, r.os, r.likes, r.views, r.messages_sent, r.users_sent,
                       r.messages_received, r.users_received)
           for r in activity.user_day(feed_df, msg_df, D, D).collect()}
    assert got == brute_force(feed, messages)
