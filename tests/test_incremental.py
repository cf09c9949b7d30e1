"""The user-day table kept up to date run by run, and audiences estimated from daily sketches."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from compare import duck
from feedpulse.plans import audience, user_day
from feedpulse.sources import sinks


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _written(store):
    return {day: max(os.path.getmtime(f"{store}/user_day/{day}/{f}") for f in os.listdir(f"{store}/user_day/{day}"))
            for day in os.listdir(f"{store}/user_day") if day.startswith("event_date=")}


def test_single_runs_equal_catching_up(spark, sf0001, monkeypatch):
    days = ("2025-03-27", "2025-03-30")
    want = sorted(map(tuple, user_day.user_day_incremental(spark, sf0001, *days, "2025-04-02 19:00:00", _fresh()).collect()))
    store = _fresh()
    untouched = []
    for n in range(7):
        run = dt.datetime(2025, 3, 27, 19) + dt.timedelta(days=n)
        before = _written(store) if n else {}
        if n == 3:  # a run that stops before it has stored how far it read
            with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
                patch.setattr(sinks, "store_mark", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
                user_day.refresh_user_days(spark, sf0001, store, run, *days)
        rows = user_day.refresh_user_days(spark, sf0001, store, run, *days)
        after = _written(store)
        refreshed = {f"event_date={r[0]}" for r in rows.where(rows["refreshed_at"] == run).select("event_date").distinct().collect()}
        assert {day for day in after if after[day] != before.get(day)} == refreshed
        untouched += [day for day in after if day not in refreshed]
    assert sorted(map(tuple, rows.collect())) == want
    assert untouched


def test_overlap_of_every_span(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = {(r[0], r[1]): r[2:] for r in audience.audience_overlap(spark, folder, store=_fresh()).collect()}
    assert len(found) == 465
    con = duck(folder)
    for first, last in ((1, 1), (1, 30), (5, 6), (12, 25), (30, 30)):
        a, b = dt.date(2025, 3, first), dt.date(2025, 3, last)
        where = f"WHERE CAST(time AS DATE) BETWEEN DATE '{a}' AND DATE '{b}'"
        exact = con.execute(f"""WITH f AS (SELECT DISTINCT user_id FROM feed_actions {where}),
            m AS (SELECT DISTINCT user_id FROM message_actions {where})
            SELECT (SELECT count(*) FROM f), (SELECT count(*) FROM m), (SELECT count(*) FROM f JOIN m USING (user_id))""").fetchone()
        assert found[a, b] == pytest.approx(exact, rel=0.05)


def test_spans_without_rows_are_zero(spark, sf0001):
    found = audience.audience_overlap(spark, sf0001, "2031-01-01", "2031-01-02", _fresh()).collect()
    assert [tuple(r)[2:] for r in found] == [(0.0, 0.0, 0.0)] * 3
