"""Approximate distinct users stay within 5% of the exact counts on every
row, and an empty day or bucket is exactly 0."""

from __future__ import annotations

import os

import pytest

from compare import duck
from feedpulse.plans import alerts, report

EXACT_DAILY = """
WITH cal AS (SELECT CAST(d AS DATE) AS date FROM generate_series(DATE '2025-03-01', DATE '2025-03-30', INTERVAL 1 DAY) t(d)),
f AS (SELECT CAST(time AS DATE) AS date, count(DISTINCT user_id) AS n FROM feed_actions GROUP BY 1),
m AS (SELECT CAST(time AS DATE) AS date, count(DISTINCT user_id) AS n FROM message_actions GROUP BY 1)
SELECT 'feed' AS service, cal.date, coalesce(f.n, 0) AS n FROM cal LEFT JOIN f USING (date)
UNION ALL SELECT 'messenger', cal.date, coalesce(m.n, 0) FROM cal LEFT JOIN m USING (date)
"""

EXACT_BUCKETS = """
WITH f AS (SELECT time_bucket(INTERVAL 15 MINUTE, time) AS ts, count(DISTINCT user_id) AS nf FROM feed_actions
           WHERE time >= TIMESTAMP '2025-03-01' AND time < TIMESTAMP '2025-03-31' GROUP BY 1),
m AS (SELECT time_bucket(INTERVAL 15 MINUTE, time) AS ts, count(DISTINCT user_id) AS nm FROM message_actions
      WHERE time >= TIMESTAMP '2025-03-01' AND time < TIMESTAMP '2025-03-31' GROUP BY 1)
SELECT ts, coalesce(nf, 0) AS nf, coalesce(nm, 0) AS nm FROM f FULL JOIN m USING (ts)
"""


def within(estimate: float, exact: int) -> bool:
    if exact == 0:
        return estimate == 0
    return abs(estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_daily_users_estimate(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    exact = {(s, d): n for s, d, n in duck(folder).execute(EXACT_DAILY).fetchall()}
    got = {(r.service, r.date): r.users_estimate for r in report.dau_approx(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(within(got[k], exact[k]) for k in exact)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_bucket_users_estimate(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    exact = {ts: (nf, nm) for ts, nf, nm in duck(folder).execute(EXACT_BUCKETS).fetchall()}
    got = {r.ts: (r.user_feed_estimate, r.user_message_estimate)
           for r in alerts.intraday_users_approx(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(within(got[t][0], exact[t][0]) and within(got[t][1], exact[t][1]) for t in exact)
