"""Parsing archived extract bodies: every line is a header, a parsed row or a
reject, and the merge keeps only the latest fetch of each user-day.

The bodies below are made up for the test, including the error and HTML
bodies and the corrupted lines."""

from __future__ import annotations

import datetime as dt

import pytest

from feedpulse import schemas
from feedpulse.operators import extracts
from feedpulse.sources import exports

FEED_HEADER = "\t".join(exports.FEED_FIELDS)
MSG_HEADER = "\t".join(exports.MESSAGE_FIELDS)
EARLY, LATE = dt.datetime(2025, 2, 12, 19, 0), dt.datetime(2025, 2, 12, 20, 0)


def body(response_id, kind, fetched_at, lines):
    return [(response_id, kind, fetched_at, i + 1, line) for i, line in enumerate(lines)]


@pytest.fixture(scope="module")
def classified(spark):
    rows = []
    rows += body(1, "feed", EARLY, [
        FEED_HEADER + "\r",
        "10\t2025-02-11\t0\t41\tAndroid\t3\t23\r",          # good, CR ending
        "11\t2025-02-11\t\\N\t\\N\tiOS\\tx\\\\n\t1\t2",        # NULLs and escapes
        "12\t2025-02-11\t0\t41\tAndroid\t3",                 # too few fields
        "13\t2025-02-11\t0\t41\tAndroid\t-3\t23",            # negative count
        "14\t2025-02-30\t0\t41\tAndroid\t3\t23",             # impossible date
        "99999999999999999999\t2025-02-11\t0\t41\tAndroid\t3\t23",  # overflows 64 bits
        "",
    ])
    rows += body(2, "feed", LATE, [FEED_HEADER, "10\t2025-02-11\t1\t42\tiOS\t5\t6", ""])   # retry, later
    rows += body(3, "message", EARLY, [MSG_HEADER, "10\t4\t2\t1\t1\t\\N\tiOS\t\\N\t2025-02-11",
                                       "20\t1\t1\t0\t0\t1\tAndroid\t33\t2025-02-11\textra"])
    rows += body(4, "feed", EARLY, ["Code: 241. DB::Exception: Memory limit exceeded", "second line"])
    rows += body(5, "message", EARLY, ["<html><body>502 Bad Gateway</body></html>"])
    df = spark.createDataFrame(rows, schemas.EXPORT_LINES)
    return {(r.response_id, r.line_no): r for r in exports.classify_lines(df).collect()}


def test_statuses(classified):
    status = {k: r.status for k, r in classified.items()}
    assert status == {
        (1, 1): "header", (1, 2): "row", (1, 3): "row", (1, 4): "field_count", (1, 5): "bad_value",
        (1, 6): "bad_value", (1, 7): "bad_value", (1, 8): "empty",
        (2, 1): "header", (2, 2): "row", (2, 3): "empty",
        (3, 1): "header", (3, 2): "row", (3, 3): "field_count",
        (4, 1): "not_data", (4, 2): "not_data", (5, 1): "not_data",
    }


def test_typed_fields(classified):
    r = classified[(1, 3)]
    assert (r.user_id, r.gender, r.age, r.os, r.likes, r.views) == (11, None, None, "iOS\tx\\n", 1, 2)
    m = classified[(3, 2)]
    assert (m.kind, m.user_id, m.messages_sent, m.users_sent, m.gender, m.os, m.likes) == \
        ("message", 10, 4, 2, None, "iOS", None)
    assert classified[(1, 2)].event_date == dt.date(2025, 2, 11)


def test_merge_keeps_latest_fetch(spark, classified):
    parsed = spark.createDataFrame([r for r in classified.values() if r.status == "row"])
    merged = {r.user_id: r for r in extracts.merge(exports.parsed_rows(parsed)).collect()}
    assert set(merged) == {10, 11}
    ten = merged[10]
    assert (ten.likes, ten.views, ten.gender, ten.age, ten.os) == (5, 6, 1, 42, "iOS")
    assert (ten.messages_sent, ten.users_sent, ten.messages_received, ten.users_received) == (4, 2, 1, 1)
    assert (merged[11].messages_sent, merged[11].gender) == (0, None)


def test_unescape_is_single_pass(spark):
    df = spark.createDataFrame([("a\\\\tb",), ("a\\tb",), ("a\\\\\\nb",)], "s string")
    got = [r[0] for r in df.select(exports.unescape(df.s)).collect()]
    assert got == ["a\\tb", "a\tb", "a\\\nb"]
