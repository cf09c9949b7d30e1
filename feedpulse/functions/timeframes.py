"""Calendar and clock helpers.

Every job takes its run instant ``as_of`` as a parameter instead of
reading a wall clock, so a rerun of yesterday's job computes yesterday's
numbers.  Day and bucket filters are written as half-open ranges on the raw
timestamp column, which Spark pushes into the Parquet scan as min/max
predicates; wrapping the column in ``to_date`` would hide it from pushdown.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKET = dt.timedelta(minutes=15)
BUCKET_SPEC = "15 minutes"


def as_datetime(value) -> dt.datetime:
    """Accept a datetime, a date or an ISO text and return a naive datetime."""
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value).strip())


def as_date(value) -> dt.date:
    """Accept a date, a datetime or an ISO text and return a date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value).strip()[:10])


def report_day(as_of) -> dt.date:
    """``D``: the day before the day holding ``as_of``."""
    return as_datetime(as_of).date() - dt.timedelta(days=1)


def floor_bucket(instant) -> dt.datetime:
    """Start of the 15-minute bucket holding ``instant`` (aligned to the hour)."""
    t = as_datetime(instant)
    return t.replace(minute=t.minute - t.minute % 15, second=0, microsecond=0)


def ntz(value) -> Column:
    """A TIMESTAMP_NTZ literal; constant-folded, so comparisons stay pushable."""
    return F.lit(as_datetime(value).isoformat(sep=" ")).cast("timestamp_ntz")


def date_lit(value) -> Column:
    """A DATE literal."""
    return F.lit(as_date(value).isoformat()).cast("date")


def time_between(col: Column | str, start, end) -> Column:
    """``start <= col < end`` on a timestamp column."""
    c = F.col(col) if isinstance(col, str) else col
    return (c >= ntz(start)) & (c < ntz(end))


def on_days(col: Column | str, first_day, last_day) -> Column:
    """The timestamp falls on a day from ``first_day`` to ``last_day`` inclusive."""
    first = as_date(first_day)
    after_last = as_date(last_day) + dt.timedelta(days=1)
    return time_between(col, first, after_last)


def on_any_day(col: Column | str, days) -> Column:
    """The timestamp falls on one of ``days`` (an OR of day ranges)."""
    cond = None
    for day in days:
        part = on_days(col, day, day)
        cond = part if cond is None else (cond | part)
    return cond


def bucket_start(col: Column | str) -> Column:
    """Start of the 15-minute bucket holding each timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    return F.window(c, BUCKET_SPEC).start


def hour_minute(col: Column | str) -> Column:
    """24-hour ``HH:mm`` label of a timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "HH:mm")


def date_range(first_day, last_day) -> list[dt.date]:
    """Every day from ``first_day`` to ``last_day`` inclusive."""
    first, last = as_date(first_day), as_date(last_day)
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def covering_ranges(buckets, most: int = 64) -> list[tuple[dt.datetime, dt.datetime]]:
    """At most ``most`` half-open time ranges that cover all the given 15-minute buckets.

    Neighbouring buckets share a range; beyond ``most`` ranges, those with the smallest gaps are joined.
    """
    starts = sorted(set(buckets))
    gaps = sorted((b - a for a, b in zip(starts, starts[1:]) if b - a > BUCKET), reverse=True)
    widest = gaps[most - 1] if len(gaps) >= most else BUCKET
    ranges = []
    for start in starts:
        if ranges and start - ranges[-1][1] <= widest - BUCKET:
            ranges[-1] = (ranges[-1][0], start + BUCKET)
        else:
            ranges.append((start, start + BUCKET))
    return ranges
