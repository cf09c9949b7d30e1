"""Rebuild per-user daily rows from parsed extract responses.

Retried bodies repeat rows under new response ids, so for each kind and
(event_date, user_id) only the row of the latest fetch counts (ties to the
larger response_id, then the smaller line_no).  The pick is a ``max`` over a
struct ordered by exactly those keys, and the feed and message picks of a
user-day are taken in the same aggregation: one shuffle, map-side partial
aggregation, and no window that would gather a hot key in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.schemas import MEASURES

_PAYLOAD = ["gender", "age", "os", *MEASURES]


def merge(parsed: DataFrame) -> DataFrame:
    """One user-day row per (event_date, user_id) kept in either kind.

    likes and views come from the feed row, the message counts from the
    message row, 0 where that kind has no row; each attribute comes from the
    feed row if non-NULL there, else from the message row.
    """
    def latest(kind: str):
        ranked = F.struct(F.col("fetched_at"), F.col("response_id"), (-F.col("line_no")).alias("neg_line"),
                          *[F.col(c) for c in _PAYLOAD])
        return F.max(F.when(F.col("kind") == kind, ranked))

    picked = (parsed.groupBy("event_date", "user_id")
              .agg(latest("feed").alias("f"), latest("message").alias("m")))
    zero = F.lit(0).cast("bigint")
    return picked.select(
        "user_id", "event_date",
        *[F.coalesce(F.col(f"f.{a}"), F.col(f"m.{a}")).alias(a) for a in ("gender", "age", "os")],
        *[F.coalesce(F.col(f"f.{m}"), zero).alias(m) for m in ("likes", "views")],
        *[F.coalesce(F.col(f"m.{m}"), zero).alias(m)
          for m in ("messages_sent", "users_sent", "messages_received", "users_received")])
