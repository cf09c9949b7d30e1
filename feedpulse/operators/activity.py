"""Per-user daily activity: the user-day table and its building blocks.

The user-day table has one row per (event_date, user_id) for every user who on
that day viewed or liked in the feed, sent a message, or received one.  It is
built in one aggregation pipeline over both logs rather than as three
aggregates glued by outer joins:

1. each message row is emitted twice, once for its sender (role ``s``) and
   once for its receiver (role ``r``); feed rows get role ``f``;
2. rows are pre-aggregated by (event_date, user, role, partner), which also
   yields each distinct partner once;
3. a second aggregation by (event_date, user) counts partners and sums the
   counts per role.

Both steps are ordinary aggregates with map-side partial aggregation, so a
hot user (a load-test account with a tenth of all rows) is collapsed before
the shuffle, and the partner-level step spreads that user's partners over all
reducers.  Each log is scanned once and there is no join.

The text attribute ``os`` is kept out of the aggregation buffers of the first
step: a text ``min`` cannot be updated in place, which would make Spark sort
every raw row before aggregating.  Instead ``os`` is part of the first step's
grouping key (feed rows carry it; each sent message adds a role ``S`` row that
only carries it), so the raw rows meet a hash aggregate and the text ``min``
runs in the second step over the far smaller pair rows.  The per-user building
blocks (feed, sent, received) are the same pipeline over one log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.timeframes import on_days

LIKE = "like"
VIEW = "view"


def _is_action(name: str) -> Column:
    # Exact match: case and surrounding spaces matter for the counters.
    return F.col("action") == F.lit(name)


def feed_per_user(feed: DataFrame, day) -> DataFrame:
    """Likes and views per user on ``day``, with the user's attributes.

    Attributes are the smallest non-NULL value over the user's rows of the day
    (``os`` in binary string order), a repeatable stand-in for "any value".
    """
    return user_day(feed, None, day, day).select(
        "user_id", "event_date", "gender", "age", "os", "likes", "views")


def sent_per_user(messages: DataFrame, day) -> DataFrame:
    """Messages sent and distinct non-NULL receivers per sender on ``day``,
    with the sender's smallest attributes."""
    return (user_day(None, messages, day, day).where(F.col("messages_sent") > 0)
            .select("user_id", "event_date", "messages_sent", "users_sent", "gender", "age", "os"))


def received_per_user(messages: DataFrame, day) -> DataFrame:
    """Messages received and distinct senders per receiver on ``day``."""
    return (user_day(None, messages, day, day).where(F.col("messages_received") > 0)
            .select("user_id", "event_date", "messages_received", "users_received"))


def message_user_day(messages: DataFrame, day) -> DataFrame:
    """Sent and received counts side by side, one row per user who sent or
    received on ``day``; attributes come from the sending side only."""
    return user_day(None, messages, day, day).select(
        "user_id", "event_date", "messages_sent", "users_sent", "messages_received", "users_received",
        "gender", "age", "os")


def unified_logs(feed: DataFrame | None, messages: DataFrame | None, extra: list[str] | None = None) -> DataFrame:
    """Both logs stacked in one shape: (log, time, user_id, receiver_id,
    action, gender, age, os, *extra), ``log`` being 'f' for feed and 'm' for
    messages; ``extra`` names further columns both logs have."""
    extra = list(extra or [])
    parts = []
    if feed is not None:
        parts.append(feed.select(F.lit("f").alias("log"), "time", "user_id",
                                 F.lit(None).cast("bigint").alias("receiver_id"), "action", "gender", "age", "os",
                                 *extra))
    if messages is not None:
        parts.append(messages.select(F.lit("m").alias("log"), "time", "user_id", "receiver_id",
                                     F.lit(None).cast("string").alias("action"), "gender", "age", "os", *extra))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def role_rows_of(logs: DataFrame) -> DataFrame:
    """Rows in the shape (event_date, uid, role, other, gender, age, os,
    is_like, is_view): a feed row once (role 'f'), a message row once for its
    sender (role 's'), once for its receiver (role 'r') and once more as the
    sender's os (role 'S', nothing else set)."""
    no_int, no_text = F.lit(None).cast("int"), F.lit(None).cast("string")

    def side(uid, role, other, attrs: bool, like, view, with_os: bool = True, only_os: bool = False):
        return F.struct(uid.alias("uid"), F.lit(role).alias("role"), other.alias("other"),
                        (F.col("gender") if attrs and not only_os else no_int).alias("gender"),
                        (F.col("age") if attrs and not only_os else no_int).alias("age"),
                        (F.col("os") if attrs and with_os else no_text).alias("os"),
                        like.alias("is_like"), view.alias("is_view"))

    zero = F.lit(0)
    no_partner = F.lit(None).cast("bigint")
    feed_side = side(F.col("user_id"), "f", no_partner, True,
                     F.when(_is_action(LIKE), 1).otherwise(0), F.when(_is_action(VIEW), 1).otherwise(0))
    sent_side = side(F.col("user_id"), "s", F.col("receiver_id"), True, zero, zero, with_os=False)
    sent_os = side(F.col("user_id"), "S", no_partner, True, zero, zero, only_os=True)
    received_side = side(F.col("receiver_id"), "r", F.col("user_id"), False, zero, zero)
    sides = F.when(F.col("log") == "f", F.array(feed_side)) \
        .otherwise(F.array(sent_side, sent_os, received_side))
    keep = [c for c in logs.columns if c not in ("log", "time", "user_id", "receiver_id", "action",
                                                  "gender", "age", "os")]
    return (logs.select(*keep, F.to_date("time").alias("event_date"), F.inline(sides))
            .where(F.col("uid").isNotNull()))


def role_rows(feed: DataFrame | None, messages: DataFrame | None) -> DataFrame:
    """:func:`role_rows_of` over the two logs."""
    return role_rows_of(unified_logs(feed, messages))


PAIR_KEYS = ["event_date", "uid", "role", "other", "os"]


def pair_counts(rows: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """First level: rows per (event_date, user, role, partner, os), with the
    user's smallest numeric attributes on that side.  Only feed ('f') and
    sender-os ('S') rows carry an os, so a sent pair is never split by it."""
    return (rows.groupBy(*(extra_keys or []), *PAIR_KEYS)
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sum("is_like").alias("likes"), F.sum("is_view").alias("views"),
                 F.min("gender").alias("gender"), F.min("age").alias("age")))


def from_pairs(pairs: DataFrame) -> DataFrame:
    """Second level: one user-day row per (event_date, user) from pair counts."""
    role = F.col("role")

    def total(cond: Column, value: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, value)), F.lit(0)).cast("bigint")

    def attribute(name: str, sent_role: str = "s") -> Column:
        return F.coalesce(F.min(F.when(role == "f", F.col(name))), F.min(F.when(role == sent_role, F.col(name))))

    one = F.lit(1)
    return (pairs.groupBy("event_date", "uid")
            .agg(attribute("gender").alias("gender"), attribute("age").alias("age"),
                 attribute("os", "S").alias("os"),
                 total(role == "f", F.col("likes")).alias("likes"),
                 total(role == "f", F.col("views")).alias("views"),
                 total(role == "s", F.col("n")).alias("messages_sent"),
                 total((role == "s") & F.col("other").isNotNull(), one).alias("users_sent"),
                 total(role == "r", F.col("n")).alias("messages_received"),
                 total(role == "r", one).alias("users_received"))
            .select(F.col("uid").alias("user_id"), "event_date", "gender", "age", "os",
                    "likes", "views", "messages_sent", "users_sent", "messages_received", "users_received"))


def user_day(feed: DataFrame | None, messages: DataFrame | None, first_day, last_day) -> DataFrame:
    """The typed user-day table for every day from ``first_day`` to ``last_day``.

    Only rows whose time falls on a day of the range count, and each counts on
    its own day.  likes/views match the action exactly; messages_sent counts
    sent rows (NULL receivers included) and users_sent their distinct non-NULL
    receivers; messages_received and users_received mirror them for
    receivers.  A self-message counts on both sides.  gender, age and os are
    the smallest non-NULL value over the user's feed rows of the day, else over
    the user's sent rows, else NULL.  Measures are never NULL.
    """
    in_range = on_days("time", first_day, last_day)
    rows = role_rows(None if feed is None else feed.where(in_range),
                     None if messages is None else messages.where(in_range))
    return from_pairs(pair_counts(rows))
