"""Validation of the raw event logs: split every row into clean or quarantined.

A row's verdict depends on that row alone, never on arrival order, batch
boundaries or other rows, so the same rules serve the batch load and the
streaming ingest and both always agree.

Feed rows are valid iff the action, trimmed of surrounding spaces and
lower-cased, is 'view' or 'like', and the event time is no earlier than
14 days before and no later than 1 hour after the row landed.  Message rows
are valid iff they name a receiver and pass the same time test.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_LATENESS = "14 days"
MAX_CLOCK_AHEAD = "1 hour"
FEED_ACTIONS = ("view", "like")


def normalized_action(col: Column | str = "action") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def time_plausible(time: str = "time", landed: str = "ingested_at") -> Column:
    """Event time within [landed - 14 days, landed + 1 hour]."""
    t, at = F.col(time), F.col(landed)
    ok = (t >= at - F.expr(f"INTERVAL {MAX_LATENESS}")) & (t <= at + F.expr(f"INTERVAL {MAX_CLOCK_AHEAD}"))
    return F.coalesce(ok, F.lit(False))


def feed_reason() -> Column:
    """NULL for a valid feed row, else 'bad_action' or 'bad_time'."""
    action_ok = F.coalesce(normalized_action().isin(*FEED_ACTIONS), F.lit(False))
    return F.when(~action_ok, F.lit("bad_action")).when(~time_plausible(), F.lit("bad_time"))


def message_reason() -> Column:
    """NULL for a valid message row, else 'no_receiver' or 'bad_time'."""
    return F.when(F.col("receiver_id").isNull(), F.lit("no_receiver")) \
        .when(~time_plausible(), F.lit("bad_time"))


def classify_feed(feed: DataFrame) -> DataFrame:
    """Feed rows with a ``reason`` column (NULL when valid)."""
    return feed.withColumn("reason", feed_reason())


def classify_messages(messages: DataFrame) -> DataFrame:
    """Message rows with a ``reason`` column (NULL when valid)."""
    return messages.withColumn("reason", message_reason())


def rejects(classified: DataFrame) -> DataFrame:
    """Refused rows exactly as stored, with their reason."""
    return classified.where(F.col("reason").isNotNull())


CLEAN = "clean"
QUARANTINE = "quarantine"


def routed(classified: DataFrame, normalize_action: bool) -> DataFrame:
    """Every classified row with its destination: ``table`` is 'clean' or
    'quarantine' and ``event_date`` the date of its time.  Clean feed rows
    carry the normalized action; quarantined rows stay exactly as stored."""
    valid = F.col("reason").isNull()
    out = classified
    if normalize_action:
        out = out.withColumn("action", F.when(valid, normalized_action()).otherwise(F.col("action")))
    return (out.withColumn("table", F.when(valid, F.lit(CLEAN)).otherwise(F.lit(QUARANTINE)))
            .withColumn("event_date", F.to_date("time")))
