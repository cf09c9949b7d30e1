"""Operators on the string-typed user-day table left by the old append-only load.

That table stores ids and dates as text, unknown attributes as 0 or '', whole
days twice where the load was rerun, receive-only users under the date
1970-01-01, and a few ids with a trailing '.0'.  These operators audit it,
read it into the typed schema, remove exact repeats, and convert typed rows
back to it, without ever correcting a stored value on the way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse import schemas

STORED_COLUMNS = [f.name for f in schemas.USER_DAY_STORED.fields]


def audit(stored: DataFrame) -> DataFrame:
    """Per stored event_date text: rows, distinct rows, distinct user ids,
    ids with two or more distinct rows that day, and rows with a '.0' id.

    Three aggregation levels (exact row, then user, then day), each with
    map-side partial aggregation, so neither a repeated row nor a heavy user
    concentrates in one task.
    """
    exact = stored.groupBy(*STORED_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_user = (exact.groupBy("event_date", "user_id")
                .agg(F.count(F.lit(1)).alias("variants"), F.sum("copies").alias("copies"),
                     F.sum(F.when(F.col("user_id").endswith(".0"), F.col("copies")).otherwise(0)).alias("dotted")))
    return (per_user.groupBy("event_date")
            .agg(F.sum("copies").cast("bigint").alias("rows"),
                 F.sum("variants").cast("bigint").alias("distinct_rows"),
                 F.count(F.lit(1)).alias("users"),
                 F.count(F.when(F.col("variants") >= 2, 1)).alias("split_users"),
                 F.sum("dotted").cast("bigint").alias("dotted_ids")))


def stored_user_id() -> Column:
    """The stored id as a whole number, a trailing '.0' ignored; NULL if it is none."""
    text = F.regexp_replace(F.col("user_id"), r"\.0\z", "")
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))


def stored_event_date() -> Column:
    """The stored YYYY-MM-DD text as a date; NULL if it is none."""
    return F.when(F.col("event_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
                  F.try_to_date(F.col("event_date"), "yyyy-MM-dd"))


def typed(stored: DataFrame) -> DataFrame:
    """Row for row into the typed schema: '123' and '123.0' both give 123,
    dates parse as YYYY-MM-DD, out-of-range or malformed values become NULL
    and the row stays."""
    return stored.select(
        stored_user_id().alias("user_id"), stored_event_date().alias("event_date"),
        F.col("gender").try_cast("int").alias("gender"),
        F.col("age").try_cast("int").alias("age"),
        "os", *schemas.MEASURES)


def is_usable() -> Column:
    """The stored row names a user and a real day; 1970-01-01 stands for a lost one."""
    return stored_user_id().isNotNull() & F.coalesce(stored_event_date() != F.lit("1970-01-01").cast("date"), F.lit(False))


def merged_user_days(stored: DataFrame) -> DataFrame:
    """One typed row per user and day of the usable stored rows.

    A load puts each measure into one row only, so the largest value undoes repeats
    and joins a user split over two rows.  Attributes are the smallest known ones of
    the rows with feed events, else of the others; age 0 and an empty os are unknown.
    """
    on_feed = (F.col("likes") > 0) | (F.col("views") > 0)
    known = {"gender": F.col("gender"), "age": F.when(F.col("age") != 0, F.col("age")),
             "os": F.when(F.col("os") != "", F.col("os"))}
    return (typed(stored.where(is_usable())).groupBy("user_id", "event_date")
            .agg(*[F.coalesce(F.min(F.when(on_feed, c)), F.min(F.when(~on_feed, c))).alias(n) for n, c in known.items()],
                 *[F.max(m).alias(m) for m in schemas.MEASURES]))


def dedupe(stored: DataFrame) -> DataFrame:
    """One row per distinct stored row, all eleven columns compared exactly."""
    return stored.distinct()


def to_stored(user_days: DataFrame) -> DataFrame:
    """Typed user-day rows in the stored types: ids and dates as text, NULL
    gender/age as 0 and NULL os as the empty string, measures unchanged."""
    return user_days.select(
        F.col("user_id").cast("string").alias("user_id"),
        F.date_format("event_date", "yyyy-MM-dd").alias("event_date"),
        F.coalesce(F.col("gender").cast("bigint"), F.lit(0).cast("bigint")).alias("gender"),
        F.coalesce(F.col("age").cast("bigint"), F.lit(0).cast("bigint")).alias("age"),
        F.coalesce(F.col("os"), F.lit("")).alias("os"),
        *[F.col(m).cast("bigint").alias(m) for m in schemas.MEASURES])


def replace_days(stored: DataFrame, fresh_stored: DataFrame, days) -> DataFrame:
    """The stored table with every row of ``days`` (as YYYY-MM-DD text)
    replaced by ``fresh_stored``; all other rows are kept exactly."""
    texts = [d.isoformat() for d in days]
    kept = stored.where(~F.col("event_date").isin(texts) | F.col("event_date").isNull())
    return kept.unionByName(fresh_stored.select(*STORED_COLUMNS))
