"""Daily KPIs: active users, views, likes, conversion rate and messages.

Every KPI of a day comes from one daily aggregate per log, computed in a
single scan over all the days a report needs (the day, the week-earlier day,
or a whole range).  The aggregates hold one row per day, a size fixed by the
requested range rather than by the data, so joining them to the calendar is a
broadcast join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.numbers import integer_text, ratio, round_half_even, shortest_decimal
from feedpulse.functions.timeframes import as_date, date_lit, ntz, on_any_day, on_days, report_day

# Report metrics in digest order, with the label each line of the digest uses.
REPORT_METRICS = ["dau_messenger", "dau_feed", "likes", "views", "cr", "messages"]
REPORT_LABELS = {
    "dau_messenger": "Messenger DAU",
    "dau_feed": "Feed DAU",
    "likes": "Likes",
    "views": "Views",
    "cr": "CR",
    "messages": "Messages",
}


def calendar(spark: SparkSession, days) -> DataFrame:
    """One row per requested day, column ``date``."""
    return spark.createDataFrame([(as_date(d),) for d in days], "date date")


def calendar_range(spark: SparkSession, first_day, last_day) -> DataFrame:
    """One row per day from ``first_day`` to ``last_day`` inclusive."""
    first, last = as_date(first_day), as_date(last_day)
    n = (last - first).days + 1
    return spark.range(max(n, 0)).select(F.date_add(date_lit(first), F.col("id").cast("int")).alias("date"))


def feed_daily(feed: DataFrame, day_filter) -> DataFrame:
    """Per day: distinct feed users (any action), exact 'view' and 'like' rows."""
    return (feed.where(day_filter("time"))
            .groupBy(F.to_date("time").alias("date"))
            .agg(F.count_distinct("user_id").alias("dau_feed"),
                 F.count(F.when(F.col("action") == "view", 1)).alias("views"),
                 F.count(F.when(F.col("action") == "like", 1)).alias("likes")))


def message_daily(messages: DataFrame, day_filter) -> DataFrame:
    """Per day: distinct senders and all message rows."""
    return (messages.where(day_filter("time"))
            .groupBy(F.to_date("time").alias("date"))
            .agg(F.count_distinct("user_id").alias("dau_messenger"),
                 F.count(F.lit(1)).alias("messages")))


def daily_stats(feed: DataFrame, messages: DataFrame, days: DataFrame, day_filter) -> DataFrame:
    """Calendar ``days`` left-joined with both daily aggregates, counts 0-filled.

    Columns: date, dau_feed, dau_messenger, views, likes, messages.
    The aggregates are broadcast: they hold at most one row per calendar day.
    """
    f = F.broadcast(feed_daily(feed, day_filter))
    m = F.broadcast(message_daily(messages, day_filter))
    zero = F.lit(0).cast("bigint")
    joined = days.join(f, "date", "left").join(m, "date", "left")
    return joined.select("date", *[F.coalesce(F.col(c), zero).alias(c)
                                   for c in ("dau_feed", "dau_messenger", "views", "likes", "messages")])


def _report_days(as_of):
    d = report_day(as_of)
    return d, d - dt.timedelta(days=7)


def stats_for_days(spark: SparkSession, feed: DataFrame, messages: DataFrame, days) -> DataFrame:
    days = [as_date(d) for d in days]
    return daily_stats(feed, messages, calendar(spark, days), lambda c: on_any_day(c, days))


def stats_for_range(spark: SparkSession, feed: DataFrame, messages: DataFrame, first_day, last_day) -> DataFrame:
    return daily_stats(feed, messages, calendar_range(spark, first_day, last_day),
                       lambda c: on_days(c, first_day, last_day))


def dau(spark: SparkSession, feed: DataFrame, messages: DataFrame, as_of) -> DataFrame:
    """Distinct feed users and distinct senders on D and D - 7: four rows."""
    stats = stats_for_days(spark, feed, messages, _report_days(as_of))
    return stats.select("date", F.inline(F.array(
        F.struct(F.lit("feed").alias("service"), F.col("dau_feed").alias("users")),
        F.struct(F.lit("messenger").alias("service"), F.col("dau_messenger").alias("users")))))\
        .select("service", "date", "users")


def daily_totals(spark: SparkSession, feed: DataFrame, messages: DataFrame, as_of) -> DataFrame:
    """Likes, views and messages on D and D - 7: two rows."""
    stats = stats_for_days(spark, feed, messages, _report_days(as_of))
    return stats.select("date", "likes", "views", "messages")


def _kpi_long(stats: DataFrame, cr_digits: int) -> DataFrame:
    """(date, metric, value) for the six report metrics of each stats row."""
    cr = round_half_even(ratio("likes", "views"), cr_digits)
    return stats.select("date", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"),
                 (cr if m == "cr" else F.col(m).cast("double")).alias("value"))
        for m in REPORT_METRICS])))


def _with_position(df: DataFrame) -> DataFrame:
    position = F.array_position(F.array(*[F.lit(m) for m in REPORT_METRICS]), F.col("metric")).cast("int")
    return df.withColumn("position", position)


def report_from_stats(stats: DataFrame, as_of) -> DataFrame:
    """daily_report rows from a daily stats table covering D and D - 7."""
    d, week_ago = _report_days(as_of)
    long = _kpi_long(stats.where(F.col("date").isin(d, week_ago)), 2)
    rows = long.groupBy("metric").agg(
        F.max(F.when(F.col("date") == date_lit(d), F.col("value"))).alias("value"),
        F.max(F.when(F.col("date") == date_lit(week_ago), F.col("value"))).alias("week_ago"))
    return _with_position(rows).select(date_lit(d).alias("report_date"), "position", "metric",
                                       "value", "week_ago")


def daily_report(spark: SparkSession, feed: DataFrame, messages: DataFrame, as_of) -> DataFrame:
    """The six KPIs of D beside their values on D - 7.

    cr is likes over views of the day rounded to 2 decimals (ties to even),
    NULL without views.  Columns: report_date, position, metric, value, week_ago.
    """
    return report_from_stats(stats_for_days(spark, feed, messages, _report_days(as_of)), as_of)


def report_week_stats(spark: SparkSession, feed: DataFrame, messages: DataFrame, as_of) -> DataFrame:
    """Daily stats for D - 7 to D: what the report and its trends both need,
    from one scan per log."""
    d = report_day(as_of)
    return stats_for_range(spark, feed, messages, d - dt.timedelta(days=7), d)


def kpi_history(spark: SparkSession, feed: DataFrame, messages: DataFrame, first_day, last_day) -> DataFrame:
    """daily_report for every report date R from ``first_day`` to ``last_day``.

    One scan per log covers the range and the seven days before it; the
    week-earlier value of R is the value on R - 7, zero counts and NULL cr when
    that day has no rows.
    """
    first, last = as_date(first_day), as_date(last_day)
    stats = stats_for_range(spark, feed, messages, first - dt.timedelta(days=7), last)
    # Each day's value serves two reports: its own and the one seven days later.
    nothing = F.lit(None).cast("double")
    uses = F.array(F.struct(F.col("date").alias("report_date"), F.col("value"), nothing.alias("week_ago")),
                   F.struct(F.date_add("date", 7).alias("report_date"), nothing.alias("value"),
                            F.col("value").alias("week_ago")))
    rows = (_kpi_long(stats, 2).select("metric", F.inline(uses))
            .where(F.col("report_date").between(date_lit(first), date_lit(last)))
            .groupBy("report_date", "metric").agg(F.max("value").alias("value"), F.max("week_ago").alias("week_ago")))
    return _with_position(rows).select("report_date", "position", "metric", "value", "week_ago")


def report_label() -> Column:
    """The digest's label of each report row."""
    return F.element_at(F.create_map(*[F.lit(x) for pair in REPORT_LABELS.items() for x in pair]), F.col("metric"))


def report_entry() -> Column:
    """What the digest says of each report row: 'value (week_ago)'."""
    def show(c):
        return F.when(F.col("metric") == "cr", shortest_decimal(c, 2)).otherwise(integer_text(c))

    return F.concat(show("value"), F.lit(" ("), show("week_ago"), F.lit(")"))


def digest_texts(report: DataFrame, as_of: Column) -> DataFrame:
    """The dated digest of every report date, as one outbox row each.

    ``as_of`` gives the run instant of a report date.  Lines: 'Report for D:', 'Week-earlier values in
    brackets.', an empty line, then 'Label: value (week_ago)' per metric, each line ended by a line feed.
    """
    line = F.concat(report_label(), F.lit(": "), report_entry(), F.lit("\n"))
    body = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", line.alias("line")))),
                                    lambda s: s["line"]), "")
    return report.groupBy("report_date").agg(body.alias("body")).select(
        F.lit("kpi-daily").alias("channel"), F.lit("digest").alias("kind"), as_of.alias("as_of"),
        F.lit(None).cast("string").alias("metric"),
        F.concat(F.lit("Report for "), F.date_format("report_date", "yyyy-MM-dd"),
                 F.lit(":\nWeek-earlier values in brackets.\n\n"), F.col("body")).alias("text"))


def digest_text(report: DataFrame, as_of) -> DataFrame:
    """The digest of a single daily_report, as one outbox row."""
    return digest_texts(report, ntz(as_of))


def trends_from_stats(stats: DataFrame, as_of) -> DataFrame:
    """weekly_trends rows from a daily stats table covering D - 6 to D."""
    d = report_day(as_of)
    week = stats.where(F.col("date").between(d - dt.timedelta(days=6), d))
    return week.select("date", "dau_feed", "dau_messenger", "views", "likes", "messages",
                       round_half_even(ratio("likes", "views"), 3).alias("cr"))


def weekly_trends(spark: SparkSession, feed: DataFrame, messages: DataFrame, as_of) -> DataFrame:
    """Seven rows, D - 6 to D: both DAUs, views, likes, messages, cr (3 decimals)."""
    d = report_day(as_of)
    return trends_from_stats(stats_for_range(spark, feed, messages, d - dt.timedelta(days=6), d), as_of)
