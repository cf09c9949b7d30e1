"""Who comes back: rolling active users and retention of new users, and how
late log rows changed the daily KPIs.

All jobs first reduce the logs to one row per user and day, combined before
the shuffle, so a user with very many events costs no more than any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.functions.numbers import ratio, round_half_even
from feedpulse.functions.timeframes import as_date, date_lit, on_days
from feedpulse.operators import kpis
from feedpulse.plans.defaults import DEFAULT_FIRST_DAY, DEFAULT_LAST_DAY
from feedpulse.session import shared_dir, source_tag
from feedpulse.sources import tables

SERVICES = ["feed", "messenger", "all"]
#: Result column and number of days of each rolling count.
SPANS = {"dau": 1, "wau": 7, "mau": 30}
DEFAULT_RUN_TIME = dt.time(19)
#: Base-2 logarithm of the most user ids that a stored sketch keeps.
SKETCH_SIZE = 15


def active_days(spark: SparkSession, data_dir: str, first_day=DEFAULT_FIRST_DAY,
                last_day=DEFAULT_LAST_DAY) -> DataFrame:
    """One row per user and day with an event: ``user_id``, ``date``, ``feed``, ``messenger``.

    Any feed row makes a user active in the feed, a sent message in the messenger;
    receiving does not count.
    """
    feed = tables.feed_actions(spark, data_dir).select("user_id", "time", F.lit(True).alias("feed"))
    sent = tables.message_actions(spark, data_dir).select("user_id", "time", F.lit(False).alias("feed"))
    return (feed.unionByName(sent).where(on_days("time", first_day, last_day))
            .groupBy("user_id", F.to_date("time").alias("date"))
            .agg(F.max("feed").alias("feed"), F.max(~F.col("feed")).alias("messenger")))


def rolling_active_users(spark: SparkSession, data_dir: str, first_day=DEFAULT_FIRST_DAY,
                         last_day=DEFAULT_LAST_DAY) -> DataFrame:
    """Exact distinct users of the day, week and month ending on every day of a range.

    A user active on a day counts in a window of w days from that day on, until w
    days have passed or the next active day takes over.  So each active day adds one
    user on its date and takes one away later, and running sums over the few dates give
    the counts; no user-day is copied into the windows that hold it.
    """
    before = as_date(first_day) - dt.timedelta(days=max(SPANS.values()) - 1)
    services = F.array(*[F.when(F.col(s), F.lit(s)) for s in SERVICES[:2]], F.lit(SERVICES[2]))
    active = (active_days(spark, data_dir, before, last_day)
              .select("user_id", "date", F.explode(F.array_compact(services)).alias("service")))
    following = F.lead("date").over(Window.partitionBy("user_id", "service").orderBy("date"))
    steps = F.array(*[step for name, days in SPANS.items() for step in (
        F.struct(F.lit(name).alias("span"), F.col("date").alias("day"), F.lit(1).alias("change")),
        F.struct(F.lit(name).alias("span"), F.least(F.date_add("date", days), "following").alias("day"),
                 F.lit(-1).alias("change")))])
    changes = active.withColumn("following", following).select("service", F.inline(steps))

    def total(span):
        return F.coalesce(F.sum(F.when(F.col("span") == span, F.col("change"))), F.lit(0))

    daily = changes.groupBy("service", "day").agg(*[total(span).alias(span) for span in SPANS])
    calendar = (kpis.calendar_range(spark, before, last_day).withColumnRenamed("date", "day")
                .select("day", F.explode(F.array(*map(F.lit, SERVICES))).alias("service")))
    so_far = Window.partitionBy("service").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    counts = calendar.join(daily, ["service", "day"], "left").select(
        "service", F.col("day").alias("date"),
        *[F.coalesce(F.sum(span).over(so_far), F.lit(0)).cast("bigint").alias(span) for span in SPANS])
    return counts.where(F.col("date") >= date_lit(first_day)).withColumn("stickiness", ratio("dau", "mau"))


def user_growth(spark: SparkSession, data_dir: str, first_day=DEFAULT_FIRST_DAY, last_day=DEFAULT_LAST_DAY,
                week: int = 7) -> DataFrame:
    """Users active in the week ending on each day, as new, retained and returned ones, and those who left.

    Retained users were active in the week before too; returned ones were not, but earlier; gone ones were
    active in the week before only.  Days outside the range count nowhere.

    A user belongs to the trailing week from an active day on until a week has passed.  Active days at most a week
    apart so make one spell, and each spell adds the user to a class on one date and takes it away on another.
    Running sums over the few dates give the counts.
    """
    services = F.array(*[F.when(F.col(s), F.lit(s)) for s in SERVICES[:2]], F.lit(SERVICES[2]))
    active = (active_days(spark, data_dir, first_day, last_day)
              .select("user_id", "date", F.explode(F.array_compact(services)).alias("service")))
    in_order = Window.partitionBy("user_id", "service").orderBy("date")
    begins = F.coalesce(F.date_diff("date", F.lag("date").over(in_order)) > week, F.lit(True)).cast("int")
    spells = (active.withColumn("begins", begins).withColumn("spell", F.sum("begins").over(in_order))
              .groupBy("user_id", "service", "spell")
              .agg(F.min("date").alias("start"), F.date_add(F.max("date"), week).alias("stop")))
    previous = F.lag("stop").over(Window.partitionBy("user_id", "service").orderBy("spell"))
    spells = spells.withColumn("previous", previous)

    def during(kind: str, start, stop):
        """The user is in the class from ``start`` up to the day before ``stop``, if that is any day."""
        return [F.when(start < stop, F.struct(F.lit(kind).alias("kind"), day.alias("day"), F.lit(change).alias("change")))
                for day, change in ((start, 1), (stop, -1))]

    start, stop = F.col("start"), F.col("stop")
    steps = F.array_compact(F.array(
        *during("active", start, stop), *during("last_week", F.date_add(start, week), F.date_add(stop, week)),
        *during("new_users", F.when(F.col("previous").isNull(), start), F.date_add(start, week)),
        # Both weeks hold days of this spell, or the week before still holds the end of the previous spell.
        *during("retained", F.date_add(start, week), stop),
        *during("retained", start, F.when(F.col("previous").isNotNull(), F.least(stop, F.date_add("previous", week))))))
    kinds = ["active", "last_week", "new_users", "retained"]
    daily = (spells.select("service", F.inline(steps)).groupBy("service", "day")
             .agg(*[F.sum(F.when(F.col("kind") == kind, F.col("change"))).alias(kind) for kind in kinds]))
    calendar = (kpis.calendar_range(spark, first_day, last_day).withColumnRenamed("date", "day")
                .select("day", F.explode(F.array(*map(F.lit, SERVICES))).alias("service")))
    so_far = Window.partitionBy("service").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (calendar.join(daily, ["service", "day"], "left")
            .select("service", F.col("day").alias("date"),
                    *[F.coalesce(F.sum(kind).over(so_far), F.lit(0)).alias(kind) for kind in kinds])
            .select("service", "date", "active", "new_users", "retained",
                    (F.col("active") - F.col("new_users") - F.col("retained")).alias("returned"),
                    (F.col("last_week") - F.col("retained")).alias("gone")))


def retention_cohorts(spark: SparkSession, data_dir: str, first_day=DEFAULT_FIRST_DAY,
                      last_day=DEFAULT_LAST_DAY) -> DataFrame:
    """For the users first seen on each day of a range, how many are active on every later day."""
    first = F.min("date").over(Window.partitionBy("user_id"))
    returns = (active_days(spark, data_dir, first_day, last_day).select("date", first.alias("cohort"))
               .groupBy("cohort", F.date_diff("date", "cohort").alias("day_number"))
               .agg(F.count(F.lit(1)).alias("users")))
    # At most one row per pair of days from here on.
    by_day = returns.groupBy("cohort").agg(
        F.map_from_entries(F.collect_list(F.struct("day_number", "users"))).alias("users"))
    numbers = F.sequence(F.lit(0), F.date_diff(date_lit(last_day), F.col("cohort")))
    return (by_day.select("cohort", "users", F.explode(numbers).alias("day_number"))
            .select("cohort", "day_number", F.try_element_at("users", F.lit(0)).alias("size"),
                    F.coalesce(F.try_element_at("users", F.col("day_number")), F.lit(0)).cast("bigint").alias("active"))
            .withColumn("retention", ratio("active", "size")))


def store_day_sketches(spark: SparkSession, data_dir: str, first_day, last_day, store: str) -> DataFrame:
    """Store one theta sketch of each day's users per service, and return what is stored.

    Sketches keep the smallest of all hashed user ids, 2 ** 15 at most, whatever the number of rows.
    """
    logs = {"feed": tables.feed_actions(spark, data_dir), "messenger": tables.message_actions(spark, data_dir)}
    for service, log in logs.items():
        (log.where(on_days("time", first_day, last_day)).groupBy(F.to_date("time").alias("date"))
         .agg(F.theta_sketch_agg("user_id", SKETCH_SIZE).alias("users"))
         .write.mode("overwrite").parquet(f"{store}/service={service}"))
    return spark.read.schema("date date, users binary, service string").parquet(store)


def audience_overlap(spark: SparkSession, data_dir: str, first_day=DEFAULT_FIRST_DAY, last_day=DEFAULT_LAST_DAY,
                     store: str | None = None) -> DataFrame:
    """Estimated users of feed, messenger and both over every span of days in a range.

    Spans are answered from the stored daily sketches alone.  The spans that begin on one day share a running
    union, so each sketch is read once per first day.  Sketches of up to 32,768 users are exact; beyond that
    the standard error is about 0.6 %, and for the overlap that divided by the root of its share of all users.
    """
    root = store or shared_dir(spark, "day_sketches", source_tag(data_dir))
    sketches = store_day_sketches(spark, data_dir, first_day, last_day, root)
    by_day = sketches.groupBy("date").pivot("service", ["feed", "messenger"]).agg(F.first("users"))
    # One row per first day and later day: a number fixed by the range.
    first = F.explode(F.sequence(date_lit(first_day), F.col("date")))
    spans = kpis.calendar_range(spark, first_day, last_day).join(by_day, "date", "left").withColumn("first_date", first)
    so_far = Window.partitionBy("first_date").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    merged = spans.select("first_date", F.col("date").alias("last_date"),
                          *[F.theta_union_agg(s, SKETCH_SIZE).over(so_far).alias(s) for s in SERVICES[:2]])
    both = F.theta_intersection("feed", "messenger")
    return merged.select("first_date", "last_date", *[
        F.coalesce(F.theta_sketch_estimate(c).cast("double"), F.lit(0.0)).alias(f"{name}_estimate")
        for name, c in (("feed", F.col("feed")), ("messenger", F.col("messenger")), ("both", both))])


def kpi_late_data(spark: SparkSession, data_dir: str, first_day=DEFAULT_FIRST_DAY, last_day=DEFAULT_LAST_DAY,
                  run_time: dt.time = DEFAULT_RUN_TIME) -> DataFrame:
    """Each daily KPI as its report saw it beside its value over all rows.

    The report of a day runs at ``run_time`` on the day after and sees the rows that
    had landed before.  One scan per log serves both values.
    """
    wait = dt.timedelta(days=1, hours=run_time.hour, minutes=run_time.minute, seconds=run_time.second)
    seen = F.col("ingested_at") < F.to_date("time").cast("timestamp_ntz") + F.lit(wait)

    def per_day(log: DataFrame, users: str, events: dict) -> DataFrame:
        counts = {name: F.count(F.when(cond, 1)) for name, cond in events.items()}
        early = {f"seen_{name}": F.count(F.when(cond & seen, 1)) for name, cond in events.items()}
        per_user = (log.where(on_days("time", first_day, last_day)).groupBy("user_id", F.to_date("time").alias("date"))
                    .agg(F.max(seen).alias("seen"), *[c.alias(n) for n, c in {**counts, **early}.items()]))
        return per_user.groupBy("date").agg(
            F.count(F.lit(1)).alias(users), F.count(F.when(F.col("seen"), 1)).alias(f"seen_{users}"),
            *[F.sum(n).alias(n) for n in [*counts, *early]])

    feed = per_day(tables.feed_actions(spark, data_dir), "dau_feed",
                   {"views": F.col("action") == "view", "likes": F.col("action") == "like"})
    sent = per_day(tables.message_actions(spark, data_dir), "dau_messenger", {"messages": F.lit(True)})
    days = (kpis.calendar_range(spark, first_day, last_day).join(feed, "date", "left").join(sent, "date", "left")
            .na.fill(0))

    def value(metric: str, prefix: str):
        if metric == "cr":
            return round_half_even(ratio(f"{prefix}likes", f"{prefix}views"), 2)
        return F.col(prefix + metric).cast("double")

    return days.select(F.col("date").alias("report_date"), F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), value(m, "seen_").alias("reported"), value(m, "").alias("value"))
        for m in kpis.REPORT_METRICS])))


# SQL statements of the same results over the raw tables, for the default parameters.

_ACTIVE_SQL = """
WITH a AS (SELECT 'feed' AS service, CAST(time AS DATE) AS date, user_id FROM feed_actions
           UNION SELECT 'messenger', CAST(time AS DATE), user_id FROM message_actions)
"""

ROLLING_ACTIVE_USERS_SQL = _ACTIVE_SQL + """,
s AS (SELECT * FROM a UNION SELECT 'all', date, user_id FROM a),
cal AS (SELECT service, CAST(d AS DATE) AS date
        FROM generate_series(DATE '2025-03-01', DATE '2025-03-30', INTERVAL 1 DAY) t(d),
             (VALUES ('feed'), ('messenger'), ('all')) v(service)),
c AS (SELECT cal.service, cal.date, count(DISTINCT user_id) FILTER (WHERE s.date = cal.date) AS dau,
             count(DISTINCT user_id) FILTER (WHERE s.date > cal.date - 7) AS wau, count(DISTINCT user_id) AS mau
      FROM cal LEFT JOIN s ON s.service = cal.service AND s.date <= cal.date AND s.date > cal.date - 30
      GROUP BY 1, 2)
SELECT *, dau / nullif(mau, 0) AS stickiness FROM c
"""

USER_GROWTH_SQL = _ACTIVE_SQL + """,
s AS (SELECT * FROM a UNION SELECT 'all', date, user_id FROM a),
cal AS (SELECT service, CAST(d AS DATE) AS day
        FROM generate_series(DATE '2025-03-01', DATE '2025-03-30', INTERVAL 1 DAY) t(d),
             (VALUES ('feed'), ('messenger'), ('all')) v(service)),
u AS (SELECT cal.service, day, user_id, bool_or(date > day - 7) AS this_week,
             bool_or(date BETWEEN day - 13 AND day - 7) AS last_week, min(date) > day - 7 AS is_new
      FROM cal JOIN s ON s.service = cal.service AND date BETWEEN DATE '2025-03-01' AND day GROUP BY 1, 2, 3)
SELECT service, day AS date, count(*) FILTER (WHERE this_week) AS active,
       count(*) FILTER (WHERE this_week AND is_new) AS new_users,
       count(*) FILTER (WHERE this_week AND last_week) AS retained,
       count(*) FILTER (WHERE this_week AND NOT last_week AND NOT is_new) AS returned,
       count(*) FILTER (WHERE last_week AND NOT this_week) AS gone
FROM cal LEFT JOIN u USING (service, day) GROUP BY 1, 2
"""

RETENTION_COHORTS_SQL = _ACTIVE_SQL + """,
d AS (SELECT DISTINCT user_id, date FROM a WHERE date BETWEEN DATE '2025-03-01' AND DATE '2025-03-30'),
f AS (SELECT user_id, min(date) AS cohort FROM d GROUP BY 1),
z AS (SELECT cohort, count(*) AS size FROM f GROUP BY 1),
n AS (SELECT cohort, size, CAST(unnest(range(0, DATE '2025-03-30' - cohort + 1)) AS INT) AS day_number FROM z),
r AS (SELECT cohort, date - cohort AS day_number, count(*) AS active FROM d JOIN f USING (user_id) GROUP BY 1, 2)
SELECT cohort, day_number, size, coalesce(active, 0) AS active, coalesce(active, 0) / size AS retention
FROM n LEFT JOIN r USING (cohort, day_number)
"""


def _late_sql() -> str:
    def stats(where: str) -> str:
        return f"""
SELECT cal.date, coalesce(dau_messenger, 0) AS dau_messenger, coalesce(dau_feed, 0) AS dau_feed,
       coalesce(likes, 0) AS likes, coalesce(views, 0) AS views, coalesce(messages, 0) AS messages
FROM (SELECT CAST(d AS DATE) AS date FROM generate_series(DATE '2025-03-01', DATE '2025-03-30', INTERVAL 1 DAY) t(d)) cal
LEFT JOIN (SELECT CAST(time AS DATE) AS date, count(DISTINCT user_id) AS dau_feed,
                  count(*) FILTER (WHERE action = 'like') AS likes, count(*) FILTER (WHERE action = 'view') AS views
           FROM feed_actions WHERE {where} GROUP BY 1) USING (date)
LEFT JOIN (SELECT CAST(time AS DATE) AS date, count(DISTINCT user_id) AS dau_messenger, count(*) AS messages
           FROM message_actions WHERE {where} GROUP BY 1) USING (date)"""

    def long(table: str) -> str:
        return " UNION ALL ".join(
            f"SELECT date, '{m}' AS metric, "
            + ("round_even(likes / nullif(views, 0) * 100, 0) / 100" if m == "cr" else f"{m}::DOUBLE")
            + f" AS value FROM ({table})" for m in kpis.REPORT_METRICS)

    early = "ingested_at < CAST(CAST(time AS DATE) AS TIMESTAMP) + INTERVAL 43 HOUR"
    return f"""
SELECT v.date AS report_date, metric, r.value AS reported, v.value
FROM ({long(stats('true'))}) v JOIN ({long(stats(early))}) r USING (date, metric)
"""


KPI_LATE_DATA_SQL = _late_sql()
