"""Jobs run again after their input changed give what a first run would give."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from feedpulse import schemas
from feedpulse.operators import stored as stored_ops
from feedpulse.plans import ingest, stored, user_day
from feedpulse.sources import exports, sinks


def _folder(spark, source, rows):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, keep in rows.items():
        spark.read.parquet(f"{source}/{name}.parquet").where(keep).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _replace(spark, source, folder, name, keep):
    spark.read.parquet(f"{source}/{name}.parquet").where(keep).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_log_load_forgets_days_that_left_the_input(spark, sf0001):
    folder = _folder(spark, sf0001, {"feed_actions": "true"})
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = ingest.feed_log_ingest(spark, folder, store).count()
    _replace(spark, sf0001, folder, "feed_actions", "time < '2025-03-02'")
    again = ingest.feed_log_ingest(spark, folder, store)
    assert 0 < again.count() < first and again.agg(F.max("time")).first()[0].day == 1


def test_stored_table_jobs_follow_the_table(spark, sf0001):
    folder = _folder(spark, sf0001, {"user_day_loaded": "event_date = '2025-02-11'", "feed_actions": "true",
                                     "message_actions": "true"})
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stored.user_day_dedupe(spark, folder, f"{store}/dedupe").count()
    _replace(spark, sf0001, folder, "user_day_loaded", "true")
    table = spark.read.parquet(f"{folder}/user_day_loaded.parquet")
    assert stored.user_day_dedupe(spark, folder, f"{store}/dedupe").count() == table.distinct().count()
    stored.user_day_upsert(spark, folder, "2025-03-01", "2025-03-01", f"{store}/upsert").count()
    last = stored.user_day_upsert(spark, folder, "2025-03-03", "2025-03-03", f"{store}/upsert")
    day = F.col("event_date") == "2025-03-01"
    assert last.where(day).exceptAll(table.where(day)).count() == 0 == table.where(day).exceptAll(last.where(day)).count()


def test_slice_exports_keep_spaces_and_replace_emptied_days(spark):
    # Made-up slice rows; two os values differ by a space only.
    rows = spark.createDataFrame([("2025-03-01", d, v, *[1] * 6) for d, v in
                                  [("gender", "1"), ("os", " iOS"), ("os", "iOS"), ("age", None)]],
                                 ["event_date", "dimension", "value", *schemas.MEASURES])
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    user_day.export_slices(rows, folder)
    schema = rows.drop("dimension").schema
    assert {r["value"] for r in sinks.read_tsv(spark, f"{folder}/dimension=os", schema).collect()} == {" iOS", "iOS"}
    user_day.export_slices(rows.limit(0), folder)
    for dimension in ("gender", "os", "age"):
        files = [f for f in os.listdir(f"{folder}/dimension={dimension}") if f.endswith(".csv")]
        text = "".join(open(f"{folder}/dimension={dimension}/{f}").read() for f in files)
        assert text.splitlines() == ["\t".join(schema.fieldNames())]


def test_line_ends_inside_values_are_refused(spark):
    # Made-up extract lines: a number field ending in a carriage return, and a line ending in two.
    good = "1\t2025-03-01\t1\t20\tiOS\t3\t4"
    lines = ["user_id\tevent_date\tgender\tage\tos\tlikes\tviews", good, good + "\r", good + "\r\r",
             good.replace("\t20\t", "\t20\r\t"), ""]
    table = spark.createDataFrame([(1, "feed", i + 1, x) for i, x in enumerate(lines)],
                                  "response_id long, query_kind string, line_no int, line string").withColumn(
        "fetched_at", F.lit("2025-03-02 00:00:00").cast("timestamp_ntz"))
    classified = exports.classify_lines(table)
    assert exports.parsed_rows(classified).count() == 2
    assert [r["reason"] for r in exports.rejected_lines(classified).where("line_no in (4, 5)").collect()] == ["bad_value"] * 2
    row = ("7\n", "2025-03-01\n", 1, 20, "iOS", *[1] * 6)
    typed = stored_ops.typed(spark.createDataFrame([row], schemas.USER_DAY_STORED)).first()
    assert typed["user_id"] is None and typed["event_date"] is None
