"""Column helpers: rounding, number texts, day and bucket ranges."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedpulse.functions import numbers, timeframes


@pytest.fixture(scope="module")
def values(spark):
    return spark.createDataFrame([(0.125,), (0.2,), (1.0,), (1 / 3,), (None,), (-0.0049,), (12.5,)], "x double")


def test_fixed2_and_shortest_decimal(values):
    rows = values.select(numbers.fixed2("x").alias("f"), numbers.shortest_decimal("x").alias("s")).collect()
    assert [(r.f, r.s) for r in rows] == [
        ("0.12", "0.12"), ("0.20", "0.2"), ("1.00", "1.0"), ("0.33", "0.33"), ("n/a", "n/a"),
        ("-0.00", "-0.0"), ("12.50", "12.5")]


def test_ratio_is_null_without_denominator(spark):
    df = spark.createDataFrame([(1, 0), (0, 0), (3, 4), (None, 2)], "a bigint, b bigint")
    assert [r[0] for r in df.select(numbers.ratio("a", "b")).collect()] == [None, None, 0.75, None]


def test_integer_text(spark):
    df = spark.createDataFrame([(3.0,), (None,)], "x double")
    assert [r[0] for r in df.select(numbers.integer_text("x")).collect()] == ["3", "n/a"]


def test_alert_text_prints_missing_deviation(spark):
    from feedpulse.operators.anomaly import alert_text
    df = spark.createDataFrame([("views", 40.0, None)], "m string, v double, d double")
    text = df.select(alert_text(F.col("m"), F.col("v"), F.col("d"))).first()[0]
    assert text == "Metric views:\n current value 40.00\n deviation from previous value n/a%"


def test_bucket_and_day_helpers(spark):
    assert timeframes.report_day("2025-03-30 14:50:00") == dt.date(2025, 3, 29)
    assert timeframes.floor_bucket("2025-03-30 14:50:00") == dt.datetime(2025, 3, 30, 14, 45)
    assert timeframes.floor_bucket("2025-03-30 14:45:00") == dt.datetime(2025, 3, 30, 14, 45)
    df = spark.createDataFrame([(dt.datetime(2025, 3, 29, 0, 14, 59),), (dt.datetime(2025, 3, 29, 23, 59, 59),),
                                (dt.datetime(2025, 3, 30, 0, 0),)], "t timestamp_ntz")
    got = df.select(timeframes.bucket_start("t").alias("b"), timeframes.hour_minute(timeframes.bucket_start("t")),
                    timeframes.on_days("t", "2025-03-29", "2025-03-29")).collect()
    assert [(r[0].isoformat(), r[1], r[2]) for r in got] == [
        ("2025-03-29T00:00:00", "00:00", True), ("2025-03-29T23:45:00", "23:45", True),
        ("2025-03-30T00:00:00", "00:00", False)]
