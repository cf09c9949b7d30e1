"""Snapshots that share unchanged days: what is written, what stays readable, and what a stopped run leaves."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import types as T

from feedpulse.sources.day_snapshots import DaySnapshots

SCHEMA = T.StructType([T.StructField("event_date", T.StringType()), T.StructField("n", T.LongType())])
# Made-up dates as an old load may have left them.
FIRST = [("2025-03-01", 1), ("2025-03-01", 1), ("2025-03-02", 5), ("a/b=1 é", 7), ("", 8), ("x", 9)]


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _rows(df):
    return sorted(map(tuple, df.collect()))


def _folders(root):
    return {f"{run}/{day}" for run in os.listdir(root) if run != "lists"
            for day in os.listdir(f"{root}/{run}") if day.startswith("day_key=")}


def test_changes_share_days_and_stay_readable(spark, root):
    table = DaySnapshots(spark, root, SCHEMA)
    assert _rows(table.read()) == []
    assert table.replace(spark.createDataFrame(FIRST, SCHEMA)) == 0
    before = _folders(root)
    assert len(before) == 5
    # One day changes only in how often a row occurs, one stays, one is emptied.
    fresh = spark.createDataFrame([("2025-03-01", 1), ("2025-03-02", 5)], SCHEMA)
    assert table.replace(fresh, ["2025-03-01", "2025-03-02", "x", "2025-03-09"]) == 1
    second = [("2025-03-01", 1), *FIRST[2:5]]
    assert _rows(table.read()) == _rows(table.read(1)) == sorted(second)
    assert _rows(table.read(0)) == sorted(FIRST)
    assert [f.split("/")[1] for f in _folders(root) - before] == ["day_key=2025-03-01"]
    changed = {(r["snapshot"], r["folder"].split("=")[1]) for r in table.history().where("changed").collect()}
    assert {day for n, day in changed if n == 1} == {"2025-03-01"}
    assert sum(1 for n, _ in changed if n == 0) == 5
    with pytest.raises(ValueError):
        table.read(7)


def test_stopped_run_changes_nothing(spark, root, monkeypatch):
    table = DaySnapshots(spark, root, SCHEMA)
    table.replace(spark.createDataFrame(FIRST, SCHEMA))

    def stop(*_):
        raise KeyboardInterrupt
    with monkeypatch.context() as patch:
        patch.setattr(DaySnapshots, "_publish", stop)
        with pytest.raises(KeyboardInterrupt):
            table.replace(spark.createDataFrame([("2025-03-02", 6)], SCHEMA), ["2025-03-02"])
    assert _rows(table.read()) == sorted(FIRST)
    assert table.replace(spark.createDataFrame([("2025-03-02", 6)], SCHEMA), ["2025-03-02"]) == 1


def test_table_outside_the_store_is_not_copied(spark, root):
    spark.createDataFrame(FIRST, SCHEMA).write.parquet(f"{root}/old")
    table = DaySnapshots(spark, f"{root}/new", SCHEMA)
    start = table.refer_to(f"{root}/old")
    assert _rows(table.read(start)) == sorted(FIRST)
    table.replace(spark.createDataFrame([("2025-03-02", 6)], SCHEMA), ["2025-03-01", "2025-03-02"])
    assert _rows(table.read()) == sorted([("2025-03-02", 6), *FIRST[3:]])
    assert len(_folders(f"{root}/new")) == 1
