"""Scans of the app's raw tables, each with its declared schema.

A data folder holds one Parquet file (or folder) per table, named after the
table.  Readers select exactly the declared columns, so Catalyst prunes the
scan to what a job uses and pushes its time filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a Parquet table with a declared schema and no inference."""
    return spark.read.schema(schema).parquet(path)


def feed_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed log: one row per view or like."""
    return read_table(spark, table_path(data_dir, "feed_actions"), schemas.FEED_ACTIONS)


def message_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message log: one row per message, a sender-to-receiver edge."""
    return read_table(spark, table_path(data_dir, "message_actions"), schemas.MESSAGE_ACTIONS)


def user_day_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """The string-typed user-day table the old append-only load produced."""
    return read_table(spark, table_path(data_dir, "user_day_loaded"), schemas.USER_DAY_STORED)


def metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored 15-minute metric points per app shard."""
    return read_table(spark, table_path(data_dir, "metric_series"), schemas.METRIC_SERIES)


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw tab-separated bodies of archived extract queries, one row per line."""
    return read_table(spark, table_path(data_dir, "export_lines"), schemas.EXPORT_LINES)


def sent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts the report and alert bots already posted."""
    return read_table(spark, table_path(data_dir, "sent_messages"), schemas.SENT_MESSAGES)


def routed_table(spark: SparkSession, root: str, table: str, columns: list[str]) -> DataFrame:
    """The rows that a log load below ``root`` sent to ``table``, none if it sent none.

    The schema is declared, as a log without rows leaves no file to infer it from.
    """
    fields = {f.name: f for schema in (schemas.FEED_ACTIONS, schemas.MESSAGE_ACTIONS) for f in schema.fields}
    fields["reason"] = T.StructField("reason", T.StringType())
    parts = [T.StructField("table", T.StringType()), T.StructField("event_date", T.DateType())]
    rows = spark.read.schema(T.StructType([*(fields[c] for c in columns), *parts])).parquet(root)
    return rows.where(F.col("table") == table).select(*columns)
