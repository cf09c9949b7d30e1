"""Table sinks: day partitions, append-only tables, versioned snapshots, TSV
folders and the outbox of texts to post.

All writes go through Spark's file committers, so a task retried after a lost
executor never leaves a partial file visible, and every sink documents what
a rerun of the same job does to it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.functions.timeframes import as_date, date_range
from feedpulse.session import reliable_checkpoint


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast ``df`` to ``schema``'s columns, in its order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


# --------------------------------------------------------------------------
# Day-partitioned tables
# --------------------------------------------------------------------------

def rebalance_by(df: DataFrame, *columns: str) -> DataFrame:
    """Cluster rows by the partition columns of a write, letting adaptive
    execution split big partitions and merge small ones.  Each output
    partition then gets a few right-sized files instead of one small file per
    task and partition value."""
    return df.hint("rebalance", *columns)


def day_partition_path(table_path: str, day, column: str = "event_date") -> str:
    return f"{table_path.rstrip('/')}/{column}={as_date(day).isoformat()}"


def replace_days(df: DataFrame, table_path: str, first_day, last_day, column: str = "event_date") -> None:
    """Replace the partitions of every day from ``first_day`` to ``last_day``.

    Days with rows are written in one job with dynamic partition overwrite, so
    other days stay untouched and a rerun or a retried job replaces rather
    than appends.  The same job observes which days it wrote (at most one
    value per day of the range, gathered while writing, with no second pass);
    days of the range without rows are then overwritten with an empty
    partition, so a stale earlier load cannot survive.
    """
    seen = Observation("days_written")
    observed = rebalance_by(df.observe(seen, F.collect_set(column).alias("days")), column)
    (observed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(table_path))
    present = {as_date(d) for d in (seen.get.get("days") or [])}
    empty = df.sparkSession.createDataFrame([], df.drop(column).schema)
    for day in date_range(first_day, last_day):
        if day not in present:
            empty.write.mode("overwrite").parquet(day_partition_path(table_path, day, column))


def replace_table(df: DataFrame, table_path: str, column: str) -> None:
    """Write a whole table partitioned by ``column``, replacing all that earlier runs stored."""
    (rebalance_by(df, column).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(column).parquet(table_path))


def read_day_partitions(spark: SparkSession, table_path: str, schema: T.StructType,
                        first_day=None, last_day=None, column: str = "event_date") -> DataFrame:
    """Read a day-partitioned table, pruned to a day range when given."""
    df = spark.read.schema(schema).option("basePath", table_path).parquet(table_path)
    if first_day is not None:
        df = df.where(F.col(column).between(as_date(first_day), as_date(last_day)))
    return conform(df, schema)


def store_result(df: DataFrame, path: str, schema: T.StructType) -> DataFrame:
    """Write a run's result to ``path`` (replacing an earlier run's) and return
    it read back, so that what a job reports is exactly what it stored."""
    conform(df, schema).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)


# --------------------------------------------------------------------------
# Append-only tables
# --------------------------------------------------------------------------

def _table_name(path: str) -> str:
    return "feedpulse_t_" + hashlib.sha1(path.encode("utf-8")).hexdigest()[:16]


def create_if_absent(spark: SparkSession, path: str, schema: T.StructType) -> str:
    """Register a Parquet table at ``path`` with declared types, creating an
    empty one if the folder holds none.  Returns the table's catalog name."""
    name = _table_name(path)
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=path, source="parquet", schema=schema)
    return name


def append_rows(df: DataFrame, path: str, schema: T.StructType) -> DataFrame:
    """Append ``df`` to the table at ``path`` (created if absent) and return
    the whole table.  Nothing already stored is touched; a rerun appends again."""
    spark = df.sparkSession
    name = create_if_absent(spark, path, schema)
    conform(df, schema).write.insertInto(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


# --------------------------------------------------------------------------
# Versioned snapshots: replace a whole table as one change
# --------------------------------------------------------------------------

_VERSIONS = "_versions"


def latest_snapshot(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame | None:
    """The newest committed snapshot under ``root``, or None if there is none."""
    try:
        log = spark.read.parquet(f"{root}/{_VERSIONS}")
    except AnalysisException:
        # The version log does not exist yet: nothing was ever committed.
        return None
    newest = log.agg(F.max("version")).first()[0]
    if newest is None:
        return None
    return spark.read.schema(schema).parquet(f"{root}/{newest}")


def commit_snapshot(df: DataFrame, root: str, schema: T.StructType) -> DataFrame:
    """Write ``df`` as a new snapshot under ``root`` and make it current.

    The rows land in a fresh folder first; only after that job has committed
    is one row appended to the version log, which is the switch.  A run that
    fails before the switch leaves the current snapshot in place, and readers
    never see a half-written table.
    """
    spark = df.sparkSession
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    version = f"v{now}-{uuid.uuid4().hex[:8]}"
    conform(df, schema).write.mode("errorifexists").parquet(f"{root}/{version}")
    spark.createDataFrame([(version,)], "version string").write.mode("append").parquet(f"{root}/{_VERSIONS}")
    return spark.read.schema(schema).parquet(f"{root}/{version}")


# --------------------------------------------------------------------------
# How far a log has been read
# --------------------------------------------------------------------------

def latest_mark(spark: SparkSession, path: str) -> dt.datetime | None:
    """The latest instant stored at ``path``, or None if there is none."""
    try:
        return spark.read.schema("read_to timestamp_ntz").parquet(path).agg(F.max("read_to")).first()[0]
    except AnalysisException:
        # Nothing was stored yet, so the folder does not exist.
        return None


def store_mark(spark: SparkSession, path: str, instant: dt.datetime) -> None:
    """Add an instant to the ones stored at ``path``."""
    spark.createDataFrame([(instant,)], "read_to timestamp_ntz").coalesce(1).write.mode("append").parquet(path)


# --------------------------------------------------------------------------
# Tab-separated text
# --------------------------------------------------------------------------

# Tab-separated text with a header row; NULL travels as \N, and spaces at the edges are kept.
TSV_OPTIONS = {"sep": "\t", "header": "true", "nullValue": "\\N", "escapeQuotes": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_tsv(df: DataFrame, path: str) -> None:
    """Write a folder of tab-separated text with a header row.

    NULL is written as ``\\N`` and the empty string as ``""``, so the two stay
    apart when the folder is read back with :func:`read_tsv`.
    """
    df.write.mode("overwrite").options(**TSV_OPTIONS).csv(path)


def read_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read tab-separated text with a header row and a declared schema."""
    return spark.read.schema(schema).options(**TSV_OPTIONS).option("mode", "FAILFAST").csv(path)


# --------------------------------------------------------------------------
# Outbox
# --------------------------------------------------------------------------

OUTBOX_KEY = ["channel", "kind", "as_of", "metric"]


def not_posted(candidates: DataFrame, posted: DataFrame) -> DataFrame:
    """Candidates whose (channel, kind, as_of, metric) matches no posted row;
    a NULL metric matches a NULL metric.  Texts are not compared."""
    cond = None
    for k in OUTBOX_KEY:
        part = candidates[k].eqNullSafe(posted[k])
        cond = part if cond is None else cond & part
    return candidates.join(posted.select(*OUTBOX_KEY), cond, "left_anti")


def append_outbox(pending: DataFrame, outbox_path: str, schema: T.StructType) -> None:
    """Append the pending rows not yet in the outbox; a rerun adds nothing."""
    spark = pending.sparkSession
    name = create_if_absent(spark, outbox_path, schema)
    spark.catalog.refreshTable(name)
    new_rows = not_posted(conform(pending, schema), spark.table(name))
    # The anti-join reads the table it appends to; materialise the new rows
    # through a checkpoint so the write does not re-read its own output.
    new_rows = reliable_checkpoint(new_rows)
    new_rows.write.insertInto(name)
    spark.catalog.refreshTable(name)
