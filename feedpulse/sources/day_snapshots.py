"""A table kept as snapshots that share the days they have in common.

A snapshot is a list of day folders.  A change writes the folders of the days it changes and publishes a new
list, which refers to the earlier folders for all other days.  Folders are never written twice, so
every earlier snapshot stays readable by its number.  Each list is one row in one file: a run that stops
before it is in place leaves the table as it was.  There may be one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.session import reliable_checkpoint

LISTS = T.StructType([
    T.StructField("snapshot", T.IntegerType()),
    # A table outside the store that still supplies all days but the ones replaced since.
    T.StructField("base", T.StringType()),
    T.StructField("replaced", T.ArrayType(T.StringType())),
    T.StructField("folders", T.MapType(T.StringType(), T.StringType())),
])


def _day_key(day: str) -> str:
    """The folder name of a day: the text itself if it is made of digits and dashes, else its bytes in hex."""
    return day if re.fullmatch("[0-9-]+", day) else "x" + day.encode().hex().upper()


def _day_key_column(day: Column) -> Column:
    return F.when(day.rlike(r"\A[0-9-]+\z"), day).otherwise(F.concat(F.lit("x"), F.hex(F.encode(day, "UTF-8"))))


class DaySnapshots:
    """Snapshots below ``root`` of a table with ``schema``, whose column ``day`` holds dates as text, never NULL."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, day: str = "event_date"):
        self._spark, self._root, self._schema, self._day = spark, root.rstrip("/"), schema, day

    def _lists(self) -> DataFrame:
        try:
            return self._spark.read.schema(LISTS).parquet(f"{self._root}/lists")
        except AnalysisException:
            # Nothing was published yet, so the folder does not exist.
            return self._spark.createDataFrame([], LISTS)

    def _list(self, snapshot: int | None) -> T.Row | None:
        lists = self._lists()
        if snapshot is not None:
            found = lists.where(F.col("snapshot") == snapshot).first()
            if found is None:
                raise ValueError(f"there is no snapshot {snapshot}")
            return found
        return lists.orderBy(F.desc("snapshot")).first()

    def _publish(self, base: str | None, replaced: list[str], folders: dict[str, str]) -> int:
        last = self._list(None)
        number = 0 if last is None else last["snapshot"] + 1
        row = self._spark.createDataFrame([(number, base, replaced, folders)], LISTS)
        row.coalesce(1).write.mode("append").parquet(f"{self._root}/lists")
        return number

    def refer_to(self, path: str) -> int:
        """Publish a snapshot that is the Parquet table at ``path``, without copying it.

        It stays as it is only while that table does.
        """
        return self._publish(path, [], {})

    def _rows(self, found: T.Row | None, days: list[str] | None = None) -> DataFrame:
        """The rows of a snapshot, or those of the given days."""
        if found is None:
            return self._spark.createDataFrame([], self._schema)
        folders, day = found["folders"], F.col(self._day)
        if days is not None:
            folders = {key: folders[key] for key in map(_day_key, days) if key in folders}
        parts = []
        if folders:
            parts.append(self._spark.read.schema(self._schema).parquet(*[f"{self._root}/{f}" for f in folders.values()]))
        if found["base"] is not None:
            base = self._spark.read.schema(self._schema).parquet(found["base"]).where(~day.isin(found["replaced"]))
            parts.append(base if days is None else base.where(day.isin(days)))
        return reduce(DataFrame.unionByName, parts) if parts else self._spark.createDataFrame([], self._schema)

    def read(self, snapshot: int | None = None) -> DataFrame:
        """The table as of a snapshot, the newest one by default."""
        return self._rows(self._list(snapshot))

    def replace(self, rows: DataFrame, days: list[str] | None = None, snapshot: int | None = None) -> int:
        """Publish a snapshot in which ``rows`` replace all rows of ``days`` (by default: all days).

        ``rows`` must lie on those days.  It starts from ``snapshot``, the newest one by default.  Days whose rows stay the
        same, in every column and number, keep their folder.  Returns the new snapshot's number.
        """
        found = self._list(snapshot)
        columns = self._schema.fieldNames()
        if found is None:
            return self._publish(None, [], self._write(rows.select(*columns)))
        rows = reliable_checkpoint(rows.select(*columns))
        before = self._rows(found, days)
        both = rows.withColumn("change", F.lit(1)).unionByName(before.withColumn("change", F.lit(-1)))
        # At most one value per replaced day.
        changed = [r[0] for r in both.groupBy(*columns).agg(F.sum("change").alias("change")).where("change != 0")
                   .select(self._day).distinct().collect()]
        written = self._write(rows.where(F.col(self._day).isin(changed))) if changed else {}
        kept = {key: folder for key, folder in found["folders"].items() if key not in set(map(_day_key, changed))}
        return self._publish(found["base"], sorted({*found["replaced"], *changed}), kept | written)

    def _write(self, rows: DataFrame) -> dict[str, str]:
        """Write each day of ``rows`` to a folder of its own and return the folders by day key."""
        run = uuid.uuid4().hex
        keyed = rows.withColumn("day_key", _day_key_column(F.col(self._day)))
        keyed.hint("rebalance", "day_key").write.partitionBy("day_key").parquet(f"{self._root}/{run}")
        stored = self._spark.read.schema(T.StructType([T.StructField("day_key", T.StringType())])).parquet(f"{self._root}/{run}")
        return {r[0]: f"{run}/day_key={r[0]}" for r in stored.distinct().collect()}

    def history(self) -> DataFrame:
        """Every snapshot's day folders: ``snapshot``, ``folder`` and whether that day ``changed`` with it."""
        days = self._lists().select("snapshot", F.explode("folders").alias("day_key", "folder"))
        before = days.select((F.col("snapshot") + 1).alias("snapshot"), "folder", F.lit(False).alias("changed"))
        return days.join(before, ["snapshot", "folder"], "left").select(
            "snapshot", "folder", F.coalesce("changed", F.lit(True)).alias("changed"))

    def stored_days(self) -> DataFrame:
        """The rows of all day folders that any snapshot lists, each read once, with their ``folder``."""
        folders = [r[0] for r in self.history().select("folder").distinct().collect()]
        if not folders:
            return self._spark.createDataFrame([], self._schema).withColumn("folder", F.lit(None).cast("string"))
        folder = F.regexp_extract(F.col("_metadata.file_path"), r"([0-9a-f]{32}/day_key=[^/]*)/[^/]*$", 1)
        return (self._spark.read.schema(self._schema).parquet(*[f"{self._root}/{f}" for f in folders])
                .select("*", folder.alias("folder")))
