"""Results between the stages of an operator, kept in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from feedpulse.session import shared_dir


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and read it back.

    This cuts the lineage, survives lost executors and tells the planner the real size, so that it sends a small
    table to all workers instead of shuffling a large one.
    """
    folder = shared_dir(df.sparkSession, "stages", uuid.uuid4().hex)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
