"""Continuous ingest of the raw logs into the clean tables and quarantine.

Each log is read as a file stream and split by the same row rules as the
batch load (:mod:`feedpulse.operators.quality`), which depend on the row
alone, so batch boundaries and arrival order cannot change a verdict.  Clean
rows and rejects go to one file sink partitioned by destination table and
event date; Spark's file sink commits each micro-batch through its metadata
log, so a restart resumes after the last committed batch and no row is lost
or written twice.  Readers must read the sink folder itself (not its
subfolders) so that only committed files are seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedpulse import schemas
from feedpulse.operators import quality
from feedpulse.session import shared_dir, source_tag
from feedpulse.sources import tables
from feedpulse.streaming import sources
from feedpulse.streaming.sources import STATE_LAYOUT

FEED_COLUMNS = [f.name for f in schemas.FEED_ACTIONS.fields]
MESSAGE_COLUMNS = [f.name for f in schemas.MESSAGE_ACTIONS.fields]


def start_routed(routed: DataFrame, root: str, available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Start one file sink for a routed log stream: ``root/table=clean`` and
    ``root/table=quarantine``, partitioned by event date, as in the batch load."""
    writer = (routed.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", f"{root}/_checkpoint")
              .partitionBy("table", "event_date"))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start(root)


def run_feed_ingest(spark: SparkSession, folder: str, root: str, file_glob: str | None = None,
                    max_files_per_trigger: int | None = None) -> None:
    """Ingest every feed file available now, resuming from the checkpoint."""
    classified = quality.classify_feed(sources.feed_stream(spark, folder, file_glob, max_files_per_trigger))
    start_routed(quality.routed(classified, normalize_action=True), root).awaitTermination()


def run_message_ingest(spark: SparkSession, folder: str, root: str, file_glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> None:
    """Ingest every message file available now, resuming from the checkpoint."""
    classified = quality.classify_messages(sources.message_stream(spark, folder, file_glob, max_files_per_trigger))
    start_routed(quality.routed(classified, normalize_action=False), root).awaitTermination()


def read_clean(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """Committed clean rows of a streaming ingest root."""
    return tables.routed_table(spark, root, quality.CLEAN, columns)


def read_quarantine(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """Committed quarantined rows, with their reason."""
    return tables.routed_table(spark, root, quality.QUARANTINE, [*columns, "reason"])


def feed_stream_ingest(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Stream the feed log of a data folder into the clean table and
    quarantine; returns the clean feed table."""
    root = store or shared_dir(spark, "streams", STATE_LAYOUT, source_tag(data_dir), "feed_ingest")
    run_feed_ingest(spark, data_dir, root, sources.FEED_TABLE)
    return read_clean(spark, root, FEED_COLUMNS)


def message_stream_ingest(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Stream the message log of a data folder into the clean table and
    quarantine; returns the clean message table."""
    root = store or shared_dir(spark, "streams", STATE_LAYOUT, source_tag(data_dir), "message_ingest")
    run_message_ingest(spark, data_dir, root, sources.MESSAGE_TABLE)
    return read_clean(spark, root, MESSAGE_COLUMNS)
