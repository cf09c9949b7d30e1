"""Log loads, batch and streamed, of logs that are empty, clean throughout or refused throughout."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from feedpulse.plans import ingest
from feedpulse.sources import tables
from feedpulse.streaming import ingest as stream_ingest

LOGS = {"none": "false", "clean": "reason is null", "refused": "reason is not null"}


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.mark.parametrize("kind", LOGS)
def test_one_sided_logs(spark, sf0001, kind):
    folder = _fresh()
    feed = ingest.quality.classify_feed(tables.feed_actions(spark, sf0001)).where(LOGS[kind]).drop("reason")
    sent = ingest.quality.classify_messages(tables.message_actions(spark, sf0001)).where(LOGS[kind]).drop("reason")
    feed.write.parquet(f"{folder}/feed_actions.parquet")
    sent.write.parquet(f"{folder}/message_actions.parquet")
    loads = [(feed, ingest.FEED_COLUMNS, ingest.load_feed_log, stream_ingest.feed_stream_ingest),
             (sent, ingest.MESSAGE_COLUMNS, ingest.load_message_log, stream_ingest.message_stream_ingest)]
    for log, columns, load, stream in loads:
        rows = log.count()
        want = (rows, 0) if kind == "clean" else (0, rows)
        root = load(spark, folder, _fresh())
        streamed = _fresh()
        assert stream(spark, folder, streamed).count() == want[0]
        for module, at in ((ingest, root), (stream_ingest, streamed)):
            refused = module.read_quarantine(spark, at, columns)
            assert (module.read_clean(spark, at, columns).count(), refused.count()) == want
            assert refused.where(F.col("reason").isNull()).count() == 0
