"""A token-id store: ORC files with one row of ids per document.

ORC writes the ids with integer run-length encoding, in stripes that are read in parallel.
Each stripe has a row index and a Bloom filter on ``doc_id``, so a lookup of documents
reads only the stripes, and the row groups in them, that can hold those ids.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedpulse.llm.columnar import map_small_batches, slices
from feedpulse.llm.token_ids import default_tokenizer_file, shared_encoder
from feedpulse.session import reliable_checkpoint, shared_dir

ORC_OPTIONS = {
    "orc.stripe.size": str(64 << 20),
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "compression": "zstd",
}
SCHEMA = "part int, doc_id long, ids array<int>"


def write_token_ids(docs: DataFrame, folder: str, tokenizer_file: str | None = None, end_id: int = 2) -> None:
    """Encode every whole text and write its ids, ``end_id`` last, in ascending doc_id order.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null or empty text is
    written as its end token alone.  Files cover consecutive ranges of doc_id, numbered by ``part``.
    ``folder`` must not exist yet.
    """
    path = tokenizer_file or default_tokenizer_file()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(path)
        end = end_id.to_bytes(4, "little")
        for batch in slices(batches, "text", 2 << 20):
            found = [encoder(text) + end for text in batch.column(2).to_pylist()]
            ends = np.cumsum([0, *(len(x) // 4 for x in found)])
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), ids], ["part", "doc_id", "ids"])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (ordered.select(F.spark_partition_id().alias("part"), "doc_id", "text")
     .transform(map_small_batches, encode, SCHEMA).write.options(**ORC_OPTIONS).orc(folder))


def read_token_ids(spark: SparkSession, folder: str, doc_ids: list[int] | None = None) -> DataFrame:
    """The stored rows, or those of the given documents by way of the files' indexes."""
    rows = spark.read.schema(SCHEMA).orc(folder)
    return rows if doc_ids is None else rows.where(F.col("doc_id").isin(doc_ids))


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's ids lie in the whole store, and their checksum, read from the files.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32`` (of the
    ids as little-endian unsigned 32-bit integers).  An empty store gives an empty result.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(2)
            bounds = ids.offsets.to_numpy()
            values = memoryview(np.ascontiguousarray(ids.values.to_numpy(), "<i4")).cast("B")
            sums = [zlib.crc32(values[4 * a:4 * b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.diff(bounds), pa.int64()), pa.array(sums, pa.int64())],
                ["part", "doc_id", "n_tokens", "ids_crc32"])

    measured = reliable_checkpoint(map_small_batches(
        read_token_ids(spark, folder), measure, "part int, doc_id long, n_tokens long, ids_crc32 long"))
    parts = measured.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    # One row per file, so a single running sum over them is small.
    running = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("part", F.coalesce(F.sum("n").over(running), F.lit(0)).alias("before"))
    earlier = F.coalesce(F.sum("n_tokens").over(
        Window.partitionBy("part").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (measured.withColumn("earlier", earlier).join(before, "part")
            .select("doc_id", (F.col("before") + F.col("earlier")).alias("start"), "n_tokens", "ids_crc32"))


def store_token_ids(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write the documents' token ids to a new folder of the shared storage and read back its index."""
    folder = shared_dir(docs.sparkSession, "token_ids", uuid.uuid4().hex)
    write_token_ids(docs, folder, tokenizer_file)
    return token_index(docs.sparkSession, folder)
