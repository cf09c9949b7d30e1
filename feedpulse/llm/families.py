"""All-against-all comparison inside buckets and families of similar rows, cut into blocks.

A bucket or family can hold a large share of all rows, so it is never gathered in one task:
its rows are dealt into blocks, and every pair of blocks is its own small task group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.columnar import whole_runs
from feedpulse.llm.neighbours import stars

#: Rows that a block of a bucket is planned for.
BUCKET_BLOCK = 4000


def block_pairs(rows: DataFrame, id_column: str) -> DataFrame:
    """Deal rows of ``(family, blocks, id, ...)`` to pairs of the family's ``blocks`` blocks.

    Each row gets ``block`` and appears once for
    every block of its family (also its own), under ``pair``: the smaller and larger block
    number.  Any two rows of a family meet under exactly one ``pair``.
    """
    block = F.pmod(F.xxhash64(id_column), F.col("blocks")).cast("int")
    return (rows.withColumn("block", block)
            .withColumn("other", F.explode(F.sequence(F.lit(0), (F.col("blocks") - 1).cast("int"))))
            .withColumn("pair", F.least("block", "other").cast("long") * (1 << 31) + F.greatest("block", "other"))
            .drop("other", "blocks"))


def _pairs_apart(family: np.ndarray, block: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Groups of rows to compare, each with each, so that all rows of different families meet.

    Rows of two blocks meet only across the blocks.  The largest family is not compared with itself.
    """
    names, counts = np.unique(family, return_counts=True)
    if len(names) < 2:
        return []
    others = family != names[counts.argmax()]
    left = block == block[0]
    if left.all():
        return [(np.flatnonzero(others), np.arange(len(family)))]
    return [(np.flatnonzero(left & others), np.flatnonzero(~left)),
            (np.flatnonzero(left & ~others), np.flatnonzero(~left & others))]


def links_in_buckets(rows: DataFrame, unpack: Callable[[pa.ChunkedArray], np.ndarray],
                     alike: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """``(u, v)``: links that connect all similar rows of different families in each bucket.

    ``rows`` has ``bucket``, ``id``, ``family`` (long) and ``sketch`` (binary).  Every two rows of a bucket are compared
    unless they are of one family, which counts as connected already.  ``unpack`` makes an
    array of sketches, and ``alike`` says for each row of one such array which rows of another are similar.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_runs(batches, ["bucket", "pair"]):
            ids, family, block = (table[name].to_numpy() for name in ("id", "family", "block"))
            sketches = unpack(table["sketch"])
            left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for low, high in zip(starts, starts[1:]):
                if high - low < 2:
                    continue
                found = [np.zeros((2, 0), np.int64)]
                for some, more in _pairs_apart(family[low:high], block[low:high]):
                    i, j = np.nonzero(alike(sketches[low + some], sketches[low + more]))
                    found.append(np.stack([some[i], more[j]]))
                i, j = np.concatenate(found, axis=1)
                if len(i):
                    root = stars(high - low, i, j)
                    linked = np.flatnonzero(root != np.arange(high - low))
                    left.append(low + linked)
                    right.append(low + root[linked])
            yield pa.RecordBatch.from_arrays([pa.array(ids[np.concatenate(left)]), pa.array(ids[np.concatenate(right)])],
                                             ["u", "v"])

    large = (rows.groupBy("bucket").agg(F.ceil(F.count("*") / BUCKET_BLOCK).alias("blocks")).where("blocks > 1"))
    dealt = rows.join(large, "bucket", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    return (block_pairs(dealt, "id").repartition("bucket", "pair").sortWithinPartitions("bucket", "pair")
            .select("bucket", "pair", "id", "family", "block", "sketch").mapInArrow(compare, "u long, v long"))
