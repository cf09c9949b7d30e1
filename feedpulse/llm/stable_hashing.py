"""Near-duplicate embeddings by Euclidean p-stable hashing and exact cosine checks.

Normalised vectors are projected on random directions and the projections are cut into steps
of equal width.  The steps of one table's projections together name a bucket, so vectors at
a small distance often share one.  All vectors of a bucket are compared, block against block
if there are many, and similar ones form a family; within each family every pair is then
measured exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.columnar import bytes_matrix, runs
from feedpulse.llm.components import connected_components
from feedpulse.llm.families import block_pairs, links_in_buckets
from feedpulse.llm.neighbours import stars
from feedpulse.llm.vectors import directions, matrix, usable
from feedpulse.session import reliable_checkpoint

#: A pair at cosine 0.95 shares a bucket of one table with probability 0.25, and misses all tables with
#: probability 0.001; unrelated vectors share one with probability 0.0007.
TABLES, PROJECTIONS, STEP = 24, 10, 2.0
BLOCK = 2000


def _buckets(vectors: DataFrame) -> DataFrame:
    """``(bucket, vec_id, small)`` for each table; ``small`` is the direction in one byte a component."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = directions(matrix(batch.column(1)))
            random = np.random.default_rng([7, rows.shape[1]])
            lines = random.standard_normal((rows.shape[1], TABLES * PROJECTIONS))
            offsets = random.uniform(0, STEP, TABLES * PROJECTIONS)
            steps = np.floor((rows @ lines + offsets) / STEP).astype(np.int64).astype(np.uint64)
            small = np.round(rows / np.abs(rows).max(axis=1, keepdims=True) * 127).astype(np.int8)
            small = pa.array([x.tobytes() for x in small], pa.binary())
            for table in range(TABLES):
                bucket = np.full(len(rows), table, np.uint64)
                for step in steps.T[table * PROJECTIONS:(table + 1) * PROJECTIONS]:
                    bucket = (bucket ^ step) * np.uint64(0x9E3779B97F4A7C15)
                    bucket ^= bucket >> np.uint64(31)
                yield pa.RecordBatch.from_arrays([pa.array(bucket.astype(np.int64)), batch.column(0), small],
                                                 ["bucket", "vec_id", "small"])

    return vectors.mapInArrow(project, "bucket long, vec_id long, small binary")


def _copies(vectors: DataFrame) -> DataFrame:
    """``(u, v)``: each vector that repeats an earlier one exactly, and the first of its kind."""
    keyed = vectors.select("vec_id", F.xxhash64("vector").alias("key"), F.hash("vector").alias("more"))
    first = keyed.groupBy("key", "more").agg(F.min("vec_id").alias("v"))
    return keyed.join(first, ["key", "more"]).where("vec_id != v").select(F.col("vec_id").alias("u"), "v")


def _candidate_links(vectors: DataFrame, cosine: float) -> DataFrame:
    """``(u, v)``: links that connect all vectors of one bucket that look similar in one-byte precision.

    Exact copies share all buckets, so only the first of them is compared.
    """
    copies = reliable_checkpoint(_copies(vectors))
    different = vectors.join(copies.select(F.col("u").alias("vec_id")), "vec_id", "left_anti")
    rows = _buckets(different.select("vec_id", "vector")).select(
        "bucket", F.col("vec_id").alias("id"), F.col("vec_id").alias("family"), F.col("small").alias("sketch"))

    def unpack(column: pa.ChunkedArray) -> np.ndarray:
        small = bytes_matrix(column, len(column[0].as_py())).view(np.int8).astype(np.float32)
        return small / np.linalg.norm(small, axis=1, keepdims=True)

    def alike(some: np.ndarray, more: np.ndarray) -> np.ndarray:
        # One byte a component moves a cosine by less than 0.02.
        return some @ more.T >= cosine - 0.02

    return copies.union(links_in_buckets(rows, unpack, alike))


def _measured_links(vectors: DataFrame, members: DataFrame, cosine: float) -> DataFrame:
    """Per vector and pair of blocks: ``n`` exact links, and ``v``, the smallest row it is connected to there."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, ["family", "pair"]):
            ids, block = table["vec_id"].to_numpy(), table["block"].to_numpy()
            rows = directions(matrix(table["vector"]))
            link = rows @ rows.T
            # The product is exact to about 1e-15; values on the edge are measured pair by pair.
            edge = np.argwhere(np.abs(link - cosine) < 1e-12)
            link = link >= cosine
            if len(edge):
                link[edge[:, 0], edge[:, 1]] = np.einsum("ij,ij->i", rows[edge[:, 0]], rows[edge[:, 1]]) >= cosine
            np.fill_diagonal(link, False)
            if block.min() != block.max():
                link &= block[:, None] != block[None, :]
            root = stars(len(ids), *np.nonzero(np.triu(link)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(ids[root]), pa.array(link.sum(axis=1), pa.int64())], ["u", "v", "n"])

    sizes = members.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    rows = members.join(sizes, "family").join(vectors, "vec_id")
    return (block_pairs(rows, "vec_id").repartition("family", "pair").sortWithinPartitions("family", "pair")
            .select("family", "pair", "vec_id", "block", "vector").mapInArrow(compare, "u long, v long, n long"))


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Links and classes of vectors whose cosine is ``cosine`` or more, in double precision.

    ``vectors`` needs ``vec_id`` (whole numbers, unique) and ``embedding``; other columns are ignored.
    Returns one row per vector: ``vec_id``, ``n_links`` (other vectors linked with it), ``component_id``
    (the smallest vec_id reachable over links) and ``kept`` (true for that one).  Vectors that are
    null or zero, or hold null or non-finite components, link with nothing.  An empty table gives an
    empty result.  All vectors must have the same number of components.
    """
    found = reliable_checkpoint(usable(vectors))
    families = connected_components(_candidate_links(found, cosine))
    members = families.select(F.col("component").alias("family"), F.col("id").alias("vec_id"))
    links = reliable_checkpoint(_measured_links(found, members, cosine))
    counts = links.groupBy(F.col("u").alias("vec_id")).agg(F.sum("n").alias("n_links"))
    classes = connected_components(links).withColumnRenamed("id", "vec_id")
    return (vectors.select(F.col("vec_id").cast("long")).join(counts, "vec_id", "left").join(classes, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
