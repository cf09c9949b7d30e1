"""Near-duplicate documents by an LSH forest over MinHash signatures.

Documents with equal shingle sets are one class from the start.  Each distinct set gets
a signature of 128 MinHash bytes.  The forest holds 16 sorted orders of all signatures,
each rotated so that another eight bytes come first.  In an order, a document's
candidates are the neighbours with the longest common prefix; it climbs to shorter
prefixes until it has found similar partners, and in crowded regions it must share a
longer prefix.  Similar neighbours form families.

That search is short where many are alike, so a second one looks for what it left apart: all
documents of different families that share the first bytes of an order are compared.  Inside
each family, full shingle sets are compared exactly, block against block, so a link does
not depend on the estimate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.columnar import bytes_matrix, map_small_batches, overlapping_tables, runs, slices
from feedpulse.llm.components import connected_components
from feedpulse.llm.families import BUCKET_BLOCK, block_pairs, links_in_buckets
from feedpulse.llm.neighbours import link_ahead, stars
from feedpulse.llm.shingles import Shingler
from feedpulse.llm.worker_memory import remembered
from feedpulse.session import reliable_checkpoint

TREES, DEPTH = 16, 8
SIGNATURE = TREES * DEPTH
LEAST_PREFIX = 3
#: Rows of a crowded region that are searched at the least prefix; each doubling asks for one byte more.
CROWD = 64
#: Bytes of an order that documents of different families share when they are compared, and one more where more
#: than BUCKET_BLOCK share them.  Of the pairs that are alike by 80 %, one in 4,600 shares no such prefix in any of the
#: orders, and one in 570 no longer one.
SHARED_PREFIX = 4
#: Most documents, and most shingles together, that a block of a family is planned for.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 1000, 2_000_000


def _signature(shingles: np.ndarray, factors: np.ndarray, offsets: np.ndarray) -> bytes:
    """One byte for each of 128 random orders: a hash of the set's first shingle in that order."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    first = np.full(SIGNATURE, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(short), 2048):
        part = short[start:start + 2048]
        np.minimum(first, (factors[:, None] * part + offsets[:, None]).min(axis=1), out=first)
    first ^= first >> np.uint32(15)
    return ((first * np.uint32(0x85EBCA6B)) >> np.uint32(24)).astype(np.uint8).tobytes()


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """``(doc_id, n_shingles, set_key, signature)`` of every document, over its whole text."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = remembered(Shingler, width)
        random = np.random.default_rng(20)
        factors = random.integers(0, 1 << 32, SIGNATURE, np.uint32) | np.uint32(1)
        offsets = random.integers(0, 1 << 32, SIGNATURE, np.uint32)
        import xxhash
        for batch in slices(batches, "text"):
            counts, keys, signed = [], [], []
            for text in batch.column(1).cast(pa.binary()).to_pylist():
                shingles = shingler(text)
                counts.append(len(shingles))
                keys.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                signed.append(_signature(shingles, factors, offsets))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(signed, pa.binary())], ["doc_id", "n_shingles", "set_key", "signature"])

    return map_small_batches(
        docs.select(F.col("doc_id").cast("long"), "text"), sign, "doc_id long, n_shingles long, set_key binary, signature binary")


def _least(similarity: float) -> float:
    """Five standard deviations of the estimate below the wanted similarity."""
    return similarity - 5 * (similarity * (1 - similarity) / SIGNATURE) ** 0.5


def _candidate_links(distinct: DataFrame, similarity: float) -> DataFrame:
    """``(u, v)``: links from each document to a similar one near it in some sorted order."""
    rotated = F.concat(F.expr(f"substring(signature, tree * {DEPTH} + 1)"),
                       F.expr(f"substring(signature, 1, tree * {DEPTH})"))
    forest = (distinct.select("doc_id", "signature", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
              .select("tree", rotated.alias("sorted_signature"), "doc_id")
              .repartitionByRange("tree", "sorted_signature", "doc_id")
              .sortWithinPartitions("tree", "sorted_signature", "doc_id"))
    least = _least(similarity)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in overlapping_tables(batches, 40_000, 1_000):
            tree = table["tree"].to_numpy()
            ids = table["doc_id"].to_numpy()
            signed = bytes_matrix(table["sorted_signature"], SIGNATURE)
            prefix = np.ascontiguousarray(signed[:, :DEPTH]).view(">u8").ravel().astype(np.uint64)

            def together(i: np.ndarray, step: int) -> np.ndarray:
                depth = min(DEPTH, LEAST_PREFIX + max(0, (step // CROWD).bit_length()))
                apart = (prefix[i] ^ prefix[i + step]) >> np.uint64(8 * (DEPTH - depth))
                return (apart == 0) & (tree[i] == tree[i + step])

            def similar(i: np.ndarray, j: np.ndarray) -> np.ndarray:
                out = np.zeros(len(i), bool)
                for start in range(0, len(i), 8192):
                    part = slice(start, start + 8192)
                    out[part] = (signed[i[part]] == signed[j[part]]).mean(axis=1) >= least
                return out

            root = link_ahead(len(ids), together, similar)
            linked = np.flatnonzero(root != np.arange(len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], ["u", "v"])

    return forest.mapInArrow(link, "u long, v long")


def _links_between_families(distinct: DataFrame, families: DataFrame, similarity: float) -> DataFrame:
    """``(u, v)``: links that connect similar documents of different families which share a prefix in some order."""

    def alike(some: np.ndarray, more: np.ndarray) -> np.ndarray:
        out = np.empty((len(some), len(more)), bool)
        for start in range(0, len(some), 32):
            equal = some[start:start + 32, None] == more[None]
            out[start:start + 32] = np.count_nonzero(equal, axis=2) >= _least(similarity) * SIGNATURE
        return out

    def prefix(bytes_: int) -> Column:
        return F.xxhash64("tree", F.expr(f"substring(signature, tree * {DEPTH} + 1, {bytes_})"))

    rows = (distinct.join(families, distinct["doc_id"] == families["id"], "left")
            .select("doc_id", F.coalesce("component", "doc_id").alias("family"), "signature",
                    F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
            .select(F.col("doc_id").alias("id"), "family", prefix(SHARED_PREFIX).alias("bucket"),
                    prefix(SHARED_PREFIX + 1).alias("longer")))
    # Most prefixes belong to one family alone; only the others need their signatures.
    mixed = (rows.groupBy("bucket").agg(F.min("family").alias("low"), F.max("family").alias("high"), F.count("*").alias("n"))
             .where("low != high").select("bucket", (F.col("n") > BUCKET_BLOCK).alias("crowded")))
    shared = rows.join(mixed, "bucket").select("id", "family", F.when(F.col("crowded"), F.col("longer"))
                                               .otherwise(F.col("bucket")).alias("bucket"))
    signed = distinct.select(F.col("doc_id").alias("id"), F.col("signature").alias("sketch"))
    return links_in_buckets(shared.join(signed, "id"), lambda column: bytes_matrix(column, SIGNATURE), alike)


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections of sorted sets."""
    sizes = np.array([len(s) for s in sets])
    values = np.concatenate(sets)
    owners = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    first = np.concatenate([[True], values[1:] != values[:-1]])
    column = np.cumsum(first) - 1
    shared = np.bincount(column) > 1
    kept = shared[column]
    owners, column = owners[kept], (np.cumsum(shared) - 1)[column[kept]]
    total = np.zeros((len(sets), len(sets)), np.float32)
    width = max(64, 8_000_000 // len(sets))
    for low in range(0, int(shared.sum()), width):
        start, stop = np.searchsorted(column, [low, low + width])
        member = np.zeros((len(sets), width), np.float32)
        member[owners[start:stop], column[start:stop] - low] = 1
        total += member @ member.T
    return total


def _exact_links(docs: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """``(u, v)``: links confirmed on full sets between the documents of each family."""

    def reduce_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = remembered(Shingler, width)
        for batch in slices(batches, "text"):
            sets = [shingler(text).tobytes() for text in batch.column(3).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sets, pa.binary())],
                                             ["family", "doc_id", "blocks", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, ["family", "pair"]):
            if table.num_rows < 2:
                continue
            ids, block = table["doc_id"].to_numpy(), table["block"].to_numpy()
            sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
            sizes = np.array([len(s) for s in sets], np.float64)
            common = _overlaps(sets)
            link = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
            left, right = np.nonzero(np.triu(link, 1))
            root = stars(len(ids), left, right)
            linked = np.flatnonzero(root != np.arange(len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], ["u", "v"])

    sizes = members.groupBy("family").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_DOCUMENTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"))
    wanted = members.join(sizes, "family").select("family", "doc_id", "blocks")
    sets = (wanted.join(docs.select(F.col("doc_id").cast("long"), "text"), "doc_id")
            .select("family", "doc_id", "blocks", "text")
            .transform(map_small_batches, reduce_texts, "family long, doc_id long, blocks long, shingles binary"))
    return (block_pairs(sets, "doc_id").repartition("family", "pair")
            .sortWithinPartitions("family", "pair").select("family", "pair", "doc_id", "block", "shingles")
            .transform(map_small_batches, compare, "u long, v long"))


def near_duplicate_classes(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The near-duplicate class of every document.

    Two documents are linked if their sets of ``width``-word shingles share at least
    ``percent`` % of their union; a class is everything reachable over links.

    ``docs`` needs ``doc_id`` (whole numbers, unique) and ``text``; other columns are
    ignored.  Returns one row per document: ``doc_id``, ``n_shingles`` (set size),
    ``component_id`` (the smallest doc_id of the class) and ``kept`` (true for that one).
    Texts that are null or have no words have no shingles and are linked with nothing.  An
    empty table gives an empty result.
    """
    signed = reliable_checkpoint(signatures(docs, width))
    filled = signed.where("n_shingles > 0")
    distinct = reliable_checkpoint(filled.groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n_shingles"),
        F.min("signature").alias("signature")))
    nearby = reliable_checkpoint(connected_components(_candidate_links(distinct, percent / 100)))
    more = _links_between_families(distinct, nearby, percent / 100)
    families = connected_components(nearby.select(F.col("id").alias("u"), F.col("component").alias("v")).union(more))
    members = (distinct.join(families, distinct["doc_id"] == families["id"])
               .select(F.col("component").alias("family"), "doc_id", "n_shingles"))
    classes = connected_components(_exact_links(docs, members, width, percent))
    named = (distinct.join(classes, distinct["doc_id"] == classes["id"], "left")
             .select("set_key", F.coalesce("component", "doc_id").alias("class_id")))
    component = F.when(F.col("n_shingles") > 0, F.col("class_id")).otherwise(F.col("doc_id"))
    return (signed.drop("signature").join(named, "set_key", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
