"""Mixing document sources to target weights by systematic sampling.

Every document of a source gets the same expected number of copies, the source's target divided by
its size.  Documents are laid in a row, their expected copies are summed up from the first on,
and a document is taken once for each whole number its part of the sum passes, after one random
offset per source.  So a document is taken either the number of times expected rounded
down or rounded up, and the total is right to within one document.  Documents differ in size, so of
several random offsets each source uses the one whose words come nearest to its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedpulse.session import reliable_checkpoint

WEIGHTS = (5.0, 2.0, 1.0)
#: Documents whose order is found in one task at most, about.
BUCKET = 50_000
#: Random offsets tried for each source.
OFFSETS = 32


def word_count(text: Column) -> Column:
    """Runs of characters other than space and U+0009 to U+000D; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], total: float, most: float) -> DataFrame:
    """The words to take from each source.

    ``sizes`` has ``source`` and ``source_size``.  Sources, by code point and null last, take the weights in
    turn and share ``total`` times all words by weight.  A target stops at ``most`` times its source's
    size, and what is left over is shared by weight among the others.  Sources are looked at in
    order of size to weight: once one is not above its limit at the current share, none after it is.
    There is one row per source, so plain windows over them are small.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    by_room = Window.orderBy("room", F.col("source").isNull(), "source")
    shares = (sizes.withColumn("weight", weight)
              .withColumn("limit", most * F.col("source_size")).withColumn("room", F.col("limit") / F.col("weight"))
              .withColumn("full", F.coalesce(F.sum("limit").over(
                  by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
              .withColumn("open", F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing)))
              .withColumn("share", (total * F.sum("source_size").over(everything) - F.col("full")) / F.col("open"))
              .withColumn("level", F.min(F.when(F.col("share") <= F.col("room"), F.struct("room", "share")))
                          .over(everything)["share"]))
    target = F.when(F.col("level").isNull(), F.col("limit")).otherwise(F.least("limit", F.col("level") * F.col("weight")))
    return shares.select("source", "source_size", target.alias("target"))


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, total: float = 1.5, most: float = 2.0,
        seed: int = 1) -> DataFrame:
    """How often each document is taken so that the sources meet their target weights.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are ignored.  Returns one row per
    document: ``doc_id``, ``size`` (its words), ``source_size``, ``target`` (of its source), ``copies`` and ``taken``
    (``copies`` times ``size``).  Documents without a source form a source of their own.  A source without
    any words is not taken.  The same input and ``seed`` give the same copies.  An empty table gives an
    empty result.

    A source's documents are laid in a row bucket by bucket, by size within a bucket, so a source of any
    size is ordered in many small tasks and long documents are spread evenly.
    """
    sized = reliable_checkpoint(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    buckets = sized.count() // BUCKET + 1
    bucket = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(buckets))
    placed = sized.withColumn("bucket", bucket)

    counts = placed.groupBy("source", "bucket").agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    sizes = counts.groupBy("source").agg(F.sum("words").alias("source_size"))
    earlier = F.coalesce(F.sum("n").over(
        Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    targets = source_targets(sizes, weights, total, most)
    plan = (counts.withColumn("earlier", earlier).alias("c")
            .join(targets.alias("t"), F.col("c.source").eqNullSafe(F.col("t.source")))
            .select("c.source", "bucket", "earlier", "source_size", "target"))

    # Every other bucket runs from large to small, so sizes change little where buckets meet.
    along = F.when(F.col("bucket") % 2 == 0, F.col("size")).otherwise(-F.col("size"))
    ranked = placed.withColumn("within", F.row_number().over(
        Window.partitionBy("source", "bucket").orderBy(along, "doc_id")))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    laid = reliable_checkpoint(
        ranked.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source"))
                               & (F.col("d.bucket") == F.col("p.bucket")))
        .select("doc_id", "d.source", "size", "source_size", "target", expected.alias("expected"),
                (F.col("earlier") + F.col("within")).alias("position")))

    def copies(offset: Column) -> Column:
        passed = F.floor(F.col("position") * F.col("expected") + offset)
        return F.least(passed - F.floor((F.col("position") - 1) * F.col("expected") + offset), F.ceil(F.lit(most)))

    def offset(n: int) -> Column:
        return F.pmod(F.xxhash64("source", F.lit(seed), F.lit(n)), F.lit(1 << 30)) / float(1 << 30)

    miss = [F.abs(F.sum(copies(offset(n)) * F.col("size")) - F.first("target")) for n in range(OFFSETS)]
    best = (laid.groupBy("source").agg(F.least(*[F.struct(m.alias("miss"), F.lit(n).alias("n")) for n, m in enumerate(miss)])["n"].alias("n"))
            .select(F.col("source").alias("of"), F.element_at(F.array(*[offset(n) for n in range(OFFSETS)]), F.col("n") + 1).alias("offset")))
    return (laid.join(best, F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "size", "source_size", "target", copies(F.col("offset")).alias("copies"))
            .withColumn("taken", F.col("copies") * F.col("size")))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, total: float = 1.5, most: float = 2.0,
                    seed: int = 1) -> DataFrame:
    """The mix itself: each row of ``docs`` with all its columns, once per copy taken.

    Rows that share a ``doc_id`` are taken one by one, each as often as the mix says for one of them.
    """
    def numbered(rows: DataFrame, order: str) -> DataFrame:
        return rows.withColumn("nth", F.row_number().over(Window.partitionBy("taken_id").orderBy(order)))

    copies = numbered(mix(docs, weights, total, most, seed).select(
        F.col("doc_id").alias("taken_id"), F.col("copies").cast("int")), "copies")
    whole = numbered(docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("taken_id"),
                                 F.xxhash64("text").alias("mark")), "mark")
    return (whole.join(copies.where("copies > 0"), ["taken_id", "nth"])
            .select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*"))
