"""Connected components of a graph given as a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.session import reliable_checkpoint


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, left: str = "u", right: str = "v") -> DataFrame:
    """Label every vertex of an edge with the smallest vertex it can reach.

    Alternates two steps until nothing changes: each vertex hands its larger
    neighbours to its smallest neighbour, then its smaller ones.  Both need only a
    minimum per vertex (combined before the shuffle) and an equi-join, so a vertex
    with very many neighbours is split like any skewed join.  Edges stay
    distributed; every round is checkpointed, so a lost executor costs one round.

    Returns ``(id, component)`` for all vertices that have an edge to another
    vertex.  Loops and repeated edges change nothing; an empty table gives none.
    """
    edges = reliable_checkpoint(
        edges.where(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v")).distinct())
    before = _fingerprint(edges)
    while before[0]:
        both = edges.union(edges.select("v", "u"))
        smallest = both.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("u", "low"))
        spread = (both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
                  .distinct())
        smallest = spread.groupBy("u").agg(F.min("v").alias("low"))
        joined = spread.join(smallest, "u")
        pulled = joined.select(F.explode(F.array(F.struct("u", F.col("low").alias("v")),
                                                 F.struct(F.col("v").alias("u"), F.col("low").alias("v")))).alias("e"))
        edges = reliable_checkpoint(pulled.select("e.*").where("u != v").distinct())
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(roots)
