"""Approximate nearest neighbours with an inverted multi-index.

Vectors are normalised and split into two halves, each quantised on its own centroids; a pair
of centroids is a cell.  A query visits cells in order of the summed distance to the two
centroids, taken from a heap, until the cells hold the wanted share of all entries.  The
entries of visited cells are ranked by exact cosine.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedpulse.llm.vectors import cosines, directions, matrix, usable
from feedpulse.session import reliable_checkpoint

#: Centroids of each half, fitted on at most this many sampled vectors.
CENTROIDS, SAMPLE = 16, 20_000
#: Entries and queries that meet in one task group at most, about.
ENTRY_BLOCK, QUERY_BLOCK = 16_384, 2_048


def _centroids(rows: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Lloyd's k-means from evenly spaced start rows; a centroid that loses all rows stays where it is."""
    centres = rows[np.linspace(0, len(rows) - 1, min(count, len(rows))).astype(int)].copy()
    for _ in range(rounds):
        nearest = _distances(rows, centres).argmin(axis=1)
        for k in np.unique(nearest):
            centres[k] = rows[nearest == k].mean(axis=0)
    return centres


def _distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (rows ** 2).sum(axis=1)[:, None] - 2 * rows @ centres.T + (centres ** 2).sum(axis=1)


def visited_cells(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: float) -> list[tuple[int, int]]:
    """Cells in order of summed centroid distance until they hold ``wanted`` entries.

    ``first`` and ``second`` are a query's distances to the centroids of each half; ``sizes[a, b]`` are the
    entries in cell (a, b).
    """
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, cells, held = [(first[a[0]] + second[b[0]], 0, 0)], [], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        cells.append((int(a[i]), int(b[j])))
        held += sizes[a[i], b[j]]
        if j + 1 < len(b):
            heapq.heappush(heap, (first[a[i]] + second[b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (first[a[i + 1]] + second[b[0]], i + 1, 0))
    return cells


def nearest_vectors(vectors: DataFrame, queries: DataFrame, neighbours: int = 5, share: float = 0.65) -> DataFrame:
    """The ``neighbours`` nearest vectors found for each query, by cosine in double precision.

    Both tables need ``vec_id`` (whole numbers, unique) and ``embedding``; other columns are ignored.  A vector
    is never its own neighbour.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, nearest first,
    ties to the smaller vec_id.  Vectors that are null or zero, or hold null or non-finite
    components, take no part.  With fewer candidates a query gets all of them; an empty table gives an empty
    result.

    ``share`` is the part of all entries that a query visits.  Vectors without any cluster structure need
    about 0.65 for a recall above 0.9; clustered ones need far less.
    """
    entries = reliable_checkpoint(usable(vectors))
    count = entries.count()
    schema = "query_id long, rank int, vec_id long, score double"
    if not count:
        return vectors.sparkSession.createDataFrame([], schema)
    sample = (entries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE) if count > SAMPLE else entries)
    rows = directions(np.array([r[0] for r in sample.orderBy("vec_id").select("vector").collect()], np.float64))
    half = max(1, rows.shape[1] // 2)
    books = [_centroids(part, CENTROIDS) for part in (rows[:, :half], rows[:, half:])]
    wide = len(books[1])

    def cell_numbers(column: pa.Array) -> np.ndarray:
        found = directions(matrix(column))
        return (_distances(found[:, :half], books[0]).argmin(axis=1) * wide
                + _distances(found[:, half:], books[1]).argmin(axis=1))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(cell_numbers(batch.column(1)), pa.int32()), batch.column(1)],
                    ["vec_id", "cell", "vector"])

    index = reliable_checkpoint(entries.mapInArrow(assign, "vec_id long, cell int, vector array<double>"))
    sizes = np.zeros((len(books[0]), wide), np.int64)
    for cell, n in index.groupBy("cell").count().collect():  # at most CENTROIDS squared rows
        sizes[cell // wide, cell % wide] = n
    # Cells of one first centroid are searched together; a large group is cut into blocks.
    blocks = np.maximum(1, -(-sizes.sum(axis=1) // ENTRY_BLOCK))

    # A few more than the share, so that a small table is searched in full.
    wanted = share * count + 10 * neighbours

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = directions(matrix(batch.column(1)))
            first, second = _distances(found[:, :half], books[0]), _distances(found[:, half:], books[1])
            rows, groups, parts, masks = [], [], [], []
            for row in range(batch.num_rows):
                mask: dict[int, int] = {}
                for a, b in visited_cells(first[row], second[row], sizes, wanted):
                    mask[a] = mask.get(a, 0) | 1 << b
                for a, bits in mask.items():
                    for part in range(blocks[a]):
                        rows.append(row)
                        groups.append(a)
                        parts.append(part)
                        masks.append(bits)
            picked = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [picked.column(0), pa.array(groups, pa.int32()), pa.array(parts, pa.int32()),
                 pa.array(masks, pa.int64()), picked.column(1)], ["query_id", "first", "part", "cells", "query"])

    asked = usable(queries)
    query_blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    asked = (asked.mapInArrow(visit, "query_id long, first int, part int, cells long, query array<double>")
             .withColumn("deal", F.pmod(F.xxhash64("query_id"), F.lit(query_blocks)).cast("int")))
    block_count = F.element_at(F.array(*[F.lit(int(n)) for n in blocks]), F.col("first") + 1)
    held = (index.withColumn("first", F.floor(F.col("cell") / wide).cast("int"))
            .withColumn("part", F.pmod(F.xxhash64("vec_id"), block_count).cast("int"))
            .withColumn("deal", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        """The best entries of one block for each query of one block, with all ties at the last place."""
        out = []
        if left.num_rows and right.num_rows:
            queries_, vectors_ = matrix(left["query"]), matrix(right["vector"])
            query_ids, ids = left["query_id"].to_numpy(), right["vec_id"].to_numpy()
            seen = (left["cells"].to_numpy()[:, None] >> (right["cell"].to_numpy() % wide)[None, :]) & 1
            score = directions(queries_) @ directions(vectors_).T
            score[(seen == 0) | (query_ids[:, None] == ids[None, :])] = -2
            last = max(0, score.shape[1] - neighbours)
            least = np.partition(score, last, axis=1)[:, last]
            for row in range(len(query_ids)):
                near = np.flatnonzero((score[row] >= least[row] - 1e-12) & (score[row] > -2))
                exact = cosines(queries_[row:row + 1].repeat(len(near), axis=0), vectors_[near])
                best = np.lexsort((ids[near], -exact))[:neighbours]
                out.append(pa.table({"query_id": np.full(len(best), query_ids[row]), "vec_id": ids[near][best],
                                     "score": exact[best]}))
        empty = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                          "score": pa.array([], pa.float64())})
        return pa.concat_tables(out) if out else empty

    found = (asked.groupBy("first", "part", "deal").cogroup(held.groupBy("first", "part", "deal"))
             .applyInArrow(search, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))
