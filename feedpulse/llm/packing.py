"""Packing token sequences into bins of fixed length by minimum bin slack."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedpulse.llm.columnar import map_small_batches, slices
from feedpulse.llm.token_ids import default_tokenizer_file, shared_encoder
from feedpulse.session import reliable_checkpoint


def fullest_combination(counts: dict[int, int], room: int) -> dict[int, int]:
    """The lengths, with repeats, whose sum comes nearest to ``room`` without passing it.

    A subset-sum search over a bitset: bit s of ``reached`` says that some choice of the lengths
    looked at so far sums to s.  Longer lengths are looked at first, and the search ends
    as soon as ``room`` itself is reached.
    """
    mask = (1 << (room + 1)) - 1
    reached, steps = 1, []
    for length in sorted(counts, reverse=True):
        left = min(counts[length], room // length)
        copies = 1
        while left and not reached >> room & 1:
            # 1, 2, 4, ... copies at a time cover every number of copies.
            take = min(copies, left)
            steps.append((length, take, reached))
            reached |= (reached << (length * take)) & mask
            left -= take
            copies *= 2
        if reached >> room & 1:
            break
    total = reached.bit_length() - 1
    chosen: dict[int, int] = {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + take
            total -= length * take
    return chosen


def bin_patterns(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Fill bins until no length is left: ``(number of bins, lengths in each)``.

    Each bin starts with the longest length left and gets the fullest combination that fits
    beside it, which is then removed.  While the lengths last, the next bins would be the
    same, so they are removed together; the work depends on the number of different
    lengths, not on the number of pieces.
    """
    left = {length: n for length, n in counts.items() if n > 0}
    patterns = []
    while left:
        longest = max(left)
        others = {k: n - (k == longest) for k, n in left.items() if k <= capacity - longest and n > (k == longest)}
        chosen = fullest_combination(others, capacity - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(left[k] // n for k, n in chosen.items())
        patterns.append((times, chosen))
        for k, n in chosen.items():
            left[k] -= times * n
            if not left[k]:
                del left[k]
    return patterns


PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, capacity: int, tokenizer_file: str, end_id: int, with_ids: bool = False) -> DataFrame:
    """Token sequences of whole documents, cut only where longer than ``capacity``.

    One row per piece with its checksum, its ``ids`` if wanted, and the partition it came from.  The first piece
    of a cut document takes the odd rest, so all others fill a bin exactly.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = shared_encoder(tokenizer_file)
        end = end_id.to_bytes(4, "little")
        for batch in slices(batches, "text"):
            rows, tokens = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encode(text) + end
                if with_ids:
                    tokens.append(ids)
                size = len(ids) // 4
                start, stop = 0, size % capacity or min(size, capacity)
                piece = 0
                while start < size:
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])))
                    piece, start, stop = piece + 1, stop, stop + capacity
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
            if with_ids:
                ends = np.cumsum([0, *(row[3] for row in rows)], dtype=np.int32)
                columns.append(pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(tokens), np.int32)))
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
    return (docs.select("doc_id", "text")
            .transform(map_small_batches, cut, PIECE + ", ids array<int>" * with_ids)
            .withColumn("part", F.spark_partition_id()))


def pack_documents(docs: DataFrame, capacity: int = 1024, tokenizer_file: str | None = None,
                   end_id: int = 2, with_ids: bool = False) -> DataFrame:
    """Pack all documents into as few sequences of at most ``capacity`` tokens as possible.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null or empty text is
    just its end token.  Repeated rows are packed as often as they occur.  An empty table
    gives an empty result.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before
    it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` (its place in the sequence, without gaps),
    and with ``with_ids`` also ``ids``, the tokens themselves.

    Bins are planned from the number of pieces of each length, at most ``capacity`` numbers
    however large the corpus is.  A piece finds its bin from its rank among the pieces of
    its length.  Ranks come from counts per partition and length, so no length, however
    common, is gathered in one task.
    """
    pieces = reliable_checkpoint(token_pieces(docs, capacity, tokenizer_file or default_tokenizer_file(), end_id,
                                              with_ids))
    counts = reliable_checkpoint(pieces.groupBy("part", "length").agg(F.count("*").alias("n")))
    by_length = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}

    # For each length: the first rank of each pattern that uses it, and where its pieces go there.
    slots: dict[int, list[tuple[int, int, int, int]]] = {}
    used: dict[int, int] = {}
    first_bin = 0
    for times, chosen in bin_patterns(by_length, capacity):
        offset = 0
        for length, n in sorted(chosen.items(), reverse=True):
            slots.setdefault(length, []).append((used.get(length, 0), first_bin, n, offset))
            used[length] = used.get(length, 0) + times * n
            offset += n * length
        first_bin += times
    tables = {length: np.array(rows, np.int64) for length, rows in slots.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(3).to_numpy()
            ranks = batch.column(5).to_numpy()
            sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                table = tables[int(length)]
                begin, bin_id, n, at = table[np.searchsorted(table[:, 0], ranks[rows], side="right") - 1].T
                sequence[rows] = bin_id + (ranks[rows] - begin) // n
                offset[rows] = at + (ranks[rows] - begin) % n * length
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence), pa.array(offset), *batch.columns[6:]],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", *batch.schema.names[6:]])

    before = (counts.withColumn("before", F.sum("n").over(
        Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)))
        .select("part", "length", F.coalesce("before", F.lit(0)).alias("before")))
    within = F.row_number().over(Window.partitionBy("part", "length").orderBy("doc_id", "piece"))
    return (pieces.withColumn("within", within).join(before, ["part", "length"])
            .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("within") - 1).alias("rank"),
                    *["ids"] * with_ids)
            .transform(map_small_batches, place, PIECE + ", sequence_id long, offset long" + ", ids array<int>" * with_ids))
