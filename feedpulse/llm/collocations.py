"""Phrases of two to five words that occur together more often than their parts suggest.

The texts are first parsed into a dictionary of chunks.  A chunk ends wherever the last OVERLAP words
hash to a trigger value, and the next one begins with those same words, so equal passages give
equal chunks wherever they stand, and every phrase lies whole in some chunk.  Phrases are then counted in the
distinct chunks only, weighted by how often each occurs.  A phrase belongs to the chunk in which it
ends behind the overlap, so none is counted twice.

Most phrases are rare.  To keep them out of the shuffle, pairs of words are first counted by hash value in a
table of fixed size.  That can only overstate a count, so a phrase holding a pair that is rare there is rare
itself, and all others are counted exactly.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedpulse.llm.columnar import gathered, slices
from feedpulse.llm.shingles import WordHashes
from feedpulse.llm.stages import stored

LONGEST = 5
OVERLAP = LONGEST - 1
#: One in this many places triggers the end of a chunk.
CHUNK_WORDS = 32
#: The table of word pairs has 2 ** PAIR_BITS places, sent to the workers as 16 MB of bits.
PAIR_BITS = 27
#: The table is counted in parts of this many places, so that two bytes name a place in its part.
_PART = 1 << 16
_MIX = np.uint64(0x9E3779B97F4A7C15)
#: A-Z become a-z, and every mark that ends a piece of text becomes a full stop.
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz.........")


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = (left ^ (left >> np.uint64(31))) * _MIX + right
    return (mixed ^ (mixed >> np.uint64(29))) * _MIX


def _numbered(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where one of each distinct code stands, in ascending order of codes, and each code's number in that order."""
    order = np.argsort(codes)
    new = np.ones(len(codes), bool)
    new[1:] = codes[order[1:]] != codes[order[:-1]]
    numbers = np.empty(len(codes), np.int64)
    numbers[order] = np.cumsum(new) - 1
    return order[new], numbers


def _packed(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """``values`` cut at ``ends`` (from 0 to their number), each piece as one binary value."""
    places = (ends * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(places), pa.py_buffer(values)])


def parse_chunks(text: bytes, hashes: WordHashes) -> list[tuple[int, bytes]]:
    """A text's chunks as (number of leading words that the chunk before holds too, text)."""
    words = text.translate(_FOLD).replace(b".", b" . ").split()
    if len(words) <= OVERLAP:
        return [(0, b" ".join(words))] if words else []
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    last = codes[:len(words) - OVERLAP + 1]
    for n in range(1, OVERLAP):
        last = _joined(last, codes[n:n + len(last)])
    ends = np.flatnonzero((last >> np.uint64(40)) % np.uint64(CHUNK_WORDS) == 0) + OVERLAP
    ends = [*(ends[ends < len(words)].tolist()), len(words)]
    found = [(0, b" ".join(words[:ends[0]]))]
    found += [(OVERLAP, b" ".join(words[a - OVERLAP:b])) for a, b in zip(ends, ends[1:])]
    return found


def chunk_dictionary(docs: DataFrame) -> DataFrame:
    """The distinct chunks of each language's texts: ``lang``, ``overlap``, ``chunk`` and ``times``."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in slices(batches, "text", 8 << 20):
            found: Counter = Counter()
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                found.update((lang, *chunk) for chunk in parse_chunks(text, hashes))
            lang, overlap, chunk = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(lang, pa.string()), pa.array(overlap, pa.int32()), pa.array(chunk, pa.binary()).cast(pa.string()),
                 pa.array(found.values(), pa.int64())], ["lang", "overlap", "chunk", "times"])

    lang = F.coalesce("lang", F.lit("und")).alias("lang")
    chunks = docs.where("text is not null").select(lang, "text").mapInArrow(
        parse, "lang string, overlap int, chunk string, times long")
    # The workers have already added up repeats, so one frequent chunk is only a row per eight megabytes of text.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (chunks.repartition(parts, "lang", "overlap", "chunk")
            .groupBy("lang", "overlap", "chunk").agg(F.sum("times").alias("times")))


class _Chunks:
    """The words of one batch of chunks, as codes in one long array."""

    def __init__(self, batch: pa.RecordBatch):
        texts = [text.split(b" ") for text in batch.column(2).cast(pa.binary()).to_pylist()]
        sizes = np.array([len(words) for words in texts])
        self.words = list(chain.from_iterable(texts))
        codes: defaultdict = defaultdict()
        codes.default_factory = codes.__len__
        codes[b"."] = 0
        self.codes = np.fromiter(map(codes.__getitem__, self.words), np.int64, len(self.words))
        self.distinct = list(codes)
        langs = batch.column(0).dictionary_encode()
        self.langs = langs.dictionary.to_pylist()
        self.lang = np.repeat(langs.indices.to_numpy(), sizes)
        self.times = np.repeat(batch.column(3).to_numpy(), sizes)
        place = np.arange(len(self.words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.is_word = self.codes > 0
        #: Whether phrases that end with this word are counted in this chunk.
        self.counts = self.is_word & (place >= np.repeat(batch.column(1).to_numpy(), sizes))
        #: Whether this word and the next one are a pair.
        self.pairs = self.is_word[:-1] & self.is_word[1:] & (place[1:] > 0)

    def pair_places(self) -> np.ndarray:
        """Where each pair is counted in the table of pairs."""
        hashes = np.array([xxhash.xxh3_64_intdigest(word) for word in self.distinct], np.uint64)[self.codes]
        langs = np.array([xxhash.xxh3_64_intdigest(lang) for lang in self.langs], np.uint64)[self.lang]
        return (_joined(hashes[:-1] ^ langs[:-1], hashes[1:]) >> np.uint64(64 - PAIR_BITS)).astype(np.int64)


def frequent_pairs(chunks: DataFrame, least: int) -> np.ndarray:
    """A bit for each place of the table of pairs, set where ``least`` or more pairs were counted.

    The counts of one part of the table travel as one row per batch of chunks.  They are cut off at ``least``, which
    doesn't change whether their sum reaches it.
    """
    small = np.min_scalar_type(least)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(gathered(batches), "chunk", 8 << 20):
            found = _Chunks(batch)
            counted = found.pairs & found.counts[1:]
            places = found.pair_places()[counted]
            first, at = _numbered(places)
            times = np.minimum(np.bincount(at, found.times[1:][counted], len(first)), least).astype(small)
            places = places[first]
            parts, starts = np.unique(places // _PART, return_index=True)
            ends = np.append(starts, len(places))
            yield pa.RecordBatch.from_arrays(
                [pa.array(parts, pa.int32()), _packed((places % _PART).astype(np.uint16), ends), _packed(times, ends)],
                ["part", "places", "times"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, sums = None, np.zeros(_PART, np.int64)

        def bits() -> pa.RecordBatch:
            reached = np.packbits(sums >= least, bitorder="little").tobytes()
            return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([reached], pa.binary())], ["part", "bits"])

        for batch in batches:
            for at, places, times in zip(*(column.to_pylist() for column in batch.columns)):
                if at != part:
                    if part is not None:
                        yield bits()
                    part = at
                    sums[:] = 0
                # A place stands only once in a row.
                sums[np.frombuffer(places, np.uint16)] += np.frombuffer(times, small)
        if part is not None:
            yield bits()

    # At most 2 ** PAIR_BITS / _PART rows of 8 kB.
    maps = (chunks.mapInArrow(count, "part int, places binary, times binary").repartition("part").sortWithinPartitions("part")
            .mapInArrow(add_up, "part int, bits binary").collect())
    table = np.zeros((1 << PAIR_BITS) // 8, np.uint8)
    for row in maps:
        start = row["part"] * (_PART // 8)
        table[start:start + _PART // 8] = np.frombuffer(row["bits"], np.uint8)
    return table


def phrase_counts(chunks: DataFrame, least: int) -> DataFrame:
    """Every phrase of up to LONGEST words that occurs ``least`` times or more in a language.

    Returns ``lang``, ``phrase`` (words joined by a space), ``words`` (their number) and ``n``.  One more row per
    language, with 0 words and an empty phrase, holds the number of all its words.
    """
    table = chunks.sparkSession.sparkContext.broadcast(frequent_pairs(chunks, least))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = table.value
        for batch in slices(gathered(batches), "chunk", 8 << 20):
            found = _Chunks(batch)
            places = found.pair_places()
            frequent = found.pairs & ((bits[places >> 3] >> (places & 7)) & 1).astype(bool)
            vocabulary = len(found.distinct)
            starts = np.flatnonzero(found.is_word)
            codes = found.lang[starts].astype(np.int64)
            totals = np.bincount(found.lang[found.counts], found.times[found.counts], len(found.langs))
            # Columns of the result: places in ``langs``, phrases, their widths and counts.
            lang, phrases, widths, counts = [np.arange(len(totals))], [b""] * len(totals), [np.zeros(len(totals))], [totals]
            for width in range(1, LONGEST + 1):
                if width > 1:
                    inside = starts + width - 2 < len(frequent)
                    inside[inside] = frequent[starts[inside] + width - 2]
                    starts, codes = starts[inside], codes[inside]
                # The code of a phrase is the code of all but its last word with that word, numbered anew.
                first, codes = _numbered(codes * vocabulary + found.codes[starts + width - 1])
                ends = starts + width - 1
                counted = found.counts[ends]
                times = np.bincount(codes[counted], found.times[ends][counted], len(first))
                some = np.flatnonzero(times)
                at = starts[first[some]]
                lang.append(found.lang[at])
                phrases += [b" ".join(found.words[a:a + width]) for a in at.tolist()]
                widths.append(np.full(len(at), width))
                counts.append(times[some])
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.langs, pa.string()).take(pa.array(np.concatenate(lang))),
                 pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(np.concatenate(widths).astype(np.int32)),
                 pa.array(np.concatenate(counts).astype(np.int64))], ["lang", "phrase", "words", "n"])

    return (chunks.mapInArrow(count, "lang string, phrase string, words int, n long")
            .groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("words") == 0)))


def _scored(counts: DataFrame) -> DataFrame:
    """Phrases of two words or more with the counts and score of their lowest-scoring cut."""
    parts = counts.where("words > 0").select("lang", "phrase", "n")
    total = stored(counts.where("words = 0").select("lang", F.col("n").alias("all")))
    cuts = (counts.where("words > 1").withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .withColumn("left", F.expr("substring_index(phrase, ' ', cut)"))
            .withColumn("right", F.expr("substring_index(phrase, ' ', cut - words)")))
    exact = "cast(1000 as decimal(4,0)) * cast(n as decimal(19,0)) * cast(all as decimal(15,0))"
    return (cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
            .join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
            .join(total, "lang")
            .withColumn("score", F.expr(f"({exact}) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))"))
            .groupBy("lang", "phrase", "words", F.col("n").alias("a"), "all")
            .agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
            .select("lang", "phrase", "words", "a", "best.l", "best.r", F.col("all").alias("n"), "best.score"))


def _swallowed(counts: DataFrame) -> DataFrame:
    """The phrases inside longer ones, with the largest count of such a longer phrase."""
    longer = counts.where("words > 2").withColumn("parts", F.split("phrase", " "))
    inside = (longer.withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
              .withColumn("start", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1))))
    return (inside.select("lang", F.array_join(F.slice("parts", F.col("start"), F.col("size")), " ").alias("phrase"), "n")
            .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))


def collocations(docs: DataFrame, least: int = 100, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of each language.

    ``docs`` needs ``text`` and ``lang``; other columns are ignored, and repeated rows count each time.  Texts are
    cut at ``.,;:!?`` and line breaks, and then into words at spaces and tabs, with A-Z in lower case; phrases
    do not cross those cuts.  A null text has no words, and a null language is ``und``.

    A phrase that occurs a times, ``least`` or more, is cut in two after each of its words.  With l and r
    occurrences of the parts among all n words, the cut scores ``1000 * a * n / (l * r)``, rounded down; the
    lowest score counts, that of the earliest cut if several are as low.  Phrases that never occur outside one
    longer phrase are left out.  Returns ``lang``, ``rank`` (from 1; by score, then a, then phrase), ``phrase``,
    ``a``, ``l``, ``r``, ``n`` and ``score``.
    """
    counts = stored(phrase_counts(stored(chunk_dictionary(docs)), least))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (_scored(counts).join(_swallowed(counts), ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (F.col("longer") < F.col("a")))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
