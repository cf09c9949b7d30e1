"""Stretches of text that repeat the same few words over and over.

A run is a stretch of consecutive words with smallest period q, so that words q apart are the
same, of at least ``max(SHORTEST, REPEATS * q)`` words, which no neighbouring word continues.

A run of period q and length n matches itself, shifted by q words, over n - q words.  So each range
of periods guarantees a least overlap, and the sequences of that many words (seeds) that occur
again in the same document find every run of the range.  Seeds are at least twice as long as
the range's longest period; the next occurrence of a seed inside a run is then exactly one
period away, and only neighbouring occurrences are paired, never all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedpulse.llm.columnar import slices
from feedpulse.llm.shingles import WordHashes

#: Fewest words of a run, and how often its period must fit into it.
SHORTEST, REPEATS = 6, 4
_MIX = np.uint64(0x9E3779B97F4A7C15)
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _period_ranges(longest: int) -> Iterator[tuple[int, int, int]]:
    """(first period, last period, words of a seed) for all periods that fit into ``longest`` words."""
    first, last, seed = 1, 2, SHORTEST - 1
    while max(SHORTEST, REPEATS * first) <= longest:
        yield first, last, seed
        first = last + 1
        last, seed = first * (REPEATS - 1) // 2, first * (REPEATS - 1)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of sequences made of two parts."""
    mixed = (left ^ (left >> np.uint64(31))) * _MIX + right
    return (mixed ^ (mixed >> np.uint64(29))) * _MIX


def find_runs(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All runs of several documents, as rows of (document, start, length, period) in that order.

    ``words`` holds the documents' word hashes one after another, ``sizes`` their numbers of words.
    """
    document = np.repeat(np.arange(len(sizes)), sizes)
    begins = np.cumsum(sizes) - sizes
    ends = (begins + sizes)[document]
    own = document.astype(np.uint64) * _MIX
    found = [np.zeros((0, 4), np.int64)]
    power, hashes = 1, words  # hashes of the sequences of ``power`` words from each place on
    places = np.arange(len(words))
    for first, last, seed in _period_ranges(int(sizes.max(initial=0))):
        places = places[places + seed <= ends[places]]
        if not len(places):
            break
        while 2 * power <= seed:
            hashes = _joined(hashes[:-power], hashes[power:])
            power *= 2
        keys = _joined(hashes[places], hashes[places + seed - power]) ^ own[document[places]]
        order = np.argsort(keys, kind="stable")
        same = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
        here, after = places[order[same]], places[order[same + 1]]
        # A longer sequence can only occur twice where this one does.
        places = np.union1d(here, after)
        lag = after - here
        near = (document[here] == document[after]) & (lag >= first) & (lag <= last)
        here, lag = here[near], lag[near]
        by_lag = np.lexsort((here, lag))
        here, lag = here[by_lag], lag[by_lag]
        # On each diagonal a seed right behind another only extends it, so stretches are followed once.
        opens = np.flatnonzero(np.r_[True, (lag[1:] != lag[:-1]) | (here[1:] != here[:-1] + 1)][:len(here)])
        closes = np.r_[opens[1:], len(here)][:len(opens)] - 1
        start, period = here[opens], lag[opens]
        length = here[closes] + seed + period - start
        whole = length >= np.maximum(SHORTEST, REPEATS * period)
        at = document[start]
        found.append(np.column_stack([at, start - begins[at], length, period])[whole])
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _without_repeats(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words that no run repeats: of each run, only its first period stays."""
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, runs[:, 1] + runs[:, 3], 1)
    np.add.at(depth, runs[:, 1] + runs[:, 2], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0).tolist()]


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Every document's runs and its text without their repeats.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and repeated rows are rows of their
    own.  Words are what white space (space and U+0009 to U+000D) separates, compared byte for byte.
    Returns ``doc_id``, ``runs`` (an array of ``start``, ``length`` and ``period`` in words, by start and then
    period; starts count from 0) and ``collapsed`` (the words left, joined by one space).  A text that is
    null or has no words gives no runs and an empty text.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in slices(batches, "text", 4 << 20):
            texts = [(text or b"").split() for text in batch.column(1).cast(pa.binary()).to_pylist()]
            sizes = np.array([len(words) for words in texts], np.int64)
            every = np.fromiter((hashes[word] for words in texts for word in words), np.uint64, int(sizes.sum()))
            runs = find_runs(every, sizes)
            bounds = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1))
            for n in np.flatnonzero(np.diff(bounds)).tolist():
                texts[n] = _without_repeats(texts[n], runs[bounds[n]:bounds[n + 1]])
            fields = pa.StructArray.from_arrays([pa.array(runs[:, c]) for c in (1, 2, 3)], fields=list(_RUN))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), fields),
                 pa.array([b" ".join(words) for words in texts], pa.binary()).cast(pa.string())],
                ["doc_id", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {kind}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
