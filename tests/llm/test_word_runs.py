"""Repeated runs against a search that tries every start and period."""

from __future__ import annotations

import random

import numpy as np
import pytest

from feedpulse.llm.word_runs import find_runs, repeated_runs


def _all_runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                stretch = words[start:start + length]
                if not any(stretch[q:] == stretch[:-q] for q in range(1, period)):
                    found.append((start, length, period))
            start = end + 1
    return sorted(found)


def _collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def _made_up_texts(count):
    """Random words with periodic stretches of every kind put in, some of them nested or side by side."""
    source = random.Random(12)
    for n in range(count):
        words = []
        for _ in range(source.randint(0, 5)):
            words += source.choices("abc" if n % 2 else "abcdefghijklmnop", k=source.randint(0, 12))
            unit = source.choices("abcdefgh", k=source.choice((1, 1, 2, 3, 4, 5, 7, 8, 12, 13, 20, 31)))
            if source.random() < 0.3:
                unit = unit[:3] * 5 + unit
            words += (unit * 7)[:source.randint(1, 6 * len(unit))]
        yield words


def test_runs_of_many_texts():
    texts = list(_made_up_texts(1500))
    codes = np.array([ord(w) for words in texts for w in words], np.uint64)
    runs = find_runs(codes * np.uint64(0x9E3779B97F4A7C15), np.array([len(words) for words in texts]))
    found = [[] for _ in texts]
    for at, *run in runs.tolist():
        found[at].append(tuple(run))
    assert found == [_all_runs(words) for words in texts]
    assert sum(map(len, found)) > 1000


@pytest.fixture(scope="module")
def rows():
    texts = [" ".join(words) for words in _made_up_texts(60)]
    return [(n // 2, text, "x") for n, text in enumerate([*texts, None, "", " \t\n", "a\x0ba\x0ca\ra\na\ta  a", "é é " * 9,
                                                          "far " * 50_000])]


def test_documents(spark, rows):
    # ``runs`` clashes with a column of the result; ids repeat.
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs string")
    found = sorted((r["doc_id"], [tuple(run) for run in r["runs"]], r["collapsed"]) for r in repeated_runs(docs).collect())
    want = []
    for doc_id, text, _ in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = [(0, 50_000, 1)] if len(words) == 50_000 else _all_runs(words)
        want.append((doc_id, runs, _collapsed(words, runs)))
    assert found == sorted(want)
    assert repeated_runs(docs.limit(0)).collect() == []
