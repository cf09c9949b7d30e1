"""Quality rules against counting in plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedpulse.llm.quality_rules import divergence, judge_documents

WORDS = "the of and to in is was for on that with as by river stone cloud paper house winter garden window bread".split()


def _base(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed)


@pytest.fixture(scope="module")
def rows():
    source = random.Random(8)
    clean = [". ".join(" ".join(source.choices(WORDS, k=9)).capitalize() for _ in range(source.randint(8, 40))) for _ in range(80)]
    # Made-up junk: marks behind every word, and nothing but capitals.
    junk = ["%% ".join(source.choices(WORDS[13:], k=200)), " ".join(source.choices(WORDS[13:], k=200)).upper()]
    odd = [None, "", " \n\t", "a b", "é\U0001F600 b c " * 3, "one line\none line\n\n \none line", clean[0] + " " + clean[0][:90],
           "go on " * 5000, "x" * 200_000, "\x0b".join(WORDS), "a b c d e a b c d e f", clean[1], clean[1]]
    return [(n, text, "en" if n % 7 else None, 0) for n, text in enumerate([*clean, *junk, *odd])]


def test_counts_and_verdicts(spark, rows):
    # ``n_words`` clashes with a column of the result.
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words int")
    found = {r["doc_id"]: r for r in judge_documents(docs).collect()}
    assert {i: tuple(r)[1:7] for i, r in found.items()} == {i: _base(text) for i, text, *_ in rows}
    assert all(found[i]["kept"] for i in range(80))
    assert not found[80]["kept"] and not found[81]["kept"] and not found[80]["base_failed"]
    assert not any(r["kept"] for r in found.values() if r["base_failed"])


def test_documents_without_language_or_rows(spark, rows):
    docs = spark.createDataFrame([(i, text) for i, text, *_ in rows], "doc_id long, text string")
    assert judge_documents(docs).count() == len(rows)
    assert judge_documents(docs.limit(0)).collect() == []


def test_divergence(spark):
    pairs = [([0.5, 0.5, 0.0], [0.5, 0.5, 0.0]), ([1.0, 0.0, 0.0], [0.0, 0.5, 0.5]), ([0.7, 0.2, 0.1], [0.1, 0.3, 0.6])]
    found = spark.createDataFrame(pairs, "a array<double>, b array<double>").select(divergence(F.col("a"), F.col("b"))).collect()

    def want(a, b):
        halves = [(x, (x + y) / 2) for p, q in ((a, b), (b, a)) for x, y in zip(p, q) if x]
        return math.sqrt(sum(x * math.log2(x / m) for x, m in halves) / 2)
    assert [row[0] for row in found] == pytest.approx([want(a, b) for a, b in pairs], abs=1e-7)
