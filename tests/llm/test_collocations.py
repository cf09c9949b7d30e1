"""Phrase counts and scores against counting every phrase of every text."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from feedpulse.llm.collocations import chunk_dictionary, collocations, frequent_pairs
from feedpulse.llm.columnar import gathered


def _brute_force(rows, least, best):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for width in range(1, 6):
                counts[lang].update(tuple(words[i:i + width]) for i in range(len(words) - width + 1))
    want = []
    for lang, count in counts.items():
        phrases = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for phrase, a in phrases.items():
            for size in range(2, len(phrase)):
                for start in range(len(phrase) - size + 1):
                    part = phrase[start:start + size]
                    longer[part] = max(longer[part], a)
        found = []
        for phrase, a in phrases.items():
            if longer[phrase] < a:
                score, cut = min((1000 * a * totals[lang] // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase)))
                found.append((-score, -a, " ".join(phrase).encode(), count[phrase[:cut]], count[phrase[cut:]]))
        want += [(lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
                 for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:best], 1)]
    return sorted(want)


@pytest.fixture(scope="module")
def rows():
    source = random.Random(3)
    words = [a + b for a in "abcdeé" for b in "xyzß"] + ["Red", "red", "x\x00", " "]
    weights = [1 / (n + 1) for n in range(len(words))]
    shared = " ".join(source.choices(words, k=150))
    texts = []
    for n in range(300):
        text = "".join(w + source.choice((" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b"))
                       for w in source.choices(words, weights, k=source.randint(0, 80)))
        texts.append((("en", "en", "de", None)[n % 4], shared + " " + text if n % 5 == 0 else text))
    return [*texts, ("en", None), ("en", ""), ("de", " .\n"), ("fr", "word " * 3000), ("fr", "one"), (None, "x" * 100_000)]


@pytest.mark.parametrize("best", [2000, 7])
def test_phrases(spark, rows, best):
    # ``n`` and ``rank`` clash with columns of the result.
    docs = spark.createDataFrame([(*row, 1, 2) for row in rows], "lang string, text string, n int, rank int").repartition(3)
    found = sorted(map(tuple, collocations(docs, 20, best).collect()))
    assert found == _brute_force(rows, 20, best)
    assert len(found) > 20


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_small_batches_are_joined():
    """Repeats are added up within a batch, so many small ones would send the same phrases many times."""
    batches = [pa.RecordBatch.from_pydict({"chunk": [f"{n} {'x' * 998}"]}) for n in range(100)]
    joined = list(gathered(iter(batches), 10_000))
    assert 9 <= len(joined) <= 11
    assert pa.Table.from_batches(joined).equals(pa.Table.from_batches(batches).combine_chunks())
    assert list(gathered(iter([]))) == []


@pytest.mark.parametrize("least, frequent", [(3, 3), (300, 2), (301, 1), (70_000, 0)])
def test_frequent_pairs(spark, least, frequent):
    """Counts are added up over tasks, also where they need more than one byte."""
    texts = ["a b"] * 400 + ["c d"] * 200 + ["c d. x"] * 100 + ["e f"] * 2 + ["e f, y"]
    docs = spark.createDataFrame([("en", text) for text in texts], "lang string, text string").repartition(3)
    assert np.unpackbits(frequent_pairs(chunk_dictionary(docs), least)).sum() == frequent
