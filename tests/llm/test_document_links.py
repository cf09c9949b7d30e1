"""Near-duplicate documents where a single pair joins two large groups, and where all pages share a template."""

from __future__ import annotations

import random

from feedpulse.llm.minhash_forest import near_duplicate_classes


def _near(source, words, changes):
    out = list(words)
    for at in source.sample(range(0, len(out), 7), changes):
        out[at] = f"w{source.random()}"
    return out


def test_one_pair_joins_two_groups(spark):
    """Made-up texts: copies of each end are plenty, and only the two ends are alike across the groups."""
    source = random.Random(5)
    rows, joined = [], []
    for group in range(12):
        left = [f"g{group}x{n}" for n in range(400)]
        middle = _near(source, left, 8)
        right = _near(source, middle, 8)
        base = len(rows)
        for end in (left, right):
            rows += [(base + n, " ".join([*end[:-1], f"end{base + n}"])) for n in range(len(rows) - base, len(rows) - base + 40)]
        rows.append((base + 80, " ".join(middle)))
        joined.append(base)
    found = {r["doc_id"]: r["component_id"] for r in near_duplicate_classes(
        spark.createDataFrame(rows, "doc_id long, text string"), width=4).collect()}
    assert found == {i: max(b for b in joined if b <= i) for i, _ in rows}


def test_pairs_among_pages_of_one_template(spark):
    """Made-up pages that share half of their text; a few of them also have a near copy."""
    source = random.Random(6)
    template = [f"t{n}" for n in range(300)]
    rows, pairs = [], {}
    for n in range(3000):
        own = [f"p{n}x{k}" for k in range(100)]
        rows.append((2 * n, " ".join(template + own)))
        if n % 20 == 0:
            rows.append((2 * n + 1, " ".join(_near(source, template + own, 9))))
            pairs[2 * n + 1] = 2 * n
    found = {r["doc_id"]: r["component_id"] for r in near_duplicate_classes(
        spark.createDataFrame(rows, "doc_id long, text string").repartition(4), width=4).collect()}
    assert found == {i: pairs.get(i, i) for i, _ in rows}
