"""Document quality by hierarchical empirical Bayes.

A classifier reads each document's words and gives the odds that it is usable: good quality
and not toxic.  Those odds are summed up by host and by path within a host.  Sites with few
documents tell little, so a path's rate is shrunk toward its host's and a host's toward that of
all documents, by as much as the spread between sites warrants.  The site's odds then shift
those of each of its documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.columnar import map_small_batches, slices
from feedpulse.llm.worker_memory import remembered
from feedpulse.session import reliable_checkpoint

#: Labelled documents that the classifier is fitted on at most; the only bound on training data.
LABELLED_SAMPLE = 4000
#: The words of a document that speak most clearly for a fault are averaged: a few, as one insult is enough
#: to make a text toxic, and more, as junk shows in many words.
CLEAREST = (2, 8)
#: Most words that are remembered, and the longest of them.
_REMEMBERED, _LONGEST = 600_000, 64


def word_cues(word: str) -> list[str]:
    """What a word can tell: itself, its beginning, the marks after it, and whether it is in capitals."""
    letters = word.rstrip("!#$%&*+-./:;<=>?@^_|~,\"')")
    marks = word[len(letters):]
    plain = letters.lower().lstrip("\"'(")
    return ["=" + plain[:40], "<" + plain[:5], "!" + marks[-4:], "A" if len(letters) > 1 and letters.isupper() else "a"]


@dataclass(eq=False)
class FaultModel:
    """Log odds of each cue for the two faults, junk and toxic, and the weights that combine them."""

    cues: dict[str, tuple[float, float]]
    weights: np.ndarray


class Scorer(dict):
    """Word -> its clearest log odds for either fault, remembered for words seen lately."""

    def __init__(self, model: FaultModel):
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> tuple[float, float]:
        found = [self.model.cues[cue] for cue in word_cues(word) if cue in self.model.cues]
        value = (max([0.0, *(x[0] for x in found)]), max([0.0, *(x[1] for x in found)]))
        if len(word) <= _LONGEST:
            if len(self) >= _REMEMBERED:
                self.clear()
            self[word] = value
        return value

    def measures(self, text: str | None) -> np.ndarray:
        """For each number of clearest words their mean for each fault; the share of different words; 1."""
        words = text.split() if text else []
        if not words:
            return np.array([*[0.0] * 2 * len(CLEAREST), 1.0, 1.0])
        different = set(words)
        scores = np.array([self[word] for word in different])
        top = min(max(CLEAREST), len(scores))
        ranked = np.sort(np.partition(scores, len(scores) - top, axis=0)[len(scores) - top:], axis=0)[::-1]
        clearest = [mean for most in CLEAREST for mean in ranked[:most].sum(axis=0) / most]
        return np.array([*clearest, min(1.0, len(different) / min(len(words), 200)), 1.0])

    def evidence(self, text: str | None) -> float:
        """Log odds that a document is usable."""
        return float(np.clip(self.measures(text) @ self.model.weights, -12, 12))


def fit(samples: list[tuple[str, bool, bool]]) -> FaultModel:
    """Fit to ``(text, junk, toxic)`` samples.

    A cue's log odds compare the documents that have it with all documents; rare cues are shrunk
    toward no evidence.  The combining weights are a ridge-penalised logistic regression on
    the other half of the samples, which the log odds were not taken from.
    """
    halves = samples[::2], samples[1::2] or samples
    tables: list[dict[str, float]] = []
    for fault in (1, 2):
        seen, faulty = Counter(), Counter()
        share = (sum(s[fault] for s in halves[0]) + 0.5) / (len(halves[0]) + 1)
        for sample in halves[0]:
            cues = {cue for word in set(sample[0].split()) for cue in word_cues(word)}
            seen.update(cues)
            if sample[fault]:
                faulty.update(cues)
        tables.append({cue: float(np.log((faulty[cue] + 4 * share) / (n - faulty[cue] + 4 * (1 - share)))
                                  - np.log(share / (1 - share))) for cue, n in seen.items() if n > 2})
    cues = {cue: (odds, tables[1][cue]) for cue, odds in tables[0].items() if max(odds, tables[1][cue]) > 0.3}
    model = FaultModel(cues, np.zeros(2 * len(CLEAREST) + 2))
    scorer = Scorer(model)
    rows = np.array([scorer.measures(text) for text, _, _ in halves[1]])
    usable = np.array([not (junk or toxic) for _, junk, toxic in halves[1]], float)
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(rows @ model.weights, -30, 30)))
        slope = rows.T @ (usable - chance) - 0.1 * model.weights
        bend = (rows * (chance * (1 - chance))[:, None]).T @ rows + 0.1 * np.eye(len(model.weights))
        model.weights = model.weights + np.clip(np.linalg.solve(bend, slope), -3, 3)
    return model


def fit_on_labels(docs: DataFrame, labels: DataFrame, most: int = LABELLED_SAMPLE) -> FaultModel | None:
    """Fit to whole texts of at most ``most`` labelled documents, or None without labels."""
    chosen = (labels.where(F.col("quality").isNotNull()).select(
        F.col("doc_id").alias("labelled_id"), (F.col("quality") == 0).alias("is_junk"),
        F.coalesce(F.col("toxic") == 1, F.lit(False)).alias("is_toxic"))
        .orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(most))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
            .where(F.col("text").isNotNull()).orderBy(F.xxhash64("doc_id"), "doc_id").collect())
    return fit([(r["text"], r["is_junk"], r["is_toxic"]) for r in rows]) if rows else None


def _strength(sites: DataFrame) -> Column:
    """How many documents of its own outweigh a site's prior, from the spread between sites.

    Method of moments for the beta distribution: the variance of rates between sites, less
    what chance within them explains, against the variance of single documents.
    """
    single = F.col("mean") * (1 - F.col("mean"))
    between = F.greatest(F.col("spread") - single * F.col("chance"), single * 1e-4)
    return F.greatest(single / between - 1, F.lit(1.0))


def _shrunk(sites: DataFrame, prior: str, name: str) -> DataFrame:
    """Add column ``name``: the sites' rates shrunk toward their ``prior``.  One row of totals is broadcast."""
    rate = F.col("usable") / F.col("n")
    totals = sites.agg(
        (F.sum("usable") / F.sum("n")).alias("mean"),
        (F.sum(F.col("n") * (rate - F.col(prior)) ** 2) / F.sum("n")).alias("spread"),
        (F.count("*") / F.sum("n")).alias("chance")).select(_strength(sites).alias("strength"))
    return (sites.join(F.broadcast(totals))
            .withColumn(name, (F.col("usable") + F.col("strength") * F.col(prior)) / (F.col("n") + F.col("strength")))
            .drop("strength"))


def rate_quality(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang",
                 most_labels: int = LABELLED_SAMPLE) -> DataFrame:
    """The chance that each document is usable, and whether it is kept.

    ``docs`` needs ``doc_id``, ``text`` and the columns named by ``host`` and ``path``; ``labels`` needs ``doc_id``, ``quality``
    (1 good, 0 junk) and ``toxic`` (1 toxic).  Other columns are ignored.  Returns one row per document:
    ``doc_id``, ``evidence`` (log odds from its words), ``host_rate``, ``path_rate`` (shrunk rates of usable
    documents), ``quality`` (the chance, all combined) and ``kept`` (0.5 or more).

    A null host or path is a site of its own.  A null or empty text has no evidence against it.
    Without labels every document has even odds and is kept.  An empty table gives an empty result.
    """
    model = fit_on_labels(docs, labels, most_labels)
    texts = docs.select(F.col("doc_id").cast("long"), F.col(host).cast("string").alias("host"),
                        F.col(path).cast("string").alias("path"), "text")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = remembered(Scorer, shared.value) if shared.value is not None else None
        for batch in slices(batches, "text"):
            odds = [scorer.evidence(text) if scorer is not None else 0.0 for text in batch.column(3).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(odds, pa.float64())],
                                             ["doc_id", "host", "path", "evidence"])

    judged = reliable_checkpoint(map_small_batches(texts, judge, "doc_id long, host string, path string, evidence double"))
    chance = 1 / (1 + F.exp(-F.col("evidence")))
    paths = reliable_checkpoint(judged.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum(chance).alias("usable")))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("usable").alias("usable"))
    overall = hosts.agg((F.sum("usable") / F.sum("n")).alias("overall"))
    hosts = (_shrunk(hosts.join(F.broadcast(overall)), "overall", "host_rate")
             .select(F.col("host").alias("of_host"), "overall", "host_rate"))
    sites = (_shrunk(paths.join(hosts, F.col("host").eqNullSafe(F.col("of_host"))), "host_rate", "path_rate")
             .select("of_host", F.col("path").alias("of_path"), "overall", "host_rate", "path_rate"))

    def log_odds(rate: str) -> Column:
        held = F.least(F.greatest(F.col(rate), F.lit(1e-6)), F.lit(1 - 1e-6))
        return F.log(held / (1 - held))

    combined = F.col("evidence") + log_odds("path_rate") - log_odds("overall")
    return (judged.join(sites, F.col("host").eqNullSafe(F.col("of_host")) & F.col("path").eqNullSafe(F.col("of_path")))
            .select("doc_id", "evidence", "host_rate", "path_rate", (1 / (1 + F.exp(-combined))).alias("quality"))
            .withColumn("kept", F.col("quality") >= 0.5))
