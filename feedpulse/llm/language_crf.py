"""Language identification with a linear-chain conditional random field over words.

Every word of a line gets a language label.  What a word says on its own comes from its affixes,
its letter n-grams and the word itself (the lexicon); how languages follow each other comes from
learned transitions.  Forward-backward gives each word's probabilities, so text that
switches languages is labelled in stretches.  A document gets the language with the highest mean.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedpulse.llm.columnar import slices

#: Documents of each language that the model is fitted on at most; the only bound on training data.
SAMPLE_PER_LANGUAGE = 250
UNDETERMINED = "und"
#: Longer words are read in stretches of this many characters, as text without spaces is one word a line.
LONGEST_WORD = 40
_REMEMBERED = 600_000


def split_words(text: str) -> list[str]:
    """The words of a text, long ones cut into consecutive stretches."""
    words = text.split()
    if max(map(len, words), default=0) <= LONGEST_WORD:
        return words
    return [word[i:i + LONGEST_WORD] for word in words for i in range(0, len(word), LONGEST_WORD)]


def word_features(word: str) -> list[str]:
    """Affixes, letter pairs and triples, and the word itself, in lower case without outer marks."""
    word = word.lower()
    if not word.isalpha():
        word = "".join([c for c in word if c.isalpha()])
    if not word:
        return []
    framed = f"^{word}$"
    return ["=" + word, "<" + word[:2], "<" + word[:4], word[-2:] + ">", word[-4:] + ">",
            *[framed[i:i + 2] for i in range(len(framed) - 1)], *[framed[i:i + 3] for i in range(len(framed) - 2)]]


def forward_backward(emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Label probabilities of every word of many sequences at once.

    ``emissions`` (words, labels) holds the sequences one after the other, with the given
    ``lengths``; values are log weights.  Each step handles all sequences that are long enough.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    sizes = lengths[order]
    weight = np.exp(emissions - emissions.max(axis=1, keepdims=True)) if len(emissions) else emissions
    step = np.exp(transitions - transitions.max())
    # active[t]: how many sequences have a word at place t.
    active = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1), side="right") if len(sizes) else []
    ahead = np.empty_like(weight)
    for t, n in enumerate(active):
        at = starts[:n] + t
        now = weight[at] if t == 0 else weight[at] * (ahead[at - 1] @ step)
        ahead[at] = now / now.sum(axis=1, keepdims=True)
    behind = np.ones_like(weight)
    for t in range(len(active) - 2, -1, -1):
        at = starts[:active[t + 1]] + t
        now = (weight[at + 1] * behind[at + 1]) @ step.T
        behind[at] = now / now.sum(axis=1, keepdims=True)
    both = ahead * behind
    return both / both.sum(axis=1, keepdims=True)


@dataclass
class LanguageModel:
    """Languages, the row of ``weights`` for each known feature, and log transition weights."""

    languages: list[str]
    features: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray


def fit(samples: list[tuple[str, str]], rounds: int = 250, seed: int = 5) -> LanguageModel:
    """Fit the field to ``(language, text)`` samples by stochastic gradient ascent on its likelihood.

    Training sequences join stretches of random samples, so that switches between
    languages occur in them.
    """
    languages = sorted({language for language, _ in samples})
    label = {language: i for i, language in enumerate(languages)}
    texts = [(label[language], words) for language, text in samples
             if (words := [w for w in split_words(text) if any(map(str.isalpha, w))])]
    distinct = sorted({word for _, words in texts for word in words})
    known = [word_features(word) for word in distinct]
    counts = Counter(chain.from_iterable(known))
    features = {name: i for i, name in enumerate(sorted(name for name, n in counts.items() if n > 1))}
    rows = [np.array([features[name] for name in names if name in features] or [len(features)]) for names in known]
    number = {word: i for i, word in enumerate(distinct)}
    by_label = [[np.array([number[w] for w in words]) for k, words in texts if k == i] for i in range(len(languages))]
    present = [i for i, group in enumerate(by_label) if group]

    random = np.random.default_rng(seed)
    # The last row stands for words without a known feature and stays zero.
    weights = np.zeros((len(features) + 1, len(languages)))
    moved, transitions = np.full_like(weights, 1e-3), np.zeros((len(languages),) * 2)
    for _ in range(rounds if present else 0):
        words, labels, lengths = [], [], []
        for _ in range(48):
            size = 0
            while size < 40:
                i = random.choice(present)
                text = by_label[i][random.integers(len(by_label[i]))]
                start = random.integers(len(text))
                part = text[start:start + random.integers(5, 41)]
                words.append(part)
                labels.append(np.full(len(part), i))
                size += len(part)
            lengths.append(size)
        flat, gold, sizes = np.concatenate(words), np.concatenate(labels), np.array(lengths)
        used = [rows[w] for w in flat]
        places = np.concatenate(used)
        widths = np.array([len(u) for u in used])
        emissions = np.add.reduceat(weights[places], np.cumsum(widths) - widths)
        wrong = -forward_backward(emissions, sizes, transitions)
        inner = np.ones(len(flat), bool)
        inner[np.cumsum(sizes) - 1] = False
        before = np.flatnonzero(inner)
        # Expected transitions from neighbouring probabilities, observed ones from the labels.
        expected = wrong[before].T @ wrong[before + 1]
        observed = np.zeros_like(transitions)
        np.add.at(observed, (gold[before], gold[before + 1]), 1)
        transitions += 0.5 * (observed - expected) / len(before)
        wrong[np.arange(len(flat)), gold] += 1
        slope = np.zeros_like(weights)
        np.add.at(slope, places, np.repeat(wrong, widths, axis=0))
        slope[-1] = 0
        moved += slope ** 2
        weights += 0.1 * slope / np.sqrt(moved)
    return LanguageModel(languages, features, weights.astype(np.float32), transitions)


class Labeller:
    """Labels the words of texts; what recently seen words say is remembered."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self._rows: dict[str, int] = {}
        self._table = np.zeros((_REMEMBERED, len(model.languages)), np.float32)
        self._spoken = np.zeros(_REMEMBERED, bool)

    def _learn(self, words: set[str]) -> None:
        new = [word for word in words if word not in self._rows]
        if len(self._rows) + len(new) > len(self._table):
            self._rows.clear()
            new = list(words)
            if len(new) > len(self._table):
                self._table = np.zeros((len(new), self._table.shape[1]), np.float32)
                self._spoken = np.zeros(len(new), bool)
        if not new:
            return
        known, nothing = self.model.features, len(self.model.features)
        rows, places, starts = [], [], []
        for word in new:
            row = self._rows[word] = len(self._rows)
            names = word_features(word)
            self._spoken[row] = bool(names)
            rows.append(row)
            starts.append(len(places))
            places += [known[name] for name in names if name in known]
            places.append(nothing)  # a row of zeros, so that every word has one
        for low in range(0, len(rows), 20_000):
            high = min(low + 20_000, len(rows))
            stop = starts[high] if high < len(rows) else len(places)
            part = self.model.weights[places[starts[low]:stop]]
            self._table[rows[low:high]] = np.add.reduceat(part, np.array(starts[low:high]) - starts[low])

    def label(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For all words of all texts in order: probabilities, the text's number, whether it has letters."""
        lines = [(i, words) for i, text in enumerate(texts) if text
                 for line in text.split("\n") if (words := split_words(line))]
        self._learn(set(chain.from_iterable(words for _, words in lines)))
        sizes = np.array([len(words) for _, words in lines], np.int64)
        rows = np.fromiter(map(self._rows.__getitem__, chain.from_iterable(words for _, words in lines)),
                           np.int64, int(sizes.sum()))
        owners = np.repeat(np.array([i for i, _ in lines], np.int64), sizes)
        return forward_backward(self._table[rows], sizes, self.model.transitions), owners, self._spoken[rows]

    def languages(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text and its mean probability over the words with letters."""
        shares, owners, spoken = self.label(texts)
        totals = np.stack([np.bincount(owners[spoken], share[spoken], len(texts)) for share in shares.T], axis=1)
        counts = np.bincount(owners[spoken], minlength=len(texts))
        best = totals.argmax(axis=1)
        names = [self.model.languages[k] if n else UNDETERMINED for k, n in zip(best, counts)]
        return names, np.clip(totals.max(axis=1) / np.maximum(counts, 1), 0, 1)


def held_out(doc_id: Column) -> Column:
    """The quarter of documents that no model is fitted on."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def fit_on_documents(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Fit the model to whole texts of at most ``per_language`` documents of each language.

    Only documents with a language that are not held out are used.  Returns None if there are none.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (docs.select("doc_id", "lang").where(F.col("lang").isNotNull() & ~held_out(F.col("doc_id")))
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language).select("doc_id"))
    rows = (docs.select("doc_id", "lang", "text").join(F.broadcast(chosen), "doc_id")
            .where(F.length("text") > 0).orderBy("doc_id").collect())
    return fit([(r["lang"], r["text"]) for r in rows]) if rows else None


def predict_languages(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """The language of every document, predicted from its whole text alone.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; other columns are ignored.  Returns ``doc_id``, ``held_out``,
    ``lang_pred`` and ``score`` (0 to 1).  A text that is null or has no letter is ``und`` with score 0, and so
    is every text if no document can be learned from.  An empty table gives an empty result.
    """
    model = fit_on_documents(docs, per_language)
    rows = docs.select(F.col("doc_id").cast("long"), held_out(F.col("doc_id")).alias("held_out"), "text")
    if model is None:
        return rows.select("doc_id", "held_out", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = Labeller(shared.value)
        for batch in slices(batches, "text", 2 << 20):
            names, scores = labeller.languages(batch.column(2).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(names), pa.array(scores)],
                                             ["doc_id", "held_out", "lang_pred", "score"])

    return rows.mapInArrow(predict, "doc_id long, held_out boolean, lang_pred string, score double")
