"""Tasks over long texts hold small batches, and a Python worker remembers words for one operator at a time."""

from __future__ import annotations

import weakref
from array import array

import pyarrow as pa
from pyspark.sql import functions as F

from feedpulse.llm import token_ids
from feedpulse.llm.columnar import BATCH_BYTES, map_small_batches
from feedpulse.llm.worker_memory import remembered


def test_batches_of_long_texts_are_small(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    texts = spark.range(0, 300, 1, 1).select(F.repeat(F.lit("x"), 100_000).alias("text"))
    found = [r["size"] for r in map_small_batches(texts, sizes, "size long").collect()]
    assert sum(found) >= 30_000_000
    assert max(found) < 1.1 * BATCH_BYTES


def test_another_operator_replaces_what_a_worker_remembers():
    class Words:
        pass

    class OtherWords:
        pass

    first = remembered(Words)
    assert remembered(Words) is first
    gone = weakref.ref(first)
    del first
    remembered(OtherWords)
    assert gone() is None


def test_words_in_use_stay_known_while_others_are_forgotten(monkeypatch):
    monkeypatch.setattr(token_ids, "_REMEMBERED", 4)
    encoder = token_ids.TokenEncoder(token_ids.default_tokenizer_file())
    library, merge, merged = encoder._tokenizer, encoder._merge, []
    encoder._merge = lambda piece: merged.append(piece) or merge(piece)
    for rare in ("alder", "birch", "cedar", "élan", "fir", "grüße"):
        text = f"A forest {rare} forest, {rare}."
        want = library.encode(text, add_special_tokens=False).ids
        assert array("I", encoder(text)).tolist() == want
    assert merged.count("Ġforest") == 1
