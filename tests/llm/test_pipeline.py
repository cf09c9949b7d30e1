"""All stages of the corpus pipeline over a small table with odd rows."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from feedpulse.llm.token_ids import default_tokenizer_file


def test_stages_on_odd_documents(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.read.parquet(f"{sf0001}/labels.parquet").write.parquet(f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    # Made-up columns with names that the stages use inside, and a document without text or language.
    odd = docs.where("doc_id = 0").withColumns({"doc_id": F.lit(-1).cast("long"), "text": F.lit(None).cast("string"),
                                                "lang": F.lit(None).cast("string")})
    docs.union(odd).withColumns({"kept_id": F.lit(1), "kept": F.lit("x"), "component_id": F.lit(2)}) \
        .write.parquet(f"{folder}/documents.parquet")
    before = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        after = stage(spark, before, folder).cache()
        assert after.columns == before.columns
        assert after.count() <= before.count() and after.join(before, "doc_id", "left_anti").count() == 0
        before = after
    packed = corpus_pipeline.run(spark, folder)
    fill = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert packed.join(before, "doc_id", "left_anti").count() == 0
    assert fill.count() > 0 == fill.where("n > 1024 or n != end").count()
    # The pieces of a document, put together, spell its masked text.
    texts = {r["doc_id"]: r["text"] for r in before.collect()}
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    found = {}
    for r in packed.collect():
        assert len(r["ids"]) == r["length"]
        found.setdefault(r["doc_id"], {})[r["start"]] = r["ids"]
    for doc_id, pieces in found.items():
        ids = [i for start in sorted(pieces) for i in pieces[start]]
        assert ids == [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 2]
