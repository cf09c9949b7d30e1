"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame that is stored as Parquet and read
again as the next stage's ``docs``.  All stages but the last return the columns they got.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.minhash_forest import near_duplicate_classes
from feedpulse.llm.mixing import mixed_documents
from feedpulse.llm.packing import pack_documents
from feedpulse.llm.personal_data import mask_personal_data
from feedpulse.llm.quality import rate_quality
from feedpulse.session import shared_dir


def _only_kept(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    return docs.join(decisions.where("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def drop_poor_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier finds usable."""
    return _only_kept(docs, rate_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates (five-word shingles, 80 % alike)."""
    return _only_kept(docs, near_duplicate_classes(docs))


def mask_private_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by the name of its kind."""
    masked = mask_personal_data(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay the documents' tokens into sequences of at most 1024: one row per piece, with its place and token ids."""
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_private_text),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over the documents of a data folder and return the packed pieces."""
    folder = shared_dir(spark, "corpus", uuid.uuid4().hex)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
