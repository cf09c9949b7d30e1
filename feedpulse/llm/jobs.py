"""Jobs over a data folder: each reads whole tables and returns one operator's result.

Every job takes ``(spark, data_dir)``; the tables are ``documents``, ``labels`` and ``embeddings``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedpulse.llm import (collocations, language_crf, minhash_forest, mixing, multi_index, packing, personal_data,
                           piece_counts, quality, quality_rules, stable_hashing, token_store)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is usable, with its source as host and its language as path."""
    return quality.rate_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, searched among all."""
    vectors = _table(spark, data_dir, "embeddings")
    return multi_index.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    return mixing.mix(_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return personal_data.find_personal_data(_table(spark, data_dir, "documents"))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as token ids in ORC, and the index read back from the files."""
    return token_store.store_token_ids(_table(spark, data_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and classes of vectors with a cosine of 0.95 or more."""
    return stable_hashing.near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents whose sets of four-word shingles are alike by 80 % or more."""
    return minhash_forest.near_duplicate_classes(_table(spark, data_dir, "documents"), width=4)


def document_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under a unigram vocabulary."""
    return piece_counts.count_pieces(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document."""
    return language_crf.predict_languages(_table(spark, data_dir, "documents"))


def frequent_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words occur together most above expectation."""
    return collocations.collocations(_table(spark, data_dir, "documents"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted faults of every document, and whether it stays."""
    return quality_rules.judge_documents(_table(spark, data_dir, "documents"))
