"""Each operator over a whole table: functions of (spark, folder of the tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routemeter.llm import inner_products, languages, licences, mixing, packing, ranked_search, secret_scan, sharding, simhash, toxicity, whitening


def _read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's shard, of 16 with equal row counts."""
    return sharding.document_shards(_read(spark, tables, "documents"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The predicted language of every document."""
    return languages.document_language_labels(_read(spark, tables, "documents"))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of 2048 tokens."""
    return packing.pack_documents(_read(spark, tables, "documents"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """The toxicity score and toxic spans of every document."""
    return toxicity.document_toxicity(_read(spark, tables, "documents"), _read(spark, tables, "labels"))


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 largest inner products of every twentieth vector with all others."""
    return inner_products.nearest_embeddings(_read(spark, tables, "embeddings"))


def document_order(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in a stream mixed from all sources."""
    return mixing.document_order(_read(spark, tables, "documents"))


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """The licence notices and tags of every document."""
    return licences.scan_licences(_read(spark, tables, "documents"))


def document_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return simhash.document_duplicates(_read(spark, tables, "documents"))


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding on the eight widest directions of the table, with unit variance."""
    return whitening.whitened_embeddings(_read(spark, tables, "embeddings"))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Where every document holds passwords, tokens and keys."""
    return secret_scan.document_secrets(_read(spark, tables, "documents"))


def ranked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The 50 documents closest in words to every benchmark item."""
    return ranked_search.ranked_documents(_read(spark, tables, "documents"), _read(spark, tables, "benchmark"))
