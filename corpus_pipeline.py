"""From raw documents to packed training sequences.

Each stage takes what the one before has kept, as a DataFrame with the columns of
``documents``, and is written as Parquet before the next begins.

Stages set how many rows an executor hands to Python at a time, for the session they run in:
a batch is held on both sides, and with Spark's default of 10,000 long texts it would be most
of an executor's memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routemeter.llm.languages import fit_language_model, keep_known_languages
from routemeter.llm.mixing import in_stream_order
from routemeter.llm.packing import training_sequences
from routemeter.llm.samples import is_held_out
from routemeter.llm.simhash import drop_near_duplicates
from routemeter.llm.toxicity import fit_toxicity_model, keep_civil, known_labels
from routemeter.sources.storage import new_folder


TEXTS_AT_A_TIME = "500"


def _few_at_a_time(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_AT_A_TIME)


def civil(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without toxic language."""
    _few_at_a_time(spark)
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    return keep_civil(docs, fit_toxicity_model(docs, known_labels(labels)))


def in_a_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose language can be told."""
    _few_at_a_time(spark)
    return keep_known_languages(docs, fit_language_model(docs.where(~is_held_out(F.col("doc_id")))))


def distinct(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each near-duplicate group."""
    _few_at_a_time(spark)
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The same documents in the order in which sources meet their target weights."""
    _few_at_a_time(spark)
    return in_stream_order(docs)


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Sequences of token ids, numbered in the order of the stream."""
    _few_at_a_time(spark)
    return training_sequences(docs)


STAGES = [("toxicity", civil), ("language", in_a_language), ("near duplicates", distinct), ("mixing", mixed), ("packing", packed)]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents``; what they write stays in the shared folder."""
    folder = new_folder(spark, "corpus")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
